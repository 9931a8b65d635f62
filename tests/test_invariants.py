"""Invariants of the jobs on the smallest landed tables."""

from __future__ import annotations

import contextlib
import io

from pyspark.sql import functions as F

from ledgerline.jobs import exploration_jobs as ex
from ledgerline.jobs import measure_jobs as ms
from ledgerline.jobs import quality_jobs as qa
from ledgerline.jobs import warehouse_jobs as wh
from ledgerline.operators.fingerprint import table_fingerprint
from ledgerline.plans.prepare import prepare_facts
from ledgerline.sources.tables import read_table


def test_offset_zero_retention_is_one(spark, small_dir):
    for job in (ex.notebook_cohort_retention, ms.mart_cohort_retention):
        rows = job(spark, small_dir).where(F.col("month_offset") == 0).collect()
        assert rows and all(abs(r["retention"] - 1.0) < 1e-12 for r in rows)


def test_hierarchy_subtotals_add_up(spark, small_dir):
    rows = ex.sales_hierarchy_rollup(spark, small_dir).collect()
    path = ["manager", "branch", "product_name", "transaction_status"]
    by_depth = {d: [r for r in rows if r["depth"] == d] for d in range(1, 5)}
    for d in range(1, 4):
        for parent in by_depth[d]:
            key = tuple(parent[c] for c in path[:d])
            kids = [r["revenue"] for r in by_depth[d + 1] if tuple(r[c] for c in path[:d]) == key]
            assert sum(kids) == parent["revenue"]


def test_results_do_not_depend_on_input_partitioning(spark, small_dir):
    raw = read_table(spark, small_dir, "raw_transactions")
    lb = read_table(spark, small_dir, "load_batches")
    a = table_fingerprint(prepare_facts(raw.repartition(3), lb))
    b = table_fingerprint(prepare_facts(raw.repartition(11, "customer_id"), lb))
    c = table_fingerprint(prepare_facts(raw.repartition(5), lb, per_batch=True))
    d = table_fingerprint(prepare_facts(raw.coalesce(1), lb, per_batch=True))
    assert a == b and c == d


def test_counts_partition_the_landed_lines(spark, small_dir):
    lines = read_table(spark, small_dir, "raw_transactions").count()
    prepared = wh.prepare_facts(spark, small_dir).count()
    rejected = wh.quarantine_rejected_lines(spark, small_dir).count()
    assert prepared + rejected == lines
    per_batch = wh.batch_arrival_quality(spark, small_dir).agg(F.sum("lines"), F.sum("rejected")).first()
    assert per_batch[0] == lines


def test_plans_have_no_python_udfs(spark, small_dir):
    jobs = [wh.prepare_facts, ex.notebook_clean_transactions, ex.notebook_rfm_segments, ms.kpi_overview,
            ms.role_filtered_kpis, qa.profile_text_columns, wh.warehouse_integrity_report]
    for job in jobs:
        out = io.StringIO()
        with contextlib.redirect_stdout(out):
            job(spark, small_dir).explain()
        plan = out.getvalue()
        assert "Physical Plan" in plan
        assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
