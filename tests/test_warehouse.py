"""The batch-at-a-time warehouse on a small made-up landing: rules, history, replay, restart."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerline.jobs.warehouse_jobs import RELOAD_TABLES, integrity_checks, quarantine
from ledgerline.operators.fingerprint import table_fingerprint
from ledgerline.plans.backfill import backfill_facts, first_arrivals
from ledgerline.plans.prepare import prepare_facts
from ledgerline.plans.warehouse import IntegrityError, Warehouse, loaded_warehouse

from landed import batches, rfm, tx, write_tables

# Made-up landed lines: duplicates, a refund, a bad date, a blank id, missing quantity and price.
TX_ROWS = [
    tx(1, 1, "T1", "2024-01-05", "C1", "Laptop", "1", "1000.00"),
    tx(1, 2, "T2", "2024-02-01", "C2", "earbuds", "2", "$-20.00", payment="cash", status="complete"),
    tx(1, 3, "T1", "2024-01-06", "C1", "Tablet", "1", "5.00"),
    tx(1, 4, "T3", "2024-02-30", "C1", "Laptop", "1", "10.00"),
    tx(1, 5, " ", "2024-02-01", "C1", "Laptop", "1", "10.00"),
    tx(1, 6, "T4", " 2024-03-01", "C1", "lap", "", "10.00", branch=None),
    tx(1, 7, "T5", "2024-03-02 10:00:00", "C3", "Laptop", "1", ""),
    tx(2, 1, "T1", "2024-01-05", "C1", "Laptop", "1", "1000.00"),
    tx(2, 2, "T6", "2024-07-15", "C2", "Tablet", "1", "300", payment="pay pal"),
    tx(2, 3, "T7", "2024-07-16", "C9", "Tablet", "1", "300"),
]
RFM_ROWS = [
    rfm(1, 1, "C1", "Low"), rfm(1, 2, "C2", "High", "Champions"), rfm(1, 3, "C3", None),
    rfm(1, 4, "C2 ", "Low"),                      # a second line of C2: the lowest line wins
    rfm(2, 1, "C1", "Medium"), rfm(2, 2, "C2", "High", "Sleeping"), rfm(2, 3, "C3", " "),
]


@pytest.fixture(scope="module")
def landing(spark, tmp_path_factory):
    full = str(tmp_path_factory.mktemp("full"))
    write_tables(spark, full, TX_ROWS, RFM_ROWS, batches(2))
    part = str(tmp_path_factory.mktemp("part"))
    write_tables(spark, part, TX_ROWS, RFM_ROWS, batches(1))
    return full, part


@pytest.fixture(scope="module")
def loaded(spark, landing, tmp_path_factory):
    wh = Warehouse(spark, str(tmp_path_factory.mktemp("wh")))
    wh.load(landing[0])
    return wh


def test_first_batch_wins_and_imputation(loaded):
    facts = {r["transaction_id"]: r for r in loaded.table("core", "fact_transactions").collect()}
    assert set(facts) == {"T1", "T2", "T4", "T5", "T6", "T7"}
    assert facts["T1"]["first_batch_id"] == 1 and facts["T1"]["price"] == Decimal("1000.00")
    assert facts["T2"]["product_name"] == "Other" and facts["T2"]["price"] == Decimal("0.00")
    assert facts["T2"]["payment_method"] == "Cash" and facts["T2"]["transaction_status"] == "Completed"
    assert facts["T4"]["quantity"] == Decimal("1.00") and not facts["T4"]["has_branch"]
    assert facts["T5"]["price"] == Decimal("505.00")  # median of 1000.00 and 10.00 in batch 1
    assert facts["T6"]["payment_method"] == "PayPal"
    assert facts["T7"]["customer_valid_from"] is None


def test_type2_history(loaded):
    dim = loaded.table("core", "dim_customer").collect()
    by = {}
    for r in dim:
        by.setdefault(r["customer_id"], []).append(r)
    assert {k: len(v) for k, v in by.items()} == {"C1": 2, "C2": 1, "C3": 1}
    c1 = sorted(by["C1"], key=lambda r: r["valid_from"])
    assert c1[0]["valid_to"] == c1[1]["valid_from"] == dt.datetime(2024, 8, 1, 2, 0)
    assert not c1[0]["is_current"] and c1[1]["is_current"] and c1[1]["value_tier"] == "Medium"
    assert by["C2"][0]["value_tier"] == "High" and by["C2"][0]["segment"] == "Champions"
    assert len({r["customer_sk"] for r in dim}) == len(dim)
    facts = {r["transaction_id"]: r for r in loaded.table("core", "fact_transactions").collect()}
    assert facts["T6"]["customer_valid_from"] == dt.datetime(2024, 7, 1, 2, 0)


def test_report_and_mart(loaded):
    rep = {r["batch_id"]: r for r in loaded.commits().collect()}
    assert rep[1]["lines_read"] == 7 and rep[1]["facts_prepared"] == 4 and rep[1]["facts_inserted"] == 4
    assert rep[2]["facts_prepared"] == 3 and rep[2]["facts_inserted"] == 2
    assert rep[1]["versions_opened"] == 3 and rep[2]["versions_opened"] == 1
    sales = {r["transaction_id"] for r in loaded.table("mart", "fact_sales").collect()}
    assert sales == {"T1", "T2", "T4", "T5", "T6"}


def test_integrity_report_is_clean(loaded):
    rows = {r["check_name"]: r["violations"] for r in integrity_checks(
        loaded.table("core", "fact_transactions"), loaded.table("core", "dim_customer"),
        loaded.table("core", "dim_product"), loaded.table("core", "dim_branch"),
        loaded.table("mart", "fact_sales"), loaded.table("mart", "dim_date")).collect()}
    assert len(rows) == 9
    assert rows["fact_no_customer"] == 1 and rows["fact_no_branch"] == 1
    assert all(v == 0 for k, v in rows.items() if k not in ("fact_no_customer", "fact_no_branch"))


def test_reload_changes_nothing(loaded, landing):
    before = {t: table_fingerprint(loaded.table(*t)) for t in RELOAD_TABLES}
    loaded.load(landing[0])
    assert {t: table_fingerprint(loaded.table(*t)) for t in RELOAD_TABLES} == before
    assert loaded.commits().count() == 2


def test_restart_after_a_batch_gives_same_tables(spark, loaded, landing, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("restart"))
    Warehouse(spark, root).load(landing[1])          # stopped after batch 1
    resumed = Warehouse(spark, root)
    resumed.load(landing[0])                         # restarted with all batches
    for t in RELOAD_TABLES:
        assert table_fingerprint(resumed.table(*t)) == table_fingerprint(loaded.table(*t)), t


def test_quarantine_partitions_every_line(spark, landing):
    raw = spark.read.parquet(f"{landing[0]}/raw_transactions.parquet")
    lb = spark.read.parquet(f"{landing[0]}/load_batches.parquet")
    q = {(r["batch_id"], r["line_no"]): r["reason"] for r in quarantine(raw, lb).collect()}
    assert q == {(1, 3): "duplicate_id", (1, 4): "bad_date", (1, 5): "missing_id", (2, 1): "duplicate_id"}


def test_layers_are_recreated_empty_and_typed(spark, tmp_path_factory):
    from ledgerline import schemas
    wh = Warehouse(spark, str(tmp_path_factory.mktemp("layers")))
    first = wh.create_layers().collect()
    again = wh.create_layers().collect()
    assert len(first) == len(again) == 12
    cust = spark.table("core.dim_customer")
    assert cust.count() == 0
    assert [f.name for f in cust.schema.fields] == [f.name for f in schemas.DIM_CUSTOMER.fields]
    assert spark.table("mart.fact_sales").count() == 0 and spark.table("stage.raw_rfm").count() == 0


def test_backfill_equals_batch_by_batch(spark, loaded, landing, tmp_path_factory):
    bf = Warehouse(spark, str(tmp_path_factory.mktemp("backfill")))
    bf.load(landing[0], backfill=True)
    for t in RELOAD_TABLES:
        assert table_fingerprint(bf.table(*t)) == table_fingerprint(loaded.table(*t)), t
    assert bf.commits().drop("seq").orderBy("batch_id").collect() == \
        loaded.commits().drop("seq").orderBy("batch_id").collect()


def test_backfill_then_next_batch_incrementally(spark, tmp_path_factory):
    # Made-up third batch: a new customer, a tier change and a replayed id.
    tx3 = TX_ROWS + [tx(3, 1, "T8", "2024-08-20", "C4", "Laptop", "1", "900"),
                     tx(3, 2, "T6", "2024-07-15", "C2", "Tablet", "1", "300"),
                     tx(3, 3, "T9", "2024-08-21", "C2", "hea", "3", "$50.00", branch="New Branch")]
    rfm3 = RFM_ROWS + [rfm(3, 1, "C4", "Low"), rfm(3, 2, "C2", "Medium")]
    two, three = str(tmp_path_factory.mktemp("two")), str(tmp_path_factory.mktemp("three"))
    write_tables(spark, two, tx3, rfm3, batches(2))
    write_tables(spark, three, tx3, rfm3, batches(3))
    mixed = Warehouse(spark, str(tmp_path_factory.mktemp("mixed")))
    mixed.load(two, backfill=True)
    mixed = Warehouse(spark, mixed.root)
    mixed.load(three)
    straight = Warehouse(spark, str(tmp_path_factory.mktemp("straight")))
    straight.load(three)
    for t in RELOAD_TABLES:
        assert table_fingerprint(mixed.table(*t)) == table_fingerprint(straight.table(*t)), t
    assert mixed.commits().count() == 3


def test_batches_landing_in_a_session_are_added_and_changed_ones_refused(spark, tmp_path):
    from ledgerline.jobs.measure_jobs import kpi_overview
    data = str(tmp_path / "data")
    write_tables(spark, data, [r for r in TX_ROWS if r[0] == 1], [r for r in RFM_ROWS if r[0] == 1], batches(1))
    before = kpi_overview(spark, data).first()
    first = loaded_warehouse(spark, data)
    assert first.committed_seq() == 1
    write_tables(spark, data, TX_ROWS, RFM_ROWS, batches(2))
    assert kpi_overview(spark, data).first() != before
    second = loaded_warehouse(spark, data)
    assert second.root == first.root and second.committed_seq() == 2
    assert {r["transaction_id"]: r["first_batch_id"] for r in second.table("core", "fact_transactions").collect()} == {
        "T1": 1, "T2": 1, "T4": 1, "T5": 1, "T6": 2, "T7": 2}
    write_tables(spark, data, TX_ROWS[1:], RFM_ROWS, batches(2))
    with pytest.raises(IntegrityError, match="batches \\[1\\]"):
        loaded_warehouse(spark, data)


@pytest.mark.parametrize("method, message", [("_new_facts", "transaction ids"), ("_next_branches", "branches")])
def test_repeated_keys_stop_the_commit(spark, landing, tmp_path, monkeypatch, method, message):
    right = getattr(Warehouse, method)
    monkeypatch.setattr(Warehouse, method, lambda self, *a: right(self, *a).union(right(self, *a)))
    wh = Warehouse(spark, str(tmp_path / "wh"))
    with pytest.raises(IntegrityError, match=message):
        wh.load(landing[0])
    assert Warehouse(spark, wh.root).committed_seq() == 0


def test_mart_dimensions_are_published_in_the_catalog(spark, loaded, landing, tmp_path):
    older = Warehouse(spark, str(tmp_path / "older"))
    older.load(landing[1])
    for wh in (older, loaded):  # a later publication switches the tables
        wh.publish()
        assert spark.table("mart.dim_customer").count() == wh.table("core", "dim_customer").count()
    assert {r["product_name"] for r in spark.table("mart.dim_product").collect()} == {"Laptop", "Other", "Tablet"}
    assert spark.table("mart.dim_branch").count() == spark.table("mart.branch").count() > 0


def test_backfilled_facts_find_their_branch_without_a_shuffle(spark, tmp_path):
    write_tables(spark, str(tmp_path / "data"), [tx(1, 1, "T1", "2024-01-05", "C1", "Laptop", "1", "10")], [rfm(1, 1, "C1", "Low")], batches(1))
    wh = Warehouse(spark, str(tmp_path / "wh"))
    wh.load(str(tmp_path / "data"), backfill=True)
    raw, manifest = (spark.read.parquet(str(tmp_path / f"data/{name}.parquet")) for name in ("raw_transactions", "load_batches"))
    facts = backfill_facts(prepare_facts(raw, manifest, per_batch=True, keep_lineage=True), manifest,
                           *(wh.table("core", name) for name in ("dim_customer", "dim_product", "dim_branch")))
    joins = [line for line in facts._jdf.queryExecution().sparkPlan().toString().splitlines() if "Join [" in line and "department" in line]
    assert joins and all("BroadcastHashJoin" in line for line in joins)
    assert [(r["transaction_id"], r["first_batch_id"], r["branch_id"]) for r in facts.collect()] == [("T1", 1, 1)]


def test_repeated_ids_are_dropped_without_moving_the_rows(spark):
    rows = spark.createDataFrame([("T1", 1, "a"), ("T1", 2, "b"), ("T2", 2, "c"), ("T1", 4, "d")],
                                 "transaction_id string, load_seq long, product_name string")
    first = first_arrivals(rows)
    plan = first._jdf.queryExecution().sparkPlan().toString()
    assert "BroadcastHashJoin" in plan and "Window" not in plan
    assert sorted(map(tuple, first.collect())) == [("T1", 1, "a"), ("T2", 2, "c")]
