"""Reference SQL (DuckDB dialect) for the jobs whose result SQL can state, as their own test.

The ``.sql`` files in this folder are named for the query they state. Warehouse queries
select from ``warehouse_base.sql`` (a set-based statement of the loaded warehouse:
per-batch preparation, the Type 2 customer history as changes between consecutive
snapshots, first-batch-wins facts, first-seen branches and the mart); exploration queries
select from ``notebook_base.sql`` (the cleaned analysis table and its RFM scores). Tables
are read from views named after the landed tables. The view ``category_mapping`` holds what
``category_mapping_audit`` returns: the category of every raw spelling. Its rules are tested
by examples, so the SQL does not state them again.
"""

from __future__ import annotations

import os

_HERE = os.path.dirname(os.path.abspath(__file__))

WAREHOUSE_QUERIES = ["core_fact_transactions", "core_dim_customer_scd2", "mart_fact_sales", "core_dim_branch",
                     "kpi_overview", "segment_summary", "orphan_sales", "mart_dim_date",
                     "revenue_by_product", "monthly_branch_revenue", "payment_method_mix",
                     "monthly_product_revenue", "qoq_revenue_growth", "geo_category_sales",
                     "management_drilldown", "at_risk_customers_current", "mart_cohort_retention",
                     "sliced_kpis", "inactivity_kpis", "activity_funnel", "customer_action_list"]
NOTEBOOK_QUERIES = ["notebook_clean_transactions", "notebook_rfm_segments", "weekday_revenue",
                    "product_totals_long", "price_band_mix", "rfm_code_distribution", "top_customers_per_segment",
                    "notebook_monthly_kpis", "daily_revenue_rolling", "notebook_cohort_retention",
                    "amount_box_stats", "amount_tier_edges"]
# Queries stated over the prepared facts (``prepare_facts.sql`` as the ``prepared`` view).
PREPARED_QUERIES = ["profile_numeric_measures"]
STANDALONE_QUERIES = ["prepare_facts"]


def _read(name: str) -> str:
    with open(os.path.join(_HERE, name)) as fh:
        return fh.read().strip()


def sql_for(name: str) -> str:
    if name in WAREHOUSE_QUERIES:
        return _read("warehouse_base.sql") + "\n" + _read(f"{name}.sql")
    if name in NOTEBOOK_QUERIES:
        return _read("notebook_base.sql") + "\n" + _read(f"{name}.sql")
    if name in PREPARED_QUERIES:
        return "WITH prepared AS (\n" + _read("prepare_facts.sql") + "\n)\n" + _read(f"{name}.sql")
    return _read(f"{name}.sql")


def all_reference_sql() -> dict[str, str]:
    return {n: sql_for(n) for n in WAREHOUSE_QUERIES + NOTEBOOK_QUERIES + PREPARED_QUERIES + STANDALONE_QUERIES}
