"""Business-measure jobs over the loaded mart."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..plans import affinity, customer_flows
from ..plans import measures as M
from ..plans.warehouse import loaded_warehouse
from ..sources.tables import read_table


def _mart(spark: SparkSession, data_dir: str):
    wh = loaded_warehouse(spark, data_dir)
    return wh.table("mart", "fact_sales"), wh.table("core", "dim_customer")


def validation_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.validation_kpis(*_mart(spark, data_dir))


def kpi_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.kpi_overview(_mart(spark, data_dir)[0])


def revenue_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.revenue_by_product(_mart(spark, data_dir)[0])


def qoq_revenue_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.qoq_revenue_growth(_mart(spark, data_dir)[0])


def quarterly_revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each quarter's change in revenue by customers won, returned, growing, shrinking and lost."""
    return customer_flows.revenue_bridge(_mart(spark, data_dir)[0])


def segment_flow_by_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers' moves between RFM segments from quarter to quarter, up to the latest load."""
    wh = loaded_warehouse(spark, data_dir)
    latest = wh.commits().agg({"load_ts": "max"}).first()[0]
    return customer_flows.segment_flow(wh.table("core", "fact_transactions"), latest)


def segment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.segment_summary(*_mart(spark, data_dir))


def inactivity_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.inactivity_kpis(_mart(spark, data_dir)[1])


def activity_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.activity_funnel(spark, _mart(spark, data_dir)[1])


def customer_action_list(spark: SparkSession, data_dir: str, segments=("At Risk", "Sleeping"),
                         n: int = 50) -> DataFrame:
    return M.customer_action_list(_mart(spark, data_dir)[1], segments, n)


def geo_category_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.geo_category_sales(_mart(spark, data_dir)[0])


def management_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.management_drilldown(_mart(spark, data_dir)[0])


def sliced_kpis(spark: SparkSession, data_dir: str, products=("Laptop", "Tablet"), segments=("At Risk",),
                regions=()) -> DataFrame:
    return M.sliced_kpis(*_mart(spark, data_dir), products=products, segments=segments, regions=regions)


def role_filtered_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.role_filtered_kpis(*_mart(spark, data_dir), read_table(spark, data_dir, "dashboard_users"))


def reconcile_reported_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.reconcile_reported_measures(*_mart(spark, data_dir), read_table(spark, data_dir, "reported_measures"))


def monthly_branch_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.monthly_branch_revenue(_mart(spark, data_dir)[0])


def approx_monthly_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.approx_monthly_customers(_mart(spark, data_dir)[0])


def at_risk_customers_current(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.at_risk_customers_current(*_mart(spark, data_dir))


def mart_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.cohort_retention(_mart(spark, data_dir)[0])


def payment_method_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.payment_method_mix(_mart(spark, data_dir)[0])


def monthly_product_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.monthly_product_revenue(_mart(spark, data_dir)[0])


def rfm_snapshot_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered RFM segments (current customer versions) against segments recomputed from facts."""
    from .warehouse_jobs import rfm_from_core_facts
    dim = _mart(spark, data_dir)[1].where("is_current")
    return M.segment_agreement(dim, rfm_from_core_facts(spark, data_dir))


def product_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which products the same customers buy, with support and lift of each pair."""
    return affinity.product_affinity(_mart(spark, data_dir)[0])
