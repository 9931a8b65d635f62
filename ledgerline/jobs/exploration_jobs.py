"""Exploration jobs over the cleaned analysis table, and the load-file preparation."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..plans import notebook as nb
from ..plans.loadprep import delta_scenario, split_batches
from ..session import completed_write, input_key, work_root
from ..sources import files
from ..sources.tables import read_table


def analysis_store(spark: SparkSession, data_dir: str) -> str:
    """Folder of this input's analysis outputs (cleaned table, RFM, exports)."""
    key = input_key(spark, data_dir, "raw_transactions", "load_batches")
    return f"{work_root(spark)}/analysis/{key}"


def cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned analysis table, built once per input and read back from the store.

    Building it also reports the exact duplicates dropped and exports the dated rows as a
    headed CSV folder, as the exploration hand-off to the warehouse team.
    """
    store = analysis_store(spark, data_dir)
    table = f"{store}/clean_transactions"
    if not completed_write(spark, table):
        raw, lb = read_table(spark, data_dir, "raw_transactions"), read_table(spark, data_dir, "load_batches")
        report = nb.exact_duplicates_dropped(nb.parse_lines(raw, lb)).first().asDict()
        clean = nb.clean_transactions(raw, lb)
        clean.write.mode("overwrite").parquet(table)
        stored = spark.read.parquet(table)
        files.write_csv(stored.where(F.col("transaction_date").isNotNull()), f"{store}/exports/clean_transactions_csv")
        spark.createDataFrame([(json.dumps(report),)], "report string").coalesce(1) \
            .write.mode("overwrite").text(f"{store}/reports/exact_duplicates")
    return spark.read.parquet(table)


def notebook_clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaned(spark, data_dir)


def rfm_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """RFM per customer, built once per input and exported as a headed CSV folder."""
    store = analysis_store(spark, data_dir)
    table = f"{store}/rfm_segments"
    if not completed_write(spark, table):
        nb.rfm_table(cleaned(spark, data_dir)).write.mode("overwrite").parquet(table)
        files.write_csv(spark.read.parquet(table), f"{store}/exports/customer_rfm_csv")
    return spark.read.parquet(table)


def notebook_rfm_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return rfm_segments(spark, data_dir)


def notebook_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    from ..plans.measures import cohort_retention
    return cohort_retention(cleaned(spark, data_dir))


def notebook_monthly_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return nb.monthly_kpis(cleaned(spark, data_dir))


def amount_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return nb.amount_box_stats(cleaned(spark, data_dir))


def daily_revenue_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    return nb.daily_revenue_rolling(cleaned(spark, data_dir))


def product_totals_long(spark: SparkSession, data_dir: str) -> DataFrame:
    return nb.product_totals_long(cleaned(spark, data_dir))


def _enriched(spark, data_dir):
    return nb.enrich_branches(cleaned(spark, data_dir), read_table(spark, data_dir, "product_branches"),
                              read_table(spark, data_dir, "branches"))


def geo_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return nb.geo_revenue(_enriched(spark, data_dir))


def sales_hierarchy_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return nb.sales_hierarchy_rollup(_enriched(spark, data_dir))


def weekday_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return nb.weekday_revenue(cleaned(spark, data_dir))


def price_band_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return nb.price_band_mix(cleaned(spark, data_dir))


def amount_tier_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return nb.tier_edges_table(cleaned(spark, data_dir))


def approx_amount_tier_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return nb.tier_edges_table(cleaned(spark, data_dir), approximate=True)


def top_customers_per_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    return nb.top_customers_per_segment(rfm_segments(spark, data_dir))


def rfm_code_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return nb.rfm_code_distribution(rfm_segments(spark, data_dir))


def discount_margin_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    return nb.discount_margin_by_product(cleaned(spark, data_dir))


def export_cleaned_to_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace a relational table with the cleaned table (months as text); returns it read back."""
    from ..sources import database
    store = analysis_store(spark, data_dir)
    table = nb.with_months(cleaned(spark, data_dir))
    url = database.embedded_url(f"{store}/database")
    database.replace_table(table, url, "cleaned_transactions")
    return database.read_table(spark, url, "cleaned_transactions")


def loadprep_split_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initial and delta load files, built once per input and written as headed CSV folders."""
    key = input_key(spark, data_dir, "raw_transactions", "branches")
    out = f"{work_root(spark)}/loadprep/{key}"
    table = f"{out}/lines"
    if not completed_write(spark, table):
        split_batches(read_table(spark, data_dir, "raw_transactions"),
                      read_table(spark, data_dir, "branches")).write.mode("overwrite").parquet(table)
        lines = spark.read.parquet(table)
        for kind in ("initial", "delta"):
            files.write_csv(lines.where(F.col("load_file") == kind).drop("load_file"), f"{out}/{kind}_load_csv")
    return spark.read.parquet(table)


def delta_scenario_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """A delta load file for testing incremental loads, also written as a headed CSV folder."""
    rows = delta_scenario(loadprep_split_batches(spark, data_dir), read_table(spark, data_dir, "branches"))
    out = f"{work_root(spark)}/loadprep/{input_key(spark, data_dir, 'raw_transactions', 'branches')}/scenario"
    if not completed_write(spark, out):
        rows.write.mode("overwrite").parquet(out)
    rows = spark.read.parquet(out)
    if not completed_write(spark, f"{out}_csv"):
        files.write_csv(rows.drop("origin"), f"{out}_csv")
    return rows.drop("branch", "city")


def chart_data_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """All chart data of the exploration report in one long table."""
    return nb.chart_data(cleaned(spark, data_dir))
