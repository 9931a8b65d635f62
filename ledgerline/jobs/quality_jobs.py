"""Data-quality jobs over the landed lines: profiles, value counts, duplicates, mappings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas
from ..functions import categories as cat
from ..functions import parsing as P
from ..operators import profiling
from ..operators.fingerprint import row_digest
from ..sources.tables import read_table
from .warehouse_jobs import prepare_facts

AUDITED_COLUMNS = ["product_name", "payment_method", "transaction_status"]


def column_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.column_summary(read_table(spark, data_dir, "raw_transactions"))


def profile_text_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.text_profile(read_table(spark, data_dir, "raw_transactions"))


def profile_numeric_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    f = prepare_facts(spark, data_dir).withColumn("amount", F.col("quantity") * F.col("price"))
    return profiling.numeric_profile(f, ["quantity", "price", "amount"])


def raw_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.value_counts(read_table(spark, data_dir, "raw_transactions"), AUDITED_COLUMNS)


def mapped_values(column: str, raw) -> tuple:
    """(warehouse value, exploration value) of one raw spelling of ``column``."""
    if column == "product_name":
        return (cat.classify_product(raw),
                cat.classify_product(P.tokens_to_null(raw), cat.NOTEBOOK_PRODUCT_RULES))
    if column == "payment_method":
        return (cat.standardize_payment(raw),
                cat.capitalize_first(cat.squeeze_lower(P.tokens_to_null(raw))))
    return cat.standardize_status(raw), cat.standardize_status(P.tokens_to_null(raw))


def category_mapping_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw spelling with its line count and its value under both rule sets."""
    counts = profiling.value_counts(read_table(spark, data_dir, "raw_transactions"), AUDITED_COLUMNS)
    raw = F.col("raw_value")
    wh = F.when(F.lit(False), F.lit(None).cast("string"))
    nbk = F.when(F.lit(False), F.lit(None).cast("string"))
    for c in AUDITED_COLUMNS:
        w, n = mapped_values(c, raw)
        wh = wh.when(F.col("column_name") == c, w)
        nbk = nbk.when(F.col("column_name") == c, n)
    return counts.select("column_name", "raw_value", "lines", wh.alias("warehouse_value"),
                         nbk.alias("notebook_value"))


def exact_duplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines, distinct data-column combinations and duplicates per batch and overall.

    Lines are grouped by a digest of all 16 data columns, which treats NULLs as equal and
    compares text exactly, so that only the digests are shuffled.
    """
    raw = read_table(spark, data_dir, "raw_transactions")
    groups = raw.groupBy("batch_id", row_digest(*schemas.TX_DATA_COLUMNS).alias("line")).agg(F.count(F.lit(1)).alias("n"))
    per_batch = groups.groupBy("batch_id").agg(
        F.sum("n").cast("long").alias("lines"), F.count(F.lit(1)).cast("long").alias("distinct_lines"))
    overall = (groups.groupBy("line").agg(F.sum("n").alias("n"))
               .agg(F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("lines"),
                    F.count(F.lit(1)).cast("long").alias("distinct_lines"))
               .select(F.lit(None).cast("long").alias("batch_id"), "lines", "distinct_lines"))
    both = per_batch.select(F.col("batch_id").cast("long"), "lines", "distinct_lines").unionByName(overall)
    return both.withColumn("duplicates", F.col("lines") - F.col("distinct_lines"))


def price_histogram(spark: SparkSession, data_dir: str, bins: int = 20) -> DataFrame:
    """Equal-width histogram of the prepared unit price, for spotting price outliers and typos."""
    return profiling.histogram(prepare_facts(spark, data_dir), "price", bins)


def measure_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairwise correlation of prepared quantity, price and line amount."""
    f = prepare_facts(spark, data_dir).withColumn("amount", F.col("quantity") * F.col("price"))
    return profiling.correlations(f, ["quantity", "price", "amount"])
