"""Customer RFM snapshots and the customer dimension's history queries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import schemas
from ..functions import parsing as P
from ..operators.ranking import first_rows

SNAPSHOT_COLUMNS = ["batch_id", "customer_id", "recency", "frequency", "monetary", "r_score",
                    "f_score", "m_score", "rfm_score", "segment", "value_tier"]


def prepare_rfm_snapshot(rfm_lines: DataFrame) -> DataFrame:
    """One typed row per (batch, trimmed customer id), from the lowest line number.

    Text is trimmed and empty text is NULL; counts and scores parse as whole numbers;
    monetary keeps only digits, '.' and '-' before parsing.
    """
    lines = rfm_lines.withColumn("_cid", P.blank_to_null("customer_id")).where(F.col("_cid").isNotNull())
    first = first_rows(lines, ["batch_id", "_cid"], "line_no")
    return first.select(
        F.col("batch_id").cast("long").alias("batch_id"),
        F.col("_cid").alias("customer_id"),
        *[P.parse_whole_number(P.blank_to_null(c)).alias(c)
          for c in ["recency", "frequency"]],
        P.parse_money(P.blank_to_null("monetary"), 15, 4).alias("monetary"),
        *[P.parse_whole_number(P.blank_to_null(c)).alias(c)
          for c in ["r_score", "f_score", "m_score", "rfm_score"]],
        P.blank_to_null("segment").alias("segment"),
        P.blank_to_null("value_tier").alias("value_tier"),
        F.col("line_no").alias("line_no"))


def latest_location(facts: DataFrame) -> DataFrame:
    """One home location per customer: their prepared row with the latest date.

    Ties go to the greatest transaction id. ``max_by`` combines map-side, so a customer
    with a large share of all rows does not gather them in one task.
    """
    geo = ["region", "branch", "department", "city", "country"]
    best = (facts.groupBy("customer_id")
            .agg(F.max_by(F.struct(*geo), F.struct("transaction_date", "transaction_id")).alias("_g")))
    return best.select("customer_id", *[F.col("_g")[c].alias(c) for c in geo])


def version_history(dim: DataFrame) -> DataFrame:
    """Per customer: version count, tier changes, first and current opening, current tier."""
    return (dim.groupBy("customer_id")
            .agg(F.count(F.lit(1)).alias("versions"),
                 F.min("valid_from").alias("first_valid_from"),
                 F.max(F.when(F.col("is_current"), F.col("valid_from"))).alias("current_valid_from"),
                 F.max_by(F.col("value_tier"), F.when(F.col("is_current"), F.col("valid_from")))
                 .alias("current_tier"))
            .select("customer_id", "versions", (F.col("versions") - 1).alias("tier_changes"),
                    "first_valid_from", "current_valid_from", "current_tier"))


def tier_migrations(dim: DataFrame) -> DataFrame:
    """Moves between value tiers at each load: earlier version's tier -> this version's tier.

    The previous version is found with a window per customer; versions per customer are
    bounded by the number of loads.
    """
    from pyspark.sql import Window
    w = Window.partitionBy("customer_id").orderBy("valid_from")
    moves = dim.withColumn("from_tier", F.lag("value_tier").over(w)).withColumnRenamed("value_tier", "to_tier")
    return (moves.groupBy("valid_from", "from_tier", "to_tier")
            .agg(F.count(F.lit(1)).alias("customers")))


def as_of_versions(facts: DataFrame, dim: DataFrame) -> DataFrame:
    """Link each fact to the customer version valid at its transaction time.

    valid_from <= transaction_date < valid_to (open end allowed); the earliest version also
    covers all earlier times. The join is an equi-join on customer id with a range
    residual; versions per customer are bounded by the number of loads.
    """
    from pyspark.sql import Window
    w = Window.partitionBy("customer_id").orderBy("valid_from")
    v = (dim.withColumn("_rank", F.row_number().over(w))
         .select(F.col("customer_id").alias("_vcid"),
                 F.when(F.col("_rank") == 1, F.lit(None)).otherwise(F.col("valid_from")).alias("_lo"),
                 "valid_to", F.col("valid_from").alias("version_valid_from"),
                 F.col("segment").alias("segment_at_sale"),
                 F.col("value_tier").alias("value_tier_at_sale")))
    cond = ((facts["customer_id"] == v["_vcid"])
            & (v["_lo"].isNull() | (v["_lo"] <= facts["transaction_date"]))
            & (v["valid_to"].isNull() | (facts["transaction_date"] < v["valid_to"])))
    j = facts.select("transaction_id", "customer_id", "transaction_date").join(v, cond, "left")
    return j.select("transaction_id", "customer_id", "version_valid_from", "segment_at_sale",
                    "value_tier_at_sale")
