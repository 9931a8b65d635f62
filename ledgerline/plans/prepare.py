"""Warehouse rule set: landed transaction lines -> one typed fact row per transaction id.

Rules, in order:

1. Trim transaction id, customer id and date text; keep lines where all three are
   non-empty and the date is a real ``yyyy-MM-dd`` or ``yyyy-MM-dd HH:mm:ss``.
2. Keep the first kept line of each trimmed transaction id (case kept), in load order
   (batch load time, batch id, line number).
3. Canonical product from the name prefix; quantity and price keep only digits, '.' and
   '-', and values of zero or less are NULL.
4. Missing quantity is 1; missing price is the exact median of the product's prices over
   the kept rows, else 0, rounded half-up to cents.
5. Status and payment spellings are standardised; geography is trimmed.

``per_batch=True`` applies the rules to each batch on its own (dedup and medians inside
the batch), which is what an incremental load of that batch sees.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import schemas
from ..functions import categories as cat
from ..functions import parsing as P
from ..operators.quantiles import group_medians
from ..operators.ranking import first_rows, line_position
from ..sources.tables import with_load_order

FACT_COLUMNS = [f.name for f in schemas.PREPARED_FACTS.fields]


def conform_lines(raw: DataFrame) -> DataFrame:
    """Landed lines in the declared stage layout (text columns, decimal coordinates)."""
    return raw.select(*[F.col(f.name).cast(f.dataType).alias(f.name)
                        for f in schemas.STAGE_RAW_TRANSACTIONS.fields])


def keep_rule(lines: DataFrame) -> DataFrame:
    """Add the trimmed keys, the parsed date and ``keep`` (rule 1) to each line."""
    return (lines
            .withColumn("_tid", F.trim("transaction_id"))
            .withColumn("_cid", F.trim("customer_id"))
            .withColumn("_ts", P.parse_landed_timestamp(F.trim("transaction_date")))
            .withColumn("keep", F.coalesce((F.col("_tid") != "") & (F.col("_cid") != "")
                                           & F.col("_ts").isNotNull(), F.lit(False))))


def rejection_reason(lines_with_keep: DataFrame) -> DataFrame:
    """The first rule a line fails: missing_id, missing_customer or bad_date (else NULL)."""
    return lines_with_keep.withColumn(
        "reason",
        F.when(F.coalesce(F.col("_tid"), F.lit("")) == "", "missing_id")
        .when(F.coalesce(F.col("_cid"), F.lit("")) == "", "missing_customer")
        .when(F.col("_ts").isNull(), "bad_date"))


def standardise(kept: DataFrame) -> DataFrame:
    """Rule 3 and 5 on deduplicated lines (before price imputation)."""
    return kept.select(
        "batch_id", "line_no", "load_seq",
        F.col("_tid").alias("transaction_id"),
        F.col("_ts").alias("transaction_date"),
        F.col("_cid").alias("customer_id"),
        cat.classify_product("product_name").alias("product_name"),
        P.positive_or_null(P.parse_money("quantity", 10, 2)).alias("quantity"),
        P.positive_or_null(P.parse_money("price", 12, 2)).alias("price"),
        cat.standardize_payment("payment_method").alias("payment_method"),
        cat.standardize_status("transaction_status").alias("transaction_status"),
        *[F.trim(c).alias(c) for c in schemas.GEO_COLUMNS],
        "lat", "lon")


def prepared_before_imputation(raw: DataFrame, load_batches: DataFrame,
                               per_batch: bool = False) -> DataFrame:
    """Rules 1-3: one standardised row per transaction id, prices not yet imputed."""
    lines = keep_rule(with_load_order(conform_lines(raw), load_batches))
    # Standardise before deduplicating: the typed row is narrower than the landed text, so
    # the shuffle that finds each id's first line moves less data.
    std = standardise(lines.where("keep"))
    if per_batch:
        return first_rows(std, ["batch_id", "transaction_id"], "line_no")
    first = first_rows(std.withColumn("_pos", line_position()), ["transaction_id"], "_pos")
    return first.drop("_pos")


def impute(facts: DataFrame, per_batch: bool = False) -> DataFrame:
    """Rule 4: fill quantity with 1 and price with the product median, else 0."""
    by = ["batch_id", "product_name"] if per_batch else ["product_name"]
    # One row per (batch,) canonical product: bounded by the product rules times batches.
    med = group_medians(facts, "price", by, "median_price").select(*by, "median_price")
    med = facts.sparkSession.createDataFrame(med.collect(), med.schema)
    return (facts.join(F.broadcast(med), by, "left")
            .withColumn("quantity", F.coalesce("quantity", F.lit(1).cast(schemas.QTY)))
            .withColumn("price", F.coalesce(
                "price", F.round("median_price", 2).cast(schemas.PRICE),
                F.lit(0).cast(schemas.PRICE)))
            .drop("median_price"))


def prepare_facts(raw: DataFrame, load_batches: DataFrame, per_batch: bool = False,
                  keep_lineage: bool = False) -> DataFrame:
    """Prepared facts. ``keep_lineage`` also keeps batch_id, line_no and load_seq."""
    return finish(prepared_before_imputation(raw, load_batches, per_batch), per_batch, keep_lineage)


def finish(before_imputation: DataFrame, per_batch: bool = False, keep_lineage: bool = False) -> DataFrame:
    """Rule 4 and the output columns, from deduplicated rows (which callers may persist,
    since the medians and the main projection both read them)."""
    out = impute(before_imputation, per_batch)
    cols = FACT_COLUMNS + (["batch_id", "line_no", "load_seq"] if keep_lineage else [])
    return out.select(*cols)
