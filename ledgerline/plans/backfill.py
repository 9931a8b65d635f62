"""Set-based backfill: load a whole history of batches into an empty warehouse in one pass.

Loading thousands of landed batches one after the other costs thousands of sequential
jobs. Every table the batch loader produces is a declarative function of all batches:

* facts: each batch prepared on its own, the first batch in load order wins per id;
* customer versions: a new version wherever a customer's tier differs from their previous
  snapshot line (absent batches change nothing), closed by the next version;
* products and branches: first appearance gives the key order, the latest batch the price,
  the first line the coordinates;
* keys: numbered in the order the batch loader would have given them (load sequence, then
  natural key), so a backfilled warehouse equals one loaded batch by batch.

The backfill writes the same layout as the batch loader (final dimension snapshots at the
last sequence number, facts and mart rows partitioned by the sequence that brought them,
one commit record per batch), so later batches load incrementally on top of it.
Windows here run per customer over snapshot appearances or per (customer, batch) keys,
both bounded by the number of batches, never over a customer's facts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .. import schemas
from ..operators.ranking import first_rows, global_row_number
from ..session import stored
from ..sources.tables import batch_order
from .customers import prepare_rfm_snapshot

GEO = ["region", "branch", "department", "city", "country"]


def _versions(rfm: DataFrame, order: DataFrame, prepared: DataFrame) -> DataFrame:
    """Every customer version, with its opening load sequence and carried location."""
    snap = prepare_rfm_snapshot(rfm).join(F.broadcast(order), "batch_id")
    w = Window.partitionBy("customer_id").orderBy("load_seq")
    opened = (snap.withColumn("_prev", F.lag("value_tier").over(w))
              .withColumn("_k", F.row_number().over(w))
              .where((F.col("_k") == 1) | ~F.col("value_tier").eqNullSafe(F.col("_prev"))))
    # Location at opening: the customer's latest prepared fact of that batch, else carried
    # forward column by column from the previous version.
    loc = (prepared.groupBy("customer_id", "load_seq")
           .agg(F.max_by(F.struct(*GEO), F.struct("transaction_date", "transaction_id")).alias("_g"))
           .select("customer_id", "load_seq", *[F.col("_g")[c].alias(f"_b_{c}") for c in GEO]))
    v = opened.join(loc, ["customer_id", "load_seq"], "left")
    carry = Window.partitionBy("customer_id").orderBy("load_seq").rowsBetween(Window.unboundedPreceding, 0)
    for c in GEO:
        v = v.withColumn(c, F.last(f"_b_{c}", ignorenulls=True).over(carry))
    nxt = F.lead("load_ts").over(Window.partitionBy("customer_id").orderBy("load_seq"))
    return (v.withColumn("valid_to", nxt)
            .withColumn("is_current", F.col("valid_to").isNull())
            .withColumnRenamed("load_ts", "valid_from")
            .withColumnRenamed("load_seq", "open_seq"))


def apply_rfm_snapshots(old: DataFrame, rfm: DataFrame, order: DataFrame) -> DataFrame:
    """The customer dimension after the RFM snapshots of several batches, as if applied one by one in load order.

    ``order`` has the load_ts and load_seq of each batch. Without facts, new versions keep the
    location of the customer's current version.
    """
    snap = prepare_rfm_snapshot(rfm).join(F.broadcast(order.select("batch_id", "load_ts", "load_seq")), "batch_id")
    current = old.where("is_current").select("customer_id", "value_tier", *GEO, F.lit(0).cast("long").alias("load_seq"))
    own = Window.partitionBy("customer_id").orderBy("load_seq")
    opened = (snap.unionByName(current, allowMissingColumns=True)
              .select("*", F.row_number().over(own).alias("_k"), F.lag("value_tier").over(own).alias("_prev"),
                      *[F.first(c).over(own).alias(f"_c_{c}") for c in GEO])
              .where((F.col("load_seq") > 0) & ((F.col("_k") == 1) | ~F.col("value_tier").eqNullSafe(F.col("_prev"))))
              .withColumn("valid_to", F.lead("load_ts").over(own)))
    opened = global_row_number(opened, ["load_seq", "customer_id"], "_n")
    largest = old.agg(F.coalesce(F.max("customer_sk"), F.lit(0)).alias("sk")).select("sk").scalar()
    changed = {"customer_sk": (largest + F.col("_n")).cast("long"), "valid_from": F.col("load_ts"), "is_current": F.col("valid_to").isNull(),
               "opened_batch_id": F.col("batch_id"), **{c: F.col(f"_c_{c}") for c in GEO}}
    ends = opened.groupBy("customer_id").agg(F.min("load_ts").alias("_end"))
    closing = F.col("is_current") & F.col("_end").isNotNull()
    closed = old.join(ends, "customer_id", "left").withColumns(
        {"valid_to": F.when(closing, F.col("_end")).otherwise(F.col("valid_to")), "is_current": F.col("is_current") & ~closing})
    columns = schemas.DIM_CUSTOMER.names
    return closed.select(*columns).unionByName(opened.select(*[changed.get(c, F.col(c)).alias(c) for c in columns]))


def backfill_dimensions(prepared: DataFrame, rfm: DataFrame, load_batches: DataFrame) -> dict[str, DataFrame]:
    """The final dimension tables for every batch of the manifest.

    ``prepared`` has each batch's prepared facts with their lineage; it is read several times.
    """
    order = batch_order(load_batches).select("batch_id", "load_ts", "load_seq")
    versions = _versions(rfm, order, prepared)
    versions = global_row_number(versions, ["open_seq", "customer_id"], "customer_sk")
    dim_customer = versions.select(
        *[F.col(f.name) if f.name not in ("opened_batch_id",) else F.col("batch_id").alias("opened_batch_id")
          for f in schemas.DIM_CUSTOMER.fields])

    # Products: keys in order of first appearance, price from the latest batch with the product.
    per_batch_price = prepared.groupBy("product_name", "load_seq").agg(
        F.round(F.avg("price"), 2).cast(schemas.PRICE).alias("base_price"))
    first_last = per_batch_price.groupBy("product_name").agg(
        F.min("load_seq").alias("_first"), F.max_by("base_price", "load_seq").alias("base_price"))
    dim_product = (first_last.withColumn("product_id", F.row_number().over(
        Window.orderBy("_first", "product_name")).cast("long"))
        .select(*[f.name for f in schemas.DIM_PRODUCT.fields]))

    # Branches: one row per six-part spelling, first (batch, line) gives coordinates and key order.
    key = schemas.BRANCH_KEY
    seen = (prepared.where(F.col("branch").isNotNull())
            .select(*key, "lat", "lon", (F.col("load_seq") * F.lit(1 << 40) + F.col("line_no")).alias("_pos")))
    firsts = first_rows(seen, key, "_pos")
    firsts = firsts.withColumn("_seq", F.floor(F.col("_pos") / F.lit(1 << 40)))
    dim_branch = (global_row_number(firsts, ["_seq", *[F.col(c).asc_nulls_first() for c in key]], "branch_id")
                  .select(*[f.name for f in schemas.DIM_BRANCH.fields]))
    return {"dim_customer": dim_customer, "dim_product": dim_product, "dim_branch": dim_branch}


def first_arrivals(prepared: DataFrame) -> DataFrame:
    """Prepared rows without those whose transaction id an earlier batch has brought.

    Only ids are shuffled to find these repeats. They are stored, so that Spark knows how few they
    are and leaves the rows where they are.
    """
    arrival = F.row_number().over(Window.partitionBy("transaction_id").orderBy("load_seq"))
    repeats = prepared.select("transaction_id", "load_seq", arrival.alias("_n")).where("_n > 1").drop("_n")
    return prepared.join(stored(repeats, "repeats"), ["transaction_id", "load_seq"], "left_anti")


def backfill_facts(prepared: DataFrame, load_batches: DataFrame, dim_customer: DataFrame, dim_product: DataFrame,
                   dim_branch: DataFrame) -> DataFrame:
    """The facts of every batch, with keys from the dimensions: the first batch to bring an id wins.

    Each fact gets the customer version current right after its batch. Give the dimensions as
    stored tables: Spark then knows their size, and the facts stay where they are if it is small.
    """
    key = schemas.BRANCH_KEY
    opened = batch_order(load_batches).select(F.col("batch_id").alias("opened_batch_id"), "load_seq")
    versions = dim_customer.join(F.broadcast(opened), "opened_batch_id")
    first = first_arrivals(prepared)
    keys = first.select("customer_id", "load_seq").distinct()
    marks = (keys.withColumn("_kind", F.lit(1))
             .unionByName(versions.select("customer_id", "load_seq", F.lit(0).alias("_kind"), "customer_sk", "valid_from"),
                          allowMissingColumns=True))
    upto = Window.partitionBy("customer_id").orderBy("load_seq", "_kind").rowsBetween(Window.unboundedPreceding, 0)
    current_at = (marks.withColumn("_sk", F.last("customer_sk", ignorenulls=True).over(upto))
                  .withColumn("_vf", F.last("valid_from", ignorenulls=True).over(upto))
                  .where(F.col("_kind") == 1)
                  .select("customer_id", "load_seq", F.col("_sk").alias("customer_sk"),
                          F.col("_vf").alias("customer_valid_from")))
    has_branch = F.lit(True)
    for c in key:
        has_branch = has_branch & F.col(c).isNotNull()
    return (first.join(current_at, ["customer_id", "load_seq"], "left")
            .join(F.broadcast(dim_product.select("product_id", "product_name")), "product_name", "left")
            .join(dim_branch.select("branch_id", *key), key, "left")
            .withColumn("has_branch", has_branch)
            .withColumn("branch_id", F.when(F.col("has_branch"), F.col("branch_id")))
            .withColumnRenamed("batch_id", "first_batch_id"))
