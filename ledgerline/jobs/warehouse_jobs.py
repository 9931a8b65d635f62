"""Warehouse jobs: preparation, incremental loads, core and mart tables, integrity."""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .. import schemas
from ..operators.fingerprint import table_fingerprint
from ..plans import customers as cust
from ..plans import propensity
from ..plans.branches import branch_spellings
from ..plans.prepare import conform_lines, finish, keep_rule, prepared_before_imputation, rejection_reason
from ..plans.star_schema import open_star_schema, star_schema_report
from ..plans.star_schema import publish_star_schema as publish_star
from ..plans.warehouse import Warehouse, loaded_warehouse, warehouse_for
from ..plans.withdrawal import changed_facts, without_batch
from ..operators.quantiles import group_medians
from ..operators.ranking import first_rows, line_position
from ..session import stored, work_root
from ..sources.tables import batch_order, read_table, with_load_order


def _t(spark, d, name):
    return read_table(spark, d, name)


def prepare_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warehouse rule set over every landed line: one prepared fact per transaction id.

    The deduplicated rows are stored, since the median prices and the result both read them.
    """
    return finish(stored(_before_imputation(spark, data_dir), "prepared"))


def _before_imputation(spark: SparkSession, data_dir: str, per_batch: bool = False) -> DataFrame:
    """Prepared rows without imputed prices, for jobs that need no price."""
    return prepared_before_imputation(_t(spark, data_dir, "raw_transactions"), _t(spark, data_dir, "load_batches"), per_batch)


def warehouse_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every batch one at a time in load order and report per batch what it added.

    Runs in its own warehouse generation so every batch really goes through the batch
    loader (stage, dimensions, facts, mart, commit), resuming after the last commit.
    """
    wh = warehouse_for(spark, data_dir, fresh="batch-by-batch")
    wh.load(data_dir)
    return wh.commits().select("batch_id", "load_ts", "lines_read", "facts_prepared", "facts_inserted",
                               "versions_opened")


def parallel_batch_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Let two loaders load every batch into one empty warehouse at the same time.

    Both load the whole history set-based, so the number of jobs does not grow with that of
    batches; the first to finish counts, and the other finds nothing left to load. Reports per batch, from the tables they wrote, how often and in which order it was
    committed, and the facts and customer versions it brought.
    """
    wh = warehouse_for(spark, data_dir, fresh=f"two-loaders-{uuid.uuid4()}")
    with ThreadPoolExecutor(2) as loaders:
        for end in [loaders.submit(Warehouse(spark, wh.root).load, data_dir, backfill=True) for _ in range(2)]:
            end.result()

    def per_batch(layer: str, table: str, batch: str, name: str) -> DataFrame:
        return wh.table(layer, table).groupBy(F.col(batch).alias("batch_id")).agg(F.count(F.lit(1)).alias(name))
    commits = wh.commits().groupBy("batch_id").agg(F.min("seq").alias("load_position"), F.count(F.lit(1)).alias("commits"))
    return (_t(spark, data_dir, "load_batches").select(F.col("batch_id").cast("long"))
            .join(commits, "batch_id", "left")
            .join(per_batch("core", "fact_transactions", "first_batch_id", "facts"), "batch_id", "left")
            .join(per_batch("core", "dim_customer", "opened_batch_id", "versions"), "batch_id", "left")
            .fillna(0, ["commits", "facts", "versions"]))


def reset_warehouse_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recreate the stage, core and mart namespaces with empty typed tables (a new generation)."""
    wh = warehouse_for(spark, data_dir, fresh=f"reset-{uuid.uuid4()}")
    return wh.create_layers()


def stage_landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines staged per batch and file kind; staging a batch twice adds nothing."""
    wh, lb = warehouse_for(spark, data_dir, fresh="staging"), _t(spark, data_dir, "load_batches")
    ids = [int(rec["batch_id"]) for rec in lb.select("batch_id").collect()]
    wh.stage(data_dir, ids)
    counts = None
    for kind, table in (("transactions", "raw_transactions"), ("rfm", "raw_rfm")):
        c = (wh.staged(table, ids).groupBy("batch_id").agg(F.count(F.lit(1)).alias("lines_staged"))
             .select("batch_id", F.lit(kind).alias("kind"), "lines_staged"))
        counts = c if counts is None else counts.unionByName(c)
    kinds = (lb.select(F.col("batch_id").cast("long"), F.lit("transactions").alias("kind"))
             .unionByName(lb.select(F.col("batch_id").cast("long"), F.lit("rfm").alias("kind"))))
    return (kinds.join(counts, ["batch_id", "kind"], "left")
            .select("batch_id", "kind", F.coalesce("lines_staged", F.lit(0)).cast("long").alias("lines_staged")))


def core_dim_customer_scd2(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = loaded_warehouse(spark, data_dir)
    cols = ["customer_sk", "customer_id", "valid_from", "valid_to", "is_current", "value_tier", "recency",
            "frequency", "monetary", "r_score", "f_score", "m_score", "rfm_score", "segment", "region",
            "branch", "department", "city", "country"]
    return wh.table("core", "dim_customer").select(*cols)


def core_dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    return loaded_warehouse(spark, data_dir).table("core", "dim_product")


def core_dim_branch(spark: SparkSession, data_dir: str) -> DataFrame:
    return loaded_warehouse(spark, data_dir).table("core", "dim_branch")


FACT_COLUMNS = ["transaction_id", "first_batch_id", "transaction_date", "customer_id", "customer_valid_from",
                "product_name", "quantity", "price", "payment_method", "transaction_status", "region", "branch",
                "department", "city", "country", "lat", "lon", "has_branch"]


def core_fact_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return loaded_warehouse(spark, data_dir).table("core", "fact_transactions").select(*FACT_COLUMNS)


SALES_COLUMNS = ["transaction_id", "transaction_date", "customer_id", "customer_valid_from", "product_name",
                 "quantity", "price", "total_amount", "payment_method", "transaction_status", "region", "branch",
                 "department", "city", "country", "manager", "lat", "lon"]


def mart_fact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """The reporting fact; also publishes the mart's dimensions as catalog tables."""
    wh = loaded_warehouse(spark, data_dir)
    wh.publish()
    return wh.table("mart", "fact_sales").select(*SALES_COLUMNS)


def publish_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the six tables of the star schema and check them as a reader opens them."""
    return star_schema_report(open_star_schema(spark, publish_star(loaded_warehouse(spark, data_dir))))


def withdraw_load_batch(spark: SparkSession, data_dir: str, batch_id: int | None = None) -> DataFrame:
    """Take a batch (by default the second one loaded) out of a copy of the warehouse; the facts this changes."""
    before = loaded_warehouse(spark, data_dir)
    if batch_id is None:
        second = before.commits().where("seq = 2").first()
        if second is None:
            return changed_facts(before.table("core", "fact_transactions"), before.table("core", "fact_transactions"))
        batch_id = int(second["batch_id"])
    after = without_batch(spark, data_dir, batch_id)
    return changed_facts(before.table("core", "fact_transactions"), after.table("core", "fact_transactions"))


def mart_dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return loaded_warehouse(spark, data_dir).table("mart", "dim_date")


def orphan_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completed core sales kept out of the mart because the customer had no version at load."""
    f = loaded_warehouse(spark, data_dir).table("core", "fact_transactions")
    return (f.where((F.col("transaction_status") == "Completed") & F.col("customer_valid_from").isNull())
            .select("transaction_id", "customer_id", "first_batch_id",
                    F.round(F.col("quantity") * F.col("price"), 2).cast(schemas.AMOUNT).alias("amount")))


def branch_dimension_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Branches under several spellings, with the main one each should take."""
    wh = loaded_warehouse(spark, data_dir)
    return branch_spellings(wh.table("core", "dim_branch"), wh.table("core", "fact_transactions"))


def customer_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    return cust.latest_location(_before_imputation(spark, data_dir))


def facts_as_of_customer_version(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = loaded_warehouse(spark, data_dir)
    return cust.as_of_versions(wh.table("core", "fact_transactions"), wh.table("core", "dim_customer"))


def customer_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return cust.version_history(loaded_warehouse(spark, data_dir).table("core", "dim_customer"))


def tier_migrations(spark: SparkSession, data_dir: str) -> DataFrame:
    return cust.tier_migrations(loaded_warehouse(spark, data_dir).table("core", "dim_customer"))


def prepare_rfm_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    return cust.prepare_rfm_snapshot(_t(spark, data_dir, "rfm_snapshots")).select(*cust.SNAPSHOT_COLUMNS)


def overlapping_version_pairs(dim: DataFrame) -> DataFrame:
    """Per customer, the number of version pairs whose validity intervals overlap.

    A sweep over interval starts and ends per customer: each start overlaps every version
    still open at that time. Versions per customer are bounded by the number of loads, and
    no pair is ever materialised.
    """
    far = F.lit("9999-12-31 00:00:00").cast("timestamp_ntz")
    starts = dim.select("customer_id", F.col("valid_from").alias("t"), F.lit(1).alias("kind"))
    ends = dim.select("customer_id", F.coalesce("valid_to", far).alias("t"), F.lit(0).alias("kind"))
    ev = starts.unionByName(ends)
    w = (Window.partitionBy("customer_id").orderBy("t", "kind")
         .rowsBetween(Window.unboundedPreceding, -1))
    opened = F.coalesce(F.sum(F.when(F.col("kind") == 1, 1).otherwise(-1)).over(w), F.lit(0))
    return (ev.withColumn("_open", opened).where(F.col("kind") == 1)
            .groupBy("customer_id").agg(F.sum("_open").alias("pairs")))


def integrity_checks(facts: DataFrame, dim_customer: DataFrame, dim_product: DataFrame,
                     dim_branch: DataFrame, sales: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Violation counts of the warehouse's key, uniqueness, not-null and reference rules."""
    spark = facts.sparkSession
    dup_ids = (facts.groupBy("transaction_id").agg(F.count(F.lit(1)).alias("n"))
               .agg(F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0)).alias("v")))
    no_cust = facts.agg(F.count_if(F.col("customer_valid_from").isNull()).alias("v"))
    no_branch = facts.agg(F.count_if(~F.col("has_branch")).alias("v"))
    many_current = (dim_customer.groupBy("customer_id").agg(F.count_if("is_current").alias("c"))
                    .agg(F.count_if(F.col("c") > 1).alias("v")))
    overlap = overlapping_version_pairs(dim_customer).agg(F.coalesce(F.sum("pairs"), F.lit(0)).alias("v"))
    prod_dup = (dim_product.groupBy("product_name").agg(F.count(F.lit(1)).alias("n"))
                .agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).alias("v")))
    br_dup = (dim_branch.groupBy(*schemas.BRANCH_KEY).agg(F.count(F.lit(1)).alias("n"))
              .agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).alias("v")))
    date_missing = (sales.select(F.to_date("transaction_date").alias("date"))
                    .join(dim_date.select("date"), "date", "left_anti").agg(F.count(F.lit(1)).alias("v")))
    too_long = facts.agg(F.count_if((F.length("transaction_id") > 100) | (F.length("customer_id") > 100)).alias("v"))
    checks = [("fact_duplicate_id", dup_ids), ("fact_no_customer", no_cust), ("fact_no_branch", no_branch),
              ("customer_many_current", many_current), ("customer_overlap", overlap),
              ("product_duplicate_name", prod_dup), ("branch_duplicate", br_dup),
              ("mart_date_missing", date_missing), ("id_too_long", too_long)]
    out = None
    for name, df in checks:
        r = df.select(F.lit(name).alias("check_name"), F.col("v").cast("long").alias("violations"))
        out = r if out is None else out.unionByName(r)
    return out


def warehouse_integrity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = loaded_warehouse(spark, data_dir)
    return integrity_checks(wh.table("core", "fact_transactions"), wh.table("core", "dim_customer"),
                            wh.table("core", "dim_product"), wh.table("core", "dim_branch"),
                            wh.table("mart", "fact_sales"), wh.table("mart", "dim_date"))


RELOAD_TABLES = [("core", "dim_product"), ("core", "dim_branch"), ("core", "dim_customer"),
                 ("core", "fact_transactions"), ("mart", "fact_sales"), ("mart", "dim_date")]


def reload_idempotence_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every batch, then run the whole load again, and compare every table.

    The first load is the input's warehouse (every batch loaded from empty, possibly over
    several resumed runs); the second pass offers every batch again through a fresh handle
    on the same folder, which must change nothing.
    """
    wh = loaded_warehouse(spark, data_dir)
    first = {t: table_fingerprint(wh.table(*t)) for t in RELOAD_TABLES}
    again = warehouse_for(spark, data_dir)
    again.load(data_dir)
    rows = []
    for t in RELOAD_TABLES:
        second = table_fingerprint(again.table(*t))
        rows.append((f"{t[0]}.{t[1]}", first[t][0], second[0], first[t] == second))
    return spark.createDataFrame(rows, "table_name string, rows_first long, rows_second long, unchanged boolean")


def quarantine(raw: DataFrame, load_batches: DataFrame) -> DataFrame:
    """Every landed line without a prepared fact of its own, with the first failed rule."""
    lines = rejection_reason(keep_rule(with_load_order(conform_lines(raw), load_batches)))
    kept = lines.where("keep").select("_tid", "batch_id", "line_no", line_position().alias("_pos"))
    firsts = first_rows(kept, ["_tid"], "_pos").select("batch_id", "line_no", F.lit(True).alias("_first"))
    j = lines.join(firsts, ["batch_id", "line_no"], "left")
    dup = F.col("keep") & F.col("_first").isNull()
    reason = F.when(dup, F.lit("duplicate_id")).otherwise(F.col("reason"))
    return (j.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select("batch_id", "line_no", "transaction_id", "reason"))


def quarantine_rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected lines with their reason, also written to the quarantine table."""
    from ..session import input_key, completed_write
    key = input_key(spark, data_dir, "raw_transactions", "load_batches")
    path = f"{work_root(spark)}/quarantine/{key}"
    if not completed_write(spark, path):
        quarantine(_t(spark, data_dir, "raw_transactions"), _t(spark, data_dir, "load_batches")) \
            .write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def batch_arrival_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per batch: lines, rejected, replayed, late and future-dated prepared rows."""
    raw, lb = _t(spark, data_dir, "raw_transactions"), _t(spark, data_dir, "load_batches")
    prepared = _before_imputation(spark, data_dir, per_batch=True)
    order = batch_order(lb)
    prev_w = Window.partitionBy("source_system").orderBy("load_seq")
    control = order.select("batch_id", "source_system", "load_ts", "load_seq",
                           F.lag("load_ts").over(prev_w).alias("_prev_ts"))
    # At most one row per batch is left of an id, so this window holds few rows for any id.
    first_seq = F.min("load_seq").over(Window.partitionBy("transaction_id"))
    p = (prepared.select("batch_id", "load_seq", "transaction_date", first_seq.alias("_first_seq"))
         .join(F.broadcast(control.select("batch_id", F.col("load_ts").alias("_ts"), "_prev_ts")), "batch_id"))
    per = p.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("_prepared"),
        F.count_if(F.col("load_seq") > F.col("_first_seq")).alias("replayed"),
        F.count_if(F.col("transaction_date") < F.col("_prev_ts")).alias("late"),
        F.count_if(F.col("transaction_date") > F.col("_ts")).alias("future_dated"))
    lines = raw.groupBy("batch_id").agg(F.count(F.lit(1)).alias("lines"))
    return (control.join(lines, "batch_id", "left").join(per, "batch_id", "left")
            .select(F.col("batch_id").cast("long"), "source_system",
                    F.coalesce("lines", F.lit(0)).cast("long").alias("lines"),
                    (F.coalesce("lines", F.lit(0)) - F.coalesce("_prepared", F.lit(0))).cast("long").alias("rejected"),
                    F.coalesce("replayed", F.lit(0)).cast("long").alias("replayed"),
                    F.coalesce("late", F.lit(0)).cast("long").alias("late"),
                    F.coalesce("future_dated", F.lit(0)).cast("long").alias("future_dated")))


def product_median_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median of usable (positive) unit prices per canonical product."""
    pre = _before_imputation(spark, data_dir)
    return (group_medians(pre, "price", ["product_name"], "price")
            .select("product_name", F.col("n_price").alias("n_prices"), F.col("price").alias("median_price")))


def approx_product_median_price(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median price per product from a bounded-memory quantile sketch."""
    pre = _before_imputation(spark, data_dir)
    return (pre.where(F.col("price").isNotNull()).groupBy("product_name")
            .agg(F.count(F.lit(1)).cast("long").alias("n_prices"),
                 F.percentile_approx("price", 0.5, accuracy).cast(schemas.PRICE).alias("median_price")))


def date_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    f = _before_imputation(spark, data_dir)
    return f.agg(F.min("transaction_date").alias("first_date"), F.max("transaction_date").alias("last_date")) \
        .select("first_date", "last_date", F.date_add(F.to_date("last_date"), 1).alias("reference_date"))


def sample_transactions(spark: SparkSession, data_dir: str, n: int = 5, seed: int = 42) -> DataFrame:
    """A repeatable sample of exactly min(n, available) prepared rows, without replacement.

    Each row gets a pseudo-random key from a hash of its id and the seed; the n smallest
    keys are a uniform sample. ``orderBy().limit()`` keeps the top n per partition before
    merging, so nothing but n rows per task moves.
    """
    f = prepare_facts(spark, data_dir)
    key = F.xxhash64(F.lit(str(seed)), F.col("transaction_id"))
    return (f.withColumn("_k", key).orderBy("_k", "transaction_id").limit(n)
            .select("transaction_id", "transaction_date", "customer_id", "product_name", "quantity", "price",
                    "transaction_status"))


def rfm_from_core_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """RFM scores, segment and value tier per customer from the warehouse's own facts."""
    from ..operators.quantiles import tertile_edges, tier_by_edges
    from ..plans.notebook import rfm_scores
    f = loaded_warehouse(spark, data_dir).table("core", "fact_transactions")
    rows = (f.where(F.col("customer_id").isNotNull())
            .withColumn("_amount", F.col("quantity") * F.col("price")))
    scored = rfm_scores(rows, "_amount", "decimal(28,4)")
    edges = tertile_edges(scored, "monetary")
    return scored.withColumn("value_tier", tier_by_edges("monetary", edges.select("edge1").scalar(),
                                                         edges.select("edge2").scalar()))


def repurchase_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's chance to buy within 90 days of the latest load, with a backtest."""
    wh = loaded_warehouse(spark, data_dir)
    sales = wh.table("core", "fact_transactions").where(F.col("transaction_status") == "Completed")
    latest = wh.commits().agg(F.max("load_ts")).first()[0]
    if latest is None:
        return spark.createDataFrame([], "customer_id string, score double, backtest_score double, bought boolean")
    return propensity.repurchase_propensity(sales, latest)
