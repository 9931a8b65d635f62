"""The stage -> core -> mart warehouse, loaded one batch at a time.

Storage layout under one root folder (Parquet everywhere, no in-place updates):

* ``stage/raw_transactions/batch_id=B``, ``stage/raw_rfm/batch_id=B``: landed lines as text.
* ``core/dim_product|dim_branch|dim_customer/seq=S``: a full dimension snapshot after the
  S-th loaded batch. A load writes the next snapshot and the commit switches to it.
* ``core/fact_transactions/seq=S`` and ``mart/fact_sales|dim_date/seq=S``: rows appended by
  the S-th batch (append-only tables; readers prune to committed partitions).
* ``mart.dim_product|dim_branch|branch|dim_customer``: published without copying. A
  committed snapshot is immutable, so these catalog tables (see ``publish``) point at the
  last committed core snapshot; the customer history is never rewritten just to publish.
* ``_commits/seq=S``: the load report of the S-th batch, written last. A batch is loaded
  exactly when its commit record exists, so a run stopped anywhere resumes after the last
  commit, and loading a committed batch again is a no-op.
* ``_withdrawn/batch_id=B``: batches that loads of this warehouse skip.

Several loaders may work on one warehouse at a time, and any of them may stop anywhere. Each
writes a batch to a folder of its own, ``_loaders/L``. When all of it is written and checked,
``_decided/seq=S`` names the loader whose S-th batch counts: the first to create that file. Then
any loader moves the named folders into place, the commit record last, and whoever comes later
finishes what a stopped one has left. The file system must rename folders in one step, as HDFS
and local disks do. The set-based ``backfill`` of an empty warehouse is decided in the same way, as
one load of all batches.
"""

from __future__ import annotations

import hashlib
import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from .. import schemas
from ..functions import calendar as C
from ..operators.ranking import first_rows, global_row_number
from ..operators.scd2 import changed_keys, close_versions
from ..session import (checkpointed, file_listing, full_path, input_key, move_folder, path_exists, read_text, remove_folder,
                       stored, subfolders, work_root, write_once)
from ..sources.tables import load_plan, read_table
from .customers import latest_location, prepare_rfm_snapshot
from .prepare import finish, prepared_before_imputation

SNAPSHOT_TABLES = {
    ("core", "dim_product"): schemas.DIM_PRODUCT,
    ("core", "dim_branch"): schemas.DIM_BRANCH,
    ("core", "dim_customer"): schemas.DIM_CUSTOMER,
}
# Mart dimensions published as the committed core snapshot of the same name.
PUBLISHED_DIMENSIONS = {
    ("mart", "dim_product"): ("core", "dim_product"),
    ("mart", "dim_branch"): ("core", "dim_branch"),
    ("mart", "branch"): ("core", "dim_branch"),
    ("mart", "dim_customer"): ("core", "dim_customer"),
}
APPEND_TABLES = {
    ("core", "fact_transactions"): schemas.FACT_TRANSACTIONS,
    ("mart", "fact_sales"): schemas.FACT_SALES,
    ("mart", "dim_date"): schemas.DIM_DATE,
}
STAGE_TABLES = {
    ("stage", "raw_transactions"): schemas.STAGE_RAW_TRANSACTIONS,
    ("stage", "raw_rfm"): schemas.STAGE_RAW_RFM,
}


LANDED = {"raw_transactions": "raw_transactions", "raw_rfm": "rfm_snapshots"}  # stage table: landed table


ALL = "all"  # stands for the batch of a load that brings every batch


class IntegrityError(RuntimeError):
    """A key check failed, or lines of a loaded batch changed; nothing was published."""


@dataclass
class Batch:
    batch_id: int
    load_ts: object
    seq: int


def _with_seq(schema: StructType) -> StructType:
    return StructType(schema.fields + [StructField("seq", LongType(), True)])


def batch_fingerprints(lines: DataFrame, schema: StructType) -> dict[int, tuple[int, str]]:
    """Lines of each batch and the sum of their hashes: one row per batch."""
    row = F.xxhash64(*[F.col(f.name).cast(f.dataType) for f in schema.fields]).cast("decimal(38,0)")
    per = lines.groupBy("batch_id").agg(F.count(F.lit(1)).alias("n"), F.sum(row).cast("string").alias("h"))
    return {int(r["batch_id"]): (int(r["n"]), r["h"]) for r in per.collect()}


def _max_key(dim: DataFrame, key: str) -> int:
    """The largest surrogate key in use (0 for an empty dimension); new keys continue from it."""
    return int(dim.agg(F.coalesce(F.max(key), F.lit(0))).first()[0])


class Warehouse:
    """A warehouse rooted at one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._seq: int | None = None
        self._tables: dict[tuple, DataFrame] = {}
        self._writing: tuple[int, str] | None = None  # the load being written and its loader's folder

    # ----------------------------------------------------------------- storage helpers
    def path(self, layer: str, table: str) -> str:
        return f"{self.root}/{layer}/{table}"

    def part(self, layer: str, table: str, seq: int) -> str:
        """The folder that load ``seq`` writes of a table; in the loader's own folder until the load is decided."""
        root = self._writing[1] if self._writing and self._writing[0] == seq else self.root
        return f"{root}/{layer}/{table}/seq={seq}"

    def commits(self) -> DataFrame:
        """The load report of every committed batch."""
        if self.committed_seq() == 0:
            return self.spark.createDataFrame([], schemas.LOAD_REPORT)
        p = f"{self.root}/_commits"
        return (self.spark.read.schema(schemas.LOAD_REPORT).parquet(p)
                .where(F.col("seq") <= self.committed_seq()))

    def committed_seq(self) -> int:
        """The number of committed batches, from the commit folders' success markers."""
        if self._seq is None:
            jvm = self.spark.sparkContext._jvm
            base = jvm.org.apache.hadoop.fs.Path(f"{self.root}/_commits")
            fs = base.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
            seqs = [0]
            if fs.exists(base):
                for st in fs.listStatus(base):
                    name = st.getPath().getName()
                    if name.startswith("seq=") and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
                        seqs.append(int(name[4:]))
            self._seq = max(seqs)
        return self._seq

    def withdrawn(self) -> list[int]:
        """The batches that every load of this warehouse skips."""
        return [int(name[9:]) for name in subfolders(self.spark, f"{self.root}/_withdrawn") if name.startswith("batch_id=")]

    def withdraw(self, batch_id: int) -> None:
        """Record a batch that isn't loaded here as withdrawn."""
        if batch_id in self.committed_batches():
            raise IntegrityError(f"batch {batch_id} is loaded; see plans.withdrawal for taking it out")
        self._write(self.spark.createDataFrame([(batch_id,)], "withdrawn_batch long").coalesce(1),
                    f"{self.root}/_withdrawn/batch_id={batch_id}")

    def _manifest(self, data_dir: str) -> DataFrame:
        """The landed batches without the withdrawn ones."""
        batches, withdrawn = read_table(self.spark, data_dir, "load_batches"), self.withdrawn()
        return batches.where(~F.col("batch_id").isin(withdrawn)) if withdrawn else batches

    def committed_batches(self) -> set[int]:
        return {int(r["batch_id"]) for r in self.commits().select("batch_id").collect()}

    def snapshot(self, layer: str, table: str, seq: int | None = None) -> DataFrame:
        """A snapshot table as of commit ``seq`` (default: the last commit)."""
        schema = SNAPSHOT_TABLES[(layer, table)]
        seq = self.committed_seq() if seq is None else seq
        if seq == 0:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(self.part(layer, table, seq))

    def appended(self, layer: str, table: str, seq: int | None = None) -> DataFrame:
        """An append-only table with the rows of commits up to ``seq``."""
        schema = APPEND_TABLES[(layer, table)]
        seq = self.committed_seq() if seq is None else seq
        base = self.path(layer, table)
        if seq == 0 or not path_exists(self.spark, base):
            return self.spark.createDataFrame([], schema)
        df = self.spark.read.schema(_with_seq(schema)).option("basePath", base).parquet(base)
        return df.where(F.col("seq") <= seq).drop("seq")

    def staged(self, table: str, batch_ids: list[int], root: str | None = None) -> DataFrame:
        """The staged lines of some batches; ``root`` names the folder of a loader that hasn't loaded them yet."""
        schema, path = STAGE_TABLES[("stage", table)], f"{root or self.root}/stage/{table}"
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], schema)
        lines = self.spark.read.schema(schema).parquet(path).select(*schema.names)
        return lines.where(F.col("batch_id").isin(batch_ids))

    def table(self, layer: str, table: str) -> DataFrame:
        """The committed state of any core or mart table (the DataFrame is reused per commit)."""
        key = (layer, table, self.committed_seq())
        if key not in self._tables:
            if (layer, table) in PUBLISHED_DIMENSIONS:
                df = self.snapshot(*PUBLISHED_DIMENSIONS[(layer, table)])
            elif (layer, table) in SNAPSHOT_TABLES:
                df = self.snapshot(layer, table)
            else:
                df = self.appended(layer, table)
            self._tables[key] = df
        return self._tables[key]

    def _write(self, df: DataFrame, path: str) -> None:
        df.write.mode("overwrite").parquet(path)

    # ----------------------------------------------------------------------- layers
    def create_layers(self) -> DataFrame:
        """Register the stage, core and mart namespaces and their typed tables.

        Namespaces are recreated in the session catalog, each table pointing at its folder
        in this warehouse (external tables, so dropping a namespace never deletes data). A
        namespace holding a managed table is left alone and reported as an error, because
        dropping it would delete data this warehouse did not write. Returns one row per table
        with its column count.
        """
        rows = []
        for layer in ("stage", "core", "mart"):
            if self.spark.catalog.databaseExists(layer):
                managed = [t.name for t in self.spark.catalog.listTables(layer) if t.tableType == "MANAGED"]
                if managed:
                    raise IntegrityError(f"namespace {layer} holds managed tables {managed}; not dropping it")
            self.spark.sql(f"DROP DATABASE IF EXISTS {layer} CASCADE")
            self.spark.sql(f"CREATE DATABASE {layer}")
        published = {k: SNAPSHOT_TABLES[v] for k, v in PUBLISHED_DIMENSIONS.items()}
        for (layer, table), schema in {**STAGE_TABLES, **SNAPSHOT_TABLES, **published, **APPEND_TABLES}.items():
            cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
            self.spark.sql(f"CREATE TABLE {layer}.{table} ({cols}) USING parquet "
                           f"LOCATION '{self.path(layer, table)}/_empty'")
            rows.append((layer, table, len(schema.fields)))
        return self.spark.createDataFrame(rows, "namespace string, table_name string, columns int")

    def publish(self) -> None:
        """Point the mart's dimension tables in the catalog at the last committed snapshots.

        Any reader of the catalog sees a table switch from one whole snapshot to the next.
        """
        self.spark.sql("CREATE DATABASE IF NOT EXISTS mart")
        managed = {t.name for t in self.spark.catalog.listTables("mart") if t.tableType == "MANAGED"}
        for (layer, table), core in PUBLISHED_DIMENSIONS.items():
            if table in managed:
                raise IntegrityError(f"{layer}.{table} is a managed table; not replacing it")
            cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in SNAPSHOT_TABLES[core].fields)
            at = f"{self.path(*core)}/seq={self.committed_seq()}"
            self.spark.sql(f"CREATE TABLE IF NOT EXISTS {layer}.{table} ({cols}) USING parquet LOCATION '{at}'")
            self.spark.sql(f"ALTER TABLE {layer}.{table} SET LOCATION '{at}'")
            self.spark.catalog.refreshTable(f"{layer}.{table}")

    # ---------------------------------------------------------------------- staging
    def stage(self, data_dir: str, batch_ids: list[int], root: str | None = None) -> None:
        """Stage the landed lines of some batches as text, in one pass for all of them.

        A batch staged again replaces its earlier lines.
        """
        for table, landed in LANDED.items():
            lines = read_table(self.spark, data_dir, landed).where(F.col("batch_id").isin(batch_ids))
            cols = [F.col(f.name).cast(f.dataType).alias(f.name) for f in STAGE_TABLES[("stage", table)].fields]
            (lines.select(*cols).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("batch_id").parquet(f"{root or self.root}/stage/{table}"))

    def _staged_fingerprints(self, batch_ids: list[int], root: str | None = None) -> dict[str, dict[int, tuple[int, str]]]:
        return {t: batch_fingerprints(self.staged(t, batch_ids, root), STAGE_TABLES[("stage", t)]) for t in LANDED}

    def _check_landed(self, data_dir: str) -> None:
        """Raise if lines of a loaded batch changed since.

        Only landed files newer than the last load are looked at, and of older ones only the
        batches that have lines in a newer file.
        """
        reports = {int(r["batch_id"]): r for r in self.commits().collect()}
        if not reports:
            return
        until = F.timestamp_millis(F.lit(max(r["landed_until"] for r in reports.values())))
        for (table, landed), n, h in zip(LANDED.items(), ("lines_read", "rfm_lines_read"), ("lines_hash", "rfm_lines_hash")):
            lines = read_table(self.spark, data_dir, landed)
            newer = lines.where(F.col("_metadata.file_modification_time") > until).select("batch_id").distinct()
            again = [int(r[0]) for r in newer.collect() if r[0] in reports]
            if not again:
                continue
            now = batch_fingerprints(lines.where(F.col("batch_id").isin(again)), STAGE_TABLES[("stage", table)])
            changed = [b for b in again if now[b] != (reports[b][n], reports[b][h])]
            if changed:
                raise IntegrityError(f"{landed}: lines of the loaded batches {changed} have changed")

    # ------------------------------------------------------------------------ loads
    def key_maxima(self, seq: int) -> dict:
        """Largest surrogate keys in use after commit ``seq`` (kept in its commit record)."""
        if seq == 0:
            return {"max_product_id": 0, "max_branch_id": 0, "max_customer_sk": 0}
        row = self.commits().where(F.col("seq") == seq).first()
        return {k: int(row[k]) for k in ("max_product_id", "max_branch_id", "max_customer_sk")}

    def load_batch(self, batch: Batch, landed: dict, loader: str) -> None:
        """Load one staged batch: dimensions, facts, mart, checks, then the commit.

        ``landed`` is what the commit record says of the batch's landed lines; ``loader`` names
        the loader, in whose folder they are staged. If another one commits a batch as this
        load first, that batch counts and this one is still to be loaded.
        """
        own = f"{self.root}/_loaders/{loader}"
        rfm = self.staged("raw_rfm", [batch.batch_id], own)
        self._writing = batch.seq, own
        try:
            report = self._load_prepared(batch, self._prepared(batch.batch_id, own), rfm, landed)
            self._write(self.spark.createDataFrame([report], schemas.LOAD_REPORT).coalesce(1), f"{own}/_commits/seq={batch.seq}")
        finally:
            self._writing = None
        write_once(self.spark, f"{self.root}/_decided/seq={batch.seq}", f"{loader} {batch.batch_id}")
        self._put_in_place(batch.seq)

    def _prepare(self, batch_ids: list[int], manifest: DataFrame, own: str) -> None:
        """Prepare each staged batch on its own, in one pass for all of them."""
        before = stored(prepared_before_imputation(self.staged("raw_transactions", batch_ids, own), manifest, per_batch=True), "prepared")
        (finish(before, per_batch=True, keep_lineage=True).drop("load_seq")
         .write.partitionBy("batch_id").parquet(f"{own}/prepared"))

    def _prepared(self, batch_id: int, own: str) -> DataFrame:
        schema = StructType(schemas.PREPARED_FACTS.fields + [StructField("line_no", LongType())])
        path = f"{own}/prepared/batch_id={batch_id}"
        return self.spark.read.schema(schema).parquet(path) if path_exists(self.spark, path) else self.spark.createDataFrame([], schema)

    def _put_in_place(self, seq: int) -> None:
        """Move what was decided to be load ``seq`` into place, or what is left of it; the commit record goes last."""
        decided = read_text(self.spark, f"{self.root}/_decided/seq={seq}")
        if decided is None:
            return
        loader, batch_id = decided.split()
        parts = ([f"stage/{table}/batch_id={batch_id}" for table in LANDED]
                 + [f"{layer}/{table}/seq={seq}" for layer, table in (*SNAPSHOT_TABLES, *APPEND_TABLES)]
                 + [f"_commits/seq={seq}"])
        if batch_id == ALL:  # whole tables
            parts = [f"{layer}/{table}" for layer, table in (*STAGE_TABLES, *SNAPSHOT_TABLES, *APPEND_TABLES)] + ["_commits"]
        for part in parts:
            move_folder(self.spark, f"{self.root}/_loaders/{loader}/{part}", f"{self.root}/{part}")
        self._seq = None

    def _snapshot_path(self, table: str, seq: int) -> str:
        return self.part("core", table, seq)

    def _load_prepared(self, batch: Batch, prepared: DataFrame, rfm: DataFrame, landed: dict) -> dict:
        """Write and check all that a batch adds to the tables; returns its load report."""
        seq, prev = batch.seq, batch.seq - 1
        ts, keys = F.lit(batch.load_ts).cast("timestamp_ntz"), self.key_maxima(prev)

        def write_customers() -> int:
            customers, opened = apply_rfm_snapshot(self.snapshot("core", "dim_customer", prev), rfm, prepared, ts, batch.batch_id,
                                                   start_key=keys["max_customer_sk"])
            self._write(customers, self._snapshot_path("dim_customer", seq))
            return opened
        # Dimensions first, so that a fact never points at an unpublished key. A batch is small, so
        # the cluster has room for tables that don't need each other at the same time.
        *_, opened = _at_once(
            lambda: self._write(self._next_products(prev, prepared, keys["max_product_id"]), self._snapshot_path("dim_product", seq)),
            lambda: self._write(self._next_branches(prev, prepared, keys["max_branch_id"]), self._snapshot_path("dim_branch", seq)),
            write_customers)
        facts = self._new_facts(prev, prepared, batch, seq)
        fact_path = self.part("core", "fact_transactions", seq)
        self._write(facts, fact_path)
        facts = self.spark.read.schema(schemas.FACT_TRANSACTIONS).parquet(fact_path)
        # The mart's new sales and dates; the new core snapshots become its dimensions at commit.
        small_maxima, n_prepared, n_facts, *_ = _at_once(
            lambda: self._check_keys(seq, facts), prepared.count, facts.count,
            lambda: self._write(self._sales(facts, seq), self.part("mart", "fact_sales", seq)),
            lambda: self._write(self._new_dates(facts, prev), self.part("mart", "dim_date", seq)))

        return {
            "batch_id": int(batch.batch_id), "load_ts": batch.load_ts, "seq": int(seq),
            **landed, "facts_prepared": n_prepared, "facts_inserted": n_facts, "versions_opened": opened,
            "max_product_id": small_maxima["product"], "max_branch_id": small_maxima["branch"],
            "max_customer_sk": keys["max_customer_sk"] + opened,
        }

    def _commit(self, reports: list[dict]) -> None:
        """Write commit records. The last one carries the success marker that makes them count."""
        *earlier, last = reports
        if earlier:
            (self.spark.createDataFrame(earlier, schemas.LOAD_REPORT).write.mode("overwrite")
             .option("partitionOverwriteMode", "dynamic").partitionBy("seq").parquet(f"{self.root}/_commits"))
        self._write(self.spark.createDataFrame([last], schemas.LOAD_REPORT).coalesce(1),
                    f"{self.root}/_commits/seq={last['seq']}")
        self._seq = last["seq"]

    # -------------------------------------------------------------------- dimensions
    def _next_products(self, prev: int, prepared: DataFrame, start: int) -> DataFrame:
        """Insert new canonical products; overwrite base price with this batch's mean."""
        old = self.snapshot("core", "dim_product", prev)
        batch = (prepared.groupBy("product_name")
                 .agg(F.round(F.avg("price"), 2).cast(schemas.PRICE).alias("_bp")))
        j = old.join(batch, "product_name", "full")
        # Canonical products are a fixed short list, so this window is over a handful of rows.
        w = Window.partitionBy(F.col("product_id").isNull()).orderBy("product_name")
        return (j.withColumn("product_id", F.coalesce(
                    "product_id", F.lit(start) + F.row_number().over(w)).cast("long"))
                .withColumn("base_price", F.coalesce("_bp", "base_price"))
                .select(*[f.name for f in schemas.DIM_PRODUCT.fields]))

    def _next_branches(self, prev: int, prepared: DataFrame, start: int) -> DataFrame:
        """Insert unseen six-part branch combinations (NULL parts equal), first-seen coordinates."""
        old = self.snapshot("core", "dim_branch", prev)
        key = schemas.BRANCH_KEY
        seen = first_rows(prepared.where(F.col("branch").isNotNull())
                          .select(*key, "lat", "lon", "line_no"), key, "line_no")
        cond = [seen[c].eqNullSafe(old[c]) for c in key]
        new = seen.join(old, cond, "left_anti")
        numbered = global_row_number(new.select(*key, "lat", "lon"), [F.col(c).asc_nulls_first() for c in key], "_n")
        added = numbered.withColumn("branch_id", (F.lit(start) + F.col("_n")).cast("long"))
        cols = [f.name for f in schemas.DIM_BRANCH.fields]
        return old.select(*cols).unionByName(added.select(*cols))

    def _check_keys(self, seq: int, facts: DataFrame) -> dict:
        """Key checks on the new dimension snapshots and facts, in one job; raise before the commit.

        Returns the largest product and branch keys of the snapshots.
        """
        cust, prod, branch = (self.snapshot("core", t, seq) for t in ("dim_customer", "dim_product", "dim_branch"))

        def repeated(df, what, *key):
            return df.groupBy(*key).agg(F.count(F.lit(1)).alias("v")).where("v > 1").select(F.lit(what).alias("k"), "v")
        bad_current = (cust.groupBy("customer_id").agg(F.count_if("is_current").alias("v"))
                       .where("v <> 1").select(F.lit("customers without exactly one current version").alias("k"), "v"))
        wrong = (bad_current.unionByName(repeated(prod, "repeated product names", "product_name"))
                 .unionByName(repeated(branch, "repeated branches", *schemas.BRANCH_KEY))
                 .unionByName(repeated(facts, "repeated transaction ids", "transaction_id")))
        maxima = (prod.select(F.lit("product").alias("k"), F.col("product_id").alias("v"))
                  .unionByName(branch.select(F.lit("branch").alias("k"), F.col("branch_id").alias("v"))))
        rows = (wrong.unionByName(maxima)
                .groupBy("k").agg(F.count(F.lit(1)).alias("n"), F.max("v").alias("m")).collect())
        largest = {"product": 0, "branch": 0}
        largest |= {r["k"]: int(r["m"]) for r in rows if r["k"] in largest}
        faults = [f"{r['n']} {r['k']}" for r in rows if r["k"] not in largest]
        if faults:
            raise IntegrityError(f"load {seq} not committed: {', '.join(faults)}")
        return largest

    # -------------------------------------------------------------------------- facts
    def _new_facts(self, prev: int, prepared: DataFrame, batch: Batch, seq: int) -> DataFrame:
        """Prepared rows with unseen transaction ids, keys resolved against the new dimensions."""
        existing = self.appended("core", "fact_transactions", prev).select("transaction_id")
        # Look up this batch's ids in the fact table: the semi-join keeps the large side a
        # plain scan, and adaptive execution broadcasts the batch's ids when they are small.
        seen = existing.join(prepared.select("transaction_id"), "transaction_id", "left_semi")
        fresh = prepared.join(seen, "transaction_id", "left_anti")
        products = self.spark.read.schema(schemas.DIM_PRODUCT).parquet(
            self._snapshot_path("dim_product", seq)).select("product_id", "product_name")
        branches = self.spark.read.schema(schemas.DIM_BRANCH).parquet(
            self._snapshot_path("dim_branch", seq)).select("branch_id", *schemas.BRANCH_KEY)
        current = (self.spark.read.schema(schemas.DIM_CUSTOMER)
                   .parquet(self._snapshot_path("dim_customer", seq))
                   .where("is_current")
                   .select("customer_id", "customer_sk", F.col("valid_from").alias("customer_valid_from")))
        current = current.join(fresh.select("customer_id").distinct(), "customer_id", "left_semi")
        has_branch = F.lit(True)
        for c in schemas.BRANCH_KEY:
            has_branch = has_branch & F.col(c).isNotNull()
        out = (fresh.join(F.broadcast(products), "product_name", "left")
               .join(current, "customer_id", "left")
               .join(branches, schemas.BRANCH_KEY, "left")
               .withColumn("has_branch", has_branch)
               .withColumn("branch_id", F.when(F.col("has_branch"), F.col("branch_id")))
               .withColumn("first_batch_id", F.lit(batch.batch_id).cast("long")))
        return out.select(*[f.name for f in schemas.FACT_TRANSACTIONS.fields])

    def _sales(self, facts: DataFrame, seq: int, keep: tuple = ()) -> DataFrame:
        """Mart rows for new facts: completed, with a customer version, branch geography.

        ``keep`` names columns of the facts to carry along.
        """
        branches = self.spark.read.schema(schemas.DIM_BRANCH).parquet(
            self._snapshot_path("dim_branch", seq))
        geo = schemas.GEO_COLUMNS + ["lat", "lon"]
        b = branches.select("branch_id", *[F.col(c).alias(f"_b_{c}") for c in geo])
        s = (facts.where((F.col("transaction_status") == "Completed") & F.col("customer_sk").isNotNull())
             .join(b, "branch_id", "left")
             .withColumn("total_amount", F.round(F.col("quantity") * F.col("price"), 2).cast(schemas.AMOUNT)))
        for c in geo:
            s = s.withColumn(c, F.col(f"_b_{c}"))
        return s.select(*[f.name for f in schemas.FACT_SALES.fields], *keep)

    def _new_dates(self, facts: DataFrame, prev: int) -> DataFrame:
        """Calendar rows for fact dates not yet in the date dimension."""
        old = self.appended("mart", "dim_date", prev).select("date")
        d = facts.select(F.to_date("transaction_date").alias("date")).distinct().join(old, "date", "left_anti")
        return build_dim_date(d)

    # ---------------------------------------------------------------------- backfill
    def backfill(self, data_dir: str) -> None:
        """Load every landed batch into an empty warehouse with set-based jobs.

        Produces the same tables and load reports as loading the batches one at a time
        (see ``plans.backfill``), in a handful of jobs instead of a dozen per batch. They are
        written as a warehouse of their own in this loader's folder and moved into place whole,
        unless another loader's first load was decided before.
        """
        if not (plan := load_plan(self._manifest(data_dir))):
            return
        loader = uuid.uuid4().hex
        own = Warehouse(self.spark, f"{self.root}/_loaders/{loader}")
        own._fill(data_dir, self._manifest(data_dir), plan)
        write_once(self.spark, f"{self.root}/_decided/seq=1", f"{loader} {ALL}")
        self._put_in_place(1)
        remove_folder(self.spark, own.root)  # what it loaded in vain

    def _fill(self, data_dir: str, lb: DataFrame, plan: list[dict]) -> None:
        """Write all tables and load reports of the batches in ``plan``."""
        from .backfill import backfill_dimensions, backfill_facts
        spark, n, until = self.spark, len(plan), _landed_until(self.spark, data_dir)
        batches = [int(b["batch_id"]) for b in plan]
        self.stage(data_dir, batches)
        # Stored, since every table reads some columns of the deduplicated rows.
        before = stored(prepared_before_imputation(self.staged("raw_transactions", batches), lb, per_batch=True), "prepared")
        prepared = finish(before, per_batch=True, keep_lineage=True)
        for name, rows in backfill_dimensions(prepared, self.staged("raw_rfm", batches), lb).items():
            self._write(rows, self._snapshot_path(name, n))
        path = self.path("core", "fact_transactions")
        facts = backfill_facts(prepared, lb, *(self.snapshot("core", name, n) for name in ("dim_customer", "dim_product", "dim_branch")))
        (facts.withColumnRenamed("load_seq", "seq").select(*schemas.FACT_TRANSACTIONS.names, "seq")
         .write.mode("overwrite").partitionBy("seq").parquet(path))
        written = spark.read.schema(_with_seq(schemas.FACT_TRANSACTIONS)).parquet(path)
        maxima = self._check_keys(n, written)
        (self._sales(written, n, keep=("seq",)).write.mode("overwrite").partitionBy("seq")
         .parquet(self.path("mart", "fact_sales")))
        dates = (written.groupBy(F.to_date("transaction_date").alias("date")).agg(F.min("seq").alias("seq")))
        (build_dim_date(dates).join(dates, "date").write.mode("overwrite").partitionBy("seq")
         .parquet(self.path("mart", "dim_date")))
        reports = self._backfill_reports(plan, prepared, written, maxima, until)
        self._commit(reports)

    def _backfill_reports(self, plan, prepared, facts, maxima, until) -> list[dict]:
        """One load report per batch, from per-batch counts (one row per batch each)."""
        def counts(df, col):
            return {int(r[0]): int(r[1]) for r in df.groupBy(col).count().collect()}

        def first_seen(*key):
            """Keys per load that first had them: products and branches are numbered by first appearance."""
            return counts(prepared.where(F.col(key[0]).isNotNull()).groupBy(*key).agg(F.min("load_seq").alias("f")), "f")
        landed = self._staged_fingerprints([b["batch_id"] for b in plan])
        prepared_n, inserted = counts(prepared, "batch_id"), counts(facts, "first_batch_id")
        opened = counts(self.snapshot("core", "dim_customer", len(plan)), "opened_batch_id")
        products, branches = first_seen("product_name"), first_seen(*schemas.BRANCH_KEY)
        reports, largest = [], [0, 0, 0]
        for rec in plan:
            b, seq = int(rec["batch_id"]), int(rec["load_seq"])
            largest = [k + new for k, new in zip(largest, (products.get(seq, 0), branches.get(seq, 0), opened.get(b, 0)))]
            reports.append({
                "batch_id": b, "load_ts": rec["load_ts"], "seq": seq, **_landed_part(landed, b, until),
                "facts_prepared": prepared_n.get(b, 0), "facts_inserted": inserted.get(b, 0),
                "versions_opened": opened.get(b, 0),
                **dict(zip(("max_product_id", "max_branch_id", "max_customer_sk"), largest)),
            })
        if largest[:2] != [maxima["product"], maxima["branch"]]:
            raise IntegrityError("backfill key maxima disagree with the written dimensions")
        return reports

    # ------------------------------------------------------------------------ drivers
    def load(self, data_dir: str, backfill: bool = False) -> DataFrame:
        """Stage and load every batch of ``data_dir`` in load order; returns the load reports.

        Batches with a commit record are skipped, so running the load again changes nothing
        and a run stopped after any batch resumes with the next one. If lines of a loaded batch
        changed since, it raises ``IntegrityError``. With ``backfill=True``, an empty warehouse
        is loaded set-based in one pass. Others may load at the same time: they may do the same
        work twice, but each batch is committed once.
        """
        self._seq = None
        self._put_in_place(self.committed_seq() + 1)  # of a loader that stopped
        if backfill and self.committed_seq() == 0:
            self.backfill(data_dir)
        until = _landed_until(self.spark, data_dir)
        self._check_landed(data_dir)
        plan = load_plan(self._manifest(data_dir))

        def pending() -> list:
            done = self.committed_batches()
            return [rec for rec in plan if rec["batch_id"] not in done]
        if not (left := pending()):
            return self.commits()
        ids, loader = [int(rec["batch_id"]) for rec in left], uuid.uuid4().hex
        own = f"{self.root}/_loaders/{loader}"
        self.stage(data_dir, ids, own)
        landed = self._staged_fingerprints(ids, own)
        self._prepare(ids, self._manifest(data_dir), own)
        while left:
            batch = Batch(int(left[0]["batch_id"]), left[0]["load_ts"], self.committed_seq() + 1)
            self.load_batch(batch, _landed_part(landed, batch.batch_id, until), loader)
            left = pending()
        remove_folder(self.spark, own)  # what it staged or loaded in vain
        return self.commits()


def _at_once(*steps) -> list:
    """Run steps that don't need each other at the same time; returns their results in order."""
    with ThreadPoolExecutor(len(steps)) as pool:
        return [step.result() for step in [pool.submit(step) for step in steps]]


def _landed_until(spark: SparkSession, data_dir: str) -> int:
    """When the newest landed file was written, in milliseconds."""
    times = [at for name in LANDED.values() for _, _, at in file_listing(spark, f"{full_path(data_dir)}/{name}.parquet")]
    return max(times, default=0)


def _landed_part(landed: dict, batch_id: int, until: int) -> dict:
    """The part of a load report about the batch's landed lines."""
    (n, h), (rfm_n, rfm_h) = (landed[t].get(batch_id, (0, "0")) for t in ("raw_transactions", "raw_rfm"))
    return {"lines_read": n, "rfm_lines_read": rfm_n, "lines_hash": h, "rfm_lines_hash": rfm_h, "landed_until": until}


def apply_rfm_snapshot(old: DataFrame, rfm_lines: DataFrame, prepared: DataFrame | None, load_ts,
                       batch_id: int, start_key: int | None = None) -> tuple[DataFrame, int]:
    """The next customer dimension after one batch's RFM snapshot, and the versions opened.

    New or tier-changed customers get a version opened at ``load_ts`` (the old current
    version closes then); location comes from the customer's latest prepared fact of the
    batch, else from their previous version. New surrogate keys continue after the largest
    key in use, numbered by a distributed global row number.
    """
    ts = load_ts if isinstance(load_ts, Column) else F.lit(load_ts).cast("timestamp_ntz")
    snap = prepare_rfm_snapshot(rfm_lines)
    opened = checkpointed(changed_keys(old, snap, "customer_id", ["value_tier"]))
    n_opened = opened.count()
    closed = close_versions(old, opened, "customer_id", ts)
    geo = ["region", "branch", "department", "city", "country"]
    prev_loc = old.where("is_current").select("customer_id", *[F.col(c).alias(f"_p_{c}") for c in geo])
    start = _max_key(old, "customer_sk") if start_key is None else start_key
    numbered = global_row_number(opened, ["customer_id"], "_n")
    if prepared is not None:
        numbered = numbered.join(latest_location(prepared), "customer_id", "left")
    else:
        for c in geo:
            numbered = numbered.withColumn(c, F.lit(None).cast("string"))
    new = (numbered.join(prev_loc, "customer_id", "left")
           .select((F.lit(start) + F.col("_n")).cast("long").alias("customer_sk"),
                   "customer_id", ts.alias("valid_from"),
                   F.lit(None).cast("timestamp_ntz").alias("valid_to"),
                   F.lit(True).alias("is_current"),
                   "value_tier", "recency", "frequency", "monetary", "r_score", "f_score",
                   "m_score", "rfm_score", "segment",
                   *[F.coalesce(F.col(c), F.col(f"_p_{c}")).alias(c) for c in geo],
                   F.lit(batch_id).cast("long").alias("opened_batch_id")))
    cols = [f.name for f in schemas.DIM_CUSTOMER.fields]
    return closed.select(*cols).unionByName(new.select(*cols)), n_opened


def build_dim_date(dates: DataFrame) -> DataFrame:
    """Calendar attributes of each date: id, year, quarter, month, names, weekend flag."""
    d = F.col("date")
    return dates.select(
        C.date_id(d).alias("date_id"), d.alias("date"),
        F.year(d).alias("year"), F.quarter(d).alias("quarter"), F.month(d).alias("month"),
        C.month_name(d).alias("month_name"), C.weekday_name(d).alias("day_of_week"),
        F.dayofweek(d).isin(1, 7).alias("is_weekend"))


FORMAT = 4  # raise it when stored tables change their layout or meaning: they are then loaded anew


def warehouse_for(spark: SparkSession, data_dir: str, fresh: str | None = None) -> Warehouse:
    """The warehouse fed by ``data_dir``, kept under the shared work folder.

    The folder depends on ``data_dir`` alone, so batches that land later are added to what is
    loaded. ``fresh`` names a separate generation (for checks that must start from empty).
    """
    key = hashlib.sha1(full_path(data_dir).encode()).hexdigest()[:16]
    suffix = f"-{hashlib.sha1(fresh.encode()).hexdigest()[:8]}" if fresh else ""
    return Warehouse(spark, f"{work_root(spark)}/warehouse/{key}-{FORMAT}{suffix}")


_LOADED: dict[tuple, tuple[str, Warehouse]] = {}


def loaded_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """The warehouse of ``data_dir`` with every landed batch loaded.

    An empty warehouse is backfilled set-based; one that already holds batches loads the
    new ones batch by batch. Within a session, landed files are looked into again only after
    their listing has changed.
    """
    wh = warehouse_for(spark, data_dir)
    key, files = (id(spark), wh.root), input_key(spark, data_dir, "load_batches", *LANDED.values())
    if key not in _LOADED or _LOADED[key][0] != files:
        wh.load(data_dir, backfill=True)
        _LOADED[key] = files, wh
    return _LOADED[key][1]
