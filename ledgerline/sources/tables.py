"""Reading the landed tables and the batch manifest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


FILE_BYTES_PER_TASK, SPARKS_OWN = "16m", "134217728b"
OPEN_FILES_PER_TASK = "16"


def bound_file_tasks(spark: SparkSession) -> None:
    """Give a task at most 16 MB of files, unless the session sets ``spark.sql.files.maxPartitionBytes``.

    Landed text takes ten to twenty times its Parquet size in memory. With Spark's default of
    128 MB, a task that sorts its lines holds gigabytes or spills them.
    """
    if spark.conf.get("spark.sql.files.maxPartitionBytes") == SPARKS_OWN:
        spark.conf.set("spark.sql.files.maxPartitionBytes", FILE_BYTES_PER_TASK)


def write_side_by_side(spark: SparkSession) -> None:
    """Let a task write up to 16 batch folders at once, unless the session sets another number.

    By default Spark sorts a task's lines by batch, to have one file open at a time. Where there
    are more than 16 batches, it still sorts the lines of the others.
    """
    if spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0":
        spark.conf.set("spark.sql.maxConcurrentOutputFileWriters", OPEN_FILES_PER_TASK)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One landed table, stored as ``{data_dir}/{name}.parquet``."""
    bound_file_tasks(spark)
    write_side_by_side(spark)
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def batch_order(load_batches: DataFrame) -> DataFrame:
    """The manifest with ``load_seq``: 1-based position in load order (load_ts, batch_id).

    The manifest has one row per landed batch, so this window is over a control table, not
    over data rows.
    """
    w = Window.orderBy(F.col("load_ts"), F.col("batch_id"))
    return load_batches.withColumn("load_seq", F.row_number().over(w).cast("long"))


def with_load_order(lines: DataFrame, load_batches: DataFrame) -> DataFrame:
    """Attach ``load_ts`` and ``load_seq`` of each line's batch.

    The manifest has one row per batch, so it is broadcast; lines of batches missing from
    the manifest are dropped (they were never loaded).
    """
    order = batch_order(load_batches).select("batch_id", "load_ts", "load_seq")
    return lines.join(F.broadcast(order), "batch_id", "inner")


def load_plan(load_batches: DataFrame) -> list[dict]:
    """The manifest's batches in load order as plain records, for the batch-at-a-time loaders.

    This reads the manifest (one row per landed file pair) to the driver, which is what a
    loader loops over; no data rows pass through the driver.
    """
    rows = batch_order(load_batches).orderBy("load_seq").collect()
    return [r.asDict() for r in rows]
