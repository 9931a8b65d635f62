"""Ordering operators that stay distributed.

A window with ``orderBy`` and no ``partitionBy`` moves every row into one task. The global
row number here instead range-partitions on the full sort key, numbers rows inside each
partition, and adds the counts of all earlier partitions (a table with one row per
partition, broadcast back).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpointed


def _order_cols(order) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order]


def global_row_number(df: DataFrame, order, name: str = "row_num",
                      partitions: int | None = None) -> DataFrame:
    """Add a 1-based row number over the whole DataFrame in ``order``.

    ``order`` must be a total order (end it with a unique key), otherwise equal rows are
    numbered arbitrarily. The numbered rows are checkpointed so that partition boundaries
    and in-partition positions are fixed even if tasks are re-run.
    """
    spark = df.sparkSession
    cols = _order_cols(order)
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    tagged = (df.repartitionByRange(n_parts, *cols)
              .sortWithinPartitions(*cols)
              .withColumn("_rn_pid", F.spark_partition_id())
              .withColumn("_rn_mid", F.monotonically_increasing_id()))
    tagged = checkpointed(tagged)
    # One row per partition: bounded by the partition count, so broadcast is safe.
    counts = (tagged.groupBy("_rn_pid")
              .agg(F.count(F.lit(1)).alias("_rn_cnt"), F.min("_rn_mid").alias("_rn_base")))
    w = Window.orderBy("_rn_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_rn_before", F.coalesce(F.sum("_rn_cnt").over(w), F.lit(0)))
    return (tagged.join(F.broadcast(offsets.select("_rn_pid", "_rn_base", "_rn_before")), "_rn_pid")
            .withColumn(name, (F.col("_rn_before") + F.col("_rn_mid") - F.col("_rn_base") + 1)
                        .cast("long"))
            .drop("_rn_pid", "_rn_mid", "_rn_base", "_rn_before"))


def first_per_key(df: DataFrame, keys, order) -> DataFrame:
    """Keep one row per key: the first by ``order`` (a total order within the key).

    Written as ``min_by`` over a struct of the order columns, so Spark combines map-side
    and a hot key never gathers its rows into one task.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    order = [order] if isinstance(order, str) else list(order)
    others = [c for c in df.columns if c not in keys]
    payload = F.struct(*[F.col(c) for c in others])
    ordkey = F.struct(*_order_cols(order))
    best = (df.groupBy(*keys)
            .agg(F.min_by(payload, ordkey).alias("_first")))
    return best.select(*keys, *[F.col("_first")[c].alias(c) for c in others])


def first_rows(df: DataFrame, keys, order: str) -> DataFrame:
    """Keep, per key, the row with the smallest ``order``, which must not repeat within a key.

    Spark trims each partition to the first row per key before the shuffle, so a hot key
    sends one row per task, and the input is read once. NULL keys form one group.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    first = F.row_number().over(Window.partitionBy(*keys).orderBy(order))
    return df.withColumn("_first", first).where("_first = 1").drop("_first")


def line_position(seq: str = "load_seq", line: str = "line_no") -> Column:
    """One long ordering landed lines by (load sequence, line number): seq * 2^40 + line.

    Unique across batches because each batch has one load sequence number and line numbers
    are unique within a file (up to 2^40 lines per file).
    """
    return F.col(seq).cast("long") * F.lit(1 << 40) + F.col(line).cast("long")


def row_numbers_within(df: DataFrame, keys, order, name: str = "row_num") -> DataFrame:
    """1-based row number within each key group, for bounded groups (top-k, small sets)."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    w = Window.partitionBy(*keys).orderBy(*_order_cols(order))
    return df.withColumn(name, F.row_number().over(w))


def stable_hash_unit(*cols, seed: str = "") -> Column:
    """A repeatable pseudo-random number in [0, 1) from column values and a seed."""
    h = F.xxhash64(F.lit(seed), *[F.col(c) if isinstance(c, str) else c for c in cols])
    return (F.pmod(h, F.lit(1 << 52)).cast("double") / float(1 << 52))
