"""Type 2 slowly changing dimension, applied one snapshot at a time.

A dimension row is a version: ``valid_from``, ``valid_to`` (NULL while open) and
``is_current``. Applying an incoming snapshot (one row per natural key):

* a key with no current version, or whose tracked columns differ null-safely from its
  current version, gets a new version opened at ``load_ts``;
* the differing current version is closed at ``load_ts``;
* keys absent from the snapshot, or with only untracked changes, are left alone.

Everything is joins on the natural key, so the work is spread by key across the cluster.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _differs(tracked: list[str], new_prefix: str, old_prefix: str) -> Column:
    conds = [~F.col(f"{new_prefix}{c}").eqNullSafe(F.col(f"{old_prefix}{c}")) for c in tracked]
    return reduce(lambda a, b: a | b, conds)


def changed_keys(current: DataFrame, incoming: DataFrame, key: str, tracked: list[str]) -> DataFrame:
    """Incoming rows that must open a new version (new key or changed tracked columns)."""
    cur = current.where("is_current").select(
        F.col(key).alias("_cur_key"), *[F.col(c).alias(f"_cur_{c}") for c in tracked])
    j = incoming.join(cur, incoming[key] == cur["_cur_key"], "left")
    opened = j.where(F.col("_cur_key").isNull() | _differs(tracked, "", "_cur_"))
    return opened.drop("_cur_key", *[f"_cur_{c}" for c in tracked])


def close_versions(dim: DataFrame, opened_keys: DataFrame, key: str, load_ts) -> DataFrame:
    """Close the current version of every key in ``opened_keys`` at ``load_ts``."""
    ks = opened_keys.select(F.col(key).alias("_open_key")).distinct()
    j = dim.join(ks, dim[key] == ks["_open_key"], "left")
    closing = F.col("is_current") & F.col("_open_key").isNotNull()
    ts = F.lit(load_ts).cast("timestamp_ntz") if not isinstance(load_ts, Column) else load_ts
    return (j.withColumn("valid_to", F.when(closing, ts).otherwise(F.col("valid_to")))
            .withColumn("is_current", F.when(closing, F.lit(False)).otherwise(F.col("is_current")))
            .drop("_open_key"))
