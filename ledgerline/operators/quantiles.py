"""Exact and approximate quantiles, medians, tertile edges and box-plot numbers.

``exact_quantiles`` ranks distinct values with a range-partitioned running count, so no task
holds a whole group. The approximate variants use mergeable sketches with bounded memory.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def group_medians(df: DataFrame, value: str, by=(), name: str = "median") -> DataFrame:
    """Exact median of a 2-place decimal per group of ``by``, exact at 3 places (x.xx5 stays x.xx5).

    One row per group that has a value, with the number of values in ``n_<name>``.
    """
    q = exact_quantiles(df, value, [0.5], by=by)
    return q.select(*by, F.round("q0", 3).cast("decimal(13,3)").alias(name), F.col("n").alias(f"n_{name}"))


def tertile_edges(df: DataFrame, value: str) -> DataFrame:
    """``n`` and the interpolated quantiles at 1/3 and 2/3 of non-NULL ``value`` (no row if none)."""
    q = exact_quantiles(df, value, [1.0 / 3.0, 2.0 / 3.0])
    return q.select("n", F.col("q0").alias("edge1"), F.col("q1").alias("edge2"))


def approx_tertile_edges(df: DataFrame, value: str, accuracy: int = 100000) -> DataFrame:
    """As ``tertile_edges`` but from a mergeable sketch whose memory is bounded by ``accuracy``."""
    v = F.col(value).cast("double")
    e = F.percentile_approx(v, F.array(F.lit(1.0 / 3.0), F.lit(2.0 / 3.0)), accuracy)
    return (df.where(F.col(value).isNotNull())
            .agg(F.count(F.lit(1)).alias("n"), e.alias("_e"))
            .select("n", F.col("_e")[0].alias("edge1"), F.col("_e")[1].alias("edge2")))


def tier_by_edges(value, edge1, edge2) -> Column:
    """Low up to edge 1, Medium up to edge 2, else High; NULL stays NULL. First match wins."""
    v = (F.col(value) if isinstance(value, str) else value).cast("double")
    return (F.when(v.isNull(), F.lit(None).cast("string"))
            .when(v <= edge1, "Low").when(v <= edge2, "Medium").otherwise("High"))


def box_stats(df: DataFrame, value: str, by: str) -> DataFrame:
    """Per group: n, quartiles, whiskers at the furthest values within 1.5 IQR, outlier count.

    Two passes: distributed exact quartiles, then, after broadcasting the per-group
    quartiles back (one row per group; use a bounded grouping key), conditional min, max and
    count.
    """
    v = F.col(value).cast("double")
    base = df.where(F.col(value).isNotNull())
    q = (exact_quantiles(base, value, [0.25, 0.5, 0.75], by=[by])
         .select(by, "n", F.col("q0").alias("q1"), F.col("q1").alias("median"), F.col("q2").alias("q3"))
         .withColumn("iqr", F.col("q3") - F.col("q1"))
         .withColumn("_lo", F.col("q1") - 1.5 * F.col("iqr"))
         .withColumn("_hi", F.col("q3") + 1.5 * F.col("iqr")))
    joined = base.select(by, v.alias("_v")).join(F.broadcast(q.select(by, "_lo", "_hi")), by)
    w = (joined.groupBy(by)
         .agg(F.min(F.when(F.col("_v") >= F.col("_lo"), F.col("_v"))).alias("lower_whisker"),
              F.max(F.when(F.col("_v") <= F.col("_hi"), F.col("_v"))).alias("upper_whisker"),
              F.count_if((F.col("_v") < F.col("_lo")) | (F.col("_v") > F.col("_hi")))
              .cast("long").alias("outliers")))
    return q.drop("_lo", "_hi").join(w, by)


def exact_quantiles(df: DataFrame, value: str, percentages: list[float], by=()) -> DataFrame:
    """Exact linearly interpolated quantiles of ``value`` (per group of ``by``), fully distributed.

    Returns one row per group with columns ``n`` and ``q0``, ``q1``, ... for the given
    percentages, using the interpolation of Spark's ``percentile``: position p (n - 1),
    interpolated between the values at its floor and ceiling ranks.

    Values are first reduced to distinct (value, count) pairs, which are range-partitioned
    on (group, value). Each pair gets the span of ranks it covers from a running count inside
    its partition plus the counts of the group's earlier partitions, so no task ever holds a
    whole group. The counts per partition also tell where each wanted rank lies; it is looked
    up there. Equal neighbours give their own value, not a sum of rounded parts.
    """
    from ..session import checkpointed
    by = list(by)
    group = F.struct(*by) if by else F.lit(0)  # NULL keys form a group too
    counts = (df.where(F.col(value).isNotNull())
              .groupBy(group.alias("_g"), F.col(value).cast("double").alias("_v")).agg(F.count(F.lit(1)).alias("_c")))
    n_parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = counts.repartitionByRange(n_parts, "_g", "_v").withColumn("_pid", F.spark_partition_id())
    within = Window.partitionBy("_pid", "_g").orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    ordered = checkpointed(ordered.withColumn("_run", F.sum("_c").over(within)))
    # One row per partition and group from here on: small, whatever the number of values.
    parts = ordered.groupBy("_g", "_pid").agg(F.max("_run").alias("_t"))
    before = Window.partitionBy("_g").orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    parts = (parts.withColumn("_off", F.coalesce(F.sum("_t").over(before), F.lit(0)))
             .withColumn("n", F.sum("_t").over(Window.partitionBy("_g"))))
    position = (F.col("n") - 1) * F.col("_p")
    wanted = (parts.withColumn("_w", F.explode(F.array(*[F.struct(F.lit(i).alias("_i"), F.lit(float(p)).alias("_p"))
                                                         for i, p in enumerate(percentages)])))
              .select("_g", "_pid", "_off", "_t", "n", "_w.*")
              .withColumn("_rank", F.explode(F.array(F.floor(position) + 1, F.ceil(position) + 1)))
              .where((F.col("_rank") > F.col("_off")) & (F.col("_rank") <= F.col("_off") + F.col("_t"))))
    ends = F.col("_off") + F.col("_run")
    found = (ordered.join(F.broadcast(wanted.drop("_t")), ["_g", "_pid"])
             .where((F.col("_rank") > ends - F.col("_c")) & (F.col("_rank") <= ends))
             .groupBy("_g", "n", "_i", "_p").agg(F.min("_v").alias("_lo"), F.max("_v").alias("_hi")))
    share = position - F.floor(position)
    q = F.when(F.col("_lo") == F.col("_hi"), F.col("_lo")).otherwise(
        (F.ceil(position) - position) * F.col("_lo") + share * F.col("_hi"))
    wide = found.groupBy("_g", F.col("n").cast("long").alias("n")).agg(
        *[F.max(F.when(F.col("_i") == i, q)).alias(f"q{i}") for i in range(len(percentages))])
    return wide.select(*[F.col("_g")[c].alias(c) for c in by], "n", *[f"q{i}" for i in range(len(percentages))])
