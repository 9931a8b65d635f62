"""Column profiling: summaries, text quality, numeric distributions and value counts.

Wide tables are first unpivoted to (column_name, value) pairs, so each statistic is one
aggregation grouped by column name; distinct counts are planned by Spark as a partial
aggregate on (column_name, value) before the shuffle, which spreads even a column with
few distinct values across tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StringType


def type_name(dt) -> str:
    """Spark type name as written in schemas: string, long, decimal(10,6)."""
    if isinstance(dt, DecimalType):
        return dt.simpleString()
    return dt.typeName()


def column_summary(df: DataFrame) -> DataFrame:
    """Per column, in table order: position, name, type, non-NULL count and table rows."""
    spark = df.sparkSession
    aggs = [F.count(F.col(f"`{c}`")).alias(f"c{i}") for i, c in enumerate(df.columns)]
    counts = df.agg(F.count(F.lit(1)).alias("rows"), *aggs)
    meta = spark.createDataFrame(
        [(i + 1, f.name, type_name(f.dataType), f"c{i}") for i, f in enumerate(df.schema.fields)],
        "position int, column_name string, data_type string, _k string")
    long = counts.unpivot(["rows"], [f"c{i}" for i in range(len(df.columns))], "_k", "non_null")
    return (meta.join(long, "_k").select("position", "column_name", "data_type",
                                          F.col("non_null").cast("long"), F.col("rows").cast("long")))


def text_profile(df: DataFrame) -> DataFrame:
    """Per string column: NULLs, blanks, distinct non-NULL values and character length range."""
    text_cols = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
    long = df.select(*text_cols).unpivot([], text_cols, "column_name", "value")
    v = F.col("value")
    return long.groupBy("column_name").agg(
        F.count_if(v.isNull()).cast("long").alias("nulls"),
        F.count_if(v.isNotNull() & (F.regexp_replace(v, r"^\s+|\s+$", "") == "")).cast("long").alias("blanks"),
        F.count_distinct(v).cast("long").alias("distinct_values"),
        F.min(F.char_length(v)).cast("int").alias("min_length"),
        F.max(F.char_length(v)).cast("int").alias("max_length"))


def numeric_profile(df: DataFrame, measures: list[str]) -> DataFrame:
    """Per numeric column: n, mean, sample stddev, min, quartiles, max and zeros."""
    from .quantiles import exact_quantiles
    long = df.select(*[F.col(m).cast("double").alias(m) for m in measures]).unpivot([], measures, "measure", "v")
    v = F.col("v")
    moments = long.groupBy("measure").agg(
        F.count(v).cast("long").alias("n"), F.avg(v).alias("mean"), F.stddev_samp(v).alias("stddev"),
        F.min(v).alias("min"), F.max(v).alias("max"), F.count_if(v == 0).cast("long").alias("zeros"))
    quartiles = exact_quantiles(long, "v", [0.25, 0.5, 0.75], by=["measure"]).select(
        "measure", F.col("q0").alias("q1"), F.col("q1").alias("median"), F.col("q2").alias("q3"))
    return (moments.join(quartiles, "measure", "left")
            .select("measure", "n", "mean", "stddev", "min", "q1", "median", "q3", "max", "zeros"))


def value_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    """Per column and exact raw value (NULL included): lines and share of all lines."""
    long = df.select(*columns).unpivot([], columns, "column_name", "raw_value")
    per = long.groupBy("column_name", "raw_value").agg(F.count(F.lit(1)).cast("long").alias("lines"))
    total = df.agg(F.count(F.lit(1)).alias("t")).select("t").scalar()
    return per.withColumn("share", F.col("lines").cast("double") / total.cast("double"))


def histogram(df: DataFrame, column: str, bins: int = 10) -> DataFrame:
    """Equal-width histogram of a numeric column: bin number, its bounds and row count.

    The two bounds come from one aggregate (min, max; two numbers fetched to the driver);
    rows are then counted per ``width_bucket`` bin, so only one row per bin leaves each task.
    An input without values gives no rows.
    """
    v = F.col(column).cast("double")
    bounds = df.agg(F.min(v).alias("lo"), F.max(v).alias("hi")).first()
    if bounds["lo"] is None:
        return df.sparkSession.createDataFrame([], "bin int, lower double, upper double, rows long")
    lo, hi = float(bounds["lo"]), float(bounds["hi"])
    width = (hi - lo) / bins
    top = hi if width > 0 else lo + 1.0
    b = F.least(F.width_bucket(v, F.lit(lo), F.lit(top), F.lit(bins)), F.lit(bins))
    counted = df.where(v.isNotNull()).groupBy(b.alias("bin")).agg(F.count(F.lit(1)).cast("long").alias("rows"))
    return counted.select(F.col("bin").cast("int").alias("bin"), (F.lit(lo) + (F.col("bin") - 1) * width).alias("lower"),
                          (F.lit(lo) + F.col("bin") * width).alias("upper"), "rows")


def correlations(df: DataFrame, columns: list[str]) -> DataFrame:
    """Pearson correlation of every pair of numeric columns, from one aggregate."""
    pairs = [(a, b) for i, a in enumerate(columns) for b in columns[i + 1:]]
    aggs = [F.corr(F.col(a).cast("double"), F.col(b).cast("double")).alias(f"p{i}") for i, (a, b) in enumerate(pairs)]
    wide = df.agg(*aggs)
    spark = df.sparkSession
    meta = spark.createDataFrame([(f"p{i}", a, b) for i, (a, b) in enumerate(pairs)],
                                 "_k string, column_a string, column_b string")
    long = wide.unpivot([], [f"p{i}" for i in range(len(pairs))], "_k", "correlation")
    return meta.join(long, "_k").drop("_k")


def duplicate_rows(df: DataFrame) -> DataFrame:
    """One row: rows, distinct rows and exact duplicates (NULLs equal) of a table."""
    groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("n"))
    return groups.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("rows"),
                      F.count(F.lit(1)).cast("long").alias("distinct_rows")) \
        .withColumn("duplicates", F.col("rows") - F.col("distinct_rows"))
