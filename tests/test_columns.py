"""Column utilities and profile tables on small built rows."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from ledgerline.operators import columns as col_ops
from ledgerline.operators import profiling
from ledgerline.plans.measures import cohort_matrix


def test_header_and_column_utilities(spark):
    df = spark.createDataFrame([(1, 2, 3, 4)], ["Transaction ID", " Price ", "price_x", "Customer Id"])
    n = col_ops.normalize_column_names(df)
    assert n.columns == ["transaction_id", "price", "price_x", "customer_id"]
    assert col_ops.drop_columns(n, names=["absent"], containing=["_x"]).columns == ["transaction_id", "price", "customer_id"]
    dup = spark.createDataFrame([(1, 2, 3)], ["a", "b", "c"]).toDF("a", "b", "a")
    assert col_ops.drop_duplicate_columns(dup).collect()[0].asDict() == {"a": 1, "b": 2}
    assert col_ops.ensure_column(n, "product_name", "Other").first()["product_name"] == "Other"
    assert col_ops.ensure_column(n, "price", 0).first()["price"] == 2


def test_update_map_and_scale(spark):
    df = spark.createDataFrame([("C1", "Low"), ("C2", "Low"), ("C3", None)], "customer_id string, tier string")
    up = col_ops.update_where(df, F.col("customer_id") == "C2", "tier", "High")
    assert [r["tier"] for r in up.orderBy("customer_id").collect()] == ["Low", "High", None]
    mapped = df.select(col_ops.map_labels("tier", {"Low": 1}).alias("m")).collect()
    assert [r["m"] for r in mapped] == [1, 1, None]
    assert df.select(col_ops.scale_units(F.lit(2_500_000), 1_000_000).alias("x")).first()["x"] == 2.5


def test_histogram_matches_numpy(spark):
    vals = [float(v) for v in [1, 2, 2, 3, 5, 8, 13, 21, 34, 55]]
    df = spark.createDataFrame([(v,) for v in vals] + [(None,)], "v double")
    got = {r["bin"]: r["rows"] for r in profiling.histogram(df, "v", 5).collect()}
    counts, _ = np.histogram(vals, bins=5)
    assert [got.get(i + 1, 0) for i in range(5)] == list(counts)


def test_correlations_and_duplicates(spark):
    rows = [(1.0, 2.0, 5.0), (2.0, 4.0, 3.0), (3.0, 6.5, 4.0), (4.0, 8.0, 1.0), (4.0, 8.0, 1.0)]
    df = spark.createDataFrame(rows, "a double, b double, c double")
    got = {(r["column_a"], r["column_b"]): r["correlation"] for r in profiling.correlations(df, ["a", "b", "c"]).collect()}
    arr = np.array(rows)
    assert math.isclose(got[("a", "b")], np.corrcoef(arr[:, 0], arr[:, 1])[0, 1], rel_tol=1e-9)
    assert math.isclose(got[("b", "c")], np.corrcoef(arr[:, 1], arr[:, 2])[0, 1], rel_tol=1e-9)
    d = profiling.duplicate_rows(df).first()
    assert (d["rows"], d["distinct_rows"], d["duplicates"]) == (5, 4, 1)


def test_cohort_matrix_is_wide_with_null_gaps(spark):
    long = spark.createDataFrame([("2024-01", 0, 1.0), ("2024-01", 2, 0.5), ("2024-02", 0, 1.0)],
                                 "cohort_month string, month_offset int, retention double")
    wide = {r["cohort_month"]: r for r in cohort_matrix(long, 2).collect()}
    assert wide["2024-01"]["0"] == 1.0 and wide["2024-01"]["1"] is None and wide["2024-01"]["2"] == 0.5
    assert wide["2024-02"]["2"] is None
