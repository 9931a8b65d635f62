"""Distributed operators checked against brute-force Python on small built rows."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerline.jobs.warehouse_jobs import overlapping_version_pairs
from ledgerline.operators.fingerprint import row_digest
from ledgerline.operators.quantiles import box_stats
from ledgerline.operators.ranking import first_per_key, first_rows, global_row_number


def test_global_row_number_matches_sorted_order(spark):
    rnd = random.Random(7)
    rows = [(rnd.randint(0, 20), f"k{i:04d}") for i in range(500)]
    df = spark.createDataFrame(rows, "v int, k string").repartition(5)
    got = global_row_number(df, ["v", "k"], "rn", partitions=6).select("v", "k", "rn").collect()
    expected = {r: i + 1 for i, r in enumerate(sorted(rows))}
    assert len(got) == len(rows)
    assert all(expected[(g["v"], g["k"])] == g["rn"] for g in got)


def test_global_row_number_single_row_and_empty(spark):
    one = spark.createDataFrame([(1, "a")], "v int, k string")
    assert global_row_number(one, ["v", "k"]).first()["row_num"] == 1
    empty = spark.createDataFrame([], "v int, k string")
    assert global_row_number(empty, ["v", "k"]).count() == 0


def test_first_per_key_groups_nulls_and_takes_earliest(spark):
    rows = [(None, 3, "c"), (None, 1, "a"), ("x", 2, "b"), ("x", 0, "z"), ("y", 5, "q")]
    df = spark.createDataFrame(rows, "k string, o int, payload string")
    got = {r["k"]: (r["o"], r["payload"]) for r in first_per_key(df, ["k"], ["o"]).collect()}
    assert got == {None: (1, "a"), "x": (0, "z"), "y": (5, "q")}


def test_box_stats_match_numpy(spark):
    rnd = random.Random(3)
    rows = [("a", float(rnd.randint(1, 100))) for _ in range(101)] + [("a", 1000.0), ("b", 5.0), ("b", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r["g"]: r for r in box_stats(df, "v", "g").collect()}
    a = np.array([v for g, v in rows if g == "a"])
    q1, med, q3 = np.percentile(a, [25, 50, 75])
    lo, hi = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
    assert got["a"]["n"] == len(a)
    assert abs(got["a"]["q1"] - q1) < 1e-9 and abs(got["a"]["median"] - med) < 1e-9 and abs(got["a"]["q3"] - q3) < 1e-9
    assert got["a"]["lower_whisker"] == a[a >= lo].min() and got["a"]["upper_whisker"] == a[a <= hi].max()
    assert got["a"]["outliers"] == int(((a < lo) | (a > hi)).sum())
    assert got["b"]["n"] == 1 and got["b"]["outliers"] == 0


def test_overlap_sweep_matches_all_pairs(spark):
    import datetime as dt

    def ts(d):
        return dt.datetime(2024, 1, d)

    versions = [("c1", ts(1), ts(5)), ("c1", ts(5), None),                   # well formed
                ("c2", ts(1), ts(10)), ("c2", ts(3), ts(4)), ("c2", ts(5), None),  # overlaps
                ("c3", ts(2), None)]
    df = spark.createDataFrame(versions, "customer_id string, valid_from timestamp_ntz, valid_to timestamp_ntz")
    got = {r["customer_id"]: r["pairs"] for r in overlapping_version_pairs(df).collect()}
    far = dt.datetime(9999, 12, 31)

    def brute(c):
        vs = [(a, b or far) for k, a, b in versions if k == c]
        return sum(1 for i in range(len(vs)) for j in range(i + 1, len(vs))
                   if vs[i][0] < vs[j][1] and vs[j][0] < vs[i][1])

    assert got == {c: brute(c) for c in ("c1", "c2", "c3")}


def test_first_rows_matches_first_per_key(spark):
    rnd = random.Random(11)
    rows = [(rnd.choice([None, "a", "b", "c"]), i, rnd.randint(0, 5)) for i in range(300)]
    df = spark.createDataFrame(rows, "k string, pos long, v int")
    a = sorted((r["k"] or "", r["pos"]) for r in first_rows(df, ["k"], "pos").collect())
    b = sorted((r["k"] or "", r["pos"]) for r in first_per_key(df, ["k"], ["pos"]).collect())
    assert a == b and len(a) == 4


def test_exact_quantiles_match_numpy_and_spark(spark):
    from pyspark.sql import functions as F

    from ledgerline.operators.quantiles import exact_quantiles

    rnd = random.Random(1)
    rows = [(rnd.choice(["a", "b", "c"]), float(rnd.randint(0, 50)) / 4) for _ in range(777)]
    rows += [("a", None), ("d", 3.0)]
    df = spark.createDataFrame(rows, "g string, v double")
    ps = [0.25, 1 / 3, 0.5, 2 / 3, 0.75]
    got = {r["g"]: r for r in exact_quantiles(df, "v", ps, by=["g"]).collect()}
    for g in ["a", "b", "c", "d"]:
        vals = np.array([v for k, v in rows if k == g and v is not None])
        assert got[g]["n"] == len(vals)
        for i, e in enumerate(np.percentile(vals, [p * 100 for p in ps])):
            assert abs(got[g][f"q{i}"] - e) < 1e-9
    whole = exact_quantiles(df, "v", ps).first()
    spark_q = df.agg(*[F.percentile("v", F.lit(p)).alias(f"s{i}") for i, p in enumerate(ps)]).first()
    assert all(whole[f"q{i}"] == spark_q[f"s{i}"] for i in range(len(ps)))
    assert exact_quantiles(df.where("v is null"), "v", ps).count() == 0
    tied = exact_quantiles(spark.createDataFrame([(15.12,)] * 5 + [(20.0,)], "v double"), "v", [1 / 3, 2 / 3]).first()
    assert (tied["q0"], tied["q1"]) == (15.12, 15.12)


def test_row_digests_are_equal_for_equal_rows_only(spark):
    rows = [("a", None), (None, "a"), ("ab", "c"), ("a", "bc"), ("", None), (None, None), (None, None), ("1:a", "-")]
    df = spark.createDataFrame(rows, "x string, y string").select("x", "y", row_digest("x", "y").alias("d"))
    assert df.select("d").distinct().count() == df.select("x", "y").distinct().count() == 7
