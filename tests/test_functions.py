"""Column expressions on small hand-built rows, including odd ones."""

from __future__ import annotations

import datetime
import itertools
import math
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerline.functions import categories as cat
from ledgerline.functions import parsing as P
from ledgerline.functions import rfm as R


def _one_col(spark, values, f, typ="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {typ}")
    return [r[0] for r in df.select(f(F.col("v"))).collect()]


def test_landed_timestamp_is_strict(spark):
    vals = ["2024-02-29", "2024-02-30", "2023-13-01", "2023-04-31", "2023-12-04 19:31:46",
            "2023-12-04 25:31:46", "2024-1-1", "20240-01-01", "", None, "2024-01-01 "]
    got = _one_col(spark, vals, P.parse_landed_timestamp)
    assert got[0] == datetime.datetime(2024, 2, 29)
    assert got[1] is None and got[2] is None and got[3] is None
    assert got[4] == datetime.datetime(2023, 12, 4, 19, 31, 46)
    assert all(g is None for g in got[5:])


def test_money_parsing_rule_sets(spark):
    vals = ["123.45", "$123.45", "1,234.50", " 123.45 ", "-20.00", "$-20.00", "abc", "nan", "N/A", "", None, "0"]
    warehouse = _one_col(spark, vals, lambda c: P.parse_money(c, 12, 2))
    assert warehouse[:6] == [Decimal("123.45"), Decimal("123.45"), Decimal("1234.50"), Decimal("123.45"),
                             Decimal("-20.00"), Decimal("-20.00")]
    assert warehouse[6:11] == [None] * 5 and warehouse[11] == Decimal("0.00")
    notebook = _one_col(spark, vals, lambda c: P.parse_dollar_amount(c, 12, 2))
    assert notebook[2] is None  # '1,234.50' is not a number once only '$' is removed
    assert notebook[5] == Decimal("-20.00")


def test_product_rules_differ_on_earbuds(spark):
    vals = ["earbuds", " Headphones", "hea", "Phone", "sm", "Coffeemaker", "T", "lap", "Notebook PC",
            "Gift Card", "", None]
    wh = _one_col(spark, vals, cat.classify_product)
    nb = _one_col(spark, vals, lambda c: cat.classify_product(c, cat.NOTEBOOK_PRODUCT_RULES))
    assert wh == ["Other", "Headphones", "Headphones", "Smartphone", "Smartphone", "Coffee Machine", "Tablet",
                  "Laptop", "Other", "Other", "Other", "Other"]
    assert nb[0] == "Headphones" and nb[1:] == wh[1:]


def test_status_and_payment(spark):
    st = _one_col(spark, ["Completed", " COMPLETED ", "complete", "pending", "failed", "unknown", "<NA>", None],
                  cat.standardize_status)
    assert st == ["Completed", "Completed", "Completed", "Pending", "Failed"] + ["Not specified"] * 3
    pay = _one_col(spark, ["Credit Card", "creditcard", "credit_card", "pay pal", "PayPal ", "CASH",
                           "Bank Transfer", "nan", None], cat.standardize_payment)
    assert pay == ["Credit Card"] * 3 + ["PayPal", "PayPal", "Cash", None, None, None]


def test_capitalize_like_python(spark):
    vals = ["t10000019831", " C001", "pay pal", "COFFEE MACHINE", "x", None]
    got = _one_col(spark, vals, cat.capitalize_first)
    assert got == [v.capitalize() if v is not None else None for v in vals]


def test_fixed_bins_and_price_bands(spark):
    tiers = _one_col(spark, [None, -5.0, 100.0, 100.01, 1000.0, 1000.01], cat.fixed_value_tier, "double")
    assert tiers == ["Low", "Low", "Low", "Medium", "Medium", "High"]
    bands = _one_col(spark, [None, 500.0, 500.01, 1000.01], lambda c: cat.price_category(c), "double")
    assert bands == ["Standard", "Standard", "High", "High"]
    three = _one_col(spark, [None, 500.0, 500.01, 1000.01], lambda c: cat.price_category(c, True), "double")
    assert three == ["Standard", "Standard", "High", "Premium"]


def _tertile_bucket(rank: int, n: int) -> int:
    if n == 1:
        return 1
    return max(1, math.ceil(3 * (rank - 1) / (n - 1)))


def test_rank_tertiles_match_interpolated_cut(spark):
    rows = [(r, n) for n in range(1, 41) for r in range(1, n + 1)]
    df = spark.createDataFrame(rows, "r long, n long")
    got = [x[0] for x in df.select(R.rank_tertile(F.col("r"), F.col("n"))).collect()]
    assert got == [_tertile_bucket(r, n) for r, n in rows]
    five = [_tertile_bucket(r, 5) for r in range(1, 6)]
    assert five == [1, 1, 2, 3, 3]  # ntile(3) would give 1, 1, 2, 2, 3


def test_segments_of_all_27_codes(spark):
    codes = list(itertools.product([1, 2, 3], repeat=3))
    df = spark.createDataFrame(codes, "r int, f int, m int")
    segs = [x[0] for x in df.select(R.rfm_segment("r", "f", "m")).collect()]
    counts = {s: segs.count(s) for s in set(segs)}
    assert counts == {"Champions": 4, "At Risk": 12, "Newbies": 3, "Sleeping": 8}
    assert segs[codes.index((3, 2, 1))] == "Sleeping"
