"""The approximate jobs stay within their stated error bounds (checked against exact values)."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from ledgerline.jobs import exploration_jobs as ex
from ledgerline.jobs import measure_jobs as ms
from ledgerline.jobs import warehouse_jobs as wh
from ledgerline.plans.prepare import prepared_before_imputation
from ledgerline.plans.warehouse import loaded_warehouse
from ledgerline.sources.tables import read_table


def _rank_quantile(sorted_vals, p, upper):
    """Quantile by rank without interpolation (lower or upper neighbour)."""
    pos = p * (len(sorted_vals) - 1)
    return sorted_vals[math.ceil(pos)] if upper else sorted_vals[math.floor(pos)]


def test_approx_median_price_is_an_actual_price_near_the_middle(spark, small_dir):
    pre = prepared_before_imputation(read_table(spark, small_dir, "raw_transactions"),
                                     read_table(spark, small_dir, "load_batches"))
    prices = {}
    for r in pre.where(F.col("price").isNotNull()).select("product_name", "price").collect():
        prices.setdefault(r["product_name"], []).append(float(r["price"]))
    got = {r["product_name"]: r for r in wh.approx_product_median_price(spark, small_dir).collect()}
    assert set(got) == set(prices)
    for name, vals in prices.items():
        vals.sort()
        m = float(got[name]["median_price"])
        assert got[name]["n_prices"] == len(vals) and m in vals
        assert _rank_quantile(vals, 0.49, False) <= m <= _rank_quantile(vals, 0.51, True)


def test_approx_tier_edges_fall_in_their_bands(spark, small_dir):
    amounts = sorted(float(r[0]) for r in ex.notebook_clean_transactions(spark, small_dir)
                     .where(F.col("total_amount").isNotNull()).select("total_amount").collect())
    rows = {r["value_tier"]: r for r in ex.approx_amount_tier_edges(spark, small_dir).collect()}
    e1, e2 = rows["Low"]["upper_edge"], rows["Medium"]["upper_edge"]
    assert np.quantile(amounts, 0.32) <= e1 <= np.quantile(amounts, 0.35)
    assert np.quantile(amounts, 0.65) <= e2 <= np.quantile(amounts, 0.68)
    assert sum(r["lines"] for r in rows.values()) == len(amounts)
    assert rows["Low"]["lines"] == sum(1 for a in amounts if a <= e1)


def test_approx_monthly_customers_within_five_percent(spark, small_dir):
    sales = loaded_warehouse(spark, small_dir).table("mart", "fact_sales")
    exact = {r["month"]: r["c"] for r in sales.groupBy(F.date_format("transaction_date", "yyyy-MM").alias("month"))
             .agg(F.count_distinct("customer_id").alias("c")).collect()}
    got = {r["month"]: r for r in ms.approx_monthly_customers(spark, small_dir).collect()}
    assert set(got) == set(exact)
    for month, c in exact.items():
        assert abs(got[month]["customers_approx"] - c) <= 0.05 * c
