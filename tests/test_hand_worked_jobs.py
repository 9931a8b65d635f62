"""Jobs whose results are worked out by hand, on small made-up tables."""

from __future__ import annotations

from collections import Counter
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerline.jobs import warehouse_jobs as wh
from ledgerline.plans import loadprep, measures
from ledgerline.plans import notebook as nb

from landed import batches, rfm, tx, write_tables


def test_landed_tables(spark, tmp_path):
    folder = str(tmp_path)
    lines = [tx(1, 1, "T1", "2024-01-05", "C1", "Laptop", "1", "100"), tx(1, 2, "T2", "2024-01-05", "C1", "lap", "1", "300"),
             tx(1, 3, "T3", "2024-01-05", "C1", "Tablet", "1", "50"), tx(2, 1, "T4", "2024-07-05", "C1", "Laptop", "1", "250"),
             tx(2, 2, "T5", "2024-07-05", "C1", "Laptop", "1", "251"), tx(2, 3, "T6", "2024-07-05", "C1", "Laptop", "1", "-5")]
    write_tables(spark, folder, lines, [rfm(1, 1, " C1 ", " High ", segment=""), rfm(1, 2, "C1", "Low"), rfm(1, 3, " ", "Low")], batches(3))
    # The latest batch with the product sets its price: the refund counts with the median of 250 and 251.
    assert {r["product_name"]: r["base_price"] for r in wh.core_dim_product(spark, folder).collect()} == {
        "Laptop": Decimal("250.50"), "Tablet": Decimal("50.00")}
    assert {tuple(r) for r in wh.product_median_price(spark, folder).collect()} == {
        ("Laptop", 4, Decimal("250.50")), ("Tablet", 1, Decimal("50.00"))}
    staged = {(r["batch_id"], r["kind"]): r["lines_staged"] for r in wh.stage_landed_files(spark, folder).collect()}
    assert staged == {(1, "transactions"): 3, (2, "transactions"): 3, (3, "transactions"): 0, (1, "rfm"): 3, (2, "rfm"): 0, (3, "rfm"): 0}
    snapshot, = wh.prepare_rfm_snapshot(spark, folder).collect()
    assert (snapshot["customer_id"], snapshot["value_tier"], snapshot["segment"], snapshot["monetary"]) == ("C1", "High", None, Decimal("1234.5"))


def test_geo_revenue(spark):
    clean = spark.createDataFrame([("Laptop", Decimal(10)), ("Laptop", None), ("Tablet", Decimal(5)), ("Other", Decimal(7))],
                                  "product_name string, total_amount decimal(14,2)")
    of = spark.createDataFrame([("Laptop", "Quay"), ("Tablet", "Mill")], "product_name string, branch string")
    where = spark.createDataFrame([("Quay", "Riga", "Latvia", "Ann", 1.0, 2.0), ("Mill", "Riga", "Latvia", "Bo", 1.0, 2.0)],
                                  "branch string, city string, country string, manager string, lat double, lon double")
    found = {tuple(r) for r in nb.geo_revenue(nb.enrich_branches(clean, of, where)).collect()}
    assert found == {("Latvia", "Riga", 1.0, 2.0, Decimal(15)), (None, None, None, None, Decimal(7))}


def test_discounts_follow_their_weights(spark):
    clean = spark.range(20_000).select(F.concat(F.lit("T"), "id").alias("transaction_id"), F.lit("Laptop").alias("product_name"),
                                       F.lit(Decimal(100)).cast("decimal(14,2)").alias("total_amount"))
    drawn = {float(r[0]): r[1] / 20_000 for r in clean.groupBy(nb.assign_discount("transaction_id")).count().collect()}
    assert drawn.keys() == set(nb.DISCOUNT_LEVELS)
    assert all(abs(drawn[level] - weight) < 0.015 for level, weight in zip(nb.DISCOUNT_LEVELS, nb.DISCOUNT_WEIGHTS))
    row, = nb.discount_margin_by_product(clean).collect()
    mean = sum(level * share for level, share in drawn.items())
    assert row["lines"] == 20_000 and row["revenue"] == 2_000_000 and abs(row["mean_discount"] - mean) < 1e-6
    assert abs(float(row["margin"]) - 2_000_000 * 0.4 * (1 - mean)) < 0.01


def test_branches_are_dealt_evenly_and_repeatably(spark):
    names = ["a", "b", "c"]
    branches = spark.createDataFrame([(n, *"vwxyz") for n in names], "branch string, city string, country string, region string, department string, manager string")
    lines = spark.range(3000).select(F.lit(1).alias("batch_id"), F.col("id").alias("line_no"))
    dealt = [{r["line_no"]: r["branch"] for r in loadprep.assign_branch(rows, branches).collect()} for rows in (lines, lines.repartition(5))]
    assert dealt[0] == dealt[1] and all(900 < n < 1100 for n in Counter(dealt[0].values()).values())


def test_reconciliation(spark, monkeypatch):
    computed = spark.createDataFrame([("revenue", 100.0), ("orders", 3.0), ("only computed", 1.0)], "measure string, computed double")
    monkeypatch.setattr(measures, "computed_measures", lambda sales, dim: computed)
    reported = spark.createDataFrame([("revenue", Decimal("100.01"), "dashboard"), ("orders", Decimal(4), "dashboard"),
                                      ("only reported", Decimal(5), "dashboard"), ("orders", Decimal(3), "draft")],
                                     "measure string, reported_value decimal(18,2), source string")
    found = {r["measure"]: (r["difference"], r["matches"]) for r in measures.reconcile_reported_measures(None, None, reported, tolerance=0.02).collect()}
    assert found["orders"] == (-1.0, False) and found["revenue"][1] and abs(found["revenue"][0] + 0.01) < 1e-9
    assert found["only computed"] == found["only reported"] == (None, False)
