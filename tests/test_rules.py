"""Edge cases of the exploration and warehouse rule sets on made-up landed lines."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from ledgerline.plans import notebook as nb
from ledgerline.plans.prepare import prepare_facts

from landed import BATCH_SCHEMA, TX_SCHEMA, batches, tx


def _frames(spark, rows, n_batches=1):
    return spark.createDataFrame(rows, TX_SCHEMA), spark.createDataFrame(batches(n_batches), BATCH_SCHEMA)


def test_notebook_median_cascade_and_refund(spark):
    # Made-up lines: raw names A, B, C with the price pattern of the cascade case.
    rows = [tx(1, 1, "T1", "2024-01-01", "C1", "A", "1", "10"),
            tx(1, 2, "T2", "2024-01-02", "C1", "A", "1", None),
            tx(1, 3, "T3", "2024-01-03", "C1", "A", "1", "nan"),
            tx(1, 4, "T4", "2024-01-04", "C2", "B", "1", "40"),
            tx(1, 5, "T5", "2024-01-05", "C2", "B", "1", "50"),
            tx(1, 6, "T6", "2024-01-06", "C3", "C", "1", "N/A")]
    clean = {r["transaction_id"]: r for r in nb.clean_transactions(*_frames(spark, rows)).collect()}
    assert clean["T2"]["price"] == Decimal("10.00") and clean["T3"]["price"] == Decimal("10.00")
    # C takes the overall median of the filled prices (10, 10, 10, 40, 50), not of 10, 40, 50.
    assert clean["T6"]["price"] == Decimal("10.00")


def test_notebook_refund(spark):
    rows = [tx(1, 1, "T1", "2024-01-07", "C3", "hea", "2", "$-20.00"),
            tx(1, 2, "T2", "2024-01-08", "C3", "earbuds", "1", "600")]
    clean = {r["transaction_id"]: r for r in nb.clean_transactions(*_frames(spark, rows)).collect()}
    assert clean["T1"]["is_refund"] == 1 and clean["T1"]["price"] == Decimal("20.00")
    assert clean["T1"]["total_amount"] == Decimal("0.00") and clean["T1"]["product_name"] == "Headphones"
    assert clean["T2"]["price_category"] == "High" and clean["T2"]["product_name"] == "Headphones"


def test_notebook_dedup_order_loses_both(spark):
    # One id twice, the first line without a customer: the exploration rules keep neither.
    rows = [tx(1, 1, "T1", "2024-01-01", None, "Laptop", "1", "10"),
            tx(1, 2, "T1", "2024-01-01", "C1", "Laptop", "1", "10"),
            tx(1, 3, "T2", "2024-01-01", "C1", "Laptop", "1", "10"),
            tx(1, 4, "T2", "2024-01-01", "C1", "Laptop", "1", "10")]
    clean = nb.clean_transactions(*_frames(spark, rows)).collect()
    assert [r["transaction_id"] for r in clean] == ["T2"]
    dropped = nb.exact_duplicates_dropped(nb.parse_lines(*_frames(spark, rows))).first()
    assert dropped["lines"] == 4 and dropped["exact_duplicates_dropped"] == 1


def test_warehouse_keeps_second_line_and_rounds_half_cent_median(spark):
    rows = [tx(1, 1, "T1", "2024-01-01", "", "Laptop", "1", "10"),
            tx(1, 2, "T1", "2024-01-01", "C1", "Laptop", "1", "10.00"),
            tx(1, 3, "T2", "2024-01-02", "C1", "Laptop", "1", "10.01"),
            tx(1, 4, "T3", "2024-01-03", "C1", "Laptop", "0", "abc"),
            tx(1, 5, "T4", "2024-01-04", "C1", "Gift Card", "-3", None)]
    facts = {r["transaction_id"]: r for r in prepare_facts(*_frames(spark, rows)).collect()}
    assert facts["T1"]["customer_id"] == "C1"
    assert facts["T3"]["price"] == Decimal("10.01")  # median 10.005 rounds half-up
    assert facts["T3"]["quantity"] == Decimal("1.00")
    assert facts["T4"]["price"] == Decimal("0.00") and facts["T4"]["product_name"] == "Other"


def test_tier_edges_first_match_wins_on_ties(spark):
    rows = [tx(1, i, f"T{i}", "2024-01-01", "C1", "Laptop", "1", "100") for i in range(1, 7)]
    clean = nb.clean_transactions(*_frames(spark, rows))
    tiers = {r["value_tier"]: r["lines"] for r in nb.tier_edges_table(clean).collect()}
    assert tiers == {"Low": 6, "Medium": 0, "High": 0}


def test_rfm_ranks_break_ties_by_customer(spark):
    # Made-up lines: nine customers tied on every measure; ranks follow the customer id.
    rows = [tx(1, i, f"T{i}", "2024-01-01", f"C{i}", "Laptop", "1", "100") for i in range(1, 10)]
    found = {r["customer_id"]: r["rfm_score"] for r in nb.rfm_table(nb.clean_transactions(*_frames(spark, rows))).collect()}
    assert found == {f"C{i}": ("311", "222", "133")[(i - 1) // 3] for i in range(1, 10)}


def test_tied_amounts_with_cents_are_all_low(spark):
    rows = [tx(1, i, f"T{i}", "2024-01-01", "C1", "Laptop", "1", "15.12") for i in range(1, 6)]
    clean = nb.clean_transactions(*_frames(spark, rows))
    assert {r["value_tier"]: r["lines"] for r in nb.tier_edges_table(clean).collect()} == {"Low": 5, "Medium": 0, "High": 0}


def test_missing_prices_are_filled_without_moving_the_lines(spark):
    lines = spark.createDataFrame([("Laptop", 10), ("Laptop", None), ("Tab", None)], "product_name string, price int")
    filled = nb.impute_prices(lines.withColumn("price", F.col("price").cast("decimal(12,2)")))
    assert "SortMergeJoin" not in filled._jdf.queryExecution().sparkPlan().toString()
    assert sorted((r["product_name"], int(r["price"])) for r in filled.collect()) == [("Laptop", 10), ("Laptop", 10), ("Tab", 10)]
