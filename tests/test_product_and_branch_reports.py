"""Affinity, branch spellings, chart data and the load scenario on hand-worked rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from ledgerline.plans.affinity import product_affinity
from ledgerline.plans.branches import OUTPUT_ORDER, branch_spellings
from ledgerline.plans.loadprep import delta_scenario
from ledgerline.plans.notebook import chart_data


def test_product_affinity(spark):
    bought = {"C1": "AAB", "C2": "AB", "C3": "ABC", "C4": "C", "C5": "D"}
    sales = spark.createDataFrame([(c, p) for c, ps in bought.items() for p in ps], "customer_id string, product_name string")
    found = {tuple(r) for r in product_affinity(sales).collect()}
    assert found == {("A", "B", 3, 3, 3, 0.6, 5 / 3), ("A", "C", 3, 2, 1, 0.2, 5 / 6), ("B", "C", 3, 2, 1, 0.2, 5 / 6)}
    assert product_affinity(sales.limit(0)).count() == 0


def test_branch_spellings(spark):
    main = ("Old Mill", "Gdansk", "Poland", "North", "Retail", "Ann")
    spelling = (" old  mill", "GDANSK", "Poland", "North", "Retail", "Ann")
    missing = ("Old Mill", None, "Poland", "North", "Retail", "Ann")
    other = ("Old Mill", "Sopot", "Poland", "North", "Retail", "Ann")
    also_null = ("Old Mill", None, "poland", "North", "Retail", None)
    alone = ("Quay", "Gdansk", None, None, None, None)
    schema = ", ".join(f"{c} string" for c in OUTPUT_ORDER)
    dim = spark.createDataFrame([main, spelling, missing, other, also_null, alone], schema)
    facts = spark.createDataFrame([main] * 3 + [spelling] * 2 + [missing] * 9, schema)
    found = {tuple(r)[:6]: tuple(r)[6:] for r in branch_spellings(dim, facts).collect()}
    assert found == {main: (5, 3, "main", *main), spelling: (5, 2, "spelling", *main), missing: (5, 9, "missing", *main),
                     other: (5, 0, "other", *main), also_null: (5, 0, "missing", *main)}


def test_chart_data(spark):
    day = lambda d: dt.datetime(2024, 1, d, 10)
    clean = spark.createDataFrame(
        [("T1", day(1), "C1", "Laptop", Decimal(2), Decimal(3000)), ("T2", day(3), "C1", "Laptop", Decimal(1), Decimal(1000)),
         ("T3", None, "C2", "Tablet", Decimal(4), None)],
        "transaction_id string, transaction_date timestamp_ntz, customer_id string, product_name string, quantity decimal(10,2), total_amount decimal(14,2)")
    rows = {(r["chart"], r["series"], r["x"]): (r["axis"], r["value"]) for r in chart_data(clean).collect()}
    assert len(rows) == 4 + 4 + 2
    assert rows["trend", "Daily Revenue (Raw)", "2024-01-03"] == ("Total Amount (k$)", 1.0)
    assert rows["trend", "7-Day Average (Smooth Trend)", "2024-01-03"] == ("Total Amount (k$)", 2.0)
    assert rows["products", "Total Revenue (Millions $)", "Laptop"] == ("Revenue (Millions $)", 0.004)
    assert rows["products", "Total Quantity (Thousands Units)", "Tablet"] == ("Units Sold (Thousands)", 0.004)
    assert rows["monthly", "Monthly Average Transaction Value (ATV)", "2024-01"] == ("ATV (k$)", 2.0)
    assert rows["monthly", "Monthly Average Revenue Per User (ARPU)", "2024-01"] == ("ARPU (k$)", 4.0)


def test_delta_scenario(spark):
    def line(n, kind, customer):
        return (1, n, kind, f"T{n}", dt.datetime(2024, 1, n), customer, "Tablet", Decimal(1), Decimal(50), Decimal(50), "Quay", "Sopot", "Low")
    lines = spark.createDataFrame(
        [line(1, "initial", None), line(2, "initial", ""), line(3, "initial", "C7"), line(4, "initial", "C1"),
         line(5, "delta", "C2"), line(6, "delta", "C7"), line(7, "delta", None)],
        "batch_id long, line_no long, load_file string, transaction_id string, transaction_date timestamp_ntz, customer_id string, "
        "product_name string, quantity decimal(10,2), price decimal(12,2), total_amount decimal(14,2), branch string, city string, value_tier string")
    branches = spark.createDataFrame([("Quay", "Sopot", "Poland", "North", "Retail", "Ann")], ", ".join(f"{c} string" for c in OUTPUT_ORDER))
    rows = delta_scenario(lines, branches, replays=3).collect()
    by = {k: [r for r in rows if r["origin"] == k] for k in ("delta", "replay", "new")}
    assert {r["line_no"]: (r["product_name"], r["value_tier"]) for r in by["delta"]} == {
        5: ("Smartphone", "Low"), 6: ("Tablet", "High"), 7: ("Tablet", "Low")}
    assert len({r["line_no"] for r in by["replay"]}) == 3 and all(r["line_no"] < 5 for r in by["replay"])
    assert all((r["value_tier"] == "High") == (r["customer_id"] == "C7") for r in by["replay"])
    assert {(r["transaction_id"], r["total_amount"], r["branch"], r["batch_id"], r["line_no"]) for r in by["new"]} == {
        ("T_NEW_9991", Decimal(500), "Quay", None, None), ("T_NEW_9992", Decimal(2400), "Quay", None, None)}
    assert {tuple(r) for r in rows} == {tuple(r) for r in delta_scenario(lines, branches, replays=3).collect()}
