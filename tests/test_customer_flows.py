"""Customers' moves between quarters: a hand-worked bridge, and segments against a plain rebuild."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict
from decimal import Decimal

from ledgerline.plans.customer_flows import revenue_bridge, segment_flow

SALES = "customer_id string, transaction_date timestamp_ntz, quantity decimal(10,2), price decimal(12,2)"


def sale(customer, month, price, year=2024, day=3):
    return customer, dt.datetime(year, month, day, 10), Decimal(1), None if price is None else Decimal(price)


def test_revenue_bridge(spark):
    sales = [sale("A", 1, 10), sale("A", 2, 5), sale("A", 4, 20), sale("A", 7, 20), sale("B", 2, 7), sale("B", 8, 9),
             sale("C", 5, 4), sale("C", 9, 3), sale("D", 3, 6, year=2025)]
    found = {tuple(r)[:4] + (float(r["revenue_change"]),) for r in revenue_bridge(spark.createDataFrame(sales, SALES)).collect()}
    assert found == {
        (2024, 1, "new", 2, 22.0),
        (2024, 2, "grown", 1, 5.0), (2024, 2, "lost", 1, -7.0), (2024, 2, "new", 1, 4.0),
        (2024, 3, "steady", 1, 0.0), (2024, 3, "returned", 1, 9.0), (2024, 3, "shrunk", 1, -1.0),
        (2024, 4, "lost", 3, -32.0),  # a quarter without any sale
        (2025, 1, "new", 1, 6.0)}
    assert revenue_bridge(spark.createDataFrame([], SALES)).count() == 0


def tertile(rank, n):
    return 1 if n == 1 else max(1, -(-3 * (rank - 1) // (n - 1)))


def segments_then(facts, end):
    """Each customer's (segment, monetary) from the facts before ``end``."""
    per = defaultdict(list)
    for customer, at, quantity, price in facts:
        if customer is not None and at < end:
            per[customer].append((at, quantity * price))
    figures = {c: ((end - max(rows)[0]).days, len(rows), sum(a for _, a in rows)) for c, rows in per.items()}
    score = [{c: tertile(i, len(figures)) for i, c in enumerate(sorted(figures, key=lambda c: (figures[c][k], c)), 1)} for k in range(3)]
    out = {}
    for c, (_, _, monetary) in figures.items():
        r, f, m = 4 - score[0][c], score[1][c], score[2][c]
        segment = ("Champions" if r == 3 and f >= 2 and m >= 2 else "At Risk" if r <= 2 and f >= 2 else "Newbies" if r == 3 and f == 1 else "Sleeping")
        out[c] = segment, monetary
    return out


def test_segment_flow(spark):
    rng = random.Random(5)
    facts = [sale(rng.choice([None, *"ABCDEFGHIJK"]), rng.choice([1, 2, 3, 7, 8, 9, 10, 11]), rng.randint(0, 9), rng.choice([2023, 2024]), rng.randint(1, 28))
             for _ in range(90)]
    until = dt.datetime(2024, 10, 1)  # the quarter that ends at this moment still counts
    expected, before = Counter(), {}
    for year, quarter in ((2023, 1), (2023, 3), (2023, 4), (2024, 1), (2024, 3)):
        now = segments_then(facts, dt.datetime(year + quarter // 4, quarter % 4 * 3 + 1, 1))
        for c, (segment, monetary) in now.items():
            expected[year, quarter, before.get(c, (None,))[0], segment] += 1000 + monetary / 1000  # both in one number
        before = now
    found = {tuple(r)[:4]: 1000 * r["customers"] + r["monetary"] / 1000 for r in segment_flow(spark.createDataFrame(facts, SALES), until).collect()}
    assert found == dict(expected)
    assert segment_flow(spark.createDataFrame(facts, SALES), dt.datetime(2020, 1, 1)).count() == 0
