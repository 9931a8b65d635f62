"""Repurchase scores on made-up customers who buy at different rates."""

from __future__ import annotations

import datetime as dt
import random

from ledgerline.plans.propensity import repurchase_propensity

AT = dt.datetime(2024, 7, 1, 2)
SCHEMA = "customer_id string, transaction_date timestamp_ntz"


def rank_quality(pairs: list[tuple]) -> float:
    """The share of (buyer, other) pairs in which the buyer has the higher value; ties count half."""
    yes, no = ([v for v, bought in pairs if bought is b] for b in (True, False))
    return sum((a > b) + (a == b) / 2 for a in yes for b in no) / (len(yes) * len(no))


def test_backtest_beats_the_last_purchase_and_sees_no_future(spark):
    rng = random.Random(6)
    sales = []
    for c in range(400):
        day, gap = rng.uniform(0, 300), rng.choice([40, 150, 600])
        while day < 1100:
            sales.append((f"C{c}", AT - dt.timedelta(days=1000 - day)))
            day += rng.expovariate(1 / gap)
    found = {r["customer_id"]: r for r in repurchase_propensity(spark.createDataFrame(sales, SCHEMA), AT).collect()}
    before = AT - dt.timedelta(days=90)
    last = {c: max((t for x, t in sales if x == c and t < before), default=None) for c in found}
    assert set(found) == {c for c, t in sales if t < AT}
    for c, r in found.items():
        assert 0 <= r["score"] <= 1 and (r["backtest_score"] is None) == (r["bought"] is None) == (last[c] is None)
        assert r["bought"] is None or r["bought"] == any(x == c and before <= t < AT for x, t in sales)
    tested = [r for r in found.values() if r["bought"] is not None]
    assert rank_quality([(r["backtest_score"], r["bought"]) for r in tested]) > rank_quality([(last[r["customer_id"]], r["bought"]) for r in tested])
    assert abs(sum(r["backtest_score"] - r["bought"] for r in tested)) / len(tested) < 0.1
    # Other sales after the backtest's start leave its scores as they are.
    other = [s for s in sales if s[1] < before] + [(c, before) for c in found]
    again = {r["customer_id"]: r["backtest_score"] for r in repurchase_propensity(spark.createDataFrame(other, SCHEMA), AT).collect()}
    assert all(abs(again[r["customer_id"]] - r["backtest_score"]) < 1e-5 for r in tested)


def test_too_little_history(spark):
    rows = repurchase_propensity(spark.createDataFrame([("C1", AT - dt.timedelta(days=3))], SCHEMA), AT).collect()
    assert [tuple(r) for r in rows] == [("C1", 0.5, None, None)]
    assert repurchase_propensity(spark.createDataFrame([], SCHEMA), AT).count() == 0
