"""Business measures on a small made-up mart."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from ledgerline.plans import measures as M

SALES_SCHEMA = ("transaction_id string, transaction_date timestamp_ntz, customer_id string, product_name string, "
                "quantity decimal(10,2), price decimal(12,2), transaction_status string, region string, "
                "branch string, city string, manager string")
DIM_SCHEMA = ("customer_id string, valid_from timestamp_ntz, valid_to timestamp_ntz, is_current boolean, "
              "segment string, recency int, monetary decimal(15,4), value_tier string")


def _mart(spark):
    d = dt.datetime
    sales = [("T1", d(2024, 1, 5), "C1", "Laptop", Decimal("1"), Decimal("100.00"), "Completed", "North", "Old Mill", "Gdansk", "M1"),
             ("T2", d(2024, 4, 5), "C2", "Tablet", Decimal("2"), Decimal("50.00"), "Completed", "North", "River Gate", "Warsaw", "M2"),
             ("T3", d(2024, 4, 6), "C3", "Tablet", Decimal("1"), Decimal("10.00"), "Completed", None, None, None, None),
             ("T4", d(2024, 10, 1), "C1", "Laptop", Decimal("1"), Decimal("40.00"), "Completed", "North", "River Gate", "Gdansk", "M2")]
    dim = [("C1", d(2024, 7, 1), d(2024, 8, 1), False, "At Risk", 200, Decimal("500"), "Low"),
           ("C1", d(2024, 8, 1), None, True, "Sleeping", 95, Decimal("600"), "Medium"),
           ("C2", d(2024, 7, 1), None, True, "At Risk", 20, Decimal("100"), "High"),
           ("C3", d(2024, 7, 1), None, True, None, None, None, None)]
    return spark.createDataFrame(sales, SALES_SCHEMA), spark.createDataFrame(dim, DIM_SCHEMA)


def test_validation_and_at_risk_counts(spark):
    sales, dim = _mart(spark)
    v = M.validation_kpis(sales, dim).first()
    assert v["total_revenue"] == Decimal("250.0000") and v["customers_at_risk"] == 2
    assert abs(v["avg_order_value"] - 62.5) < 1e-12
    a = M.at_risk_customers_current(sales, dim).first()
    assert (a["current_only"], a["any_version"]) == (1, 2)


def test_empty_mart_gives_zeros(spark):
    sales, dim = _mart(spark)
    v = M.validation_kpis(sales.limit(0), dim.limit(0)).first()
    assert (v["total_revenue"], v["customers_at_risk"], v["avg_order_value"]) == (0, 0, 0.0)


def test_quarter_growth_uses_the_immediately_preceding_quarter(spark):
    sales, _ = _mart(spark)
    q = {(r["year"], r["quarter"]): r for r in M.qoq_revenue_growth(sales).collect()}
    assert q[(2024, 1)]["previous_revenue"] is None
    assert q[(2024, 2)]["previous_revenue"] == Decimal("100.0000")
    assert abs(q[(2024, 2)]["growth_pct"] - 10.0) < 1e-9
    assert q[(2024, 4)]["previous_revenue"] is None  # no sales in Q3


def test_role_policy(spark):
    sales, dim = _mart(spark)
    users = spark.createDataFrame(
        [("dir", " director ", None, None), ("ops_city", "Operations Manager", "gdansk", None),
         ("ops_both", "operations manager", "Gdansk", "River Gate"), ("ops_none", "Operations Manager", None, None),
         ("guest", "Guest", "Gdansk", None), ("nobody", None, None, None)],
        "user_name string, role string, scope_city string, scope_branch string")
    got = {r["user_name"]: r for r in M.role_filtered_kpis(sales, dim, users).collect()}
    assert got["dir"]["revenue"] == Decimal("250.0000") and got["dir"]["orders"] == 4
    # Gdansk rows T1, T4 (C1 currently Sleeping); T2 is River Gate (C2 At Risk).
    assert got["ops_city"]["orders"] == 2 and got["ops_city"]["customers_at_risk"] == 0
    assert got["ops_both"]["orders"] == 3 and got["ops_both"]["customers_at_risk"] == 1
    assert got["ops_both"]["revenue"] == Decimal("240.0000")  # T4 matches both scopes, counted once
    for u in ("ops_none", "guest", "nobody"):
        assert got[u]["orders"] == 0 and got[u]["revenue"] == 0


def test_drilldown_subtotals_add_up(spark):
    sales, _ = _mart(spark)
    rows = M.management_drilldown(sales).collect()
    for path in ("manager_branch", "city_product"):
        subs = {r["level1"]: r["revenue"] for r in rows if r["path"] == path and r["is_subtotal"]}
        for l1, total in subs.items():
            kids = sum(r["revenue"] for r in rows if r["path"] == path and not r["is_subtotal"] and r["level1"] == l1)
            assert kids == total


def test_activity_funnel_lists_every_bucket(spark):
    _, dim = _mart(spark)
    f = {r["bucket"]: r["customers"] for r in M.activity_funnel(spark, dim).collect()}
    assert f == {"0-30": 1, "31-60": 0, "61-90": 0, "91-180": 1, "181+": 0, "unknown": 1}


def test_segment_agreement_counts_every_customer_once(spark):
    delivered = spark.createDataFrame([("C1", "At Risk"), ("C2", "Champions"), ("C3", None)],
                                      "customer_id string, segment string")
    recomputed = spark.createDataFrame([("C1", "At Risk"), ("C2", "Sleeping"), ("C4", "Newbies")],
                                       "customer_id string, segment string")
    got = {(r["delivered_segment"], r["recomputed_segment"], r["has_delivered"], r["has_recomputed"]): r["customers"]
           for r in M.segment_agreement(delivered, recomputed).collect()}
    assert got == {("At Risk", "At Risk", True, True): 1, ("Champions", "Sleeping", True, True): 1,
                   (None, None, True, False): 1, (None, "Newbies", False, True): 1}
