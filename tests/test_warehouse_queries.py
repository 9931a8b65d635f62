"""Warehouse-derived jobs against brute-force pandas on the smallest landed tables."""

from __future__ import annotations

import math

import pandas as pd

from ledgerline.jobs import exploration_jobs as ex
from ledgerline.jobs import warehouse_jobs as wh


def _pdf(df):
    return df.toPandas()


def test_locations_bounds_and_sample(spark, small_dir):
    facts = _pdf(wh.prepare_facts(spark, small_dir))
    latest = facts.sort_values(["transaction_date", "transaction_id"]).groupby("customer_id").tail(1)
    got = _pdf(wh.customer_locations(spark, small_dir)).set_index("customer_id")
    assert len(got) == facts["customer_id"].nunique()
    for _, r in latest.iterrows():
        for c in ["region", "branch", "department", "city", "country"]:
            a, b = got.loc[r["customer_id"], c], r[c]
            assert (pd.isna(a) and pd.isna(b)) or a == b
    bounds = wh.date_bounds(spark, small_dir).first()
    assert bounds["first_date"] == facts["transaction_date"].min().to_pydatetime()
    assert bounds["last_date"] == facts["transaction_date"].max().to_pydatetime()
    assert bounds["reference_date"] == (facts["transaction_date"].max() + pd.Timedelta(days=1)).date()
    s1 = [r["transaction_id"] for r in wh.sample_transactions(spark, small_dir).collect()]
    s2 = [r["transaction_id"] for r in wh.sample_transactions(spark, small_dir).collect()]
    assert len(s1) == 5 == len(set(s1)) and sorted(s1) == sorted(s2) and set(s1) <= set(facts["transaction_id"])


def test_chronological_split(spark, small_dir):
    lines = _pdf(ex.loadprep_split_batches(spark, small_dir))
    n = len(lines)
    assert (lines["load_file"] == "initial").sum() == math.floor(0.9 * n)
    key = lines.sort_values(["transaction_date", "batch_id", "line_no"]).reset_index(drop=True)
    cut = math.floor(0.9 * n)
    assert (key["load_file"].iloc[:cut] == "initial").all() and (key["load_file"].iloc[cut:] == "delta").all()


def test_version_history_migrations_and_as_of(spark, small_dir):
    dim = _pdf(wh.core_dim_customer_scd2(spark, small_dir))
    hist = _pdf(wh.customer_version_history(spark, small_dir)).set_index("customer_id")
    for cid, g in dim.groupby("customer_id"):
        cur = g[g["is_current"]]
        assert len(cur) == 1 and hist.loc[cid, "versions"] == len(g)
        assert hist.loc[cid, "current_valid_from"] == cur["valid_from"].iloc[0]
    moves = _pdf(wh.tier_migrations(spark, small_dir))
    assert moves["customers"].sum() == len(dim)
    firsts = dim.sort_values("valid_from").groupby("customer_id").head(1)
    assert moves[moves["from_tier"].isna()]["customers"].sum() >= len(firsts) - dim["value_tier"].isna().sum()
    facts = _pdf(wh.core_fact_transactions(spark, small_dir))[["transaction_id", "customer_id", "transaction_date"]]
    linked = _pdf(wh.facts_as_of_customer_version(spark, small_dir)).set_index("transaction_id")
    assert len(linked) == len(facts)
    by_cust = {c: g.sort_values("valid_from") for c, g in dim.groupby("customer_id")}
    for _, f in facts.sample(n=min(200, len(facts)), random_state=3).iterrows():
        g = by_cust.get(f["customer_id"])
        got = linked.loc[f["transaction_id"], "version_valid_from"]
        if g is None:
            assert pd.isna(got)
            continue
        valid = [v for i, v in enumerate(g.itertuples())
                 if (i == 0 or v.valid_from <= f["transaction_date"])
                 and (pd.isna(v.valid_to) or f["transaction_date"] < v.valid_to)]
        assert len(valid) == 1 and got == valid[0].valid_from


def test_batch_arrival_quality_counts(spark, small_dir):
    from ledgerline.plans.prepare import prepare_facts
    from ledgerline.sources.tables import batch_order, read_table

    raw, lb = read_table(spark, small_dir, "raw_transactions"), read_table(spark, small_dir, "load_batches")
    prepared = _pdf(prepare_facts(raw, lb, per_batch=True, keep_lineage=True))
    order = _pdf(batch_order(lb)).sort_values("load_seq")
    order["prev_ts"] = order.groupby("source_system")["load_ts"].shift(1)
    first_seq = prepared.groupby("transaction_id")["load_seq"].min()
    got = _pdf(wh.batch_arrival_quality(spark, small_dir)).set_index("batch_id")
    lines = _pdf(raw).groupby("batch_id").size()
    for _, b in order.iterrows():
        p = prepared[prepared["batch_id"] == b["batch_id"]]
        row = got.loc[b["batch_id"]]
        assert row["lines"] == lines.get(b["batch_id"], 0)
        assert row["rejected"] == row["lines"] - len(p)
        assert row["replayed"] == int((p["load_seq"] > p["transaction_id"].map(first_seq)).sum())
        late = 0 if pd.isna(b["prev_ts"]) else int((p["transaction_date"] < b["prev_ts"]).sum())
        assert row["late"] == late
        assert row["future_dated"] == int((p["transaction_date"] > b["load_ts"]).sum())


def test_rfm_from_core_facts_scores(spark, small_dir):
    import numpy as np

    facts = _pdf(wh.core_fact_transactions(spark, small_dir))
    facts = facts[facts["customer_id"].notna()].copy()
    facts["amount"] = facts["quantity"].astype(float) * facts["price"].astype(float)
    ref = facts["transaction_date"].max() + pd.Timedelta(days=1)
    per = facts.groupby("customer_id").agg(last=("transaction_date", "max"), frequency=("amount", "size"),
                                           monetary=("amount", "sum"))
    per["recency"] = ((ref - per["last"]).dt.total_seconds() // 86400).astype(int)
    n = len(per)

    def bucket(metric):
        ranks = per.reset_index().sort_values([metric, "customer_id"]).reset_index(drop=True)
        ranks["b"] = [1 if n == 1 else max(1, math.ceil(3 * i / (n - 1))) for i in range(n)]
        return ranks.set_index("customer_id")["b"]

    r, f, m = 4 - bucket("recency"), bucket("frequency"), bucket("monetary")
    e1, e2 = np.percentile(per["monetary"], [100 / 3, 200 / 3])
    got = _pdf(wh.rfm_from_core_facts(spark, small_dir)).set_index("customer_id")
    assert len(got) == n
    for cid, row in got.iterrows():
        assert row["recency"] == per.loc[cid, "recency"] and row["frequency"] == per.loc[cid, "frequency"]
        assert (row["r_score"], row["f_score"], row["m_score"]) == (r[cid], f[cid], m[cid])
        mon = per.loc[cid, "monetary"]
        tier = "Low" if mon <= e1 + 1e-9 else "Medium" if mon <= e2 + 1e-9 else "High"
        assert row["value_tier"] == tier or abs(mon - e1) < 1e-6 or abs(mon - e2) < 1e-6
