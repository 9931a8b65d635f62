"""Quality jobs against brute-force pandas over the smallest landed tables."""

from __future__ import annotations

import os

import pandas as pd

from ledgerline import schemas
from ledgerline.jobs import quality_jobs as qa


def _raw(small_dir):
    return pd.read_parquet(os.path.join(small_dir, "raw_transactions.parquet"))


def test_column_summary_and_text_profile(spark, small_dir):
    raw = _raw(small_dir)
    summary = {r["column_name"]: r for r in qa.column_summary(spark, small_dir).collect()}
    assert [summary[c]["position"] for c in raw.columns] == list(range(1, len(raw.columns) + 1))
    for c in raw.columns:
        assert summary[c]["non_null"] == int(raw[c].notna().sum()) and summary[c]["rows"] == len(raw)
    assert summary["batch_id"]["data_type"] == "long" and summary["lat"]["data_type"] == "decimal(10,6)"
    profile = {r["column_name"]: r for r in qa.profile_text_columns(spark, small_dir).collect()}
    text_cols = [c for c in raw.columns if c not in ("batch_id", "line_no", "lat", "lon")]
    assert set(profile) == set(text_cols)
    for c in text_cols:
        vals = raw[c].dropna()
        assert profile[c]["nulls"] == int(raw[c].isna().sum())
        assert profile[c]["blanks"] == int((vals.str.strip() == "").sum())
        assert profile[c]["distinct_values"] == vals.nunique()
        if len(vals):
            assert profile[c]["min_length"] == vals.str.len().min() and profile[c]["max_length"] == vals.str.len().max()


def test_value_counts_and_duplicates(spark, small_dir):
    raw = _raw(small_dir)
    counts = {(r["column_name"], r["raw_value"]): r for r in qa.raw_value_counts(spark, small_dir).collect()}
    for c in qa.AUDITED_COLUMNS:
        expected = raw[c].value_counts(dropna=False)
        for value, n in expected.items():
            key = (c, None if pd.isna(value) else value)
            assert counts[key]["lines"] == n and abs(counts[key]["share"] - n / len(raw)) < 1e-12
    dups = {r["batch_id"]: r for r in qa.exact_duplicate_lines(spark, small_dir).collect()}
    data = raw[schemas.TX_DATA_COLUMNS].astype(object).where(raw[schemas.TX_DATA_COLUMNS].notna(), "<null>")
    assert dups[None]["distinct_lines"] == len(data.drop_duplicates())
    for b, part in data.groupby(raw["batch_id"]):
        assert dups[b]["lines"] == len(part) and dups[b]["distinct_lines"] == len(part.drop_duplicates())


def test_mapping_audit_is_a_function_of_raw_text(spark, small_dir):
    audit = qa.category_mapping_audit(spark, small_dir).collect()
    by_raw = {(r["column_name"], r["raw_value"]): r for r in audit}
    for (col, raw_value), r in by_raw.items():
        if col == "product_name" and raw_value is not None and raw_value.strip().lower().startswith("ear"):
            assert (r["warehouse_value"], r["notebook_value"]) == ("Other", "Headphones")
        if col == "payment_method" and raw_value == "pay pal":
            assert (r["warehouse_value"], r["notebook_value"]) == ("PayPal", "Paypal")
        if col == "transaction_status":
            assert r["warehouse_value"] == r["notebook_value"]
    assert sum(r["lines"] for r in audit if r["column_name"] == "product_name") == len(_raw(small_dir))
