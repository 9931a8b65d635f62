"""Compare a Spark result with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import datetime
import math
import os
from decimal import Decimal

import duckdb
import pandas as pd

TABLES = ["raw_transactions", "rfm_snapshots", "load_batches", "branches", "product_branches",
          "dashboard_users", "reported_measures"]


def duck(data_dir: str, sql: str, **views: pd.DataFrame) -> pd.DataFrame:
    con = duckdb.connect()
    for name, frame in views.items():
        con.register(name, frame)
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT:
        return None
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, datetime.date):
        return datetime.datetime(v.year, v.month, v.day)
    return v


def rows(df: pd.DataFrame, cols: list[str]) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in df[cols].itertuples(index=False, name=None)]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same(spark_df, expected: pd.DataFrame, cols: list[str] | None = None, tol: float = 1e-6):
    got = spark_df.toPandas()
    cols = cols or list(got.columns)
    a, b = rows(got, cols), rows(expected, cols)
    assert len(a) == len(b), f"row counts differ: {len(a)} vs {len(b)}"
    for x, y in zip(a, b):
        for i, (u, v) in enumerate(zip(x, y)):
            if isinstance(u, float) or isinstance(v, float):
                assert u is not None and v is not None, f"{cols[i]}: {x} vs {y}"
                assert abs(float(u) - float(v)) <= tol * max(1.0, abs(float(v))), f"{cols[i]}: {x} vs {y}"
            else:
                assert u == v, f"{cols[i]}: {x} vs {y}"
