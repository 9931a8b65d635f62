"""The published star schema and batches taken back out, on a small made-up landing."""

from __future__ import annotations

import datetime as dt

import pytest

from ledgerline.jobs.warehouse_jobs import SALES_COLUMNS
from ledgerline.plans.star_schema import open_star_schema, publish_star_schema, star_schema_report
from ledgerline.plans.warehouse import Warehouse

from landed import batches, rfm, tx, write_tables

TX_ROWS = [
    tx(1, 1, "T1", "2024-01-05", "C1", "Laptop", "1", "1000.00"),
    tx(2, 1, "T2", "2024-07-02", "C1", "Tablet", "1", "300"),
    tx(2, 2, "T3", "2024-07-03", "C2", "Tablet", "2", "", branch="Old Mill"),
    tx(3, 1, "T3", "2024-08-03", "C2", "Tablet", "5", "70"),
    tx(3, 2, "T4", "2024-08-04", "C1", "Laptop", "1", "900"),
    tx(3, 3, "T5", "2024-08-05", "C2", "Laptop", "1", "900", status="failed"),
]
RFM_ROWS = [rfm(1, 1, "C1", "Low"), rfm(1, 2, "C2", "Low"), rfm(2, 1, "C1", "High"), rfm(3, 1, "C3", "Low")]
JUNE, JULY, AUGUST = (dt.datetime(2024, month, 1, 2, 0) for month in (7, 8, 9))


@pytest.fixture(scope="module")
def landing(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("landing"))
    write_tables(spark, folder, TX_ROWS, RFM_ROWS, batches(3))
    return folder


def rows(df, *without):
    return sorted(map(str, df.drop(*without).collect()))


def test_readers_see_one_load_at_a_time(spark, landing, tmp_path_factory):
    wh, partial = Warehouse(spark, str(tmp_path_factory.mktemp("star"))), str(tmp_path_factory.mktemp("partial"))
    assert all(t.count() == 0 for t in open_star_schema(spark, publish_star_schema(wh)).values())
    keep = lambda lines: [r for r in lines if r[0] < 3]
    write_tables(spark, partial, keep(TX_ROWS), keep(RFM_ROWS), batches(2))
    wh.load(partial)
    published = publish_star_schema(wh)
    opened = open_star_schema(spark.newSession(), published)
    wh.load(landing)  # adds the third batch, not yet published
    assert opened["mart.fact_sales"].count() == open_star_schema(spark, published)["mart.fact_sales"].count() == 3
    assert publish_star_schema(wh) == publish_star_schema(wh) == published
    now = open_star_schema(spark.newSession(), published)
    assert opened["mart.fact_sales"].count() == 3 and rows(now["mart.fact_sales"]) == rows(wh.table("mart", "fact_sales"))
    assert set(SALES_COLUMNS) | {"product_id", "branch_id", "customer_sk"} == set(now["mart.fact_sales"].columns)
    report = {r["table_name"]: tuple(r)[1:] for r in star_schema_report(now).collect()}
    assert report == {"mart.dim_product": ("product_id", 2, 2, 4), "mart.dim_branch": ("branch_id", 2, 2, 4),
                      "mart.branch": ("branch_id", 2, 2, 4), "mart.dim_customer": ("customer_sk", 4, 4, 4),
                      "mart.dim_date": ("date_id", 5, 5, 4), "mart.fact_sales": ("transaction_id", 4, 4, 4)}
