"""Small landed tables built in tests (all rows are made up for the tests)."""

from __future__ import annotations

import datetime as dt

from ledgerline import schemas

TX_COLS = schemas.TX_DATA_COLUMNS


def tx(batch_id, line_no, tid, date, cid, product, qty, price, payment="Credit Card", status="Completed",
       branch="Harbor Point", city="Gdansk", country="Poland", region="North", department="Retail",
       manager="Ilva Marten"):
    return (batch_id, line_no, tid, date, cid, product, qty, price, payment, status, branch, city, country,
            region, department, manager, None, None)


TX_SCHEMA = ("batch_id long, line_no long, transaction_id string, transaction_date string, customer_id string, "
             "product_name string, quantity string, price string, payment_method string, "
             "transaction_status string, branch string, city string, country string, region string, "
             "department string, manager string, lat decimal(10,6), lon decimal(10,6)")

RFM_SCHEMA = ("batch_id long, line_no long, customer_id string, recency string, frequency string, "
              "monetary string, r_score string, f_score string, m_score string, rfm_score string, "
              "segment string, value_tier string")

BATCH_SCHEMA = ("batch_id long, source_system string, batch_kind string, tx_file string, rfm_file string, "
                "load_ts timestamp_ntz")


def rfm(batch_id, line_no, cid, tier, segment="At Risk", recency="100"):
    return (batch_id, line_no, cid, recency, "3", "1234.50", "2", "2", "2", "222", segment, tier)


def batches(n):
    return [(b, "store-a", "initial" if b == 1 else "delta", f"tx{b}.csv", f"rfm{b}.csv",
             dt.datetime(2024, 6 + b, 1, 2, 0)) for b in range(1, n + 1)]


def write_tables(spark, folder, tx_rows, rfm_rows, batch_rows):
    spark.createDataFrame(tx_rows, TX_SCHEMA).write.mode("overwrite").parquet(f"{folder}/raw_transactions.parquet")
    spark.createDataFrame(rfm_rows, RFM_SCHEMA).write.mode("overwrite").parquet(f"{folder}/rfm_snapshots.parquet")
    spark.createDataFrame(batch_rows, BATCH_SCHEMA).write.mode("overwrite").parquet(f"{folder}/load_batches.parquet")
