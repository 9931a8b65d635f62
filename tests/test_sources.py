"""Round trips through the headed CSV folder and the embedded relational database."""

from __future__ import annotations

import os
from decimal import Decimal

from ledgerline import schemas
from ledgerline.sources import files
from ledgerline.sources.tables import read_table


def test_csv_round_trip_by_header_name(spark, tmp_path):
    # Made-up landed lines, including empty fields and a NULL.
    rows = [("T1", "2024-01-01", "C1", "Laptop", "1", "$1,000.00", "pay pal", " COMPLETED ", "Old Mill", "Gdansk",
             "Poland", "North", "Retail", "Teodor Fenk", Decimal("54.372158"), Decimal("18.638306")),
            ("T2", "", None, "earbuds", "two", "abc", "", "<NA>", None, None, None, None, None, None, None, None)]
    df = spark.createDataFrame(rows, schemas.LANDED_TRANSACTIONS)
    path = str(tmp_path / "landed")
    # Columns written in another order: the reader matches them by header name.
    files.write_csv(df.select(*reversed(df.columns)).coalesce(1), path)
    back = files.read_landed_csv(spark, path, schemas.LANDED_TRANSACTIONS)
    assert back.columns == df.columns
    got = {r["transaction_id"]: r for r in back.collect()}
    assert got["T1"]["price"] == "$1,000.00" and got["T1"]["transaction_status"] == " COMPLETED "
    assert got["T1"]["lat"] == Decimal("54.372158")
    assert got["T2"]["customer_id"] is None and got["T2"]["lat"] is None


def test_transaction_files_are_read_by_their_own_header(spark, tmp_path):
    # Made-up files: another column order, a repeated name, an unknown and several missing columns.
    texts = {7: ' City,Price, Transaction ID,line no,Note,city\n" Gda ""x"", a\nb ",nan,T1,1,n,other\n"",,T2,2,n,other\n',
             8: "Line No,Product Name\n5, hea \n"}
    for batch, text in texts.items():
        (tmp_path / str(batch)).mkdir()
        (tmp_path / str(batch) / "lines.csv").write_text(text)
    got = {r["line_no"]: r for r in files.load_transaction_files(spark, {b: str(tmp_path / str(b)) for b in texts}).collect()}
    assert (got[1]["batch_id"], got[1]["city"], got[1]["price"], got[1]["product_name"]) == (7, ' Gda "x", a\nb ', "nan", "Other")
    assert got[2]["city"] is None and got[2]["price"] is None and got[2]["transaction_id"] == "T2"
    assert (got[5]["batch_id"], got[5]["product_name"], got[5]["city"], got[5]["lat"]) == (8, " hea ", None, None)


def test_tasks_read_few_file_bytes_unless_the_session_says_otherwise(spark, tmp_path):
    name = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(name)
    spark.range(3).write.parquet(f"{tmp_path}/numbers.parquet")
    try:
        spark.conf.unset(name)
        assert read_table(spark, str(tmp_path), "numbers").count() == 3 and spark.conf.get(name) == "16m"
        spark.conf.set(name, "1g")
        assert read_table(spark, str(tmp_path), "numbers").count() == 3 and spark.conf.get(name) == "1g"
    finally:
        spark.conf.set(name, before)


def test_tasks_write_several_batches_side_by_side_unless_the_session_says_otherwise(spark, tmp_path):
    name = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(name)
    spark.range(100, numPartitions=1).selectExpr("id", "id % 20 AS batch_id").write.parquet(f"{tmp_path}/lines.parquet")
    try:
        for own, used in ((None, "16"), ("3", "3")):  # both fewer than there are batches
            spark.conf.set(name, own) if own else spark.conf.unset(name)
            lines = read_table(spark, str(tmp_path), "lines")
            assert spark.conf.get(name) == used
            lines.write.partitionBy("batch_id").parquet(f"{tmp_path}/by-batch-{used}")
            back = spark.read.parquet(f"{tmp_path}/by-batch-{used}")
            assert sorted(map(tuple, back.select("id", "batch_id").collect())) == [(i, i % 20) for i in range(100)]
    finally:
        spark.conf.set(name, before)
