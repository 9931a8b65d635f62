"""The reporting star schema as one publication that any tool can open.

Committed warehouse files never change, so publishing copies nothing. A publication is a
small JSON file that names, for each of the six tables, the Parquet folders holding its
rows. It is written last and whole. A reader opens the newest one and so sees all tables as
of the same load, while later loads write other folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas
from ..session import completed_write, subfolders
from .warehouse import PUBLISHED_DIMENSIONS, SNAPSHOT_TABLES, Warehouse

#: Each table with its schema and key column.
STAR_TABLES = {
    **{f"{layer}.{table}": (SNAPSHOT_TABLES[core], SNAPSHOT_TABLES[core].names[0])
       for (layer, table), core in PUBLISHED_DIMENSIONS.items()},
    "mart.dim_date": (schemas.DIM_DATE, "date_id"),
    "mart.fact_sales": (schemas.FACT_SALES, "transaction_id"),
}


def publish_star_schema(warehouse: Warehouse) -> str:
    """Publish the last committed load; returns the folder to give to readers."""
    seq, target = warehouse.committed_seq(), f"{warehouse.root}/published"
    rows = [(f"{layer}.{table}", f"{warehouse.path(*core)}/seq={seq}") for (layer, table), core in PUBLISHED_DIMENSIONS.items()]
    for table in ("dim_date", "fact_sales"):
        base = warehouse.path("mart", table)
        loads = [name for name in subfolders(warehouse.spark, base) if name.startswith("seq=")]
        rows += [(f"mart.{table}", f"{base}/{name}") for name in loads if int(name[4:]) <= seq]
    if seq and not completed_write(warehouse.spark, f"{target}/load={seq}"):
        (warehouse.spark.createDataFrame(rows, "table_name string, folder string").coalesce(1)
         .write.mode("overwrite").json(f"{target}/load={seq}"))
    return target


def open_star_schema(spark: SparkSession, published: str) -> dict[str, DataFrame]:
    """The six tables of the newest publication in a folder; without one, they are empty."""
    loads = [int(name[5:]) for name in subfolders(spark, published) if name.startswith("load=")]
    loads = [n for n in loads if completed_write(spark, f"{published}/load={n}")]
    folders: dict[str, list[str]] = {name: [] for name in STAR_TABLES}
    if loads:
        for row in spark.read.schema("table_name string, folder string").json(f"{published}/load={max(loads)}").collect():
            folders[row["table_name"]].append(row["folder"])
    return {name: spark.read.schema(schema).parquet(*folders[name]) if folders[name] else spark.createDataFrame([], schema)
            for name, (schema, _) in STAR_TABLES.items()}


def star_schema_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table: its rows, its distinct keys, and the sales that find their row in it."""
    sales = tables["mart.fact_sales"].withColumn("date_id", F.date_format("transaction_date", "yyyyMMdd").cast("int"))
    report = None
    for name, (_, key) in STAR_TABLES.items():
        size = tables[name].agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(key).alias("distinct_keys"))
        matched = sales.select(key) if name == "mart.fact_sales" else sales.select(key).join(tables[name].select(key), key, "left_semi")
        row = (size.crossJoin(matched.agg(F.count(F.lit(1)).alias("sales_matched")))  # one row each
               .select(F.lit(name).alias("table_name"), F.lit(key).alias("key_column"), "rows", "distinct_keys", "sales_matched"))
        report = row if report is None else report.unionByName(row)
    return report
