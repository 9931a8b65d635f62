"""Headed CSV folders: the landed-file reader and the export writer."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from .. import schemas
from ..operators.columns import normalize_column_names


def read_landed_csv(spark: SparkSession, path: str, schema: StructType | None = None,
                    infer: bool = False) -> DataFrame:
    """Read headed CSV files, matching columns by header name.

    Headers are normalised (trimmed, lower-case, spaces as '_'). With a declared ``schema``,
    its columns are taken by name in schema order and cast to the declared types (text
    stays text; a column the file lacks is NULL), so files whose columns come in another
    order or carry extra columns load the same way. Without one, every column is text, or
    typed by inference when ``infer`` is set. Unquoted empty fields are missing; quoted
    empty fields stay empty text.
    """
    raw = (spark.read.option("header", True).option("inferSchema", infer and schema is None)
           .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
           .option("mode", "PERMISSIVE").csv(path))
    raw = normalize_column_names(raw)
    if schema is None:
        return raw
    present = set(raw.columns)
    return raw.select(*[(F.col(f.name).try_cast(f.dataType) if f.name in present
                         else F.lit(None).cast(f.dataType)).alias(f.name) for f in schema.fields])


def load_transaction_files(spark: SparkSession, folders: dict[int, str]) -> DataFrame:
    """Landed transaction lines from headed CSV files, given as {batch id: folder}.

    Each batch is read by its own header, whatever its column order. Header names are
    stripped and lower-cased, with '_' for spaces. Unknown columns are dropped; of repeated
    names the first counts; a missing column is NULL, a missing product_name 'Other'. Values
    keep their spaces, quotes, commas and line breaks; only empty text becomes NULL.
    """
    fields = [f for f in schemas.STAGE_RAW_TRANSACTIONS.fields if f.name != "batch_id"]
    quoted = {"multiLine": True, "quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
    loaded = spark.createDataFrame([], StructType([StructField("batch_id", LongType()), *fields]))
    for batch_id, folder in folders.items():
        header = spark.read.options(**quoted).csv(folder).first()
        names = [(name or "").strip().lower().replace(" ", "_") for name in header or ()]
        columns = StructType([StructField(f"c{i}", StringType()) for i in range(len(names))])
        lines = spark.read.options(header=True, **quoted).schema(columns).csv(folder)

        def column(field: StructField) -> Column:
            if field.name in names:
                value = F.nullif(F.col(f"c{names.index(field.name)}"), F.lit(""))
            else:
                value = F.lit("Other" if field.name == "product_name" else None)
            return value.try_cast(field.dataType).alias(field.name)

        loaded = loaded.unionByName(lines.select(F.lit(batch_id).cast("long").alias("batch_id"), *map(column, fields)))
    return loaded


def write_csv(df: DataFrame, path: str) -> None:
    """Write a headed CSV folder (one file per partition); NULL is an empty field.

    Surrounding spaces are kept (Spark's writer trims them by default), so text survives the
    round trip exactly.
    """
    (df.write.mode("overwrite").option("header", True).option("nullValue", "")
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))
