"""Reading the corpus and keeping intermediate tables where every executor can read them."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from ..session import work_root


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``documents`` table: doc_id, text, lang, source, n_chars."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def new_folder(spark: SparkSession, purpose: str) -> str:
    """A path in the cluster's shared folder that nothing has used yet."""
    return f"{work_root(spark)}/{purpose}-{uuid.uuid4().hex}"


def stored(df: DataFrame, purpose: str = "table") -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    The rows are computed once and survive lost executors. Parquet files give later joins
    exact sizes to plan with.
    """
    path = new_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
