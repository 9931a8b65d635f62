"""Exact duplicate texts, found through an extendible-hash index kept as files.

The index has one entry per distinct text. Its key is a 64-bit hash; a directory maps the
leading bits of a key to a bucket. A bucket with more entries than it may hold is split by
one more bit, which doubles the directory, until every bucket fits. Each bucket is one
folder of files, so a task that owns a range of keys reads only that range.

Everything is DataFrame code. Copies are combined before the shuffle, so a text that makes
up a third of all rows reaches its owner task as a few rows.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .shared_tables import new_folder, read_documents, stored

#: Most directory bits: the directory never has more than 2**16 slots.
MOST_BITS = 16


def normalised(text: Column) -> Column:
    """The text with A-Z in lower case and nothing else changed; null becomes empty."""
    text = F.coalesce(text, F.lit(""))
    only_ascii = F.octet_length(text) == F.length(text)
    return (F.when(only_ascii, F.lower(text))
            .otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase)))


def _slot(key: str) -> Column:
    return F.shiftrightunsigned(F.col(key), 64 - MOST_BITS).cast("int")


def distinct_texts(docs: DataFrame) -> DataFrame:
    """One entry per distinct normalised text: key, text_sha256, keep_id, group_size.

    Texts with equal keys form a chain; grouping on the text itself compares their bytes,
    so a hash collision never merges two texts.
    """
    body = normalised(F.col("text"))
    return (docs.select("doc_id", body.alias("body"))
            .groupBy(F.xxhash64("body").alias("key"), "body")
            .agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
            .select("key", F.sha2(F.col("body"), 256).alias("text_sha256"), "keep_id", "group_size"))


def directory(entries: DataFrame, capacity: int) -> DataFrame:
    """(slot, bucket, bits): the bucket of each directory slot that has entries.

    A bucket is named by its leading bits; it is the widest one around the slot that holds
    at most ``capacity`` entries, or the single slot where even that holds more.
    """
    slots = entries.groupBy(_slot("key").alias("slot")).agg(F.count(F.lit(1)).alias("n"))
    levels = (slots.select("slot", "n", F.explode(F.sequence(F.lit(0), F.lit(MOST_BITS))).alias("bits"))
              .withColumn("prefix", F.expr(f"shiftright(slot, {MOST_BITS} - bits)")))
    fits = (levels.groupBy("bits", "prefix").agg(F.sum("n").alias("held"))
            .where((F.col("held") <= capacity) | (F.col("bits") == MOST_BITS)))
    return (levels.join(fits, ["bits", "prefix"])
            .groupBy("slot").agg(F.min(F.struct("bits", "prefix")).alias("b"))
            .select("slot", F.concat_ws("-", "b.bits", "b.prefix").alias("bucket"), F.col("b.bits").alias("bits")))


def build_index(docs: DataFrame, path: str, capacity: int = 200_000) -> DataFrame:
    """Write the index of ``docs`` to ``path``, one folder per bucket, and return it."""
    spark = docs.sparkSession
    entries = stored(distinct_texts(docs), "distinct-texts")
    placed = entries.join(F.broadcast(directory(entries, capacity)), _slot("key") == F.col("slot"))
    (placed.select("bucket", "key", "text_sha256", "keep_id", "group_size")
     .repartition("bucket").write.partitionBy("bucket").parquet(path))
    schema = "key long, text_sha256 string, keep_id long, group_size long, bucket string"
    return spark.read.schema(schema).parquet(path)


def mark_exact_duplicates(docs: DataFrame, capacity: int = 200_000) -> DataFrame:
    """Per row of ``docs``: doc_id, keep_id, group_size, kept, text_sha256.

    Of equal texts the row with the largest doc_id stays. Null texts count as empty texts
    and are copies of each other. A null doc_id is never the one kept while its text has
    another row; alone, it is kept with a null keep_id. Rows that repeat a doc_id share its
    fate. An empty table gives an empty result; other columns are ignored.
    """
    docs = docs.select("doc_id", "text")
    index = build_index(docs, new_folder(docs.sparkSession, "exact-index"), capacity)
    body = normalised(F.col("text"))
    keyed = docs.select("doc_id", F.xxhash64(body).alias("key"), F.sha2(body, 256).alias("text_sha256"))
    return (keyed.join(index, ["key", "text_sha256"])
            .select("doc_id", "keep_id", "group_size",
                    F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are exact copies (A-Z case apart), and which copy of each stays."""
    return mark_exact_duplicates(read_documents(spark, data_dir))
