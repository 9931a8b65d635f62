"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept, written as Parquet and read
again. All stages but the last return rows of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.line_dedup import drop_repeated_lines
from ledgerline.llm.mixing import mix
from ledgerline.llm.near_dedup import keep_one_of_each
from ledgerline.llm.packing import pack, rank_file, tokenised_pieces
from ledgerline.llm.quality_rules import keep_good_documents
from ledgerline.llm.shared_tables import read_documents, stored

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
LEAST_WORDS = 50


def quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules of their language and source."""
    return keep_good_documents(docs.select(COLUMNS))


def line_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Delete runs of lines that an earlier document has.

    Documents of which fewer than ``LEAST_WORDS`` words are left go as a whole: they were
    copies, and their remains teach nothing. Documents without such runs stay as they are.
    """
    enough = F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")) >= LEAST_WORDS
    return (drop_repeated_lines(docs.select(COLUMNS)).where((F.col("n_removed") == 0) | enough)
            .withColumn("n_chars", F.length("text").cast("long")).select(COLUMNS))


def near_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return keep_one_of_each(docs.select(COLUMNS))


def mixing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Put all documents in the order of a stream that mixes the sources by target weight."""
    return mix(docs.select(COLUMNS)).orderBy("place").select(COLUMNS)


def packing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the documents into sequences of 2048 tokens that follow the order of the stream.

    Documents are packed with their neighbours in the stream, so every stretch of sequences
    has the mix of sources that the stream has there. Files hold the stream in the order of
    their names; documents that come from no files are packed with any others.
    """
    group, here = None, docs.select("doc_id", "source", "text")
    if docs.inputFiles():
        part = F.regexp_extract("_metadata.file_name", r"part-(\d+)", 1)
        turn = F.coalesce(part.try_cast("long"), F.lit(0)) * (1 << 16) + F.floor(F.col("_metadata.row_index") / 8192)
        here, group = docs.select("doc_id", "source", turn.alias("turn"), "text"), F.col("turn")
    return pack(stored(tokenised_pieces(here, rank_file()), "pieces"), group=group).drop("turn")


STAGES = [("quality rules", quality), ("line dedup", line_dedup), ("near dedup", near_dedup),
          ("mixing", mixing), ("packing", packing)]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = read_documents(spark, data_dir)
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir)
