"""Deleting runs of lines that already stand elsewhere in the corpus.

The lines of all documents form one long sequence of line ids. Its suffixes are ranked by
distributed prefix doubling: from the ranks of all runs of 1 line come those of 2, 4 and so
on, each step sorting pairs of ranks. Suffixes that agree on their first lines are neighbours
in that order, an interval with a common prefix. Where the prefix has enough words, the
earliest copy stays and the later ones are deleted; overlapping prefixes join into the
maximal repeated runs. Two kinds of prefix cover such a run to its last line: the shortest
with enough words from each line on, and the shortest with enough words up to each line.

A line that occurs once ends every common prefix, so only repeated lines take part. Doubling
stops at the longest run needed for ``least_words`` words, as deeper ranks decide nothing.
Equal pairs are combined before they are sorted, so a line found in a third of all documents
is a single row of each sort.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.ranking import global_row_number
from .shared_tables import read_documents, stored
from .text_bytes import parts, word_hashes, words


def _keyed(docs: DataFrame) -> DataFrame:
    return docs.withColumn("doc", F.xxhash64("doc_id", "text"))


def line_table(docs: DataFrame, least_words: int) -> DataFrame:
    """(doc_id, doc, at, line, id, need, most) of every line with a word.

    ``at`` counts these lines, ``line`` all lines. ``need`` is how many lines from here have
    ``least_words`` words together; it is null where the text ends before. Up to ``most``
    lines from here, the run would have too few words without this line.
    """
    def lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in parts(batch["text"]):
                starts, ends, first = words(data, offsets)
                if not len(starts):
                    continue
                text = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
                breaks = np.concatenate([[0], np.cumsum(data == 10)])
                number = breaks[starts] - breaks[offsets[text]]
                new = np.flatnonzero(np.concatenate([[True], (np.diff(text) != 0) | (np.diff(number) != 0)]))
                last = np.append(new[1:], len(starts)) - 1
                owner = text[new]
                before = np.searchsorted(owner, np.arange(len(offsets)))
                at = np.arange(len(new)) - before[owner]
                until = np.searchsorted(last + 1, new + least_words)  # the line that completes the words
                need = until - np.arange(len(new)) + 1
                most = np.maximum(need, np.minimum(np.append(until[1:], len(new)), before[owner + 1]) - np.arange(len(new)))
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].take(pa.array(row + owner)), batch["doc"].take(pa.array(row + owner)), pa.array(at.astype(np.int32)),
                     pa.array(number[new].astype(np.int32)), pa.array(word_hashes(data, starts[new], ends[last]).view(np.int64)),
                     pa.array(need.astype(np.int32), mask=until >= before[owner + 1]), pa.array(most.astype(np.int32))],
                    ["doc_id", "doc", "at", "line", "id", "need", "most"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "doc", "text").mapInArrow(
        lines, f"doc_id {id_type}, doc long, at int, line int, id long, need int, most int")


def _ahead(rows: DataFrame, step, ranks: DataFrame) -> DataFrame:
    """``rows`` with the rank found ``step`` lines further on; rows without one are dropped."""
    later = ranks.select("doc", F.col("at").alias("to"), F.col("rank").alias("next"))
    return rows.withColumn("to", F.col("at") + step).join(later, ["doc", "to"]).drop("to")


def repeated_runs(docs: DataFrame, least_words: int = 20) -> DataFrame:
    """(doc, first_line, last_line): maximal runs of lines that repeat earlier ones.

    ``docs`` needs doc_id, text and doc, a key of both. Earlier means a smaller doc_id (null
    first), or further up in the same text. Lines are compared without white space at their ends.
    """
    lines = stored(line_table(docs, least_words).dropDuplicates(["doc", "at"]), "lines")
    often = lines.groupBy("id").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("id")
    ranks = stored(lines.join(often, "id").withColumnRenamed("id", "rank"), "ranked-runs")
    deepest = ranks.where("need IS NOT NULL").agg(F.max("most")).first()[0] or 0
    copies, length = [], 1
    while length <= deepest:
        # Runs of ``size`` lines are two runs of ``length`` that overlap or touch.
        low, high = F.greatest("need", F.lit(length)), F.least("most", F.lit(2 * length - 1))
        sized = ranks.where(F.col("need").isNotNull() & (low <= high)).withColumn("size", F.explode(F.sequence(low, high)))
        own = _ahead(sized, F.col("size") - length, ranks)
        place = F.struct("doc_id", "doc", "at")
        firsts = own.groupBy("size", "rank", "next").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
        copies.append(own.join(firsts, ["size", "rank", "next"]).where(~place.eqNullSafe(F.col("first"))).select("doc", "at", "size"))
        if 2 * length <= deepest:
            pairs = _ahead(ranks, length, ranks)
            order = global_row_number(pairs.groupBy("rank", "next").agg(F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"),
                                      ["rank", "next"], "order")
            ranks = stored(pairs.join(order, ["rank", "next"]).drop("rank", "next").withColumnRenamed("order", "rank"), "ranked-runs")
        length *= 2
    if not copies:
        return lines.select("doc", F.col("line").alias("first_line"), F.col("line").alias("last_line")).limit(0)
    found = copies[0]
    for more in copies[1:]:
        found = found.unionByName(more)
    gone = found.select("doc", F.explode(F.sequence("at", F.col("at") + F.col("size") - 1)).alias("at")).distinct()
    run = F.col("at") - F.row_number().over(Window.partitionBy("doc").orderBy("at"))  # constant inside a run
    return (gone.join(lines.select("doc", "at", "line"), ["doc", "at"]).withColumn("run", run)
            .groupBy("doc", "run").agg(F.min("line").alias("first_line"), F.max("line").alias("last_line")).drop("run"))


def drop_repeated_lines(docs: DataFrame, least_words: int = 20) -> DataFrame:
    """``docs`` with repeated runs of at least ``least_words`` words deleted from ``text``.

    Adds n_lines, n_removed and n_runs. The first copy of a run stays, by doc_id and position.
    Null texts stay null; texts without repeated runs stay as they are; a text may end up
    empty. Rows equal in doc_id and text are one document and stay equal. All other columns
    are kept, whatever their names.
    """
    own = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), "doc_id", "text")
    keyed = _keyed(own)
    runs = repeated_runs(keyed.select("doc_id", "text", "doc"), least_words)
    # Bounded by the lines of one document.
    per_doc = runs.groupBy("doc").agg(F.collect_list(F.struct("first_line", "last_line")).alias("runs"))
    joined = keyed.join(per_doc.hint("merge"), "doc", "left").withColumn("lines", F.split("text", "\n"))
    kept = F.filter("lines", lambda x, i: ~F.exists("runs", lambda r: i.between(r["first_line"], r["last_line"])))
    joined = joined.withColumn("kept", F.when(F.col("runs").isNull(), F.col("lines")).otherwise(kept))
    text = F.when(F.col("runs").isNull(), F.col("text")).otherwise(F.array_join("kept", "\n"))
    columns = [text.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns]
    size = lambda c: F.coalesce(F.size(c), F.lit(0))
    lines = F.when(F.col("text").isNull(), 0).otherwise(size("lines"))
    return joined.select(*columns, lines.alias("n_lines"),
                         F.when(F.col("runs").isNull(), 0).otherwise(size("lines") - size("kept")).alias("n_removed"),
                         F.when(F.col("runs").isNull(), 0).otherwise(size("runs")).alias("n_runs"))


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the line runs that an earlier document, or its own start, has."""
    return drop_repeated_lines(read_documents(spark, data_dir).select("doc_id", "text"))
