"""Removing every long byte string that occurs more than once in the corpus.

A string of ``LENGTH`` bytes is a window. Sorting all suffixes of a large corpus would find
the repeated windows, but nearly all suffixes can be ruled out or settled first:

1. Each window is represented by the least hash of the short strings in it, its anchor. Equal
   windows have equal anchors, and neighbouring windows mostly share one, which gives about
   one stretch per 130 bytes. An anchor that occurs once has no repeated window.
2. A stretch whose text occurs elsewhere as a whole, around the same anchor, is repeated.
3. What is left lies at the edges of repeated passages. These stretches are dealt to shards
   by anchor, and each shard sorts its suffixes by Larsson-Sadakane refinement in numpy up to
   the window length. Suffixes that still share a rank have a common prefix of a window.

An anchor with very many stretches is split over several shards. Each sends one fingerprint
per distinct window, and windows found in more than one shard are repeated as well.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .shared_tables import read_documents, stored
from .text_bytes import RunningHash, parts

LENGTH = 400
REACH = 256                     # short strings in a window; a power of two
SHORT = LENGTH - REACH + 1      # their length


def _sliding(choose, values: np.ndarray) -> np.ndarray:
    """``choose`` over every REACH consecutive values, by doubling."""
    span = 1
    while span < REACH:
        values = choose(values[:-span], values[span:])
        span *= 2
    return values


def stretches(data: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
    """Maximal runs of windows with one anchor, inside one text each.

    ``tied`` marks runs in which the anchor occurs twice, so that they may repeat themselves.
    """
    if len(data) < LENGTH:
        return {k: np.zeros(0, np.int64) for k in ("text", "first", "windows", "anchor", "print", "tied")}
    running = RunningHash(data)
    short = running.of(np.arange(len(data) - SHORT + 1), SHORT)
    least = _sliding(np.minimum, short)
    edge = np.zeros(REACH - 1, np.uint64)
    anchors = np.flatnonzero(short == _sliding(np.maximum, np.concatenate([edge, least, edge])))
    twice = np.flatnonzero((short[anchors[1:]] == short[anchors[:-1]]) & (np.diff(anchors) <= REACH))
    inside = np.arange(len(least)) + LENGTH <= np.repeat(offsets[1:], np.diff(offsets))[:len(least)]
    change = np.concatenate([[True], (least[1:] != least[:-1]) | ~inside[:-1], [True]])
    change[1:-1] |= ~inside[1:]
    first, last = np.flatnonzero(inside & change[:-1]), np.flatnonzero(inside & change[1:])
    # The next tied pair from the start of the run must end within it.
    after = np.searchsorted(anchors[twice], first)
    ends = np.append(anchors[1:][twice], len(data) + REACH)[after]
    text = np.searchsorted(offsets, first, "right") - 1
    return {"text": text, "first": first - offsets[text], "windows": last - first + 1, "anchor": least[first].view(np.int64),
            "print": running.of(first, last - first + LENGTH).view(np.int64), "tied": ends <= last + REACH - 1}


def sort_suffixes(data: np.ndarray, ends: np.ndarray, length: int = LENGTH) -> np.ndarray:
    """The rank of every suffix by its first ``length`` bytes; equal prefixes have equal ranks.

    ``ends`` gives for each position where its text ends; a suffix stops there. Ranks start
    from the first eight bytes. Each step sorts only suffixes that still share their rank, by
    the rank of the suffix as far on as the prefixes already agree.
    """
    n = len(data)
    at = np.arange(n)
    padded = np.concatenate([data.astype(np.uint64), np.zeros(8, np.uint64)])
    key = np.zeros(n, np.uint64)
    for k in range(8):
        key = (key << np.uint64(8)) | np.where(at + k < ends, padded[k:n + k], np.uint64(0))
    rank, open_, known = np.zeros(n, np.int64), at, 8
    first_step = True
    while True:
        if not first_step:
            step = min(known, length - known)
            ahead = open_ + step
            key = rank[open_] * (n + 1) + np.where(ahead < ends[open_], rank[np.minimum(ahead, n - 1)] + 1, 0)
            known += step
        order = np.argsort(key, kind="stable")
        key, open_ = key[order], open_[order]
        new = np.concatenate([[True], key[1:] != key[:-1]])
        group = np.flatnonzero(new)
        sizes = np.diff(np.append(group, len(key)))
        # A group keeps its place among all suffixes: the old rank and what precedes it there.
        old = rank[open_]
        begin = np.maximum.accumulate(np.where(np.concatenate([[True], old[1:] != old[:-1]]), np.arange(len(key)), 0))
        rank[open_] = old + np.repeat(group, sizes) - begin
        open_ = open_[np.repeat(sizes > 1, sizes)]
        first_step = False
        if known >= length or not len(open_):
            return rank


def _shard(rows: pa.Table) -> pa.Table:
    """Repeated windows among the stretches of one shard, as spans, and prints of split anchors."""
    order = np.argsort(rows["anchor"].to_numpy(), kind="stable")
    rows = rows.take(pa.array(order)).combine_chunks()
    anchor, doc, first = (rows[c].to_numpy() for c in ("anchor", "doc", "first"))
    windows, single, split = (rows[c].to_numpy() for c in ("windows", "single", "split"))
    sizes = windows + LENGTH - 1
    groups = np.flatnonzero(np.concatenate([[True], anchor[1:] != anchor[:-1], [True]]))
    total = np.concatenate([[0], np.cumsum(sizes)])
    out: dict[str, list] = {k: [] for k in ("doc", "start", "end", "print")}

    def add(who, start, end, prints=None):
        out["doc"].append(doc[who])
        out["start"].append(start)
        out["end"].append(end)
        out["print"].append(np.zeros(len(who), np.int64) if prints is None else prints)

    g = 0
    while g < len(groups) - 1:  # whole anchors, about a megabyte at a time
        a = groups[g]
        g = max(g + 1, int(np.searchsorted(total[groups], total[a] + (1 << 20), "right")) - 1)
        b = groups[g]
        data = np.frombuffer(b"".join(x.as_py() for x in rows["body"][a:b]), np.uint8)
        own = total[a:b + 1] - total[a]
        who = np.repeat(np.arange(a, b), sizes[a:b])
        rank = sort_suffixes(data, own[who - a + 1])
        inside = np.arange(len(data)) - own[who - a]
        starts = np.flatnonzero(inside < windows[who])
        kinds, back, seen = np.unique(rank[starts], return_inverse=True, return_counts=True)
        repeated = (seen[back] > 1) & single[who[starts]]
        hit = starts[repeated]
        cut = np.concatenate([[True], (np.diff(hit) > 1) | (np.diff(who[hit]) > 0), [True]]) if len(hit) else np.zeros(1, bool)
        begin, end = hit[cut[:-1]], hit[cut[1:]]
        add(who[begin], first[who[begin]] + inside[begin], first[who[begin]] + inside[end] + LENGTH)
        if split[a:b].any():
            lead = np.zeros(len(kinds), np.int64)
            lead[back] = starts
            lead = lead[split[who[lead]]]
            alone = single[who[lead]] & (seen[np.searchsorted(kinds, rank[lead])] == 1)
            place = first[who[lead]] + inside[lead]
            add(who[lead], place, np.where(alone, place + LENGTH, 0), RunningHash(data).of(lead, LENGTH).view(np.int64) | 1)
    return pa.table({k: np.concatenate(v) if v else np.zeros(0, np.int64) for k, v in out.items()})


def repeated_spans(docs: DataFrame, shard_stretches: int = 4000) -> DataFrame:
    """(doc, start, end): byte ranges covered by windows that occur elsewhere; they may overlap.

    ``docs`` needs doc, a key of the row's content, and text.
    """
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in parts(batch["text"]):
                found = stretches(data, offsets)
                owner = batch["doc"].take(pa.array(row + found.pop("text"), pa.int64()))
                yield pa.RecordBatch.from_arrays([owner, *[pa.array(x) for x in found.values()]], ["doc", *found])

    runs = stored(docs.mapInArrow(find, "doc long, first long, windows long, anchor long, print long, tied boolean"), "stretches")
    often = runs.groupBy("anchor").agg(F.count(F.lit(1)).alias("n"), F.max("tied").alias("t")).where("n > 1 or t").select("anchor")
    runs = stored(runs.join(often, "anchor"), "repeated-anchors")
    texts = (runs.groupBy("anchor", "print").agg(F.count(F.lit(1)).alias("copies"), F.max("tied").alias("tied"),
                                                 F.min(F.struct("doc", "first", "windows")).alias("at")))
    whole = (runs.join(texts.where("copies > 1").select("anchor", "print"), ["anchor", "print"])
             .select("doc", F.col("first").alias("start"), (F.col("first") + F.col("windows") + LENGTH - 1).alias("end")))
    groups = (texts.groupBy("anchor").agg(F.count(F.lit(1)).alias("n"), F.min("copies").alias("least"), F.max("tied").alias("t"))
              .where("least = 1 and (n > 1 or t)").select("anchor", F.ceil(F.col("n") / shard_stretches).alias("shards")))
    open_ = stored(texts.join(groups, "anchor")
                   .select("at.*", "anchor", (F.col("copies") == 1).alias("single"), (F.col("shards") > 1).alias("split"),
                           F.pmod(F.xxhash64("at"), F.col("shards")).alias("part")), "open-stretches")
    tasks = max(1, open_.count() // shard_stretches)
    open_ = open_.withColumn("task", F.when(F.col("split"), F.xxhash64("anchor", "part")).otherwise(F.pmod(F.xxhash64("anchor"), F.lit(tasks))))
    # Bounded by the length of one text.
    wanted = open_.groupBy("doc").agg(F.collect_list(F.struct("first", "windows", "anchor", "single", "split", "task")).alias("wanted"))
    cut = (docs.join(wanted, "doc").select("doc", F.encode("text", "utf-8").alias("bytes"), F.explode("wanted").alias("w"))
           .select("doc", "w.*", F.expr(f"substring(bytes, int(w.first) + 1, int(w.windows) + {LENGTH - 1})").alias("body")))
    sorted_ = stored(cut.groupBy("task").applyInArrow(_shard, "doc long, start long, end long, print long"), "sorted-shards")
    met = sorted_.where("print != 0").groupBy("print").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("print")
    across = sorted_.where("print != 0 and end > 0").join(met, "print")
    return (whole.unionByName(sorted_.where("print = 0").select("doc", "start", "end"))
            .unionByName(across.select("doc", "start", "end")))


def remove_repeated_strings(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, spans removed, and the bytes kept.

    A byte goes if a 400-byte string that covers it also starts anywhere else, in the same
    text or another; every copy goes. Null texts count as empty. Rows that repeat others are
    copies of them. ``kept`` is binary, since a cut may fall inside a character. Other columns
    are ignored.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("doc", F.xxhash64("doc_id", "text"))
    spans = (repeated_spans(docs.select("doc", "text")).groupBy("doc")
             .agg(F.sort_array(F.collect_set(F.struct("start", "end"))).alias("found")))  # bounded by one text

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans, kept = [], []
            for text, found in zip(batch["text"], batch["found"]):
                body = text.as_buffer().to_pybytes()
                merged: list[dict] = []
                if found.is_valid:
                    starts, ends = (found.values.field(k).to_numpy() for k in (0, 1))
                    reach = np.maximum.accumulate(ends)
                    new = np.flatnonzero(np.concatenate([[True], starts[1:] > reach[:-1]]))
                    merged = [{"start": int(s), "end": int(e)} for s, e in zip(starts[new], reach[np.append(new[1:], len(starts)) - 1])]
                spans.append(merged)
                kept.append(b"".join(body[a:b] for a, b in zip([0, *(m["end"] for m in merged)], [*(m["start"] for m in merged), len(body)])))
            kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(spans, kind), pa.array(kept, pa.binary())], ["doc_id", "spans", "kept"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.join(spans, "doc", "left").select("doc_id", "text", "found").mapInArrow(
        cut, f"doc_id {id_type}, spans array<struct<start: long, end: long>>, kept binary")


def documents_without_repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its bytes, how many of them repeated strings cover, and a digest of the rest."""
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return (remove_repeated_strings(read_documents(spark, data_dir))
            .select("doc_id", (F.octet_length("kept") + removed).alias("n_bytes"), removed.alias("n_removed"),
                    F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256")))
