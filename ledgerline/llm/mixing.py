"""Mixing sources to target weights, evenly at every point of the stream.

The stream is a row of equal blocks of text. A source of weight w must deliver its j-th
block (from 0) between its release at floor(j / w) and its deadline at ceil((j + 1) / w).
Taking the released block with the earliest deadline at each place of the stream keeps every
source less than one block away from its exact share, at every moment.

When a source runs out, the others share its weight from that point on, and the releases and
deadlines follow the changed shares: no document is dropped or repeated. All of them come from
whole numbers, so no rounding adds up along the stream.

The stream is cut into cycles that are scheduled in parallel. Which blocks come before a cut
follows from the releases and deadlines near it, without scheduling what lies before.
"""

from __future__ import annotations

import heapq
import math
from bisect import bisect_left
from collections.abc import Iterator
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .shared_tables import read_documents, stored


class Timetable:
    """Releases, deadlines and places of the blocks of sources 0, 1, ...

    While a total of R in weights is left and B blocks belong to sources that have run out,
    v units of weight reach to place B + v * R, and a source of weight p has p * v blocks there.
    """

    def __init__(self, blocks: list[int], weights: list):
        exact = [Fraction(w) for w in weights]
        least = (sum(exact) or 1) / Fraction(max(sum(blocks), 1) ** 2)  # a weight of 0 comes last
        exact = [w or least for w in exact]
        scale = math.lcm(*(w.denominator for w in exact))
        self.blocks, self.weights = blocks, [int(w * scale) for w in exact]
        self.total = sum(blocks)
        self.phases, gone, left = [], 0, sum(self.weights)  # (blocks, weight) of the source that ends it, B, R
        for k in sorted(range(len(blocks)), key=lambda k: Fraction(blocks[k], self.weights[k])):
            self.phases.append((blocks[k], self.weights[k], gone, left))
            gone, left = gone + blocks[k], left - self.weights[k]
        #: No block has longer than this from its release to its deadline.
        self.longest = sum(self.weights) // min(self.weights, default=1) + 2

    def _phase(self, k: int, j: int) -> tuple[int, int]:
        p = self.weights[k]
        _, _, gone, left = self.phases[bisect_left(self.phases, True, key=lambda x: j * x[1] <= x[0] * p)]
        return gone, left

    def release(self, k: int, j: int) -> int:
        gone, left = self._phase(k, j)
        return gone + j * left // self.weights[k]

    def deadline(self, k: int, j: int) -> int:
        gone, left = self._phase(k, j + 1)
        return gone - (-(j + 1) * left // self.weights[k])

    def shares(self, place: int) -> list[Fraction]:
        """The exact number of blocks that each source should have before ``place``."""
        at = bisect_left(self.phases, True, key=lambda x: (place - x[2]) * x[1] <= x[0] * x[3])
        _, _, gone, left = self.phases[at]
        return [min(Fraction(p * (place - gone), left), Fraction(n)) for n, p in zip(self.blocks, self.weights)]

    def done(self, place: int) -> list[int]:
        """How many blocks of each source come before ``place``.

        Whole shares are due. The blocks that may come before or after ``place`` are taken by
        earliest deadline as long as all blocks released from any point on fit between it and
        ``place``; going back from ``place``, the last in order is left out where they do not.
        """
        shares = self.shares(place)
        due = [math.floor(x) for x in shares]
        open_ = [k for k, x in enumerate(shares) if x > due[k]]
        if not open_:
            return due
        coming = [(self.release(k, due[k]), k, True) for k in open_]
        since = min(coming)[0]
        for k, n in enumerate(due):
            for j in range(n - 1, -1, -1):
                if (release := self.release(k, j)) < since:
                    break
                coming.append((release, k, False))
        taken, n = [], 0
        for release, k, is_open in sorted(coming, reverse=True):
            n += 1
            if is_open:
                heapq.heappush(taken, (-self.deadline(k, due[k]), -k))
            if n > place - release:
                heapq.heappop(taken)
                n -= 1
        for _, k in heapq.nlargest(place - sum(due), taken):
            due[-k] += 1
        return due

    def schedule(self, start: int, end: int) -> Iterator[tuple[int, int, int, int, int]]:
        """(source, j, release, deadline, slot) of the places from ``start`` to before ``end``."""
        coming = [(self.release(k, j), k, j) for k, j in enumerate(self.done(start)) if j < self.blocks[k]]
        heapq.heapify(coming)
        ready = []
        for slot in range(start, end):
            while coming and coming[0][0] <= slot:
                release, k, j = heapq.heappop(coming)
                heapq.heappush(ready, (self.deadline(k, j), k, j, release))
            deadline, k, j, release = heapq.heappop(ready)
            yield k, j, release, deadline, slot
            if j + 1 < self.blocks[k]:
                heapq.heappush(coming, (self.release(k, j + 1), k, j + 1))


def block_places(spark: SparkSession, table: Timetable, cycle: int) -> DataFrame:
    """(number, at, release, deadline, slot) of every block; each task schedules whole cycles.

    A cycle has at least ``cycle`` blocks, and as many as the longest time from a release to
    its deadline, which is what finding its start can take.
    """
    length = max(cycle, table.longest)
    names = ["number", "at", "release", "deadline", "slot"]

    def plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in batch["id"].to_pylist():
                for a in range(start, min(start + length, table.total), 100_000):
                    rows = table.schedule(a, min(a + 100_000, start + length, table.total))
                    yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*rows)], names)

    return spark.range(0, table.total, length).mapInArrow(plan, ", ".join(f"{x} long" for x in names))


def mix(docs: DataFrame, weights: dict | None = None, block_chars: int = 100_000, cycle: int = 1000,
        evenness: float = 0.7, parts: int = 256) -> DataFrame:
    """Add block, release, deadline, slot and place to every row of ``docs`` (needs text, source).

    ``weights`` maps sources to target weights. A source without one gets its number of
    blocks to the power ``evenness``: 1 keeps the natural shares, 0 treats all sources
    alike, and values between raise the small ones. A document belongs to the block of its
    source in which its first character falls; documents of a source are taken in the order
    of a hash. ``place`` orders the stream: by slot, then by that order. Null sources form a
    source of their own, null and empty texts take one character, ties are broken by doc_id.
    """
    own = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    rows = docs.select(own, F.col("source").alias("src"), F.greatest(F.length(F.coalesce("text", F.lit(""))), F.lit(1)).cast("long").alias("size"),
                       F.xxhash64("doc_id", F.lit("mixing order")).alias("draw"), F.col("doc_id").alias("tie"))
    # Running totals per source in two steps: within many small ranges of the hash, and over the ranges.
    rows = rows.withColumn("part", F.floor((F.col("draw") / 2.0 ** 64 + 0.5) * parts).cast("int"))
    sums = stored(rows.groupBy("src", "part").agg(F.sum("size").alias("total")), "source-sizes")
    before = Window.partitionBy("src").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (sums.withColumn("offset", F.coalesce(F.sum("total").over(before), F.lit(0)))
               .select(F.col("src").alias("s"), F.col("part").alias("p"), "offset"))
    inside = Window.partitionBy("src", "part").orderBy("draw", "tie").rowsBetween(Window.unboundedPreceding, 0)
    rows = (rows.withColumn("upto", F.sum("size").over(inside))
            .join(offsets, F.col("src").eqNullSafe(F.col("s")) & (F.col("part") == F.col("p")))
            .withColumn("block", F.floor((F.col("offset") + F.col("upto") - F.col("size")) / block_chars)))
    # One row per source: the targets are set per source, so their number is small.
    sizes = {r[0]: -(-r[1] // block_chars) for r in sums.groupBy("src").agg(F.sum("total")).collect()}
    sources = sorted(sizes, key=lambda k: (k is not None, str(k)))
    given = weights or {}
    table = Timetable([sizes[k] for k in sources], [given.get(k, sizes[k] ** evenness) for k in sources])
    spark = docs.sparkSession
    numbers = spark.createDataFrame(list(enumerate(sources)), f"number long, s {docs.schema['source'].dataType.simpleString()}")
    places = stored(block_places(spark, table, cycle).join(F.broadcast(numbers), "number").drop("number"), "block-places")
    rows = rows.drop("s", "p").join(places, F.col("src").eqNullSafe(F.col("s")) & (F.col("block") == F.col("at")))
    return rows.select("row.*", "block", "release", "deadline", "slot", F.struct("slot", "draw", "tie").alias("place"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every document in a stream that mixes all sources by their tempered sizes."""
    docs = read_documents(spark, data_dir).select("doc_id", "text", "source")
    return mix(docs).select("doc_id", "source", "block", "release", "deadline", "slot")
