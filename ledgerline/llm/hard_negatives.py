"""Hard negatives for contrastive training: rows of other labels that score nearly as high as a positive.

Every anchor is compared with all rows, exactly, through an inverted multi-index. Vectors
are cut into two halves with a codebook each, and a row's cell is its pair of nearest
codewords. No row of a cell scores higher than the sum of two half-space bounds: the
codeword's own score plus the anchor's length times the radius around the codeword. A heap
visits the cells from the highest bound down, and the search ends once no cell left can
change the result.

Rows are dealt at random to shards, and each task searches one of them for all anchors.
Shards grow with the square root of the table, so the copies of anchors and the memory of a
task grow alike. The codebooks are fitted on a bounded sample; every row is indexed.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .shared_tables import stored

SAMPLE_ROWS = 10_000
MOST_SHARD_ROWS = 1 << 18


def whole_vectors(vectors: pa.Array, width: int, scale: float) -> np.ndarray:
    """Vectors as rows of whole numbers, ``floor(scale * x)``; shorter ones end in zeros."""
    lengths = np.diff(np.asarray(vectors.offsets))
    values = np.floor(scale * vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64))
    if (lengths == width).all():
        return values.reshape(len(lengths), width)
    out = np.zeros((len(lengths), width))
    row = np.repeat(np.arange(len(lengths)), lengths)
    out[row, np.arange(len(values)) - np.repeat(np.cumsum(lengths) - lengths, lengths)] = values
    return out


def codebook(sample: np.ndarray, words: int, rounds: int = 8) -> np.ndarray:
    """Up to ``words`` centres of the rows of ``sample``, by k-means from a fixed start.

    Without rows, the only centre is zero.
    """
    if not len(sample):
        return np.zeros((1, sample.shape[1]))
    centres = np.unique(sample, axis=0)
    centres = np.random.default_rng(7).permutation(centres)[:words]
    for _ in range(rounds):
        nearest = nearest_word(sample, centres)
        counts = np.bincount(nearest, minlength=len(centres))
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, sample)
        centres = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], centres)
    return centres


def nearest_word(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((centres ** 2).sum(axis=1) - 2 * rows @ centres.T).argmin(axis=1)


class MultiIndex:
    """The rows of one shard in cells of two half-space codewords.

    Of rows that share an id, the first one counts.
    """

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, books: tuple[np.ndarray, np.ndarray]):
        first = np.unique(ids, return_index=True)[1]
        ids, labels, vectors = ids[first], labels[first], vectors[first]
        self._half = vectors.shape[1] // 2
        codes, self._radii = [], []
        for half, book in zip(self._halves(vectors), books):
            code = nearest_word(half, book)
            radius = np.full(len(book), -np.inf)  # a codeword without rows is out of every race
            np.maximum.at(radius, code, np.linalg.norm(half - book[code], axis=1))
            codes.append(code)
            self._radii.append(radius)
        cells = codes[0] * len(books[1]) + codes[1]
        order = np.argsort(cells, kind="stable")
        self._books = books
        self._starts = np.searchsorted(cells[order], np.arange(len(books[0]) * len(books[1]) + 1)).tolist()
        self.ids, self.labels, self.vectors = ids[order], labels[order], vectors[order]

    def _halves(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return vectors[..., :self._half], vectors[..., self._half:]

    def visit(self, anchor: np.ndarray, rows_at_once: int = 2048) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, float]]:
        """Yield (ids, labels, scores, most that any later row can score), best cells first."""
        orders, bounds = [], []
        for half, book, radius in zip(self._halves(anchor), self._books, self._radii):
            length = np.linalg.norm(half)
            bound = np.where(np.isfinite(radius), book @ half + length * np.maximum(radius, 0), -np.inf)
            order = np.argsort(-bound, kind="stable")[:int(np.isfinite(radius).sum())]
            orders.append(order.tolist())
            bounds.append(bound[order].tolist())
        (rows, columns), (high, wide) = orders, bounds
        heap = [(-(high[0] + wide[0]), 0, 0)] if rows else []
        cells: list[tuple[int, int]] = []
        size = 0
        while heap:
            _, i, j = heapq.heappop(heap)
            if j + 1 < len(columns):
                heapq.heappush(heap, (-(high[i] + wide[j + 1]), i, j + 1))
            if j == 0 and i + 1 < len(rows):
                heapq.heappush(heap, (-(high[i + 1] + wide[0]), i + 1, 0))
            cell = rows[i] * len(self._books[1]) + columns[j]
            start, end = self._starts[cell], self._starts[cell + 1]
            if start < end:
                cells.append((start, end))
                size += end - start
            if cells and (size >= rows_at_once or not heap):
                scores = np.concatenate([self.vectors[a:b] @ anchor for a, b in cells]).astype(np.int64)
                ids, labels = (np.concatenate([x[a:b] for a, b in cells]) for x in (self.ids, self.labels))
                yield ids, labels, scores, -heap[0][0] + 1 if heap else -np.inf  # 1 is room for rounding
                cells, size = [], 0

    def positives(self, own_id: int, label: int, anchor: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
        """(ids, scores) of the best rows of the anchor's label, itself left out."""
        best_ids = best_scores = np.zeros(0, np.int64)
        for ids, labels, scores, bound in self.visit(anchor):
            mine = (labels == label) & (ids != own_id)
            best_ids, best_scores = best(np.append(best_ids, ids[mine]), np.append(best_scores, scores[mine]), most)
            if len(best_ids) == most and best_scores[-1] > bound:
                break
        return best_ids, best_scores

    def negatives(self, label: int, anchor: np.ndarray, windows: list[tuple[int, int]], most: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """(ids, scores) of the best rows of other labels, for each window of scores (both ends included)."""
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in windows]
        unsure = {k for k, (low, high) in enumerate(windows) if low <= high}
        for ids, labels, scores, bound in self.visit(anchor) if unsure else ():
            other = labels != label
            for k in list(unsure):
                low, high = windows[k]
                inside = other & (scores >= low) & (scores <= high)
                if inside.any():
                    found[k] = best(np.append(found[k][0], ids[inside]), np.append(found[k][1], scores[inside]), most)
                if bound < low or len(found[k][0]) == most and found[k][1][-1] > bound:
                    unsure.discard(k)
            if not unsure:
                break
        return found


def best(ids: np.ndarray, scores: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``most`` highest scores; of equal ones, the smaller ids."""
    order = np.lexsort((ids, -scores))[:most]
    return ids[order], scores[order]


def _search(rows: DataFrame, anchors: DataFrame, shards: int, width: int, scale: float, books, schema: str, answer) -> DataFrame:
    """Put every anchor to the index of every shard; ``answer`` turns (index, anchor) into result rows."""
    shard = F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int")
    here = rows.select(shard.alias("shard"), F.lit(0).alias("role"), "*")
    asked = anchors.select(F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"), F.lit(1).alias("role"), "*")
    dealt = (here.unionByName(asked, allowMissingColumns=True).repartitionById(shards, "shard")
             .sortWithinPartitions("shard", "role", "vec_id", "label", "vector"))
    names = [f.split()[0] for f in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, index, current = [], None, None
        for batch in batches:
            place = 2 * batch["shard"].to_numpy().astype(np.int64) + batch["role"].to_numpy()
            cuts = [0, *(np.flatnonzero(np.diff(place)) + 1).tolist(), len(place)]
            for start, end in zip(cuts, cuts[1:]):
                if start == end:
                    continue
                part = batch.slice(start, end - start)
                ids, labels = part["vec_id"].to_numpy(), part["label"].to_numpy()
                vectors = whole_vectors(part["vector"], width, scale)
                number, role = divmod(int(place[start]), 2)
                if number != current:
                    held, index, current = [], None, number
                if role == 0:
                    held.append((ids, labels, vectors))
                    continue
                if held:
                    index, held = MultiIndex(*map(np.concatenate, zip(*held)), books), []
                if index is not None:
                    given = part.select([c for c in part.schema.names if c not in ("shard", "role", "vec_id", "label", "vector")]).to_pylist()
                    found = [row for i in range(len(ids)) for row in answer(index, int(ids[i]), int(labels[i]), vectors[i], given[i])]
                    if found:
                        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found)], names)

    return dealt.mapInArrow(run, schema)


def mine(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, least: int = 50, most: int = 95,
         scale: float = 256.0, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """The hardest negatives of each anchor and positive.

    ``vectors`` has vec_id, label and embedding; ``is_anchor`` picks the anchors. Components
    count as ``floor(scale * x)`` and scores are inner products, exact below 2**53. An
    anchor's positives are its ``positives`` best other rows of the same label. For each of
    them, up to ``negatives`` rows of other labels come back whose scores lie from
    ``least`` to ``most`` percent of the positive's. Higher scores come first, and smaller
    ids among equal ones.

    Rows without id, label or vector, or with a component that is null or not finite, take
    no part. Of rows that repeat an id, one takes part. Shorter vectors are filled up with
    zeros. Other columns are ignored. Where nothing fits, no row comes back, so an empty
    table gives an empty result.
    """
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = stored(vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & ~bad)
                  .select(F.col("vec_id").cast("long"), F.col("label").cast("long"), F.col("embedding").alias("vector"),
                          is_anchor.alias("anchor")), "vectors")
    n, width = rows.agg(F.count(F.lit(1)), F.greatest(F.max(F.size("vector")), F.lit(2))).first()
    shard_rows = min(MOST_SHARD_ROWS, math.ceil(32 * math.sqrt(n + 1)))
    shards = max(1, math.ceil(n / shard_rows))
    some = rows.where(F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(math.ceil(n / sample_rows) or 1)) == 0).select("vector")
    sample = whole_vectors(some.limit(2 * sample_rows).toArrow()["vector"].combine_chunks(), width, scale)
    words = min(32, math.ceil(math.sqrt(shard_rows / 64)))
    books = tuple(codebook(half, words) for half in (sample[:, :width // 2], sample[:, width // 2:]))

    anchors = (rows.where("anchor").groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("first"))
               .select("vec_id", "first.label", "first.vector"))
    rows = rows.drop("anchor")

    def near(index: MultiIndex, own_id, label, anchor, _):
        return ((own_id, int(i), int(s)) for i, s in zip(*index.positives(own_id, label, anchor, positives)))

    def hard(index: MultiIndex, own_id, label, anchor, given):
        windows = [(-(-least * p["score"] // 100), most * p["score"] // 100) for p in given["positives"]]
        for p, (ids, scores) in zip(given["positives"], index.negatives(label, anchor, windows, negatives)):
            yield from ((own_id, p["positive_id"], p["score"], int(i), int(s)) for i, s in zip(ids, scores))

    def ranked(found: DataFrame, of: list[str], other: str, score: str, keep: int) -> DataFrame:
        place = F.row_number().over(Window.partitionBy(*of).orderBy(F.desc(score), other))
        return found.withColumn("rank", place).where(F.col("rank") <= keep)

    found = _search(rows, anchors, shards, width, scale, books, "vec_id long, positive_id long, score long", near)
    chosen = (ranked(found, ["vec_id"], "positive_id", "score", positives)
              .groupBy("vec_id").agg(F.collect_list(F.struct("positive_id", "score")).alias("positives")))
    found = _search(rows, anchors.join(stored(chosen, "positives"), "vec_id"), shards, width, scale, books,
                    "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long", hard)
    return (ranked(found, ["anchor_id", "positive_id"], "negative_id", "negative_score", negatives)
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))
