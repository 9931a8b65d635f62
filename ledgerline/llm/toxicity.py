"""Severity of toxic language by ordinal regression.

A cumulative-link model shares one weight per word across all grades and separates the
grades by ordered thresholds: P(grade > k) = sigmoid(words . weights - threshold_k). The
expected grade is the severity of a text. Words are hashed; only those that tell the grades
apart in the training sample have a weight, so the model is small whatever the corpus holds.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .shared_tables import read_documents
from .text_bytes import LOWER, parts, word_hashes, words

BUCKETS = 1 << 20
#: Marks around a word that do not belong to it.
_EDGE = np.zeros(256, bool)
_EDGE[np.frombuffer(b""".,;:!?"'()[]{}*#$%&<>|-""", np.uint8)] = True


def text_features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, bucket, value) of the words and word stems of consecutive texts, by text.

    The value is log(1 + occurrences). Case of A-Z and marks around words don't count; a stem
    is a word's first six bytes.
    """
    data = np.where(_EDGE[data], np.uint8(32), LOWER[data])
    starts, ends, first = words(data, offsets)
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    whole = word_hashes(data, starts, ends)
    stem = word_hashes(data, starts, np.minimum(ends, starts + 6)) ^ np.uint64(0x5DEECE66D)
    buckets = (np.concatenate([whole, stem]) & np.uint64(BUCKETS - 1)).astype(np.int64)
    pairs, n = np.unique(np.tile(text, 2) * BUCKETS + buckets, return_counts=True)
    return pairs // BUCKETS, pairs % BUCKETS, np.log1p(n)


@dataclass
class SeverityModel:
    """Weight per selected word bucket and one threshold between neighbouring grades."""
    buckets: np.ndarray     # sorted
    weights: np.ndarray
    thresholds: np.ndarray  # increasing

    def above(self, strength: np.ndarray) -> np.ndarray:
        """P(grade > k) per text and threshold."""
        return 1 / (1 + np.exp(self.thresholds - strength[:, None]))


def fit(features: np.ndarray, grades: np.ndarray, steps: int = 600, decay: float = 1e-5) -> tuple[np.ndarray, np.ndarray]:
    """(weights, thresholds) of highest penalised likelihood for texts x words, by Adam steps."""
    top = int(grades.max(initial=0))
    if top == 0 or not len(grades):
        return np.zeros(features.shape[1]), np.full(max(top, 1), 20.0)
    share = np.array([(grades > k).mean() for k in range(top)]).clip(0.5 / len(grades), 1 - 0.5 / len(grades))
    start = np.log((1 - share) / share)
    # Thresholds stay ordered: the first one is free, later ones add positive distances.
    free = np.concatenate([np.zeros(features.shape[1]), start[:1], np.log(np.maximum(np.diff(start), 0.1))])
    first, second = np.zeros_like(free), np.zeros_like(free)
    n = features.shape[1]
    at = np.arange(len(grades))
    for step in range(1, steps + 1):
        gaps = np.exp(free[n + 1:])
        cuts = free[n] + np.concatenate([[0], np.cumsum(gaps)])
        over = 1 / (1 + np.exp(cuts - (features @ free[:n])[:, None]))
        bounded = np.concatenate([np.ones((len(at), 1)), over, np.zeros((len(at), 1))], axis=1)
        slope = np.concatenate([np.zeros((len(at), 1)), over * (1 - over), np.zeros((len(at), 1))], axis=1)
        likely = np.maximum(bounded[at, grades] - bounded[at, grades + 1], 1e-12)
        own = (slope[at, grades] - slope[at, grades + 1]) / likely
        by_cut = np.zeros(top + 2)
        np.add.at(by_cut, grades, -slope[at, grades] / likely)
        np.add.at(by_cut, grades + 1, slope[at, grades + 1] / likely)
        by_cut = by_cut[1:-1] / len(at)
        tail = np.cumsum(by_cut[::-1])[::-1]
        gradient = np.concatenate([features.T @ own / len(at) - decay * free[:n], tail[:1], tail[1:] * gaps])
        first = 0.9 * first + 0.1 * gradient
        second = 0.999 * second + 0.001 * gradient ** 2
        free += 0.1 * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.999 ** step)) + 1e-8)
    return free[:n], free[n] + np.concatenate([[0], np.cumsum(np.exp(free[n + 1:]))])


def _telling(texts: list[np.ndarray], values: list[np.ndarray], toxic: np.ndarray, most_words: int) -> np.ndarray:
    """The buckets whose mean value is most surely higher in toxic texts than in others.

    Words that are merely rare in toxic texts are left out: they must not make up for insults.
    """
    means, errors, seen = [], [], np.zeros(BUCKETS)
    for side in (True, False):
        own = [i for i in range(len(texts)) if toxic[i] == side]
        at = np.concatenate([np.zeros(0, np.int64), *[texts[i] for i in own]])
        value = np.concatenate([np.zeros(0), *[values[i] for i in own]])
        n = max(len(own), 1)
        mean = np.bincount(at, value, BUCKETS) / n
        spread = np.bincount(at, value ** 2, BUCKETS) / n - mean ** 2
        means.append(mean)
        errors.append((spread + 1 / n) / n)
        seen += np.bincount(at, minlength=BUCKETS)
    z = (means[0] - means[1]) / np.sqrt(errors[0] + errors[1])
    z[seen < 3] = 0
    best = np.argsort(-z, kind="stable")[:most_words]
    return np.sort(best[z[best] > 3])


def train(labelled: DataFrame, most_rows: int = 10_000, most_words: int = 256) -> SeverityModel:
    """Learn from rows of (text, grade), grades being 0, 1, 2, ...; null grades are skipped.

    At most about ``most_rows`` rows are used, an even sample by hash of the text when there
    are more. Only the word counts of the sample reach the driver. Where the labels
    know just two grades, toxic texts with more telling words than the median one become grade 2.
    """
    labelled = labelled.where(F.col("grade").isNotNull() & F.col("text").isNotNull()).select("text", F.col("grade").cast("int").alias("grade"))
    n = labelled.count()
    if n > most_rows:
        labelled = labelled.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < (1 << 20) * most_rows / n)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, amounts = [], []
            for _, data, offsets in parts(batch["text"]):
                text, bucket, value = text_features(data, offsets)
                cuts = np.searchsorted(text, np.arange(len(offsets)))
                found += [bucket[a:b].astype(np.int32) for a, b in zip(cuts, cuts[1:])]
                amounts += [value[a:b].astype(np.float32) for a, b in zip(cuts, cuts[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch["grade"], pa.array(found, pa.list_(pa.int32())), pa.array(amounts, pa.list_(pa.float32()))],
                ["grade", "words", "amounts"])

    sample = labelled.mapInArrow(features, "grade int, words array<int>, amounts array<float>").toArrow()
    grades = sample["grade"].to_numpy().astype(np.int64)
    texts = [np.asarray(x.values, np.int64) for x in sample["words"]]
    values = [np.asarray(x.values, np.float64) for x in sample["amounts"]]
    buckets = _telling(texts, values, grades > 0, most_words)
    table = np.zeros((len(texts), len(buckets)))
    for row, text, value in zip(table, texts, values):
        at = np.searchsorted(buckets, text)
        known = np.flatnonzero(buckets[np.minimum(at, len(buckets) - 1)] == text) if len(buckets) else []
        row[at[known]] = value[known]
    if grades.max(initial=0) == 1 and len(buckets):
        telling = table[:, table[grades > 0].mean(0) > table[grades == 0].mean(0)].sum(1)
        grades[(grades > 0) & (telling > np.median(telling[grades > 0]))] = 2
    weights, thresholds = fit(table, grades)
    return SeverityModel(buckets, weights, thresholds)


def grade(docs: DataFrame, model: SeverityModel) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, severity, grade, toxic.

    ``severity`` is the expected grade, ``grade`` the most likely one, and ``toxic`` says
    that a grade above 0 is likelier than 0. Null and
    empty texts have no words and get the model's resting severity. Other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # a few hundred weights

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        weight_at = np.full(BUCKETS, -1, np.int32)
        weight_at[m.buckets] = np.arange(len(m.buckets))
        for batch in batches:
            strength = np.zeros(len(batch))
            for row, data, offsets in parts(batch["text"]):
                text, bucket, value = text_features(data, offsets)
                at = weight_at[bucket]
                used = at >= 0
                strength[row:row + len(offsets) - 1] = np.bincount(text[used], value[used] * m.weights[at[used]], len(offsets) - 1)
            above = m.above(strength)
            share = -np.diff(np.concatenate([np.ones((len(above), 1)), above, np.zeros((len(above), 1))], axis=1), axis=1)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(above.sum(1)), pa.array(share.argmax(1).astype(np.int32)), pa.array(above[:, 0] > 0.5)],
                ["doc_id", "severity", "grade", "toxic"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(predict, f"doc_id {id_type}, severity double, grade int, toxic boolean")


def document_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How toxic every document is, learned from the labelled ones."""
    docs = read_documents(spark, data_dir)
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").select("doc_id", F.col("toxic").alias("grade"))
    return grade(docs, train(docs.select("doc_id", "text").join(labels, "doc_id")))
