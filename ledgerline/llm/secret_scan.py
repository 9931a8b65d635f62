"""Finding secrets in texts.

Fixed patterns find assignments, access keys and long hexadecimal strings. Secrets that no
pattern describes are found by how their characters follow each other: two Markov models,
one of random strings and one of ordinary words and identifiers, are compared by their
log-likelihood ratio. Both are trained from labelled samples.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .shared_tables import read_documents

ASSIGN = re.compile(r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{32,}")
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
WORD = re.compile(r"[A-Za-z0-9+/_=-]{6,}")
KINDS = ["assign", "access", "hex", "random"]

#: Characters of a candidate; every other character counts as one more, the string's edge.
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
_CODE = np.full(256, len(ALPHABET), np.int64)
_CODE[np.frombuffer(ALPHABET.encode(), np.uint8)] = np.arange(len(ALPHABET))


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of what the fixed patterns find, in order."""
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if m.end(1) - m.start(1) >= 8]
    found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 16]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(found)


def transitions(token: str) -> np.ndarray:
    """Indexes of the token's character pairs, edges included."""
    codes = np.concatenate([[len(ALPHABET)], _CODE[np.frombuffer(token.encode("ascii"), np.uint8)], [len(ALPHABET)]])
    return codes[:-1] * (len(ALPHABET) + 1) + codes[1:]


@dataclass
class SecretModel:
    """Log-likelihood ratio (random against ordinary) of each pair of characters."""
    ratio: np.ndarray

    def score(self, token: str) -> float:
        """Mean log-likelihood ratio of a character."""
        return float(self.ratio[transitions(token)].mean())


def train(samples: DataFrame, prior: float = 1.0) -> SecretModel:
    """Learn from rows of (token, is_random).

    Spark counts the character pairs, so any number of samples costs the driver the same.
    ``prior`` is added to each pair of the random strings: without samples they are uniform.
    """
    size = len(ALPHABET) + 1

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = np.zeros((2, size * size), np.int64)
        for batch in batches:
            for token, random in zip(batch["token"].to_pylist(), batch["is_random"].to_pylist()):
                np.add.at(own[int(random)], transitions(token), 1)
        random, pair = np.nonzero(own)
        yield pa.RecordBatch.from_pydict({"random": random.astype(np.int32), "pair": pair.astype(np.int32), "n": own[random, pair]})

    table = np.zeros((2, size * size))
    for r in samples.mapInArrow(count, "random int, pair int, n long").groupBy("random", "pair").agg(F.sum("n")).collect():
        table[r[0], r[1]] = r[2]
    table = table.reshape(2, size, size) + np.array([0.05, prior])[:, None, None]
    ordinary, random = np.log(table / table.sum(2, keepdims=True))
    return SecretModel((random - ordinary).ravel())


def labelled_tokens(docs: DataFrame, most_rows: int = 20_000) -> DataFrame:
    """(token, is_random) samples from at most about ``most_rows`` documents, picked by hash.

    What the fixed patterns find is labelled random, every other word or identifier ordinary.
    """
    docs = docs.where(F.col("text").isNotNull()).select("text")
    n = docs.count()
    if n > most_rows:
        docs = docs.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < (1 << 20) * most_rows / n)

    def tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: dict[str, bool] = {}
            for text in batch["text"].to_pylist():
                taken = pattern_spans(text)
                for start, kind, end in taken:
                    secret = ASSIGN.match(text, start).group(1) if kind == 0 else text[start:end]
                    found |= {x: True for x in WORD.findall(secret)}
                rest = "".join(text[a:b] + " " for a, b in zip([0, *(x[2] for x in taken)], [*(x[0] for x in taken), len(text)]))
                for x in WORD.findall(rest):
                    found.setdefault(x, False)
            yield pa.RecordBatch.from_pydict({"token": pa.array(found.keys(), pa.string()), "is_random": pa.array(found.values(), pa.bool_())})

    return docs.mapInArrow(tokens, "token string, is_random boolean")


def scan(docs: DataFrame, model: SecretModel, threshold: float = 1.0) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id and spans as (start, end, kind), in order.

    Kinds are ``assign``, ``access``, ``hex`` and, from the models, ``random``: a run of 20
    or more characters that touches no pattern's span and has a mean log-likelihood ratio
    over ``threshold``. Null texts count as empty. Positions are code points, end exclusive.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        for batch in batches:
            out = []
            for text in batch["text"]:
                text = text.as_py() or ""
                found = pattern_spans(text)
                more = [(c.start(), 3, c.end()) for c in CANDIDATE.finditer(text)
                        if not any(a < c.end() and c.start() < b for a, _, b in found) and m.score(c.group()) > threshold]
                out.append([{"start": a, "end": b, "kind": KINDS[k]} for a, k, b in sorted(found + more)])
            kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string())]))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(out, kind)], ["doc_id", "spans"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        find, f"doc_id {id_type}, spans array<struct<start: int, end: int, kind: string>>")


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts per pattern, a digest of those spans, and all spans."""
    docs = read_documents(spark, data_dir)
    found = scan(docs, train(labelled_tokens(docs)))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    patterned = F.filter("spans", lambda s: s["kind"] != "random")
    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(_listed(patterned), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))
