"""Language identification for whole texts, mixed-language ones included.

A word's script (its Unicode range) narrows the languages it can belong to. Letter trigrams
score the word under each of those, and the Viterbi path over the words, with a penalty for
every change of language, labels the spans of the text. The language with the most letters
names the document.

The model is a table of trigram and script counts per language. Spark sums it over a bounded
sample of each language's labelled documents, so its size depends on the number of languages only.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .shared_tables import read_documents
from .text_bytes import mix, parts

#: First and last code point of ranges whose letters belong to one script.
SCRIPT_RANGES = [
    (0x0041, 0x024F, "Latin"), (0x0370, 0x03FF, "Greek"), (0x0400, 0x052F, "Cyrillic"),
    (0x0530, 0x058F, "Armenian"), (0x0590, 0x05FF, "Hebrew"), (0x0600, 0x077F, "Arabic"),
    (0x0900, 0x097F, "Devanagari"), (0x0980, 0x09FF, "Bengali"), (0x0B80, 0x0BFF, "Tamil"),
    (0x0E00, 0x0E7F, "Thai"), (0x10A0, 0x10FF, "Georgian"), (0x1E00, 0x1EFF, "Latin"),
    (0x1F00, 0x1FFF, "Greek"), (0x3040, 0x309F, "Hiragana"), (0x30A0, 0x30FF, "Katakana"),
    (0x3400, 0x4DBF, "Han"), (0x4E00, 0x9FFF, "Han"), (0xAC00, 0xD7AF, "Hangul"),
    (0x20000, 0x3134F, "Han")]
SCRIPTS = ["other", *dict.fromkeys(name for _, _, name in SCRIPT_RANGES)]

BUCKETS = 1 << 16
UNKNOWN = "und"
SPANS = "array<struct<start: int, end: int, lang: string>>"


@functools.cache
def _letters() -> tuple[np.ndarray, np.ndarray]:
    """Per code point: 0 or 1 + the script of a letter, and its lower-case code point."""
    points = [chr(i) for i in range(0x110000)]
    script = np.fromiter((c.isalpha() for c in points), np.uint8, len(points))
    named = np.zeros(len(points), np.uint8)
    for first, last, name in SCRIPT_RANGES:
        named[first:last + 1] = SCRIPTS.index(name)
    lower = np.fromiter((ord(x) if len(x := c.lower()) == 1 else ord(c) for c in points), np.uint32, len(points))
    return script * (1 + named), lower


@dataclass
class Words:
    """Words of consecutive texts: where they lie, their scripts and their trigram buckets."""
    first: np.ndarray      # first word of each text, and the total
    starts: np.ndarray     # code points from the start of the text
    ends: np.ndarray
    script: np.ndarray
    trigrams: np.ndarray   # buckets of all words in a row
    first_trigram: np.ndarray


def find_words(data: np.ndarray, offsets: np.ndarray) -> Words:
    points = np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
    begins = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[offsets]
    script_of, lower = _letters()
    script = script_of[points]
    letter = script > 0
    edge = np.zeros(len(points) + 1, bool)
    edge[begins] = True
    before = np.concatenate([[False], letter[:-1]]) & ~edge[:-1]
    starts = np.flatnonzero(letter & ~before)
    after = np.concatenate([letter[1:], [False]]) & ~edge[1:]
    ends = np.flatnonzero(letter & ~after) + 1
    # A trigram ends at each letter and at the mark that follows a word; outside a word counts as 0.
    x = np.where(letter, lower[points], 0).astype(np.uint64)
    one = np.where(before, np.concatenate([[0], x[:-1]]).astype(np.uint64), np.uint64(0))
    two = np.where(before, np.concatenate([[0], one[:-1]]).astype(np.uint64), np.uint64(0))
    used = np.flatnonzero(letter | before)
    trigrams = mix((two[used] << np.uint64(42)) | (one[used] << np.uint64(21)) | x[used]) & np.uint64(BUCKETS - 1)
    first = np.searchsorted(starts, begins)
    base = np.repeat(begins[:-1], np.diff(first))
    return Words(first, starts - base, ends - base, script[starts] - 1, trigrams.astype(np.int64),
                 np.searchsorted(used, starts))


@dataclass
class LanguageModel:
    """Per language: log probability of each trigram bucket, and whether a script occurs in it."""
    langs: list[str]
    scores: np.ndarray     # buckets x languages
    allowed: np.ndarray    # scripts x languages


def is_held_out(doc_id: Column, folds: int = 5) -> Column:
    """Whether a document is kept out of training: one fold by crc32 of its id (a null id too)."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == 0, F.lit(True))


def train(labelled: DataFrame, most_rows: int = 20_000, rare_script: float = 0.001) -> LanguageModel:
    """Learn from rows of (text, lang); null languages are skipped.

    At most about ``most_rows`` rows of each language are used, an even sample by hash of the
    text when it has more. Rare languages are learned from all their rows.
    """
    labelled = labelled.where(F.col("lang").isNotNull() & F.col("text").isNotNull()).select("text", "lang")
    sizes = labelled.groupBy("lang").agg(F.count(F.lit(1)).alias("n"))  # one row per language
    labelled = (labelled.join(F.broadcast(sizes), "lang")
                .where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < (1 << 20) * most_rows / F.col("n")).select("text", "lang"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = batch["lang"].to_pylist()
            for row, data, offsets in parts(batch["text"]):
                w = find_words(data, offsets)
                bounds = np.append(w.first_trigram, len(w.trigrams))
                for i in range(len(offsets) - 1):
                    a, b = w.first[i], w.first[i + 1]
                    own = sums.setdefault(langs[row + i], np.zeros(BUCKETS + len(SCRIPTS), np.int64))
                    np.add.at(own, w.trigrams[bounds[a]:bounds[b]], 1)
                    np.add.at(own, BUCKETS + w.script[a:b].astype(np.int64), 1)
        for lang, own in sums.items():
            at = np.flatnonzero(own)
            yield pa.RecordBatch.from_pydict({"lang": [lang] * len(at), "feature": at.astype(np.int32), "n": own[at]})

    counts = (labelled.mapInArrow(count, "lang string, feature int, n long")
              .groupBy("lang", "feature").agg(F.sum("n").alias("n")).toPandas())
    langs = sorted(counts["lang"].unique())
    table = np.zeros((BUCKETS + len(SCRIPTS), len(langs)))
    table[counts["feature"], [langs.index(x) for x in counts["lang"]]] = counts["n"]
    seen, scripts = table[:BUCKETS], table[BUCKETS:]
    scores = np.log((seen + 0.1) / (seen.sum(0) + 0.1 * BUCKETS)).astype(np.float32)
    allowed = scripts >= rare_script * np.maximum(scripts.sum(0), 1)
    allowed[~allowed.any(axis=1)] = True  # a script that no language uses rules out none
    return LanguageModel(langs, scores, allowed)


def _constant(scores: np.ndarray, first: np.ndarray, best: np.ndarray, penalty: float) -> np.ndarray:
    """Texts whose best path surely stays in ``best``.

    Leaving that language for a run of words costs the penalty at least once, and gains no
    more than the best other language of each word together.
    """
    counts = np.diff(first)
    text = np.repeat(np.arange(len(counts)), counts)
    same = np.ones(len(counts), bool)
    if scores.shape[1] > 1:
        words, own = np.arange(len(text)), best[text]
        others = scores.copy()
        others[words, own] = -np.inf
        gain = np.cumsum((others.max(axis=1) - scores[words, own]).astype(np.float64))
        before = np.concatenate([[0.0], gain[:-1]])
        fall = text * (2 * np.abs(gain).max(initial=0) + 1)  # restarts the running minimum at each text
        run = (gain - fall) - np.minimum.accumulate(before - fall)
        same[text[run >= penalty - 1e-3]] = False  # close calls are left to the full search
    return same


def viterbi(scores: np.ndarray, first: np.ndarray, penalty: float) -> np.ndarray:
    """The best language of each word; all texts advance by one word at a time."""
    counts = np.diff(first)
    order = np.argsort(-counts, kind="stable")
    begins, lengths = first[:-1][order], counts[order]
    kind = np.min_scalar_type(scores.shape[1])  # as small as the number of languages allows
    came = np.zeros(scores.shape, kind)
    own = np.arange(scores.shape[1], dtype=kind)
    steps = int(lengths[0]) if len(lengths) else 0
    active = np.searchsorted(-lengths, -np.arange(steps), "left")  # texts with more than t words
    total = scores[begins[:active[0]]].astype(np.float64) if steps else np.zeros((0, len(own)))
    last = np.zeros(len(lengths), kind)
    for t in range(1, steps):
        n = active[t]
        last[n:len(total)] = total[n:].argmax(1)
        total = total[:n]
        top = total.argmax(1)
        switch = total[np.arange(n), top] - penalty
        stay = total >= switch[:, None]
        at = begins[:n] + t
        came[at] = np.where(stay, own, top[:, None])
        total = np.where(stay, total, switch[:, None]) + scores[at]
    last[:len(total)] = total.argmax(1) if len(total) else 0
    path = np.zeros(len(scores), kind)
    for t in range(steps - 1, -1, -1):
        n = active[t]
        at = begins[:n] + t
        path[at] = last[:n]
        last[:n] = came[at, last[:n]]
    return path


def identify(docs: DataFrame, model: LanguageModel, penalty: float = 12.0) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, lang_pred, score, spans.

    ``score`` is the share of letters in the predicted language. Texts that are null or have
    no letter, and all texts when nothing was learned, get ``und``, 0 and no spans. Spans
    are in code points, end exclusive. Other columns are ignored, repeated rows are labelled
    each, and an empty table gives an empty result. Ties go to the language that comes first
    alphabetically.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # bounded: buckets x languages

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        for batch in batches:
            labels, spans = [UNKNOWN] * len(batch), [[]] * len(batch)
            shares = np.zeros(len(batch))
            mixed = []

            def settle(row, path, starts, ends):
                letters = np.bincount(path, ends - starts, len(m.langs))
                labels[row], shares[row] = m.langs[letters.argmax()], letters.max() / letters.sum()
                cut = np.flatnonzero(path[1:] != path[:-1]) + 1
                spans[row] = [{"start": int(starts[a]), "end": int(ends[b - 1]), "lang": m.langs[path[a]]}
                              for a, b in zip([0, *cut], [*cut, len(path)])]

            for row, data, offsets in parts(batch["text"]) if m.langs else ():
                w = find_words(data, offsets)
                if not len(w.starts):
                    continue
                scores = np.add.reduceat(m.scores[w.trigrams], w.first_trigram, axis=0)
                scores = np.where(m.allowed[w.script], scores, np.float32(-1e4))
                counts = np.diff(w.first)
                full = np.flatnonzero(counts)
                sums = np.full((len(counts), len(m.langs)), 0.0)
                sums[full] = np.add.reduceat(scores, w.first[:-1][full], axis=0, dtype=np.float64)
                best = sums.argmax(1)
                same = _constant(scores, w.first, best, penalty)
                for i in full:
                    a, b = w.first[i], w.first[i + 1]
                    if same[i]:
                        labels[row + i], shares[row + i] = m.langs[best[i]], 1.0
                        spans[row + i] = [{"start": int(w.starts[a]), "end": int(w.ends[b - 1]),
                                           "lang": m.langs[best[i]]}]
                    else:
                        mixed.append((row + i, scores[a:b], w.starts[a:b], w.ends[a:b]))
            if mixed:
                first = np.concatenate([[0], np.cumsum([len(x[1]) for x in mixed])])
                path = viterbi(np.concatenate([x[1] for x in mixed]), first, penalty)
                for (row, _, starts, ends), a, b in zip(mixed, first, first[1:]):
                    settle(row, path[a:b], starts, ends)
            found = pa.array(spans, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("lang", pa.string())])))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(labels), pa.array(shares), found],
                                             ["doc_id", "lang_pred", "score", "spans"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        predict, f"doc_id {id_type}, lang_pred string, score double, spans {SPANS}")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from the labelled ones that are not held out."""
    docs = read_documents(spark, data_dir)
    model = train(docs.where(~is_held_out(F.col("doc_id"))))
    return identify(docs, model).select(
        "doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score",
        F.size("spans").alias("n_spans"))
