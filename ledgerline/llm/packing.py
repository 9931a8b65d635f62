"""Packing documents into training sequences of a fixed length.

Tokenised documents are cut only where they are longer than a sequence. The pieces are
packed by vector best-fit: a sequence has room for so many tokens, so many documents and so
much attention cost (the sum of squared piece lengths), and each piece goes to the sequence
that it leaves fullest over all three.

Only piece lengths are shuffled. They are dealt at random to groups of about
``group_pieces`` pieces, and each group is packed by one task, so the work of a task stays
the same however large the corpus is.
"""

from __future__ import annotations

import base64
import os
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
import tokenizers
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .shared_tables import read_documents, stored

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = b"\0\0\0\0"

#: How the byte-level vocabularies cut a text before merging bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


#: The vocabularies' own token, one id wherever a text has it. Its id follows those of the ranks.
END_OF_TEXT = "<|endoftext|>"


class TokenIds:
    """Token ids of texts as little-endian 32-bit bytes, with a cache of words seen before.

    No token crosses a single space between two other characters, so texts are cut there and
    each distinct piece is encoded once. Texts with longer runs of white space, or with the
    vocabulary's own ``<|endoftext|>``, are encoded whole. ``tiktoken`` can't take white space
    of a million characters; texts with very long runs go to ``tokenizers``, which gives the
    same ids from the file of the same name that ends in ``.json``.
    """

    _OTHER_SPACING = re.compile(r" \s| \Z")

    _LONG_RUN = re.compile(r"\s{1000}")

    def __init__(self, rank_file: str, most_words: int = 200_000):
        self._whole_file = rank_file.removesuffix(".tiktoken") + ".json"
        self._whole: tokenizers.Tokenizer | None = None
        with open(rank_file, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self._encoding = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks,
                                           special_tokens={END_OF_TEXT: len(ranks)})
        self._known: dict[str, bytes] = {}
        self._most = most_words

    def _encode(self, text: str) -> bytes:
        if self._LONG_RUN.search(text):
            self._whole = self._whole or tokenizers.Tokenizer.from_file(self._whole_file)
            return np.asarray(self._whole.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        return np.asarray(self._encoding.encode_ordinary(text), "<u4").tobytes()

    def _missing(self, word: str) -> bytes:
        ids = self._encode(" " + word)
        if len(self._known) < self._most:
            self._known[word] = ids
        return ids

    def __call__(self, text: str) -> bytes:
        if END_OF_TEXT in text and not self._LONG_RUN.search(text):
            return np.asarray(self._encoding.encode(text, allowed_special="all"), "<u4").tobytes()
        if END_OF_TEXT in text or self._OTHER_SPACING.search(text):
            return self._encode(text)
        first, *rest = text.split(" ")
        known = self._known.get
        return b"".join([self._encode(first), *[known(w) or self._missing(w) for w in rest]])


def tokenised_pieces(docs: DataFrame, ranks: str, most_tokens: int = SEQUENCE_TOKENS,
                     with_ids: bool = False) -> DataFrame:
    """Tokenise ``text`` with the vocabulary file ``ranks`` and cut what is longer than a sequence.

    One row per piece: the other columns of ``docs``, then piece, start, length, ids_crc32
    and, if asked for, the token ids. A document is its token ids and a final 0; a null text is an empty one. When it has
    to be cut, the first piece is the short one and all others fill a sequence.
    """
    others = [c for c in docs.columns if c != "text"]

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = TokenIds(ranks)
        for batch in batches:
            at, rows = [], []
            for i, text in enumerate(batch["text"]):
                ids = encode(text.as_py() or "") + END_OF_DOCUMENT
                n = len(ids) // 4
                cuts = [0, *range(n % most_tokens or most_tokens, n + 1, most_tokens)]
                for k, (a, b) in enumerate(zip(cuts, cuts[1:])):
                    at.append(i)
                    own = ids[4 * a:4 * b]
                    rows.append((k, a, b - a, zlib.crc32(own), own if with_ids else None))
            piece, start, length, crc, own = zip(*rows) if rows else [()] * 5
            columns = [*[batch[c].take(pa.array(at, pa.int64())) for c in others], pa.array(piece, pa.int32()),
                       pa.array(start, pa.int64()), pa.array(length, pa.int64()), pa.array(crc, pa.int64())]
            names = [*others, "piece", "start", "length", "ids_crc32"]
            if with_ids:
                columns.append(pa.array([np.frombuffer(x, "<u4").astype(np.int32) for x in own], pa.list_(pa.int32())))
                names.append("ids")
            yield pa.RecordBatch.from_arrays(columns, names)

    schema = "".join(f"`{c}` {docs.schema[c].dataType.simpleString()}, " for c in others)
    return docs.mapInArrow(pieces, schema + "piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * with_ids)


def best_fit(lengths: np.ndarray, room: tuple[float, float, float]) -> tuple[np.ndarray, np.ndarray]:
    """(sequence, offset) of each piece, longest first, under every constraint.

    ``room`` is what a sequence holds of tokens, documents and attention cost. A piece goes
    where the remaining room, each part measured against ``room``, has the smallest norm
    after it is placed. Equal norms go to the sequence opened first. A piece
    over a limit by itself gets a sequence of its own.
    """
    size = np.asarray(room, np.float64)
    needs = np.stack([lengths, np.ones(len(lengths)), lengths.astype(np.float64) ** 2], axis=1) / size
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    left = np.ones((len(lengths) + 1, 3))
    used = np.zeros(len(lengths) + 1, np.int64)
    open_ids = np.zeros(0, np.int64)
    n_sequences = 0
    order = np.argsort(-lengths, kind="stable")
    smallest = needs.min(axis=0) if len(lengths) else size
    slack = 1e-9
    for count, i in enumerate(order):
        after = left[open_ids] - needs[i]
        fits = np.flatnonzero((after >= -slack).all(axis=1))
        if len(fits):
            own = after[fits]
            at = open_ids[fits[np.einsum("ij,ij->i", own, own).argmin()]]
        else:
            at = n_sequences
            n_sequences += 1
            open_ids = np.append(open_ids, at)
        sequence[i], offset[i] = at, used[at]
        used[at] += lengths[i]
        left[at] -= needs[i]
        if (left[at] < smallest - slack).any():  # nothing fits any more
            open_ids = open_ids[open_ids != at]
    return sequence, offset


def pack(pieces: DataFrame, most_tokens: int = SEQUENCE_TOKENS, most_documents: int = SEQUENCE_TOKENS,
         most_cost: float = float(SEQUENCE_TOKENS ** 2), group_pieces: int = 8192, group: Column | None = None) -> DataFrame:
    """Add sequence_id and offset to pieces, in as few sequences as best-fit finds.

    Every column of ``pieces`` is kept; it needs doc_id, piece and length. Pieces are packed
    with those of equal ``group``, a whole number that also leads the sequence ids; without
    it they are dealt at random. Full pieces are sequences of their own. The default limits
    on documents and cost never rule out what the token limit allows. Rows that repeat a
    document are placed like any other. An empty table gives an empty result.
    """
    if group is None:
        groups = max(1, round(pieces.count() / group_pieces))
        group = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups))

    def place(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["doc_id", "piece"], ignore_index=True)
        lengths = rows["length"].to_numpy()
        full = lengths >= most_tokens
        sequence, offset = np.zeros(len(rows), np.int64), np.zeros(len(rows), np.int64)
        sequence[~full], offset[~full] = best_fit(lengths[~full], (most_tokens, most_documents, most_cost))
        sequence[full] = np.arange(full.sum()) + (sequence[~full].max(initial=-1) + 1)
        rows["sequence_id"] = rows.pop("packing_group") * (1 << 32) + sequence
        rows["offset"] = offset
        return rows

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return (pieces.withColumn("packing_group", group.cast("long"))
            .groupBy("packing_group").applyInPandas(place, f"{fields}, sequence_id long, offset long"))


def rank_file() -> str:
    """The vocabulary used by default, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every piece of every document lies in sequences of at most 2048 tokens."""
    return pack(stored(tokenised_pieces(read_documents(spark, data_dir).select("doc_id", "text"), rank_file()), "pieces"))
