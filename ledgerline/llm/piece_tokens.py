"""Encoding texts with a merge-type sentencepiece vocabulary, and decoding them again.

Merging pairs by priority needs a queue over a whole text. The encoder here gets the same
ids from left to right instead. A sequence of pieces is what merging gives exactly when each
two neighbours are: merging their joined text again must give back these two pieces. So the
encoder takes the longest piece at each place (one Aho-Corasick pass finds them all), tries
shorter ones where neighbours don't fit, and steps back where none does. Places that it had
to leave are marked in a bit field and never entered again, so the work stays in proportion
to the text.

No piece has a space after another character, so texts fall apart before their runs of
spaces and each distinct part is encoded once.
"""

from __future__ import annotations

import codecs
import os
import re
from collections.abc import Iterator
from itertools import groupby

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from .shared_tables import read_documents

SPACE_SYMBOL = "▁"
codecs.register_error("one_mark_a_byte", lambda e: ("�" * (e.end - e.start), e.end))


class PieceTokens:
    """The ids of texts under a vocabulary file, and the texts of ids.

    The vocabulary must be of the merge type with byte fallback, keep texts as they are apart
    from a space put before them, and have no piece with a space after another character.
    """

    _PART = re.compile(" *[^ ]+| +")

    def __init__(self, model_file: str, most_parts: int = 500_000, longest_part: int = 64):
        model = sentencepiece_model_pb2.ModelProto()
        with open(model_file, "rb") as file:
            model.ParseFromString(file.read())
        rules, kinds = model.normalizer_spec, model.SentencePiece
        pieces = [(i, p.piece.replace(SPACE_SYMBOL, " "), p.score) for i, p in enumerate(model.pieces) if p.type == kinds.NORMAL]
        if (model.trainer_spec.model_type != model.trainer_spec.BPE or not model.trainer_spec.byte_fallback
                or rules.precompiled_charsmap or rules.remove_extra_whitespaces or not rules.add_dummy_prefix
                or any(re.search("[^ ] ", text) for _, text, _ in pieces)):
            raise ValueError(f"{model_file}: not a merge-type vocabulary of the kind described")
        self._score = {text: score for _, text, score in pieces}
        self._own_ids = {text: i.to_bytes(4, "little") for i, text, _ in pieces}
        self._bytes = {int(p.piece[3:-1], 16): i for i, p in enumerate(model.pieces) if p.type == kinds.BYTE}
        self._end = next(i for i, p in enumerate(model.pieces) if p.piece == "</s>")
        # Pieces that merging never leaves whole can't be part of a result.
        whole = [text for text in self._score if len(self._merged(text)) == 1]
        self._automaton = ahocorasick.Automaton()
        for text in whole:
            if len(text) > 1:
                self._automaton.add_word(text, (text, 1 - len(text)))
        self._automaton.make_automaton()
        reachable = set(whole)
        self._shorter = {t: next((t[:n] for n in range(len(t) - 1, 0, -1) if t[:n] in reachable), None) for t in whole}
        self._fits: dict[tuple[str, str], bool] = {}
        self._known: dict[str, bytes] = {}
        self._most, self._longest_part = most_parts, longest_part
        surface = {i: text.encode() for i, text, _ in pieces} | {i: bytes([b]) for b, i in self._bytes.items()}
        surface |= {i: model.trainer_spec.unk_surface.encode() for i, p in enumerate(model.pieces) if p.type == kinds.UNKNOWN}
        self._surface = [surface.get(i, b"") for i in range(len(model.pieces))]
        self._silent = {i for i in range(len(model.pieces)) if i not in surface}
        self._spaced = {i for i, text, _ in pieces if text[0] == " "}

    def _merged(self, text: str) -> list[str]:
        """The pieces of a short text, by merging the best pair until none is left."""
        score, none = self._score.get, -np.inf
        parts = list(text)
        scores = [score(a + b, none) for a, b in zip(parts, parts[1:])]
        while scores and (best := max(scores)) > none:
            k = scores.index(best)  # of equal pairs, the leftmost
            parts[k:k + 2] = [parts[k] + parts[k + 1]]
            del scores[k]
            if k:
                scores[k - 1] = score(parts[k - 1] + parts[k], none)
            if k < len(scores):
                scores[k] = score(parts[k] + parts[k + 1], none)
        return parts

    def _neighbours(self, left: str, right: str) -> bool:
        """Whether merging the joined text of two pieces gives these two."""
        fits = self._fits.get((left, right))
        if fits is None:
            fits = self._merged(left + right) == [left, right]
            if len(self._fits) < self._most:
                self._fits[left, right] = fits
        return fits

    def _split(self, text: str) -> list[str]:
        """The pieces of a text; characters without one stand alone."""
        longest: list[str | None] = list(text)
        for last_place, (piece, back) in self._automaton.iter(text):
            longest[last_place + back] = piece  # ends only grow, so the longest stays
        longest.append(None)
        left: bytearray | None = None  # one bit a place: set where no piece could follow
        fits, shorter = self._fits.get, self._shorter.get
        found: list[str] = []
        at, piece, last = 0, longest[0], ""
        while piece:
            end = at + len(piece)
            if left and left[end >> 3] >> (end & 7) & 1 or last and not (
                    known if (known := fits((last, piece))) is not None else self._neighbours(last, piece)):
                piece = shorter(piece)
                if piece is None:  # nothing fits after the last piece: shorten that one
                    left = left or bytearray(len(text) // 8 + 1)
                    left[at >> 3] |= 1 << (at & 7)
                    piece = found.pop()
                    at -= len(piece)
                    last = found[-1] if found else ""
            else:
                found.append(piece)
                at, piece, last = end, longest[end], piece
        return found

    def _part(self, text: str) -> bytes:
        own = self._own_ids
        out = b"".join([own.get(piece) or self._byte_ids(piece) for piece in self._split(text)])
        if len(text) <= self._longest_part and len(self._known) < self._most:
            self._known[text] = out
        return out

    def _byte_ids(self, character: str) -> bytes:
        return b"".join([self._bytes[b].to_bytes(4, "little") for b in character.encode()])

    def encode(self, text: str) -> bytes:
        """The ids of a text and the end id, as little-endian 32-bit integers."""
        end = self._end.to_bytes(4, "little")
        if not text:
            return end
        known, part = self._known.get, self._part
        parts = self._PART.findall(" " + text.replace(SPACE_SYMBOL, " "))
        return b"".join([known(p) or part(p) for p in parts]) + end

    def decode(self, ids: list[int]) -> str:
        """The text of some ids. Bytes that are no UTF-8 become U+FFFD, one each."""
        while ids and ids[-1] in self._silent:
            ids = ids[:-1]
        first = next((i for i in ids if i not in self._silent), None)
        if self._silent.isdisjoint(ids):
            text = b"".join(map(self._surface.__getitem__, ids)).decode("utf-8", "one_mark_a_byte")
        else:  # the bytes of one character never reach over an id without text
            runs = [b"".join(map(self._surface.__getitem__, run)) for _, run in groupby(ids, self._silent.__contains__)]
            text = "".join([run.decode("utf-8", "one_mark_a_byte") for run in runs])
        return text[first in self._spaced:]


_LOADED: dict[str, PieceTokens] = {}


def _tokens(model_file: str) -> PieceTokens:
    """The vocabulary, loaded once in each Python worker."""
    if model_file not in _LOADED:
        _LOADED[model_file] = PieceTokens(model_file)
    return _LOADED[model_file]


def _replaced(rows: DataFrame, column: str, new: str, values) -> DataFrame:
    """Replace a column by others, worked out from its values a thousand rows at a time."""
    names = [field.split()[0] for field in new.split(", ")]
    others = [c for c in rows.columns if c not in (column, *names)]

    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 1000):
                part = batch.slice(start, 1000)
                yield pa.RecordBatch.from_arrays([*[part[c] for c in others], *values(part[column])], [*others, *names])

    fields = "".join(f"`{c}` {rows.schema[c].dataType.simpleString()}, " for c in others)
    return rows.mapInArrow(replace, fields + new)


def encode(docs: DataFrame, model_file: str, decoded: bool = False) -> DataFrame:
    """Replace ``text`` by ``ids``, its piece ids and the end id.

    With ``decoded``, the text that the ids stand for comes back as well. A null or empty text
    has the end id only. All other columns stay (those named ids or decoded are replaced),
    repeated rows are encoded each, and an empty table gives an empty result.
    """
    def values(texts: pa.Array) -> list[pa.Array]:
        tokens = _tokens(model_file)
        encoded = [tokens.encode(t.as_py() or "") for t in texts]
        offsets = np.cumsum([0, *map(len, encoded)]) // 4
        ids = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.frombuffer(b"".join(encoded), "<i4")))
        if not decoded:
            return [ids]
        return [ids, pa.array([tokens.decode(np.frombuffer(x, "<i4").tolist()) for x in encoded], pa.string())]

    return _replaced(docs, "text", "ids array<int>" + ", decoded string" * decoded, values)


def decode(rows: DataFrame, model_file: str) -> DataFrame:
    """Replace ``ids`` by ``text``, what they stand for. Null ids give an empty text."""
    return _replaced(rows, "ids", "text string",
                     lambda ids: [pa.array([_tokens(model_file).decode(x.as_py() or []) for x in ids], pa.string())])


def piece_file() -> str:
    """The vocabulary used by default, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and digest of each document's piece ids, and the digest of the text they decode to."""
    ids = encode(read_documents(spark, data_dir).select("doc_id", "text"), piece_file(), decoded=True)
    return ids.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
