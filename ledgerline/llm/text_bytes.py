"""Vectorised work on the UTF-8 bytes of a column of texts.

Arrow hands a task all texts of a batch as one byte buffer with offsets. The helpers here
find words and hash them with numpy over that buffer, without a Python string per word.
Words are runs without ASCII white space (space, tab to carriage return).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32

_RANDOM = np.random.default_rng(20240229)
_BYTE_VALUES = _RANDOM.integers(0, 2**64, 256, dtype=np.uint64)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))


def parts(texts: pa.Array | pa.ChunkedArray, most_bytes: int = 1 << 21) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row, bytes, offsets) for consecutive rows of at most ``most_bytes`` together.

    A longer text comes alone and whole. Null texts count as empty.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    n = len(texts)
    if n == 0:
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + n + 1]
    body = texts.buffers()[2]
    data = np.frombuffer(body, np.uint8) if body is not None and body.size else np.zeros(0, np.uint8)
    row = 0
    while row < n:
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + most_bytes, "right")) - 1)
        end = min(end, n)
        yield row, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(starts, ends, first word of each text plus the total) of all words in the buffer."""
    solid = ~SPACE[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[offsets] = True
    before = np.empty_like(solid)
    before[:1], before[1:] = False, solid[:-1]
    starts = np.flatnonzero(solid & (~before | edge[:-1]))
    after = np.empty_like(solid)
    after[-1:], after[:-1] = False, solid[1:]
    ends = np.flatnonzero(solid & (~after | edge[1:])) + 1
    return starts, ends, np.searchsorted(starts, offsets)


class RunningHash:
    """64-bit hashes of any byte ranges of a buffer: differences of one running polynomial sum."""

    def __init__(self, data: np.ndarray):
        powers = np.full(len(data), _BASE, np.uint64)
        powers[:1] = 1
        np.multiply.accumulate(powers, out=powers)
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[data] * powers, out=self._sums[1:])
        self._inverse = np.full(len(data), _BASE_INVERSE, np.uint64)
        self._inverse[:1] = 1
        np.multiply.accumulate(self._inverse, out=self._inverse)

    def of(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        """The hash of ``lengths`` bytes from each of ``starts``."""
        sums = self._sums[starts + lengths] - self._sums[starts]
        return mix(sums * self._inverse[starts] + np.asarray(lengths).astype(np.uint64))


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each word."""
    return RunningHash(data).of(starts, ends - starts)


def shingle_hashes(hashes: np.ndarray, first: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """(hashes, offsets per text) of every run of ``width`` words inside one text.

    A text with fewer words, but at least one, has its whole word sequence as one shingle.
    """
    counts = np.diff(first)
    per_text = np.where(counts >= width, counts - width + 1, (counts > 0).astype(np.int64))
    offsets = np.concatenate([[0], np.cumsum(per_text)])
    total = int(offsets[-1])
    if not total:
        return np.zeros(0, np.uint64), offsets
    text = np.repeat(np.arange(len(counts)), per_text)
    at = first[:-1][text] + np.arange(total) - offsets[:-1][text]
    left = np.minimum(first[1:][text] - at, width)
    out = left.astype(np.uint64)
    padded = np.concatenate([hashes, np.zeros(width, np.uint64)])
    for k in range(width):
        out = mix(out * _BASE + np.where(k < left, padded[at + k], np.uint64(0)))
    return out, offsets
