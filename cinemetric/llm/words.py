"""Word hashing in numpy, a batch of whole texts at a time.

Texts are read as the UTF-8 bytes of an Arrow column. A word is a longest run
of bytes other than space and the controls 0x09-0x0D; ``fold`` lower-cases A-Z
first. Every word gets a 64-bit hash, so that later steps handle arrays of
integers instead of Python strings. Two different words share a hash with
probability about 2**-64.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes of text hashed at once; a longer text is a slice of its own.
SLICE_BYTES = 1 << 20

_STEP = np.uint64(0x9E3779B97F4A7C15)
_BASE = 0x5851F42D4C957F2D
_INVERSE = pow(_BASE, -1, 1 << 64)
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_FOLDED = np.arange(256, dtype=np.uint8)
_FOLDED[ord("A"):ord("Z") + 1] += 32
_LETTERS = np.where([chr(b).isalnum() or b >= 0x80 for b in range(256)], np.arange(256), 0x20).astype(np.uint8)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit integers evenly (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_CODES = mix(np.arange(1, 257, dtype=np.uint64) * _STEP)


class _Powers:
    """Powers of the hash base and of its inverse, extended when a longer text comes."""

    up = np.ones(1, dtype=np.uint64)
    down = np.ones(1, dtype=np.uint64)

    @classmethod
    def upto(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        while len(cls.up) < n:
            size = len(cls.up)
            cls.up = np.concatenate([cls.up, cls.up * np.uint64(pow(_BASE, size, 1 << 64))])
            cls.down = np.concatenate([cls.down, cls.down * np.uint64(pow(_INVERSE, size, 1 << 64))])
        return cls.up, cls.down


@dataclass
class Words:
    """The words of some texts: ``first[i]:first[i + 1]`` are those of text i.

    ``start`` and ``end`` are byte offsets into ``data``; ``offset`` holds where
    each text begins there.
    """

    data: np.ndarray
    offset: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray
    hashes: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def owner(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def hash_ranges(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte range ``start[i]:end[i]`` of ``data``."""
    up, down = _Powers.upto(len(data) + 1)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_CODES[data] * up[:len(data)], out=sums[1:])
    return mix((sums[end] - sums[start]) * down[start] + (end - start).astype(np.uint64) * _STEP)


def _bytes_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a text column and the offset of each text (null: empty)."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.fill_null("").cast(pa.large_string())
    _, offsets, data = column.buffers()
    offset = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    return raw[offset[0]:offset[-1]], offset - offset[0]


def split_words(column: pa.Array, fold: bool, letters: bool = False) -> Words:
    """The hashed words of every text of the column.

    With ``letters``, ASCII punctuation separates words too.
    """
    data, offset = _bytes_of(column)
    if letters:
        data = _LETTERS[data]
    if fold:
        data = _FOLDED[data]
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = ~_SPACE[data]
    begins = inside[1:-1] & ~inside[:-2]
    ends = inside[1:-1] & ~inside[2:]
    edges = offset[:-1][np.diff(offset) > 0]
    begins[edges] = inside[1:-1][edges]
    last = offset[1:][np.diff(offset) > 0] - 1
    ends[last] = inside[1:-1][last]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    return Words(data, offset, start, end, np.searchsorted(start, offset), hash_ranges(data, start, end))


def slices(batch: pa.RecordBatch, column: str = "text", size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each piece has about ``size`` bytes of text, or one longer text."""
    if not batch.num_rows:
        return
    lengths = batch.column(column).fill_null("").cast(pa.large_string())
    offset = np.frombuffer(lengths.buffers()[1], dtype=np.int64)[lengths.offset:lengths.offset + len(lengths) + 1]
    at = 0
    while at < batch.num_rows:
        upto = int(np.searchsorted(offset, offset[at] + size, side="right")) - 1
        upto = max(at + 1, upto)
        yield batch.slice(at, upto - at)
        at = upto


def shingles(words: Words, width: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Distinct word shingles of every text as (text index, hash), sorted by both.

    A text with fewer than ``width`` words has its whole sequence as its only
    shingle; a text without words has none.
    """
    owner, hashes = windows(words, width)
    short = np.flatnonzero((words.counts > 0) & (words.counts < width))
    if len(short):
        whole = np.zeros(len(short), dtype=np.uint64)
        for k in range(width - 1):
            has = words.counts[short] > k
            whole[has] = mix(whole[has] * _STEP + words.hashes[words.first[short[has]] + k])
        owner, hashes = np.concatenate([owner, short]), np.concatenate([hashes, whole])
    order = np.lexsort((hashes, owner))
    owner, hashes = owner[order], hashes[order]
    new = np.ones(len(owner), dtype=bool)
    new[1:] = (owner[1:] != owner[:-1]) | (hashes[1:] != hashes[:-1])
    return owner[new], hashes[new]


def windows(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Every run of ``width`` words inside one text: (text index, hash), in text order."""
    count = len(words.hashes) - width + 1
    if count <= 0:
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.uint64)
    owner = words.owner
    joined = np.zeros(count, dtype=np.uint64)
    for k in range(width):
        joined = joined * _STEP + words.hashes[k:k + count]
    whole = owner[:count] == owner[width - 1:]
    return owner[:count][whole], mix(joined[whole])
