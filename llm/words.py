"""Words, word hashes and shingle sets of many texts at once, with NumPy.

A word is a run of bytes other than the ASCII white space characters space,
tab, line feed, vertical tab, form feed and carriage return.  Texts come as
Arrow string arrays, so no Python object is made for a text or a word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_CODES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers = np.ones(1, dtype=np.uint64), np.ones(1, dtype=np.uint64)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values; a bijection, so distinct values stay distinct."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values = values ^ (values >> np.uint64(27))
    values = values * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _powers_to(size: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers
    if len(_powers[0]) < size:
        size = max(size, CHUNK_BYTES)
        _powers = tuple(np.full(size, base, dtype=np.uint64) for base in (_BASE, _BASE_INVERSE))
        for powers in _powers:
            powers[0] = 1
            np.cumprod(powers, out=powers)
    return _powers


class ByteHashes:
    """64-bit hashes of any ranges of some bytes; equal bytes have equal hashes wherever they lie."""

    def __init__(self, data: np.ndarray, codes: np.ndarray = _BYTE_CODES):
        forward, self._backward = _powers_to(len(data) + 1)
        self._sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(codes[data] * forward[: len(data)], out=self._sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * self._backward[starts])


@dataclass
class Texts:
    """Consecutive texts: their bytes, and where each text begins and the last one ends."""

    first: int
    data: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1


@dataclass
class Words:
    """The words of consecutive texts: byte positions, hashes, and each text's range of words."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    ranges: np.ndarray


def text_chunks(column: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[Texts]:
    """Cut an Arrow string array into runs of whole texts of about ``chunk_bytes``; null texts are empty."""
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + chunk_bytes, side="right")) - 1)
        last = min(last, len(column))
        yield Texts(first, data[bounds[first] : bounds[last]], bounds[first : last + 1] - bounds[first])
        first = last


def find_words(texts: Texts, lower: bool = False) -> Words:
    """Every word of the texts with a 64-bit hash of its bytes; ``lower`` ignores the case of A to Z."""
    data, bounds = texts.data, texts.bounds
    if not len(data):
        none = np.zeros(0, dtype=np.int64)
        return Words(none, none, none.astype(np.uint64), np.zeros(len(bounds), dtype=np.int64))
    inside = ~_SPACE[data]
    begins, closes = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    edges = np.unique(bounds[(bounds > 0) & (bounds < len(data))])
    begins[edges] = inside[edges]
    closes[edges - 1] = inside[edges - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(closes) + 1

    hashes = ByteHashes(data, _BYTE_CODES[_LOWER] if lower else _BYTE_CODES).of(starts, ends)
    return Words(starts, ends, hashes, np.searchsorted(starts, bounds))


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash for every window of ``width`` consecutive word hashes."""
    count = max(0, len(hashes) - width + 1)
    out = np.zeros(count, dtype=np.uint64)
    for i in range(width):
        out = mix(out + hashes[i : i + count] + np.uint64(i + 1))
    return out


def shingle_sets(column: pa.Array, width: int) -> Iterator[np.ndarray]:
    """For each text, the sorted distinct hashes of its ``width``-word shingles, ignoring the case of A to Z.

    A text with fewer words has one shingle, all its words; a text without words has none.
    """
    for texts in text_chunks(column):
        words = find_words(texts, lower=True)
        shingles = window_hashes(words.hashes, width)
        for first, last in zip(words.ranges[:-1], words.ranges[1:]):
            if last - first >= width:
                yield np.unique(shingles[first : last - width + 1])
            elif last > first:
                yield window_hashes(words.hashes[first:last], int(last - first))
            else:
                yield shingles[:0]
