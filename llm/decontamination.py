"""Benchmark decontamination: SimHash windows find leaked items, shingle similarity confirms them.

Windows of about an item's size are fingerprinted in every text and in the
items, each bit being set if most words of the window set it.  Fingerprints
are cut into four blocks.  Two that differ in at most seven bits have a block
that differs in at most one, so items are indexed by each of their blocks and
by all numbers one bit away; a look-up finds every fingerprint in the radius.
Around each one found, the item's length of text is compared exactly, with
shingle counts as weights, unless too few of its shingles are in any item.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from llm.words import Words, find_words, text_chunks, window_hashes

#: The sizes of windows, each about a quarter larger than the one before, up to 1,009 words.
WINDOW_WORDS = sorted({int(1.25**power) for power in range(32)})
BLOCKS = 4
RADIUS = 2 * BLOCKS - 1
SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
#: Characters of items that one function holds; larger benchmarks are compared part by part.
PART_CHARS = 32_000_000

_BLOCK_WORDS = 4096
_ONE_BIT_AWAY = np.array([0, *(1 << bit for bit in range(16))], dtype=np.uint16)

LEAKS = "array<struct<item_id:long,similarity:double>>"


def window_size(n_words: int) -> int:
    """The window for an item: no longer than the piece that a similar text with one end cut off still has."""
    return max(size for size in WINDOW_WORDS if size <= max(1.0, MIN_SIMILARITY * n_words + 0.8))


def simhashes(hashes: np.ndarray, sizes: list[int]) -> Iterator[tuple[int, int, np.ndarray]]:
    """The 64-bit SimHash of every window: yields a size, the first window's place, and consecutive fingerprints."""
    for first in range(0, len(hashes), _BLOCK_WORDS):
        part = np.ascontiguousarray(hashes[first : first + _BLOCK_WORDS + max(sizes) - 1])
        # Sums may wrap around, as differences of up to 65,535 stay right.
        sums = np.zeros((len(part) + 1, 64), dtype=np.uint16)
        np.cumsum(np.unpackbits(part.view(np.uint8)).reshape(-1, 64), axis=0, dtype=np.uint16, out=sums[1:])
        for size in sizes:
            n = min(_BLOCK_WORDS, len(part) - size + 1)
            if n > 0:
                yield size, first, np.packbits(sums[size : size + n] - sums[:n] > size // 2).view(np.uint64)


def similarity(one: np.ndarray, other: np.ndarray) -> float:
    """Weighted Jaccard similarity of the shingles of two word sequences, weights being their counts."""
    size = max(1, min(SHINGLE_WORDS, len(one), len(other)))
    shingles, place = np.unique(
        np.concatenate([window_hashes(one, size), window_hashes(other, size)]), return_inverse=True
    )
    n = len(one) - size + 1
    a, b = np.bincount(place[:n], minlength=len(shingles)), np.bincount(place[n:], minlength=len(shingles))
    return float(np.minimum(a, b).sum() / max(1, np.maximum(a, b).sum()))


class BlockIndex:
    """Fingerprints by each of their blocks, to find all within ``RADIUS`` bits of others."""

    def __init__(self, prints: np.ndarray):
        self.prints, self.tables = prints, []
        for block in prints.view(np.uint16).reshape(-1, BLOCKS).T:
            keys = (block[:, None] ^ _ONE_BIT_AWAY).ravel()
            order = np.argsort(keys, kind="stable")
            starts = np.searchsorted(keys[order], np.arange((1 << 16) + 1)).astype(np.int32)
            self.tables.append((np.diff(starts) > 0, starts, (order // len(_ONE_BIT_AWAY)).astype(np.int32)))

    def near(self, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Every pair of a given and an indexed fingerprint within the radius: their places and distance."""
        pairs = []
        blocks = np.ascontiguousarray(prints.view(np.uint16).reshape(-1, BLOCKS).T).astype(np.intp)
        for block, (used, starts, members) in zip(blocks, self.tables):
            given = np.flatnonzero(used.take(block))
            first = starts[block[given]]
            n = starts[block[given] + 1] - first
            given = np.repeat(given, n)
            known = members[np.arange(len(given)) + np.repeat(first - np.cumsum(n) + n, n)]
            close = np.bitwise_count(prints[given] ^ self.prints[known]) <= RADIUS
            pairs.append(given[close] * len(self.prints) + known[close])
        given, known = np.divmod(np.unique(np.concatenate(pairs)), len(self.prints))
        return given, known, np.bitwise_count(prints[given] ^ self.prints[known])


class Items:
    """Benchmark items as word hashes, with indexes of their windows by size."""

    def __init__(self, ids: list[int], texts: list[str | None]):
        self.ids, self.words, windows = ids, [], {}
        for item, text in enumerate(texts):
            hashes = np.concatenate([find_words(chunk, lower=True).hashes for chunk in text_chunks(pa.array([text], pa.string()))])
            self.words.append(hashes)
            if len(hashes):
                size = window_size(len(hashes))
                prints = np.concatenate([found for _, _, found in simhashes(hashes, [size])])
                for at in {*range(0, len(prints), size), len(prints) - 1}:
                    windows.setdefault(size, []).append((prints[at], item, at))
        self.windows = {}
        for size, found in sorted(windows.items()):
            prints, items, offsets = map(np.array, zip(*found))
            self.windows[size] = BlockIndex(prints), items, offsets
        self.sizes = np.array([len(hashes) for hashes in self.words])
        self.shingles = np.zeros(1 << 22, dtype=bool)
        for hashes in self.words:
            self.shingles[window_hashes(hashes, SHINGLE_WORDS) >> np.uint64(42)] = True

    def leaks(self, column: pa.Array) -> list[list[dict]]:
        """The items that each text holds, with their highest similarity."""
        out = []
        for texts in text_chunks(column):
            words = find_words(texts, lower=True)
            best: list[dict[int, float]] = [{} for _ in range(len(texts))]
            for text, item, start in self._candidates(words):
                if best[text].get(item) != 1.0:
                    first = max(int(words.ranges[text]), start)
                    last = min(int(words.ranges[text + 1]), start + len(self.words[item]))
                    score = similarity(words.hashes[first:last], self.words[item])
                    if score >= MIN_SIMILARITY:
                        best[text][item] = max(score, best[text].get(item, 0.0))
            out += [[{"item_id": self.ids[i], "similarity": s} for i, s in sorted(b.items())] for b in best]
        return out

    def _candidates(self, words: Words) -> Iterator[tuple[int, int, int]]:
        """Text, item, and where in the words the item would start; the closest fingerprints come first."""
        found = [np.zeros((4, 0), dtype=np.int64)]
        if self.windows:
            for size, first, prints in simhashes(words.hashes, list(self.windows)):
                index, items, offsets = self.windows[size]
                place, window, distance = index.near(prints)
                place = place + first
                text = np.searchsorted(words.ranges, place, side="right") - 1
                whole = place + size <= words.ranges[text + 1]
                found.append(np.stack([distance, text, items[window], place - offsets[window]])[:, whole])
        distance, text, item, start = np.concatenate(found, axis=1)
        shingles = self.shingles.take((window_hashes(words.hashes, SHINGLE_WORDS) >> np.uint64(42)).astype(np.intp))
        known = np.concatenate([[0], np.cumsum(shingles)])
        first = np.maximum(start, words.ranges[text])
        n = np.minimum(start + self.sizes[item], words.ranges[text + 1]) - first - SHINGLE_WORDS + 1
        alike = n <= 0
        long = np.flatnonzero(~alike)
        alike[long] = known[first[long] + n[long]] - known[first[long]] >= MIN_SIMILARITY * n[long]
        rows = np.stack([distance, text, item, start])[:, alike]
        return zip(*np.unique(rows, axis=1)[1:].tolist())


def _leaks(items: Items, text: Column) -> Column:
    @F.arrow_udf(LEAKS)
    def found(column: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct([("item_id", pa.int64()), ("similarity", pa.float64())]))
        return pa.array(items.leaks(column), kind)

    # Spark would otherwise repeat the search for a filter on its result.
    return found.asNondeterministic()(text)


def with_leaks(df: DataFrame, benchmark: DataFrame, text: str = "text", output: str = "leaks") -> DataFrame:
    """Add the benchmark items (``item_id``, ``text``) that each whole text holds.

    Case of A to Z is ignored.  Null and empty texts hold none; null and empty
    items are in no text.  Texts of any length are searched whole.  An empty
    table stays empty, and with an empty benchmark no text holds an item.
    Repeated rows each get theirs.  A column already named ``output`` is
    replaced.
    """
    benchmark = benchmark.select("item_id", "text").where("item_id is not null").distinct()
    chars = benchmark.agg(F.sum(F.length("text"))).first()[0] or 0
    parts = -(-chars // PART_CHARS)
    found = F.array().cast(LEAKS)
    for part in range(parts):
        rows = benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).collect()
        found = F.concat(found, _leaks(Items([r.item_id for r in rows], [r.text for r in rows]), F.col(text)))
    return df.withColumn(output, found)
