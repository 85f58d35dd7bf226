"""Byte-level BPE: texts to token ids and back.

Encoding is a reduction over a tree.  A word is cut in halves until its parts
are short, the parts are merged by rank, and neighbours are joined on the way
up.  A join keeps both sides' tokens and encodes anew only the bytes around
the seam.  That window grows until its first and last token stand firm beside
the tokens outside it: a list of tokens is the encoding of its bytes exactly if
each two neighbours, encoded by themselves, stay the same two tokens.  So a word
of a million letters costs about as much per byte as a short one.

Decoding maps each id to its bytes and joins neighbours in pairs up the tree.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Callable, Iterator
from heapq import heapify, heappop, heappush
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bytes of a part that is merged by rank at once, without halving.
LEAF_BYTES = 32
#: Tokens on each side of a seam that are encoded anew at first.
SEAM_TOKENS = 2
#: Words, and pairs of neighbouring tokens, that a task remembers.
MEMORY_WORDS, MEMORY_PAIRS = 1 << 19, 1 << 16
#: Tokens that decoding joins at once, below the tree.
BLOCK_TOKENS = 1024
#: How texts are split into words that are encoded by themselves: contractions, letters, digits, other signs, white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# White space, if any, and the text after it.  Four control characters that Python counts as white space are text here.
_PART = re.compile(r"[^\S\x1c-\x1f]*[\S\x1c-\x1f]+|\s+")
_NO_IDS = np.zeros(0, dtype=np.int32)


def read_ranks(content: bytes) -> dict[bytes, int]:
    """The ranks in a file with one token, in base 64, and its rank on each line."""
    lines = (line.split() for line in content.splitlines() if line.strip())
    return {base64.b64decode(token): int(rank) for token, rank in lines}


class _Remembered(dict):
    """Results by short arguments, worked out when first asked for; starts afresh when full."""

    def __init__(self, work: Callable, most: int):
        self.work, self.most = work, most

    def __missing__(self, key):
        found = self.work(key)
        if len(key) <= 2 * LEAF_BYTES:
            if len(self) >= self.most:
                self.clear()
            self[key] = found
        return found


class BytePairs:
    """A byte-level vocabulary; ranks are the token ids, and every single byte must have one."""

    def __init__(self, ranks: dict[bytes, int], pattern: str):
        self.ranks, self.pattern = ranks, regex.compile(pattern)
        self.spelt = dict(zip(ranks.values(), ranks))
        self.firm = _Remembered(self._stays, MEMORY_PAIRS)
        self.known = _Remembered(self._packed, MEMORY_WORDS)

    def _merged(self, data: bytes) -> list[int]:
        """Merge the pair of the lowest rank, the first of equals, until no pair is a token."""
        get, none = self.ranks.get, len(self.ranks)
        parts = [data[i : i + 1] for i in range(len(data))]
        pairs = [get(data[i : i + 2], none) for i in range(len(data) - 1)]
        while pairs and (least := min(pairs)) < none:
            at = pairs.index(least)
            parts[at] += parts.pop(at + 1)
            del pairs[at]
            if at:
                pairs[at - 1] = get(parts[at - 1] + parts[at], none)
            if at < len(pairs):
                pairs[at] = get(parts[at] + parts[at + 1], none)
        return [self.ranks[part] for part in parts]

    def _merged_by_heap(self, data: bytes) -> list[int]:
        """The same for many bytes, whose pairs wait in a heap."""
        parts: list[bytes | None] = [data[i : i + 1] for i in range(len(data))]
        after, before = list(range(1, len(data) + 1)), list(range(-1, len(data) - 1))
        waiting = [(self.ranks[a + b], i, a + b) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.ranks]
        heapify(waiting)
        while waiting:
            _, at, token = heappop(waiting)
            gone = after[at]
            if parts[at] is None or gone == len(data) or parts[at] + parts[gone] != token:
                continue
            parts[at], parts[gone], after[at] = token, None, after[gone]
            if after[at] < len(data):
                before[after[at]] = at
                if (rank := self.ranks.get(token + parts[after[at]])) is not None:
                    heappush(waiting, (rank, at, token + parts[after[at]]))
            if before[at] >= 0 and (rank := self.ranks.get(parts[before[at]] + token)) is not None:
                heappush(waiting, (rank, before[at], parts[before[at]] + token))
        return [self.ranks[part] for part in parts if part is not None]

    def _stays(self, tokens: tuple[int, ...]) -> bool:
        """Whether tokens, encoded together, stay as they are."""
        return self._merged(b"".join(map(self.spelt.__getitem__, tokens))) == list(tokens)

    def joined(self, left: list[int], right: list[int]) -> list[int]:
        """The tokens of the bytes of ``left`` followed by those of ``right``."""
        if not left or not right:
            return left or right
        before = after = SEAM_TOKENS
        while True:
            start, end = max(0, len(left) - before), min(len(right), after)
            data = b"".join(map(self.spelt.__getitem__, chain(left[start:], right[:end])))
            window = self._merged(data) if len(data) <= LEAF_BYTES else self._merged_by_heap(data)
            firm_before = start == 0 or self.firm[left[start - 1], window[0]]
            firm_after = end == len(right) or self.firm[window[-1], right[end]]
            if firm_before and firm_after:
                return left[:start] + window + right[end:]
            before, after = before * (1 if firm_before else 2), after * (1 if firm_after else 2)

    def tokens(self, data: bytes) -> list[int]:
        """The tokens of one word."""
        if (known := self.ranks.get(data)) is not None:
            return [known]
        if len(data) <= LEAF_BYTES:
            return self._merged(data)
        # The left part is a full tree, so runs of one character have equal halves, which are encoded once.
        half = LEAF_BYTES << ((len(data) - 1) // LEAF_BYTES).bit_length() - 1
        left = self.tokens(data[:half])
        return self.joined(left, left if data[:half] == data[half:] else self.tokens(data[half:]))

    def _packed(self, part: str) -> bytes:
        """The ids of a part of a text as the bytes of an array."""
        words = self.pattern.findall(part)
        if words != [part]:
            return b"".join(map(self.known.__getitem__, words))
        return np.array(self.tokens(part.encode()), dtype=np.int32).tobytes()

    def encode(self, text: str) -> np.ndarray:
        """The ids of a whole text; strings of special tokens are ordinary text.

        A cut before white space that follows other text never parts a word,
        so the parts between such cuts are encoded, and remembered, by themselves.
        """
        return np.frombuffer(b"".join(map(self.known.__getitem__, _PART.findall(text))), dtype=np.int32)

    def decode(self, ids: list[int]) -> bytes:
        """The bytes of a list of ids; an id outside the vocabulary is an error."""
        blocks = (ids[i : i + BLOCK_TOKENS] for i in range(0, len(ids), BLOCK_TOKENS))
        parts = [b"".join(map(self.spelt.__getitem__, block)) for block in blocks]
        while len(parts) > 1:
            parts = [b"".join(parts[i : i + 2]) for i in range(0, len(parts), 2)]
        return parts[0] if parts else b""


def with_token_ids(
    df: DataFrame, ranks: bytes, pattern: str = SPLIT_PATTERN, text: str = "text", output: str = "ids"
) -> DataFrame:
    """Add the token ids of each whole text as an array.

    ``ranks`` is the content of a rank file and ``pattern`` splits texts into
    words, each encoded by itself.  Null and empty texts have no tokens.
    Texts of any length are encoded whole; equal texts have equal ids.  An
    empty table stays empty, and a column already named ``output`` is replaced.
    """

    @F.arrow_udf("array<int>")
    def encoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pairs = BytePairs(read_ranks(ranks), pattern)
        for column in batches:
            ids = [pairs.encode(value.as_py() or "") for value in column]
            ends = np.cumsum([0, *map(len, ids)])
            yield pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([*ids, _NO_IDS])))

    return df.withColumn(output, encoded(F.col(text)))


def with_decoded(df: DataFrame, ranks: bytes, ids: str = "ids", output: str = "decoded") -> DataFrame:
    """Add the bytes that each array of token ids stands for.

    A null or empty array gives no bytes.  An id outside the vocabulary, or a
    null one, fails the job.  A column already named ``output`` is replaced.
    """

    @F.arrow_udf("binary")
    def decoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pairs = BytePairs(read_ranks(ranks), "")
        for column in batches:
            lists = ([] if value.values is None else value.values.to_numpy().tolist() for value in column)
            yield pa.array(map(pairs.decode, lists), pa.binary())

    return df.withColumn(output, decoded(F.col(ids)))
