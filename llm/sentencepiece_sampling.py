"""Sampled SentencePiece segmentations, and their lossless decoding.

Every way to cut a text into vocabulary pieces is a path through a lattice.
Forward filtering sums the weight of all paths to each position; sampling then
walks back from the end, choosing each piece in proportion to the paths that
it continues.  Draws come from a counter hash of the row's key, so a row gets
the same segmentation in every run and on every machine.

Pieces never run over a word's start, so a text's lattice falls apart into
those of its words.  The distinct words of many texts are filtered together,
one position after the other, and each word is sampled from its own lattice.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece as spm
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from llm.words import ByteHashes, Texts, mix, text_chunks

SPACE = "▁"
#: Bytes after which an unbroken run of characters starts a new word.
MAX_WORD_BYTES = 256
#: Weight of a byte of a character that isn't in the vocabulary.
BYTE_WEIGHT = 1e-6
DRAW_BITS = 24
CHUNK_BYTES = 1 << 19


def _word_starts(texts: Texts) -> np.ndarray:
    """Where words start: white space stands alone or, if it is a space, leads the word after it."""
    data = texts.data
    starts = (data == 0x20) | (data == 0x0A)
    starts[1:] |= data[:-1] == 0x0A
    starts[texts.bounds[:-1][texts.bounds[:-1] < len(data)]] = True
    found = np.flatnonzero(starts)
    sizes = np.diff(np.append(found, len(data)))
    if len(sizes) and sizes.max() > MAX_WORD_BYTES:
        characters = np.flatnonzero((data & 0xC0) != 0x80)
        part = (characters - np.repeat(found, sizes)[characters]) // MAX_WORD_BYTES
        starts[characters[1:][part[1:] > part[:-1]]] = True
        found = np.flatnonzero(starts)
    return found


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers of all ranges ``starts`` to ``starts + sizes``, one range after the other."""
    before = np.cumsum(sizes) - sizes
    return np.repeat(starts - before, sizes) + np.arange(int(sizes.sum()))


class PieceLattice:
    """Weights and paths of the pieces of a SentencePiece vocabulary that has all bytes as pieces.

    Piece ``i`` of the vocabulary weighs ``(1 + i) ** -power``.  Characters
    that the vocabulary lacks are spelt in bytes.
    """

    def __init__(self, model: bytes, power: float = 1.0):
        vocabulary = spm.SentencePieceProcessor(model_proto=model)
        size = vocabulary.get_piece_size()
        special = [vocabulary.is_control(i) or vocabulary.is_unknown(i) or vocabulary.is_byte(i) for i in range(size)]
        texts = [b"" if special[i] else vocabulary.id_to_piece(i).replace(SPACE, " ").encode() for i in range(size)]
        sizes, data = np.array([len(t) for t in texts]), np.frombuffer(b"".join(texts), dtype=np.uint8)
        starts = np.cumsum(sizes) - sizes
        # Every start of a piece is known by its hash; it has the number of the piece that it is, or -1.
        ends = _ranges(starts, sizes) + 1
        hashes, owner = ByteHashes(data).of(np.repeat(starts, sizes), ends), np.repeat(np.arange(size), sizes)
        self.keys, place = np.unique(hashes, return_inverse=True)
        self.piece = np.full(len(self.keys), -1)
        whole = ends == (starts + sizes)[owner]
        self.piece[place[whole]] = owner[whole]

        self.byte_pieces = np.array([vocabulary.piece_to_id(f"<0x{b:02X}>") for b in range(256)])
        for b, i in enumerate(self.byte_pieces.tolist()):
            texts[i] = bytes([b])
        self.sizes, self.data = np.array([len(t) for t in texts]), np.frombuffer(b"".join(texts), dtype=np.uint8)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.log_weight = -power * np.log1p(np.arange(size))
        self.log_weight[self.byte_pieces] = np.log(BYTE_WEIGHT)

    def _edges(self, data: np.ndarray, hashes: ByteHashes, at: np.ndarray, left: np.ndarray) -> tuple[np.ndarray, ...]:
        """First byte, length and piece of each place where a piece fits.

        ``at`` are the words' bytes in ``data``, ``left`` how many each word has from there on.
        """
        first_bytes = data[at]
        character = np.select([first_bytes < 0x80, first_bytes < 0xE0, first_bytes < 0xF0], [1, 2, 3], 4)
        leads = (first_bytes & 0xC0) != 0x80
        spelt = np.ones(len(at), dtype=bool)
        found, active, length = [], np.flatnonzero(leads), 0
        while len(active):
            length += 1
            active = active[left[active] >= length]
            keys = hashes.of(at[active], at[active] + length)
            place = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
            known = self.keys[place] == keys
            active, piece = active[known], self.piece[place[known]]
            fits = piece >= 0
            found.append((active[fits], np.full(int(fits.sum()), length), piece[fits]))
            spelt[active[fits & (character[active] == length)]] = False
        own_lead = np.maximum.accumulate(np.where(leads, np.arange(len(at)), 0))
        single = np.flatnonzero(spelt[own_lead])
        found.append((single, np.ones(len(single), dtype=np.int64), self.byte_pieces[first_bytes[single]]))
        return tuple(map(np.concatenate, zip(*found)))

    def _filter(self, data: np.ndarray, hashes: ByteHashes, starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, ...]:
        """The choices at each state of some words: upper bounds of their draws, pieces, and states before them.

        State ``i`` follows the ``i``-th byte of all words together; state 0 is any word's start.
        """
        at, word_first = _ranges(starts, sizes), np.repeat(np.cumsum(sizes) - sizes, sizes)
        first, length, piece = self._edges(data, hashes, at, np.repeat(sizes, sizes) - (np.arange(len(at)) - word_first))
        state = first + length
        order = np.lexsort((length, state, state - word_first[first]))
        first, state, piece = first[order], state[order], piece[order]
        before = np.where(first == word_first[first], 0, first)
        weight, total = self.log_weight[piece], np.zeros(len(at) + 1)
        heads = np.flatnonzero(np.diff(state, prepend=-1))
        steps = np.flatnonzero(np.diff((state - word_first[first])[heads], prepend=-1))
        for a, b in zip(steps, [*steps[1:], len(heads)]):
            own = heads[a:b]
            edges = slice(own[0], heads[b] if b < len(heads) else len(state))
            paths = total[before[edges]] + weight[edges]
            most = np.maximum.reduceat(paths, own - own[0])
            counts = np.diff(np.append(own, edges.stop))
            total[state[own]] = most + np.log(np.add.reduceat(np.exp(paths - np.repeat(most, counts)), own - own[0]))

        share = np.exp(total[before] + weight - total[state])
        counts = np.diff(np.append(heads, len(state)))
        for i in range(1, int(counts.max(initial=0))):
            later = heads[counts > i] + i
            share[later] += share[later - 1]
        upper = np.minimum(np.round(share * (1 << DRAW_BITS)).astype(np.int64), 1 << DRAW_BITS)
        upper[heads + counts - 1] = 1 << DRAW_BITS
        upper += state << DRAW_BITS
        order = np.argsort(state, kind="stable")
        return upper[order], piece[order], before[order]

    def sample(self, texts: Texts, seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The pieces of one sampled segmentation of each text, and where each text's begin and the last ones end."""
        starts = _word_starts(texts)
        if not len(starts):
            return np.zeros(0, dtype=np.int64), np.zeros(len(texts) + 1, dtype=np.int64)
        ends, hashes = np.append(starts[1:], len(texts.data)), ByteHashes(texts.data)
        _, first, word = np.unique(hashes.of(starts, ends), return_index=True, return_inverse=True)
        sizes = (ends - starts)[first]
        upper, choice_piece, before = self._filter(texts.data, hashes, starts[first], sizes)

        ranges = np.searchsorted(starts, texts.bounds)
        counts = np.diff(ranges)
        place = np.arange(len(starts)) - np.repeat(ranges[:-1], counts)
        draw = mix(np.repeat(mix(seeds.astype(np.int64).view(np.uint64)), counts) + place.astype(np.uint64))
        # Equal words go together, so that neighbours look up the same choices.
        owner, found, owners = np.argsort(word, kind="stable"), [], []
        state, draw = np.cumsum(sizes)[word[owner]], draw[owner]
        while len(owner):
            draw = mix(draw + np.uint64(1))
            wanted = (state << DRAW_BITS) + (draw >> np.uint64(64 - DRAW_BITS)).astype(np.int64)
            choice = np.searchsorted(upper, wanted, side="right")
            found.append(choice_piece[choice])
            owners.append(owner)
            state = before[choice]
            on = state > 0
            owner, state, draw = owner[on], state[on], draw[on]
        # Pieces were found from each word's end.
        last = np.cumsum(np.bincount(np.concatenate(owners), minlength=len(starts)))
        pieces = np.zeros(last[-1], dtype=np.int64)
        for step, (own, piece) in enumerate(zip(owners, found)):
            pieces[last[own] - 1 - step] = piece
        return pieces, np.concatenate([[0], last])[ranges]

    def spell(self, pieces: np.ndarray) -> bytes:
        """The bytes that the pieces stand for."""
        return self.data[_ranges(self.starts[pieces], self.sizes[pieces])].tobytes()

    def decode(self, pieces: np.ndarray) -> str:
        return self.spell(pieces).decode()


def with_pieces(
    df: DataFrame, model: bytes, key: str = "doc_id", text: str = "text", output: str = "encoded", power: float = 1.0
) -> DataFrame:
    """Add a struct with each whole text's sampled ``pieces`` and whether they ``decode`` to it again.

    ``model`` is a SentencePiece model file's content.  Null texts count as
    empty and have no pieces.  Rows with the same key and text get the same
    pieces, a null key counts as 0.  A column already named ``output`` is
    replaced.
    """

    @F.arrow_udf("struct<pieces:array<int>,lossless:boolean>")
    def encoded(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        lattice = PieceLattice(model, power)
        for keys, column in batches:
            seeds = keys.fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
            ends, values, same = [np.zeros(1, dtype=np.int64)], [np.zeros(0, dtype=np.int32)], []
            for texts in text_chunks(column, CHUNK_BYTES):
                pieces, bounds = lattice.sample(texts, seeds[texts.first : texts.first + len(texts)])
                for i in range(len(texts)):
                    whole = texts.data[texts.bounds[i] : texts.bounds[i + 1]].tobytes()
                    same.append(lattice.spell(pieces[bounds[i] : bounds[i + 1]]) == whole)
                values.append(pieces.astype(np.int32))
                ends.append(ends[-1][-1] + bounds[1:])
            lists = pa.ListArray.from_arrays(pa.array(np.concatenate(ends), pa.int32()), pa.array(np.concatenate(values)))
            yield pa.StructArray.from_arrays([lists, pa.array(same, pa.bool_())], ["pieces", "lossless"])

    return df.withColumn(output, encoded(F.col(key).cast("long"), F.col(text)))
