"""Toxicity: a bidirectional gated recurrent network with attention, over overlapping windows.

Each word enters by itself and by its first and last characters, so that
unseen forms of a known word are recognised.  The network is trained with
NumPy on a bounded sample of labelled texts.  A label holds for a whole text,
so training uses the window of each text that scores highest, and a text's
score is that of its highest window.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from llm.words import _LOWER, find_words, mix, text_chunks
from roadcounts.session import shared_dir

#: Labelled texts to train on, at most; the same ones each time, by a hash of their key.
MAX_SAMPLE = 3000
WINDOW, STRIDE = 32, 16
HIDDEN, EMBEDDING = 8, 12
#: Texts of the sample in which a word or character sequence must be to have a place of its own.
MIN_TEXTS = 5
EPOCHS, BATCH = 24, 128
#: Epochs after which the highest windows are looked up anew.
RESCORE = 5


def _features(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each word, of its first five and of its last four bytes; and how many words each text has."""
    found, n = [np.zeros((0, 3), dtype=np.uint64)], [np.zeros(0, dtype=np.int64)]
    for texts in text_chunks(column):
        words, data = find_words(texts, lower=True), _LOWER[texts.data].astype(np.uint64)
        ends = np.zeros((2, len(words.starts)), dtype=np.uint64)
        for i in range(5):
            inside = words.starts + i < words.ends
            ends[0] = ends[0] * np.uint64(256) + np.where(inside, data[np.minimum(words.starts + i, len(data) - 1)], 0)
        for i in range(4):
            inside = words.ends - 1 - i >= words.starts
            ends[1] = ends[1] * np.uint64(256) + np.where(inside, data[np.maximum(words.ends - 1 - i, 0)], 0)
        found.append(np.stack([words.hashes, mix(ends[0]), mix(ends[1] + np.uint64(1 << 60))], axis=1))
        n.append(np.diff(words.ranges))
    return np.concatenate(found), np.concatenate(n)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _windows(n_words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word positions of every window, -1 beyond its text's end, and the text of each."""
    per_text = np.maximum(0, -(-(n_words - WINDOW) // STRIDE)) + 1
    owner = np.repeat(np.arange(len(n_words)), per_text)
    first = (np.arange(len(owner)) - np.repeat(np.cumsum(per_text) - per_text, per_text)) * STRIDE
    place = first[:, None] + np.arange(WINDOW)
    begins = np.cumsum(n_words) - n_words
    return np.where(place < n_words[owner][:, None], place + begins[owner][:, None], -1), owner


class Network:
    """The vocabulary and weights; ``score`` gives each text's probability of being toxic."""

    def __init__(self, vocabulary: np.ndarray, seed: int = 1):
        self.vocabulary, rng = vocabulary, np.random.default_rng(seed)
        shapes = {"embed": (len(vocabulary) + 1, EMBEDDING), "attend": (2 * HIDDEN,), "out": (2 * HIDDEN,), "bias": (1,)}
        for way in "fb":
            shapes |= {f"in_{way}": (EMBEDDING, 3 * HIDDEN), f"own_{way}": (HIDDEN, 3 * HIDDEN), f"b_{way}": (3 * HIDDEN,)}
        self.p = {k: rng.normal(0, 0.3, s).astype(np.float32) if k[:2] != "b_" else np.zeros(s, np.float32) for k, s in shapes.items()}
        self.p["embed"] *= 0.3
        self.p["bias"][:] = -1

    def places(self, features: np.ndarray) -> np.ndarray:
        """The vocabulary place of each feature; the last row stands for unknown ones and for padding."""
        at = np.minimum(np.searchsorted(self.vocabulary, features), max(0, len(self.vocabulary) - 1))
        known = self.vocabulary[at] == features if len(self.vocabulary) else np.zeros(features.shape, dtype=bool)
        return np.vstack([np.where(known, at, len(self.vocabulary)), np.full((1, 3), len(self.vocabulary))])

    def forward(self, ids: np.ndarray, inside: np.ndarray, keep: bool = False) -> tuple[np.ndarray, tuple]:
        """Each window's probability, from its words' places (window, word, 3)."""
        p, h, steps = self.p, HIDDEN, {}
        x = p["embed"][ids].sum(axis=2)
        states = np.zeros((*ids.shape[:2], 2 * h), dtype=np.float32)
        for way, order in (("f", range(WINDOW)), ("b", range(WINDOW - 1, -1, -1))):
            given, state, steps[way] = x @ p[f"in_{way}"] + p[f"b_{way}"], np.zeros((len(ids), h), np.float32), []
            for t in order:
                own = state @ p[f"own_{way}"]
                gates = _sigmoid(given[:, t, : 2 * h] + own[:, : 2 * h])
                update, reset = gates[:, :h], gates[:, h:]
                new = np.tanh(given[:, t, 2 * h :] + reset * own[:, 2 * h :])
                if keep:
                    steps[way].append((t, state, update, reset, new, own[:, 2 * h :]))
                state = (1 - update) * new + update * state
                states[:, t, (0 if way == "f" else h) : (h if way == "f" else 2 * h)] = state
        weight = np.where(inside, states @ p["attend"], -30)
        weight = np.exp(weight - weight.max(axis=1, keepdims=True))
        weight /= weight.sum(axis=1, keepdims=True)
        pooled = (weight[:, :, None] * states).sum(axis=1)
        return _sigmoid(pooled @ p["out"] + p["bias"]), (x, states, weight, pooled, steps)

    def gradients(self, ids: np.ndarray, inside: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean cross entropy over windows, by backpropagation through time."""
        p, h = self.p, HIDDEN
        score, (x, states, weight, pooled, steps) = self.forward(ids, inside, keep=True)
        error = ((score - labels) / len(labels)).astype(np.float32)
        g = {"out": pooled.T @ error, "bias": error.sum(keepdims=True)}
        d_pooled = error[:, None] * p["out"]
        d_states = weight[:, :, None] * d_pooled[:, None, :]
        d_weight = (states * d_pooled[:, None, :]).sum(axis=2)
        d_attend = weight * (d_weight - (weight * d_weight).sum(axis=1, keepdims=True))
        g["attend"] = np.einsum("wt,wth->h", d_attend, states)
        d_states += d_attend[:, :, None] * p["attend"]
        d_x = np.zeros_like(x)
        for way, part in (("f", slice(0, h)), ("b", slice(h, 2 * h))):
            own_w, in_w = p[f"own_{way}"], p[f"in_{way}"]
            g |= {f"own_{way}": np.zeros_like(own_w), f"in_{way}": np.zeros_like(in_w), f"b_{way}": np.zeros(3 * h, np.float32)}
            d_state = np.zeros((len(ids), h), np.float32)
            for t, before, update, reset, new, own in reversed(steps[way]):
                d_state = d_state + d_states[:, t, part]
                d_new = d_state * (1 - update) * (1 - new**2)
                d_update = d_state * (before - new) * update * (1 - update)
                d_reset = d_new * own * reset * (1 - reset)
                d_given = np.concatenate([d_update, d_reset, d_new], axis=1)
                d_own = np.concatenate([d_update, d_reset, d_new * reset], axis=1)
                g[f"own_{way}"] += before.T @ d_own
                g[f"in_{way}"] += x[:, t].T @ d_given
                g[f"b_{way}"] += d_given.sum(axis=0)
                d_x[:, t] += d_given @ in_w.T
                d_state = d_state * update + d_own @ own_w.T
        g["embed"] = np.zeros_like(p["embed"])
        np.add.at(g["embed"], ids, d_x[:, :, None, :])
        return g

    def window_scores(self, places: np.ndarray, windows: np.ndarray) -> np.ndarray:
        parts = [windows[i : i + 4096] for i in range(0, len(windows), 4096)]
        return np.concatenate([np.zeros(0), *[self.forward(places[w], w >= 0)[0] for w in parts]])

    def score(self, column: pa.Array) -> np.ndarray:
        features, n = _features(column)
        windows, owner = _windows(n)
        best = np.zeros(len(n))
        np.maximum.at(best, owner, self.window_scores(self.places(features), windows))
        return best


def train(texts: list[str | None], labels: np.ndarray) -> Network:
    """Fit the network to labelled texts; the work depends on their number and lengths only."""
    features, n = _features(pa.array(texts, pa.string()))
    text_of = np.repeat(np.arange(len(n)), n)
    pairs = np.unique(np.stack([features.ravel(), np.repeat(text_of, 3).astype(np.uint64)], axis=1), axis=0)
    values, times = np.unique(pairs[:, 0], return_counts=True)
    network = Network(values[times >= MIN_TEXTS])
    if not len(labels):
        return network
    places, (windows, owner) = network.places(features), _windows(n)
    rng, step = np.random.default_rng(2), 0
    moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in network.p.items()}
    share = np.where(labels == 1, 0.5 / max(1, labels.sum()), 0.5 / max(1, (labels == 0).sum()))
    share = 0.5 * share / share.sum() + 0.5 / len(labels)
    for epoch in range(EPOCHS):
        if epoch < 4 or epoch % RESCORE == 0:
            rank = rng.random(len(windows)) if epoch < 4 else network.window_scores(places, windows)
            order = np.lexsort((-rank, owner))
            top = order[np.unique(owner[order], return_index=True)[1]]
        for _ in range(max(12, len(labels) // BATCH)):
            chosen = rng.choice(len(labels), BATCH, p=share / share.sum())
            w, step = windows[top[chosen]], step + 1
            for name, g in network.gradients(places[w], w >= 0, labels[chosen]).items():
                first, second = moments[name]
                first += 0.1 * (g - first)
                second += 0.01 * (g**2 - second)
                rate = 0.01 * np.sqrt(1 - 0.99**step) / (1 - 0.9**step)
                network.p[name] -= (rate * first / (np.sqrt(second) + 1e-7)).astype(np.float32)
    return network


def labelled_sample(texts: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``text`` and ``toxic`` of at most ``MAX_SAMPLE`` texts that have a label.

    Only keys and labels are joined and ranked, and the few texts chosen are
    read afterwards.  Keys are spread evenly by their hash, so all but about
    the share needed are left out before any task ranks its own.  Rows without
    a key or a label are never chosen.
    """
    shared_dir(texts.sparkSession)
    rank = F.xxhash64(key).bitwiseAND((1 << 62) - 1)
    known = labels.where("toxic is not null").select(key, "toxic")
    known = known.join(texts.select(key), key).select(key, "toxic", rank.alias("rank")).checkpoint()
    share = min(1.0, 1.5 * MAX_SAMPLE / max(1, known.count()))
    chosen = known.where(F.col("rank") <= int(share * (1 << 62))).orderBy("rank", "toxic").limit(MAX_SAMPLE)
    return texts.join(F.broadcast(chosen), key).select(F.col(text).alias("text"), "toxic")


def with_toxicity(df: DataFrame, labelled: DataFrame, text: str = "text", output: str = "score") -> DataFrame:
    """Add each whole text's toxicity from 0 to 1, learnt from ``labelled`` (``text``, ``toxic``).

    At most ``MAX_SAMPLE`` labelled rows are used.  Null and empty texts are
    scored as texts without words.  Rows with a null label are left out.
    Repeated rows score alike; a column already named ``output`` is replaced.
    """
    sample = labelled.where("toxic is not null").select("text", "toxic")
    rows = sample.orderBy(F.xxhash64("text"), "text", "toxic").limit(MAX_SAMPLE).collect()
    network = train([r.text for r in rows], np.array([r.toxic for r in rows], dtype=np.float32))

    @F.arrow_udf("double")
    def scored(column: pa.Array) -> pa.Array:
        parts = [network.score(column.slice(c.first, len(c))) for c in text_chunks(column)]
        return pa.array(np.concatenate([np.zeros(0), *parts]))

    return df.withColumn(output, scored(F.col(text)))
