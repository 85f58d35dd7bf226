"""Quality rules: simple measures of each text, and perplexity bands for each language.

A text fails when it is short, mostly repeats itself, or when its perplexity
lies outside the band of its language: above it the text is noise, below it
boilerplate.  Every text counts in the bands and in the model, but copies and
near copies share one count, so that neither follows a text because it is
repeated often.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from llm.perplexity import KneserNey, train
from llm.words import Texts, find_words, text_chunks, window_hashes

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
#: A band reaches this many interquartile ranges beyond the quartiles of its language.  Of labelled texts that pass the
#: other rules, this rejects 83% of the bad and 3% of the good ones; 1.0 rejects 90% and 8%, 2.5 rejects 67% and 0.4%.
BAND_RANGES = 1.5
#: Languages with fewer texts have no reliable quartiles, so their texts are judged by the other rules alone.
MIN_LANGUAGE_TEXTS = 20
COPY_WIDTH = 5

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_FLAGS = {name: np.zeros(256, dtype=bool) for name in ("word_chars", "n_symbols")}
_FLAGS["word_chars"][[b for b in range(256) if not (b == 32 or 9 <= b <= 13 or 0x80 <= b < 0xC0)]] = True
_FLAGS["n_symbols"][list(b"#*$%&|<>")] = True


def _repeated_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _repeated_words(windows: np.ndarray) -> int:
    """The words that lie in a 3-word window which occurs more than once."""
    _, back, n = np.unique(windows, return_inverse=True, return_counts=True)
    if len(n) == len(windows):
        return 0
    inside = np.zeros(len(windows) + 2, dtype=bool)
    repeated = n[back] > 1
    for i in range(3):
        inside[i : i + len(windows)] |= repeated
    return int(inside.sum())


def measure(texts: Texts) -> dict[str, np.ndarray]:
    """The measures of consecutive texts."""
    words = find_words(texts)
    windows = window_hashes(words.hashes, 3)
    out = {"n_words": np.diff(words.ranges)}
    for name, flags in _FLAGS.items():
        sums = np.concatenate([[0], np.cumsum(flags[texts.data])])
        out[name] = np.diff(sums[texts.bounds])
    data, bounds = texts.data.tobytes(), texts.bounds
    out["n_dup_lines"] = np.array([_repeated_lines(data[a:b]) for a, b in zip(bounds[:-1], bounds[1:])])
    out["n_repeat_words"] = np.array(
        [_repeated_words(windows[a : max(a, b - 2)]) for a, b in zip(words.ranges[:-1], words.ranges[1:])]
    )
    return out


def _failed(measures: dict[str, np.ndarray]) -> np.ndarray:
    """Whether each text is too short or mostly repeats itself."""
    n_words = measures["n_words"]
    return (n_words < MIN_WORDS) | (100 * measures["n_repeat_words"] > MAX_REPEATED_PERCENT * n_words)


def _copy_keys(texts: Texts) -> np.ndarray:
    """Each text's smallest shingle hash, which copies share and near copies mostly do; 0 without words."""
    words = find_words(texts, lower=True)
    first, n = words.ranges[:-1], np.diff(words.ranges)
    keys = np.zeros(len(texts), dtype=np.uint64)
    whole = n >= COPY_WIDTH
    if whole.any():
        windows = np.append(window_hashes(words.hashes, COPY_WIDTH), np.uint64(0))
        ranges = np.stack([first[whole], (first + n - COPY_WIDTH + 1)[whole]], axis=1)
        keys[whole] = np.minimum.reduceat(windows, ranges.ravel())[::2]
    for i in np.flatnonzero(~whole & (n > 0)):
        keys[i] = window_hashes(words.hashes[first[i] : first[i] + n[i]], int(n[i]))[0]
    return keys.view(np.int64)


def with_shares(df: DataFrame, text: str) -> DataFrame:
    """Every row's ``text`` and its ``share``: one divided by the number of its copies and near copies, itself included.

    The texts are shuffled to their numbers of copies, so that no task runs
    the Python processes of both this step and the next, which would double
    the memory that an executor needs.
    """

    @F.arrow_udf("long")
    def copy_key(column: pa.Array) -> pa.Array:
        return pa.array(np.concatenate([np.zeros(0, np.int64), *map(_copy_keys, text_chunks(column))]))

    rows = df.select(F.col(text), copy_key(F.col(text)).alias("_key"))
    copies = rows.groupBy("_key").agg(F.count("*").alias("_copies"))
    return rows.join(copies.hint("merge"), "_key").select(text, (1 / F.col("_copies")).alias("share"))


def perplexity_bands(df: DataFrame, model: KneserNey, text: str, lang: str) -> dict[str | None, tuple[float, float]]:
    """The lowest and highest mean log10 probability that each language allows.

    All texts that pass the other rules count, copies and near copies once by
    their mean.  Texts without a language have a band of their own, under None.
    Languages with fewer than ``MIN_LANGUAGE_TEXTS`` texts have none.
    """

    @F.arrow_udf("struct<key:long,score:double>")
    def scored(column: pa.Array) -> pa.Array:
        keys, scores = [np.zeros(0, np.int64)], [np.zeros(0)]
        for texts in text_chunks(column):
            keys.append(_copy_keys(texts))
            scores.append(np.where(_failed(measure(texts)), np.nan, model.mean_log10(texts)))
        columns = [pa.array(np.concatenate(keys)), pa.array(np.concatenate(scores), from_pandas=True)]
        return pa.StructArray.from_arrays(columns, ["key", "score"])

    rows = (
        df.select(F.col(lang).cast("string").alias("lang"), scored(F.col(text)).alias("found"))
        .groupBy("lang", "found.key")
        .agg(F.avg("found.score").alias("score"))
        .where("score is not null")
        .groupBy("lang")
        .agg(F.count("*").alias("n"), F.percentile_approx("score", [0.25, 0.75], 10_000).alias("quartiles"))
        .where(F.col("n") >= MIN_LANGUAGE_TEXTS)
        .collect()
    )
    bands = {}
    for row in rows:
        low, high = row.quartiles
        reach = BAND_RANGES * (high - low) + 1e-9  # a sum's rounding depends on the texts beside it
        bands[row.lang] = low - reach, high + reach
    return bands


QUALITY = (
    "struct<" + ",".join(f"{name}:long" for name in MEASURES) + ",base_failed:boolean,mean_log10:double,kept:boolean>"
)


def with_quality(df: DataFrame, text: str = "text", lang: str = "lang", output: str = "quality") -> DataFrame:
    """Add a struct with the measures of each whole text, its mean log10 probability and whether it is kept.

    The model and the bands come from all rows; copies and near copies share
    one count.  Null and empty texts have no words and aren't kept.  Repeated rows are judged alike.  A column already
    named ``output`` is replaced.
    """
    model = train(with_shares(df, text), text, "share")
    bands = perplexity_bands(df, model, text, lang)

    @F.arrow_udf(QUALITY)
    def judged(texts_column: pa.Array, langs: pa.Array) -> pa.Array:
        found = {name: [] for name in (*MEASURES, "mean_log10")}
        for texts in text_chunks(texts_column):
            for name, values in (measure(texts) | {"mean_log10": model.mean_log10(texts)}).items():
                found[name].append(values)
        columns = {name: np.concatenate(v or [np.zeros(0)]) for name, v in found.items()}
        failed = _failed(columns)
        limits = np.array([bands.get(x, (-np.inf, np.inf)) for x in langs.to_pylist()]).reshape(-1, 2)
        score = columns["mean_log10"]
        kept = ~failed & (score >= limits[:, 0]) & (score <= limits[:, 1])
        counts = [pa.array(columns[name].astype(np.int64)) for name in MEASURES]
        return pa.StructArray.from_arrays(
            [*counts, pa.array(failed), pa.array(score, from_pandas=True), pa.array(kept)],
            [*MEASURES, "base_failed", "mean_log10", "kept"],
        )

    return df.withColumn(output, judged(F.col(text), F.col(lang).cast("string")))
