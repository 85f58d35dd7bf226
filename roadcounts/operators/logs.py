"""Training logs as tables: parameters, per-epoch losses and summaries.

A log is one text: ``name = value`` parameter lines followed by lines of
``Epoch [i/N] Training Loss: a Validation Loss: b``.  Every log is parsed by
built-in regular-expression functions inside the JVM, one row per log, so
many logs are parsed in one job with no Python on the executors.  A log
stored twice is read once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A name of letters, digits or underscores (any script), optional white
# space (line breaks included) around '=', and a value that runs to the
# next white space.  (?U) makes \w, \s and \S follow Unicode.
PARAMETER_PATTERN = r"(?U)(\w+)\s*=\s*(\S+)"

# One epoch line; losses must be written digits '.' digits, so a 'nan' loss
# gives no match, and nothing needs to follow the validation loss.
EPOCH_PATTERN = r"Epoch \[([0-9]+)/([0-9]+)\] Training Loss: ([0-9]+\.[0-9]+) Validation Loss: ([0-9]+\.[0-9]+)"


def distinct_logs(logs: DataFrame) -> DataFrame:
    """Each distinct ``(run, text)`` once."""
    return logs.select("run", "text").dropDuplicates(["run", "text"])


def _all(pattern: str, group: int):
    return F.regexp_extract_all(F.col("text"), F.lit(pattern), group)


def log_parameters(logs: DataFrame) -> DataFrame:
    """``(run, pos, name, value)``: every ``name = value`` match of each log,
    left to right, ``pos`` counting from 1; values are text as written."""
    pairs = distinct_logs(logs).select(
        "run", F.arrays_zip(_all(PARAMETER_PATTERN, 1).alias("name"), _all(PARAMETER_PATTERN, 2).alias("value")).alias("p")
    )
    exploded = pairs.select("run", F.posexplode("p").alias("i", "x"))
    return exploded.select(
        "run", (F.col("i") + 1).cast("int").alias("pos"), F.col("x.name").alias("name"), F.col("x.value").alias("value")
    )


def parse_epochs(texts: DataFrame) -> DataFrame:
    """``(run, pos, epoch, train_loss, val_loss)`` of every ``(run, text)``
    row as given (no deduplication, so it also runs on a stream)."""
    matches = texts.select(
        "run",
        F.arrays_zip(
            _all(EPOCH_PATTERN, 1).alias("epoch"),
            _all(EPOCH_PATTERN, 3).alias("train_loss"),
            _all(EPOCH_PATTERN, 4).alias("val_loss"),
        ).alias("e"),
    )
    exploded = matches.select("run", F.posexplode("e").alias("i", "x"))
    return exploded.select(
        "run",
        (F.col("i") + 1).cast("int").alias("pos"),
        F.col("x.epoch").cast("int").alias("epoch"),
        F.col("x.train_loss").cast("double").alias("train_loss"),
        F.col("x.val_loss").cast("double").alias("val_loss"),
    )


def log_epochs(logs: DataFrame) -> DataFrame:
    """``(run, pos, epoch, train_loss, val_loss)``: every epoch line of each
    distinct log in order; after a restart, repeated epochs each give a row."""
    return parse_epochs(distinct_logs(logs))


def parameter_summary(logs: DataFrame) -> DataFrame:
    """``(run, summary)``: the log's parameters in order, one ``name: value``
    per line, joined by line feeds; empty when the log has none."""
    lines = F.zip_with(
        _all(PARAMETER_PATTERN, 1), _all(PARAMETER_PATTERN, 2), lambda n, v: F.concat(n, F.lit(": "), v)
    )
    return distinct_logs(logs).select("run", F.array_join(lines, "\n").alias("summary"))


def best_epochs(epochs: DataFrame) -> DataFrame:
    """Per run, the epoch row with the lowest validation loss; ties go to the
    first such row.  A combinable ``min`` over a struct, so no sort."""
    best = epochs.groupBy("run").agg(F.min(F.struct("val_loss", "pos", "epoch", "train_loss")).alias("b"))
    return best.select("run", "b.pos", "b.epoch", "b.train_loss", "b.val_loss")


def learning_rate_comparison(parameters: DataFrame, epochs: DataFrame) -> DataFrame:
    """Per learning rate (the first ``lr`` parameter of a run, as text): the
    number of runs and the mean of their best validation losses.  Runs
    without an ``lr`` or without epochs are left out."""
    lr = (
        parameters.where(F.col("name") == "lr")
        .groupBy("run")
        .agg(F.min(F.struct("pos", "value")).alias("f"))
        .select("run", F.col("f.value").alias("lr"))
    )
    joined = lr.join(best_epochs(epochs), "run", "inner")
    return joined.groupBy("lr").agg(F.count(F.lit(1)).alias("runs"), F.avg("val_loss").alias("mean_best_val_loss"))
