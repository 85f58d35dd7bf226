"""Training-log reports and the log-folder loading job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadcounts.operators import logs
from roadcounts.session import shared_dir
from roadcounts.sources.store import TableStore
from roadcounts.sources.tables import read_table, text_scan


def _logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "training_logs")


def log_parameters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every ``name = value`` pair of each training log, in order."""
    return logs.log_parameters(_logs(spark, tables_dir))


def log_epochs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-epoch training and validation losses of each log."""
    return logs.log_epochs(_logs(spark, tables_dir))


def parameter_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One readable parameter block per log."""
    return logs.parameter_summary(_logs(spark, tables_dir))


def best_epoch_per_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The epoch with the lowest validation loss of each run."""
    return logs.best_epochs(logs.log_epochs(_logs(spark, tables_dir)))


def learning_rate_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs and mean best validation loss per learning rate."""
    raw = _logs(spark, tables_dir)
    return logs.learning_rate_comparison(logs.log_parameters(raw), logs.log_epochs(raw))


def load_log_folder(spark: SparkSession, folder: str, store: TableStore) -> DataFrame:
    """Parse every log file under ``folder`` in one job into three stored tables.

    Each file is read whole (line endings kept) with its path relative to
    ``folder`` as ``run``; the folder is read once.  Writes ``log_parameters``, ``log_epochs`` and
    ``parameter_summary`` and returns the stored epoch table read back.
    """
    shared_dir(spark)
    files = text_scan(spark, folder).checkpoint()
    store.write("log_parameters", logs.log_parameters(files))
    store.write("log_epochs", logs.log_epochs(files))
    store.write("parameter_summary", logs.parameter_summary(files))
    return store.read("log_epochs")
