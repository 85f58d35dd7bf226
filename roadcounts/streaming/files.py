"""Structured Streaming jobs over folders that receive files over time.

Each job reads a folder as a file stream and keeps its progress in a
checkpoint folder, so a stopped job restarts where it left off: a file that
was committed is never read again, and a micro-batch that was started but
not committed is replayed whole.  The sinks are exactly-once: the Parquet
file sink records committed files in its own log (readers of the output
folder see only those), and the quarter-hour job appends each micro-batch's
partial totals to a stored table under the batch id, so a replayed batch is
recognised and adds nothing.

``run_available`` processes whatever has arrived and stops, which is how a
scheduled job consumes a landing folder; the same writers run continuously
with a processing-time trigger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, StreamingQuery
from pyspark.sql.types import StructType

from roadcounts.operators import intervals, logs, reshape
from roadcounts.sources.store import TableStore
from roadcounts.sources.tables import relative_path


def run_available(query: StreamingQuery) -> StreamingQuery:
    """Wait for a query started with ``availableNow`` to drain its input."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


def _limited(reader: DataStreamReader, files_per_batch: int | None) -> DataStreamReader:
    """Every waiting file goes into one micro-batch unless their number is limited."""
    return reader.option("maxFilesPerTrigger", files_per_batch) if files_per_batch else reader


def _parquet_stream(spark: SparkSession, folder: str, schema: StructType, files_per_batch: int) -> DataFrame:
    return _limited(spark.readStream.schema(schema), files_per_batch).parquet(folder)


def ingest_raw_rows(
    spark: SparkSession, source: str, schema: StructType, table: str, checkpoint: str, files_per_batch: int | None = None
) -> StreamingQuery:
    """Append every survey row arriving in ``source`` to the Parquet table
    ``table``, unchanged and without deduplication."""
    rows = _parquet_stream(spark, source, schema, files_per_batch)
    writer = rows.writeStream.format("parquet").option("checkpointLocation", checkpoint).trigger(availableNow=True)
    return run_available(writer.start(table))


def ingest_camera_files(
    spark: SparkSession, source: str, schema: StructType, table: str, checkpoint: str, files_per_batch: int | None = None
) -> StreamingQuery:
    """Turn each arriving wide camera file into long daily rows (as the batch
    ingest does) and append them to the Parquet table ``table``."""
    wide = _parquet_stream(spark, source, schema, files_per_batch)
    writer = (
        reshape.ingest_wide(wide)
        .writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
    )
    return run_available(writer.start(table))


def log_epoch_files(
    spark: SparkSession, source: str, table: str, checkpoint: str, files_per_batch: int | None = None
) -> StreamingQuery:
    """Parse each arriving training-log file, read whole, into epoch rows
    appended to the Parquet table ``table``; ``run`` is the file's path
    relative to ``source``."""
    files = (
        _limited(spark.readStream.option("recursiveFileLookup", True), files_per_batch)
        .text(source, wholetext=True)
        .select(relative_path(F.col("_metadata.file_path"), source).alias("run"), F.col("value").alias("text"))
    )
    writer = (
        logs.parse_epochs(files)
        .writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
    )
    return run_available(writer.start(table))


def quarter_hour_partials(
    spark: SparkSession,
    source: str,
    schema: StructType,
    store: TableStore,
    checkpoint: str,
    name: str = "quarter_hour_partials",
    prefix: str = "2022",
    minutes: int = 15,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Keep per-micro-batch partial interval totals of the arriving rows.

    Each micro-batch is pre-aggregated on its own and appended to the stored
    table ``name`` under its batch id; a replayed batch is skipped.  No state
    store is needed and no row is dropped for arriving late: a late row adds
    to its bucket's partial in the batch it arrives in.
    """
    rows = _parquet_stream(spark, source, schema, files_per_batch)
    write_partial = partial_writer(store, name, checkpoint.rstrip("/"), prefix, minutes)
    writer = rows.writeStream.foreachBatch(write_partial).option("checkpointLocation", checkpoint).trigger(
        availableNow=True
    )
    return run_available(writer.start())


def partial_writer(store: TableStore, name: str, query_id: str, prefix: str = "2022", minutes: int = 15):
    """The micro-batch function of :func:`quarter_hour_partials`.

    A micro-batch that is delivered again after a restart carries the same
    id; its partial totals are then already recorded and are not added a
    second time.
    """

    def write_partial(batch: DataFrame, batch_id: int) -> None:
        totals = intervals.interval_totals(batch, prefix, minutes)
        store.append(name, totals, batch=f"{query_id}#{batch_id}")

    return write_partial


def publish_quarter_hours(
    store: TableStore, partials: str = "quarter_hour_partials", name: str = "quarter_hour_totals"
) -> DataFrame:
    """Combine all partial totals into the complete totals table, stored as a
    new version of ``name``; sums skip NULL partials, so a bucket whose rows
    all lack a vehicle count stays NULL."""
    combined = (
        store.read(partials)
        .groupBy("location_id", "interval_start")
        .agg(F.sum("total_counts").alias("total_counts"))
    )
    store.write(name, combined)
    return intervals.order_intervals(store.read(name))
