"""Streaming jobs: restarts, replays and exactly-once results."""

from __future__ import annotations

from pyspark.sql import functions as F
from roadcounts.session import new_work_dir
from roadcounts.streaming import files


def test_stream_resumes_from_its_checkpoint(spark, sf0001):
    work = new_work_dir(spark, "resume")
    raw = spark.read.parquet(f"{sf0001}/raw_data.parquet")
    raw.where(F.col("_id") % 2 == 0).write.mode("append").parquet(work + "/landing")
    files.ingest_raw_rows(spark, work + "/landing", raw.schema, work + "/table", work + "/checkpoint")
    raw.where(F.col("_id") % 2 == 1).write.mode("append").parquet(work + "/landing")
    # A second run of the same query reads only the files it has not seen.
    files.ingest_raw_rows(spark, work + "/landing", raw.schema, work + "/table", work + "/checkpoint")
    files.ingest_raw_rows(spark, work + "/landing", raw.schema, work + "/table", work + "/checkpoint")
    stored = spark.read.parquet(work + "/table")
    assert stored.count() == raw.count()
    assert stored.exceptAll(raw).count() == 0 and raw.exceptAll(stored).count() == 0
