"""Reports and repairs of the daily camera counts, as ``(spark, tables_dir)`` jobs."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadcounts.operators import camera_stats, impute, reshape
from roadcounts.operators.camera_stats import anomaly_days, daily_count_quantiles, weekday_profile
from roadcounts.session import new_work_dir
from roadcounts.sources.store import TableStore
from roadcounts.sources.tables import csv_export, csv_text, read_table

# The camera and day of the point lookup report.
LOOKUP_CAMERA = "tc-0050001"
LOOKUP_DATE = date(2020, 2, 29)


def _cams(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "cam_counts")


def missing_count_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Camera-day rows whose count is missing."""
    return impute.missing_rows(_cams(spark, tables_dir))


def camera_point_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored count of one camera on one date."""
    return impute.point_lookup(_cams(spark, tables_dir), LOOKUP_CAMERA, LOOKUP_DATE)


def distinct_camera_attributes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each camera's distinct position and road combinations."""
    return reshape.distinct_attributes(_cams(spark, tables_dir), "cam_id", ["lat", "lon", "cam_road"])


def year_offset_donor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each camera-day's count on the same month and day next and last year."""
    return impute.year_offset_donors(_cams(spark, tables_dir))


def week_offset_donor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each camera-day's count one week later and one week earlier."""
    return impute.week_offset_donors(_cams(spark, tables_dir))


def near_day_donor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each camera-day's nearest counted day within five days."""
    return impute.near_day_donors(_cams(spark, tables_dir))


def shift_year_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every camera date with its same month and day next and last year."""
    return impute.shift_year_dates(_cams(spark, tables_dir))


def filled_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The camera table with every calendar rule applied once."""
    return impute.fill_gaps(_cams(spark, tables_dir))


def gap_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many counts were missing, filled and left unresolved."""
    return impute.gap_summary(filled_counts(spark, tables_dir))


def gap_summary_by_camera(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing, filled and unresolved counts per camera."""
    return impute.gap_summary_by_camera(filled_counts(spark, tables_dir))


def fill_rule_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each fill rule was used."""
    return impute.fill_rule_counts(filled_counts(spark, tables_dir))


def fill_gaps_past_only(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The camera table filled from earlier days only."""
    return impute.fill_gaps(_cams(spark, tables_dir), impute.PAST_RULES)


def fill_gaps_to_fixpoint(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The camera table filled pass after pass until nothing more fills."""
    return impute.fill_to_fixpoint(_cams(spark, tables_dir))


def camera_outage_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stretch of consecutive days on which a camera has no count."""
    return impute.outage_runs(_cams(spark, tables_dir))


def replace_with_filled(store: TableStore, name: str = "cam_counts") -> DataFrame:
    """Replace the stored camera table ``name`` with its gap-filled rows.

    A failed run leaves the old table readable.  Returns the new table read back.
    """
    store.write(name, impute.fill_gaps(store.read(name)))
    return store.read(name)


def wkt_point_coordinates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latitude and longitude of every camera of the wide file."""
    return reshape.camera_coordinates(read_table(spark, tables_dir, "camera_wide"))


def parse_date_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The date named by each day column of the wide camera file."""
    return reshape.date_labels(spark, read_table(spark, tables_dir, "camera_wide"))


def camera_long_form(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The wide camera file as long daily rows, with coordinates."""
    return reshape.ingest_wide(read_table(spark, tables_dir, "camera_wide"))


def export_camera_wide(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The long camera table as one row per camera and one column per day."""
    return reshape.export_wide(_cams(spark, tables_dir), label_style="x")


def ingest_camera_wide(store: TableStore, wide: DataFrame, name: str = "cam_counts") -> DataFrame:
    """Append the long rows of a wide camera file to the stored table ``name``.

    There is no key check, so ingesting the same file twice stores its rows
    twice.  Returns the stored table read back.
    """
    store.append(name, reshape.ingest_wide(wide))
    return store.read(name)


def ingest_camera_csv(store: TableStore, path: str, name: str = "cam_counts") -> DataFrame:
    """Append a wide camera CSV, one column per day, to the stored table ``name``."""
    return ingest_camera_wide(store, csv_text(store.spark, path), name)


def ingest_camera_file(spark: SparkSession, tables_dir: str, store: TableStore | None = None) -> DataFrame:
    """Ingest the wide camera file into a stored long camera table."""
    store = store if store is not None else TableStore(spark, new_work_dir(spark, "camera-ingest"))
    return ingest_camera_wide(store, read_table(spark, tables_dir, "camera_wide"))


def repair_camera_csv(store: TableStore, source: str, target: str, name: str = "cam_counts") -> DataFrame:
    """Take the wide camera CSV at ``source`` to a gap-filled wide CSV at ``target``.

    The file's header names the days.  Its long rows replace the stored camera
    table ``name`` and are gap-filled there, so later jobs find them; then the
    table is written in wide form.  Returns the written file read back, one
    row per camera and day.  A day label that is no date, or WKT that is no
    point, fails the job.
    """
    store.write(name, reshape.ingest_wide(csv_text(store.spark, source)))
    filled = replace_with_filled(store, name)
    attributes = ["cam_id", "lat", "lon", "cam_road"]
    wide = reshape.export_wide(filled, label_style="x")
    csv_export(wide.select(*attributes, *[c for c in wide.columns if c not in attributes]), target)
    written = reshape.unpivot_counts(csv_text(store.spark, target), attributes)
    return written.withColumns({c: F.col(c).cast("double") for c in ("lat", "lon")})


def approx_camera_daily_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 95th percentile of each camera's observed counts."""
    return daily_count_quantiles(_cams(spark, tables_dir))


def write_camera_csv(spark: SparkSession, tables_dir: str, path: str, label_style: str = "x") -> DataFrame:
    """Write the camera table in wide form as CSV (camera id first, NULL as an
    empty field) and return the written file read back by header."""
    wide = reshape.export_wide(_cams(spark, tables_dir), label_style=label_style)
    csv_export(wide, path, key="cam_id")
    return spark.read.option("header", True).option("escape", '"').csv(path)


def camera_weekday_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean observed daily count of each camera per weekday."""
    return weekday_profile(_cams(spark, tables_dir))


def fill_incremental(
    store: TableStore,
    batch: DataFrame,
    batch_id: str,
    observed: str = "cam_counts_observed",
    filled: str = "cam_counts_filled",
) -> DataFrame:
    """Add a batch of camera-day rows and keep the gap-filled table current.

    A camera's filled values depend only on that camera's own rows, so only
    the cameras the batch touches are filled again, over all their stored
    observed rows, and only their rows are written.  The result equals a full
    gap fill of all rows received so far.  A batch id already applied is
    skipped, so a rerun after a stop changes nothing.  A batch that repeats a
    camera-day, its own or a stored one, is refused before anything is written.
    """
    if batch_id not in store.batches(observed):
        days = batch.where(F.col("cam_id").isNotNull()).groupBy("cam_id", "count_date").count()
        repeated = days.where("count > 1")
        if store.exists(observed):
            known = store.read(observed).select("cam_id", "count_date")
            repeated = repeated.unionByName(days.join(known, ["cam_id", "count_date"], "left_semi"))
        if not repeated.isEmpty():
            raise ValueError(f"batch {batch_id} refused: it repeats a camera-day")
        store.append(observed, batch, batch=batch_id)
    applied = store.batches(filled)
    if batch_id not in applied:
        touched = batch.where(F.col("cam_id").isNotNull()).select("cam_id").distinct()
        refilled = impute.fill_gaps(store.read(observed).join(touched, "cam_id", "left_semi"))
        no_camera = impute.fill_gaps(batch.where(F.col("cam_id").isNull()))
        rows = refilled.unionByName(no_camera).withColumn("fill_number", F.lit(len(applied)))
        store.append(filled, rows, batch=batch_id)
    return filled_so_far(store, filled)


def filled_so_far(store: TableStore, filled: str = "cam_counts_filled") -> DataFrame:
    """The table that ``fill_incremental`` keeps: each camera's rows as last filled."""
    rows = store.read(filled)
    last = rows.where(F.col("cam_id").isNotNull()).groupBy("cam_id").agg(F.max("fill_number").alias("fill_number"))
    known = rows.join(last, ["cam_id", "fill_number"], "left_semi")
    return known.unionByName(rows.where(F.col("cam_id").isNull())).drop("fill_number")


def camera_anomaly_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observed days more than three deviations from the camera's weekday mean."""
    return anomaly_days(_cams(spark, tables_dir))


def annual_average_daily_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Annual average daily traffic per camera and year, unmoved by missing days."""
    return camera_stats.annual_average(_cams(spark, tables_dir))


def monthly_camera_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per camera and month, the share of days with a count before and after gap filling."""
    return camera_stats.monthly_coverage(filled_counts(spark, tables_dir))


def traffic_change_by_road(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per road and month, how traffic changed against a year before."""
    return camera_stats.change_by_road(_cams(spark, tables_dir))


def gap_fill_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each gap-fill rule is from the truth, by hiding every known count in turn."""
    return camera_stats.fill_accuracy(_cams(spark, tables_dir))
