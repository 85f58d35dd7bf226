"""Reports over the intersection survey tables, as ``(spark, tables_dir)`` jobs.

Each function reads the Parquet tables it needs from ``tables_dir`` and
returns the report as a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadcounts.operators import intervals, surveys
from roadcounts.sources.tables import read_table

# The year of the quarter-hour reports unless another one is given.
REPORT_YEAR = "2022"


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "raw_data")


def quarter_hour_totals(spark: SparkSession, tables_dir: str, year: str = REPORT_YEAR) -> DataFrame:
    """Vehicles per location and quarter hour for count dates in one year, ordered."""
    return intervals.quarter_hour_totals(_raw(spark, tables_dir), year)


def hourly_totals_all_years(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vehicles per location and UTC clock hour over every survey row."""
    return intervals.interval_totals(_raw(spark, tables_dir), prefix=None, minutes=60)


def daily_vehicle_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vehicles and rows per location and survey date over all years."""
    return intervals.daily_totals(_raw(spark, tables_dir))


def vehicle_row_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 36-column vehicle total of every survey interval row."""
    return intervals.vehicle_row_totals(_raw(spark, tables_dir))


def quarter_hour_buckets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quarter-hour bucket of every distinct start-time text."""
    return intervals.interval_buckets(_raw(spark, tables_dir), 15)


def filter_count_date_prefix(spark: SparkSession, tables_dir: str, prefix: str = "2022-06") -> DataFrame:
    """Survey rows of one count-date prefix with their ids and start text."""
    rows = intervals.filter_date_prefix(_raw(spark, tables_dir), prefix)
    return rows.select("_id", "count_id", "count_date", "location_id", "time_start")


def peak_quarter_hour_per_location(spark: SparkSession, tables_dir: str, year: str = REPORT_YEAR) -> DataFrame:
    """Each intersection's busiest quarter hour of one year."""
    return intervals.peak_interval(intervals.interval_totals(_raw(spark, tables_dir), year, 15))


def approx_interval_total_quantiles(spark: SparkSession, tables_dir: str, year: str = REPORT_YEAR) -> DataFrame:
    """Approximate median and 90th percentile of each location's quarter-hour totals of one year."""
    return intervals.interval_total_quantiles(intervals.interval_totals(_raw(spark, tables_dir), year, 15))


def approx_distinct_locations_per_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate number of distinct intersections surveyed per year."""
    return intervals.distinct_locations_per_year(_raw(spark, tables_dir))


def interval_totals_with_location(spark: SparkSession, tables_dir: str, year: str = REPORT_YEAR) -> DataFrame:
    """The quarter-hour totals of one year with intersection name and position."""
    totals = intervals.interval_totals(_raw(spark, tables_dir), year, 15)
    return surveys.attach_location(totals, read_table(spark, tables_dir, "locations"))


def top_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 100 most often surveyed intersections, ordered by surveys."""
    return surveys.top_locations(
        read_table(spark, tables_dir, "count_metadata"), read_table(spark, tables_dir, "locations"), k=100
    )


def top_locations_by_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 100 intersections with the most vehicles counted, ordered by volume."""
    return surveys.top_locations_by_volume(_raw(spark, tables_dir), read_table(spark, tables_dir, "locations"), k=100)


def row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows in each of the nine traffic tables."""
    return surveys.row_counts(spark, tables_dir)


def survey_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Interval rows held for every survey of the metadata."""
    return surveys.survey_coverage(read_table(spark, tables_dir, "count_metadata"), _raw(spark, tables_dir))


def survey_row_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per survey: repeated rows, rows lacking a vehicle count, unreadable start times."""
    return surveys.survey_row_quality(_raw(spark, tables_dir))


def repeated_raw_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Survey rows stored more than once, with the number of copies."""
    return surveys.repeated_rows(_raw(spark, tables_dir))


def metadata_key_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The key problems that stop the later metadata batch from being appended."""
    return surveys.key_violations(
        read_table(spark, tables_dir, "metadata_updates"), read_table(spark, tables_dir, "count_metadata"), "_id"
    )


def survey_time_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per survey, its first and last quarter hour and the quarter hours in
    between that have no interval row."""
    return intervals.survey_time_coverage(_raw(spark, tables_dir), 15)


def location_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Intersections whose name is spelt differently across the survey tables."""
    return surveys.location_name_variants(
        _raw(spark, tables_dir),
        read_table(spark, tables_dir, "count_metadata"),
        read_table(spark, tables_dir, "locations"),
    )


def peak_hour_factor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per survey, the busiest hour and how peaked traffic is within it."""
    return intervals.peak_hour_factor(_raw(spark, tables_dir))
