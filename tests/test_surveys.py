"""Survey reports: rankings, coverage, row quality and key checks."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from roadcounts.operators import surveys as survey_ops
from roadcounts.plans import surveys, surveys_sql
from tests.conftest import assert_same_rows

REPORTS = [
    ("quarter_hour_totals", "QUARTER_HOUR_TOTALS"),
    ("hourly_totals_all_years", "HOURLY_TOTALS_ALL_YEARS"),
    ("daily_vehicle_totals", "DAILY_VEHICLE_TOTALS"),
    ("vehicle_row_totals", "VEHICLE_ROW_TOTALS"),
    ("quarter_hour_buckets", "QUARTER_HOUR_BUCKETS"),
    ("filter_count_date_prefix", "FILTER_COUNT_DATE_PREFIX"),
    ("peak_quarter_hour_per_location", "PEAK_QUARTER_HOUR_PER_LOCATION"),
    ("interval_totals_with_location", "INTERVAL_TOTALS_WITH_LOCATION"),
    ("top_locations", "TOP_LOCATIONS"),
    ("top_locations_by_volume", "TOP_LOCATIONS_BY_VOLUME"),
    ("row_counts", "ROW_COUNTS"),
    ("survey_coverage", "SURVEY_COVERAGE"),
    ("survey_row_quality", "SURVEY_ROW_QUALITY"),
    ("repeated_raw_rows", "REPEATED_RAW_ROWS"),
    ("metadata_key_violations", "METADATA_KEY_VIOLATIONS"),
    ("survey_time_coverage", "SURVEY_TIME_COVERAGE"),
    ("location_name_variants", "LOCATION_NAME_VARIANTS"),
    ("peak_hour_factor", "PEAK_HOUR_FACTOR"),
]


@pytest.mark.parametrize("query, sql", REPORTS)
def test_matches_reference_sql(spark, sf001, query, sql):
    assert_same_rows(getattr(surveys, query)(spark, sf001), sf001, getattr(surveys_sql, sql))


@pytest.mark.parametrize("query, sql", REPORTS)
def test_matches_reference_sql_on_odd_rows(spark, data_root, query, sql):
    odd = os.path.join(data_root, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd tables next to the test data")
    assert_same_rows(getattr(surveys, query)(spark, odd), odd, getattr(surveys_sql, sql))


def test_report_order(spark, sf001):
    rows = surveys.quarter_hour_totals(spark, sf001).collect()
    keys = [(r["location_id"], r["interval_start"] is not None, r["interval_start"]) for r in rows]
    assert keys == sorted(keys, key=lambda k: (k[0], k[1], k[2] or 0))
    top = surveys.top_locations(spark, sf001).collect()
    assert [(-r["n"], r["location_id"]) for r in top] == sorted((-r["n"], r["location_id"]) for r in top)


def test_ranking_ties_go_to_the_smaller_id(spark):
    # Made-up surveys and locations: ids 9 and 10 tie, 9 has two location rows.
    meta = spark.createDataFrame([(9,), (9,), (10,), (10,), (11,), (11,), (11,)], "location_id BIGINT")
    locs = spark.createDataFrame(
        [(2, 9, "NINE", -79.0, 43.0), (1, 9, "NINE OLD", -79.0, 43.0)], "_id BIGINT, location_id BIGINT, location STRING, lng DOUBLE, lat DOUBLE"
    )
    got = [tuple(r) for r in survey_ops.top_locations(meta, locs, k=2).collect()]
    assert got == [(11, None, 3, None, None), (9, "NINE OLD", 2, 43.0, -79.0)]


def test_approximate_distinct_locations(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/raw_data.parquet")
    exact = {
        r[0]: r[1]
        for r in raw.groupBy(F.substring("count_date", 1, 4)).agg(F.countDistinct("location_id")).collect()
    }
    for r in surveys.approx_distinct_locations_per_year(spark, sf001).collect():
        assert abs(r["locations"] - exact[r["count_year"]]) <= 0.05 * exact[r["count_year"]]


def test_copies_are_grouped_by_fingerprint_not_whole_rows(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/raw_data.parquet")
    plan = survey_ops.repeated_rows(raw)._jdf.queryExecution().executedPlan().toString()
    exchange = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert exchange and all("time_start" not in line for line in exchange)


def test_copies_are_found_in_very_wide_tables(spark):
    names = [f"c{i}" for i in range(130)]
    rows = spark.createDataFrame([(1, 1), (1, 1), (2, 1)], "_id BIGINT, count_id BIGINT")
    wide = rows.select("*", *[F.when(F.col("_id") == 1, F.lit(i)).alias(n) for i, n in enumerate(names)])
    assert [tuple(r) for r in survey_ops.repeated_rows(wide).collect()] == [(1, 2)]
