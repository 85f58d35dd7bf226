"""Wide and long camera tables, WKT points and day labels."""

from __future__ import annotations

from datetime import date, timedelta

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from roadcounts.functions.dates import parse_label
from roadcounts.operators import camera_stats, impute
from roadcounts.plans import cameras, cameras_sql
from roadcounts.schemas import CAM_COUNTS_SCHEMA
from roadcounts.sources.store import TableStore
from roadcounts.sources.tables import csv_export
from tests.conftest import assert_same_rows

FAILURES = (PySparkException, Py4JJavaError)


def test_day_labels():
    assert parse_label("x2022_02_03") == date(2022, 2, 3)
    assert parse_label("x2022_2_3") == date(2022, 2, 3)
    for bad in ("notes", "x2022_02_30", "x22_02_03", "2022_02_03", "x2022-02-03", "x2022_02_03\n"):
        with pytest.raises(ValueError):
            parse_label(bad)


def wide_frame(spark, extra=None):
    # Two made-up cameras with three day columns, one entirely empty.
    cols = "WKT STRING, traffic_source STRING, traffic_camera STRING, camera_road STRING, x2021_01_01 DOUBLE, x2021_01_02 DOUBLE, x2021_01_03 DOUBLE"
    rows = [
        ("POINT (-79.1 43.1)", "src", "c1", " Main St ", 5.0, None, float("nan")),
        ("POINT (-79.2 43.2)", "src", "c2", "MAIN ST", 0.0, None, 7.0),
    ]
    df = spark.createDataFrame(rows, cols)
    if extra:
        df = df.withColumn(extra, F.lit(1.0))
    return df


def test_date_labels_of_the_wide_file(spark, sf001):
    labels = cameras.parse_date_labels(spark, sf001).collect()
    assert len(labels) == 731
    assert all(parse_label(r["label"]) == r["count_date"] for r in labels)


@pytest.mark.parametrize(
    "query, sql",
    [
        ("wkt_point_coordinates", "WKT_POINT_COORDINATES"),
        ("camera_long_form", "INGEST_CAMERA_WIDE"),
        ("distinct_camera_attributes", "DISTINCT_CAMERA_ATTRIBUTES"),
        ("missing_count_rows", "MISSING_COUNT_ROWS"),
        ("camera_point_lookup", "CAMERA_POINT_LOOKUP"),
        ("shift_year_dates", "SHIFT_YEAR_DATES"),
        ("parse_date_labels", "PARSE_DATE_LABELS"),
        ("camera_weekday_profile", "CAMERA_WEEKDAY_PROFILE"),
        ("camera_anomaly_days", "CAMERA_ANOMALY_DAYS"),
        ("annual_average_daily_traffic", "ANNUAL_AVERAGE_DAILY_TRAFFIC"),
        ("monthly_camera_coverage", "MONTHLY_CAMERA_COVERAGE"),
        ("traffic_change_by_road", "TRAFFIC_CHANGE_BY_ROAD"),
        ("gap_fill_accuracy", "GAP_FILL_ACCURACY"),
    ],
)
def test_matches_reference_sql(spark, sf001, query, sql):
    assert_same_rows(getattr(cameras, query)(spark, sf001), sf001, getattr(cameras_sql, sql))


def test_a_refused_batch_changes_nothing(spark, tmp_path):
    def days(*rows):
        return spark.createDataFrame([("a", 1.0, 2.0, "R", date(2021, 1, d), n) for d, n in rows], CAM_COUNTS_SCHEMA)

    store = TableStore(spark, str(tmp_path))
    cameras.fill_incremental(store, days((1, 5)), "one")
    for bad in (days((1, 6)), days((2, 6), (2, 7))):
        with pytest.raises(ValueError, match="repeats a camera-day"):
            cameras.fill_incremental(store, bad, "bad")
    assert store.read("cam_counts_observed").count() == 1
    filled = cameras.fill_incremental(store, days((2, None)), "two")
    assert {(r["count_date"].day, r["count_num"]) for r in filled.collect()} == {(1, 5), (2, 5)}


def daily(spark, cam, start, values):
    rows = [(cam, 1.0, 2.0, "R", start + timedelta(i), v) for i, v in enumerate(values) if v != "absent"]
    return spark.createDataFrame(rows, CAM_COUNTS_SCHEMA)


def test_a_constant_camera_averages_its_constant(spark):
    values = [None if day % 5 == 0 else "absent" if day % 11 == 0 else 70 for day in range(365)]
    steady = daily(spark, "a", date(2021, 1, 1), values)
    assert [(r["cam_id"], r["aadt"]) for r in camera_stats.annual_average(steady).collect()] == [("a", 70.0)]
    gone = steady.where("month(count_date) <> 4")  # a month without counts
    assert camera_stats.annual_average(gone).count() == 0
    for report in (camera_stats.annual_average, camera_stats.last_positions):
        with pytest.raises(FAILURES, match="more than once"):
            report(steady.unionByName(steady)).collect()


def test_months_without_rows_are_covered_by_nothing(spark):
    df = daily(spark, "a", date(2021, 1, 30), [5, None, *["absent"] * 28, 7])
    found = camera_stats.monthly_coverage(impute.fill_gaps(df)).orderBy("month").collect()
    assert [(r["month"].month, r["days"], r["observed"], r["after_fill"]) for r in found] == [(1, 31, 1, 2), (2, 28, 0, 0), (3, 31, 1, 1)]


def test_camera_quantiles_of_a_known_series(spark):
    df = daily(spark, "a", date(2021, 1, 1), [*range(1, 101), None])
    found = cameras.daily_count_quantiles(df).first()
    assert (found["observed"], found["p50"], found["p95"]) == (100, 50, 95)


def test_a_camera_csv_is_repaired(spark, tmp_path):
    csv_export(wide_frame(spark), str(tmp_path / "received"))
    store = TableStore(spark, str(tmp_path / "tables"))
    found = cameras.repair_camera_csv(store, str(tmp_path / "received"), str(tmp_path / "repaired"))
    counts = {(r["cam_id"], r["count_date"].day): r["count_num"] for r in found.collect()}
    assert counts == {("c1", 1): 5, ("c1", 2): 5, ("c1", 3): 5, ("c2", 1): 0, ("c2", 2): 7, ("c2", 3): 7}
    assert spark.read.option("header", True).csv(str(tmp_path / "repaired")).columns[:5] == ["cam_id", "lat", "lon", "cam_road", "x2021_01_01"]
    for column, value in (("notes", "1.0"), ("WKT", "'LINE (1 2)'")):
        csv_export(wide_frame(spark).selectExpr("* except (WKT)", "WKT").withColumn(column, F.expr(value)), str(tmp_path / column))
        with pytest.raises((ValueError, *FAILURES)):
            cameras.repair_camera_csv(store, str(tmp_path / column), str(tmp_path / f"out-{column}"))
    assert store.read("cam_counts").count() == 6
