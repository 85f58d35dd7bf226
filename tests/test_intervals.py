"""Quarter-hour and other interval totals of the survey rows."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from roadcounts.functions.time import parse_start_time, time_bucket
from roadcounts.schemas import CROSSING_COLUMNS, RAW_DATA_SCHEMA, VEHICLE_COLUMNS


def raw_rows(spark, rows):
    """Survey rows from ``(count_date, time_start, v, null_one, location_id)``:
    every vehicle column holds ``v`` (one NULL when ``null_one``) and every
    crossing column 100."""
    out = []
    for i, (count_date, time_start, v, null_one, loc) in enumerate(rows):
        vehicles = [v] * len(VEHICLE_COLUMNS)
        if null_one:
            vehicles[0] = None
        out.append(
            (i, 1, count_date, loc, "A ST AT B ST", -79.0, 43.0, 1, 2, None, time_start, None)
            + tuple(vehicles)
            + (100,) * len(CROSSING_COLUMNS)
        )
    return spark.createDataFrame(out, RAW_DATA_SCHEMA)


def ts(text):
    return datetime.fromisoformat(text)


@pytest.mark.parametrize(
    "text, expected",
    [
        ("2022-06-01T08:07:00", "2022-06-01 08:00:00"),
        ("2022-06-01 08:59:59.999", "2022-06-01 08:45:00"),
        ("2022-06-01T08:30", "2022-06-01 08:30:00"),
        ("2022-06-01T23:50:00+02:00", "2022-06-01 21:45:00"),
        ("2022-06-01T23:50:00-05", "2022-06-02 04:45:00"),
        ("2022-12-31T23:59:00-04:00", "2023-01-01 03:45:00"),
        ("2022-06-01t08:00:00", None),
        ("2022-06-01 08:07:00\r", None),
        ("2022-06-01 08:07:00\r\n", None),
        ("2022-06-01 08:07:00\n", None),
        ("2022-06-01 08:07:00-05:30\u2028", None),
        (" 2022-06-01 08:00:00", None),
        ("2022-06-01 24:00", None),
        ("2022-02-30 08:00", None),
        ("2O22-01-01 08:00", None),
        ("24:00", None),
        ("NA", None),
        ("", None),
        (None, None),
        ("2022-06-01 08:00:60", None),
        ("not a time at all - really", None),
        ("2022-06-01 08:00-ab:cd", None),
        ("2022-06-01 08:00+2", None),
        ("2022-06-01 08:00:00Z", None),
        ("2022-06-01 08:07:00\n", None),
        ("2022-06-01 08:07:00-05:30\n", None),
    ],
)
def test_start_time_parsing(spark, text, expected):
    df = spark.createDataFrame([(text,)], "t STRING")
    got = df.select(time_bucket(F.col("t"), 15).alias("b")).first()["b"]
    assert got == (None if expected is None else ts(expected))


def test_bucket_minutes_must_divide_the_hour():
    with pytest.raises(ValueError):
        time_bucket(F.col("t"), 7)


def test_start_times_keep_their_fraction(spark):
    df = spark.createDataFrame([("2022-06-01 08:07:01.25+01:00",), ("2022-06-01T08:07",), ("NA",)], "t STRING")
    got = [r[0] for r in df.select(parse_start_time(F.col("t"))).collect()]
    assert got == [ts("2022-06-01 07:07:01.250000"), ts("2022-06-01 08:07:00"), None]
