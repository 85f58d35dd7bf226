"""Annual traffic estimated from surveys of a few hours."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadcounts.functions.counts import vehicle_total
from roadcounts.functions.dates import iso_date
from roadcounts.functions.time import start_epoch_seconds
from roadcounts.operators.camera_stats import annual_average
from roadcounts.operators.surveys import rows_once

SURVEY = ["count_id", "location_id", "count_date"]


def hourly_volumes(raw: DataFrame) -> DataFrame:
    """``(*SURVEY, hour, volume)``: four times the mean vehicles of a survey's rows in each clock hour.

    Hours are as written, whatever the offset.  Copies of a row count once;
    rows without a readable start or a full total are left out.
    """
    hour = F.when(start_epoch_seconds(F.col("time_start")).isNotNull(), F.substring("time_start", 12, 2).cast("int"))
    rows = rows_once(raw, *SURVEY, hour.alias("hour"), vehicle_total().alias("total"))
    rows = rows.where("hour is not null and total is not null")
    return rows.groupBy(*SURVEY, "hour").agg((4 * F.avg("total")).alias("volume"))


def hour_shares(volumes: DataFrame) -> DataFrame:
    """``(hour, share)``: each hour's part of a day, from the surveys that cover all 24 hours."""
    whole = volumes.groupBy(*SURVEY).count().where("count = 24")
    of_day = volumes.join(whole, SURVEY, "left_semi").groupBy("hour").agg(F.sum("volume").alias("volume"))
    total = F.sum("volume").over(Window.partitionBy())  # over 24 rows at most
    return of_day.select("hour", F.when(total != 0, F.col("volume") / total).alias("share"))


def season_factors(cams: DataFrame) -> DataFrame:
    """``(month, weekday, factor)``: camera counts relative to their camera's average of the year."""
    averages = annual_average(cams).where("aadt > 0").select("cam_id", "year", "aadt")
    observed = cams.where("count_num is not null").withColumn("year", F.year("count_date"))
    relative = observed.join(averages, ["cam_id", "year"])
    return relative.groupBy(F.month("count_date").alias("month"), F.dayofweek("count_date").alias("weekday")).agg(
        F.avg(F.col("count_num") / F.col("aadt")).alias("factor")
    )


def from_surveys(raw: DataFrame, cams: DataFrame) -> DataFrame:
    """Per survey, the vehicles of a whole day and the annual average that they stand for.

    A survey's volume is scaled up by the part of a day that its hours are,
    and then corrected for the season and weekday.  A result is NULL where its
    divisor is missing or 0, or ``count_date`` is no date.
    """
    volumes = hourly_volumes(raw)
    surveys = volumes.join(hour_shares(volumes), "hour", "left").groupBy(*SURVEY).agg(
        F.count("*").cast("int").alias("hours"), F.sum("volume").alias("volume"), F.sum("share").alias("share")
    )
    day = iso_date(F.col("count_date"))
    dated = surveys.withColumns({"month": F.month(day), "weekday": F.dayofweek(day)})
    day_vehicles = F.when(F.col("share") != 0, F.col("volume") / F.col("share"))
    aadt = F.when(F.col("factor") != 0, F.col("day_vehicles") / F.col("factor"))
    found = dated.join(season_factors(cams), ["month", "weekday"], "left").withColumn("day_vehicles", day_vehicles)
    return found.select(*SURVEY, "hours", "day_vehicles", aadt.alias("aadt"))
