"""Distribution statistics of the daily camera counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadcounts.functions.checks import fail_if
from roadcounts.operators.impute import ALL_RULES, DUPLICATE_MESSAGE, with_donors


def daily_count_quantiles(df: DataFrame, quantiles=(0.5, 0.95), accuracy: int = 10000) -> DataFrame:
    """Per known camera with at least one count: the exact number of observed
    counts and approximate quantiles of them (``p50``, ``p95`` by default).

    Each quantile comes from a mergeable sketch built map-side, so a camera
    with a very long history is summarised without sorting its counts in
    one task; the rank error is about 1/accuracy of the camera's counts.
    """
    observed = df.where(F.col("cam_id").isNotNull() & F.col("count_num").isNotNull())
    q = observed.groupBy("cam_id").agg(
        F.count(F.lit(1)).alias("observed"), F.percentile_approx("count_num", list(quantiles), accuracy).alias("q")
    )
    names = [f"p{int(round(p * 100))}" for p in quantiles]
    return q.select("cam_id", "observed", *[F.col("q")[i].alias(n) for i, n in enumerate(names)])


def weekday_profile(df: DataFrame) -> DataFrame:
    """Per known camera and ISO weekday (1 = Monday): the number of observed
    counts and their mean.  NULL counts and absent days are left out."""
    observed = df.where(F.col("cam_id").isNotNull() & F.col("count_num").isNotNull())
    weekday = ((F.dayofweek("count_date") + 5) % 7 + 1).cast("int")
    return observed.groupBy("cam_id", weekday.alias("weekday")).agg(
        F.count(F.lit(1)).alias("days"), F.avg("count_num").alias("mean_count")
    )


def anomaly_days(df: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Observed camera days far from that camera's usual count for the weekday.

    For each known camera and ISO weekday, the mean and population standard
    deviation of its observed counts are computed by one grouped aggregation
    and joined back to the observed rows (one row per camera and weekday on
    the small side).  A day is reported when its count lies more than
    ``threshold`` deviations from the mean: ``(cam_id, count_date,
    count_num, weekday_mean, weekday_std, z)``.
    """
    observed = df.where(F.col("cam_id").isNotNull() & F.col("count_num").isNotNull()).withColumn(
        "weekday", ((F.dayofweek("count_date") + 5) % 7 + 1).cast("int")
    )
    stats = observed.groupBy("cam_id", "weekday").agg(
        F.avg("count_num").alias("weekday_mean"), F.stddev_pop("count_num").alias("weekday_std")
    )
    scored = observed.join(stats, ["cam_id", "weekday"]).where(F.col("weekday_std") > 0)
    z = (F.col("count_num") - F.col("weekday_mean")) / F.col("weekday_std")
    return scored.select("cam_id", "count_date", "count_num", "weekday_mean", "weekday_std", z.alias("z")).where(
        F.abs(F.col("z")) > threshold
    )


def by_day(df: DataFrame, *columns: str) -> DataFrame:
    """``(cam_id, count_date, *columns)`` of the known cameras, dealt out by camera.

    A repeated camera-day fails the job: ``count_date`` can't be read without the check.
    """
    days = df.where(F.col("cam_id").isNotNull()).select("cam_id", "count_date", *columns).repartition("cam_id")
    found = days.groupBy("cam_id", "count_date").agg(F.count("*").alias("_n"), *[F.first(c).alias(c) for c in columns])
    checked = fail_if(F.col("_n") > 1, DUPLICATE_MESSAGE, F.col("count_date"))
    return found.select("cam_id", checked.alias("count_date"), *columns)


def last_positions(df: DataFrame) -> DataFrame:
    """``(cam_id, lat, lon)``: where each known camera's latest row puts it."""
    last = by_day(df, "lat", "lon").groupBy("cam_id").agg(F.max(F.struct("count_date", "lat", "lon")).alias("p"))
    return last.select("cam_id", "p.lat", "p.lon")


def annual_average(df: DataFrame) -> DataFrame:
    """Annual average daily traffic: ``(cam_id, year, days, aadt)``.

    Means are taken for every month and weekday, then over the months of each
    weekday, then over the weekdays, so missing days don't shift the result.
    A year needs a count in every month and on every weekday.
    """
    observed = by_day(df, "count_num").where(F.col("count_num").isNotNull())
    month, weekday = F.month("count_date"), F.dayofweek("count_date")
    cells = observed.groupBy("cam_id", F.year("count_date").alias("year"), month.alias("month"), weekday.alias("weekday")).agg(
        F.count("*").alias("days"), F.avg("count_num").alias("mean")
    )
    bit = F.call_function("shiftleft", F.lit(1), F.col("month"))
    weekdays = cells.groupBy("cam_id", "year", "weekday").agg(
        F.sum("days").alias("days"), F.avg("mean").alias("mean"), F.bit_or(bit).alias("months")
    )
    years = weekdays.groupBy("cam_id", "year").agg(
        F.sum("days").cast("int").alias("days"),
        F.avg("mean").alias("aadt"),
        F.count("*").alias("weekdays"),
        F.bit_count(F.bit_or("months")).alias("months"),
    )
    return years.where("weekdays = 7 and months = 12").select("cam_id", "year", "days", "aadt")


def monthly_coverage(filled: DataFrame) -> DataFrame:
    """Per camera and month, the days with a count before and after gap filling, and their shares of the month.

    ``filled`` is a gap-filled camera table.  Months run from a camera's first
    row to its last one; those without a row are included.
    """
    days = filled.where(F.col("cam_id").isNotNull()).select(
        "cam_id", F.trunc("count_date", "month").alias("month"), "count_num", "fill_rule"
    )
    counted = days.groupBy("cam_id", "month").agg(
        F.count_if(F.col("fill_rule") == 0).cast("int").alias("observed"), F.count("count_num").cast("int").alias("after_fill")
    )
    span = counted.groupBy("cam_id").agg(F.sequence(F.min("month"), F.max("month"), F.expr("interval 1 month")).alias("months"))
    calendar = span.select("cam_id", F.explode("months").alias("month"))
    full = calendar.join(counted, ["cam_id", "month"], "left").fillna(0, ["observed", "after_fill"])
    length = F.dayofmonth(F.last_day("month"))
    return full.select(
        "cam_id",
        "month",
        length.alias("days"),
        "observed",
        "after_fill",
        (F.col("observed") / length).alias("observed_share"),
        (F.col("after_fill") / length).alias("after_fill_share"),
    )


def change_by_road(df: DataFrame, days: int = 364) -> DataFrame:
    """Per road and month, the vehicles counted and those of the same cameras ``days`` earlier.

    Only camera days observed both times count.  364 days are whole weeks, so
    weekdays match.  Case and spacing of the road's name don't matter.
    """
    road = F.upper(F.trim(F.regexp_replace("cam_road", " +", " ")))
    both = with_donors(df, {"before": ("days", -days)}).where("count_num is not null and before is not null")
    found = both.groupBy(road.alias("road"), F.trunc("count_date", "month").alias("month")).agg(
        F.count_distinct("cam_id").alias("cameras"),
        F.count("*").alias("days"),
        F.sum("count_num").alias("vehicles"),
        F.sum("before").alias("vehicles_before"),
    )
    return found.withColumn("ratio", F.when(F.col("vehicles_before") != 0, F.col("vehicles") / F.col("vehicles_before")))


def fill_accuracy(df: DataFrame) -> DataFrame:
    """How far each gap-fill rule's donor is from the truth, over every observed count hidden in turn.

    ``used`` counts the rows for which a rule is the first with a donor, the
    one that the gap fill would take.  All donors come from one window pass.
    """
    rules = {f"_d{r}": r for r in ALL_RULES}
    observed = with_donors(df, rules).where("cam_id is not null and count_num is not null")
    first = F.coalesce(*[F.when(F.col(name).isNotNull(), F.lit(r)) for name, r in rules.items()])
    errors = F.array(*[F.struct(F.lit(r).alias("fill_rule"), (F.col(name) - F.col("count_num")).alias("error")) for name, r in rules.items()])
    each = observed.select(first.alias("first"), F.explode(errors).alias("e")).select("first", "e.*")
    used = F.col("first") == F.col("fill_rule")
    found = each.groupBy("fill_rule").agg(
        F.count("error").alias("n"),
        F.avg("error").alias("mean_error"),
        F.avg(F.abs("error")).alias("mean_abs_error"),
        F.count_if(used).alias("used"),
        F.avg(F.when(used, F.abs("error"))).alias("used_abs_error"),
    )
    every = df.sparkSession.range(1, len(rules) + 1).select(F.col("id").cast("int").alias("fill_rule"))
    return every.join(found, "fill_rule", "left").fillna(0, ["n", "used"])
