"""Forecasting samples: aligned sliding windows over the daily camera series.

Every camera (node) is placed on one calendar shared by all nodes, from the
earliest to the latest day of the table, so that window ``i`` covers the
same days for every node.  The dense ``(node, day)`` grid is generated per
node with ``sequence`` and unioned with the observed rows; one shuffle by
node feeds both the per-day check and the window, and each window partition
is one node with one row per calendar day.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadcounts.functions.checks import fail_if

WINDOW_DAYS = 8
HORIZON_DAYS = 2


def calendar_bounds(df: DataFrame, key: str = "cam_id", day: str = "count_date") -> tuple[date | None, date | None]:
    """Earliest and latest day among rows with a known key (one small aggregate)."""
    row = df.where(F.col(key).isNotNull()).agg(F.min(day).alias("lo"), F.max(day).alias("hi")).collect()[0]
    return row["lo"], row["hi"]


def dense_series(
    df: DataFrame,
    value: Column,
    start: date,
    days: int,
    key: str = "cam_id",
    day: str = "count_date",
    missing_as: float | None = None,
) -> DataFrame:
    """``(node_id, day_idx, value)`` for every known node and calendar day.

    ``value`` is evaluated on the input rows; a day without a row, or with a
    NULL value, gets ``missing_as``.  A repeated ``(node, day)`` fails.
    """
    known = df.where(F.col(key).isNotNull()).select(
        F.col(key).alias("node_id"),
        F.datediff(F.col(day), F.lit(start)).alias("day_idx"),
        value.cast("double").alias("value"),
        F.lit(1).alias("_real"),
    )
    grid = (
        known.select("node_id")
        .distinct()
        .select(
            "node_id",
            F.explode(F.sequence(F.lit(0), F.lit(days - 1))).alias("day_idx"),
            F.lit(None).cast("double").alias("value"),
            F.lit(0).alias("_real"),
        )
    )
    per_day = (
        known.unionByName(grid)
        .repartition("node_id")
        .groupBy("node_id", "day_idx")
        .agg(F.sum("_real").alias("_n"), F.max("value").alias("value"))
    )
    checked = fail_if(F.col("_n") > 1, "a (cam_id, count_date) occurs more than once", F.col("value"))
    if missing_as is not None:
        checked = F.coalesce(checked, F.lit(float(missing_as)))
    return per_day.select("node_id", "day_idx", checked.alias("value"))


def _window_values(w, lo: int, hi: int) -> Column:
    # collect_list drops NULLs, so each value travels inside a struct.
    cells = F.collect_list(F.struct(F.col("value").alias("v"))).over(w.rowsBetween(lo, hi))
    return F.transform(cells, lambda s: s["v"])


def sliding_windows(series: DataFrame, days: int, window: int = WINDOW_DAYS, horizon: int = HORIZON_DAYS) -> DataFrame:
    """``(sample_idx, node_id, x, y)``: for each start ``i`` with a complete
    target, ``x`` holds days ``i .. i+window-1`` and ``y`` the next
    ``horizon`` days, in day order, NULL elements kept."""
    w = Window.partitionBy("node_id").orderBy("day_idx")
    out = series.select(
        "node_id",
        "day_idx",
        _window_values(w, 0, window - 1).alias("x"),
        _window_values(w, window, window + horizon - 1).alias("y"),
    )
    last_start = days - window - horizon
    return out.where(F.col("day_idx") <= last_start).select(
        F.col("day_idx").cast("long").alias("sample_idx"), "node_id", "x", "y"
    )


def last_windows(series: DataFrame, days: int, window: int = WINDOW_DAYS) -> DataFrame:
    """``(sample_idx, node_id, x)``: the last ``window`` calendar days of each node.

    The series is dense, so only its last ``window`` days are kept before the
    window runs; earlier days never reach the sort.
    """
    w = Window.partitionBy("node_id").orderBy("day_idx")
    tail = series.where(F.col("day_idx") >= days - window)
    out = tail.select("node_id", "day_idx", _window_values(w, 0, window - 1).alias("x"))
    return out.where(F.col("day_idx") == days - window).select(
        F.col("day_idx").cast("long").alias("sample_idx"), "node_id", "x"
    )


def sliding_samples(
    df: DataFrame, value: Column | None = None, missing_as: float | None = None, window: int = WINDOW_DAYS, horizon: int = HORIZON_DAYS
) -> DataFrame:
    """Aligned training windows of a long camera table (see module doc)."""
    lo, hi = calendar_bounds(df)
    days = 0 if lo is None else (hi - lo).days + 1
    if days < window + horizon:
        return df.sparkSession.createDataFrame([], "sample_idx BIGINT, node_id STRING, x ARRAY<DOUBLE>, y ARRAY<DOUBLE>")
    value = F.col("count_num") if value is None else value
    series = dense_series(df, value, lo, days, missing_as=missing_as)
    return sliding_windows(series, days, window, horizon)


def sample_count(df: DataFrame, window: int = WINDOW_DAYS, horizon: int = HORIZON_DAYS, key: str = "cam_id", day: str = "count_date") -> DataFrame:
    """One row: calendar ``days``, ``nodes``, complete ``samples`` per node and
    ``rows`` = samples x nodes."""
    agg = df.where(F.col(key).isNotNull()).agg(
        F.coalesce(F.datediff(F.max(day), F.min(day)) + 1, F.lit(0)).cast("long").alias("days"),
        F.countDistinct(key).alias("nodes"),
    )
    samples = F.greatest(F.col("days") - window - horizon + 1, F.lit(0)).cast("long")
    return agg.select("days", "nodes", samples.alias("samples"), (samples * F.col("nodes")).alias("rows"))
