"""Turning movements at intersections: who approaches from where, who turns across whom, and how busy an approach is."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadcounts.functions.counts import vehicle_total
from roadcounts.functions.time import time_bucket
from roadcounts.operators.surveys import rows_once
from roadcounts.schemas import DIRECTIONS, TURNS, VEHICLE_CLASSES

#: For each crossing, the movements that leave by that side: the approach and the turn.
TURNING_ACROSS = {
    "nx": (("eb", "l"), ("wb", "r")),
    "sx": (("eb", "r"), ("wb", "l")),
    "ex": (("nb", "r"), ("sb", "l")),
    "wx": (("nb", "l"), ("sb", "r")),
}


def _columns(directions=DIRECTIONS, turns=TURNS) -> list[str]:
    return [f"{d}_{v}_{t}" for v in VEHICLE_CLASSES for d in directions for t in turns]


def crossing_conflicts(raw: DataFrame) -> DataFrame:
    """Per intersection and crossing, how many pedestrians meet turning vehicles.

    An interval is used for a crossing if its pedestrians and the six columns
    of vehicles that turn across it are all known.  ``conflicts`` is the mean
    over these intervals of pedestrians times turning vehicles.  Copies of a
    row count once.
    """
    sides = [
        F.struct(
            F.lit(side).alias("crossing"),
            F.col(f"{side}_peds").alias("peds"),
            vehicle_total([f"{d}_{v}_{t}" for d, t in moves for v in VEHICLE_CLASSES]).alias("turning"),
        )
        for side, moves in TURNING_ACROSS.items()
    ]
    known = F.filter(F.array(*sides), lambda s: s["peds"].isNotNull() & s["turning"].isNotNull())
    rows = rows_once(raw, "location_id", *[F.col(c) for c in [f"{side}_peds" for side in TURNING_ACROSS] + _columns(turns=("r", "l"))])
    used = rows.select("location_id", F.explode(known).alias("s")).select("location_id", "s.*")
    return used.groupBy("location_id", "crossing").agg(
        F.count("*").alias("intervals"),
        F.sum("peds").alias("pedestrians"),
        F.sum("turning").alias("turning_vehicles"),
        F.avg(F.col("peds") * F.col("turning")).alias("conflicts"),
    )


def directional_split(raw: DataFrame, minutes: int = 15) -> DataFrame:
    """Per survey and interval, the vehicles and their shares by approach and by turn.

    A row with an unknown vehicle column adds nothing, and copies count once.
    Shares are NULL where no vehicle was counted.
    """
    total = vehicle_total()
    by_approach = {d: vehicle_total(_columns(directions=(d,))) for d in DIRECTIONS}
    by_turn = {name: vehicle_total(_columns(turns=(t,))) for name, t in zip(("right_turn", "through", "left_turn"), TURNS)}
    parts = by_approach | by_turn
    rows = rows_once(
        raw,
        "count_id",
        "location_id",
        time_bucket(F.col("time_start"), minutes).alias("interval_start"),
        total.alias("vehicles"),
        *[F.when(total.isNotNull(), part).alias(name) for name, part in parts.items()],
    )
    key = ["count_id", "location_id", "interval_start"]
    sums = rows.groupBy(*key).agg(*[F.sum(c).alias(c) for c in ("vehicles", *parts)])
    return sums.select(*key, "vehicles", *[F.when(F.col("vehicles") != 0, F.col(c) / F.col("vehicles")).alias(c) for c in parts])


def _known(columns: list[str]) -> Column:
    return sum((F.coalesce(c, F.lit(0)) for c in columns[1:]), F.coalesce(columns[0], F.lit(0)))


def signal_candidates(
    raw: DataFrame, locations: DataFrame, major_least: int = 500, minor_least: int = 150, hours: int = 8
) -> DataFrame:
    """Unsignalled intersections, with the busy hours of their busiest survey.

    The major street is the pair of opposite approaches with more vehicles
    over the survey, north and south if equal.  An hour is busy if the major
    street has ``major_least`` vehicles and one minor approach ``minor_least``.
    An intersection is a ``candidate`` from ``hours`` busy hours on.
    """
    signals = raw.select("location_id", "px").unionByName(locations.select("location_id", "px"))
    signals = signals.where("px is not null").select("location_id").distinct()
    approaches = [_known(_columns(directions=(d,))).alias(d) for d in DIRECTIONS]
    hour = time_bucket(F.col("time_start"), 60)
    rows = rows_once(raw.where(hour.isNotNull()), "location_id", "count_id", hour.alias("hour"), *approaches)
    hourly = rows.groupBy("location_id", "count_id", "hour").agg(*[F.sum(d).alias(d) for d in DIRECTIONS])
    hourly = hourly.join(signals, "location_id", "left_anti")
    north_south, east_west = F.col("sb") + F.col("nb"), F.col("eb") + F.col("wb")

    def busy(major: Column, one: str, other: str) -> Column:
        return F.count_if((major >= major_least) & (F.greatest(one, other) >= minor_least))

    surveys = hourly.groupBy("location_id", "count_id").agg(
        (F.sum(north_south) >= F.sum(east_west)).alias("north_south"),
        busy(north_south, "eb", "wb").alias("if_north_south"),
        busy(east_west, "sb", "nb").alias("if_east_west"),
    )
    found = F.when(F.col("north_south"), F.col("if_north_south")).otherwise(F.col("if_east_west"))
    best = surveys.groupBy("location_id").agg(F.min(F.struct((-found).alias("less"), "count_id")).alias("b"))
    busy_hours = (-F.col("b.less")).cast("int")
    return best.select("location_id", "b.count_id", busy_hours.alias("busy_hours"), (busy_hours >= hours).alias("candidate"))
