"""Places near each other: pairs within a distance, nearest neighbours, and the best places to cover others from."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadcounts.functions.geo import EARTH_RADIUS_M, globe_metres, great_circle_m
from roadcounts.session import shared_dir

FURTHEST_M = math.pi * EARTH_RADIUS_M


def pairs_within(one: DataFrame, other: DataFrame, metres: float) -> DataFrame:
    """``(id, near_id, distance_m)`` for every place of ``one`` and of ``other`` at most ``metres`` apart.

    Both have columns ``id``, ``lat`` and ``lng``; a place that is in both is
    paired with itself.  The globe is cut into cubes twice as wide as the
    distance.  A place is looked up in the cubes that its surroundings touch,
    at most eight, so the join is one on equal cubes and its work grows with
    the places that are near each other.
    """
    size = 2.0 * metres
    margin = metres * (1 + 1e-9) + 0.001  # for rounding
    cube = [F.floor(axis / size).alias(f"cube_{i}") for i, axis in enumerate(globe_metres(F.col("lat"), F.col("lng")))]
    homes = other.select(
        F.col("id").alias("near_id"), F.col("lat").alias("near_lat"), F.col("lng").alias("near_lng"), *cube
    )
    looked_up = one.select("id", "lat", "lng")
    for i, axis in enumerate(globe_metres(F.col("lat"), F.col("lng"))):
        touched = F.sequence(F.floor((axis - margin) / size), F.floor((axis + margin) / size))
        looked_up = looked_up.select("*", F.explode(touched).alias(f"cube_{i}"))
    found = looked_up.join(homes, ["cube_0", "cube_1", "cube_2"])
    distance = great_circle_m(F.col("lat"), F.col("lng"), F.col("near_lat"), F.col("near_lng"))
    return found.select("id", "near_id", distance.alias("distance_m")).where(F.col("distance_m") <= metres)


def nearest(places: DataFrame, k: int, first_m: float = 1000.0) -> DataFrame:
    """``(id, near_id, distance_m)``: the ``k`` other places nearest to each, all others if there are fewer.

    Ties go to the smaller id.  Places look around within ``first_m``.  Those
    that find ``k`` others have their nearest for certain; the rest look four
    times as far, until none is left.  Of places at exactly one position only
    the ``k + 1`` smallest ids can be anyone's neighbours, so only those are
    looked up.
    """
    shared_dir(places.sparkSession)
    places = places.select("id", "lat", "lng").checkpoint()
    alike = Window.partitionBy("lat", "lng").orderBy("id")
    homes = places.withColumn("n", F.row_number().over(alike)).where(F.col("n") <= k + 1).drop("n").checkpoint()
    near_first = Window.partitionBy("id").orderBy("distance_m", "near_id")
    metres = first_m if places.count() > k else FURTHEST_M
    found, open_places = None, places
    while True:
        others = pairs_within(open_places, homes, metres).where("id <> near_id")
        ranked = others.withColumn("n", F.row_number().over(near_first)).where(F.col("n") <= k)
        last = metres >= FURTHEST_M
        sure = ranked if last else ranked.join(ranked.where(F.col("n") == k).select("id"), "id", "left_semi")
        sure = sure.drop("n").checkpoint()
        found = sure if found is None else found.unionByName(sure)
        if last:
            return found
        open_places = open_places.join(sure.select("id").distinct(), "id", "left_anti").checkpoint()
        if open_places.isEmpty():
            return found
        metres = min(4 * metres, FURTHEST_M)


def best_cover(reach: DataFrame, most: int) -> DataFrame:
    """Sites chosen one at a time, always the one that adds most demand: ``(pick, site, added, covered)``.

    ``reach`` has a row ``(site, place, demand)`` for every place that a site
    covers.  Ties go to the smaller site; it ends after ``most`` sites or when
    none would add any.

    A site that adds more than every other site with which it shares a place
    will be chosen with just that gain, whatever happens elsewhere, since gains
    only fall.  So each round takes all such sites at once, and the choice in
    turn is their order by gain.  Rounds end when no other site can still come
    before the last one asked for.
    """
    shared_dir(reach.sparkSession)
    rank = F.struct((-F.col("added")).alias("less"), F.col("site"))
    left, chosen = reach.where("demand > 0").checkpoint(), None
    while True:
        gains = left.groupBy("site").agg(F.sum("demand").alias("added"))
        best = gains.agg(F.min(rank).alias("best")).first()["best"]
        if chosen is not None:
            if best is None:
                break
            less = -F.col("added")
            before = (less < best["less"]) | ((less == best["less"]) & (F.col("site") < best["site"]))
            if chosen.where(before).count() >= most:
                break
        ranked = left.join(gains, "site").withColumn("rank", rank)
        first = ranked.withColumn("first", F.min("rank").over(Window.partitionBy("place")) == F.col("rank"))
        sure = first.groupBy("site", "added").agg(F.min("first").alias("sure")).where("sure").drop("sure").checkpoint()
        chosen = sure if chosen is None else chosen.unionByName(sure)
        taken = left.join(sure, "site", "left_semi").select("place").distinct()
        left = left.join(taken, "place", "left_anti").checkpoint()
    top = chosen.orderBy(F.desc("added"), "site").limit(most)
    so_far = Window.orderBy(F.desc("added"), "site").rowsBetween(Window.unboundedPreceding, 0)
    return top.select(F.count("*").over(so_far).cast("int").alias("pick"), "site", "added", F.sum("added").over(so_far).alias("covered"))
