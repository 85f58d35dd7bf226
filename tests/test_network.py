"""Planning jobs against reference SQL and brute force."""

from __future__ import annotations

import math
import random
from datetime import date, timedelta

import pytest

from roadcounts.operators import graph, movements, places
from roadcounts.plans import network, network_sql
from roadcounts.schemas import CAM_COUNTS_SCHEMA, RAW_DATA_SCHEMA
from tests.conftest import assert_same_rows


@pytest.mark.parametrize(
    "query", ["crossing_conflicts", "directional_split", "signal_candidates", "build_sensor_graph", "survey_annual_traffic"]
)
def test_matches_reference_sql(spark, sf001, query):
    assert_same_rows(getattr(network, query)(spark, sf001), sf001, getattr(network_sql, query.upper()))


def metres(a, b) -> float:
    lat_a, lng_a, lat_b, lng_b = map(math.radians, (*a, *b))
    part = math.sin((lat_b - lat_a) / 2) ** 2 + math.cos(lat_a) * math.cos(lat_b) * math.sin((lng_b - lng_a) / 2) ** 2
    return 2 * 6_371_008.8 * math.asin(math.sqrt(min(1.0, part)))


def scattered(seed: int, n: int) -> dict[int, tuple[float, float]]:
    """Places in a town, some at one position, and a few at a pole and on both sides of the date line."""
    rng = random.Random(seed)
    found = {i: (44 + rng.random() / 10, -78 + rng.random() / 10) for i in range(n)}
    found |= {i: found[i // 2] for i in range(0, n, 9)}
    return found | {n: (89.999, 0.0), n + 1: (89.999, 180.0), n + 2: (0.0, 179.9999), n + 3: (0.0, -179.9999)}


def frame(spark, where):
    return spark.createDataFrame([(i, *p) for i, p in where.items()], "id LONG, lat DOUBLE, lng DOUBLE")


def test_pairs_within_a_distance_match_all_pairs(spark):
    where = scattered(1, 200)
    df = frame(spark, where)
    for reach in (300.0, 1000.0):
        got = {(r.id, r.near_id) for r in places.pairs_within(df, df, reach).collect()}
        assert got == {(a, b) for a in where for b in where if metres(where[a], where[b]) <= reach}


def test_nearest_places_match_all_pairs(spark):
    for where, k in ((scattered(2, 150), 4), (scattered(3, 1), 4), ({5: (1.0, 2.0)}, 4)):
        want = {
            (a, b)
            for a in where
            for _, b in sorted((round(metres(where[a], where[b]), 6), b) for b in where if b != a)[:k]
        }
        got = places.nearest(frame(spark, where), k)
        assert {(r.id, r.near_id) for r in got.collect()} == want
        assert "Cartesian" not in got._jdf.queryExecution().executedPlan().toString()


def test_cover_matches_one_site_at_a_time(spark):
    rng, where = random.Random(5), scattered(4, 200)
    demand = {i: rng.choice([0, 5, 5, 10, 10, 20]) for i in where}  # many ties
    reach = [(a, b, demand[b]) for a in where for b in where if metres(where[a], where[b]) <= 1000]
    want, covered = [], set()
    while len(want) < 60:
        gains = {a: 0 for a in where}
        for a, b, d in reach:
            gains[a] += 0 if b in covered else d
        site = min(gains, key=lambda a: (-gains[a], a))
        if not gains[site]:
            break
        covered |= {b for a, b, _ in reach if a == site}
        want.append((len(want) + 1, site, gains[site], sum(demand[b] for b in covered)))
    df = spark.createDataFrame(reach, "site LONG, place LONG, demand LONG")
    for most in (7, 60):
        assert [tuple(r) for r in places.best_cover(df, most).orderBy("pick").collect()] == want[:most]
    assert places.best_cover(df.where("demand = 0"), 5).count() == 0


def test_sensors_cover_the_demand_around_them(spark, sf001):
    rows = network.sensor_placement(spark, sf001).collect()
    assert [r.pick for r in rows] == list(range(1, len(rows) + 1)) and rows
    assert all(a.added >= b.added and b.covered == a.covered + b.added for a, b in zip(rows, rows[1:]))


def test_stand_ins_match_one_pair_at_a_time(spark):
    rng = random.Random(6)
    pairs = {(a, b): round(rng.choice([0.2, 0.5, 0.9]), 6) for a in range(40) for b in rng.sample(range(40), 4) if a != b}
    want, movable, standing = [], set(), set()
    for (dst, src), correlation in sorted(pairs.items(), key=lambda p: (-p[1], str(p[0][0]), str(p[0][1]))):
        if dst not in movable | standing and src not in movable:
            movable.add(dst)
            standing.add(src)
            want.append((len(want) + 1, str(dst), str(src), 30, correlation))
    rows = [(str(dst), str(src), 30, c) for (dst, src), c in pairs.items()]
    df = spark.createDataFrame(rows, "dst STRING, src STRING, days LONG, correlation DOUBLE")
    assert [tuple(r) for r in graph.stand_ins(df).orderBy("rank").collect()] == want


def test_weekly_changes_that_agree_correlate(spark):
    start, rng, rows = date(2021, 1, 1), random.Random(7), []
    for i in range(60):
        n = rng.randint(0, 1000)
        rows += [(cam, 1.0, 2.0, "R", start + timedelta(i), v) for cam, v in (("a", n), ("b", 2 * n), ("c", -n))]
    counts = spark.createDataFrame(rows, CAM_COUNTS_SCHEMA)
    edges = spark.createDataFrame([("b", "a"), ("c", "a")], "src STRING, dst STRING")
    assert [tuple(r) for r in graph.change_correlation(edges, counts).collect()] == [("a", "b", 53, 1.0)]


def test_crossing_conflicts_of_one_intersection(spark):
    """Two usable intervals for the north crossing, one of them stored twice, and one without a count."""
    def row(key, peds, left, right):
        given = {"_id": key, "location_id": 7, "nx_peds": peds, "eb_cars_l": left, "wb_bus_r": right}
        return tuple(given.get(f.name, 0 if f.name[2:3] == "_" and f.name != "px" and f.dataType.typeName() == "long" else None) for f in RAW_DATA_SCHEMA)

    rows = [row(1, 10, 3, 1), row(1, 10, 3, 1), row(2, 5, 0, 2), row(3, 9, None, 4)]
    found = movements.crossing_conflicts(spark.createDataFrame(rows, RAW_DATA_SCHEMA)).where("crossing = 'nx'").collect()
    assert [tuple(r) for r in found] == [(7, "nx", 2, 15, 6, 25.0)]
