"""Gap filling of daily camera counts from calendar donors."""

from __future__ import annotations

from datetime import date, timedelta

import pytest
from pyspark.errors import PySparkException
from py4j.protocol import Py4JJavaError

from roadcounts.operators import impute
from roadcounts.schemas import CAM_COUNTS_SCHEMA
from tests.conftest import assert_same_rows
from roadcounts.plans import cameras, cameras_sql


def d(text):
    return date.fromisoformat(text)


def cams(spark, rows):
    """Camera rows from ``(cam_id, day, count)``."""
    return spark.createDataFrame(
        [(cam, 43.0, -79.0, "MAIN ST", d(day), n) for cam, day, n in rows], CAM_COUNTS_SCHEMA
    )


# Each case is its own camera: the target day has a NULL count, the other
# rows are donors.  Expected (count, fill_rule) of the target.
CASES = {
    "next year first": ("2021-06-15", [("2022-06-15", 10), ("2020-06-15", 20)], (10, 1)),
    "null donor skipped": ("2021-06-15", [("2022-06-15", None), ("2020-06-15", 20), ("2021-06-22", 30)], (20, 2)),
    "next week first": ("2021-06-15", [("2021-06-22", 30), ("2021-06-08", 40)], (30, 3)),
    "week beats day": ("2021-06-15", [("2021-06-08", 40), ("2021-06-16", 50)], (40, 4)),
    "zero donates": ("2021-06-15", [("2021-06-16", 0), ("2021-06-14", 9)], (0, 5)),
    "nearest day wins": ("2021-06-15", [("2021-06-14", 60), ("2021-06-17", 70)], (60, 6)),
    "last rule": ("2021-06-15", [("2021-06-10", 75)], (75, 14)),
    "six days is not tried": ("2021-06-15", [("2021-06-21", 80), ("2021-06-09", 81)], (None, None)),
    "no chaining": ("2021-06-15", [("2021-06-20", None), ("2021-06-25", 90)], (None, None)),
    "leap-day target": ("2020-02-29", [("2021-02-28", 1), ("2020-03-07", 2)], (2, 3)),
    "leap day is no year donor": ("2021-02-28", [("2020-02-29", 5)], (None, None)),
}


@pytest.fixture(scope="module")
def filled(spark):
    rows = []
    for name, (target, donors, _) in CASES.items():
        rows.append((name, target, None))
        rows.extend((name, day, n) for day, n in donors)
    out = impute.fill_gaps(cams(spark, rows)).collect()
    return {(r["cam_id"], r["count_date"]): (r["count_num"], r["fill_rule"]) for r in out}


@pytest.mark.parametrize("name", list(CASES))
def test_hand_worked_case(filled, name):
    target, donors, expected = CASES[name]
    assert filled[(name, d(target))] == expected
    for day, n in donors:
        if n is not None:
            assert filled[(name, d(day))] == (n, 0)


def test_observed_values_and_keys_are_kept(filled):
    assert len(filled) == sum(1 + len(v[1]) for v in CASES.values())


def test_repeated_camera_day_fails(spark):
    df = cams(spark, [("a", "2021-01-01", 1), ("a", "2021-01-01", 2), ("a", "2021-01-02", None)])
    with pytest.raises((PySparkException, Py4JJavaError), match="occurs more than once"):
        impute.fill_gaps(df).collect()


def test_null_camera_rows_pass_through(spark):
    df = cams(spark, [(None, "2021-01-01", 5), (None, "2021-01-02", None), ("b", "2021-01-02", 3)])
    out = {(r["cam_id"], r["count_date"]): (r["count_num"], r["fill_rule"]) for r in impute.fill_gaps(df).collect()}
    assert out[(None, d("2021-01-02"))] == (None, None)
    assert out[(None, d("2021-01-01"))] == (5, 0)
    # Repeated NULL-camera days are not a key violation.
    dup = cams(spark, [(None, "2021-01-01", None), (None, "2021-01-01", None)])
    assert impute.fill_gaps(dup).count() == 2


def test_past_only_rules(spark):
    df = cams(spark, [("c", "2021-06-15", None), ("c", "2021-06-16", 7), ("c", "2021-06-13", 4)])
    out = {r["count_date"]: (r["count_num"], r["fill_rule"]) for r in impute.fill_gaps(df, impute.PAST_RULES).collect()}
    assert out[d("2021-06-15")] == (4, 8)


def _same_day(day: date, years: int):
    try:
        return day.replace(year=day.year + years)
    except ValueError:
        return None


def brute_fill(rows, rules=impute.ALL_RULES):
    """One pass of the calendar rules, written as direct lookups."""
    values = {(c, day): n for c, day, n in rows if c is not None}
    out = []
    for c, day, n in rows:
        if n is not None:
            out.append((c, day, n, 0))
            continue
        found = (None, None)
        if c is not None:
            for r in rules:
                unit, k = impute.FILL_RULES[r]
                other = _same_day(day, k) if unit == "years" else day + timedelta(days=k)
                if other is not None and values.get((c, other)) is not None:
                    found = (values[(c, other)], r)
                    break
        out.append((c, day, found[0], found[1]))
    return out


def brute_fixpoint(rows):
    current = [(c, day, n, 0 if n is not None else None, 0 if n is not None else None) for c, day, n in rows]
    pass_no = 0
    while True:
        pass_no += 1
        step = brute_fill([(c, day, n) for c, day, n, _, _ in current])
        changed = False
        nxt = []
        for (c, day, n, rule, p), (_, _, n2, rule2) in zip(current, step):
            if n is None and n2 is not None:
                nxt.append((c, day, n2, rule2, pass_no))
                changed = True
            else:
                nxt.append((c, day, n, rule, p))
        current = nxt
        if not changed:
            return current


def random_rows(seed: int, cameras=3, days=900, outage=None):
    """Made-up camera rows: random counts, zeros, NULLs and absent days."""
    import random

    rng = random.Random(seed)
    start = d("2019-06-01")
    rows = []
    for cam in [f"c{i}" for i in range(cameras)] + [None]:
        for i in range(days):
            if rng.random() < 0.1:
                continue  # an absent day
            n = None if rng.random() < 0.35 else rng.choice([0, rng.randint(1, 500)])
            if outage and outage[0] <= i < outage[1]:
                n = None
            rows.append((cam, start + timedelta(days=i), n))
    return rows


def test_one_pass_matches_brute_force(spark):
    rows = random_rows(3)
    df = spark.createDataFrame([(c, 1.0, 2.0, "R", day, n) for c, day, n in rows], CAM_COUNTS_SCHEMA)
    got = {(r["cam_id"], r["count_date"], r["count_num"], r["fill_rule"]) for r in impute.fill_gaps(df).collect()}
    assert got == set(brute_fill(rows))


def test_fixpoint_matches_brute_force(spark):
    rows = random_rows(7, cameras=2, days=120, outage=(40, 75))
    df = spark.createDataFrame([(c, 1.0, 2.0, "R", day, n) for c, day, n in rows], CAM_COUNTS_SCHEMA)
    out = impute.fill_to_fixpoint(df).collect()
    got = {(r["cam_id"], r["count_date"], r["count_num"], r["fill_rule"], r["fill_pass"]) for r in out}
    assert got == set(brute_fixpoint(rows))
    assert max(r["fill_pass"] or 0 for r in out) >= 2


def test_outage_runs(spark):
    rows = [
        ("o", "2021-01-01", None),
        ("o", "2021-01-02", 5),
        ("o", "2021-01-05", 5),
        ("o", "2021-01-06", None),
        ("o", "2021-01-08", None),
        ("p", "2021-01-01", 1),
    ]
    got = {tuple(r) for r in impute.outage_runs(cams(spark, rows)).collect()}
    assert got == {
        ("o", d("2021-01-01"), d("2021-01-01"), 1, 1, 0),
        ("o", d("2021-01-03"), d("2021-01-04"), 2, 0, 2),
        ("o", d("2021-01-06"), d("2021-01-08"), 3, 2, 1),
    }


def test_shift_year_dates(spark):
    df = cams(spark, [("a", "2020-02-29", 1), ("a", "2021-02-28", 1)])
    got = {tuple(r) for r in impute.shift_year_dates(df).collect()}
    assert got == {(d("2020-02-29"), None, None), (d("2021-02-28"), d("2022-02-28"), d("2020-02-28"))}


@pytest.mark.parametrize(
    "query, sql",
    [
        ("filled_counts", "FILL_CAMERA_GAPS"),
        ("fill_gaps_past_only", "FILL_GAPS_PAST_ONLY"),
        ("gap_summary", "GAP_SUMMARY"),
        ("gap_summary_by_camera", "GAP_SUMMARY_BY_CAMERA"),
        ("fill_rule_counts", "FILL_RULE_COUNTS"),
        ("year_offset_donor", "YEAR_OFFSET_DONOR"),
        ("week_offset_donor", "WEEK_OFFSET_DONOR"),
        ("near_day_donor", "NEAR_DAY_DONOR"),
        ("camera_outage_runs", "CAMERA_OUTAGE_RUNS"),
    ],
)
def test_matches_reference_sql(spark, sf001, query, sql):
    assert_same_rows(getattr(cameras, query)(spark, sf001), sf001, getattr(cameras_sql, sql))


def test_one_shuffle_for_all_donors(spark, sf001):
    df = spark.read.parquet(f"{sf001}/cam_counts.parquet")
    plan = impute.fill_gaps(df)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1
    assert plan.count("Window [") == 1
    assert "Python" not in plan


def test_incremental_fill_equals_a_full_fill(spark):
    from roadcounts.plans import cameras as camera_plans
    from roadcounts.session import new_work_dir
    from roadcounts.sources.store import TableStore

    rows = random_rows(11, cameras=2, days=500)
    df = spark.createDataFrame([(c, 1.0, 2.0, "R", day, n) for c, day, n in rows], CAM_COUNTS_SCHEMA)
    cut = d("2020-03-01")
    store = TableStore(spark, new_work_dir(spark, "incremental-test"))
    camera_plans.fill_incremental(store, df.where(df.count_date < cut), "one")
    # The second batch holds only camera c0's later days; c1 must be carried over.
    later = df.where((df.count_date >= cut) & (df.cam_id == "c0"))
    got = camera_plans.fill_incremental(store, later, "two")
    camera_plans.fill_incremental(store, later, "two")
    expected = impute.fill_gaps(df.where((df.count_date < cut) | (df.cam_id == "c0")))
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, expected.collect()), key=str)
    assert camera_plans.filled_so_far(store).count() == expected.count()
