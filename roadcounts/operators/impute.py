"""Filling missing daily camera counts from calendar donors.

A missing count takes the count of the same camera on another day, tried in
a fixed priority order of calendar offsets::

    rule  1: same month and day next year     rule  2: same, last year
    rule  3: +7 days   rule  4: -7 days
    rule  5: +1 day    rule  6: -1 day     rule  7: +2   rule  8: -2
    rule  9: +3        rule 10: -3         rule 11: +4   rule 12: -4
    rule 13: +5        rule 14: -5

Every donor is looked up in one pass: the table is shuffled once by camera,
sorted once by day number, and each offset is a ``rangeBetween(k, k)`` frame
of the same window, which holds exactly the row of that day if it exists.  A
year shift is 365 or 366 days depending on the date, so the year rules read
both frames and keep the one whose length matches; 29 February has no year
counterpart and is no one's.  Offsets are calendar days, never row
positions, so absent days are handled correctly.

Each window partition is one camera, which holds at most one row per day;
its size is bounded by the calendar, not by the data volume.  Rows whose
camera id is NULL never receive or give a donor; they are spread over many
partitions by a hash salt instead of being collected into one.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadcounts.functions.dates import shift_years
from roadcounts.session import shared_dir

# Rule number -> (unit, offset) in priority order; the values are the
# calendar offsets listed in the module docstring.
FILL_RULES = {
    1: ("years", 1),
    2: ("years", -1),
    3: ("days", 7),
    4: ("days", -7),
    5: ("days", 1),
    6: ("days", -1),
    7: ("days", 2),
    8: ("days", -2),
    9: ("days", 3),
    10: ("days", -3),
    11: ("days", 4),
    12: ("days", -4),
    13: ("days", 5),
    14: ("days", -5),
}
ALL_RULES = tuple(FILL_RULES)
# Rules that only look back in time, for backtests that must not see the future.
PAST_RULES = tuple(r for r in ALL_RULES if FILL_RULES[r][1] < 0)
# The nearest-day search order of rules 5-14.
NEAR_DAY_OFFSETS = (1, -1, 2, -2, 3, -3, 4, -4, 5, -5)

DUPLICATE_MESSAGE = "a (cam_id, count_date) occurs more than once"


def _camera_window(key: str, salt: str):
    return Window.partitionBy(key, salt).orderBy(F.col("_day"))


def _prepare(df: DataFrame, key: str, day: str) -> DataFrame:
    # The salt is 0 for every row of a known camera, so each camera stays in
    # one partition; rows without a camera are spread by a hash of the row.
    salt = F.when(F.col(key).isNull(), F.xxhash64(*[F.col(f"`{c}`") for c in df.columns])).otherwise(F.lit(0))
    return df.withColumn("_day", F.unix_date(F.col(day))).withColumn("_salt", salt)


def _day_frame(value: str, w, offset: int) -> Column:
    return F.max(F.col(value)).over(w.rangeBetween(offset, offset))


def _year_donor(value: str, day: str, w, years: int) -> Column:
    """The value of the same month and day ``years`` away, or NULL."""
    span = F.datediff(shift_years(F.col(day), years), F.col(day))
    lo, hi = sorted((365 * years, 366 * years))
    out = None
    for offset in range(lo, hi + 1):
        frame = _day_frame(value, w, offset)
        out = F.when(span == offset, frame) if out is None else out.when(span == offset, frame)
    return out


def donor_column(rule: int, value: str, day: str, w) -> Column:
    unit, n = FILL_RULES[rule]
    return _year_donor(value, day, w, n) if unit == "years" else _day_frame(value, w, n)


def _checked(key: str, w) -> Column:
    """True for rows of a known camera; fails the task on a repeated day."""
    repeated = F.count(F.lit(1)).over(w.rangeBetween(0, 0)) > 1
    known = F.col(key).isNotNull()
    return F.when(known & repeated, F.raise_error(F.lit(DUPLICATE_MESSAGE))).otherwise(known)


def with_donors(
    df: DataFrame,
    donors: dict[str, Column | int | tuple[str, int]],
    key: str = "cam_id",
    day: str = "count_date",
    value: str = "count_num",
) -> DataFrame:
    """``df`` plus one column per donor, evaluated in a single window pass.

    ``donors`` maps an output name to a fill rule number or to a
    ``("days" | "years", n)`` offset.  Donor values are NULL for rows of a
    NULL camera.  A repeated ``(key, day)`` among known cameras fails.
    """
    prepared = _prepare(df, key, day)
    w = _camera_window(key, "_salt")
    cols = [F.col(f"`{c}`") for c in df.columns]
    known = _checked(key, w).alias("_known")
    extra = []
    for name, spec in donors.items():
        if isinstance(spec, int):
            expr = donor_column(spec, value, day, w)
        else:
            unit, n = spec
            expr = _year_donor(value, day, w, n) if unit == "years" else _day_frame(value, w, n)
        extra.append(expr.alias(name))
    out = prepared.select(*cols, known, *extra)
    return out.select(
        *cols, *[F.when(F.col("_known"), F.col(name)).alias(name) for name in donors]
    )


def fill_gaps(
    df: DataFrame,
    rules=ALL_RULES,
    key: str = "cam_id",
    day: str = "count_date",
    value: str = "count_num",
) -> DataFrame:
    """Fill NULL ``value`` from the first rule in ``rules`` whose donor has a count.

    Observed values are kept with ``fill_rule`` 0; a filled value carries the
    rule number; a value with no donor, or on a row without a camera, stays
    NULL with a NULL ``fill_rule``.  Donors are the input values only, so a
    value filled here never donates.  No row is added or removed.
    """
    rules = tuple(rules)
    donors = {f"_d{r}": r for r in rules}
    with_d = with_donors(df, donors, key, day, value)
    filled = F.coalesce(F.col(value), *[F.col(f"_d{r}") for r in rules])
    rule = F.when(F.col(value).isNotNull(), F.lit(0))
    for r in rules:
        rule = rule.when(F.col(f"_d{r}").isNotNull(), F.lit(r))
    cols = [filled.alias(value) if c == value else F.col(f"`{c}`") for c in df.columns]
    return with_d.select(*cols, rule.cast("int").alias("fill_rule"))


def fill_to_fixpoint(df: DataFrame, rules=ALL_RULES, key: str = "cam_id") -> DataFrame:
    """Repeat :func:`fill_gaps`, letting filled values donate, until a pass
    fills nothing.

    Adds ``fill_pass``: 0 for observed counts, the pass that filled a count,
    NULL if never filled.  A camera can only change in a pass if it gained a
    value in the previous one and still has a gap, so each pass after the
    first reads, fills and writes those cameras only; the others stay where
    their last pass wrote them.  Each pass is cut from the lineage of the
    previous ones with a reliable checkpoint in the shared checkpoint folder,
    so the plan stays small and a lost executor recomputes one pass only.
    """
    shared_dir(df.sparkSession)
    current = fill_gaps(df, rules).withColumn(
        "fill_pass", F.when(F.col("fill_rule") == 0, 0).when(F.col("fill_rule") > 0, 1).cast("int")
    )
    current = current.checkpoint(eager=True)
    settled, pass_no = [], 1
    while True:
        # The moving set is checkpointed so that one aggregation serves both
        # the stop test and the pass.
        moving = _moving_cameras(current, key, pass_no).checkpoint(eager=True)
        if moving.isEmpty():
            return reduce(DataFrame.unionByName, settled, current)
        pass_no += 1
        settled.append(current.join(moving, key, "left_anti").select(current.columns))
        current = _next_pass(current.join(moving, key, "left_semi"), rules, pass_no)


def _moving_cameras(current: DataFrame, key: str, pass_no: int) -> DataFrame:
    """Cameras that gained a value in pass ``pass_no`` and still have a gap."""
    flags = current.where(F.col(key).isNotNull()).groupBy(key).agg(
        F.max((F.col("fill_pass") == pass_no).cast("int")).alias("gained"),
        F.max(F.col("fill_rule").isNull().cast("int")).alias("open"),
    )
    return flags.where((F.col("gained") == 1) & (F.col("open") == 1)).select(key)


def _next_pass(active: DataFrame, rules, pass_no: int) -> DataFrame:
    """One more pass over cameras that may still change: rows still NULL take
    a donor from any non-NULL count of the previous pass; other rows stay."""
    cols = [c for c in active.columns if c not in ("fill_rule", "fill_pass")]
    refilled = fill_gaps(
        active.select(*cols, F.col("fill_rule").alias("_prev_rule"), F.col("fill_pass").alias("_prev_pass")), rules
    )
    newly = F.col("_prev_rule").isNull() & (F.col("fill_rule") > 0)
    out = refilled.select(
        *[F.col(f"`{c}`") for c in cols],
        F.when(newly, F.col("fill_rule")).otherwise(F.col("_prev_rule")).cast("int").alias("fill_rule"),
        F.when(newly, F.lit(pass_no)).otherwise(F.col("_prev_pass")).cast("int").alias("fill_pass"),
    )
    return out.checkpoint(eager=True)


def gap_summary(filled: DataFrame) -> DataFrame:
    """``(rows, missing, filled, unresolved)`` over a gap-filled table."""
    missing = F.col("fill_rule").isNull() | (F.col("fill_rule") > 0)
    resolved = F.col("fill_rule").between(1, 14)
    out = filled.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(missing).alias("missing"),
        F.count_if(resolved).alias("filled"),
    )
    return out.select("rows", "missing", "filled", (F.col("missing") - F.col("filled")).alias("unresolved"))


def gap_summary_by_camera(filled: DataFrame, key: str = "cam_id") -> DataFrame:
    """Per known camera: rows, missing, filled and unresolved counts."""
    missing = F.col("fill_rule").isNull() | (F.col("fill_rule") > 0)
    resolved = F.col("fill_rule").between(1, 14)
    out = (
        filled.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("rows"), F.count_if(missing).alias("missing"), F.count_if(resolved).alias("filled"))
    )
    return out.select(key, "rows", "missing", "filled", (F.col("missing") - F.col("filled")).alias("unresolved"))


def fill_rule_counts(filled: DataFrame) -> DataFrame:
    """How many rows each ``fill_rule`` value (NULL and 0 included) has."""
    return filled.groupBy("fill_rule").agg(F.count(F.lit(1)).alias("n"))


def year_offset_donors(df: DataFrame) -> DataFrame:
    """``(cam_id, count_date, next_year, last_year)`` for every known camera-day."""
    out = with_donors(df, {"next_year": ("years", 1), "last_year": ("years", -1)})
    return out.where(F.col("cam_id").isNotNull()).select("cam_id", "count_date", "next_year", "last_year")


def week_offset_donors(df: DataFrame) -> DataFrame:
    """``(cam_id, count_date, next_week, last_week)`` for every known camera-day."""
    out = with_donors(df, {"next_week": ("days", 7), "last_week": ("days", -7)})
    return out.where(F.col("cam_id").isNotNull()).select("cam_id", "count_date", "next_week", "last_week")


def near_day_donors(df: DataFrame) -> DataFrame:
    """The nearest other day within five days that has a count, the later
    day winning a tie: ``(cam_id, count_date, near_offset, near_count)``."""
    names = {f"_o{i}": ("days", k) for i, k in enumerate(NEAR_DAY_OFFSETS)}
    out = with_donors(df, names)
    offset = None
    for i, k in enumerate(NEAR_DAY_OFFSETS):
        c = F.col(f"_o{i}").isNotNull()
        offset = F.when(c, F.lit(k)) if offset is None else offset.when(c, F.lit(k))
    count = F.coalesce(*[F.col(f"_o{i}") for i in range(len(NEAR_DAY_OFFSETS))])
    return out.where(F.col("cam_id").isNotNull()).select(
        "cam_id", "count_date", offset.cast("int").alias("near_offset"), count.alias("near_count")
    )


def shift_year_dates(df: DataFrame, day: str = "count_date") -> DataFrame:
    """Every distinct date with the same month and day a year later and earlier."""
    days = df.select(day).distinct()
    return days.select(
        day, shift_years(F.col(day), 1).alias("next_year"), shift_years(F.col(day), -1).alias("last_year")
    )


def missing_rows(df: DataFrame, value: str = "count_num") -> DataFrame:
    """Rows whose ``value`` is NULL, unchanged."""
    return df.where(F.col(value).isNull())


def point_lookup(df: DataFrame, cam_id: str, day, key: str = "cam_id", date_col: str = "count_date") -> DataFrame:
    """The stored count of one camera on one date (exact text match)."""
    return df.where((F.col(key) == F.lit(cam_id)) & (F.col(date_col) == F.lit(day))).select(key, date_col, "count_num")


def outage_runs(df: DataFrame, key: str = "cam_id", day: str = "count_date", value: str = "count_num") -> DataFrame:
    """Each maximal run of consecutive days without a count, per camera.

    The span of a camera runs from its first to its last row.  A day is
    missing when no row of that day has a count.  Output ``(cam_id,
    run_start, run_end, days, null_rows, absent_days)``: ``null_rows`` are
    days of the run that have a row with a NULL count, ``absent_days`` days
    with no row at all.  One shuffle by camera; the per-day table and the
    window and the grouping of runs all reuse it.
    """
    per_day = (
        df.where(F.col(key).isNotNull())
        .repartition(key)
        .groupBy(key, day)
        .agg(F.max(F.col(value).isNotNull().cast("int")).alias("has_value"))
    )
    w = Window.partitionBy(key).orderBy(day)
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    # A frame that only grows costs one step a day; one that shrinks is computed anew for every day.
    later = Window.partitionBy(key).orderBy(F.desc(day)).rowsBetween(Window.unboundedPreceding, -1)
    value_day = F.when(F.col("has_value") == 1, F.col(day))
    marked = per_day.select(
        key,
        day,
        "has_value",
        F.min(day).over(whole).alias("span_start"),
        F.max(day).over(whole).alias("span_end"),
        F.max(value_day).over(w.rowsBetween(Window.unboundedPreceding, -1)).alias("prev_value"),
        F.min(value_day).over(later).alias("next_value"),
    )
    # Every run is named by the day after the last counted day before it (or
    # the span start) and the day before the next counted day (or the span
    # end).  Each day with only NULL counts names its run once; each counted
    # day followed by a gap names the run after it with no NULL day; the
    # sum over both gives the run's NULL days.  One window pass, no join.
    is_gap_start = (F.col("has_value") == 1) & (F.datediff("next_value", day) > 1)
    named = marked.select(
        key,
        F.when(F.col("has_value") == 0, F.coalesce(F.date_add("prev_value", 1), F.col("span_start")))
        .when(is_gap_start, F.date_add(day, 1))
        .alias("run_start"),
        F.when(F.col("has_value") == 0, F.coalesce(F.date_sub("next_value", 1), F.col("span_end")))
        .when(is_gap_start, F.date_sub("next_value", 1))
        .alias("run_end"),
        (F.col("has_value") == 0).cast("long").alias("null_day"),
    )
    runs = (
        named.where(F.col("run_start").isNotNull())
        .groupBy(key, "run_start", "run_end")
        .agg(F.sum("null_day").alias("null_rows"))
    )
    days = (F.datediff("run_end", "run_start") + 1).cast("int")
    return runs.select(
        key,
        "run_start",
        "run_end",
        days.alias("days"),
        F.col("null_rows").cast("int").alias("null_rows"),
        (days - F.col("null_rows")).cast("int").alias("absent_days"),
    )
