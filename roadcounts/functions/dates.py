"""Calendar helpers: ISO dates, year and day shifts, wide-file day labels."""

from __future__ import annotations

import re
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

# A day column label of the wide camera file: x, four-digit year, then the
# month and the day of month, one or two digits each, joined by underscores.
DATE_LABEL_PATTERN = r"x([0-9]{4})_([0-9]{1,2})_([0-9]{1,2})"
_DATE_LABEL_RE = re.compile(DATE_LABEL_PATTERN)


def iso_date(text: Column) -> Column:
    """A ``YYYY-MM-DD`` text as a date; NULL for NULL or any other text."""
    return F.when(text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.try_to_date(text, "yyyy-MM-dd"))


def date_key(day: Column) -> Column:
    """The integer ``yyyymmdd`` of a date, ordered like the date."""
    return F.year(day) * 10000 + F.month(day) * 100 + F.dayofmonth(day)


def shift_years(day: Column, years: int) -> Column:
    """The same month and day ``years`` later (or earlier when negative).

    29 February has no counterpart in another year and gives NULL instead of
    being clamped to the 28th.  Every other month and day exists in every
    year, so a shift by whole months keeps it unchanged.
    """
    is_leap_day = (F.month(day) == 2) & (F.dayofmonth(day) == 29)
    return F.when(~is_leap_day, F.add_months(day, 12 * years))


def shift_days(day: Column, days: int) -> Column:
    """The date ``days`` calendar days later (earlier when negative)."""
    return F.date_add(day, days)


def parse_label(label: str) -> date:
    """The date a wide-file day label names; ``ValueError`` for any other label."""
    match = _DATE_LABEL_RE.fullmatch(label)
    if not match:
        raise ValueError(f"column {label!r} is not a day label of the form xYYYY_MM_DD")
    year, month, day = (int(g) for g in match.groups())
    try:
        return date(year, month, day)
    except ValueError as exc:
        raise ValueError(f"column {label!r} names no calendar date") from exc


def parse_date_label(label: Column) -> Column:
    """Column form of :func:`parse_label`: the named date, failing the task on
    a label that is not a valid day label."""
    whole = rf"^{DATE_LABEL_PATTERN}\z"
    parts = [F.regexp_extract(label, whole, i) for i in (1, 2, 3)]
    well_formed = label.rlike(whole)
    iso = F.concat_ws("-", parts[0], F.lpad(parts[1], 2, "0"), F.lpad(parts[2], 2, "0"))
    parsed = F.try_to_date(iso, "yyyy-MM-dd")
    return F.when(well_formed & parsed.isNotNull(), parsed).otherwise(
        F.raise_error(F.concat(F.lit("not a day label: "), F.coalesce(label, F.lit("NULL"))))
    )


def format_date_label(day: Column) -> Column:
    """A date as a wide-file label, ``x2022_02_03``."""
    return F.date_format(day, "'x'yyyy_MM_dd")
