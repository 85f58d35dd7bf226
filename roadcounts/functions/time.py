"""Interval start times: strict ISO-8601 parsing and clock buckets.

Survey start times arrive as raw text.  A value is accepted only when it is
a date, then ``T`` or one space, then hours and minutes, optional seconds
with an optional fraction, and an optional ``+HH:MM`` / ``-HH:MM`` / ``+HH``
offset.  The offset is applied so that every time is in UTC; text without an
offset is already UTC.  Anything else, including NULL, becomes NULL.

The arithmetic is done on epoch seconds, so results do not depend on the
session time zone and stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Groups: 1 year, 2 month, 3 day, 4 hour, 5 minute, 6 second, 7 fraction,
# 8 offset sign, 9 offset hours, 10 offset minutes.  ``$`` would also match
# before a final line ending, ``\z`` matches at the very end only.
ISO_START_PATTERN = (
    r"^([0-9]{4})-([0-9]{2})-([0-9]{2})[T ]([0-9]{2}):([0-9]{2})"
    r"(?::([0-9]{2})(\.[0-9]+)?)?"
    r"(?:([+-])([0-9]{2})(?::([0-9]{2}))?)?\z"
)


def _part(text: Column, pos: int, length: int) -> Column:
    return F.substring(text, pos, length).cast("int")


def start_epoch_seconds(text: Column) -> Column:
    """Whole UTC epoch seconds of an ISO start time, or NULL if unreadable.

    The text is validated by one regular expression.  In valid text the date
    and time parts sit at fixed positions, and the offset, if any, starts at
    the first sign after the minutes; all are read with ``substring`` and
    ``locate``, so each row costs one regular-expression match.
    """
    matches = text.rlike(ISO_START_PATTERN)
    has_seconds = F.substring(text, 17, 1) == ":"
    second = F.when(has_seconds, _part(text, 18, 2)).otherwise(F.lit(0))
    sign_at = F.greatest(F.locate("+", text, 17), F.locate("-", text, 17))
    has_offset = sign_at > 0
    offset_hours = F.when(has_offset, F.substring(text, sign_at + 1, 2).cast("int")).otherwise(F.lit(0))
    offset_minutes = F.when(
        has_offset & (F.length(text) == sign_at + 5), F.substring(text, sign_at + 4, 2).cast("int")
    ).otherwise(F.lit(0))
    local = F.try_make_timestamp(
        _part(text, 1, 4), _part(text, 6, 2), _part(text, 9, 2), _part(text, 12, 2), _part(text, 15, 2), second, F.lit("UTC")
    )
    shift = offset_hours * 3600 + offset_minutes * 60
    signed = F.when(F.substring(text, sign_at, 1) == "-", -shift).otherwise(shift)
    valid = matches & (second < 60) & (offset_hours < 24) & (offset_minutes < 60)
    return F.when(valid, F.unix_seconds(local) - signed)


def parse_start_time(text: Column) -> Column:
    """The instant an ISO start time names, in UTC, to the microsecond."""
    fraction = F.rpad(F.substring(F.regexp_extract(text, r"\.([0-9]+)", 1), 1, 6), 6, "0").cast("long")
    return F.timestamp_micros(start_epoch_seconds(text) * 1_000_000 + fraction)


def time_bucket(text: Column, minutes: int = 15) -> Column:
    """Start of the ``minutes``-long clock bucket holding the start time.

    With 15 this maps minutes 0-14 to :00, 15-29 to :15, 30-44 to :30 and
    45-59 to :45 of the UTC hour, seconds zeroed.  ``minutes`` must divide
    60 (or be a whole number of hours dividing a day) so that buckets line
    up with the clock.
    """
    if minutes <= 0 or (60 % minutes != 0 and (minutes % 60 != 0 or 1440 % minutes != 0)):
        raise ValueError("bucket minutes must divide an hour or a day")
    step = minutes * 60
    epoch = start_epoch_seconds(text)
    return F.timestamp_seconds(epoch - F.pmod(epoch, F.lit(step)))


def time_parts(text: Column) -> Column:
    """``struct(hour_start, minute)`` of a start time: the UTC hour it falls
    in and its minute within that hour."""
    epoch = start_epoch_seconds(text)
    return F.struct(
        F.timestamp_seconds(epoch - F.pmod(epoch, F.lit(3600))).alias("hour_start"),
        (F.pmod(epoch, F.lit(3600)) / 60).cast("int").alias("minute"),
    )
