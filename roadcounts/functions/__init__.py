"""Column expressions used across the operators."""

from roadcounts.functions.checks import fail_if
from roadcounts.functions.counts import vehicle_total
from roadcounts.functions.dates import (
    date_key,
    format_date_label,
    iso_date,
    parse_date_label,
    shift_days,
    shift_years,
)
from roadcounts.functions.time import parse_start_time, start_epoch_seconds, time_bucket, time_parts

__all__ = [
    "date_key",
    "fail_if",
    "format_date_label",
    "iso_date",
    "parse_date_label",
    "parse_start_time",
    "shift_days",
    "shift_years",
    "start_epoch_seconds",
    "time_bucket",
    "time_parts",
    "vehicle_total",
]
