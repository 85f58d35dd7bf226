"""Fail-fast checks that run inside the plan, on the executors."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def fail_if(condition: Column, message: str, value: Column) -> Column:
    """``value``, or a task failure with ``message`` where ``condition`` holds.

    The check is evaluated row by row as part of the same stage that uses
    ``value``, so validating data costs no extra pass over it.
    """
    return F.when(condition, F.raise_error(F.lit(message))).otherwise(value)
