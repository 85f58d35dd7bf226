"""Keyed updates of a table: set values on matching rows, insert nothing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadcounts.functions.checks import fail_if


def update_by_key(
    table: DataFrame,
    updates: DataFrame,
    keys: Sequence[str] = ("cam_id", "count_date"),
    value: str = "count_num",
) -> DataFrame:
    """``table`` with ``value`` replaced on every row whose keys equal an update's.

    Rows without a matching update are unchanged, and an update that matches
    no row adds nothing: this is a left join from the table side against at
    most one update per key.  Updates are aggregated by key first, and a key
    that occurs more than once among the updates fails the job inside the
    same plan; a NULL key never matches.  The row count is preserved.
    """
    keys = list(keys)
    per_key = updates.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"), F.max(value).alias("_new"))
    checked = per_key.select(
        *keys,
        fail_if(F.col("_n") > 1, "an update key occurs more than once", F.col("_new")).alias("_new"),
        F.lit(True).alias("_matched"),
    )
    joined = table.join(checked, keys, "left")
    cols = [
        F.when(F.col("_matched"), F.col("_new")).otherwise(F.col(value)).cast(table.schema[value].dataType).alias(value)
        if c == value
        else F.col(f"`{c}`")
        for c in table.columns
    ]
    return joined.select(*cols)
