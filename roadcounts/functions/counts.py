"""Per-row vehicle totals."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from roadcounts.schemas import VEHICLE_COLUMNS


def vehicle_total(columns=VEHICLE_COLUMNS) -> Column:
    """Sum of the vehicle movement columns of one row.

    The columns are added with ``+``, so a single NULL makes the whole row's
    total NULL; pedestrian, bike and other crossings are not vehicles.
    """
    return reduce(operator.add, [F.col(c) for c in columns])
