"""Spans found in texts: their Spark type, and columns that count, list and digest them."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

SPANS = "array<struct<kind:string,start:int,end:int,score:double>>"

Span = tuple[str, int, int, float]


def spans_column(find: Callable[[str], list[Span]], text: Column) -> Column:
    """The spans that ``find`` returns for each whole text; a null text has none.

    Positions are code points, the end exclusive.
    """

    @F.pandas_udf(SPANS)
    def found(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        names = ("kind", "start", "end", "score")
        for texts in batches:
            yield pd.Series([[dict(zip(names, s)) for s in find(x)] if x else [] for x in texts], dtype=object)

    return found(text)


def of_kinds(spans: Column, kinds: tuple[str, ...]) -> Column:
    return F.filter(spans, lambda s: s["kind"].isin(*kinds))


def count_kind(spans: Column, kind: str) -> Column:
    return F.size(of_kinds(spans, (kind,))).cast("long")


def listed(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined in the order given."""
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))


def digest(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)
