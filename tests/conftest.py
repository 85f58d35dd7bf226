"""Shared fixtures: one local Spark session and helpers to compare results."""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb
import pytest

from roadcounts.session import local_session, shared_dir


def _data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def data_root() -> str:
    return _data_root()


@pytest.fixture(scope="session")
def spark():
    session = local_session(cores=8, shuffle_partitions=8, app="roadcounts-tests")
    shared_dir(session)
    yield session


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


def _norm(value):
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 6)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if getattr(value, "tzinfo", None) is not None:
        return value.replace(tzinfo=None)
    return value


def rows_of(df) -> Counter:
    """The rows of a DataFrame as a multiset of normalised tuples."""
    return Counter(tuple(_norm(v) for v in row) for row in df.collect())


def sql_rows(tables_dir: str, sql: str) -> Counter:
    """The rows DuckDB returns for ``sql`` with every table of ``tables_dir``
    registered as a view under its name."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in os.listdir(tables_dir):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM '{tables_dir}/{name}'")
    return Counter(tuple(_norm(v) for v in row) for row in con.execute(sql).fetchall())


def assert_same_rows(df, tables_dir: str, sql: str) -> None:
    got, want = rows_of(df), sql_rows(tables_dir, sql)
    assert got == want, f"only in Spark: {list((got - want).items())[:3]}; only in SQL: {list((want - got).items())[:3]}"
