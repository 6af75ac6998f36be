"""Shared fixtures: one local Spark session, DuckDB over the same extracts, and a result
comparison that treats rows as a multiset."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal
from pathlib import Path

import pytest

from carepulse.session import local_session
from carepulse.sources.extracts import EXTRACT_NAMES


def data_root() -> Path:
    """Folder holding sf0.001, sf0.01 and sf0.1, taken from TEST_DATA_DIR."""
    value = os.environ.get("TEST_DATA_DIR")
    if not value:
        pytest.fail("TEST_DATA_DIR must name the folder holding the sf0.001, sf0.01 and sf0.1 extracts")
    return Path(value)


@pytest.fixture(scope="session")
def spark():
    session = local_session("carepulse-tests", cores="4", shuffle_partitions=8)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return str(data_root() / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return str(data_root() / "sf0.01")


def duckdb_rows(source: str, sql: str) -> tuple[list[str], list[tuple]]:
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in EXTRACT_NAMES:
        path = Path(source) / f"{name}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return ("nan",)
        return round(value, 9)
    if isinstance(value, Decimal):
        return Decimal(value).normalize() if value == value else value
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value


def _key(row):
    return tuple((v is None, "" if v is None else str(type(v)), "" if v is None else v) for v in row)


def normalised(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in row) for row in rows]
    return sorted(out, key=_key)


def assert_same_rows(spark_df, source: str, sql: str, ordered: bool = False) -> None:
    """The Spark result equals the SQL result as a multiset (or as a list when ordered)."""
    rows = [tuple(r) for r in spark_df.collect()]
    cols, expected = duckdb_rows(source, sql)
    assert spark_df.columns == cols, (spark_df.columns, cols)
    if ordered:
        assert [tuple(_norm(v) for v in r) for r in rows] == [tuple(_norm(v) for v in r) for r in expected]
    else:
        got, want = normalised(rows), normalised(expected)
        assert len(got) == len(want), (len(got), len(want))
        for g, w in zip(got, want):
            assert g == w, (g, w)
