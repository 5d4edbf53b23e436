"""Shared fixtures: one local Spark session, the data folder and a DuckDB connection over it."""

from __future__ import annotations

import datetime
import math
import os
import tempfile

import duckdb
import pytest

from shelfscope.session import build_session

# Python workers import the library by the same path as the tests.
REPOSITORY = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
os.environ["PYTHONPATH"] = os.pathsep.join([REPOSITORY, *filter(None, [os.environ.get("PYTHONPATH")])])

TABLES = [
    "survey_export", "outlet_survey", "gazetteer", "brands", "users", "outlets", "outlet_brands",
    "user_interactions", "favourite_outlets", "outlet_ratings", "app_actions", "form_submissions",
]


def data_root(sf: str = "sf0.01") -> str:
    base = os.environ["TEST_DATA_DIR"]
    return os.path.join(base, sf)


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", "shelfscope-tests", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="shelfscope-test-ckpt-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def root() -> str:
    return data_root("sf0.01")


@pytest.fixture(scope="session")
def small_root() -> str:
    return data_root("sf0.001")


@pytest.fixture(scope="session")
def duck(root):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    con.execute("SET TimeZone = 'UTC'")
    yield con
    con.close()


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) + 0.0
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def _key(row):
    return repr(tuple(round(v, 3) if isinstance(v, float) else v for v in row))


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def rows_of_spark(df, digits: int = 9):
    return sorted((tuple(_norm(v, digits) for v in r) for r in df.collect()), key=_key)


def rows_of_duck(con, sql: str, digits: int = 9):
    return sorted((tuple(_norm(v, digits) for v in r) for r in con.execute(sql).fetchall()), key=_key)


def assert_same_rows(df, con, sql: str, digits: int = 9):
    """The Spark result equals the SQL result as a multiset of rows, doubles within 1e-6."""
    got = rows_of_spark(df, digits)
    want = rows_of_duck(con, sql, digits)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    bad = [(g, w) for g, w in zip(got, want) if not _close(g, w)]
    if bad:
        raise AssertionError(f"{len(bad)} rows differ, first mismatches: {bad[:5]}")
