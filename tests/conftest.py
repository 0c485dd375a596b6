"""Shared fixtures: one local Spark session and DuckDB comparison helpers.

The folder holding the ``sf0.001``, ``sf0.01`` and ``odd`` table sets comes
from the ``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile
from decimal import Decimal

import duckdb
import pytest

from tickwise.schemas import TABLES
from tickwise.session import local_session

DATA_DIR = os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    return os.path.join(DATA_DIR, name)


@pytest.fixture(scope="session")
def spark():
    session = local_session(cores=8, shuffle_partitions=8)
    if not session.conf.get("spark.checkpoint.dir", None) and not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tickwise-ckpt-"))
    yield session


@pytest.fixture
def scratch(spark):
    """A fresh folder for one test's outputs, used as the shared output root."""
    folder = tempfile.mkdtemp(prefix="tickwise-test-")
    spark.conf.set("tickwise.output.dir", folder)
    yield folder
    spark.conf.unset("tickwise.output.dir")


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(base_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm_value(v):
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float) and math.isnan(v):
        return None
    return v


def _sort_key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def normalise_rows(rows):
    out = [tuple(_norm_value(v) for v in r) for r in rows]
    return sorted(out, key=_sort_key)


def assert_same_rows(actual, expected, rel=1e-9):
    """Compare two row lists as multisets, floats within a relative tolerance."""
    a = normalise_rows(actual)
    e = normalise_rows(expected)
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}\nfirst actual: {a[:3]}\nfirst expected: {e[:3]}"
    for ra, re_ in zip(a, e):
        assert len(ra) == len(re_)
        for va, ve in zip(ra, re_):
            if isinstance(va, float) or isinstance(ve, float):
                assert va is not None and ve is not None, f"{ra} != {re_}"
                assert math.isclose(va, ve, rel_tol=rel, abs_tol=1e-9), f"{ra} != {re_}"
            else:
                assert va == ve, f"{ra} != {re_}"


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def duck_rows(base_dir: str, sql: str):
    con = duck(base_dir)
    try:
        return con.execute(sql).fetchall()
    finally:
        con.close()
