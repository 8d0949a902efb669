"""Shared fixtures: one local Spark session, table folders and a DuckDB runner."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = ["bar_payloads", "observation_payloads", "watchlist", "landing_lines", "landing_files"]


def data_dir(name: str) -> str:
    """Folder of one table set below ``TEST_DATA_DIR`` (e.g. ``sf0.01``, ``odd``)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    builder = (
        SparkSession.builder.master("local[8]")
        .appName("barwise-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getConf().get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="barwise-tests-"))
    yield session


def run_duckdb(sql: str, folder: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def _norm(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, int) and not isinstance(v, bool):
        return v
    return v


def _sort_key(row, exact=False):
    key = []
    for v in row:
        if v is None:
            key.append((0, ""))
        elif isinstance(v, float):
            key.append((1, repr(v) if exact else f"{v:.6e}"))
        else:
            key.append((2, str(v)))
    return key


def assert_same_rows(actual, expected, rel=1e-9, abs_tol=1e-9, ordered=False):
    """Compare two row collections as multisets, doubles within a tolerance."""
    a = [tuple(_norm(v) for v in r) for r in actual]
    e = [tuple(_norm(v) for v in r) for r in expected]
    assert len(a) == len(e), f"row counts differ: {len(a)} vs {len(e)}"
    if not ordered:
        exact = rel == 0 and abs_tol == 0
        a = sorted(a, key=lambda r: _sort_key(r, exact))
        e = sorted(e, key=lambda r: _sort_key(r, exact))
    for i, (ra, re) in enumerate(zip(a, e)):
        assert len(ra) == len(re), f"row {i}: widths differ {ra} vs {re}"
        for va, ve in zip(ra, re):
            if isinstance(va, float) and isinstance(ve, (float, int)):
                assert math.isclose(va, float(ve), rel_tol=rel, abs_tol=abs_tol), f"row {i}: {ra} != {re}"
            else:
                assert va == ve, f"row {i}: {ra} != {re}"
