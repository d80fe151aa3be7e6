"""Shared fixtures: one local Spark session and DuckDB comparison helpers.

Test tables are read from ``$TEST_DATA_DIR/sf0.001`` (and ``sf0.01`` for a
few larger checks).
"""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

from complaintlens.session import checkpoint_root

TABLES = ("complaints", "responses", "complaint_changes")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(sf: str = "sf0.001") -> str:
    return os.path.join(data_root(), sf)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="complaintlens-tests-")
    session = (
        SparkSession.builder.master("local[8]")
        .appName("complaintlens-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture()
def scratch_dir():
    return tempfile.mkdtemp(prefix="complaintlens-run-")


def stored_bytes(spark: SparkSession) -> int:
    """Bytes of all tables that jobs have stored in the shared folder."""
    root = checkpoint_root(spark).removeprefix("file:") + "/complaintlens"
    return sum(os.path.getsize(os.path.join(top, f)) for top, _, files in os.walk(root) for f in files)


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if not isinstance(x, tuple) else str(x)) for x in row)


def spark_rows(df):
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def duck_rows(con, sql):
    return [tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()]


def assert_same_rows(actual, expected, ordered=False):
    if not ordered:
        actual = sorted(actual, key=_key)
        expected = sorted(expected, key=_key)
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for a, e in zip(actual, expected):
        assert a == e, f"{a} != {e}"


def assert_matches_sql(df, sql, data_dir, ordered=False):
    con = duck(data_dir)
    assert_same_rows(spark_rows(df), duck_rows(con, sql), ordered=ordered)
