"""Shared fixtures: one local Spark session and DuckDB views over the test tables.

``TEST_DATA_DIR`` names the folder that holds the ``sf0.001``, ``sf0.01``
and ``sf0.1`` source folders (and ``odd``, a small copy with NULLs and
repeated keys).
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

DATA_DIR = os.environ["TEST_DATA_DIR"]
SOURCE_TABLES = ("raw_readings", "index_pages", "fetched_files", "api_requests")


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="skyledger-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("skyledger-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir() and not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield session


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="run-")


def source(name: str) -> str:
    return os.path.join(DATA_DIR, name)


def duck(source_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in SOURCE_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{source_dir}/{t}.parquet'")
    return con


def _value(x):
    if isinstance(x, dt.datetime) and x.tzinfo is not None:
        x = x.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(x, list):
        x = tuple(x)
    if isinstance(x, float):
        x = round(x, 9)
    return x


def rows(records) -> list[tuple]:
    """Rows as sorted tuples, timestamps in naive UTC, for order-free comparison."""
    out = [tuple(_value(v) for v in r) for r in records]
    return sorted(out, key=lambda r: tuple((v is None, str(v)) for v in r))
