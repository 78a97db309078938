"""Shared fixtures: one local Spark session and DuckDB views over the test tables."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

FEEDS = ("flights_2021", "flights_2022", "airports", "rental_listings", "us_states")


def data_root() -> str:
    """Folder holding sf0.001, sf0.01, sf0.1 and odd, from TEST_DATA_DIR."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root.rstrip("/")


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="feedworks-tests-")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("feedworks-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.warehouse.dir", f"{scratch}/warehouse")
        .config("spark.checkpoint.dir", f"{scratch}/checkpoints")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def odd_dir():
    return f"{data_root()}/odd"


@pytest.fixture(scope="session")
def small_dir():
    return f"{data_root()}/sf0.001"


@pytest.fixture(scope="session")
def medium_dir():
    return f"{data_root()}/sf0.01"


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """DuckDB connection with one view per feed of `folder`."""
    con = duckdb.connect()
    for feed in FEEDS:
        con.execute(f"CREATE VIEW {feed} AS SELECT * FROM '{folder}/{feed}.parquet'")
    return con


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, list):
        return tuple(v)
    return v


def as_bag(rows) -> list:
    """Rows as a sorted list of normalised tuples, for order-free comparison."""
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


def assert_same_rows(spark_rows, duck_rows):
    a, b = as_bag(spark_rows), as_bag(duck_rows)
    if a != b:
        sa, sb = set(a), set(b)
        raise AssertionError(
            f"{len(a)} vs {len(b)} rows; only in Spark: {list(sa - sb)[:3]}; "
            f"only in DuckDB: {list(sb - sa)[:3]}"
        )
