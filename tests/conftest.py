"""Shared fixtures: one local Spark session and DuckDB views over the same Parquet tables.

The folder holding the ``sf0.001``, ``sf0.01``, ``sf0.1`` and ``odd`` table sets
comes from the ``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

from daywatch.session import recommended_conf

TABLES = ("product_hist", "search_hist", "geo_hist", "customers", "online_stores", "products", "customers_reports")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="daywatch-tests-")
    builder = (
        SparkSession.builder.master("local[*]")
        .appName("daywatch-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
    )
    for k, v in recommended_conf(8).items():
        builder = builder.config(k, v)
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def scratch_dir():
    return tempfile.mkdtemp(prefix="daywatch-out-")


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with each table of ``folder`` registered as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


@pytest.fixture(scope="session")
def duck_cache():
    cache: dict[str, duckdb.DuckDBPyConnection] = {}

    def get(folder: str) -> duckdb.DuckDBPyConnection:
        if folder not in cache:
            cache[folder] = duck_for(folder)
        return cache[folder]

    return get
