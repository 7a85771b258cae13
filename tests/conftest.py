"""Shared fixtures: one local Spark session, the test-table folders and a DuckDB connection."""

from __future__ import annotations

import os
import tempfile

import pytest
from compare import duckdb_over
from pyspark.sql import SparkSession


def _tables_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.exit("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1", returncode=2)
    return root.rstrip("/")


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="feedloom-tests-")
    session = (
        SparkSession.builder.master("local[8]")
        .appName("feedloom-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.warehouse.dir", f"{scratch}/warehouse")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(f"{scratch}/checkpoints")
    yield session


@pytest.fixture(scope="session")
def tables_root() -> str:
    return _tables_root()


@pytest.fixture(scope="session")
def small_dir(tables_root) -> str:
    return f"{tables_root}/sf0.001"


@pytest.fixture(scope="session")
def data_dir(tables_root) -> str:
    return f"{tables_root}/sf0.01"


@pytest.fixture(scope="session")
def odd_dir(tables_root) -> str:
    path = f"{tables_root}/odd"
    if not os.path.isdir(path):
        pytest.skip("no odd tables next to the scale folders")
    return path


@pytest.fixture(scope="session")
def duck(data_dir):
    return duckdb_over(data_dir)
