"""Shared fixtures: one local Spark session, DuckDB views over the input tables."""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = ("partner_outlets", "partner_outlets_prev", "prospect_outlets", "menu_items")


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.exit("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1", returncode=2)
    return root.rstrip("/")


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .appName("venuelens-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None) and not session.sparkContext.getCheckpointDir():
        # No shared folder configured: give the tests their own work and checkpoint folder.
        folder = tempfile.mkdtemp(prefix="venuelens-test-")
        session.conf.set("venuelens.workspace", folder)
        session.sparkContext.setCheckpointDir(folder + "/rdd-checkpoints")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def scratch():
    """A fresh folder for files a test builds."""
    return tempfile.mkdtemp(prefix="venuelens-scratch-")


def duck_views(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


@pytest.fixture(scope="session", params=["sf0.001", "sf0.01"])
def sf_dir(request):
    return f"{data_root()}/{request.param}"


@pytest.fixture(scope="session")
def small_dir():
    return f"{data_root()}/sf0.001"


@pytest.fixture(scope="session")
def odd_dir():
    return f"{data_root()}/odd"
