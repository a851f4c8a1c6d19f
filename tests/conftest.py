"""Shared Spark session and data folders for the tests.

TEST_DATA_DIR names the folder that holds the sf0.001, sf0.01 and sf0.1 data
folders (and the small `odd` folder with nulls and repeated keys).
"""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

DATA_ROOT = os.environ["TEST_DATA_DIR"]
TABLES = ("receipt_export", "branch_roster", "partner_export", "loyalty_scans", "branch_hours")


def data_dir(name: str) -> str:
    return os.path.join(DATA_ROOT, name)


@pytest.fixture(scope="session")
def scratch() -> str:
    return tempfile.mkdtemp(prefix="storepulse-tests-")


@pytest.fixture(scope="session")
def spark(scratch):
    session = (
        SparkSession.builder.master("local[*]")
        .appName("storepulse-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .config("spark.storepulse.output.dir", os.path.join(scratch, "output"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def duck_over(folder: str) -> duckdb.DuckDBPyConnection:
    """DuckDB with the raw tables of a data folder registered as views."""
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


def rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def plan_text(df, mode: str = "formatted") -> str:
    """The physical plan as `explain` prints it."""
    import contextlib
    import io

    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode)
    return buf.getvalue()
