"""Shared fixtures: one local Spark session and the folder of test tables.

The test tables live under the folder named by the TEST_DATA_DIR environment
variable (it holds sf0.001, sf0.01, sf0.1 and odd).
"""

from __future__ import annotations

import datetime
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

from subtotals.config import recommended_conf


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    builder = (
        SparkSession.builder.master("local[*]")
        .appName("subtotals-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "4g")
        .config("spark.checkpoint.dir", f"{scratch}/checkpoints")
    )
    for k, v in recommended_conf(shuffle_partitions=8).items():
        builder = builder.config(k, v)
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tables_small() -> str:
    return os.path.join(data_dir(), "sf0.001")


@pytest.fixture(scope="session")
def tables_odd() -> str:
    path = os.path.join(data_dir(), "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd tables under TEST_DATA_DIR")
    return path


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in ("ledger_invoices", "counterparty_tiers", "csv_extracts"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{tables_dir}/{t}.parquet'")
    return con


def _norm(x):
    if isinstance(x, datetime.datetime) and x.tzinfo is not None:
        return x.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(x, list):
        return tuple(_norm(v) for v in x)
    return x


def multiset(rows) -> list:
    """Rows as a sorted list of plain tuples, so results compare as multisets."""
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


def sql_rows(con, sql: str, columns) -> list:
    cols = ", ".join(f'"{c}"' for c in columns)
    return multiset(con.execute(f"SELECT {cols} FROM ({sql})").fetchall())
