"""Shared fixtures: a local Spark session, test-data folders and a DuckDB comparison."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile

import duckdb
import numpy as np
import pandas as pd
import pytest
from pyspark.sql import DataFrame, SparkSession

from marquee import session
from marquee.sources.raw import RAW_COLUMNS


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root.rstrip("/")


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    spark = (
        SparkSession.builder.master("local[*]")
        .appName("marquee-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="marquee-tests-"))
    session.configure(spark)
    return spark


@pytest.fixture(scope="session")
def sf001() -> str:
    return f"{data_root()}/sf0.01"


@pytest.fixture(scope="session")
def sf0001() -> str:
    return f"{data_root()}/sf0.001"


@pytest.fixture(scope="session")
def odd() -> str:
    return f"{data_root()}/odd"


def duckdb_over(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the six raw tables of ``folder`` as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in RAW_COLUMNS:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{folder}/{table}.parquet')")
    return con


def _cell(v):
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_cell(x) for x in v)
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        return pd.Timestamp(v).tz_localize(None).value if pd.Timestamp(v).tzinfo else pd.Timestamp(v).value
    if isinstance(v, dt.date):
        return pd.Timestamp(v).value
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.floating,)):
        return None if math.isnan(v) else float(v)
    return v


def _rows(pdf: pd.DataFrame) -> list[tuple]:
    return [tuple(_cell(v) for v in row) for row in pdf.astype(object).itertuples(index=False)]


def _sort_key(row: tuple):
    def k(v):
        if v is None:
            return (0, 0)
        if isinstance(v, float):
            return (1, round(v, 6))
        if isinstance(v, int):
            return (1, v)
        return (2, str(v))

    return tuple(k(v) for v in row)


def _close(a, b, tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    return a == b


def assert_same_rows(actual: list[tuple], expected: list[tuple], ordered: bool, tol: float) -> None:
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    if not ordered:
        actual, expected = sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    for i, (a, e) in enumerate(zip(actual, expected)):
        assert len(a) == len(e)
        assert all(_close(x, y, tol) for x, y in zip(a, e)), f"row {i}: {a} != {e}"


def assert_matches_sql(
    df: DataFrame, sql: str, folder: str, ordered: bool = False, tol: float = 1e-9
) -> None:
    """The DataFrame holds the same rows as the reference SQL run in DuckDB."""
    expected = duckdb_over(folder).sql(sql).df()
    actual = df.toPandas()
    assert list(actual.columns) == list(expected.columns)
    assert_same_rows(_rows(actual), _rows(expected), ordered, tol)


@pytest.fixture
def matches_sql():
    return assert_matches_sql
