"""Shared fixtures: one local Spark session, the test-data folder and a DuckDB oracle."""

from __future__ import annotations

import collections
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .appName("tallyloom-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tallyloom-tests-"))
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def rows_of(df) -> collections.Counter:
    return collections.Counter(tuple(_norm(x) for x in r) for r in df.collect())


def oracle_rows(data_dir: str, sql: str) -> tuple[list[str], collections.Counter]:
    con = duckdb.connect()
    for f in os.listdir(data_dir):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{os.path.join(data_dir, f)}')")
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    return cols, collections.Counter(tuple(_norm(x) for x in r) for r in res.fetchall())


def assert_matches_sql(df, data_dir: str, sql: str) -> None:
    cols, expected = oracle_rows(data_dir, sql)
    assert df.columns == cols
    got = rows_of(df)
    assert got == expected, (list((got - expected).items())[:5], list((expected - got).items())[:5])
