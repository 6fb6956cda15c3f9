"""Shared fixtures: one local Spark session and DuckDB views over the tables.

The folder holding the ``sf0.001``, ``sf0.01``, ``sf0.1`` and ``odd`` table
sets comes from the ``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import math
import os
import tempfile
from datetime import date, datetime

import duckdb
import pytest
from pyspark.sql import Row, SparkSession

from earshot.sources.tables import TABLE_NAMES, table_path


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding the table sets")
    return root


def table_set(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def scratch_dir():
    return tempfile.mkdtemp(prefix="earshot-tests-")


@pytest.fixture(scope="session")
def spark(scratch_dir):
    session = (
        SparkSession.builder.master("local[4]")
        .appName("earshot-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", os.path.join(scratch_dir, "checkpoints"))
        .config("spark.sql.adaptive.enabled", "true")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def duck_views(base_dir: str, names=TABLE_NAMES) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in names:
        path = table_path(base_dir, name)
        if os.path.isdir(path):
            path = os.path.join(path, "*.parquet")
        elif not os.path.exists(path):
            continue
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def normalise(value):
    """Spark rows and DuckDB tuples to comparable plain values."""
    if isinstance(value, Row):
        return {k: normalise(v) for k, v in value.asDict(recursive=False).items()}
    if isinstance(value, dict):
        return {k: normalise(v) for k, v in value.items()}
    if isinstance(value, (list, tuple)):
        return [normalise(v) for v in value]
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 6)
    if hasattr(value, "item") and not isinstance(value, (datetime, date)):
        return normalise(value.item())
    return value


def spark_rows(df):
    cols = df.columns
    return cols, [tuple(normalise(r[c]) for c in cols) for r in df.collect()]


def duck_rows(con, sql):
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(normalise(v) for v in row) for row in cur.fetchall()]


def assert_same_rows(df, con, sql):
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duck_rows(con, sql)
    assert s_cols == d_cols, (s_cols, d_cols)
    key = repr
    s_sorted, d_sorted = sorted(s_rows, key=key), sorted(d_rows, key=key)
    if s_sorted != d_sorted:
        extra = [r for r in s_sorted if r not in d_sorted][:5]
        missing = [r for r in d_sorted if r not in s_sorted][:5]
        raise AssertionError(
            f"{len(s_rows)} spark rows vs {len(d_rows)} duckdb rows\n"
            f"only in spark: {extra}\nonly in duckdb: {missing}"
        )
