"""Shared fixtures: one local session, the test-data folders and a DuckDB comparison helper."""

from __future__ import annotations

import math
import os
import tempfile
from decimal import Decimal

import duckdb
import pytest

from kennel.session import build_session


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="kennel-test-")
    session = build_session(
        master="local[4]", shuffle_partitions=8,
        extra={"spark.driver.memory": "4g", "spark.sql.warehouse.dir": f"{scratch}/warehouse"},
    )
    if not session.conf.get("spark.checkpoint.dir", None) and not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(f"{scratch}/shared")
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return f"{data_root()}/sf0.01"


@pytest.fixture(scope="session")
def sf0001() -> str:
    return f"{data_root()}/sf0.001"


@pytest.fixture(scope="session")
def odd() -> str:
    return f"{data_root()}/odd"


def duck_connect(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every parquet table of the folder as a view under its name."""
    con = duckdb.connect()
    for name in sorted(os.listdir(tables_dir)):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{tables_dir}/{name}')")
    return con


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 6)
    if isinstance(value, Decimal):
        return round(float(value), 6)
    if isinstance(value, int) and not isinstance(value, bool):
        return float(value)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    return value


def rows_of(df_rows, columns):
    return sorted(
        (tuple(_norm(r[c]) for c in columns) for r in df_rows),
        key=lambda t: tuple((x is None, x if x is not None else 0) for x in t),
    )


def assert_same_rows(spark_df, duck_sql: str, tables_dir: str, con=None):
    """Spark result and DuckDB statement give the same multiset of rows, column by column."""
    columns = spark_df.columns
    got = rows_of([r.asDict() for r in spark_df.collect()], columns)
    con = con or duck_connect(tables_dir)
    rel = con.sql(duck_sql)
    names = rel.columns
    assert names == columns, (names, columns)
    want = rows_of([dict(zip(names, r)) for r in rel.fetchall()], columns)
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        assert g == w, (g, w)
