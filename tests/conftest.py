"""Shared fixtures: a local Spark session and a DuckDB comparison helper."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile

import pytest
from pyspark.sql import SparkSession


def data_root(sf: str) -> str:
    """Folder of one scale of the test tables (TEST_DATA_DIR/<sf>)."""
    base = os.environ["TEST_DATA_DIR"]
    return os.path.join(base, sf)


@pytest.fixture(scope="session")
def spark():
    ckpt = tempfile.mkdtemp(prefix="moodscope-test-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("moodscope-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.driver.memory", "4g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getConf().get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(ckpt)
    yield session
    session.stop()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None).isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    return v


def rows_of(records) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in records), key=repr)


def spark_rows(df) -> list[tuple]:
    return rows_of(tuple(r) for r in df.collect())


def duckdb_rows(sql: str, root: str, tables=None) -> list[tuple]:
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    names = tables or [f[: -len(".parquet")] for f in os.listdir(root) if f.endswith(".parquet")]
    for name in names:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(root, name)}.parquet')")
    return rows_of(con.execute(sql).fetchall())


def assert_same_rows(got: list[tuple], want: list[tuple]) -> None:
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for a, b in zip(got, want):
        assert a == b, f"first difference:\n spark:  {a}\n oracle: {b}"


@pytest.fixture(scope="module")
def spark_session_for_hypothesis(spark):
    """The session fixture under a module scope, as hypothesis tests need."""
    return spark
