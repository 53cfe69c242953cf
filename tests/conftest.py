"""Shared fixtures: one local Spark session, the test tables and a DuckDB runner."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = ("stations", "feed_responses", "topic_messages", "bronze_files", "gold_arrivals", "layer_files",
          "events", "nation")


@pytest.fixture(scope="session")
def spark():
    session = (SparkSession.builder.master("local[*]").appName("headway-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.adaptive.enabled", "true")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="headway-tests-"))
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_tables(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def odd_tables(data_root) -> str:
    return os.path.join(data_root, "odd")


def duck_rows(tables_dir: str, sql: str):
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return list(rel.columns), rel.fetchall()


def duck_frames(sql: str, **frames):
    """Run DuckDB SQL over pandas frames registered under their names."""
    con = duckdb.connect()
    for name, frame in frames.items():
        con.register(name, frame)
    rel = con.sql(sql)
    return list(rel.columns), rel.fetchall()


def norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 9)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def multiset(rows):
    return sorted((tuple(norm(v) for v in r) for r in rows), key=repr)


def rows_of(df):
    return [tuple(r) for r in df.collect()]
