"""Shared fixtures: one local Spark session and the test tables.

TEST_DATA_DIR names the folder that holds sf0.001, sf0.01 and sf0.1.
"""

from __future__ import annotations

import math
import os
import tempfile
from collections import Counter

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = ("profiles", "watchlist", "responses", "posts", "runs", "sheet_rows", "reviews")


def data_dir(sf: str = "sf0.01") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


@pytest.fixture(scope="session")
def spark():
    builder = (
        SparkSession.builder.master("local[4]")
        .appName("brasa-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
    )
    active = SparkSession.getActiveSession()
    if active is None:
        builder = builder.config("spark.checkpoint.dir", tempfile.mkdtemp(prefix="brasa-test-ckpt-"))
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def sf01() -> str:
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def sf001() -> str:
    return data_dir("sf0.001")


def duck(base: str):
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base, f"{t}.parquet")
        if os.path.exists(path):
            con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{path}'")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.astimezone(__import__("datetime").timezone.utc).replace(tzinfo=None)
    return v


def rows_of(df) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in df.collect())


def sql_rows(base: str, sql: str) -> Counter:
    con = duck(base)
    return Counter(tuple(_norm(v) for v in r) for r in con.sql(sql).fetchall())


def assert_same(df, base: str, sql: str):
    got, want = rows_of(df), sql_rows(base, sql)
    extra, missing = got - want, want - got
    assert not extra and not missing, (
        f"{sum(extra.values())} extra, {sum(missing.values())} missing; "
        f"extra e.g. {list(extra)[:3]}; missing e.g. {list(missing)[:3]}"
    )
