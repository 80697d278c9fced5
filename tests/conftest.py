"""Shared fixtures: one local Spark session and DuckDB views of the tables."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile
from decimal import Decimal

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = [
    "geo_country", "geo_city", "geo_address", "crm_customer", "hrm_store", "hrm_staff", "inv_category",
    "inv_film", "inv_film_category", "inv_inventory", "sales_rental", "sales_payment",
    "region", "nation", "customer", "supplier", "part", "orders", "lineitem",
]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .appName("starloom-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="starloom-test-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def sf_dir() -> str:
    return f"{data_root()}/sf0.01"


@pytest.fixture(scope="session")
def small_dir() -> str:
    return f"{data_root()}/sf0.001"


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return f"{data_root()}/odd"


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = f"{folder}/{t}.parquet"
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


@pytest.fixture(scope="session")
def duck(sf_dir):
    return duck_for(sf_dir)


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (Decimal, float)):
        return float(v)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def _sort_key(row):
    return tuple((0, "") if v is None else (1, str(type(v).__name__), v) for v in row)


def assert_same_rows(spark_rows, duck_rows, columns, tol: float = 0.0101, ordered: bool = False):
    """Compare two results as multisets of rows (or lists when ``ordered``).

    Numbers compare within ``tol``: money ratios rounded half-up to cents may
    differ by one cent between exact decimal and binary division.
    """
    a = [tuple(_norm(r[c]) for c in columns) for r in spark_rows]
    b = [tuple(_norm(v) for v in r) for r in duck_rows]
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs sql {len(b)}"
    if not ordered:
        a, b = sorted(a, key=_sort_key), sorted(b, key=_sort_key)
    for ra, rb in zip(a, b):
        for c, x, y in zip(columns, ra, rb):
            if isinstance(x, float) and isinstance(y, float):
                assert abs(x - y) <= tol, f"{c}: {x} != {y} in {ra} vs {rb}"
            else:
                assert x == y, f"{c}: {x!r} != {y!r} in {ra} vs {rb}"


def compare_with_sql(spark_df, con, sql: str, ordered: bool = False, tol: float = 0.0101):
    rows = spark_df.collect()
    cur = con.execute(sql)
    duck_cols = [d[0] for d in cur.description]
    drows = cur.fetchall()
    assert duck_cols == spark_df.columns, f"columns differ: {spark_df.columns} vs {duck_cols}"
    assert_same_rows(rows, drows, spark_df.columns, tol=tol, ordered=ordered)
    return rows
