"""Shared fixtures: one local Spark session and DuckDB views over the test tables.

The folder holding the scale folders (sf0.001, sf0.01, sf0.1) comes from the
``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import decimal
import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = [
    "pollutant_daily", "weather_responses", "land_parcels", "energy_sectors", "road_lengths",
    "airport_distances", "commune_outlines", "indicator_lines", "column_crosswalk", "district_parents",
]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def scale_dir(sf: str) -> str:
    return os.path.join(data_root(), sf)


@pytest.fixture(scope="session")
def spark():
    ckpt = tempfile.mkdtemp(prefix="panelkit-test-")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("panelkit-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.checkpoint.dir", ckpt)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return scale_dir("sf0.01")


def duck_for(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits=6):
    if v is None:
        return None
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{round(v, digits + 3):.{digits + 4}g}") + 0.0
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def rows_of_spark(df, cols):
    return sorted(
        (tuple(_norm(r[c]) for c in cols) for r in df.select(*cols).collect()),
        key=lambda t: tuple((x is None, str(x)) for x in t),
    )


def rows_of_duck(con, sql, cols):
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    out = []
    for row in res.fetchall():
        rec = dict(zip(names, row))
        out.append(tuple(_norm(rec[c]) for c in cols))
    return sorted(out, key=lambda t: tuple((x is None, str(x)) for x in t))


def assert_same(df, con, sql, cols=None):
    cols = cols or df.columns
    a = rows_of_spark(df, cols)
    b = rows_of_duck(con, sql, cols)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs sql {len(b)}"
    for x, y in zip(a, b):
        assert x == y, f"first difference: spark {x} vs sql {y}"
