"""Shared fixtures: a local Spark session, the test tables folder and a DuckDB oracle."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb
import pandas as pd
import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[4]")
        .appName("vantage-tests")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "6g")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("checkpoints")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def odd(data_root) -> str:
    return os.path.join(data_root, "odd")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per Parquet table of ``tables_dir``."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm_value(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "asDict"):
        v = v.asDict()
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm_value(x) for x in v)
    if isinstance(v, dict):
        return tuple((k, _norm_value(x)) for k, x in sorted(v.items()))
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        ts = pd.Timestamp(v)
        ts = ts.tz_localize("UTC") if ts.tzinfo is None else ts.tz_convert("UTC")
        return ts.strftime("%Y-%m-%d") if ts == ts.normalize() else ts.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        return round(v, 6) if abs(v) < 1e9 else float(f"{v:.12g}")
    if isinstance(v, int):
        return v
    return v


def rows(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    """Rows as sorted tuples of normalised values, for order-insensitive comparison."""
    out = [tuple(_norm_value(v) for v in r) for r in df[columns].itertuples(index=False)]
    return sorted(out, key=repr)


def assert_same_rows(spark_df, duck_df: pd.DataFrame) -> None:
    got = spark_df.toPandas()
    assert sorted(got.columns) == sorted(duck_df.columns), (list(got.columns), list(duck_df.columns))
    cols = list(got.columns)
    a, b = rows(got, cols), rows(duck_df, cols)
    assert len(a) == len(b), f"{len(a)} rows against {len(b)} expected"
    mismatched = [(x, y) for x, y in zip(a, b) if x != y]
    assert not mismatched, mismatched[:3]
