"""Shared fixtures: one local Spark session, the test tables and DuckDB views over them.

TEST_DATA_DIR names the folder that holds sf0.001, sf0.01, sf0.1 and odd.
"""

from __future__ import annotations

import math
import os

import duckdb
import pytest

from keyframes.session import build_session
from keyframes.sources.tables import MOVIE_TABLES


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    scratch = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[4]",
        app_name="keyframes-tests",
        **{
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.warehouse.dir": str(scratch / "warehouse"),
            "spark.checkpoint.dir": str(scratch / "checkpoints"),
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "4g",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session", params=["sf0.001", "odd"])
def data_dir(request) -> str:
    return os.path.join(data_root(), request.param)


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(data_root(), "sf0.001")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in MOVIE_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'")
    return con


def _norm(value):
    if isinstance(value, float):
        return "nan" if math.isnan(value) else round(value, 9)
    return value


def canonical(rows) -> list[tuple]:
    """Rows as sorted tuples, floats rounded, so two engines' results compare exactly."""
    normal = [tuple(_norm(v) for v in row) for row in rows]
    return sorted(normal, key=lambda row: [(v is None, type(v).__name__, v if v is not None else 0) for v in row])


def assert_same(df, con: duckdb.DuckDBPyConnection, sql: str) -> None:
    got = [tuple(r) for r in df.collect()]
    result = con.execute(sql)
    want = result.fetchall()
    assert df.columns == [d[0] for d in result.description]
    assert canonical(got) == canonical(want)
