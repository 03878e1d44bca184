"""Shared fixtures: one local session and the folder of test tables."""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest

from tiffin.session import build_session


@pytest.fixture(scope="session")
def spark():
    spark = build_session("tiffin-tests", master="local[*]",
                          conf={"spark.sql.shuffle.partitions": "8", "spark.ui.enabled": "false",
                                "spark.checkpoint.dir": tempfile.mkdtemp(prefix="tiffin-ckpt-")})
    spark.sparkContext.setLogLevel("ERROR")
    yield spark


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf(data_root) -> str:
    """The scale used by the comparison tests."""
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def odd(data_root) -> str:
    """A small copy of the tables with nulls, repeated rows and repeated keys."""
    return os.path.join(data_root, "odd")


def duck(tables_dir: str, names: list[str]) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the named parquet tables as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in names:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{tables_dir}/{name}.parquet'")
    return con


def rows(df) -> list[tuple]:
    """DataFrame rows as sorted plain tuples (None for nulls)."""
    return sorted((tuple(r) for r in df.collect()), key=repr)


def sql_rows(con, sql: str) -> list[tuple]:
    return sorted((tuple(r) for r in con.execute(sql).fetchall()), key=repr)
