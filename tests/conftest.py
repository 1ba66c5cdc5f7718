"""Shared fixtures: one local Spark session and DuckDB views over the test tables.

The folder holding sf0.001, sf0.01 and sf0.1 comes from TEST_DATA_DIR.
"""

from __future__ import annotations

import os
import tempfile

import pytest

TABLES = ("till_lines", "basket_lists", "basket_texts", "rule_texts")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    from basketry.session import build_session

    conf = {}
    from pyspark import SparkConf

    if not SparkConf().get("spark.checkpoint.dir", None):
        conf["spark__checkpoint__dir"] = tempfile.mkdtemp(prefix="basketry-test-ckpt-")
    session = build_session("basketry-tests", master="local[4]", shuffle_partitions=8, **conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return os.path.join(data_root(), "sf0.01")


def duck(data_dir: str):
    import duckdb

    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con
