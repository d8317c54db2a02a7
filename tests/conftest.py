"""Shared fixtures: one local Spark session, the test-data folder and DuckDB
over the same tables."""

from __future__ import annotations

import decimal
import os
import tempfile
import uuid
from collections import Counter

import duckdb
import pytest

from tessera.session import build_session

DATA_DIR = os.environ["TEST_DATA_DIR"]

TABLES = ["orders", "lineitem", "transaction_data", "interest_rates", "upstream_python_asset",
          "customer_data", "customer_address_data", "customer_contact", "customer_detail",
          "stage_customer", "dim_product", "tag_references", "events"]


@pytest.fixture(scope="session")
def scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


@pytest.fixture(scope="session")
def spark(scratch):
    session = build_session(master="local[*]", conf={
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": f"{scratch}/warehouse",
        "spark.ui.showConsoleProgress": "false",
    })
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir() and not session.conf.get(
            "spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(f"{scratch}/checkpoints")
    yield session


@pytest.fixture(scope="session")
def sf001():
    return f"{DATA_DIR}/sf0.01"


@pytest.fixture(scope="session")
def odd():
    return f"{DATA_DIR}/odd"


def duck_over(sf_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, (float, decimal.Decimal)):
        return float(f"{float(v):.9g}")
    return v


def bag(rows) -> Counter:
    """Rows as a multiset, with numbers compared to nine significant digits."""
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def assert_same_rows(df, con, sql: str):
    got = df.collect()
    exp = con.execute(sql).fetchall()
    assert bag(got) == bag(exp), (len(got), len(exp))
    return got


@pytest.fixture
def new_folder(scratch):
    """Names folders that do not exist yet."""
    return lambda name: f"{scratch}/{name}_{uuid.uuid4().hex}"


@pytest.fixture
def table_name(spark):
    """Names catalog tables that do not exist yet."""
    return lambda name: f"default.{name}_{uuid.uuid4().hex}"
