"""Building the whole warehouse, and erasing customers from it."""

from __future__ import annotations

import glob
import uuid

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tessera.plans.erasure import OlderRowsLeft, erase_customers
from tessera.plans.warehouse import WAREHOUSE_BUILD_SQL, build_warehouse, run_day
from tessera.session import job_database
from tessera.sources import store

from .conftest import DATA_DIR, assert_same_rows, bag, duck_over

ERASED = [1000000000001, 1000000000019]


def test_built_warehouse_is_read_by_a_later_session_and_forgets_customers(spark, sf001):
    rows = assert_same_rows(build_warehouse(spark, sf001), duck_over(sf001), WAREHOUSE_BUILD_SQL)
    database, later = job_database(spark, sf001), spark.newSession()
    kinds = {t.name: t.tableType for t in later.catalog.listTables(database)}
    for relation, kind, n_rows in rows:
        assert (kinds[relation] == "VIEW") == (kind == "view")
        assert later.table(f"{database}.{relation}").count() == n_rows

    # The erasure reaches published tables, the views on them, and every file.
    named = F.col("customerid").isin(ERASED)
    assert spark.table(f"{database}.customer_masked_view").where(named).count() > 0
    deleted = {r.table_name: r.rows_deleted for r in erase_customers(spark, database, ERASED).collect()}
    assert deleted["customer_pii_publish"] > 0 and "account_interest" not in deleted
    assert store.read_table(later, f"{database}.customer_pii_publish").where(named).count() == 0
    assert spark.table(f"{database}.customer_masked_view").where(named).count() == 0
    folder = spark.catalog.getDatabase(database).locationUri.removeprefix("file:")
    for path in glob.glob(f"{folder}/customer_*/*.parquet"):
        columns = pq.read_schema(path).names
        for column in {"customerid", "customer_sk"} & set(columns):
            assert not set(ERASED) & set(pq.read_table(path, columns=[column])[column].to_pylist())
    again = erase_customers(spark, database, ERASED).collect()
    assert {r.rows_deleted for r in again} == {0}


def test_a_repeated_daily_run_changes_only_the_run_log(spark):
    source_dir = f"{DATA_DIR}/sf0.001"
    built = {r.relation: r.n_rows for r in build_warehouse(spark, source_dir).collect()}
    first = {r.relation: (r.rows_before, r.rows_after) for r in run_day(spark, source_dir, "2024-02-15").collect()}
    loads = [f"{job_database(spark, source_dir)}.{t}" for t in ("customer_full_load", "customer_denormalized_full")]
    merged = [bag(store.read_table(spark, t).collect()) for t in loads]
    assert {r: before for r, (before, _) in first.items()} == built
    again = run_day(spark, source_dir, "2024-02-15").collect()
    assert [r.relation for r in again if r.rows_before != r.rows_after] == ["incremental_run_log"]
    assert [bag(store.read_table(spark, t).collect()) for t in loads] == merged


@pytest.fixture
def database(spark):
    name = f"db_{uuid.uuid4().hex}"
    spark.sql(f"CREATE DATABASE {name}")
    return name


def test_ids_in_texts_and_missing_ids(spark, database):
    # Made-up ids for the test.
    ids = [" 19 ", "0019", "\t19\n", "190", "1 9", "", None, "x19"]
    store.replace_table(spark.createDataFrame([(i,) for i in ids], "customerid string"), f"{database}.stage")
    store.replace_table(spark.createDataFrame([(19,), (None,), (20,)], "customer_sk bigint"), f"{database}.loads")
    store.replace_table(spark.createDataFrame([(19,)], "order_key bigint"), f"{database}.orders")
    assert sorted(tuple(r) for r in erase_customers(spark, database, [19]).collect()) == [("loads", 1, 2), ("stage", 3, 5)]


def test_rows_that_another_process_left_are_reported(spark, database, monkeypatch):
    table = f"{database}.contacts"
    store.replace_table(spark.createDataFrame([(19,), (20,)], "customerid bigint"), table)
    monkeypatch.setattr(store, "_written", {})
    with pytest.raises(OlderRowsLeft, match="contacts-"):
        erase_customers(spark, database, [19])
    assert [r.customerid for r in spark.table(table).collect()] == [20]
