"""Order mart: staged views, hashed line key, summary and fact table."""

from __future__ import annotations

import glob

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tessera.functions.columns import surrogate_key
from tessera.plans import orders as O
from tessera.session import job_database
from tessera.sources.store import table_folder
from tessera.sources.tables import read_source

from .conftest import assert_same_rows, duck_over


def test_surrogate_key_known_value_and_nulls(spark):
    df = spark.createDataFrame([(1, 1), (1, None), (None, 1), (None, None)], "a bigint, b int")
    keys = [r[0] for r in df.select(surrogate_key("a", "b")).collect()]
    assert keys[0] == "ea66c06c1e1c05fa9f1aa39d98dc5bc1"
    assert None not in keys
    assert len(set(keys)) == 4


def test_fct_orders_matches_reference_sql(spark, sf001, table_name):
    got = O.build_fct_orders(spark, sf001, table_name("fct"))
    rows = assert_same_rows(got, duck_over(sf001), O.FCT_ORDERS_SQL)
    assert len(rows) == 14743
    assert got.columns == ["order_key", "customer_key", "status_code", "total_price",
                           "order_date", "gross_item_sales_amount"]


def test_fct_orders_on_odd_rows(spark, odd, table_name):
    got = O.build_fct_orders(spark, odd, table_name("fct_odd"))
    assert_same_rows(got, duck_over(odd), O.FCT_ORDERS_SQL)


def test_fct_orders_stored_in_date_order(spark, table_name):
    orders = spark.createDataFrame(
        [(i, 7, "F", 1.0, None if i % 5 == 0 else f"2024-0{1 + i % 9}-1{i % 10}") for i in range(60)],
        "o_orderkey bigint, o_custkey bigint, o_orderstatus string, o_totalprice double, d string",
    ).select("o_orderkey", "o_custkey", "o_orderstatus", "o_totalprice",
             F.to_timestamp_ntz("d").alias("o_orderdate"))
    lines = spark.createDataFrame([(i, 10.25) for i in range(60)], "l_orderkey bigint, l_extendedprice double")
    table = table_name("sorted")
    from tessera.sources.store import replace_table
    replace_table(O.sort_by_date(O.fct_orders(orders, lines)), table)
    segment = table_folder(spark, table).removeprefix("file:")
    dates = []
    for f in sorted(glob.glob(f"{segment}/part-*.parquet")):
        dates += pq.read_table(f).column("order_date").to_pylist()
    present = [d for d in dates if d is not None]
    assert present == sorted(present)
    assert dates[len(present):] == [None] * (len(dates) - len(present))


def test_sorted_write_has_ascending_files(spark, sf001, table_name):
    table = table_name("fct_files")
    O.build_fct_orders(spark, sf001, table)
    segment = table_folder(spark, table).removeprefix("file:")
    previous_max = None
    for f in sorted(glob.glob(f"{segment}/part-*.parquet")):
        col = [d for d in pq.read_table(f).column("order_date").to_pylist() if d is not None]
        if not col:
            continue
        assert col == sorted(col)
        if previous_max is not None:
            assert col[0] >= previous_max
        previous_max = col[-1]


def test_gross_sales_sums_exactly_and_null_prices(spark):
    orders = spark.createDataFrame([(1, 1, "O", 0.0, None), (2, 1, "O", 0.0, None),
                                    (3, 1, "O", 0.0, None)],
                                   "o_orderkey bigint, o_custkey bigint, o_orderstatus string, "
                                   "o_totalprice double, o_orderdate timestamp_ntz")
    lines = spark.createDataFrame([(1, 0.1), (1, 0.2), (1, 0.2), (2, None), (9, 5.0)],
                                  "l_orderkey bigint, l_extendedprice double")
    got = {r.order_key: r.gross_item_sales_amount for r in O.fct_orders(orders, lines).collect()}
    assert got == {1: 0.5, 2: None}


def test_staged_views_are_named_views(spark, sf001):
    O.order_items_job(spark, sf001)
    database = job_database(spark, sf001)
    names = {t.name for t in spark.catalog.listTables(database)}
    assert {"stg_orders", "order_items"} <= names
    con = duck_over(sf001)
    assert_same_rows(spark.table(f"{database}.order_items"), con, O.ORDER_ITEMS_SQL)
    assert_same_rows(O.order_items_summary_job(spark, sf001), con, O.ORDER_ITEMS_SUMMARY_SQL)
    assert_same_rows(O.stg_line_items_job(spark, sf001), con, O.STG_LINE_ITEMS_SQL)


def test_fct_orders_plan_prunes_and_preaggregates(spark, sf001):
    plan = O.fct_orders(read_source(spark, sf001, "orders"),
                        read_source(spark, sf001, "lineitem"))._jdf.queryExecution().executedPlan().toString()
    assert "partial_sum" in plan
    assert "ReadSchema: struct<l_orderkey:bigint,l_extendedprice:double>" in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_one_date_spreads_over_several_tasks(spark):
    rows = spark.range(6000).selectExpr("id AS order_key", "DATE'2024-01-01' AS order_date")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        parts = O.sort_by_date(rows).select(F.spark_partition_id().alias("p")).distinct().count()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert parts > 1


def test_staging_view_shows_files_added_later(spark, new_folder):
    folder = new_folder("src")
    rows = spark.range(10).selectExpr("id AS o_orderkey", "id AS o_custkey", "'F' AS o_orderstatus",
                                      "1.0D AS o_totalprice", "TIMESTAMP_NTZ'2024-01-01 00:00:00' AS o_orderdate")
    rows.write.parquet(f"{folder}/orders.parquet")
    assert O.stg_orders_job(spark, folder).count() == 10
    rows.write.mode("append").parquet(f"{folder}/orders.parquet")
    assert spark.table(f"{job_database(spark, folder)}.stg_orders").count() == 20


def test_order_item_views_follow_their_sources_in_any_session(spark, new_folder):
    folder = new_folder("items_src")
    orders = spark.range(4).selectExpr("id AS o_orderkey", "id AS o_custkey", "'F' AS o_orderstatus",
                                       "1.0D AS o_totalprice", "TIMESTAMP_NTZ'2024-01-01 00:00:00' AS o_orderdate")
    lines = spark.range(4).selectExpr("id + 2 AS l_orderkey", "id AS l_linenumber", "id AS l_partkey", "1.0D AS l_quantity",
                                      "0.1D AS l_extendedprice", "0.0D AS l_discount", "0.0D AS l_tax")
    orders.write.parquet(f"{folder}/orders.parquet")
    lines.write.parquet(f"{folder}/lineitem.parquet")
    assert O.order_items_job(spark, folder).count() == 2
    assert O.order_items_summary_job(spark, folder).count() == 2
    lines.write.mode("append").parquet(f"{folder}/lineitem.parquet")
    other, database = spark.newSession(), job_database(spark, folder)
    assert other.table(f"{database}.order_items").count() == 4
    assert {tuple(r) for r in other.table(f"{database}.order_items_summary").collect()} == {(2, 0.2), (3, 0.2)}


def test_fact_checks_report_bad_stored_rows(spark, new_folder):
    from tessera.plans import order_quality as Q
    from tessera.sources.store import replace_table
    folder = new_folder("fact_src")
    orders = "o_orderkey bigint, o_custkey bigint, o_orderstatus string, o_totalprice double, o_orderdate timestamp_ntz"
    spark.createDataFrame([(1, 1, "F", 1.0, None)], orders).write.parquet(f"{folder}/orders.parquet")
    # Made-up fact rows: a repeated key, a missing key, an unknown order and status.
    replace_table(spark.createDataFrame([(1, "F"), (1, "F"), (None, "O"), (5, "X")], "order_key bigint, status_code string"),
                  f"{job_database(spark, folder)}.fct_orders")
    assert [r.value for r in Q.check_fct_orders_key_unique_job(spark, folder).collect()] == [1]
    assert Q.check_fct_orders_key_not_null_job(spark, folder).count() == 1
    assert [r.order_key for r in Q.check_fct_orders_relationship_job(spark, folder).collect()] == [5]
    assert [r.value for r in Q.check_fct_orders_status_values_job(spark, folder).collect()] == ["X"]


def test_monthly_sales_match_reference_and_the_fact_table(spark, sf001, odd):
    for source in (sf001, odd):
        assert_same_rows(O.monthly_sales_job(spark, source), duck_over(source), O.MONTHLY_SALES_SQL)
    sales = O.monthly_sales_job(spark, sf001).agg(F.sum("gross_sales"), F.sum("n_orders")).first()
    orders, lines = read_source(spark, sf001, "orders"), read_source(spark, sf001, "lineitem")
    fact = O.fct_orders(orders, lines).agg(F.sum("gross_item_sales_amount"), F.count("*")).first()
    assert abs(sales[0] - fact[0]) < 0.01 and sales[1] == fact[1]
