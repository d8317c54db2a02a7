"""Data-quality checks, the report, contracts and freshness."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import types as T

from tessera.operators import quality as Q
from tessera.plans import order_quality
from tessera.plans.staging import FRESHNESS_SQL, dim_product_freshness_job

from .conftest import assert_same_rows, duck_over


def test_check_unique_counts_non_null_repeats(spark):
    df = spark.createDataFrame([(1,), (1,), (2,), (None,), (None,)], "k bigint")
    assert [tuple(r) for r in Q.check_unique(df, "k").collect()] == [(1, 2)]


def test_accepted_values_is_exact(spark):
    df = spark.createDataFrame([("P",), ("X",), ("X",), (None,), ("p",), ("O ",)], "s string")
    got = sorted(tuple(r) for r in Q.check_accepted_values(df, "s", ["P", "O", "F"]).collect())
    assert got == [("O ", 1), ("X", 2), ("p", 1)]


def test_not_null_and_relationships_fail_on_bad_rows(spark):
    child = spark.createDataFrame([(1,), (2,), (None,), (2,)], "k bigint")
    parent = spark.createDataFrame([(1,), (None,)], "id bigint")
    assert Q.check_not_null(child, "k").count() == 1
    assert [r.k for r in Q.check_relationships(child, "k", parent, "id").collect()] == [2, 2]


def test_report_grades_by_severity(spark):
    bad = spark.createDataFrame([(1,)], "x int")
    good = bad.where("x > 5")
    rows = {r.check_name: (r.failures, r.status) for r in Q.quality_report([
        Q.Check("a", bad), Q.Check("b", bad, severity="warn"), Q.Check("c", good)]).collect()}
    assert rows == {"a": (1, "fail"), "b": (1, "warn"), "c": (0, "pass")}


def test_order_mart_report_matches_reference(spark, sf001):
    con = duck_over(sf001)
    got = order_quality.order_mart_quality_report_job(spark, sf001)
    rows = assert_same_rows(got, con, order_quality.ORDER_MART_QUALITY_REPORT_SQL)
    assert len(rows) == 7


def test_order_checks_match_reference(spark, sf001):
    con = duck_over(sf001)
    pairs = [
        (order_quality.check_orders_key_unique_job, order_quality.CHECK_ORDERS_KEY_UNIQUE_SQL),
        (order_quality.check_lineitem_orders_relationship_job,
         order_quality.CHECK_LINEITEM_ORDERS_RELATIONSHIP_SQL),
        (order_quality.check_fct_orders_status_values_job,
         order_quality.CHECK_FCT_ORDERS_STATUS_VALUES_SQL),
        (order_quality.check_order_item_key_unique_job, order_quality.CHECK_ORDER_ITEM_KEY_UNIQUE_SQL),
    ]
    for job, sql in pairs:
        assert_same_rows(job(spark, sf001), con, sql)


def test_line_keys_repeat_on_this_data(spark, sf001):
    assert order_quality.check_order_item_key_unique_job(spark, sf001).count() > 0


def test_contract_differences():
    schema = T.StructType([T.StructField("Customer_ID", T.IntegerType()),
                           T.StructField("interest_earned", T.FloatType()),
                           T.StructField("extra", T.StringType())])
    diffs = Q.contract_differences(schema, {"customer_id": Q.INTEGRAL, "interest_earned": Q.FLOAT64,
                                            "missing": Q.TEXT})
    assert diffs == [("extra", None, "string"), ("interest_earned", "double", "float"),
                     ("missing", "text", None)]


def test_enforce_contract_refuses_and_orders(spark):
    df = spark.createDataFrame([(1.0, 2)], "interest_earned double, CUSTOMER_ID int")
    out = Q.enforce_contract(df, {"customer_id": Q.INTEGRAL, "interest_earned": Q.FLOAT64})
    assert out.columns == ["customer_id", "interest_earned"]
    with pytest.raises(Q.ContractViolation):
        Q.enforce_contract(df.selectExpr("cast(interest_earned as float) interest_earned", "CUSTOMER_ID"),
                           {"customer_id": Q.INTEGRAL, "interest_earned": Q.FLOAT64})


@pytest.mark.parametrize("now,status", [("2024-01-31 06:00:00", "pass"),
                                        ("2024-01-31 18:00:00", "warn"),
                                        ("2024-02-01 06:00:01", "error")])
def test_freshness_grades(spark, now, status):
    df = spark.createDataFrame([("2024-01-31 00:00:00",), (None,)], "t string") \
        .selectExpr("to_timestamp_ntz(t) AS load_dt")
    row = Q.source_freshness(df, "load_dt", now).first()
    assert row.status == status


def test_freshness_empty_is_error(spark):
    df = spark.createDataFrame([(None,)], "load_dt timestamp_ntz")
    row = Q.source_freshness(df, "load_dt", "2024-01-01 00:00:00").first()
    assert (row.max_loaded_at, row.age_seconds, row.status) == (None, None, "error")


def test_dim_product_freshness_matches_reference(spark, sf001):
    assert_same_rows(dim_product_freshness_job(spark, sf001), duck_over(sf001), FRESHNESS_SQL)


def test_freshness_ignores_session_time_zone(spark):
    df = spark.createDataFrame([("2024-03-10 01:30:00",)], "t string") \
        .selectExpr("to_timestamp_ntz(t) AS load_dt")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        row = Q.source_freshness(df, "load_dt", "2024-03-10 13:30:00.5").first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert (row.age_seconds, row.status) == (12 * 3600, "warn")  # half a second past the limit


def test_require_passing_raises_only_for_errors(spark):
    bad = spark.createDataFrame([(1,)], "x int")
    warn_only = Q.quality_report([Q.Check("w", bad, severity="warn"), Q.Check("ok", bad.where("x > 1"))])
    assert Q.require_passing(warn_only).count() == 2
    with pytest.raises(Q.ChecksFailed, match="e"):
        Q.require_passing(Q.quality_report([Q.Check("e", bad), Q.Check("w", bad, severity="warn")]))


def test_order_mart_test_run_fails_on_error_checks(spark, new_folder):
    # Made-up orders with a repeated key and an unknown status, for the test.
    folder = new_folder("mart_src")
    spark.createDataFrame([(1, 7, "F", 1.0, None, "1"), (1, 7, "X", 1.0, None, "1")],
                          "o_orderkey bigint, o_custkey bigint, o_orderstatus string, o_totalprice double, "
                          "o_orderdate timestamp_ntz, o_orderpriority string") \
        .write.parquet(f"{folder}/orders.parquet")
    spark.createDataFrame([(1, 2, 3, 1, 1.0, 2.5, 0.0, 0.0, "N", "O", None)],
                          "l_orderkey bigint, l_partkey bigint, l_suppkey bigint, l_linenumber int, "
                          "l_quantity double, l_extendedprice double, l_discount double, l_tax double, "
                          "l_returnflag string, l_linestatus string, l_shipdate timestamp_ntz") \
        .write.parquet(f"{folder}/lineitem.parquet")
    report = {r.check_name: r.status for r in order_quality.order_mart_quality_report_job(spark, folder).collect()}
    assert report["unique_orders_o_orderkey"] == "fail"
    assert report["accepted_values_fct_orders_status_code"] == "fail"
    assert report["relationships_lineitem_l_orderkey_orders"] == "pass"
    with pytest.raises(Q.ChecksFailed):
        order_quality.order_mart_test_run(spark, folder)


def test_every_test_run_is_kept(spark, table_name):
    history = table_name("test_history")
    bad = spark.createDataFrame([(1,), (1,)], "a int")
    runs = [("warn", bad), ("error", bad), ("error", bad.distinct())]
    before = []
    for day, (severity, df) in enumerate(runs, start=1):
        checks = [Q.Check("unique_a", Q.check_unique(df, "a"), severity), Q.Check("not_null_a", Q.check_not_null(df, "a"))]
        if day == 2:
            with pytest.raises(Q.ChecksFailed, match="unique_a"):
                order_quality.record_test_run(spark, checks, dt.datetime(2024, 4, day), history)
        else:
            assert order_quality.record_test_run(spark, checks, dt.datetime(2024, 4, day), history).count() == 2
        rows = sorted(tuple(r) for r in spark.table(history).collect())
        assert rows[:len(before)] == before
        before = rows
    assert [(r[0].day, r[3], r[4], r[5]) for r in before if r[1] == "unique_a"] == [
        (1, 1, "warn", None), (2, 1, "fail", "warn"), (3, 0, "pass", "fail")]
