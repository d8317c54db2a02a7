"""Declared tests of the order mart and its sources, and the report that
runs them together after building the fact table."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.quality import (
    Check,
    check_accepted_values,
    check_not_null,
    check_relationships,
    check_unique,
    quality_report,
    require_passing,
)
from tessera.plans import orders as O
from tessera.session import job_database
from tessera.sources.store import append_table, read_table, replace_table, table_exists
from tessera.sources.tables import read_source

# Order statuses the fact table may hold.
ORDER_STATUSES = ["P", "O", "F"]


def _fct(spark: SparkSession, source_dir: str) -> DataFrame:
    """The stored fact table, built first if there is none."""
    table = f"{job_database(spark, source_dir)}.fct_orders"
    return read_table(spark, table) if table_exists(spark, table) else O.fct_orders_job(spark, source_dir)


def check_orders_key_unique_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return check_unique(read_source(spark, source_dir, "orders"), "o_orderkey")


def check_orders_key_not_null_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return check_not_null(read_source(spark, source_dir, "orders"), "o_orderkey")


def check_lineitem_orders_relationship_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return check_relationships(read_source(spark, source_dir, "lineitem"), "l_orderkey",
                               read_source(spark, source_dir, "orders"), "o_orderkey")


def check_fct_orders_key_unique_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return check_unique(_fct(spark, source_dir), "order_key")


def check_fct_orders_key_not_null_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return check_not_null(_fct(spark, source_dir), "order_key")


def check_fct_orders_relationship_job(spark: SparkSession, source_dir: str) -> DataFrame:
    stg = O.stg_orders(read_source(spark, source_dir, "orders"))
    return check_relationships(_fct(spark, source_dir), "order_key", stg, "order_key")


def check_fct_orders_status_values_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return check_accepted_values(_fct(spark, source_dir), "status_code", ORDER_STATUSES)


def check_order_item_key_unique_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return check_unique(O.stg_line_items(read_source(spark, source_dir, "lineitem")),
                        "order_item_key")


def order_mart_checks(orders: DataFrame, lineitem: DataFrame, fct: DataFrame,
                      severities: dict[str, str] | None = None) -> list[Check]:
    """The seven declared tests: three on the sources, four on the fact.
    ``severities`` replaces the declared severity of the tests that it names."""
    stg = O.stg_orders(orders)
    checks = [
        Check("unique_orders_o_orderkey", check_unique(orders, "o_orderkey")),
        Check("not_null_orders_o_orderkey", check_not_null(orders, "o_orderkey")),
        Check("relationships_lineitem_l_orderkey_orders",
              check_relationships(lineitem, "l_orderkey", orders, "o_orderkey")),
        Check("unique_fct_orders_order_key", check_unique(fct, "order_key")),
        Check("not_null_fct_orders_order_key", check_not_null(fct, "order_key")),
        Check("relationships_fct_orders_order_key_stg_orders",
              check_relationships(fct, "order_key", stg, "order_key"), severity="warn"),
        Check("accepted_values_fct_orders_status_code",
              check_accepted_values(fct, "status_code", ORDER_STATUSES)),
    ]
    return [replace(c, severity=(severities or {}).get(c.name, c.severity)) for c in checks]


def record_test_run(spark: SparkSession, checks: list[Check], run_at: datetime, history: str) -> DataFrame:
    """Run ``checks``, append their results to the ``history`` table, and fail
    the run (``ChecksFailed``) if an error-severity check failed.

    Each row also has the check's status in the latest earlier run, so that a
    warning which turns into an error shows.  Rows of earlier runs stay as they
    are; a run is recorded whether it fails or not.
    """
    report = quality_report(checks).withColumn("run_at", F.lit(run_at).cast("timestamp_ntz"))
    if table_exists(spark, history):
        earlier = read_table(spark, history).where(F.col("run_at") < F.lit(run_at).cast("timestamp_ntz"))
    else:
        earlier = report.limit(0)
    previous = earlier.groupBy("check_name").agg(F.max_by("status", "run_at").alias("previous_status"))
    rows = report.join(previous, "check_name", "left").select(
        "run_at", "check_name", "severity", "failures", "status", "previous_status")
    append_table(rows, history)
    return require_passing(read_table(spark, history).where(F.col("run_at") == F.lit(run_at).cast("timestamp_ntz")))


def order_mart_quality_report_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the fact table, then test it and its sources in one report.

    Every test runs (a failing one never stops the others) and the report is
    stored as the record of the run before it is returned."""
    db = job_database(spark, source_dir)
    fct = O.build_fct_orders(spark, source_dir, f"{db}.fct_orders")
    checks = order_mart_checks(read_source(spark, source_dir, "orders"),
                               read_source(spark, source_dir, "lineitem"), fct)
    replace_table(quality_report(checks), f"{db}.order_mart_test_results")
    return read_table(spark, f"{db}.order_mart_test_results")


def order_mart_test_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """The scheduled test run: the stored report, and a failed run
    (``ChecksFailed``) when any error-severity test failed."""
    return require_passing(order_mart_quality_report_job(spark, source_dir))


# Reference SQL (DuckDB) for the checks.
CHECK_ORDERS_KEY_UNIQUE_SQL = """
SELECT o_orderkey AS value, COUNT(*) AS n_records FROM orders
WHERE o_orderkey IS NOT NULL GROUP BY o_orderkey HAVING COUNT(*) > 1
"""

CHECK_ORDERS_KEY_NOT_NULL_SQL = "SELECT * FROM orders WHERE o_orderkey IS NULL"

CHECK_LINEITEM_ORDERS_RELATIONSHIP_SQL = """
SELECT * FROM lineitem l WHERE l.l_orderkey IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM orders o WHERE o.o_orderkey = l.l_orderkey)
"""

CHECK_FCT_ORDERS_KEY_UNIQUE_SQL = f"""
SELECT order_key AS value, COUNT(*) AS n_records FROM ({O.FCT_ORDERS_SQL}) f
WHERE order_key IS NOT NULL GROUP BY order_key HAVING COUNT(*) > 1
"""

CHECK_FCT_ORDERS_KEY_NOT_NULL_SQL = f"SELECT * FROM ({O.FCT_ORDERS_SQL}) f WHERE order_key IS NULL"

CHECK_FCT_ORDERS_RELATIONSHIP_SQL = f"""
SELECT * FROM ({O.FCT_ORDERS_SQL}) f WHERE f.order_key IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM ({O.STG_ORDERS_SQL}) s WHERE s.order_key = f.order_key)
"""

CHECK_FCT_ORDERS_STATUS_VALUES_SQL = f"""
SELECT status_code AS value, COUNT(*) AS n_records FROM ({O.FCT_ORDERS_SQL}) f
WHERE status_code IS NOT NULL AND status_code NOT IN ('P', 'O', 'F') GROUP BY status_code
"""

CHECK_ORDER_ITEM_KEY_UNIQUE_SQL = f"""
SELECT order_item_key AS value, COUNT(*) AS n_records FROM ({O.STG_LINE_ITEMS_SQL}) l
GROUP BY order_item_key HAVING COUNT(*) > 1
"""


def _report_row(name: str, severity: str, check_sql: str) -> str:
    status = f"CASE WHEN n = 0 THEN 'pass' WHEN '{severity}' = 'warn' THEN 'warn' ELSE 'fail' END"
    return (f"SELECT '{name}' AS check_name, '{severity}' AS severity, n AS failures, {status} AS status "
            f"FROM (SELECT COUNT(*) AS n FROM ({check_sql}) c) x")


ORDER_MART_QUALITY_REPORT_SQL = "\nUNION ALL\n".join([
    _report_row("unique_orders_o_orderkey", "error", CHECK_ORDERS_KEY_UNIQUE_SQL),
    _report_row("not_null_orders_o_orderkey", "error", CHECK_ORDERS_KEY_NOT_NULL_SQL),
    _report_row("relationships_lineitem_l_orderkey_orders", "error",
                CHECK_LINEITEM_ORDERS_RELATIONSHIP_SQL),
    _report_row("unique_fct_orders_order_key", "error", CHECK_FCT_ORDERS_KEY_UNIQUE_SQL),
    _report_row("not_null_fct_orders_order_key", "error", CHECK_FCT_ORDERS_KEY_NOT_NULL_SQL),
    _report_row("relationships_fct_orders_order_key_stg_orders", "warn",
                CHECK_FCT_ORDERS_RELATIONSHIP_SQL),
    _report_row("accepted_values_fct_orders_status_code", "error",
                CHECK_FCT_ORDERS_STATUS_VALUES_SQL),
])
