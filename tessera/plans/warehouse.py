"""Building the whole warehouse, and its daily run."""

from __future__ import annotations

from datetime import date, timedelta
from functools import reduce

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tessera.plans import customers, interest, orders, pii, staging
from tessera.session import job_database
from tessera.sources.store import read_table, replace_table
from tessera.sources.tables import read_source

VIEWS = ["stg_orders", "stg_line_items", "order_items", "order_items_summary", "customer_masked_view",
         "customer_detail_masked_view"]
TABLES = ["fct_orders", "account_interest", "customer_even", "customer_odd", "customer_full_load",
          "customer_denormalized_full", "customer_detail_publish", "customer_clustered_publish",
          "customer_tagged_publish", "customer_pii_publish", "incremental_run_log"]


def _count_relations(spark: SparkSession, db: str) -> list[Row]:
    """The rows of every relation, as a later session reads them."""
    later = spark.newSession()
    counts = [read_table(later, f"{db}.{name}").agg(F.count(F.lit(1)).alias("n_rows"))
              .select(F.lit(name).alias("relation"), F.lit(kind).alias("kind"), "n_rows")
              for kind, names in (("view", VIEWS), ("table", TABLES)) for name in names]
    return reduce(DataFrame.unionByName, counts).collect()


def _build(spark: SparkSession, source_dir: str, first=None, last=None) -> None:
    """Build every relation, or merge the customer changes from ``first`` to
    ``last`` into the incremental tables and build the others anew.

    Tables are replaced one by one, each in one step.  Views are stored as
    definitions.  The detail table that the customer contact table deletes
    from is a working copy of the source, made after its other readers are done.
    """
    db = job_database(spark, source_dir)
    anew = first is None
    feed, addresses = (read_source(spark, source_dir, t) for t in ("customer_data", "customer_address_data"))
    orders.publish_order_views(spark, source_dir)
    orders.fct_orders_job(spark, source_dir)
    interest.interest_parity_split_job(spark, source_dir)
    customers.load_customers(spark, feed, f"{db}.customer_full_load", day=first, full_refresh=anew)
    customers.load_customers_denormalized(spark, feed, addresses, f"{db}.customer_denormalized_full",
                                          min_date=first, max_date=last, full_refresh=anew)
    pii.customer_detail_masked_view_job(spark, source_dir)
    staging.append_run_log(spark, read_table(spark, f"{db}.customer_detail_publish"), f"{db}.incremental_run_log",
                           full_refresh=anew)
    pii.customer_clustered_publish_job(spark, source_dir)
    pii.customer_tagged_publish_job(spark, source_dir)
    replace_table(read_source(spark, source_dir, "customer_detail"), f"{db}.customer_detail")
    pii.customer_masked_view_job(spark, source_dir, detail_table=f"{db}.customer_detail")


def build_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build every table and view of the warehouse from its sources, and list
    them with the rows that a later session reads: relation, kind, n_rows."""
    _build(spark, source_dir)
    rows = _count_relations(spark, job_database(spark, source_dir))
    return spark.createDataFrame(rows, "relation string, kind string, n_rows bigint")


def run_day(spark: SparkSession, source_dir: str, day: str) -> DataFrame:
    """The daily run on a built warehouse: merge the customer changes of
    ``day``, append to the run log, and build every other relation anew.

    Returns relation, kind, rows_before and rows_after.  A second run of the
    same day changes only the run log.  A merge that fails leaves its table
    as it was, and the run can be repeated.
    """
    db = job_database(spark, source_dir)
    before = {r.relation: r.n_rows for r in _count_relations(spark, db)}
    _build(spark, source_dir, day, str(date.fromisoformat(day) + timedelta(days=1)))
    rows = [(r.relation, r.kind, before[r.relation], r.n_rows) for r in _count_relations(spark, db)]
    return spark.createDataFrame(rows, "relation string, kind string, rows_before bigint, rows_after bigint")


WAREHOUSE_BUILD_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS relation, '{'view' if name in VIEWS else 'table'}' AS kind, COUNT(*) AS n_rows FROM ({sql}) q"
    for name, sql in {
        "stg_orders": orders.STG_ORDERS_SQL, "stg_line_items": orders.STG_LINE_ITEMS_SQL,
        "order_items": orders.ORDER_ITEMS_SQL, "order_items_summary": orders.ORDER_ITEMS_SUMMARY_SQL,
        "customer_masked_view": pii.CUSTOMER_MASKED_VIEW_SQL,
        "customer_detail_masked_view": pii.CUSTOMER_DETAIL_MASKED_VIEW_SQL,
        "fct_orders": orders.FCT_ORDERS_SQL, "account_interest": interest.ACCOUNT_INTEREST_SQL,
        "customer_even": f"SELECT * FROM ({interest.INTEREST_PARITY_SPLIT_SQL}) p WHERE parity = 'even'",
        "customer_odd": f"SELECT * FROM ({interest.INTEREST_PARITY_SPLIT_SQL}) p WHERE parity = 'odd'",
        "customer_full_load": customers.CUSTOMER_FULL_LOAD_SQL,
        "customer_denormalized_full": customers.CUSTOMER_DENORMALIZED_FULL_SQL,
        "customer_detail_publish": pii.CUSTOMER_DETAIL_PUBLISH_SQL,
        "customer_clustered_publish": pii.CUSTOMER_CLUSTERED_PUBLISH_SQL,
        "customer_tagged_publish": pii.CUSTOMER_CLUSTERED_PUBLISH_SQL,
        "customer_pii_publish": pii.CUSTOMER_ROW_NUMBER_SQL,
        "incremental_run_log": pii.CUSTOMER_DETAIL_PUBLISH_SQL,
    }.items())
