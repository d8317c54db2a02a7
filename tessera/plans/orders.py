"""Order mart: staged views over orders and line items, the order-items
join, gross sales per order, and the order fact table.

Plan of the fact table (three exchanges): line items are aggregated per
order key with a partial aggregation before the shuffle (about four lines
per order collapse to one row per task and key), joined to orders on the
key, then range-partitioned on order_date for the sorted write.  Order keys
are unique in the order source, so summing lines before the join equals
summing the order-items join; ``check_orders_key_unique`` guards that
assumption in the quality report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.columns import NULL_KEY_SENTINEL, surrogate_key
from tessera.session import job_database
from tessera.sources.store import read_table, replace_table
from tessera.sources.tables import read_source, source_path

MONEY = "decimal(18,2)"


def stg_orders(orders: DataFrame) -> DataFrame:
    """Orders under the mart's column names, values unchanged."""
    return orders.select(
        F.col("o_orderkey").alias("order_key"),
        F.col("o_custkey").alias("customer_key"),
        F.col("o_orderstatus").alias("status_code"),
        F.col("o_totalprice").alias("total_price"),
        F.col("o_orderdate").alias("order_date"),
    )


def stg_line_items(lineitem: DataFrame) -> DataFrame:
    """Line items under the mart's names plus a hashed line key.

    order_item_key = md5 of order key and line number joined by '-'; it is
    not unique when a line number repeats within an order.
    """
    return lineitem.select(
        surrogate_key("l_orderkey", "l_linenumber").alias("order_item_key"),
        F.col("l_orderkey").alias("order_key"),
        F.col("l_partkey").alias("part_key"),
        F.col("l_linenumber").alias("line_number"),
        F.col("l_quantity").alias("quantity"),
        F.col("l_extendedprice").alias("extended_price"),
        F.col("l_discount").alias("discount_percentage"),
        F.col("l_tax").alias("tax_rate"),
    )


def _gross(price: str) -> F.Column:
    # Prices are taken at two decimals and summed exactly; NULLs add nothing.
    return F.sum(F.col(price).cast(MONEY)).cast("double")


def fct_orders(orders: DataFrame, lineitem: DataFrame) -> DataFrame:
    """One row per order that has lines, with its gross line sales."""
    line_totals = (lineitem.where(F.col("l_orderkey").isNotNull())
                           .groupBy(F.col("l_orderkey").alias("order_key"))
                           .agg(_gross("l_extendedprice").alias("gross_item_sales_amount")))
    return stg_orders(orders).join(line_totals, "order_key", "inner")


def monthly_sales(orders: DataFrame, lineitem: DataFrame) -> DataFrame:
    """Orders, customers and sales before tax per calendar month of the orders
    that have lines; orders without a date are a month of their own (NULL).

    Lines are added up per order first, so an order and its customer count once
    beside sums over its lines.  A line without a price adds nothing, and one
    without a discount has none.
    """
    price = F.col("l_extendedprice").cast(MONEY)
    discount = price * F.coalesce(F.col("l_discount").cast("decimal(10,8)"), F.lit(0))
    lines = (lineitem.where(F.col("l_orderkey").isNotNull())
                     .groupBy(F.col("l_orderkey").alias("order_key"))
                     .agg(F.sum(price).alias("gross"), F.sum(discount).alias("discount")))
    gross, discounts = (F.coalesce(F.sum(c), F.lit(0)) for c in ("gross", "discount"))
    return (stg_orders(orders).join(lines, "order_key")
            .groupBy(F.trunc("order_date", "MM").alias("order_month"))
            .agg(F.count(F.lit(1)).alias("n_orders"), F.count_distinct("customer_key").alias("n_customers"),
                 gross.cast("double").alias("gross_sales"), discounts.cast("double").alias("discount_amount"),
                 (gross - discounts).cast("double").alias("net_sales")))


def sort_by_date(df: DataFrame, column: str = "order_date") -> DataFrame:
    """Total ascending order with NULLs last.  Rows of one date are ordered by
    key, so a date with very many orders is not one task's work."""
    return df.orderBy(F.col(column).asc_nulls_last(), F.col("order_key").asc_nulls_last())


# --- jobs -----------------------------------------------------------------

def _sources(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_source(spark, source_dir, "orders"), read_source(spark, source_dir, "lineitem")


def publish_source_view(spark: SparkSession, path: str, columns: list[str], name: str) -> DataFrame:
    """Publish ``columns`` of the Parquet source at ``path`` as a catalog view.

    The catalog keeps the view's text, so each use lists the source's files
    again, and with a shared metastore the view outlives the session.
    """
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT {', '.join(columns)} FROM parquet.`{path}`")
    return spark.table(name)


STG_ORDERS_COLUMNS = ["o_orderkey AS order_key", "o_custkey AS customer_key", "o_orderstatus AS status_code",
                      "o_totalprice AS total_price", "o_orderdate AS order_date"]
_LINE_KEY = ", ".join(f"coalesce(CAST({c} AS STRING), '{NULL_KEY_SENTINEL}')" for c in ("l_orderkey", "l_linenumber"))
STG_LINE_ITEMS_COLUMNS = [
    f"md5(concat_ws('-', {_LINE_KEY})) AS order_item_key", "l_orderkey AS order_key", "l_partkey AS part_key",
    "l_linenumber AS line_number", "l_quantity AS quantity", "l_extendedprice AS extended_price",
    "l_discount AS discount_percentage", "l_tax AS tax_rate"]


def stg_orders_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return publish_source_view(spark, source_path(source_dir, "orders"), STG_ORDERS_COLUMNS,
                               f"{job_database(spark, source_dir)}.stg_orders")


def stg_line_items_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return publish_source_view(spark, source_path(source_dir, "lineitem"), STG_LINE_ITEMS_COLUMNS,
                               f"{job_database(spark, source_dir)}.stg_line_items")


def publish_order_views(spark: SparkSession, source_dir: str) -> str:
    """Publish the staged orders and lines, their join and the sales per order
    as catalog views, and return their database.  Each use of the views reads
    the sources as they then are."""
    stg_orders_job(spark, source_dir)
    stg_line_items_job(spark, source_dir)
    database = job_database(spark, source_dir)
    spark.sql(f"""CREATE OR REPLACE VIEW {database}.order_items AS
        SELECT order_item_key, part_key, line_number, extended_price, order_key, customer_key, order_date
        FROM {database}.stg_line_items JOIN {database}.stg_orders USING (order_key)""")
    # Lines are added up per key before they meet the order keys, which are unique in the source.
    spark.sql(f"""CREATE OR REPLACE VIEW {database}.order_items_summary AS
        SELECT order_key, gross_item_sales_amount
        FROM (SELECT order_key, CAST(SUM(CAST(extended_price AS {MONEY})) AS DOUBLE) AS gross_item_sales_amount
              FROM {database}.stg_line_items WHERE order_key IS NOT NULL GROUP BY order_key)
        LEFT SEMI JOIN {database}.stg_orders USING (order_key)""")
    return database


def order_items_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each staged line with its order."""
    return spark.table(f"{publish_order_views(spark, source_dir)}.order_items")


def order_items_summary_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gross sales per order for lines whose order exists."""
    return spark.table(f"{publish_order_views(spark, source_dir)}.order_items_summary")


def build_fct_orders(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """Build the order fact table into ``table`` (replaced in one step,
    stored in ascending order_date) and return its stored rows."""
    orders, lineitem = _sources(spark, source_dir)
    replace_table(sort_by_date(fct_orders(orders, lineitem)), table)
    return read_table(spark, table)


def monthly_sales_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return monthly_sales(*_sources(spark, source_dir))


def fct_orders_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return build_fct_orders(spark, source_dir, f"{job_database(spark, source_dir)}.fct_orders")


# Reference SQL (DuckDB, tables as views under their names) stating what
# the mart returns, literally as staged views, join, sum and join.
STG_ORDERS_SQL = """
SELECT o_orderkey AS order_key, o_custkey AS customer_key, o_orderstatus AS status_code,
       o_totalprice AS total_price, o_orderdate AS order_date
FROM orders
"""

STG_LINE_ITEMS_SQL = f"""
SELECT md5(coalesce(CAST(l_orderkey AS VARCHAR), '{NULL_KEY_SENTINEL}') || '-' ||
           coalesce(CAST(l_linenumber AS VARCHAR), '{NULL_KEY_SENTINEL}')) AS order_item_key,
       l_orderkey AS order_key, l_partkey AS part_key, l_linenumber AS line_number,
       l_quantity AS quantity, l_extendedprice AS extended_price,
       l_discount AS discount_percentage, l_tax AS tax_rate
FROM lineitem
"""

ORDER_ITEMS_SQL = f"""
WITH l AS ({STG_LINE_ITEMS_SQL}), o AS ({STG_ORDERS_SQL})
SELECT l.order_item_key, l.part_key, l.line_number, l.extended_price, l.order_key,
       o.customer_key, o.order_date
FROM l JOIN o ON l.order_key = o.order_key
"""

ORDER_ITEMS_SUMMARY_SQL = f"""
SELECT order_key, CAST(SUM(CAST(extended_price AS DECIMAL(18,2))) AS DOUBLE) AS gross_item_sales_amount
FROM ({ORDER_ITEMS_SQL}) i
GROUP BY order_key
"""

FCT_ORDERS_SQL = f"""
SELECT o.order_key, o.customer_key, o.status_code, o.total_price, o.order_date,
       s.gross_item_sales_amount
FROM ({STG_ORDERS_SQL}) o JOIN ({ORDER_ITEMS_SUMMARY_SQL}) s ON o.order_key = s.order_key
"""

MONTHLY_SALES_SQL = """
WITH lines AS (SELECT l_orderkey, CAST(l_extendedprice AS DECIMAL(18,2)) AS price,
                      CAST(coalesce(l_discount, 0) AS DECIMAL(10,8)) AS discount FROM lineitem),
months AS (SELECT CAST(date_trunc('month', o_orderdate) AS DATE) AS order_month, * FROM orders
           WHERE o_orderkey IN (SELECT l_orderkey FROM lineitem)),
sales AS (SELECT order_month, coalesce(sum(price), 0) AS gross, coalesce(sum(price * discount), 0) AS discount
          FROM months JOIN lines ON l_orderkey = o_orderkey GROUP BY order_month)
SELECT m.order_month, count(*) AS n_orders, count(DISTINCT o_custkey) AS n_customers,
       CAST(any_value(gross) AS DOUBLE) AS gross_sales, CAST(any_value(s.discount) AS DOUBLE) AS discount_amount,
       CAST(any_value(gross - s.discount) AS DOUBLE) AS net_sales
FROM months m JOIN sales s ON s.order_month IS NOT DISTINCT FROM m.order_month GROUP BY m.order_month
"""
