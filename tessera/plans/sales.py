"""Sales analysis on the order mart: how customers return after their first
month, and which parts they order together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.plans.orders import FCT_ORDERS_SQL, ORDER_ITEMS_SQL, fct_orders
from tessera.sources.tables import read_source


def order_retention(orders: DataFrame) -> DataFrame:
    """Follow customers by the month of their first order: cohort_month,
    months_since_first, n_customers, n_active, n_orders, gross_sales.

    ``orders`` are rows of the order fact table; those without a customer or a
    date are left out.  Every cohort has a row for each month up to the last
    one with any order, also where nobody of it ordered.

    Orders are added up per customer and month first, so the windows see at
    most one row per month of a customer, however many orders they placed.
    """
    by_month = (orders.where("customer_key is not null and order_date is not null")
                      .groupBy("customer_key", F.trunc("order_date", "MM").alias("month"))
                      .agg(F.count(F.lit(1)).alias("n_orders"),
                           F.sum(F.col("gross_item_sales_amount").cast("decimal(28,2)")).alias("gross")))
    cohort = F.min("month").over(Window.partitionBy("customer_key"))
    active = (by_month.withColumn("cohort_month", cohort)
                      .groupBy("cohort_month", "month")
                      .agg(F.count(F.lit(1)).alias("n_active"), F.sum("n_orders").alias("n_orders"),
                           F.sum("gross").alias("gross")))
    # From here on there is one row per pair of months.
    last_month = active.agg(F.max("month")).scalar()
    months = Window.partitionBy("cohort_month").orderBy("month")
    until = F.coalesce(F.add_months(F.lead("month").over(months), -1), last_month)
    dense = (active.select("*", F.first("n_active").over(months).alias("n_customers"), until.alias("until"))
                   .select("*", F.explode(F.sequence("month", "until", F.expr("INTERVAL 1 MONTH"))).alias("at")))
    ordered = F.col("at") == F.col("month")

    def or_none(column: str) -> F.Column:
        return F.when(ordered, F.coalesce(column, F.lit(0))).otherwise(F.lit(0))

    return dense.select(
        "cohort_month", F.months_between("at", "cohort_month").cast("int").alias("months_since_first"), "n_customers",
        or_none("n_active").alias("n_active"), or_none("n_orders").alias("n_orders"),
        or_none("gross").cast("double").alias("gross_sales"))


# Rows, or pairs of parts, that one task handles, and the most tasks of a step.
SHARE = 500_000
MOST_TASKS = 10_000


def parts_ordered_together(orders: DataFrame, lineitem: DataFrame, share: int = SHARE) -> DataFrame:
    """Every pair of parts that some order contains: part_key_a (the smaller),
    part_key_b, n_orders and lift, which is above 1 for parts that meet more
    often than chance would have it.

    Repeated lines of a part count once in an order.  Lines without a part, or
    whose order does not exist, are left out.

    Orders hold many more pairs than lines, so the size of the lines says
    little about the memory that their pairs take.  The pairs are counted
    first, and dealt out so that a task has about ``share`` of them.  Only the
    pairs of one order stay together.
    """
    cores = orders.sparkSession.sparkContext.defaultParallelism

    def tasks(rows: int) -> int:
        return max(cores, min(-(-rows // share), MOST_TASKS))

    baskets = (lineitem.where("l_partkey is not null")
                       .select(F.col("l_orderkey").alias("order_key"), F.col("l_partkey").alias("part_key"))
                       .repartition(tasks(lineitem.count()), "order_key").distinct()
                       .join(orders.select(F.col("o_orderkey").alias("order_key")), "order_key", "left_semi"))
    n_baskets, n_pairs = (baskets.groupBy("order_key").agg(F.count(F.lit(1)).alias("n"))
                                 .agg(F.count(F.lit(1)), F.coalesce(F.sum(F.expr("n * (n - 1) div 2")), F.lit(0)))).first()
    # Each part brings its number of orders into the pairs: there are fewer lines than pairs to look it up for.
    parts = baskets.groupBy("part_key").agg(F.count(F.lit(1)).cast("double").alias("n"))
    dealt = baskets.join(parts, "part_key").repartition(tasks(n_pairs), "order_key")
    a, b = dealt.alias("a"), dealt.alias("b")
    return (a.join(b, (F.col("a.order_key") == F.col("b.order_key")) & (F.col("a.part_key") < F.col("b.part_key")))
             .select(F.col("a.part_key").alias("part_key_a"), F.col("b.part_key").alias("part_key_b"),
                     (F.col("a.n") * F.col("b.n")).alias("by_chance"))
             .repartition(tasks(n_pairs), "part_key_a", "part_key_b")
             .groupBy("part_key_a", "part_key_b")
             .agg(F.count(F.lit(1)).alias("n_orders"), F.first("by_chance").alias("by_chance"))
             .select("part_key_a", "part_key_b", "n_orders",
                     (F.col("n_orders") * F.lit(float(n_baskets)) / F.col("by_chance")).alias("lift")))


def customer_order_retention_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return order_retention(fct_orders(read_source(spark, source_dir, "orders"),
                                      read_source(spark, source_dir, "lineitem")))


def parts_ordered_together_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return parts_ordered_together(read_source(spark, source_dir, "orders"), read_source(spark, source_dir, "lineitem"))


# Reference SQL (DuckDB).
CUSTOMER_ORDER_RETENTION_SQL = f"""
WITH placed AS (SELECT customer_key, date_trunc('month', order_date) AS month,
                       CAST(gross_item_sales_amount AS DECIMAL(28,2)) AS gross
                FROM ({FCT_ORDERS_SQL}) f WHERE customer_key IS NOT NULL AND order_date IS NOT NULL),
firsts AS (SELECT customer_key, min(month) AS cohort FROM placed GROUP BY customer_key),
sizes AS (SELECT cohort, count(*) AS n_customers FROM firsts GROUP BY cohort),
grid AS (SELECT cohort, n_customers,
                unnest(generate_series(cohort, (SELECT max(month) FROM placed), INTERVAL 1 MONTH)) AS month FROM sizes)
SELECT CAST(g.cohort AS DATE) AS cohort_month,
       CAST(date_diff('month', g.cohort, g.month) AS INTEGER) AS months_since_first,
       any_value(g.n_customers) AS n_customers, count(DISTINCT p.customer_key) AS n_active,
       count(p.customer_key) AS n_orders, CAST(coalesce(sum(p.gross), 0) AS DOUBLE) AS gross_sales
FROM grid g LEFT JOIN (SELECT * FROM placed JOIN firsts USING (customer_key)) p
  ON p.cohort = g.cohort AND p.month = g.month
GROUP BY g.cohort, g.month
"""

PARTS_ORDERED_TOGETHER_SQL = f"""
WITH baskets AS (SELECT DISTINCT order_key, part_key FROM ({ORDER_ITEMS_SQL}) i WHERE part_key IS NOT NULL),
parts AS (SELECT part_key, count(*) AS n FROM baskets GROUP BY part_key),
pairs AS (SELECT a.part_key AS part_key_a, b.part_key AS part_key_b, count(*) AS n_orders
          FROM baskets a JOIN baskets b ON a.order_key = b.order_key AND a.part_key < b.part_key GROUP BY 1, 2)
SELECT part_key_a, part_key_b, n_orders,
       CAST(n_orders AS DOUBLE) * (SELECT count(DISTINCT order_key) FROM baskets) / (a.n * b.n) AS lift
FROM pairs JOIN parts a ON a.part_key = part_key_a JOIN parts b ON b.part_key = part_key_b
"""
