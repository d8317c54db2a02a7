"""Profiles: each customer in one row, and every column of the raw sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.columns import change_time
from tessera.operators.profile import profile_columns
from tessera.plans.customers import ADDRESS_COLUMNS, CUSTOMER_COLUMNS
from tessera.plans.interest import ACCOUNT_INTEREST_SQL, account_interest
from tessera.sources import schemas
from tessera.sources.tables import read_source
from tessera.streaming.upserted import LEDGER_BALANCE_STREAM_SQL, ledger_balances

# The raw inputs of the warehouse.
PROFILED = ["orders", "lineitem", "transaction_data", "interest_rates", "upstream_python_asset", "customer_data",
            "customer_address_data", "customer_contact", "customer_detail", "stage_customer", "dim_product", "events"]


def current_version(feed: DataFrame, key: str, columns: list[tuple[str, str]]) -> DataFrame:
    """Each key's latest row, with ``columns`` (source, target) renamed.  Of rows
    changed at one time, that loaded last is the latest, then an update."""
    order = F.struct(change_time(), F.col("load_dt"), F.col("update_dt").isNotNull())
    row = F.struct(*[F.col(s).alias(t) for s, t in columns if s != key])
    name = dict(columns)[key]
    return (feed.groupBy(F.col(key).alias(name)).agg(F.max_by(row, order).alias("row")).select(name, "row.*"))


def customer_profile(customers: DataFrame, addresses: DataFrame, ledger: DataFrame, interest: DataFrame) -> DataFrame:
    """One row per customer of the feed: current details and address, ledger
    balance, last posting and interest earned.

    ``interest`` may hold several rows of a customer.  What is not known is
    NULL: an address that does not exist, the balance of a customer without
    postings, interest where there is nothing to add up.
    """
    names = [(s, t) for s, t in CUSTOMER_COLUMNS if t not in ("customer_salutation", "birth_country")]
    current = current_version(customers, "c_customer_sk", names + [("c_current_addr_sk", "customer_address_sk")])
    earned = interest.groupBy("customer_id").agg(F.sum("interest_earned").alias("interest_earned"))
    known = (current.join(ledger_balances(ledger).withColumnRenamed("customer_id", "customer_sk"), "customer_sk", "left")
                    .join(earned.withColumnRenamed("customer_id", "customer_sk"), "customer_sk", "left"))
    # The address comes last: all joins before it share the customers' partitioning.
    return known.join(current_version(addresses, "ca_address_sk", ADDRESS_COLUMNS), "customer_address_sk", "left").select(
        *[t for _, t in names], "street_name", "city", "state", "country", "balance", "last_transaction_date",
        "interest_earned")


def customer_profile_job(spark: SparkSession, source_dir: str) -> DataFrame:
    customers, addresses, ledger, rates, adjustments = (read_source(spark, source_dir, t) for t in (
        "customer_data", "customer_address_data", "transaction_data", "interest_rates", "upstream_python_asset"))
    return customer_profile(customers, addresses, ledger, account_interest(ledger, rates, adjustments))


def source_profile_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile the raw sources, to decide on keys, tests and types, and to see
    which join keys are skewed."""
    return profile_columns({t: read_source(spark, source_dir, t) for t in PROFILED})


# Reference SQL (DuckDB).
_LATEST = "ORDER BY coalesce(update_dt, load_dt) DESC, load_dt DESC, update_dt IS NULL"

CUSTOMER_PROFILE_SQL = f"""
WITH c AS (SELECT * FROM customer_data QUALIFY row_number() OVER (PARTITION BY c_customer_sk {_LATEST}) = 1),
a AS (SELECT * FROM customer_address_data QUALIFY row_number() OVER (PARTITION BY ca_address_sk {_LATEST}) = 1),
b AS ({LEDGER_BALANCE_STREAM_SQL}),
i AS (SELECT customer_id, sum(interest_earned) AS interest_earned FROM ({ACCOUNT_INTEREST_SQL}) x GROUP BY customer_id)
SELECT c.c_customer_sk, c.c_customer_id, c.c_first_name, c.c_last_name, c.c_email_address,
       a.ca_street_name, a.ca_city, a.ca_state, a.ca_country, b.balance, b.last_transaction_date, i.interest_earned
FROM c LEFT JOIN a ON a.ca_address_sk = c.c_current_addr_sk
LEFT JOIN b ON b.customer_id = c.c_customer_sk LEFT JOIN i ON i.customer_id = c.c_customer_sk
"""

SOURCE_PROFILE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, '{f.name}' AS column_name, count(*) AS n_rows, count(*) - count({f.name}) AS n_null,
  count(DISTINCT {f.name}) AS n_distinct,
  {f'count(DISTINCT lower(trim({f.name})))' if f.dataType.typeName() == 'string' else 'NULL'} AS n_distinct_folded,
  coalesce((SELECT max(n) FROM (SELECT count({f.name}) AS n FROM {t} GROUP BY {f.name}) r), 0) AS max_repeats
FROM {t}""" for t in PROFILED for f in schemas.SOURCES[t].fields)
