"""Landing stage, freshness and append-log jobs."""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.incremental import as_timestamp, high_watermark
from tessera.operators.quality import source_freshness
from tessera.session import job_database
from tessera.sources.store import (
    append_table,
    create_table_if_absent,
    read_table,
    replace_table,
    table_exists,
    truncate_table,
)
from tessera.sources.tables import read_source

# Text columns of the landing stage, each declared varchar(256).
STAGE_TEXT_COLUMNS = ["customerid", "customername", "segment", "country", "state"]
STAGE_TEXT_LENGTH = 256
STAGE_COLUMNS = ", ".join([*(f"{c} VARCHAR({STAGE_TEXT_LENGTH})" for c in STAGE_TEXT_COLUMNS), "load_dt TIMESTAMP_NTZ"])


def too_long_reason(columns: list[str] = STAGE_TEXT_COLUMNS,
                    limit: int = STAGE_TEXT_LENGTH) -> F.Column:
    """The first column (in ``columns`` order) whose text is longer than
    ``limit`` characters, counted in code points; NULL when none is."""
    return reduce(lambda acc, c: acc.when(F.length(c) > limit, F.lit(c)),
                  columns[1:], F.when(F.length(columns[0]) > limit, F.lit(columns[0])))


def validate_stage(spark: SparkSession, landing: DataFrame, stage_table: str,
                   quarantine_table: str, append: bool = False) -> DataFrame:
    """Load the landing rows that fit the stage's declared lengths into the
    stage, write the others with a reason to a quarantine table, and return
    this batch's quarantined rows.

    By default the batch replaces both tables; with ``append`` it is added
    to them, as when the stage is filled batch by batch between resets.
    """
    checked = landing.withColumn("reason", too_long_reason())
    refused = checked.where(F.col("reason").isNotNull())
    if not create_table_if_absent(spark, stage_table, STAGE_COLUMNS) and not append:
        truncate_table(spark, stage_table)
    append_table(checked.where(F.col("reason").isNull()).drop("reason"), stage_table)
    write = append_table if append else replace_table
    write(refused, quarantine_table)
    return refused if append else read_table(spark, quarantine_table)


def stage_customer_validate_job(spark: SparkSession, source_dir: str) -> DataFrame:
    db = job_database(spark, source_dir)
    return validate_stage(spark, read_source(spark, source_dir, "stage_customer"),
                          f"{db}.stage_customer_typed", f"{db}.stage_customer_quarantine")


def _stage_mark(spark: SparkSession, stage_table: str, loaded_at: str) -> datetime:
    """The greatest non-NULL ``loaded_at`` in the stage, or 1900-01-01."""
    return high_watermark(read_table(spark, stage_table), F.col(loaded_at)).first()["max_change_dt"]


def reset_stage(spark: SparkSession, stage_table: str, loaded_at: str = "load_dt") -> DataFrame:
    """Read the stage's high-water mark, then empty the stage.

    The stage is created with its declared columns when absent.  The mark
    is the greatest non-NULL ``loaded_at`` before the call, or 1900-01-01
    when there is none; it is read before the delete, so a second call
    returns the floor.  Returns one row: mark.
    """
    create_table_if_absent(spark, stage_table, STAGE_COLUMNS)
    mark = _stage_mark(spark, stage_table, loaded_at)
    truncate_table(spark, stage_table)
    return spark.createDataFrame([(mark,)], "mark timestamp_ntz")


def refresh_stage(spark: SparkSession, feed: DataFrame, stage_table: str, quarantine_table: str,
                  loaded_at: str = "load_dt") -> DataFrame:
    """Take the next landing batch: empty the stage and load the feed rows
    newer than its high-water mark, then return the stage.

    The stage is a catalog table with declared text lengths, which any insert
    has to keep.  Longer rows of the batch are added to the quarantine table.
    Rows without a load time are never newer.
    """
    mark = reset_stage(spark, stage_table, loaded_at).first()["mark"]
    validate_stage(spark, feed.where(F.col(loaded_at) > as_timestamp(mark)), stage_table, quarantine_table,
                   append=True)
    return read_table(spark, stage_table)


# Freshness of the product dimension, graded at a fixed "now".
FRESHNESS_NOW = "2024-04-01 00:00:00"


def dim_product_freshness_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return source_freshness(read_source(spark, source_dir, "dim_product"), "load_dt",
                            FRESHNESS_NOW, warn_after_hours=12, error_after_hours=24)


def append_run_log(spark: SparkSession, source: DataFrame, table: str,
                   full_refresh: bool = False) -> DataFrame:
    """Append-only incremental table recording, per source row, whether the
    run that wrote it was the first ('False') or a later one ('True').

    No key, no filter, no deduplication: each run adds one row per source
    row, so the job is not idempotent.  A full refresh starts over."""
    first_run = full_refresh or not table_exists(spark, table)
    rows = source.select(F.lit("False" if first_run else "True").alias("is_incremental_check"))
    if first_run:
        replace_table(rows, table)
    else:
        append_table(rows, table)
    return read_table(spark, table)


FRESHNESS_SQL = f"""
SELECT max(load_dt) AS max_loaded_at,
       CAST(floor(epoch_us(TIMESTAMP '{FRESHNESS_NOW}' - max(load_dt)) / 1000000) AS BIGINT) AS age_seconds,
       CASE WHEN max(load_dt) IS NULL THEN 'error'
            WHEN TIMESTAMP '{FRESHNESS_NOW}' - max(load_dt) > INTERVAL 24 HOUR THEN 'error'
            WHEN TIMESTAMP '{FRESHNESS_NOW}' - max(load_dt) > INTERVAL 12 HOUR THEN 'warn'
            ELSE 'pass' END AS status
FROM dim_product
"""

STAGE_CUSTOMER_VALIDATE_SQL = """
SELECT *, CASE WHEN length(customerid) > 256 THEN 'customerid'
               WHEN length(customername) > 256 THEN 'customername'
               WHEN length(segment) > 256 THEN 'segment'
               WHEN length(country) > 256 THEN 'country'
               WHEN length(state) > 256 THEN 'state' END AS reason
FROM stage_customer
WHERE length(customerid) > 256 OR length(customername) > 256 OR length(segment) > 256
   OR length(country) > 256 OR length(state) > 256
"""
