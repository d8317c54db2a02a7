"""Streams that keep an upserted table of per-key state.

Both jobs read a Parquet folder as a file stream, keep per-key state with a
streaming aggregation (Spark's state store, recovered from the checkpoint
after a stop or a lost executor), and in update mode hand each micro-batch's
changed keys to ``foreachBatch``, which replaces those keys' rows in the
target table as one snapshot.  A replayed micro-batch carries the same full
per-key values, so the upsert is idempotent and a restart neither skips nor
double-counts input: progress lives in the checkpoint, results in the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.columns import change_time
from tessera.plans.customers import CUSTOMER_COLUMNS
from tessera.session import job_database
from tessera.sources import schemas
from tessera.sources.store import (create_table_if_absent, new_folder, read_table, remove_superseded,
                                   replace_table, table_property)
from tessera.sources.tables import source_path


def read_parquet_stream(spark: SparkSession, path: str, schema: T.StructType,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream over the Parquet table at ``path``.

    A table stored as a folder (or given as a glob) is streamed as such; a
    table stored as a single file is streamed from its parent folder,
    filtered to the file's name, since a file stream watches folders."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if any(ch in path for ch in "*?[{") or fs.getFileStatus(hpath).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", hpath.getName()).parquet(hpath.getParent().toString())


def upsert_by_key(spark: SparkSession, table: str, changes: DataFrame, key: str) -> None:
    """Replace the rows of ``table`` whose ``key`` appears in ``changes``
    (one row per key) and add the new keys; NULL is a key like any other."""
    current = read_table(spark, table)
    keys = changes.select(F.col(key).alias("__k"))
    kept = current.join(keys, current[key].eqNullSafe(keys["__k"]), "left_anti")
    replace_table(kept.unionByName(changes.select(*current.columns)), table)


def _run(spark: SparkSession, stream: DataFrame, table: str, schema: T.StructType, key: str,
         checkpoint: str | None, processing_time: str | None = None):
    """Run the stream into ``table``.  By default it processes everything
    available and stops (a scheduled incremental run) and returns the table;
    with ``processing_time`` (e.g. "5 minutes") it keeps running on that
    trigger and the running query is returned.  Without a ``checkpoint``
    folder, the catalog keeps the name of one with the table, so that progress
    and results are lost together or not at all."""
    create_table_if_absent(spark, table, schema.toDDL())
    checkpoint = checkpoint or table_property(spark, table, "stream_progress")
    if checkpoint is None:
        checkpoint = new_folder(spark, f"{table}__progress")
        spark.sql(f"ALTER TABLE {table} SET TBLPROPERTIES ('stream_progress' = '{checkpoint}')")

    def apply(batch: DataFrame, _batch_id: int) -> None:
        batch.persist()  # used twice below; the stateful stage runs once
        try:
            upsert_by_key(batch.sparkSession, table, batch, key)
        finally:
            batch.unpersist()
        remove_superseded(batch.sparkSession, table)

    writer = (stream.writeStream
                    .outputMode("update")
                    .option("checkpointLocation", checkpoint)
                    .foreachBatch(apply))
    if processing_time:
        return writer.trigger(processingTime=processing_time).start()
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return read_table(spark, table)


LATEST_CUSTOMER_SCHEMA = T.StructType(
    [T.StructField(t, schemas.CUSTOMER_DATA[s].dataType) for s, t in CUSTOMER_COLUMNS]
    + [T.StructField("customer_load_dt", T.TimestampNTZType()),
       T.StructField("customer_update_dt", T.TimestampNTZType())])


def latest_customers(feed: DataFrame) -> DataFrame:
    """Per customer, the version with the greatest change time (a late,
    older row never wins), renamed as in the customer loads."""
    version = F.struct(*[F.col(s).alias(t) for s, t in CUSTOMER_COLUMNS],
                       F.col("load_dt").alias("customer_load_dt"),
                       F.col("update_dt").alias("customer_update_dt"))
    return (feed.groupBy("c_customer_sk")
                .agg(F.max_by(version, change_time()).alias("v"))
                .select("v.*"))


def customer_change_stream(spark: SparkSession, feed_path: str, table: str, checkpoint: str | None = None,
                           max_files_per_trigger: int | None = None,
                           processing_time: str | None = None):
    """Stream the customer change feed at ``feed_path`` into ``table``, one
    row per customer_sk holding its latest version."""
    feed = read_parquet_stream(spark, feed_path, schemas.CUSTOMER_DATA, max_files_per_trigger)
    return _run(spark, latest_customers(feed), table,
                LATEST_CUSTOMER_SCHEMA, "customer_sk", checkpoint, processing_time)


LEDGER_BALANCE_SCHEMA = T.StructType([
    T.StructField("customer_id", T.LongType()),
    T.StructField("balance", T.DecimalType(38, 2)),
    T.StructField("n_transactions", T.LongType()),
    T.StructField("last_transaction_date", T.DateType()),
])


def ledger_balances(ledger: DataFrame) -> DataFrame:
    """Per customer: exact balance (NULL amounts count 0, debits add like
    credits), posting count and latest posting date."""
    return (ledger.groupBy("customer_id")
                  .agg(F.sum(F.coalesce("amount", F.lit(0).cast("decimal(18,2)")))
                        .cast("decimal(38,2)").alias("balance"),
                       F.count(F.lit(1)).alias("n_transactions"),
                       F.max("transaction_date").alias("last_transaction_date")))


def ledger_balance_stream(spark: SparkSession, ledger_path: str, table: str, checkpoint: str | None = None,
                          max_files_per_trigger: int | None = None,
                          processing_time: str | None = None):
    """Stream the ledger at ``ledger_path`` into a per-customer balance table."""
    ledger = read_parquet_stream(spark, ledger_path, schemas.TRANSACTION_DATA, max_files_per_trigger)
    return _run(spark, ledger_balances(ledger), table,
                LEDGER_BALANCE_SCHEMA, "customer_id", checkpoint, processing_time)


def customer_change_stream_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return customer_change_stream(spark, source_path(source_dir, "customer_data"),
                                  f"{job_database(spark, source_dir)}.customer_latest")


def ledger_balance_stream_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return ledger_balance_stream(spark, source_path(source_dir, "transaction_data"),
                                 f"{job_database(spark, source_dir)}.ledger_balances")


LEDGER_BALANCE_STREAM_SQL = """
SELECT customer_id, CAST(SUM(COALESCE(amount, 0)) AS DECIMAL(38,2)) AS balance,
       COUNT(*) AS n_transactions, max(transaction_date) AS last_transaction_date
FROM transaction_data GROUP BY customer_id
"""
