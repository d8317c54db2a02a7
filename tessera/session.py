"""Session helpers: building a session and locating shared folders.

Jobs never pick a machine-local folder on their own.  Tables are kept in the
session's catalog and warehouse (``spark.sql.warehouse.dir``), and lineage is cut with reliable checkpoints in the folder the
cluster names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import SparkSession

# Settings every job relies on: ANSI arithmetic, AQE (coalescing, skew-join
# splitting), UTC session time so timestamp_ntz literals are unambiguous, and
# no web UI.
DEFAULT_CONF = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Spark removes the checkpoint files it wrote once nothing references them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streaming state (one entry per customer) kept in RocksDB on local disk
    # rather than on the JVM heap, so it can grow with the number of keys.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


MB = 1024 * 1024


def scale_conf(input_bytes: int, total_cores: int, target_partition_mb: int = 128) -> dict[str, str]:
    """Shuffle and scan sizing for a run over ``input_bytes`` of Parquet on
    ``total_cores`` executor cores.

    Scan splits are ``target_partition_mb`` (x2 for compressed Parquet, which
    grows in memory), the initial shuffle width gives every partition about
    that much data and at least two waves of tasks, and AQE coalesces
    small partitions back to the same advisory size and splits skewed ones.
    """
    parts = max(2 * total_cores, -(-input_bytes // (target_partition_mb * MB)))
    return {
        "spark.sql.files.maxPartitionBytes": f"{2 * target_partition_mb}m",
        "spark.sql.shuffle.partitions": str(parts),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(parts),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": f"{target_partition_mb}m",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": f"{4 * target_partition_mb}m",
    }


def build_session(app_name: str = "tessera", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the defaults above plus ``conf`` overrides."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def warehouse_root(spark: SparkSession) -> str:
    """The session's warehouse folder, a location every executor can reach."""
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def job_warehouse(spark: SparkSession, source_dir: str) -> str:
    """Folder for the files built from one source folder.

    Jobs on different inputs must not share state (a stream's progress, an
    incremental target), so the folder is keyed by the source.
    """
    key = source_dir if "://" in source_dir else os.path.abspath(source_dir)
    digest = hashlib.sha1(key.rstrip("/").encode()).hexdigest()[:12]
    return f"{warehouse_root(spark)}/tessera_{digest}"


def job_database(spark: SparkSession, source_dir: str) -> str:
    """The catalog database for the tables and views built from one source
    folder, created if absent."""
    name = job_warehouse(spark, source_dir).rpartition("/")[2]
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name}")
    return name


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the reliable checkpoint folder, setting one only when unset.

    The cluster's ``spark.checkpoint.dir`` wins.  Without it, a folder under
    the warehouse is used, which is shared storage by definition.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    sc.setCheckpointDir(configured or f"{warehouse_root(spark)}/_checkpoints")
    return sc.getCheckpointDir()
