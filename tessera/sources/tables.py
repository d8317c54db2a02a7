"""Reading raw source tables.

A source folder holds one Parquet file (or folder) per table, named
``<table>.parquet``.  Known tables are read with their declared schema so
that scans are typed and column-pruned; unknown ones are inferred.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.sources import schemas


def source_path(source_dir: str, table: str) -> str:
    return f"{source_dir.rstrip('/')}/{table}.parquet"


def read_source(spark: SparkSession, source_dir: str, table: str,
                typed: bool = True) -> DataFrame:
    """Read ``table`` from ``source_dir``; typed reads use the declared schema."""
    reader = spark.read
    declared = schemas.SOURCES.get(table)
    if typed and declared is not None:
        reader = reader.schema(declared)
    return reader.parquet(source_path(source_dir, table))
