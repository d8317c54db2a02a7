"""Catalog tables on plain Parquet that are replaced in one step.

Spark cannot overwrite a Parquet table that the same query reads, and a failed
overwrite leaves it empty.  So the new rows go to a folder of their own, and
once they are complete the catalog is pointed at it: readers see the old table
or the new one, and a failed write changes nothing.  Appends are ordinary
inserts, which check the lengths of declared ``VARCHAR`` columns.

Tables are named ``database.table``.  One writer at a time is assumed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Folders that this process wrote, by table.  Nothing else is ever removed.
_written: dict[str, list[str]] = {}


class TableNotFound(Exception):
    """Raised when the catalog has no such table."""


def table_exists(spark: SparkSession, table: str) -> bool:
    return spark.catalog.tableExists(table)


def read_table(spark: SparkSession, table: str) -> DataFrame:
    """The current rows of a table, also where another session replaced them."""
    if not table_exists(spark, table):
        raise TableNotFound(table)
    spark.catalog.refreshTable(table)
    return spark.table(table)


def new_folder(spark: SparkSession, table: str) -> str:
    """A folder for rows of ``table`` that nothing has used, in its database."""
    database, _, name = table.rpartition(".")
    location = spark.catalog.getDatabase(database or spark.catalog.currentDatabase()).locationUri
    folder = f"{location}/{name}-{uuid.uuid4().hex}"
    _written.setdefault(table, []).append(folder)
    return folder


def _nullable(schema: T.StructType) -> list[tuple]:
    return [(f.name, f.dataType, f.metadata) for f in schema]


def replace_table(df: DataFrame, table: str) -> None:
    """Replace the table's rows with ``df`` in one step, creating it if absent.

    Rows are stored with Zstandard, which takes about a third less room than
    Spark's default.  Where the columns or their metadata change, the table is
    dropped from the catalog and created anew, and is missing in between."""
    spark = df.sparkSession
    folder = new_folder(spark, table)
    df.write.parquet(folder, compression="zstd")
    if table_exists(spark, table):
        if _nullable(spark.table(table).schema) == _nullable(df.schema):
            spark.sql(f"ALTER TABLE {table} SET LOCATION '{folder}'")
            return
        spark.sql(f"DROP TABLE {table}")
    spark.catalog.createTable(table, path=folder, source="parquet", schema=df.schema)


def replace_table_from(spark: SparkSession, data, table: str,
                       schema: T.StructType | None = None) -> None:
    """Replace ``table`` with ``data``: a Spark DataFrame, or a pandas
    DataFrame converted first (through Arrow when the session enables it)."""
    if not isinstance(data, DataFrame):
        data = spark.createDataFrame(data, schema) if schema is not None else spark.createDataFrame(data)
    replace_table(data, table)


def append_table(df: DataFrame, table: str) -> None:
    """Append ``df`` to a table, creating it when absent."""
    if table_exists(df.sparkSession, table):
        df.select(df.sparkSession.table(table).columns).write.insertInto(table)
    else:
        replace_table(df, table)


def create_table_if_absent(spark: SparkSession, table: str, columns: str) -> bool:
    """Create an empty table with ``columns``, declared as in SQL, unless one
    exists; True if created."""
    if table_exists(spark, table):
        return False
    spark.sql(f"CREATE TABLE {table} ({columns}) USING parquet LOCATION '{new_folder(spark, table)}'")
    return True


def truncate_table(spark: SparkSession, table: str) -> None:
    """Make the table empty in one step, keeping its declared columns."""
    spark.sql(f"ALTER TABLE {table} SET LOCATION '{new_folder(spark, table)}'")


def table_property(spark: SparkSession, table: str, key: str) -> str | None:
    """A property that the catalog keeps with the table."""
    found = spark.sql(f"SHOW TBLPROPERTIES {table}").where(f"key = '{key}'").first()
    return found["value"] if found else None


def table_folder(spark: SparkSession, table: str) -> str:
    """The folder that holds the table's current rows."""
    return spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where("col_name = 'Location'").first()["data_type"]


def remove_superseded(spark: SparkSession, table: str, keep: int = 1) -> None:
    """Delete what this process wrote to ``table`` and newer rows replaced, but
    for the last ``keep`` folders, which readers may still use."""
    current = table_folder(spark, table).rstrip("/") if table_exists(spark, table) else None
    old = [f for f in _written.get(table, []) if f.rstrip("/") != current]
    jvm = spark.sparkContext._jvm
    for folder in old[:len(old) - keep]:
        path = jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
        _written[table].remove(folder)


def older_folders(spark: SparkSession, table: str) -> list[str]:
    """Folders of earlier rows of ``table`` that still exist."""
    current = table_folder(spark, table).rstrip("/")
    parent, _, _ = current.rpartition("/")
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{parent}/{table.rpartition('.')[2]}-*")
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
    current_name = current.rpartition("/")[2]
    return [str(f.getPath()) for f in found if f.getPath().getName() != current_name]


def drop_table(spark: SparkSession, table: str) -> None:
    """Take a working table out of the catalog and delete what this process
    wrote to it."""
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    remove_superseded(spark, table, keep=0)


def clustered(df: DataFrame, keys: list[str], num_partitions: int | None = None) -> DataFrame:
    """Range-partition and sort by ``keys`` so each written file covers a
    narrow, non-overlapping key range; Parquet min/max statistics then let
    readers skip files on key predicates."""
    cols = [df[k].asc_nulls_last() for k in keys]
    ranged = df.repartitionByRange(num_partitions, *cols) if num_partitions else \
        df.repartitionByRange(*cols)
    return ranged.sortWithinPartitions(*cols)
