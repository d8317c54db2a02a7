"""Erasing customers from every stored table that names them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.quality import not_true
from tessera.sources.store import older_folders, read_table, remove_superseded, replace_table

# Columns that hold a customer's id.
CUSTOMER_ID_COLUMNS = ("c_customer_sk", "customer_sk", "customerid")


class OlderRowsLeft(Exception):
    """Raised when earlier rows of an erased table are still stored."""


def _is_customer(column: Column, kind: str, ids: list[int]) -> Column:
    """Whether an id is one of ``ids``; in texts, white space around it and
    leading zeros don't matter."""
    if kind == "string":
        return F.regexp_replace(column, r"^\s*0*|\s+$", "").isin([str(i) for i in ids])
    return column.isin(ids)


def erase_customers(spark: SparkSession, database: str, ids: list[int]) -> DataFrame:
    """Delete every row of the customers ``ids`` from all tables of
    ``database`` that have a customer id column, published ones included, and
    report per table: table_name, rows_deleted, rows_left.

    Each table is replaced in one step, and views show the new rows.  Earlier
    rows that this process wrote are deleted.  Others are not this library's
    to delete: if any are left, the erasure fails and names their folders once
    every table is done.  Rows without an id stay.  A second run deletes
    nothing.
    """
    report, left = [], []
    for entry in spark.catalog.listTables(database):
        table = f"{database}.{entry.name}"
        if entry.tableType == "VIEW" or entry.isTemporary:
            continue
        current = read_table(spark, table)
        kinds = {name: kind for name, kind in current.dtypes if name in CUSTOMER_ID_COLUMNS}
        if not kinds:
            continue
        named = F.lit(False)
        for name, kind in kinds.items():
            named = named | F.coalesce(_is_customer(F.col(name), kind, ids), F.lit(False))
        deleted, total = current.agg(F.count_if(named), F.count(F.lit(1))).first()
        if deleted:
            replace_table(current.where(not_true(named)), table)
        remove_superseded(spark, table, keep=0)
        left += older_folders(spark, table)
        report.append((entry.name, deleted, total - deleted))
    if left:
        raise OlderRowsLeft(f"delete these folders, which may hold erased customers: {', '.join(left)}")
    return spark.createDataFrame(report, "table_name string, rows_deleted bigint, rows_left bigint")
