"""Profiles of a table's columns: how full they are, how many values they
hold, how often the most frequent one repeats."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _as_text(field: T.StructField) -> Column:
    """A text that is equal exactly where the values are."""
    column = F.col(f"`{field.name}`")
    if isinstance(field.dataType, (T.FloatType, T.DoubleType)):
        column = F.when(column == 0, F.lit(0.0)).otherwise(column)
    if isinstance(field.dataType, T.TimestampType):  # local times repeat when clocks go back
        column = F.unix_micros(column)
    return column.cast("string")


def profile_columns(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per column of each table: table_name, column_name, n_rows,
    n_null, n_distinct, n_distinct_folded and max_repeats.

    Counts are exact.  NaN is one value and 0.0 equals -0.0; an empty text is a
    value.  ``n_distinct_folded`` counts texts that differ by more than case
    and surrounding spaces, and is NULL for other types.  ``max_repeats`` is
    the number of rows with the most frequent value.  Columns of an empty
    table have zeros.

    Rows are counted per value before they are shuffled, so a value that most
    rows share costs no more than a rare one.
    """
    described = [(name.lower(), f.name.lower(), isinstance(f.dataType, (T.StringType, T.VarcharType)))
                 for name, df in tables.items() for f in df.schema.fields]
    values = reduce(DataFrame.unionByName, [
        df.select(*[_as_text(f).alias(f.name.lower()) for f in df.schema.fields])
          .unpivot([], [f"`{f.name.lower()}`" for f in df.schema.fields], "column_name", "value")
          .withColumn("table_name", F.lit(name.lower())) for name, df in tables.items()])
    column = ["table_name", "column_name"]
    rows = F.sum("n")
    counted = values.groupBy(*column, "value").agg(F.count(F.lit(1)).alias("n"))
    folded = counted.groupBy(*column, F.lower(F.trim("value")).alias("folded")).agg(
        rows.alias("n"), F.count("value").alias("n_distinct"), F.max("n").alias("repeats"))
    found = folded.groupBy(*column).agg(
        rows.alias("n_rows"), F.sum(F.when(F.col("folded").isNull(), F.col("n"))).alias("n_null"),
        F.sum("n_distinct").alias("n_distinct"), F.count("folded").alias("n_folded"),
        F.max(F.when(F.col("folded").isNotNull(), F.col("repeats"))).alias("max_repeats"))
    columns = values.sparkSession.createDataFrame(described, "table_name string, column_name string, is_text boolean")

    def known(name: str) -> Column:
        return F.coalesce(name, F.lit(0)).alias(name)

    return columns.join(found, column, "left").select(
        *column, known("n_rows"), known("n_null"), known("n_distinct"),
        F.when(F.col("is_text"), known("n_folded")).alias("n_distinct_folded"), known("max_repeats"))
