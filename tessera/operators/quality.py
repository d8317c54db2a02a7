"""Data-quality checks.

A check is a query that returns its offending rows; no rows means the check
passed.  Every check is a plain DataFrame plan (filters, partial+final
aggregations, anti joins), so it scales with the data and can be composed
into a report that runs all checks of a model in one job.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """One row per non-NULL value occurring more than once: value, n_records.

    The count is a partial (map-side) then final aggregation, so a value
    held by a third of the rows costs one partial count per task.
    """
    return (df.where(F.col(column).isNotNull())
              .groupBy(F.col(column).alias("value"))
              .agg(F.count(F.lit(1)).alias("n_records"))
              .where(F.col("n_records") > 1))


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` is NULL, unchanged."""
    return df.where(F.col(column).isNull())


def check_relationships(child: DataFrame, column: str, parent: DataFrame,
                        field: str) -> DataFrame:
    """Child rows whose non-NULL ``column`` matches no parent ``field``.

    An anti join on the parent's keys as they are: with nothing between the
    shuffle and the join, AQE can split the rows of a hot child key, or
    broadcast the keys when they are few at run time.
    """
    keys = (parent.select(F.col(field).alias("__parent_key"))
                  .where(F.col("__parent_key").isNotNull()))
    return (child.where(F.col(column).isNotNull())
                 .join(keys, F.col(column) == F.col("__parent_key"), "left_anti"))


def check_accepted_values(df: DataFrame, column: str, values: list) -> DataFrame:
    """One row per non-NULL value outside ``values``: value, n_records.

    Comparison is exact: case and white space count.
    """
    return (df.where(F.col(column).isNotNull() & ~F.col(column).isin(values))
              .groupBy(F.col(column).alias("value"))
              .agg(F.count(F.lit(1)).alias("n_records")))


@dataclass(frozen=True)
class Check:
    """A named check query and the severity of its failures."""
    name: str
    failing_rows: DataFrame
    severity: str = "error"


def quality_report(checks: list[Check]) -> DataFrame:
    """One row per check: check_name, severity, failures, status.

    status is 'pass' with no failures, else 'warn' for warn severity and
    'fail' for error severity.  Each check is counted by its own global
    aggregate and the counts are unioned, so the report is one job and a
    failing check never stops the others.
    """
    rows = [
        c.failing_rows.agg(F.count(F.lit(1)).alias("failures"))
         .select(F.lit(c.name).alias("check_name"), F.lit(c.severity).alias("severity"),
                 F.col("failures").cast("bigint").alias("failures"))
        for c in checks
    ]
    report = reduce(DataFrame.unionByName, rows)
    status = (F.when(F.col("failures") == 0, F.lit("pass"))
               .when(F.col("severity") == "warn", F.lit("warn"))
               .otherwise(F.lit("fail")))
    return report.withColumn("status", status)


class ChecksFailed(AssertionError):
    """Raised after a report when an error-severity check failed."""


def require_passing(report: DataFrame) -> DataFrame:
    """Mark the run failed when any error-severity check failed.

    The report is computed once, in full (every check has run), and only
    then is the failure raised; warn-severity failures never fail the run.
    Returns the report rows as a DataFrame when the run passes.
    """
    rows = report.collect()
    failed = [r["check_name"] for r in rows if r["status"] == "fail"]
    if failed:
        raise ChecksFailed(f"checks failed: {failed}")
    return report.sparkSession.createDataFrame(rows, report.schema)


# --- schema contracts -------------------------------------------------------

INTEGRAL = "integral"
FLOAT64 = "double"
TEXT = "text"

_INTEGRAL_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)


def _satisfies(declared: str, actual: T.DataType) -> bool:
    if declared == INTEGRAL:
        return isinstance(actual, _INTEGRAL_TYPES) or (
            isinstance(actual, T.DecimalType) and actual.scale == 0)
    if declared == FLOAT64:
        return isinstance(actual, T.DoubleType)
    if declared == TEXT:
        return isinstance(actual, (T.StringType, T.VarcharType, T.CharType))
    return actual.simpleString() == declared


CONTRACT_DIFF_SCHEMA = T.StructType([
    T.StructField("column_name", T.StringType()),
    T.StructField("declared_type", T.StringType()),
    T.StructField("actual_type", T.StringType()),
])


def contract_differences(schema: T.StructType, contract: dict[str, str]) -> list[tuple]:
    """Differences between a result schema and a declared contract.

    ``contract`` maps column name to a declared type: ``integral`` (any
    integer width, or a decimal with scale 0), ``double`` (64-bit float
    only), ``text``, or a Spark type name.  Names compare case-insensitively
    and order is ignored.  Returns (column_name, declared_type, actual_type)
    with the name in lower case; declared_type is None for an undeclared
    column and actual_type None for a missing one.
    """
    actual = {f.name.lower(): f.dataType for f in schema.fields}
    declared = {k.lower(): v for k, v in contract.items()}
    diffs = []
    for name, dtype in declared.items():
        if name not in actual:
            diffs.append((name, dtype, None))
        elif not _satisfies(dtype, actual[name]):
            diffs.append((name, dtype, actual[name].simpleString()))
    for name, dtype in actual.items():
        if name not in declared:
            diffs.append((name, None, dtype.simpleString()))
    return sorted(diffs)


def contract_check(df: DataFrame, contract: dict[str, str]) -> DataFrame:
    """The contract differences of ``df``'s schema as a DataFrame.

    A contract concerns the schema only, which Spark knows without reading
    any row, so this runs no job over the data.
    """
    return df.sparkSession.createDataFrame(
        contract_differences(df.schema, contract), CONTRACT_DIFF_SCHEMA)


class ContractViolation(ValueError):
    """Raised when a result does not match its declared contract."""


def enforce_contract(df: DataFrame, contract: dict[str, str]) -> DataFrame:
    """Refuse ``df`` unless it matches ``contract``; otherwise return it with
    the columns in contract order."""
    diffs = contract_differences(df.schema, contract)
    if diffs:
        raise ContractViolation(f"result does not match its contract: {diffs}")
    by_lower = {f.name.lower(): f.name for f in df.schema.fields}
    return df.select(*[F.col(by_lower[k.lower()]).alias(k) for k in contract])


# --- freshness --------------------------------------------------------------

def source_freshness(df: DataFrame, loaded_at: str, now: str,
                     warn_after_hours: int = 12, error_after_hours: int = 24) -> DataFrame:
    """Grade the age of the newest ``loaded_at`` against ``now``.

    One row: max_loaded_at, age_seconds (whole seconds, rounded down) and
    status 'error' past ``error_after_hours``, 'warn' past
    ``warn_after_hours``, else 'pass'.  An empty column grades 'error'.
    ``now`` is an argument so the grade is repeatable.
    """
    now_col = F.lit(now).cast("timestamp_ntz")
    newest = df.agg(F.max(loaded_at).alias("max_loaded_at"))
    # The exact difference of two zone-less timestamps decides the grade; the
    # reported seconds are rounded down.
    exact = F.timestamp_diff("MICROSECOND", F.col("max_loaded_at"), now_col)
    age = F.floor(exact / F.lit(1_000_000))
    hour = 3_600_000_000
    status = (F.when(exact.isNull() | (exact > error_after_hours * hour), F.lit("error"))
               .when(exact > warn_after_hours * hour, F.lit("warn"))
               .otherwise(F.lit("pass")))
    return (newest.withColumn("age_seconds", age.cast("bigint"))
                  .withColumn("status", status))


def not_true(predicate: Column) -> Column:
    """Rows for which ``predicate`` is not true, NULL included."""
    return ~F.coalesce(predicate, F.lit(False))
