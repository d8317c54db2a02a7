"""Incremental-load operators: change windows, high-water marks, batch key
checks and the keyed upsert.

The upsert rewrites the target as a new snapshot (see ``sources.store``):
matched target rows take the batch row, unmatched batch rows are added.  The
target is only ever joined against the batch (its rows or its distinct
keys), so when a day's batch is small AQE broadcasts it and the target is
scanned once per branch without a shuffle; when both are large the joins
shuffle on the key and AQE splits a hot key on the target side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.columns import change_time, watermark_floor


class BatchKeyConflict(ValueError):
    """A batch holds two different rows for one key, so a merge would be
    ambiguous; the run is refused and the target left as it was."""


def as_timestamp(value) -> Column:
    """A timestamp literal (a date-only text means midnight), or a Column."""
    return value if isinstance(value, Column) else F.lit(str(value)).cast("timestamp_ntz")


def _in_range(c: str, lo: Column, hi: Column, hi_inclusive: bool) -> Column:
    upper = (F.col(c) <= hi) if hi_inclusive else (F.col(c) < hi)
    return (F.col(c) >= lo) & upper


def _change_between(lo: Column, hi: Column, hi_inclusive: bool,
                    update_col: str = "update_dt", load_col: str = "load_dt") -> Column:
    # coalesce(update, load) in range, written so each branch compares a
    # stored column with constants and can be pushed to the Parquet scan.
    return (_in_range(update_col, lo, hi, hi_inclusive)
            | (F.col(update_col).isNull() & _in_range(load_col, lo, hi, hi_inclusive)))


def with_change_date(df: DataFrame, update_col: str = "update_dt", load_col: str = "load_dt",
                     name: str = "change_date") -> DataFrame:
    """Add the change time's calendar date as a column.

    Parquet statistics on zone-less timestamp columns do not let Spark skip
    row groups, while statistics on a DATE column do.  A feed stored with
    this column (sorted or partitioned by it) lets the change windows below
    skip everything outside the window when given ``date_col``."""
    return df.withColumn(name, F.to_date(change_time(update_col, load_col)))


def _on_days(date_col: str | None, lo: Column, hi: Column) -> Column:
    # A redundant, skippable bound on the stored change date; the exact
    # timestamp test is kept beside it.
    if date_col is None:
        return F.lit(True)
    return F.col(date_col).between(F.to_date(lo), F.to_date(hi))


def change_window_range(df: DataFrame, min_date, max_date, update_col: str = "update_dt",
                        load_col: str = "load_dt", date_col: str | None = None) -> DataFrame:
    """Rows whose change time lies in the closed range [min_date, max_date].

    A date-only bound means midnight, so later changes on ``max_date`` are
    outside the window.  ``date_col`` names a stored change-date column
    (see ``with_change_date``) used to skip data."""
    lo, hi = as_timestamp(min_date), as_timestamp(max_date)
    return df.where(_on_days(date_col, lo, hi)
                    & _change_between(lo, hi, True, update_col, load_col))


def change_window_day(df: DataFrame, day, update_col: str = "update_dt",
                      load_col: str = "load_dt", date_col: str | None = None) -> DataFrame:
    """Rows changed during the half-open day [day, day + 1); ``date_col`` as
    in ``change_window_range``."""
    lo = as_timestamp(day)
    hi = lo + F.expr("INTERVAL 1 DAY")
    return df.where(_on_days(date_col, lo, lo) & _change_between(lo, hi, False, update_col, load_col))


def changed_before(df: DataFrame, bound, update_col: str = "update_dt",
                   load_col: str = "load_dt") -> DataFrame:
    """Rows whose change time is strictly before ``bound``."""
    return df.where(change_time(update_col, load_col) < as_timestamp(bound))


def high_watermark(df: DataFrame, ts: Column) -> DataFrame:
    """One row: the smallest ``ts`` (NULL if none) and the greatest, with the
    1900-01-01 floor when there is none."""
    return df.agg(F.min(ts).alias("min_change_dt"),
                  F.coalesce(F.max(ts), watermark_floor()).alias("max_change_dt"))


def watermark(df: DataFrame, ts: Column) -> Column:
    """The greatest ``ts`` of ``df`` (or the floor) as a scalar subquery."""
    return df.agg(F.coalesce(F.max(ts), watermark_floor())).scalar()


def rows_after_watermark(feed: DataFrame, feed_ts: Column, mark: Column,
                         lookback_days: int = 0) -> DataFrame:
    """Feed rows newer than the mark (``>``), or, with a lookback, at or after
    mark minus ``lookback_days`` days (``>=``) to catch late rows."""
    if lookback_days:
        return feed.where(feed_ts >= mark - F.make_dt_interval(F.lit(lookback_days)))
    return feed.where(feed_ts > mark)


def batch_key_conflicts(batch: DataFrame, key: str) -> DataFrame:
    """Keys with two or more different rows in a batch: key, n_versions.

    Exact copies count once; NULL keys never conflict (they never match)."""
    return (batch.distinct()
                 .where(F.col(key).isNotNull())
                 .groupBy(key).agg(F.count(F.lit(1)).alias("n_versions"))
                 .where(F.col("n_versions") > 1))


def require_unique_batch(batch: DataFrame, key: str) -> None:
    """Raise ``BatchKeyConflict`` when the batch cannot be merged."""
    sample = batch_key_conflicts(batch, key).limit(5).collect()
    if sample:
        raise BatchKeyConflict(f"batch has several rows for {key}: {[r[0] for r in sample]}")


def merge_upsert(target: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Upsert ``batch`` into ``target`` on ``key``.

    Every target row whose key equals a batch row's is replaced by that row
    (target copies stay copies); other target rows stay; batch rows whose
    key matches no target row, or is NULL, are added.  The batch must hold
    at most one row per non-NULL key (see ``require_unique_batch``).  There
    is no recency test: an older batch overwrites newer rows.
    """
    cols = target.columns
    b = batch.select(*[F.col(c).alias(f"__b_{c}") for c in cols])
    matched = F.col(f"__b_{key}").isNotNull()
    updated = (target.join(b, target[key] == b[f"__b_{key}"], "left")
                     .select(*[F.when(matched, F.col(f"__b_{c}")).otherwise(F.col(c)).alias(c)
                               for c in cols]))
    # The batch's new keys.  The target's key column goes into the join as it
    # is, so AQE can split a key that holds very many target rows.
    present = target.select(F.col(key).alias("__k"))
    inserted = batch.join(present, batch[key] == present["__k"], "left_anti")
    return updated.unionByName(inserted.select(*cols))
