"""Joining values to inclusive ranges ("bands").

Spark plans a join on ``value BETWEEN lo AND hi`` as a nested loop.  That is
the right plan when the band table is small and broadcast, so the band
table's row count is checked first.  Beyond the limit the join becomes an
equi-join on bins.  Bands are grouped by size: one that spans fewer than 2^k
whole numbers uses bins of that width and touches two at most, so a very wide
band does not widen the bins of the others.  A value lies in one bin of each
width.  Both plans give the same rows: one per (value row, band) pair with
lo <= value <= hi.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest band table that is broadcast; every value is compared with each band.
MAX_BROADCAST_BANDS = 1_000


def _bounded_count(df: DataFrame, limit: int) -> int:
    """Row count of ``df``, or ``limit + 1`` when it holds more than ``limit``."""
    return df.limit(limit + 1).count()


def band_join(values: DataFrame, value: Column, bands: DataFrame, lo: str, hi: str,
              how: str = "inner", max_broadcast: int = MAX_BROADCAST_BANDS) -> DataFrame:
    """Join each ``values`` row to every band with ``lo <= value <= hi``.

    ``how`` is 'inner' (pairs) or 'left_anti' (value rows in no band).  Band
    rows with a NULL bound never match.
    """
    usable = bands.where(F.col(lo).isNotNull() & F.col(hi).isNotNull())
    if _bounded_count(usable, max_broadcast) <= max_broadcast:
        cond = (value >= F.col(lo)) & (value <= F.col(hi))
        return values.join(F.broadcast(usable), cond, how)
    return _binned_band_join(values, value, usable, lo, hi, how)


def _whole(number: Column) -> Column:
    return F.floor(number.cast("decimal(38,6)")).cast("decimal(38,0)")


def _binned_band_join(values: DataFrame, value: Column, bands: DataFrame,
                      lo: str, hi: str, how: str) -> DataFrame:
    # Bins are whole numbers throughout, so no division rounds a value into
    # the wrong one.
    span = _whole(F.col(hi)) - _whole(F.col(lo)) + 1
    widths = [F.lit(Decimal(2 ** k)).cast("decimal(38,0)") for k in range(0, 109, 3)]
    width = F.coalesce(*[F.when(span <= w, w) for w in widths])

    def bin_of(number: Column, size: Column) -> Column:
        whole = _whole(number)
        return (whole - F.pmod(whole, size)).cast("decimal(38,0)")

    keyed = bands.where(F.col(lo) <= F.col(hi)).withColumn("__width", width)
    touched = F.array_distinct(F.array(bin_of(F.col(lo), F.col("__width")), bin_of(F.col(hi), F.col("__width"))))
    keyed = keyed.withColumn("__bin", F.explode(touched))
    used = [r[0] for r in keyed.select("__width").distinct().collect()]  # one per width: 37 at most
    inside = (value >= F.col(lo)) & (value <= F.col(hi))
    if how == "inner":
        if not used:
            return values.join(bands, F.lit(False))
        probes = values.withColumn("__at", F.explode(F.array(*[
            F.struct(F.lit(w).alias("w"), bin_of(value, F.lit(w)).alias("b")) for w in used])))
        same = (F.col("__at.w") == F.col("__width")) & (F.col("__at.b") == F.col("__bin"))
        return probes.join(keyed, same & inside).drop("__at", "__width", "__bin")
    for w in used:
        same = bin_of(value, F.lit(w)) == F.col("__bin")
        values = values.join(keyed.where(F.col("__width") == F.lit(w)), same & inside, "left_anti")
    return values
