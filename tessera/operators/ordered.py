"""Operators over a total order that stay balanced when one key is hot.

Spark runs ``row_number()`` over an unpartitioned window in a single task,
and ``lead()`` over ``partitionBy(key)`` puts each key's rows in one task, so
a key holding a third of the rows becomes a third of the job.  Here the rows
are range-partitioned on the full sort order instead: the range partitioner
splits a hot key across several partitions, and each partition is handled
locally.  The rows are checkpointed (reliably, in the cluster's checkpoint
folder) right after the range shuffle so that partition boundaries stay fixed
while two passes read them; the only cross-partition information is one small
row per partition, broadcast back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import ensure_checkpoint_dir


def _range_placed(df: DataFrame, keys: list[Column], num_partitions: int | None) -> DataFrame:
    """``df`` range-partitioned and sorted on ``keys``, checkpointed, with
    ``__part`` (partition index) and ``__local`` (0-based position in it)."""
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    parts = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.repartitionByRange(parts, *keys)
                .sortWithinPartitions(*keys)
                .checkpoint(eager=True))
    # monotonically_increasing_id is (partition << 33) + position, and the
    # checkpoint keeps each partition's sorted order.
    part = F.spark_partition_id()
    return (ranged.withColumn("__part", part)
                  .withColumn("__local", F.monotonically_increasing_id()
                              - F.shiftleft(part.cast("long"), 33)))


def global_row_number(df: DataFrame, order_by: list[Column], name: str = "rn",
                      num_partitions: int | None = None) -> DataFrame:
    """``df`` plus ``name`` = 1..N over the whole table in ``order_by`` order.

    Rows that tie on every key (exact copies) are told apart by a salt from
    their input position, so they are numbered consecutively in some order and
    a hot key still spreads over several partitions.  Each partition's offset
    is the count of rows in the partitions before it.  The result keeps the
    order: partitions follow each other and are sorted within.
    """
    cols = df.columns
    salted = df.withColumn("__salt", F.monotonically_increasing_id())
    placed = _range_placed(salted, [*order_by, F.col("__salt")], num_partitions)
    before = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (placed.groupBy("__part").agg(F.count(F.lit(1)).alias("__n"))
                     .withColumn("__offset", F.coalesce(F.sum("__n").over(before), F.lit(0)))
                     .select("__part", "__offset"))
    # One row per partition: at most ``num_partitions`` rows.
    numbered = placed.join(F.broadcast(offsets), "__part")
    return numbered.select(*cols, (F.col("__offset") + F.col("__local") + 1).cast("bigint").alias(name))


def next_in_group(df: DataFrame, group: str, order: str, name: str,
                  num_partitions: int | None = None) -> DataFrame:
    """``df`` plus ``name`` = the ``order`` value of the next row of the same
    ``group`` in ``order`` order (NULL for a group's last row), like
    ``lead(order).over(partitionBy(group).orderBy(order))``.

    Within a partition the next row comes from a window on (partition,
    group), and a group's last row in a partition takes the first row of the
    next non-empty partition when that row belongs to the same group.
    """
    keys = [F.col(group).asc_nulls_first(), F.col(order).asc_nulls_first()]
    placed = _range_placed(df, keys, num_partitions)
    local = Window.partitionBy("__part", group).orderBy(F.col(order).asc_nulls_first(), "__local")
    within = placed.withColumn("__next", F.lead(order, 1).over(local)) \
                   .withColumn("__is_last", F.lead("__local", 1).over(local).isNull())
    firsts = (placed.where(F.col("__local") == 0)
                    .select("__part", F.col(group).alias("__fg"), F.col(order).alias("__fo")))
    following = Window.orderBy("__part")
    successors = firsts.select(
        F.col("__part"),
        F.lead("__fg", 1).over(following).alias("__ng"),
        F.lead("__fo", 1).over(following).alias("__no"),
        F.lead("__part", 1).over(following).isNotNull().alias("__has_next"))
    # One row per non-empty partition: at most ``num_partitions`` rows.
    joined = within.join(F.broadcast(successors), "__part", "left")
    carried = F.when(F.col("__has_next") & F.col("__ng").eqNullSafe(F.col(group)), F.col("__no"))
    nxt = F.when(F.col("__is_last"), carried).otherwise(F.col("__next"))
    return joined.select(*df.columns, nxt.alias(name))
