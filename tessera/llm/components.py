"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import ensure_checkpoint_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node in it) for every node of
    ``edges`` (``a``, ``b``).

    Every round points each node's larger neighbours, then its smaller ones,
    at the smallest node it knows.  Chains halve from round to round until
    every component is a star.  Rounds aggregate and join only, so a node with
    very many neighbours is never one task's work, and each is checkpointed.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    edges = edges.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")) \
                 .distinct().checkpoint()
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        edges = _point(both, both.where("v > u"))
        edges = _point(edges, edges, keep_own=True).checkpoint()
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    stars = edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return stars.unionByName(edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())


def _point(known: DataFrame, moved: DataFrame, keep_own: bool = False) -> DataFrame:
    """Edges from the ``v`` of each row of ``moved`` to the smallest node that
    its ``u`` knows, and with ``keep_own`` from ``u`` as well."""
    smallest = known.groupBy(F.col("u").alias("k")).agg(F.least(F.min("v"), F.first("u")).alias("m"))
    pointed = moved.join(smallest, F.col("u") == F.col("k"))
    out = pointed.select(F.col("v").alias("u"), F.col("m").alias("v"))
    if keep_own:
        out = out.unionByName(smallest.select(F.col("k").alias("u"), F.col("m").alias("v")))
    return out.where("u <> v").distinct()
