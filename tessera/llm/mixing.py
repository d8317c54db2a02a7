"""Mixing sources to target weights with dependent rounding.

Every document of a source is wanted the same fractional number of times.
Pivotal rounding turns these numbers into whole ones: two documents trade
words until one of them has a whole number of copies, so the words taken
from a source stay the same throughout.  Documents trade within blocks; what
each block leaves open trades again one level up, until one document of each
source is left.
"""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import ensure_checkpoint_dir

BLOCK_ROWS = 10_000  # documents that trade in one task, and open blocks that meet in one
WEIGHTS = (3.0, 1.0, 2.0)


def word_count(text: Column) -> Column:
    """Words separated by ASCII white space; a missing text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = 1.5,
                   limit: float = 2.0) -> DataFrame:
    """One row per source: ``source``, ``source_size``, ``documents`` and
    ``target``.

    Sources in code point order, NULL last, take the weights in turn.  They
    divide ``share`` times all words by weight, but none gets more than
    ``limit`` times its own; what one cannot take goes to the others.  With
    the sources sorted by how soon they reach their limit, the level at which
    the rest settles is the greatest of the levels reached on the way.
    """
    by_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"),
                                            F.count(F.lit(1)).alias("documents"))
    # The windows below see one row per source, never per document.
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (turn % len(weights) + 1).cast("int"))
    most = by_source.withColumn("weight", weight).withColumn("most", F.col("source_size") * limit)
    soonest = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    full = F.coalesce(F.sum("most").over(soonest.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    rest = F.sum("weight").over(soonest.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.partitionBy()
    level = (F.sum("source_size").over(everything) * share - full) / rest
    return (most.withColumn("level", level)
                .withColumn("target", F.least("most", F.col("weight") * F.max("level").over(everything)))
                .select("source", "source_size", "documents", "target"))


def trade(wanted: np.ndarray, size: np.ndarray, draws: np.ndarray) -> np.ndarray:
    """Round ``wanted`` (0 to 1 each) to 0 and 1 while the sum of ``wanted *
    size`` stays the same; at most one entry is left open."""
    out = wanted.tolist()
    size, draws = size.tolist(), draws.tolist()
    held = -1
    for i, p in enumerate(out):
        if not 0.0 < p < 1.0:
            continue
        if held < 0:
            held = i
            continue
        q, w, v = out[held], size[held], size[i]
        up, down = min((1 - q) * w, p * v), min(q * w, (1 - p) * v)
        moved = up if draws[i] * (up + down) < down else -down
        q, p = q + moved / w, p - moved / v
        q, p = (round(x) if abs(x - round(x)) < 1e-9 else x for x in (q, p))
        out[held], out[i] = q, p
        if not 0 < q < 1:
            held = i if 0 < p < 1 else -1
    return np.array(out, dtype=float)


def _round_level(rows: DataFrame, level: int, last: bool, seed: int) -> DataFrame:
    def block(key, pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(["doc_id", "size"], kind="stable")
        rng = np.random.default_rng(zlib.crc32(repr((seed, level, key)).encode()))
        part = trade(pdf["part"].to_numpy(float), pdf["size"].to_numpy(float), rng.random(len(pdf)))
        if last:  # a single document per source is still open
            part = np.where(rng.random(len(part)) < part, 1.0, 0.0)
        return pdf.assign(part=part, block=pdf["block"] // BLOCK_ROWS)

    return rows.groupBy("source", "block").applyInPandas(block, rows.schema)


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                source_col: str = "source", weights: tuple[float, ...] = WEIGHTS,
                share: float = 1.5, limit: float = 2.0, seed: int = 0) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``source``, ``size`` (words),
    ``source_size``, ``target``, ``copies`` and ``taken`` (``copies * size``).

    The words taken from a source differ from its target by less than one
    document.  Draws depend on the data and ``seed`` alone, so reruns agree.
    A document without words is taken no times; a NULL source is a source.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    sizes = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(source_col).alias("source"),
                        word_count(F.col(text_col)).alias("size")).checkpoint()
    targets = source_targets(sizes, weights, share, limit).checkpoint()
    rate = F.when(F.col("size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    blocks = F.ceil(F.col("documents") / BLOCK_ROWS)
    rows = sizes.withColumnRenamed("source", "s").join(targets, F.col("s").eqNullSafe(F.col("source"))).select(
        "doc_id", "source", "size", "source_size", "target", F.floor(rate).alias("whole"),
        (rate - F.floor(rate)).alias("part"), F.pmod(F.xxhash64("doc_id"), blocks).alias("block"))

    most = targets.agg(F.max(blocks)).first()[0] or 1
    done, level = [], 0
    while True:
        last = most <= 1
        rows = _round_level(rows, level, last, seed).checkpoint()
        if last:
            done.append(rows)
            break
        still_open = (F.col("part") > 0) & (F.col("part") < 1)
        done.append(rows.where(~still_open))
        rows = rows.where(still_open)
        most, level = -(-most // BLOCK_ROWS), level + 1
    result = done[0]
    for other in done[1:]:
        result = result.unionByName(other)
    copies = (F.col("whole") + F.col("part")).cast("bigint")
    return result.select("doc_id", "source", "size", "source_size", "target", copies.alias("copies"),
                         (copies * F.col("size")).alias("taken"))
