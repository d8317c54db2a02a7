"""Exact deduplication that stays balanced when one text fills the corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Ways a group of copies is spread over before its winners are combined.
SALTS = 64


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``keep_id`` (the greatest id
    among the documents with the same text), ``group_size``, ``kept`` and
    ``text_sha256``.

    Copies are merged three times: within each task before the shuffle (Spark
    aggregates partially), per salt, and across salts.  All three group by
    the text itself, so texts that differ are never merged.  A group that
    holds a third of the rows therefore reaches the last step as at most
    ``SALTS`` rows.  Documents find their group again by digest, in a join
    whose large partitions Spark can split.

    A NULL text counts as empty, and all empty texts are one group.  A row
    repeated with its id counts again in ``group_size`` and gets the same
    verdict.  NULL ids win only among themselves.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"),
                        F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    texts = texts.withColumn("text_sha256", F.sha2("text", 256))
    salted = (texts.withColumn("salt", F.pmod(F.xxhash64("doc_id"), F.lit(SALTS)))
                   .groupBy("text_sha256", "salt", "text")
                   .agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")))
    groups = (salted.groupBy("text_sha256", "text")
                    .agg(F.max("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"))
                    .select("text_sha256", "keep_id", "group_size"))
    return (texts.select("doc_id", "text_sha256")
                 .join(groups, "text_sha256")
                 .select("doc_id", "keep_id", "group_size",
                         F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"))
