"""From raw documents to a training mix.

Each stage takes what the one before it kept and returns the documents that
stay, with their columns.  The last one repeats documents as the mix needs
them and numbers the copies.

A missing text counts as empty.  Rows that share a ``doc_id`` stay or go
together, but for exact deduplication, which tells them apart by text and
keeps a repeated row once.  A row without a ``doc_id`` cannot be named by a
verdict, so only exact deduplication removes it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.decontamination import decontaminate
from tessera.llm.exact_dedup import exact_duplicates
from tessera.llm.language_id import UNDETERMINED, fit_language_model, has_letter, identify_language
from tessera.llm.mixing import mix_sources, word_count
from tessera.llm.near_duplicates import near_duplicates
from tessera.session import ensure_checkpoint_dir, job_warehouse


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    return docs.join(rejected.select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def known_language(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents whose language can be told; those without a letter go.
    Where no document has a label, all others stay."""
    model = fit_language_model(docs)
    if not model.languages:
        return _without(docs, docs.where(~has_letter(F.col("text"))))
    found = identify_language(docs, model)
    return _without(docs, found.where(F.col("lang_pred") == UNDETERMINED))


def different_texts(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each text."""
    ensure_checkpoint_dir(spark)
    stays = (exact_duplicates(docs).where("kept")
             .groupBy(F.col("doc_id").alias("__id"), F.col("text_sha256").alias("__sha"))
             .agg(F.count(F.lit(1)).alias("__rows")).checkpoint())
    digest = F.sha2(F.coalesce(docs["text"], F.lit("")), 256)
    same = docs["doc_id"].eqNullSafe(F.col("__id")) & (digest == F.col("__sha"))
    single = docs.join(stays.where("__rows = 1"), same, "left_semi")
    # Only rows that are repeated with their id are shuffled whole.
    repeated = docs.join(stays.where("__rows > 1"), same).dropDuplicates(["__id", "__sha"])
    return single.unionByName(repeated.select(docs.columns))


def dissimilar_texts(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return _without(docs, near_duplicates(docs).where(F.col("doc_id") != F.col("class_id")))


def clear_of_benchmarks(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that contain no passage of the benchmark."""
    benchmark = spark.read.parquet(f"{source_dir}/benchmark.parquet")
    return _without(docs, decontaminate(docs, benchmark).where("contaminated"))


def mixed_sources(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents as often as their source's share asks for, with ``copy`` from
    1 (in place of a column of that name).  Rows that share id, source and
    length are taken equally often."""
    wanted = mix_sources(docs).groupBy(
        F.col("doc_id").alias("__id"), F.col("source").alias("__source"), F.col("size").alias("__size")
    ).agg(F.max("copies").cast("int").alias("__copies")).where("__copies > 0")
    same = (docs["doc_id"].eqNullSafe(F.col("__id")) & docs["source"].eqNullSafe(F.col("__source"))
            & (word_count(docs["text"]) == F.col("__size")))
    return docs.join(wanted, same).select(
        *[docs[c] for c in docs.columns if c != "copy"],
        F.explode(F.sequence(F.lit(1), F.col("__copies"))).alias("copy"))


STAGES = [
    ("language", known_language),
    ("exact_dedup", different_texts),
    ("near_dedup", dissimilar_texts),
    ("decontamination", clear_of_benchmarks),
    ("mixing", mixed_sources),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply the stages to ``documents``.  Each is stored and read again, so a
    failure never repeats the stages before it."""
    folder = f"{job_warehouse(spark, source_dir)}/corpus_{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, source_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
