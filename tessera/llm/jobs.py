"""Corpus jobs: each reads the tables of a source folder and returns what
its operator found for every row."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import warc
from tessera.llm.decontamination import decontaminate
from tessera.llm.exact_dedup import exact_duplicates
from tessera.llm.language_id import fit_language_model, identify_language
from tessera.llm.line_dedup import drop_boilerplate_lines
from tessera.llm.mixing import mix_sources
from tessera.llm.near_duplicates import near_duplicates
from tessera.llm.page_text import extract_text
from tessera.llm.periodic_runs import periodic_runs
from tessera.llm.repeated_passages import drop_repeated_passages
from tessera.llm.secret_scan import find_secrets, listed
from tessera.llm.toxicity import score_toxicity
from tessera.session import job_warehouse


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def held_out(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether a document belongs to the fold that models never learn from."""
    return F.crc32(doc_id.cast("string")) % folds == fold


def exact_duplicates_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which copy of every document stays."""
    return exact_duplicates(_table(spark, source_dir, "documents"))


def language_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The language of every document, learned from the labelled ones outside
    the held-out fifth."""
    docs = _table(spark, source_dir, "documents")
    fold = held_out(F.col("doc_id"), 5, 0)
    model = fit_language_model(docs.where(~fold))
    return identify_language(docs, model).select(
        "doc_id", F.coalesce(held_out(F.col("doc_id"), 5, 0), F.lit(False)).alias("held_out"),
        "lang_pred", "score", "ambiguous")


def _shared_folder(spark: SparkSession, source_dir: str, name: str) -> str:
    """A new folder, named with its file system as other programs need it."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(
        f"{job_warehouse(spark, source_dir)}/{name}_{uuid.uuid4().hex}")
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(path).toString()


def page_archive_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Archive every page, storing equal payloads once, and list the records
    read back from the archive."""
    warc.register(spark)
    folder = _shared_folder(spark, source_dir, "pages")
    warc.page_records(_table(spark, source_dir, "pages")).write.format("warc").mode("append").save(folder)
    records = spark.read.format("warc").load(folder).where(F.col("record_type").isin("response", "revisit"))
    return records.select(
        warc.page_id("record_id").cast("bigint").alias("page_id"), F.col("payload_length").alias("payload_bytes"),
        "payload_digest", "record_type", warc.page_id("refers_to").cast("bigint").alias("refers_to"))


def source_mix_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """How often the training mix takes every document."""
    return mix_sources(_table(spark, source_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies")


def site_lines_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document without the lines that its source repeats."""
    return drop_boilerplate_lines(_table(spark, source_dir, "documents"), site_col="source")


def benchmark_overlap_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The benchmark passages that every document contains."""
    found = decontaminate(_table(spark, source_dir, "documents"), _table(spark, source_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


def toxicity_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """A toxicity score for every document, learned from the labelled ones
    outside the held-out third."""
    labels = _table(spark, source_dir, "labels").where(~held_out(F.col("doc_id"), 3, 1))
    scored = score_toxicity(_table(spark, source_dir, "documents"), labels)
    return scored.select("doc_id", F.coalesce(held_out(F.col("doc_id"), 3, 1), F.lit(False)).alias("held_out"),
                         "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def page_text_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract_text(_table(spark, source_dir, "pages")).select(
        "page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars"), "n_site_lines")


def near_duplicates_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The near-duplicate class of every document, and its number of links."""
    return near_duplicates(_table(spark, source_dir, "documents"))


def repeated_passages_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """What every document keeps once passages of earlier ones are removed."""
    return drop_repeated_passages(_table(spark, source_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def run_digests(docs: DataFrame) -> DataFrame:
    """The longest periodic run of every document (the first of equals), and
    digests of all its runs and of its text without their repetitions."""
    found = periodic_runs(docs)
    best = F.element_at(F.array_sort(F.transform("runs", lambda r: F.struct(
        (-r["length"]).alias("order"), r["start"].alias("start"), r["period"].alias("period")))), 1)
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    longest = found.withColumn("best", F.when(F.size("runs") > 0, best)).withColumn("length", -F.col("best.order"))
    return longest.select(
        "doc_id", F.size("runs").cast("bigint").alias("n_runs"), "best.start", "length", "best.period",
        F.floor(1000 * F.col("length") / F.col("best.period")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))


def secrets_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The secrets in every document, counted and listed."""
    found = find_secrets(_table(spark, source_dir, "documents"))
    of = lambda *kinds: F.filter("spans", lambda s: s["kind"].isin(*kinds))
    return found.select("doc_id", *[F.size(of(k)).cast("bigint").alias(f"n_{k}") for k in ("assign", "access", "hex")],
                        F.sha2(listed(of("assign", "access", "hex")), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))
