"""Finding benchmark passages in documents.

An item is cut into windows of consecutive words, and a document is
contaminated where it contains a whole window.  A document that contains a
window contains its rarest word too, so joining on that one word finds every
candidate; the window's place around the word is then compared word by word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW_WORDS = 10
# Benchmark rows (words or windows) up to this many are broadcast; more are
# joined by a shuffle, with the same result.
BROADCAST_ROWS = 200_000

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def item_words(text: Column) -> Column:
    """Words of digits and letters with A-Z lowered; every character beyond
    ASCII belongs to a word.  A missing text has no words."""
    # lower() also changes other alphabets, so it serves plain ASCII only.
    plain = F.length(text) == F.octet_length(text)
    lowered = F.when(plain, F.lower(text)).otherwise(F.translate(text, _UPPER, _LOWER))
    return F.array_remove(F.split(F.coalesce(lowered, F.lit("")), _BETWEEN), "")


def _places(docs: DataFrame, size: int, alone: bool) -> DataFrame:
    """A row per word of every document: ``token``, ``place``, and ``words``
    with the place of their first (``offset``).  Rows that are shuffled
    (``alone``) carry only the words that a window around the place can have."""
    places = docs.select("doc_id", "words", F.posexplode("words").alias("place", "token"))
    if not alone:
        return places.withColumn("offset", F.lit(0))
    offset = F.greatest(F.col("place") - (size - 1), F.lit(0))
    around = F.slice("words", offset + 1, F.col("place") - offset + size)
    return places.select("doc_id", around.alias("words"), "place", "token", offset.alias("offset"))


def benchmark_windows(benchmark: DataFrame, id_col: str, text_col: str, size: int) -> DataFrame:
    """Distinct windows with the ids of their items: ``window``, ``items``."""
    words = benchmark.select(F.col(id_col).cast("string").alias("item"),
                             item_words(F.col(text_col)).alias("words")).where(F.size("words") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - size + 1, F.lit(1)))
    return (words.select("item", "words", F.explode(starts).alias("start"))
                 .select("item", F.slice("words", F.col("start"), F.lit(size)).alias("window"))
                 .groupBy("window").agg(F.collect_set("item").alias("items")))


def with_rarest_word(windows: DataFrame, docs: DataFrame, broadcast_rows: int = BROADCAST_ROWS) -> DataFrame:
    """``windows`` plus ``token``, the word of the window that ``docs`` hold
    least often, and ``at``, its 0-based place.  Windows with a word that no
    document has are dropped: they occur nowhere."""
    places = windows.select("window", "items", F.posexplode("window").alias("at", "token"))
    vocabulary = places.select("token").distinct()
    vocabulary = F.broadcast(vocabulary) if vocabulary.count() <= broadcast_rows else vocabulary
    counts = (docs.select(F.explode("words").alias("token"))
                  .join(vocabulary, "token", "left_semi")
                  .groupBy("token").agg(F.count(F.lit(1)).alias("n")))
    ranked = places.join(counts, "token", "left").groupBy("window").agg(
        F.first("items").alias("items"), F.count("n").alias("found"),
        F.min(F.struct("n", "token", "at")).alias("rarest"))
    return ranked.where(F.col("found") == F.size("window")).select(
        "window", "items", "rarest.token", "rarest.at")


def decontaminate(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  item_col: str = "item_id", item_text_col: str = "text",
                  size: int = WINDOW_WORDS, broadcast_rows: int = BROADCAST_ROWS) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``n_words``, ``n_hit`` (words
    inside an occurring window), ``items`` (sorted ids, as text, of the items
    with occurring windows) and ``contaminated``.

    An item shorter than ``size`` words is one window; an item or document
    without words matches nothing.  Items that repeat count once, and items
    without an id are hit but not listed.  Rows that repeat a ``doc_id`` share
    the hits of all its texts.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    worded = texts.select("doc_id", item_words(F.col("text")).alias("words"))
    windows = with_rarest_word(benchmark_windows(benchmark, item_col, item_text_col, size), worded,
                               broadcast_rows).checkpoint()
    small = windows.count() <= broadcast_rows

    start = F.col("place") - F.col("at")
    within = start - F.col("offset")
    fits = (start >= 0) & (within + F.size("window") <= F.size("words"))
    same = F.slice("words", F.greatest(within, F.lit(0)) + 1, F.size("window")) == F.col("window")
    found = (_places(worded, size, alone=not small)
                   .join(F.broadcast(windows) if small else windows, "token").where(fits).where(same)
                   .select("doc_id", F.struct(start.alias("start"), (start + F.size("window")).alias("end"))
                           .alias("span"), "items"))
    # A document's spans and items are bounded by its length and the benchmark.
    hits = found.groupBy("doc_id").agg(
        F.array_sort(F.collect_set("span")).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"))
    covered = F.aggregate(
        "spans", F.struct(F.lit(0).alias("n"), F.lit(0).alias("reach")),
        lambda acc, s: F.struct(
            (acc["n"] + F.greatest(s["end"] - F.greatest(s["start"], acc["reach"]), F.lit(0))).alias("n"),
            F.greatest(acc["reach"], s["end"]).alias("reach")), lambda acc: acc["n"])
    hits = hits.select(F.col("doc_id").alias("hit_id"), covered.alias("hit"), "items")
    n_words = F.coalesce(F.regexp_count("text", F.lit(_WORD)), F.lit(0))
    n_hit = F.coalesce("hit", F.lit(0))
    return (texts.select("doc_id", n_words.cast("bigint").alias("n_words"))
                 .join(hits, F.col("doc_id").eqNullSafe(F.col("hit_id")), "left")
                 .select("doc_id", "n_words", n_hit.cast("bigint").alias("n_hit"),
                         F.coalesce("items", F.array().cast("array<string>")).alias("items"),
                         (n_hit > 0).alias("contaminated")))
