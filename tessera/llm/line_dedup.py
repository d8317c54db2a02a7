"""Removal of lines that many pages of one site repeat."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.session import ensure_checkpoint_dir

RATIO = 0.02
# Lists of up to this many lines in all (8 bytes each) are sent to every task.
BROADCAST_LINES = 1_000_000
# Pages of one site that are joined with its list in one task beyond that.
SITE_SHARE = 100_000


def _digest(line: Column) -> Column:
    return F.xxhash64(F.trim(line))


def boilerplate_lines(pages: DataFrame, ratio: float = RATIO) -> DataFrame:
    """Digests of the lines found on more than ``ratio`` of a site's pages,
    and on two at least, one row per site (``known_site``, ``boilerplate``, and
    ``pages``, how many it has), from the columns ``site`` and ``text``.

    Pages with the same text count as one: a text that was copied is not
    boilerplate for that.  A site has at most (mean lines per page) / ``ratio``
    such lines, so each list stays short however large the site is.
    """
    on_page = F.array_distinct(F.transform(F.split("text", "\n"), _digest))
    different = (pages.groupBy("site", F.sha2("text", 256).alias("content"))
                      .agg(F.first(on_page).alias("lines"), F.count(F.lit(1)).alias("copies")))
    totals = different.groupBy(F.col("site").alias("known_site")).agg(
        F.count(F.lit(1)).alias("texts"), F.sum("copies").alias("pages"))
    counts = (different.select("site", F.explode("lines").alias("line"))
                       .where(F.col("line") != F.xxhash64(F.lit("")))
                       .groupBy("site", "line").agg(F.count(F.lit(1)).alias("with_line"))
                       .where(F.col("with_line") > 1))
    return (counts.join(totals, F.col("site").eqNullSafe(F.col("known_site")))
                  .where(F.col("with_line") > ratio * F.col("texts"))
                  .groupBy("known_site").agg(F.collect_list("line").alias("boilerplate"), F.max("pages").alias("pages")))


def _with_lists(pages: DataFrame, known: DataFrame) -> DataFrame:
    """``pages`` with the ``boilerplate`` of their sites.  Small lists are
    broadcast.  Others are joined by a shuffle that spreads the pages of a large
    site over several tasks, each with its own copy of the list."""
    if (known.agg(F.sum(F.size("boilerplate"))).first()[0] or 0) <= BROADCAST_LINES:
        return pages.join(F.broadcast(known), F.col("site").eqNullSafe(F.col("known_site")), "left")
    parts = known.select(F.col("known_site").alias("sized_site"), F.ceil(F.col("pages") / SITE_SHARE).alias("parts"))
    spread = F.pmod(F.xxhash64("doc_id", "text"), F.coalesce("parts", F.lit(1)))
    placed = pages.join(parts, F.col("site").eqNullSafe(F.col("sized_site")), "left").withColumn("part", spread)
    copies = known.withColumn("known_part", F.explode(F.sequence(F.lit(0), F.ceil(F.col("pages") / SITE_SHARE) - 1)))
    same = F.col("site").eqNullSafe(F.col("known_site")) & (F.col("part") == F.col("known_part"))
    return placed.join(copies, same, "left")


def drop_boilerplate_lines(docs: DataFrame, site_col: str, id_col: str = "doc_id", text_col: str = "text",
                           ratio: float = RATIO) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``n_lines``, ``n_removed`` and
    the remaining ``text``.

    A line is boilerplate where it stands, trimmed, on more than ``ratio`` of
    the site's different texts.  A line of a single text never is, however
    small the site or often copied the text.  A page that repeats a line counts
    once.  Blank lines stay, and pages without a site are a site.  A NULL text
    counts as empty.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    pages = docs.select(F.col(id_col).alias("doc_id"), F.col(site_col).alias("site"),
                        F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    lines = F.split("text", "\n")
    kept = F.when(F.col("boilerplate").isNull(), lines).otherwise(
        F.filter(lines, lambda line: ~F.array_contains(F.col("boilerplate"), _digest(line))))
    return (_with_lists(pages, boilerplate_lines(pages, ratio).checkpoint())
            .select("doc_id", F.size(lines).alias("n_lines"), kept.alias("kept"))
            .select("doc_id", "n_lines", (F.col("n_lines") - F.size("kept")).alias("n_removed"),
                    F.array_join("kept", "\n").alias("text")))
