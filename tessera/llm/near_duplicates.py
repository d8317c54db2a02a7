"""Joining documents whose word n-grams overlap.

Two documents are linked when the Jaccard similarity of their sets of five
consecutive words reaches the threshold.  Documents that agree in one band of
MinHash values are candidates.  Their values are then compared a few at a
time, and a pair is dropped as soon as the chance that it still reaches the
threshold, given the values seen, falls below a tolerance.  What remains is
compared exactly on the texts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.components import connected_components
from tessera.llm.wordhash import text_slices, windows, word_hashes, words
from tessera.session import ensure_checkpoint_dir

NGRAM_WORDS = 5
THRESHOLD = 0.8
# A pair of similarity 0.8 misses all 48 bands of 4 values once in 10^11.
BANDS, BAND_VALUES = 48, 4
TOLERANCE = 1e-13
# Larger buckets are compared block by block, each pair of blocks in a task.
BLOCK_ROWS = 1000
_PAIRS_AT_ONCE = 200_000
_MASKS = np.random.default_rng(11).integers(0, 1 << 32, (2, BANDS * BAND_VALUES), dtype=np.uint32)


def ngram_sets(column: pa.Array) -> Iterator[np.ndarray]:
    """The distinct n-gram hashes of each text.  A text with fewer words than
    an n-gram has one of all its words, and a text without words none."""
    for _, data, offsets in text_slices(column):
        starts, ends, first = words(data, offsets)
        hashes = word_hashes(data, starts, ends)
        for a, b in zip(first[:-1], first[1:]):
            yield np.unique(windows(hashes[a:b], min(NGRAM_WORDS, b - a))) if b > a else hashes[:0]


def minhash(ngrams: np.ndarray) -> np.ndarray:
    """16 bits of each MinHash value of a set."""
    folded = (ngrams >> np.uint64(32)).astype(np.uint32)
    least = np.full(_MASKS.shape[1], 0xFFFFFFFF, np.uint32)
    for k in range(0, len(folded), 2048):
        part = (folded[k:k + 2048, None] ^ _MASKS[0]) * (_MASKS[1] | np.uint32(1))
        np.minimum(least, part.min(axis=0), out=least)
    return ((least * np.uint32(0x9E3779B1)) >> np.uint32(16)).astype(np.uint16)


def least_matches(threshold: float, tolerance: float, step: int, values: int) -> list[int]:
    """The fewest matches, after each ``step`` values, with which a pair stays.

    With every similarity equally likely beforehand, the chance that it
    reaches the threshold after m matches in n values is that of at most m
    successes in n + 1 trials at the threshold.
    """
    least = []
    for n in range(step, values + 1, step):
        chance, m = 0.0, -1
        while chance < tolerance:
            m += 1
            chance += math.comb(n + 1, m) * threshold**m * (1 - threshold) ** (n + 1 - m)
        least.append(m)
    return least


def likely_pairs(block: pd.DataFrame, threshold: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row pairs of each (bucket, i, j) group of ``block`` that may reach the
    threshold.  A pair is left to the first band in which it agrees."""
    values = np.frombuffer(b"".join(block["signature"]), np.uint16).reshape(len(block), -1)
    group = block.groupby(["bucket", "i", "j"], sort=False).ngroup().to_numpy()
    home, band = block["home"].to_numpy(), block["band"].to_numpy()
    across = (block["i"] != block["j"]).to_numpy()
    node = block["node"].to_numpy()
    least = least_matches(threshold, TOLERANCE, BAND_VALUES, values.shape[1])

    def compared(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        matches, met = np.zeros(len(a), np.int16), np.zeros(len(a), bool)
        for k, fewest in enumerate(least):
            part = slice(k * BAND_VALUES, (k + 1) * BAND_VALUES)
            same = (values[a, part] == values[b, part]).sum(axis=1)
            agreed = same == BAND_VALUES
            matches += same.astype(np.int16)
            stays = (matches >= fewest) & (met | ~agreed | (band[a] == k))
            a, b, matches, met = a[stays], b[stays], matches[stays], (met | agreed)[stays]
        return a[met], b[met]

    waiting, count = [], 0
    for apart in range(1, int(np.bincount(group).max(initial=1))):
        a = np.flatnonzero(group[:-apart] == group[apart:])
        b = a + apart
        fit = (node[a] != node[b]) & (~across[a] | (home[a] != home[b]))
        waiting.append((a[fit], b[fit]))
        count += int(fit.sum())
        if count > _PAIRS_AT_ONCE:
            yield compared(*map(np.concatenate, zip(*waiting)))
            waiting, count = [], 0
    if count:
        yield compared(*map(np.concatenate, zip(*waiting)))


def whole_groups(parts: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[pd.DataFrame]:
    """Sorted rows again, cut only between groups of equal ``keys``."""
    rest = None
    for part in parts:
        part = part if rest is None else pd.concat([rest, part], ignore_index=True)
        if not len(part):
            continue
        same = (part[keys] == part[keys].iloc[-1]).all(axis=1).to_numpy()
        cut = len(part) - int(same.sum())
        if cut:
            yield part.iloc[:cut].reset_index(drop=True)
        rest = part.iloc[cut:]
    if rest is not None and len(rest):
        yield rest.reset_index(drop=True)


def _grouped(rows: DataFrame) -> DataFrame:
    return rows.repartition("bucket", "i", "j").sortWithinPartitions("bucket", "i", "j", "node")


def _texts_once(texts: DataFrame) -> DataFrame:
    """One row per different text: ``node`` (its smallest id), ``copies``,
    ``digest`` and ``signature``."""
    def sketch(batches):
        for batch in batches:
            signatures = [minhash(s).tobytes() if len(s) else None for s in ngram_sets(batch.column("text"))]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("digest"), pa.array(signatures, pa.binary())],
                names=["doc_id", "digest", "signature"])

    sketches = texts.where("doc_id is not null").mapInArrow(
        sketch, "doc_id bigint, digest string, signature binary")
    return sketches.groupBy("digest").agg(
        F.min(F.struct("doc_id", "signature")).alias("one"), F.count(F.lit(1)).alias("copies")).select(
        F.col("one.doc_id").alias("node"), "copies", "digest", F.col("one.signature").alias("signature"))


def _candidates(nodes: DataFrame) -> DataFrame:
    """Nodes that share a bucket, once per bucket and pair of blocks."""
    width = 2 * BAND_VALUES
    bands = F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)), lambda k: F.struct(
        k.alias("band"), F.xxhash64(k, F.substring(F.col("signature"), k * width + 1, F.lit(width))).alias("bucket")))
    placed = nodes.where("signature is not null").select("node", F.inline(bands))
    crowded = placed.groupBy("bucket").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    blocks = F.ceil(F.col("members") / BLOCK_ROWS).cast("int")
    home = F.pmod(F.xxhash64("node"), blocks).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    return (placed.join(crowded, "bucket")
                  .select("bucket", "band", "node", blocks.alias("blocks"), home.alias("home"))
                  .select("bucket", "band", "node", "home", other.alias("other"))
                  .select("bucket", "band", "node", "home", F.least("home", "other").alias("i"),
                          F.greatest("home", "other").alias("j")))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    threshold: float = THRESHOLD) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``class_id`` (the smallest id
    that a chain of links leads to, or its own) and ``n_links`` (other
    documents, copies included, that are similar enough).

    Equal texts are compared once.  A NULL text counts as empty; texts without
    words link only to their exact copies, as do texts shorter than an n-gram.
    A document without an id has neither class nor links.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    texts = docs.select(F.col(id_col).cast("bigint").alias("doc_id"),
                        F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    texts = texts.withColumn("digest", F.sha2("text", 256))
    nodes = _texts_once(texts).checkpoint()
    schema = "bucket bigint, band int, node bigint, home int, i int, j int, signature binary, copies bigint"
    columns = [c.split()[0] for c in schema.split(", ")]
    signed = _candidates(nodes).join(nodes.select("node", "signature", "copies"), "node").select(columns)

    def prune(parts):
        for block in whole_groups(parts, ["bucket", "i", "j"]):
            used = np.zeros(len(block), bool)
            for a, b in likely_pairs(block, threshold):
                used[a] = used[b] = True
            yield block[used]

    likely = _grouped(signed).mapInPandas(prune, schema)
    with_text = likely.join(texts.select(F.col("doc_id").alias("node"), "text"), "node")

    def verify(parts):
        for block in whole_groups(parts, ["bucket", "i", "j"]):
            block = block.drop_duplicates(["bucket", "i", "j", "node"], ignore_index=True)
            sets = list(ngram_sets(pa.array(block["text"], pa.large_string())))
            node, copies = block["node"].to_numpy(), block["copies"].to_numpy()
            links, root = np.zeros(len(block), np.int64), np.arange(len(block))

            def top(k: int) -> int:
                while root[k] != k:
                    root[k] = k = root[root[k]]
                return k

            for pairs in likely_pairs(block, threshold):
                for a, b in zip(*(p.tolist() for p in pairs)):
                    x, y = sorted((sets[a], sets[b]), key=len)
                    if len(x) < threshold * len(y):
                        continue
                    common = int((y[np.minimum(np.searchsorted(y, x), len(y) - 1)] == x).sum())
                    if common >= threshold * (len(x) + len(y) - common):
                        links[a] += copies[b]
                        links[b] += copies[a]
                        a, b = sorted((top(a), top(b)), key=lambda k: node[k])
                        root[b] = a
            linked = np.flatnonzero(links)
            yield pd.DataFrame({"node": node[linked], "links": links[linked],
                                "toward": node[[top(k) for k in linked]] if len(linked) else node[:0]})

    found = _grouped(with_text).mapInPandas(verify, "node bigint, links bigint, toward bigint").checkpoint()
    classes = connected_components(found.select(F.col("node").alias("a"), F.col("toward").alias("b")))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    described = nodes.join(links, "node", "left").join(classes, "node", "left").select(
        "digest", F.coalesce("component", "node").alias("class_id"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    own = F.col("doc_id").isNotNull()
    return texts.select("doc_id", "digest").join(described, "digest", "left").select(
        "doc_id", F.when(own, F.col("class_id")).alias("class_id"),
        F.when(own, F.col("n_links")).otherwise(0).alias("n_links"))
