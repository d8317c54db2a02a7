"""Removal of passages that an earlier document already has.

A document streams past a full-text index and loses every run of words that
the index knows from a document with a smaller id.  No index holds the whole
corpus.  Every window of words is assigned to a shard by its anchor, the
smallest hash among the short n-grams inside it, so equal windows always meet
in one shard, and text whose anchors no other document has is never sent.
Windows around an anchor that very many passages share are assigned one by
one, by a hash of the whole window.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.fm_index import FMIndex
from tessera.llm.near_duplicates import whole_groups
from tessera.llm.wordhash import text_slices, windows, word_hashes, words

WINDOW_WORDS = 13
ANCHOR_WORDS = 5
SHARD_ROWS = 50_000  # passages indexed at once


def anchored_runs(data: np.ndarray, offsets: np.ndarray, size: int):
    """Word hashes, and the runs of neighbouring windows with one anchor:
    (text index, anchor, first word, end word)."""
    starts, ends, first = words(data, offsets)
    hashes = word_hashes(data, starts, ends)
    count = len(hashes) - size + 1
    if count < 1:
        none = np.zeros(0, np.int64)
        return hashes, starts, ends, first, none, none.astype(np.uint64), none, none
    grams = windows(hashes, ANCHOR_WORDS)
    anchor = grams[:count].copy()
    for k in range(1, size - ANCHOR_WORDS + 1):
        np.minimum(anchor, grams[k:k + count], out=anchor)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(first))[:count]
    inside = np.arange(count) + size <= first[text + 1]
    new = np.ones(count + 1, bool)
    new[1:-1] = (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1]) | (inside[1:] != inside[:-1])
    edges = np.flatnonzero(new)
    begin, stop = edges[:-1], edges[1:] + size - 1
    kept = inside[begin]
    begin, stop = begin[kept], stop[kept]
    return hashes, starts, ends, first, text[begin], anchor[begin], begin, stop


def _shared_anchors(texts: DataFrame, size: int, shards: int, crowd: int) -> DataFrame:
    """``doc_id``, ``anchors``: those that another document has as well, and
    ``crowded``: those of them that more than ``crowd`` passages have.

    An anchor found in several documents of one slice of text is settled there.
    Only the smallest of them is asked about further, so an anchor that a third
    of the corpus has does not gather in one task.
    """
    ask = "shard int, anchors binary, docs binary, settled binary, runs binary"

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").to_numpy()
            for row, data, offsets in text_slices(batch.column("text")):
                *_, text, anchor, _, _ = anchored_runs(data, offsets, size)
                if not len(text):
                    continue
                doc = ids[row + text]
                order = np.lexsort((doc, anchor))
                anchor, doc = anchor[order], doc[order]
                first = np.append(True, anchor[1:] != anchor[:-1])
                new = first | np.append(True, doc[1:] != doc[:-1])
                begins = np.flatnonzero(first)
                n_docs = np.add.reduceat(new, begins, dtype=np.int64)
                runs = np.repeat(np.diff(np.append(begins, len(anchor))), n_docs)
                later = ~first[new]
                found = pd.DataFrame({
                    "anchor": anchor[new], "doc": doc[new], "runs": runs.astype(np.uint32),
                    "settled": np.repeat(n_docs > 1, n_docs).astype(np.uint8) + later})
                place = np.where(later, found["doc"] % shards, found["anchor"] % np.uint64(shards)).astype(int)
                rows = [(s, *(g[c].to_numpy().tobytes() for c in ("anchor", "doc", "settled", "runs")))
                        for s, g in found.groupby(place)]
                columns = list(zip(*rows))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(columns[0], pa.int32()), *(pa.array(c, pa.binary()) for c in columns[1:])],
                    names=["shard", "anchors", "docs", "settled", "runs"])

    def answer(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in whole_groups(parts, ["shard"]):
            anchor, doc = (np.frombuffer(b"".join(part[c]), t) for c, t in
                           (("anchors", np.uint64), ("docs", np.int64)))
            settled = np.frombuffer(b"".join(part["settled"]), np.uint8)
            order = np.argsort(anchor, kind="stable")
            anchor, doc, settled = anchor[order], doc[order], settled[order]
            asked = settled < 2
            key, group = np.unique(anchor, return_inverse=True)
            known = np.bincount(group, weights=asked, minlength=len(key)) > 1
            shared = (settled > 0) | known[group]
            yield pd.DataFrame({"doc_id": doc[shared], "anchor": anchor[shared].astype(np.int64)})

    def count(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in whole_groups(parts, ["shard"]):
            anchor, settled, runs = (np.frombuffer(b"".join(part[c]), t) for c, t in
                                     (("anchors", np.uint64), ("settled", np.uint8), ("runs", np.uint32)))
            key, group = np.unique(anchor[settled < 2], return_inverse=True)
            total = np.bincount(group, weights=runs[settled < 2], minlength=len(key))
            yield pd.DataFrame({"crowded": key[total > crowd].astype(np.int64)})

    asked = texts.mapInArrow(find, ask).repartition("shard").sortWithinPartitions("shard")
    shared = asked.mapInPandas(answer, "doc_id bigint, anchor bigint")
    crowded = asked.mapInPandas(count, "crowded bigint")
    return (shared.join(crowded, F.col("anchor") == F.col("crowded"), "left")
                  .groupBy("doc_id").agg(F.collect_list("anchor").alias("anchors"),
                                         F.collect_list("crowded").alias("crowded")))


PASSAGE = "anchor bigint, doc_id bigint, first int, words int, passage string"


def _passages(texts: DataFrame, anchors: DataFrame, size: int) -> DataFrame:
    """The runs of windows with a shared anchor, or each window of a run whose
    anchor is crowded.  Of equal passages in one batch only the smallest
    document's has its text: the others are known to be repeated and go on
    without it."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, lists = batch.column("doc_id").to_numpy(), batch.column("anchors")
            listed, ends_at = lists.values.to_numpy().view(np.uint64), lists.offsets.to_numpy()
            crowded = np.unique(batch.column("crowded").flatten().to_numpy()).view(np.uint64)
            for row, data, offsets in text_slices(batch.column("text")):
                hashes, starts, ends, first, text, anchor, begin, stop = anchored_runs(data, offsets, size)
                edges, chosen = np.searchsorted(text, np.arange(len(offsets))), []
                for k in range(len(offsets) - 1):
                    shared = listed[ends_at[row + k]:ends_at[row + k + 1]]
                    chosen.append(np.isin(anchor[edges[k]:edges[k + 1]], shared))
                runs = np.flatnonzero(np.concatenate(chosen))
                runs = runs[np.argsort(ids[row + text[runs]], kind="stable")]
                split = np.isin(anchor[runs], crowded)
                of_window = windows(hashes, size).view(np.int64) if split.any() else None
                smallest: dict[bytes, int] = {}
                out = []

                def send(key: int, doc: int, offset: int, a: int, b: int) -> None:
                    out.append((key, doc, a - offset, b - a, data[starts[a]:ends[b - 1]].tobytes().decode()))

                def is_repeated(doc: int, offset: int, a: int, b: int) -> bool:
                    repeated = smallest.setdefault(hashes[a:b].tobytes(), doc) < doc
                    if repeated:
                        out.append((doc, doc, a - offset, b - a, None))
                    return repeated

                for r, alone in zip(runs.tolist(), split.tolist()):
                    a, b, doc, offset = int(begin[r]), int(stop[r]), int(ids[row + text[r]]), int(first[text[r]])
                    if is_repeated(doc, offset, a, b):
                        continue
                    if not alone:
                        send(int(anchor[r].astype(np.int64)), doc, offset, a, b)
                        continue
                    for k in range(a, b - size + 1):
                        if not is_repeated(doc, offset, k, k + size):
                            send(int(of_window[k]), doc, offset, k, k + size)
                if out:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, t) for c, t in zip(zip(*out), (pa.int64(), pa.int64(), pa.int32(), pa.int32(),
                                                                    pa.string()))],
                        names=["anchor", "doc_id", "first", "words", "passage"])

    return texts.join(anchors, "doc_id").select("doc_id", "text", "anchors", "crowded").mapInArrow(cut, PASSAGE)


def repeated_spans(shard: pd.DataFrame, size: int) -> pd.DataFrame:
    """``doc_id``, ``first``, ``end``: words of the passages in ``shard`` inside
    windows that a smaller document of the shard has too."""
    # A copy of a smaller document's whole passage needs no search.
    smallest = shard.groupby("passage")["doc_id"].transform("min")
    known = (shard["passage"].isna() | (shard["doc_id"] > smallest)).to_numpy()
    spans = [shard[known].assign(end=lambda s: s["first"] + s["words"])[["doc_id", "first", "end"]]]
    shard = shard[~known]
    if len(shard) > 1:
        data = [p.encode() for p in shard["passage"]]
        flat = np.frombuffer(b" ".join(data), np.uint8)
        starts, ends, _ = words(flat, np.array([0, len(flat)]))
        symbols = np.unique(word_hashes(flat, starts, ends), return_inverse=True)[1] + 1
        length = shard["words"].to_numpy()
        row = np.repeat(np.arange(len(shard)), length)
        place = np.arange(len(row)) + row + 1  # a separator before every passage, and one at the end
        text = np.zeros(len(row) + len(shard) + 1, np.int64)
        text[place] = symbols
        doc = np.full(len(text), np.iinfo(np.int64).max)
        doc[place] = shard["doc_id"].to_numpy()[row]
        word = np.zeros(len(text), np.int64)
        within = np.arange(len(row)) - np.repeat(np.cumsum(length) - length, length)
        word[place] = within + shard["first"].to_numpy()[row]
        begins = place[within + size <= length[row]]

        index = FMIndex(text, size)
        found, low, high = index.repeated(text, begins, size)
        # Equal windows have equal ranges, and different ones never overlap.
        ranges, which = np.unique(low, return_inverse=True)
        if len(ranges):
            stop = np.zeros(len(ranges), np.int64)
            stop[which] = high
            owners = np.append(doc[index.order], 0)
            smallest = np.minimum.reduceat(owners, np.ravel(np.column_stack([ranges, stop])))[::2]
            at = begins[found[smallest[which] < doc[begins[found]]]]
            at.sort()
            # Neighbouring windows of one passage become one span.
            new = np.flatnonzero(np.diff(at, prepend=-2) != 1)
            last = at[np.append(new[1:], len(at)) - 1] if len(at) else at
            spans.append(pd.DataFrame({"doc_id": doc[at[new]], "first": word[at[new]], "end": word[last] + size}))
    return pd.concat(spans, ignore_index=True)


def drop_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                           size: int = WINDOW_WORDS, crowd: int = SHARD_ROWS) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``n_words``, ``n_removed`` and
    ``kept``, the remaining words joined by single spaces.

    A word goes if a window of ``size`` words around it also starts in a
    document with a smaller id.  Windows are those of the given texts, not of
    what is left.  A NULL text has no words; documents shorter than a window
    stay whole, as do those without an id.

    ``crowd`` changes how the search is spread, never its result: an anchor of
    more passages is split.
    """
    texts = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    shards = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    named = texts.where("doc_id is not null")  # both joins share one shuffle of it
    passages = _passages(named, _shared_anchors(named, size, shards, crowd), size)

    def search(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting, count = [], 0
        for group in whole_groups(parts, ["anchor"]):
            waiting.append(group)
            count += len(group)
            if count >= SHARD_ROWS:
                yield repeated_spans(pd.concat(waiting, ignore_index=True), size)
                waiting, count = [], 0
        if waiting:
            yield repeated_spans(pd.concat(waiting, ignore_index=True), size)

    spans = (passages.repartition("anchor").sortWithinPartitions("anchor")
                     .mapInPandas(search, "doc_id bigint, first int, end int")
                     .groupBy("doc_id").agg(F.collect_list(F.struct("first", "end")).alias("spans")))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, spans in zip(batch.column("text"), batch.column("spans")):
                found = text.as_py().encode().split()
                gone = np.zeros(len(found), bool)
                for span in spans.as_py() or ():
                    gone[span["first"]:span["end"]] = True
                if gone.any():
                    kept = [found[k] for k in np.flatnonzero(~gone)]
                else:
                    kept = found
                out.append((len(found), len(found) - len(kept), b" ".join(kept).decode()))
            columns = list(zip(*out)) or [(), (), ()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()),
                 pa.array(columns[2], pa.string())], names=["doc_id", "n_words", "n_removed", "kept"])

    nameless = texts.where("doc_id is null").withColumn("spans", F.lit(None).cast("array<struct<first int, end int>>"))
    searched = named.join(spans, "doc_id", "left").select("doc_id", "text", "spans")
    kept = "doc_id bigint, n_words bigint, n_removed bigint, kept string"
    return searched.mapInArrow(keep, kept).unionByName(nameless.mapInArrow(keep, kept))
