"""Every stage of the corpus pipeline on small made-up rows, with nulls,
repeated rows, shared ids and clashing column names among them."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as P

SCHEMA = ("doc_id bigint, text string, lang string, source string, n_chars bigint, "
          "copy string, copies int, size int, digest string, kept boolean, items string, class_id string")


def _docs(spark, rows):
    extra = ("own", 7, 8, "d", False, "i", "c")
    return spark.createDataFrame([(i, t, lang, src, None if t is None else len(t), *extra)
                                  for i, t, lang, src in rows], SCHEMA)


def _words(seed, n):
    rng = random.Random(seed)
    return [f"{rng.choice('bcdfg')}{rng.choice('aeiou')}{rng.randrange(10**6)}" for _ in range(n)]


@pytest.fixture(scope="module")
def benchmark_dir(spark, scratch):
    folder = f"{scratch}/pipeline_source"
    spark.createDataFrame([(1, " ".join(_words("item", 14))), (2, None)], "item_id bigint, text string") \
         .write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_language_stage_drops_texts_without_letters(spark):
    rows = [(i, " ".join(_words(i, 20)), "aa", "s") for i in range(20)]
    rows += [(100, None, "aa", None), (101, "", None, "s"), (102, "12 !?", "aa", "s"), (103, "no label", None, None),
             (None, "no id", None, None)]
    docs = _docs(spark, rows)
    left = P.known_language(spark, docs, "")
    assert left.columns == docs.columns
    assert {r.doc_id for r in left.collect()} == {*range(20), 103, None}


def test_language_stage_keeps_texts_when_none_is_labelled(spark):
    docs = _docs(spark, [(1, "some words", None, "s"), (2, "é", None, None), (3, "12 !?", None, "s"), (4, None, None, "s"),
                         (None, "no id", None, None)])
    left = P.known_language(spark, docs, "")
    assert left.columns == docs.columns
    assert {r.doc_id for r in left.collect()} == {1, 2, None}


def test_exact_stage_keeps_each_text_once(spark):
    rows = [(1, "x", "aa", "s"), (1, "y", "aa", "s"), (2, "x", None, None), (2, "x", None, None),
            (3, None, None, None), (4, "", "aa", "s"), (None, "z", None, None), (None, "z", None, None),
            (None, "x", None, None), (5, "long " * 50_000, "aa", "s"), (6, "long " * 50_000, "aa", "s")]
    docs = _docs(spark, rows)
    left = P.different_texts(spark, docs, "")
    assert left.columns == docs.columns
    assert Counter((r.doc_id, (r.text or "")[:5]) for r in left.collect()) == Counter(
        [(1, "y"), (2, "x"), (4, ""), (None, "z"), (6, "long ")])


def test_near_stage_keeps_one_of_each_group(spark):
    base = _words("near", 100)
    rows = [(i, " ".join([*base[:-1], f"end{i}"]), "aa", "s") for i in range(5, 12)]
    rows += [(30, " ".join(_words("other", 100)), "aa", None), (31, None, None, None), (32, "short", None, None)]
    docs = _docs(spark, rows)
    left = P.dissimilar_texts(spark, docs, "")
    assert left.columns == docs.columns
    assert sorted(r.doc_id for r in left.collect()) == [5, 30, 31, 32]


def test_benchmark_stage_drops_documents_with_a_passage(spark, benchmark_dir):
    passage = _words("item", 14)[2:12]
    rows = [(1, " ".join(["before", *passage, "after"]), "aa", "s"), (2, " ".join(passage[:9]), "aa", "s"),
            (3, None, None, None), (None, "clean", None, None)]
    docs = _docs(spark, rows)
    left = P.clear_of_benchmarks(spark, docs, benchmark_dir)
    assert left.columns == docs.columns
    assert {r.doc_id for r in left.collect()} == {2, 3, None}


def test_mixing_stage_numbers_the_copies(spark):
    rows = [(i, " ".join(_words(i, 30)), "aa", "ab"[i % 2]) for i in range(60)]
    rows += [(100, None, None, None), (None, "no id here", None, None), (7, " ".join(_words(7, 30)), "aa", "b")]
    docs = _docs(spark, rows)
    mixed = P.mixed_sources(spark, docs, "").collect()
    assert set(mixed[0].asDict()) == set(docs.columns)
    taken = Counter(r.doc_id for r in mixed)
    total = sum(len((t or "").split()) for _, t, _, _ in rows)
    assert abs(sum(len(r.text.split()) for r in mixed) - 1.5 * total) <= 4 * 30
    assert 100 not in taken and max(n for i, n in taken.items() if i != 7) <= 2 and taken[7] % 2 == 0
    assert all(r.copy in (1, 2) for r in mixed)


def test_stages_accept_an_empty_table(spark, benchmark_dir):
    none = _docs(spark, [(1, "x", "aa", "s")]).where(F.lit(False))
    for _, stage in P.STAGES:
        assert stage(spark, none, benchmark_dir).count() == 0


def test_run_applies_every_stage_in_turn(spark, benchmark_dir):
    text = " ".join(_words("run", 60))
    rows = [(i, " ".join(_words(i, 60)), "aa", "s") for i in range(10)]
    rows += [(50, text, "aa", "s"), (51, text, "aa", "s"), (52, text + " more", "aa", "s"), (53, "?", "aa", "s"),
             (54, " ".join(_words("item", 14)), "aa", "s")]
    _docs(spark, rows).write.parquet(f"{benchmark_dir}/documents.parquet")
    ids = {r.doc_id for r in P.run(spark, benchmark_dir).collect()}
    # One source may give 150% of its words, so every document is taken once at least.
    assert ids == {*range(10), 51}
