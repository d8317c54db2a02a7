"""Periodic runs against a scan with every period, on made-up texts."""

from __future__ import annotations

import random

import pytest

from tessera.llm.jobs import run_digests
from tessera.llm.periodic_runs import MIN_WORDS, periodic_runs


def _all_runs(words):
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end + period - start >= max(MIN_WORDS, 2 * period):
                found.setdefault((start, end + period), period)
            start = max(end, start + 1)
    return sorted(((start, end - start, period) for (start, end), period in found.items()),
                  key=lambda run: (run[0], run[2]))


def _made_up_texts(seed=5):
    rng = random.Random(seed)
    texts = [None, "", " \n\t", "word", "é " * 40, "a b " * 9 + "a", "x y " * 30]
    for _ in range(250):
        words = [str(rng.randrange(rng.choice([1, 2, 3, 30]))) for _ in range(rng.choice([5, 12, 13, 40, 90]))]
        if rng.random() < 0.6:
            start, period = rng.randrange(len(words)), rng.randrange(1, len(words) // 3 + 1)
            words = [words[i if i < start else start + (i - start) % period] for i in range(len(words))]
        texts.append(rng.choice([" ", "\n", "  "]).join(words))
    return texts


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i % 200, text, "clash", "clash") for i, text in enumerate(_made_up_texts())]
    return spark.createDataFrame(rows, "doc_id bigint, text string, runs string, n_words string").coalesce(2)


def test_runs_and_collapsed_text_equal_a_full_scan(docs):
    texts = [(r.doc_id, (r.text or "").encode().split()) for r in docs.collect()]
    got = periodic_runs(docs).collect()
    assert [(r.doc_id, r.n_words) for r in got] == [(i, len(words)) for i, words in texts]
    for row, (_, words) in zip(got, texts):
        runs = _all_runs(words)
        assert [tuple(r) for r in row.runs] == runs
        repeated = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert row.collapsed == b" ".join(w for i, w in enumerate(words) if i not in repeated).decode()


def test_a_very_long_text(spark):
    text = " ".join(map(str, range(200_000))) + " a b c" * 50_000 + " end"
    row = periodic_runs(spark.createDataFrame([(1, text)], "doc_id bigint, text string")).collect()[0]
    assert [tuple(r) for r in row.runs] == [(200_000, 150_000, 3)]


def test_digests_name_the_longest_run(spark):
    rows = [(1, "a b " * 8 + "x " + "c d e " * 6 + "c"), (2, "one two"), (3, None)]
    got = run_digests(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert tuple(got[0])[:6] == (1, 2, 17, 19, 3, 6333)
    assert [tuple(r)[1:6] for r in got[1:]] == [(0, None, None, None, None)] * 2
    assert got[1].runs_sha256 == got[2].runs_sha256 == got[2].collapsed_sha256
    assert run_digests(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0
