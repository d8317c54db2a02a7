"""Stretches of text that repeat one group of words over and over.

A run is a stretch of words with smallest period q that is at least twice as
long and that no neighbouring word extends.  A run of period p covers two
neighbouring multiples of p, so comparing the words from such places onwards
and backwards finds it.  For all p up to half of n words these are about
n ln n places, and most differ at once.

How far two places agree is looked up in a grammar.  The words are recompressed
in turns: equal neighbours become one symbol, then pairs of symbols from two
halves of the alphabet do, until every text is one symbol.  Equal stretches are
compressed alike but for their ends, so a comparison takes a few steps up and
down the levels, and takes them for all places at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.wordhash import mix

MIN_WORDS = 12
WORDS_AT_ONCE = 300_000  # texts compressed together; a longer one comes alone
PAIRS_AT_ONCE = 2_000_000

_RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


class Grammar:
    """Levels of symbols over texts that each end with a symbol of its own
    (``ends``: those below this number), each level compressing the last."""

    def __init__(self, symbols: np.ndarray, ends: int):
        self.levels, fresh = [], int(symbols.max()) + 1
        texts = np.count_nonzero(symbols < ends)
        blocks = True
        while True:
            n = len(symbols)
            if blocks:
                joined = symbols[1:] == symbols[:-1]
            else:
                half = (mix(symbols.astype(np.uint64) + np.uint64(len(self.levels) << 40)) >> np.uint64(63)).astype(bool)
                word = symbols >= ends
                joined = half[:-1] & ~half[1:] & word[:-1] & word[1:]
            first = np.concatenate([[True], ~joined])
            starts = np.flatnonzero(first)
            self.levels.append((symbols, starts, np.cumsum(first) - 1, blocks))
            if not blocks and n <= 2 * texts:
                return  # a symbol a text is left, which no comparison gets past
            lengths = np.diff(np.append(starts, n))
            above, long = symbols[starts], np.flatnonzero(lengths > 1)
            other = lengths[long] if blocks else symbols[starts[long] + 1].astype(np.int64)
            names, named = np.unique(above[long].astype(np.int64) << 32 | other, return_inverse=True)
            above[long] = fresh + named
            fresh += len(names)
            symbols, blocks = above, not blocks

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many symbols from ``a`` on equal those from ``b`` on, for
        places ``a`` < ``b`` of one text."""
        x, y = a.copy(), b.copy()
        climbing, left = np.arange(len(a)), []
        for symbols, starts, parents, blocks in self.levels:
            cx, cy = x[climbing], y[climbing]
            same = symbols[cx] == symbols[cy]
            left.append(climbing[~same])
            climbing, cx, cy = climbing[same], cx[same], cy[same]
            px, py = parents[cx], parents[cy]
            inside = np.flatnonzero((starts[px] != cx) | (starts[py] != cy))
            # Pass the rest of a symbol of the next level that began earlier.
            steps = 1
            if blocks:
                rest_x, rest_y = starts[px[inside] + 1] - cx[inside], starts[py[inside] + 1] - cy[inside]
                steps = np.minimum(rest_x, rest_y)
            cx[inside] += steps
            cy[inside] += steps
            x[climbing], y[climbing] = cx, cy
            if blocks:
                uneven = inside[rest_x != rest_y]
                left[-1] = np.concatenate([left[-1], climbing[uneven]])
                keep = np.ones(len(climbing), bool)
                keep[uneven] = False
                climbing, cx, cy = climbing[keep], cx[keep], cy[keep]
            x[climbing], y[climbing] = parents[cx], parents[cy]
        falling = left.pop()
        for (symbols, starts, _, blocks), stopped in zip(self.levels[-2::-1], reversed(left)):
            px, py = x[falling], y[falling]
            cx, cy = starts[px], starts[py]
            same = np.flatnonzero(symbols[cx] == symbols[cy])
            steps = 1
            if blocks:
                steps = np.minimum(starts[px[same] + 1] - cx[same], starts[py[same] + 1] - cy[same])
            cx[same] += steps
            cy[same] += steps
            x[falling], y[falling] = cx, cy
            falling = np.concatenate([falling, stopped])
        return x - a


def _grid(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Neighbouring multiples of every possible period at which equal words
    stand, with another pair of equal words beside them."""
    n, found = len(words), []
    framed = np.concatenate([[-1], words, [-2]])
    low = 1
    while low <= n // 2:
        high = min(n // 2, low + max(1, PAIRS_AT_ONCE * low // n))
        periods = np.arange(low, high + 1)
        counts = (n - 1) // periods
        a = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        p = np.repeat(periods, counts)
        a *= p
        equal = np.flatnonzero(words[a] == words[a + p])
        a, b = a[equal], a[equal] + p[equal]
        beside = (framed[a] == framed[b]) | (framed[a + 2] == framed[b + 2])
        found.append((a[beside], b[beside]))
        low = high + 1
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return tuple(np.concatenate(side) for side in zip(*found))


def find_runs(texts: list[np.ndarray]) -> list[np.ndarray]:
    """(start, length, period) of the runs in each text, given as the numbers
    of its words, by start and then period."""
    grids = [_grid(words) for words in texts]
    chosen = [k for k, (a, _) in enumerate(grids) if len(a)]
    runs = [np.zeros((0, 3), np.int64)] * len(texts)
    if not chosen:
        return runs
    parts, offsets, at = [[0]], [], 1
    for end, k in enumerate(chosen, start=1):
        parts += [texts[k] + len(chosen) + 1, [end]]
        offsets.append(at)
        at += len(texts[k]) + 1
    whole = np.concatenate(parts).astype(np.int64)
    text = np.repeat(np.arange(len(chosen)), [len(grids[k][0]) for k in chosen])
    shift = np.array(offsets)[text]
    a = np.concatenate([grids[k][0] for k in chosen]) + shift
    b = np.concatenate([grids[k][1] for k in chosen]) + shift
    onwards = Grammar(whole, len(chosen) + 1).common(a, b)
    backwards = Grammar(whole[::-1], len(chosen) + 1).common(at - b, at - a)
    period, start, end = b - a, a - backwards, b + onwards
    wanted = np.flatnonzero(end - start >= np.maximum(MIN_WORDS, 2 * period))
    # A stretch is also found by multiples of its period: the smallest counts.
    wanted = wanted[np.lexsort((period[wanted], end[wanted], start[wanted]))]
    stretch = np.stack([start[wanted], end[wanted]])
    wanted = wanted[np.concatenate([[True], (stretch[:, 1:] != stretch[:, :-1]).any(axis=0)])[:len(wanted)]]
    wanted = wanted[np.lexsort((period[wanted], start[wanted]))]
    rows = np.stack([start - shift, end - start, period], axis=1)[wanted]
    borders = np.searchsorted(text[wanted], np.arange(len(chosen) + 1))
    for k, low, high in zip(chosen, borders[:-1], borders[1:]):
        runs[k] = rows[low:high]
    return runs


def _collapsed(words: list[bytes], runs: np.ndarray) -> str:
    """The words without those that a run repeats."""
    if len(runs):
        change = np.zeros(len(words) + 1, np.int64)
        np.add.at(change, runs[:, 0] + runs[:, 2], 1)
        np.add.at(change, runs[:, 0] + runs[:, 1], -1)
        words = [words[i] for i in np.flatnonzero(np.cumsum(change)[:-1] == 0)]
    return b" ".join(words).decode()


def _answers(texts: list[list[bytes]]) -> tuple[list[int], list[list[dict]], list[str]]:
    numbers: dict[bytes, int] = {}
    numbered = [np.array([numbers.setdefault(w, len(numbers)) for w in words], np.int64) for words in texts]
    found = find_runs(numbered)
    return ([len(words) for words in texts],
            [[dict(zip(("start", "length", "period"), run)) for run in runs.tolist()] for runs in found],
            [_collapsed(words, runs) for words, runs in zip(texts, found)])


def periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``n_words``, the ``runs`` as
    (start, length, period) in words from 0, and the ``collapsed`` text, which
    keeps only the first period of every run, its words joined by spaces.

    Words end at ASCII white space.  A NULL text has none.  Runs under
    ``MIN_WORDS`` words are left alone.  Texts are not shuffled.
    """
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held, size, first = [], 0, 0
            for row, text in enumerate(batch.column(1), start=1):
                held.append((text.as_py() or "").encode().split())
                size += len(held[-1])
                if size >= WORDS_AT_ONCE or row == len(batch):
                    counts, runs, collapsed = _answers(held)
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0)[first:row], pa.array(counts, pa.int64()), pa.array(runs, _RUNS),
                         pa.array(collapsed, pa.string())], names=["doc_id", "n_words", "runs", "collapsed"])
                    held, size, first = [], 0, row

    return docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(
        search, "doc_id bigint, n_words bigint, runs array<struct<start: bigint, length: bigint, period: bigint>>, "
                "collapsed string")
