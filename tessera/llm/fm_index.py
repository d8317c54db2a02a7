"""A compressed full-text index over words, for many searches at once."""

from __future__ import annotations

import numpy as np


class WaveletMatrix:
    """Counts of a symbol before a position, from one bit row per symbol bit."""

    def __init__(self, symbols: np.ndarray):
        self.levels = []
        every = np.arange(int(symbols.max(initial=0)) + 1)
        start = np.zeros(len(every), np.int64)
        for shift in range(max(1, int(symbols.max(initial=0)).bit_length()) - 1, -1, -1):
            bits = (symbols >> shift & 1).astype(bool)
            packed = np.packbits(np.pad(bits, (0, 64 - len(bits) % 64)), bitorder="little").view(np.uint64)
            before = np.concatenate([[0], np.cumsum(np.bitwise_count(packed), dtype=np.int64)])
            self.levels.append((shift, packed, before.astype(np.uint32), len(bits) - int(bits.sum())))
            start = self._descend(every, start, self.levels[-1])
            symbols = np.concatenate([symbols[~bits], symbols[bits]])
        self.start = start

    @staticmethod
    def _descend(symbols: np.ndarray, at: np.ndarray, level) -> np.ndarray:
        shift, packed, before, zeros = level
        word = at >> 6
        below = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
        ones = before[word].astype(np.int64) + np.bitwise_count(packed[word] & below)
        return np.where(symbols >> shift & 1, zeros + ones, at - ones)

    def rank(self, symbols: np.ndarray, at: np.ndarray) -> np.ndarray:
        """How often each of ``symbols`` occurs before the position ``at``."""
        for level in self.levels:
            at = self._descend(symbols, at, level)
        return at - self.start[symbols]


class FMIndex:
    """Backward search in ``text``, an array of symbols from 1 in which 0
    separates passages and stands at both ends.

    Suffixes are sorted by their first ``depth`` symbols at least, which is
    enough for patterns up to that length.
    """

    def __init__(self, text: np.ndarray, depth: int):
        rank, sorted_by = text.astype(np.int64), 1
        while sorted_by < depth:
            pair = rank * (int(rank.max()) + 1) + np.roll(rank, -sorted_by)
            rank = np.unique(pair, return_inverse=True)[1]
            sorted_by *= 2
        self.order = np.argsort(rank, kind="stable")
        self.before = np.concatenate([[0], np.cumsum(np.bincount(text))])
        self.wavelet = WaveletMatrix(text[self.order - 1])

    def repeated(self, text: np.ndarray, starts: np.ndarray, length: int):
        """Which of the patterns ``text[start:start + length]`` occur at least
        twice in the index, with the range of sorted suffixes that begin with
        each.  A pattern is given up as soon as its end occurs only once."""
        alive = np.arange(len(starts))
        last = text[starts + length - 1]
        low, high = self.before[last], self.before[last + 1]
        for k in range(length - 2, -1, -1):
            several = high - low > 1
            alive, low, high = alive[several], low[several], high[several]
            symbol = text[starts[alive] + k]
            low = self.before[symbol] + self.wavelet.rank(symbol, low)
            high = self.before[symbol] + self.wavelet.rank(symbol, high)
        several = high - low > 1
        return alive[several], low[several], high[several]
