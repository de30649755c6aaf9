"""An FM-index over a sequence of small integers, searched for many patterns at once.

The index keeps the Burrows-Wheeler transform of the sequence as a wavelet
matrix, which answers how often a symbol comes before a position, and the
positions of every few suffixes. A search reads each pattern from its last
symbol to its first.
"""

from __future__ import annotations

import numpy as np

SAMPLE_EVERY = 8


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in sorted order, by prefix doubling."""
    n = len(symbols)
    rank = np.unique(symbols, return_inverse=True)[1].astype(np.int64)
    width = 1
    while True:
        after = np.zeros(n, np.int64)
        after[: n - width] = rank[width:] + 1
        key = rank * (n + 1) + after
        order = np.argsort(key, kind="stable")
        steps = np.diff(key[order]) != 0
        rank = np.empty(n, np.int64)
        rank[order] = np.concatenate([[0], np.cumsum(steps)])
        width *= 2
        if steps.all() or width >= n:
            return order


class FMIndex:
    """Index of ``symbols``: integers from 0 on, where 0 ends a passage and is in no pattern."""

    def __init__(self, symbols: np.ndarray):
        n = len(symbols)
        # Each 0 sorts as a symbol of its own, so that no comparison runs past it.
        ends = symbols == 0
        order = suffix_order(np.where(ends, np.cumsum(ends) - 1, symbols + int(ends.sum())))
        self.bwt = symbols[order - 1]
        self.smaller = np.concatenate([[0], np.cumsum(np.bincount(symbols))])
        self.levels = []
        row = self.bwt
        for shift in range(int(symbols.max()).bit_length() - 1, -1, -1):
            ones = (row >> shift & 1).astype(bool)
            self.levels.append((shift, np.concatenate([[0], np.cumsum(ones)]), n - int(ones.sum())))
            row = np.concatenate([row[~ones], row[ones]])
        before = symbols[order - 1] == 0
        self.sampled = (order % SAMPLE_EVERY == 0) | before
        self.sample_rank = np.concatenate([[0], np.cumsum(self.sampled)])
        self.samples = order[self.sampled]

    def rank(self, symbol: np.ndarray, end: np.ndarray) -> np.ndarray:
        """How often each symbol comes before each position of the transform."""
        start = np.zeros_like(end)
        for shift, ones, zeros in self.levels:
            up = (symbol >> shift & 1).astype(bool)
            start = np.where(up, zeros + ones[start], start - ones[start])
            end = np.where(up, zeros + ones[end], end - ones[end])
        return end - start

    def search(self, patterns: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Range of sorted suffixes that begin with each pattern (empty: not found).

        A pattern is a row of ``patterns``, filled up at the right.
        """
        low = np.zeros(len(patterns), np.int64)
        high = np.full(len(patterns), len(self.bwt), np.int64)
        live = np.arange(len(patterns))
        for back in range(1, int(lengths.max(initial=0)) + 1):
            live = live[(lengths[live] >= back) & (low[live] < high[live])]
            symbol = patterns[live, lengths[live] - back]
            inside = symbol < len(self.smaller) - 1
            high[live[~inside]] = low[live[~inside]]
            live, symbol = live[inside], symbol[inside]
            first = self.smaller[symbol]
            low[live], high[live] = first + self.rank(symbol, low[live]), first + self.rank(symbol, high[live])
            # Patterns that are complete keep their range.
        return low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text position of each row, stepping back to the nearest sampled suffix."""
        at, steps = rows.copy(), np.zeros(len(rows), np.int64)
        walking = np.flatnonzero(~self.sampled[at])
        while len(walking):
            symbol = self.bwt[at[walking]]
            at[walking] = self.smaller[symbol] + self.rank(symbol, at[walking])
            steps[walking] += 1
            walking = walking[~self.sampled[at[walking]]]
        return self.samples[self.sample_rank[at]] + steps
