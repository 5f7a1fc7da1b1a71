"""A compressed full-text index over symbols, searched backwards for many patterns at once."""

from __future__ import annotations

import numpy as np


class WaveletTree:
    """Ranks of any symbol in a sequence, from one packed bit vector per bit of the symbols."""

    def __init__(self, symbols: np.ndarray, n_symbols: int):
        self.levels: list[tuple[int, np.ndarray, np.ndarray, int]] = []
        for bit in reversed(range(max(1, int(n_symbols - 1).bit_length()))):
            ones = (symbols >> bit) & 1 == 1
            packed = np.packbits(np.append(ones, np.zeros(64 + -len(ones) % 64, bool)), bitorder="little").view("<u8")
            before = np.concatenate([[0], np.cumsum(np.bitwise_count(packed), dtype=np.int32)])
            zeros = len(ones) - int(ones.sum())
            self.levels.append((bit, packed, before, zeros))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])
        # Where each symbol's occurrences start after the last level.
        self.starts = self._follow(np.arange(n_symbols), np.zeros(n_symbols, np.int64))

    def _follow(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        for bit, packed, before, zeros in self.levels:
            word = positions >> 6
            inside = packed[word] & ((np.uint64(1) << (positions & 63).astype(np.uint64)) - np.uint64(1))
            ones = before[word] + np.bitwise_count(inside)
            positions = np.where((symbols >> bit) & 1 == 1, zeros + ones, positions - ones)
        return positions

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """How often each symbol occurs before the position given with it."""
        return self._follow(symbols, positions) - self.starts[symbols]


class FMIndex:
    """Index of a text of symbols for patterns of up to ``depth`` symbols.

    ``text`` holds symbols from 1 up, with a 0 after each of its parts; patterns
    do not hold 0.  Suffixes are sorted by their first ``depth`` symbols, which
    is all that such patterns can tell apart.
    """

    def __init__(self, text: np.ndarray, depth: int):
        n = len(text)
        rank, length = text.astype(np.int64), 1
        while length < depth:
            # Ranks of twice the length, or of the depth itself, from two overlapping halves.
            shift = min(length, depth - length)
            tail = np.zeros(n, np.int64)
            tail[: max(0, n - shift)] = rank[shift:]
            rank = np.unique(rank * (int(rank.max()) + 1) + tail, return_inverse=True)[1]
            length += shift
        self.suffixes = np.argsort(rank, kind="stable")
        n_symbols = int(text.max()) + 1
        self.tree = WaveletTree(text[self.suffixes - 1], n_symbols)
        self.smaller = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=n_symbols))])

    def search(self, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ranges in ``suffixes`` of the suffixes that begin with each row of ``patterns``."""
        last = patterns[:, -1]
        low, high = self.smaller[last], self.smaller[last + 1]
        for column in reversed(range(patterns.shape[1] - 1)):
            symbols = patterns[:, column]
            low = self.smaller[symbols] + self.tree.rank(symbols, low)
            high = self.smaller[symbols] + self.tree.rank(symbols, high)
        return low, high
