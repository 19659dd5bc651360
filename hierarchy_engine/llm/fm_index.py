"""A compressed full-text index over sequences of whole numbers, searched for many patterns at once."""

from __future__ import annotations

import numpy as np


class FmIndex:
    """Finds which runs of up to ``depth`` symbols of ``text`` occur more than once in it.

    The Burrows-Wheeler transform of ``text`` is kept as a wavelet tree of bit
    vectors, one per bit of a symbol, with a running count every 64 bits. Symbols
    are whole numbers from 0 to about the length of the text.
    """

    def __init__(self, text: np.ndarray, depth: int):
        self.text = text
        order, rank, sorted_by = None, text, 1
        while sorted_by < depth or order is None:
            key = rank * (int(rank.max()) + 1) + np.roll(rank, -sorted_by)
            order = np.argsort(key)
            rank = np.empty_like(order)
            rank[order] = np.cumsum(np.diff(key[order], prepend=key[order[0]]) != 0)
            sorted_by *= 2
        symbols = int(text.max()) + 1
        self.first = np.append(0, np.cumsum(np.bincount(text, minlength=symbols)))
        column = text[order - 1]
        self.levels = []
        for bit in reversed(range(max(1, (symbols - 1).bit_length()))):
            ones = (column >> bit & 1).astype(bool)
            padded = np.zeros((len(text) // 64 + 1) * 64, dtype=bool)
            padded[: len(text)] = ones
            packed = np.packbits(padded, bitorder="little").view(np.uint64)
            before = np.cumsum(np.bitwise_count(packed), dtype=np.int64) - np.bitwise_count(packed)
            self.levels.append((bit, packed, before, len(text) - int(ones.sum())))
            column = np.concatenate([column[~ones], column[ones]])
        # Where each symbol's rows begin, less where its part of the lowest level begins.
        starts = np.flatnonzero(np.append(True, column[1:] != column[:-1]))
        self.shift = self.first[:-1].copy()
        self.shift[column[starts]] -= starts

    def _extend(self, rows: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Bounds of the matches of each pattern with one more symbol in front."""
        for bit, packed, before, zeros in self.levels:
            word = rows >> 6
            below = (np.uint64(1) << (rows & 63).astype(np.uint64)) - np.uint64(1)
            ones = before[word] + np.bitwise_count(packed[word] & below)
            rows = np.where(symbols >> bit & 1, zeros + ones, rows - ones)
        return rows + self.shift[symbols]

    def repeated(self, at: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Which of the runs of ``length`` symbols from the positions ``at`` occur more than once.

        Returns their numbers in ``at``, and for each a number that equal runs share.
        A run is searched from its end and given up once only one match is left.
        """
        number = np.arange(len(at))
        last = self.text[at + length - 1]
        rows = np.stack([self.first[last], self.first[last + 1]])
        for k in range(length - 2, -1, -1):
            several = rows[1] - rows[0] > 1
            number, rows = number[several], rows[:, several]
            rows = self._extend(rows, self.text[at[number] + k])
        several = rows[1] - rows[0] > 1
        return number[several], rows[0][several]
