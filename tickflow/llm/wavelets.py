"""A wavelet matrix: how often small symbols occur before any place of a long sequence."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np


class _Bits:
    """Packed bits that count the ones before any place."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self.words = np.concatenate([packed, np.zeros(8 + -len(packed) % 8, np.uint8)]).view("<u8")
        self.before = np.concatenate([np.zeros(1, np.int64), np.cumsum(np.bitwise_count(self.words), dtype=np.int64)])

    def ones(self, at: np.ndarray) -> np.ndarray:
        word, bit = at >> 6, (at & 63).astype(np.uint64)
        return self.before[word] + np.bitwise_count(self.words[word] & ((np.uint64(1) << bit) - np.uint64(1)))


class WaveletMatrix:
    """``symbols`` below ``2**levels``, one bit plane a level, each in the order that the planes above it sort."""

    def __init__(self, symbols: np.ndarray, levels: int):
        self.planes, self.zeros = [], []
        for level in reversed(range(levels)):
            bits = (symbols >> level) & 1
            self.planes.append(_Bits(bits))
            symbols = np.concatenate([symbols[bits == 0], symbols[bits == 1]])
            self.zeros.append(len(bits) - int(np.count_nonzero(bits)))

    def rank(self, symbol: int, at: np.ndarray) -> np.ndarray:
        """How often ``symbol`` occurs before each place of ``at``."""
        first = np.zeros(1, np.int64)
        for level, (plane, zeros) in enumerate(zip(self.planes, self.zeros, strict=True)):
            if symbol >> (len(self.planes) - 1 - level) & 1:
                first, at = zeros + plane.ones(first), zeros + plane.ones(at)
            else:
                first, at = first - plane.ones(first), at - plane.ones(at)
        return at - first

    def count(self, symbols: Iterable[int], at: np.ndarray) -> np.ndarray:
        """How often any of ``symbols`` occurs before each place."""
        return sum(self.rank(symbol, at) for symbol in symbols)

    def select(self, symbols: Iterable[int], nth: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """For each ``nth``, the place from ``low`` to ``high`` before which so many of ``symbols`` lie for the last time.

        That is where the next one stands, or ``high``: bisection on the counts, for all at once.
        """
        low, high = low.copy(), high.copy()
        while (open_ := low < high).any():
            middle = (low + high + 1) >> 1
            right = self.count(symbols, middle) <= nth
            low = np.where(open_ & right, middle, low)
            high = np.where(open_ & ~right, middle - 1, high)
        return low
