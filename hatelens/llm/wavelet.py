"""A wavelet matrix: how often each class occurs before any position of a sequence of small numbers."""

from __future__ import annotations

import numpy as np

#: Positions between two stored counts.
STRIDE = 64


class _Bits:
    """A bit vector, eight to a byte, with the number of ones before every STRIDE positions."""

    def __init__(self, bits: np.ndarray):
        padding = -len(bits) % STRIDE + STRIDE  # one stride more, so that the end of the sequence has a word too
        self.words = np.packbits(np.concatenate([bits, np.zeros(padding, bool)]), bitorder="little").view("<u8")
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.words), dtype=np.int64)])

    def ones(self, positions: np.ndarray) -> np.ndarray:
        """The number of ones before each position."""
        word, bit = np.divmod(positions, STRIDE)
        below = (np.uint64(1) << bit.astype(np.uint64)) - np.uint64(1)
        return self.before[word] + np.bitwise_count(self.words[word] & below)


class WaveletMatrix:
    """Counts of classes 0 to 2 ** ``depth`` - 1 in the prefixes of a sequence.

    Each level holds one bit of every value, the highest first, and sorts the values by it for the
    next level, so that a count takes one step a level.
    """

    def __init__(self, values: np.ndarray, depth: int):
        self.levels = []
        for level in reversed(range(depth)):
            bits = (values >> level & 1).astype(bool)
            self.levels.append((level, _Bits(bits), len(bits) - int(np.count_nonzero(bits))))
            values = np.concatenate([values[~bits], values[bits]])

    def rank(self, value: int, positions: np.ndarray) -> np.ndarray:
        """How often ``value`` occurs before each position."""
        first, last = np.zeros_like(positions), positions
        for level, bits, zeros in self.levels:
            if value >> level & 1:
                first, last = zeros + bits.ones(first), zeros + bits.ones(last)
            else:
                first, last = first - bits.ones(first), last - bits.ones(last)
        return last - first
