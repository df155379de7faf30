"""Vectorised 64-bit span and window hashes. Hashes can collide, so matches are only candidates."""

from __future__ import annotations

import numpy as np

BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to unsigned 64-bit values."""
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31


class SpanHasher:
    """Compute the polynomial hash of any span of a sequence in constant time.

    Hashes are position-independent: equal spans have equal hashes, within or across sequences.
    """

    def __init__(self, values: np.ndarray):
        self.sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(
            np.full(len(values), BASE, np.uint64).cumprod() * values, out=self.sums[1:]
        )
        self.rewind = np.full(len(values) + 1, INVERSE, np.uint64).cumprod()

    def spans(self, starts: np.ndarray | slice, ends: np.ndarray | slice) -> np.ndarray:
        """Return the hash of each half-open span `[start, end)`."""
        return mix64((self.sums[ends] - self.sums[starts]) * self.rewind[starts])

    def windows(self, width: int) -> np.ndarray:
        """Return the rolling hash of each window of `width` values, in order."""
        return self.spans(slice(max(len(self.sums) - width, 0)), slice(width, None))


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of each sliding window of `width` values, in O(log width) passes."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `arange(start, start + length)` for each (start, length) pair."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )
