"""Rolling hashes and sliding-window minima. Results depend only on a window's contents, not its position."""

from __future__ import annotations

import numpy as np

# Odd 64-bit multipliers with well-distributed bits, from the SplitMix64 generator.
_BASE = 0x9E3779B97F4A7C15
_SCRAMBLER = np.uint64(0xBF58476D1CE4E5B9)
_LOW_32_BITS_MASK = np.uint64(0xFFFFFFFF)


def hash_ngrams(symbols: np.ndarray, size: int) -> np.ndarray:
    """Return an unsigned 64-bit hash of every n-gram of `size` consecutive symbols."""
    hashes = symbols.astype(np.uint64)
    current_size = 1
    while current_size < size:
        step = min(current_size, size - current_size)
        hashes = (
            hashes[:-step] * np.uint64(pow(_BASE, current_size, 1 << 64))
            + hashes[step:]
        )
        current_size += step
    hashes ^= hashes >> np.uint64(32)
    hashes *= _SCRAMBLER
    return hashes


def find_window_minima(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the leftmost minimum in each window of `width` hashes, comparing only the upper 32 bits."""
    minima = (hashes & ~_LOW_32_BITS_MASK) | np.arange(len(hashes), dtype=np.uint64)
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        minima = np.minimum(minima[:-step], minima[step:])
        current_width += step
    return (minima & _LOW_32_BITS_MASK).view(np.int64)


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)
