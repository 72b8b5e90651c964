"""Varint codec for arrays of mostly small non-negative integers: 7 data bits per byte plus a high continuation bit."""

from __future__ import annotations

import numpy as np


def encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode `values` as varints and return the bytes and the start offset of each value."""
    sizes = np.ones(len(values), np.uint8)
    for bits in range(7, int(values.max(initial=0)).bit_length(), 7):
        sizes += values >= 1 << bits
    offsets = np.cumsum(sizes, dtype=np.int64) - sizes
    data = np.empty(sizes.sum(dtype=np.int64), np.uint8)
    positions = offsets
    while len(values):
        has_more = values > 0x7F
        data[positions] = values.astype(np.uint8) | has_more.view(np.uint8) << 7
        pending_idx = np.flatnonzero(has_more)
        values = values[pending_idx] >> 7
        positions = positions[pending_idx] + 1
    return data, offsets


def decode(encoded: bytes) -> np.ndarray:
    """Decode varints into an array of 64-bit integers."""
    data = np.frombuffer(encoded, np.uint8)
    ends = np.flatnonzero(data < 0x80)
    values = data[ends].astype(np.int64)
    pending_idx = np.flatnonzero(data[ends - 1] > 0x7F)
    lookback = 1
    while len(pending_idx):
        values[pending_idx] = (
            values[pending_idx] << 7 | data[ends[pending_idx] - lookback] & 0x7F
        )
        lookback += 1
        pending_idx = pending_idx[data[ends[pending_idx] - lookback] > 0x7F]
    return values
