"""Hashed word shingles of texts."""

from __future__ import annotations

import numpy as np

SHINGLE_WORDS = 5
BASE = 0x9E3779B97F4A7C15
TABLE = np.random.default_rng(5).integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


class Powers:
    """Powers of ``BASE`` and of its inverse modulo 2**64, as many as asked for."""

    def __init__(self):
        self.up = self.down = np.ones(1, np.uint64)

    def get(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < size:
            size = 2 * size
            self.up, self.down = (
                np.multiply.accumulate(np.concatenate([np.ones(1, np.uint64), np.full(size - 1, base, np.uint64)]))
                for base in (BASE, pow(BASE, -1, 1 << 64))
            )
        return self.up, self.down


POWERS = Powers()


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit hashes evenly over all bits."""
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


def shingle_hashes(text: bytes, size: int = SHINGLE_WORDS) -> np.ndarray:
    """64-bit hashes of all runs of ``size`` words, in order. Words are runs of
    characters other than ASCII white space, with A-Z as lower case. Fewer
    words make one shingle, and none make none."""
    words = text.lower().split()
    if not words:
        return np.empty(0, np.uint64)
    data = np.frombuffer(b" ".join(words) + b" ", np.uint8)
    up, down = POWERS.get(len(data) + 1)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(TABLE[data] * up[: len(data)])])
    ends = np.flatnonzero(data == 32) + 1
    starts = np.concatenate([np.zeros(1, ends.dtype), ends[:-1]])
    size = min(size, len(words))
    starts, ends = starts[: len(starts) - size + 1], ends[size - 1 :]
    return mix((sums[ends] - sums[starts]) * down[starts])
