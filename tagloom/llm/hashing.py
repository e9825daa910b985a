"""Hashes of all substrings of a text at once, from one running polynomial hash."""

from __future__ import annotations

from functools import cache

import numpy as np

BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit numbers, so that any of the bits can serve as a hash."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@cache
def _powers(base: int, bits: int) -> np.ndarray:
    found = np.full(1 << bits, base, np.uint64)
    found[0] = 1
    return np.multiply.accumulate(found)


BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64))


class Substrings:
    """``hash(start, end)`` of any byte ranges of a text; equal byte strings have equal hashes, wherever they stand."""

    def __init__(self, data: np.ndarray):
        bits = max(16, len(data).bit_length())
        self.inverse = _powers(INVERSE, bits)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(BYTE_CODES[data] * _powers(BASE, bits)[: len(data)], out=self.sums[1:])

    def hash(self, start, end) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.inverse[start])
