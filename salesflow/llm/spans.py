"""Hashes of many spans of one byte string at a time, by sums over its prefixes."""

from __future__ import annotations

import numpy as np

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_LETTERS = np.random.default_rng(20240229).integers(0, 1 << 64, 256, np.uint64)
_POWERS = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values; equal values stay equal."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(n: int) -> list[np.ndarray]:
    if len(_POWERS[0]) < n:
        for k, base in enumerate((_BASE, _INVERSE)):
            table = np.full(n, base, np.uint64)
            table[0] = 1
            _POWERS[k] = np.cumprod(table)
    return _POWERS


class Spans:
    """Span hashes of ``flat``, an array of bytes; equal spans have equal hashes anywhere."""

    def __init__(self, flat: np.ndarray):
        up, self.down = _powers(max(len(flat) + 1, 1 << 16))
        self.sums = np.zeros(len(flat) + 1, np.uint64)
        np.cumsum(_LETTERS[flat] * up[: len(flat)], out=self.sums[1:])

    def hashes(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.down[start])
