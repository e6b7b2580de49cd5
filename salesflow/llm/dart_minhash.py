"""DartMinHash signatures of weighted sets, for many sets at a time.

Every element owns the region [0, weight) x [0, rank limit). Darts lie in it at places that only
depend on the element, so two sets see the same darts wherever their regions overlap. Each dart
belongs to one of the signature's coordinates, and each coordinate keeps the dart of lowest rank:
two sets agree there with a probability equal to their weighted Jaccard similarity. The rank limit
shrinks with a set's total weight, so a set of any size throws about the same number of darts.
"""

from __future__ import annotations

import math

import numpy as np

from salesflow.llm.spans import mix

_FIRST_RANK = 1 / 16


def _poisson_steps(mean: float) -> np.ndarray:
    """Cumulative chances of 0, 1, 2, ... darts in a cell that holds ``mean`` on average."""
    n = np.arange(int(mean + 12 * math.sqrt(mean) + 12))
    logs = n * math.log(mean) - mean - np.cumsum(np.log(np.maximum(n, 1)))
    return np.cumsum(np.exp(logs))


def _unit(x: np.ndarray) -> np.ndarray:
    return (x >> np.uint64(11)) * (1.0 / (1 << 53))


def dart_signatures(
    element: np.ndarray, weight: np.ndarray, owner: np.ndarray, n_sets: int, size: int
) -> np.ndarray:
    """Signatures (``n_sets`` x ``size``) of sets given as hashed elements with their owner."""
    total = np.bincount(owner, weight, n_sets)
    limit = size * (math.log(size) + 4) / np.maximum(total, 1e-9)
    limit = limit[owner]
    out = np.full(n_sets * size, np.iinfo(np.uint64).max, np.uint64)
    low_w, wide_w = 0.0, 1.0
    while (heavy := np.flatnonzero(weight > low_w)).size:
        low_r, wide_r = 0.0, _FIRST_RANK
        while (at := heavy[limit[heavy] > low_r]).size:
            cell = int(low_w * 64 + 1) * 0xD6E8FEB86659FD93 + int(low_r * 64 + 1) * 0xA0761D6478BD642F
            seed = mix(element[at] + np.uint64(cell % (1 << 64)))
            count = np.searchsorted(_poisson_steps(wide_w * wide_r), _unit(seed), "right")
            dart = np.repeat(np.arange(len(at)), count)
            nth = np.arange(len(dart)) - np.repeat(np.cumsum(count) - count, count)
            one = mix(seed[dart] + (nth + 1).astype(np.uint64) * np.uint64(0xE7037ED1A0B428DB))
            two = mix(one + np.uint64(0x8EBC6AF09C88C6E3))
            dart = at[dart]
            rank = low_r + wide_r * _unit(two)
            inside = (rank < limit[dart]) & (low_w + wide_w * _unit(one) < weight[dart])
            rank, one, dart = rank[inside], one[inside], dart[inside]
            place = owner[dart] * size + (mix(one) % np.uint64(size)).astype(np.int64)
            name = (rank * (1 << 19)).astype(np.uint64) << np.uint64(32) | one >> np.uint64(32)
            np.minimum.at(out, place, name)
            low_r, wide_r = low_r + wide_r, low_r + wide_r
        low_w, wide_w = low_w + wide_w, low_w + wide_w
    return out.reshape(n_sets, size)


def band_keys(signatures: np.ndarray, bands: int) -> np.ndarray:
    """One key per band of adjacent coordinates; equal keys mean that the whole band agrees."""
    sets, size = signatures.shape
    cut = signatures.reshape(sets, bands, size // bands)
    keys = np.tile(np.arange(1, bands + 1, dtype=np.uint64), (sets, 1))
    for k in range(cut.shape[2]):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + cut[:, :, k])
    return keys
