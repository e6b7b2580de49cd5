"""Wu-Manber search for many byte strings at once, over a whole batch of text.

The scanner looks at the last block of a window as long as the shortest string. A shift table,
indexed by a hash of the block, says how far the window may move because no string has that block
nearer to its end. Where the shift is 0, the strings whose window ends in that block (a bucket of
the suffix hash) are compared directly. Text is cut into many stretches that all move at once as
numpy arrays, so one step costs little however many strings there are.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np

TABLE_BITS = 20
STRETCH = 4096
_MIX = np.uint64(0x9E3779B97F4A7C15)


def _slots(blocks: np.ndarray, width: int) -> np.ndarray:
    """Table slots of blocks given as little-endian words whose first ``width`` bytes count."""
    mask = np.uint64(0xFFFFFFFFFFFFFFFF if width == 8 else (1 << (8 * width)) - 1)
    return ((blocks & mask) * _MIX >> np.uint64(64 - TABLE_BITS)).astype(np.int64)


def _words_at(text: np.ndarray) -> np.ndarray:
    """The 8 bytes that start at each position of ``text``, which must end in 8 spare bytes."""
    return np.ndarray((len(text) - 8,), dtype="<u8", buffer=text, strides=(1,))


class PatternGroup:
    """Strings of similar length with their shift table and suffix buckets."""

    def __init__(self, patterns: list[bytes]):
        self.patterns = patterns
        self.window = min(map(len, patterns))
        self.block = min(8, max(1, self.window // 2))
        reach = self.window - self.block
        shift = np.full(1 << TABLE_BITS, reach + 1, np.int32)
        heads = np.frombuffer(b"".join(p[: self.window] for p in patterns) + bytes(8), np.uint8)
        blocks = _words_at(heads)
        first = np.arange(len(patterns)) * self.window
        for at in range(reach + 1):  # the nearest to the end comes last and wins
            shift[_slots(blocks[first + at], self.block)] = reach - at
        self.shift = shift
        self.buckets: dict[int, list[int]] = defaultdict(list)
        for k, slot in enumerate(_slots(blocks[first + reach], self.block).tolist()):
            self.buckets[slot].append(k)

    def find(self, text: np.ndarray, raw: bytes) -> list[tuple[int, int]]:
        """(start, pattern number) of every occurrence; ``text`` is ``raw`` with 8 spare bytes."""
        last = len(raw) - self.window
        if last < 0:
            return []
        blocks = _words_at(text)
        reach = self.window - self.block
        at = np.arange(0, last + 1, STRETCH)
        end = np.minimum(at + STRETCH, last + 1)
        found = []
        while len(at):
            slots = _slots(blocks[at + reach], self.block)
            step = self.shift[slots]
            hit = np.flatnonzero(step == 0)
            for start, slot in zip(at[hit].tolist(), slots[hit].tolist()):
                for k in self.buckets[slot]:
                    if raw.startswith(self.patterns[k], start):
                        found.append((start, k))
            at = at + np.maximum(step, 1)
            on = at < end
            at, end = at[on], end[on]
        return found


class PatternSet:
    """All strings, grouped by length so that a short one does not slow down the long ones."""

    def __init__(self, patterns: list[bytes]):
        self.patterns = patterns
        groups = defaultdict(list)
        for k, p in enumerate(patterns):
            groups[min(len(p).bit_length(), 6)].append(k)
        self.groups = [(ks, PatternGroup([patterns[k] for k in ks])) for ks in groups.values()]

    def find(self, raw: bytes) -> list[tuple[int, int]]:
        text = np.frombuffer(raw + bytes(8), np.uint8)
        return [(at, ks[k]) for ks, group in self.groups for at, k in group.find(text, raw)]
