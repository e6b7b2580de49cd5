"""Texts reduced to their words, so that layout, punctuation and case do not matter."""

from __future__ import annotations

import numpy as np

# A-Z to a-z; letters, digits and non-ASCII bytes stay; everything else separates words.
_FOLD = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32
    for b in range(256)
)


def fold_words(text: bytes) -> bytes:
    """The words of a UTF-8 text, lower-cased, each with one space before and after."""
    folded = np.frombuffer(b" " + text.translate(_FOLD) + b" ", np.uint8)
    keep = np.ones(len(folded), bool)
    keep[1:] = (folded[1:] != 32) | (folded[:-1] != 32)
    return folded[keep].tobytes()
