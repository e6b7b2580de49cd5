"""Fast encoding of whole texts with a ``tokenizers`` file.

Some tokenizers drop white space and mark word ends, so a text's ids are those of its words put
together. For them each distinct word is encoded once and remembered; the result equals encoding
the whole text. All other tokenizers encode the whole text.
"""

from __future__ import annotations

import json
import re

import numpy as np
from tokenizers import Tokenizer

REMEMBERED_WORDS = 300_000
# Letters that stay single letters in lower case and in NFC, with punctuation after them that
# starts neither a contraction nor a special token.
_PLAIN = re.compile(r"([A-Za-zÀ-ÖØ-öø-įĴ-ňŊ-ž]+)([!-&(-/:;=?@\[-`{-~]*)")
# Characters Python takes for white space and tokenizers do not.
_SEPARATORS = re.compile("[\x1c-\x1f]")


def _byte_letters() -> dict[int, str]:
    """The printable character that byte-level vocabularies use for each byte."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    letters = {b: chr(b) for b in plain}
    others = [b for b in range(256) if b not in letters]
    return letters | {b: chr(256 + k) for k, b in enumerate(others)}


class TextEncoder(dict):
    """Encodes texts to ids of ``dtype``; as a dict it maps a word to its ids as bytes."""

    def __init__(self, path: str, dtype: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.dtype = dtype
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        self.by_word = drops_space(spec)
        self.letters = _byte_letters()
        self.tokenize = self.tokenizer.model.tokenize
        self.marks: dict[str, bytes] = {}
        largest = min(max(self.tokenizer.get_vocab().values(), default=0), np.iinfo(dtype).max)
        self.id_bytes = [self._ids([k]) for k in range(largest + 1)] if self.by_word else []

    def _ids(self, ids: list[int]) -> bytes:
        return np.array(ids, self.dtype).tobytes()

    def _piece(self, piece: str) -> bytes:
        """Ids of one run of letters or of punctuation, through the model alone."""
        # Printable ASCII stands for itself in the vocabulary.
        text = piece if piece.isascii() else piece.encode().decode("latin-1").translate(self.letters)
        return b"".join([self.id_bytes[t.id] for t in self.tokenize(text)])

    def __missing__(self, word: str) -> bytes:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
            self.marks.clear()
        if plain := _PLAIN.fullmatch(word):
            letters, marks = plain.groups()
            letters = letters.lower()
            # The letters alone are a word too, so they are remembered among the words.
            ids = self.get(letters)
            if ids is None:
                ids = self[letters] = self._piece(letters)
            if marks:
                if marks not in self.marks:
                    self.marks[marks] = self._piece(marks)
                ids += self.marks[marks]
        else:
            ids = self._ids(self.tokenizer.encode(word, add_special_tokens=False).ids)
        self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """The ids of ``text``, without special tokens, as little-endian integers."""
        if self.by_word and not _SEPARATORS.search(text):
            return b"".join(map(self.__getitem__, text.split()))
        return self._ids(self.tokenizer.encode(text, add_special_tokens=False).ids)


def drops_space(spec: dict) -> bool:
    """Whether a tokenizer file describes the lower-casing byte-level kind with word ends."""
    steps = (spec.get("normalizer") or {}).get("normalizers", [])
    before = (spec.get("pre_tokenizer") or {}).get("pretokenizers", [{}])
    return (
        [s["type"] for s in steps] == ["NFC", "Replace", "Lowercase"]
        and before[0].get("type") == "Split"
        and before[0].get("behavior") == "Removed"
        and bool(before[0].get("invert"))
        and spec["model"].get("end_of_word_suffix") == "</w>"
    )


_ENCODERS: dict[tuple[str, str], TextEncoder] = {}


def encoder(path: str, dtype: str) -> TextEncoder:
    """The encoder for a file, kept for as long as the Python worker lives."""
    if (path, dtype) not in _ENCODERS:
        _ENCODERS[path, dtype] = TextEncoder(path, dtype)
    return _ENCODERS[path, dtype]
