"""Encode texts word by word, remembering the ids of words seen before."""

from __future__ import annotations

import re
from collections.abc import Callable

import numpy as np

#: How byte-level BPE splits a text: contractions, words, numbers, other marks, white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Words a memo holds before it starts afresh, which bounds a worker's memory.
MEMO_WORDS = 400_000

_LOOSE = re.compile(r" (?:\s|\Z)")
_WORD_START = re.compile(r" (?=\S)")


class WordMemo(dict):
    """Ids of words that follow a space, as packed little-endian 32-bit numbers.

    The split pattern always begins a new piece at a space before a visible
    character, so a text may be cut there and its parts encoded apart.
    """

    def __init__(self, encode: Callable[[str], list[int]]):
        super().__init__()
        self.encode = encode

    def __missing__(self, word: str) -> bytes:
        if len(self) >= MEMO_WORDS:
            self.clear()
        ids = self[word] = self._packed(" " + word)
        return ids

    def _packed(self, text: str) -> bytes:
        return np.array(self.encode(text), "<u4").tobytes()

    def pack(self, text: str) -> bytes:
        """Ids of a whole text."""
        first, *words = _WORD_START.split(text) if _LOOSE.search(text) else text.split(" ")
        return b"".join([self._packed(first), *map(self.__getitem__, words)])
