"""Words and shingles of whole texts, as byte strings and 64-bit hashes.

A word is a maximal run of bytes other than the six ASCII white-space
characters, and only A-Z are lower-cased; both are what ``bytes.split()`` and
``bytes.lower()`` do, so a text needs no regular expression. NULL counts as an
empty text.
"""

from __future__ import annotations

import string

import numpy as np
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_MIX = np.uint64(0x9E3779B97F4A7C15)
_FINAL = np.uint64(0xD6E8FEB86659FD93)


def ascii_lower(text: Column) -> Column:
    """`text` with A-Z lower-cased and every other character kept; NULL is empty.

    Texts without other letters take the much faster `lower`.
    """
    text = F.coalesce(text, F.lit(""))
    return (F.when(F.octet_length(text) == F.char_length(text), F.lower(text))
            .otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase)))


def encoded(text: str | None) -> bytes:
    return text.encode("utf-8", "replace") if text else b""


def words(text: str | None) -> list[bytes]:
    return encoded(text).lower().split()


class WordTable(dict):
    """Remembers what `make` gives for a word; forgets all beyond `limit` words."""

    def __init__(self, make, limit: int = 400_000):
        super().__init__()
        self.make, self.limit = make, limit

    def __missing__(self, word):
        if len(self) >= self.limit:
            self.clear()
        value = self[word] = self.make(word)
        return value


def word_hashes(tokens: list[bytes], table: WordTable) -> np.ndarray:
    return np.fromiter(map(table.__getitem__, tokens), np.uint64, len(tokens))


def hash_table() -> WordTable:
    return WordTable(xxhash.xxh3_64_intdigest)


def mix(values: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values so that every output bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(32))) * _FINAL
    values = (values ^ (values >> np.uint64(32))) * _FINAL
    return values ^ (values >> np.uint64(32))


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """One hash for each run of `size` consecutive words; order matters."""
    count = len(hashes) - size + 1
    if count < 1:
        return hashes[:0]
    out = hashes[:count].copy()
    for i in range(1, size):
        out = out * _MIX + hashes[i:i + count]
    return mix(out)


def shingles(hashes: np.ndarray, size: int) -> np.ndarray:
    """The sorted distinct shingles; a shorter text is one shingle, an empty one has none."""
    return np.unique(windows(hashes, min(size, len(hashes)))) if len(hashes) else hashes
