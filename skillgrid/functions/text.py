"""Word splitting.

A word is a maximal run of characters of Unicode general category L (letters).
Everything else separates words: digits, apostrophes, hyphens, underscores,
punctuation, white space and combining marks, so a decomposed accent splits a
word.  Case and form are kept; nothing is normalized.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A maximal run of Unicode letters, and a maximal run of anything else.
WORD_PATTERN = r"\p{L}+"
SEPARATOR_PATTERN = r"[^\p{L}]+"


def words(text: str | Column) -> Column:
    """Array of the words of a text column, in order, repeats kept."""
    col = F.col(text) if isinstance(text, str) else text
    return F.regexp_extract_all(col, F.lit(WORD_PATTERN), 0)


def split_pieces(text: str | Column) -> Column:
    """Pieces between separator runs, keeping the empty leading and trailing pieces."""
    col = F.col(text) if isinstance(text, str) else text
    return F.split(col, SEPARATOR_PATTERN, -1)


def word_count_line(word: str | Column, count: str | Column) -> Column:
    """The ``word: count`` output line of the word-count job."""
    w = F.col(word) if isinstance(word, str) else word
    c = F.col(count) if isinstance(count, str) else count
    return F.concat(w, F.lit(": "), c.cast("string"))
