"""Text operators: splitting lines into words."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skillgrid.functions.text import split_pieces, words
from skillgrid.operators.filters import non_empty_filter


def tokenize(lines: DataFrame, text: str = "value", keep: tuple[str, ...] = ("line_id",),
             out: str = "word") -> DataFrame:
    """One row per word occurrence (maximal run of Unicode letters)."""
    return lines.select(*keep, F.explode(words(text)).alias(out))


def split_on_separators(lines: DataFrame, text: str = "value",
                        keep: tuple[str, ...] = ("line_id",), out: str = "word") -> DataFrame:
    """Pieces between runs of non-letters, empty leading/trailing pieces included."""
    return lines.select(*keep, F.explode(split_pieces(text)).alias(out))


def tokenize_by_split(lines: DataFrame, text: str = "value",
                      keep: tuple[str, ...] = ("line_id",), out: str = "word") -> DataFrame:
    """Split at separator runs, then drop the empty pieces; equals ``tokenize``."""
    return non_empty_filter(split_on_separators(lines, text, keep, out), out)
