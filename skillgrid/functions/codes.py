"""Skill-code sets.

Codes compare exactly (case, spaces and Unicode form matter).  A *code set*
is the array of distinct non-null, non-empty codes; a packed list is the
sorted codes joined with ``|``.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

PACK_SEPARATOR = "|"


def usable_code(code: str | Column) -> Column:
    """True for a code that can take part in a match: non-null and non-empty."""
    col = F.col(code) if isinstance(code, str) else code
    return col.isNotNull() & (col != F.lit(""))


def unpack_codes(packed: str | Column, sep: str = PACK_SEPARATOR) -> Column:
    """Split a packed list into whole codes (the separator is matched literally),
    dropping empty pieces."""
    col = F.col(packed) if isinstance(packed, str) else packed
    pieces = F.split(col, "\\Q" + sep + "\\E", -1)
    return F.filter(pieces, lambda x: x != F.lit(""))


def contains_all(have: str | Column, need: str | Column) -> Column:
    """Every element of ``need`` is in ``have`` (NULL when either is NULL)."""
    h = F.col(have) if isinstance(have, str) else have
    n = F.col(need) if isinstance(need, str) else need
    return F.size(F.array_except(n, h)) == 0


def canonical_code(code: str | Column) -> Column:
    """NFC form, surrounding white space removed, lower-cased by Unicode default
    rules (no full case folding).

    Spark has no built-in Unicode normalization, so this is a vectorized
    (Arrow-batched) helper; callers apply it to distinct codes only.  The
    function is built here so it travels with the task by value.
    """
    def canonical(codes: pd.Series) -> pd.Series:
        return codes.map(
            lambda c: None if c is None else unicodedata.normalize("NFC", c).strip().lower())

    col = F.col(code) if isinstance(code, str) else code
    return F.pandas_udf(canonical, T.StringType())(col)
