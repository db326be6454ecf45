"""Typed projection of delimited text records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def typed_projection(records: DataFrame, fields: list[tuple[str, str, int]],
                     column: str = "value", sep: str = ",") -> DataFrame:
    """Turn delimited records into typed columns.

    ``fields`` lists (output name, Spark type, 0-based position) in output
    order.  An empty field becomes NULL; dates are read as ``yyyy-MM-dd``.
    """
    pieces = F.split(F.col(column), "\\Q" + sep + "\\E", -1)
    cols = []
    for name, dtype, pos in fields:
        piece = F.get(pieces, pos)
        present = piece.isNotNull() & (piece != F.lit(""))
        value = F.to_date(piece, "yyyy-MM-dd") if dtype == "date" else piece.cast(dtype)
        cols.append(F.when(present, value).alias(name))
    return records.select(*cols)
