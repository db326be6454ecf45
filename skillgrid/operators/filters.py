"""Row filters.  All are plain predicates, so Catalyst pushes them to the scan."""

from __future__ import annotations

import datetime as dt
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skillgrid.functions import temporal


def valid_at_filter(rows: DataFrame, as_of: str | dt.datetime = temporal.DEFAULT_AS_OF,
                    start: str = "effective_start_ts", end: str = "effective_end_ts") -> DataFrame:
    """Rows valid at ``as_of``: both interval ends inclusive, NULL bounds failing."""
    return rows.where(temporal.valid_at(as_of, start, end))


def current_version_filter(rows: DataFrame, end: str = "effective_end_ts") -> DataFrame:
    """Rows whose end falls on 9999-12-31 at any time of day; start is ignored."""
    return rows.where(temporal.is_current(end))


def key_filter(rows: DataFrame, keys: dict[str, Any]) -> DataFrame:
    """Rows whose columns equal the given values; NULL never matches."""
    cond = F.lit(True)
    for column, value in keys.items():
        cond = cond & (F.col(column) == F.lit(value).cast(rows.schema[column].dataType))
    return rows.where(cond)


def non_empty_filter(rows: DataFrame, column: str) -> DataFrame:
    """Drop empty strings (and NULLs)."""
    return rows.where(F.col(column) != F.lit(""))
