"""Row generators over the planning horizon."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skillgrid.functions import temporal


def date_horizon_expand(rows: DataFrame, as_of: str | dt.datetime = temporal.DEFAULT_AS_OF,
                        days: int = temporal.DEFAULT_DAYS,
                        column: str = "effective_dt") -> DataFrame:
    """Repeat every row once per horizon day, date(as_of) .. date(as_of)+days-1.

    A narrow ``explode`` of a literal date sequence: no join, no shuffle, and
    the output partitioning is the input's.
    """
    return rows.withColumn(column, F.explode(temporal.horizon_days(as_of, days)))
