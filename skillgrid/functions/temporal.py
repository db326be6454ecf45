"""Column expressions for effective-dated rows.

Two notions of "now" appear in the data:

* *valid at an instant*: ``start <= t <= end``, both ends inclusive; a NULL
  bound makes the test NULL, so the row is dropped (a NULL end is **not**
  open-ended);
* *current version*: the end timestamp falls on the sentinel day 9999-12-31 at
  any time of day.  The test is a closed range on the raw column, so Parquet
  and JDBC sources receive it as a pushed filter.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# The day that marks an open (current) row version.
SENTINEL_DAY = "9999-12-31"
# The end timestamp written on new open rows.
OPEN_END_TS = "9999-12-31 00:00:00"
# Default run instant and planning horizon of the assignment job.
DEFAULT_AS_OF = "2024-01-01 12:00:00"
DEFAULT_DAYS = 84

_TS_FORMAT = "%Y-%m-%d %H:%M:%S"


def to_datetime(value: str | dt.datetime | dt.date) -> dt.datetime:
    """Parse an instant given as text, datetime or date (wall-clock, no zone)."""
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    text = str(value).strip().replace("T", " ")
    if text.endswith("Z"):
        text = text[:-1]
    for fmt in (_TS_FORMAT + ".%f", _TS_FORMAT, "%Y-%m-%d %H:%M", "%Y-%m-%d"):
        try:
            return dt.datetime.strptime(text, fmt)
        except ValueError:
            continue
    raise ValueError(f"not a timestamp: {value!r}")


def to_date(value: str | dt.datetime | dt.date) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return to_datetime(value).date()


def ts_lit(value: str | dt.datetime | dt.date) -> Column:
    """A ``TIMESTAMP_NTZ`` literal; independent of the session time zone."""
    text = to_datetime(value).strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.lit(text).cast("timestamp_ntz")


def date_lit(value: str | dt.datetime | dt.date) -> Column:
    return F.lit(to_date(value).isoformat()).cast("date")


def valid_at(as_of: str | dt.datetime | Column,
             start: str = "effective_start_ts", end: str = "effective_end_ts") -> Column:
    """``start <= as_of <= end`` with NULL bounds failing."""
    t = as_of if isinstance(as_of, Column) else ts_lit(as_of)
    return (F.col(start) <= t) & (t <= F.col(end))


def is_current(end: str = "effective_end_ts") -> Column:
    """The row ends on 9999-12-31, from 00:00:00 through 23:59:59.999999."""
    col = F.col(end)
    return (col >= ts_lit(f"{SENTINEL_DAY} 00:00:00")) & (
        col <= ts_lit(f"{SENTINEL_DAY} 23:59:59.999999"))


def horizon(as_of: str | dt.datetime, days: int = DEFAULT_DAYS) -> tuple[dt.date, dt.date]:
    """First and last day of the planning horizon: date(as_of) .. date(as_of)+days-1."""
    if int(days) < 1:
        raise ValueError("the planning horizon needs at least one day")
    first = to_date(as_of)
    return first, first + dt.timedelta(days=int(days) - 1)


def in_horizon(as_of: str | dt.datetime, days: int = DEFAULT_DAYS,
               column: str = "effective_dt") -> Column:
    first, last = horizon(as_of, days)
    return F.col(column).between(date_lit(first), date_lit(last))


def horizon_days(as_of: str | dt.datetime, days: int = DEFAULT_DAYS) -> Column:
    """Array of the horizon's dates, for ``explode``."""
    first, last = horizon(as_of, days)
    return F.sequence(date_lit(first), date_lit(last))


def time_of_day_seconds(as_of: str | dt.datetime) -> int:
    t = to_datetime(as_of)
    return t.hour * 3600 + t.minute * 60 + t.second


def days_valid_in_horizon(as_of: str | dt.datetime, days: int = DEFAULT_DAYS,
                          start: str = "effective_start_ts",
                          end: str = "effective_end_ts") -> Column:
    """Horizon days d on which the row is valid at d plus as_of's time of day.

    With t(d) = d + tod, ``start <= t(d)`` holds from the first midnight at or
    after ``start - tod`` and ``t(d) <= end`` up to the date of ``end - tod``.
    Returns an array of dates (empty when there are none, e.g. NULL bounds).
    """
    first, last = horizon(as_of, days)
    t = to_datetime(as_of)
    tod_us = (t.hour * 3600 + t.minute * 60 + t.second) * 1_000_000 + t.microsecond
    shift = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0),
                               F.lit(tod_us / 1_000_000).cast("decimal(18,6)"))
    lo_ts = F.col(start) - shift
    hi_ts = F.col(end) - shift
    lo_day = F.to_date(lo_ts)
    lo = F.when(lo_ts == lo_day.cast("timestamp_ntz"), lo_day).otherwise(F.date_add(lo_day, 1))
    hi = F.to_date(hi_ts)
    # greatest/least skip NULLs, so NULL bounds are rejected explicitly.
    lo = F.greatest(lo, date_lit(first))
    hi = F.least(hi, date_lit(last))
    bounded = F.col(start).isNotNull() & F.col(end).isNotNull()
    return F.when(bounded & (lo <= hi), F.sequence(lo, hi)).otherwise(
        F.array().cast("array<date>"))
