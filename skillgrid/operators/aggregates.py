"""Grouping operators.

Every aggregate here is built so that the work per key stays bounded by the
number of *distinct values* of the key, not by its number of rows: repeated
values are counted map-side first (partial aggregation), then the small
(value, count) pairs are gathered.  A key holding a third of all rows then
costs one small list, never a giant in-memory collection.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skillgrid.functions.codes import PACK_SEPARATOR


def distinct_keys(rows: DataFrame, columns: list[str]) -> DataFrame:
    """Distinct combinations of ``columns`` (NULL counts as one value)."""
    return rows.select(*columns).distinct()


def count_per_element(rows: DataFrame, column: str, count: str = "count") -> DataFrame:
    """Number of rows per distinct value; NULL forms its own group."""
    return rows.groupBy(column).agg(F.count(F.lit(1)).alias(count))


def pack_counted(pairs: Column, sep: str = PACK_SEPARATOR) -> Column:
    """Pack an array of (value, n) structs: values in code-point order, each
    repeated n times, joined by ``sep``; NULL for an empty array."""
    ordered = F.array_sort(pairs)
    repeated = F.flatten(F.transform(
        ordered, lambda p: F.array_repeat(p["value"], p["n"].cast("int"))))
    return F.when(F.size(ordered) > 0, F.array_join(repeated, sep))


def ordered_string_agg(rows: DataFrame, keys: list[str], value: str,
                       sep: str = PACK_SEPARATOR, out: str = "skills",
                       weight: str | None = None) -> DataFrame:
    """Join each group's values with ``sep`` in ascending code-point order.

    Repeats are kept (optionally multiplied by an integer ``weight`` column),
    NULL values are skipped, empty strings stay as empty pieces, and the result
    is NULL when every value of the group is NULL.
    """
    n = F.sum(weight) if weight else F.count(F.lit(1))
    counted = rows.groupBy(*keys, value).agg(n.alias("_n"))
    pair = F.when(F.col(value).isNotNull(),
                  F.struct(F.col(value).alias("value"), F.col("_n").alias("n")))
    return counted.groupBy(*keys).agg(pack_counted(F.collect_list(pair), sep).alias(out))


def code_set_agg(rows: DataFrame, keys: list[str], value: str, out: str) -> DataFrame:
    """Distinct non-null, non-empty values of each group, sorted, as an array.

    ``collect_set`` deduplicates map-side, so a hot key costs at most the number
    of distinct values per map task.
    """
    usable = F.when(F.col(value) != F.lit(""), F.col(value))
    return rows.groupBy(*keys).agg(F.array_sort(F.collect_set(usable)).alias(out))
