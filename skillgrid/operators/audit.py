"""Audit columns and surrogate keys for rows appended to the assignment table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skillgrid.functions import temporal

# Default audit user of the assignment job.
DEFAULT_USER = "assign_batch"
# Number of hash buckets used to number rows; part of the numbering rule, so
# the same input and start always give the same ids.
DEFAULT_KEY_BUCKETS = 1 << 14

def audit_stamp(rows: DataFrame, batch_id: int = 0, user: str = DEFAULT_USER,
                run_ts: str | dt.datetime = temporal.DEFAULT_AS_OF) -> DataFrame:
    """Add batch id, open validity from ``run_ts`` and create/update user and time.

    Every row of a run carries the same literal values (one clock reading per run).
    """
    ts = temporal.ts_lit(run_ts)
    return rows.withColumns({
        "batch_job_instance_log_id": F.lit(int(batch_id)).cast("bigint"),
        "effective_start_ts": ts,
        "effective_end_ts": temporal.ts_lit(temporal.OPEN_END_TS),
        "create_user_id": F.lit(user),
        "create_ts": ts,
        "last_updt_user_id": F.lit(user),
        "last_updt_ts": ts,
    })


def surrogate_key(rows: DataFrame, key: list[str], start: int = 1,
                  out: str = "id", buckets: int = DEFAULT_KEY_BUCKETS, copies: str | None = None) -> DataFrame:
    """Number rows ``start .. start+n-1``, independent of partitioning.

    With ``copies``, a column of whole numbers, each row takes that many ids in a row and gets
    the first: rows that are expanded later are so numbered before they are many.

    ``key`` must identify rows uniquely.  Rows are spread over ``buckets`` hash
    buckets of the key; a bucket's ids start after the sizes of all lower
    buckets (a running sum over a table of at most ``buckets`` rows) and rows
    are numbered within the bucket in key order.  No step puts all rows in one
    partition, and a key value cannot make one bucket hot because keys are
    unique.
    """
    keyed = rows.withColumn("_bucket", F.pmod(F.xxhash64(*key), F.lit(buckets)))
    taken = F.col(copies) if copies else F.lit(1)
    sizes = keyed.groupBy("_bucket").agg(F.sum(taken).alias("_size"))
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_bucket", F.coalesce(F.sum("_size").over(before), F.lit(0))
                           .alias("_offset"))
    within = Window.partitionBy("_bucket").orderBy(*key).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    numbered = (keyed.join(F.broadcast(offsets), "_bucket", "inner")
                .withColumn(out, F.lit(int(start)) + F.col("_offset")
                            + F.sum(taken).over(within) - taken))
    return numbered.drop("_bucket", "_offset")


def number_stored_rows(rows: DataFrame, start: int, out: str) -> DataFrame:
    """Number the rows of a Parquet table ``start .. start+n-1`` in file order.

    ``rows`` must be read straight from files, whole ones.  A row's number is its place in its
    file after the rows of all earlier files, so nothing is sorted or shuffled.
    """
    placed = rows.select(*rows.columns, F.col("_metadata.file_path").alias("_file"),
                         F.col("_metadata.row_index").alias("_row"))
    before = Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (placed.groupBy("_file").agg(F.count(F.lit(1)).alias("_size"))
               .select("_file", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset")))
    # One row for each file; without the hint Spark may first shuffle all rows by their file.
    return (placed.join(F.broadcast(offsets), "_file")
            .withColumn(out, F.lit(int(start)) + F.col("_offset") + F.col("_row"))
            .drop("_file", "_row", "_offset"))
