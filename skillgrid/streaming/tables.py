"""Tables that a stream adds to, with a partition for each micro-batch.

A partition is named by the stream's checkpoint and the batch number. A batch that is
replayed after a stop overwrites its own partitions and nothing else, so its rows are
there once. Readers reduce the rows of all batches: to the latest version, the greatest
total, or the distinct rows.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def batch_name(checkpoint_path: str, batch: int) -> str:
    """What the column ``micro_batch`` holds for the rows of a stream's batch."""
    return f"{hashlib.sha256(checkpoint_path.encode()).hexdigest()[:16]}-{batch:010d}"


def write_batch(rows: DataFrame, path: str, checkpoint_path: str, batch: int, partition_by: tuple[str, ...] = ()) -> None:
    """Write a micro-batch's rows, which a replay of it must repeat, to the table at ``path``."""
    if partition_by:
        # One file for each partition, not one from every task.
        rows = rows.repartition(*partition_by)
    (rows.withColumn("micro_batch", F.lit(batch_name(checkpoint_path, batch))).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by, "micro_batch").parquet(path))


def read_batches(spark: SparkSession, path: str, schema: T.StructType, *more: Column) -> DataFrame:
    """The rows of all batches; the table must have been written to, if only without rows.

    ``more`` columns may be made from ``micro_batch``.
    """
    rows = spark.read.schema(T.StructType([*schema, T.StructField("micro_batch", T.StringType())])).parquet(path)
    return rows.select(*schema.names, *more)
