"""Spark session settings and the shared work folder.

Jobs never pick a machine-local temporary folder on their own: intermediate
tables go to the folder the cluster names in ``spark.checkpoint.dir``, or else to
the session's warehouse folder, and are removed once nothing reads them.
"""

from __future__ import annotations

import atexit
import uuid
from contextlib import contextmanager

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC wall-clock semantics and adaptive execution
# (runtime broadcast conversion, partition coalescing and skew-join splitting).
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64m",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "skillgrid", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """The shared folder for intermediate tables: the one named by
    ``spark.checkpoint.dir``, or else the session's warehouse folder."""
    named = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    return (named or spark.conf.get("spark.sql.warehouse.dir")).rstrip("/")


def new_work_path(spark: SparkSession, label: str) -> str:
    """A path in the work folder that nothing else uses.

    What is written there goes with :func:`discard`, or when this process ends.
    """
    path = f"{work_dir(spark)}/tables/{label}-{uuid.uuid4().hex}"
    if not _written:
        atexit.register(_discard_all, spark.sparkContext)
    _written[path] = None
    return path


def materialize(rows: DataFrame, label: str = "rows", partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Cut lineage: write ``rows`` once as a Parquet table in the work folder and
    continue from the written files.

    Unlike ``DataFrame.checkpoint``, which computes the plan once to count it
    and again to write the checkpoint files, this computes it exactly once.
    A lost executor later re-reads files instead of recomputing the plan.
    """
    path = new_work_path(rows.sparkSession, label)
    rows.write.partitionBy(*partition_by).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def temporary_tables(spark: SparkSession):
    """Removes, at its end, the work tables written inside the block.

    The block gets a function like :func:`materialize` for the table that must
    outlive it, such as a result that is computed in rounds.
    """
    before = set(_written)

    def keep(rows: DataFrame, label: str = "rows") -> DataFrame:
        earlier = set(_written)
        kept = materialize(rows, label)
        before.update(path for path in _written if path not in earlier)
        return kept

    try:
        yield keep
    finally:
        discard(spark.sparkContext, [path for path in _written if path not in before])


# Work tables of this process that are still there, oldest first.
_written: dict[str, None] = {}


def discard(context: SparkContext, paths: list[str]) -> None:
    """Remove work tables that this process has written."""
    for path in paths:
        del _written[path]
        folder = context._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(context._jsc.hadoopConfiguration()).delete(folder, True)


def _discard_all(context: SparkContext) -> None:
    if context._jsc is not None:
        discard(context, list(_written))
