"""The assignment table: a catalog table partitioned by batch, changed in one step.

A run's rows are appended by Spark. A rerun or a correction writes the table anew and
then switches its readers (:mod:`skillgrid.sources.versions`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skillgrid import schemas
from skillgrid.sources import versions

PARTITION = "batch_job_instance_log_id"


def read_assignments(spark: SparkSession, table: str) -> DataFrame:
    """All rows of the table, columns in their declared order."""
    return spark.table(table).select(*schemas.ASSIGNMENT_COLUMNS)


def create_assignments(rows: DataFrame, table: str) -> None:
    """Write ``rows`` as the new table ``table`` (fails if one is there)."""
    if versions.table_exists(rows.sparkSession, table):
        raise FileExistsError(table)
    versions.replace_table(rows.select(*schemas.ASSIGNMENT_COLUMNS), table, [PARTITION])


def append_assignments(rows: DataFrame, table: str) -> None:
    """Add rows; existing ones are left as they are."""
    versions.append_rows(rows, table)


def change_assignments(spark: SparkSession, table: str, *added: DataFrame,
                       replaced: list[int] | tuple[int, ...] = ()) -> None:
    """Add rows and drop all earlier rows of the ``replaced`` batches, in one step.

    The rows of a run, which have one batch id, are best added apart from others: they are
    then written without being sorted by batch.
    """
    kept = read_assignments(spark, table).where(~F.col(PARTITION).isin(list(replaced)))
    versions.replace_table(kept, table, [PARTITION], added)


def next_assignment_id(spark: SparkSession, table: str) -> int:
    """One more than the largest id in the table (1 for an empty table)."""
    top = read_assignments(spark, table).agg(F.max("ds_skill_group_assignment_id")).first()[0]
    return int(top or 0) + 1
