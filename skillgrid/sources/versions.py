"""Catalog tables whose content changes in one step.

Readers use a view. A change writes the new content with ``saveAsTable`` as a table of
its own and then points the view at it, so a job that stops leaves the old content or
the new one. Rows that are only added go to the table beneath the view by Spark's own
append. Replaced tables stay for readers that began earlier, until someone drops them.

Names live in the session's catalog, so jobs of several applications need a shared
metastore. Run one job at a time that changes a table.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

_BENEATH = "rows_table"


def replace_table(rows: DataFrame, name: str, partition_by: Sequence[str] = (),
                  more: Sequence[DataFrame] = ()) -> None:
    """Make ``rows`` and ``more`` the content of ``name``; they may be computed from its present content.

    Spark sorts what it writes by ``partition_by``, but not rows that all have the same
    constant there. Such rows are best given in ``more``, where each part is written by itself.
    """
    version = f"{name}_{uuid.uuid4().hex}"
    rows.write.partitionBy(*partition_by).saveAsTable(version)
    for part in more:
        _insert(part, version)
    point_readers(rows.sparkSession, name, version)


def point_readers(spark: SparkSession, name: str, version: str) -> None:
    spark.sql(f"CREATE OR REPLACE VIEW {name} TBLPROPERTIES ('{_BENEATH}' = '{version}') AS SELECT * FROM {version}")


def append_rows(rows: DataFrame, name: str) -> None:
    """Add ``rows`` to ``name``, whose columns they must have."""
    spark = rows.sparkSession
    _insert(rows, spark.sql(f"SHOW TBLPROPERTIES {name} ('{_BENEATH}')").first()["value"])


def _insert(rows: DataFrame, version: str) -> None:
    rows.select(*rows.sparkSession.table(version).columns).write.insertInto(version)


def table_exists(spark: SparkSession, name: str) -> bool:
    return spark.catalog.tableExists(name)
