"""Typed readers for the Parquet tables a job works on.

A *tables folder* holds one ``<name>.parquet`` path per table.  Every read
declares its schema, so a drifted file fails loudly instead of being inferred.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skillgrid import schemas


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table of the folder with its declared schema."""
    schema = schemas.TABLES[name]
    return spark.read.schema(schema).parquet(table_path(tables_dir, name))


def read_path(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a table stored at ``path`` with the declared schema of ``name``."""
    return spark.read.schema(schemas.TABLES[name]).parquet(path)


class Tables:
    """Lazy accessors for the tables of one folder."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in schemas.TABLES:
            return read_table(self.spark, self.tables_dir, name)
        raise AttributeError(name)
