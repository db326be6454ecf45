"""Load the raw workforce tables with declared types and quarantine broken rows.

A row is quarantined when a column the matcher needs is NULL.  Clean rows are
written unchanged (repeats included) as typed tables; quarantined rows keep
their values and gain the name of their source table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skillgrid.sources.tables import read_table

# Columns that must be present for a row to take part in matching.
REQUIRED_COLUMNS = {
    "skill_group_stream": ["demand_stream_id", "skill_group_id", "effective_start_ts",
                           "effective_end_ts"],
    "skill_group_mapping": ["skill_group_id", "skill_type_cd", "effective_start_ts",
                            "effective_end_ts"],
    "demand_stream_supply": ["demand_stream_id", "team_member_id", "effective_dt",
                             "effective_end_ts"],
    "demand_stream_supply_skill": ["team_member_id", "effective_dt", "skill_cd",
                                   "effective_end_ts"],
}


def ingest_sources(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Write ``out_dir/clean/<table>`` and ``out_dir/quarantine/<table>``.

    Returns per source table: rows_read, rows_valid, rows_quarantined, counted
    from the written tables.
    """
    base = out_dir.rstrip("/")
    summaries = []
    for name, required in REQUIRED_COLUMNS.items():
        rows = read_table(spark, tables_dir, name)
        complete = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in required])
        clean_path = f"{base}/clean/{name}"
        bad_path = f"{base}/quarantine/{name}"
        rows.where(complete).write.mode("overwrite").parquet(clean_path)
        (rows.where(~complete).withColumn("source_table", F.lit(name))
         .write.mode("overwrite").parquet(bad_path))
        clean = spark.read.parquet(clean_path).select(F.lit(True).alias("_valid"))
        bad = spark.read.parquet(bad_path).select(F.lit(False).alias("_valid"))
        summaries.append(clean.unionByName(bad).withColumn("source_table", F.lit(name)))
    # A row for each table without a flag, so that an empty one is reported too.
    names = spark.createDataFrame([(name,) for name in REQUIRED_COLUMNS], "source_table string")
    summaries.append(names.withColumn("_valid", F.lit(None).cast("boolean")))
    return (reduce(DataFrame.unionByName, summaries).groupBy("source_table")
            .agg(F.count("_valid").alias("rows_read"),
                 F.count(F.when(F.col("_valid"), 1)).alias("rows_valid"),
                 F.count(F.when(~F.col("_valid"), 1)).alias("rows_quarantined")))
