"""File-to-file word counting: the batch job and its incremental form."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skillgrid.functions.text import word_count_line
from skillgrid.plans.wordcount import word_count
from skillgrid.sources import versions
from skillgrid.sources.text import read_text_glob, write_text_lines

# A row is a word with its count, or a file that was counted.
STORED = T.StructType([T.StructField("word", T.StringType(), True), T.StructField("count", T.LongType(), True),
                       T.StructField("file_name", T.StringType(), True)])


def word_count_job(spark: SparkSession, glob: str, out_dir: str) -> DataFrame:
    """Count the words of every file matching ``glob`` and write ``word: count``
    lines as sharded text files under ``out_dir``.  Returns the written lines."""
    counts = word_count(read_text_glob(spark, glob))
    write_text_lines(counts.select(word_count_line("word", "count").alias("value")), out_dir)
    return read_text_glob(spark, out_dir).select(F.col("value").alias("line"))


def merge_word_counts(spark: SparkSession, new_lines: DataFrame, table: str,
                      file_col: str = "file_name") -> DataFrame:
    """Add the word counts of newly arrived files to the stored counts in ``table``.

    The catalog table also lists the files already counted; their lines are skipped, so
    applying the same files again changes nothing.  Counts and list change in one
    step.  Returns the stored counts; the first call creates the table.
    """
    stored = spark.table(table) if versions.table_exists(spark, table) else spark.createDataFrame([], STORED)
    merged = stored.where("file_name IS NOT NULL").select("file_name")
    fresh = new_lines.join(merged.withColumnRenamed("file_name", file_col), file_col, "left_anti")
    counts = (stored.where("file_name IS NULL").select("word", "count").unionByName(word_count(fresh))
              .groupBy("word").agg(F.sum("count").cast("bigint").alias("count")))
    files = merged.unionByName(fresh.select(F.col(file_col).alias("file_name")).where("file_name IS NOT NULL").distinct())
    versions.replace_table(counts.unionByName(files, allowMissingColumns=True), table)
    return stored_word_counts(spark, table)


def stored_word_counts(spark: SparkSession, table: str) -> DataFrame:
    return spark.table(table).where("file_name IS NULL").select("word", "count")
