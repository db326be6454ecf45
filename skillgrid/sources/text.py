"""Line-oriented text files.

Reading splits on LF, CRLF and CR alike (Hadoop's line reader); a line keeps
everything but its terminator, so leading/trailing spaces and empty lines
survive.  Writing puts one UTF-8 line per row, newline-terminated, into the
part files of an output folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_text_glob(spark: SparkSession, glob: str, with_file: bool = False) -> DataFrame:
    """One row per line of every file matching ``glob`` (column ``value``)."""
    lines = spark.read.text(glob)
    if with_file:
        lines = lines.withColumn("file_name", F.input_file_name())
    return lines


def write_text_lines(rows: DataFrame, out_dir: str, column: str = "value") -> None:
    """Write one line per row into part files under ``out_dir``; a rerun replaces them."""
    rows.select(F.col(column).alias("value")).write.mode("overwrite").text(out_dir)
