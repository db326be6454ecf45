"""Word counts of text lines arriving as a stream.

The count is Structured Streaming's own stateful aggregation: partial counts
per task, state kept in the checkpoint's state store, exactly once across
restarts with a replayable file source.  In update mode each batch emits the new
totals of the words it touched, which are added to the result table; a word's count
is its greatest total.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from skillgrid.functions.text import words
from skillgrid.streaming.tables import read_batches, write_batch

RESULT = T.StructType([T.StructField("word", T.StringType(), True),
                       T.StructField("count", T.LongType(), True)])


def start_word_count_stream(spark: SparkSession, source_dir: str, source: T.StructType,
                            result_path: str, checkpoint_path: str, text: str = "value",
                            files_per_batch: int | None = None,
                            available_now: bool = True) -> StreamingQuery:
    reader = spark.readStream.schema(source)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", int(files_per_batch))
    counts = (reader.parquet(source_dir).select(F.explode(words(text)).alias("word"))
              .groupBy("word").count())
    writer = (counts.writeStream.outputMode("update")
              .foreachBatch(lambda df, batch: write_batch(df.select("word", "count"), result_path,
                                                        checkpoint_path, batch))
              .option("checkpointLocation", checkpoint_path))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_word_counts(spark: SparkSession, result_path: str) -> DataFrame:
    """Each word's greatest total: totals only grow."""
    return greatest_totals(read_batches(spark, result_path, RESULT))


def greatest_totals(totals: DataFrame) -> DataFrame:
    return totals.groupBy("word").agg(F.max("count").alias("count"))
