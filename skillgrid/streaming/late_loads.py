"""Loading of supply and skill rows, hour by hour, while they arrive.

Rows are counted by the hour of their load time, those loaded after their work day
apart. The counts are Structured Streaming's own state, one row for each table and hour, so
a row counts once however late it arrives and across restarts. Each batch emits the new
totals of the hours it touched; totals only grow, so an hour's counts are its greatest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from skillgrid import schemas
from skillgrid.streaming.tables import read_batches, write_batch

RESULT = T.StructType([T.StructField("source_table", T.StringType()), T.StructField("load_hour", T.TimestampNTZType()),
                       T.StructField("on_time_rows", T.LongType()), T.StructField("late_rows", T.LongType())])


def loads_per_hour(rows: DataFrame) -> DataFrame:
    """Counts of `rows` (source_table, effective_dt, last_updt_ts) by table and load hour."""
    late = F.coalesce(F.to_date("last_updt_ts") > F.col("effective_dt"), F.lit(False))
    hour = F.date_trunc("hour", "last_updt_ts").cast("timestamp_ntz")
    return (rows.groupBy("source_table", hour.alias("load_hour"))
            .agg(F.count_if(~late).alias("on_time_rows"), F.count_if(late).alias("late_rows")))


def start_late_load_stream(spark: SparkSession, supply_dir: str, skills_dir: str, result_path: str,
                           checkpoint_path: str, files_per_batch: int | None = None,
                           available_now: bool = True) -> StreamingQuery:
    def arriving(folder: str, name: str) -> DataFrame:
        reader = spark.readStream.schema(schemas.TABLES[name])
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", int(files_per_batch))
        return reader.parquet(folder).select(F.lit(name).alias("source_table"), "effective_dt", "last_updt_ts")

    rows = arriving(supply_dir, "demand_stream_supply").unionByName(arriving(skills_dir, "demand_stream_supply_skill"))
    writer = (loads_per_hour(rows).writeStream.outputMode("update")
              .foreachBatch(lambda df, batch: write_batch(df, result_path, checkpoint_path, batch))
              .option("checkpointLocation", checkpoint_path))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_late_loads(spark: SparkSession, result_path: str) -> DataFrame:
    return (read_batches(spark, result_path, RESULT).groupBy("source_table", "load_hour")
            .agg(F.max("on_time_rows").alias("on_time_rows"), F.max("late_rows").alias("late_rows")))
