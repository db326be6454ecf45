"""Keep the latest version of every natural key while rows arrive as a stream.

Each micro-batch is reduced to its latest row per key and added to the table; reading
reduces all batches in the same way.  "Latest" is the greatest ``last_updt_ts``, ties to the greater
``effective_end_ts`` - a maximum, so repeats do no harm: a batch replayed
after a crash, an exact repeated row or a late row loaded before a newer one
all leave the same result.  Progress lives in the stream's checkpoint folder,
so a restarted query resumes after the last committed batch.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from skillgrid import schemas
from skillgrid.functions import temporal
from skillgrid.streaming.tables import read_batches, write_batch

SUPPLY_KEY = ["demand_stream_id", "team_member_id", "effective_dt"]
SKILL_KEY = ["team_member_id", "effective_dt", "skill_cd"]


def latest_per_key(rows: DataFrame, key: list[str]) -> DataFrame:
    """One row per key: the greatest (last_updt_ts, effective_end_ts)."""
    best = F.max(F.struct("last_updt_ts", "effective_end_ts"))
    return (rows.groupBy(*key).agg(best.alias("_v"))
            .select(*key, F.col("_v.effective_end_ts").alias("effective_end_ts"),
                    F.col("_v.last_updt_ts").alias("last_updt_ts")))


def _state_schema(source: T.StructType, key: list[str]) -> T.StructType:
    names = [*key, "effective_end_ts", "last_updt_ts"]
    by_name = {f.name: f for f in source.fields}
    return T.StructType([by_name[n] for n in names])


def usable_versions(rows: DataFrame, key: list[str], state_schema: T.StructType) -> DataFrame:
    """The latest row of every key without a NULL."""
    known = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in key])
    return latest_per_key(rows.where(known), key).select(*state_schema.names)


def start_latest_version_stream(spark: SparkSession, source_dir: str, source: T.StructType,
                                key: list[str], state_path: str, checkpoint_path: str,
                                files_per_batch: int | None = None,
                                available_now: bool = True) -> StreamingQuery:
    """Start the stream over the Parquet files of ``source_dir``."""
    state_schema = _state_schema(source, key)
    reader = spark.readStream.schema(source)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", int(files_per_batch))
    stream = reader.parquet(source_dir)
    writer = (stream.writeStream
              .foreachBatch(lambda df, batch: write_batch(
                  usable_versions(df, key, state_schema), state_path, checkpoint_path, batch))
              .option("checkpointLocation", checkpoint_path))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_latest_versions(spark: SparkSession, state_path: str, source: T.StructType,
                         key: list[str]) -> DataFrame:
    """The state table with ``is_current`` (end on 9999-12-31)."""
    state_schema = _state_schema(source, key)
    # A batch has a key once, so reducing its rows before they are dealt by key would only sort them.
    versions = read_batches(spark, state_path, state_schema).repartition(*key)
    return (usable_versions(versions, key, state_schema)
            .withColumn("is_current", temporal.is_current()))


def supply_latest_versions(spark: SparkSession, source_dir: str, state_path: str,
                           checkpoint_path: str, files_per_batch: int | None = None) -> DataFrame:
    query = start_latest_version_stream(spark, source_dir, schemas.DEMAND_STREAM_SUPPLY,
                                        SUPPLY_KEY, state_path, checkpoint_path, files_per_batch)
    query.awaitTermination()
    return read_latest_versions(spark, state_path, schemas.DEMAND_STREAM_SUPPLY, SUPPLY_KEY)


def skill_latest_versions(spark: SparkSession, source_dir: str, state_path: str,
                          checkpoint_path: str, files_per_batch: int | None = None) -> DataFrame:
    query = start_latest_version_stream(spark, source_dir, schemas.DEMAND_STREAM_SUPPLY_SKILL,
                                        SKILL_KEY, state_path, checkpoint_path, files_per_batch)
    query.awaitTermination()
    return read_latest_versions(spark, state_path, schemas.DEMAND_STREAM_SUPPLY_SKILL, SKILL_KEY)
