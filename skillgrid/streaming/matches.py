"""Maintain skill-group matches while supply and skill rows arrive as streams.

Links and mappings are static reference tables.  The two row streams are
unioned into one query, so one micro-batch handler owns the result table:

1. the batch's usable rows (current, on a horizon day, member known) are added to two
   *received* tables, partitioned by day;
2. the (member, day) keys the batch touches are matched again, from everything
   received so far for these days, with the batch matcher of :mod:`skillgrid.plans.assignment`;
3. their new matches are added to the result table: those that the rows of earlier
   batches did not give.

More rows can only add matches, so the result is the rows of all batches, each match
once.  A replayed batch replaces its own rows.  The final table equals the batch matches over
the complete tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from skillgrid import schemas
from skillgrid.functions import temporal
from skillgrid.functions.codes import contains_all
from skillgrid.plans import assignment
from skillgrid.session import materialize, temporary_tables
from skillgrid.streaming.tables import batch_name, read_batches, write_batch

KEYS = ["team_member_id", "effective_dt"]
MATCH_SCHEMA = T.StructType(
    [T.StructField("effective_dt", T.DateType(), True)]
    + [T.StructField(c, T.LongType(), True) for c in assignment.MATCH_COLUMNS[1:]])


def arriving_rows(spark: SparkSession, supply_dir: str, skills_dir: str,
                  files_per_batch: int | None) -> DataFrame:
    """Both row streams as one; ``kind`` is supply or skill."""
    def reader(schema):
        r = spark.readStream.schema(schema)
        return r.option("maxFilesPerTrigger", int(files_per_batch)) if files_per_batch else r
    supply = reader(schemas.DEMAND_STREAM_SUPPLY).parquet(supply_dir).select(
        F.lit("supply").alias("kind"), "team_member_id", "effective_dt", "demand_stream_id",
        F.lit(None).cast("string").alias("skill_cd"), "effective_end_ts", "last_updt_ts")
    skills = reader(schemas.DEMAND_STREAM_SUPPLY_SKILL).parquet(skills_dir).select(
        F.lit("skill").alias("kind"), "team_member_id", "effective_dt",
        F.lit(None).cast("bigint").alias("demand_stream_id"), "skill_cd",
        "effective_end_ts", "last_updt_ts")
    return supply.unionByName(skills)


def usable_rows(batch: DataFrame, as_of: str | dt.datetime, days: int) -> DataFrame:
    """The arriving rows that can count for a match: current, on a horizon day, member known."""
    return batch.where(temporal.is_current() & temporal.in_horizon(as_of, days) & F.col("team_member_id").isNotNull())


def receive_rows(spark: SparkSession, batch: DataFrame, number: int, work_dir: str, checkpoint_path: str,
                 as_of: str | dt.datetime, days: int) -> tuple[DataFrame, DataFrame]:
    """Store a batch's usable rows; returns all supply and skill rows received so far for
    the member-days that the batch touches, with ``earlier``: whether another batch brought the row."""
    received = {"supply": schemas.DEMAND_STREAM_SUPPLY, "skill": schemas.DEMAND_STREAM_SUPPLY_SKILL}
    usable = usable_rows(batch, as_of, days).transform(materialize)
    touched = usable.select(*KEYS).distinct()
    # No more than the horizon has.
    touched_days = [row[0] for row in touched.select("effective_dt").distinct().collect()]
    earlier = (F.col("micro_batch") != batch_name(checkpoint_path, number)).alias("earlier")
    rows = []
    for kind, schema in received.items():
        path = f"{work_dir}/received_{kind}"
        write_batch(usable.where(F.col("kind") == kind).select(*schema.names), path, checkpoint_path, number,
                    ("effective_dt",))
        rows.append(read_batches(spark, path, schema, earlier).where(F.col("effective_dt").isin(touched_days))
                    .join(touched, KEYS, "left_semi"))
    return tuple(rows)


def process_batch(spark: SparkSession, batch: DataFrame, number: int, links: DataFrame,
                  mapping: DataFrame, work_dir: str, checkpoint_path: str,
                  as_of: str | dt.datetime, days: int) -> None:
    with temporary_tables(spark):
        rows = receive_rows(spark, batch, number, work_dir, checkpoint_path, as_of, days)
        matches = new_matches(links, mapping, *rows, as_of, days)
        write_batch(matches, f"{work_dir}/matches", checkpoint_path, number)


def new_matches(links: DataFrame, mapping: DataFrame, supply: DataFrame, skills: DataFrame,
                as_of: str | dt.datetime, days: int) -> DataFrame:
    """Matches of the received rows that those of earlier batches alone do not give."""
    before = (assignment.member_day_holdings(links, supply.where("earlier"), skills.where("earlier"), as_of, days)
              .select(*KEYS, F.col("held").alias("held_before")))
    holdings = (assignment.member_day_holdings(links, supply, skills, as_of, days).join(before, KEYS, "left")
                .withColumn("held_before", F.coalesce("held_before", F.array().cast("array<string>"))))
    return (assignment.qualified_links(holdings, assignment.matchable_links(links, mapping, as_of).distinct())
            .where(~contains_all("held_before", "required")).select(*assignment.MATCH_COLUMNS))


def start_match_stream(spark: SparkSession, links: DataFrame, mapping: DataFrame,
                       supply_dir: str, skills_dir: str, work_dir: str, checkpoint_path: str,
                       as_of: str | dt.datetime = temporal.DEFAULT_AS_OF,
                       days: int = temporal.DEFAULT_DAYS, files_per_batch: int | None = None,
                       available_now: bool = True) -> StreamingQuery:
    writer = (arriving_rows(spark, supply_dir, skills_dir, files_per_batch).writeStream
              .foreachBatch(lambda df, batch: process_batch(spark, df, batch, links, mapping, work_dir,
                                                            checkpoint_path, as_of, days))
              .option("checkpointLocation", checkpoint_path))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_matches(spark: SparkSession, work_dir: str) -> DataFrame:
    return read_batches(spark, f"{work_dir}/matches", MATCH_SCHEMA)
