"""Alerts for link-days that nobody can staff some hours after their supply was loaded.

What an alert depends on is kept as earliest load times, which more rows can only lower:
when a stream's supply for a day began, and since when a link-day has a qualified member.
Each micro-batch adds these for the member-days it touches, in partitions of its own, so
rows may arrive in any order and a replayed batch changes nothing. An alert is due once a
row of either stream was loaded at its time or later.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from skillgrid.functions import temporal
from skillgrid.functions.codes import usable_code
from skillgrid.operators.containment import set_containment_join
from skillgrid.plans import assignment
from skillgrid.session import materialize, temporary_tables
from skillgrid.streaming.matches import arriving_rows, usable_rows
from skillgrid.streaming.tables import batch_name, read_batches, write_batch

HOURS = 24
STREAM_DAY = ["demand_stream_id", "effective_dt"]
MEMBER_DAY = ["team_member_id", "effective_dt"]
LINK_DAY = ["skill_group_stream_id", "effective_dt"]


def _first_times(key: str, time: str) -> T.StructType:
    return T.StructType([T.StructField(key, T.LongType()), T.StructField("effective_dt", T.DateType()),
                         T.StructField(time, T.TimestampNTZType())])


SUPPLIED = _first_times("demand_stream_id", "supplied_ts")
COVERED = _first_times("skill_group_stream_id", "covered_ts")
CLOCK = T.StructType([T.StructField("loaded_ts", T.TimestampNTZType())])


def staff_received(spark: SparkSession, batch: DataFrame, number: int, work_dir: str, checkpoint_path: str,
                   as_of: str | dt.datetime, days: int) -> DataFrame:
    """Store a batch's usable rows; returns who is supplied on the member-days that it touches.

    Rows are stored as one per member-day and batch, so the many rows of earlier batches are
    not grouped again.  The result has a row per stream, member, day and load time of the supply,
    with all codes held and their load times (``learned``, a code loaded twice being there twice).
    """
    path = f"{work_dir}/received"
    # Dealt by member-day first: few rows of one lie together, so grouping them before would only cost a sort.
    rows = (usable_rows(batch, as_of, days).repartition(*MEMBER_DAY).groupBy(*MEMBER_DAY).agg(
        F.collect_set(F.when(F.col("kind") == "supply", F.struct("demand_stream_id", F.col("last_updt_ts").alias("supplied_ts"))))
        .alias("supplied"),
        F.collect_set(F.when((F.col("kind") == "skill") & usable_code("skill_cd"),
                             F.struct("skill_cd", F.col("last_updt_ts").alias("learned_ts")))).alias("learned")))
    write_batch(rows, path, checkpoint_path, number, ("effective_dt",))
    received = read_batches(spark, path, rows.schema, F.col("micro_batch"))
    touched = received.where(F.col("micro_batch") == batch_name(checkpoint_path, number)).select(*MEMBER_DAY)
    # No more than the horizon has.
    touched_days = [row[0] for row in touched.select("effective_dt").distinct().collect()]
    return (received.where(F.col("effective_dt").isin(touched_days)).join(touched, MEMBER_DAY, "left_semi")
            .groupBy(*MEMBER_DAY).agg(*(F.flatten(F.collect_list(c)).alias(c) for c in ("supplied", "learned")))
            .select("effective_dt", F.inline("supplied"), "learned",
                    F.array_sort(F.array_distinct("learned.skill_cd")).alias("held")))


def covered_since(links: DataFrame, mapping: DataFrame, staff: DataFrame, as_of: str | dt.datetime) -> DataFrame:
    """(link, day, covered_ts): the load time from which on a member of the link's own stream qualifies.

    A member qualifies once the supply row and a row of every required code are loaded.  Times
    are reduced to one for each stream, group and day before they meet the links.
    """
    link_req = assignment.matchable_links(links, mapping, as_of)
    needs = link_req.select("demand_stream_id", "skill_group_id", "required").distinct()
    qualified = set_containment_join(needs, staff, "required", "held", on=["demand_stream_id"], distinct_sets=True)
    complete = F.array_max(F.transform("required", lambda code: F.array_min(
        F.filter("learned", lambda held: held["skill_cd"] == code)["learned_ts"])))
    return (qualified.groupBy("demand_stream_id", "skill_group_id", "effective_dt")
            .agg(F.min(F.greatest("supplied_ts", complete)).alias("covered_ts"))
            .join(link_req, ["demand_stream_id", "skill_group_id"]).select(*COVERED.names))


def process_batch(spark: SparkSession, batch: DataFrame, number: int, links: DataFrame, mapping: DataFrame,
                  work_dir: str, checkpoint_path: str, as_of: str | dt.datetime, days: int) -> None:
    with temporary_tables(spark):
        staff = materialize(staff_received(spark, batch, number, work_dir, checkpoint_path, as_of, days))
        facts = {"supplied": staff.groupBy(*STREAM_DAY).agg(F.min("supplied_ts").alias("supplied_ts")),
                 "covered": covered_since(links, mapping, staff, as_of),
                 "clock": batch.agg(F.max("last_updt_ts").alias("loaded_ts"))}
        for name, rows in facts.items():
            write_batch(rows, f"{work_dir}/{name}", checkpoint_path, number)


def start_alert_stream(spark: SparkSession, links: DataFrame, mapping: DataFrame, supply_dir: str, skills_dir: str,
                       work_dir: str, checkpoint_path: str, as_of: str | dt.datetime = temporal.DEFAULT_AS_OF,
                       days: int = temporal.DEFAULT_DAYS, files_per_batch: int | None = None,
                       available_now: bool = True) -> StreamingQuery:
    writer = (arriving_rows(spark, supply_dir, skills_dir, files_per_batch).writeStream
              .foreachBatch(lambda df, batch: process_batch(spark, df, batch, links, mapping, work_dir,
                                                            checkpoint_path, as_of, days))
              .option("checkpointLocation", checkpoint_path))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_alerts(spark: SparkSession, links: DataFrame, mapping: DataFrame, work_dir: str, hours: int = HOURS,
                as_of: str | dt.datetime = temporal.DEFAULT_AS_OF) -> DataFrame:
    """The alerts due by now, one row per link-day, for any number of hours."""
    def first(name: str, schema: T.StructType) -> DataFrame:
        *keys, time = schema.names
        return read_batches(spark, f"{work_dir}/{name}", schema).groupBy(*keys).agg(F.min(time).alias(time))

    now = read_batches(spark, f"{work_dir}/clock", CLOCK).agg(F.max("loaded_ts")).scalar()
    due = (first("supplied", SUPPLIED)
           .withColumn("alert_ts", F.col("supplied_ts") + F.make_dt_interval(hours=F.lit(hours)))
           .where(F.col("alert_ts") <= now))
    return (assignment.matchable_links(links, mapping, as_of).join(due, "demand_stream_id")
            .join(first("covered", COVERED), LINK_DAY, "left")
            .where(F.col("covered_ts").isNull() | (F.col("covered_ts") > F.col("alert_ts")))
            .select(*LINK_DAY, "demand_stream_id", "skill_group_id", "supplied_ts", "alert_ts"))
