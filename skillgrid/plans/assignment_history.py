"""Reports over the assignment table the job appends to.

The table keeps history: every run appends rows under its batch id, later
corrections close rows by moving their end off the 9999-12-31 sentinel, and
reruns of one batch may leave the same assignment open twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skillgrid.functions import temporal
from skillgrid.functions.codes import usable_code
from skillgrid.plans import assignment
from skillgrid.schemas import ASSIGNMENT_COLUMNS, ASSIGNMENT_KEY
from skillgrid.sources.tables import Tables

AS_OF = temporal.DEFAULT_AS_OF


def current_assignments(assignments: DataFrame) -> DataFrame:
    """Open rows: the end falls on 9999-12-31 at any time of day."""
    return assignments.where(temporal.is_current())


def assignments_valid_at(assignments: DataFrame, t: str = "2023-12-20 00:00:00") -> DataFrame:
    """Rows valid at instant ``t`` as the table stood then (inclusive, NULL bounds fail)."""
    return assignments.where(temporal.valid_at(t))


def duplicate_open_assignments(assignments: DataFrame) -> DataFrame:
    """Natural keys held open by two or more rows, with the smallest id and batch ids."""
    return (current_assignments(assignments).groupBy(*ASSIGNMENT_KEY)
            .agg(F.count(F.lit(1)).alias("open_rows"),
                 F.min("ds_skill_group_assignment_id").alias("first_id"),
                 F.array_sort(F.collect_set("batch_job_instance_log_id")).alias("batch_ids"))
            .where(F.col("open_rows") >= 2))


def assignment_dedup(assignments: DataFrame) -> DataFrame:
    """One open row per natural key: the earliest created, ties to the smallest id.

    A ``min`` over a struct keeps constant state per key, so a key repeated
    many times never gathers its rows in one place.
    """
    rest = [c for c in ASSIGNMENT_COLUMNS if c not in ASSIGNMENT_KEY]
    order = ["create_ts", "ds_skill_group_assignment_id"]
    payload = F.struct(*order, *[c for c in rest if c not in order])
    kept = (current_assignments(assignments).groupBy(*ASSIGNMENT_KEY)
            .agg(F.min(payload).alias("_kept")))
    return kept.select(*[F.col(c) if c in ASSIGNMENT_KEY else F.col("_kept")[c].alias(c)
                         for c in ASSIGNMENT_COLUMNS])


def assignment_batch_diff(assignments: DataFrame, first: int = 33, second: int = 35) -> DataFrame:
    """Natural keys written by one batch but by no row of the other, both ways."""
    batch = F.col("batch_job_instance_log_id")
    a = assignments.where(batch == F.lit(first)).select(*ASSIGNMENT_KEY).distinct()
    b = assignments.where(batch == F.lit(second)).select(*ASSIGNMENT_KEY).distinct()
    return (a.join(b, ASSIGNMENT_KEY, "left_anti").withColumn("side", F.lit("only_first"))
            .unionByName(b.join(a, ASSIGNMENT_KEY, "left_anti")
                         .withColumn("side", F.lit("only_second"))))


def assignments_per_batch(assignments: DataFrame, batch_log: DataFrame) -> DataFrame:
    """Per batch id of either table: rows, open rows, members, date range and status."""
    per = (assignments.groupBy("batch_job_instance_log_id")
           .agg(F.count(F.lit(1)).alias("rows"),
                F.count(F.when(temporal.is_current(), 1)).alias("open_rows"),
                F.count_distinct("team_member_id").alias("members"),
                F.min("effective_dt").alias("first_dt"),
                F.max("effective_dt").alias("last_dt")))
    log = batch_log.select("batch_job_instance_log_id", "job_name", "status")
    return (per.join(log, "batch_job_instance_log_id", "full_outer")
            .select("batch_job_instance_log_id", "job_name", "status",
                    *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                      for c in ("rows", "open_rows", "members")],
                    "first_dt", "last_dt"))


def stale_open_assignments(assignments: DataFrame, links: DataFrame,
                           as_of: str = AS_OF) -> DataFrame:
    """Open rows whose link is unknown, changed (stream or group differ) or invalid."""
    link = links.select(
        "skill_group_stream_id", F.col("demand_stream_id").alias("_l_stream"),
        F.col("skill_group_id").alias("_l_group"), F.lit(True).alias("_known"),
        F.coalesce(temporal.valid_at(as_of), F.lit(False)).alias("_valid"))
    rows = current_assignments(assignments).join(link, "skill_group_stream_id", "left")
    changed = ~(F.col("demand_stream_id").eqNullSafe(F.col("_l_stream"))
                & F.col("skill_group_id").eqNullSafe(F.col("_l_group")))
    reason = (F.when(F.col("_known").isNull(), "unknown_link")
              .when(changed, "link_changed")
              .when(~F.col("_valid"), "link_invalid"))
    return (rows.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select("ds_skill_group_assignment_id", "skill_group_stream_id", "effective_dt",
                    "reason"))


def orphan_assignments(assignments: DataFrame, supply: DataFrame,
                       batch_log: DataFrame) -> DataFrame:
    """Rows naming a member never supplied that day, or else a batch missing from the log."""
    supplied = (supply.select("team_member_id", "effective_dt").distinct()
                .withColumn("_supplied", F.lit(True)))
    batches = (batch_log.select("batch_job_instance_log_id").distinct()
                              .withColumn("_logged", F.lit(True)))
    rows = (assignments.join(supplied, ["team_member_id", "effective_dt"], "left")
            .join(batches, "batch_job_instance_log_id", "left"))
    reason = (F.when(F.col("_supplied").isNull(), "member_not_supplied")
              .when(F.col("_logged").isNull(), "unknown_batch"))
    return (rows.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select("ds_skill_group_assignment_id", "team_member_id", "effective_dt",
                    "batch_job_instance_log_id", "reason"))


def _t(spark: SparkSession, tables_dir: str) -> Tables:
    return Tables(spark, tables_dir)


def run_current_assignments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return current_assignments(_t(spark, tables_dir).ds_skill_group_assignment)


def run_assignments_valid_at(spark: SparkSession, tables_dir: str,
                             t: str = "2023-12-20 00:00:00") -> DataFrame:
    return assignments_valid_at(_t(spark, tables_dir).ds_skill_group_assignment, t)


def run_duplicate_open_assignments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return duplicate_open_assignments(_t(spark, tables_dir).ds_skill_group_assignment)


def run_assignment_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return assignment_dedup(_t(spark, tables_dir).ds_skill_group_assignment)


def run_assignment_batch_diff(spark: SparkSession, tables_dir: str, first: int = 33,
                              second: int = 35) -> DataFrame:
    return assignment_batch_diff(_t(spark, tables_dir).ds_skill_group_assignment, first, second)


def run_assignments_per_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return assignments_per_batch(t.ds_skill_group_assignment, t.batch_job_instance_log)


def run_stale_open_assignments(spark: SparkSession, tables_dir: str,
                               as_of: str = AS_OF) -> DataFrame:
    t = _t(spark, tables_dir)
    return stale_open_assignments(t.ds_skill_group_assignment, t.skill_group_stream, as_of)


def run_orphan_assignments(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return orphan_assignments(t.ds_skill_group_assignment, t.demand_stream_supply,
                              t.batch_job_instance_log)


def assignment_drift(assignments: DataFrame, batch_log: DataFrame, links: DataFrame, mapping: DataFrame,
                     supply: DataFrame, skills: DataFrame, as_of: str = AS_OF, days: int = temporal.DEFAULT_DAYS,
                     job_name: str = "skill_group_assignment") -> DataFrame:
    """How far the latest assignment run has drifted from today's matches.

    The run is the job's log row with the latest start (ties to the greater
    id).  Per horizon day: ``kept`` = keys open in that run and still matched,
    ``dropped`` = open in the run but no longer matched, ``added`` = matched
    but not open in the run.  Keys are compared as distinct natural keys.

    Matches are far more than open rows, so these go along with their member-day and
    matches are only counted, never sorted or shuffled.
    """
    member_day, link = ["team_member_id", "effective_dt"], F.struct("demand_stream_id", "skill_group_stream_id", "skill_group_id")
    run = (batch_log.where(F.col("job_name") == F.lit(job_name))
           .orderBy(F.desc("start_ts"), F.desc("batch_job_instance_log_id")).limit(1)
           .select("batch_job_instance_log_id"))
    held = (current_assignments(assignments).where(temporal.in_horizon(as_of, days))
            .join(F.broadcast(run), "batch_job_instance_log_id", "left_semi")  # one row
            .groupBy(*member_day).agg(F.collect_set(link).alias("open_links")))
    holdings = assignment.member_day_holdings(links, supply, skills, as_of, days).join(held, member_day, "left")
    # A link that is stored twice gives its matches once.
    now = (assignment.qualified_links(holdings, assignment.matchable_links(links, mapping, as_of).distinct())
           .groupBy("effective_dt").agg(F.count(F.lit(1)).alias("now"),
                                        F.count_if(F.array_contains("open_links", link)).alias("kept")))
    then = held.groupBy("effective_dt").agg(F.sum(F.size("open_links")).alias("then"))
    kept, matched, opened = (F.coalesce(c, F.lit(0).cast("bigint")) for c in ("kept", "now", "then"))
    return (then.join(now, "effective_dt", "full_outer")
            .select("effective_dt", kept.alias("kept"), (opened - kept).alias("dropped"), (matched - kept).alias("added")))


def run_assignment_drift(spark: SparkSession, tables_dir: str, as_of: str = AS_OF,
                         days: int = temporal.DEFAULT_DAYS) -> DataFrame:
    t = _t(spark, tables_dir)
    return assignment_drift(t.ds_skill_group_assignment, t.batch_job_instance_log, t.skill_group_stream,
                            t.skill_group_mapping, t.demand_stream_supply, t.demand_stream_supply_skill, as_of, days)


def requirement_at_assignment(assignments: DataFrame, mapping: DataFrame) -> DataFrame:
    """The requirement versions of each assignment's group that were in force while it was valid.

    ``from_ts`` to ``to_ts`` is the time that both share, ends included.  A group has few
    versions, so assignments meet all of theirs by an equi-join on the group.
    """
    versions = (mapping.where(F.col("effective_end_ts").isNotNull() & usable_code("skill_type_cd"))
                .select("skill_group_id", "skill_type_cd", F.col("effective_start_ts").alias("requirement_start_ts"),
                        F.col("effective_end_ts").alias("requirement_end_ts")).distinct())
    return (assignments.join(versions, "skill_group_id")
            .select("ds_skill_group_assignment_id", "skill_group_id", "skill_type_cd", "requirement_start_ts",
                    "requirement_end_ts",
                    F.greatest("effective_start_ts", "requirement_start_ts").alias("from_ts"),
                    F.least("effective_end_ts", "requirement_end_ts").alias("to_ts"))
            .where("from_ts <= to_ts"))


def run_requirement_at_assignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return requirement_at_assignment(t.ds_skill_group_assignment, t.skill_group_mapping)
