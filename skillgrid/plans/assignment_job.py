"""The skill-group assignment batch job and its maintenance variants.

* :func:`assignment_job` - compute the matches for one run instant, stamp the
  audit columns and new ids, append them under the run's batch id.
* :func:`rerun_assignment_batch` - recompute a batch and replace its rows.
* :func:`restart_interrupted_run` - redo the latest assignment run the batch
  log shows as not completed, then mark it completed.
* :func:`merge_assignments` - upsert: close open rows no longer matched and
  insert matches without an open row.
* :func:`close_duplicate_assignments` - keep the earliest open row of each key
  and close the others; :func:`close_repeated_assignments` returns the closed ones.
* :func:`roll_back_assignments` - undo everything done after an instant.
* :func:`archive_assignments` - move past work days to an archive.

Every job reads the clock once (``as_of``) and writes the match rows to the
shared checkpoint folder before numbering them, so a lost executor re-reads
those files instead of recomputing the whole match.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skillgrid import schemas
from skillgrid.functions import temporal
from skillgrid.operators.audit import DEFAULT_USER, audit_stamp, number_stored_rows
from skillgrid.plans import assignment
from skillgrid.plans.assignment_history import assignment_dedup
from skillgrid.session import materialize
from skillgrid.sources import assignment_store as store
from skillgrid.sources import versions
from skillgrid.sources.tables import Tables

AS_OF = temporal.DEFAULT_AS_OF
DAYS = temporal.DEFAULT_DAYS
JOB_NAME = "skill_group_assignment"


def stamped_matches(spark: SparkSession, tables_dir: str, target: str,
                    as_of: str | dt.datetime = AS_OF, days: int = DAYS, batch_id: int = 0,
                    user: str = DEFAULT_USER, scope: str = "global") -> tuple[DataFrame, int]:
    """Matches of one run with audit columns, and the first of their new ids.

    Ids run from one past the target's largest id, so they are unused there.
    """
    t = Tables(spark, tables_dir)
    matches = assignment.skill_group_matches(
        t.skill_group_stream, t.skill_group_mapping, t.demand_stream_supply,
        t.demand_stream_supply_skill, as_of, days, scope)
    start = store.next_assignment_id(spark, target)
    keyed = number_stored_rows(matches.transform(materialize), start, "ds_skill_group_assignment_id")
    return audit_stamp(keyed, batch_id, user, as_of).select(*schemas.ASSIGNMENT_COLUMNS), start


def assignment_job(spark: SparkSession, tables_dir: str, target: str,
                   as_of: str | dt.datetime = AS_OF, days: int = DAYS, batch_id: int = 0,
                   user: str = DEFAULT_USER, scope: str = "global") -> DataFrame:
    """Append this run's matches to the target; returns the appended rows,
    read back from the target (the batch's rows with the new ids)."""
    rows, start = stamped_matches(spark, tables_dir, target, as_of, days, batch_id,
                                     user, scope)
    store.append_assignments(rows, target)
    return (store.read_assignments(spark, target)
            .where((F.col(store.PARTITION) == F.lit(int(batch_id)))
                   & (F.col("ds_skill_group_assignment_id") >= F.lit(start))))


def rerun_assignment_batch(spark: SparkSession, tables_dir: str, target: str,
                           as_of: str | dt.datetime = AS_OF, days: int = DAYS,
                           batch_id: int = 0, user: str = DEFAULT_USER,
                           scope: str = "global") -> DataFrame:
    """Replace every row of ``batch_id`` with a fresh run; other batches untouched.

    Readers see either the old rows of the batch or the new ones, whenever the
    job stops.  Returns the batch's rows afterwards.
    """
    rows, _ = stamped_matches(spark, tables_dir, target, as_of, days, batch_id, user, scope)
    store.change_assignments(spark, target, rows, replaced=[int(batch_id)])
    return (store.read_assignments(spark, target)
            .where(F.col(store.PARTITION) == F.lit(int(batch_id))))


def read_batch_log(spark: SparkSession, table: str) -> DataFrame:
    """The log of job runs in the catalog table ``table``."""
    return spark.table(table).select(*schemas.BATCH_JOB_INSTANCE_LOG.names)


def write_batch_log(log: DataFrame, table: str) -> None:
    """Make ``log`` the content of the log ``table``, in one step."""
    versions.replace_table(log.coalesce(1), table)


def latest_run(batch_log: DataFrame, job_name: str = JOB_NAME) -> DataFrame:
    """The job's run with the latest start (ties to the greater id), as one row."""
    return (batch_log.where(F.col("job_name") == F.lit(job_name))
            .orderBy(F.desc("start_ts"), F.desc("batch_job_instance_log_id")).limit(1))


def restart_interrupted_run(spark: SparkSession, tables_dir: str, target: str,
                            log_table: str, days: int = DAYS, user: str = DEFAULT_USER,
                            finished_at: str | dt.datetime | None = None) -> DataFrame:
    """Redo the latest assignment run if the log shows it did not complete.

    The run keeps its own batch id and ``as_of``; its partial rows are replaced
    by the complete ones and its log row is marked COMPLETED with an end time.
    Returns the batch's rows, or no rows when the latest run had completed.
    """
    log = read_batch_log(spark, log_table)
    run = latest_run(log).first()
    empty = store.read_assignments(spark, target).limit(0)
    if run is None or run["status"] == "COMPLETED":
        return empty
    batch_id = int(run["batch_job_instance_log_id"])
    as_of = run["as_of_ts"]
    rows = rerun_assignment_batch(spark, tables_dir, target, as_of, days, batch_id, user)
    end = temporal.ts_lit(finished_at or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))
    this = F.col("batch_job_instance_log_id") == F.lit(batch_id)
    updated = log.select(
        "batch_job_instance_log_id", "job_name", "as_of_ts", "start_ts",
        F.when(this, end).otherwise(F.col("end_ts")).alias("end_ts"),
        F.when(this, F.lit("COMPLETED")).otherwise(F.col("status")).alias("status"),
        "create_user_id")
    write_batch_log(updated, log_table)
    return rows


def merge_assignments(spark: SparkSession, tables_dir: str, target: str,
                      as_of: str | dt.datetime = AS_OF, days: int = DAYS, batch_id: int = 0,
                      user: str = DEFAULT_USER) -> DataFrame:
    """Upsert the run's matches into the target.

    ``close``: open rows in the horizon whose key is no longer matched get
    ``effective_end_ts = last_updt_ts = as_of`` and the run's user, in place.
    ``insert``: matched keys without any open row are appended with new ids.
    Returns one row per change (action, id and key).
    """
    key, member_day = schemas.ASSIGNMENT_KEY, ["team_member_id", "effective_dt"]
    t = Tables(spark, tables_dir)
    table = store.read_assignments(spark, target)
    open_rows = table.where(temporal.is_current() & temporal.in_horizon(as_of, days))
    link = F.struct("demand_stream_id", "skill_group_stream_id", "skill_group_id")
    # Matches are far more than open rows, so these go along with their member-day.
    holdings = (assignment.member_day_holdings(
        t.skill_group_stream, t.demand_stream_supply, t.demand_stream_supply_skill, as_of, days)
        .join(open_rows.groupBy(*member_day).agg(F.collect_set(link).alias("open_links")), member_day, "left"))
    matches = materialize(
        assignment.qualified_links(holdings, assignment.matchable_links(t.skill_group_stream, t.skill_group_mapping, as_of))
        .select(*key, F.coalesce(F.array_contains("open_links", link), F.lit(False)).alias("is_open")),
        "matches", partition_by=("is_open",))
    stale = (open_rows.join(matches.where("is_open"), key, "left_anti")
             .select(store.PARTITION, "ds_skill_group_assignment_id", *key).transform(materialize))
    start = store.next_assignment_id(spark, target)
    inserted = audit_stamp(number_stored_rows(matches.where("NOT is_open"), start, "ds_skill_group_assignment_id"),
                           batch_id, user, as_of).select(*schemas.ASSIGNMENT_COLUMNS)
    rewritten, batches = with_rows_closed(table, stale, as_of, user)
    store.change_assignments(spark, target, rewritten, inserted, replaced=batches)
    return (stale.select(F.lit("close").alias("action"), "ds_skill_group_assignment_id", *key)
            .unionByName(inserted.select(F.lit("insert").alias("action"),
                                         "ds_skill_group_assignment_id", *key)))


def with_rows_closed(table: DataFrame, closing: DataFrame, closed_at: str | dt.datetime,
                     user: str) -> tuple[DataFrame, list[int]]:
    """All rows of the batches that ``closing`` touches, with its rows closed, and those batches.

    ``closing`` has the batch and the id of each row to close.
    """
    batches = [row[0] for row in closing.select(store.PARTITION).distinct().collect()]
    ts = temporal.ts_lit(closed_at)
    marks = closing.select(store.PARTITION, "ds_skill_group_assignment_id", F.lit(True).alias("_close"))
    changes = {"effective_end_ts": ts, "last_updt_ts": ts, "last_updt_user_id": F.lit(user)}
    rows = (table.where(F.col(store.PARTITION).isin(batches))
            .join(marks, [store.PARTITION, "ds_skill_group_assignment_id"], "left"))
    return rows.select(*(F.when(F.col("_close"), changes[c]).otherwise(F.col(c)).alias(c)
                         if c in changes else c for c in schemas.ASSIGNMENT_COLUMNS)), batches


def close_duplicate_assignments(spark: SparkSession, target: str,
                                run_ts: str | dt.datetime = AS_OF,
                                user: str = DEFAULT_USER) -> DataFrame:
    """Keep the earliest created open row of every key and close the others.

    Returns the kept rows.
    """
    close_repeated_assignments(spark, target, run_ts, user)
    return assignment_dedup(store.read_assignments(spark, target))


def close_repeated_assignments(spark: SparkSession, target: str,
                               run_ts: str | dt.datetime = AS_OF,
                               user: str = DEFAULT_USER) -> DataFrame:
    """Close every open row that repeats an earlier created open row of its key.

    Returns the closed rows as the table holds them afterwards.
    """
    row_id = "ds_skill_group_assignment_id"
    table = store.read_assignments(spark, target)
    extra = (table.where(temporal.is_current())
             .join(assignment_dedup(table).select(row_id), row_id, "left_anti")
             .select(store.PARTITION, row_id).transform(materialize))
    rewritten, batches = with_rows_closed(table, extra, run_ts, user)
    store.change_assignments(spark, target, rewritten, replaced=batches)
    return (store.read_assignments(spark, target)
            .join(extra, [store.PARTITION, row_id], "left_semi").select(*schemas.ASSIGNMENT_COLUMNS))


def roll_back_assignments(spark: SparkSession, target: str,
                          t: str | dt.datetime = "2023-12-20 00:00:00") -> DataFrame:
    """Undo what was done to the table after instant ``t``.

    Rows created later go; rows closed later are open again, stamped as when they
    were created.  Readers see the table either before or after the rollback.  Returns the whole table afterwards.
    """
    instant = temporal.ts_lit(t)
    later = F.coalesce(F.col("create_ts") > instant, F.lit(False))
    closed_since = F.coalesce((F.col("effective_end_ts") > instant) & ~temporal.is_current(), F.lit(False))
    table = store.read_assignments(spark, target)
    batches = [row[0] for row in
               table.where(later | closed_since).select(store.PARTITION).distinct().collect()]
    before = {"effective_end_ts": temporal.ts_lit(temporal.OPEN_END_TS),
              "last_updt_ts": F.col("create_ts"), "last_updt_user_id": F.col("create_user_id")}
    restored = (table.where(F.col(store.PARTITION).isin(batches) & ~later)
                .select(*(F.when(closed_since, before[c]).otherwise(F.col(c)).alias(c)
                          if c in before else c for c in schemas.ASSIGNMENT_COLUMNS)))
    store.change_assignments(spark, target, restored, replaced=batches)
    return store.read_assignments(spark, target)


def archive_assignments(spark: SparkSession, target: str, archive: str,
                        as_of: str | dt.datetime = AS_OF) -> DataFrame:
    """Move the rows of work days before ``as_of`` to the table ``archive``, split by month.

    The rows are archived first and leave the live table afterwards.  A run that stopped
    in between is repeated: rows already in the archive are not added again.  Returns the
    rows of both tables with ``archived``.
    """
    past = F.coalesce(F.col("effective_dt") < temporal.date_lit(as_of), F.lit(False))
    table = store.read_assignments(spark, target)
    moved = table.where(past).withColumn("month", F.date_format("effective_dt", "yyyy-MM"))
    if versions.table_exists(spark, archive):
        known = spark.table(archive).select("ds_skill_group_assignment_id")
        versions.append_rows(moved.join(known, "ds_skill_group_assignment_id", "left_anti"), archive)
    else:
        versions.replace_table(moved, archive, ["month"])
    if not moved.isEmpty():
        versions.replace_table(table.where(~past), target, [store.PARTITION])
    live, archived = store.read_assignments(spark, target), store.read_assignments(spark, archive)
    return live.withColumn("archived", F.lit(False)).unionByName(archived.withColumn("archived", F.lit(True)))
