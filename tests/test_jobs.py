"""Batch jobs and streams on small tables written by the test."""

from __future__ import annotations

import datetime as dt
import os
import uuid

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from skillgrid import schemas, session
from skillgrid.plans import assignment, assignment_job, wordcount_job
from skillgrid.sources import assignment_store as store
from skillgrid.sources.text import read_text_glob, write_text_lines
from skillgrid.streaming import latest_version, matches, tables, word_count
from test_golden import AS_OF, LINKS, LOADED, MAPPING, SKILLS, SUPPLY

KEY = schemas.ASSIGNMENT_KEY


@pytest.fixture
def tables_dir(spark, scratch_dir):
    d = os.path.join(scratch_dir, "tables")
    frames = {
        "skill_group_stream": spark.createDataFrame(LINKS, schemas.SKILL_GROUP_STREAM),
        "skill_group_mapping": spark.createDataFrame(MAPPING, schemas.SKILL_GROUP_MAPPING),
        "demand_stream_supply": spark.createDataFrame(
            [(*r, LOADED) for r in SUPPLY], schemas.DEMAND_STREAM_SUPPLY),
        "demand_stream_supply_skill": spark.createDataFrame(
            [(*r, LOADED) for r in SKILLS], schemas.DEMAND_STREAM_SUPPLY_SKILL),
    }
    for name, df in frames.items():
        df.write.parquet(f"{d}/{name}.parquet")
    return d


@pytest.fixture
def target(spark):
    path = f"assignments_{uuid.uuid4().hex}"
    old = [(500, 0, dt.date(2024, 1, 1), 1, 1, 101, 10, LOADED, dt.datetime(9999, 12, 31),
            "u", LOADED, "u", LOADED),
           (501, 3, dt.date(2024, 1, 5), 9, 1, 101, 10, LOADED, dt.datetime(9999, 12, 31),
            "u", LOADED, "u", LOADED),
           (502, 3, dt.date(2023, 6, 1), 9, 1, 101, 10, LOADED, dt.datetime(9999, 12, 31),
            "u", LOADED, "u", LOADED)]
    store.create_assignments(spark.createDataFrame(old, schemas.DS_SKILL_GROUP_ASSIGNMENT), path)
    return path


def keys(df):
    return sorted(tuple(r[c] for c in KEY) for r in df.collect())


def test_job_appends_stamped_rows_with_fresh_ids(spark, tables_dir, target):
    rows = assignment_job.assignment_job(spark, tables_dir, target, AS_OF, 84, 9, "job")
    want = keys(assignment.run_skill_group_matches(spark, tables_dir, AS_OF, 84))
    assert keys(rows) == want
    ids = [r.ds_skill_group_assignment_id for r in rows.collect()]
    assert sorted(ids) == list(range(503, 503 + len(want)))
    table = store.read_assignments(spark, target)
    assert table.count() == 3 + len(want)
    assert table.where("batch_job_instance_log_id = 9 AND create_user_id = 'job'").count() == len(want)


def test_rerun_leaves_one_copy_and_other_batches_alone(spark, tables_dir, target):
    for _ in range(2):
        rows = assignment_job.rerun_assignment_batch(spark, tables_dir, target, AS_OF, 84, 0)
    want = keys(assignment.run_skill_group_matches(spark, tables_dir, AS_OF, 84))
    assert keys(rows) == want
    table = store.read_assignments(spark, target)
    assert table.where("batch_job_instance_log_id = 3").count() == 2
    assert table.where("batch_job_instance_log_id = 0").count() == len(want)


def test_rerun_writes_its_rows_without_sorting_them_by_batch(spark, tables_dir, target, monkeypatch):
    written, replace = [], store.versions.replace_table

    def record(rows, name, partition_by=(), more=()):
        written.extend(more)
        replace(rows, name, partition_by, more)

    monkeypatch.setattr(store.versions, "replace_table", record)
    rows = assignment_job.rerun_assignment_batch(spark, tables_dir, target, AS_OF, 84, 0)
    assert [part.count() for part in written] == [rows.count()]
    # Spark drops a sort by a column that it knows to be constant, as when it writes partitions.
    by_batch = written[0].orderBy(store.PARTITION)
    assert "Sort [" not in by_batch._jdf.queryExecution().optimizedPlan().toString()


def test_merge_closes_inserts_and_is_idempotent(spark, tables_dir, target):
    changes = assignment_job.merge_assignments(spark, tables_dir, target, AS_OF, 84, 12, "m")
    got = {(r.action, r.ds_skill_group_assignment_id) for r in changes.collect()}
    assert ("close", 501) in got          # open, in the horizon, no longer matched
    assert ("close", 502) not in got      # outside the horizon
    assert ("close", 500) not in got      # still matched
    inserted = [r for r in changes.collect() if r.action == "insert"]
    assert len(inserted) == 9             # every match except the one already open
    closed = store.read_assignments(spark, target).where("ds_skill_group_assignment_id = 501").first()
    assert closed.effective_end_ts == AS_OF and closed.last_updt_user_id == "m"
    again = assignment_job.merge_assignments(spark, tables_dir, target, AS_OF, 84, 13, "m")
    assert again.count() == 0


def test_merge_writes_its_matches_once(spark, tables_dir, target, monkeypatch):
    written = []

    def materialize(rows, *args, **kwargs):
        written.append(session.materialize(rows, *args, **kwargs))
        return written[-1]

    monkeypatch.setattr(assignment_job, "materialize", materialize)
    changes = assignment_job.merge_assignments(spark, tables_dir, target, AS_OF, 84, 12, "m")
    matched = assignment.run_skill_group_matches(spark, tables_dir, AS_OF, 84).count()
    assert sum(rows.count() for rows in written) == matched + changes.where("action = 'close'").count()


def test_restart_redoes_the_stopped_run(spark, tables_dir, target):
    log_table = f"log_{uuid.uuid4().hex}"
    log = [(3, "skill_group_assignment", AS_OF, AS_OF, None, "STOPPED", "u"),
           (2, "skill_group_assignment", AS_OF, dt.datetime(2023, 12, 1), LOADED, "COMPLETED", "u"),
           (4, "word_count", AS_OF, dt.datetime(2025, 1, 1), None, "RUNNING", "u")]
    assignment_job.write_batch_log(spark.createDataFrame(log, schemas.BATCH_JOB_INSTANCE_LOG), log_table)
    rows = assignment_job.restart_interrupted_run(spark, tables_dir, target, log_table,
                                                  finished_at="2024-01-02 00:00:00")
    assert keys(rows) == keys(assignment.run_skill_group_matches(spark, tables_dir, AS_OF, 84))
    log = {r.batch_job_instance_log_id: r for r in assignment_job.read_batch_log(spark, log_table).collect()}
    assert log[3].status == "COMPLETED" and log[3].end_ts == dt.datetime(2024, 1, 2)
    assert log[4].status == "RUNNING"
    assert assignment_job.restart_interrupted_run(spark, tables_dir, target, log_table).count() == 0


def test_text_files_round_trip_all_line_ends(spark, scratch_dir):
    src = os.path.join(scratch_dir, "in")
    os.makedirs(src)
    values = ["alpha beta", "", "  padded  ", "\ttab", "last"]
    for name, end in (("lf.txt", "\n"), ("crlf.txt", "\r\n"), ("cr.txt", "\r")):
        with open(os.path.join(src, name), "w", encoding="utf-8", newline="") as f:
            f.write("".join(v + end for v in values))
    got = sorted(r.value for r in read_text_glob(spark, f"{src}/*.txt").collect())
    assert got == sorted(values * 3)
    out = os.path.join(scratch_dir, "out")
    lines = spark.createDataFrame([(v,) for v in values], "value string")
    write_text_lines(lines, out)
    write_text_lines(lines, out)  # a rerun replaces the files
    assert sorted(r.value for r in spark.read.text(out).collect()) == sorted(values)


def test_word_count_job_and_incremental_merge(spark, scratch_dir):
    src = os.path.join(scratch_dir, "corpus")
    os.makedirs(src)
    texts = {"a.txt": "one two two\nthree", "b.txt": "two three\n\nfour", "c.txt": "one"}
    for name, body in texts.items():
        with open(os.path.join(src, name), "w", encoding="utf-8") as f:
            f.write(body + "\n")
    lines = wordcount_job.word_count_job(spark, f"{src}/*.txt", os.path.join(scratch_dir, "wc"))
    assert sorted(r.line for r in lines.collect()) == sorted(
        ["one: 2", "two: 3", "three: 2", "four: 1"])
    all_lines = read_text_glob(spark, f"{src}/*.txt", with_file=True)
    first = all_lines.where(F.col("file_name").endswith("a.txt"))
    stored = f"words_{uuid.uuid4().hex}"
    wordcount_job.merge_word_counts(spark, first, stored)
    for _ in range(2):  # the second pass finds nothing new
        result = wordcount_job.merge_word_counts(spark, all_lines, stored)
    assert {r.word: r["count"] for r in result.collect()} == {
        "one": 2, "two": 3, "three": 2, "four": 1}


def test_latest_version_stream_survives_a_restart(spark, scratch_dir):
    src, state, ckpt = (os.path.join(scratch_dir, p) for p in ("src", "state", "ckpt"))
    day = dt.date(2024, 1, 1)
    def t(h):
        return dt.datetime(2023, 12, 1, h)
    early = [(1, 5, day, dt.datetime(9999, 12, 31), t(2)), (1, 5, day, dt.datetime(9999, 12, 31), t(2)),
             (1, 6, day, dt.datetime(2023, 12, 1), t(5))]
    late = [(1, 5, day, dt.datetime(2023, 12, 2), t(1)),   # older load arriving late
            (1, 6, day, dt.datetime(9999, 12, 31, 23, 59, 59), t(7)),
            (None, 7, day, dt.datetime(9999, 12, 31), t(3))]
    spark.createDataFrame(early, schemas.DEMAND_STREAM_SUPPLY).write.mode("append").parquet(src)
    latest_version.supply_latest_versions(spark, src, state, ckpt, 1)
    spark.createDataFrame(late, schemas.DEMAND_STREAM_SUPPLY).write.mode("append").parquet(src)
    got = {(r.team_member_id, r.is_current, r.last_updt_ts) for r in
           latest_version.supply_latest_versions(spark, src, state, ckpt, 1).collect()}
    assert got == {(5, True, t(2)), (6, True, t(7))}


def test_latest_versions_are_not_sorted_before_they_are_dealt_by_key(spark, scratch_dir):
    row = (1, 5, dt.date(2024, 1, 1), dt.datetime(9999, 12, 31), LOADED)
    tables.write_batch(spark.createDataFrame([row], schemas.DEMAND_STREAM_SUPPLY), scratch_dir, "progress", 0)
    latest = latest_version.read_latest_versions(spark, scratch_dir, schemas.DEMAND_STREAM_SUPPLY, latest_version.SUPPLY_KEY)
    assert latest.count() == 1
    plan = latest._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1
    assert "Sort" in plan.split("Exchange")[0] and "Sort" not in plan.split("Exchange")[1]


def test_word_count_stream_counts_each_line_once(spark, scratch_dir):
    src, out, ckpt = (os.path.join(scratch_dir, p) for p in ("src", "out", "ckpt"))
    rows = [(1, "f", 1, "a b a"), (2, "f", 2, "b c"), (3, "g", 1, "a")]
    for part in (rows[:2], rows[2:]):
        spark.createDataFrame(part, schemas.TEXT_LINES).write.mode("append").parquet(src)
        word_count.start_word_count_stream(spark, src, schemas.TEXT_LINES, out, ckpt,
                                           files_per_batch=1).awaitTermination()
    got = {r.word: r["count"] for r in word_count.read_word_counts(spark, out).collect()}
    assert got == {"a": 3, "b": 2, "c": 1}


def test_rerun_with_no_matches_empties_the_batch(spark, tables_dir, target):
    late = dt.datetime(2030, 6, 1)  # every supply row lies before this horizon
    rows = assignment_job.rerun_assignment_batch(spark, tables_dir, target, late, 84, 3)
    assert rows.count() == 0
    table = store.read_assignments(spark, target)
    assert table.where("batch_job_instance_log_id = 3").count() == 0
    assert table.where("batch_job_instance_log_id = 0").count() == 1


class Stopped(Exception):
    """Stands for a job that dies in the middle."""


@pytest.mark.parametrize("switched", [False, True])
@pytest.mark.parametrize("job", ["rerun", "merge", "dedup"])
def test_a_stopped_job_leaves_the_old_table_or_the_new_one(spark, tables_dir, target, monkeypatch,
                                                           job, switched):
    run = {"rerun": lambda: assignment_job.rerun_assignment_batch(spark, tables_dir, target, AS_OF, 84, 3),
           "merge": lambda: assignment_job.merge_assignments(spark, tables_dir, target, AS_OF, 84, 12, "m"),
           "dedup": lambda: assignment_job.close_duplicate_assignments(spark, target)}[job]
    twin = store.read_assignments(spark, target).where("ds_skill_group_assignment_id = 501").withColumn(
        "ds_skill_group_assignment_id", F.lit(600).cast("bigint"))
    store.append_assignments(twin, target)

    def table():
        return sorted(store.read_assignments(spark, target).collect(), key=str)

    before, switch = table(), store.versions.point_readers

    def stop(*args):
        if switched:
            switch(*args)
        raise Stopped

    with monkeypatch.context() as patch:
        patch.setattr(store.versions, "point_readers", stop)
        with pytest.raises(Stopped):
            run()
    after = table()
    run()
    if switched:
        assert after != before
        assert [r[2:7] for r in table()] == [r[2:7] for r in after]
    else:
        assert after == before and table() != before
    if job == "dedup":
        closed = [r.ds_skill_group_assignment_id for r in table() if r.effective_end_ts.year != 9999]
        assert closed == [600]


@pytest.mark.parametrize("switched", [False, True])
def test_a_stopped_word_count_merge_counts_nothing_twice(spark, monkeypatch, switched):
    lines = spark.createDataFrame([("a", "one two"), ("b", "two"), ("c", "")], "file_name string, value string")
    stored, switch = f"words_{uuid.uuid4().hex}", wordcount_job.versions.point_readers
    wordcount_job.merge_word_counts(spark, lines.where("file_name = 'a'"), stored)

    def stop(*args):
        if switched:
            switch(*args)
        raise Stopped

    with monkeypatch.context() as patch:
        patch.setattr(wordcount_job.versions, "point_readers", stop)
        with pytest.raises(Stopped):
            wordcount_job.merge_word_counts(spark, lines, stored)
    again = wordcount_job.merge_word_counts(spark, lines, stored)
    assert {r.word: r["count"] for r in again.collect()} == {"one": 1, "two": 2}


def test_replayed_batches_overwrite_only_their_own_rows(spark, scratch_dir):
    path = os.path.join(scratch_dir, "totals")
    batches = [[("a", 1), ("b", 1)], [("a", 3)], [("b", 2)]]
    for batch in (0, 1, 2, 1, 2):
        tables.write_batch(spark.createDataFrame(batches[batch], word_count.RESULT), path, "progress", batch)
    tables.write_batch(spark.createDataFrame([("c", 5)], word_count.RESULT), path, "another stream", 0)
    assert tables.read_batches(spark, path, word_count.RESULT).count() == 5
    assert {r.word: r["count"] for r in word_count.read_word_counts(spark, path).collect()} == {"a": 3, "b": 2, "c": 5}


@pytest.mark.parametrize("stops_after", [1, 2, 3])
def test_match_stream_stopped_in_mid_batch(spark, tables_dir, scratch_dir, monkeypatch, stops_after):
    folders = [os.path.join(scratch_dir, name) for name in ("supply", "skills", "state", "progress")]
    for name, folder in (("demand_stream_supply", folders[0]), ("demand_stream_supply_skill", folders[1])):
        spark.read.parquet(f"{tables_dir}/{name}.parquet").repartition(2).write.parquet(folder)
    reference = [spark.read.parquet(f"{tables_dir}/{name}.parquet") for name in ("skill_group_stream", "skill_group_mapping")]

    def run():
        matches.start_match_stream(spark, *reference, *folders, AS_OF, 84, files_per_batch=1).awaitTermination()

    written, write = [], matches.write_batch

    def stop(*args):
        write(*args)
        written.append(args)
        if len(written) == stops_after:
            raise Stopped

    with monkeypatch.context() as patch:
        patch.setattr(matches, "write_batch", stop)
        with pytest.raises(StreamingQueryException):
            run()
    run()
    want = assignment.run_skill_group_matches(spark, tables_dir, AS_OF, 84)
    assert keys(matches.read_matches(spark, folders[2])) == keys(want)
    assert matches.read_batches(spark, f"{folders[2]}/matches", matches.MATCH_SCHEMA).count() == want.count()


def test_rollback_restores_the_table_of_an_instant(spark, target):
    before = sorted(map(tuple, store.read_assignments(spark, target).collect()))
    since = dt.datetime(2024, 2, 1)
    row = (600, 7, dt.date(2024, 1, 1), 1, 1, 101, 10, since, dt.datetime(9999, 12, 31), "v", since, "v", since)
    again = (601, *row[1:])
    store.append_assignments(spark.createDataFrame([row, again], schemas.DS_SKILL_GROUP_ASSIGNMENT), target)
    closed = assignment_job.close_repeated_assignments(spark, target, since, "v").collect()
    assert {(r.ds_skill_group_assignment_id, r.effective_end_ts, r.last_updt_user_id) for r in closed} == {
        (600, since, "v"), (601, since, "v")}
    assert assignment_job.close_repeated_assignments(spark, target, since, "v").count() == 0
    for _ in range(2):
        rows = assignment_job.roll_back_assignments(spark, target, LOADED)
        assert sorted(map(tuple, rows.collect())) == before


@pytest.mark.parametrize("switches", [0, 1, 2])
def test_archiving_stopped_midway_loses_and_doubles_nothing(spark, target, monkeypatch, switches):
    archive, before = f"archive_{uuid.uuid4().hex}", keys(store.read_assignments(spark, target))
    switch, made = store.versions.point_readers, []

    def stop(*args):
        if len(made) == switches:
            raise Stopped
        made.append(switch(*args))

    with monkeypatch.context() as patch:
        patch.setattr(store.versions, "point_readers", stop)
        try:
            assignment_job.archive_assignments(spark, target, archive, AS_OF)
        except Stopped:
            assert switches < 2
    for as_of, archived in ((AS_OF, {502}), (AS_OF, {502}), (dt.datetime(2024, 1, 3), {500, 502})):
        rows = assignment_job.archive_assignments(spark, target, archive, as_of)
        assert keys(rows) == before
        assert {r.ds_skill_group_assignment_id for r in rows.where("archived").collect()} == archived
