"""The alert stream against plain Python over made-up rows that arrive in any order."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest
from pyspark.errors import StreamingQueryException

from skillgrid import schemas
from skillgrid.streaming import uncovered_alerts
from test_golden import AS_OF, OPEN, PAST

DAYS = [AS_OF.date() + dt.timedelta(days=i) for i in range(3)]
REQUIRED = {10: {"A"}, 20: {"A", "B"}, 30: {"B", "C", "D"}}
LINKS = [(100 * stream + group, stream, group, PAST, OPEN) for stream in (1, 2) for group in REQUIRED]


def plain_alerts(supply, skills, hours):
    now = max(row[-1] for row in supply + skills)
    for link, stream, group, _, _ in LINKS:
        for day in DAYS:
            loads = [row for row in supply if row[0] == stream and row[2] == day and row[1] is not None and row[3] == OPEN]
            if not loads:
                continue
            supplied = min(row[-1] for row in loads)
            alert = supplied + dt.timedelta(hours=hours)
            held = [{code for m, d, code, end, loaded in skills
                     if (m, d, end) == (row[1], day, OPEN) and loaded <= alert} for row in loads if row[-1] <= alert]
            if alert <= now and not any(REQUIRED[group] <= codes for codes in held):
                yield link, day, stream, group, supplied, alert


@pytest.mark.parametrize("stops_after", [1, 2, 3, None])
def test_alerts_after_a_stop_equal_a_plain_search(spark, scratch_dir, monkeypatch, stops_after):
    rng = random.Random(stops_after)

    def loaded():
        return PAST + dt.timedelta(hours=rng.randint(0, 60))

    def end():
        return rng.choice([OPEN, OPEN, OPEN, PAST])

    supply = [(rng.randint(1, 2), rng.choice([1, 2, 3, 4, None]), rng.choice(DAYS), end(), loaded()) for _ in range(14)]
    skills = [(rng.randint(1, 4), rng.choice(DAYS), rng.choice(["A", "B", "C", "D", None]), end(), loaded())
              for _ in range(70)]
    folders = [os.path.join(scratch_dir, name) for name in ("supply", "skills", "state", "progress")]
    for rows, schema, folder in ((supply, schemas.DEMAND_STREAM_SUPPLY, folders[0]),
                                 (skills, schemas.DEMAND_STREAM_SUPPLY_SKILL, folders[1])):
        spark.createDataFrame(rows + rows[:5], schema).repartition(2).write.parquet(folder)
    reference = (spark.createDataFrame(LINKS, schemas.SKILL_GROUP_STREAM),
                 spark.createDataFrame([(g, code, PAST, OPEN) for g, codes in REQUIRED.items() for code in codes],
                                       schemas.SKILL_GROUP_MAPPING))

    def run():
        uncovered_alerts.start_alert_stream(spark, *reference, *folders, AS_OF, 3, files_per_batch=1).awaitTermination()

    if stops_after:
        written, write = [], uncovered_alerts.write_batch

        def stop(*args):
            write(*args)
            written.append(args)
            if len(written) == stops_after:
                raise RuntimeError("stopped by the test")

        with monkeypatch.context() as patch:
            patch.setattr(uncovered_alerts, "write_batch", stop)
            with pytest.raises(StreamingQueryException):
                run()
    run()
    for hours in (5, 24):
        got = [tuple(row) for row in uncovered_alerts.read_alerts(spark, *reference, folders[2], hours, AS_OF).collect()]
        want = list(plain_alerts(supply, skills, hours))
        assert sorted(got) == sorted(want) and want


def test_rows_of_earlier_batches_are_kept_as_one_per_member_day(spark, scratch_dir):
    folders = [os.path.join(scratch_dir, name) for name in ("supply", "skills", "state", "progress")]
    # Made up for the test: two members with three codes each, loaded in two batches.
    supply = [(1, member, DAYS[0], OPEN, PAST) for member in (1, 2)]
    skills = [(member, DAYS[0], code, OPEN, PAST) for member in (1, 2) for code in "ABC"]
    reference = (spark.createDataFrame(LINKS, schemas.SKILL_GROUP_STREAM),
                 spark.createDataFrame([(10, "A", PAST, OPEN)], schemas.SKILL_GROUP_MAPPING))
    for _ in range(2):
        spark.createDataFrame(supply, schemas.DEMAND_STREAM_SUPPLY).coalesce(1).write.mode("append").parquet(folders[0])
        spark.createDataFrame(skills, schemas.DEMAND_STREAM_SUPPLY_SKILL).coalesce(1).write.mode("append").parquet(folders[1])
        uncovered_alerts.start_alert_stream(spark, *reference, *folders, AS_OF, 3).awaitTermination()
    received = spark.read.parquet(f"{folders[2]}/received")
    assert sorted(row["count"] for row in received.groupBy("micro_batch").count().collect()) == [2, 2]
    assert {len(row.learned) for row in received.collect()} == {3}
