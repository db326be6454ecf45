"""Surrogate keys, audit columns and validity windows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from skillgrid.functions import temporal
from skillgrid.operators.audit import audit_stamp, number_stored_rows, surrogate_key
from skillgrid.session import materialize


def test_surrogate_key_is_dense_and_independent_of_partitioning(spark):
    rows = spark.range(0, 5000).select((F.col("id") * 7 % 5003).alias("k"),
                                       (F.col("id") % 3).alias("j"))
    a = {(r.k, r.j): r.sid for r in surrogate_key(rows, ["k", "j"], 11, "sid", 64).collect()}
    b = {(r.k, r.j): r.sid for r in
         surrogate_key(rows.repartition(17), ["k", "j"], 11, "sid", 64).collect()}
    assert a == b
    assert sorted(a.values()) == list(range(11, 11 + 5000))


def test_rows_that_take_several_ids(spark):
    rows = spark.range(0, 3000).select((F.col("id") * 7 % 3001).alias("k"), (F.col("id") % 4 + 1).alias("n"))
    first = {r.k: (r.sid, r.n) for r in surrogate_key(rows, ["k"], 11, "sid", 64, copies="n").collect()}
    again = surrogate_key(rows.repartition(17), ["k"], 11, "sid", 64, copies="n")
    assert first == {r.k: (r.sid, r.n) for r in again.collect()}
    taken = sorted(sid + i for sid, n in first.values() for i in range(n))
    assert taken == list(range(11, 11 + sum(n for _, n in first.values())))


def test_stored_rows_are_numbered_where_they_are_read(spark):
    stored = materialize(spark.range(0, 1000, 1, 5))
    # With files too large for a broadcast by size.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        numbered = number_stored_rows(stored, 11, "sid")
        assert "SortMergeJoin" not in numbered._jdf.queryExecution().executedPlan().toString()
        assert sorted(row.sid for row in numbered.collect()) == list(range(11, 1011))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_audit_stamp_uses_one_run_instant(spark):
    rows = spark.range(3).withColumnRenamed("id", "x")
    got = audit_stamp(rows, 7, "someone", "2024-02-03 04:05:06").collect()
    assert {r.batch_job_instance_log_id for r in got} == {7}
    assert {r.create_ts for r in got} == {dt.datetime(2024, 2, 3, 4, 5, 6)}
    assert {r.effective_end_ts for r in got} == {dt.datetime(9999, 12, 31)}
    assert {r.last_updt_user_id for r in got} == {"someone"}


def test_valid_at_is_inclusive_and_null_bounds_fail(spark):
    t = dt.datetime(2024, 1, 1, 12)
    rows = spark.createDataFrame(
        [(1, t, t), (2, None, t), (3, t, None), (4, t + dt.timedelta(seconds=1), None),
         (5, dt.datetime(2020, 1, 1), dt.datetime(9999, 12, 31, 23, 59, 59))],
        "id int, effective_start_ts timestamp_ntz, effective_end_ts timestamp_ntz")
    assert {r.id for r in rows.where(temporal.valid_at(t)).collect()} == {1, 5}


def test_current_version_accepts_any_time_on_the_sentinel_day(spark):
    rows = spark.createDataFrame(
        [(1, dt.datetime(9999, 12, 31)), (2, dt.datetime(9999, 12, 31, 23, 59, 59, 999999)),
         (3, dt.datetime(9999, 12, 30, 23, 59, 59)), (4, dt.datetime(2030, 1, 1)), (5, None)],
        "id int, effective_end_ts timestamp_ntz")
    assert {r.id for r in rows.where(temporal.is_current()).collect()} == {1, 2}


def test_days_valid_in_horizon_matches_a_day_by_day_test(spark):
    as_of = dt.datetime(2024, 1, 1, 12)
    cases = [
        (dt.datetime(2024, 1, 3, 12), dt.datetime(2024, 1, 5, 11, 59)),
        (dt.datetime(2024, 1, 3, 12, 0, 1), dt.datetime(2024, 1, 5, 12)),
        (dt.datetime(2023, 1, 1), dt.datetime(9999, 12, 31)),
        (dt.datetime(2024, 3, 20), dt.datetime(2024, 4, 30)),
        (None, dt.datetime(2024, 1, 9)), (dt.datetime(2023, 1, 1), None),
        (dt.datetime(2024, 2, 1), dt.datetime(2024, 1, 1)),
    ]
    rows = spark.createDataFrame(cases, "effective_start_ts timestamp_ntz, effective_end_ts timestamp_ntz")
    got = [r.d for r in rows.select(
        temporal.days_valid_in_horizon(as_of, 84).alias("d")).collect()]
    for (start, end), days in zip(cases, got):
        want = []
        for i in range(84):
            d = as_of.date() + dt.timedelta(days=i)
            t = dt.datetime.combine(d, as_of.time())
            if start is not None and end is not None and start <= t <= end:
                want.append(d)
        assert days == want
