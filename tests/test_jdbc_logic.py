"""Keyed database reads: key bounds, repeats and NULL keys.

No database is started: the range scan is replaced by rows built here, so the
test covers what the reader does around the scan.
"""

from __future__ import annotations

import datetime as dt

from skillgrid.sources import jdbc

D = dt.date


def test_keyed_read_bounds_scan_and_joins_every_key(spark, monkeypatch):
    table = spark.createDataFrame(
        [(1, 10, D(2024, 1, 1)), (1, 10, D(2024, 1, 1)), (1, 11, D(2024, 1, 2)),
         (2, 12, D(2024, 1, 1)), (None, 13, D(2024, 1, 1)), (1, 14, D(2023, 12, 1))],
        "demand_stream_id bigint, team_member_id bigint, effective_dt date")
    seen = {}

    def fake_scan(spark_, url, name, column=None, lo=None, hi=None, parts=8, props=None,
                  fetch=10_000):
        seen.update(column=column, lo=lo, hi=hi)
        return table

    monkeypatch.setattr(jdbc, "table_scan", fake_scan)
    keys = spark.createDataFrame(
        [(1, D(2024, 1, 1)), (1, D(2024, 1, 2)), (3, D(2024, 1, 2)), (None, D(2024, 1, 1))],
        "demand_stream_id bigint, effective_dt date")
    rows = jdbc.keyed_read(spark, keys, "jdbc:none", "demand_stream_supply",
                           ["demand_stream_id", "effective_dt"], "effective_dt")
    got = sorted((r.demand_stream_id, r.team_member_id, r.effective_dt) for r in rows.collect())
    assert got == [(1, 10, D(2024, 1, 1)), (1, 10, D(2024, 1, 1)), (1, 11, D(2024, 1, 2))]
    assert seen == {"column": "effective_dt", "lo": D(2024, 1, 1), "hi": D(2024, 1, 2)}
