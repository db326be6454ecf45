"""Likeness joins and delay quantiles against plain Python over small made-up rows."""

from __future__ import annotations

import random
from bisect import bisect_left, bisect_right
from collections import defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from skillgrid import schemas
from skillgrid.plans import similarity, workforce_quality
from skillgrid.sources.tables import read_table


@pytest.mark.parametrize("least", [0.3, 0.6, 0.75, 1.0])
def test_similar_sets_equal_all_pairs(spark, least):
    rng = random.Random(2)
    sets = {tuple(sorted(rng.sample("abcdefghij", rng.randint(1, 8)))) for _ in range(150)}
    table = spark.createDataFrame([(list(s),) for s in sets], "skills array<string>")
    want = {(a, b) for a, b in combinations(sorted(sets), 2) if len({*a} & {*b}) / len({*a} | {*b}) >= least}
    rows = similarity.similar_sets(table, least).collect()
    assert len(rows) == len(want) and {(tuple(r.set_a), tuple(r.set_b)) for r in rows} == want


def test_sets_of_more_codes_than_the_bitmaps_have_places(spark):
    rng = random.Random(3)
    codes = [f"C{i}" for i in range(3 * 64 * similarity.BITMAPS)]
    sets = {tuple(sorted(rng.sample(codes, rng.randint(5, 60)))) for _ in range(60)}
    sets |= {tuple(sorted({*s[rng.randint(1, 3):], *rng.sample(codes, 2)})) for s in sets}
    table = spark.createDataFrame([(list(s),) for s in sets], "skills array<string>")
    bits = {tuple(r[0]): r[1:] for r in table.select("skills", *similarity.code_bitmaps("skills")).collect()}
    for a, b in combinations(sorted(sets), 2):
        assert sum(((x ^ y) % 2**64).bit_count() for x, y in zip(bits[a], bits[b])) <= len({*a} ^ {*b})
    want = {(a, b) for a, b in combinations(sorted(sets), 2) if len({*a} & {*b}) / len({*a} | {*b}) >= 0.6}
    rows = similarity.similar_sets(table, 0.6).collect()
    assert want and len(rows) == len(want) and {(tuple(r.set_a), tuple(r.set_b)) for r in rows} == want


def test_typing_errors(spark):
    codes = ["AB", "BA", "ABC", "ACB", "AXC", "B", "é1", "e1", "CAB", "", None, "AB"]
    empty = spark.createDataFrame([], schemas.DEMAND_STREAM_SUPPLY_SKILL)
    mapping = spark.createDataFrame([(c,) for c in codes], "skill_type_cd string")
    got = {(r.code_a, r.code_b): (r.rows_a, r.rows_b) for r in similarity.skill_code_typos(mapping, empty).collect()}
    assert got == {("AB", "ABC"): (2, 1), ("AB", "ACB"): (2, 1), ("AB", "B"): (2, 1), ("AB", "BA"): (2, 1),
                   ("AB", "CAB"): (2, 1), ("ABC", "ACB"): (1, 1), ("ABC", "AXC"): (1, 1), ("ACB", "CAB"): (1, 1),
                   ("B", "BA"): (1, 1), ("e1", "é1"): (1, 1)}


def test_delay_quantiles_stay_within_one_percent(spark, sf001):
    supply = read_table(spark, sf001, "demand_stream_supply")
    delays = defaultdict(list)
    for row in supply.where(F.col("effective_dt").isNotNull()).collect():
        midnight = row.last_updt_ts.replace(hour=0, minute=0, second=0, microsecond=0)
        delay = (midnight.date() - row.effective_dt).days * 86400 + (row.last_updt_ts - midnight).seconds
        delays[row.demand_stream_id, "day", row.effective_dt].append(delay)
        delays[row.demand_stream_id, "month", row.effective_dt.replace(day=1)].append(delay)
    rows = workforce_quality.load_delay_quantiles(supply).collect()
    assert len(rows) == len(delays)
    for row in rows:
        found = sorted(delays[row.demand_stream_id, row.grain, row.period_start])
        assert row.row_count == len(found) and row.max_delay_s == found[-1]
        for p, value in ((0.5, row.p50_delay_s), (0.99, row.p99_delay_s)):
            assert bisect_right(found, value) >= (p - 0.01) * len(found)
            assert bisect_left(found, value) <= (p + 0.01) * len(found)
