"""Crew cover, one-to-one staffing and frequent skill sets, against brute force."""

from __future__ import annotations

import itertools
from collections import Counter
from datetime import timedelta
from random import Random

import pytest

from skillgrid import schemas
from skillgrid.plans import workforce_quality
from test_golden import AS_OF, D, LOADED, OPEN, PAST, golden_tables

DAY = AS_OF.date()
PAIRS = "skill_group_stream_id long, effective_dt date, team_member_id long"


@pytest.fixture(scope="module")
def tables(spark):
    return golden_tables(spark)


def crew_tables(spark, required, held):
    """Stream 1 requires `required`; each member of `held` is supplied to it on one day."""
    return (spark.createDataFrame([(1, 1, 1, PAST, OPEN)], schemas.SKILL_GROUP_STREAM),
            spark.createDataFrame([(1, c, PAST, OPEN) for c in required], schemas.SKILL_GROUP_MAPPING),
            spark.createDataFrame([(1, m, DAY, OPEN, LOADED) for m in held], schemas.DEMAND_STREAM_SUPPLY),
            spark.createDataFrame([(m, DAY, c, OPEN, LOADED) for m, codes in held.items() for c in codes],
                                  schemas.DEMAND_STREAM_SUPPLY_SKILL))


def assert_matching(rows):
    assert len({(link, day) for link, day, _ in rows}) == len({(m, day) for _, day, m in rows}) == len(rows)


def test_frequent_sets_equal_counted_subsets(spark, tables):
    held = {1: "ABC", 2: "AB", 3: "BC", 4: "ABC", 5: "D"}
    skills = spark.createDataFrame(
        [(m, DAY, c, OPEN, LOADED) for m, codes in held.items() for c in (*codes, None, "", codes[0])]
        + [(None, DAY, "A", OPEN, LOADED), (6, DAY, None, OPEN, LOADED)], schemas.DEMAND_STREAM_SUPPLY_SKILL)
    mapping = spark.createDataFrame([(1, "A", PAST, OPEN), (1, "B", PAST, OPEN)], schemas.SKILL_GROUP_MAPPING)
    counts = Counter(s for codes in held.values() for n in (2, 3) for s in itertools.combinations(codes, n))
    got = {tuple(r.skills): (r.member_days, r.already_required)
           for r in workforce_quality.frequent_skill_sets(mapping, skills, 40, AS_OF).collect()}
    assert got == {s: (n, s == ("A", "B")) for s, n in counts.items() if n >= 2}
