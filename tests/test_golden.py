"""Hand-written rows covering interval ends, horizon ends, the sentinel's time
of day, repeated rows, NULLs, anagram codes and both match scopes."""

from __future__ import annotations

import datetime as dt

import pytest

from skillgrid import schemas
from skillgrid.plans import assignment

PAST = dt.datetime(2023, 1, 1)
CLOSED = dt.datetime(2023, 12, 31)
OPEN = dt.datetime(9999, 12, 31)
OPEN_LATE = dt.datetime(9999, 12, 31, 23, 59, 59)
AS_OF = dt.datetime(2024, 1, 1, 12, 0, 0)
D = dt.date

LINKS = [
    (101, 1, 10, PAST, OPEN), (102, 1, 20, PAST, AS_OF), (103, 2, 20, AS_OF, OPEN),
    (104, 3, 20, PAST, CLOSED), (105, 1, 30, PAST, OPEN), (106, 2, 40, PAST, OPEN),
    (107, 1, 50, PAST, OPEN), (108, None, 20, PAST, OPEN), (109, 1, 20, PAST, None),
]
MAPPING = [
    (10, "FIBER", PAST, OPEN), (10, "COPPER", PAST, OPEN), (10, "POLE", PAST, CLOSED),
    (20, "TV", PAST, OPEN), (30, "POLE", PAST, CLOSED), (40, "TV", PAST, OPEN),
    (40, "TV", PAST, OPEN), (50, None, PAST, OPEN),
]
SUPPLY = [
    (1, 1, D(2023, 12, 31), OPEN), (1, 1, D(2024, 1, 1), OPEN), (1, 2, D(2024, 1, 1), OPEN),
    (1, 3, D(2024, 1, 1), OPEN), (2, 4, D(2024, 3, 24), OPEN_LATE), (2, 4, D(2024, 3, 25), OPEN),
    (3, 5, D(2024, 1, 1), OPEN), (1, 6, D(2024, 1, 1), dt.datetime(2030, 1, 1)),
    (1, 7, D(2024, 1, 2), OPEN), (1, 7, D(2024, 1, 2), OPEN), (2, 7, D(2024, 1, 2), OPEN),
    (1, 8, D(2024, 1, 1), OPEN), (1, 9, D(2024, 1, 1), OPEN),
]
SKILLS = [
    (1, D(2023, 12, 31), "TV", OPEN), (1, D(2024, 1, 1), "TV", OPEN),
    (1, D(2024, 1, 1), "FIBER", OPEN), (1, D(2024, 1, 1), "COPPER", OPEN),
    (2, D(2024, 1, 1), "COPPER", OPEN), (2, D(2024, 1, 1), "FIBER", CLOSED),
    (3, D(2024, 1, 1), "VT", OPEN), (4, D(2024, 3, 24), "TV", OPEN),
    (4, D(2024, 3, 25), "TV", OPEN), (5, D(2024, 1, 1), "TV", OPEN),
    (6, D(2024, 1, 1), "TV", OPEN), (7, D(2024, 1, 2), "TV", OPEN),
    (7, D(2024, 1, 2), None, OPEN), (8, D(2024, 1, 1), None, OPEN),
]
LOADED = dt.datetime(2023, 12, 1)

GLOBAL = {
    (D(2024, 1, 1), 1, 1, 101, 10), (D(2024, 1, 1), 1, 1, 102, 20),
    (D(2024, 1, 1), 1, 2, 103, 20), (D(2024, 1, 1), 1, 2, 106, 40),
    (D(2024, 1, 2), 7, 1, 102, 20), (D(2024, 1, 2), 7, 2, 103, 20),
    (D(2024, 1, 2), 7, 2, 106, 40), (D(2024, 3, 24), 4, 1, 102, 20),
    (D(2024, 3, 24), 4, 2, 103, 20), (D(2024, 3, 24), 4, 2, 106, 40),
}
STREAM_ONLY_OUT = {(D(2024, 1, 1), 1, 2, 103, 20), (D(2024, 1, 1), 1, 2, 106, 40),
                   (D(2024, 3, 24), 4, 1, 102, 20)}


def golden_tables(spark):
    links = spark.createDataFrame(LINKS, schemas.SKILL_GROUP_STREAM)
    mapping = spark.createDataFrame(MAPPING, schemas.SKILL_GROUP_MAPPING)
    supply = spark.createDataFrame([(*r, LOADED) for r in SUPPLY], schemas.DEMAND_STREAM_SUPPLY)
    skills = spark.createDataFrame([(r[0], r[1], r[2], r[3], LOADED) for r in SKILLS],
                                   schemas.DEMAND_STREAM_SUPPLY_SKILL)
    return links, mapping, supply, skills


@pytest.fixture(scope="module")
def tables(spark):
    return golden_tables(spark)


def rows(df):
    return {tuple(r) for r in df.collect()}


def test_active_streams_and_calendar(tables):
    links = tables[0]
    assert rows(assignment.active_demand_streams(links, AS_OF)) == {(1,), (2,)}
    assert assignment.demand_stream_calendar(links, AS_OF, 84).count() == 168


def test_requirements(tables):
    links, mapping, _, _ = tables
    got = {r.skill_group_stream_id: r.skills
           for r in assignment.skill_group_requirements(links, mapping, AS_OF).collect()}
    assert got == {101: "COPPER|FIBER", 102: "TV", 103: "TV", 106: "TV|TV", 107: None}


def test_profiles(tables):
    links, _, supply, skills = tables
    got = {(r.demand_stream_id, r.team_member_id, r.effective_dt): r.skills
           for r in assignment.member_skill_profiles(links, supply, skills, AS_OF, 84).collect()}
    assert len(got) == 7
    assert got[(1, 7, D(2024, 1, 2))] == "TV|TV"
    assert got[(2, 7, D(2024, 1, 2))] == "TV"
    assert got[(1, 8, D(2024, 1, 1))] is None
    assert got[(1, 1, D(2024, 1, 1))] == "COPPER|FIBER|TV"


@pytest.mark.parametrize("strategy", ["broadcast", "shuffle"])
def test_matches_both_scopes(tables, strategy):
    links, mapping, supply, skills = tables
    glob = assignment.skill_group_matches(links, mapping, supply, skills, AS_OF, 84,
                                          scope="global", strategy=strategy)
    stream = assignment.skill_group_matches(links, mapping, supply, skills, AS_OF, 84,
                                            scope="stream", strategy=strategy)
    assert rows(glob) == GLOBAL
    assert rows(stream) == GLOBAL - STREAM_ONLY_OUT
    assert glob.count() == len(GLOBAL)


def test_coverage_counts_are_consistent(tables):
    links, mapping, supply, skills = tables
    cov = assignment.link_day_coverage(links, mapping, supply, skills, AS_OF, 84).collect()
    assert len(cov) == 4 * 84  # links 101, 102, 103 and 106 over the horizon
    by_key = {(r.skill_group_stream_id, r.effective_dt): r for r in cov}
    assert by_key[(103, D(2024, 1, 1))].qualified_global == 1
    assert by_key[(103, D(2024, 1, 1))].qualified_stream == 0
    assert all(r.qualified_stream <= r.qualified_global for r in cov)


def test_daily_validity_drops_expired_link(tables):
    links, mapping, supply, skills = tables
    daily = rows(assignment.skill_group_matches_daily_validity(
        links, mapping, supply, skills, AS_OF, 84))
    # link 102 ends at the run instant, so only the first day still counts it
    assert (D(2024, 1, 2), 7, 1, 102, 20) not in daily
    assert (D(2024, 1, 1), 1, 1, 102, 20) in daily


def test_zero_day_horizon_is_rejected(tables):
    with pytest.raises(ValueError):
        assignment.demand_stream_calendar(tables[0], AS_OF, 0)
