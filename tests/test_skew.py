"""One member-day holding a third of all skill rows, and one stream most supply.

Rows are made up for the test.  Results must equal a Python computation over
the same rows; the plans keep per-key work bounded by distinct values.
"""

from __future__ import annotations

import datetime as dt
import random
import re
from collections import Counter, defaultdict

import pytest

from skillgrid import schemas
from skillgrid.operators.aggregates import ordered_string_agg
from skillgrid.plans import assignment, assignment_history

OPEN = dt.datetime(9999, 12, 31)
LOADED = dt.datetime(2023, 12, 1)
AS_OF = dt.datetime(2024, 1, 1, 12)
DAY0 = dt.date(2024, 1, 1)
CODES = ["A", "B", "C", "D", "E", "F"]


@pytest.fixture(scope="module")
def skewed(spark):
    rng = random.Random(7)
    skills = []
    for member in range(2, 400):
        for day in range(3):
            for code in rng.sample(CODES, rng.randint(1, 4)):
                skills.append((member, DAY0 + dt.timedelta(days=day), code, OPEN, LOADED))
    hot = [(1, DAY0, rng.choice(CODES[:3]), OPEN, LOADED) for _ in range(len(skills) // 2)]
    skills += hot
    supply = [(10 if m % 10 else 11, m, DAY0 + dt.timedelta(days=d), OPEN, LOADED)
              for m in range(1, 400) for d in range(3)]
    links = [(100 + g, 10 + g % 2, g, dt.datetime(2023, 1, 1), OPEN) for g in range(6)]
    mapping = [(g, c, dt.datetime(2023, 1, 1), OPEN)
               for g, need in enumerate([["A"], ["A", "B"], ["B", "C"], ["D"], ["A", "E", "F"],
                                         ["C", "A", "B"]]) for c in need]
    frames = (spark.createDataFrame(links, schemas.SKILL_GROUP_STREAM),
              spark.createDataFrame(mapping, schemas.SKILL_GROUP_MAPPING),
              spark.createDataFrame(supply, schemas.DEMAND_STREAM_SUPPLY),
              spark.createDataFrame(skills, schemas.DEMAND_STREAM_SUPPLY_SKILL).repartition(8))
    return frames, (links, mapping, supply, skills)


def test_packed_string_of_a_hot_key(spark, skewed):
    (_, _, _, skills_df), (_, _, _, skills) = skewed
    got = {(r.team_member_id, r.effective_dt): r.skills for r in
           ordered_string_agg(skills_df, ["team_member_id", "effective_dt"], "skill_cd").collect()}
    want = defaultdict(list)
    for m, d, c, _, _ in skills:
        want[(m, d)].append(c)
    assert got == {k: "|".join(sorted(v)) for k, v in want.items()}


@pytest.mark.parametrize("strategy", ["broadcast", "shuffle"])
@pytest.mark.parametrize("scope", ["global", "stream"])
def test_matches_with_a_hot_member_day(spark, skewed, scope, strategy):
    frames, (links, mapping, supply, skills) = skewed
    got = Counter(tuple(r) for r in assignment.skill_group_matches(
        *frames, AS_OF, 84, scope=scope, strategy=strategy).collect())
    held = defaultdict(set)
    for m, d, c, _, _ in skills:
        held[(m, d)].add(c)
    streams = defaultdict(set)
    for s, m, d, _, _ in supply:
        streams[(m, d)].add(s)
    need = defaultdict(set)
    for g, c, _, _ in mapping:
        need[g].add(c)
    want = Counter()
    for (m, d), codes in held.items():
        for link, s, g, _, _ in links:
            if need[g] <= codes and (scope == "global" or s in streams[(m, d)]):
                want[(d, m, s, link, g)] += 1
    assert got == want


def _shuffled_by(rows) -> str:
    """The keys of all shuffles of a plan."""
    return " ".join(re.findall(r"hashpartitioning\(([^)]*)\)", rows._jdf.queryExecution().executedPlan().toString()))


def test_matches_are_numbered_without_a_shuffle_by_match(spark, skewed):
    frames, _ = skewed
    numbered = assignment.numbered_matches(*frames, AS_OF, 84, 5)
    rows = numbered.collect()
    matches = assignment.skill_group_matches(*frames, AS_OF, 84).collect()
    assert sorted(r.id for r in rows) == list(range(5, 5 + len(matches)))
    assert Counter(tuple(r)[1:] for r in rows) == Counter(map(tuple, matches))
    assert {tuple(r) for r in assignment.numbered_matches(*(f.repartition(3) for f in frames), AS_OF, 84, 5).collect()} \
        == {tuple(r) for r in rows}
    assert "_bucket" in _shuffled_by(numbered) and "skill_group_stream_id" not in _shuffled_by(numbered)


def test_drift_counts_matches_without_a_shuffle_by_match(spark, skewed):
    frames, (links, *_) = skewed
    matches = assignment.skill_group_matches(*frames, AS_OF, 84).collect()
    dropped = (DAY0, 9999, *matches[0][2:])
    # The latest run has every other match, one of them twice, and one assignment of an unknown member.
    written = [*map(tuple, matches[::2]), tuple(matches[0]), dropped]
    stored = spark.createDataFrame([(i, 7, *row, LOADED, OPEN, "u", LOADED, "u", LOADED) for i, row in enumerate(written)],
                                   schemas.DS_SKILL_GROUP_ASSIGNMENT)
    log = spark.createDataFrame([(7, "skill_group_assignment", AS_OF, LOADED, None, "RUNNING", "u")],
                                schemas.BATCH_JOB_INSTANCE_LOG)
    drift = assignment_history.assignment_drift(stored, log, *frames, AS_OF, 84)
    kept, added = (Counter(m.effective_dt for m in part) for part in (matches[::2], matches[1::2]))
    assert {tuple(r) for r in drift.collect()} == {(d, kept[d], int(d == DAY0), added[d]) for d in kept | added}
    assert "skill_group_stream_id" not in _shuffled_by(drift)


def test_coverage_joins_sets_by_digest_and_counts_linked_streams_only(spark, skewed):
    frames, _ = skewed
    coverage = assignment.link_day_coverage(*frames, AS_OF, 84, strategy="shuffle")
    plan = coverage._jdf.queryExecution().executedPlan().toString()
    assert "_linked" in plan and "SortMergeJoin [held" not in plan
    counts = {}
    for scope in ("global", "stream"):
        for m in assignment.skill_group_matches(*frames, AS_OF, 84, scope=scope).collect():
            counts.setdefault((m.skill_group_stream_id, m.effective_dt), Counter())[scope] += 1
    got = {(r.skill_group_stream_id, r.effective_dt): r for r in coverage.collect()}
    assert len(got) == 6 * 84
    for key, row in got.items():
        n = counts.get(key, Counter())
        assert (row.qualified_global, row.qualified_stream) == (n["global"], n["stream"])
