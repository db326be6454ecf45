"""Set-containment join against Python's subset test."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
import pytest

from skillgrid.operators.containment import set_containment_join

CODES = ["A", "B", "C", "D", "a", " A", "AB", "BA", "É", "É"]
code_sets = st.lists(st.lists(st.sampled_from(CODES), max_size=4), min_size=1, max_size=8)


def brute(needs, haves):
    return {(i, j) for i, n in enumerate(needs) for j, h in enumerate(haves)
            if n and set(n) <= set(h)}


def run(spark, needs, haves, **kw):
    n = spark.createDataFrame([(i, list(dict.fromkeys(c))) for i, c in enumerate(needs)],
                              "need_id int, need array<string>")
    h = spark.createDataFrame([(j, list(dict.fromkeys(c))) for j, c in enumerate(haves)],
                              "have_id int, have array<string>")
    out = set_containment_join(n, h, "need", "have", **kw)
    return {(r.need_id, r.have_id) for r in out.collect()}


@settings(max_examples=15, deadline=None)
@given(needs=code_sets, haves=code_sets)
def test_equals_subset_test(spark, needs, haves):
    want = brute(needs, haves)
    assert run(spark, needs, haves, strategy="broadcast") == want
    assert run(spark, needs, haves, strategy="shuffle") == want
    assert run(spark, needs, haves, distinct_sets=True) == want


@pytest.mark.parametrize("distinct_sets", [False, True])
def test_adding_a_held_code_never_removes_a_match(spark, distinct_sets):
    needs = [["A", "B"], ["C"], ["AB"], []]
    haves = [["A"], ["B", "A"], ["AB", "C"], ["BA"]]
    before = run(spark, needs, haves, distinct_sets=distinct_sets)
    after = run(spark, needs, [h + ["B"] for h in haves], distinct_sets=distinct_sets)
    assert before <= after
    assert (0, 0) in after and (0, 0) not in before


def test_scope_columns_must_agree(spark):
    n = spark.createDataFrame([(1, 7, ["A"])], "need_id int, scope int, need array<string>")
    h = spark.createDataFrame([(1, 7, ["A"]), (2, 8, ["A"])],
                              "have_id int, scope int, have array<string>")
    got = {(r.need_id, r.have_id) for r in
           set_containment_join(n, h, "need", "have", on=["scope"]).collect()}
    assert got == {(1, 1)}


def test_plan_has_no_nested_loop_or_python(spark):
    n = spark.createDataFrame([(1, ["A"])], "need_id int, need array<string>")
    h = spark.createDataFrame([(1, ["A", "B"])], "have_id int, have array<string>")
    plan = set_containment_join(n, h, "need", "have")._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "Cartesian" not in plan
    assert "Python" not in plan
