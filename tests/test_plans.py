"""Physical-plan properties of the main queries."""

from __future__ import annotations

import pytest

from skillgrid.plans import assignment, table_operators, wordcount


def executed_plan(df) -> str:
    """The formatted physical plan (full pushed-filter lists, not truncated)."""
    jvm = df.sparkSession.sparkContext._jvm
    mode = jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return df._jdf.queryExecution().explainString(mode)


@pytest.mark.parametrize("scope", ["global", "stream"])
def test_matches_plan(spark, sf001, scope):
    plan = executed_plan(assignment.run_skill_group_matches(spark, sf001, scope=scope))
    assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan
    assert "EvalPython" not in plan  # no Python in the plan
    sentinel = "GreaterThanOrEqual(effective_end_ts,9999-12-31T00:00)"
    assert plan.count(sentinel) >= 2  # pushed into both the supply and the skill scan
    assert "GreaterThanOrEqual(effective_dt,2024-01-01)" in plan
    assert "last_updt_ts" not in plan  # column pruned from both scans


def test_containment_plan_has_no_unpartitioned_window(spark, sf001):
    plan = executed_plan(table_operators.run_set_containment_join(spark, sf001))
    assert "Window [" not in plan or "partitionSpec=[]" not in plan
    assert "SinglePartition" not in plan


def test_word_count_stays_in_the_jvm(spark, sf001):
    plan = executed_plan(wordcount.run_word_count(spark, sf001))
    assert "EvalPython" not in plan
    assert "partial_count" in plan  # map-side combine before the shuffle
