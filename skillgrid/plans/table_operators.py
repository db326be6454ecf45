"""Single-operator queries over the workforce tables.

Each ``run_*`` function reads a tables folder and applies one building block
with its default parameters, so every operator can be run, inspected with
``explain`` and checked on its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skillgrid.functions import temporal
from skillgrid.operators import aggregates, audit, expand, filters, joins, text
from skillgrid.operators.containment import set_containment_join
from skillgrid.plans import assignment
from skillgrid.sources.tables import Tables

AS_OF = temporal.DEFAULT_AS_OF
DAYS = temporal.DEFAULT_DAYS


def run_valid_at_filter(spark: SparkSession, tables_dir: str, as_of: str = AS_OF) -> DataFrame:
    return filters.valid_at_filter(Tables(spark, tables_dir).skill_group_stream, as_of)


def run_current_version_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    return filters.current_version_filter(Tables(spark, tables_dir).demand_stream_supply_skill)


def run_date_horizon_expand(spark: SparkSession, tables_dir: str, as_of: str = AS_OF,
                            days: int = DAYS) -> DataFrame:
    links = filters.valid_at_filter(Tables(spark, tables_dir).skill_group_stream, as_of)
    return expand.date_horizon_expand(
        links.select("skill_group_stream_id", "demand_stream_id", "skill_group_id"), as_of, days)


def run_key_filter(spark: SparkSession, tables_dir: str, stream: int = 410001,
                   date: str = "2024-01-15") -> DataFrame:
    return filters.key_filter(Tables(spark, tables_dir).demand_stream_supply,
                              {"demand_stream_id": int(stream), "effective_dt": date})


def run_distinct_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return aggregates.distinct_keys(Tables(spark, tables_dir).demand_stream_supply,
                                    ["demand_stream_id", "team_member_id"])


def run_count_per_element(spark: SparkSession, tables_dir: str) -> DataFrame:
    return aggregates.count_per_element(Tables(spark, tables_dir).demand_stream_supply_skill,
                                        "skill_cd")


def run_ordered_string_agg(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = (filters.current_version_filter(Tables(spark, tables_dir).demand_stream_supply_skill)
            .where(F.col("team_member_id").isNotNull() & F.col("effective_dt").isNotNull()))
    return aggregates.ordered_string_agg(rows, ["team_member_id", "effective_dt"], "skill_cd")


def run_composite_key_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return joins.composite_key_join(t.demand_stream_supply, t.demand_stream_supply_skill)


def run_aggregated_subquery_join(spark: SparkSession, tables_dir: str,
                                 as_of: str = AS_OF) -> DataFrame:
    t = Tables(spark, tables_dir)
    valid = filters.valid_at_filter(t.skill_group_mapping, as_of)
    packed = aggregates.ordered_string_agg(valid, ["skill_group_id"], "skill_type_cd")
    links = t.skill_group_stream.select("skill_group_stream_id", "demand_stream_id",
                                        "skill_group_id")
    return joins.aggregated_subquery_join(links, packed).select(
        "skill_group_stream_id", "demand_stream_id", "skill_group_id", "skills")


def run_broadcast_theta_join(spark: SparkSession, tables_dir: str, as_of: str = AS_OF,
                             days: int = DAYS) -> DataFrame:
    t = Tables(spark, tables_dir)
    req = assignment.skill_group_requirements(t.skill_group_stream, t.skill_group_mapping, as_of)
    prof = assignment.member_skill_profiles(t.skill_group_stream, t.demand_stream_supply,
                                            t.demand_stream_supply_skill, as_of, days)
    return joins.broadcast_theta_join(req, prof)


def run_set_containment_join(spark: SparkSession, tables_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Groups x member-days (all dates of the skill table) with required ⊆ held."""
    t = Tables(spark, tables_dir)
    needs = assignment.group_requirements(t.skill_group_mapping, as_of)
    current = (filters.current_version_filter(t.demand_stream_supply_skill)
               .where(F.col("team_member_id").isNotNull() & F.col("effective_dt").isNotNull()))
    haves = aggregates.code_set_agg(current, ["team_member_id", "effective_dt"], "skill_cd", "held")
    pairs = set_containment_join(needs, haves, "required", "held", distinct_sets=True)
    return pairs.select("skill_group_id", "team_member_id", "effective_dt")


def run_tokenize(spark: SparkSession, tables_dir: str) -> DataFrame:
    return text.tokenize(Tables(spark, tables_dir).text_lines)


def run_non_empty_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    return text.tokenize_by_split(Tables(spark, tables_dir).text_lines)


def run_audit_stamp(spark: SparkSession, tables_dir: str, as_of: str = AS_OF, days: int = DAYS,
                    batch_id: int = 0, user: str = audit.DEFAULT_USER,
                    run_ts: str | None = None) -> DataFrame:
    matches = assignment.run_skill_group_matches(spark, tables_dir, as_of, days)
    return audit.audit_stamp(matches, batch_id, user, run_ts or as_of)


def run_surrogate_key(spark: SparkSession, tables_dir: str, as_of: str = AS_OF,
                      days: int = DAYS, start: int = 1) -> DataFrame:
    t = Tables(spark, tables_dir)
    return assignment.numbered_matches(t.skill_group_stream, t.skill_group_mapping, t.demand_stream_supply,
                                       t.demand_stream_supply_skill, as_of, days, start,
                                       out="ds_skill_group_assignment_id")
