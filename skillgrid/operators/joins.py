"""Equi-joins of the assignment model and the packed-list theta join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skillgrid.functions.codes import unpack_codes
from skillgrid.operators.containment import set_containment_join


def composite_key_join(supply: DataFrame, skills: DataFrame) -> DataFrame:
    """Inner join of supply and skill rows on (member, day); repeats multiply.

    Both sides are large, so this is a shuffle join on the two keys; adaptive
    execution splits a key that holds an outsized share of either side.
    """
    s = supply.select("demand_stream_id", "team_member_id", "effective_dt",
                      F.col("effective_end_ts").alias("supply_end_ts"))
    k = skills.select("team_member_id", "effective_dt", "skill_cd",
                      F.col("effective_end_ts").alias("skill_end_ts"))
    return (s.join(k, ["team_member_id", "effective_dt"], "inner")
            .select("demand_stream_id", "team_member_id", "effective_dt", "skill_cd",
                    "supply_end_ts", "skill_end_ts"))


def aggregated_subquery_join(links: DataFrame, packed_by_group: DataFrame,
                             key: str = "skill_group_id") -> DataFrame:
    """Join rows to a per-group aggregate; groups without an entry drop out."""
    return links.join(packed_by_group, key, "inner")


def broadcast_theta_join(requirements: DataFrame, profiles: DataFrame,
                         strategy: str = "auto") -> DataFrame:
    """Every (requirement, profile) pair whose packed codes include all required codes.

    ``requirements``: demand_stream_id, skill_group_id, skill_group_stream_id,
    skills (packed).  ``profiles``: demand_stream_id, team_member_id,
    effective_dt, skills (packed).  Both lists are split on ``|`` into whole
    codes, empty codes ignored; streams are not compared.  The small
    requirement side is what gets broadcast (anchored containment join).
    """
    needs = (requirements.where(F.col("skills").isNotNull())
             .withColumn("_need", F.array_distinct(unpack_codes("skills"))))
    haves = (profiles.where(F.col("skills").isNotNull())
             .select(F.col("demand_stream_id").alias("_side_stream"), "team_member_id",
                     "effective_dt", F.array_distinct(unpack_codes("skills")).alias("_have")))
    # Test each distinct required set once, then fan out to the links holding it.
    sets = needs.select("_need").distinct()
    pairs = set_containment_join(sets, haves, "_need", "_have", strategy=strategy,  distinct_sets=True)
    link_side = needs.select("_need", "demand_stream_id", "skill_group_id",
                             "skill_group_stream_id", "skills")
    if strategy == "broadcast":
        link_side = F.broadcast(link_side)
    return (pairs.join(link_side, "_need", "inner")
            .select("demand_stream_id", "skill_group_id", "skill_group_stream_id", "skills",
                    "team_member_id", "effective_dt"))
