"""Skill-group assignment: who qualifies for which link on which horizon day.

Vocabulary: a *demand stream* is a business key; a *link* is a
``skill_group_stream`` row tying a skill group to a demand stream; a *member*
is a technician.  A member qualifies for a link on a day when the member is
supplied (current supply row) to an active stream that day and holds every
code the link's group requires.

Plan shape of the matcher (both scopes share it):

* the reference tables (links, mappings) are filtered at ``as_of`` and stay
  small - Spark broadcasts them while they are;
* the two large tables are reduced map-side to one row per (member, day):
  the set of streams supplied to and the set of held codes (``collect_set``
  deduplicates before the shuffle, so a hot member-day stays bounded);
* the two per-member-day tables are joined on the same hash partitioning, so
  the join adds no exchange;
* the containment test is the anchored equi-join of
  :mod:`skillgrid.operators.containment`; links fan out after it;
* stream scope keys the containment by stream (a stream's requirements meet
  only the held sets of members supplied to it), so its work follows its own
  result; reports needing both scopes flag the global rows whose link stream
  is among the member's streams that day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skillgrid.functions import temporal
from skillgrid.operators.aggregates import code_set_agg, ordered_string_agg, pack_counted
from skillgrid.operators.audit import surrogate_key
from skillgrid.operators.containment import set_containment_join, with_strategy
from skillgrid.sources.tables import Tables

AS_OF = temporal.DEFAULT_AS_OF
DAYS = temporal.DEFAULT_DAYS
MATCH_COLUMNS = ["effective_dt", "team_member_id", "demand_stream_id",
                 "skill_group_stream_id", "skill_group_id"]


# ---------------------------------------------------------------------------
# Reference side: links and requirements (small, fixed-size tables)
# ---------------------------------------------------------------------------

def valid_links(links: DataFrame, as_of: str | dt.datetime = AS_OF) -> DataFrame:
    """Links valid at ``as_of`` with a known demand stream."""
    return (links.where(temporal.valid_at(as_of) & F.col("demand_stream_id").isNotNull())
            .select("skill_group_stream_id", "demand_stream_id", "skill_group_id"))


def active_demand_streams(links: DataFrame, as_of: str | dt.datetime = AS_OF) -> DataFrame:
    """Distinct demand streams with at least one link valid at ``as_of``."""
    return valid_links(links, as_of).select("demand_stream_id").distinct()


def demand_stream_calendar(links: DataFrame, as_of: str | dt.datetime = AS_OF,
                           days: int = DAYS) -> DataFrame:
    """Every active stream paired with every horizon day."""
    return active_demand_streams(links, as_of).select(
        "demand_stream_id", F.explode(temporal.horizon_days(as_of, days)).alias("effective_dt"))


def group_requirements(mapping: DataFrame, as_of: str | dt.datetime = AS_OF) -> DataFrame:
    """(skill_group_id, required) - distinct usable codes of mappings valid at ``as_of``.

    Groups whose valid rows carry no usable code get an empty array."""
    valid = mapping.where(temporal.valid_at(as_of)).select("skill_group_id", "skill_type_cd")
    return code_set_agg(valid, ["skill_group_id"], "skill_type_cd", "required")


def skill_group_requirements(links: DataFrame, mapping: DataFrame,
                             as_of: str | dt.datetime = AS_OF) -> DataFrame:
    """Packed required codes of every valid link (groups without a valid mapping drop out)."""
    valid = mapping.where(temporal.valid_at(as_of)).select("skill_group_id", "skill_type_cd")
    packed = ordered_string_agg(valid, ["skill_group_id"], "skill_type_cd")
    return (valid_links(links, as_of).join(packed, "skill_group_id", "inner")
            .select("demand_stream_id", "skill_group_id", "skill_group_stream_id", "skills"))


def matchable_links(links: DataFrame, mapping: DataFrame,
                    as_of: str | dt.datetime = AS_OF) -> DataFrame:
    """Valid links whose group requires a non-empty set, with that set."""
    req = group_requirements(mapping, as_of).where(F.size("required") > 0)
    return valid_links(links, as_of).join(req, "skill_group_id", "inner")


# ---------------------------------------------------------------------------
# Supply side: per member-day facts over the horizon (large tables)
# ---------------------------------------------------------------------------

def horizon_supply(supply: DataFrame, links: DataFrame, as_of: str | dt.datetime = AS_OF,
                   days: int = DAYS, strategy: str = "auto") -> DataFrame:
    """Current supply rows of active streams on horizon days, member known."""
    active = with_strategy(active_demand_streams(links, as_of), strategy)
    return (supply.where(temporal.is_current() & temporal.in_horizon(as_of, days)
                         & F.col("team_member_id").isNotNull())
            .join(active, "demand_stream_id", "left_semi"))


def horizon_skills(skills: DataFrame, as_of: str | dt.datetime = AS_OF,
                   days: int = DAYS) -> DataFrame:
    """Current skill rows on horizon days, member known (codes may be NULL or empty)."""
    return skills.where(temporal.is_current() & temporal.in_horizon(as_of, days)
                        & F.col("team_member_id").isNotNull())


def member_day_holdings(links: DataFrame, supply: DataFrame, skills: DataFrame,
                        as_of: str | dt.datetime = AS_OF, days: int = DAYS, strategy: str = "auto") -> DataFrame:
    """One row per member-day supplied to an active stream on a horizon day.

    Columns: team_member_id, effective_dt, streams (distinct streams supplied
    to), held (sorted distinct usable codes; empty when none).
    """
    keys = ["team_member_id", "effective_dt"]
    supplied = (horizon_supply(supply, links, as_of, days, strategy)
                .groupBy(*keys).agg(F.array_sort(F.collect_set("demand_stream_id")).alias("streams")))
    held = code_set_agg(horizon_skills(skills, as_of, days), keys, "skill_cd", "held")
    return (supplied.join(held, keys, "left")
            .withColumn("held", F.coalesce("held", F.array().cast("array<string>"))))


def member_skill_profiles(links: DataFrame, supply: DataFrame, skills: DataFrame,
                          as_of: str | dt.datetime = AS_OF, days: int = DAYS, strategy: str = "auto") -> DataFrame:
    """Packed skills per (stream, member, day), as the supply-skill join gives them.

    Repeats multiply exactly as in the row join (n supply rows x m skill rows of
    a code give n*m copies), but the join runs on pre-counted rows, so repeated
    source rows never multiply the join itself.
    """
    keys = ["team_member_id", "effective_dt"]
    sup = (horizon_supply(supply, links, as_of, days, strategy)
           .groupBy("demand_stream_id", *keys).agg(F.count(F.lit(1)).alias("_ns")))
    skl = (horizon_skills(skills, as_of, days)
           .groupBy(*keys, "skill_cd").agg(F.count(F.lit(1)).alias("_nk")))
    pair = F.when(F.col("skill_cd").isNotNull(), F.struct(
        F.col("skill_cd").alias("value"), (F.col("_ns") * F.col("_nk")).alias("n")))
    return (sup.join(skl, keys, "inner")
            .groupBy("demand_stream_id", *keys)
            .agg(pack_counted(F.collect_list(pair)).alias("skills")))


# ---------------------------------------------------------------------------
# Matching
# ---------------------------------------------------------------------------

def qualified_groups(holdings: DataFrame, requirements: DataFrame, strategy: str = "auto") -> DataFrame:
    """(member-day holding row, group) pairs with required ⊆ held."""
    return set_containment_join(requirements, holdings, "required", "held",
                                strategy=strategy,
                                distinct_sets=True)


def match_candidates(links: DataFrame, mapping: DataFrame, supply: DataFrame,
                     skills: DataFrame, as_of: str | dt.datetime = AS_OF, days: int = DAYS,
                     strategy: str = "auto") -> DataFrame:
    """Global-scope matches: the member may be supplied to any active stream."""
    holdings = member_day_holdings(links, supply, skills, as_of, days, strategy=strategy)
    return qualified_links(holdings, matchable_links(links, mapping, as_of), strategy).select(*MATCH_COLUMNS)


def qualified_links(holdings: DataFrame, link_req: DataFrame, strategy: str = "auto") -> DataFrame:
    """Each row of ``holdings`` with every link it qualifies for; all columns of ``holdings`` stay.

    What is known of a member-day can so be compared with its matches in place, without
    a join on the matches, which are many times as many.
    """
    requirements = link_req.select("skill_group_id", "required").distinct()
    groups = qualified_groups(holdings, requirements, strategy)
    link_side = link_req.select("skill_group_id", "skill_group_stream_id", "demand_stream_id")
    return groups.join(with_strategy(link_side, strategy), "skill_group_id", "inner")


def skill_group_matches(links: DataFrame, mapping: DataFrame, supply: DataFrame,
                        skills: DataFrame, as_of: str | dt.datetime = AS_OF, days: int = DAYS,
                        scope: str = "global", strategy: str = "auto") -> DataFrame:
    """One row per qualifying (effective_dt, member, link) with its stream and group.

    ``scope="global"``: the member may be supplied to any active stream.
    ``scope="stream"``: the member must be supplied to the link's own stream.
    """
    if scope not in ("global", "stream"):
        raise ValueError(f"unknown scope {scope!r}")
    if scope == "stream":
        return stream_scope_matches(links, mapping, supply, skills, as_of, days, strategy)
    cand = match_candidates(links, mapping, supply, skills, as_of, days, strategy)
    return cand.select(*MATCH_COLUMNS)


def numbered_matches(links: DataFrame, mapping: DataFrame, supply: DataFrame, skills: DataFrame,
                     as_of: str | dt.datetime = AS_OF, days: int = DAYS, start: int = 1,
                     out: str = "id", strategy: str = "auto") -> DataFrame:
    """Global-scope matches with the ids ``start .. start+n-1``, the same ones on every run.

    Only member-days are sorted to be numbered, each taking as many ids as it has matches.
    Those with one held set have the same links, so a match's place among its member-day's
    is found once for each set and group.
    """
    keys = ["team_member_id", "effective_dt"]
    link_req = matchable_links(links, mapping, as_of)
    requirements = link_req.groupBy("skill_group_id", "required").agg(F.count(F.lit(1)).alias("_links"))
    holdings = member_day_holdings(links, supply, skills, as_of, days, strategy=strategy)
    of_set = Window.partitionBy("held")
    sets = (set_containment_join(requirements, holdings.select("held").distinct(), "required", "held", strategy=strategy)
            .select("held", "skill_group_id", "_links")
            .withColumn("_before", F.sum("_links").over(of_set.orderBy("skill_group_id").rowsBetween(
                Window.unboundedPreceding, Window.currentRow)) - F.col("_links"))
            .withColumn("_matches", F.sum("_links").over(of_set)))
    matched = holdings.select(*keys, "held").join(sets.where("_before = 0").select("held", "_matches"), "held")
    numbered = surrogate_key(matched, keys, start, "_first", copies="_matches")
    of_group = Window.partitionBy("skill_group_id").orderBy("skill_group_stream_id", "demand_stream_id")
    link_side = with_strategy(link_req.select("skill_group_id", "skill_group_stream_id", "demand_stream_id",
                                              (F.row_number().over(of_group) - 1).alias("_place")), strategy)
    return (numbered.drop("_matches").join(sets.select("held", "skill_group_id", "_before"), "held")
            .join(link_side, "skill_group_id")
            .select((F.col("_first") + F.col("_before") + F.col("_place")).alias(out), *MATCH_COLUMNS))


def stream_scope_matches(links: DataFrame, mapping: DataFrame, supply: DataFrame,
                         skills: DataFrame, as_of: str | dt.datetime = AS_OF, days: int = DAYS,
                         strategy: str = "auto") -> DataFrame:
    """Matches where the member is supplied to the link's own stream.

    Containment is keyed by stream: each stream's requirements are tested only
    against the held sets of members supplied to that stream that day, so the
    work follows the size of this (much smaller) result, not the global one.
    """
    keys = ["team_member_id", "effective_dt"]
    link_req = matchable_links(links, mapping, as_of)
    needs = link_req.select("demand_stream_id", "skill_group_id", "required").distinct()
    supplied = (horizon_supply(supply, links, as_of, days, strategy)
                .select("demand_stream_id", *keys).distinct())
    held = code_set_agg(horizon_skills(skills, as_of, days), keys, "skill_cd", "held")
    haves = supplied.join(held, keys, "inner")
    pairs = set_containment_join(needs, haves, "required", "held", on=["demand_stream_id"],
                                 strategy=strategy, distinct_sets=True)
    link_side = link_req.select("demand_stream_id", "skill_group_id", "skill_group_stream_id")
    link_side = with_strategy(link_side, strategy)
    return (pairs.join(link_side, ["demand_stream_id", "skill_group_id"], "inner")
            .select(*MATCH_COLUMNS))


def skill_group_matches_daily_validity(links: DataFrame, mapping: DataFrame, supply: DataFrame,
                                       skills: DataFrame, as_of: str | dt.datetime = AS_OF,
                                       days: int = DAYS, strategy: str = "auto") -> DataFrame:
    """Global-scope matches with links, requirements and active streams tested
    on each horizon day d at d plus as_of's time of day.

    A group's requirement rarely changes within the horizon, so containment is
    tested once per distinct (group, required set) *version* against distinct
    held sets. Versions keep the days on which they hold and links their first
    and last valid day; both are tested after the match, so neither reference
    table grows with the horizon.
    """
    keys = ["team_member_id", "effective_dt"]
    valid_days = temporal.days_valid_in_horizon(as_of, days)
    day_links = (links.where(F.col("demand_stream_id").isNotNull()).withColumn("_days", valid_days)
                 .where(F.size("_days") > 0)
                 .select("skill_group_stream_id", "demand_stream_id", "skill_group_id",
                         F.array_min("_days").alias("_first"), F.array_max("_days").alias("_last")))
    versions = (code_set_agg(
        mapping.select("skill_group_id", "skill_type_cd", F.explode(valid_days).alias("_day")),
        ["_day", "skill_group_id"], "skill_type_cd", "required")
        .groupBy("skill_group_id", "required").agg(F.collect_set("_day").alias("_days"))
        .join(day_links, "skill_group_id", "left_semi"))

    active = day_links.select("demand_stream_id", F.explode(F.sequence("_first", "_last")).alias("effective_dt"))
    supplied = (supply.where(temporal.is_current() & temporal.in_horizon(as_of, days)
                             & F.col("team_member_id").isNotNull())
                .join(active.distinct(), ["demand_stream_id", "effective_dt"], "left_semi")
                .select(*keys).distinct())
    held = code_set_agg(horizon_skills(skills, as_of, days), keys, "skill_cd", "held")
    groups = set_containment_join(versions, supplied.join(held, keys, "inner"), "required", "held",
                                  strategy=strategy, distinct_sets=True)
    return (groups.where(F.array_contains("_days", F.col("effective_dt"))).select(*keys, "skill_group_id")
            .join(day_links, "skill_group_id", "inner")
            .where(F.col("effective_dt").between(F.col("_first"), F.col("_last"))).select(*MATCH_COLUMNS))


# ---------------------------------------------------------------------------
# Reports over the matches
# ---------------------------------------------------------------------------

def link_day_coverage(links: DataFrame, mapping: DataFrame, supply: DataFrame, skills: DataFrame,
                      as_of: str | dt.datetime = AS_OF, days: int = DAYS,
                      strategy: str = "auto") -> DataFrame:
    """Distinct qualified members per matchable link and horizon day, globally
    and within the link's own stream (zeros included).

    Counts are taken per (group, day) - and per (group, day, stream) for the
    own-stream count - before meeting the links, so the member-day x group
    pairs are never fanned out to every link of the group. Streams without a link
    to the group are left out first, so there are no more counts than link-days.
    """
    link_req = matchable_links(links, mapping, as_of)
    requirements = link_req.select("skill_group_id", "required").distinct()
    holdings = member_day_holdings(links, supply, skills, as_of, days, strategy=strategy)
    groups = qualified_groups(holdings, requirements, strategy)
    per_group = (groups.groupBy("skill_group_id", "effective_dt")
                 .agg(F.count(F.lit(1)).alias("qualified_global")))
    linked = link_req.groupBy("skill_group_id").agg(F.collect_set("demand_stream_id").alias("_linked"))
    per_stream = (groups.join(with_strategy(linked, strategy), "skill_group_id")
                  .select("skill_group_id", "effective_dt",
                          F.explode(F.array_intersect("streams", "_linked")).alias("demand_stream_id"))
                  .groupBy("skill_group_id", "effective_dt", "demand_stream_id")
                  .agg(F.count(F.lit(1)).alias("qualified_stream")))
    grid = link_req.select("skill_group_stream_id", "demand_stream_id", "skill_group_id",
                           F.explode(temporal.horizon_days(as_of, days)).alias("effective_dt"))
    return (grid.join(per_group, ["skill_group_id", "effective_dt"], "left")
            .join(per_stream, ["skill_group_id", "effective_dt", "demand_stream_id"], "left")
            .select("skill_group_stream_id", "effective_dt", "demand_stream_id", "skill_group_id",
                    F.coalesce("qualified_global", F.lit(0)).cast("bigint").alias("qualified_global"),
                    F.coalesce("qualified_stream", F.lit(0)).cast("bigint").alias("qualified_stream")))


def uncovered_link_days(links: DataFrame, mapping: DataFrame, supply: DataFrame,
                        skills: DataFrame, as_of: str | dt.datetime = AS_OF,
                        days: int = DAYS) -> DataFrame:
    """Matchable link-days with no qualified member from the link's own stream."""
    grid = matchable_links(links, mapping, as_of).select(
        "skill_group_stream_id", F.explode(temporal.horizon_days(as_of, days)).alias("effective_dt"),
        "demand_stream_id", "skill_group_id")
    covered = stream_scope_matches(links, mapping, supply, skills, as_of, days)
    return grid.join(covered, ["skill_group_stream_id", "effective_dt"], "left_anti")


def member_qualification_counts(links: DataFrame, mapping: DataFrame, supply: DataFrame,
                                skills: DataFrame, as_of: str | dt.datetime = AS_OF,
                                days: int = DAYS, strategy: str = "auto") -> DataFrame:
    """Links and groups each supplied member-day qualifies for (global scope)."""
    keys = ["team_member_id", "effective_dt"]
    link_req = matchable_links(links, mapping, as_of)
    per_group = link_req.groupBy("skill_group_id", "required").agg(
        F.count(F.lit(1)).alias("_links"))
    holdings = member_day_holdings(links, supply, skills, as_of, days, strategy=strategy)
    groups = set_containment_join(per_group, holdings, "required", "held",
                                  strategy=strategy,
                                  distinct_sets=True)
    counts = groups.groupBy(*keys).agg(F.sum("_links").alias("_l"), F.count(F.lit(1)).alias("_g"))
    return (holdings.select(*keys).join(counts, keys, "left")
            .select(*keys, F.coalesce("_l", F.lit(0)).cast("bigint").alias("links_qualified"),
                    F.coalesce("_g", F.lit(0)).cast("bigint").alias("groups_qualified")))


def member_day_held_skills(links: DataFrame, supply: DataFrame, skills: DataFrame,
                           as_of: str | dt.datetime = AS_OF, days: int = DAYS) -> DataFrame:
    """Sorted distinct usable codes per supplied member-day (streams merged)."""
    return member_day_holdings(links, supply, skills, as_of, days).select(
        "team_member_id", "effective_dt", F.col("held").alias("skills"))


# ---------------------------------------------------------------------------
# Entry points over a tables folder
# ---------------------------------------------------------------------------

def _t(spark: SparkSession, tables_dir: str) -> Tables:
    return Tables(spark, tables_dir)


def run_active_demand_streams(spark: SparkSession, tables_dir: str,
                              as_of: str = AS_OF) -> DataFrame:
    return active_demand_streams(_t(spark, tables_dir).skill_group_stream, as_of)


def run_demand_stream_calendar(spark: SparkSession, tables_dir: str, as_of: str = AS_OF,
                               days: int = DAYS) -> DataFrame:
    return demand_stream_calendar(_t(spark, tables_dir).skill_group_stream, as_of, days)


def run_member_skill_profiles(spark: SparkSession, tables_dir: str, as_of: str = AS_OF,
                              days: int = DAYS) -> DataFrame:
    t = _t(spark, tables_dir)
    return member_skill_profiles(t.skill_group_stream, t.demand_stream_supply,
                                 t.demand_stream_supply_skill, as_of, days)


def run_skill_group_requirements(spark: SparkSession, tables_dir: str,
                                 as_of: str = AS_OF) -> DataFrame:
    t = _t(spark, tables_dir)
    return skill_group_requirements(t.skill_group_stream, t.skill_group_mapping, as_of)


def run_skill_group_matches(spark: SparkSession, tables_dir: str, as_of: str = AS_OF,
                            days: int = DAYS, scope: str = "global",
                            strategy: str = "auto") -> DataFrame:
    t = _t(spark, tables_dir)
    return skill_group_matches(t.skill_group_stream, t.skill_group_mapping, t.demand_stream_supply,
                               t.demand_stream_supply_skill, as_of, days, scope, strategy)


def run_skill_group_matches_stream(spark: SparkSession, tables_dir: str, as_of: str = AS_OF,
                                   days: int = DAYS) -> DataFrame:
    return run_skill_group_matches(spark, tables_dir, as_of, days, scope="stream")


def run_skill_group_matches_daily_validity(spark: SparkSession, tables_dir: str,
                                           as_of: str = AS_OF, days: int = DAYS) -> DataFrame:
    t = _t(spark, tables_dir)
    return skill_group_matches_daily_validity(
        t.skill_group_stream, t.skill_group_mapping, t.demand_stream_supply,
        t.demand_stream_supply_skill, as_of, days)


def run_member_day_held_skills(spark: SparkSession, tables_dir: str, as_of: str = AS_OF,
                               days: int = DAYS) -> DataFrame:
    t = _t(spark, tables_dir)
    return member_day_held_skills(t.skill_group_stream, t.demand_stream_supply,
                                  t.demand_stream_supply_skill, as_of, days)


def run_link_day_coverage(spark: SparkSession, tables_dir: str, as_of: str = AS_OF,
                          days: int = DAYS) -> DataFrame:
    t = _t(spark, tables_dir)
    return link_day_coverage(t.skill_group_stream, t.skill_group_mapping, t.demand_stream_supply,
                             t.demand_stream_supply_skill, as_of, days)


def run_uncovered_link_days(spark: SparkSession, tables_dir: str, as_of: str = AS_OF,
                            days: int = DAYS) -> DataFrame:
    t = _t(spark, tables_dir)
    return uncovered_link_days(t.skill_group_stream, t.skill_group_mapping, t.demand_stream_supply,
                               t.demand_stream_supply_skill, as_of, days)


def run_member_qualification_counts(spark: SparkSession, tables_dir: str, as_of: str = AS_OF,
                                    days: int = DAYS) -> DataFrame:
    t = _t(spark, tables_dir)
    return member_qualification_counts(t.skill_group_stream, t.skill_group_mapping,
                                       t.demand_stream_supply, t.demand_stream_supply_skill,
                                       as_of, days)
