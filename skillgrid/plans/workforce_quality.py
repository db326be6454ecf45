"""Data-quality and supply reports over the raw workforce tables.

These find what makes matching go wrong in practice: repeated or overlapping
current rows, late loads, codes typed several ways, links that can never
match, and supply without skills.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skillgrid.functions import temporal
from skillgrid.functions.codes import canonical_code, usable_code
from skillgrid.operators.aggregates import code_set_agg
from skillgrid.plans import assignment
from skillgrid.session import materialize, temporary_tables
from skillgrid.sources.tables import Tables

AS_OF = temporal.DEFAULT_AS_OF
DAYS = temporal.DEFAULT_DAYS
MEMBERS_SKETCH_BITS = 14
# Items that a quantile sketch keeps at each level; ranks are then off by about 0.3%.
DELAY_SKETCH_ITEMS = 1000


def late_supply_rows(supply: DataFrame, skills: DataFrame) -> DataFrame:
    """Per table and work day: rows, and rows loaded on a later calendar day."""
    def per_day(rows: DataFrame, name: str) -> DataFrame:
        late = F.to_date("last_updt_ts") > F.col("effective_dt")
        return (rows.where(F.col("effective_dt").isNotNull())
                .groupBy("effective_dt")
                .agg(F.count(F.lit(1)).alias("total_rows"), F.count(F.when(late, 1)).alias("late_rows"))
                .select(F.lit(name).alias("source_table"), "effective_dt", "total_rows", "late_rows"))
    return per_day(supply, "demand_stream_supply").unionByName(
        per_day(skills, "demand_stream_supply_skill"))


def duplicate_current_supply(supply: DataFrame) -> DataFrame:
    """Supply keys with more than one current row."""
    keys = ["demand_stream_id", "team_member_id", "effective_dt"]
    current = supply.where(temporal.is_current() & F.col("demand_stream_id").isNotNull()
                           & F.col("team_member_id").isNotNull() & F.col("effective_dt").isNotNull())
    versions = (current.groupBy(*keys, "effective_end_ts", "last_updt_ts")
                .agg(F.count(F.lit(1)).alias("_n")))
    return (versions.groupBy(*keys)
            .agg(F.sum("_n").cast("bigint").alias("current_rows"),
                 F.count(F.lit(1)).alias("distinct_rows"))
            .where(F.col("current_rows") > 1))


def load_delay_quantiles(supply: DataFrame) -> DataFrame:
    """Median, 99th percentile and greatest delay from a work day to the loading of its rows.

    Per stream and day, and per stream and month.  Each day's delays become a quantile
    sketch of bounded size; a month merges those of its days and reads no row again.
    """
    time = F.hour("last_updt_ts") * 3600 + F.minute("last_updt_ts") * 60 + F.second("last_updt_ts")
    delay = F.datediff(F.to_date("last_updt_ts"), "effective_dt").cast("bigint") * 86400 + time
    days = (supply.where(F.col("effective_dt").isNotNull())
            .select("demand_stream_id", "effective_dt", delay.alias("delay"))
            .groupBy("demand_stream_id", "effective_dt")
            .agg(F.count(F.lit(1)).alias("row_count"), F.max("delay").alias("max_delay_s"),
                 F.kll_sketch_agg_bigint("delay", F.lit(DELAY_SKETCH_ITEMS)).alias("sketch"))
            .transform(materialize))
    months = (days.groupBy("demand_stream_id", F.trunc("effective_dt", "month").alias("period_start"))
              .agg(F.sum("row_count").alias("row_count"), F.max("max_delay_s").alias("max_delay_s"),
                   F.kll_merge_agg_bigint("sketch", F.lit(DELAY_SKETCH_ITEMS)).alias("sketch")))
    periods = (days.withColumnRenamed("effective_dt", "period_start").withColumn("grain", F.lit("day"))
               .unionByName(months.withColumn("grain", F.lit("month"))))
    quantiles = {name: F.kll_sketch_get_quantile_bigint("sketch", F.lit(p)).alias(name)
                 for name, p in (("p50_delay_s", 0.5), ("p99_delay_s", 0.99))}
    return periods.select("demand_stream_id", "grain", "period_start", "row_count", *quantiles.values(), "max_delay_s")


def run_load_delay_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_delay_quantiles(Tables(spark, tables_dir).demand_stream_supply)


def multi_stream_members(supply: DataFrame) -> DataFrame:
    """Member-days supplied (current rows) to two or more streams."""
    current = supply.where(temporal.is_current() & F.col("demand_stream_id").isNotNull()
                           & F.col("team_member_id").isNotNull() & F.col("effective_dt").isNotNull())
    return (current.groupBy("team_member_id", "effective_dt")
            .agg(F.array_sort(F.collect_set("demand_stream_id")).alias("stream_ids"))
            .where(F.size("stream_ids") >= 2)
            .select("team_member_id", "effective_dt",
                    F.size("stream_ids").cast("bigint").alias("streams"), "stream_ids"))


def _current_usable_skills(skills: DataFrame) -> DataFrame:
    return skills.where(temporal.is_current() & F.col("team_member_id").isNotNull()
                        & F.col("effective_dt").isNotNull() & usable_code("skill_cd"))


def skill_holder_counts(skills: DataFrame) -> DataFrame:
    """Distinct current holders per day and code (all dates)."""
    holders = (_current_usable_skills(skills)
               .select("effective_dt", "skill_cd", "team_member_id").distinct())
    return holders.groupBy("effective_dt", "skill_cd").agg(F.count(F.lit(1)).alias("holders"))


def supply_without_skills(links: DataFrame, supply: DataFrame, skills: DataFrame,
                          as_of: str = AS_OF, days: int = DAYS) -> DataFrame:
    """Horizon supply of active streams whose member holds no usable current skill that day."""
    keys = ["team_member_id", "effective_dt"]
    sup = (assignment.horizon_supply(supply, links, as_of, days)
           .select("demand_stream_id", *keys).distinct())
    held = _current_usable_skills(skills).where(temporal.in_horizon(as_of, days)).select(*keys)
    return sup.join(held, keys, "left_anti").select("demand_stream_id", *keys)


def stream_day_supply_counts(links: DataFrame, supply: DataFrame, skills: DataFrame,
                             as_of: str = AS_OF, days: int = DAYS) -> DataFrame:
    """Per active stream and horizon day: supplied members and those with a usable skill."""
    keys = ["team_member_id", "effective_dt"]
    sup = (assignment.horizon_supply(supply, links, as_of, days)
           .select("demand_stream_id", *keys).distinct())
    skilled = (_current_usable_skills(skills).where(temporal.in_horizon(as_of, days))
               .select(*keys).distinct().withColumn("_skilled", F.lit(1)))
    counts = (sup.join(skilled, keys, "left").groupBy("demand_stream_id", "effective_dt")
              .agg(F.count(F.lit(1)).alias("members"),
                   F.count("_skilled").alias("members_with_skills")))
    calendar = assignment.demand_stream_calendar(links, as_of, days)
    return (calendar.join(counts, ["demand_stream_id", "effective_dt"], "left")
            .select("demand_stream_id", "effective_dt",
                    F.coalesce("members", F.lit(0)).cast("bigint").alias("members"),
                    F.coalesce("members_with_skills", F.lit(0)).cast("bigint")
                    .alias("members_with_skills")))


def approx_distinct_members_per_stream_day(links: DataFrame, supply: DataFrame,
                                           as_of: str = AS_OF, days: int = DAYS) -> DataFrame:
    """Estimated distinct supplied members per calendar row (0 when none).

    The sketch counts small groups exactly and stays within a few percent for large ones.
    """
    est = (assignment.horizon_supply(supply, links, as_of, days)
           .groupBy("demand_stream_id", "effective_dt")
           .agg(F.hll_sketch_estimate(F.hll_sketch_agg("team_member_id", F.lit(MEMBERS_SKETCH_BITS))).alias("_est")))
    return (assignment.demand_stream_calendar(links, as_of, days)
            .join(est, ["demand_stream_id", "effective_dt"], "left")
            .select("demand_stream_id", "effective_dt",
                    F.coalesce("_est", F.lit(0)).cast("double").alias("members_est")))


def unmatchable_links(links: DataFrame, mapping: DataFrame, as_of: str = AS_OF) -> DataFrame:
    """Valid links whose group has no usable code valid at ``as_of``."""
    known = mapping.select("skill_group_id").distinct().withColumn("_known", F.lit(True))
    usable = (mapping.where(temporal.valid_at(as_of) & usable_code("skill_type_cd"))
              .select("skill_group_id").distinct())
    return (assignment.valid_links(links, as_of)
            .join(usable, "skill_group_id", "left_anti")
            .join(known, "skill_group_id", "left")
            .select("skill_group_stream_id", "demand_stream_id", "skill_group_id",
                    F.when(F.col("_known").isNull(), "unknown_group")
                    .otherwise("no_valid_requirement").alias("reason")))


def requirement_changes(mapping: DataFrame, t1: str = "2023-06-01 00:00:00",
                        t2: str = AS_OF) -> DataFrame:
    """Codes added to or removed from each group's requirement between t1 and t2."""
    def at(t: str, flag: str) -> DataFrame:
        return (mapping.where(temporal.valid_at(t) & usable_code("skill_type_cd"))
                .select("skill_group_id", "skill_type_cd").distinct()
                .withColumn(flag, F.lit(True)))
    both = at(t1, "_before").join(at(t2, "_after"), ["skill_group_id", "skill_type_cd"], "full_outer")
    return (both.where(F.col("_before").isNull() | F.col("_after").isNull())
            .select("skill_group_id", "skill_type_cd",
                    F.when(F.col("_before").isNull(), "added").otherwise("removed").alias("change")))


def redundant_skill_groups(mapping: DataFrame, as_of: str = AS_OF) -> DataFrame:
    """Pairs of groups (a < b) requiring exactly the same non-empty set at ``as_of``.

    An equi-join on the sorted set: the output is the pairs themselves, so the
    work is proportional to the result.
    """
    valid = mapping.where(temporal.valid_at(as_of)).select("skill_group_id", "skill_type_cd")
    sets = code_set_agg(valid, ["skill_group_id"], "skill_type_cd", "skills").where(F.size("skills") > 0)
    a = sets.select(F.col("skill_group_id").alias("group_a"), "skills")
    b = sets.select(F.col("skill_group_id").alias("group_b"), "skills")
    return (a.join(b, "skills", "inner").where(F.col("group_a") < F.col("group_b"))
            .select("group_a", "group_b", "skills"))


def frequent_skill_sets(mapping: DataFrame, skills: DataFrame, min_percent: float = 1,
                        as_of: str = AS_OF) -> DataFrame:
    """Sets of two or more codes held together on at least `min_percent` percent of
    all member-days, as candidates for new skill groups.

    ``already_required`` tells whether some group requires exactly that set at
    ``as_of``. The sets are mined with FP-growth, whose tasks each hold the
    patterns of some codes, never all member-days.
    """
    with temporary_tables(skills.sparkSession) as keep:
        held = materialize(
            code_set_agg(skills.where(temporal.is_current() & F.col("team_member_id").isNotNull()),
                         ["team_member_id", "effective_dt"], "skill_cd", "items")
            .where(F.size("items") > 0).select("items"), "member-days")
        least = held.count() * min_percent / 100
        # A slightly lower support keeps sets exactly on the limit despite rounding.
        model = FPGrowth(minSupport=min_percent / 100 * (1 - 1e-9)).fit(held)
        required = (code_set_agg(mapping.where(temporal.valid_at(as_of)), ["skill_group_id"],
                                 "skill_type_cd", "skills")
                    .select("skills").distinct().withColumn("already_required", F.lit(True)))
        return keep(model.freqItemsets.where((F.size("items") > 1) & (F.col("freq") >= least))
                    .select(F.array_sort("items").alias("skills"), F.col("freq").alias("member_days"))
                    .join(required, "skills", "left")
                    .withColumn("already_required", F.coalesce("already_required", F.lit(False))), "skill-sets")


def skill_code_variants(mapping: DataFrame, skills: DataFrame) -> DataFrame:
    """Stored codes that agree after NFC, trimming and lower-casing.

    Rows are first counted per distinct code, so the Python normalization runs
    once per distinct code, never per row.
    """
    codes = (mapping.where(F.col("skill_type_cd").isNotNull())
             .groupBy(F.col("skill_type_cd").alias("code")).agg(F.count(F.lit(1)).alias("rows"))
             .withColumn("source", F.lit("mapping"))
             .unionByName(skills.where(F.col("skill_cd").isNotNull())
                          .groupBy(F.col("skill_cd").alias("code"))
                          .agg(F.count(F.lit(1)).alias("rows"))
                          .withColumn("source", F.lit("skill"))))
    canon = codes.withColumn("canonical", canonical_code("code"))
    spread = (canon.groupBy("canonical").agg(F.count_distinct("code").alias("_codes"))
              .where((F.col("_codes") >= 2) & (F.col("canonical") != F.lit(""))))
    return canon.join(spread, "canonical", "left_semi").select("canonical", "code", "source", "rows")


def member_skill_intervals(skills: DataFrame) -> DataFrame:
    """Maximal runs of consecutive days on which a member currently holds a code.

    Gaps-and-islands: after de-duplicating (member, code, day), ``day - rank``
    is constant within a run.  Each window partition holds one member's days
    for one code, at most one row per calendar day.
    """
    days = (_current_usable_skills(skills)
            .select("team_member_id", "skill_cd", "effective_dt").distinct())
    order = Window.partitionBy("team_member_id", "skill_cd").orderBy("effective_dt")
    island = F.date_sub(F.col("effective_dt"), F.row_number().over(order))
    return (days.withColumn("_island", island)
            .groupBy("team_member_id", "skill_cd", "_island")
            .agg(F.min("effective_dt").alias("from_dt"), F.max("effective_dt").alias("to_dt"),
                 F.count(F.lit(1)).cast("int").alias("days"))
            .drop("_island"))


def _t(spark: SparkSession, tables_dir: str) -> Tables:
    return Tables(spark, tables_dir)


def run_late_supply_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return late_supply_rows(t.demand_stream_supply, t.demand_stream_supply_skill)


def run_duplicate_current_supply(spark: SparkSession, tables_dir: str) -> DataFrame:
    return duplicate_current_supply(_t(spark, tables_dir).demand_stream_supply)


def run_multi_stream_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    return multi_stream_members(_t(spark, tables_dir).demand_stream_supply)


def run_skill_holder_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return skill_holder_counts(_t(spark, tables_dir).demand_stream_supply_skill)


def run_supply_without_skills(spark: SparkSession, tables_dir: str, as_of: str = AS_OF,
                              days: int = DAYS) -> DataFrame:
    t = _t(spark, tables_dir)
    return supply_without_skills(t.skill_group_stream, t.demand_stream_supply,
                                 t.demand_stream_supply_skill, as_of, days)


def run_stream_day_supply_counts(spark: SparkSession, tables_dir: str, as_of: str = AS_OF,
                                 days: int = DAYS) -> DataFrame:
    t = _t(spark, tables_dir)
    return stream_day_supply_counts(t.skill_group_stream, t.demand_stream_supply,
                                    t.demand_stream_supply_skill, as_of, days)


def run_approx_distinct_members_per_stream_day(spark: SparkSession, tables_dir: str,
                                               as_of: str = AS_OF, days: int = DAYS) -> DataFrame:
    t = _t(spark, tables_dir)
    return approx_distinct_members_per_stream_day(t.skill_group_stream, t.demand_stream_supply,
                                                  as_of, days)


def run_unmatchable_links(spark: SparkSession, tables_dir: str, as_of: str = AS_OF) -> DataFrame:
    t = _t(spark, tables_dir)
    return unmatchable_links(t.skill_group_stream, t.skill_group_mapping, as_of)


def run_requirement_changes(spark: SparkSession, tables_dir: str, t1: str = "2023-06-01 00:00:00",
                            t2: str = AS_OF) -> DataFrame:
    return requirement_changes(_t(spark, tables_dir).skill_group_mapping, t1, t2)


def run_redundant_skill_groups(spark: SparkSession, tables_dir: str,
                               as_of: str = AS_OF) -> DataFrame:
    return redundant_skill_groups(_t(spark, tables_dir).skill_group_mapping, as_of)


def run_frequent_skill_sets(spark: SparkSession, tables_dir: str, min_percent: float = 1,
                            as_of: str = AS_OF) -> DataFrame:
    t = _t(spark, tables_dir)
    return frequent_skill_sets(t.skill_group_mapping, t.demand_stream_supply_skill, min_percent, as_of)


def run_skill_code_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return skill_code_variants(t.skill_group_mapping, t.demand_stream_supply_skill)


def run_member_skill_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return member_skill_intervals(_t(spark, tables_dir).demand_stream_supply_skill)
