"""Joins on likeness: members with mostly the same skills, and codes one typing error apart.

Neither compares every row with every other one. Rows meet only where they share a
signature that two alike rows must share, and the exact test runs on these.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skillgrid.functions import temporal
from skillgrid.functions.codes import usable_code
from skillgrid.session import materialize
from skillgrid.sources.tables import Tables

AS_OF = temporal.DEFAULT_AS_OF
DAYS = temporal.DEFAULT_DAYS
# Numbers of 64 bits that sum up a set of codes, and parts into which the sets with one code are dealt.
BITMAPS = 8
CODE_PARTS = 8


def similar_sets(sets: DataFrame, min_similarity: float) -> DataFrame:
    """Pairs of different arrays of ``sets`` (skills) that overlap enough: set_a, set_b, shared_skills, similarity.

    ``skills`` must hold distinct arrays of distinct codes. Similarity is the number of
    shared codes divided by that of all codes of both. Each set is reduced to a prefix of
    its rarest codes, so long that two similar sets have one in common there. Most sets that
    meet are far from similar, which their sizes and bitmaps show; only the others' codes are compared.
    """
    counts = sets.select(F.explode("skills").alias("code")).groupBy("code").agg(F.count("*").alias("n"))
    size, key = F.size("skills"), F.xxhash64("skills")
    prefix = size - F.ceil(size * min_similarity - 1e-9).cast("int") + 1
    met = (sets.select("skills", F.explode("skills").alias("code")).join(counts, "code").groupBy("skills")
           .agg(F.array_sort(F.collect_list(F.struct("n", "code"))).alias("ordered"))
           .select(key.alias("key"), size.alias("size"), *code_bitmaps("skills"),
                   F.explode(F.slice("ordered.code", F.lit(1), prefix)).alias("code")))
    a, b = (met.select("code", part.alias("part"), *(F.col(c).alias(f"{c}_{side}") for c in met.columns if c != "code"))
            for side, part in (("a", F.pmod("key", F.lit(CODE_PARTS)).cast("int")),
                               ("b", F.explode(F.sequence(F.lit(0), F.lit(CODE_PARTS - 1))))))
    # Every bit that differs stands for at least one code that only one of the sets has.
    differing = sum((F.bit_count(F.col(f"bits{i}_a").bitwiseXOR(F.col(f"bits{i}_b"))) for i in range(BITMAPS)), F.lit(0))
    # Few bytes make many pairs, so tasks are dealt by number, not by size.
    tasks = int(sets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    likely = (a.repartition(tasks, "code", "part").join(b, ["code", "part"])
              .where((F.col("key_a") <= F.col("key_b"))
                     & (differing * (1 + min_similarity) <= (F.col("size_a") + F.col("size_b")) * (1 - min_similarity) + 1e-6))
              .select("key_a", "key_b").distinct())
    # Different sets may share a key, so the sets themselves decide.
    first, second = (sets.select(key.alias(f"key_{side}"), F.col("skills").alias(f"skills_{side}")) for side in "ab")
    shared = F.size(F.array_intersect("set_a", "set_b"))
    union = F.size("set_a") + F.size("set_b") - F.col("shared_skills")
    return (likely.join(first, "key_a").join(second, "key_b")
            .where((F.col("key_a") < F.col("key_b")) | (F.col("skills_a") < F.col("skills_b")))
            .select(F.least("skills_a", "skills_b").alias("set_a"), F.greatest("skills_a", "skills_b").alias("set_b"))
            .withColumn("shared_skills", shared).withColumn("similarity", F.col("shared_skills") / union)
            .where(F.col("similarity") >= min_similarity))


def code_bitmaps(codes: str) -> list[Column]:
    """An array's codes as bits of ``BITMAPS`` numbers, each code at a place given by its hash."""
    places = F.transform(codes, lambda code: F.pmod(F.xxhash64(code), F.lit(64 * BITMAPS)).cast("int"))
    return [F.aggregate(F.filter(places, lambda at: F.floor(at / 64) == i), F.lit(0).cast("bigint"),
                        lambda bits, at: bits.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("bigint"), at % 64)))
            .alias(f"bits{i}") for i in range(BITMAPS)]


def similar_members(skills: DataFrame, min_similarity: float = 0.6, as_of: str = AS_OF, days: int = DAYS) -> DataFrame:
    """Pairs of members whose current skills over the horizon are mostly the same.

    Members with equal sets are matched as one, then every pair is listed.
    """
    held = (skills.where(temporal.is_current() & temporal.in_horizon(as_of, days)
                         & F.col("team_member_id").isNotNull() & usable_code("skill_cd"))
            .groupBy("team_member_id").agg(F.array_sort(F.collect_set("skill_cd")).alias("skills"))
            .transform(materialize))
    sets = held.select("skills").distinct()
    size = F.size("skills")
    equal = sets.select(F.col("skills").alias("set_a"), F.col("skills").alias("set_b"), size.alias("shared_skills"),
                        F.lit(1.0).alias("similarity"))
    a, b = (held.select(F.col("team_member_id").alias(f"member_{side}"), F.col("skills").alias(f"set_{side}"))
            for side in "ab")
    pairs = similar_sets(sets, min_similarity).union(equal).join(a, "set_a").join(b, "set_b")
    return (pairs.where((F.col("set_a") != F.col("set_b")) | (F.col("member_a") < F.col("member_b")))
            .select(F.least("member_a", "member_b").alias("member_a"), F.greatest("member_a", "member_b").alias("member_b"),
                    F.col("shared_skills").cast("bigint").alias("shared_skills"), "similarity"))


def skill_code_typos(mapping: DataFrame, skills: DataFrame) -> DataFrame:
    """Pairs of codes one typing error apart, with the rows that hold each.

    An error adds, removes or replaces a character or swaps two neighbours. Two such codes
    are equal once a character is taken from one or both, so they meet at what is left.
    """
    codes = (mapping.select(F.col("skill_type_cd").alias("code")).unionByName(skills.select(F.col("skill_cd").alias("code")))
             .where(usable_code("code")).groupBy("code").agg(F.count("*").alias("rows")).transform(materialize))
    code, size = F.col("code"), F.char_length("code")
    shorter = F.transform(F.sequence(F.lit(1), size), lambda at: _joined(code, at - 1, F.lit(""), at + 1))
    left = codes.select("code", "rows", F.explode(F.array_distinct(F.concat(F.array(code), shorter))).alias("left"))
    a, b = (left.select("left", F.col("code").alias(f"code_{side}"), F.col("rows").alias(f"rows_{side}")) for side in "ab")
    pairs = a.join(b, "left").where("code_a < code_b").drop("left").distinct()
    first, second = F.col("code_a"), F.col("code_b")
    swapped = F.exists(F.sequence(F.lit(1), F.greatest(F.char_length(first) - 1, F.lit(1))), lambda at: _joined(
        first, at - 1, F.concat(F.substring(first, at + 1, F.lit(1)), F.substring(first, at, F.lit(1))), at + 2) == second)
    return (pairs.where((F.levenshtein(first, second) == 1) | swapped)
            .select("code_a", "code_b", "rows_a", "rows_b"))


def _joined(text: Column, before: Column, between: Column, after: Column) -> Column:
    """The first ``before`` characters of a text, ``between``, and those from number ``after`` on."""
    return F.concat(F.substring(text, F.lit(1), before), between, F.substring(text, after, F.char_length(text)))


def run_similar_members(spark: SparkSession, tables_dir: str, min_similarity: float = 0.6, as_of: str = AS_OF,
                        days: int = DAYS) -> DataFrame:
    return similar_members(Tables(spark, tables_dir).demand_stream_supply_skill, min_similarity, as_of, days)


def run_skill_code_typos(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return skill_code_typos(t.skill_group_mapping, t.demand_stream_supply_skill)
