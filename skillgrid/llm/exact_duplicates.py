"""Exact duplicates by a tree merge of sorted digest runs, in DataFrame operations only.

Every input partition reduces its rows to a run: one entry for each distinct
text, with the identifier to keep and the number of copies. Runs then meet in
rounds. In each round the partitions that differ in one digit of their number
exchange entries, so that every partition receives eight runs and keeps the
digests that carry its digit; equal entries merge and the smallest identifier
stays. After the last round a digest is at one partition only.

A text that makes up a third of the table therefore never meets in one task: a
merge gets at most one entry for it from each of eight partitions. Entries merge
only if digest, length and a second hash of the text all agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skillgrid.llm.text import ascii_lower
from skillgrid.session import materialize

# Partitions have numbers of ROUNDS digits with DIGIT_BITS bits each.
DIGIT_BITS, ROUNDS = 3, 2

_TEXT_KEY = ["digest", "n_bytes", "second_hash"]


def exact_duplicates(docs: DataFrame, keep_largest: bool = False) -> DataFrame:
    """Which row of each group of equal texts stays.

    Texts are equal if identical after lower-casing A-Z; NULL equals the empty
    text. One row per row of `docs` (doc_id, text): doc_id, keep_id (doc_id of
    the row that stays: the smallest, or with `keep_largest` the largest),
    group_size, kept and text_sha256 (lower-case hex). Exactly one row of a group
    stays, also among rows that repeat a doc_id; a NULL doc_id stays only if the
    group has no other.
    """
    text = ascii_lower(F.col("text")).cast("binary")
    # Written once: the row number must not change between the merge and the join back.
    rows = materialize(
        docs.select("doc_id", text.alias("bytes"))
        .select("doc_id", F.unhex(F.sha2("bytes", 256)).alias("digest"),
                F.octet_length("bytes").alias("n_bytes"), F.xxhash64("bytes").alias("second_hash"),
                F.monotonically_increasing_id().alias("row_number")), "digests")
    order = F.bitwise_not(F.col("doc_id")) if keep_largest else F.col("doc_id")
    runs = rows.select(
        _number(F.spark_partition_id()).alias("node"), *_TEXT_KEY,
        F.struct(F.col("doc_id").isNull().alias("unnamed"), order.alias("order"),
                 F.col("row_number"), F.col("doc_id")).alias("stays"),
        F.lit(1).cast("long").alias("copies"))
    for level in range(ROUNDS):
        runs = _merge(_exchange(runs, level))
    merged = runs.select(*_TEXT_KEY, F.col("stays.doc_id").alias("keep_id"),
                         F.col("stays.row_number").alias("keep_row"), F.col("copies").alias("group_size"))
    return (rows.join(merged, _TEXT_KEY)
            .select("doc_id", "keep_id", "group_size",
                    (F.col("row_number") == F.col("keep_row")).alias("kept"),
                    F.lower(F.hex("digest")).alias("text_sha256")))


def run_exact_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Equal texts of the `documents` table; the newest (largest doc_id) stays."""
    return exact_duplicates(spark.read.parquet(f"{tables}/documents.parquet"), keep_largest=True)


def _number(value: Column) -> Column:
    return value.cast("long").bitwiseAND(F.lit(2 ** (DIGIT_BITS * ROUNDS) - 1))


def _exchange(runs: DataFrame, level: int) -> DataFrame:
    """Entries move to the node whose digit at `level` is the text's own."""
    digit = F.lit((2**DIGIT_BITS - 1) << (DIGIT_BITS * level))
    differs = F.col("node").bitwiseXOR(_number(F.col("second_hash"))).bitwiseAND(digit)
    return runs.withColumn("node", F.col("node").bitwiseXOR(differs))


def _merge(runs: DataFrame) -> DataFrame:
    """Sorts what a node has received by digest and merges equal entries."""
    return runs.groupBy("node", *_TEXT_KEY).agg(F.min("stays").alias("stays"),
                                                F.sum("copies").alias("copies"))
