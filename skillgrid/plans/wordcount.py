"""Word counting over a corpus of text lines.

All counts are one ``groupBy`` with map-side partial aggregation, so a Zipf
head word costs one partial count per task, not one row per occurrence on one
reducer.  Splitting is the JVM regex ``\\p{L}+``; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skillgrid.functions.text import words
from skillgrid.session import materialize
from skillgrid.sources.tables import Tables

# Relative standard error of the distinct-word sketch: 0.5% keeps a 2% bound
# four standard errors away.
DISTINCT_WORDS_RSD = 0.005


def word_count(lines: DataFrame, text: str = "value") -> DataFrame:
    """(word, count) over all lines; case and form kept."""
    return (lines.select(F.explode(words(text)).alias("word"))
            .groupBy("word").agg(F.count(F.lit(1)).alias("count")))


def word_count_per_file(lines: DataFrame, text: str = "value",
                        file_col: str = "file_name") -> DataFrame:
    return (lines.select(file_col, F.explode(words(text)).alias("word"))
            .groupBy(file_col, "word").agg(F.count(F.lit(1)).alias("count")))


def word_count_lowercase(lines: DataFrame, text: str = "value") -> DataFrame:
    """Counts of words lower-cased after splitting (Unicode default lower-casing,
    no full case folding); the lower-cased word is not split again."""
    return (lines.select(F.explode(words(text)).alias("word"))
            .select(F.lower("word").alias("word"))
            .groupBy("word").agg(F.count(F.lit(1)).alias("count")))


def top_k_words(lines: DataFrame, k: int = 100, text: str = "value") -> DataFrame:
    """The k most frequent words, ties broken by the word in code-point order.

    ``orderBy(...).limit(k)`` plans as a per-partition top-k and a merge of k
    rows per partition; only the final k rows are ranked in one task.
    """
    top = word_count(lines, text).orderBy(F.desc("count"), F.asc("word")).limit(int(k))
    rank = F.row_number().over(Window.orderBy(F.desc("count"), F.asc("word")))
    return top.select(rank.alias("rank"), "word", "count")


def word_document_frequency(lines: DataFrame, text: str = "value",
                            file_col: str = "file_name") -> DataFrame:
    """Per word: number of files containing it and total occurrences."""
    return (word_count_per_file(lines, text, file_col)
            .groupBy("word").agg(F.count(F.lit(1)).alias("files"),
                                 F.sum("count").alias("count")))


def tf_idf(lines: DataFrame, text: str = "value", file_col: str = "file_name") -> DataFrame:
    """How characteristic each word is of each file: its share of the file's words
    times ln(files / files with the word).

    Lines without a file name count as one file. The per-file counts are written
    once by the shuffle and reduced to a row per file and a row per word.
    """
    counts = word_count_per_file(lines, text, file_col)
    files = lines.select(file_col).distinct().agg(F.count(F.lit(1))).scalar()
    totals = counts.groupBy(F.col(file_col).alias("_file")).agg(F.sum("count").alias("_total"))
    spread = counts.groupBy("word").agg(F.count(F.lit(1)).alias("_files"))
    weight = F.col("count") / F.col("_total") * F.ln(files / F.col("_files"))
    return (counts.join(totals, F.col(file_col).eqNullSafe(F.col("_file"))).join(spread, "word")
            .select(file_col, "word", weight.alias("weight")))


def corpus_totals(lines: DataFrame, text: str = "value", file_col: str = "file_name") -> DataFrame:
    """One row: files, lines, empty lines, lines without words, words, distinct words.

    Line-level totals and the distinct-word count are two aggregates; they are
    combined by a union and a final one-row aggregate instead of a join.
    """
    n_words = F.size(words(text))
    per_line = lines.agg(
        F.count_distinct(file_col).alias("files"),
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col(text) == F.lit(""), 1)).alias("empty_lines"),
        F.count(F.when(n_words == 0, 1)).alias("lines_without_words"),
        F.coalesce(F.sum(n_words), F.lit(0)).alias("words"),
        F.lit(None).cast("bigint").alias("distinct_words"))
    distinct = word_count(lines, text).agg(F.count(F.lit(1)).alias("distinct_words"))
    both = per_line.unionByName(distinct, allowMissingColumns=True)
    return both.agg(*[F.max(c).cast("bigint").alias(c) for c in
                      ["files", "lines", "empty_lines", "lines_without_words", "words",
                       "distinct_words"]])


def approx_distinct_words(lines: DataFrame, text: str = "value",
                          rsd: float = DISTINCT_WORDS_RSD) -> DataFrame:
    """HyperLogLog++ estimate of the number of distinct words (one pass, no shuffle
    of words: each task ships one fixed-size sketch)."""
    return (lines.select(F.explode(words(text)).alias("word"))
            .agg(F.approx_count_distinct("word", rsd).cast("double").alias("distinct_words_est")))


def heavy_hitter_words(lines: DataFrame, phi: float = 0.001, eps: float = 0.0001,
                       text: str = "value") -> DataFrame:
    """Words making up at least ``phi`` of all occurrences, with their counts.

    Counts come from the distributed word count (partial aggregation), so
    ``count_est`` is exact - within any ``eps`` - and the threshold compares
    against the exact total through a scalar subquery; nothing is collected.
    """
    counts = word_count(lines, text)
    total = counts.agg(F.sum("count")).scalar()
    return (counts.where(F.col("count") >= F.lit(float(phi)) * total)
            .select("word", F.col("count").cast("double").alias("count_est")))


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Tables(spark, tables_dir).text_lines


def word_associations(lines: DataFrame, text: str = "value", reach: int = 5, min_count: int = 5,
                      min_score: float = 10.83) -> DataFrame:
    """Ordered pairs of words up to ``reach`` apart that occur together more than by chance.

    ``score`` is the log-likelihood ratio of the pair's two-by-two table.  How many pairs a
    word begins or ends follows from its places in the lines, so only pairs are counted
    as pairs, and rare ones are dropped before they meet those totals.
    """
    found = lines.select(words(text).alias("ws"))
    size = F.size("ws")
    placed = found.select(F.posexplode("ws").alias("at", "word"), size.alias("size"))
    totals = (placed.groupBy("word")
              .agg(F.sum(F.least(F.lit(reach), F.col("size") - F.col("at") - 1)).alias("begins"),
                   F.sum(F.least(F.lit(reach), F.col("at"))).alias("ends")).transform(materialize))
    total = F.lit(totals.agg(F.sum("begins")).first()[0]).cast("double")
    pair = F.explode(F.flatten(F.transform("ws", lambda first, at: F.transform(
        F.slice("ws", at + 2, F.lit(reach)), lambda second: F.struct(first.alias("first_word"), second.alias("second_word"))))))
    pairs = (found.select(pair.alias("pair")).groupBy("pair.first_word", "pair.second_word")
             .agg(F.count("*").alias("pair_count")).where(F.col("pair_count") >= min_count))
    cells = (pairs.join(totals.select(F.col("word").alias("first_word"), "begins"), "first_word")
             .join(totals.select(F.col("word").alias("second_word"), "ends"), "second_word"))
    both, row, column = (F.col(c).cast("double") for c in ("pair_count", "begins", "ends"))

    def cell(seen: Column, in_row: Column, in_column: Column) -> Column:
        return F.when(seen == 0, 0.0).otherwise(seen * F.log(seen * total / (in_row * in_column)))

    score = 2 * (cell(both, row, column) + cell(row - both, row, total - column)
                 + cell(column - both, total - row, column) + cell(total - row - column + both, total - row, total - column))
    return (cells.select("first_word", "second_word", "pair_count", (row * column / total).alias("expected"), score.alias("score"))
            .where((F.col("pair_count") > F.col("expected")) & (F.col("score") >= min_score)))


def run_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return word_count(_lines(spark, tables_dir))


def run_word_count_per_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    return word_count_per_file(_lines(spark, tables_dir))


def run_word_count_lowercase(spark: SparkSession, tables_dir: str) -> DataFrame:
    return word_count_lowercase(_lines(spark, tables_dir))


def run_top_k_words(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    return top_k_words(_lines(spark, tables_dir), k)


def run_word_document_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return word_document_frequency(_lines(spark, tables_dir))


def run_tf_idf(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tf_idf(_lines(spark, tables_dir))


def run_corpus_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return corpus_totals(_lines(spark, tables_dir))


def run_approx_distinct_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_distinct_words(_lines(spark, tables_dir))


def run_approx_heavy_hitter_words(spark: SparkSession, tables_dir: str, phi: float = 0.001,
                                  eps: float = 0.0001) -> DataFrame:
    return heavy_hitter_words(_lines(spark, tables_dir), phi, eps)


def run_word_associations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return word_associations(Tables(spark, tables_dir).text_lines)
