"""Search for phrases in a positional word index.

The index has a row for each word and line with the word's places in the line. It is
computed once and stored; a search reads only the rows of its own words:

    replace_table(word_places(lines), "word_places")
    search_phrases(spark.table("word_places"), [["to", "be"]])

Rows are stored in order of word and line, so Parquet's minimum and maximum values lead a
search to its files, and a word that most lines hold is spread over several of them.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skillgrid.functions.text import words
from skillgrid.session import materialize
from skillgrid.sources.tables import Tables

MAX_SPAN = 10
# Farther away than any place in a line.
_NOWHERE = -(1 << 30)


def word_places(lines: DataFrame, text: str = "value") -> DataFrame:
    """(word, line_id, places): where in each line a word stands, counted from 0.

    Rows that repeat a line with its id add nothing.
    """
    return (lines.select("line_id", F.posexplode(words(text)).alias("place", "word"))
            .groupBy("word", "line_id").agg(F.array_sort(F.collect_set("place")).alias("places"))
            .repartitionByRange("word", "line_id").sortWithinPartitions("word", "line_id"))


def search_phrases(index: DataFrame, phrases: Sequence[Sequence[str]], max_span: int = MAX_SPAN) -> DataFrame:
    """Lines that hold all words of a phrase within `max_span` words, in any order.

    `phrases` lists each phrase's words. One row per phrase and line: span, the length in
    words of the shortest stretch with every word as often as the phrase has it, and
    exact_hits, how often the phrase stands there word for word.
    """
    asked = [(" ".join(phrase), word, number, len(set(phrase)), times,
              [at for at, other in enumerate(phrase) if other == word])
             for phrase in dict.fromkeys(map(tuple, phrases))
             for number, (word, times) in enumerate(Counter(phrase).items())]
    needs = index.sparkSession.createDataFrame(
        asked, "phrase string, word string, number int, n_words int, times int, offsets array<int>")
    places = F.col("places")
    # Each stretch that begins and ends with the word and has it often enough.
    runs = F.transform(F.slice(places, F.col("times"), F.size(places)), lambda end, i: F.struct(
        end.alias("end"), F.get(places, i).alias("begin"), F.col("number").alias("number")))
    starts = F.transform("offsets", lambda offset: F.transform(places, lambda place: place - offset))
    found = (index.where(F.col("word").isin(sorted({row[1] for row in asked})))
             .join(F.broadcast(needs), "word").where(F.size(places) >= F.col("times"))
             .groupBy("phrase", "line_id", "n_words")
             .agg(F.flatten(F.collect_list(runs)).alias("runs"), F.flatten(F.collect_list(starts)).alias("starts"),
                  F.count("*").alias("n_found"))
             .where(F.col("n_found") == F.col("n_words")))
    hits = F.size(F.aggregate("starts", F.col("starts")[0], F.array_intersect))
    return (found.select("phrase", "line_id", _shortest_span("runs", "n_words").alias("span"),
                         hits.cast("bigint").alias("exact_hits"))
            .where(F.col("span") <= max_span))


def _shortest_span(runs: str, n_words: str) -> Column:
    """Goes through the runs by their end and keeps the latest begin of every word."""
    def step(state: Column, run: Column) -> Column:
        begins = F.transform(state["begins"], lambda begin, number: F.when(
            number == run["number"], run["begin"]).otherwise(begin))
        return F.struct(begins.alias("begins"),
                        F.least(state["span"], run["end"] - F.array_min(begins) + 1).alias("span"))

    nowhere = F.struct(F.array_repeat(F.lit(_NOWHERE), F.col(n_words)).alias("begins"), F.lit(-_NOWHERE).alias("span"))
    return F.aggregate(F.array_sort(runs), nowhere, step, lambda state: state["span"])


def opening_phrases(lines: DataFrame, n_lines: int = 10, n_words: int = 3, text: str = "value") -> list[list[str]]:
    """The first words of the `n_lines` first lines that have as many."""
    rows = (lines.select("line_id", F.slice(words(text), 1, n_words).alias("phrase"))
            .where(F.size("phrase") == n_words).orderBy("line_id", "phrase").limit(n_lines).collect())
    return [row["phrase"] for row in rows]


def run_phrase_search(spark: SparkSession, tables_dir: str, max_span: int = MAX_SPAN) -> DataFrame:
    """Index the text lines and look for the openings of the first ones."""
    lines = Tables(spark, tables_dir).text_lines
    return search_phrases(materialize(word_places(lines), "word-places"), opening_phrases(lines), max_span)
