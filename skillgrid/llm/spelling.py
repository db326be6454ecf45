"""Spelling variants of words, by permuterm rotations.

A word gets a terminator and is turned around at every place: "cat$" gives "at$c",
"t$ca", "$cat" and "cat$". In sorted order, rotations that begin alike stand together,
and the last character of a rotation is the one that an edit changes. So "at$" is the
beginning of "at$c" and "at$b" (cat and bat, one letter replaced) and all of the word
"at" (one letter deleted). Words one edit apart always meet in such a group. Its members
differ in a single character, so no group is larger than the alphabet. Groups are sorted
and scanned once: a member learns how many neighbours it has there and which is the most
frequent, so pairs are never written.
"""

from __future__ import annotations

import re
from collections import Counter
from zlib import crc32

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skillgrid.llm.text import encoded
from skillgrid.session import materialize, temporary_tables

# Lower-cased Latin letters up to U+00FF, in UTF-8.
_ASCII_RUN, _LATIN_RUN = re.compile(rb"[a-z]+"), re.compile(rb"(?:[a-z]+|\xc3[\x80-\xbf])+")
# Distinct words that a task counts before it passes the counts on.
TASK_WORDS = 500_000


def vocabulary(docs: DataFrame, least_letters: int = 5, least_count: int = 3, slips: int = 97) -> DataFrame:
    """Words of all texts of `docs` (doc_id, text) with their counts: word, n.

    Words are runs of [A-Za-zÀ-ÿ] with A-Z lower-cased. About one in `slips` of
    the pairs of document and word is counted with a letter missing, always the same one,
    as a typing error would leave it; 0 counts all words as they are. Only words with at
    least `least_letters` letters and `least_count` uses are returned. NULL and empty texts
    have no words; a NULL doc_id counts as an empty one.
    """
    def flush(totals: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(totals, pa.binary()).cast(pa.string()), pa.array(totals.values(), pa.int64())], names=["word", "n"])

    def count(batches):
        totals = Counter()
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                data = encoded(text.as_py()).lower()
                found = Counter((_ASCII_RUN if data.isascii() else _LATIN_RUN).findall(data))
                start = crc32(b"%s:" % encoded(doc_id))
                for word, n in found.items():
                    # Letters have one byte or more.
                    if len(word) >= least_letters:
                        if slips and not (chance := crc32(word, start)) % slips:
                            word = _without(word, chance)
                        totals[word] += n
                if len(totals) >= TASK_WORDS:
                    yield flush(totals)
                    totals.clear()
        if totals:
            yield flush(totals)

    return (docs.select(F.col("doc_id").cast("string"), "text").mapInArrow(count, "word string, n long")
            .where(F.char_length("word") >= least_letters)
            .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count))


def _without(word: bytes, chance: int) -> bytes:
    """`word` without its letter numbered `chance`, from 0 and again from the start."""
    letters = word.decode()
    at = chance % len(letters)
    return (letters[:at] + letters[at + 1:]).encode()


def neighbours(words: DataFrame) -> DataFrame:
    """The words of `words` (word, n) that have others one edit away: word, n_near, near, near_n.

    An edit inserts, deletes or replaces one character. n_near counts the neighbours, and
    `near` is the one with the largest n (near_n), of equals the first in code-point order.
    `words` must not repeat a word or hold the terminator; NULL and empty words have no
    neighbours.
    """
    rotations = (words.where("word <> ''").select("n", F.explode(_rotations(F.col("word"))).alias("r"))
                 .select("n", "r.beginning", "r.last", "r.counts"))
    group = Window.partitionBy("beginning").orderBy("order", "last")
    everyone = group.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    member = F.struct("order", "last")
    changed, longer = F.col("last") != "", (F.col("last") != "") & F.col("counts")
    scanned = rotations.withColumn("order", -F.col("n")).select(
        "*", F.count("*").over(everyone).alias("members"), F.count_if(longer).over(everyone).alias("n_longer"),
        # The whole beginning, which is a member without a last character, is one word at most.
        F.min(F.when(~changed, F.col("order"))).over(everyone).alias("shorter"),
        F.first(F.when(changed, member), ignorenulls=True).over(everyone).alias("best"),
        F.nth_value(F.when(changed, member), 2, ignoreNulls=True).over(everyone).alias("second"),
        F.first(F.when(longer, member), ignorenulls=True).over(everyone).alias("best_longer"),
    ).where("members > 1")

    def word(last: Column) -> Column:
        """The word that a rotation comes from."""
        parts = F.split("beginning", r"\$")
        return F.concat(parts[1], last, parts[0])

    def named(found: Column) -> Column:
        return F.when(found.isNotNull(), F.struct(found["order"].alias("order"), word(found["last"]).alias("word")))

    has_shorter = F.col("counts") & F.col("shorter").isNotNull()
    replaced = F.when(F.col("best") == member, F.col("second")).otherwise(F.col("best"))
    deleted = F.when(has_shorter, F.struct(F.col("shorter").alias("order"), word(F.lit("")).alias("word")))
    n_changed = F.col("members") - F.col("shorter").isNotNull().cast("int")
    found = scanned.select(
        word(F.col("last")).alias("word"),
        F.when(changed, n_changed - 1 + has_shorter.cast("int")).otherwise(F.col("n_longer")).alias("n_near"),
        F.when(changed, F.least(named(replaced), deleted)).otherwise(named(F.col("best_longer"))).alias("near"))
    return (found.where("n_near > 0").groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min("near").alias("near"))
            .select("word", "n_near", F.col("near.word").alias("near"), (-F.col("near.order")).alias("near_n")))


def _rotations(word: Column) -> Column:
    """Beginnings of the rotations of a word, as (beginning, last, counts).

    With `last` taken off, a rotation meets the words that have another character there,
    or none. Where a letter repeats the one before it, deleting either gives the same
    word, so `counts` is true for the first one only. The whole rotations, with an empty
    `last`, meet the words that have one character more.
    """
    def turned(at: Column, skipped: int) -> Column:
        return F.concat(F.substring(word, at + 1 + skipped, F.char_length(word)), F.lit("$"), F.substring(word, F.lit(1), at))

    def letter(at: Column) -> Column:
        return F.substring(word, at + 1, F.lit(1))

    places = F.sequence(F.lit(0), F.char_length(word))
    whole = F.transform(places, lambda at: F.struct(
        turned(at, 0).alias("beginning"), F.lit("").alias("last"), F.lit(True).alias("counts")))
    shortened = F.transform(F.slice(places, F.lit(1), F.char_length(word)), lambda at: F.struct(
        turned(at, 1).alias("beginning"), letter(at).alias("last"),
        ((at == 0) | (letter(at) != F.substring(word, at, F.lit(1)))).alias("counts")))
    return F.concat(whole, shortened)


def spelling_variants(words: DataFrame, times: float = 2) -> DataFrame:
    """Groups the spellings in `words` (word, n): word, n, form, form_n, n_near, root.

    `form` is the word's most frequent neighbour (see `neighbours`) if that is at least
    `times` as frequent as the word itself, else NULL; `times` must be above 1. `root` is
    where the forms lead, from a word to its form and so on, and the word itself if it has
    no form. A chain of forms is short, as counts grow by `times` with each step.
    """
    words = materialize(words.select("word", "n"), "words")
    with temporary_tables(words.sparkSession) as keep:
        has_form = F.col("near_n") >= F.col("n") * times
        forms = keep(words.join(neighbours(words), "word", "left").select(
            "word", "n", F.when(has_form, F.col("near")).alias("form"), F.when(has_form, F.col("near_n")).alias("form_n"),
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near")), "forms")
        roots, steps = forms.where("form IS NOT NULL").select("word", F.col("form").alias("root")), 1
        while steps:
            # Each round doubles the part of a chain that a word has followed.
            further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
            followed = materialize(roots.join(further, "root", "left").select(
                "word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")), "roots")
            steps, roots = followed.where("moved").count(), followed.drop("moved")
        roots = keep(roots, "roots")
    return forms.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))


def run_spelling_variants(spark: SparkSession, tables: str) -> DataFrame:
    """Spelling variants among the frequent words of the `documents` table."""
    return spelling_variants(vocabulary(spark.read.parquet(f"{tables}/documents.parquet")))
