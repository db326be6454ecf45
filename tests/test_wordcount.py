"""Word splitting and counting on lines built here, plus bounds of the estimates."""

from __future__ import annotations

import re
import unicodedata
from collections import Counter

import regex

from skillgrid.plans import wordcount
from skillgrid.sources.tables import read_table

# Lines made up for the test: punctuation, digits, apostrophes, underscores,
# ligatures, CJK, composed and decomposed accents, Greek final sigma.
LINES = [
    "The cat, the cat.",
    "\"don't\" x1y a_b",
    "café 你好，世界",
    "123 ...",
    "",
    "   ",
    "na" + "ı" + "ve naïve naïve",
    "Straße STRASSE straße ﬁne",
    "ΟΔΟΣ οδός\tΣΑΣ",
]


def python_words(line: str) -> list[str]:
    return regex.findall(r"\p{L}+", line)


def lines_df(spark):
    return spark.createDataFrame([(i, f"f{i % 3}", i, v) for i, v in enumerate(LINES)],
                                 "line_id long, file_name string, line_no int, value string")


def test_word_count_matches_python(spark):
    got = {r.word: r["count"] for r in wordcount.word_count(lines_df(spark)).collect()}
    want = Counter(w for line in LINES for w in python_words(line))
    assert got == dict(want)
    assert "nai" in got and "ve" in got  # a combining mark splits a word
    assert "" not in got


def test_lowercase_count_matches_python_lower(spark):
    got = {r.word: r["count"] for r in wordcount.word_count_lowercase(lines_df(spark)).collect()}
    want = Counter(w.lower() for line in LINES for w in python_words(line))
    assert got == dict(want)
    assert got["strasse"] == 1 and got["straße"] == 2


def test_corpus_totals(spark):
    row = wordcount.corpus_totals(lines_df(spark)).first()
    assert row.files == 3 and row.lines == len(LINES) and row.empty_lines == 1
    assert row.lines_without_words == 3
    assert row.words == sum(len(python_words(x)) for x in LINES)


def test_top_k_breaks_ties_by_word(spark):
    got = [(r["rank"], r.word) for r in wordcount.top_k_words(lines_df(spark), 3).collect()]
    counts = Counter(word for line in LINES for word in python_words(line))
    assert [w for _, w in got] == sorted(counts, key=lambda w: (-counts[w], w.encode()))[:3]
    assert [k for k, _ in got] == [1, 2, 3]


def test_estimates_on_real_corpus(spark, sf001):
    lines = read_table(spark, sf001, "text_lines")
    exact = wordcount.corpus_totals(lines).first().distinct_words
    est = wordcount.approx_distinct_words(lines).first().distinct_words_est
    assert abs(est - exact) <= 0.02 * exact
    counts = {r.word: r["count"] for r in wordcount.word_count(lines).collect()}
    total = sum(counts.values())
    heavy = {r.word: r.count_est for r in wordcount.heavy_hitter_words(lines).collect()}
    assert {w for w, c in counts.items() if c >= 0.001 * total} <= set(heavy)
    assert all(counts[w] >= (0.001 - 0.0001) * total for w in heavy)


def test_normalization_is_not_applied(spark):
    composed, decomposed = "naïve", unicodedata.normalize("NFD", "naïve")
    df = spark.createDataFrame([(0, "f", 1, composed), (1, "f", 2, decomposed)],
                               "line_id long, file_name string, line_no int, value string")
    got = {r.word for r in wordcount.word_count(df).collect()}
    assert got == {"naïve", "nai", "ve"}
    assert re.fullmatch(r"[^\d]+", "".join(got))
