"""Phrase search against a plain search over made-up lines."""

from __future__ import annotations

import random
import uuid
from collections import Counter

from skillgrid.plans.phrases import search_phrases, word_places
from skillgrid.sources.versions import replace_table

LINES = "line_id long, value string"


def plain_search(lines, phrase, max_span):
    for line_id, text in lines:
        ws, size = (text or "").split(), len(phrase)
        spans = [end - begin for begin in range(len(ws)) for end in range(begin + 1, len(ws) + 1)
                 if not Counter(phrase) - Counter(ws[begin:end])]
        if spans and min(spans) <= max_span:
            yield (" ".join(phrase), line_id, min(spans),
                   sum(ws[at:at + size] == phrase for at in range(len(ws))))


def test_search_in_a_stored_index(spark):
    rng = random.Random(4)
    lines = [(i, " ".join(rng.choices("abcde", k=rng.randint(0, 14)))) for i in range(200)] + [(200, None)]
    name = f"word_places_{uuid.uuid4().hex}"
    replace_table(word_places(spark.createDataFrame(lines + lines[:20], LINES)), name)
    phrases = [["a", "b"], ["a", "a", "b"], ["c"], ["a", "a", "a"], ["e", "d", "c", "b"], ["x", "a"], ["a", "b"]]
    for max_span in (3, 6):
        got = [tuple(row) for row in search_phrases(spark.table(name), phrases, max_span).collect()]
        want = [row for phrase in phrases[:-1] for row in plain_search(lines, phrase, max_span)]
        assert sorted(got) == sorted(want) and len(got) > 200


def test_words_are_runs_of_letters_and_may_be_missing(spark):
    lines = spark.createDataFrame([(1, "É-é x's"), (2, "")], LINES)
    assert [tuple(r) for r in search_phrases(word_places(lines), [["é", "x", "s"]]).collect()] == [("é x s", 1, 3, 1)]
    assert search_phrases(word_places(lines), []).count() == 0
    assert search_phrases(word_places(lines.limit(0)), [["x"]]).count() == 0
