"""Spelling variants, against comparing all pairs of words."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter

from skillgrid.llm import spelling


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def expected(words: dict[str, int]) -> dict[str, tuple]:
    out, forms = {}, {}
    for word, n in words.items():
        near = sorted((-m, other) for other, m in words.items() if one_edit(word, other))
        forms[word] = near[0][1] if near and -near[0][0] >= 2 * n else None
        out[word] = (n, forms[word], -near[0][0] if forms[word] else None, len(near))
    for word in words:
        root = word
        while forms[root]:
            root = forms[root]
        out[word] += (root,)
    return out


def test_equals_all_pairs(spark):
    rng = random.Random(3)
    words = {"".join(rng.choices("abé", k=rng.randint(1, 6))): rng.choice([1, 2, 3, 5, 9, 30, 200]) for _ in range(600)}
    words |= {"aaaaa": 4, "aaaa": 4, "zz": 1}
    # A chain of forms, each twice as frequent as the one before.
    chain = "qrstuvwxyz"
    words |= {chain[:10 - i] + "#" * i: 2**i for i in range(10)}
    table = spark.createDataFrame(list(words.items()), "word string, n long").repartition(7)
    rows = spelling.spelling_variants(table).select("word", "n", "form", "form_n", "n_near", "root").collect()
    assert {row[0]: tuple(row[1:]) for row in rows} == expected(words)


def test_vocabulary(spark, monkeypatch):
    monkeypatch.setattr(spelling, "TASK_WORDS", 20)
    rng = random.Random(5)
    pool = ["Straße", "strasse", "ÉCOLE", "école", "x×y÷zz", "naïveté", "abcde", "ABCDE", "ab", "Ωabcdef", "don't", "aĀbcdef"]
    texts = [None, "", "--"] + [" ".join(rng.choices(pool, k=20)) for _ in range(400)]
    counts = Counter()
    for doc_id, text in enumerate(texts):
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = "".join(c.lower() if c.isascii() else c for c in run)
            chance = zlib.crc32(f"{doc_id}:{run}".encode())
            if chance % 97 == 0:
                at = chance % len(run)
                run = run[:at] + run[at + 1:]
            counts[run] += 1
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    rows = spelling.vocabulary(docs).collect()
    assert {row["word"]: row["n"] for row in rows} == {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}


def test_odd_tables(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert spelling.spelling_variants(spelling.vocabulary(empty)).count() == 0
    words = spark.createDataFrame([(None, 3), ("", 2), ("a", 1)], "word string, n long")
    assert {row["word"]: row["n_near"] for row in spelling.spelling_variants(words).collect()} == {None: 0, "": 0, "a": 0}
