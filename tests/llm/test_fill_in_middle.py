"""Fill-in-the-middle texts, against a version that reads characters one by one."""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pytest

from skillgrid.llm import fill_in_middle as fim

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")
TEXTS = ["", None, " ", "a", " a", "a ", "Über  die\tBrücke\n\ngehen ", "x <P> y", "a <S", "\x08\x0e\x1f\x21 \x0b\x0c\r b",
         "　\xa0 €uro 😀 zwei", "one two three four five six seven eight", "<", "word " * 5000, "\x89\xa0 \x7f"]


def expected(doc_id: int, text: str | None) -> tuple:
    text, units = text or "", UNIT.findall(text or "")
    digest = hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i:8 * i + 8], 16) for i in range(4)]
    a, b = sorted([h[0] % (len(units) + 1), h[1] % (len(units) + 1)])
    prefix, middle, suffix = ("".join(part) for part in (units[:a], units[a:b], units[b:]))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 50:
        return len(units), "plain", None, None, None, text
    if h[3] % 100 < 80:
        return len(units), "spm", prefix, middle, suffix, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", prefix, middle, suffix, f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("bytes_at_once", [8_000_000, 50])
def test_equals_the_plain_version(spark, monkeypatch, bytes_at_once):
    monkeypatch.setattr(fim, "BYTES_AT_ONCE", bytes_at_once)
    texts = TEXTS * 30
    docs = spark.createDataFrame([(i, text, 0) for i, text in enumerate(texts)], "doc_id long, text string, form int")
    rows = fim.fill_in_middle(docs).withColumn("back", fim.original_text(fim.F.col("output"), fim.F.col("form"))).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row["doc_id"]]
        assert tuple(row[1:7]) == expected(row["doc_id"], text)
        assert row["back"] == (text or "")
    assert {row["form"] for row in rows} == {"plain", "psm", "spm"}


def test_marks_of_every_byte():
    data = np.arange(256, dtype=np.uint8)
    marks = fim.space_marks(data.view("<u8")).view(np.uint8)
    assert np.flatnonzero(marks).tolist() == [9, 10, 11, 12, 13, 32]
    assert set(marks.tolist()) == {0, 0x80}


def test_odd_tables(spark):
    assert fim.fill_in_middle(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    rows = fim.fill_in_middle(spark.createDataFrame([(None, "a b"), (5, "a b"), (5, "a b")], "doc_id long, text string"))
    found = [tuple(row) for row in rows.where("doc_id = 5").collect()]
    assert rows.count() == 3 and found[0] == found[1]
