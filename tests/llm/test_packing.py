"""Packing into fixed-length sequences, against the tokenizer's own ids and best fit."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from skillgrid.llm import packing

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
TEXTS = [
    "One, two.  Three", "", None, "it's i'm don't 12 3a,b.,", "Istanbul İstanbul ΣΑΣ x́y É é ÷ª",
    "a\x1cb a\xa0b ​ x", "<|endoftext|> end", "<|ENDOFTEXT|> end", "œuvre straße " * 900, "word " * 9000,
    "same text"] + ["same text"] * 30


def best_fit(lengths: list[int], size: int) -> int:
    """Sequences that best-fit decreasing needs."""
    rooms: list[int] = []
    for length in sorted(lengths, reverse=True):
        fitting = [room for room in rooms if room >= length]
        if fitting:
            rooms.remove(min(fitting))
        rooms.append((min(fitting) if fitting else size) - length)
    return len(rooms)


@pytest.fixture(scope="module")
def packed(spark):
    docs = spark.createDataFrame([(i, text, "x") for i, text in enumerate(TEXTS)], "doc_id long, text string, offset string")
    return packing.pack(packing.token_pieces(docs.repartition(5), FILE)).toPandas()


def test_pieces_hold_the_tokenizers_own_ids(packed):
    tokenizer = Tokenizer.from_file(FILE)
    for doc_id, text in enumerate(TEXTS):
        rows = packed[packed.doc_id == doc_id].sort_values("piece")
        ids = np.frombuffer(b"".join(rows.ids), "<u4").tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        assert rows.piece.tolist() == list(range(len(rows)))
        assert (rows.length.iloc[:-1] == 4096).all()
        assert rows.start.tolist() == [4096 * i for i in range(len(rows))]


def test_sequences_have_no_gaps(packed):
    for _, rows in packed.sort_values("offset").groupby("sequence_id"):
        assert rows.offset.tolist() == [0, *np.cumsum(rows.length)[:-1]]
        assert rows.length.sum() <= 4096


def test_joined_sequences_hold_every_piece(spark, packed):
    table = spark.createDataFrame(packed[["doc_id", "length", "ids", "sequence_id", "offset"]])
    sequences = packing.packed_sequences(table).toPandas()
    for row in sequences.itertuples():
        rows = packed[packed.sequence_id == row.sequence_id].sort_values("offset")
        assert bytes(row.ids) == b"".join(rows.ids) and list(row.doc_ids) == rows.doc_id.tolist()


@pytest.mark.parametrize("seed", range(6))
def test_plan_places_every_document_once(seed):
    rng = np.random.default_rng(seed)
    size = [60, 97, 256][seed % 3]
    lengths = np.clip(rng.lognormal(np.log(size / 6), 1, 3000 if seed else 3).astype(int), 1, size)
    histogram = np.bincount(lengths, minlength=size + 1)
    plan = packing.plan_sequences(histogram)
    used = {}
    for length in np.flatnonzero(histogram):
        for rank in range(histogram[length]):
            row = np.searchsorted(plan["key"], packing._key(length, rank), side="right") - 1
            nth = rank - plan["first"][row]
            start = plan["offset"][row] + nth % plan["each"][row] * length
            used.setdefault(plan["sequence"][row] + nth // plan["each"][row], []).append((start, start + length))
    for places in used.values():
        places.sort()
        assert [start for start, _ in places] == [0, *(end for _, end in places[:-1])]
        assert places[-1][1] <= size
    assert len(used) <= best_fit(lengths.tolist(), size) + 1


def test_patterns_take_most_of_a_large_histogram():
    histogram = np.bincount(np.random.default_rng(1).integers(1, 97, 1_000_000), minlength=97)
    patterns, repeats = packing.fit_patterns(histogram)
    assert (patterns.sum(axis=1) == 96).all() and (repeats >= 0).all()
    used = np.bincount(patterns.ravel(), np.repeat(repeats, 3), 97)[1:]
    assert np.minimum(used, histogram[1:]).sum() > 0.5 * histogram.sum()


def test_odd_tables(spark):
    empty = packing.token_pieces(spark.createDataFrame([], "doc_id long, text string"), FILE)
    assert packing.pack(empty).count() == 0
    rows = spark.createDataFrame([(None, "a b"), (1, "a b"), (1, "a b")], "doc_id long, text string")
    out = packing.pack(packing.token_pieces(rows, FILE).withColumn("Offset", F.lit("kept")).withColumn("part", F.lit(7)))
    assert sorted(row["offset"] for row in out.collect()) == [0, 3, 6]
    with pytest.raises(ValueError):
        packing.pack(spark.createDataFrame([(9,)], "length long"), 8)
