"""Benchmark items in documents, also with other numbers, names or units.

Words become templates: a number with its unit of measure, a run of capitalised
words (a name) and a unit alone each turn into one placeholder of their type, other
words into themselves in lower case. Windows of consecutive template words are hashed
on both sides and joined. A document holds an item if the windows that they share, at
nearby offsets, cover most of the item and the placeholders are filled consistently:
where the item repeats a value, the document repeats its own value for it. Offsets
differ where the document has a word more or less than the item.

A second set of windows keeps names as plain words, so that a copy in other
letter case is found too.

Document windows go through a bit table of the items' windows first. Its size is
fixed; it only saves rows from the join, which decides.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, StructType

from skillgrid.llm.bits import BITS, bit_table
from skillgrid.llm.text import mix, windows

WINDOW_WORDS = 8
COVERAGE = 0.8

UNITS = frozenset(
    "mm cm m km mg g kg t ml cl l ms s sec min h hr hrs mph kmh km/h inch inches ft feet yd yards mile miles "
    "oz lb lbs pound pounds meter meters metre metres kilometer kilometers kilometre kilometres gram grams "
    "kilogram kilograms liter liters litre litres second seconds minute minutes hour hours day days week weeks "
    "month months year years cent cents dollar dollars euro euros usd eur gbp percent % ° °c °f".split())
_NUMBER = re.compile(r"[-+]?[$€£]?\d[\d.,:/]*")
_WINDOW = "start long, window long, slots array<long>, places array<long>"
_NAME, _NUMBER_ALONE, _UNIT = 1, 2, 3
# Placeholder values stand apart from word hashes by their low bit.
_TYPES = {kind: np.uint64(xxhash.xxh3_64_intdigest(kind)) for kind in ("number", "name", "unit")}


def contaminated(docs: DataFrame, items: DataFrame, coverage: float = COVERAGE) -> DataFrame:
    """The items that documents hold: doc_id, item_id, coverage, exact.

    `docs` has doc_id and text, `items` has item_id and text. One row for each
    document and item whose shared windows cover at least `coverage` of the item's
    words; `exact` says that all its covered numbers, names and units are the same.
    NULL and empty texts hold nothing and are in nothing, as rows with a NULL id.
    An item shorter than a window counts as one window. Repeated rows give one row.
    """
    spark = docs.sparkSession
    targets = (items.where("item_id IS NOT NULL").select(F.col("item_id").alias("id"), "text")
               .mapInArrow(_window_rows(None), f"id long, length long, size long, {_WINDOW}")
               .dropDuplicates(["id", "start", "window"]))
    sizes = [row["size"] for row in targets.select("size").distinct().collect()]
    table = spark.sparkContext.broadcast({"bits": bit_table(targets, F.col("window")), "sizes": sizes})
    found = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").alias("id"), "text").mapInArrow(
        _window_rows(table), f"id long, length long, size long, {_WINDOW}")
    targets = targets.select(F.col("id").alias("item_id"), "length", "size", "window",
                             F.col("start").alias("item_start"), F.col("slots").alias("item_slots"), F.col("places").alias("item_places"))
    shared = (found.select(F.col("id").alias("doc_id"), "start", "size", "window", "slots")
              .join(targets, ["window", "size"])
              # A window of placeholders alone says something by its values only.
              .where(F.exists("item_slots", lambda value: value == 0) | (F.col("slots") == F.col("item_slots")))
              .withColumn("at", F.col("start") - F.col("item_start")))
    # Offsets up to a quarter of the item apart meet in one of two overlapping ranges. An item
    # has a bounded number of windows, and so has a group.
    near = F.floor(F.col("at") / (F.floor(F.col("length") / 4) + 2))
    return (shared.withColumn("near", F.explode(F.array(near, near + 1)))
            .groupBy("doc_id", "item_id", "near", "length")
            .agg(F.collect_set(F.struct("at", "item_places", "item_slots", "slots")).alias("hits"))
            .withColumn("judged", _judge("length", "hits"))
            .where(F.col("judged.consistent") & (F.col("judged.coverage") >= coverage))
            .groupBy("doc_id", "item_id")
            .agg(F.max("judged.coverage").alias("coverage"), F.max("judged.exact").alias("exact")))


def decontaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The rows of `docs` that hold none of `items`; rows with a NULL doc_id stay."""
    return docs.join(contaminated(docs, items).select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def run_contaminated(spark: SparkSession, tables: str) -> DataFrame:
    """Items of the `benchmark` table that rows of `documents` hold."""
    return contaminated(spark.read.parquet(f"{tables}/documents.parquet"),
                        spark.read.parquet(f"{tables}/benchmark.parquet"))


def template(word: str) -> tuple[int, int, int, int, int]:
    """Hashes of a word's template, of its plain form, and of its value as a placeholder.

    Then what it can be joined with (a name, a number without a unit, or a unit) and
    whether punctuation after it keeps the next word apart. Other punctuation around a
    word does not count; a word of punctuation alone is all zeros. The value is 0 for
    words that are no placeholder.
    """
    bare = word.strip("\"'`.,;:!?()[]{}<>*_|#&…“”‘’«»-–—/\\~^=") if word != "%" else word
    if not bare:
        return 0, 0, 0, 0, 0
    lower = bare.lower()
    plain = value = xxhash.xxh3_64_intdigest(lower.encode("utf-8", "replace")) | 1
    number = _NUMBER.match(bare)
    rest = lower[number.end():] if number else ""
    closed = int(word.rstrip("\"'`)]}>*_”’»")[-1:] in tuple(".,;:!?"))
    if number and (not rest or rest in UNITS):
        kind, part = "number", 0 if rest else _NUMBER_ALONE
        if rest:
            value = int(_joined(*(np.array([xxhash.xxh3_64_intdigest(x.encode()) | 1 for x in (number[0], rest)],
                                           np.uint64), np.arange(2), np.zeros(1, int)))[0])
    elif lower in UNITS:
        kind, part = "unit", _UNIT
    elif bare[0].isupper():
        kind, part = "name", _NAME
    else:
        return plain, plain, 0, 0, closed
    masked = int(_TYPES[kind])
    return masked, plain if kind == "name" else masked, value, part, closed


def _joined(values: np.ndarray, positions: np.ndarray, heads: np.ndarray) -> np.ndarray:
    """One value for each run of words that starts at `heads`; a single word keeps its own."""
    later = positions > 0
    values = values.copy()
    values[later] = mix(values[later] + positions[later].astype(np.uint64)) & ~np.uint64(1)
    out = np.add.reduceat(values, heads)
    # Values of runs are even, those of single words odd.
    out[np.diff(np.append(heads, len(values))) > 1] &= ~np.uint64(1)
    return out


class TemplateTable:
    """Remembers the templates of words; forgets all beyond `limit` words."""

    def __init__(self, limit: int = 200_000):
        self.limit, self.places, self.codes = limit, {}, np.zeros((1024, 5), np.uint64)

    def __call__(self, words: list[str]) -> np.ndarray:
        """A row of `template` values for each word."""
        if len(self.places) > self.limit:
            self.places.clear()
        new = set(words).difference(self.places)
        if new:
            start, end = len(self.places), len(self.places) + len(new)
            if end > len(self.codes):
                self.codes = np.concatenate([self.codes, np.zeros((end, 5), np.uint64)])
            self.codes[start:end] = [template(word) for word in new]
            self.places.update(zip(new, range(start, end)))
        return self.codes[np.fromiter(map(self.places.__getitem__, words), np.int64, len(words))]


def _views(text: str | None, table: TemplateTable) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Templates of a text, and the same with names as words.

    Each has hashes, values, and the place of each word among the templates.
    """
    found = text.split() if text else []
    codes = table(found)
    codes = codes[codes[:, 0] != 0]
    if not len(codes):
        return [(codes[:, 0], codes[:, 2], np.zeros(0, int))] * 2
    values, part = codes[:, 2], codes[:, 3]
    follows = np.zeros(len(codes), bool)
    named = (part[1:] == _NAME) & (part[:-1] == _NAME)
    measured = (part[1:] == _UNIT) & (part[:-1] == _NUMBER_ALONE)
    follows[1:] = (named | measured) & (codes[:-1, 4] == 0)
    heads, places = np.flatnonzero(~follows), np.cumsum(~follows) - 1
    joined = _joined(values, np.arange(len(codes)) - heads[places], heads)
    apart = ~follows | (part == _NAME)
    return [(codes[heads, 0], joined, np.arange(len(heads))),
            (codes[apart, 1], np.where(part == _NAME, values, joined[places])[apart], places[apart])]


def _window_rows(bits):
    """Rows for the windows of each text, or for those in the bit table `bits`."""
    def rows(batches):
        table, seen = TemplateTable(), bits.value if bits else None
        for batch in batches:
            out = {name: [] for name in ("id", "length", "size", "start", "window", "slots", "places")}
            for key, text in zip(batch["id"].to_pylist(), batch["text"]):
                views = _views(text.as_py(), table)
                length = len(views[0][0])
                for view, (words, values, places) in enumerate(views):
                    for size in {min(WINDOW_WORDS, len(words))} if seen is None else seen["sizes"]:
                        if not 0 < size <= len(words):
                            continue
                        # A short item of names alone is known by its words only.
                        if seen is None and view == 0 and size < WINDOW_WORDS and values.all():
                            continue
                        hashes = windows(words, size)
                        starts = np.arange(len(hashes))
                        if seen is not None:
                            starts = np.flatnonzero(seen["bits"][hashes % np.uint64(BITS)])
                        out["id"] += [key] * len(starts)
                        out["length"] += [length] * len(starts)
                        out["size"] += [size] * len(starts)
                        out["start"] += places[starts].tolist()
                        out["window"] += hashes[starts].view(np.int64).tolist()
                        out["slots"] += [values[s:s + size].view(np.int64) for s in starts]
                        out["places"] += [places[s:s + size] if seen is None else None for s in starts]
            yield pa.RecordBatch.from_arrays(
                [pa.array(values, pa.list_(pa.int64()) if name in ("slots", "places") else pa.int64())
                 for name, values in out.items()], names=list(out))
    return rows


_VERDICT = (StructType().add("coverage", DoubleType()).add("consistent", BooleanType())
            .add("exact", BooleanType()))


@F.pandas_udf(_VERDICT)
def _judge(length: pd.Series, hits: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([judged(*row) for row in zip(length, hits)], columns=_VERDICT.names)


def judged(length: int, hits: list) -> tuple[float, bool, bool]:
    """Coverage of an item by shared windows, and how its placeholders are filled there.

    Offsets are taken by their number of windows. Each adds the places that those before
    it left open, unless the placeholders would then be filled inconsistently.
    """
    by_offset = {}
    for hit in hits:
        by_offset.setdefault(hit["at"], []).append(hit)
    covered, values, exact = set(), {}, False
    for _, found in sorted(by_offset.items(), key=lambda item: (-len(item[1]), item[0])):
        added, filled = set(), {value: set(fillings) for value, fillings in values.items()}
        here = {}
        for hit in found:
            for place, value, filling in zip(hit["item_places"], hit["item_slots"], hit["slots"]):
                if place not in covered:
                    added.add(place)
                    if value:
                        here.setdefault((place, value), set()).add(filling)
        # A name at the item's edge may be joined with one outside it, so the others go first.
        for (place, value), fillings in sorted(here.items(), key=lambda item: item[0][0] in (0, length - 1)):
            fillings = {value} if value in fillings else fillings
            run = all(filling % 2 == 0 for filling in fillings)
            if place not in (0, length - 1) or not run or value not in filled:
                filled.setdefault(value, set()).update(fillings)
        # One value may be broken, as by a typing error, but not a tenth of them.
        if added and sum(len(fillings) > 1 for fillings in filled.values()) <= len(filled) / 10:
            covered, values = covered | added, filled
            exact = all(fillings == {value} for value, fillings in filled.items())
    return len(covered) / length, bool(covered), exact
