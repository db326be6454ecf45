"""Texts rearranged for fill-in-the-middle training.

A text is cut into units, each a word with the white space before it; white space at the
end is a unit of its own. Two random cuts between units part it into prefix, middle and
suffix, which are then written in another order behind markers.

Cuts are found without looking at single characters. The UTF-8 bytes of many texts are
read as 64-bit words; arithmetic on whole words marks the bytes that end a unit, and a
bit count for each word gives running numbers of units. A search in these finds the word
that holds the wanted unit's end, and the last few bits are told apart within that word.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
# Bytes of text looked at together; a longer text is looked at by itself.
BYTES_AT_ONCE = 8_000_000

_HIGH = np.uint64(0x8080808080808080)
_LOW = np.uint64(0x7F7F7F7F7F7F7F7F)
_BYTE, _TOP = np.uint64(8), np.uint64(56)


def _each(value: int) -> np.uint64:
    """A 64-bit word with `value` in every byte."""
    return np.uint64(0x0101010101010101 * value)


def space_marks(words: np.ndarray) -> np.ndarray:
    """The high bit of every byte that is ASCII white space (0x20, 0x09 to 0x0D)."""
    other = words ^ _each(0x20)
    is_blank = ~(((other & _LOW) + _LOW) | other)
    low = words & _LOW
    is_control = (low + _each(0x80 - 0x09)) & ~(low + _each(0x80 - 0x0E)) & ~words
    return (is_blank | is_control) & _HIGH


def unit_marks(data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit words over `data` with the high bit of each byte that ends a unit.

    `data` holds the texts' bytes one after the other, and `ends` where each one ends.
    """
    padded = np.full(-(-len(data) // 8) * 8, 0x20, np.uint8)
    padded[:len(data)] = data
    spaces = space_marks(padded.view("<u8"))
    following = spaces >> _BYTE
    following[:-1] |= spaces[1:] << _TOP
    marks = ~spaces & following & _HIGH
    # A text's last byte ends a unit in any case, white space or not.
    last = np.unique(ends[np.diff(ends, prepend=0) > 0]) - 1
    marks.view(np.uint8)[last] = 0x80
    return marks


def nth_marks(marks: np.ndarray, numbers: np.ndarray, running: np.ndarray) -> np.ndarray:
    """Positions of the marks numbered `numbers` (from 1); `running` counts them by word."""
    word = np.searchsorted(running, numbers)
    within = numbers - (running[word] - np.bitwise_count(marks[word]))
    bits = marks[word].reshape(-1, 1).view(np.uint8) >> 7
    return word * 8 + (np.cumsum(bits, axis=1, dtype=np.uint8) < within[:, None]).sum(axis=1)


def cuts(data: np.ndarray, ends: np.ndarray, first: np.ndarray, second: np.ndarray):
    """Units of each text, and the bytes before its two cuts.

    A text of n units is cut after `first` % (n + 1) and `second` % (n + 1) units, the
    smaller one first.
    """
    starts = np.concatenate([[0], ends[:-1]])
    if not len(data):
        return np.zeros(len(ends), np.int64), starts * 0, starts * 0
    marks = unit_marks(data, ends)
    running = np.cumsum(np.bitwise_count(marks), dtype=np.int64)

    def before(position):
        """Marks at the bytes before each position."""
        word, byte = position // 8, position % 8
        inside = marks[np.minimum(word, len(marks) - 1)].view(np.uint64) & ((np.uint64(1) << (byte * 8).astype(np.uint64)) - np.uint64(1))
        return np.concatenate([[0], running])[word] + np.bitwise_count(inside)

    earlier = before(starts)
    units = before(ends) - earlier
    places = []
    for choice in (np.minimum(first % (units + 1), second % (units + 1)),
                   np.maximum(first % (units + 1), second % (units + 1))):
        at, some = np.zeros(len(ends), np.int64), choice > 0
        at[some] = nth_marks(marks, (earlier + choice)[some], running) + 1 - starts[some]
        places.append(at)
    return units, *places


@F.arrow_udf(StructType().add("units", LongType()).add("first", LongType()).add("second", LongType()))
def cut_places(text: pa.Array, first: pa.Array, second: pa.Array) -> pa.Array:
    """`cuts` for a column of texts: units, and bytes before the first and second cut."""
    data = np.frombuffer(text.buffers()[2] or b"", np.uint8)
    offsets = np.frombuffer(text.buffers()[1], "<i8" if pa.types.is_large_string(text.type) else "<i4")
    offsets = offsets[text.offset:text.offset + len(text) + 1].astype(np.int64)
    choices, found, row = (np.asarray(first), np.asarray(second)), [], 0
    while row < len(text):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + BYTES_AT_ONCE, side="right")) - 1)
        found.append(cuts(data[offsets[row]:offsets[end]], offsets[row + 1:end + 1] - offsets[row],
                          *(choice[row:end] for choice in choices)))
        row = end
    columns = [np.concatenate(column) for column in zip(*found)] or [np.zeros(0, np.int64)] * 3
    return pa.StructArray.from_arrays([pa.array(column, pa.int64()) for column in columns],
                                      names=["units", "first", "second"])


def fill_in_middle(docs: DataFrame, seed: int = 42, rate: int = 50, suffix_first: int = 80) -> DataFrame:
    """The texts of `docs` (doc_id, text) rearranged: doc_id, units, form, prefix, middle, suffix, output.

    Of all texts `rate` percent are rearranged, and of these `suffix_first` percent have
    form "spm" (suffix, prefix, middle), the others "psm" (prefix, suffix, middle). The
    rest are "plain": output is the text, and the three parts are NULL. So are empty and
    NULL texts and those that contain a marker, whose parts could not be told apart. All
    choices depend on `seed` and doc_id only, so that a task that runs again repeats
    them; rows that share a doc_id share them, and a NULL doc_id counts as an empty one.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    chance = [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]
    text = F.coalesce("text", F.lit(""))
    marked = F.contains(text, F.lit(PREFIX)) | F.contains(text, F.lit(SUFFIX)) | F.contains(text, F.lit(MIDDLE))
    form = (F.when((text == "") | marked | (chance[2] % 100 >= rate), "plain")
            .when(chance[3] % 100 < suffix_first, "spm").otherwise("psm"))
    rows = (docs.select("doc_id", text.alias("text"), form.alias("form"), chance[0].alias("a"), chance[1].alias("b"))
            .withColumn("cut", cut_places("text", "a", "b")))
    data, first, second = F.col("text").cast("binary"), F.col("cut.first"), F.col("cut.second")
    parts = {"prefix": F.substring(data, F.lit(1), first.cast("int")),
             "middle": F.substring(data, (first + 1).cast("int"), (second - first).cast("int")),
             "suffix": F.substring(data, (second + 1).cast("int"), F.octet_length(data))}
    rows = rows.select("doc_id", F.col("cut.units").alias("units"), "form", "text", *(
        F.when(F.col("form") != "plain", part.cast("string")).alias(name) for name, part in parts.items()))
    output = (F.when(F.col("form") == "psm", F.concat(F.lit(PREFIX), "prefix", F.lit(SUFFIX), "suffix", F.lit(MIDDLE), "middle"))
              .when(F.col("form") == "spm", F.concat(F.lit(SUFFIX), "suffix", F.lit(PREFIX), "prefix", F.lit(MIDDLE), "middle"))
              .otherwise(F.col("text")))
    return rows.select("doc_id", "units", "form", "prefix", "middle", "suffix", output.alias("output"))


def original_text(output: Column, form: Column) -> Column:
    """The text that `fill_in_middle` rearranged, from its output and form alone."""
    others, middle = F.substring_index(output, MIDDLE, 1), F.substring_index(output, MIDDLE, -1)

    def parts(second_marker: str) -> tuple[Column, Column]:
        first = F.substring(F.substring_index(others, second_marker, 1), F.lit(len(PREFIX) + 1), F.char_length(output))
        return first, F.substring_index(others, second_marker, -1)

    prefix, suffix = parts(SUFFIX)
    late_suffix, late_prefix = parts(PREFIX)
    return (F.when(form == "psm", F.concat(prefix, middle, suffix))
            .when(form == "spm", F.concat(late_prefix, middle, late_suffix)).otherwise(output))


def run_fill_in_middle(spark: SparkSession, tables: str) -> DataFrame:
    """How each text of the `documents` table is rearranged, with digests of the output and of the text rebuilt."""
    rows = fill_in_middle(spark.read.parquet(f"{tables}/documents.parquet"))
    return rows.select(
        "doc_id", F.col("units").alias("n"), "form",
        F.char_length("prefix").cast("long").alias("prefix_chars"),
        F.char_length("middle").cast("long").alias("middle_chars"),
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(original_text(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
