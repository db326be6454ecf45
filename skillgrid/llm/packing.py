"""Documents packed into fixed-length token sequences, from few-document length patterns.

How many sequences a corpus needs depends on its document lengths only, so the plan is
made from their histogram, which has one entry for each length up to a sequence's:

1. Patterns of two or three lengths that fill a sequence exactly are enumerated.
2. Non-negative least squares fits how often each pattern is repeated, so that the
   patterns together use up the histogram; repeats are rounded down.
3. What is left goes, longest first, to the fullest sequence that has room for it.

The plan says for the n-th document of a length where it goes. Its size depends on the
sequence length, not on the corpus, so workers get it whole and place documents without
meeting each other. Spark numbers the documents of a length by running sums over the
tasks' own counts: no length's documents gather anywhere.
"""

from __future__ import annotations

import os
import re
import string
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import WhitespaceSplit

from skillgrid.llm.word_ids import WordIds, ids_of_each, ids_of_joined, special_tokens, text_groups
from skillgrid.session import materialize

SEQUENCE_TOKENS = 4096
FIT_ROUNDS = 300
# Three-document patterns for each longest length.
SPLITS = 12
TEXTS_AT_ONCE = 500

_PIECES = "doc_id long, piece int, start long, length long, ids binary"
_PLAIN_WORD = re.compile(rb" [a-z]+")
# Lower-cases A-Z and makes white space a space.
_TO_WORDS = bytes.maketrans(string.ascii_uppercase.encode() + b"\t\n\v\f\r", string.ascii_lowercase.encode() + b" " * 5)


def token_pieces(docs: DataFrame, tokenizer_file: str, end_id: int = 1,
                 most_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """The token ids of every whole text of `docs` (doc_id, text), in pieces.

    Each document ends with `end_id`; a NULL or empty text is that id alone. Only longer
    documents than `most_tokens` are cut; their last piece may be shorter. A piece has
    doc_id, piece (from 0), start (the document's ids before it), length, and ids as
    little-endian unsigned 32-bit integers. Rows that repeat a doc_id are documents of
    their own, and a NULL doc_id is kept.
    """
    step, end = most_tokens * 4, np.array([end_id], "<u4").tobytes()

    def encode(batches):
        encoder = worker_encoder(tokenizer_file)
        for group, texts in text_groups(batches):
            found = [(doc_id, ids + end) for doc_id, ids in zip(group, encoder.encode(texts))]
            for start in range(0, len(found), TEXTS_AT_ONCE):
                rows = [(doc_id, at // step, at // 4, ids[at:at + step])
                        for doc_id, ids in found[start:start + TEXTS_AT_ONCE] for at in range(0, len(ids), step)]
                doc_ids, pieces, starts, ids = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(doc_ids, pa.int64()), pa.array(pieces, pa.int32()), pa.array(starts, pa.int64()),
                     pa.array([len(part) // 4 for part in ids], pa.int64()), pa.array(ids, pa.binary())],
                    names=["doc_id", "piece", "start", "length", "ids"])

    return docs.select("doc_id", "text").mapInArrow(encode, _PIECES)


def pack(pieces: DataFrame, sequence_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """Adds sequence_id and offset to the rows of `pieces` (length and any others).

    The pieces of a sequence follow one another without gaps from offset 0 and have at
    most `sequence_tokens` tokens together. Lengths must lie between 1 and that number.
    An empty table needs no sequence. Columns named sequence_id or offset are replaced.
    """
    kept = pieces.drop("sequence_id", "offset")
    names = kept.columns
    own = StructType([StructField(f"c{i}", field.dataType) for i, field in enumerate(kept.schema)])
    length = f"c{[name.lower() for name in names].index('length')}"
    schema = StructType([*own, StructField("part", LongType()), StructField("nth", LongType())])
    # Written once, so that a row keeps its number.
    numbered = materialize(kept.toDF(*own.names).mapInArrow(_numbered(length), schema), "pieces")
    counts = materialize(numbered.groupBy("part", F.col(length).alias("tokens")).agg(F.count("*").alias("n")), "lengths")
    histogram = np.zeros(sequence_tokens + 1, np.int64)
    for row in counts.groupBy("tokens").agg(F.sum("n").alias("n")).collect():
        if row["tokens"] is None or not 0 < row["tokens"] <= sequence_tokens:
            raise ValueError(f"A piece of {row['tokens']} tokens does not fit a sequence of {sequence_tokens}")
        histogram[row["tokens"]] = row["n"]
    plan = pieces.sparkSession.sparkContext.broadcast(plan_sequences(histogram))
    earlier = Window.partitionBy("tokens").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(F.col("part").alias("of_part"), "tokens",
                           F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    ranked = numbered.join(starts, (F.col("part") == F.col("of_part")) & (F.col(length) == F.col("tokens")))
    placed = (ranked.select(*own.names, (F.col("before") + F.col("nth")).alias("rank"))
              .mapInArrow(_placed(length, plan), StructType([*own, StructField("sequence_id", LongType()),
                                                             StructField("offset", LongType())])))
    return placed.toDF(*names, "sequence_id", "offset")


def packed_sequences(packed: DataFrame) -> DataFrame:
    """The sequences of `pack`: sequence_id, doc_ids, lengths and the joined ids.

    Needs the columns doc_id, length and ids. A sequence has a bounded number of tokens.
    """
    return (packed.groupBy("sequence_id")
            .agg(F.array_sort(F.collect_list(F.struct("offset", "doc_id", "length", F.hex("ids").alias("ids")))).alias("p"))
            .select("sequence_id", F.col("p.doc_id").alias("doc_ids"), F.col("p.length").alias("lengths"),
                    F.unhex(F.array_join("p.ids", "")).alias("ids")))


def run_packing(spark: SparkSession, tables: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where the pieces of the `documents` table go, with a checksum of their ids."""
    file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = token_pieces(spark.read.parquet(f"{tables}/documents.parquet"), file)
    return pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def plan_sequences(histogram: np.ndarray) -> dict[str, np.ndarray]:
    """Where the documents of each length go; `histogram[n]` counts those of n tokens.

    Each row of the plan holds the documents of one `length` whose ranks start at
    `first`: `each` of them, one after the other from `offset` on, in every sequence from
    `sequence` on. `key` orders rows by length and rank.
    """
    left = histogram.copy()
    ranks = np.zeros_like(left)
    rows, sequences = [], 0

    def put(length, count, each, sequence, offset):
        rows.append((length, ranks[length], each, sequence, offset))
        ranks[length] += count
        left[length] -= count

    patterns, repeats = fit_patterns(histogram)
    for pattern, repeat in zip(patterns.tolist(), repeats.tolist()):
        lengths = [length for length in pattern if length]
        repeat = min(repeat, *(left[n] // lengths.count(n) for n in lengths))
        if repeat > 0:
            offset = 0
            for length in lengths:
                put(length, repeat, 1, sequences, offset)
                offset += length
            sequences += repeat

    size = len(histogram) - 1
    # Ranges of sequences with the same room, by room; a bit of `rooms` for each that has any.
    ranges, rooms = [[] for _ in range(size + 1)], 0
    for length in range(size, 0, -1):
        while left[length]:
            fitting = rooms >> length
            if fitting:
                room = length + (fitting & -fitting).bit_length() - 1
                sequence, count = ranges[room].pop()
            else:
                room, sequence, count = size, sequences, int(left[length] // (size // length)) or 1
                sequences += count
            each = min(room // length, int(left[length]))
            used = min(count, int(left[length]) // each)
            put(length, used * each, each, sequence, size - room)
            ranges[room - each * length].append((sequence, used))
            rooms |= 1 << (room - each * length)
            if used < count:
                ranges[room].append((sequence + used, count - used))
            rooms = rooms | 1 << room if ranges[room] else rooms & ~(1 << room)
    table = np.array(sorted(rows), np.int64).reshape(-1, 5).T
    return dict(zip(("key", "first", "each", "sequence", "offset"), [_key(table[0], table[1]), *table[1:]]))


def fit_patterns(histogram: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Patterns of up to three lengths that fill a sequence, and how often to repeat each.

    Long documents weigh more in the fit, as short ones find room anyway. The repeats
    stay non-negative by multiplicative steps, which never raise the squared error.
    """
    size = len(histogram) - 1
    longest = np.repeat(np.arange(-(-size // 3), size), SPLITS + 1)
    share = np.tile(np.arange(SPLITS + 1), len(longest) // (SPLITS + 1))
    rest = size - longest
    last = rest * share // (2 * SPLITS)
    patterns = np.unique(np.stack([longest, rest - last, last], axis=1), axis=0)
    occurs = np.append(histogram > 0, True)
    occurs[0] = True
    patterns = patterns[occurs[patterns].all(axis=1) & (patterns[:, 0] >= patterns[:, 1])]
    weight = np.arange(size + 1) / size
    weight[0] = 0.0
    wanted = (weight * histogram)[patterns].sum(axis=1)
    repeats = np.full(len(patterns), histogram.sum() / max(1, len(patterns)) / 3)
    for _ in range(FIT_ROUNDS):
        used = sum(np.bincount(column, repeats, size + 1) for column in patterns.T)
        repeats *= wanted / np.maximum((weight * used)[patterns].sum(axis=1), 1e-12)
    return patterns, np.floor(repeats).astype(np.int64)


def _key(length: np.ndarray, rank: np.ndarray) -> np.ndarray:
    return (length << 48) + rank


def _numbered(length: str):
    """Numbers a task's rows of each length, beside the task's own number."""
    def number(batches):
        part, seen = TaskContext.get().partitionId(), np.zeros(1, np.int64)
        for batch in batches:
            lengths = np.asarray(batch[length].fill_null(0)).clip(0)
            counts = np.bincount(lengths, minlength=len(seen))
            seen = np.pad(seen, (0, len(counts) - len(seen)))
            order = np.argsort(lengths, kind="stable")
            nth = np.empty(len(lengths), np.int64)
            nth[order] = np.arange(len(lengths)) - np.repeat(np.cumsum(counts) - counts, counts)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(np.full(len(lengths), part)), pa.array(nth + seen[lengths])],
                names=[*batch.schema.names, "part", "nth"])
            seen += counts
    return number


def _placed(length: str, shared):
    def place(batches):
        plan = shared.value
        for batch in batches:
            lengths, ranks = np.asarray(batch[length]).astype(np.int64), np.asarray(batch["rank"])
            row = np.searchsorted(plan["key"], _key(lengths, ranks), side="right") - 1
            nth, each = ranks - plan["first"][row], plan["each"][row]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(plan["sequence"][row] + nth // each),
                 pa.array(plan["offset"][row] + nth % each * lengths)],
                names=[*batch.schema.names[:-1], "sequence_id", "offset"])
    return place


class WordEncoder:
    """A word-level BPE tokenizer that encodes each word once.

    It drops white space, ignores case and never joins what white space parts, so the ids
    of a text are those of its words. A run of plain letters is a word to the tokenizer's
    model as it is, and goes there directly.
    """

    def __init__(self, file: str):
        self.tokenizer = Tokenizer.from_file(file)
        self.special = special_tokens(self.tokenizer)
        self.model = Tokenizer(self.tokenizer.model)
        self.model.pre_tokenizer = WhitespaceSplit()
        vocabulary = self.tokenizer.get_vocab()
        self.is_last = np.zeros(max(vocabulary.values()) + 1, bool)
        self.is_last[[number for token, number in vocabulary.items() if token.endswith("</w>")]] = True
        self.encode = WordIds(self._words, lambda text: ids_of_each(self.tokenizer, [text])[0], b" ", _TO_WORDS).encode

    def _words(self, words: list[bytes]) -> list[bytes | None]:
        """The ids of each word, or None where a text has to be encoded as a whole."""
        plain = [word for word in words if _PLAIN_WORD.fullmatch(word)]
        ids = dict(zip(plain, ids_of_joined(self.model, plain, self.is_last, first=False)))
        other = [word for word in words if word not in ids and not self.special.search(word)]
        ids.update(zip(other, ids_of_each(self.tokenizer, [word.decode() for word in other])))
        return [ids.get(word) for word in words]


@lru_cache(maxsize=1)
def worker_encoder(file: str) -> WordEncoder:
    """The encoder of this Python worker, which goes on with the words of its earlier tasks."""
    return WordEncoder(file)
