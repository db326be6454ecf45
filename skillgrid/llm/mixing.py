"""Mixing sources to target weights.

Each source's texts are packed, in doc_id order, into blocks of a fixed number of
words. A source's target says how many blocks the mix draws from it. Multinomial
draws spread those slots over the output shards; a slot's running number within
its source goes through a pseudorandom permutation of the source's blocks, one
permutation for each pass, and blocks are joined by index. So a source is repeated
only after all of it was used, and no state is shared between shards: a lost shard
is drawn again with the same result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from skillgrid.llm.text import WORD_PATTERN, encoded
from skillgrid.session import materialize

WEIGHTS = (5, 2, 1)
SHARE = 1.5
MOST_PASSES = 2
# A lane is what one task packs; larger sources have several.
LANE_WORDS = 2_000_000
SHARD_SLOTS, TASK_SLOTS = 8192, 250_000
# Bytes of pieces that a task passes on at once.
PIECE_BYTES = 4_000_000


def source_targets(sizes: DataFrame, weights: tuple = WEIGHTS, share: float = SHARE,
                   most_passes: float = MOST_PASSES) -> DataFrame:
    """Words that the mix takes from each source.

    `sizes` has source and size; any number of rows for a source. Sources in
    code-point order, NULL last, get the `weights` in turn and split `share` times
    all words by them. No target exceeds `most_passes` times its source's size: the
    excess goes to the others by weight until none is above.
    """
    order = Window.orderBy(F.col("source").isNull(), "source")
    turn = (F.row_number().over(order) - 1) % len(weights) + 1
    sources = materialize(
        sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
        .withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), turn)), "sources")
    limit = F.col("source_size") * float(most_passes)
    words = sources.agg(F.sum("source_size")).first()[0] or 0
    level, full = 0.0, -1
    while True:
        above = limit <= F.col("weight") * level
        count, taken, weight = sources.agg(
            F.count_if(above), F.sum(F.when(above, limit).otherwise(0.0)),
            F.sum(F.when(above, 0.0).otherwise(F.col("weight")))).first()
        if count == full or not weight:
            break
        full, level = count, (words * share - taken) / weight
    return sources.select("source", "source_size",
                          F.least(limit, F.col("weight") * level).alias("target"))


def pack(docs: DataFrame, block_words: int) -> DataFrame:
    """The pieces of documents in each block: source, block, row, first, words.

    `docs` has source, size, and row, which names a document. Blocks are numbered from 0
    within a source. `first` is the piece's first word in its document. Long sources are
    packed in lanes, side by side; the last block of a lane may be short.
    """
    source = F.struct(F.col("source").isNull(), F.coalesce("source", F.lit("")))
    sizes = docs.where("size > 0").withColumn("key", source)
    lanes = sizes.groupBy("key").agg(F.ceil(F.sum("size") / LANE_WORDS).alias("lanes"))
    before = Window.partitionBy("key", "lane").orderBy("row").rowsBetween(Window.unboundedPreceding, -1)
    placed = materialize(
        sizes.join(lanes, "key").withColumn("lane", F.pmod(F.xxhash64("row"), F.col("lanes")))
        # Else the lanes of a source would stay in the task that joined them.
        .repartition("key", "lane").withColumn("start", F.coalesce(F.sum("size").over(before), F.lit(0))), "lanes")
    earlier = Window.partitionBy("key").orderBy("lane").rowsBetween(Window.unboundedPreceding, -1)
    blocks = F.ceil(F.max(F.col("start") + F.col("size")) / block_words)
    offsets = (placed.groupBy("key", "lane").agg(blocks.alias("blocks"))
               .select("key", "lane", F.coalesce(F.sum("blocks").over(earlier), F.lit(0)).alias("offset")))
    start, end, at = F.col("start"), F.col("start") + F.col("size"), F.col("nth") * block_words
    return (placed.join(offsets, ["key", "lane"])
            .withColumn("nth", F.explode(F.sequence(F.floor(start / block_words), F.floor((end - 1) / block_words))))
            .select("source", (F.col("offset") + F.col("nth")).alias("block"), "row",
                    (F.greatest(start, at) - start).alias("first"),
                    (F.least(end, at + block_words) - F.greatest(start, at)).alias("words")))


def draw(blocks: DataFrame, targets: DataFrame, seed: int = 0) -> DataFrame:
    """The mix as slots: shard, source, block.

    `blocks` has source and n_blocks. The slots of a source hold about its target in
    words; each pass over the source takes every block once.
    """
    sources = (blocks.join(targets.withColumnRenamed("source", "named"), F.col("source").eqNullSafe(F.col("named")))
               .select("source", "n_blocks",
                       F.round(F.col("target") / F.col("source_size") * F.col("n_blocks")).cast("long").alias("slots")))
    slots = sources.agg(F.sum("slots")).first()[0] or 0
    shards, tasks = max(1, -(-slots // SHARD_SLOTS)), max(1, -(-slots // TASK_SLOTS))
    return (sources.mapInArrow(_shard_counts(shards, seed), "source string, n_blocks long, shard long, first long, count long")
            .repartition(tasks, "shard").mapInArrow(_slots(seed), "source string, shard long, block long"))


def mix(docs: DataFrame, block_words: int = 2048, seed: int = 0) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Sizes, targets and drawn pieces of a mix of `docs` (doc_id, text, source).

    Sizes: doc_id, source, size (words of the text; NULL has none) and row, a struct that
    names the document; rows with the same doc_id, source and text are told apart by its
    last field. Targets: see `source_targets`. Pieces: shard, row, first, words, and
    times, how often the mix takes the piece. An empty text has no pieces.
    """
    size = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD_PATTERN)).cast("long")
    same = Window.partitionBy("id", "digest").orderBy("id")
    sizes = materialize(
        docs.select("doc_id", "source", size.alias("size"), *_names())
        .select("doc_id", "source", "size", F.struct("id", "digest", F.row_number().over(same).alias("copy")).alias("row")),
        "sizes")
    targets = source_targets(sizes)
    pieces = materialize(pack(sizes, block_words), "pieces")
    blocks = pieces.groupBy("source").agg((F.max("block") + 1).alias("n_blocks"))
    times = (draw(blocks, targets, seed).groupBy("shard", "source", "block").agg(F.count("*").alias("times"))
             .withColumnsRenamed({"source": "from", "block": "drawn"}))
    # Spark cannot tell how many slots a shard becomes; taking them for few, it would broadcast them all.
    taken = pieces.join(times.hint("merge"), F.col("source").eqNullSafe(F.col("from")) & (F.col("block") == F.col("drawn")))
    return sizes, targets, taken.select("shard", "row", "first", "words", "times")


def _names() -> list[Column]:
    """What names a document in a mix: its doc_id, and a digest of everything that a mix looks at."""
    return [F.coalesce(F.col("doc_id").cast("long"), F.lit(0)).alias("id"),
            F.xxhash64(F.col("doc_id").isNull(), "source", F.col("source").isNull(), "text").alias("digest")]


def mixed_documents(docs: DataFrame, seed: int = 0) -> DataFrame:
    """The mix itself, as rows with the columns of `docs`.

    One row for each time that the mix takes a piece of a document, with the piece
    as text and its length as n_chars. Most documents are one piece; a long one is
    cut where a block ends, and a source above its size comes back repeatedly. Rows with
    the same doc_id, source and text are all taken from, but the pieces have the other
    columns of one of them.
    """
    _, _, taken = mix(docs, seed=seed)
    # A document has as many pieces as its length asks for.
    pieces = (taken.groupBy("row.id", "row.digest", "row.copy", "first", "words").agg(F.sum("times").alias("times"))
              .groupBy("id", "digest").agg(F.collect_list(F.struct("first", "words", "times")).alias("pieces")))
    # The columns have names of their own here, which cannot clash with those of the mix.
    own = StructType([StructField(f"c{i}", field.dataType) for i, field in enumerate(docs.schema)])
    keyed = docs.select(*(F.col(f"`{name}`").alias(f"c{i}") for i, name in enumerate(docs.columns)), *_names())
    first = F.row_number().over(Window.partitionBy("id", "digest").orderBy("id"))
    rows = keyed.withColumn("copy", first).where("copy = 1").join(pieces, ["id", "digest"])
    text, n_chars = (docs.columns.index(name) if name in docs.columns else None for name in ("text", "n_chars"))
    return rows.select(*own.names, "pieces").mapInArrow(_cutter(text, n_chars), own).toDF(*docs.columns)


def run_mixing(spark: SparkSession, tables: str) -> DataFrame:
    """What a mix of the `documents` table takes from each document, in words.

    Blocks are short here, so that small sources come close to their targets too.
    """
    sizes, targets, taken = mix(spark.read.parquet(f"{tables}/documents.parquet"), block_words=64)
    words = taken.groupBy("row").agg(F.sum(F.col("words") * F.col("times")).alias("taken"))
    return (sizes.join(words, "row", "left")
            .join(targets.withColumnRenamed("source", "named"), F.col("source").eqNullSafe(F.col("named")))
            .select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"),
                    "source"))


def cut_pieces(text: str, pieces: list[tuple[int, int]]) -> list[str]:
    """Pieces of a text, each given by its first word and number of words, with the space between them.

    The pieces must be in the order of their first words; they may repeat or overlap.
    """
    rest, at, found = encoded(text).lstrip(), 0, []
    for first, words in pieces:
        if first > at:
            rest, at = rest.split(None, first - at)[-1], first
        parts = rest.split(None, words)
        # What follows the last word taken, without the space before it.
        found.append((rest[:len(rest) - len(parts[words])] if len(parts) > words else rest).rstrip().decode())
    return found


def _cutter(text: int, n_chars: int | None):
    def cut(batches):
        for batch in batches:
            rows, texts, size = [], [], 0
            columns = pa.RecordBatch.from_arrays(batch.columns[:-1], names=batch.schema.names[:-1])
            for row, pieces in enumerate(batch["pieces"]):
                pieces = sorted((p["first"], p["words"], p["times"]) for p in pieces.as_py())
                for piece, (_, _, times) in zip(cut_pieces(batch[text][row].as_py(), [p[:2] for p in pieces]), pieces):
                    rows += [row] * times
                    texts += [piece] * times
                    size += len(piece) * times
                    if size >= PIECE_BYTES:
                        yield _filled(columns, rows, texts, text, n_chars)
                        rows, texts, size = [], [], 0
            yield _filled(columns, rows, texts, text, n_chars)
    return cut


def _filled(batch: pa.RecordBatch, rows: list[int], texts: list[str], text: int, n_chars: int | None) -> pa.RecordBatch:
    """The `rows` of a batch, with other texts and their lengths."""
    columns = [None if i == text else column.take(pa.array(rows, pa.int64())) for i, column in enumerate(batch.columns)]
    columns[text] = pa.array(texts, batch.schema.field(text).type)
    if n_chars is not None:
        columns[n_chars] = pa.array(map(len, texts), batch.schema.field(n_chars).type)
    return pa.RecordBatch.from_arrays(columns, names=batch.schema.names)


def _key(seed: int, *names: object) -> int:
    return xxhash.xxh3_64_intdigest(repr((seed, *names)))


def _shard_counts(shards: int, seed: int):
    def count(batches):
        for batch in batches:
            for source, n_blocks, slots in zip(*(column.to_pylist() for column in batch.columns)):
                rng = np.random.default_rng(_key(seed, "shards", source))
                counts = rng.multinomial(slots, np.full(shards, 1 / shards))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([source] * shards, pa.string()), pa.array(np.full(shards, n_blocks)),
                     pa.array(np.arange(shards)), pa.array(np.cumsum(counts) - counts), pa.array(counts)],
                    names=["source", "n_blocks", "shard", "first", "count"])
    return count


def _slots(seed: int):
    def expand(batches):
        for batch in batches:
            for source, n_blocks, shard, first, count in zip(*(c.to_pylist() for c in batch.columns)):
                slots = np.arange(first, first + count)
                for turn in np.unique(slots // n_blocks):
                    index = slots[slots // n_blocks == turn] % n_blocks
                    numbers = permuted(index, n_blocks, _key(seed, "pass", source, int(turn)))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([source] * len(index), pa.string()), pa.array(np.full(len(index), shard)),
                         pa.array(numbers)], names=["source", "shard", "block"])
    return expand


def permuted(index: np.ndarray, size: int, key: int) -> np.ndarray:
    """Where a pseudorandom permutation of 0 .. size - 1 sends each `index`.

    A four-round Feistel network permutes the next power of four; what falls
    outside 0 .. size - 1 goes through it again until it is inside.
    """
    half = np.uint64(max(1, -(-(int(size) - 1).bit_length() // 2)))
    mask = (np.uint64(1) << half) - np.uint64(1)
    keys = np.random.default_rng(key).integers(1, 2**63, 4, dtype=np.uint64) | np.uint64(1)
    out = index.astype(np.uint64)
    todo = np.arange(len(out))
    while len(todo):
        left, right = out[todo] >> half, out[todo] & mask
        for k in keys:
            left, right = right, left ^ ((((right + k) * k) ^ (k >> np.uint64(7))) >> np.uint64(29)) & mask
        out[todo] = (left << half) | right
        todo = todo[out[todo] >= size]
    return out.astype(np.int64)
