"""Token ids in plane-shuffled binary chunks.

Documents are encoded in ascending doc_id order and gathered in chunks of whole
documents. A chunk's ids are cut into blocks of a fixed size, and each block is
transposed into byte planes (or bit planes): first the lowest byte of every id,
then the next, and so on. Neighbouring values in a plane are alike, so each plane
is compressed by itself with zstandard. Beside the planes a chunk stores its
index: the documents in it, their lengths, and the size of every compressed plane.

Chunks are rows of a Parquet table, so Spark commits them, splits them for
readers, and reads them from any file system it knows. A chunk can be decoded
without the others.
"""

from __future__ import annotations

import os
import re
import zlib
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from skillgrid.llm.word_ids import WordIds, ids_of_each, ids_of_joined, special_tokens, text_groups
from skillgrid.session import new_work_path

BLOCK_IDS = 65_536
CHUNK_IDS = 1_000_000

_CHUNK = pa.schema([
    ("shard", pa.int32()), ("chunk", pa.int32()), ("doc_ids", pa.list_(pa.int64())),
    ("lengths", pa.list_(pa.int64())), ("n_ids", pa.int64()), ("planes", pa.int32()),
    ("plane_bytes", pa.list_(pa.int64())), ("content", pa.binary())])
_CHUNK_SQL = ("shard int, chunk int, doc_ids array<long>, lengths array<long>, n_ids long, "
              "planes int, plane_bytes array<long>, content binary")

_PLAIN_WORD = re.compile(rb" [A-Za-z]+")
# How the vocabulary writes a space.
_SPACE = "Ġ"


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = 2,
                      bit_planes: bool = False) -> None:
    """Encodes every whole text of `docs` (doc_id, text) into the new table `path`.

    Each document ends with `end_id`; a NULL or empty text is that id alone. Rows
    with a NULL doc_id come first, and rows that repeat a doc_id stay side by side.
    """
    def encode(batches):
        encoder, shard, chunk = worker_encoder(tokenizer_file), TaskContext.get().partitionId(), 0
        end = np.array([end_id], "<u4").tobytes()
        doc_ids, parts, size = [], [], 0
        for group, texts in text_groups(batches):
            for doc_id, ids in zip(group, encoder.encode(texts)):
                doc_ids.append(doc_id)
                parts.append(ids + end)
                size += len(parts[-1]) // 4
                if size >= CHUNK_IDS:
                    yield _chunk(shard, chunk, doc_ids, parts, bit_planes)
                    chunk, doc_ids, parts, size = chunk + 1, [], [], 0
        if parts:
            yield _chunk(shard, chunk, doc_ids, parts, bit_planes)

    (docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(encode, _CHUNK_SQL).write.option("compression", "none").parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per document, decoded from the files.

    doc_id, start (ids of all documents before it), n_tokens (with the end id) and
    ids_crc32 (over the ids as little-endian unsigned 32-bit integers).
    """
    chunks = spark.read.parquet(path)
    # Running sums over chunks of a shard, then over shards: never over documents.
    within = Window.partitionBy("shard").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = (chunks.groupBy("shard").agg(F.sum("n_ids").alias("ids"))
              .select("shard", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("shard_start")))
    starts = (chunks.select("shard", "chunk", F.coalesce(F.sum("n_ids").over(within), F.lit(0)).alias("s"))
              .join(shards, "shard").select("shard", "chunk", (F.col("s") + F.col("shard_start")).alias("first")))
    documents = chunks.mapInArrow(
        _documents, "shard int, chunk int, doc_id long, offset long, n_tokens long, ids_crc32 long")
    return documents.join(starts, ["shard", "chunk"]).select(
        "doc_id", (F.col("first") + F.col("offset")).alias("start"), "n_tokens", "ids_crc32")


def token_files(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Writes `docs` as token files and returns the documents read back from them."""
    spark = docs.sparkSession
    path = new_work_path(spark, "token-files")
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    write_token_files(docs, path, os.path.join(folder, "byte_bpe_50k.json"))
    return read_token_files(spark, path)


def run_token_files(spark: SparkSession, tables: str) -> DataFrame:
    """The `documents` table as token files, read back."""
    return token_files(spark.read.parquet(f"{tables}/documents.parquet"))


class Encoder:
    """A byte-level BPE tokenizer that encodes each word once.

    The tokenizer never joins white space with what stands before it, so a text may be
    cut there and its words encoded by themselves, except after a word that ends in white
    space. A text that names a special token gets that token's id there, as from the
    tokenizer itself.
    """

    def __init__(self, file: str):
        self.tokenizer = Tokenizer.from_file(file)
        self.special = special_tokens(self.tokenizer)
        vocabulary = self.tokenizer.get_vocab()
        self.is_first = np.zeros(max(vocabulary.values()) + 1, bool)
        self.is_first[[number for token, number in vocabulary.items() if token.startswith(_SPACE)]] = True
        self.encode = WordIds(self._words, lambda text: ids_of_each(self.tokenizer, [text])[0], b" \n").encode

    def _words(self, words: list[bytes]) -> list[bytes | None]:
        """The ids of each word, or None where a text has to be encoded as a whole."""
        plain = [word for word in words if _PLAIN_WORD.fullmatch(word)]
        ids = dict(zip(plain, ids_of_joined(self.tokenizer, plain, self.is_first, first=True)))
        other = {word: text for word in words if word not in ids
                 and not (text := word.decode())[-1].isspace() and not self.special.search(word)}
        ids.update(zip(other, ids_of_each(self.tokenizer, list(other.values()))))
        return [ids.get(word) for word in words]


@lru_cache(maxsize=1)
def worker_encoder(file: str) -> Encoder:
    """The encoder of this Python worker, which goes on with the words of its earlier tasks."""
    return Encoder(file)


def shuffle(ids: np.ndarray, bit_planes: bool) -> list[bytes]:
    """The compressed planes of each block of `ids`."""
    compress = zstandard.ZstdCompressor(level=3).compress
    out = []
    for start in range(0, len(ids), BLOCK_IDS):
        block = ids[start:start + BLOCK_IDS].astype("<u4").view(np.uint8).reshape(-1, 4)
        if bit_planes:
            planes = np.packbits(np.unpackbits(block, axis=1, bitorder="little").T, axis=1)
        else:
            planes = np.ascontiguousarray(block.T)
        out += [compress(plane.tobytes()) for plane in planes]
    return out


def unshuffle(content: bytes, plane_bytes: list[int], planes: int, n_ids: int) -> np.ndarray:
    """The ids whose compressed planes follow one another in `content`."""
    decompress = zstandard.ZstdDecompressor().decompress
    out, at = np.empty(n_ids, "<u4"), 0
    for i, start in enumerate(range(0, n_ids, BLOCK_IDS)):
        rows = []
        for size in plane_bytes[i * planes:(i + 1) * planes]:
            rows.append(np.frombuffer(decompress(content[at:at + size]), np.uint8))
            at += size
        block, count = np.array(rows), min(BLOCK_IDS, n_ids - start)
        if planes == 32:
            block = np.packbits(np.unpackbits(block, axis=1)[:, :count].T, axis=1, bitorder="little").T
        out[start:start + count] = np.ascontiguousarray(block.T).view("<u4")[:, 0]
    return out


def _chunk(shard: int, chunk: int, doc_ids: list, parts: list[bytes], bit_planes: bool) -> pa.RecordBatch:
    ids = np.frombuffer(b"".join(parts), "<u4")
    planes = shuffle(ids, bit_planes)
    row = [shard, chunk, doc_ids, [len(part) // 4 for part in parts], len(ids), 32 if bit_planes else 4,
           [len(plane) for plane in planes], b"".join(planes)]
    return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, _CHUNK.types)], schema=_CHUNK)


def _documents(batches):
    for batch in batches:
        for row in range(batch.num_rows):
            chunk = {name: batch[name][row].as_py() for name in _CHUNK.names}
            ids = unshuffle(chunk["content"], chunk["plane_bytes"], chunk["planes"], chunk["n_ids"])
            lengths = np.array(chunk["lengths"], np.int64)
            ends = np.cumsum(lengths)
            sums = [zlib.crc32(ids[end - n:end]) for end, n in zip(ends, lengths)]
            count = len(lengths)
            yield pa.RecordBatch.from_arrays(
                [pa.array([chunk["shard"]] * count, pa.int32()), pa.array([chunk["chunk"]] * count, pa.int32()),
                 pa.array(chunk["doc_ids"], pa.int64()), pa.array(ends - lengths), pa.array(lengths),
                 pa.array(sums, pa.int64())],
                names=["shard", "chunk", "doc_id", "offset", "n_tokens", "ids_crc32"])
