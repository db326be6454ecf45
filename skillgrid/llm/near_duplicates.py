"""Near-duplicate documents by MinHash with sequential Bayesian verification.

1. Each text becomes its set of word shingles and a MinHash signature. Texts
   with equal sets form a class, and only the class representative goes on.
2. Representatives that share a signature band with others are candidates. They
   gather around the smallest document of the band, so a group of thousands of
   copies costs one row per copy instead of one per pair.
3. Within such a gathering, signatures are compared batch by batch. A pair is
   given up once the posterior probability that it is similar enough falls below
   `miss`; the survivors are compared on their full shingle sets. Pairs that
   verified links already connect are skipped.
4. Connected components of the links give the groups.

Large gatherings are cut into chunks. A chunk is first compared with itself and with the
gathering's smallest document, which links most members at once. Only members that
stay apart from that document are compared with the other chunks. So no group is too large
for a task and none is capped, and a group of near copies costs one text per copy.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skillgrid.llm.bits import rows_likely_in
from skillgrid.llm.components import connected_components
from skillgrid.llm.text import hash_table, shingles, word_hashes, words
from skillgrid.session import materialize

BANDS, BAND_ROWS = 32, 5
BATCH = 32
# Shingles in a chunk of a gathering: about 8 MB as 64-bit hashes.
CHUNK_SHINGLES = 1_000_000

# A link of a and b; a alone is a member that is not linked with its hub.
_LINK = "hub long, a long, b long"
_SKETCH = "doc_id long, n_shingles long, set_key binary, bands array<long>"
_MULTIPLIERS = (np.random.default_rng(20_011).integers(
    1, 2**32, BANDS * BAND_ROWS, dtype=np.uint64) | np.uint64(1)).astype(np.uint32)


def near_duplicates(docs: DataFrame, shingle_words: int = 5, similarity: float = 0.8,
                    miss: float = 1e-6) -> DataFrame:
    """Groups of documents whose shingle sets overlap by `similarity` or more.

    One row per row of `docs` (doc_id, text): doc_id, n_shingles (size of the
    set), component_id (smallest doc_id reachable over links, itself included)
    and kept (doc_id = component_id). Links are pairs with Jaccard similarity of
    at least `similarity`, confirmed on full sets.

    A text with fewer words than `shingle_words` is one shingle; an empty or NULL
    text has none and links with nothing. Rows that share a doc_id count as one
    document and all come back. A NULL doc_id gives a NULL component, not kept.
    """
    sketches = materialize(
        docs.select("doc_id", "text").mapInArrow(_sketcher(shingle_words), _SKETCH), "sketches")
    classes = (sketches.where("n_shingles > 0 AND doc_id IS NOT NULL")
               .groupBy("set_key").agg(F.min("doc_id").alias("class_id")))
    members = materialize(_gatherings(sketches, classes), "gatherings")
    texts = docs.select(F.col("doc_id").alias("member"), "text")

    def verified(tiles: DataFrame, needed: DataFrame) -> DataFrame:
        return (tiles.join(rows_likely_in(texts, needed, "member"), "member").groupBy("hub", "part", "chunk")
                .applyInArrow(_verifier(shingle_words, similarity, miss), _LINK))

    chunks = _chunks(members)
    links = materialize(verified(_first_tiles(chunks), members), "links")
    apart = links.where("b IS NULL").select("hub", F.col("a").alias("member"))
    if not apart.isEmpty():
        tiles = materialize(_further_tiles(chunks, apart), "tiles")
        links = links.union(verified(tiles, tiles))
    grouped = (classes.join(connected_components(links), F.col("class_id") == F.col("node"), "left")
               .select("set_key", F.coalesce("component", "class_id").alias("component_id")))
    component = (F.when(F.col("n_shingles") == 0, F.col("doc_id"))
                 .when(F.col("doc_id").isNotNull(), F.col("component_id")))
    return (sketches.select("doc_id", "n_shingles", "set_key").join(grouped, "set_key", "left")
            .select("doc_id", "n_shingles", component.alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False))))


def without_near_duplicates(docs: DataFrame, shingle_words: int = 5, similarity: float = 0.8) -> DataFrame:
    """The rows of `docs` without all but one document of each group.

    Rows that share a doc_id count as one document; rows with a NULL doc_id stay.
    """
    copies = (near_duplicates(docs, shingle_words, similarity)
              .where("doc_id IS NOT NULL AND NOT kept").select("doc_id").distinct())
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def run_near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of the `documents` table that share 80% of their two-word shingles."""
    return near_duplicates(spark.read.parquet(f"{tables}/documents.parquet"), shingle_words=2)


def _sketcher(shingle_words: int):
    def sketch(batches):
        table = hash_table()
        for batch in batches:
            sizes, keys, bands = [], [], []
            for text in batch["text"]:
                found = shingles(word_hashes(words(text.as_py()), table), shingle_words)
                sizes.append(len(found))
                keys.append(xxhash.xxh3_128_digest(found.tobytes()))
                bands.append(_band_keys(minima(found)) if len(found) else [])
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].cast(pa.int64()), pa.array(sizes, pa.int64()),
                 pa.array(keys, pa.binary()), pa.array(bands, pa.list_(pa.int64()))],
                names=["doc_id", "n_shingles", "set_key", "bands"])
    return sketch


def minima(found: np.ndarray) -> np.ndarray:
    """The smallest value of each hash function over a set of shingles."""
    values = (found >> np.uint64(32)).astype(np.uint32)
    least = np.full(len(_MULTIPLIERS), 2**32 - 1, np.uint32)
    for start in range(0, len(values), 1024):
        np.minimum(least, np.multiply.outer(_MULTIPLIERS, values[start:start + 1024]).min(axis=1),
                   out=least)
    return least


def _band_keys(signature: np.ndarray) -> np.ndarray:
    keys = [xxhash.xxh3_64_intdigest(band.tobytes(), i)
            for i, band in enumerate(signature.reshape(BANDS, BAND_ROWS))]
    return np.array(keys, np.uint64).view(np.int64)


def _gatherings(sketches: DataFrame, classes: DataFrame) -> DataFrame:
    """Rows (hub, member, n_shingles) of all bands with two members or more."""
    banded = (sketches.join(classes.withColumnRenamed("class_id", "doc_id"),
                            ["doc_id", "set_key"], "left_semi")
              .select(F.col("doc_id").alias("member"), "n_shingles", F.explode("bands").alias("band")))
    hubs = (banded.groupBy("band").agg(F.min("member").alias("hub"), F.max("member").alias("last"))
            .where("hub < last").select("band", "hub"))
    return banded.join(hubs, "band").groupBy("hub", "member").agg(F.max("n_shingles").alias("n_shingles"))


def _chunks(members: DataFrame) -> DataFrame:
    """The members of each gathering with their chunk, and how many chunks there are."""
    chunks = members.groupBy("hub").agg(F.ceil(F.sum("n_shingles") / CHUNK_SHINGLES).cast("int").alias("chunks"))
    return members.join(chunks, "hub").withColumn("chunk", F.pmod(F.xxhash64("member"), F.col("chunks")).cast("int"))


def _first_tiles(chunks: DataFrame) -> DataFrame:
    """Each chunk by itself, with the hub in all chunks."""
    every = F.sequence(F.lit(0), F.col("chunks") - 1)
    return chunks.select("hub", F.lit(0).alias("part"), "member", "chunks", F.lit(True).alias("apart"),
                         F.explode(F.when(F.col("member") == F.col("hub"), every).otherwise(F.array("chunk"))).alias("chunk"))


def _further_tiles(chunks: DataFrame, apart: DataFrame) -> DataFrame:
    """Each part of the members that are `apart` from their hub, with each chunk of all members."""
    apart = chunks.join(apart.distinct(), ["hub", "member"])
    parts = apart.groupBy("hub").agg(F.ceil(F.sum("n_shingles") / CHUNK_SHINGLES).cast("int").alias("parts"))
    marked = chunks.join(parts, "hub").join(apart.select("hub", "member", F.lit(True).alias("apart")), ["hub", "member"], "left")
    met = marked.withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    meeting = (marked.where("apart").drop("chunk")
               .withColumn("chunk", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
               .withColumn("part", F.pmod(F.xxhash64("member", F.lit(1)), F.col("parts")).cast("int")))
    # One chunk is enough in a tile: nothing more is asked about those that stay apart.
    return (met.unionByName(meeting).groupBy("hub", "part", "chunk", "member")
            .agg(F.lit(1).alias("chunks"), F.coalesce(F.max("apart"), F.lit(False)).alias("apart")))


@cache
def least_matches(similarity: float, miss: float, length: int) -> list[tuple[int, int]]:
    """(hashes compared, matches needed to go on) after each batch of a signature.

    With m of n hashes equal and a uniform prior, the similarity's posterior is
    Beta(m + 1, n - m + 1); the pair goes on while at least `miss` of it lies at
    `similarity` or above. One-byte hashes agree by chance now and then, which
    only keeps more pairs.
    """
    grid = (np.arange(20_000) + 0.5) / 20_000
    needed = []
    for n in range(BATCH, length + 1, BATCH):
        for m in range(n + 1):
            log = m * np.log(grid) + (n - m) * np.log1p(-grid)
            density = np.exp(log - log.max())
            if density[grid >= similarity].sum() >= miss * density.sum():
                needed.append((n, m))
                break
    return needed


def _verifier(shingle_words: int, similarity: float, miss: float):
    def verify(tile: pa.Table) -> pa.Table:
        table = hash_table()
        ids = tile["member"].to_numpy()
        order = np.argsort(ids, kind="stable")
        texts = tile["text"]
        sets = [shingles(word_hashes(words(texts[int(i)].as_py()), table), shingle_words) for i in order]
        # One byte of each minimum: the low bits, as the high ones are near zero.
        signatures = np.array([minima(s).astype(np.uint8) for s in sets])
        ids, apart, hub = ids[order], tile["apart"].to_numpy()[order], tile["hub"][0].as_py()
        group = np.where(apart, np.arange(len(ids)), len(ids))
        links = np.array(linked(sets, signatures, similarity, miss, group), np.int64).reshape(-1, 2)
        a, b = ids[links[:, 0]], pa.array(ids[links[:, 1]])
        if tile["chunks"][0].as_py() > 1:
            left = ids[group != group[ids == hub][0]]
            a, b = np.append(a, left), pa.concat_arrays([b, pa.nulls(len(left), pa.int64())])
        return pa.table({"hub": np.full(len(a), hub), "a": a, "b": b})
    return verify


def linked(sets: list[np.ndarray], signatures: np.ndarray, similarity: float,
           miss: float, group: np.ndarray) -> list[tuple[int, int]]:
    """Links that connect all similar sets; pairs already connected are not compared.

    `group` says which sets are connected from the start, and is kept up to date.
    """
    needed = least_matches(similarity, miss, signatures.shape[1])
    sizes = np.array([len(s) for s in sets])
    starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
    _, codes = np.unique(np.concatenate(sets), return_inverse=True)
    marked = np.zeros(int(codes.max()) + 1, bool)
    links = []
    for i in range(len(sets) - 1):
        rest = np.flatnonzero(group[i + 1:] != group[i]) + i + 1
        small, large = np.minimum(sizes[rest], sizes[i]), np.maximum(sizes[rest], sizes[i])
        rest = rest[small >= similarity * large - 1e-9]
        matches, done = np.zeros(len(rest), np.int64), 0
        for n, least in needed:
            if not len(rest):
                break
            matches = matches + (signatures[rest, done:n] == signatures[i, done:n]).sum(axis=1)
            rest, matches, done = rest[matches >= least], matches[matches >= least], n
        if not len(rest):
            continue
        own = codes[starts[i]:starts[i] + sizes[i]]
        marked[own] = True
        for j in rest:
            if group[j] != group[i]:
                common = int(marked[codes[starts[j]:starts[j] + sizes[j]]].sum())
                if common >= similarity * (sizes[i] + sizes[j] - common) - 1e-9:
                    links.append((i, int(j)))
                    group[group == group[j]] = group[i]
        marked[own] = False
    return links
