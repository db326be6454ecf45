"""A bigram language model in a log-frequency Bloom filter.

Counts are quantised to powers of two. The filter has one level for each power: an
n-gram with count c is a member of the levels 1, 2, 4, ... up to c, and probing them
in turn until one misses gives its count back, never too low a level for what was
counted and rarely too high. There are as many levels as the largest count needs, and
each has room for all n-grams that reach it.

So the filter grows with the corpus. It is kept in parts, by the n-grams' leading bits,
beside the exact counts of the words that have these bits. No worker needs all of it:
texts are scored in chunks, which send their distinct words and bigrams to the parts and
get the counts back.

Probability of a word w after h: (c(h, w) + m P(w)) / (c(h) + e(h) + m), where P(w) is the
smoothed share of w among all training tokens. The filter takes a fixed share of all unseen
bigrams for seen ones, which in a large vocabulary are many words after each h. So c(h, w) is
the count times the chance that the pair did occur, given how frequent both words are, and
e(h) is what false hits are still expected to add. The probabilities of all words after h
therefore sum to 1 at most, whatever the size of the vocabulary.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skillgrid.llm.text import hash_table, mix, word_hashes, words
from skillgrid.session import materialize

GRAM_BITS, PROBES = 16, 4
# How often an unseen n-gram passes for a member of a level: 0.24%.
FALSE_SHARE = (1 - np.exp(-PROBES / GRAM_BITS)) ** PROBES
SMOOTHING, CONTEXT_WEIGHT = 0.1, 300.0
# Seen pairs are this much more frequent than their words' frequencies alone explain.
PAIR_LIFT = 3.0
LEAST_PARTS = 1024
# Tokens that a task counts before it passes the counts on, and bytes of text that a part stands for.
TASK_TOKENS, PART_BYTES = 4_000_000, 2**24
SCORED_TOKENS = 1_000_000

# A text ends with this token, which is no word. It also stands before the first word.
END = np.uint64(xxhash.xxh3_64_intdigest(b""))
_ODD = np.random.default_rng(7).integers(1, 2**63, (64, PROBES), dtype=np.uint64) | np.uint64(1)


def tokens(text: str | None, table) -> np.ndarray:
    return np.append(word_hashes(words(text), table), END)


def bigrams(ids: np.ndarray) -> np.ndarray:
    """A hash for each token and the one before it, over texts that follow one another."""
    return mix(np.concatenate([[END], ids[:-1]]) * np.uint64(0x9E3779B97F4A7C15) + ids)


@dataclass
class LogFrequencyFilter:
    """The bits of all levels, one after the other, and how many each level has."""

    sizes: list[int]
    bits: np.ndarray

    @classmethod
    def of(cls, grams: np.ndarray, counts: np.ndarray) -> LogFrequencyFilter:
        """A filter of distinct n-grams with these counts."""
        sizes, levels = [], [np.zeros(0, np.uint8)]
        while len(grams):
            members = np.zeros(-(-len(grams) * GRAM_BITS // 8) * 8, bool)
            for probe in range(PROBES):
                members[_places(grams, len(sizes), probe, len(members))] = True
            levels.append(np.packbits(members, bitorder="little"))
            sizes.append(len(members))
            reached = counts >= 1 << len(sizes)
            grams, counts = grams[reached], counts[reached]
        return cls(sizes, np.concatenate(levels))

    def levels(self, grams: np.ndarray) -> np.ndarray:
        """How many levels, from the first one on, each n-gram is a member of."""
        out, left, start = np.zeros(len(grams), np.uint8), np.arange(len(grams)), 0
        for level, size in enumerate(self.sizes):
            for probe in range(PROBES):
                at = _places(grams[left], level, probe, size)
                left = left[(self.bits[start + (at >> 3)] >> (at & 7).astype(np.uint8)) & 1 == 1]
            out[left] = level + 1
            start += size // 8
        return out

    def counts(self, grams: np.ndarray) -> np.ndarray:
        """The power of two at or below each n-gram's count; 0 for unseen ones."""
        return _least_counts(self.levels(grams))


@dataclass
class Probabilities:
    """Turns counts into probabilities. `spectrum` has the number of words and of their tokens
    for each power of two that a word's count reaches."""

    spectrum: list[tuple[int, int]]

    def __post_init__(self):
        self.words, self.tokens = (sum(column) for column in zip(*self.spectrum)) if self.spectrum else (0, 0)

    def share(self, counts: np.ndarray) -> np.ndarray:
        """Of all tokens, those that are words with these counts, smoothed."""
        return (counts + SMOOTHING) / (self.tokens + SMOOTHING * (self.words + 1))

    def pairs(self, levels: np.ndarray, before: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Expected count of pairs found in so many levels, of words with these counts."""
        odds = PAIR_LIFT * before * counts / max(self.tokens, 1)
        true = odds / (odds + FALSE_SHARE ** np.maximum(levels, 1).astype(float))
        return np.minimum(_least_counts(levels), np.minimum(before, counts)) * true

    def false_pairs(self, before: np.ndarray) -> np.ndarray:
        """What false hits add to the pairs of a word with this count and all others."""
        added = np.zeros(len(before))
        for words_, tokens_ in self.spectrum:
            for level in (1, 2, 3):
                hits = words_ * FALSE_SHARE ** level
                added += hits * self.pairs(np.array(level), before, np.array(tokens_ / words_))
        return added

    def after(self, levels: np.ndarray, before: np.ndarray, counts: np.ndarray,
              false_pairs: np.ndarray) -> np.ndarray:
        """Probability of words with these counts after the words before them."""
        return ((self.pairs(levels, before, counts) + CONTEXT_WEIGHT * self.share(counts))
                / (before + false_pairs + CONTEXT_WEIGHT))


def _places(grams: np.ndarray, level: int, probe: int, size: int) -> np.ndarray:
    mixed = (grams * _ODD[level, probe]) >> np.uint64(32)
    return ((mixed * np.uint64(size)) >> np.uint64(32)).astype(np.int64)


def _least_counts(levels: np.ndarray) -> np.ndarray:
    return np.where(levels > 0, 2.0 ** (levels.astype(float) - 1), 0.0)


@dataclass
class LanguageModel:
    """`parts` has a row for each part of the hash space that has n-grams:

    part, words and counts (exact, by word), bits and sizes (the filter of its bigrams).
    """

    parts: DataFrame
    n_parts: int
    probabilities: Probabilities


def train(docs: DataFrame) -> LanguageModel:
    """Counts words and bigrams of all texts of `docs` (text); NULL is an empty text."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_parts = LEAST_PARTS << (size // (PART_BYTES * LEAST_PARTS)).bit_length()
    counted = (docs.select("text").mapInArrow(_count(n_parts), "part int, word boolean, grams binary, counts binary")
               .repartition("part").sortWithinPartitions("part", "word"))
    parts = materialize(counted.mapInArrow(_merge, f"{_PART}, spectrum array<struct<words: long, tokens: long>>"),
                        "language-model")
    spectrum = (parts.select(F.posexplode("spectrum")).where("col.words > 0")
                .groupBy("pos").agg(F.sum("col.words"), F.sum("col.tokens")).orderBy("pos").collect())
    return LanguageModel(parts.drop("spectrum"), n_parts, Probabilities([tuple(row)[1:] for row in spectrum]))


def score(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Log probabilities (base 10) of every whole text of `docs` (doc_id, text).

    One row per row: doc_id, n_tokens (words and the end), n_known (tokens seen in
    training), base_score (exact unigram model) and score (bigram model).
    """
    asked = docs.select("doc_id", "text").mapInArrow(_ask(model.n_parts), _CHUNK)
    # A part's own row, which has no chunk, comes before what is asked of it.
    answered = (asked.unionByName(model.parts, allowMissingColumns=True)
                .repartition("part").sortWithinPartitions("part", F.asc_nulls_first("chunk"))
                .mapInArrow(_answer, _CHUNK))
    return (answered.repartition("chunk").sortWithinPartitions("chunk", "part")
            .mapInArrow(_scorer(model.probabilities),
                        "doc_id long, n_tokens long, n_known long, base_score double, score double"))


def held_out(doc_id: Column) -> Column:
    """A fixed tenth of the documents, which the model does not learn from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 10 == 0, F.lit(False))


def run_language_model(spark: SparkSession, tables: str) -> DataFrame:
    """Scores of the `documents` table under a model of its training part."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    model = train(docs.where(~held_out(F.col("doc_id"))))
    return score(docs, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "n_tokens", "n_known",
        F.lit(model.probabilities.tokens).cast("long").alias("train_tokens"), "base_score", "score")


_PART = "part int, words binary, counts binary, bits binary, sizes array<long>"
# Either words or bigrams of a chunk (`grams`), later their counts, or its texts: their ids
# and lengths, the chunk's distinct words, and in `grams` which of these each token is.
_CHUNK = "part int, chunk long, word boolean, grams binary, doc_ids array<long>, lengths array<long>, words binary"


def _cut(keys: np.ndarray, n_parts: int, is_word: bool):
    """Part, packed keys, start and end of each part's share of the sorted `keys`.

    Words keep all their bits. Of bigrams, 32 bits within a part are enough: parts become
    more as the corpus grows, so that two bigrams of a part share them in 0.1% of cases.
    """
    bits = n_parts.bit_length() - 1
    parts = (keys >> np.uint64(64 - bits)).astype(np.int64)
    if not is_word:
        keys = ((keys << np.uint64(bits)) >> np.uint64(32)).astype(np.uint32)
    cuts = np.flatnonzero(np.diff(parts, prepend=-1, append=-1))
    return [(int(parts[a]), _packed(keys[a:b]), a, b) for a, b in zip(cuts, cuts[1:])]


def _packed(keys: np.ndarray) -> bytes:
    """Differences of sorted keys, byte by byte, which leaves runs of zeros to compress."""
    steps = np.diff(keys, prepend=keys.dtype.type(0))
    return steps.view(np.uint8).reshape(-1, keys.itemsize).T.tobytes()


def _unpacked(data: bytes, is_word: bool) -> np.ndarray:
    kind = np.dtype(np.uint64 if is_word else np.uint32)
    steps = np.frombuffer(data, np.uint8).reshape(kind.itemsize, -1).T
    return np.cumsum(np.ascontiguousarray(steps).view(kind).ravel(), dtype=kind).astype(np.uint64)


def _batch(rows: list[tuple], schema: dict[str, pa.DataType]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [()] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, schema.values())], names=list(schema))


def _count(n_parts: int):
    schema = {"part": pa.int32(), "word": pa.bool_(), "grams": pa.binary(), "counts": pa.binary()}

    def flush(found: list[np.ndarray]):
        ids = np.concatenate(found)
        rows = []
        for is_word, values in ((True, ids), (False, bigrams(ids))):
            keys, counts = np.unique(values, return_counts=True)
            rows += [(part, is_word, packed, counts[a:b].astype(np.uint32).tobytes())
                     for part, packed, a, b in _cut(keys, n_parts, is_word)]
        return _batch(rows, schema)

    def count(batches):
        table, found, size = hash_table(), [], 0
        for batch in batches:
            for text in batch["text"]:
                found.append(tokens(text.as_py(), table))
                size += len(found[-1])
                if size >= TASK_TOKENS:
                    yield flush(found)
                    found, size = [], 0
        if found:
            yield flush(found)
    return count


def _rows(batches):
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _added(parts: list[tuple[np.ndarray, bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys of all parts with their summed counts."""
    if not parts:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    keys = np.concatenate([k for k, _ in parts])
    counts = np.concatenate([np.frombuffer(c, np.uint32) for _, c in parts])
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return keys[first], np.add.reduceat(counts[order].astype(np.int64), first)


def _merge(batches):
    """Merges the counts of each part: its words with their counts, and its bigrams' filter."""
    schema = {"part": pa.int32(), "words": pa.binary(), "counts": pa.binary(), "bits": pa.binary(),
              "sizes": pa.list_(pa.int64()),
              "spectrum": pa.list_(pa.struct({"words": pa.int64(), "tokens": pa.int64()}))}
    for part, rows in groupby(_rows(batches), key=lambda row: row[0]):
        found = {False: [], True: []}
        for _, is_word, grams, counts in rows:
            found[is_word].append((_unpacked(grams, is_word), counts))
        pairs = LogFrequencyFilter.of(*_added(found[False]))
        keys, counts = _added(found[True])
        power = np.frexp(counts)[1]
        spectrum = [{"words": n, "tokens": int(counts[power == i].sum())} for i, n in enumerate(np.bincount(power))]
        yield _batch([(part, keys.tobytes(), counts.tobytes(), pairs.bits.tobytes(), pairs.sizes, spectrum)], schema)


_CHUNK_TYPES = {"part": pa.int32(), "chunk": pa.int64(), "word": pa.bool_(), "grams": pa.binary(),
                "doc_ids": pa.list_(pa.int64()), "lengths": pa.list_(pa.int64()), "words": pa.binary()}


def _ask(n_parts: int):
    """The texts in chunks, and the distinct words and bigrams of each chunk by part."""
    def flush(chunk, doc_ids, found):
        ids = np.concatenate(found)
        keys, places = np.unique(ids, return_inverse=True)
        texts = pa.compress(places.astype(np.int32).tobytes(), "zstd", asbytes=True)
        # An odd divisor spreads the texts of all tasks over the parts.
        rows = [(chunk % (n_parts - 1), chunk, None, texts, doc_ids, [len(part) for part in found], _packed(keys))]
        for is_word, grams in ((True, keys), (False, np.unique(bigrams(ids)))):
            rows += [(part, chunk, is_word, packed, None, None, None)
                     for part, packed, _, _ in _cut(grams, n_parts, is_word)]
        return _batch(rows, _CHUNK_TYPES)

    def ask(batches):
        # The same for a task that runs again.
        chunk = TaskContext.get().partitionId() << 32
        table, doc_ids, found, size = hash_table(), [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                doc_ids.append(doc_id)
                found.append(tokens(text.as_py(), table))
                size += len(found[-1])
                if size >= SCORED_TOKENS:
                    yield flush(chunk, doc_ids, found)
                    chunk, doc_ids, found, size = chunk + 1, [], [], 0
        if found:
            yield flush(chunk, doc_ids, found)
    return ask


def _answer(batches):
    """Puts counts in place of n-grams: exact ones for words, levels for bigrams."""
    for part, rows in groupby(_rows(batches), key=lambda row: row[0]):
        keys, counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        pairs = LogFrequencyFilter([], np.zeros(0, np.uint8))
        out, size = [], 0
        for _, chunk, is_word, grams, doc_ids, lengths, words_, counts_, bits, sizes in rows:
            if chunk is None:
                keys, counts = np.frombuffer(words_, np.uint64), np.frombuffer(counts_, np.int64)
                pairs = LogFrequencyFilter(sizes, np.frombuffer(bits, np.uint8))
                continue
            if is_word is not None:
                asked = _unpacked(grams, is_word)
                if is_word:
                    at = np.searchsorted(keys, asked)
                    known = np.append(keys, np.uint64(0))[at] == asked
                    grams = np.where(known, np.append(counts, 0)[at], 0).tobytes()
                else:
                    grams = pairs.levels(asked).tobytes()
            out.append((part, chunk, is_word, grams, doc_ids, lengths, words_))
            size += len(grams)
            if size >= 2**24:
                yield _batch(out, _CHUNK_TYPES)
                out, size = [], 0
        if out:
            yield _batch(out, _CHUNK_TYPES)


def _scorer(probabilities: Probabilities):
    schema = {"doc_id": pa.int64(), "n_tokens": pa.int64(), "n_known": pa.int64(),
              "base_score": pa.float64(), "score": pa.float64()}

    def scored(batches):
        for _, rows in groupby(_rows(batches), key=lambda row: row[1]):
            # Parts follow the order of the n-grams, so their answers do too.
            answers = {False: [], True: []}
            for _, _, is_word, grams, *texts in rows:
                if is_word is None:
                    packed, (doc_ids, lengths, keys) = grams, texts
                else:
                    answers[is_word].append(grams)
            lengths = np.array(lengths)
            places = np.frombuffer(pa.decompress(packed, 4 * int(lengths.sum()), "zstd"), np.int32)
            known = np.frombuffer(b"".join(answers[True]), np.int64)
            counts = known[places]
            _, pair_places = np.unique(bigrams(_unpacked(keys, True)[places]), return_inverse=True)
            levels = np.frombuffer(b"".join(answers[False]), np.uint8)[pair_places]
            share = probabilities.share(counts)
            # The last token of a chunk is an end, as is the one before its first word.
            score = np.log10(probabilities.after(levels, np.roll(counts, 1), counts,
                                                 np.roll(probabilities.false_pairs(known)[places], 1)))
            starts = np.cumsum(lengths) - lengths
            columns = [doc_ids, lengths, *(np.add.reduceat(values, starts) for values in
                                           ((counts > 0).astype(np.int64), np.log10(share), score))]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, schema.values())],
                                             names=list(schema))
    return scored
