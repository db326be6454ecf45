"""Secrets in texts, found with a trigram index.

Every rule is a regular expression. What it cannot match without is derived from
the expression as a Boolean query over trigrams. Each batch of texts is a segment
with an inverted index: for each queried trigram the texts that hold it. Postings
are intersected and united as the query says, and only the texts that remain are
searched with the expression. A rule without mandatory trigrams searches all texts.
"""

from __future__ import annotations

import hashlib
import re
from dataclasses import dataclass
from functools import cached_property
from re import _constants as codes
from re import _parser as parser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skillgrid.llm.text import encoded


@dataclass(frozen=True)
class Rule:
    """Matches of `pattern` whose group `group` has at least `least` characters."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 0

    @cached_property
    def regex(self) -> re.Pattern:
        return re.compile(self.pattern, re.ASCII)

    @cached_property
    def query(self) -> frozenset[frozenset[str]]:
        return trigram_query(self.pattern)

    def spans(self, text: str) -> list[tuple[int, str, int]]:
        return [(m.start(), self.kind, m.end()) for m in self.regex.finditer(text)
                if len(m[self.group]) >= self.least]


BASE_RULES = (
    Rule("assign", r"(?i)(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)",
         group=2, least=12),
    Rule("access", r"AKIA[A-Z0-9]+", least=18),
    # Runs of 16 and more are the runs that `[0-9a-f]+` finds with that length.
    Rule("hex", r"[0-9a-f]{16,}"),
)
MORE_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"),
    Rule("code_host", r"gh[pousr]_[A-Za-z0-9]{36,}"),
)


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = BASE_RULES + MORE_RULES) -> DataFrame:
    """The spans of each rule's matches in every whole text.

    One row per row of `docs` (doc_id, text): doc_id and found, an array of
    (start, kind, end) by start and then by the order of `rules`; positions count
    code points and the end is exclusive. NULL and empty texts have no spans.
    """
    def scan(batches):
        for batch in batches:
            texts = batch["text"].to_pylist()
            found = [[] for _ in texts]
            segment = TrigramSegment(texts, {t for r in rules for either in r.query for t in either})
            for rule in rules:
                for row in segment.candidates(rule.query):
                    found[row] += rule.spans(texts[row] or "")
            rank = {rule.kind: i for i, rule in enumerate(rules)}
            for spans in found:
                spans.sort(key=lambda s: (s[0], rank[s[1]]))
            spans = [[{"start": a, "kind": k, "end": b} for a, k, b in row] for row in found]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].cast(pa.int64()), pa.array(spans, pa.list_(pa.struct(
                    [("start", pa.int64()), ("kind", pa.string()), ("end", pa.int64())])))],
                names=["doc_id", "found"])

    return docs.select("doc_id", "text").mapInArrow(
        scan, "doc_id long, found array<struct<start: long, kind: string, end: long>>")


def run_secret_scan(spark: SparkSession, tables: str) -> DataFrame:
    """Secrets in the `documents` table: counts by kind, all spans, and a digest of the base kinds'."""
    found = find_secrets(spark.read.parquet(f"{tables}/documents.parquet"))
    base = F.filter("found", lambda s: s["kind"].isin([rule.kind for rule in BASE_RULES]))
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id", *(count(rule.kind).alias(f"n_{rule.kind}") for rule in BASE_RULES),
        F.sha2(_joined(base), 256).alias("base_sha256"), _joined(F.col("found")).alias("spans"))


def _joined(spans):
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


class TrigramSegment:
    """Postings of the wanted trigrams over a batch of texts, without regard to ASCII case."""

    def __init__(self, texts: list[str | None], wanted: set[str]):
        self.rows = np.arange(len(texts))
        data = [encoded(text).lower() for text in texts]
        self.postings = {t: np.array([i for i, text in enumerate(data) if t.encode() in text], np.int64)
                         for t in wanted}

    def candidates(self, query: frozenset[frozenset[str]]) -> np.ndarray:
        """Rows that hold all trigrams of at least one of the query's alternatives."""
        if not query or frozenset() in query:
            return self.rows
        rows = []
        for trigrams in query:
            some = self.rows
            for trigram in sorted(trigrams, key=lambda t: len(self.postings[t])):
                some = np.intersect1d(some, self.postings[trigram], assume_unique=True)
            rows.append(some)
        return np.unique(np.concatenate(rows))


def trigram_query(pattern: str) -> frozenset[frozenset[str]]:
    """Alternatives of trigrams, in lower case, of which every match holds one in full.

    An empty alternative means that nothing is mandatory.
    """
    return frozenset(frozenset(run[i:i + 3] for run in runs for i in range(len(run) - 2))
                     for runs in _literal_runs(parser.parse(pattern)))


def _literal_runs(parsed) -> list[list[str]]:
    """For each way through alternations, the literal strings that a match must hold."""
    ways = [[""]]
    for code, value in parsed:
        if code is codes.LITERAL and value < 128:
            ways = [[*way[:-1], way[-1] + chr(value).lower()] for way in ways]
        elif code is codes.SUBPATTERN:
            ways = _then(ways, _literal_runs(value[-1]))
        elif code is codes.BRANCH:
            ways = _then(ways, [way for branch in value[1] for way in _literal_runs(branch)])
        elif code is codes.MAX_REPEAT and value[0] >= 1:
            # At least once: the first repetition follows what stands before it.
            ways = [[*way, ""] for way in _then(ways, _literal_runs(value[2]))]
        else:
            ways = [[*way, ""] for way in ways]
    return ways


def _then(before: list[list[str]], after: list[list[str]]) -> list[list[str]]:
    return [[*a[:-1], a[-1] + b[0], *b[1:]] for a in before for b in after]
