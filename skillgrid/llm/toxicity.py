"""Toxicity of texts, from a learned lexicon that also catches misspelled terms.

The lexicon holds words and word stems that labelled toxic texts use far more than
other texts. It is a trie; intersected with a Levenshtein automaton it becomes one
automaton that reads a word once and tells which entry it is, up to one wrong,
missing or extra letter, or two neighbours swapped. Each hit is then read in its context window: quoted terms
count less, terms beside an address ("you ...") more. A logistic model turns the
hits of the whole text into a score.

Lexicon and model are fitted on a bounded sample of the labelled rows; every text is
scored in full.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from skillgrid.llm.text import WordTable

# Most labelled texts that a model is fitted on, by label.
MOST_TOXIC, MOST_CLEAN = 4000, 8000
STEM_LETTERS = range(3, 8)
# Contexts in toxic texts that a term needs, and how much likelier it must be there.
LEAST_CONTEXTS, LEAST_LOG_ODDS = 8, 2.0
FUZZY_LETTERS = 5
THRESHOLD = 0.3
WINDOW = 3
QUOTED, ADDRESSED = 0.25, 1.25

_EDGES = "\"'`.,;:!?()[]{}<>*_|#&$%…“”‘’«»-–—/\\~^=+"
_QUOTES = frozenset("\"“”„«»")
_ADDRESS = frozenset("you your youre you're u ur du dich dein ihr tu toi ton vous votre tú ti usted eres".split())


@dataclass
class Automaton:
    """A lexicon of words and stems (ending in ``*``) with their weights."""

    weights: dict[str, float]
    known: frozenset[str] = frozenset()
    children: list[dict[str, int]] = field(default_factory=lambda: [{}])
    word: dict[int, str] = field(default_factory=dict)
    stem: dict[int, str] = field(default_factory=dict)

    def __post_init__(self):
        for term in self.weights:
            node = 0
            for letter in term.removesuffix("*"):
                if letter not in self.children[node]:
                    self.children[node][letter] = len(self.children)
                    self.children.append({})
                node = self.children[node][letter]
            (self.stem if term.endswith("*") else self.word)[node] = term
        self.start = self._closed({(0, 0)})
        self.steps = WordTable(self._step, 200_000)

    def _closed(self, states: set[tuple]) -> frozenset[tuple]:
        """With the states that one letter missing from the text leads to.

        A state is a node and the errors so far, or the letter that must come next because
        it was swapped with the one before.
        """
        skipped = {(child, 1) for node, errors in states if not errors for child in self.children[node].values()}
        return frozenset(states | skipped)

    def _step(self, key: tuple[frozenset, str]) -> frozenset[tuple]:
        states, letter = key
        out = set()
        for node, errors in states:
            if isinstance(errors, str):
                if errors == letter:
                    out.add((node, 1))
                continue
            if letter in self.children[node]:
                out.add((self.children[node][letter], errors))
            if not errors:
                out.add((node, 1))
                out.update((child, 1) for child in self.children[node].values())
                out.update((self.children[child][letter], skipped) for skipped, child in self.children[node].items()
                           if letter in self.children[child])
        return self._closed(out)

    def find(self, word: str) -> tuple[str, int] | None:
        """The entry that a bare lower-case word is, and its letters in error (0 or 1)."""
        states, stem = self.start, None
        for letter in word:
            states = self.steps[states, letter]
            if not states:
                break
            stem = next((self.stem[n] for n, errors in states if not errors and n in self.stem), stem)
        found = {}
        for node, errors in states:
            if node in self.word:
                found[errors] = min(found.get(errors, self.word[node]), self.word[node])
        if 0 in found:
            return found[0], 0
        if stem:
            return stem, 0
        if 1 in found and len(found[1]) >= FUZZY_LETTERS and word not in self.known:
            return found[1], 1
        return None


@dataclass
class ToxicityModel:
    """Scores texts from 0 to 1; without a toxic example every score is 0."""

    lexicon: Automaton | None = None
    coefficients: np.ndarray | None = None

    def features(self, text: str | None, table: WordTable) -> list[float]:
        words = text.split() if text else []
        exact, fuzzy, terms = 0.0, 0.0, set()
        for at, hit in enumerate(map(table.__getitem__, words)):
            if hit:
                term, errors = hit
                weight = self.lexicon.weights[term] * context_weight(words, at)
                terms.add(term)
                if errors:
                    fuzzy += weight
                else:
                    exact += weight
        length = math.log1p(len(words))
        return [1.0, math.log1p(exact), math.log1p(fuzzy), float(len(terms)), length,
                exact / math.sqrt(len(words) + 25.0)]

    def table(self) -> WordTable:
        return WordTable(lambda word: self.lexicon.find(word.strip(_EDGES).lower()), 300_000)

    def score(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(features @ self.coefficients, -30, 30)))


def context_weight(words: list[str], at: int) -> float:
    """How much the word at `at` counts, judged by the words around it."""
    before, after = words[max(0, at - WINDOW):at + 1], words[at:at + WINDOW + 1]
    opened = any(word[0] in _QUOTES for word in before)
    if opened and any(word.rstrip(".,;:!?")[-1:] in _QUOTES for word in after):
        return QUOTED
    near = {word.strip(_EDGES).lower() for word in before[:-1] + after[1:]}
    return ADDRESSED if near & _ADDRESS else 1.0


def learn_lexicon(toxic: Iterable[str], clean: Iterable[str]) -> Automaton:
    """Terms typical of the toxic texts.

    There, a term counts once for each pair of neighbours, so that many copies of
    one text do not make all its words typical. A stem stands for its words only if
    they are several: where one longer term has most of its uses, that one is taken.
    The typical words under a stem are entries too, since only whole words are found
    when misspelled.
    """
    contexts, met, seen, plain = Counter(), set(), Counter(), Counter()
    for text in toxic:
        words = _bare_words(text)
        for context in zip(["", *words], words, [*words[1:], ""]):
            if hash(context) not in met:
                met.add(hash(context))
                contexts[context[1]] += 1
    del met
    for text in clean:
        plain.update(_bare_words(text))
    n_toxic, n_clean = contexts.total() + 1, plain.total() + 1
    uses = Counter()
    for word, count in contexts.items():
        for term in _terms(word):
            uses[term] += count
    for word, count in plain.items():
        for term in _terms(word):
            if term in uses:
                seen[term] += count
    mostly_longer = {term[:i] + "*" for term, count in uses.items() for i in STEM_LETTERS
                     if i < len(term.rstrip("*")) and count >= 0.7 * uses[term[:i] + "*"]}

    def log_odds(term: str) -> float:
        return math.log((uses[term] + 0.5) / n_toxic) - math.log((seen[term] + 0.5) / n_clean)

    weights: dict[str, float] = {}
    for term, count in sorted(uses.items(), key=lambda item: (len(item[0].rstrip("*")), item[0])):
        if count < LEAST_CONTEXTS or term in mostly_longer:
            continue
        odds = log_odds(term)
        shorter = max((weights.get(term[:i] + "*", 0.0) for i in STEM_LETTERS if i < len(term)), default=0.0)
        if odds >= LEAST_LOG_ODDS and odds > shorter + 0.7:
            weights[term] = odds
    for word, count in contexts.items():
        stems = [weights[term] for term in _terms(word)[1:] if term in weights]
        if stems and word not in weights and count > 1 and log_odds(word) >= LEAST_LOG_ODDS:
            weights[word] = max(stems)
    automaton = Automaton(weights)
    automaton.known = frozenset(word for word in plain if (hit := automaton.find(word)) and hit[1])
    return automaton


def _bare_words(text: str) -> list[str]:
    return [word.strip(_EDGES) for word in text.lower().split()]


def _terms(word: str) -> list[str]:
    return [word, *(word[:i] + "*" for i in STEM_LETTERS if i < len(word))] if len(word) > 2 else []


def fit(texts: list[str] | pa.ChunkedArray, toxic: list[int]) -> ToxicityModel:
    """Lexicon from the even rows, logistic model from the odd ones; no row serves both."""
    model = ToxicityModel()
    if not any(toxic[::2]) or len(set(toxic[1::2])) < 2:
        return model

    def chosen(first: int, labels: tuple[int, ...]) -> Iterator[str]:
        # One text at a time, as all of them take much more room as Python strings.
        for row in range(first, len(toxic), 2):
            if toxic[row] in labels:
                text = texts[row]
                yield (text.as_py() if isinstance(text, pa.Scalar) else text) or ""

    model.lexicon = learn_lexicon(chosen(0, (1,)), chosen(0, (0,)))
    table = model.table()
    x = np.array([model.features(text, table) for text in chosen(1, (0, 1))])
    y = np.array(toxic[1::2], float)
    beta, penalty = np.zeros(x.shape[1]), np.diag([0.0] + [0.1] * (x.shape[1] - 1)) + 1e-6 * np.eye(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        step = np.linalg.solve(x.T * (p * (1 - p) + 1e-9) @ x + penalty, x.T @ (y - p) - penalty @ beta)
        beta += step
        if np.abs(step).max() < 1e-6:
            break
    model.coefficients = beta
    return model


def labelled_sample(docs: DataFrame, labels: DataFrame, held_out: Column) -> tuple[pa.ChunkedArray, list[int]]:
    """Texts and labels of at most MOST_TOXIC + MOST_CLEAN rows that are not held out."""
    order = F.xxhash64("doc_id")
    known = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").where(~held_out)
    chosen = [known.where(F.col("toxic") == label).select("doc_id", "toxic").distinct().orderBy(order).limit(most)
              for label, most in ((1, MOST_TOXIC), (0, MOST_CLEAN))]
    rows = (docs.select("doc_id", "text").join(chosen[0].union(chosen[1]), "doc_id")
            .orderBy(order, "toxic", "text").select("text", F.col("toxic").cast("int")).toArrow())
    return rows["text"], rows["toxic"].to_pylist()


def held_out(doc_id: Column) -> Column:
    """A fixed quarter of the documents, which no model learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def toxicity(docs: DataFrame, model: ToxicityModel, column: str = "toxicity") -> DataFrame:
    """Adds `column`, a score from 0 to 1, to the rows of `docs` (text and any others).

    NULL and empty texts get a score too. A column of that name is replaced.
    """
    def score(batches):
        table = model.table() if model.lexicon else None
        for batch in batches:
            texts = batch["text"].to_pylist()
            scores = (model.score(np.array([model.features(text, table) for text in texts]))
                      if table is not None and texts else np.zeros(len(texts)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.float64())],
                                             names=[*batch.schema.names, column])

    kept = docs.drop(*(name for name in docs.columns if name.lower() == column.lower()))
    return kept.mapInArrow(score, StructType([*kept.schema, StructField(column, DoubleType())]))


def fitted_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """A model of the `labels` (doc_id, toxic as 0 or 1) of `docs` that are not held out."""
    return fit(*labelled_sample(docs, labels, held_out(F.col("doc_id"))))


def without_toxic(docs: DataFrame, labelled: DataFrame, labels: DataFrame,
                  threshold: float = THRESHOLD) -> DataFrame:
    """The rows of `docs` that score below `threshold` under a model of the `labelled` texts."""
    column = "toxicity"
    while column in map(str.lower, docs.columns):
        column += "_"
    scored = toxicity(docs, fitted_model(labelled, labels), column)
    return scored.where(F.col(column) < threshold).select(docs.columns)


def run_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity of every row of the `documents` table."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    return toxicity(docs, fitted_model(docs, spark.read.parquet(f"{tables}/labels.parquet"))).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= THRESHOLD).cast("int").alias("predicted"))
