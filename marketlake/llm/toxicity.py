"""Toxicity scores from a lexicon that tolerates misspelling and reads the context.

The lexicon is learned from labelled documents: words and word stems that stand
almost only in toxic texts, in many different places. Texts are matched by a
Levenshtein automaton over the lexicon's trie. Each match counts as quotation
or as abuse by the words and signs around it, and a logistic model turns the
counts into a score.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.llm.staging import staged, whole_row

MOST_LABELLED = 20_000  # labelled documents that the lexicon and the weights are learned from
REJECT_FROM = 0.3
SHORTEST_STEM, LONGEST_STEM = 4, 10
FUZZY_FROM = 6  # shorter words have too many ordinary neighbours one letter away
WINDOW = 60  # characters on either side of a match that decide its context

# Insults known from the start; the labels add the corpus's own terms.
BASE_TERMS = ("bastard", "idiot", "imbecile", "loser", "moron", "pathetic", "scum", "stupid", "worthless")
# Words by which a text reports what others say.
REPORTING = {"said", "says", "say", "wrote", "writes", "called", "calls", "quote", "quoted", "quotes", "word", "term"}
OPENING, CLOSING = "\"“„«‘", "\"”“»’"

FEATURES = ("abuse", "quotation", "near_abuse", "near_quotation")
# Weights without any labels: bias, then one per feature, for log2(1 + matches).
PRIOR = np.array([-3.0, 3.0, 0.5, 1.0, 0.0])
_WORD = re.compile(r"\w+")
_CACHED_WORDS = 1_000_000


class TermMatcher:
    """Finds lexicon terms within one edit: a trie walked by a Levenshtein automaton.

    A state holds every trie node that the letters read so far can stand for,
    with the edits that takes. States are worked out when first reached and
    then reused, so most words fail after a few look-ups. Terms ending in
    ``*`` are stems: any word that begins with one matches, without edits.
    """

    def __init__(self, terms: Iterable[str]) -> None:
        self._children: list[dict[str, int]] = [{}]
        self._ends: list[int] = [-1]  # edits allowed for the term that ends at a node
        self._stems: set[int] = set()
        for term in terms:
            node = 0
            for letter in term.rstrip("*"):
                if letter not in self._children[node]:
                    self._children[node][letter] = len(self._children)
                    self._children.append({})
                    self._ends.append(-1)
                node = self._children[node][letter]
            self._ends[node] = int(len(term.rstrip("*")) >= FUZZY_FROM)
            if term.endswith("*"):
                self._stems.add(node)
        self._states: list[dict[int, int]] = []
        self._numbers: dict[tuple, int] = {}
        self._next: dict[tuple[int, str], int] = {}
        self._result: list[int | None] = []
        self._settled: list[bool] = []
        self._known: dict[str, int | None] = {}
        self._add({0: 0})

    def _add(self, reached: dict[int, int]) -> int:
        for node, edits in list(reached.items()):  # a letter of the term may be missing
            if edits == 0:
                for child in self._children[node].values():
                    reached.setdefault(child, 1)
        key = tuple(sorted(reached.items()))
        if key not in self._numbers:
            self._numbers[key] = len(self._states)
            self._states.append(reached)
            ends = [edits for node, edits in reached.items() if edits <= self._ends[node]]
            settled = any(edits == 0 and node in self._stems for node, edits in reached.items())
            self._settled.append(settled or not reached)
            self._result.append(0 if settled else min(ends, default=None))
        return self._numbers[key]

    def _step(self, state: int, letter: str) -> int:
        reached: dict[int, int] = {}
        for node, edits in self._states[state].items():
            for other, child in self._children[node].items():
                cost = edits + (other != letter)
                if cost <= 1 and cost < reached.get(child, 2):
                    reached[child] = cost
            if edits == 0 and node not in reached:  # an extra letter in the word
                reached[node] = 1
        self._next[state, letter] = number = self._add(reached)
        return number

    def edits(self, word: str) -> int | None:
        """Edits between ``word`` and the closest term (0 or 1), or None if no term is that close."""
        if word in self._known:
            return self._known[word]
        state = 0
        for letter in word:
            following = self._next.get((state, letter))
            state = self._step(state, letter) if following is None else following
            if self._settled[state]:
                break
        if len(self._known) >= _CACHED_WORDS:
            self._known.clear()
        self._known[word] = self._result[state]
        return self._result[state]


def _is_quotation(text: str, start: int, end: int) -> bool:
    before, after = text[max(0, start - WINDOW):start], text[end:end + WINDOW]
    opened = max(before.rfind(c) for c in OPENING)
    if opened >= 0 and any(c in after for c in CLOSING) and before.count('"', 0, opened) % 2 == 0:
        return True
    return not REPORTING.isdisjoint(_WORD.findall(before)[-4:])


def count_matches(text: str, matcher: TermMatcher) -> list[int]:
    """Matches in a text, as FEATURES lists them."""
    counts = [0, 0, 0, 0]
    lowered = text.lower()
    hits = {w: e for w in set(_WORD.findall(lowered)) if (e := matcher.edits(w)) is not None}
    if hits:
        for found in _WORD.finditer(lowered):
            if (edits := hits.get(found.group())) is not None:
                counts[2 * edits + _is_quotation(lowered, found.start(), found.end())] += 1
    return counts


def _with_counts(texts: DataFrame, terms: list[str], keep: str) -> DataFrame:
    """``keep`` and the FEATURES counts of each row's ``text``."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        matcher = TermMatcher(terms)
        for batch in batches:
            counts = np.array([count_matches(t, matcher) for t in batch.pop("text")], dtype=np.int64).reshape(-1, 4)
            yield batch.assign(**{name: counts[:, i] for i, name in enumerate(FEATURES)})

    fields = [f for f in texts.schema.fields if f.name == keep]
    schema = ", ".join([f"{f.name} {f.dataType.simpleString()}" for f in fields] + [f"{n} long" for n in FEATURES])
    return texts.select(keep, "text").mapInPandas(run, schema)


def learn_terms(labelled: DataFrame) -> list[str]:
    """Words and stems that stand almost only in toxic texts.

    ``labelled`` has ``text`` and ``toxic``. Evidence is the number of different
    words a term follows, not of documents: copies of one toxic text repeat the
    same places and so prove nothing. The least evidence grows with the
    vocabulary, so that chance cannot make a term. ``labelled`` is bounded by
    MOST_LABELLED, and so is what comes back to the driver.
    """
    words = F.filter(F.split(F.lower("text"), r"[^\p{L}\p{N}_]+"), lambda w: w != "")
    pairs = F.arrays_zip(words.alias("word"), F.concat(F.array(F.lit("")), words).alias("after"))
    places = (labelled.select("toxic", F.explode(pairs).alias("place"))
              .select("toxic", "place.*")
              .where("word IS NOT NULL").distinct())
    by_word = staged(places.groupBy("word").agg(
        F.count_if(F.col("toxic") == 1).alias("toxic"), F.count_if(F.col("toxic") == 0).alias("clean")), "toxic-words")
    total, toxic, clean = by_word.agg(F.count(F.lit(1)), F.sum("toxic"), F.sum("clean")).first()
    if not toxic or not clean:
        return []
    least = (math.log(total) + 1) / math.log((toxic + clean) / toxic)
    certain = (F.col("toxic") >= least) & (F.col("toxic") >= 19 * F.col("clean"))
    stems = (
        by_word.where(F.length("word") >= SHORTEST_STEM)
        .select("toxic", "clean", F.explode(F.transform(
            F.sequence(F.lit(SHORTEST_STEM), F.least(F.length("word"), F.lit(LONGEST_STEM))),
            lambda n: F.substring(F.col("word"), F.lit(1), n))).alias("stem"))
        .groupBy("stem").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")).where(certain)
    )
    shortest: set[str] = set()
    for stem in sorted((r.stem for r in stems.collect()), key=lambda s: (len(s), s)):
        if not any(stem[:n] in shortest for n in range(SHORTEST_STEM, len(stem))):
            shortest.add(stem)
    return [f"{s}*" for s in sorted(shortest)] + sorted(r.word for r in by_word.where(certain).select("word").collect())


def _inputs(counts: np.ndarray) -> np.ndarray:
    return np.column_stack([np.ones(len(counts)), np.log2(1 + counts)])


def learn_weights(counted: DataFrame) -> np.ndarray:
    """Logistic weights for the FEATURES, drawn to PRIOR where the labels say little."""
    table = counted.groupBy("toxic", *FEATURES).count().toPandas()
    weights = PRIOR.copy()
    if table.empty:
        return weights
    x, y, n = _inputs(table[list(FEATURES)].to_numpy(float)), table["toxic"].to_numpy(float), table["count"].to_numpy(float)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (n * (y - p)) - (weights - PRIOR)
        curve = (x * (n * p * (1 - p))[:, None]).T @ x + np.eye(len(weights))
        step = np.linalg.solve(curve, slope)
        weights = weights + np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-6:
            break
    return weights


class ToxicityModel:
    """A learned lexicon and its weights; small enough to travel with every task."""

    def __init__(self, terms: list[str], weights: np.ndarray) -> None:
        self.terms, self.weights = terms, weights

    @classmethod
    def fit(cls, documents: DataFrame, labels: DataFrame, text: str = "text", key: str = "doc_id",
            most_labelled: int = MOST_LABELLED) -> ToxicityModel:
        """Learn from ``labels`` (``key``, ``toxic`` 0 or 1), at most ``most_labelled`` of them, picked by hash."""
        picked = (labels.where(F.col("toxic").isin(0, 1) & F.col(key).isNotNull()).select(F.col(key).alias("key"), F.col("toxic").cast("int").alias("toxic"))
                  .orderBy(F.xxhash64("key"), "key").limit(most_labelled))
        texts = documents.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
        labelled = staged(texts.join(F.broadcast(picked), "key"), "toxic-labelled")
        terms = sorted({*BASE_TERMS, *learn_terms(labelled)})
        return cls(terms, learn_weights(_with_counts(labelled, terms, "toxic")))

    def score(self, documents: DataFrame, text: str = "text") -> DataFrame:
        """One row per input row: ``row`` (all input columns as a struct), the FEATURES counts and ``score``.

        Null and empty texts have no matches and get the lowest score. An
        empty table gives an empty result.
        """
        terms, weights = self.terms, self.weights

        @F.pandas_udf("array<long>")
        def matches(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            matcher = TermMatcher(terms)
            for batch in batches:
                yield pd.Series([count_matches(t, matcher) for t in batch], dtype=object)

        counted = documents.select(whole_row(documents).alias("row")).withColumn(
            "counts", matches(F.coalesce(F.col(f"row.{text}"), F.lit(""))))
        odds: Column = F.lit(float(weights[0]))
        for i in range(len(FEATURES)):
            odds = odds + F.log2(1 + F.col("counts")[i]) * F.lit(float(weights[i + 1]))
        return counted.select("row", *[F.col("counts")[i].alias(n) for i, n in enumerate(FEATURES)],
                              (1 / (1 + F.exp(-odds))).alias("score"))
