"""Toxicity scores by weak supervision.

Labelled examples only suggest voters: words and word beginnings that mark toxic
texts, and patterns in how a text uses them.  A generative model then looks at
the votes alone and estimates how accurate each voter is and which voters repeat
each other.  Its posteriors are the labels on which a linear classifier over the
lexicon is trained.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chainscope.llm.common import held_out, labelled_sample, materialise, read

LETTERS = re.compile(r"[^\W\d_]+")
#: Lengths of the word beginnings that can be lexicon terms.
STEMS = range(4, 9)
THRESHOLD = 0.7
#: Voters that look at how many terms a text has.
PATTERNS = 3
#: Share of a voter's votes that are right, as assumed before the votes are compared.
#: Terms get into the lexicon at this precision.
ACCURACY = 0.99
#: Words whose lexicon terms a Python worker remembers at most.
REMEMBERED_WORDS = 1_000_000


def terms_of(word: str) -> set[str]:
    """The lower-case words in ``word`` and, marked with a star, their beginnings."""
    runs = LETTERS.findall(word)
    return {*runs, *(run[:n] + "*" for run in runs for n in STEMS if len(run) >= n)}


class _Lookup(dict):
    """For each word, the numbers of its terms in the lexicon; found when first asked for."""

    def __init__(self, lexicon: dict[str, int]):
        self.lexicon = lexicon

    def __missing__(self, word: str) -> tuple[int, ...]:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        found = tuple(self.lexicon[t] for t in terms_of(word) if t in self.lexicon)
        self[word] = found
        return found

    def of(self, text: str | None) -> list[int]:
        words = set((text or "").lower().split())
        return sorted({n for found in set(map(self.__getitem__, words)) for n in found})


def _count_terms(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    counts = {0: Counter(), 1: Counter()}
    for batch in batches:
        for text, label in zip(batch["text"], batch["toxic"]):
            words = set((text or "").lower().split())
            counts[int(label)].update(set().union(*map(terms_of, words)))
    terms = pd.Series(list(counts[0].keys() | counts[1].keys()), dtype=object)
    yield pd.DataFrame(
        {"term": terms, "toxic": [counts[1][t] for t in terms], "clean": [counts[0][t] for t in terms]}
    )


def find_lexicon(sample: DataFrame, size: int, precision: float = ACCURACY) -> list[str]:
    """The terms that occur in the most toxic texts of ``sample`` and rarely in clean ones."""
    totals = {r.toxic: r["count"] for r in sample.groupBy("toxic").count().collect()}
    if not totals.get(1) or not totals.get(0):
        return []
    # In so many toxic texts and no clean one, no term occurs by chance.
    least = math.log(1e-6) / math.log(totals[1] / (totals[0] + totals[1]))
    toxic_rate = F.col("toxic") / totals[1]
    clean_rate = (F.col("clean") + 0.5) / (totals[0] + 1)
    counts = sample.select("text", "toxic").mapInPandas(
        _count_terms, "term string, toxic long, clean long"
    )
    best = (
        counts.groupBy("term")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .where((F.col("toxic") >= least) & (toxic_rate / (toxic_rate + clean_rate) >= precision))
        .orderBy(F.desc(toxic_rate - 3 * clean_rate), "term")
        .limit(size)
    )
    return drop_repeats({r.term: (r.toxic, -r.clean) for r in best.collect()})


def drop_repeats(counts: dict[str, tuple[int, int]]) -> list[str]:
    """The terms without those that a shorter beginning of the same word makes
    superfluous, as it occurs in at least as many toxic and no more clean texts."""
    def superfluous(term: str) -> bool:
        return any(
            all(a >= b for a, b in zip(counts[stem], counts[term]))
            for n in STEMS
            if (stem := term[:n] + "*") in counts and n < len(term.rstrip("*")) + (term[-1] != "*")
        )

    return [term for term in counts if not superfluous(term)]


def votes(found: list[list[int]], terms: int) -> np.ndarray:
    """A row of votes for each text: one voter a term, which says toxic, then
    patterns: at least two and at least four different terms say toxic, none at
    all says clean."""
    table = np.zeros((len(found), terms + PATTERNS), bool)
    for row, numbers in enumerate(found):
        table[row, numbers] = True
    seen = table[:, :terms].sum(axis=1)
    table[:, terms], table[:, terms + 1], table[:, terms + 2] = seen >= 2, seen >= 4, seen == 0
    return table


def label_model(table: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Posterior probability of each row being toxic, from votes alone.

    Expectation maximisation over a hidden label.  It estimates how often each
    voter is right and the correlation between voters that the label leaves
    unexplained; a voter's evidence is divided by the number of voters that it
    repeats.  A voter that doesn't vote on a row says nothing about it.
    """
    x = table.astype(float)
    side = np.ones(x.shape[1])
    side[-1] = -1
    cast = x.sum(axis=0)
    right, share = np.full(x.shape[1], ACCURACY), np.ones(x.shape[1])
    posterior = np.full(len(x), 0.5)
    for _ in range(rounds):
        odds = x @ (side * share * np.log(right / (1 - right)))
        new = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
        done, posterior = np.abs(new - posterior).max() < 1e-6, new
        if done:
            break
        toxic = posterior @ x
        # The assumption weighs as much as ten votes.
        right = (np.where(side > 0, toxic, cast - toxic) + 10 * ACCURACY) / (cast + 10)
        given = np.outer(posterior, toxic / max(posterior.sum(), 1e-9))
        given += np.outer(1 - posterior, (cast - toxic) / max((1 - posterior).sum(), 1e-9))
        rest = x - given
        spread = np.sqrt((rest**2).mean(axis=0)) + 1e-9
        related = (rest.T @ rest) / len(x) / np.outer(spread, spread)
        # Patterns repeat the terms that they count, but not the other way round.
        related[:-PATTERNS, -PATTERNS:] = 0
        share = 1 / np.maximum(1, np.where(related > 0.3, related, 0).sum(axis=1))
    return posterior


def train_linear(x: np.ndarray, target: np.ndarray, ridge: float = 1e-5, steps: int = 30):
    """Weights and bias of a logistic regression on soft labels, by Newton's method."""
    x = np.hstack([x.astype(float), np.ones((len(x), 1))])
    weights = np.zeros(x.shape[1])
    penalty = np.full(x.shape[1], ridge)
    penalty[-1] = 1e-6
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (p - target) / len(x) + penalty * weights
        bend = (x.T * (p * (1 - p))) @ x / len(x) + np.diag(penalty)
        change = np.linalg.solve(bend, slope)
        weights -= change
        if np.abs(change).max() < 1e-6:
            break
    return weights[:-1], float(weights[-1])


@dataclass
class ToxicityModel:
    lexicon: dict[str, int]
    weights: np.ndarray
    bias: float

    def score(self, text: str = "text") -> Column:
        """A text's probability of being toxic; null and empty texts get the
        score of a text without lexicon terms."""
        model = self

        @F.pandas_udf("double")
        def scores(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            lookup = _Lookup(model.lexicon)
            for texts in batches:
                odds = [model.bias + model.weights[lookup.of(t)].sum() for t in texts]
                yield pd.Series(1 / (1 + np.exp(-np.clip(odds, -30, 30))))

        return scores(F.col(text).cast("string"))


def fit(labelled: DataFrame, per_label: int = 4000, lexicon_size: int = 400) -> ToxicityModel:
    """Learn from ``labelled`` (doc_id, text, toxic 0 or 1).

    At most about ``per_label`` texts of either label are looked at, and the lexicon keeps
    the ``lexicon_size`` terms that tell them apart best.  Null labels
    are ignored; without texts of both labels every score is near zero.
    """
    rows = labelled.select("doc_id", F.col("text").cast("string"), F.col("toxic").cast("int"))
    sample = materialise(labelled_sample(rows.where("toxic in (0, 1)"), "toxic", per_label), "toxicity")
    lexicon = {term: n for n, term in enumerate(find_lexicon(sample, lexicon_size))}
    if not lexicon:
        return ToxicityModel({}, np.zeros(0), -5.0)

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        lookup = _Lookup(lexicon)
        for batch in batches:
            yield pd.DataFrame({"found": [lookup.of(t) for t in batch["text"]]})

    rows = sample.select("text").mapInPandas(find, "found array<int>").collect()
    table = votes([r.found for r in rows], len(lexicon))
    weights, bias = train_linear(table[:, : len(lexicon)], label_model(table))
    return ToxicityModel(lexicon, weights, bias)


def train(documents: DataFrame, labels: DataFrame, per_label: int = 4000) -> ToxicityModel:
    """Fit on ``labels`` (doc_id, toxic) of ``documents`` outside the held-out third.

    About ``per_label`` documents of either label are chosen before their texts are
    read, so the broadcast list is that short and no other text is moved.
    """
    labels = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    labels = labels.where(~held_out() & F.col("toxic").isin(0, 1)).distinct()
    chosen = F.broadcast(labelled_sample(labels, "toxic", per_label))
    return fit(documents.select("doc_id", "text").join(chosen, "doc_id"), per_label)


def drop_toxic(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``documents`` without those that a model of ``labels`` finds toxic."""
    return documents.where(train(documents, labels).score() < THRESHOLD)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score and decision for each of the folder's documents."""
    documents = read(spark, folder, "documents")
    model = train(documents, read(spark, folder, "labels"))
    return documents.select(
        "doc_id", held_out().alias("held_out"), model.score().alias("score")
    ).withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
