"""Mixing documents to target shares of tokens by domain.

A document can belong to several domains: a classifier trained on labelled
documents gives its probability for each.  Every document then gets a rate, the
number of times it is used on average, such that the expected tokens of each
domain meet their targets.  Projected gradient steps find the rates.  A step is
one number per domain, so a document's rate follows from its probabilities and
the few steps so far, and nothing is stored per document.  Where every document has
to stay, no step takes a rate below one.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chainscope.llm.common import BLANKS, labelled_sample, materialise, read

LOG = logging.getLogger(__name__)

#: Shares of the tokens by language for a corpus that is mainly English.
LANGUAGE_TARGETS = {"en": 0.55, "fr": 0.15, "de": 0.15, "es": 0.15}
#: Where every document stays, the total grows at most to so many times the smallest
#: for which no domain loses tokens; targets that need more are missed.
MOST_GROWTH = 4.0


def words(text: str = "text") -> Column:
    """The lower-case words of a text; none for null."""
    found = F.split(F.lower(F.coalesce(F.col(text), F.lit(""))), BLANKS)
    return F.filter(found, lambda w: w != "")


def fit_domains(labelled: DataFrame, per_domain: int = 1000) -> PipelineModel:
    """A classifier from ``labelled`` (doc_id, text, domain), trained on about
    ``per_domain`` documents of each domain."""
    rows = labelled.select("doc_id", "text", F.col("domain").cast("string").alias("domain"))
    sample = labelled_sample(rows, "domain", per_domain).select("domain", words().alias("words"))
    return Pipeline(
        stages=[
            StringIndexer(inputCol="domain", outputCol="label", stringOrderType="alphabetAsc"),
            HashingTF(inputCol="words", outputCol="features", numFeatures=1 << 13, binary=True),
            LogisticRegression(maxIter=30, regParam=0.01),
        ]
    ).fit(materialise(sample, "mixing"))


def _moved(step: np.ndarray) -> Column:
    """By how much ``step`` moves a document's rate, from its ``posterior``."""
    return sum(F.col("posterior")[i] * F.lit(float(x)) for i, x in enumerate(step))


def _rate(steps: list[np.ndarray], least: float) -> Column:
    """A document's rate after ``steps``, from its ``posterior``."""
    rate = F.lit(1.0)
    if not steps:
        return rate
    taken = F.array(*[F.array(*map(F.lit, step.tolist())) for step in steps])

    def follow(rate: Column, step: Column) -> Column:
        moves = F.zip_with("posterior", step, lambda p, s: p * s)
        return F.greatest(F.lit(least), rate + F.aggregate(moves, F.lit(0.0), lambda a, b: a + b))

    return F.aggregate(taken, rate, follow)


def solve_rates(
    scored: DataFrame,
    targets: np.ndarray,
    total: float | None = None,
    least: float = 0.0,
    tolerance: float = 1e-6,
) -> Column:
    """The rates for ``scored`` (tokens, posterior) whose expected tokens by
    domain are ``targets`` times ``total``, or as near as rates of at least ``least`` get.

    Without a ``total``, the smallest is taken for which no domain loses tokens.  If
    ``least`` is above 0, that total is raised while rates meet the targets slowly or
    not at all, up to MOST_GROWTH times.
    """
    n = len(targets)
    tokens = F.col("tokens").cast("double")
    weight = [tokens * F.col("posterior")[i] for i in range(n)]

    def sums(steps: list[np.ndarray]) -> np.ndarray:
        """Expected tokens by domain."""
        rated = scored.select("tokens", "posterior", _rate(steps, least).alias("rate"))
        found = rated.agg(*[F.sum(w * F.col("rate")) for w in weight]).first()
        return np.array([x or 0.0 for x in found], float)

    def overlap(rows: DataFrame) -> np.ndarray:
        """How the rates of ``rows`` bind the domains' tokens to each other."""
        found = rows.agg(*[F.sum(w * F.col("posterior")[j]) for w in weight for j in range(n)]).first()
        return np.array([x or 0.0 for x in found], float).reshape(n, n)

    def scaled(shape: np.ndarray, gap: np.ndarray) -> np.ndarray:
        return np.linalg.solve(shape + np.eye(n) * (1e-9 * shape.max() + 1e-9), gap)

    have = sums([])
    if not have.sum():
        return F.lit(1.0)
    shape = overlap(scored)
    most = total
    if total is None:
        total = _least_total(have, targets)
        most = total * (MOST_GROWTH if least else 1)
        # With no room at all, rates would come near the targets ever more slowly.
        total *= 1.05 if least else 1
    steps: list[np.ndarray] = []
    while np.abs(gap := targets * total - have).max() > tolerance * total:
        # The gradient, scaled by the overlap of all documents, never leads away
        # from the targets.  Scaled by those alone whose rates it can move, it
        # leads there in a few steps, but can go too far.
        plain = scaled(shape, gap)
        free = scored.where((_rate(steps, least) > least) | (_moved(plain) > 0))
        left = gap @ plain
        for step in (scaled(overlap(free), gap), plain):
            reached = sums([*steps, step])
            still = targets * total - reached
            fell = still @ scaled(shape, still) / left
            if fell < 1:
                steps, have = [*steps, step], reached
                break
        if fell > 0.5 and total < most:
            total = min(most, 1.25 * total)
        elif fell > 0.9:
            break
    gap = np.abs(targets * total - have).max() / total
    if gap > tolerance:
        LOG.warning("No rates meet the targets: a domain's share of the tokens is off by %.2g", gap)
    return _rate(steps, least)


def _least_total(have: np.ndarray, targets: np.ndarray) -> float:
    """The smallest total for which no domain with a target above 0 loses tokens."""
    wanted = targets > 0
    return float((have[wanted] / targets[wanted]).max())


def mix(
    documents: DataFrame,
    labelled: DataFrame,
    targets: Mapping[str, float],
    total: float | None = None,
    keep_all: bool = False,
) -> DataFrame:
    """Adds tokens, posterior, rate and copies to ``documents`` (doc_id, text).

    ``labelled`` (doc_id, text, domain) teaches the domains; those without a
    target keep out of the classifier, and targets are scaled to sum to one over
    the domains that occur.  copies is a whole number that is the rate on
    average, drawn from a hash of the row.  If no rates meet the targets, the nearest are
    taken, and a warning is logged with the gap.  A target may be 0.  Words count as tokens.  Null texts
    have none and keep rate and copies like any other; columns of the added
    names are replaced.  With ``keep_all`` no rate is below one.  With fewer than two domains every rate is one.
    """
    known = labelled.where(F.col("domain").isin(*targets))
    domains = sorted(r.domain for r in known.select("domain").distinct().collect())
    plain = documents.drop("tokens", "posterior", "rate", "copies")
    if len(domains) < 2:
        none = F.array().cast("array<double>")
        return plain.withColumns(
            {"tokens": F.size(words()), "posterior": none, "rate": F.lit(1.0), "copies": F.lit(1)}
        )
    model = fit_domains(known)
    tf, classifier = model.stages[1:]
    names = plain.columns
    rows = plain.select(F.struct(*[F.col(f"`{c}`") for c in names]).alias("row"), words().alias("words"))
    scored = classifier.transform(tf.transform(rows)).select(
        "row", F.size("words").alias("tokens"), vector_to_array("probability").alias("posterior")
    )
    aim = np.array([targets[d] for d in domains], float)
    small = materialise(scored.select("tokens", "posterior"), "mixing")
    aim = aim / aim.sum()
    rate = solve_rates(small, aim, total, least=1.0 if keep_all else 0.0)
    draw = F.pmod(F.xxhash64("row.doc_id", "row.text"), F.lit(1 << 20)) / (1 << 20)
    return (
        scored.withColumn("rate", rate)
        .withColumn("copies", F.floor(F.col("rate") + draw).cast("int"))
        .select("row.*", "tokens", "posterior", "rate", "copies")
    )


def repeat_to_targets(documents: DataFrame, targets: Mapping[str, float]) -> DataFrame:
    """``documents`` (with doc_id, text and lang), each at least once and as often
    as the targets ask."""
    labelled = documents.select("doc_id", "text", F.col("lang").alias("domain"))
    mixed = mix(documents, labelled, targets, keep_all=True)
    copies = F.explode(F.sequence(F.lit(1), "copies")).alias("_copy")
    return mixed.select(*[F.col(f"`{c}`") for c in documents.columns], copies).drop("_copy")


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How often to use each of the folder's documents for the target languages."""
    documents = read(spark, folder, "documents").select("doc_id", "text", "lang")
    mixed = mix(documents, documents.withColumnRenamed("lang", "domain"), LANGUAGE_TARGETS)
    return mixed.drop("text", "lang")
