"""Language identification by the nearest of several centroids per language.

A text is a vector of hashed character n-grams, weighted by term frequency and
inverse document frequency and scaled to length one.  Each language has a few
centroids, found by clustering its sample, so that different kinds of text keep
their own.  The nearest centroid by cosine names the language; a text farther
from it than nearly all of the centroid's own sample is marked as rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainscope.llm.common import held_out, labelled_sample, read

DIMENSIONS = 4096
UNKNOWN = "und"
#: Characters counted at a time, which bounds the memory of a very long text.
SLICE = 1 << 20


@cache
def _letters() -> np.ndarray:
    """For each code point, whether it is a letter."""
    return np.array([chr(c).isalpha() for c in range(0x110000)])


def ngram_counts(text: str) -> np.ndarray:
    """How often each hashed n-gram of one to three characters occurs.

    Letters count without case, and all that stands between them as one blank.
    """
    counts = np.zeros(DIMENSIONS)
    for at in range(0, len(text), SLICE):
        part = f" {text[at : at + SLICE].lower()} ".encode("utf-32-le", "surrogatepass")
        codes = np.frombuffer(part, "<u4")
        letter = _letters()[codes]
        keep = letter.copy()
        keep[1:] |= letter[:-1]  # the first blank after a word
        codes = np.where(letter, codes, 32)[keep].astype(np.uint32)
        key = np.zeros(len(codes), np.uint32)
        for n in range(1, 4):
            if len(codes) < n:
                break
            key = key[: len(codes) - n + 1] * np.uint32(0x01000193) + codes[n - 1 :] + np.uint32(n)
            counts += np.bincount(key * np.uint32(0x9E3779B1) >> np.uint32(20), minlength=DIMENSIONS)
    return counts


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=-1, keepdims=True), 1e-12)


def cluster(rows: np.ndarray, k: int, rounds: int = 20) -> tuple[np.ndarray, np.ndarray]:
    """Centroids of unit vectors by cosine, and each row's similarity to its own.

    The first centre is the row nearest to the mean, each further one the row
    farthest from all centres so far.
    """
    centres = rows[[int((rows @ rows.mean(axis=0)).argmax())]]
    while len(centres) < min(k, len(rows)):
        centres = np.vstack([centres, rows[(rows @ centres.T).max(axis=1).argmin()]])
    for _ in range(rounds):
        near = (rows @ centres.T).argmax(axis=1)
        sums = [rows[near == c].sum(axis=0) if (near == c).any() else centres[c] for c in range(len(centres))]
        centres = _unit(np.array(sums))
    return centres, rows @ centres.T


@dataclass
class LanguageModel:
    languages: list[str]  # of each centroid
    centroids: np.ndarray
    least: np.ndarray  # similarity below which a centroid's text is rejected
    idf: np.ndarray

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """The nearest language, the cosine and whether it is too far away."""
        if not self.languages or not text or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0, True
        near = self.centroids @ _unit(np.log1p(ngram_counts(text)) * self.idf)
        best = int(near.argmax())
        return self.languages[best], float(np.clip(near[best], 0, 1)), bool(near[best] < self.least[best])


def fit(labelled: DataFrame, per_language: int = 1000, clusters: int = 4) -> LanguageModel:
    """Learn from ``labelled`` (doc_id, text, lang), about ``per_language`` texts
    of each language.  Null texts and languages are ignored."""
    rows = labelled.select("doc_id", F.col("text").cast("string"), F.col("lang").cast("string"))
    sample = labelled_sample(rows.where("trim(text) != ''"), "lang", per_language)

    def vectors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [np.log1p(ngram_counts(t)).astype("<f4").tobytes() for t in batch["text"]]
            yield pd.DataFrame({"lang": batch["lang"], "row": rows})

    found = sample.select("lang", "text").mapInPandas(vectors, "lang string, row binary").collect()
    if not found:
        return LanguageModel([], np.zeros((0, DIMENSIONS)), np.zeros(0), np.ones(DIMENSIONS))
    table = np.frombuffer(b"".join(r.row for r in found), "<f4").reshape(-1, DIMENSIONS)
    idf = np.log((1 + len(table)) / (1 + (table > 0).sum(axis=0))).astype("f4") + 1
    table = _unit(table * idf)
    names = np.array([r.lang for r in found])
    languages, centroids, least = [], [], []
    for lang in np.unique(names):
        centres, near = cluster(table[names == lang], clusters)
        own = near.argmax(axis=1)
        for c in np.unique(own):
            languages.append(str(lang))
            centroids.append(centres[c])
            least.append(np.quantile(near[own == c, c], 0.001) * 0.8)
    return LanguageModel(languages, np.array(centroids), np.array(least), idf)


def identify(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Adds lang_pred, score (0 to 1) and rejected to ``documents``.

    A null text or one without a letter is ``und`` with score 0.  lang_pred
    names the nearest language for rejected texts too.  Columns of these names
    are replaced.
    """

    @F.pandas_udf("lang_pred string, score double, rejected boolean")
    def predicted(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame(
                [model.predict(t) for t in texts], columns=["lang_pred", "score", "rejected"]
            )

    found = predicted(F.col("text").cast("string"))
    plain = documents.drop("lang_pred", "score", "rejected")
    names = [F.col(f"`{c}`") for c in plain.columns]
    return documents.select(*names, found.alias("_found")).select(*names, "_found.*")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each of the folder's documents, learned outside the held-out third."""
    documents = read(spark, folder, "documents")
    model = fit(documents.where(~held_out()))
    found = identify(documents.select("doc_id", held_out().alias("held_out"), "text"), model)
    return found.drop("text")
