"""Language, toxicity and mixing on made-up texts, and on held-out documents."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from chainscope.llm import language, mixing, toxicity
from chainscope.llm.common import held_out, read
from tests.llm.helpers import ODD, clashing, table


@pytest.fixture(scope="module")
def sf01(sf_dir):
    return sf_dir.replace("sf0.01", "sf0.1")


def test_languages_of_held_out_documents(spark, sf01):
    known = read(spark, sf01, "documents").select("doc_id", "lang")
    got = language.document_languages(spark, sf01).where("held_out").join(known, "doc_id")
    right = got.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("double"))).first()[0]
    assert right > 0.98


def test_languages_of_odd_rows(spark):
    # Made-up languages of two letters each.
    rng = random.Random(1)
    text = lambda letters: " ".join("".join(rng.choices(letters, k=5)) for _ in range(20))
    rows = [(i, text("ab"), "x") for i in range(20)] + [(i + 20, text("cd"), "y") for i in range(20)]
    model = language.fit(table(spark, [*rows, (99, None, "x"), (98, "ab", None)], "doc_id long, text string, lang string"))
    asked = [(1, None), (2, ""), (3, "12 ½ !"), (4, "ABBA!"), (5, "c d " * 1000)]
    got = language.identify(clashing(table(spark, asked), "score"), model).orderBy("doc_id").collect()
    assert [r.lang_pred for r in got] == ["und", "und", "und", "x", "y"]
    assert all(0 <= r.score <= 1 for r in got)
    nothing = language.fit(table(spark, [], "doc_id long, text string, lang string"))
    assert nothing.predict("abc")[0] == "und"


def test_toxicity_of_held_out_documents(spark, sf01):
    labels = read(spark, sf01, "labels").select("doc_id", "toxic")
    got = toxicity.document_toxicity(spark, sf01).where("held_out").join(labels, "doc_id")
    counts = {(r.toxic, r.predicted): r["count"] for r in got.groupBy("toxic", "predicted").count().collect()}
    assert counts[1, 1] > 0.7 * (counts[1, 1] + counts[1, 0])  # some labels are wrong on purpose
    assert counts.get((0, 1), 0) < 0.01 * counts[0, 0]


def test_toxicity_of_odd_rows(spark):
    model = toxicity.fit(table(spark, [(1, "a", None), (2, None, 1)], "doc_id long, text string, toxic int"))
    scores = [r[0] for r in table(spark, ODD).select(model.score()).collect()]
    assert len(scores) == len(ODD) and max(scores) < 0.1


def test_label_model_trusts_voters_that_agree():
    # Made-up votes: two voters and the patterns on them; the last row has none.
    table = toxicity.votes([[0, 1], [0, 1], [0], []], 2)
    posterior = toxicity.label_model(table)
    assert posterior[0] > posterior[2] > 0.5 > posterior[3]


def test_rates_meet_targets(spark):
    rng = np.random.default_rng(2)
    rows = [(int(rng.integers(1, 500)), [float(p), float(1 - p)]) for p in rng.beta(0.3, 0.2, 400)]
    scored = table(spark, rows, "tokens int, posterior array<double>")
    for total in (None, 30_000.0, 200_000.0):
        rate = mixing.solve_rates(scored, np.array([0.7, 0.3]), total)
        got = scored.withColumn("rate", rate).collect()
        sums = sum(np.array(r.posterior) * r.tokens * r.rate for r in got)
        assert min(r.rate for r in got) >= 0
        assert sums / sums.sum() == pytest.approx([0.7, 0.3], abs=1e-3)
        assert total is None or sums.sum() == pytest.approx(total, rel=1e-3)


@pytest.mark.parametrize("targets", [[0.7, 0.3], [0.2, 0.8], [0.97, 0.03]])
def test_rates_of_at_least_one_meet_targets(spark, targets):
    rng = np.random.default_rng(2)
    rows = [(int(rng.integers(1, 500)), [float(p), float(1 - p)]) for p in rng.beta(0.3, 0.2, 400)]
    scored = table(spark, rows, "tokens int, posterior array<double>")
    got = scored.withColumn("rate", mixing.solve_rates(scored, np.array(targets), least=1.0)).collect()
    sums = sum(np.array(r.posterior) * r.tokens * r.rate for r in got)
    assert min(r.rate for r in got) >= 1
    assert sums / sums.sum() == pytest.approx(targets, abs=1e-3)


def test_repeating_keeps_every_document_beside_a_rare_language(spark):
    # Made-up texts; some of the frequent language's share words with the rare one.
    rng = random.Random(3)
    text = lambda letters: " ".join(rng.choices(letters, k=12))
    rows = [(i, text("abcdefgh" if i % 3 else "abcdwxyz"), "en") for i in range(600)]
    rows += [(600 + i, text("stuvwxyz"), "es") for i in range(6)]
    docs = table(spark, rows, "doc_id long, text string, lang string")
    got = mixing.repeat_to_targets(docs, {"en": 0.5, "es": 0.5}).groupBy("doc_id").count().collect()
    assert len(got) == len(rows)
    assert min(r["count"] for r in got if r.doc_id >= 600) > 10


def test_a_domain_can_have_no_share(spark, caplog):
    rows = [(100, [0.9, 0.1]), (100, [0.2, 0.8]), (100, [1.0, 0.0]), (100, [0.0, 1.0])]
    scored = table(spark, rows, "tokens int, posterior array<double>")
    rates = [r.rate for r in scored.withColumn("rate", mixing.solve_rates(scored, np.array([1.0, 0.0]))).collect()]
    assert rates[2] > 1 and rates[3] == 0
    repeats = scored.withColumn("rate", mixing.solve_rates(scored, np.array([1.0, 0.0]), least=1.0)).collect()
    assert 2 < repeats[2].rate < 10 and min(r.rate for r in repeats) >= 1
    assert "share of the tokens is off by" in caplog.text


def test_empty_tables(spark):
    docs = table(spark, [], "doc_id long, text string, lang string")
    assert mixing.repeat_to_targets(docs, {"en": 0.5, "es": 0.5}).isEmpty()
    assert toxicity.drop_toxic(docs, table(spark, [], "doc_id long, toxic int")).isEmpty()
    taught = table(spark, [(1, "red sun", "en"), (2, "mar azul", "es")], docs.schema)
    assert language.identify(docs, language.fit(taught)).isEmpty()


def test_mix_keeps_columns_and_odd_rows(spark):
    labelled = table(spark, [(i, "red sun" if i % 2 else "blue sea", "ab"[i % 2]) for i in range(20)], "doc_id long, text string, domain string")
    docs = clashing(table(spark, ODD), "rate", "words")
    got = mixing.mix(docs, labelled, {"a": 0.5, "b": 0.5})
    assert got.columns == ["doc_id", "text", "words", "tokens", "posterior", "rate", "copies"]
    assert got.count() == len(ODD) and got.where("tokens is null or rate is null").count() == 0
    assert {r.rate for r in mixing.mix(docs, labelled, {"a": 1.0}).collect()} == {1.0}
