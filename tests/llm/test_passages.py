"""Removal of repeated passages against a count of all windows; texts are made up."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from chainscope.llm import passages
from tests.llm.helpers import ODD, clashing, table


def expected(rows, window):
    texts = [(text or "").encode().split() for _, text in rows]
    count = Counter(tuple(t[i : i + window]) for t in texts for i in range(len(t) - window + 1))
    out = []
    for (doc_id, _), words in zip(rows, texts):
        gone = set()
        for i in range(len(words) - window + 1):
            if count[tuple(words[i : i + window])] > 1:
                gone.update(range(i, i + window))
        out.append((doc_id, len(words), b" ".join(w for i, w in enumerate(words) if i not in gone)))
    return sorted(out, key=repr)


def corpus():
    """Texts that share passages of all lengths around the window's, within themselves too."""
    rng = random.Random(5)
    word = lambda: rng.choice(["a", "b", "c", "dé", "e,"])
    shared = [[word() for _ in range(rng.randint(5, 60))] for _ in range(12)]
    rows = []
    for i in range(150):
        words = []
        for _ in range(rng.randint(0, 6)):
            part = rng.choice(shared)
            words += part[rng.randint(0, 3) :] + [word() for _ in range(rng.randint(0, 30))]
        rows.append((i, rng.choice([" ", "\n", " \t"]).join(words)))
    near = [word() for _ in range(80)]
    for i in range(40):
        copy = list(near)
        copy[rng.randrange(80)] = f"x{i}"
        rows.append((1000 + i, " ".join(copy)))
    return rows


@pytest.mark.parametrize("common", [passages.COMMON, 3])
def test_equals_a_count_of_all_windows(spark, monkeypatch, common):
    monkeypatch.setattr(passages, "COMMON", common)
    monkeypatch.setattr(passages, "SHARD_WORDS", 500)
    rows = corpus() + ODD
    found = passages.remove_repeated_passages(clashing(table(spark, rows), "doc", "version", "spans"), 12)
    assert sorted(((r.doc_id, r.n_words, bytes(r.kept)) for r in found.collect()), key=repr) == expected(rows, 12)


def test_regions_hold_each_window_once(monkeypatch):
    words = np.random.default_rng(3).integers(0, 9, 900).astype(np.uint64)
    anchors = {}
    for size in (64, passages.SLICE):
        monkeypatch.setattr(passages, "SLICE", size)
        windows = []
        for part in passages.regions(words, 12):
            for anchor, first, last in zip(*(x.tolist() for x in part)):
                windows += range(first, last + 1)
                for at in range(first, last + 1):
                    assert anchors.setdefault(words[at : at + 12].tobytes(), anchor) == anchor
        assert windows == list(range(900 - 11))


def test_empty_table(spark):
    assert passages.remove_repeated_passages(table(spark, [])).collect() == []
