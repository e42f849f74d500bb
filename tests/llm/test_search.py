"""Ranked search against scores computed for every document; texts are made up."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from chainscope.llm import search
from tests.llm.helpers import ODD, clashing, table

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
ITEMS = "item_id long, text string"


def terms(text):
    return TERM.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def expected(rows, items, k):
    docs = [(doc_id, Counter(terms(text))) for doc_id, text in rows]
    docs = [d for d in docs if d[1]]
    count, length = len(docs), sum(sum(c.values()) for _, c in docs)
    df = Counter(t for _, c in docs for t in c)
    out = []
    queries = {}
    for item, text in items:
        queries.setdefault(item, set()).update(terms(text))
    for item, wanted in queries.items():
        scored = []
        for doc_id, c in docs:
            m = 50 + 50 * sum(c.values()) * count // length
            score = sum(
                math.floor(1000 * math.log((2 * count + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * m))
                for t in wanted
                if t in c
            )
            if score > 0 and doc_id is not None:
                scored.append((-score, doc_id))
        out += [(item, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scored)[:k], 1)]
    return sorted(out, key=repr)


def corpus(size):
    rng = random.Random(11)
    words = [f"{rng.choice('aàbcdeé')}{i}" for i in range(300)]
    text = lambda n: rng.choice([" ", ", ", "-"]).join(words[int(300 * rng.random() ** 3)].title() for _ in range(n))
    rows = [(i, text(rng.randint(1, 60))) for i in range(size)]
    return rows + rows[:1] + [(size + i, rows[7][1]) for i in range(20)] + ODD, [(i, text(rng.randint(1, 25))) for i in range(30)]


def ranked(spark, rows, items, k):
    index = search.build_index(clashing(table(spark, rows), "terms", "n"))
    found = search.search(index, clashing(table(spark, items, ITEMS), "terms", "score"), k)
    return sorted(map(tuple, found.collect()), key=repr)


@pytest.mark.parametrize("queries", [search.QUERIES, 7])
def test_equals_all_scores(spark, monkeypatch, queries):
    monkeypatch.setattr(search, "QUERIES", queries)
    monkeypatch.setattr(search, "SHARD", 150)
    rows, items = corpus(3000)
    items += [(50, None), (51, "?!"), (52, "nowhere"), (53, "one"), (53, "two"), (None, "three")]
    assert ranked(spark, rows, items, 10) == expected(rows, items, 10)


def test_empty_tables(spark):
    assert ranked(spark, [], [(1, "a")], 5) == []
    assert ranked(spark, [(1, None)], [(1, "a")], 5) == []
    assert ranked(spark, [(1, "a")], [], 5) == []
