"""Graph jobs, registry history, approximate and model jobs against
brute-force Python versions or their stated error bounds."""

from __future__ import annotations

import collections
import datetime as dt
import random
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from chainscope.operators import graph
from chainscope.operators import registry as reg
from chainscope.plans import jobs, outputs
from chainscope.session import shared_dir
from chainscope.sources import registry as reg_src
from chainscope.sources import tables


@pytest.fixture(scope="module")
def tx_rows(spark, small_dir):
    return tables.transactions(spark, small_dir).collect()


def test_components_match_union_find(spark, small_dir, tx_rows):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for r in tx_rows:
        parent.setdefault(r.from_address, r.from_address)
        if r.to_address != "":
            parent.setdefault(r.to_address, r.to_address)
            a, b = find(r.from_address), find(r.to_address)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = collections.defaultdict(list)
    for v in parent:
        groups[find(v)].append(v)
    want = {v: (min(g), len(g)) for g in groups.values() for v in g}
    got = {r.address: (r.component, r.size) for r in jobs.transfer_graph_components(spark, small_dir).collect()}
    assert got == want


def test_pagerank_matches_dense_solution(spark, small_dir, tx_rows):
    verts = sorted({r.from_address for r in tx_rows} | {r.to_address for r in tx_rows if r.to_address != ""})
    idx = {v: i for i, v in enumerate(verts)}
    n = len(verts)
    edges = {(r.from_address, r.to_address) for r in tx_rows if r.to_address not in ("", r.from_address)}
    out = collections.Counter(a for a, _ in edges)
    m = np.zeros((n, n))
    for a, b in edges:
        m[idx[b], idx[a]] += 1.0 / out[a]
    dangling = np.array([out[v] == 0 for v in verts], dtype=float)
    r = np.full(n, 1.0 / n)
    for _ in range(1000):
        nr = 0.15 / n + 0.85 * (m @ r + dangling @ r / n)
        if np.abs(nr - r).sum() < 1e-15:
            r = nr
            break
        r = nr
    got = {row.address: row.rank for row in jobs.address_pagerank(spark, small_dir).collect()}
    assert set(got) == set(verts)
    assert abs(sum(got.values()) - 1.0) < 1e-9
    for v in verts:
        assert got[v] == pytest.approx(r[idx[v]], rel=1e-6, abs=1e-12)


def test_taint_hops_match_bfs(spark, small_dir, tx_rows):
    seeds = {a for row in tables.scam_registry(spark, small_dir).collect() for a in row.addresses}
    adj = collections.defaultdict(set)
    for r in tx_rows:
        if r.value is not None and r.value != 0 and r.to_address != "":
            adj[r.from_address].add(r.to_address)
    dist = {s: 0 for s in seeds}
    frontier = set(seeds)
    for hop in (1, 2, 3):
        nxt = {b for a in frontier for b in adj[a] if b not in dist}
        for b in nxt:
            dist[b] = hop
        frontier = nxt
    want = {a: h for a, h in dist.items() if h >= 1}
    got = {r.address: r.hops for r in jobs.scam_taint_hops(spark, small_dir).collect()}
    assert got == want


def _entries(spark, folder):
    return reg_src.read_registry_snapshots(tables.registry_snapshots(spark, folder))


def test_registry_merge_matches_sequential_upserts(spark, sf_dir):
    rows = _entries(spark, sf_dir).collect()
    order = sorted({(r.fetched_at, r.snapshot_id) for r in rows})
    state = {}
    for fetched, sid in order:
        for r in rows:
            if r.snapshot_id == sid:
                first = state.get(r.scam_id, {}).get("first_seen", fetched)
                d = r.asDict()
                state[r.scam_id] = {**d, "first_seen": first, "last_seen": fetched}
    got = {r.scam_id: r for r in outputs.registry_current_merge(spark, sf_dir).collect()}
    assert set(got) == set(state)
    for k, s in state.items():
        g = got[k]
        for f in ["name", "url", "coin", "category", "subcategory", "addresses", "status", "first_seen", "last_seen"]:
            assert g[f] == s[f], (k, f)


def test_registry_merge_is_idempotent(spark, sf_dir):
    entries = _entries(spark, sf_dir)
    once = reg.registry_current_merge(entries)
    twice = reg.registry_current_merge(entries, once)
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0


def test_status_history_matches_python(spark, sf_dir):
    rows = sorted(_entries(spark, sf_dir).collect(), key=lambda r: (r.scam_id, r.fetched_at, r.snapshot_id))
    want = []
    by_id = collections.defaultdict(list)
    for r in rows:
        by_id[r.scam_id].append(r)
    for k, rs in by_id.items():
        stretches = []
        for r in rs:
            if not stretches or stretches[-1][1] != r.status:
                stretches.append([k, r.status, r.fetched_at, None])
        for a, b in zip(stretches, stretches[1:]):
            a[3] = b[2]
        want += [tuple(s) for s in stretches]
    got = [tuple(r) for r in outputs.registry_status_history(spark, sf_dir).collect()]
    key = lambda t: (t[0], t[2])
    assert sorted(got, key=key) == sorted(want, key=key)


def test_approx_distinct_within_bound(spark, sf_dir):
    exact = {r.month: r for r in jobs.monthly_active_addresses(spark, sf_dir).collect()}
    approx = {r.month: r for r in jobs.approx_monthly_active_addresses(spark, sf_dir).collect()}
    assert set(exact) == set(approx)
    for m, e in exact.items():
        assert abs(approx[m].approx_senders - e.senders) <= 0.05 * e.senders
        assert abs(approx[m].approx_recipients - e.recipients) <= 0.05 * e.recipients


def test_quantiles_within_rank_bound(spark, sf_dir):
    tx = tables.transactions(spark, sf_dir).where(
        F.col("gas_price").isNotNull() & F.col("block_timestamp").isNotNull()
    )
    from chainscope.functions.calendar import utc_month

    prices = collections.defaultdict(list)
    for r in tx.select(utc_month("block_timestamp").alias("m"), "gas_price").collect():
        prices[r.m].append(r.gas_price)
    got = {r.month: r for r in jobs.gas_price_quantiles_monthly(spark, sf_dir).collect()}
    assert set(got) == set(prices)
    for m, ps in prices.items():
        arr = np.array(ps)
        n = len(arr)
        for q, v in ((0.5, got[m].p50), (0.9, got[m].p90), (0.99, got[m].p99)):
            assert v in set(ps)
            assert (arr < v).sum() <= (q + 0.01) * n
            assert (arr <= v).sum() >= (q - 0.01) * n


def test_heavy_hitters_bound(spark, sf_dir):
    tx = tables.transactions(spark, sf_dir)
    n = tx.count()
    counts = {r.to_address: r["count"] for r in tx.groupBy("to_address").count().collect()}
    got = {r.to_address: r.approx_share for r in jobs.heavy_hitter_recipients(spark, sf_dir).collect()}
    for a, c in counts.items():
        if c / n >= 0.01:
            assert a in got
            assert got[a] == pytest.approx(c / n, rel=0.05)
        if c / n < 0.009:
            assert a not in got


def test_sample_is_repeatable_and_sized(spark, sf_dir):
    n = tables.transactions(spark, sf_dir).count()
    a = jobs.sample_transactions(spark, sf_dir)
    b = jobs.sample_transactions(spark, sf_dir)
    ca = a.count()
    assert abs(ca - 0.01 * n) <= 4 * (0.0099 * n) ** 0.5 + 1
    assert a.exceptAll(b).count() == 0
    assert a.exceptAll(tables.transactions(spark, sf_dir)).count() == 0


def test_classifier_beats_chance_on_held_out(spark, sf_dir):
    scores = jobs.scam_address_classifier(spark, sf_dir).where(F.col("split") == "test")
    rows = scores.select("score", "listed").collect()
    pos = [r.score for r in rows if r.listed]
    neg = [r.score for r in rows if not r.listed]
    assert pos and neg
    # Area under the ROC curve by pairwise comparison.
    neg_sorted = np.sort(np.array(neg))
    wins = sum(np.searchsorted(neg_sorted, p, side="left") + 0.5 * (
        np.searchsorted(neg_sorted, p, side="right") - np.searchsorted(neg_sorted, p, side="left")
    ) for p in pos)
    auc = wins / (len(pos) * len(neg))
    assert auc > 0.7, auc


def test_forecast_backtest_beats_naive_and_overall_mean(spark, sf_dir):
    rows = jobs.gas_price_forecast(spark, sf_dir).collect()
    assert rows[-1].is_future and rows[-1].forecast_gas_price is not None
    hist = [r for r in rows if not r.is_future]
    overall = np.mean([r.actual_gas_price for r in hist])
    pairs = [
        (prev, r) for prev, r in zip(hist, hist[1:])
        if r.forecast_gas_price is not None and r.history_months >= 6
    ]
    err_model = np.mean([abs(np.log(r.forecast_gas_price / r.actual_gas_price)) for _, r in pairs])
    err_naive = np.mean([abs(np.log(p.actual_gas_price / r.actual_gas_price)) for p, r in pairs])
    err_mean = np.mean([abs(np.log(overall / r.actual_gas_price)) for _, r in pairs])
    assert err_model < err_naive and err_model < err_mean


@pytest.mark.parametrize("job", [graph.pagerank, graph.connected_components])
def test_links_are_stored_without_their_addresses(spark, job):
    # 40 addresses of 2,000 characters, each linked with each other one.
    names = ["".join(random.Random(i).choices("0123456789abcdef", k=2000)) for i in range(40)]
    links = spark.createDataFrame([(a, b) for a in names for b in names], "from_address string, to_address string")
    root = Path(shared_dir(spark).removeprefix("file:"))
    size = lambda: sum(f.stat().st_size for f in root.rglob("*") if f.is_file())
    before = size()
    assert job(links).count() == 40
    assert size() - before < 1_000_000


def test_groups_of_chains_and_stars(spark):
    chain = [(f"c{i:03}", f"c{i + 1:03}") for i in range(60)]
    star = [(f"s{i:03}", "hub") for i in range(60)]
    links = spark.createDataFrame([*chain, *star, ("alone", ""), ("self", "self")], "from_address string, to_address string")
    got = {r.address: (r.component, r["size"]) for r in graph.connected_components(links).collect()}
    assert got == {
        **{f"c{i:03}": ("c000", 61) for i in range(61)},
        **{a: ("hub", 61) for a in ["hub", *(f"s{i:03}" for i in range(60))]},
        "alone": ("alone", 1),
        "self": ("self", 1),
    }


def test_few_links_are_left_to_contract(spark, monkeypatch):
    # 30 addresses, each linked with each other one.
    links = spark.createDataFrame([(a, b) for a in range(30) for b in range(30)], "src long, dst long")
    counts, contracted = [], graph.contracted
    monkeypatch.setattr(graph, "contracted", lambda few: counts.append(few.count()) or contracted(few))
    assert {tuple(r) for r in graph.linked_groups(links).collect()} == {(i, 0) for i in range(30)}
    assert counts == [60, 0]


def test_addresses_keep_their_spelling(spark):
    names = ["0x", "0xab", "0xAB", "0xabc", "0x0abc", "ab", "0xzz", "0xé", " 0xab", "0xab\n", "0X12"]
    tx = spark.createDataFrame([(a, b) for a in names for b in ("", a)], "from_address string, to_address string")
    assert sorted(r.address for r in graph.address_vertices(tx).collect()) == sorted(names)
