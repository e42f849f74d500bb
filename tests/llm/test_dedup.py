"""Exact, SimHash, line and passage dedup against brute force on made-up texts."""

from __future__ import annotations

import random
import re
from collections import defaultdict

import numpy as np
import pytest
import xxhash

from chainscope.llm import exact_dedup, lines, repeats, simhash
from tests.llm.helpers import ODD, clashing, sha, table


def test_exact_groups(spark):
    got = exact_dedup.deduplicate_once(clashing(table(spark, ODD), "digest", "keep_id")).collect()
    groups = defaultdict(list)
    for doc_id, text in ODD:
        groups[sha(re.sub(r"[\x20\x09-\x0D]+", " ", text or ""))].append(doc_id)
    want = []
    for digest, ids in groups.items():
        keep = min(i for i in ids if i is not None)
        want += [(i, keep, len(ids), i == keep, digest) for i in ids]
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, want))


def test_index_remembers_earlier_batches_and_replays(spark):
    name = "test_digest_index"
    try:
        first = table(spark, [(5, "a b"), (6, "c")])
        second = table(spark, [(1, "a\nb"), (2, "d")])
        for batch, want in [(first, {5: 5, 6: 6}), (second, {1: 5, 2: 2}), (second, {1: 5, 2: 2})]:
            got = exact_dedup.deduplicate(batch, name, buckets=4).collect()
            assert {r.doc_id: r.keep_id for r in got} == want
        assert spark.table(name).count() == 3
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def test_drop_copies_keeps_one_row_for_each_text(spark):
    got = exact_dedup.drop_copies(clashing(table(spark, ODD), "keep_id", "_id", "row", "key"))
    assert got.columns == ["doc_id", "text", "keep_id", "_id", "row", "key"]
    assert sorted(r.doc_id for r in got.collect()) == [1, 3, 4, 6, 7, 8, 9]


def fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    grams = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_fingerprints_and_groups(spark):
    got = simhash.near_duplicates(clashing(table(spark, ODD), "fp", "component")).collect()
    assert len(got) == len(ODD)
    texts = dict(reversed(ODD))
    assert all(int(r.fingerprint, 16) == fingerprint(texts[r.doc_id]) for r in got if r.doc_id != 8)
    assert {r.doc_id: r.component_id for r in got if r.doc_id in (1, 2, 3, 4, 5, None)} == {
        1: 1, 2: 1, 3: 1, 4: 4, 5: 4, None: 4,
    }


def test_near_duplicates_leave_one_document_of_each_group(spark):
    # Made-up texts: ids 5 and 6 stand for two different texts each.
    a, b, c = ("".join(f"{w}{i} " for i in range(40)) for w in "abc")
    rows = [(5, a), (5, b), (3, b), (6, a), (6, c), (None, c), (None, "d"), (7, "e"), (7, "e")]
    kept = simhash.drop_near_duplicates(clashing(table(spark, rows), "component", "_key")).collect()
    assert sorted((r.doc_id or 0, r.text) for r in kept) == sorted(
        [(5, a), (3, b), (6, c), (0, "d"), (7, "e"), (7, "e")]
    )


@pytest.mark.parametrize("reach", [1, 2, 3])
def test_tree_finds_every_link(spark, reach):
    # Made-up fingerprints: chains of small changes from some random starts.
    rng = random.Random(reach)
    points = {rng.getrandbits(64) for _ in range(600)}
    for start in list(points)[:60]:
        for _ in range(12):
            for _ in range(rng.randrange(1, 4)):
                start ^= 1 << rng.randrange(64)
            points.add(start)
    values = np.array(sorted(points), np.uint64)
    df = table(spark, [(int(v),) for v in values.view(np.int64)], "fp long")
    links = simhash.near_links(df, reach, shard_size=64).collect()
    parent = {int(v): int(v) for v in values}

    def root(v):
        while parent[v] != v:
            v = parent[v]
        return v

    for a, b in links:
        a, b = a % 2**64, b % 2**64
        assert (a ^ b).bit_count() <= reach
        parent[root(a)] = root(b)
    for v in values:
        for near in values[np.bitwise_count(values ^ v) <= reach]:
            assert root(int(v)) == root(int(near))


def one_edit(a, b):
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a == b or a[i + 1 :] == b[i + 1 :] or a[i + 1 :] == b[i:] or a[i:] == b[i + 1 :]


def test_lines_match_brute_force(spark):
    rng = random.Random(3)
    pool = ["".join(rng.choice("ab c") for _ in range(rng.choice([5, 19, 20, 21, 40]))) for _ in range(40)]

    def changed(line):
        i = rng.randrange(len(line) + 1)
        return rng.choice([line, line[:i] + "q" + line[i:], line[:i] + "é" + line[i + 1 :], line[:i] + line[i + 1 :]])

    docs = [
        (d, "\n".join(changed(rng.choice(pool)) if rng.random() < 0.9 else "" for _ in range(rng.randrange(12))))
        for d in range(100)
    ]
    got = {r.doc_id: r.text for r in lines.remove_repeated_lines(table(spark, docs), 20).collect()}
    seen: list[str] = []
    for doc_id, text in docs:
        kept = []
        for line in text.split("\n"):
            close = len(line) >= 20 and any(len(x) >= 20 and one_edit(line, x) for x in seen)
            if not line.strip() or line not in seen and not close:
                kept.append(line)
            if line.strip():
                seen.append(line)
        assert got[doc_id] == "\n".join(kept)


def test_lines_tell_texts_with_one_id_apart(spark):
    docs = [(1, "seen before"), (2, "seen before\nnew"), (2, "only here\nseen before"), (2, "only here too\nlast")]
    got = lines.remove_repeated_lines(table(spark, docs)).collect()
    assert sorted(r.text for r in got) == ["new", "only here", "only here too\nlast", "seen before"]


def test_lines_odd_rows(spark):
    got = lines.remove_repeated_lines(clashing(table(spark, ODD), "_doc", "version", "row", "n_lines"))
    assert got.columns == ["doc_id", "text", "_doc", "version", "row", "n_lines", "n_removed"]
    found = {(r.doc_id, r.text) for r in got.collect()}
    assert {(1, None), (2, ""), (4, ""), (5, ""), (None, "one"), (7, "one two three")} <= found


def removed_bytes(docs):
    seen, out = set(), {}
    for doc_id, text in sorted(docs):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for at in range(len(data) - 99):
            if data[at : at + 100] in seen:
                gone[at : at + 100] = b"\1" * 100
            seen.add(data[at : at + 100])
        kept = bytes(b for b, g in zip(data, gone) if not g)
        out[doc_id] = (kept, len(re.findall(rb"\x01+", bytes(gone))))
    return out


@pytest.mark.parametrize("common", [20_000, 20])
def test_passages_match_brute_force(spark, monkeypatch, common):
    monkeypatch.setattr(repeats, "COMMON", common)
    rng = random.Random(5)
    base = "".join(rng.choice("abcdefgh ") for _ in range(400))
    docs = [
        (i, base[rng.randrange(200) :][: rng.randrange(90, 260)] + rng.choice(["", "x", "yy" * 30]) + base[rng.randrange(300) :])
        for i in range(200)
    ]
    docs += [(500, None), (501, ""), (502, "a" * 500), (503, "ab" * 300), (504, "é" * 200), (505, "\0" * 150 + base), (506, "b" * 99)]
    got = repeats.remove_repeats(clashing(table(spark, docs), "doc", "spans")).collect()
    want = removed_bytes(docs)
    assert len(got) == len(docs)
    for row in got:
        assert (bytes(row.kept), len(row.removed)) == want[row.doc_id]


def test_passages_tell_texts_with_one_id_apart(spark):
    # Made-up texts of random letters; id 1 stands for three of them.
    rng = random.Random(6)
    a, b, c, d = ("".join(rng.choices("abcdefgh ", k=300)) for _ in range(4))
    rows = [(1, a), (1, b + "." + b), (1, c), (2, a[50:] + "-" + d), (3, d + "!" + c[:150]), (None, c[150:])]
    got = repeats.remove_repeats(clashing(table(spark, rows), "nth", "version")).collect()
    kept = {bytes(r.text).decode(): bytes(r.kept).decode() for r in got}
    assert kept == {
        a: a, b + "." + b: b + ".", c: c[:150], a[50:] + "-" + d: "-" + d, d + "!" + c[:150]: "!", c[150:]: c[150:],
    }


def test_any_number_of_texts_can_have_one_id(spark):
    # Made-up texts of 128 hex digits, all but one without an id.
    texts = spark.range(70_000).selectExpr("CAST(null AS LONG) AS doc_id", "sha2(CAST(id AS STRING), 512) AS text")
    copy = spark.range(1).selectExpr("5L AS doc_id", "sha2('69999', 512) AS text")
    got = repeats.remove_repeats(texts.union(copy)).where("length(kept) < 128").collect()
    assert [(r.doc_id, bytes(r.kept)) for r in got] == [(5, b"")]


def test_suffixes_are_sorted_and_measured():
    rng = np.random.default_rng(1)
    texts = rng.integers(97, 99, (500, 12)).astype(np.uint8)
    group = np.sort(rng.integers(0, 9, 500))
    order, shared = repeats.sort_texts(texts, group)
    rows = [(group[i], texts[i].tobytes()) for i in order]
    assert rows == sorted(rows)
    for k in range(1, 500):
        same = next((i for i in range(12) if rows[k][1][i] != rows[k - 1][1][i]), 12)
        assert shared[k] == (same if rows[k][0] == rows[k - 1][0] else -1)


@pytest.mark.parametrize("run", [
    exact_dedup.deduplicate_once, exact_dedup.drop_copies, simhash.near_duplicates,
    simhash.drop_near_duplicates, lines.remove_repeated_lines, repeats.remove_repeats,
])
def test_empty_tables(spark, run):
    assert run(table(spark, [])).count() == 0
