"""The Merkle manifest against a plain-Python tree; all rows are made up."""

from __future__ import annotations

from itertools import groupby

from pyspark.sql import functions as F

from chainscope.llm.manifest import folded_root, leaf_digest, proof_digest, prove
from tests.llm.helpers import clashing, sha, table

SCHEMA = "doc_id long, source string, text string"


def field(value):
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def climb(nodes):
    """The root of ``nodes``, and each one's siblings as (before, after)."""
    paths, owners = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(at, min(at + 3, len(nodes))) for at in range(0, len(nodes), 3)]
        for run in runs:
            for i in run:
                before = "".join(nodes[j] for j in run if j < i)
                after = "".join(nodes[j] for j in run if j > i)
                for leaf in owners[i]:
                    paths[leaf].append((before, after))
        owners = [[leaf for i in run for leaf in owners[i]] for run in runs]
        nodes = [sha("".join(nodes[i] for i in run)) for run in runs]
    return nodes[0], paths


def expected(rows):
    keyed = sorted(
        ((b"" if r[1] is None else b"=" + r[1].encode()), (r[0] is not None, r[0] or 0), sha("".join(map(field, r))))
        for r in rows
    )
    groups = [[leaf for *_, leaf in part] for _, part in groupby(keyed, key=lambda k: k[0])]
    trees = [climb(leaves) for leaves in groups]
    root, upper = climb([subroot for subroot, _ in trees])
    return sorted(
        (leaf, subroot, root, tuple(path + top))
        for leaves, (subroot, paths), top in zip(groups, trees, upper)
        for leaf, path in zip(leaves, paths)
    )


def proofs(spark, rows):
    leaves = table(spark, rows, SCHEMA).withColumn("leaf", leaf_digest(F.col("doc_id"), F.col("source"), F.col("text")))
    return prove(clashing(leaves, "tree", "low", "run", "siblings", "at"))


def check(spark, rows):
    found = proofs(spark, rows)
    got = sorted((r.leaf, r.subroot, r.root, tuple(map(tuple, r.siblings))) for r in found.collect())
    assert got == expected(rows)
    wrong = found.where(folded_root(F.col("leaf"), F.col("siblings")) != F.col("root"))
    assert wrong.isEmpty()
    return found


def test_equals_a_plain_tree(spark):
    rows = [(i, f"s{i % 7 % 3}", f"text {i}") for i in range(50)]
    rows += [(1, None, "a"), (2, None, None), (None, None, ""), (5, "", "ü\n"), (6, "é", "x"), (7, "only", "x")]
    rows += [(8, "twice", "same"), (8, "twice", "same"), (None, "twice", None)]
    found = check(spark, rows)
    assert found.columns == ["doc_id", "source", "text", "leaf", "tree", "low", "run", "at", "subroot", "root", "siblings"]


def test_one_row_is_its_own_root(spark):
    row = check(spark, [(1, "a", "x")]).select("*", proof_digest(F.col("siblings")).alias("proof")).first()
    assert row.leaf == row.root and row.proof == sha("")


def test_empty_table(spark):
    assert proofs(spark, []).collect() == []


def test_a_changed_text_misses_the_root(spark):
    found = proofs(spark, [(i, "a", "x") for i in range(10)])
    changed = leaf_digest(F.col("doc_id"), F.col("source"), F.lit("y"))
    assert found.where(folded_root(changed, F.col("siblings")) == F.col("root")).isEmpty()
