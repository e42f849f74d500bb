"""A Merkle manifest of a dataset: one root digest, and a proof for each row.

Every group of rows, such as a source, is a tree whose leaves stand in order; the
groups' roots are the leaves of one more tree.  A node carries the interval of leaf
ranks that it covers.  Nodes of one level meet their ancestors in a join on the
level's buckets of ranks and the containment of intervals; what remains of an
ancestor's interval without the node's own belongs to the node's siblings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chainscope.llm.common import materialise

#: Consecutive nodes below one parent.
FANOUT = 3
JOB = "manifest"


def leaf_digest(*values: Column) -> Column:
    """SHA-256 of the values: ``-`` for null, else the byte count, ``:`` and the value."""
    texts = [value.cast("string") for value in values]
    fields = [
        F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))
        for text in texts
    ]
    return F.sha2(F.concat(*fields), 256)


def folded_root(leaf: Column, siblings: Column) -> Column:
    """The root that ``leaf`` leads to beside its ``siblings``."""
    return F.aggregate(
        siblings, leaf, lambda node, run: F.sha2(F.concat(run["before"], node, run["after"]), 256)
    )


def proof_digest(siblings: Column) -> Column:
    """SHA-256 of all sibling digests, from the leaf's level up to the root's."""
    runs = F.transform(siblings, lambda run: F.concat(run["before"], run["after"]))
    return F.sha2(F.array_join(runs, ""), 256)


def _ranked(rows: DataFrame) -> DataFrame:
    """``rows`` (tree, place, digest, ...) with the interval [low, high) of each within
    its tree, and the number of leaves of the tree.

    One sort over all machines numbers the rows; the numbers at which each tree begins
    in each partition turn those into ranks, so no task has to hold a tree.
    """
    tied = rows.withColumn("_tie", F.monotonically_increasing_id())
    numbered = tied.orderBy("tree", "place", "digest", "_tie").drop("_tie")
    numbered = materialise(numbered.withColumn("at", F.monotonically_increasing_id()), JOB)
    part = F.shiftright("at", 33).alias("part")
    parts = numbered.groupBy("tree", part).agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("size"))
    tree = Window.partitionBy("tree")
    earlier = tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    shifts = parts.select(
        "tree",
        "part",
        (F.coalesce(F.sum("size").over(earlier), F.lit(0)) - F.col("first")).alias("shift"),
        F.sum("size").over(tree).alias("leaves"),
    )
    low = F.col("at") + F.col("shift")
    ranked = numbered.withColumn("part", part).join(shifts, ["tree", "part"])
    return ranked.withColumns({"low": low, "high": low + 1}).drop("at", "part", "shift")


def _bucket(span: int) -> Column:
    return F.expr(f"low div {span}").alias("bucket")


def _parents(nodes: DataFrame, span: int) -> DataFrame:
    """The nodes above ``nodes``, which cover up to ``span`` leaves each.  Trees that
    have only one node left have no more."""
    runs = nodes.where(F.col("leaves") > span).groupBy("tree", "leaves", _bucket(span * FANOUT))
    runs = runs.agg(F.sort_array(F.collect_list(F.struct("low", "high", "digest"))).alias("run"))
    return runs.select(
        "tree",
        "leaves",
        F.col("run")[0]["low"].alias("low"),
        F.element_at("run", -1)["high"].alias("high"),
        F.sha2(F.array_join("run.digest", ""), 256).alias("digest"),
        "run",
    )


def _below(nodes: DataFrame, ancestors: DataFrame, span: int) -> DataFrame:
    """``nodes`` with the siblings on their way up.  An ancestor covers up to ``span``
    leaves and knows its own siblings."""
    above = ancestors.select(
        F.col("tree").alias("_tree"),
        _bucket(span).alias("_bucket"),
        F.col("low").alias("_low"),
        F.col("high").alias("_high"),
        F.col("run").alias("_run"),
        F.col("siblings").alias("_siblings"),
    )
    contains = (
        (F.col("tree") == F.col("_tree"))
        & (_bucket(span) == F.col("_bucket"))
        & (F.col("_low") <= F.col("low"))
        & (F.col("high") <= F.col("_high"))
    )
    before = F.filter("_run", lambda other: other["high"] <= F.col("low"))
    after = F.filter("_run", lambda other: other["low"] >= F.col("high"))
    run = F.struct(
        F.array_join(before["digest"], "").alias("before"), F.array_join(after["digest"], "").alias("after")
    )
    siblings = F.when(F.col("_run").isNotNull(), F.concat(F.array(run), "_siblings"))
    joined = nodes.join(above, contains, "left")
    return joined.withColumn("siblings", F.coalesce(siblings, _none())).drop(*above.columns)


def _none() -> Column:
    return F.lit([]).cast("array<struct<before: string, after: string>>")


def _proved(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``rows`` (tree, place, digest, ...) with their siblings up to the tree's root,
    and the roots (tree, root)."""
    levels = [materialise(_ranked(rows), JOB)]
    largest = levels[0].agg(F.max("leaves")).first()[0] or 0
    roots = levels[0].where("leaves = 1").select("tree", "digest")
    span = 1
    while span < largest:
        levels.append(materialise(_parents(levels[-1], span), JOB))
        span *= FANOUT
        roots = roots.union(levels[-1].where(F.col("leaves") <= span).select("tree", "digest"))
    proved = levels.pop().withColumn("siblings", _none())
    while levels:
        proved = _below(levels.pop(), proved, span)
        span //= FANOUT
    return proved, roots.withColumnRenamed("digest", "root")


def prove(rows: DataFrame, group: str = "source", order: str = "doc_id", leaf: str = "leaf") -> DataFrame:
    """``rows`` with subroot, root and siblings: the root of the row's ``group``, that
    of the dataset, and the digests that lead from the row's ``leaf`` to it.

    siblings has an entry for each level, the lowest first, with the joined digests
    before and after the node; :func:`folded_root` computes the root from it.  Leaves
    ascend by ``order`` within a group, null first, and ties by digest; repeated rows
    are leaves of their own.  The group null is the first one, the others ascend by
    their bytes.  An empty table gives an empty result.  Other columns remain; columns
    of the added names are replaced.  Texts should be left out, as all columns are sorted.
    """
    rows = rows.drop("subroot", "root", "siblings")
    # A prefix tells the group null from the group of the empty name.
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    nodes = rows.select(
        tree.alias("tree"), F.col(order).alias("place"), F.col(leaf).alias("digest"), F.struct("*").alias("row")
    )
    proved, subroots = _proved(nodes)
    subroots = materialise(subroots, JOB)
    tops, root = _proved(subroots.select(F.lit("").alias("tree"), F.col("tree").alias("place"), F.col("root").alias("digest")))
    tops = tops.select(
        F.col("place").alias("tree"), F.col("digest").alias("subroot"), F.col("tree").alias("_all"), F.col("siblings").alias("_upper")
    )
    tops = tops.join(root.withColumnRenamed("tree", "_all"), "_all")
    siblings = F.concat("siblings", "_upper").alias("siblings")
    return proved.join(tops, "tree").select("row.*", "subroot", "root", siblings)
