"""Approximate nearest neighbours with one navigable small-world graph per shard.

Distinct vectors are dealt into shards at random.  Each shard builds a
hierarchical graph and stores it as flat arrays: levels, and for each level the
neighbours of its nodes.  A copy of each block of queries goes to every shard, where
it is searched for in a task of the shard's own, and the shards' nearest are merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chainscope.llm.common import materialise, read

#: Links of a node on upper levels; the lowest has twice as many.
LINKS = 16
#: Candidates that a search keeps while building and while querying.
BUILD_WIDTH = 96
QUERY_WIDTH = 192
#: Nodes or queries that move through a graph together.
TOGETHER = 256


def _distances(vectors: np.ndarray, to: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """Squared distances from each row of ``to`` to its ``nodes``; infinite for -1."""
    gap = vectors[nodes] - to[:, None, :]
    found = np.einsum("ijk,ijk->ij", gap, gap)
    found[nodes < 0] = np.inf
    return found


def search_level(vectors, links, queries, entries, width) -> tuple[np.ndarray, np.ndarray]:
    """The ``width`` nearest nodes found for each query, nearest first, and their
    squared distances.

    ``links`` has each node's neighbours on this level, filled up with -1.  All
    queries step together, each from its nearest node not yet looked at, until
    none is left among its candidates.
    """
    count = len(queries)
    seen = np.zeros((count, len(vectors) + 1), bool)  # the last column takes the -1
    nodes = np.full((count, width), -1)
    nodes[:, : entries.shape[1]] = entries[:, :width]
    np.put_along_axis(seen, nodes, True, axis=1)
    far = _distances(vectors, queries, nodes)
    looked = np.isinf(far)
    active = np.arange(count)
    while active.size:
        waiting = np.where(looked[active], np.inf, far[active])
        at = waiting.argmin(axis=1)
        going = np.isfinite(waiting[np.arange(len(active)), at])
        active, at = active[going], at[going]
        if not active.size:
            break
        looked[active, at] = True
        found = links[nodes[active, at]]
        found = np.where(seen[active[:, None], found], -1, found)
        seen[active[:, None], found] = True
        new = _distances(vectors, queries[active], found)
        all_nodes = np.hstack([nodes[active], found])
        all_far = np.hstack([far[active], new])
        all_looked = np.hstack([looked[active], np.isinf(new)])
        best = np.argsort(all_far, axis=1, kind="stable")[:, :width]
        nodes[active] = np.take_along_axis(all_nodes, best, axis=1)
        far[active] = np.take_along_axis(all_far, best, axis=1)
        looked[active] = np.take_along_axis(all_looked, best, axis=1)
    return np.where(np.isinf(far), -1, nodes), far


def choose_links(vectors, nodes, candidates, most) -> np.ndarray:
    """For each of ``nodes`` up to ``most`` of its candidates, nearest first.

    A candidate nearer to a chosen one than to the node comes after all others,
    so that links lead in different directions.
    """
    far = _distances(vectors, vectors[nodes], candidates)
    far[candidates == nodes[:, None]] = np.inf
    order = np.argsort(far, axis=1, kind="stable")
    candidates, far = np.take_along_axis(candidates, order, 1), np.take_along_axis(far, order, 1)
    points = vectors[candidates]
    norms = np.einsum("ijk,ijk->ij", points, points)
    between = norms[:, :, None] + norms[:, None, :] - 2 * points @ points.transpose(0, 2, 1)
    chosen = np.zeros(candidates.shape, bool)
    for c in range(candidates.shape[1]):
        covered = (chosen & (between[:, c] < far[:, c, None])).any(axis=1)
        chosen[:, c] = ~covered & np.isfinite(far[:, c]) & (chosen.sum(axis=1) < most)
    rank = np.argsort(np.where(chosen, 0, 1) + np.where(np.isinf(far), 2, 0), axis=1, kind="stable")[:, :most]
    picked = np.take_along_axis(np.where(np.isinf(far), -1, candidates), rank, 1)
    return np.pad(picked, ((0, 0), (0, most - picked.shape[1])), constant_values=-1)


def build_graph(vectors: np.ndarray) -> list[np.ndarray]:
    """Neighbour arrays by level, the lowest first; -1 where a node has no more."""
    n = len(vectors)
    chance = np.random.default_rng(7).random(n)
    height = np.minimum(-np.log(1 - chance) / np.log(LINKS), 8).astype(int)
    # Tall nodes come first, so that every level has its entry from the start.
    order = np.argsort(-height, kind="stable")
    levels = [np.full((n, LINKS * (1 if level else 2)), -1) for level in range(height[order[0]] + 1)]
    done = 0
    while done < n:
        batch = order[done : done + min(TOGETHER, max(1, done))]
        entries = np.full((len(batch), 1), order[0])
        for level in range(len(levels) - 1, -1, -1):
            links = levels[level]
            joining = height[batch] >= level
            found, _ = search_level(vectors, links, vectors[batch], entries, BUILD_WIDTH if joining.any() else 1)
            entries = found
            new = batch[joining]
            if not done or not new.size:
                continue
            # Nodes that join together can be neighbours too.
            gap = vectors[new][:, None, :] - vectors[new][None, :, :]
            peers = new[np.argsort(np.einsum("ijk,ijk->ij", gap, gap), axis=1)[:, 1 : LINKS + 1]]
            near = np.hstack([found[joining, : 4 * LINKS], peers])
            links[new, :LINKS] = choose_links(vectors, new, near, LINKS)
            _link_back(vectors, links, new)
        done += len(batch)
    return levels


def _link_back(vectors: np.ndarray, links: np.ndarray, new: np.ndarray) -> None:
    """Adds ``new`` to their neighbours' links and keeps the best of those."""
    source = np.repeat(new, links.shape[1])
    target = links[new].ravel()
    source, target = source[target >= 0], target[target >= 0]
    order = np.argsort(target, kind="stable")
    source, target = source[order], target[order]
    nodes, first, count = np.unique(target, return_index=True, return_counts=True)
    if not nodes.size:
        return
    offered = np.full((len(nodes), count.max()), -1)
    offered[np.repeat(np.arange(len(nodes)), count), np.arange(len(target)) - np.repeat(first, count)] = source
    known = (offered[:, :, None] == links[nodes][:, None, :]).any(axis=2)
    offered[known] = -1
    links[nodes] = choose_links(vectors, nodes, np.hstack([links[nodes], offered]), links.shape[1])


def search_graph(vectors, levels, queries, k) -> np.ndarray:
    """The ``k`` nearest nodes found for each query, -1 where there are fewer."""
    found = []
    for at in range(0, len(queries), TOGETHER):
        part = queries[at : at + TOGETHER]
        nodes = np.full((len(part), 1), _entry(levels))
        for links in levels[:0:-1]:
            nodes, _ = search_level(vectors, links, part, nodes[:, :8], 8)
        nodes, _ = search_level(vectors, levels[0], part, nodes, max(k, QUERY_WIDTH))
        found.append(nodes[:, :k])
    return np.concatenate(found)


def _entry(levels: list[np.ndarray]) -> int:
    """A node of the highest level that has links, or the only node."""
    for links in levels[::-1]:
        linked = np.flatnonzero((links >= 0).any(axis=1))
        if linked.size:
            return int(linked[0])
    return 0


def usable(vector: Column) -> Column:
    """True for vectors with finite components, not all of them zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def build_index(rows: DataFrame, k: int, shard_size: int = 8192) -> DataFrame:
    """The index of ``rows`` (vec_id, embedding): a row for each shard, with its size (of
    a vector) and number, its vectors, their ids and the graph.

    Equal vectors are one node with the ``k`` + 1 smallest of their ids, enough
    for any query.  Each dimension has shards of its own.
    """
    by_vector = Window.partitionBy("embedding").orderBy("vec_id")
    nodes = (
        rows.withColumn("_rank", F.dense_rank().over(by_vector))
        .where(F.col("_rank") <= k + 1)
        .groupBy("embedding")
        .agg(F.array_sort(F.collect_set("vec_id")).alias("ids"))
    )
    nodes = materialise(nodes.withColumn("size", F.size("embedding")), "neighbours")
    shards = max(1, -(-nodes.count() // shard_size))

    def build(table: pa.Table) -> pa.Table:
        size = table.column("size")[0].as_py()
        vectors = np.array(table.column("embedding").to_pylist(), np.float64).reshape(-1, size)
        levels = build_graph(vectors.astype(np.float32))
        return pa.table(
            {
                "size": pa.array([size], pa.int32()),
                "shard": table.column("shard")[:1].combine_chunks(),
                "vectors": [vectors.tobytes()],
                "ids": pa.array([table.column("ids").to_pylist()], pa.list_(pa.list_(pa.int64()))),
                "links": pa.array([[x.astype("<i4").tobytes() for x in levels]], pa.list_(pa.binary())),
            }
        )

    schema = "size int, shard long, vectors binary, ids array<array<long>>, links array<binary>"
    dealt = nodes.withColumn("shard", F.pmod(F.xxhash64("embedding"), F.lit(shards)))
    # Graphs take long for their few bytes, so shards should not share a task; with
    # more partitions than shards they seldom do.
    dealt = dealt.repartition(8 * shards, "size", "shard")
    return materialise(dealt.groupBy("size", "shard").applyInArrow(build, schema), "neighbours")


def nearest(
    rows: DataFrame, queries: DataFrame, k: int = 10, block: int = 4096, shard_size: int = 8192
) -> DataFrame:
    """The ``k`` nearest ``rows`` of each of the ``queries`` (both vec_id, embedding).

    Returns query_id, rank from 1, vec_id and score, the Euclidean distance in
    double precision; ties go to the smaller vec_id.  A query is no neighbour of
    its own id.  Vectors that are null, zero or hold a null or non-finite
    component take no part, and only vectors of one dimension are compared.  Rows that
    repeat both vec_id and vector count once; different vectors of one vec_id are one
    query together.
    """
    row = [F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding")]
    rows = rows.where(usable(F.col("embedding"))).select(row)
    queries = queries.where(usable(F.col("embedding"))).select(row).distinct()
    index = build_index(rows, k, shard_size)
    blocks = max(1, -(-queries.count() // block))
    asked = queries.groupBy(
        F.size("embedding").alias("size"), F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).alias("block")
    ).agg(F.collect_list(F.struct("vec_id", "embedding")).alias("asked"))
    # Each shard is searched in a task of its own, if partitions suffice for that.
    shards = index.agg(F.coalesce(F.max("shard"), F.lit(0))).first()[0] + 1
    asked = asked.withColumn("shard", F.explode(F.expr(f"sequence(0L, {shards - 1}L)")))
    asked = asked.repartition(8 * shards, "size", "shard")
    index = index.repartition(8 * shards, "size", "shard")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch.to_pylist():
                size = shard["size"]
                vectors = np.frombuffer(shard["vectors"]).reshape(-1, size)
                levels = [np.frombuffer(x, "<i4").reshape(len(vectors), -1) for x in shard["links"]]
                wanted = np.array([q["embedding"] for q in shard["asked"]]).reshape(-1, size)
                found = search_graph(vectors.astype("f4"), levels, wanted.astype("f4"), k + 1)
                out = []
                for query, vector, nodes in zip(shard["asked"], wanted, found):
                    nodes = nodes[nodes >= 0]
                    scores = np.sqrt(((vectors[nodes] - vector) ** 2).sum(axis=1))
                    near = [(s, i) for s, n in zip(scores, nodes) for i in shard["ids"][n] if i != query["vec_id"]]
                    out += [(query["vec_id"], i, s) for s, i in sorted(near)[:k]]
                query_id, vec_id, score = zip(*out) if out else ([], [], [])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(query_id, pa.int64()), pa.array(vec_id, pa.int64()), pa.array(score, pa.float64())],
                    names=["query_id", "vec_id", "score"],
                )

    found = index.hint("merge").join(asked, ["size", "shard"]).mapInArrow(search, "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy("score", "vec_id")
    found = found.groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every hundredth of the folder's embeddings."""
    rows = read(spark, folder, "embeddings")
    return nearest(rows, rows.where("vec_id % 100 = 0"))
