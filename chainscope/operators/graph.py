"""Graph analyses over who pays whom, as iterative DataFrame jobs.

Vertices are addresses; edges come from transaction rows.  All steps work on
ids of 64 bits in place of the addresses, which are joined back at the end.
Edge lists that are used in every iteration are deduplicated, so a pair that
transacts a million times is one edge, then hash-partitioned by source and
cached; the edges of an address with very many are spread over several parts.
Each iteration sends the vertex state to the edges, a copy to each part, and
shuffles the per-destination partial aggregates.  Its result is stored under
the session's shared folder, so a lost executor recomputes one iteration, not
the whole chain, and its shuffle files are released.  The loop on the driver
only reads a single aggregate per iteration.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainscope.operators.common import numbered
from chainscope.session import stored

#: Edges of one address that stay together in a partition.
HUB_EDGES = 100_000


def _by_key(df: DataFrame, *keys: str) -> DataFrame:
    """Hash-partition by ``keys`` into the session's shuffle partition count
    and cache, so later joins on them find this side in place."""
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(n, *keys).cache()


def split_hubs(edges: DataFrame, hub_edges: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Spread each source's edges over parts of about ``hub_edges``.

    Returns the edges with their ``part``, cached by (src, part), and the hubs
    (src, parts), the sources with more than one part.
    """
    size = hub_edges or HUB_EDGES
    degrees = edges.groupBy("src").agg(F.ceil(F.count(F.lit(1)) / size).cast("int").alias("parts"))
    hubs = stored(degrees.where("parts > 1"), "hubs")
    part = F.pmod(F.xxhash64("dst"), F.coalesce("parts", F.lit(1))).cast("int")
    parted = edges.join(hubs, "src", "left").withColumn("part", part).drop("parts")
    return _by_key(parted, "src", "part"), hubs


def at_edges(state: DataFrame, hubs: DataFrame) -> DataFrame:
    """Rows of ``state`` (src, ...) for joining with split edges: a copy for each part."""
    last = F.coalesce("parts", F.lit(1)) - 1
    copies = state.join(hubs, "src", "left").withColumn("part", F.explode(F.sequence(F.lit(0), last)))
    return copies.drop("parts")


def address_vertices(tx: DataFrame) -> DataFrame:
    """All senders and all non-empty recipients, once each.

    Hexadecimal addresses are compared as bytes, which take half the space in the shuffle.
    """
    ends = F.array("from_address", F.nullif("to_address", F.lit("")))
    address, digits = F.col("address"), F.col("digits")
    is_hex = address.startswith("0x") & (F.length(address) % 2 == 0) & (address == F.lower(address))
    packed = (
        tx.select(F.explode(ends).alias("address"))
        .where(address.isNotNull())
        .select("address", F.when(is_hex, F.unhex(F.substr(address, F.lit(3)))).alias("digits"))
        .select("digits", F.when(digits.isNull(), address).alias("other"))
        .distinct()
    )
    return packed.select(F.coalesce("other", F.concat(F.lit("0x"), F.lower(F.hex(digits)))).alias("address"))


def neighbours(links: DataFrame) -> DataFrame:
    """(id, low, high): the smallest and the largest neighbour of each id in ``links``."""
    ends = [F.struct(F.col(a).alias("id"), F.col(b).alias("to")) for a, b in (("src", "dst"), ("dst", "src"))]
    return links.select(F.inline(F.array(*ends))).groupBy("id").agg(F.min("to").alias("low"), F.max("to").alias("high"))


def followed(groups: DataFrame, later: DataFrame) -> DataFrame:
    """``groups`` (id, group) with each group that ``later`` (id, group) moves on moved."""
    last = F.coalesce("last", "group").alias("group")
    return groups.join(later.toDF("group", "last"), "group", "left").select("id", last)


def contracted(links: DataFrame) -> DataFrame:
    """(id, group) for each id in ``links`` (src, dst); linked ids share a group.

    Each round every id moves to the smallest among itself and its neighbours, and the
    links move with it.  Links within one id are then dropped and repeated ones merged, so
    that few are left after the first round.  When none is left, each connected group has
    come to a single id.
    """
    job, moves = "linked_groups", []
    links = links.where("src != dst")
    while not links.isEmpty():
        move = stored(neighbours(links).select("id", F.least("id", "low").alias("group")), job)
        moves.append(move)
        links = (
            links.join(move.toDF("src", "a"), "src")
            .join(move.toDF("dst", "b"), "dst")
            .where("a != b")
            .select(F.least("a", "b").alias("src"), F.greatest("a", "b").alias("dst"))
            .distinct()
        )
        links = stored(links, job)
    if not moves:
        return links.toDF("id", "group")
    return reduce(lambda later, move: followed(move, later), reversed(moves))


def linked_groups(links: DataFrame) -> DataFrame:
    """(id, group) for each id in ``links`` (src, dst); linked ids share a group.

    Two links of each id, to its smallest and its largest neighbour, already join most of
    them.  Only links between the groups so found are then needed, and each has an end
    outside the largest group.  So the long list of links meets only the ids outside it,
    which are mostly few enough to be sent to the links.
    """
    job = "linked_groups"
    links = links.where("src != dst")
    near = stored(neighbours(links), job)
    few = near.select(F.col("id").alias("src"), F.explode(F.array("low", "high")).alias("dst"))
    groups = stored(followed(near.select("id", F.col("id").alias("group")), contracted(few)), job)
    largest = groups.groupBy("group").count().orderBy(F.desc("count"), "group").first()
    if largest is None:
        return groups
    largest = largest["group"]
    outside = stored(groups.where(F.col("group") != largest), job)
    a, b = (F.coalesce(c, F.lit(largest)) for c in ("a", "b"))
    between = (
        links.join(outside.toDF("src", "a"), "src", "left")
        .join(outside.toDF("dst", "b"), "dst", "left")
        .select(F.least(a, b).alias("src"), F.greatest(a, b).alias("dst"))
        .where("src != dst")
        .distinct()
    )
    return followed(groups, contracted(stored(between, job)))


def component_labels(vertices: DataFrame, links: DataFrame) -> DataFrame:
    """(address, label, size): the smallest vertex of each vertex's connected group, and
    the number of vertices in it.

    ``vertices`` has each address once, ``links`` (src, dst) each link in any direction.
    """
    vertices, number = numbered(vertices)
    links = links.where("src is not null and dst is not null")
    groups = linked_groups(links.select(number("src").alias("src"), number("dst").alias("dst")))
    grouped = vertices.join(groups, "id", "left").select("address", F.coalesce("group", "id").alias("group"))
    grouped = stored(grouped, "components")
    labels = grouped.groupBy("group").agg(F.min("address").alias("label"), F.count(F.lit(1)).alias("size"))
    return grouped.join(labels, "group").select("address", "label", "size")


def connected_components(tx: DataFrame) -> DataFrame:
    """Label every address with the smallest address of its connected group."""
    links = tx.where("to_address != ''").select(F.col("from_address").alias("src"), F.col("to_address").alias("dst"))
    return component_labels(address_vertices(tx), links).withColumnRenamed("label", "component")


def pagerank(tx: DataFrame, damping: float = 0.85, tolerance: float = 1e-10) -> DataFrame:
    """PageRank over distinct payer -> payee edges with dangling-mass spreading.

    Solves r(v) = (1-d)/N + d * (sum_{u->v} r(u)/out(u) + D/N), where D is the
    total rank of vertices without out-edges, by power iteration until the
    L1 change is below ``tolerance``.  Ranks sum to 1.

    The edge list stays where it is cached.  Each iteration sends the ranks to
    it and shuffles the per-destination partial sums; the driver reads one
    aggregate per iteration (rank change and dangling mass together).
    """
    job = "pagerank"
    addresses, number = numbered(address_vertices(tx))
    n = addresses.count()
    if n == 0:
        return addresses.select("address", F.lit(None).cast("double").alias("rank"))
    paid = tx.where("to_address != '' and from_address != to_address")
    edges = stored(paid.select(number("from_address").alias("src"), number("to_address").alias("dst")).distinct(), job)
    out = edges.groupBy(F.col("src").alias("id")).agg(F.count(F.lit(1)).alias("out"))
    start = addresses.join(out, "id", "left").select("id", "out", F.lit(1.0 / n).alias("rank"), F.lit(1.0).alias("delta"))
    ranks = stored(start, job)
    parted, hubs = split_hubs(edges)
    while True:
        dangling = F.sum(F.when(F.col("out").isNull(), F.col("rank")))
        stats = ranks.agg(F.sum("delta").alias("delta"), dangling.alias("dangling")).first()
        if stats["delta"] < tolerance:
            break
        base = (1.0 - damping) / n + damping * (stats["dangling"] or 0.0) / n
        shares = ranks.where("out is not null").select(F.col("id").alias("src"), (F.col("rank") / F.col("out")).alias("share"))
        received = (
            parted.join(at_edges(shares, hubs), ["src", "part"])
            .groupBy(F.col("dst").alias("id"))
            .agg(F.sum("share").alias("received"))
        )
        value = F.lit(base) + F.lit(damping) * F.coalesce("received", F.lit(0.0))
        ranks = stored(
            ranks.join(received, "id", "left").select(
                "id", "out", value.alias("rank"), F.abs(value - F.col("rank")).alias("delta")
            ),
            job,
        )
    parted.unpersist()
    return addresses.join(ranks, "id").select("address", "rank")


def taint_hops(tx: DataFrame, seeds: DataFrame, max_hops: int = 3) -> DataFrame:
    """Shortest payment-hop distance (1..max_hops) from any seed address.

    Breadth-first search: each hop joins the current frontier with the
    distinct non-zero payment edges and keeps addresses not reached before.
    Seeds themselves are excluded from the result.
    """
    job = "taint_hops"
    seeds = seeds.select("address").where(F.col("address").isNotNull()).distinct()
    addresses, number = numbered(address_vertices(tx).union(seeds).distinct())
    paid = tx.where("value != 0 and to_address != '' and from_address is not null")
    edges = stored(paid.select(number("from_address").alias("src"), number("to_address").alias("dst")).distinct(), job)
    parted, hubs = split_hubs(edges)
    frontier = stored(seeds.select(number("address").alias("id"), F.lit(0).alias("hops")), job)
    visited = frontier
    for hop in range(1, max_hops + 1):
        reached = (
            parted.join(at_edges(frontier.select(F.col("id").alias("src")), hubs), ["src", "part"])
            .select(F.col("dst").alias("id"))
            .distinct()
            .join(visited, "id", "left_anti")
        )
        frontier = stored(reached.select("id", F.lit(hop).alias("hops")), job)
        visited = visited.union(frontier)
    parted.unpersist()
    return addresses.join(visited.where("hops >= 1"), "id").select("address", "hops")
