"""Near-duplicate detection by SimHash fingerprints in vantage-point trees.

Fingerprints are 64-bit majorities over the hashes of word shingles.  Documents
with few differing bits are linked.  To find the links, the top of a
vantage-point tree deals the distinct fingerprints out to shards by their
Hamming distance from vantage points.  The triangle inequality tells which
fingerprints near a boundary can have partners beyond it; those also visit the
neighbouring shards.  Each shard continues the tree and compares exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainscope.llm.common import components, materialise, read

SEED = 42
#: Levels of the tree's top, which bound its sample and the number of shards.
LEVELS = 12
#: Shingles hashed at a time, which bounds the memory of a very long text.
CHUNK = 1 << 17


def _fingerprint(text: bytes, shingle: int) -> int:
    from xxhash import xxh64_intdigest

    # bytes.lower and bytes.split know exactly A-Z and the six ASCII blanks.
    words = text.lower().split()
    if not words:
        return 0
    total = max(1, len(words) - shingle + 1)
    ones = np.zeros(64, np.int64)
    for at in range(0, total, CHUNK):
        part = words[at : at + CHUNK + shingle - 1]
        n = max(1, len(part) - shingle + 1)
        grams = map(b" ".join, zip(*(part[i:] for i in range(shingle)))) if len(part) >= shingle else [b" ".join(part)]
        hashes = np.fromiter(map(xxh64_intdigest, grams, repeat(SEED)), np.uint64, n)
        bits = np.unpackbits(hashes.view(np.uint8).reshape(n, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > total, bitorder="little").tobytes(), "little", signed=True)


def fingerprints(documents: DataFrame, shingle: int = 3) -> DataFrame:
    """(doc_id, version, fp) for each row: the text's fingerprint as a signed long.
    version is a hash of the text, which tells rows that share a doc_id apart.

    Words are separated by blanks, A-Z is lower-cased, repeated shingles count
    each time.  A text of fewer words than a shingle is one shingle; a null,
    empty or blank text has fingerprint zero.
    """

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fps = [_fingerprint(text.as_py() or b"", shingle) for text in batch.column(2)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(fps, pa.int64())],
                names=["doc_id", "version", "fp"],
            )

    texts = documents.select(
        F.col("doc_id").cast("long"),
        F.xxhash64("text").alias("version"),
        F.col("text").cast("binary").alias("text"),
    )
    return texts.mapInArrow(hashed, "doc_id long, version long, fp long")


def _distances(points: np.ndarray, vantage: np.uint64) -> np.ndarray:
    return np.bitwise_count(points ^ vantage)


def _split(points: np.ndarray, reach: int) -> tuple[np.uint64, int] | None:
    """A vantage point and the radius that part ``points`` best.

    Of some evenly spaced points and the radii that leave a fifth on either
    side, the pair with the fewest points next to the boundary wins.  None if
    no radius parts the points.
    """
    best = None
    for vantage in points[:: max(1, len(points) // 16)][:16]:
        counts = np.bincount(_distances(points, vantage), minlength=65)
        inside = np.cumsum(counts) / len(points)
        for radius in np.flatnonzero((inside >= 0.2) & (inside <= 0.8)):
            edge = counts[max(0, radius - reach + 1) : radius + reach + 1].sum()
            cost = edge / len(points) + abs(inside[radius] - 0.5)
            if best is None or cost < best[0]:
                best = (cost, vantage, int(radius))
    return best and best[1:]


def _branches(points: np.ndarray, home: np.ndarray, node: tuple, reach: int):
    """Who goes inside and who outside of the node's radius, and who lives there.

    A point lives on one side.  It visits the outside when a partner within
    ``reach`` may lie there.  Partners across a boundary are found by the one
    inside, so residents of the outside need not visit the inside; visitors
    look on both sides.
    """
    far = _distances(points, node[0]).astype(np.int64)
    inside = (far <= node[1]) | ~home & (far <= node[1] + reach)
    outside = far > node[1] - reach
    return (inside, home & (far <= node[1])), (outside, home & (far > node[1]))


def _grow(sample: np.ndarray, levels: int, reach: int):
    """The tree's top: nested (vantage, radius, inside, outside), None for a shard."""
    node = _split(sample, reach) if levels and len(sample) > 16 else None
    if node is None:
        return None
    near = _distances(sample, node[0]) <= node[1]
    return (*node, _grow(sample[near], levels - 1, reach), _grow(sample[~near], levels - 1, reach))


def _deal(points, home, tree, reach, name=1):
    """(shard, points, home) for each shard under ``tree``."""
    if tree is None:
        yield name, points, home
        return
    for side, (here, lives) in enumerate(_branches(points, home, tree, reach)):
        if here.any():
            yield from _deal(points[here], lives[here], tree[2 + side], reach, 2 * name + side)


def _links(points: np.ndarray, home: np.ndarray, reach: int, leaf: int = 1024) -> Iterator[tuple]:
    """Links that join all points of one shard that are within ``reach`` of a
    resident, directly or through others; at most one link a point and leaf."""
    if not home.any():
        return
    node = _split(points, reach) if len(points) > leaf else None
    if node is not None:
        for here, lives in _branches(points, home, node, reach):
            if here.sum() == len(points):
                break
        else:
            for here, lives in _branches(points, home, node, reach):
                yield from _links(points[here], lives[here], reach, leaf)
            return
    close = np.zeros(len(points), bool)
    for at in range(0, len(points), 256):
        near = np.bitwise_count(points[at : at + 256, None] ^ points[None, :]) <= reach
        close[at : at + 256] = near.sum(axis=1) > 1
    rest = points[close]
    while len(rest):
        queue, rest = [rest[0]], rest[1:]
        while queue and len(rest):
            at = queue.pop()
            near = _distances(rest, at) <= reach
            if near.any():
                found, rest = rest[near], rest[~near]
                queue.extend(found)
                yield from zip(repeat(at), found)


def near_links(
    prints: DataFrame, reach: int = 2, shard_size: int = 8192, sample_per_shard: int = 64
) -> DataFrame:
    """Links (a, b) that connect the distinct fingerprints ``fp`` of ``prints``
    just as all pairs within ``reach`` bits would.

    The tree's top is grown on a random sample of ``sample_per_shard``
    fingerprints for each shard; the sample only places boundaries, every
    fingerprint is dealt out.  Shards hold about ``shard_size`` of them, and more once
    there are 2**LEVELS shards, so that neither sample nor top grows any further; each
    shard goes on with a tree of its own.
    """
    count = prints.count()
    levels = min(LEVELS, max(0, math.ceil(math.log2(max(1, count) / shard_size))))
    share = min(1.0, sample_per_shard * 2**levels / max(1, count))
    sample = [r.fp for r in prints.sample(share, SEED).collect()] if levels else []
    tree = _grow(np.sort(np.array(sample, np.int64)).view(np.uint64), levels, reach)

    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = batch.column(0).to_numpy().view(np.uint64)
            for shard, here, lives in _deal(points, np.ones(len(points), bool), tree, reach):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(here), shard)), pa.array(here.view(np.int64)), pa.array(lives)],
                    names=["shard", "fp", "home"],
                )

    def linked(table: pa.Table) -> pa.Table:
        points = table.column("fp").to_numpy().view(np.uint64)
        home = table.column("home").to_numpy()
        pairs = np.array(list(_links(points, home, reach)), np.uint64).reshape(-1, 2).view(np.int64)
        return pa.table({"a": pa.array(pairs[:, 0]), "b": pa.array(pairs[:, 1])})

    shards = prints.select("fp").mapInArrow(dealt, "shard long, fp long, home boolean")
    return shards.groupBy("shard").applyInArrow(linked, "a long, b long")


def _grouped(documents: DataFrame, shingle: int, reach: int) -> DataFrame:
    """:func:`fingerprints` of ``documents`` with each row's component."""
    job = "simhash"
    prints = materialise(fingerprints(documents, shingle), job)
    distinct = materialise(prints.groupBy("fp").agg(F.min("doc_id").alias("first_id")), job)
    groups = components(near_links(distinct, reach), job)
    named = distinct.join(groups.withColumnRenamed("node", "fp"), "fp", "left").select(
        "fp", "first_id", F.coalesce("component", "fp").alias("component")
    )
    named = materialise(named, job)
    smallest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    ids = materialise(named.join(smallest, "component").select("fp", "component", "component_id"), job)
    return prints.join(ids, "fp")


def near_duplicates(documents: DataFrame, shingle: int = 3, reach: int = 2) -> DataFrame:
    """(doc_id, fingerprint, component_id) for each row of ``documents``.

    Documents whose fingerprints differ in at most ``reach`` bits are linked;
    component_id is the smallest doc_id reachable over links.  Copies share a
    fingerprint and are compared once.  Rows with a null doc_id take part, and
    a component that has no id at all has a null component_id.  Other columns
    are ignored; an empty table gives an empty result.
    """
    return _grouped(documents, shingle, reach).select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(documents: DataFrame, shingle: int = 3, reach: int = 2) -> DataFrame:
    """``documents`` with one document of each component, that of the smallest
    doc_id; null comes after all others.  Rows that repeat both doc_id and text are
    one document, while different texts that share a doc_id are judged apart."""
    document = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "version")
    kept = _grouped(documents, shingle, reach).groupBy("component").agg(F.min(document).alias("_kept"))
    same = F.col("doc_id").eqNullSafe(F.col("_kept.doc_id")) & (F.xxhash64("text") == F.col("_kept.version"))
    return documents.join(kept.select("_kept"), same, "left_semi")


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-identical documents in the folder's corpus."""
    return near_duplicates(read(spark, folder, "documents"))
