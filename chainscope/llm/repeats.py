"""Removal of passages that occur earlier in the corpus, byte by byte.

A passage counts as repeated from LENGTH bytes on.  Comparing all suffixes of the
corpus is avoided in two steps.

1. Of the grams in a window of LENGTH bytes, the one with the smallest hash is
   the window's anchor.  Equal windows have equal anchors at the same place, so
   consecutive windows with one anchor form a region, and only regions are
   compared.  They are sorted by anchor, content and position over all machines;
   a region that repeats an earlier one goes as a whole.
2. Regions that share an anchor but differ elsewhere are compared as suffixes.
   Texts before and after the anchors are sorted by a mergesort that compares
   prefix hashes: binary search finds how far two texts agree.  Neighbours'
   common lengths, verified on the bytes, tell which windows are equal.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainscope.llm.common import materialise, read

LENGTH = 100
GRAM = 24
#: Windows that can share an anchor.
REACH = LENGTH - GRAM + 1
#: Bytes of a text that are hashed at a time.
SLICE = 1 << 20
#: Regions with one anchor that are sorted in one task; windows of anchors with
#: more are compared one by one across the cluster.
COMMON = 20_000

U = np.uint64
ODD, MIX = U(0x9E3779B97F4A7C15), U(0xBF58476D1CE4E5B9)


def _powers(base: int, n: int) -> np.ndarray:
    """Powers of an odd base modulo 2**64."""
    return np.concatenate([[U(1)], np.cumprod(np.full(n - 1, U(base)))])


POWERS = _powers(int(ODD), SLICE + LENGTH + 1)
INVERSES = _powers(pow(int(ODD), -1, 1 << 64), SLICE + LENGTH + 1)


def _mixed(hashes: np.ndarray) -> np.ndarray:
    hashes = (hashes ^ (hashes >> U(31))) * MIX
    return hashes ^ (hashes >> U(29))


def _prefix_hashes(text: np.ndarray) -> np.ndarray:
    """Polynomial hashes of all prefixes of each row, from the empty one on."""
    sums = np.cumsum((text.astype(U) + U(1)) * POWERS[: text.shape[-1]], axis=-1)
    return np.concatenate([np.zeros((*text.shape[:-1], 1), U), sums], axis=-1)


def _window_hashes(text: np.ndarray, length: int) -> np.ndarray:
    sums = _prefix_hashes(text)
    return _mixed((sums[length:] - sums[:-length]) * INVERSES[: len(text) - length + 1])


def regions(text: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """(anchor hash, content hash, anchor, first window, last window) arrays.

    Places are offsets in ``text``.  Of equal hashes the first is the anchor, so
    that two windows of one region always differ.
    """
    for at in range(0, len(text) - LENGTH + 1, SLICE):
        part = text[at : at + SLICE + LENGTH - 1]
        grams = _window_hashes(part, GRAM)
        place = U((1 << 21) - 1)
        least = (grams & ~place) | np.arange(len(grams), dtype=U)
        size, windows = 1, len(part) - LENGTH + 1
        while 2 * size <= REACH:
            least = np.minimum(least[:-size], least[size:])
            size *= 2
        least = np.minimum(least[:windows], least[REACH - size : REACH - size + windows])
        anchors = (least & place).astype(np.int64)
        first = np.flatnonzero(np.diff(anchors, prepend=-1))
        last = np.append(first[1:], windows) - 1
        anchor = anchors[first]
        sums = _prefix_hashes(part)
        content = _mixed((sums[last + LENGTH] - sums[first]) * INVERSES[first])
        content += _mixed((anchor - first).astype(U) * ODD + (last - first).astype(U))
        yield grams[anchor], content, anchor + at, first + at, last + at


#: What tells one text from another: its document's id and, if several texts have
#: that id, a hash of the text (otherwise 0).
TEXT = ["doc", "version"]
REGION = "anchor long, content long, doc long, version long, place long"


def _pack(anchor, first, last):
    """One number that sorts by anchor and holds the region's reach to both sides."""
    return anchor << 16 | (anchor - first) << 8 | (last - anchor + REACH)


def _unpack(place):
    anchor = place >> 16
    return anchor, anchor - (place >> 8 & 255), anchor + (place & 255) - REACH


def _batch(**columns) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns.values()], names=list(columns))


def _find_regions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for doc, version, text in zip(*(batch.column(c).to_pylist() for c in TEXT), batch.column("text")):
            for grams, content, *places in regions(np.frombuffer(text.as_py(), np.uint8)):
                yield _batch(
                    anchor=grams.view(np.int64),
                    content=content.view(np.int64),
                    doc=np.full(len(grams), doc),
                    version=np.full(len(grams), version),
                    place=_pack(*places),
                )


def _starts(*columns: np.ndarray) -> np.ndarray:
    """Where a row differs from the one before."""
    new = np.ones(len(columns[0]), bool)
    new[1:] = np.any([c[1:] != c[:-1] for c in columns], axis=0)
    return new


def _compare_regions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of sorted regions, those that repeat an earlier one (repeated) and those
    that may share some windows with others.

    Each batch is judged by itself: what its first and last anchor share with
    other batches is unknown, so their first regions are passed on.
    """
    for batch in batches:
        if not len(batch):
            continue
        anchor, content, doc, version, place = (c.to_numpy() for c in batch.columns)
        new_anchor = _starts(anchor)
        new = new_anchor | _starts(content)
        kinds = np.bincount(np.cumsum(new_anchor) - 1, new)[np.cumsum(new_anchor) - 1]
        first = np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))
        # Rows that repeat a document's id are not later than themselves.
        repeated = (doc != doc[first]) | (version != version[first]) | (place != place[first])
        open_ended = (anchor == anchor[0]) | (anchor == anchor[-1])
        keep = repeated | new & ((kinds > 1) | open_ended)
        yield _batch(
            anchor=anchor[keep], doc=doc[keep], version=version[keep], place=place[keep], repeated=repeated[keep]
        )


def agreement(hashes: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many leading bytes the texts ``a`` and ``b`` share, by binary search
    over the rows' prefix ``hashes``."""
    longest = hashes.shape[1] - 1
    same = np.zeros(len(a), np.int64)
    step = 1 << longest.bit_length() - 1
    while step:
        tried = np.minimum(same + step, longest)
        same = np.where(hashes[a, tried] == hashes[b, tried], tried, same)
        step //= 2
    return same


def sort_texts(texts: np.ndarray, group: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order of the rows of ``texts`` within each ``group``, and how many
    bytes each shares with the one before (-1 for a group's first).

    ``group`` ascends.  A mergesort over all groups at once: each round merges
    neighbouring runs by finding every row's place in the other run.
    """
    hashes, n = _prefix_hashes(texts), len(texts)
    padded = np.pad(texts.astype(np.int64), ((0, 0), (0, 1)), constant_values=-1)
    begin = np.flatnonzero(_starts(group))
    size = np.diff(np.append(begin, n))
    start, size = np.repeat(begin, size), np.repeat(size, size)
    order, run = np.arange(n), 1

    def less(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        same = agreement(hashes, a, b)
        x, y = padded[a, same], padded[b, same]
        return (x < y) | (x == y) & (a < b)

    while (moving := np.flatnonzero(size > run)).size:
        offset = moving - start[moving]
        own = offset // run * run
        other = np.where(own // run % 2, own - run, own + run)
        low = np.minimum(other, size[moving])
        high = np.minimum(other + run, size[moving])
        item, floor = order[moving], low.copy()
        while (active := np.flatnonzero(low < high)).size:
            middle = (low[active] + high[active]) // 2
            before = less(order[start[moving][active] + middle], item[active])
            low[active] = np.where(before, middle + 1, low[active])
            high[active] = np.where(before, high[active], middle)
        target = start[moving] + np.minimum(own, other) + (offset - own) + (low - floor)
        order[target] = item
        run *= 2
    first = start == np.arange(n)
    a, b = order[:-1], order[1:]
    differ = np.pad(texts[a] != texts[b], ((0, 0), (0, 1)), constant_values=True)
    shared = np.append(-1, differ.argmax(axis=1))
    shared[first] = -1
    if n > 1 and (agreement(hashes, a, b) != differ.argmax(axis=1)).any():
        # Two different texts have one hash: the order may be wrong, so sort by bytes.
        order = np.array(sorted(range(n), key=lambda i: (group[i], texts[i].tobytes())))
        differ = np.pad(texts[order[:-1]] != texts[order[1:]], ((0, 0), (0, 1)), constant_values=True)
        shared = np.where(first, -1, np.append(-1, differ.argmax(axis=1)))
    return order, shared


def repeated_windows(
    anchor: np.ndarray, place: np.ndarray, around: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """(row, first byte) of each window that equals an earlier one.

    ``around`` has the REACH - 1 bytes before each anchor and the LENGTH from it
    on.  Rows are sorted by anchor, text and place, without repetition.
    """
    before, after = around[:, REACH - 2 :: -1], around[:, REACH - 1 :]
    sorted_by = [sort_texts(np.ascontiguousarray(t), anchor) for t in (after, before)]
    where, first, last = _unpack(place)
    rows, starts = [], []
    for back in range(REACH):
        # Windows that start ``back`` bytes before the anchor are equal when the
        # texts agree that far on both sides.
        own = np.flatnonzero((where - back >= first) & (where - back <= last))
        label = np.zeros(len(anchor), np.int64)
        for (order, shared), needed in zip(sorted_by, (LENGTH - back, back)):
            kind = np.empty(len(anchor), np.int64)
            kind[order] = np.cumsum(shared < needed)
            label = label * (len(anchor) + 1) + kind
        by_label = own[np.argsort(label[own], kind="stable")]
        later = by_label[~_starts(label[by_label])] if len(own) else own
        rows.append(later)
        starts.append(where[later] - back)
    return np.concatenate(rows), np.concatenate(starts)


def _cut_around(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes around each region's anchor; zeros stand beyond the text's ends."""
    for batch in batches:
        rows = []
        columns = (*(batch.column(c).to_pylist() for c in TEXT), batch.column("text"), batch.column("regions"))
        for doc, version, text, found in zip(*columns):
            text = bytes(REACH - 1) + text.as_py() + bytes(LENGTH)
            for region in found.as_py():
                at = region["place"] >> 16
                around = text[at : at + REACH - 1 + LENGTH]
                rows.append((region["anchor"], doc, version, region["place"], around))
        kinds = dict.fromkeys(["anchor", *TEXT, "place"], pa.int64()) | {"around": pa.binary()}
        columns = list(zip(*rows)) or [[]] * len(kinds)
        yield _batch(**{name: pa.array(c, kinds[name]) for name, c in zip(kinds, columns)})


def _spans(doc: np.ndarray, version: np.ndarray, start: np.ndarray) -> pa.RecordBatch:
    """(doc, version, start, stop) of windows, joined where they overlap or touch."""
    order = np.lexsort((start, version, doc))
    doc, version, start = doc[order], version[order], start[order]
    new = _starts(doc, version)
    new[1:] |= start[1:] - start[:-1] > LENGTH
    begin = np.flatnonzero(new)
    stop = start[np.append(begin[1:], len(start)) - 1] + LENGTH if len(start) else start
    return _batch(doc=doc[begin], version=version[begin], start=start[begin], stop=stop)


def _compare_suffixes(table: pa.Table) -> pa.Table:
    key = ["anchor", *TEXT, "place"]
    table = table.sort_by([(c, "ascending") for c in key])
    around = np.frombuffer(b"".join(table.column("around").to_pylist()), np.uint8)
    columns = [table.column(c).to_numpy() for c in key]
    once = _starts(*columns)
    anchor, doc, version, place = (c[once] for c in columns)
    row, start = repeated_windows(anchor, place, around.reshape(len(once), -1)[once])
    return pa.Table.from_batches([_spans(doc[row], version[row], start)])


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each window of the given regions with a digest of its bytes."""
    for batch in batches:
        digests, docs, versions, starts = [], [], [], []
        columns = (batch.column(c).to_pylist() for c in (*TEXT, "place", "around"))
        for doc, version, place, around in zip(*columns):
            anchor, first, last = _unpack(place)
            for start in range(first, last + 1):
                at = start - anchor + REACH - 1
                digests.append(hashlib.blake2b(around[at : at + LENGTH], digest_size=16).digest())
                docs.append(doc)
                versions.append(version)
                starts.append(start)
        places = {"doc": docs, "version": versions, "start": starts}
        yield _batch(
            digest=pa.array(digests, pa.binary()), **{c: pa.array(v, pa.int64()) for c, v in places.items()}
        )


def repeated_spans(texts: DataFrame) -> DataFrame:
    """(doc, version, start, stop) byte spans of ``texts`` (doc, version, text as binary)
    that are covered by windows which occur earlier.  Spans may overlap."""
    job = "repeats"
    found = texts.where(F.length("text") >= LENGTH).mapInArrow(_find_regions, REGION)
    compared = materialise(
        found.repartitionByRange("anchor", "content", *TEXT, "place")
        .sortWithinPartitions("anchor", "content", *TEXT, "place")
        .mapInArrow(_compare_regions, "anchor long, doc long, version long, place long, repeated boolean"),
        job,
    )
    anchor = F.shiftright("place", 16)
    first = anchor - F.shiftright("place", 8).bitwiseAND(F.lit(255))
    last = anchor + F.col("place").bitwiseAND(F.lit(255)) - REACH
    whole = compared.where("repeated").select(*TEXT, first.alias("start"), (last + LENGTH).alias("stop"))

    open_regions = compared.where("not repeated").groupBy(*TEXT).agg(
        F.collect_list(F.struct("anchor", "place")).alias("regions")
    )
    around = materialise(
        texts.join(open_regions, TEXT).mapInArrow(
            _cut_around, "anchor long, doc long, version long, place long, around binary"
        ),
        job,
    )
    counts = materialise(around.groupBy("anchor").count().where("count > 1"), job)
    groups = max(1, around.count() // (COMMON // 2))
    partial = (
        around.join(counts.where(F.col("count") <= COMMON), "anchor")
        .select("anchor", *TEXT, "place", "around", F.pmod(F.xxhash64("anchor"), F.lit(groups)).alias("part"))
        .groupBy("part")
        .applyInArrow(_compare_suffixes, "doc long, version long, start long, stop long")
    )
    windows = around.join(counts.where(F.col("count") > COMMON), "anchor").mapInArrow(
        _windows, "digest binary, doc long, version long, start long"
    )
    earliest = windows.groupBy("digest").agg(F.min(F.struct(*TEXT, "start")).alias("first"))
    common = (
        windows.join(earliest, "digest")
        .where(F.struct(*TEXT, "start") > F.col("first"))
        .select(*TEXT, "start", (F.col("start") + LENGTH).alias("stop"))
    )
    return whole.union(partial).union(common)


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        kept, removed = [], []
        for text, spans in zip(batch.column("text"), batch.column("spans")):
            text, at, parts, runs = text.as_py(), 0, [], []
            for start, stop in sorted((s["start"], s["stop"]) for s in spans.as_py() or []):
                if runs and start <= runs[-1][1]:
                    runs[-1][1] = max(stop, runs[-1][1])
                else:
                    runs.append([start, stop])
            for start, stop in runs:
                parts.append(text[at:start])
                at = stop
            kept.append(b"".join(parts) + text[at:])
            removed.append([{"start": a, "stop": b} for a, b in runs])
        kind = pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("text"), pa.array(kept, pa.binary()), pa.array(removed, kind)],
            names=["doc_id", "text", "kept", "removed"],
        )


def tell_apart(texts: DataFrame) -> DataFrame:
    """Adds version to ``texts`` (doc, text): a hash of the text where a doc has
    several different ones, 0 elsewhere."""
    version = F.xxhash64("text")
    found = texts.groupBy("doc").agg(F.min(version).alias("low"), F.max(version).alias("high"))
    several = materialise(found.where("low != high").select("doc", F.lit(True).alias("several")), "repeats")
    return texts.join(several, "doc", "left").select(
        *texts.columns, F.when(F.col("several"), version).otherwise(0).alias("version")
    )


def remove_repeats(documents: DataFrame) -> DataFrame:
    """Each row's doc_id, text and kept bytes, and the removed spans of bytes.

    A byte goes if a string of LENGTH bytes covers it that also starts earlier:
    in a document with a smaller doc_id or before in the same one.  All is judged
    on the input.  Null texts are empty, and a null doc_id is the smallest.  Rows
    with the same doc_id and text are one document and share their spans, so
    copies must have ids of their own to be removed.  Different texts with one
    doc_id are documents of their own, in any order.  Other columns are ignored.
    """
    doc_id = F.col("doc_id").cast("long")
    texts = documents.select(
        doc_id.alias("doc_id"),
        F.coalesce(doc_id, F.lit(-(2**63))).alias("doc"),
        F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("text"),
    )
    texts = tell_apart(texts)
    spans = repeated_spans(texts.select(*TEXT, "text")).groupBy(*TEXT)
    spans = spans.agg(F.collect_list(F.struct("start", "stop")).alias("spans"))
    schema = "doc_id long, text binary, kept binary, removed array<struct<start: long, stop: long>>"
    return texts.join(spans, TEXT, "left").select("doc_id", "text", "spans").mapInArrow(_remove, schema)


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What remains of each of the folder's documents without repeated passages."""
    return remove_repeats(read(spark, folder, "documents")).select(
        "doc_id",
        F.length("text").cast("long").alias("n_bytes"),
        (F.length("text") - F.length("kept")).cast("long").alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
