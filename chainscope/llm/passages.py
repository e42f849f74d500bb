"""Removal of passages of words that occur more than once in the corpus.

Of the word groups in a window, the one with the smallest hash is its anchor.  Equal
windows have equal anchors, so consecutive windows with one anchor form a region, and
only regions whose anchor occurs again can hold repeated windows.  The distinct texts
of such regions are dealt out by anchor into reference shards of bounded size.  Each
shard becomes a suffix automaton that knows how often every sequence of its words
occurs; the texts are streamed through it, and its matching statistics tell which
spans reach the length and occur again.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainscope.llm.common import materialise, read

JOB = "passages"
#: Words of a group that can be an anchor.
GROUP = 8
#: Words whose windows are anchored at a time.
SLICE = 1 << 16
#: Words of a reference shard, about.
SHARD_WORDS = 150_000
#: Distinct texts around one anchor that may share a shard; the windows of anchors with
#: more are dealt out one by one.
COMMON = 5_000

U = np.uint64
#: Weights of the words in a group.
WEIGHTS = np.cumprod(np.full(GROUP, 0x9E3779B97F4A7C15, U))


class WordHashes(dict):
    """Hashes of words, computed when first asked for."""

    def __missing__(self, word: bytes) -> int:
        from xxhash import xxh64_intdigest

        if len(self) > 1_000_000:
            self.clear()
        self[word] = hashed = xxh64_intdigest(word)
        return hashed


def regions(words: np.ndarray, window: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(anchor, first window, last window) arrays for a text of hashed ``words``.

    Of equal hashes the first is the anchor, so that two windows of a region differ.
    """
    reach = window - GROUP + 1
    place = U(2 * SLICE - 1)
    for at in range(0, len(words) - window + 1, SLICE):
        part = words[at : at + SLICE + window - 1]
        groups = sum(part[i : len(part) - GROUP + 1 + i] * WEIGHTS[i] for i in range(GROUP))
        groups = (groups ^ (groups >> U(31))) * WEIGHTS[1]
        least = (groups & ~place) | np.arange(len(groups), dtype=U)
        size, windows = 1, len(part) - window + 1
        while 2 * size <= reach:
            least = np.minimum(least[:-size], least[size:])
            size *= 2
        least = np.minimum(least[:windows], least[reach - size : reach - size + windows])
        anchors = (least & place).astype(np.int64)
        first = np.flatnonzero(np.diff(anchors, prepend=-1))
        yield groups[anchors[first]], at + first, at + np.append(first[1:], windows) - 1


REGION = "anchor long, a long, b long, doc long, version long, first int, windows int"


def _find(texts: DataFrame, window: int) -> DataFrame:
    """The regions of ``texts`` (doc, version, text); a and b are a digest of the words."""

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from xxhash import xxh3_128_digest

        hashes = WordHashes()
        for batch in batches:
            parts, digests = [], []
            for row, text in enumerate(batch.column("text")):
                words = text.as_py().split()
                if len(words) < window:
                    continue
                words = np.fromiter(map(hashes.__getitem__, words), U, len(words))
                for anchor, first, last in regions(words, window):
                    parts.append((np.full(len(first), row), anchor.view(np.int64), first, last - first + 1))
                    ends = zip(first.tolist(), (last + window).tolist())
                    digests += [xxh3_128_digest(words[a:b]) for a, b in ends]
            if parts:
                row, anchor, first, windows = (np.concatenate(x) for x in zip(*parts))
                digest = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(anchor),
                        pa.array(np.ascontiguousarray(digest[:, 0])),
                        pa.array(np.ascontiguousarray(digest[:, 1])),
                        batch.column("doc").take(pa.array(row)),
                        batch.column("version").take(pa.array(row)),
                        pa.array(first.astype(np.int32)),
                        pa.array(windows.astype(np.int32)),
                    ],
                    names=["anchor", "a", "b", "doc", "version", "first", "windows"],
                )

    return texts.mapInArrow(found, REGION)


class Automaton:
    """A suffix automaton of weighted texts, each a sequence of words."""

    def __init__(self, texts: Iterable[tuple[list[bytes], int]]):
        self.step: list[dict[bytes, int]] = [{}]
        self.link, self.size, self.count = [-1], [0], [0]
        step, link, size, count = self.step, self.link, self.size, self.count
        for words, weight in texts:
            last = 0
            for word in words:
                known = step[last].get(word)
                if known is None:
                    last = self._extend(last, word)
                elif size[known] == size[last] + 1:
                    last = known
                else:
                    last = self._suffix(last, word)
                count[last] += weight
        # A state's strings also end wherever those of the states linked to it do.
        for state in np.argsort(size, kind="stable")[:0:-1].tolist():
            count[link[state]] += count[state]

    def _state(self, size: int, link: int, step: dict[bytes, int]) -> int:
        self.step.append(step)
        self.link.append(link)
        self.size.append(size)
        self.count.append(0)
        return len(self.size) - 1

    def _suffix(self, state: int, word: bytes) -> int:
        """The state of the longest string of ``state`` followed by ``word``, split off
        its present state if that has longer strings."""
        target = self.step[state][word]
        if self.size[target] == self.size[state] + 1:
            return target
        copy = self._state(self.size[state] + 1, self.link[target], self.step[target].copy())
        self.link[target] = copy
        while state >= 0 and self.step[state].get(word) == target:
            self.step[state][word] = copy
            state = self.link[state]
        return copy

    def _extend(self, last: int, word: bytes) -> int:
        """A new state for the string of ``last`` followed by a ``word`` new to it."""
        step, link = self.step, self.link
        new = self._state(self.size[last] + 1, 0, {})
        while last >= 0:
            after = step[last]
            if word in after:
                link[new] = self._suffix(last, word)
                break
            after[word] = new
            last = link[last]
        return new

    def repeated(self, words: list[bytes], window: int) -> list[tuple[int, int]]:
        """The maximal spans of ``words`` covered by windows that occur at least twice."""
        step, link, size, count = self.step, self.link, self.size, self.count
        spans, state, length = [], 0, 0
        for end, word in enumerate(words, 1):
            while state and word not in step[state]:
                state = link[state]
                length = size[state]
            if word in step[state]:
                state, length = step[state][word], length + 1
            if length < window:
                continue
            # The state of the last ``window`` words has all their occurrences.
            while size[link[state]] >= window:
                state = link[state]
                length = size[state]
            if count[state] > 1:
                if spans and end - window <= spans[-1][1]:
                    spans[-1] = (spans[-1][0], end)
                else:
                    spans.append((end - window, end))
        return spans


PASSAGE = "anchor long, a long, b long, weight long, words binary"
SPAN = "a long, b long, start int, stop int"


def _cut(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """The words of each region that was chosen from a text."""
    for batch in batches:
        for text, chosen in zip(batch.column("text"), batch.column("chosen")):
            words = text.as_py().split()
            rows = chosen.as_py()
            columns = [pa.array([r[c] for r in rows], pa.int64()) for c in ("anchor", "a", "b", "weight")]
            cut = [b" ".join(words[r["first"] : r["first"] + r["windows"] + window - 1]) for r in rows]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(cut, pa.binary())], names=["anchor", "a", "b", "weight", "words"])


def _single(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """Each window of the given texts as a text of its own (c, d), and its place."""
    from xxhash import xxh3_128_digest

    for batch in batches:
        out = []
        for a, b, weight, text in zip(*(batch.column(c).to_pylist() for c in ("a", "b", "weight", "words"))):
            words = text.split(b" ")
            for at in range(len(words) - window + 1):
                piece = b" ".join(words[at : at + window])
                c, d = np.frombuffer(xxh3_128_digest(piece), np.int64).tolist()
                out.append((a, b, weight, at, c, d, piece))
        kinds = {"a": pa.int64(), "b": pa.int64(), "weight": pa.int64(), "at": pa.int32(), "c": pa.int64(), "d": pa.int64(), "words": pa.binary()}
        columns = zip(*out) if out else [[]] * len(kinds)
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds.values())], names=list(kinds))


def _repeated_in(passages: DataFrame, window: int) -> DataFrame:
    """(a, b, start, stop): the spans of distinct ``passages`` that occur again among
    them or, by their weight, in a copy."""
    size = passages.agg(F.sum(F.octet_length("words"))).first()[0] or 0
    shards = 1 + size // (6 * SHARD_WORDS)

    def judge(table: pa.Table) -> pa.Table:
        texts = [words.split(b" ") for words in table.column("words").to_pylist()]
        automaton = Automaton(zip(texts, table.column("weight").to_pylist()))
        spans = [(row, *span) for row, words in enumerate(texts) for span in automaton.repeated(words, window)]
        row, start, stop = np.array(spans, np.int32).reshape(-1, 3).T
        row = pa.array(row)
        return pa.table({"a": table.column("a").take(row), "b": table.column("b").take(row), "start": start, "stop": stop})

    shard = F.pmod(F.xxhash64("anchor"), F.lit(shards)).alias("shard")
    return passages.select("a", "b", "weight", "words", shard).groupBy("shard").applyInArrow(judge, SPAN)


def repeated_spans(texts: DataFrame, window: int) -> DataFrame:
    """(doc, version, start, stop): the spans of words of ``texts`` (doc, version, text)
    that are covered by windows which occur again.  Spans may overlap."""
    found = materialise(_find(texts, window), JOB)
    # Written out, so that the join may split the partition of a common anchor.
    again = materialise(found.groupBy("anchor").count().where("count > 1").select("anchor"), JOB)
    found = materialise(found.join(again, "anchor", "left_semi"), JOB)
    place = F.struct("doc", "version", "first", "windows")
    kinds = found.groupBy("anchor", "a", "b").agg(F.count(F.lit(1)).alias("weight"), F.min(place).alias("at"))
    chosen = F.struct("anchor", "a", "b", "weight", "at.first", "at.windows")
    chosen = kinds.groupBy("at.doc", "at.version").agg(F.collect_list(chosen).alias("chosen"))
    passages = texts.join(chosen, ["doc", "version"]).mapInArrow(lambda batches: _cut(batches, window), PASSAGE)
    passages = materialise(passages, JOB)

    common = materialise(passages.groupBy("anchor").count().where(F.col("count") > COMMON).select("anchor"), JOB)
    spans = _repeated_in(passages.join(common, "anchor", "left_anti"), window)
    if not common.isEmpty():
        single = passages.join(common, "anchor", "left_semi").mapInArrow(
            lambda batches: _single(batches, window),
            "a long, b long, weight long, at int, c long, d long, words binary",
        )
        single = materialise(single, JOB)
        pieces = single.groupBy("c", "d").agg(F.sum("weight").alias("weight"), F.min("words").alias("words"))
        pieces = pieces.select(F.col("c").alias("anchor"), F.col("c").alias("a"), F.col("d").alias("b"), "weight", "words")
        again = _repeated_in(materialise(pieces, JOB), window).select(F.col("a").alias("c"), F.col("b").alias("d"))
        again = single.join(materialise(again, JOB), ["c", "d"])
        spans = spans.union(again.select("a", "b", F.col("at").alias("start"), (F.col("at") + window).alias("stop")))
    spans = materialise(spans, JOB)
    first = F.col("first")
    return found.join(spans, ["a", "b"]).select(
        "doc", "version", (first + F.col("start")).alias("start"), (first + F.col("stop")).alias("stop")
    )


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts, texts, removed = [], [], []
        for text, spans in zip(batch.column("text"), batch.column("spans")):
            words, runs = text.as_py().split(), []
            for start, stop in sorted((s["start"], s["stop"]) for s in spans.as_py() or []):
                if runs and start <= runs[-1]["stop"]:
                    runs[-1]["stop"] = max(stop, runs[-1]["stop"])
                else:
                    runs.append({"start": start, "stop": stop})
            ends = [0, *(end for run in runs for end in run.values()), len(words)]
            counts.append(len(words))
            texts.append(b" ".join(word for a, b in zip(ends[::2], ends[1::2]) for word in words[a:b]))
            removed.append(runs)
        kind = pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())]))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(texts, pa.binary()), pa.array(removed, kind)],
            names=["doc_id", "n_words", "kept", "removed"],
        )


def remove_repeated_passages(documents: DataFrame, window: int = 35) -> DataFrame:
    """Each row's doc_id, n_words, kept words and removed spans of words.

    A word goes if ``window`` consecutive words cover it that also stand anywhere else in
    ``documents`` (doc_id, text), the same document included; every occurrence goes, the
    first one too.  Windows are judged on the input.  Words are separated by ASCII blanks
    and compared unchanged; kept ones are joined by a space.  A null text has no words.
    Rows that repeat both doc_id and text are copies of each other; other columns are
    ignored, and an empty table gives an empty result.  ``window`` is at least 8.
    """
    doc_id = F.col("doc_id").cast("long")
    texts = documents.select(
        doc_id.alias("doc_id"),
        F.coalesce(doc_id, F.lit(-(2**63))).alias("doc"),
        F.xxhash64("text").alias("version"),
        F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("text"),
    )
    spans = repeated_spans(texts.select("doc", "version", "text"), window).groupBy("doc", "version")
    spans = spans.agg(F.collect_set(F.struct("start", "stop")).alias("spans"))
    schema = "doc_id long, n_words long, kept binary, removed array<struct<start: int, stop: int>>"
    return texts.join(spans, ["doc", "version"], "left").select("doc_id", "text", "spans").mapInArrow(_remove, schema)


def documents_without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What remains of each of the folder's documents without passages found elsewhere."""
    gone = F.aggregate("removed", F.lit(0).cast("long"), lambda n, run: n + run["stop"] - run["start"])
    return remove_repeated_passages(read(spark, folder, "documents")).select(
        "doc_id", "n_words", gone.alias("n_removed"), F.sha2("kept", 256).alias("kept_sha256")
    )
