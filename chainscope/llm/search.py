"""Ranked lexical search over an index of term counts.

Documents are indexed once as their terms' hashes and counts.  A search turns the counts
of its queries' terms into whole-number scores and goes through the index in shards.  In
a shard each term's posting list is clustered into blocks of similar documents, and a
block stores the largest score of each term among its documents.  The sum of those over
a query's terms bounds the score of every document in the block, so a block is skipped
only if that bound misses the query's present k-th best score: the result is exact.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chainscope.llm.common import materialise, read

JOB = "search"
#: Queries and distinct terms of theirs that go through the index together.  A query of
#: more terms goes alone.
QUERIES, TERMS = 256, 16_384
#: Documents of a shard, and scores that its table of documents and terms may hold.
SHARD, CELLS = 2048, 1 << 23
#: Documents of a block, about.
BLOCK = 24

#: What separates terms becomes a blank and A-Z becomes a-z.  All bytes of other
#: characters belong to terms.
FOLD = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


class TermHashes(dict):
    """Signed hashes of terms, computed when first asked for."""

    def __missing__(self, term: bytes) -> int:
        from xxhash import xxh64_intdigest

        if len(self) > 1_000_000:
            self.clear()
        self[term] = hashed = (xxh64_intdigest(term) + 2**63) % 2**64 - 2**63
        return hashed


def build_index(documents: DataFrame) -> DataFrame:
    """(doc_id, n, terms, counts) for each of ``documents`` (doc_id, text) with a term:
    the number of its terms, and the ascending hashes of the distinct ones with how often
    each occurs.

    Terms are runs of ASCII letters, digits and non-ASCII characters, with A-Z in lower
    case.  Null and empty texts have none.
    """

    def indexed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = TermHashes()
        for batch in batches:
            rows, sizes, terms, counts = [], [], [], []
            for row, text in enumerate(batch.column(1)):
                words = (text.as_py() or b"").translate(FOLD).split()
                if words:
                    found = np.fromiter(map(hashes.__getitem__, words), np.int64, len(words))
                    found, count = np.unique(found, return_counts=True)
                    rows.append(row)
                    sizes.append(len(words))
                    terms.append(found)
                    counts.append(count)
            if rows:
                ends = pa.array(np.cumsum([0, *map(len, terms)]), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).take(pa.array(rows)),
                        pa.array(sizes, pa.int64()),
                        pa.ListArray.from_arrays(ends, np.concatenate(terms)),
                        pa.ListArray.from_arrays(ends, np.concatenate(counts)),
                    ],
                    names=["doc_id", "n", "terms", "counts"],
                )

    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    return texts.mapInArrow(indexed, "doc_id long, n long, terms array<long>, counts array<long>")


def query_terms(queries: DataFrame) -> DataFrame:
    """(item_id, terms): the distinct hashed terms of ``queries`` (item_id, text).  Rows
    that share an item_id are one query."""
    texts = queries.select(F.col("item_id").alias("doc_id"), "text")
    terms = build_index(texts).groupBy(F.col("doc_id").alias("item_id"))
    return terms.agg(F.array_distinct(F.flatten(F.collect_list("terms"))).alias("terms"))


def _postings(batch: pa.RecordBatch, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, place in ``wanted``, count) of the batch's terms that are ``wanted``."""
    lists = batch.column("terms")
    terms, counts = lists.flatten().to_numpy(), batch.column("counts").flatten().to_numpy()
    row = np.repeat(np.arange(len(batch)), lists.value_lengths().to_numpy())
    place = np.minimum(np.searchsorted(wanted, terms), len(wanted) - 1)
    hit = wanted[place] == terms
    return row[hit], place[hit], counts[hit]


def document_frequencies(index: DataFrame, wanted: np.ndarray) -> np.ndarray:
    """In how many documents of ``index`` each of the ascending ``wanted`` terms stands."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(wanted), np.int64)
        for batch in batches:
            total += np.bincount(_postings(batch, wanted)[1], minlength=len(wanted))
        place = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(total[place])], names=["place", "df"])

    found = index.mapInArrow(counted, "place long, df long").groupBy("place").agg(F.sum("df").alias("df")).collect()
    frequencies = np.zeros(len(wanted), np.int64)
    for r in found:
        frequencies[r.place] = r.df
    return frequencies


class Best:
    """The ``k`` best documents found so far for each query, best first."""

    def __init__(self, queries: int, k: int):
        self.k = k
        self.found = [(np.zeros(0, np.int64), np.zeros(0))] * queries

    def least(self, query: int) -> float:
        """The score that a document has to reach."""
        scores = self.found[query][1]
        return scores[-1] if len(scores) == self.k else 1

    def add(self, query: int, ids: np.ndarray, scores: np.ndarray) -> None:
        good = scores >= self.least(query)
        if good.any():
            ids = np.concatenate([self.found[query][0], ids[good]])
            scores = np.concatenate([self.found[query][1], scores[good]])
            order = np.lexsort((ids, -scores))[: self.k]
            self.found[query] = ids[order], scores[order]


class Shard:
    """Posting lists of some documents.  ``scores`` has a row for each document and a
    column for each term."""

    def __init__(self, ids: np.ndarray, scores: np.ndarray, users: list[np.ndarray]):
        """``users`` has, for each term, the terms of all queries that use it."""
        self.ids, self.scores, self.users = ids, scores, users
        self.most = scores.max(axis=0)
        sketch = np.random.default_rng(3).standard_normal((scores.shape[1], 16)).astype("f4")
        self.shape = scores.astype("f4") @ sketch
        self.shape /= np.linalg.norm(self.shape, axis=1, keepdims=True) + 1e-9
        self.blocks: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]] = {}

    def list_of(self, term: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The term's documents by block, where the blocks begin, and their summaries over
        the terms in ``users``."""
        if term not in self.blocks:
            docs = np.flatnonzero(self.scores[:, term])
            centres = docs[:: BLOCK]
            nearest = (self.shape[docs] @ self.shape[centres].T).argmax(axis=1)
            order = np.argsort(nearest, kind="stable")
            docs, nearest = docs[order], nearest[order]
            begin = np.flatnonzero(np.diff(nearest, prepend=-1))
            summaries = np.maximum.reduceat(self.scores[np.ix_(docs, self.users[term])], begin, axis=0)
            self.blocks[term] = docs, begin, summaries
        return self.blocks[term]

    def search(self, query: int, terms: np.ndarray, best: Best) -> None:
        """Adds this shard's documents for the query of ``terms`` to the ``best``."""
        terms = terms[self.most[terms] > 0]
        terms = terms[np.argsort(-self.most[terms], kind="stable")]
        # A document without the terms looked at so far can reach this at most.
        left = np.cumsum(self.most[terms][::-1])[::-1]
        seen = np.zeros(len(self.ids), bool)
        for term, bound in zip(terms, left):
            if bound < best.least(query):
                break
            docs, begin, summaries = self.list_of(term)
            bounds = summaries[:, np.searchsorted(self.users[term], terms)].sum(axis=1)
            open_blocks = np.repeat(bounds >= best.least(query), np.diff(begin, append=len(docs)))
            docs = docs[open_blocks]
            docs = docs[~seen[docs]]
            seen[docs] = True
            best.add(query, self.ids[docs], self.scores[np.ix_(docs, terms)].sum(axis=1))


def _search(index: DataFrame, queries: list, k: int, documents: int, length: int) -> DataFrame:
    """The ``k`` best of each task's documents for a block of ``queries`` (item_id, terms).

    All scores are whole numbers below 2**53, which doubles add exactly.
    """
    wanted = np.unique(np.concatenate([q.terms for q in queries]).astype(np.int64))
    df = document_frequencies(index, wanted)
    weight = [math.floor(1000 * math.log((2 * documents + 2) / (2 * int(n) + 1))) for n in df]
    weight = np.array(weight, np.int64)
    items = [q.item_id for q in queries]
    asked = [np.searchsorted(wanted, np.unique(np.array(q.terms, np.int64))) for q in queries]
    most = max(1, min(SHARD, CELLS // len(wanted)))

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        users: list = [[] for _ in wanted]
        for terms in asked:
            for term in terms:
                users[term].append(terms)
        users = [np.unique(np.concatenate(x)) for x in users]
        best = Best(len(items), k)
        for ids, n, row, term, count in _shards(batches, wanted, most):
            size = 50 + (50 * n * documents) // length
            scores = np.zeros((len(ids), len(wanted)))
            scores[row, term] = weight[term] * ((1_000_000_000 * count) // (1000 * count + 20 * size[row]))
            shard = Shard(ids, scores, users)
            for query, terms in enumerate(asked):
                shard.search(query, terms, best)
        for item, (ids, scores) in zip(items, best.found):
            yield pa.RecordBatch.from_arrays(
                [pa.array([item] * len(ids), pa.int64()), pa.array(ids), pa.array(scores.astype(np.int64))],
                names=["item_id", "doc_id", "score"],
            )

    named = index.where(F.col("doc_id").isNotNull())
    return named.mapInArrow(searched, "item_id long, doc_id long, score long")


def _shards(batches: Iterator[pa.RecordBatch], wanted: np.ndarray, most: int) -> Iterator[tuple]:
    """(ids, n, row, term, count) for at most ``most`` documents at a time."""
    waiting, size = [], 0

    def joined():
        starts = np.cumsum([0, *(len(x[0]) for x in waiting)])
        rows = [x[2] + start for x, start in zip(waiting, starts)]
        ids, n, _, term, count = (np.concatenate(x) for x in zip(*waiting))
        return ids, n, np.concatenate(rows), term, count

    for batch in batches:
        while len(batch):
            part, batch = batch.slice(0, most - size), batch.slice(most - size)
            ids, n = part.column("doc_id").to_numpy(), part.column("n").to_numpy()
            waiting.append((ids, n, *_postings(part, wanted)))
            size += len(part)
            if size == most:
                yield joined()
                waiting, size = [], 0
    if waiting:
        yield joined()


def _query_blocks(queries: DataFrame) -> Iterator[list]:
    """The ``queries`` in lists of at most QUERIES queries and about TERMS terms."""
    block, terms = [], 0
    for query in queries.toLocalIterator():
        if block and (len(block) == QUERIES or terms + len(query.terms) > TERMS):
            yield block
            block, terms = [], 0
        block.append(query)
        terms += len(query.terms)
    if block:
        yield block


def search(index: DataFrame, queries: DataFrame, k: int = 50) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``k`` best documents of ``index`` for each of
    ``queries`` (item_id, text), as far as their score is above 0.

    A document's score adds up its terms that the query has, however often the query has
    them.  A term counts more the fewer documents have it, and the more often it occurs in
    the document for its length; all scores are whole numbers.  Equal scores rank by
    ascending doc_id.  Queries without a term give no rows.  A null doc_id is not ranked,
    but counts in the statistics; rows that repeat a doc_id are ranked apart.
    """
    documents, length = index.agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    found = index.sparkSession.createDataFrame([], "item_id long, doc_id long, score long")
    if documents:
        for block in _query_blocks(query_terms(queries)):
            found = found.union(_search(index, block, k, documents, length))
    best = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("item_id", "rank", "doc_id", "score")


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The fifty documents that match each of the folder's benchmark items best."""
    index = materialise(build_index(read(spark, folder, "documents")), JOB)
    return search(index, read(spark, folder, "benchmark"))
