"""Removal of lines that repeat an earlier line, exactly or but for one character.

Two lines are one edit apart if deleting the same place from both makes them
equal, or deleting a place from one makes it the other.  So every line stands
under hashed keys for all its deletions, and lines meet where keys are equal.
Only lines that share their first or second half with another line can be that
close, and only those get keys, for deletions from the other half.  A key holds its
earliest line, never pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chainscope.functions.parsing import bind
from chainscope.llm.common import materialise, read

#: Characters of the shortest line that may differ in one of them.  Shorter lines can be
#: single words, and those one letter apart are different words.
SHORTEST = 17
#: The hash of a line's deletions is a polynomial with this odd base.
BASE = np.uint64(0xD6E8FEB86659FD93)


def split_lines(documents: DataFrame) -> DataFrame:
    """(doc_id, version, line_no, line, a, b): all lines that aren't blank.

    a and b are hashes of the line; version is one of the text, which tells rows
    that share a doc_id apart.
    """
    lines = documents.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64("text").alias("version"),
        F.posexplode(F.split(F.col("text").cast("string"), "\n")).alias("line_no", "line"),
    )
    hashes = F.xxhash64("line").alias("a"), F.xxhash64(F.lit(1), "line").alias("b")
    return lines.where(~F.col("line").rlike(r"^\s*$")).select("*", *hashes)


def _halves(lines: DataFrame, shortest: int) -> DataFrame:
    """(half, first, a): hashes of each long line's halves; first tells which half.

    Of two lines one edit apart, the shorter decides where both are split, so
    every line is also split as one that is a character shorter.
    """

    def halves(length):
        cut = F.floor(length / 2).cast("int")
        rest = length - cut
        return [
            F.xxhash64(F.lit(0), length, F.substring(F.col("line"), F.lit(1), cut)),
            F.xxhash64(F.lit(1), length, F.substring(F.col("line"), F.length("line") - rest + 1, rest)),
        ]

    size = F.length("line")
    keys = F.array(*halves(size), *halves(size - 1))
    halves = lines.where(size >= shortest).select(F.posexplode(keys).alias("at", "half"), "a")
    return halves.select("half", (F.col("at") % 2 == 0).alias("first"), "a")


def deletions(line: str) -> tuple[np.ndarray, int]:
    """Hashes of ``line`` without each of its characters, and of the whole line."""
    codes = np.frombuffer(line.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64) + np.uint64(1)
    powers = np.cumprod(np.full(len(codes), BASE))
    terms = codes * powers
    before = np.cumsum(terms) - terms
    after = np.cumsum(codes[::-1] * powers[::-1])[::-1] - terms
    # What follows a deleted character moves one place down.
    inverse = np.uint64(pow(int(BASE), -1, 1 << 64))
    return before + after * inverse, int(terms.sum())


def _keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each key: where ``place`` >= 0, lines with this key differ in that
    character at most; at -1 stand whole lines and those with one character more.

    A line that shares its first half differs from the middle on, one that shares
    its second half up to there.
    """
    for batch in batches:
        columns = (batch.column(c).to_pylist() for c in ("number", "line", "first_half", "second_half"))
        for number, line, first_half, second_half in zip(*columns):
            without, whole = deletions(line)
            middle = (len(without) - 1) // 2
            places = np.arange(0 if second_half else middle, len(without) if first_half else middle + 1)
            without, n = without[places], len(places)
            key = np.concatenate([without, without, [np.uint64(whole)]]).astype(np.uint64)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.full(2 * n + 1, number)),
                    pa.array(key.view(np.int64)),
                    pa.array(np.concatenate([places, np.full(n + 1, -1)]).astype(np.int32)),
                    pa.array(np.arange(2 * n + 1) == 2 * n),
                ],
                names=["number", "key", "place", "whole"],
            )


def repeated_lines(documents: DataFrame, shortest: int = SHORTEST) -> DataFrame:
    """(doc_id, version, line_no) of the lines of ``documents`` that repeat an earlier one.

    Lines of fewer than ``shortest`` characters have to be equal, longer ones may differ
    in one character, or have one more or less.
    Earlier means a smaller doc_id, or the same and a smaller line number.  Lines
    are judged on the input: one that is removed itself still counts as earlier.
    """
    job = "lines"
    lines = split_lines(documents)
    first = F.min(F.struct("doc_id", "line_no")).alias("first")
    distinct = materialise(lines.groupBy("a", "b").agg(first, F.count(F.lit(1)).alias("count")), job)
    halves = _halves(lines, shortest)
    shared = halves.groupBy("half").agg(F.min("a").alias("low"), F.max("a").alias("high"))
    shared = materialise(shared.where("low != high").select("half"), job)
    close = halves.join(shared, "half", "left_semi").groupBy("a")
    close = close.agg(F.max("first").alias("first_half"), F.max(~F.col("first")).alias("second_half"))
    close = materialise(close, job)
    texts = lines.join(close, "a", "left_semi").groupBy("a", "b").agg(F.first("line").alias("line"))
    # Numbers in the lines' order, which are cheaper to compare than places.
    texts = texts.join(distinct, ["a", "b"]).join(close, "a").orderBy("first", "a", "b")
    texts = texts.withColumn("number", F.monotonically_increasing_id())
    texts = materialise(texts.drop("count"), job)

    keys = texts.select("number", "line", "first_half", "second_half")
    keys = materialise(keys.mapInArrow(_keys, "number long, key long, place int, whole boolean"), job)
    # Replacements look at all lines of a key; the other keys join whole lines
    # with longer ones.
    whole, number = F.col("whole"), F.col("number")
    earliest = keys.groupBy("key", "place").agg(
        F.min(F.when(whole | (F.col("place") >= 0), number)).alias("plain"),
        F.min(F.when(~whole, number)).alias("longer"),
        F.count(F.lit(1)).alias("lines"),
    )
    earliest = materialise(earliest.where("lines > 1").drop("lines"), job)
    pairs = (
        keys.join(earliest, ["key", "place"])
        .select("number", F.when(whole, F.col("longer")).otherwise(F.col("plain")).alias("other"))
        .where("other < number")
        .distinct()
    )
    left = texts.select("number", "a", "b", F.col("line").alias("mine"), F.col("first").alias("at"))
    right = texts.select(F.col("number").alias("other"), F.col("line").alias("earlier"), F.col("first").alias("before"))
    near = (
        pairs.join(left, "number")
        .join(right, "other")
        .where((F.col("before") < F.col("at")) & (F.levenshtein("mine", "earlier", 1) >= 0))
        .select("a", "b", F.lit(True).alias("near"))
        .distinct()
    )
    decided = distinct.join(near, ["a", "b"], "left").where("count > 1 or near")
    decided = materialise(decided.select("a", "b", "first", "near"), job)
    return (
        lines.select("doc_id", "version", "line_no", "a", "b")
        .join(decided, ["a", "b"])
        .where(F.col("near") | (F.struct("doc_id", "line_no") > F.col("first")))
        .select("doc_id", "version", "line_no")
    )


def remove_repeated_lines(documents: DataFrame, shortest: int = SHORTEST) -> DataFrame:
    """``documents`` (doc_id, text) without the repeated lines, and n_lines and n_removed.

    Lines repeat an earlier one if they equal it or, from ``shortest`` characters on, are
    one edit away.
    Blank lines always stay.  A null text stays null.  A null doc_id is smaller
    than any other.  Rows with one doc_id and equal texts share their decisions,
    so the text stays in both; rows with one doc_id and different texts are
    judged apart.  Other columns remain; columns of the added names
    are replaced.
    """
    gone = repeated_lines(documents, shortest).groupBy("doc_id", "version")
    gone = gone.agg(F.collect_set("line_no").alias("gone"))
    text = F.col("row.text")
    removed = F.coalesce(F.size("gone"), F.lit(0))

    def rest(lines: Column) -> Column:
        numbers = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), "gone")
        kept = F.array_join(F.transform(numbers, lambda at: F.get(lines, at)), "\n")
        return F.struct(F.size(lines).alias("n_lines"), F.when(removed > 0, kept).otherwise(text).alias("text"))

    plain = documents.drop("n_lines", "n_removed")
    rows = plain.select(F.struct("*").alias("row"))
    same_row = F.col("row.doc_id").eqNullSafe(F.col("doc_id")) & (F.xxhash64("row.text") == F.col("version"))
    # Bound, as each line would split the text again otherwise.
    found = rows.join(gone, same_row, "left").select(
        "row", removed.alias("n_removed"), bind(F.split(text.cast("string"), "\n"), rest).alias("rest")
    )
    return found.select(
        *[F.col("rest.text" if c == "text" else f"row.`{c}`") for c in plain.columns],
        F.coalesce("rest.n_lines", F.lit(0)).alias("n_lines"),
        "n_removed",
    )


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The folder's documents without lines that occurred earlier in the corpus."""
    documents = read(spark, folder, "documents").select("doc_id", "text")
    return remove_repeated_lines(documents)
