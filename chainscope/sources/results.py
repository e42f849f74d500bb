"""Readers for result folders written by earlier jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chainscope.functions.parsing import strip_one_cr
from chainscope.sources.sinks import CSV_NULL

# A double-quoted key, a gap of one tab or a run of spaces, and an integer.
KEYED_LINE_PATTERN = r'^"([^"]*)"(?:\t| +)([+-]?[0-9]+)$'


def read_keyed_results(
    spark: SparkSession, path: str, key: str = "month", value: str = "tx_count"
) -> DataFrame:
    """Read a folder of keyed result text files into (key, bigint value).

    One trailing carriage return is removed; lines of any other shape
    (blank, unquoted, non-integer values) are dropped.
    """
    text = spark.read.schema(T.StructType([T.StructField("value", T.StringType())])).text(path)
    line = strip_one_cr("value")
    matched = text.select(line.alias("line")).where(F.col("line").rlike(KEYED_LINE_PATTERN))
    return matched.select(
        F.regexp_extract("line", KEYED_LINE_PATTERN, 1).alias(key),
        F.regexp_extract("line", KEYED_LINE_PATTERN, 2).try_cast("bigint").alias(value),
    ).where(F.col(value).isNotNull())


# Any keyed line: a quoted key or a JSON list key, a tab or run of spaces,
# then the value text (a number, a JSON list, or null).
ANY_KEYED_LINE_PATTERN = r'^("[^"]*"|\[[^\]]*\])(?:\t| +)(.+)$'


def read_keyed_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read keyed result files into (key, value) text columns.

    The key loses its quotes (a list key such as ``["2017-10"]`` becomes
    ``2017-10`` when it has one element); the value is kept as text so the
    caller can cast it or parse it with ``from_json``.
    """
    text = spark.read.schema(T.StructType([T.StructField("value", T.StringType())])).text(path)
    line = strip_one_cr("value")
    matched = text.select(line.alias("line")).where(F.col("line").rlike(ANY_KEYED_LINE_PATTERN))
    raw_key = F.regexp_extract("line", ANY_KEYED_LINE_PATTERN, 1)
    key = F.when(
        raw_key.startswith("["),
        F.array_join(F.from_json(raw_key, "array<string>"), ","),
    ).otherwise(F.regexp_replace(raw_key, '^"|"$', ""))
    return matched.select(
        key.alias("key"), F.trim(F.regexp_extract("line", ANY_KEYED_LINE_PATTERN, 2)).alias("value")
    )


def numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """(line_no, line): the lines of a written text result with their place in it, from 1.

    Files follow each other by name.  Only the number of lines in each piece of a file is
    ordered, so that a long result needs no task that reads all of it.
    """
    piece = ["file", "begin"]
    at = F.monotonically_increasing_id()
    lines = spark.read.schema("value string").text(path)
    place = F.col("_metadata.file_name").alias("file"), F.col("_metadata.file_block_start").alias("begin")
    lines = lines.select(F.col("value").alias("line"), *place).withColumn("at", at)
    pieces = lines.groupBy(*piece).agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("size"))
    before = F.sum("size").over(Window.orderBy(*piece).rowsBetween(Window.unboundedPreceding, -1))
    pieces = pieces.select(*piece, (F.coalesce(before, F.lit(0)) - F.col("first") + 1).alias("shift"))
    return lines.join(pieces, piece).select((F.col("at") + F.col("shift")).cast("int").alias("line_no"), "line")


def read_csv_results(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a headerless CSV result folder with a declared schema.

    Fields written as ``\\N`` read as null and ``""`` as an empty string; a quoted
    field may hold newlines.
    """
    return (
        spark.read.schema(schema)
        .option("header", False)
        .option("multiLine", True)
        .option("escape", '"')
        .option("nullValue", CSV_NULL)
        .option("emptyValue", "")
        .option("mode", "FAILFAST")
        .csv(path)
    )
