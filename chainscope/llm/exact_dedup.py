"""Exact deduplication against a persistent index of text digests.

The index is a table with one row per distinct text seen so far, bucketed and
sorted by digest.  A new batch is first reduced to one row per digest, which
removes hot groups of copies before anything is joined; those rows meet the
index in a sort-merge anti-join that doesn't move the index, and the unseen ones
are appended.  Files are sorted, but a bucket with files of several batches is
sorted again when it is read.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chainscope.llm.common import BLANKS, materialise, read
from chainscope.session import new_work_dir

#: Distinct texts for each bucket of a new index, and its fewest buckets.
BUCKET_TEXTS, BUCKETS = 1_000_000, 64


def text_digest(text: str = "text") -> Column:
    """SHA-256 of the text with each run of blanks read as one space; null is empty."""
    return F.sha2(F.regexp_replace(F.coalesce(F.col(text), F.lit("")), BLANKS, " "), 256)


def open_index(
    spark: SparkSession, table: str, path: str | None = None, buckets: int = BUCKETS
) -> DataFrame:
    """The index ``table``, created when missing.

    With ``path`` the files live there, and a later session without a shared
    metastore opens the same index by naming the same path and bucket count.
    """
    place = "LOCATION '" + path.replace("'", "\\'") + "'" if path else ""
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} (digest STRING, keep_id BIGINT) USING parquet "
        f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS {place}"
    )
    return spark.table(table)


def _bucket_count(spark: SparkSession, table: str) -> int:
    about = spark.sql(f"DESCRIBE EXTENDED {table}").where("col_name = 'Num Buckets'")
    return int(about.first()["data_type"])


def deduplicate(
    documents: DataFrame, table: str, path: str | None = None, buckets: int | None = None
) -> DataFrame:
    """Decide every row of ``documents`` (doc_id, text) and extend the index ``table``.

    A new index lies in ``path``, or else in the warehouse, which all machines have to
    share.  It has as many ``buckets`` as asked for, or as its first batch needs.

    Returns doc_id, keep_id (the document that stands for this text),
    group_size (copies in this batch), kept and text_sha256, one row per input
    row.  Of the equal texts in a batch the smallest doc_id is kept, unless an
    earlier batch holds the text already.  Replaying a batch after a failure
    gives the same decisions, since the index remembers which document it kept.

    Null texts count as empty texts, and empty texts equal each other.  Rows
    that repeat both doc_id and text share one decision.  A null doc_id is kept
    only when no copy has an id.  Other columns are ignored.
    """
    spark = documents.sparkSession
    job = "exact_dedup"
    digests = materialise(documents.select("doc_id", text_digest().alias("digest")), job)
    groups = materialise(
        digests.groupBy("digest").agg(
            F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("group_size")
        ),
        job,
    )
    buckets = buckets or max(BUCKETS, -(-groups.count() // BUCKET_TEXTS))
    index = open_index(spark, table, path, buckets)
    unseen = groups.join(index.hint("merge"), "digest", "left_anti")
    (
        unseen.select("digest", F.col("first_id").alias("keep_id"))
        .repartition(_bucket_count(spark, table), "digest")
        .write.insertInto(table)
    )
    # Written out, so that the join below may split the partition of a hot text.
    decided = materialise(
        groups.join(spark.table(table).hint("merge"), "digest").select(
            "digest", "keep_id", "group_size"
        ),
        job,
    )
    return digests.join(decided, "digest").select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )


def deduplicate_once(documents: DataFrame) -> DataFrame:
    """:func:`deduplicate` against an index that lasts for this call only, in the
    cluster's shared folder."""
    spark, table = documents.sparkSession, f"text_digests_{uuid.uuid4().hex}"
    try:
        return deduplicate(documents, table, new_work_dir(spark, "text_digests"))
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table}")


def drop_copies(documents: DataFrame) -> DataFrame:
    """``documents`` with one row for each text, that of the smallest doc_id.

    Null texts count as empty, a null doc_id is kept only when no copy has an id, and of
    rows that repeat both one stays.  All columns remain, whatever their names.
    """
    kept = deduplicate_once(documents).where("kept")
    kept = kept.select(F.col("doc_id").alias("kept_id"), F.col("text_sha256").alias("kept_digest"))
    key = F.struct(F.col("doc_id").alias("id"), text_digest().alias("digest"))
    same = (F.col("key.digest") == F.col("kept_digest")) & F.col("key.id").eqNullSafe(F.col("kept_id"))
    rows = documents.select(F.struct("*").alias("row"), key.alias("key"))
    return rows.join(kept, same, "left_semi").dropDuplicates(["key"]).select("row.*")


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which of the folder's documents repeat an earlier text exactly."""
    return deduplicate_once(read(spark, folder, "documents"))
