"""Registry history across downloads: current state and status stretches.

Both operators work on the parsed entry rows of the registry downloads
(one row per snapshot and entry).  Windows are partitioned by scam_id, so a
partition holds one entry's appearances (at most one per download).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chainscope.sources.registry import ENTRY_FIELDS

CURRENT_COLUMNS = ["scam_id", *ENTRY_FIELDS, "first_seen", "last_seen"]


def registry_current_merge(entries: DataFrame, current: DataFrame | None = None) -> DataFrame:
    """Upsert entry rows, in download order, into one current row per scam_id.

    The result equals applying each download in ascending ``fetched_at``
    (ties by snapshot_id) as an insert-or-replace keyed by scam_id, with
    entries absent from later downloads kept.  ``current`` is a previously
    stored result; merging the same downloads again changes nothing.
    """
    incoming = entries.select(
        "scam_id",
        *ENTRY_FIELDS,
        F.col("fetched_at").alias("first_seen"),
        F.col("fetched_at").alias("last_seen"),
        F.col("fetched_at").alias("_order_ts"),
        F.col("snapshot_id").alias("_order_id"),
    )
    if current is not None:
        incoming = current.select(
            *CURRENT_COLUMNS,
            F.col("last_seen").alias("_order_ts"),
            F.lit(None).cast("bigint").alias("_order_id"),
        ).unionByName(incoming)
    latest = Window.partitionBy("scam_id").orderBy(
        F.col("_order_ts").desc(), F.col("_order_id").desc_nulls_last()
    )
    span = Window.partitionBy("scam_id")
    return (
        incoming.select(
            "*",
            F.row_number().over(latest).alias("_rn"),
            F.min("first_seen").over(span).alias("_first"),
            F.max("last_seen").over(span).alias("_last"),
        )
        .where(F.col("_rn") == 1)
        .select(
            "scam_id",
            *ENTRY_FIELDS,
            F.col("_first").alias("first_seen"),
            F.col("_last").alias("last_seen"),
        )
    )


def registry_status_history(entries: DataFrame) -> DataFrame:
    """One row per stretch of unchanged status of each entry.

    A gaps-and-islands pass: a stretch starts where the status differs from
    the entry's previous appearance (null equals null); valid_to is the start
    of the next stretch.
    """
    order = Window.partitionBy("scam_id").orderBy("fetched_at", "snapshot_id")
    marked = entries.select(
        "scam_id",
        "status",
        "fetched_at",
        "snapshot_id",
        F.lag("status").over(order).alias("_prev"),
        F.row_number().over(order).alias("_i"),
    )
    starts = marked.where((F.col("_i") == 1) | ~F.col("status").eqNullSafe(F.col("_prev")))
    nxt = Window.partitionBy("scam_id").orderBy("fetched_at", "snapshot_id")
    return starts.select(
        "scam_id",
        "status",
        F.col("fetched_at").alias("valid_from"),
        F.lead("fetched_at").over(nxt).alias("valid_to"),
    )
