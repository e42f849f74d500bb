"""Stored tables with versioned, idempotent upserts on plain Parquet.

Every upsert writes the table's complete new state into a folder of its own
under ``data`` and then publishes it with one small marker file under ``log``,
which names the version, the batch that produced it and the folder.  Readers
follow the markers only, so what a stopped write left behind is never read, and
a batch counts as applied exactly when its result is published: replayed after a
failure it is either skipped or done again in full.  Older versions remain as
history and can be removed by retention outside the job.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from typing import NamedTuple
from urllib.parse import quote, unquote

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


class Version(NamedTuple):
    number: int
    batch: str
    folder: str


class VersionedTable:
    """A keyed table stored as successive full versions under ``path``."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: T.StructType,
        keys: Sequence[str],
        partition_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.keys = list(keys)
        # Partition columns inside each version (for example a month).
        self.partition_by = list(partition_by)

    def versions(self) -> list[Version]:
        """The published versions, oldest first; only file names are read."""
        try:
            markers = self.spark.read.format("binaryFile").load(f"{self.path}/log")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return []
        found = []
        for row in markers.select("path").distinct().collect():
            number, batch, folder = row.path.split("/version=v-")[1].split("/")[0].split("~")
            found.append(Version(int(number), unquote(unquote(batch)), folder))
        return sorted(found)

    def latest_version(self) -> int:
        return max((v.number for v in self.versions()), default=0)

    def current(self) -> DataFrame:
        """The latest version (empty with the declared schema if none)."""
        versions = self.versions()
        if not versions:
            return self.spark.createDataFrame([], self.schema)
        folder = f"{self.path}/data/{versions[-1].folder}"
        return self.spark.read.schema(self.schema).parquet(folder).select(*self.schema.fieldNames())

    def has_batch(self, batch_id: str) -> bool:
        return any(v.batch == batch_id for v in self.versions())

    def write_version(self, state: DataFrame, batch_id: str, **options: str) -> None:
        number, folder = self.latest_version() + 1, uuid.uuid4().hex
        writer = state.select(*self.schema.fieldNames()).write.options(**options)
        if self.partition_by:
            writer = writer.partitionBy(*self.partition_by)
        writer.parquet(f"{self.path}/data/{folder}")
        batch = quote(batch_id, safe="").replace("~", "%7E")
        marker = f"v-{number}~{batch}~{folder}"
        published = self.spark.range(1).select(F.lit("").alias("value"), F.lit(marker).alias("version"))
        published.coalesce(1).write.mode("append").partitionBy("version").text(f"{self.path}/log")

    def upsert(
        self, updates: DataFrame, batch_id: str, merge: dict[str, Column] | None = None
    ) -> bool:
        """Merge ``updates`` into the table by key; skip a batch seen before.

        ``merge`` maps value columns to an expression over ``old.<col>`` and
        ``new.<col>`` (for example adding counts); columns without one take
        the new value.  Returns False when the batch was already applied.
        """
        if self.has_batch(batch_id):
            return False
        old = self.current().withColumn("_in", F.lit(True)).alias("old")
        new = updates.select(*self.schema.fieldNames()).withColumn("_in", F.lit(True)).alias("new")
        cond = [F.col(f"old.{k}").eqNullSafe(F.col(f"new.{k}")) for k in self.keys]
        joined = old.join(new, cond, "full_outer")
        in_old, in_new = F.col("old._in").isNotNull(), F.col("new._in").isNotNull()
        cols = []
        for f in self.schema.fields:
            o, n = F.col(f"old.{f.name}"), F.col(f"new.{f.name}")
            if f.name in self.keys:
                expr = F.when(in_new, n).otherwise(o)
            elif merge and f.name in merge:
                expr = F.when(in_old & in_new, merge[f.name]).when(in_new, n).otherwise(o)
            else:
                expr = F.when(in_new, n).otherwise(o)
            cols.append(expr.cast(f.dataType).alias(f.name))
        self.write_version(joined.select(*cols), batch_id)
        return True

    def replace(self, state: DataFrame, batch_id: str) -> bool:
        """Store ``state`` as the new complete version unless already applied."""
        if self.has_batch(batch_id):
            return False
        self.write_version(state, batch_id)
        return True

