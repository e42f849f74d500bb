"""Versioned stored tables: keyed upserts, replays skipped, latest version read."""

from __future__ import annotations

from pyspark.sql import functions as F
from pyspark.sql import types as T

from chainscope.plans.store import VersionedTable

SCHEMA = T.StructType([T.StructField("k", T.StringType()), T.StructField("n", T.LongType())])


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_empty_store_reads_empty(spark, tmp_path):
    store = VersionedTable(spark, str(tmp_path / "s"), SCHEMA, ["k"])
    assert store.latest_version() == 0
    assert store.current().count() == 0
    assert not store.has_batch("b1")


def test_upsert_adds_by_key_and_skips_replays(spark, tmp_path):
    store = VersionedTable(spark, str(tmp_path / "s"), SCHEMA, ["k"])
    add = {"n": F.col("old.n") + F.col("new.n")}
    first = spark.createDataFrame([("a", 1), ("b", 2)], SCHEMA)
    second = spark.createDataFrame([("b", 10), ("c", 5)], SCHEMA)
    assert store.upsert(first, "b1", merge=add)
    assert store.upsert(second, "b2", merge=add)
    assert not store.upsert(second, "b2", merge=add)  # replay after a stop
    assert rows(store.current()) == [("a", 1), ("b", 12), ("c", 5)]
    assert store.latest_version() == 2


def test_upsert_without_merge_replaces_values(spark, tmp_path):
    store = VersionedTable(spark, str(tmp_path / "s"), SCHEMA, ["k"])
    store.upsert(spark.createDataFrame([("a", 1), ("b", 2)], SCHEMA), "e0")
    store.upsert(spark.createDataFrame([("a", 7)], SCHEMA), "e1")
    assert rows(store.current()) == [("a", 7), ("b", 2)]


def test_replace_keeps_history_but_reads_latest(spark, tmp_path):
    path = str(tmp_path / "s")
    store = VersionedTable(spark, path, SCHEMA, ["k"])
    store.replace(spark.createDataFrame([("a", 1)], SCHEMA), "r1")
    store.replace(spark.createDataFrame([("z", 9)], SCHEMA), "r2")
    assert rows(store.current()) == [("z", 9)]
    assert [v.batch for v in store.versions()] == ["r1", "r2"]


def test_half_written_version_is_ignored_and_replayed(spark, tmp_path):
    store = VersionedTable(spark, str(tmp_path / "s"), SCHEMA, ["k"])
    store.replace(spark.createDataFrame([("a", 1)], SCHEMA), "batch 1~/é")
    # What a stopped commit leaves: data without a marker.
    spark.createDataFrame([("b", 5)], SCHEMA).write.parquet(str(tmp_path / "s/data/stopped"))
    assert store.has_batch("batch 1~/é") and not store.has_batch("b2")
    assert store.upsert(spark.createDataFrame([("b", 5), ("c", 6)], SCHEMA), "b2")
    assert rows(store.current()) == [("a", 1), ("b", 5), ("c", 6)]
