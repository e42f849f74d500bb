"""Typed scans of the ledger tables stored as Parquet.

Each reader applies the declared schema, so a file written with a narrower
type is widened on read and the plan never depends on inference.  Column
pruning and filter pushdown happen in the Parquet scan as long as callers
express their projections and filters declaratively.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chainscope import schemas


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``{folder}/{name}.parquet`` with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(folder, name))


def transactions(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "eth_transactions")


def blocks(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "eth_blocks")


def contracts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "eth_contracts")


def scam_registry(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "scam_registry")


def registry_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "registry_snapshots")


def registry_downloads(spark: SparkSession, folder: str) -> DataFrame:
    """Every download of the scam registry, from the archive and after it."""
    return read_table(spark, folder, "registry_archive").union(registry_snapshots(spark, folder))


def export_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "export_lines")
