"""Jobs that write their results: run manifests, ingests, stored tables.

Every folder they create is new and uniquely named under the shared folder
named by ``spark.checkpoint.dir`` (see :mod:`chainscope.session`), unless
the caller passes a target.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chainscope import schemas
from chainscope.functions.calendar import utc_month
from chainscope.operators import activity, rankings, reports
from chainscope.operators import registry as reg
from chainscope.operators.activity import TX_COLUMNS
from chainscope.plans import jobs
from chainscope.plans.analyses import all_analyses, stored_ledger
from chainscope.plans.store import VersionedTable
from chainscope.session import new_work_dir
from chainscope.sources import export_text
from chainscope.sources import registry as reg_src
from chainscope.sources import sinks, tables
from chainscope.sources.results import read_csv_results

def run_all_analyses(spark: SparkSession, folder: str, out_root: str) -> DataFrame:
    """Run every ledger analysis, write each in its report format to
    ``out_root/<name>``, and report the rows written per analysis.

    Rows are counted while they are written.
    """
    results, held = all_analyses(stored_ledger(spark, folder))
    written = []
    for name, result in results.items():
        seen = Observation()
        counted = result.observe(seen, F.count(F.lit(1)).alias("rows"))
        sinks.write_report(name, counted, f"{out_root.rstrip('/')}/{name}")
        written.append((name, seen.get["rows"]))
    for frame in held:
        frame.unpersist()
    return spark.createDataFrame(written, "analysis string, rows bigint")


def analysis_run_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Run all eleven ledger analyses into a new result folder; rows written each."""
    return run_all_analyses(spark, folder, new_work_dir(spark, "analysis_run"))


INGEST_SCHEMA = T.StructType(
    list(schemas.TRANSACTIONS.fields) + [T.StructField("month", T.StringType())]
)


def ingest_by_month(tx: DataFrame, target: str, max_records_per_file: int = 5_000_000) -> DataFrame:
    """Store transactions as a table partitioned by UTC month; return it as stored.

    Each run writes a complete new version of the table under ``target``
    (partitioned by version, then month) and readers take the latest, so a
    rerun leaves the same table rather than a doubled one, and no earlier
    file is deleted.  Rows are written straight from the scan tasks: each
    task sorts its own rows by month and writes one file per month it holds,
    so no month is ever gathered into a single task (a month is terabytes at
    full scale).  ``maxRecordsPerFile`` bounds file size.  Rows without a
    timestamp land in the null month partition.
    """
    store = ingest_store(tx.sparkSession, target)
    staged = tx.select(*TX_COLUMNS, utc_month("block_timestamp").alias("month"))
    store.write_version(
        staged, f"run-{uuid.uuid4().hex}", maxRecordsPerFile=str(max_records_per_file)
    )
    return store.current()


def ingest_store(spark: SparkSession, target: str) -> VersionedTable:
    return VersionedTable(spark, target, INGEST_SCHEMA, [], partition_by=["month"])


def ingest_transactions_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Load transactions into a new month-partitioned table and return it as stored."""
    return ingest_by_month(tables.transactions(spark, folder), new_work_dir(spark, "ingest_by_month"))


MONTHLY_COUNTS = T.StructType(
    [T.StructField("month", T.StringType()), T.StructField("tx_count", T.LongType())]
)


def monthly_count_store(spark: SparkSession, path: str) -> VersionedTable:
    return VersionedTable(spark, path, MONTHLY_COUNTS, ["month"])


def apply_monthly_batch(store: VersionedTable, batch: DataFrame, batch_id: str) -> bool:
    """Add one batch's monthly counts to the stored counts (once per batch id)."""
    counts = activity.monthly_tx_count(batch)
    return store.upsert(
        counts, batch_id, merge={"tx_count": F.col("old.tx_count") + F.col("new.tx_count")}
    )


def incremental_monthly_counts(
    spark: SparkSession, store_path: str, batches: list[tuple[str, DataFrame]]
) -> DataFrame:
    """Apply batches in order to a stored monthly count table; return it."""
    store = monthly_count_store(spark, store_path)
    for batch_id, batch in batches:
        apply_monthly_batch(store, batch, batch_id)
    return store.current()


def csv_result_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Write scam_monthly as headerless CSV, then read it back with its schema."""
    result = jobs.scam_monthly(spark, folder)
    path = new_work_dir(spark, "scam_monthly_csv")
    sinks.write_csv(result, path)
    return read_csv_results(spark, path, result.schema)


def keyed_result_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly counts as keyed lines, also written as text files to a new folder."""
    lines = reports.keyed_result_lines(jobs.monthly_tx_count(spark, folder))
    path = new_work_dir(spark, "keyed_result_lines")
    sinks.write_lines(lines, "line", path)
    # A month is the seven characters after the opening quote.
    return spark.read.text(path).select(F.substring("value", 2, 7).alias("month"), F.col("value").alias("line"))


def ranking_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The contract and miner rankings as text lines, each written as a text file."""
    tx = tables.transactions(spark, folder)
    lines = reports.ranking_lines(
        rankings.ranked_contracts_ether(tx, tables.contracts(spark, folder)),
        rankings.top_miners(tables.blocks(spark, folder)),
    )
    out = new_work_dir(spark, "ranking_lines")
    lines = _write_and_reread(lines, f"{out}/rows")
    for ranking in ("contracts", "miners"):
        sinks.write_lines(
            lines.where(F.col("ranking") == ranking).orderBy("rank").coalesce(1),
            "line",
            f"{out}/{ranking}",
        )
    return lines


REGISTRY_CURRENT = T.StructType(
    [f for f in schemas.SCAM_REGISTRY.fields]
    + [
        T.StructField("first_seen", T.TimestampType()),
        T.StructField("last_seen", T.TimestampType()),
    ]
)


def merge_registry_downloads(
    spark: SparkSession, snapshots: DataFrame, store_path: str
) -> DataFrame:
    """Upsert usable registry downloads, as if oldest first, into a stored table.

    All downloads are merged in one pass; merging some of them again changes
    nothing.
    """
    store = VersionedTable(spark, store_path, REGISTRY_CURRENT, ["scam_id"])
    entries = reg_src.read_registry_snapshots(snapshots)
    store.write_version(reg.registry_current_merge(entries, store.current()), uuid.uuid4().hex)
    return store.current()


def registry_current_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the usable registry downloads, oldest first, into a new stored
    table with one current row per scam entry."""
    return merge_registry_downloads(
        spark, tables.registry_snapshots(spark, folder), new_work_dir(spark, "registry_current")
    )


HISTORY = T.StructType(
    [
        T.StructField("scam_id", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("valid_from", T.TimestampType()),
        T.StructField("valid_to", T.TimestampType()),
    ]
)


def registry_status_history(spark: SparkSession, folder: str) -> DataFrame:
    """Status stretches per entry, stored as a history table (open stretches
    have a null valid_to)."""
    entries = reg_src.read_registry_snapshots(tables.registry_snapshots(spark, folder))
    history = reg.registry_status_history(entries)
    store = VersionedTable(
        spark, new_work_dir(spark, "registry_history"), HISTORY, ["scam_id", "valid_from"]
    )
    store.replace(history, "full")
    return store.current()


def _write_and_reread(df: DataFrame, path: str, partition_by: tuple = ()) -> DataFrame:
    """Write ``df`` as Parquet to a new folder and return the stored table.

    Zstandard halves hexadecimal addresses, which the default codec leaves as they are.
    """
    writer = df.write.option("compression", "zstd")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def dedupe_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Write the deduplicated transaction table to a new folder and return it."""
    deduped = jobs.dedupe_transactions(spark, folder)
    return _write_and_reread(deduped, new_work_dir(spark, "deduped"))


def split_export_lines(lines: DataFrame, path: str) -> DataFrame:
    """Split raw export lines, in one pass, into failing lines (with reason
    and column) and passing lines (headers included) for the readers.

    Both outcomes go to one Parquet folder at ``path`` partitioned by
    ``outcome`` (``quarantine`` or ``passing``), so each line is classified
    once and written once.  Returns the stored quarantine table.
    """
    classified = export_text.classify_lines(lines)
    failing = F.col("line_class").isin(*export_text.FAILURES)
    (
        classified.select(
            "file",
            "line_no",
            "kind",
            F.when(failing, F.col("line_class")).alias("reason"),
            "column",
            "line",
            F.when(failing, F.lit("quarantine")).otherwise(F.lit("passing")).alias("outcome"),
        )
        .write.partitionBy("outcome")
        .parquet(path)
    )
    stored = lines.sparkSession.read.parquet(path)
    return stored.where(F.col("outcome") == "quarantine").select(
        "file", "line_no", "kind", "reason", "column", "line"
    )


def export_line_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Write the raw export lines to a new folder split into quarantine and
    passing lines; return the quarantine table as stored."""
    lines = tables.export_lines(spark, folder)
    return split_export_lines(lines, new_work_dir(spark, "export_lines"))


def registry_snapshot_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Write the unusable registry downloads to a quarantine table; return it."""
    bad = reg_src.registry_snapshot_quarantine(tables.registry_snapshots(spark, folder))
    return _write_and_reread(bad, new_work_dir(spark, "registry_quarantine"))


def read_mixed_export(spark: SparkSession, folder: str) -> DataFrame:
    """Route every raw export line to a table by its field count, writing one
    table per kind (a folder partition per kind); return the routing."""
    routed = export_text.read_mixed_export(tables.export_lines(spark, folder))
    stored = _write_and_reread(routed, new_work_dir(spark, "mixed_export"), partition_by=("kind",))
    return stored.select("file", "line_no", "kind")
