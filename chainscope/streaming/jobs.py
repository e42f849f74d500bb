"""Streaming ingest, monthly counts, scam alerts, hourly gas price and
running top recipients.

By default no job sets a watermark: late rows must still count in their
month or hour, and the state kept per key is one small aggregate (months,
hours, or recipients), so state grows with the key space, not with the row
count.  The hourly job can bound its state with an opt-in watermark.
Every job writes through an exactly-once sink and resumes from its
checkpoint; ``trigger`` turns a scheduled run into a long-running query.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chainscope import schemas
from chainscope.functions.calendar import utc_month
from chainscope.functions.units import WIDE
from chainscope.operators.activity import TX_COLUMNS
from chainscope.operators.common import nonzero_value
from chainscope.operators.scams import entry_addresses
from chainscope.plans.store import VersionedTable


def transaction_stream(
    spark: SparkSession,
    source: str,
    max_files_per_trigger: int | None = None,
    max_bytes_per_trigger: int | None = None,
) -> DataFrame:
    """Parquet files arriving in ``source`` as a stream of transaction rows.

    A batch takes all files that have arrived, or as many as one of the limits allows.  A
    limit in bytes suits long backlogs: each batch has fixed costs,
    which a backlog of many small files would pay for each file.
    """
    reader = spark.readStream.schema(schemas.TRANSACTIONS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
    return reader.parquet(source)


def _run(writer, trigger: dict | None = None):
    """Start the query.

    With no ``trigger`` the query processes everything available and stops
    (``availableNow``), which suits scheduled runs; a later run resumes from
    the checkpoint.  With a trigger such as ``{"processingTime": "1 minute"}``
    the query keeps running and is returned to the caller to manage.
    """
    if trigger is not None:
        return writer.trigger(**trigger).start()
    q = writer.trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
    return None


def ingest_stream(stream: DataFrame, target: str, checkpoint: str, trigger: dict | None = None):
    """Append every streamed row to a Parquet table exactly once.

    The file sink records committed files in ``target/_spark_metadata``, and
    readers of ``target`` see only committed files, so a restart from the
    checkpoint neither loses nor duplicates rows.
    """
    return _run(
        stream.select(*TX_COLUMNS)
        .writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .option("path", target)
        .outputMode("append"),
        trigger,
    )


def read_ingested(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.schema(schemas.TRANSACTIONS).parquet(target)


MONTHLY = T.StructType(
    [T.StructField("month", T.StringType()), T.StructField("tx_count", T.LongType())]
)


def monthly_count_stream(
    stream: DataFrame,
    store_path: str,
    checkpoint: str,
    trigger: dict | None = None,
):
    """Maintain stored monthly counts from a stream.

    The streaming aggregation keeps one running count per month in the state
    store; each micro-batch's updated months replace their stored rows
    (keyed by batch id, so a replayed batch is skipped).
    """
    counts = (
        stream.where(F.col("block_timestamp").isNotNull())
        .groupBy(utc_month("block_timestamp").alias("month"))
        .agg(F.count(F.lit(1)).alias("tx_count"))
    )

    def sink(batch: DataFrame, epoch: int) -> None:
        store = VersionedTable(batch.sparkSession, store_path, MONTHLY, ["month"])
        store.upsert(batch, f"epoch-{epoch}")

    return _run(
        counts.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(sink),
        trigger,
    )


def read_monthly_store(spark: SparkSession, store_path: str) -> DataFrame:
    return VersionedTable(spark, store_path, MONTHLY, ["month"]).current()


ALERT_COLUMNS = [
    "block_number",
    "from_address",
    "to_address",
    "value",
    "block_timestamp",
    "scam_id",
    "category",
]


def scam_alert_stream(
    stream: DataFrame,
    registry: DataFrame,
    target: str,
    checkpoint: str,
    trigger: dict | None = None,
):
    """Append one alert per (incoming paying row, registry entry listing its recipient).

    A stream-static join: the registry's distinct (entry, address) pairs are
    the static side, matched exactly on the recipient.
    """
    entries = entry_addresses(registry).select(
        F.col("address").alias("to_address"), "scam_id", "category"
    )
    alerts = nonzero_value(stream).join(entries, "to_address").select(*ALERT_COLUMNS)
    return _run(
        alerts.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .option("path", target)
        .outputMode("append"),
        trigger,
    )


ALERTS = T.StructType(
    [
        T.StructField("block_number", T.LongType()),
        T.StructField("from_address", T.StringType()),
        T.StructField("to_address", T.StringType()),
        T.StructField("value", T.DecimalType(38, 0)),
        T.StructField("block_timestamp", T.LongType()),
        T.StructField("scam_id", T.StringType()),
        T.StructField("category", T.StringType()),
    ]
)


def read_alerts(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.schema(ALERTS).parquet(target)


HOURLY = T.StructType(
    [
        T.StructField("window_start", T.TimestampType()),
        T.StructField("tx_count", T.LongType()),
        T.StructField("gas_price_sum", T.DecimalType(38, 0)),
    ]
)


def hourly_gas_price_stream(
    stream: DataFrame,
    store_path: str,
    checkpoint: str,
    trigger: dict | None = None,
):
    """Running hourly count and exact gas-price sum, by block time.

    Tumbling one-hour event-time windows over the block time (hour windows
    are aligned to the epoch, so they are UTC hours in any session zone).
    No watermark is set, so a late row still updates its hour and the state
    keeps every hour.  The updated hours of each micro-batch replace their
    stored rows.
    """
    timed = stream.where(
        F.col("gas_price").isNotNull() & F.col("block_timestamp").isNotNull()
    ).withColumn("event_time", F.timestamp_seconds("block_timestamp"))
    hourly = (
        timed.groupBy(F.window("event_time", "1 hour").alias("w"))
        .agg(
            F.count(F.lit(1)).alias("tx_count"),
            F.sum(F.col("gas_price").cast(WIDE)).cast(WIDE).alias("gas_price_sum"),
        )
        .select(F.col("w.start").alias("window_start"), "tx_count", "gas_price_sum")
    )

    def sink(batch: DataFrame, epoch: int) -> None:
        VersionedTable(batch.sparkSession, store_path, HOURLY, ["window_start"]).upsert(
            batch, f"epoch-{epoch}"
        )

    return _run(
        hourly.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(sink),
        trigger,
    )


def read_hourly(spark: SparkSession, store_path: str) -> DataFrame:
    cur = VersionedTable(spark, store_path, HOURLY, ["window_start"]).current()
    return cur.select(
        "window_start",
        "tx_count",
        (F.col("gas_price_sum").cast("double") / F.col("tx_count")).alias("avg_gas_price"),
    )


RECIPIENT_COUNTS = T.StructType(
    [T.StructField("to_address", T.StringType()), T.StructField("tx_count", T.LongType())]
)


def recipient_count_stream(
    stream: DataFrame,
    log_path: str,
    checkpoint: str,
    trigger: dict | None = None,
):
    """Running row count per recipient; each batch appends its updated counts.

    Only recipients touched in a batch are written (update mode), tagged with
    the batch id, so the log grows with activity rather than being rewritten
    per batch.  Counts only grow, so a recipient's current count is its
    largest logged count, and a batch that is logged twice changes nothing.
    """
    counts = stream.groupBy("to_address").agg(F.count(F.lit(1)).alias("tx_count"))

    def sink(batch: DataFrame, epoch: int) -> None:
        (
            batch.select("to_address", "tx_count")
            .withColumn("version", F.lit(epoch).cast("bigint"))
            .withColumn("batch", F.lit(f"epoch-{epoch}"))
            .write.mode("append")
            .partitionBy("version", "batch")
            .parquet(log_path)
        )

    return _run(
        counts.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(sink),
        trigger,
    )


def read_top_recipients(spark: SparkSession, log_path: str, k: int = 10) -> DataFrame:
    schema = T.StructType(
        list(RECIPIENT_COUNTS.fields)
        + [T.StructField("version", T.LongType()), T.StructField("batch", T.StringType())]
    )
    log = spark.read.schema(schema).parquet(log_path)
    current = log.groupBy("to_address").agg(F.max("tx_count").alias("tx_count"))
    return current.orderBy(F.col("tx_count").desc(), F.col("to_address")).limit(k)
