"""Block-level measures: utilisation and intervals between blocks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chainscope.functions.calendar import agg_by_month


def distinct_blocks(blocks: DataFrame) -> DataFrame:
    """One row per block number (rows sharing a number are copies)."""
    return blocks.dropDuplicates(["number"])


def _at_least(ratio: float):
    """gas_used >= ratio * gas_limit, compared exactly in integers (percent)."""
    pct = round(ratio * 100)
    used = F.col("gas_used").cast("decimal(38,0)") * F.lit(100)
    limit = F.col("gas_limit").cast("decimal(38,0)") * F.lit(pct)
    return used >= limit


def block_utilization_monthly(blocks: DataFrame, full_ratio: float = 0.95) -> DataFrame:
    """Mean gas used / gas limit and near-full block count per UTC month."""
    b = distinct_blocks(blocks).where(
        F.col("gas_used").isNotNull()
        & F.col("timestamp").isNotNull()
        & (F.col("gas_limit") > 0)
    )
    return agg_by_month(
        b,
        "timestamp",
        F.count(F.lit(1)).alias("blocks"),
        F.avg(F.col("gas_used") / F.col("gas_limit")).alias("avg_utilization"),
        F.count(F.when(_at_least(full_ratio), 1)).alias("full_blocks"),
    )


BLOCK_UTILIZATION_MONTHLY_SQL = """
WITH b AS (SELECT DISTINCT ON (number) * FROM eth_blocks)
SELECT strftime(DATE '1970-01-01' + CAST(timestamp // 86400 AS INTEGER), '%Y-%m') AS month,
       count(*) AS blocks, avg(gas_used / gas_limit) AS avg_utilization,
       count(*) FILTER (WHERE gas_used >= 0.95 * gas_limit) AS full_blocks
FROM b WHERE gas_used IS NOT NULL AND timestamp IS NOT NULL AND gas_limit > 0
GROUP BY 1
"""


def block_intervals(blocks: DataFrame, bucket_width: int = 1 << 16) -> DataFrame:
    """Seconds from each block's predecessor (next smaller number present).

    A predecessor lookup over one global ordering would pull every block
    into a single task.  Instead numbers are cut into fixed-width ranges:
    ``lag`` runs inside each range in parallel, and the first block of a
    range takes the last block of the nearest earlier non-empty range from a
    per-range summary (one row per range, so its own window is small).
    """
    b = distinct_blocks(blocks).select(
        "number", "timestamp", F.floor(F.col("number") / F.lit(bucket_width)).alias("bucket")
    ).where(F.col("number").isNotNull())
    in_bucket = Window.partitionBy("bucket").orderBy("number")
    local = b.select(
        "number",
        "timestamp",
        "bucket",
        F.lag("number").over(in_bucket).alias("prev_number"),
        F.lag("timestamp").over(in_bucket).alias("prev_ts"),
    )
    last_of_bucket = b.groupBy("bucket").agg(
        F.max_by("timestamp", "number").alias("last_ts"),
        F.max("number").alias("last_number"),
    )
    prior = Window.orderBy("bucket")
    carry = last_of_bucket.select(
        "bucket",
        F.lag("last_number").over(prior).alias("carry_number"),
        F.lag("last_ts").over(prior).alias("carry_ts"),
    )
    joined = local.join(carry, "bucket", "left")
    prev_number = F.coalesce("prev_number", "carry_number")
    prev_ts = F.when(F.col("prev_number").isNotNull(), F.col("prev_ts")).otherwise(
        F.col("carry_ts")
    )
    return joined.select(
        "number",
        "timestamp",
        prev_number.alias("prev_number"),
        prev_ts.alias("prev_timestamp"),
    )


def block_interval_monthly(blocks: DataFrame) -> DataFrame:
    """Count, mean and max of block intervals per UTC month of the later block."""
    iv = block_intervals(blocks).where(
        F.col("prev_number").isNotNull()
        & F.col("timestamp").isNotNull()
        & F.col("prev_timestamp").isNotNull()
    )
    return agg_by_month(
        iv,
        "timestamp",
        F.count(F.lit(1)).alias("intervals"),
        F.avg(F.col("timestamp") - F.col("prev_timestamp")).alias("avg_interval"),
        F.max(F.col("timestamp") - F.col("prev_timestamp")).alias("max_interval"),
    )


BLOCK_INTERVAL_MONTHLY_SQL = """
WITH b AS (SELECT DISTINCT ON (number) number, timestamp FROM eth_blocks WHERE number IS NOT NULL),
l AS (SELECT number, timestamp, lag(timestamp) OVER (ORDER BY number) AS prev_ts,
             lag(number) OVER (ORDER BY number) AS prev_number FROM b)
SELECT strftime(DATE '1970-01-01' + CAST(timestamp // 86400 AS INTEGER), '%Y-%m') AS month,
       count(*) AS intervals, avg(timestamp - prev_ts) AS avg_interval,
       max(timestamp - prev_ts) AS max_interval
FROM l WHERE prev_number IS NOT NULL AND timestamp IS NOT NULL AND prev_ts IS NOT NULL
GROUP BY 1
"""


def monthly_gas_used(blocks: DataFrame) -> DataFrame:
    """Block-side gas per UTC month: blocks, total and mean gas used, total gas limit."""
    b = distinct_blocks(blocks).where(
        F.col("gas_used").isNotNull() & F.col("timestamp").isNotNull()
    )
    return agg_by_month(
        b,
        "timestamp",
        F.count(F.lit(1)).alias("blocks"),
        F.sum(F.col("gas_used").cast("decimal(38,0)")).cast("decimal(38,0)").alias("gas_used"),
        F.avg("gas_used").alias("avg_gas_used"),
        F.sum(F.col("gas_limit").cast("decimal(38,0)")).cast("decimal(38,0)").alias("gas_limit"),
    )


MONTHLY_GAS_USED_SQL = """
WITH b AS (SELECT DISTINCT ON (number) * FROM eth_blocks)
SELECT strftime(DATE '1970-01-01' + CAST(timestamp // 86400 AS INTEGER), '%Y-%m') AS month,
       count(*) AS blocks, sum(CAST(gas_used AS HUGEINT))::DECIMAL(38,0) AS gas_used,
       avg(gas_used) AS avg_gas_used, sum(CAST(gas_limit AS HUGEINT))::DECIMAL(38,0) AS gas_limit
FROM b WHERE gas_used IS NOT NULL AND timestamp IS NOT NULL
GROUP BY 1
"""


def miner_monthly_size(blocks: DataFrame) -> DataFrame:
    """Each miner's block count and summed block size per UTC month.

    The time series behind the top-miners ranking; block copies count once.
    """
    b = distinct_blocks(blocks).where(
        F.col("miner").isNotNull() & F.col("size").isNotNull() & F.col("timestamp").isNotNull()
    )
    return agg_by_month(
        b,
        "timestamp",
        F.count(F.lit(1)).alias("blocks"),
        F.sum(F.col("size").cast("decimal(38,0)")).cast("bigint").alias("total_size"),
        keys=("miner",),
    )


MINER_MONTHLY_SIZE_SQL = """
WITH b AS (SELECT DISTINCT ON (number) * FROM eth_blocks)
SELECT strftime(DATE '1970-01-01' + CAST(timestamp // 86400 AS INTEGER), '%Y-%m') AS month,
       miner, count(*) AS blocks, sum(size)::BIGINT AS total_size
FROM b WHERE miner IS NOT NULL AND size IS NOT NULL AND timestamp IS NOT NULL
GROUP BY 1, 2
"""
