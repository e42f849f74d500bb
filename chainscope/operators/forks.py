"""Activity around a network fork.

Fork windows are expressed as half-open epoch ranges on block_timestamp,
plain comparisons that Spark pushes into the Parquet scan (a filter on
``month(ts) = 10`` would not be pushed).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainscope.functions.calendar import month_range, utc_day_of_month
from chainscope.functions.units import WEI_PER_ETHER, exact_sum

FORK_YEAR = 2017
FORK_MONTH = 10
# 2017-10-16 00:00:00 UTC, the fork instant compared in fork_before_after.
FORK_TS = 1508112000
FORK_WINDOW_SECONDS = 14 * 86400


def _in_month(tx: DataFrame, year: int, month: int) -> DataFrame:
    start, end = month_range(year, month)
    return tx.where(
        (F.col("block_timestamp") >= F.lit(start)) & (F.col("block_timestamp") < F.lit(end))
    )


def fork_daily_activity(tx: DataFrame, year: int = FORK_YEAR, month: int = FORK_MONTH) -> DataFrame:
    """Count and exact gas-price total per UTC day of one month."""
    rows = _in_month(tx, year, month).where(F.col("gas_price").isNotNull())
    return rows.groupBy(utc_day_of_month("block_timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("tx_count"),
        exact_sum("gas_price").alias("total_gas_price"),
    )


FORK_DAILY_ACTIVITY_SQL = """
SELECT CAST(dayofmonth(DATE '1970-01-01' + CAST(block_timestamp // 86400 AS INTEGER)) AS INTEGER) AS day,
       count(*) AS tx_count, sum(CAST(gas_price AS HUGEINT))::DECIMAL(38,0) AS total_gas_price
FROM eth_transactions
WHERE block_timestamp >= 1506816000 AND block_timestamp < 1509494400 AND gas_price IS NOT NULL
GROUP BY 1
"""


def fork_top_recipients(
    tx: DataFrame, year: int = FORK_YEAR, month: int = FORK_MONTH, k: int = 3
) -> DataFrame:
    """The k recipients with the largest summed gas price in one month."""
    sums = (
        _in_month(tx, year, month)
        .where(F.col("gas_price").isNotNull())
        .groupBy("to_address")
        .agg(exact_sum("gas_price").alias("total_gas_price"))
    )
    return sums.orderBy(F.col("total_gas_price").desc(), F.col("to_address")).limit(k)


FORK_TOP_RECIPIENTS_SQL = """
SELECT to_address, sum(CAST(gas_price AS HUGEINT))::DECIMAL(38,0) AS total_gas_price
FROM eth_transactions
WHERE block_timestamp >= 1506816000 AND block_timestamp < 1509494400 AND gas_price IS NOT NULL
GROUP BY to_address ORDER BY total_gas_price DESC, to_address LIMIT 3
"""


def fork_before_after(
    tx: DataFrame, fork_ts: int = FORK_TS, window_seconds: int = FORK_WINDOW_SECONDS
) -> DataFrame:
    """Activity, mean gas price and mean value in equal windows around a fork.

    One scan restricted to ``[fork - window, fork + window)`` feeds both
    periods; the period label is derived per row.  Two rows always come out,
    even when a period is empty.
    """
    lo, hi = fork_ts - window_seconds, fork_ts + window_seconds
    ts = F.col("block_timestamp")
    rows = tx.where((ts >= F.lit(lo)) & (ts < F.lit(hi)))
    period = F.when(F.col("block_timestamp") < F.lit(fork_ts), F.lit("before")).otherwise(
        F.lit("after")
    )
    agg = rows.groupBy(period.alias("period")).agg(
        F.count(F.lit(1)).alias("tx_count"),
        exact_sum("gas_price").alias("gp_sum"),
        F.count("gas_price").alias("gp_n"),
        exact_sum("value").alias("v_sum"),
        F.count("value").alias("v_n"),
    )
    spark = tx.sparkSession
    periods = spark.createDataFrame([("before",), ("after",)], "period string")
    return periods.join(agg, "period", "left").select(
        "period",
        F.coalesce("tx_count", F.lit(0)).cast("bigint").alias("tx_count"),
        F.try_divide(F.col("gp_sum").cast("double"), F.col("gp_n").cast("double")).alias(
            "avg_gas_price"
        ),
        F.try_divide(
            F.col("v_sum").cast("double"), F.col("v_n").cast("double") * F.lit(float(WEI_PER_ETHER))
        ).alias("avg_value_ether"),
    )


FORK_BEFORE_AFTER_SQL = """
WITH p(period, lo, hi) AS (VALUES ('before', 1506902400, 1508112000), ('after', 1508112000, 1509321600))
SELECT p.period, count(t.block_timestamp) AS tx_count,
       CAST(sum(CAST(t.gas_price AS HUGEINT)) AS DOUBLE) / count(t.gas_price) AS avg_gas_price,
       CAST(sum(CAST(t.value AS HUGEINT)) AS DOUBLE) / (count(t.value) * 1e18) AS avg_value_ether
FROM p LEFT JOIN eth_transactions t ON t.block_timestamp >= p.lo AND t.block_timestamp < p.hi
GROUP BY p.period
"""


def fork_block_before_after(
    blocks: DataFrame, fork_ts: int = FORK_TS, window_seconds: int = FORK_WINDOW_SECONDS
) -> DataFrame:
    """Block-side view of a fork: blocks, mean gas used, utilisation and
    difficulty in equal windows before and after the fork instant.

    Blocks count once per number; the window is an epoch range on the block
    timestamp, pushed into the scan.  Always two rows.
    """
    lo, hi = fork_ts - window_seconds, fork_ts + window_seconds
    rows = blocks.where(
        (F.col("timestamp") >= F.lit(lo)) & (F.col("timestamp") < F.lit(hi))
    ).dropDuplicates(["number"])
    period = F.when(F.col("timestamp") < F.lit(fork_ts), F.lit("before")).otherwise(F.lit("after"))
    agg = rows.groupBy(period.alias("period")).agg(
        F.count(F.lit(1)).alias("blocks"),
        F.avg("gas_used").alias("avg_gas_used"),
        F.avg(F.when(F.col("gas_limit") > 0, F.col("gas_used") / F.col("gas_limit"))).alias(
            "avg_utilization"
        ),
        F.avg("difficulty").alias("avg_difficulty"),
    )
    periods = blocks.sparkSession.createDataFrame([("before",), ("after",)], "period string")
    return periods.join(agg, "period", "left").select(
        "period",
        F.coalesce("blocks", F.lit(0)).cast("bigint").alias("blocks"),
        "avg_gas_used",
        "avg_utilization",
        "avg_difficulty",
    )


FORK_BLOCK_BEFORE_AFTER_SQL = """
WITH b AS (SELECT DISTINCT ON (number) * FROM eth_blocks
           WHERE timestamp >= 1506902400 AND timestamp < 1509321600),
p(period, lo, hi) AS (VALUES ('before', 1506902400, 1508112000), ('after', 1508112000, 1509321600))
SELECT p.period, count(b.number) AS blocks, avg(b.gas_used) AS avg_gas_used,
       avg(CASE WHEN b.gas_limit > 0 THEN b.gas_used / b.gas_limit END) AS avg_utilization,
       avg(b.difficulty) AS avg_difficulty
FROM p LEFT JOIN b ON b.timestamp >= p.lo AND b.timestamp < p.hi
GROUP BY p.period
"""
