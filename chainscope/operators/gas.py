"""Gas price and block load over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chainscope.functions.calendar import agg_by_month, utc_date
from chainscope.functions.units import exact_sum, trunc_div


def monthly_avg_gas_price(tx: DataFrame) -> DataFrame:
    """Mean gas price per UTC month in wei, every transaction weighing the same."""
    return agg_by_month(
        tx.where(F.col("block_timestamp").isNotNull() & F.col("gas_price").isNotNull()),
        "block_timestamp",
        exact_sum("gas_price").alias("_sum"),
        F.count(F.lit(1)).alias("_n"),
    ).select("month", (F.col("_sum").cast("double") / F.col("_n")).alias("avg_gas_price"))


MONTHLY_AVG_GAS_PRICE_SQL = """
SELECT strftime(DATE '1970-01-01' + CAST(block_timestamp // 86400 AS INTEGER), '%Y-%m') AS month,
       CAST(sum(CAST(gas_price AS HUGEINT)) AS DOUBLE) / count(*) AS avg_gas_price
FROM eth_transactions
WHERE block_timestamp IS NOT NULL AND gas_price IS NOT NULL
GROUP BY 1
"""


def gas_price_quantiles_monthly(tx: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile gas price per UTC month.

    ``percentile_approx`` keeps a Greenwald-Khanna style summary per task and
    merges them, returning an actual gas price of the month whose rank error
    is at most 1/accuracy of the month's row count.
    """
    q = F.percentile_approx("gas_price", [0.5, 0.9, 0.99], accuracy)
    return (
        agg_by_month(
            tx.where(F.col("block_timestamp").isNotNull() & F.col("gas_price").isNotNull()),
            "block_timestamp",
            q.alias("q"),
        )
        .select(
            "month",
            F.col("q")[0].cast("bigint").alias("p50"),
            F.col("q")[1].cast("bigint").alias("p90"),
            F.col("q")[2].cast("bigint").alias("p99"),
        )
    )


def contract_block_load(blocks: DataFrame, contracts: DataFrame) -> DataFrame:
    """Monthly scaled difficulty and gas used over blocks that deployed contracts.

    A semi join keeps each block row once however many contracts it holds;
    duplicated block rows still each count.  Truncation is per block.
    """
    deploy_blocks = contracts.where(F.col("block_number").isNotNull()).select(
        F.col("block_number").alias("number")
    )
    counted = blocks.where(
        F.col("difficulty").isNotNull()
        & F.col("gas_used").isNotNull()
        & F.col("timestamp").isNotNull()
    ).join(deploy_blocks, "number", "left_semi")
    return agg_by_month(
        counted,
        "timestamp",
        F.sum(trunc_div("difficulty", 10**7)).cast("bigint").alias("difficulty_scaled"),
        F.sum(trunc_div("gas_used", 10**4)).cast("bigint").alias("gas_used_scaled"),
    )


CONTRACT_BLOCK_LOAD_SQL = """
SELECT strftime(DATE '1970-01-01' + CAST(timestamp // 86400 AS INTEGER), '%Y-%m') AS month,
       sum(CAST(trunc(difficulty / 10000000) AS BIGINT))::BIGINT AS difficulty_scaled,
       sum(CAST(trunc(gas_used / 10000) AS BIGINT))::BIGINT AS gas_used_scaled
FROM eth_blocks
WHERE difficulty IS NOT NULL AND gas_used IS NOT NULL AND timestamp IS NOT NULL
  AND number IN (SELECT block_number FROM eth_contracts WHERE block_number IS NOT NULL)
GROUP BY 1
"""


def gas_price_forecast(monthly_gas: DataFrame, window_months: int = 6) -> DataFrame:
    """One-step-ahead forecast of the monthly mean gas price.

    Each month's forecast is the median of the mean gas prices of the
    preceding ``window_months`` calendar months (fewer at the start of the
    history); the last row forecasts the month after the history.  Monthly
    means are driven by a few extreme prices, and in backtests on the
    ledger tables this median beat both the previous month's value and a
    log-linear trend.  Rows carry the actual value where it exists, so the
    forecast can be scored on the history.  The monthly series has one row
    per month, so an unpartitioned window over it is cheap.
    """
    idx = F.col("year") * 12 + F.col("month_num") - 1
    hist = monthly_gas.select(
        "month",
        F.split_part("month", F.lit("-"), F.lit(1)).cast("int").alias("year"),
        F.split_part("month", F.lit("-"), F.lit(2)).cast("int").alias("month_num"),
        "avg_gas_price",
    ).withColumn("t", idx)
    future = hist.agg((F.max("t") + 1).alias("t")).select(
        F.format_string(
            "%04d-%02d", (F.col("t") / 12).cast("int"), (F.col("t") % 12 + 1).cast("int")
        ).alias("month"),
        F.lit(None).cast("double").alias("avg_gas_price"),
        "t",
    )
    series = hist.select("month", "avg_gas_price", "t").unionByName(future)
    w = Window.orderBy("t").rangeBetween(-window_months, -1)
    # At most ``window_months`` values per row, so collecting them is bounded.
    prior = F.sort_array(F.collect_list("avg_gas_price").over(w))
    return series.select(
        "month",
        F.col("avg_gas_price").alias("actual_gas_price"),
        _array_median(prior).alias("forecast_gas_price"),
        F.count("avg_gas_price").over(w).alias("history_months"),
        F.col("avg_gas_price").isNull().alias("is_future"),
    ).orderBy("month")


def _array_median(sorted_values) -> F.Column:
    """Median of a sorted numeric array (mean of the two middle values when
    the count is even); null for an empty array."""
    n = F.size(sorted_values)
    half = (n / 2).cast("int")
    return (
        F.when(n == 0, F.lit(None).cast("double"))
        .when(n % 2 == 1, F.element_at(sorted_values, half + 1))
        .otherwise(
            (F.element_at(sorted_values, half) + F.element_at(sorted_values, half + 1)) / 2
        )
    )


def contract_gas_by_deployment_year(tx: DataFrame, contracts: DataFrame, blocks: DataFrame) -> DataFrame:
    """Mean gas allowed per contract call, by year of deployment and of call.

    The year of deployment is that of the contract's block, null if the block export
    lacks it.  Calls are summed per recipient and year before they meet the contracts.
    """
    mined = blocks.groupBy(F.col("number").alias("block_number")).agg(F.min("timestamp").alias("mined"))
    deployed = (
        contracts.groupBy("address")
        .agg(F.min("block_number").alias("block_number"))
        .join(mined, "block_number", "left")
        .select("address", F.year(utc_date("mined")).alias("deployed_year"))
    )
    calls = (
        tx.where(F.col("gas").isNotNull() & F.col("block_timestamp").isNotNull())
        .groupBy(F.col("to_address").alias("address"), F.year(utc_date("block_timestamp")).alias("call_year"))
        .agg(F.count(F.lit(1)).alias("calls"), exact_sum("gas").alias("gas"))
        # Below the aggregate when the contracts can be broadcast.
        .join(contracts.select("address"), "address", "left_semi")
    )
    return (
        calls.join(deployed, "address")
        .groupBy("deployed_year", "call_year")
        .agg(F.count(F.lit(1)).alias("contracts"), F.sum("calls").alias("calls"), exact_sum("gas").alias("gas"))
        .select(
            "deployed_year",
            "call_year",
            "contracts",
            "calls",
            (F.col("gas").cast("double") / F.col("calls")).alias("avg_gas"),
        )
    )


CONTRACT_GAS_BY_DEPLOYMENT_YEAR_SQL = """
WITH b AS (SELECT number, min(timestamp) AS ts FROM eth_blocks GROUP BY number),
c AS (SELECT address, min(block_number) AS n FROM eth_contracts GROUP BY address),
d AS (SELECT c.address, year(DATE '1970-01-01' + CAST(b.ts // 86400 AS INTEGER)) AS y FROM c LEFT JOIN b ON b.number = c.n)
SELECT CAST(d.y AS INTEGER) AS deployed_year,
       CAST(year(DATE '1970-01-01' + CAST(t.block_timestamp // 86400 AS INTEGER)) AS INTEGER) AS call_year,
       count(DISTINCT d.address) AS contracts, count(*) AS calls,
       CAST(sum(CAST(t.gas AS HUGEINT)) AS DOUBLE) / count(*) AS avg_gas
FROM eth_transactions t JOIN d ON d.address = t.to_address
WHERE t.gas IS NOT NULL AND t.block_timestamp IS NOT NULL
GROUP BY 1, 2
"""
