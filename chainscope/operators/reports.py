"""Report tables behind the charts, chained onto the monthly analyses.

These operate on results with one row per month (or day), so they are tiny;
ordering them is cheap and the order is part of their meaning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chainscope.functions.calendar import label_month_num, label_year, slash_label
from chainscope.functions.units import GWEI
from chainscope.operators.activity import MONTHLY_AVG_VALUE_SQL
from chainscope.operators.forks import FORK_DAILY_ACTIVITY_SQL
from chainscope.operators.gas import CONTRACT_BLOCK_LOAD_SQL, MONTHLY_AVG_GAS_PRICE_SQL
from chainscope.operators.scams import SCAM_MONTHLY_SQL


def tx_count_series(monthly_counts: DataFrame) -> DataFrame:
    """Monthly counts in calendar order with an ``MM/yyyy`` label."""
    return monthly_counts.select(
        label_year("month").alias("year"),
        label_month_num("month").alias("month_num"),
        slash_label("month").alias("label"),
        "tx_count",
    ).orderBy("year", "month_num")


TX_COUNT_SERIES_SQL = """
WITH m AS (
  SELECT strftime(DATE '1970-01-01' + CAST(block_timestamp // 86400 AS INTEGER), '%Y-%m') AS month,
         count(*) AS tx_count
  FROM eth_transactions WHERE block_timestamp IS NOT NULL GROUP BY 1
)
SELECT CAST(substr(month, 1, 4) AS INTEGER) AS year, CAST(substr(month, 6, 2) AS INTEGER) AS month_num,
       substr(month, 6, 2) || '/' || substr(month, 1, 4) AS label, tx_count
FROM m ORDER BY 1, 2
"""


def avg_value_series(monthly_avg: DataFrame) -> DataFrame:
    """Monthly mean value in ether, in calendar order."""
    return monthly_avg.select(
        label_year("month").alias("year"),
        label_month_num("month").alias("month_num"),
        slash_label("month").alias("label"),
        (F.col("avg_value_gwei") / F.lit(float(GWEI))).alias("avg_value_ether"),
    ).orderBy("year", "month_num")


def _scam_means(monthly: DataFrame, *keys) -> DataFrame:
    return monthly.groupBy(*keys).agg(
        F.avg("total_ether").alias("mean_total_ether"),
        F.avg(F.col("tx_count").cast("double")).alias("mean_tx_count"),
        F.avg("avg_ether").alias("mean_avg_ether"),
    )


def scam_category_means(scam_monthly: DataFrame) -> DataFrame:
    """Unweighted means of the monthly scam measures per category."""
    return _scam_means(scam_monthly, "category")


def scam_category_series(scam_monthly: DataFrame) -> DataFrame:
    """Mean scam payment per category and month, in calendar order."""
    return scam_monthly.select("category", "month", "avg_ether").orderBy("category", "month")


def scam_yearly_means(scam_monthly: DataFrame) -> DataFrame:
    """Unweighted means of the monthly scam measures per year and category."""
    with_year = scam_monthly.withColumn("year", label_year("month"))
    return _scam_means(with_year, "year", "category")


def scam_monthly_means(scam_monthly: DataFrame) -> DataFrame:
    """The monthly scam measures regrouped by year, month number and category."""
    keyed = scam_monthly.withColumn("year", label_year("month")).withColumn(
        "month_num", label_month_num("month")
    )
    return _scam_means(keyed, "year", "month_num", "category")


def gas_price_yearly(monthly_gas: DataFrame) -> DataFrame:
    """Per year, the sum of monthly mean gas prices in gwei (a sum of means)."""
    return monthly_gas.groupBy(label_year("month").alias("year")).agg(
        F.sum(F.col("avg_gas_price") / F.lit(float(GWEI))).alias("sum_monthly_avg_gwei")
    )


def gas_price_series(monthly_gas: DataFrame) -> DataFrame:
    """Monthly mean gas price in gwei, in calendar order."""
    return monthly_gas.select(
        label_year("month").alias("year"),
        label_month_num("month").alias("month_num"),
        (F.col("avg_gas_price") / F.lit(float(GWEI))).alias("avg_gas_price_gwei"),
    ).orderBy("year", "month_num")


def fork_daily_avg_price(fork_daily: DataFrame) -> DataFrame:
    """Daily gas-price totals scaled by 10^5 and their per-transaction mean."""
    scaled = F.col("total_gas_price").cast("double") / F.lit(1e5)
    return fork_daily.select(
        "day",
        "tx_count",
        scaled.alias("gas_price_scaled"),
        (scaled / F.col("tx_count")).alias("avg_price_scaled"),
    ).orderBy("day")


def contract_load_series(load: DataFrame) -> DataFrame:
    """Contract-block load in calendar order, difficulty scaled by a further 10^6."""
    return load.select(
        label_year("month").alias("year"),
        label_month_num("month").alias("month_num"),
        (F.col("difficulty_scaled").cast("double") / F.lit(1e6)).alias("difficulty"),
        F.col("gas_used_scaled").alias("gas_used"),
    ).orderBy("year", "month_num")


def contract_load_summary(series: DataFrame) -> DataFrame:
    """Sum and mean of both load measures per calendar month."""
    return series.groupBy("year", "month_num").agg(
        F.sum("difficulty").alias("difficulty_sum"),
        F.avg("difficulty").alias("difficulty_mean"),
        F.sum("gas_used").cast("bigint").alias("gas_used_sum"),
        F.avg("gas_used").alias("gas_used_mean"),
    )


def keyed_result_lines(monthly_counts: DataFrame) -> DataFrame:
    """Monthly counts as keyed result lines: ``"yyyy-MM"``, a tab, the count."""
    return monthly_counts.select(
        "month",
        F.concat(
            F.lit('"'), F.col("month"), F.lit('"\t'), F.col("tx_count").cast("string")
        ).alias("line"),
    )


def ranking_lines(contracts_ranked: DataFrame, miners_ranked: DataFrame) -> DataFrame:
    """The contract and miner rankings as the text lines the reports print.

    ``contracts_ranked`` carries address, total_ether and rank (its order is
    the exact wei sum); ``miners_ranked`` is the top-k miners.  Both have k
    rows, so numbering the miners with an unpartitioned window is cheap.
    """
    c = contracts_ranked.select(
        F.lit("contracts").alias("ranking"),
        F.col("rank").cast("int").alias("rank"),
        F.concat(F.col("address"), F.lit(","), F.col("total_ether").cast("string")).alias("line"),
    )
    m = miners_ranked.select(
        F.lit("miners").alias("ranking"),
        F.row_number()
        .over(Window.orderBy(F.col("total_size").desc(), F.col("miner")))
        .alias("rank"),
        F.concat(F.col("miner"), F.lit(" - "), F.col("total_size").cast("string")).alias("line"),
    )
    return c.unionByName(m)


# DuckDB statements for the report tables, built on the monthly statements.
_MONTH_PARTS = (
    "CAST(substr(month, 1, 4) AS INTEGER) AS year, CAST(substr(month, 6, 2) AS INTEGER) AS month_num"
)


def _over(sql: str) -> str:
    return f"WITH base AS ({sql})\n"


def _report_sql():
    means = "avg(total_ether) AS mean_total_ether, avg(tx_count) AS mean_tx_count, avg(avg_ether) AS mean_avg_ether"
    series = (
        f"SELECT {_MONTH_PARTS}, difficulty_scaled / 1e6 AS difficulty, gas_used_scaled AS gas_used FROM base"
    )
    return {
        "avg_value_series": _over(MONTHLY_AVG_VALUE_SQL)
        + f"SELECT {_MONTH_PARTS}, substr(month, 6, 2) || '/' || substr(month, 1, 4) AS label, "
        "avg_value_gwei / 1e9 AS avg_value_ether FROM base ORDER BY 1, 2",
        "scam_category_means": _over(SCAM_MONTHLY_SQL)
        + f"SELECT category, {means} FROM base GROUP BY category",
        "scam_category_series": _over(SCAM_MONTHLY_SQL)
        + "SELECT category, month, avg_ether FROM base ORDER BY category, month",
        "scam_yearly_means": _over(SCAM_MONTHLY_SQL)
        + f"SELECT CAST(substr(month, 1, 4) AS INTEGER) AS year, category, {means} FROM base GROUP BY 1, 2",
        "scam_monthly_means": _over(SCAM_MONTHLY_SQL)
        + f"SELECT {_MONTH_PARTS}, category, {means} FROM base GROUP BY 1, 2, 3",
        "gas_price_yearly": _over(MONTHLY_AVG_GAS_PRICE_SQL)
        + "SELECT CAST(substr(month, 1, 4) AS INTEGER) AS year, sum(avg_gas_price / 1e9) AS sum_monthly_avg_gwei "
        "FROM base GROUP BY 1",
        "gas_price_series": _over(MONTHLY_AVG_GAS_PRICE_SQL)
        + f"SELECT {_MONTH_PARTS}, avg_gas_price / 1e9 AS avg_gas_price_gwei FROM base ORDER BY 1, 2",
        "fork_daily_avg_price": _over(FORK_DAILY_ACTIVITY_SQL)
        + "SELECT day, tx_count, CAST(total_gas_price AS DOUBLE) / 1e5 AS gas_price_scaled, "
        "CAST(total_gas_price AS DOUBLE) / 1e5 / tx_count AS avg_price_scaled FROM base ORDER BY day",
        "contract_load_series": _over(CONTRACT_BLOCK_LOAD_SQL) + series + " ORDER BY 1, 2",
        "contract_load_summary": _over(CONTRACT_BLOCK_LOAD_SQL)
        + f", s AS ({series})\nSELECT year, month_num, sum(difficulty) AS difficulty_sum, "
        "avg(difficulty) AS difficulty_mean, sum(gas_used)::BIGINT AS gas_used_sum, "
        "avg(gas_used) AS gas_used_mean FROM s GROUP BY 1, 2",
    }


REPORT_SQL = _report_sql()
