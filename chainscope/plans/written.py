"""The ledger analyses as reports: each job writes its result once, as a table and
in the analysis's text format, and returns the written table.

Both go to a new folder under the shared folder named by ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chainscope.operators import rankings
from chainscope.plans import jobs
from chainscope.session import new_work_dir
from chainscope.sources import sinks, tables


def written(name: str, result: DataFrame, path: str | None = None) -> DataFrame:
    """Write ``result`` to ``path``/rows and its text to ``path``/report; return the rows."""
    spark = result.sparkSession
    path = path or new_work_dir(spark, name)
    result.write.parquet(f"{path}/rows")
    rows = spark.read.schema(result.schema).parquet(f"{path}/rows")
    sinks.write_report(name, rows, f"{path}/report")
    return rows


def monthly_tx_count(spark: SparkSession, folder: str) -> DataFrame:
    """Transactions per month, as lines of a quoted month, a tab and the count."""
    return written("monthly_tx_count", jobs.monthly_tx_count(spark, folder))


def monthly_avg_value(spark: SparkSession, folder: str) -> DataFrame:
    """Mean transferred value per month in gwei, as lines of a quoted month, a tab and the mean."""
    return written("monthly_avg_value", jobs.monthly_avg_value(spark, folder))


def top_contracts_wei(spark: SparkSession, folder: str) -> DataFrame:
    """The ten contracts that received the most wei, as lines of a quoted address, a tab and the sum."""
    return written("top_contracts_wei", jobs.top_contracts_wei(spark, folder))


def top_contracts_ether(spark: SparkSession, folder: str) -> DataFrame:
    """The ten contracts that received the most ether, as printed ``address,ether`` lines."""
    ranked = rankings.ranked_contracts_ether(tables.transactions(spark, folder), tables.contracts(spark, folder))
    rows = written("top_contracts_ether", ranked.orderBy("rank")).orderBy("rank")
    for row in rows.collect():
        print(f"{row.address},{row.total_ether}")
    return rows.select("address", "total_ether")


def top_miners(spark: SparkSession, folder: str) -> DataFrame:
    """The ten miners of the most block bytes, as ``miner - size`` lines."""
    return written("top_miners", jobs.top_miners(spark, folder))


def monthly_avg_gas_price(spark: SparkSession, folder: str) -> DataFrame:
    """Mean gas price per month, as lines of a quoted month, a tab and the mean."""
    return written("monthly_avg_gas_price", jobs.monthly_avg_gas_price(spark, folder))


def contract_block_load(spark: SparkSession, folder: str) -> DataFrame:
    """Difficulty and gas of the blocks that hold contracts, as lines of a quoted month, a tab and both."""
    return written("contract_block_load", jobs.contract_block_load(spark, folder))


def scam_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Scam income per month and category, as CSV."""
    return written("scam_monthly", jobs.scam_monthly(spark, folder))


def fork_daily_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Transfers and gas prices per day around the fork, as lines of a day, a tab and both."""
    return written("fork_daily_activity", jobs.fork_daily_activity(spark, folder))


def fork_top_recipients(spark: SparkSession, folder: str) -> DataFrame:
    """The recipients of the highest gas prices in the fork's month, as lines of a quoted address, a tab and the sum."""
    return written("fork_top_recipients", jobs.fork_top_recipients(spark, folder))


def scam_addresses(spark: SparkSession, folder: str) -> DataFrame:
    """The registry's entries by address, as CSV."""
    return written("scam_addresses", jobs.scam_addresses(spark, folder))
