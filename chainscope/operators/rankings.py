"""Contract and miner rankings, and per-contract activity.

Ranking jobs aggregate the transaction table by recipient *before* touching
the contract list.  The aggregate has one row per recipient, so the hot
exchange address that receives a tenth of all rows collapses to one row
per task in the partial aggregate, and the join that follows works on the
small aggregate.  Whether that join is broadcast is left to adaptive
execution, which measures the real size at run time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chainscope.functions.calendar import month_key_label, utc_month, utc_month_key, utc_timestamp
from chainscope.functions.units import WIDE, exact_sum, trunc_div
from chainscope.operators.common import nonzero_value
from chainscope.session import stored


def only_contracts(pre_aggregated: DataFrame, contracts: DataFrame) -> DataFrame:
    """Keep rows of an aggregate keyed by ``address`` that name a contract.

    Written after the aggregate on purpose: Catalyst moves a semi join below
    an aggregate only when the contract list passes the broadcast size
    check, so a small list filters raw rows before the shuffle and a large
    one is joined after aggregation.
    """
    listed = contracts.where(F.col("address").isNotNull()).select("address")
    return pre_aggregated.join(listed, "address", "left_semi")


def contract_addresses(contracts: DataFrame) -> DataFrame:
    """Distinct contract addresses (a contract may be listed more than once)."""
    return contracts.where(F.col("address").isNotNull()).select("address").distinct()


def top_contracts_wei(tx: DataFrame, contracts: DataFrame, k: int = 10) -> DataFrame:
    """The k contracts that received the most wei; idle contracts score 0."""
    sums = only_contracts(
        tx.where(F.col("value").isNotNull())
        .groupBy(F.col("to_address").alias("address"))
        .agg(exact_sum("value").alias("total_wei")),
        contracts,
    )
    scored = contract_addresses(contracts).join(sums, "address", "left").select(
        "address", F.coalesce("total_wei", F.lit(0).cast(WIDE)).cast(WIDE).alias("total_wei")
    )
    return scored.orderBy(F.col("total_wei").desc(), F.col("address")).limit(k)


TOP_CONTRACTS_WEI_SQL = """
WITH c AS (SELECT DISTINCT address FROM eth_contracts WHERE address IS NOT NULL),
s AS (SELECT to_address, sum(CAST(value AS HUGEINT)) AS total FROM eth_transactions
      WHERE value IS NOT NULL GROUP BY to_address)
SELECT c.address, coalesce(s.total, 0)::DECIMAL(38,0) AS total_wei
FROM c LEFT JOIN s ON s.to_address = c.address
ORDER BY total_wei DESC, c.address LIMIT 10
"""


def _top_nonzero_contracts(tx: DataFrame, contracts: DataFrame, k: int) -> DataFrame:
    """Top-k contracts by exact non-zero wei received (address, total_wei)."""
    sums = (
        nonzero_value(tx)
        .groupBy(F.col("to_address").alias("address"))
        .agg(exact_sum("value").alias("total_wei"))
    )
    return (
        only_contracts(sums, contracts)
        .orderBy(F.col("total_wei").desc(), F.col("address"))
        .limit(k)
    )


def top_contracts_ether(tx: DataFrame, contracts: DataFrame, k: int = 10) -> DataFrame:
    """The k contracts by non-zero wei received, shown as truncated ether.

    A contract listed twice counts once; ranking uses the exact wei sum and
    only the displayed figure is truncated (1999999999999999999 wei is 1).
    """
    top = _top_nonzero_contracts(tx, contracts, k)
    return top.select("address", trunc_div("total_wei", 10**18).alias("total_ether"))


def ranked_contracts_ether(tx: DataFrame, contracts: DataFrame, k: int = 10) -> DataFrame:
    """The same top-k with the exact sum, the ether figure and the 1-based
    rank; the rank window runs over the k surviving rows only."""
    order = [F.col("total_wei").desc(), F.col("address")]
    return _top_nonzero_contracts(tx, contracts, k).select(
        "address",
        "total_wei",
        trunc_div("total_wei", 10**18).alias("total_ether"),
        F.row_number().over(Window.orderBy(*order)).alias("rank"),
    )


TOP_CONTRACTS_ETHER_SQL = """
WITH s AS (SELECT to_address AS address, sum(CAST(value AS HUGEINT)) AS total FROM eth_transactions
           WHERE value IS NOT NULL AND value <> 0 GROUP BY to_address)
SELECT address, CAST(total // 1000000000000000000 AS BIGINT) AS total_ether
FROM s WHERE address IN (SELECT address FROM eth_contracts)
ORDER BY total DESC, address LIMIT 10
"""


def top_miners(blocks: DataFrame, k: int = 10) -> DataFrame:
    """The k miners with the largest summed block size (not block count)."""
    sums = (
        blocks.where(F.col("miner").isNotNull() & F.col("size").isNotNull())
        .groupBy("miner")
        .agg(F.sum(F.col("size").cast(WIDE)).cast("bigint").alias("total_size"))
    )
    return sums.orderBy(F.col("total_size").desc(), F.col("miner")).limit(k)


TOP_MINERS_SQL = """
SELECT miner, sum(size)::BIGINT AS total_size FROM eth_blocks
WHERE miner IS NOT NULL AND size IS NOT NULL
GROUP BY miner ORDER BY total_size DESC, miner LIMIT 10
"""


def contract_activity_span(tx: DataFrame, contracts: DataFrame) -> DataFrame:
    """First and last call, call count and distinct callers per called contract.

    Calls are first reduced to one row per (contract, caller) pair carrying
    min, max and count, so counting distinct callers afterwards is a plain
    count and the hot recipient is already collapsed before the join.
    """
    pairs = (
        tx.where(F.col("block_timestamp").isNotNull())
        .groupBy(F.col("to_address").alias("address"), "from_address")
        .agg(
            F.min("block_timestamp").alias("first"),
            F.max("block_timestamp").alias("last"),
            F.count(F.lit(1)).alias("n"),
        )
    )
    called = only_contracts(pairs, contracts)
    return called.groupBy("address").agg(
        utc_timestamp(F.min("first")).alias("first_call"),
        utc_timestamp(F.max("last")).alias("last_call"),
        F.sum("n").cast("bigint").alias("calls"),
        F.count("from_address").alias("callers"),
    )


CONTRACT_ACTIVITY_SPAN_SQL = """
SELECT to_address AS address,
       to_timestamp(min(block_timestamp)) AS first_call,
       to_timestamp(max(block_timestamp)) AS last_call,
       count(*) AS calls, count(DISTINCT from_address) AS callers
FROM eth_transactions
WHERE block_timestamp IS NOT NULL AND to_address IN (SELECT address FROM eth_contracts)
GROUP BY to_address
"""


def contract_kinds(contracts: DataFrame) -> DataFrame:
    """One row per contract address with its kind: erc20, erc721 or other."""
    one = contracts.where(F.col("address").isNotNull()).dropDuplicates(["address"])
    kind = (
        F.when(F.col("is_erc20") == F.lit(True), F.lit("erc20"))
        .when(F.col("is_erc721") == F.lit(True), F.lit("erc721"))
        .otherwise(F.lit("other"))
    )
    return one.select("address", kind.alias("kind"))


def erc_token_monthly_activity(tx: DataFrame, contracts: DataFrame) -> DataFrame:
    """Monthly transfers into token, collectible and other contracts.

    Rows are first collapsed to (recipient, month, sender) with a count and
    an exact value sum, which keeps the distinct-sender count exact while the
    join with the contract list sees far fewer rows.
    """
    pre = (
        tx.where(F.col("block_timestamp").isNotNull())
        .groupBy(
            F.col("to_address").alias("address"),
            utc_month_key("block_timestamp").alias("month"),
            "from_address",
        )
        .agg(F.count(F.lit(1)).alias("n"), exact_sum("value").alias("wei"))
    )
    joined = only_contracts(pre, contracts).join(contract_kinds(contracts), "address")
    # One row per (month, kind, sender) first, so the distinct-sender count
    # is a plain count and no row expansion is needed.
    per_sender = joined.groupBy("month", "kind", "from_address").agg(
        F.sum("n").alias("n"), F.sum("wei").alias("wei")
    )
    return per_sender.groupBy("month", "kind").agg(
        F.sum("n").cast("bigint").alias("tx_count"),
        F.coalesce(F.sum("wei"), F.lit(0)).cast(WIDE).alias("total_wei"),
        F.count("from_address").alias("senders"),
    ).withColumn("month", month_key_label("month"))


ERC_TOKEN_MONTHLY_ACTIVITY_SQL = """
WITH c AS (
  SELECT address, CASE WHEN bool_or(is_erc20) THEN 'erc20' WHEN bool_or(is_erc721) THEN 'erc721'
                       ELSE 'other' END AS kind
  FROM eth_contracts GROUP BY address
)
SELECT strftime(DATE '1970-01-01' + CAST(t.block_timestamp // 86400 AS INTEGER), '%Y-%m') AS month,
       c.kind, count(*) AS tx_count,
       coalesce(sum(CAST(t.value AS HUGEINT)), 0)::DECIMAL(38,0) AS total_wei,
       count(DISTINCT t.from_address) AS senders
FROM eth_transactions t JOIN c ON t.to_address = c.address
WHERE t.block_timestamp IS NOT NULL
GROUP BY 1, 2
"""


def contract_creation_monthly(contracts: DataFrame, blocks: DataFrame) -> DataFrame:
    """Contracts deployed per UTC month (by their block's time), with flags."""
    one_contract = contracts.where(F.col("address").isNotNull()).dropDuplicates(["address"])
    block_month = (
        blocks.where(F.col("timestamp").isNotNull())
        .dropDuplicates(["number"])
        .select(F.col("number").alias("block_number"), utc_month("timestamp").alias("month"))
    )
    return (
        one_contract.join(block_month, "block_number")
        .groupBy("month")
        .agg(
            F.count(F.lit(1)).alias("contracts"),
            F.count(F.when(F.col("is_erc20") == F.lit(True), 1)).alias("erc20"),
            F.count(F.when(F.col("is_erc721") == F.lit(True), 1)).alias("erc721"),
        )
    )


CONTRACT_CREATION_MONTHLY_SQL = """
WITH c AS (SELECT DISTINCT ON (address) * FROM eth_contracts),
b AS (SELECT DISTINCT ON (number) number, timestamp FROM eth_blocks WHERE timestamp IS NOT NULL)
SELECT strftime(DATE '1970-01-01' + CAST(b.timestamp // 86400 AS INTEGER), '%Y-%m') AS month,
       count(*) AS contracts,
       count(*) FILTER (WHERE c.is_erc20) AS erc20,
       count(*) FILTER (WHERE c.is_erc721) AS erc721
FROM c JOIN b ON c.block_number = b.number
GROUP BY 1
"""


def top_contract_gas_correlation(
    tx: DataFrame, contracts: DataFrame, monthly_gas: DataFrame, k: int = 10
) -> DataFrame:
    """Pearson correlation of monthly traffic to each top-k contract with the
    monthly mean gas price.

    The top-k list has exactly k rows, so broadcasting it to filter the
    transaction scan is safe at any data size; the filter runs before the
    monthly aggregation.
    """
    # Written once, as both the filter and the result need it.
    top = top_contracts_wei(tx, contracts, k).select(F.col("address").alias("to_address"))
    top = stored(top, "top_contracts")
    traffic = (
        tx.where(F.col("block_timestamp").isNotNull())
        .join(F.broadcast(top), "to_address", "left_semi")
        .groupBy("to_address", utc_month_key("block_timestamp").alias("month"))
        .agg(F.count(F.lit(1)).alias("tx_count"))
        .withColumn("month", month_key_label("month"))
    )
    paired = traffic.join(monthly_gas.select("month", "avg_gas_price"), "month")
    stats = paired.groupBy("to_address").agg(
        F.count(F.lit(1)).alias("months"),
        F.covar_pop(F.col("tx_count").cast("double"), F.col("avg_gas_price")).alias("sxy"),
        F.stddev_pop(F.col("tx_count").cast("double")).alias("sx"),
        F.stddev_pop("avg_gas_price").alias("sy"),
    )
    # A constant series has no deviation and so no correlation.
    corr = F.when(F.col("months") >= 2, F.try_divide("sxy", F.col("sx") * F.col("sy")))
    # ``stats`` has at most k rows (one per top address), so it broadcasts.
    return (
        top.join(F.broadcast(stats), "to_address", "left")
        .select(
            F.col("to_address").alias("address"),
            F.coalesce("months", F.lit(0)).cast("bigint").alias("months"),
            corr.alias("corr"),
        )
    )


TOP_CONTRACT_GAS_CORRELATION_SQL = """
WITH c AS (SELECT DISTINCT address FROM eth_contracts WHERE address IS NOT NULL),
s AS (SELECT to_address, sum(CAST(value AS HUGEINT)) AS total FROM eth_transactions
      WHERE value IS NOT NULL GROUP BY to_address),
top AS (SELECT c.address FROM c LEFT JOIN s ON s.to_address = c.address
        ORDER BY coalesce(s.total, 0) DESC, c.address LIMIT 10),
g AS (SELECT strftime(DATE '1970-01-01' + CAST(block_timestamp // 86400 AS INTEGER), '%Y-%m') AS month,
             CAST(sum(CAST(gas_price AS HUGEINT)) AS DOUBLE) / count(*) AS avg_gas_price
      FROM eth_transactions WHERE block_timestamp IS NOT NULL AND gas_price IS NOT NULL GROUP BY 1),
t AS (SELECT to_address AS address,
             strftime(DATE '1970-01-01' + CAST(block_timestamp // 86400 AS INTEGER), '%Y-%m') AS month,
             count(*) AS tx_count
      FROM eth_transactions WHERE block_timestamp IS NOT NULL
        AND to_address IN (SELECT address FROM top) GROUP BY 1, 2),
p AS (SELECT t.address, t.tx_count, g.avg_gas_price FROM t JOIN g ON t.month = g.month)
SELECT top.address, count(p.address) AS months,
       CASE WHEN count(p.address) >= 2 AND stddev_pop(p.tx_count) > 0 AND stddev_pop(p.avg_gas_price) > 0
            THEN corr(p.tx_count, p.avg_gas_price) END AS corr
FROM top LEFT JOIN p ON p.address = top.address
GROUP BY top.address
"""


def miner_monthly_share(blocks: DataFrame) -> DataFrame:
    """Each miner's block count, share and rank within each UTC month.

    Blocks are aggregated to (month, miner) first; the rank window then runs
    over a few hundred rows per month instead of every block.
    """
    counted = (
        blocks.where(F.col("miner").isNotNull() & F.col("timestamp").isNotNull())
        .dropDuplicates(["number"])
        .groupBy(utc_month("timestamp").alias("month"), "miner")
        .agg(F.count(F.lit(1)).alias("blocks"))
    )
    by_month = Window.partitionBy("month")
    ranked = Window.partitionBy("month").orderBy(F.col("blocks").desc(), F.col("miner"))
    return counted.select(
        "month",
        "miner",
        "blocks",
        (F.col("blocks") / F.sum("blocks").over(by_month)).alias("share"),
        F.row_number().over(ranked).alias("rank"),
    )


MINER_MONTHLY_SHARE_SQL = """
WITH b AS (SELECT DISTINCT ON (number) * FROM eth_blocks
           WHERE miner IS NOT NULL AND timestamp IS NOT NULL),
c AS (SELECT strftime(DATE '1970-01-01' + CAST(timestamp // 86400 AS INTEGER), '%Y-%m') AS month,
             miner, count(*) AS blocks FROM b GROUP BY 1, 2)
SELECT month, miner, blocks, blocks / sum(blocks) OVER (PARTITION BY month) AS share,
       CAST(row_number() OVER (PARTITION BY month ORDER BY blocks DESC, miner) AS INTEGER) AS rank
FROM c
"""


def recipient_value_sums(tx: DataFrame) -> DataFrame:
    """Exact wei received per recipient over rows with a value, and how many
    of those rows moved a non-zero value; both contract rankings derive
    from this one aggregate (zero-value rows add nothing to a sum)."""
    return (
        tx.where(F.col("value").isNotNull())
        .groupBy(F.col("to_address").alias("address"))
        .agg(
            exact_sum("value").alias("total_wei"),
            F.count(F.when(F.col("value") != 0, 1)).alias("nonzero_n"),
        )
    )


def contract_rankings(sums: DataFrame, contracts: DataFrame, k: int = 10) -> dict[str, DataFrame]:
    """top_contracts_wei and top_contracts_ether from :func:`recipient_value_sums`."""
    order = [F.col("total_wei").desc(), F.col("address")]
    wei = (
        contract_addresses(contracts)
        .join(sums.select("address", "total_wei"), "address", "left")
        .select("address", F.coalesce("total_wei", F.lit(0).cast(WIDE)).cast(WIDE).alias("total_wei"))
        .orderBy(*order)
        .limit(k)
    )
    ether = (
        only_contracts(sums.where(F.col("nonzero_n") > 0), contracts)
        .orderBy(*order)
        .limit(k)
        .select("address", trunc_div("total_wei", 10**18).alias("total_ether"))
    )
    return {"top_contracts_wei": wei, "top_contracts_ether": ether}
