"""Data-quality jobs: duplicates, distinct listings and cross-table checks.

The exports repeat some rows exactly and may miss or double transaction
rows of a block.  These jobs make that visible or remove it.  Whole-row
comparisons use Spark's grouping semantics, in which a null equals a null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainscope.operators.activity import TX_COLUMNS
from chainscope.session import ensure_checkpoint_dir, stored


def dedupe_transactions(tx: DataFrame) -> DataFrame:
    """One row per distinct transaction row (all seven columns equal).

    One exact pass: copies collapse in the map-side partial aggregate, so a
    row copied many times costs one row per task in the shuffle.  (A
    pre-pass over 64-bit row hashes was measured and not used: it only pays
    when the repeated rows are few enough to broadcast, which a table with
    0.5% copies at full scale is not.)
    """
    return tx.select(*TX_COLUMNS).distinct()


DEDUPE_TRANSACTIONS_SQL = "SELECT DISTINCT * FROM eth_transactions"


def duplicate_transaction_report(tx: DataFrame) -> DataFrame:
    """Distinct rows that occur two or more times, with their copy count."""
    return (
        tx.groupBy(*TX_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
    )


DUPLICATE_TRANSACTION_REPORT_SQL = """
SELECT block_number, from_address, to_address, value, gas, gas_price, block_timestamp,
       count(*) AS copies
FROM eth_transactions GROUP BY ALL HAVING count(*) >= 2
"""


def contracts_distinct(contracts: DataFrame) -> DataFrame:
    """One contract row per address (rows sharing an address are copies)."""
    return contracts.dropDuplicates(["address"])


CONTRACTS_DISTINCT_SQL = "SELECT DISTINCT ON (address) * FROM eth_contracts"


def blocks_distinct(blocks: DataFrame) -> DataFrame:
    """One block row per number (rows sharing a number are copies)."""
    return blocks.dropDuplicates(["number"])


BLOCKS_DISTINCT_SQL = "SELECT DISTINCT ON (number) * FROM eth_blocks"


def block_tx_count_reconcile(blocks: DataFrame, tx: DataFrame) -> DataFrame:
    """Blocks whose declared transaction count differs from exported rows.

    Rows per block come from a narrow aggregate on block_number alone.  The
    distinct-row count, which needs every column, is then computed only for
    the blocks that disagree.  Both aggregations are partial before their
    shuffle, so a block with a huge number of copies stays cheap.
    """
    per_block = tx.groupBy(F.col("block_number").alias("number")).agg(
        F.count(F.lit(1)).alias("tx_rows")
    )
    declared = blocks_distinct(blocks).select(
        "number", F.col("transaction_count").alias("declared")
    )
    differing = (
        declared.join(per_block, "number", "left")
        .select(
            "number",
            "declared",
            F.coalesce("tx_rows", F.lit(0)).cast("bigint").alias("tx_rows"),
        )
        .where(~F.col("tx_rows").eqNullSafe(F.col("declared")))
    )
    # The disagreeing blocks are used three times; a reliable checkpoint
    # computes them once and survives executor loss.
    ensure_checkpoint_dir(differing.sparkSession)
    differing = differing.checkpoint(eager=True)
    keys = differing.select(F.col("number").alias("block_number"))
    rows = tx.select(*TX_COLUMNS).join(keys, "block_number", "left_semi")
    distinct_rows = (
        rows.distinct()
        .groupBy(F.col("block_number").alias("number"))
        .agg(F.count(F.lit(1)).alias("distinct_tx_rows"))
    )
    return differing.join(distinct_rows, "number", "left").select(
        "number",
        "declared",
        "tx_rows",
        F.coalesce("distinct_tx_rows", F.lit(0)).cast("bigint").alias("distinct_tx_rows"),
    )


BLOCK_TX_COUNT_RECONCILE_SQL = """
WITH b AS (SELECT DISTINCT ON (number) number, transaction_count AS declared FROM eth_blocks),
t AS (SELECT block_number, count(*) AS tx_rows, count(*) FILTER (WHERE rn = 1) AS distinct_tx_rows
      FROM (SELECT *, row_number() OVER (PARTITION BY block_number, from_address, to_address, value,
                                         gas, gas_price, block_timestamp) AS rn FROM eth_transactions)
      GROUP BY block_number)
SELECT b.number, b.declared, coalesce(t.tx_rows, 0) AS tx_rows,
       coalesce(t.distinct_tx_rows, 0) AS distinct_tx_rows
FROM b LEFT JOIN t ON t.block_number = b.number
WHERE b.declared IS DISTINCT FROM coalesce(t.tx_rows, 0)
"""


def orphan_transactions(tx: DataFrame, blocks: DataFrame) -> DataFrame:
    """Transaction rows naming a block number the block export lacks.

    The missing numbers are found first, from the numbers alone.  They are few as a rule,
    so that the transactions need no shuffle to be compared with them.
    """
    numbers = blocks.select(F.col("number").alias("block_number"))
    named = tx.select("block_number").distinct()
    missing = stored(named.join(numbers, "block_number", "left_anti").toDF("missing"), "missing_blocks")
    return tx.select(*TX_COLUMNS).join(missing, F.col("block_number").eqNullSafe(F.col("missing")), "left_semi")


ORPHAN_TRANSACTIONS_SQL = """
SELECT * FROM eth_transactions t
WHERE NOT EXISTS (SELECT 1 FROM eth_blocks b WHERE b.number = t.block_number)
"""


def contracts_without_block(contracts: DataFrame, blocks: DataFrame) -> DataFrame:
    """Distinct contracts whose deployment block is null or not exported."""
    one = contracts_distinct(contracts).select("address", "block_number")
    numbers = blocks.select(F.col("number").alias("block_number"))
    return one.join(numbers, "block_number", "left_anti").select("address", "block_number")


CONTRACTS_WITHOUT_BLOCK_SQL = """
SELECT DISTINCT ON (address) address, block_number FROM eth_contracts c
WHERE c.block_number IS NULL
   OR NOT EXISTS (SELECT 1 FROM eth_blocks b WHERE b.number = c.block_number)
"""


def tx_block_time_mismatch(tx: DataFrame, blocks: DataFrame) -> DataFrame:
    """Transactions whose time disagrees with their block's, by (block, time)."""
    pre = (
        tx.where(F.col("block_timestamp").isNotNull())
        .groupBy("block_number", F.col("block_timestamp").alias("tx_timestamp"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    times = blocks_distinct(blocks).where(F.col("timestamp").isNotNull()).select(
        F.col("number").alias("block_number"), F.col("timestamp").alias("block_timestamp")
    )
    return (
        pre.join(times, "block_number")
        .where(F.col("tx_timestamp") != F.col("block_timestamp"))
        .select("block_number", "tx_timestamp", "block_timestamp", "rows")
    )


TX_BLOCK_TIME_MISMATCH_SQL = """
WITH b AS (SELECT DISTINCT ON (number) number, timestamp FROM eth_blocks WHERE timestamp IS NOT NULL)
SELECT t.block_number, t.block_timestamp AS tx_timestamp, b.timestamp AS block_timestamp,
       count(*) AS rows
FROM eth_transactions t JOIN b ON b.number = t.block_number
WHERE t.block_timestamp IS NOT NULL AND t.block_timestamp <> b.timestamp
GROUP BY 1, 2, 3
"""
