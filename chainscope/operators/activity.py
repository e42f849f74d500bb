"""Transaction activity over time: counts, values, senders and recipients.

All monthly keys are UTC ``yyyy-MM`` labels derived from epoch seconds (see
``chainscope.functions.calendar``).  Aggregations group on an integer month
key and format the label once per group, so Spark computes a partial
aggregate in every task before the shuffle and the shuffle carries at most
one row per task and month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chainscope.functions.calendar import agg_by_month, month_key_label, utc_date, utc_month_key
from chainscope.functions.units import GWEI, WEI_PER_ETHER, WIDE, exact_sum, wide, wide_lit

TX_COLUMNS = [
    "block_number",
    "from_address",
    "to_address",
    "value",
    "gas",
    "gas_price",
    "block_timestamp",
]


def monthly_tx_count(tx: DataFrame) -> DataFrame:
    """Transactions per UTC month; any row with a timestamp counts."""
    return agg_by_month(
        tx.where(F.col("block_timestamp").isNotNull()),
        "block_timestamp",
        F.count(F.lit(1)).alias("tx_count"),
    )


MONTHLY_TX_COUNT_SQL = """
SELECT strftime(DATE '1970-01-01' + CAST(block_timestamp // 86400 AS INTEGER), '%Y-%m') AS month,
       count(*) AS tx_count
FROM eth_transactions
WHERE block_timestamp IS NOT NULL
GROUP BY 1
"""


def monthly_avg_value(tx: DataFrame) -> DataFrame:
    """Mean value per UTC month in gwei, zero-value transfers included."""
    return (
        agg_by_month(
            tx.where(F.col("block_timestamp").isNotNull() & F.col("value").isNotNull()),
            "block_timestamp",
            exact_sum("value").alias("_sum"),
            F.count(F.lit(1)).alias("_n"),
        )
        .select(
            "month",
            (F.col("_sum").cast("double") / F.col("_n") / F.lit(float(GWEI))).alias(
                "avg_value_gwei"
            ),
        )
    )


MONTHLY_AVG_VALUE_SQL = """
SELECT strftime(DATE '1970-01-01' + CAST(block_timestamp // 86400 AS INTEGER), '%Y-%m') AS month,
       CAST(sum(CAST(value AS HUGEINT)) AS DOUBLE) / count(*) / 1e9 AS avg_value_gwei
FROM eth_transactions
WHERE block_timestamp IS NOT NULL AND value IS NOT NULL
GROUP BY 1
"""


def daily_tx_count(tx: DataFrame) -> DataFrame:
    """Transaction count and exact wei moved per UTC calendar day."""
    return (
        tx.where(F.col("block_timestamp").isNotNull())
        .groupBy(utc_date("block_timestamp").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("tx_count"),
            F.coalesce(exact_sum("value"), F.lit(0).cast(WIDE)).alias("total_wei"),
        )
    )


DAILY_TX_COUNT_SQL = """
SELECT DATE '1970-01-01' + CAST(block_timestamp // 86400 AS INTEGER) AS day,
       count(*) AS tx_count,
       coalesce(sum(CAST(value AS HUGEINT)), 0)::DECIMAL(38,0) AS total_wei
FROM eth_transactions
WHERE block_timestamp IS NOT NULL
GROUP BY 1
"""


def monthly_active_addresses(tx: DataFrame) -> DataFrame:
    """Distinct senders, recipients and active addresses per UTC month.

    Rather than three COUNT DISTINCTs (which Spark expands into three copies
    of every row), the distinct (month, sender) and (month, recipient) pairs
    are reduced separately, each with a map-side partial aggregate, and
    joined on (month, address); one small aggregation then counts senders,
    recipients and addresses with either role.  On 45 million rows on one
    machine this took about 60% of the time of exploding each row into two
    role rows.
    """
    dated = tx.where(F.col("block_timestamp").isNotNull()).select(
        utc_month_key("block_timestamp").alias("month"), "from_address", "to_address"
    )
    senders = (
        dated.where(F.col("from_address").isNotNull())
        .select("month", F.col("from_address").alias("address"))
        .distinct()
        .withColumn("is_sender", F.lit(True))
    )
    recipients = (
        dated.where(F.col("to_address") != "")
        .select("month", F.col("to_address").alias("address"))
        .distinct()
        .withColumn("is_recipient", F.lit(True))
    )
    both = senders.join(recipients, ["month", "address"], "full_outer")
    # Every dated row has a sender, so every month with rows keeps a row
    # even when its only addresses are empty.
    counts = both.groupBy("month").agg(
        F.count("is_sender").alias("senders"),
        F.count("is_recipient").alias("recipients"),
        F.count(F.when(F.col("address") != "", 1)).alias("active"),
    )
    return counts.withColumn("month", month_key_label("month"))


MONTHLY_ACTIVE_ADDRESSES_SQL = """
WITH t AS (
  SELECT strftime(DATE '1970-01-01' + CAST(block_timestamp // 86400 AS INTEGER), '%Y-%m') AS month,
         from_address, to_address
  FROM eth_transactions WHERE block_timestamp IS NOT NULL
), a AS (
  SELECT month, from_address AS address FROM t WHERE from_address <> ''
  UNION
  SELECT month, to_address FROM t WHERE to_address <> ''
)
SELECT t.month,
       count(DISTINCT from_address) AS senders,
       count(DISTINCT to_address) FILTER (WHERE to_address <> '') AS recipients,
       (SELECT count(*) FROM a WHERE a.month = t.month) AS active
FROM t GROUP BY t.month
"""


def approx_monthly_active_addresses(tx: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimates of distinct senders and recipients per month.

    Each task keeps a fixed-size sketch per month, so memory and shuffle do
    not grow with the number of addresses.  ``rsd=0.01`` gives a typical
    error near 1%, well inside a 5% bound.
    """
    dated = tx.where(F.col("block_timestamp").isNotNull())
    return agg_by_month(
        dated,
        "block_timestamp",
        F.approx_count_distinct(F.col("from_address"), rsd).cast("double").alias("approx_senders"),
        F.approx_count_distinct(F.nullif(F.col("to_address"), F.lit("")), rsd)
        .cast("double")
        .alias("approx_recipients"),
    )


def recipient_concentration(tx: DataFrame, k: int = 10) -> DataFrame:
    """Share of each month's rows going to its busiest and its k busiest recipients.

    The rank filter on a per-month window is planned with a partial
    ``WindowGroupLimit`` before the shuffle, so each month ships only its
    per-task top candidates rather than every recipient.
    """
    per_recipient = (
        tx.where(F.col("block_timestamp").isNotNull())
        .groupBy(utc_month_key("block_timestamp").alias("month"), "to_address")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    totals = per_recipient.groupBy("month").agg(F.sum("n").alias("tx_count"))
    w = Window.partitionBy("month").orderBy(F.col("n").desc(), F.col("to_address"))
    top = (
        per_recipient.withColumn("rk", F.row_number().over(w))
        .where(F.col("rk") <= k)
        .groupBy("month")
        .agg(
            F.max("n").alias("top1"),
            F.sum("n").alias("top10"),
        )
    )
    return totals.join(top, "month").select(
        month_key_label("month").alias("month"),
        F.col("tx_count").cast("bigint").alias("tx_count"),
        (F.col("top1") / F.col("tx_count")).alias("top1_share"),
        (F.col("top10") / F.col("tx_count")).alias("top10_share"),
    )


RECIPIENT_CONCENTRATION_SQL = """
WITH c AS (
  SELECT strftime(DATE '1970-01-01' + CAST(block_timestamp // 86400 AS INTEGER), '%Y-%m') AS month,
         to_address, count(*) AS n
  FROM eth_transactions WHERE block_timestamp IS NOT NULL GROUP BY 1, 2
), r AS (
  SELECT *, row_number() OVER (PARTITION BY month ORDER BY n DESC, to_address) AS rk FROM c
)
SELECT month, sum(n) AS tx_count,
       max(n) / sum(n) AS top1_share,
       sum(n) FILTER (WHERE rk <= 10) / sum(n) AS top10_share
FROM r GROUP BY month
"""


def heavy_hitter_recipients(tx: DataFrame, threshold: float = 0.01) -> DataFrame:
    """Recipients that take at least ``threshold`` of all rows, with their share.

    Per-recipient counts are an ordinary partially aggregated group-by, so a
    recipient holding a tenth of all rows costs one row per task in the
    shuffle.  The table's row count is computed first as a single number
    (a distributed count) and used as a literal in the filter.
    """
    total = tx.count()
    counts = tx.groupBy("to_address").agg(F.count(F.lit(1)).alias("n"))
    return counts.where(F.col("n") >= F.lit(threshold * total)).select(
        "to_address", (F.col("n") / F.lit(float(max(total, 1)))).alias("approx_share")
    )


HEAVY_HITTER_RECIPIENTS_SQL = """
SELECT to_address, count(*) / (SELECT count(*) FROM eth_transactions) AS approx_share
FROM eth_transactions GROUP BY to_address
HAVING count(*) >= 0.01 * (SELECT count(*) FROM eth_transactions)
"""


def top_senders_value(tx: DataFrame, k: int = 10) -> DataFrame:
    """The k senders that moved the most wei (exact sums)."""
    sums = (
        tx.where(F.col("value").isNotNull())
        .groupBy("from_address")
        .agg(exact_sum("value").alias("total_wei"), F.count(F.lit(1)).alias("tx_count"))
    )
    return sums.orderBy(F.col("total_wei").desc(), F.col("from_address")).limit(k)


TOP_SENDERS_VALUE_SQL = """
SELECT from_address, sum(CAST(value AS HUGEINT))::DECIMAL(38,0) AS total_wei, count(*) AS tx_count
FROM eth_transactions WHERE value IS NOT NULL
GROUP BY from_address ORDER BY total_wei DESC, from_address LIMIT 10
"""


def address_net_flow(tx: DataFrame) -> DataFrame:
    """Wei received, sent and net per address over the whole ledger.

    Received and sent are two partially aggregated sums (by recipient and by
    sender), joined on the address; each side has one row per address, so
    the join carries no hot key.  A self transfer counts on both sides.
    On 45 million rows on one machine this took about 70% of the time of
    exploding each row into a received and a sent leg.
    """
    valued = tx.where(F.col("value").isNotNull())
    received = (
        valued.where(F.col("to_address") != "")
        .groupBy(F.col("to_address").alias("address"))
        .agg(exact_sum("value").alias("received"))
    )
    sent = (
        valued.where(F.col("from_address") != "")
        .groupBy(F.col("from_address").alias("address"))
        .agg(exact_sum("value").alias("sent"))
    )
    zero = F.lit(0).cast(WIDE)
    return received.join(sent, "address", "full_outer").select(
        "address",
        F.coalesce("received", zero).cast(WIDE).alias("received"),
        F.coalesce("sent", zero).cast(WIDE).alias("sent"),
        (F.coalesce("received", zero) - F.coalesce("sent", zero)).cast(WIDE).alias("net"),
    )


ADDRESS_NET_FLOW_SQL = """
WITH legs AS (
  SELECT to_address AS address, CAST(value AS HUGEINT) AS received, 0::HUGEINT AS sent
  FROM eth_transactions WHERE value IS NOT NULL
  UNION ALL
  SELECT from_address, 0::HUGEINT, CAST(value AS HUGEINT)
  FROM eth_transactions WHERE value IS NOT NULL
)
SELECT address, sum(received)::DECIMAL(38,0) AS received, sum(sent)::DECIMAL(38,0) AS sent,
       (sum(received) - sum(sent))::DECIMAL(38,0) AS net
FROM legs WHERE address IS NOT NULL AND address <> '' GROUP BY address
"""


def whale_transfers(tx: DataFrame, threshold_wei: int = 10**21) -> DataFrame:
    """Every transfer of at least ``threshold_wei`` (default 1000 ether)."""
    return tx.where(F.col("value") >= wide_lit(threshold_wei)).select(
        *TX_COLUMNS,
        (F.col("value").cast("double") / F.lit(float(WEI_PER_ETHER))).alias("value_ether"),
    )


WHALE_TRANSFERS_SQL = """
SELECT *, CAST(value AS DOUBLE) / 1e18 AS value_ether
FROM eth_transactions WHERE value >= 1000000000000000000000
"""


def sample_transactions(tx: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Bernoulli sample: each row occurrence kept independently with ``fraction``.

    A row is drawn by a hash of the seed, its file with its partition folders, and its
    place there, so the same files, seed and fraction give the same sample however they
    are split.  ``tx`` has to be read from files.
    """
    file = F.regexp_extract("_metadata.file_path", r"((?:[^/]+=[^/]*/)*[^/]+)$", 1)
    place = F.xxhash64(F.lit(seed), file, "_metadata.row_index")
    drawn = F.pmod(place, F.lit(1 << 53)) < fraction * (1 << 53)
    return tx.where(drawn).select(*TX_COLUMNS)


def monthly_fee_ceiling(tx: DataFrame) -> DataFrame:
    """Upper bound on fees per UTC month: exact sum of gas * gas_price."""
    rows = tx.where(
        F.col("gas").isNotNull()
        & F.col("gas_price").isNotNull()
        & F.col("block_timestamp").isNotNull()
    )
    return (
        agg_by_month(
            rows,
            "block_timestamp",
            F.sum(wide("gas") * wide("gas_price")).cast(WIDE).alias("fee_ceiling_wei"),
            F.count(F.lit(1)).alias("tx_count"),
        )
        .select(
            "month",
            "fee_ceiling_wei",
            (F.col("fee_ceiling_wei").cast("double") / F.lit(float(WEI_PER_ETHER))).alias(
                "fee_ceiling_ether"
            ),
            "tx_count",
        )
    )


MONTHLY_FEE_CEILING_SQL = """
SELECT strftime(DATE '1970-01-01' + CAST(block_timestamp // 86400 AS INTEGER), '%Y-%m') AS month,
       sum(CAST(gas AS HUGEINT) * gas_price)::DECIMAL(38,0) AS fee_ceiling_wei,
       CAST(sum(CAST(gas AS HUGEINT) * gas_price) AS DOUBLE) / 1e18 AS fee_ceiling_ether,
       count(*) AS tx_count
FROM eth_transactions
WHERE gas IS NOT NULL AND gas_price IS NOT NULL AND block_timestamp IS NOT NULL
GROUP BY 1
"""


def monthly_new_addresses(tx: DataFrame) -> DataFrame:
    """Addresses seen for the first time per UTC month (as sender or recipient).

    Each address's first appearance is a partially aggregated minimum over
    its rows (a hot address costs one row per task), then first months are
    counted.  The empty recipient is not an address.
    """
    dated = tx.where(F.col("block_timestamp").isNotNull())
    appearances = dated.select(
        F.explode(
            F.array(
                F.struct(
                    F.col("from_address").alias("address"), F.col("block_timestamp").alias("ts")
                ),
                F.struct(
                    F.col("to_address").alias("address"), F.col("block_timestamp").alias("ts")
                ),
            )
        ).alias("a")
    ).select("a.*")
    first_seen = (
        appearances.where(F.col("address").isNotNull() & (F.col("address") != ""))
        .groupBy("address")
        .agg(F.min("ts").alias("first_ts"))
    )
    return agg_by_month(first_seen, "first_ts", F.count(F.lit(1)).alias("new_addresses"))


MONTHLY_NEW_ADDRESSES_SQL = """
WITH a AS (
  SELECT from_address AS address, block_timestamp AS ts FROM eth_transactions
  WHERE block_timestamp IS NOT NULL
  UNION ALL
  SELECT to_address, block_timestamp FROM eth_transactions WHERE block_timestamp IS NOT NULL
), f AS (SELECT address, min(ts) AS ts FROM a WHERE address IS NOT NULL AND address <> '' GROUP BY address)
SELECT strftime(DATE '1970-01-01' + CAST(ts // 86400 AS INTEGER), '%Y-%m') AS month,
       count(*) AS new_addresses
FROM f GROUP BY 1
"""


def monthly_measures(tx: DataFrame) -> DataFrame:
    """One pass over the transactions for all monthly means and counts.

    Per UTC month: rows with a timestamp, and the exact sum and count of the
    non-null values and gas prices among them.  The monthly count, mean
    value and mean gas price all derive from this one aggregate.
    """
    return agg_by_month(
        tx.where(F.col("block_timestamp").isNotNull()),
        "block_timestamp",
        F.count(F.lit(1)).alias("tx_count"),
        exact_sum("value").alias("value_sum"),
        F.count("value").alias("value_n"),
        exact_sum("gas_price").alias("gas_price_sum"),
        F.count("gas_price").alias("gas_price_n"),
    )


def monthly_results(measures: DataFrame) -> dict[str, DataFrame]:
    """monthly_tx_count, monthly_avg_value and monthly_avg_gas_price from
    :func:`monthly_measures` (a month without values has no mean row)."""
    return {
        "monthly_tx_count": measures.select("month", "tx_count"),
        "monthly_avg_value": measures.where(F.col("value_n") > 0).select(
            "month",
            (F.col("value_sum").cast("double") / F.col("value_n") / F.lit(float(GWEI))).alias(
                "avg_value_gwei"
            ),
        ),
        "monthly_avg_gas_price": measures.where(F.col("gas_price_n") > 0).select(
            "month",
            (F.col("gas_price_sum").cast("double") / F.col("gas_price_n")).alias("avg_gas_price"),
        ),
    }


def sender_cohort_retention(tx: DataFrame) -> DataFrame:
    """How many of the senders who joined in each month still send in later months.

    A sender joins in the month of its first transfer.  Each sender becomes one row with
    its months, which holds at most one entry for each month of the ledger.
    """
    day = utc_date("block_timestamp")
    months = (
        tx.where(F.col("block_timestamp").isNotNull() & (F.col("from_address") != ""))
        .groupBy("from_address")
        .agg(F.collect_set(F.year(day) * 12 + F.month(day) - 1).alias("months"))
    )
    joined = F.array_min("months").alias("joined")
    counts = (
        months.select(joined, F.explode("months").alias("month"))
        .groupBy("joined", (F.col("month") - F.col("joined")).alias("months_since"))
        .agg(F.count(F.lit(1)).alias("senders"))
    )
    # All of a cohort send in its first month.
    cohort_size = F.max("senders").over(Window.partitionBy("joined"))
    label = month_key_label((F.floor(F.col("joined") / 12) * 100 + F.col("joined") % 12 + 1).cast("int"))
    return counts.select(
        label.alias("cohort"),
        "months_since",
        "senders",
        cohort_size.alias("cohort_size"),
        (F.col("senders") / cohort_size).alias("retention"),
    )


SENDER_COHORT_RETENTION_SQL = """
WITH m AS (
  SELECT DISTINCT from_address AS a,
         date_trunc('month', DATE '1970-01-01' + CAST(block_timestamp // 86400 AS INTEGER)) AS month
  FROM eth_transactions WHERE block_timestamp IS NOT NULL AND from_address <> ''
), j AS (SELECT a, month, min(month) OVER (PARTITION BY a) AS joined FROM m),
s AS (SELECT joined, count(DISTINCT a) AS size FROM j GROUP BY joined)
SELECT strftime(j.joined, '%Y-%m') AS cohort,
       CAST(date_diff('month', j.joined, month) AS INTEGER) AS months_since,
       count(*) AS senders, size AS cohort_size, count(*) / size AS retention
FROM j JOIN s USING (joined) GROUP BY j.joined, month, size
"""
