"""Income of reported scam addresses.

The registry is flattened to (entry, address) pairs.  Scam-income jobs first
aggregate the non-zero transfers by recipient (and month where needed), so
the join with the registry works on one row per recipient and month rather
than on every transfer, and a hot recipient costs one row per task.  The
registry side grows with the data, so no broadcast is forced: adaptive
execution broadcasts it when its measured size allows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainscope.functions.calendar import month_key_label, utc_month_key, utc_timestamp
from chainscope.functions.units import WEI_PER_ETHER, WIDE, exact_sum, trunc_div
from chainscope.operators.common import nonzero_value


def recode_category(c: str = "category"):
    """The registry's older spelling ``Scam`` reads ``Scamming`` (exact match)."""
    return F.when(F.col(c) == F.lit("Scam"), F.lit("Scamming")).otherwise(F.col(c))


def scam_addresses(registry: DataFrame) -> DataFrame:
    """One row per entry and listed address, the old category spelling recoded.

    ``explode`` (not ``explode_outer``) gives no row for an empty list and
    two rows for an address listed twice.
    """
    return registry.select(
        "scam_id",
        "name",
        "url",
        "coin",
        recode_category().alias("category"),
        F.coalesce(F.col("subcategory"), F.lit("")).alias("subcategory"),
        F.explode("addresses").alias("address"),
        "status",
    )


SCAM_ADDRESSES_SQL = """
SELECT scam_id, name, url, coin,
       CASE WHEN category = 'Scam' THEN 'Scamming' ELSE category END AS category,
       coalesce(subcategory, '') AS subcategory, unnest(addresses) AS address, status
FROM scam_registry
"""


def entry_addresses(registry: DataFrame) -> DataFrame:
    """Distinct (entry, address) pairs with the recoded category."""
    return registry.select(
        "scam_id",
        "name",
        recode_category().alias("category"),
        "status",
        F.explode(F.array_distinct("addresses")).alias("address"),
    )


def listed_addresses(registry: DataFrame) -> DataFrame:
    """Every address the registry lists, exactly as listed (one column)."""
    return registry.select(F.explode("addresses").alias("address"))


def only_listed(pre_aggregated: DataFrame, registry: DataFrame) -> DataFrame:
    """Keep rows of an aggregate keyed by ``address`` whose address is listed.

    Written after the aggregate on purpose: Catalyst moves a semi join below
    an aggregate only when the registry passes the broadcast size check, so
    with a small registry raw transfers are filtered (scam payments are a
    small share of all rows) before anything is shuffled, and with a large
    one the join waits until the transfers are aggregated.
    """
    return pre_aggregated.join(listed_addresses(registry), "address", "left_semi")


def _monthly_payments(tx: DataFrame) -> DataFrame:
    """Non-zero dated transfers reduced to (recipient, month): wei and count."""
    return (
        nonzero_value(tx)
        .where(F.col("block_timestamp").isNotNull())
        .groupBy(
            F.col("to_address").alias("address"), utc_month_key("block_timestamp").alias("month")
        )
        .agg(exact_sum("value").alias("wei"), F.count(F.lit(1)).alias("n"))
    )


def _income_columns(sum_col: str = "wei", n_col: str = "n"):
    total = F.sum(sum_col).cast(WIDE)
    return total, F.sum(n_col).cast("bigint")


def _shape_monthly(joined: DataFrame) -> DataFrame:
    total, n = _income_columns()
    agg = joined.groupBy("category", "month").agg(total.alias("wei"), n.alias("tx_count"))
    ether = F.col("wei").cast("double") / F.lit(float(WEI_PER_ETHER))
    return agg.select(
        "category",
        month_key_label("month").alias("month"),
        ether.alias("total_ether"),
        trunc_div("wei", WEI_PER_ETHER).alias("total_ether_whole"),
        "tx_count",
        (ether / F.col("tx_count")).alias("avg_ether"),
    )


def scam_monthly(tx: DataFrame, registry: DataFrame, dedupe: bool = False) -> DataFrame:
    """Ether paid into scam addresses per category and UTC month.

    Every (category, address) pair from the flattened registry is a match
    target, so an address listed n times counts each payment n times; with
    ``dedupe=True`` the pairs are made distinct first.
    """
    pairs = scam_addresses(registry).select("category", "address")
    if dedupe:
        pairs = pairs.distinct()
    joined = only_listed(_monthly_payments(tx), registry).join(pairs, "address")
    return _shape_monthly(joined)


SCAM_MONTHLY_SQL = """
WITH pairs AS (
  SELECT CASE WHEN category = 'Scam' THEN 'Scamming' ELSE category END AS category,
         unnest(addresses) AS address FROM scam_registry
), m AS (
  SELECT p.category,
         strftime(DATE '1970-01-01' + CAST(t.block_timestamp // 86400 AS INTEGER), '%Y-%m') AS month,
         sum(CAST(t.value AS HUGEINT)) AS wei, count(*) AS tx_count
  FROM eth_transactions t JOIN pairs p ON t.to_address = p.address
  WHERE t.value IS NOT NULL AND t.value <> 0 AND t.block_timestamp IS NOT NULL
  GROUP BY 1, 2
)
SELECT category, month, CAST(wei AS DOUBLE) / 1e18 AS total_ether,
       CAST(wei // 1000000000000000000 AS BIGINT) AS total_ether_whole, tx_count,
       CAST(wei AS DOUBLE) / 1e18 / tx_count AS avg_ether
FROM m
"""

SCAM_MONTHLY_DISTINCT_SQL = """
WITH pairs AS (
  SELECT DISTINCT CASE WHEN category = 'Scam' THEN 'Scamming' ELSE category END AS category,
         unnest(addresses) AS address FROM scam_registry
), m AS (
  SELECT p.category,
         strftime(DATE '1970-01-01' + CAST(t.block_timestamp // 86400 AS INTEGER), '%Y-%m') AS month,
         sum(CAST(t.value AS HUGEINT)) AS wei, count(*) AS tx_count
  FROM eth_transactions t JOIN pairs p ON t.to_address = p.address
  WHERE t.value IS NOT NULL AND t.value <> 0 AND t.block_timestamp IS NOT NULL
  GROUP BY 1, 2
)
SELECT category, month, CAST(wei AS DOUBLE) / 1e18 AS total_ether,
       CAST(wei // 1000000000000000000 AS BIGINT) AS total_ether_whole, tx_count,
       CAST(wei AS DOUBLE) / 1e18 / tx_count AS avg_ether
FROM m
"""


def scam_income_by_status(tx: DataFrame, registry: DataFrame) -> DataFrame:
    """Scam income per category and the entry's reported status."""
    pairs = scam_addresses(registry).select("category", "status", "address")
    per_recipient = (
        nonzero_value(tx)
        .groupBy(F.col("to_address").alias("address"))
        .agg(exact_sum("value").alias("wei"), F.count(F.lit(1)).alias("n"))
    )
    total, n = _income_columns()
    return (
        only_listed(per_recipient, registry)
        .join(pairs, "address")
        .groupBy("category", "status")
        .agg(total.alias("wei"), n.alias("tx_count"))
        .select(
            "category",
            "status",
            (F.col("wei").cast("double") / F.lit(float(WEI_PER_ETHER))).alias("total_ether"),
            "tx_count",
        )
    )


SCAM_INCOME_BY_STATUS_SQL = """
WITH pairs AS (
  SELECT CASE WHEN category = 'Scam' THEN 'Scamming' ELSE category END AS category, status,
         unnest(addresses) AS address FROM scam_registry
)
SELECT p.category, p.status, CAST(sum(CAST(t.value AS HUGEINT)) AS DOUBLE) / 1e18 AS total_ether,
       count(*) AS tx_count
FROM eth_transactions t JOIN pairs p ON t.to_address = p.address
WHERE t.value IS NOT NULL AND t.value <> 0
GROUP BY 1, 2
"""


def scam_category_totals(tx: DataFrame, registry: DataFrame) -> DataFrame:
    """Total scam income per category over the whole ledger, richest first."""
    pairs = scam_addresses(registry).select("category", "address")
    per_recipient = (
        nonzero_value(tx)
        .groupBy(F.col("to_address").alias("address"))
        .agg(exact_sum("value").alias("wei"), F.count(F.lit(1)).alias("n"))
    )
    total, n = _income_columns()
    return (
        only_listed(per_recipient, registry)
        .join(pairs, "address")
        .groupBy("category")
        .agg(total.alias("total_wei"), n.alias("tx_count"))
        .select(
            "category",
            "total_wei",
            (F.col("total_wei").cast("double") / F.lit(float(WEI_PER_ETHER))).alias("total_ether"),
            "tx_count",
        )
        .orderBy(F.col("total_wei").desc(), F.col("category"))
    )


SCAM_CATEGORY_TOTALS_SQL = """
WITH pairs AS (
  SELECT CASE WHEN category = 'Scam' THEN 'Scamming' ELSE category END AS category,
         unnest(addresses) AS address FROM scam_registry
)
SELECT p.category, sum(CAST(t.value AS HUGEINT))::DECIMAL(38,0) AS total_wei,
       CAST(sum(CAST(t.value AS HUGEINT)) AS DOUBLE) / 1e18 AS total_ether, count(*) AS tx_count
FROM eth_transactions t JOIN pairs p ON t.to_address = p.address
WHERE t.value IS NOT NULL AND t.value <> 0
GROUP BY 1 ORDER BY total_wei DESC, category
"""


def _entry_payments(tx: DataFrame, registry: DataFrame, dated: bool) -> DataFrame:
    rows = nonzero_value(tx)
    if dated:
        rows = rows.where(F.col("block_timestamp").isNotNull())
    per_recipient = rows.groupBy(F.col("to_address").alias("address")).agg(
        exact_sum("value").alias("wei"),
        F.count(F.lit(1)).alias("n"),
        F.min("block_timestamp").alias("first_ts"),
        F.max("block_timestamp").alias("last_ts"),
    )
    return only_listed(per_recipient, registry).join(entry_addresses(registry), "address")


def scam_top_entries(tx: DataFrame, registry: DataFrame, k: int = 10) -> DataFrame:
    """The k registry entries that received the most wei at their addresses."""
    per_entry = (
        _entry_payments(tx, registry, dated=False)
        .groupBy("scam_id", "name", "category")
        .agg(
            F.sum("wei").cast(WIDE).alias("total_wei"),
            F.sum("n").cast("bigint").alias("tx_count"),
        )
    )
    return per_entry.orderBy(F.col("total_wei").desc(), F.col("scam_id")).limit(k)


SCAM_TOP_ENTRIES_SQL = """
WITH e AS (
  SELECT DISTINCT scam_id, name, CASE WHEN category = 'Scam' THEN 'Scamming' ELSE category END AS category,
         unnest(addresses) AS address FROM scam_registry
)
SELECT e.scam_id, e.name, e.category, sum(CAST(t.value AS HUGEINT))::DECIMAL(38,0) AS total_wei,
       count(*) AS tx_count
FROM eth_transactions t JOIN e ON t.to_address = e.address
WHERE t.value IS NOT NULL AND t.value <> 0
GROUP BY 1, 2, 3 ORDER BY total_wei DESC, scam_id LIMIT 10
"""


def scam_first_last_payment(tx: DataFrame, registry: DataFrame) -> DataFrame:
    """First and last payment time, payment count and wei per paid entry."""
    return (
        _entry_payments(tx, registry, dated=True)
        .groupBy("scam_id")
        .agg(
            utc_timestamp(F.min("first_ts")).alias("first_payment"),
            utc_timestamp(F.max("last_ts")).alias("last_payment"),
            F.sum("n").cast("bigint").alias("payments"),
            F.sum("wei").cast(WIDE).alias("total_wei"),
        )
    )


SCAM_FIRST_LAST_PAYMENT_SQL = """
WITH e AS (SELECT DISTINCT scam_id, unnest(addresses) AS address FROM scam_registry)
SELECT e.scam_id, to_timestamp(min(t.block_timestamp)) AS first_payment,
       to_timestamp(max(t.block_timestamp)) AS last_payment, count(*) AS payments,
       sum(CAST(t.value AS HUGEINT))::DECIMAL(38,0) AS total_wei
FROM eth_transactions t JOIN e ON t.to_address = e.address
WHERE t.value IS NOT NULL AND t.value <> 0 AND t.block_timestamp IS NOT NULL
GROUP BY 1
"""


def scam_victim_counts(tx: DataFrame, registry: DataFrame) -> DataFrame:
    """Distinct paying senders per scam category and UTC month.

    Transfers are reduced to distinct (recipient, month, sender) triples
    before the join, and the registry to distinct (category, address) pairs,
    because a sender counts once however often it paid.
    """
    triples = (
        nonzero_value(tx)
        .where(F.col("block_timestamp").isNotNull())
        .select(
            F.col("to_address").alias("address"),
            utc_month_key("block_timestamp").alias("month"),
            "from_address",
        )
        .distinct()
    )
    pairs = scam_addresses(registry).select("category", "address").distinct()
    return (
        only_listed(triples, registry)
        .join(pairs, "address")
        .select("category", "month", "from_address")
        .distinct()
        .groupBy("category", "month")
        .agg(F.count("from_address").alias("victims"))
        .withColumn("month", month_key_label("month"))
    )


SCAM_VICTIM_COUNTS_SQL = """
WITH pairs AS (
  SELECT DISTINCT CASE WHEN category = 'Scam' THEN 'Scamming' ELSE category END AS category,
         unnest(addresses) AS address FROM scam_registry
)
SELECT p.category,
       strftime(DATE '1970-01-01' + CAST(t.block_timestamp // 86400 AS INTEGER), '%Y-%m') AS month,
       count(DISTINCT t.from_address) AS victims
FROM eth_transactions t JOIN pairs p ON t.to_address = p.address
WHERE t.value IS NOT NULL AND t.value <> 0 AND t.block_timestamp IS NOT NULL
GROUP BY 1, 2
"""


def scam_income_by_status_at_payment(
    tx: DataFrame, registry: DataFrame, history: DataFrame
) -> DataFrame:
    """Scam income by the status each entry had when it was paid.

    ``history`` holds status stretches per entry (scam_id, status,
    valid_from, valid_to) from the registry downloads.  Payments are first
    reduced to (recipient, time) with exact sums, matched to entries by
    their distinct addresses, then joined to the entry's stretches by
    scam_id with the payment time inside ``[valid_from, valid_to)``; an
    entry has only one stretch per download, so the range join fans out
    boundedly.  Payments before an entry's first download get status
    ``'unlisted'``.  Each payment counts once per entry listing its address.
    """
    per_time = (
        nonzero_value(tx)
        .where(F.col("block_timestamp").isNotNull())
        .groupBy(F.col("to_address").alias("address"), "block_timestamp")
        .agg(exact_sum("value").alias("wei"), F.count(F.lit(1)).alias("n"))
    )
    entries = entry_addresses(registry).select("scam_id", "category", "address")
    paid = only_listed(per_time, registry).join(entries, "address").select(
        "scam_id",
        "category",
        utc_timestamp("block_timestamp").alias("paid_at"),
        "wei",
        "n",
    )
    h = history.select(
        F.col("scam_id").alias("h_id"), F.col("status").alias("h_status"), "valid_from", "valid_to"
    )
    cond = (
        (F.col("scam_id") == F.col("h_id"))
        & (F.col("paid_at") >= F.col("valid_from"))
        & (F.col("valid_to").isNull() | (F.col("paid_at") < F.col("valid_to")))
    )
    joined = paid.join(h, cond, "left").select(
        "category",
        F.when(F.col("h_id").isNull(), F.lit("unlisted"))
        .otherwise(F.coalesce(F.col("h_status"), F.lit("unknown")))
        .alias("status_at_payment"),
        "wei",
        "n",
    )
    return joined.groupBy("category", "status_at_payment").agg(
        (F.sum("wei").cast("double") / F.lit(float(WEI_PER_ETHER))).alias("total_ether"),
        F.sum("n").cast("bigint").alias("tx_count"),
    )


def scam_listing_spelling_report(tx: DataFrame, registry: DataFrame) -> DataFrame:
    """Registry listings spelled differently from the ledger (case or padding).

    Exact matching, as the income jobs use, misses payments to a listing
    such as ``0xAB..`` or ``0xab.. `` (trailing space).  For each entry and
    listed address whose lower-cased, trimmed form differs from the listing,
    report the normalised address and the non-zero payments it received,
    i.e. what exact matching leaves out.  Payments are aggregated per
    recipient before the join.
    """
    listings = (
        registry.select("scam_id", F.explode(F.array_distinct("addresses")).alias("listed_address"))
        .withColumn("address", F.lower(F.trim("listed_address")))
        .where(F.col("listed_address") != F.col("address"))
    )
    paid = (
        nonzero_value(tx)
        .groupBy(F.col("to_address").alias("address"))
        .agg(F.count(F.lit(1)).alias("missed_payments"), exact_sum("value").alias("missed_wei"))
        # Below the aggregate when the listings can be broadcast.
        .join(listings.select("address"), "address", "left_semi")
    )
    return listings.join(paid, "address", "left").select(
        "scam_id",
        "listed_address",
        F.col("address").alias("ledger_address"),
        F.coalesce("missed_payments", F.lit(0)).cast("bigint").alias("missed_payments"),
        F.coalesce("missed_wei", F.lit(0).cast(WIDE)).cast(WIDE).alias("missed_wei"),
    )


SCAM_LISTING_SPELLING_REPORT_SQL = """
WITH l AS (
  SELECT DISTINCT scam_id, unnest(addresses) AS listed_address FROM scam_registry
), n AS (
  SELECT scam_id, listed_address, lower(trim(listed_address)) AS address FROM l
  WHERE listed_address <> lower(trim(listed_address))
), p AS (
  SELECT to_address, count(*) AS c, sum(CAST(value AS HUGEINT)) AS w FROM eth_transactions
  WHERE value IS NOT NULL AND value <> 0 GROUP BY to_address
)
SELECT n.scam_id, n.listed_address, n.address AS ledger_address,
       coalesce(p.c, 0) AS missed_payments, coalesce(p.w, 0)::DECIMAL(38,0) AS missed_wei
FROM n LEFT JOIN p ON p.to_address = n.address
"""
