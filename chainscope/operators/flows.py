"""Where ether goes over time: holdings, holding times, and funds traced onwards.

All three follow addresses through time with running sums.  An address's moves are first
summed within each day, then the days are summed, so that no task has to hold the whole
history of a busy exchange.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chainscope.functions.calendar import SECONDS_PER_DAY, month_key_label, utc_month_key
from chainscope.functions.units import WIDE, exact_sum, wide_lit
from chainscope.operators.common import numbered
from chainscope.session import new_work_dir, shuffles_released, stored

FIRST, NOW = Window.unboundedPreceding, Window.currentRow


def dated(tx: DataFrame) -> DataFrame:
    """Transfers with a value and a time."""
    return tx.where(F.col("value").isNotNull() & F.col("block_timestamp").isNotNull())


# --- holdings at month ends -------------------------------------------------

def monthly_changes(tx: DataFrame) -> DataFrame:
    """(address, month, change): wei received less wei sent, for active months only.

    What names no address ('' or null) has rows too, so that every month has one.
    """
    ends = F.posexplode(F.array("to_address", "from_address")).alias("end", "address")
    change = F.when(F.col("end") == 0, F.col("value")).otherwise(-F.col("value"))
    changes = dated(tx).select(ends, utc_month_key("block_timestamp").alias("month"), "value")
    return changes.groupBy("address", "month").agg(exact_sum(change).alias("change"))


def month_end_top_holders(tx: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` addresses with the largest holdings at the end of each month.

    A holding stays as it is until the address is active again.  Of all holdings that
    last over the same months only the ``k`` largest can rank in any of them, so only
    those are repeated for each month.  The sum of all holdings above 0 follows from
    its monthly changes.
    """
    address = Window.partitionBy("address").orderBy("month")
    holding = F.sum("change").over(address.rowsBetween(FIRST, NOW)).cast(WIDE)
    holdings = stored(
        monthly_changes(tx)
        .withColumn("holding_wei", holding)
        .withColumn("until", F.lead("month").over(address))
        .withColumn("before", F.lag("holding_wei").over(address))
        .drop("change"),
        "month_end_holdings",
    )
    above = lambda c: F.greatest(F.coalesce(c, wide_lit(0)), wide_lit(0))
    # A month in which no address was active still counts.
    somebody = F.col("address") != ""
    grown = F.when(somebody, (above("holding_wei") - above("before")).cast(WIDE))
    months = holdings.where("month is not null").groupBy("month").agg(F.sum(grown).cast(WIDE).alias("grown"))
    in_order = Window.orderBy("month").rowsBetween(FIRST, NOW)
    totals = months.withColumn("total", F.sum("grown").over(in_order))

    largest = [F.desc("holding_wei"), F.col("address")]
    alike = Window.partitionBy("month", "until").orderBy(*largest)
    lasting = holdings.where(somebody & (F.col("holding_wei") > 0))
    lasting = lasting.withColumn("place", F.row_number().over(alike)).where(F.col("place") <= k)
    lasting = lasting.select("address", "holding_wei", F.col("month").alias("since"), "until")
    holds = (F.col("month") >= F.col("since")) & (F.col("until").isNull() | (F.col("month") < F.col("until")))
    rank = F.row_number().over(Window.partitionBy("month").orderBy(*largest))
    return (
        F.broadcast(totals)
        .join(lasting, holds)
        .withColumn("rank", rank)
        .where(F.col("rank") <= k)
        .select(
            month_key_label("month").alias("month"),
            "rank",
            "address",
            "holding_wei",
            (F.col("holding_wei").cast("double") / F.col("total").cast("double")).alias("share"),
        )
    )


MONTH_END_TOP_HOLDERS_SQL = """
WITH t AS (
  SELECT from_address, to_address, CAST(value AS HUGEINT) AS value,
         strftime(DATE '1970-01-01' + CAST(block_timestamp // 86400 AS INTEGER), '%Y-%m') AS month
  FROM eth_transactions WHERE value IS NOT NULL AND block_timestamp IS NOT NULL
), c AS (
  SELECT address, month, sum(value) AS change FROM (
    SELECT to_address AS address, month, value FROM t
    UNION ALL SELECT from_address, month, -value FROM t) WHERE address <> '' GROUP BY ALL
), m AS (SELECT DISTINCT month FROM t), h AS (
  SELECT m.month, c.address, sum(c.change) AS holding FROM m JOIN c ON c.month <= m.month
  GROUP BY ALL HAVING sum(c.change) > 0
), r AS (
  SELECT month, row_number() OVER (PARTITION BY month ORDER BY holding DESC, address) AS rank,
         address, holding, sum(holding) OVER (PARTITION BY month) AS total FROM h
)
SELECT month, CAST(rank AS INTEGER) AS rank, address, holding::DECIMAL(38,0) AS holding_wei,
       CAST(holding AS DOUBLE) / CAST(total AS DOUBLE) AS share
FROM r WHERE rank <= 10
"""


# --- balances that never fall below 0 ----------------------------------------

def _on_days(moves: DataFrame) -> DataFrame:
    """``moves`` (ts, ...) with the ``_day`` of each.

    A join on the day would ask for one that isn't null, on its own side only.  Asked for
    here, it leaves all uses of the moves with the same plan, so that they share a shuffle.
    """
    return moves.withColumn("_day", F.floor(F.col("ts") / SECONDS_PER_DAY)).where("_day is not null")


def covered(moves: DataFrame, *order: str | Column) -> DataFrame:
    """``moves`` (address, ts, delta, ...) with the balance each address ``had`` before
    and ``has`` after each move.

    Moves follow each other by ts and ``order``.  A balance never falls below 0: what it
    doesn't cover is left out, and later receipts don't make up for it.
    """
    moves = _on_days(moves)
    day = Window.partitionBy("address", "_day").orderBy("ts", *order)
    so_far = day.rowsBetween(FIRST, NOW)
    moves = moves.withColumn("_sum", F.sum("delta").over(so_far).cast(WIDE))
    moves = moves.withColumn("_low", F.min("_sum").over(so_far))
    moves = moves.withColumn("_lower", F.min("_sum").over(day.rowsBetween(FIRST, -1)))

    # A balance equals the plain sum, raised by its lowest point below 0 so far.
    zero = wide_lit(0)
    earlier = Window.partitionBy("address").orderBy("_day").rowsBetween(FIRST, -1)
    days = moves.groupBy("address", "_day").agg(exact_sum("delta").alias("total"), F.min("_sum").alias("low"))
    days = days.withColumn("opening", F.coalesce(F.sum("total").over(earlier).cast(WIDE), zero))
    lowest = F.least(zero, F.min((F.col("opening") + F.col("low")).cast(WIDE)).over(earlier))
    days = days.select("address", "_day", (F.col("opening") - lowest).cast(WIDE).alias("_start"))

    # Both balances come from the same order of rows, as moves may be alike in it.
    has = F.col("_start") + F.col("_sum") - F.least(zero, (F.col("_start") + F.col("_low")).cast(WIDE))
    had = F.col("_start") + F.col("_sum") - F.col("delta") - F.least(zero, (F.col("_start") + F.col("_lower")).cast(WIDE))
    return (
        moves.join(days, ["address", "_day"])
        .withColumn("has", has.cast(WIDE))
        .withColumn("had", had.cast(WIDE))
        .drop("_day", "_sum", "_low", "_lower", "_start")
    )


# --- funds traced onwards ----------------------------------------------------

def trace_funds(tx: DataFrame, sources: DataFrame) -> DataFrame:
    """Follow the ether paid to the ``sources`` (address) to where it ends up.

    All that a source receives is traced.  An address that holds traced ether sends that
    on before any other, from the second after its receipt, and among its transfers of
    one second to the smaller recipient first.  Transfers of an address to itself, and
    those without a value or time, don't count.

    Returns each address that still holds traced ether: whether it is a source itself,
    the traced wei that it received, sent on and holds, and when it last received some.
    The recipient '' stands for contracts created with ether; it sends nothing on.
    Summed over all rows, held_wei is what the sources received less what they received
    from traced ether.

    Amounts are found in rounds.  Each round looks again at the addresses that turned out
    to receive more than the round before knew, and writes only what they send on more.
    """
    spark = tx.sparkSession
    job = "funds_traced"
    tx = dated(tx).where((F.col("value") > 0) & (F.col("from_address") != F.col("to_address")))
    addresses, number = numbered(tx.select(F.explode(F.array("from_address", "to_address")).alias("address")).distinct())
    nobody = number(F.lit(""))
    sources = sources.where("address != ''").select(number("address").alias("to"), F.lit(True).alias("source")).distinct()

    # Of one second, an address's transfers are numbered in the order of their recipients.
    second = Window.partitionBy("address", "ts").orderBy("to_address")
    transfers = (
        tx.select(number("from_address").alias("address"), "to_address", F.col("block_timestamp").alias("ts"), "value")
        .withColumn("place", F.dense_rank().over(second))
        .groupBy("address", "ts", "place", number("to_address").alias("to"))
        .agg(exact_sum("value").alias("wei"))
        .join(sources, "to", "left")
        .select("address", "ts", "place", "to", F.coalesce("source", F.lit(False)).alias("source"), "wei")
    )
    transfers = stored(transfers, job)
    receipt = F.col("to").alias("address"), "ts", "wei"
    paid = stored(transfers.where("source").select(*receipt), job)
    # A source's receipts are all known, so what it gets from others needs no recipient.
    sends = transfers.where(F.col("address") != nobody).select(
        "address", "ts", "place", F.when(~F.col("source"), F.col("to")).alias("to"), "wei"
    )

    path = new_work_dir(spark, job)
    sent_on = spark.createDataFrame([], sends.schema)
    news = paid
    while not news.isEmpty():
        # What an address sent until its first new receipt stays as it is.
        again = stored(news.groupBy("address").agg(F.min("ts").alias("since")), job)
        later = F.col("ts") > F.col("since")
        known = sent_on.join(again, "address")
        balance = paid.union(sent_on.where("to is not null").select(*receipt)).join(again, "address")
        balance = balance.union(known.where(~later).select("address", "ts", (-F.col("wei")).cast(WIDE), "since"))
        balance = balance.groupBy("address", F.greatest("ts", "since").alias("ts")).agg(exact_sum("wei").alias("delta"))

        no = F.lit(None)
        moves = sends.join(again, "address").where(later).select("address", "ts", "place", "to", (-F.col("wei")).cast(WIDE).alias("delta"))
        moves = moves.union(balance.select("address", "ts", no.cast("int"), no.cast("long"), "delta"))
        moves = covered(moves, F.col("place").asc_nulls_last(), "to").where("place is not null and had > has")
        known = known.where(later).groupBy("address", "ts", "place").agg(exact_sum("wei").alias("known"))
        more = F.col("had") - F.col("has") - F.coalesce("known", wide_lit(0))
        found = moves.join(known, ["address", "ts", "place"], "left").select(
            "address", "ts", "place", "to", more.cast(WIDE).alias("wei")
        )
        with shuffles_released(spark):
            found.where("wei > 0").write.parquet(f"{path}/{(step := uuid4().hex)}")
        found = spark.read.schema(sends.schema).parquet(f"{path}/{step}")
        sent_on = spark.read.schema(sends.schema).parquet(f"{path}/*")
        news = found.where(F.col("to") != nobody).select(*receipt)

    received = paid.withColumn("source", F.lit(True)).union(
        sent_on.where("to is not null").select(*receipt, F.lit(False))
    )
    received = received.groupBy("address", "source").agg(
        exact_sum("wei").alias("received_wei"), F.timestamp_seconds(F.max("ts")).alias("last_received")
    )
    sent = sent_on.groupBy("address").agg(exact_sum("wei").alias("sent_wei"))
    sent_wei = F.coalesce("sent_wei", wide_lit(0))
    held = (
        received.join(sent, "address", "left")
        .withColumn("sent_wei", sent_wei)
        .withColumn("held_wei", (F.col("received_wei") - sent_wei).cast(WIDE))
        .where("held_wei > 0")
        .withColumnRenamed("address", "id")
    )
    return addresses.join(held, "id").select("address", "source", "received_wei", "sent_wei", "held_wei", "last_received")


# --- how long ether rests ------------------------------------------------------

def _placed(sent: DataFrame, days: DataFrame) -> DataFrame:
    """``sent`` (address, month, upto) with the day of receipts that holds the last wei of
    the first ``upto`` that the address received, and what it received before that day."""
    marks = sent.select("address", "month", "upto", F.lit(None).alias("day"))
    marks = marks.union(days.select("address", F.lit(None), "upto", F.struct("_day", "earlier", "moments")))
    # A mark stands before the day that reaches its amount.
    onwards = Window.partitionBy("address").orderBy("upto", F.col("month").isNull())
    day = F.first("day", ignorenulls=True).over(onwards.rowsBetween(NOW, Window.unboundedFollowing))
    return marks.withColumn("day", day).where("month is not null").select("address", "month", "upto", "day.*")


def ether_holding_time(tx: DataFrame) -> DataFrame:
    """How long ether had rested at an address when it was sent on, per month.

    Every address sends on first what it received first; of one second, receipts come
    before sends.  What an address sends without having received it has no known age.

    The age of the wei sent in a month is the sum of the moments at which they were sent
    less the sum of those at which they were received.  As ether leaves in the order of
    its receipt, the latter is a difference of running sums over the receipts, and needs
    to be looked up only once for each address and month.
    """
    job = "holding_time"
    tx = dated(tx).where((F.col("value") > 0) & (F.col("from_address") != F.col("to_address")))
    _, number = numbered(tx.select(F.explode(F.array("from_address", "to_address")).alias("address")).distinct())
    ends = F.posexplode(F.array(number("to_address"), number("from_address"))).alias("end", "address")
    is_sent = F.col("end") == 1
    moves = tx.select(ends, F.col("block_timestamp").alias("ts"), "value").select(
        "address",
        "ts",
        F.when(is_sent, -F.col("value")).otherwise(F.col("value")).cast(WIDE).alias("delta"),
        is_sent.alias("sent"),
    )
    aged = (F.col("had") - F.col("has")).cast(WIDE)
    sent = covered(moves, "sent").where("sent").withColumn("aged", aged)
    sent = sent.groupBy("address", utc_month_key("ts").alias("month")).agg(
        exact_sum("aged").alias("aged"),
        exact_sum(-F.col("delta") - F.col("aged")).alias("unaged"),
        F.sum(F.col("aged").cast("double") * F.col("ts")).alias("sent_at"),
    )
    sent = stored(sent, job)
    months = Window.partitionBy("address").orderBy("month")
    upto = F.sum("aged").over(months.rowsBetween(FIRST, NOW)).cast(WIDE)
    marks = sent.where("aged > 0").select("address", "month", upto.alias("upto"))

    receipts = tx.select(number("to_address").alias("address"), F.col("block_timestamp").alias("ts"), F.col("value").alias("delta"))
    day = Window.partitionBy("address", "_day").orderBy("ts").rowsBetween(FIRST, NOW)
    receipts = _on_days(receipts).withColumn("so_far", F.sum("delta").over(day).cast(WIDE))
    moment = F.sum(F.col("delta").cast("double") * F.col("ts"))
    days = receipts.groupBy("address", "_day").agg(F.max("so_far").alias("wei"), moment.alias("moment"))
    upto = Window.partitionBy("address").orderBy("_day").rowsBetween(FIRST, NOW)
    days = days.withColumn("upto", F.sum("wei").over(upto).cast(WIDE))
    days = days.withColumn("earlier", (F.col("upto") - F.col("wei")).cast(WIDE))
    days = days.withColumn("moments", F.sum("moment").over(upto) - F.col("moment"))

    before = F.col("so_far") - F.col("delta")
    used = F.least(F.col("delta"), (F.col("upto") - F.col("earlier") - before).cast(WIDE))
    received = (
        _placed(marks, days)
        .join(receipts, ["address", "_day"])
        .where(used > 0)
        # A month's mark is on one day, whose receipts are in one place already.
        .groupBy("address", "_day", "month", "moments")
        .agg(F.sum(used.cast("double") * F.col("ts")).alias("partly"))
        .select("address", "month", (F.col("moments") + F.col("partly")).alias("received"))
    )
    received_at = F.col("received") - F.coalesce(F.lag("received").over(months), F.lit(0.0))
    received = received.withColumn("received_at", received_at).groupBy("month").agg(F.sum("received_at").alias("received_at"))

    ages = (
        sent.groupBy("month")
        .agg(exact_sum("aged").alias("aged_wei"), exact_sum("unaged").alias("unaged_wei"), F.sum("sent_at").alias("sent_at"))
        .join(received, "month", "left")
        .withColumn("seconds", F.col("sent_at") - F.coalesce("received_at", F.lit(0.0)))
    )
    days_each = F.try_divide(F.col("seconds"), F.col("aged_wei").cast("double") * SECONDS_PER_DAY)
    return ages.select(month_key_label("month").alias("month"), "aged_wei", "unaged_wei", days_each.alias("avg_days"))
