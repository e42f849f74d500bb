"""Cases behind the scam registry: linked entries, scams that went offline, victims."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainscope.functions.units import WEI_PER_ETHER, WIDE, exact_sum, wide_lit
from chainscope.operators.common import nonzero_value
from chainscope.operators.graph import component_labels

#: White space in any script, at either end of a text.
OUTER_SPACE = r"^\p{IsWhite_Space}+|\p{IsWhite_Space}+$"
WEEK = 7 * 86400


def plain_address(address: Column) -> Column:
    """``address`` as the ledger spells it: lower case, without outer white space."""
    return F.translate(F.regexp_replace(address, OUTER_SPACE, ""), ascii_uppercase, ascii_lowercase)


def scam_operation_groups(tx: DataFrame, registry: DataFrame) -> DataFrame:
    """Registry entries joined into operations by the addresses that they share, and what
    each operation earned.

    Entries and addresses are the two kinds of vertices of one graph, and each of its
    connected groups is an operation.  A payment counts once, as its address is in one
    group only.
    """
    # Entries sort before addresses, so that a group is named after its smallest entry.
    entry = F.concat(F.lit("0"), F.col("scam_id"))
    listed = registry.select(entry.alias("entry"), F.explode("addresses").alias("listed"))
    listed = listed.select("entry", F.concat(F.lit("1"), plain_address(F.col("listed"))).alias("listed"))
    listed = listed.where(F.length("listed") > 1).distinct()
    links = listed.select(F.col("entry").alias("src"), F.col("listed").alias("dst"))
    vertices = registry.select(entry.alias("address")).union(listed.select("listed").distinct())
    labels = component_labels(vertices, links.union(links.select("dst", "src")))

    paid = nonzero_value(tx).groupBy(F.concat(F.lit("1"), "to_address").alias("address"))
    paid = paid.agg(F.count(F.lit(1)).alias("payments"), exact_sum("value").alias("wei"))
    is_entry = F.col("address").startswith("0")
    return (
        labels.join(paid.join(labels.select("address"), "address", "left_semi"), "address", "left")
        .groupBy(F.substring("label", 2, 2**31 - 1).alias("group_id"))
        .agg(
            F.count_if(is_entry).alias("entries"),
            F.count_if(~is_entry).alias("addresses"),
            F.coalesce(F.sum("payments"), F.lit(0)).alias("payments"),
            F.coalesce(exact_sum("wei"), wide_lit(0)).alias("total_wei"),
        )
    )


def offline_times(entries: DataFrame) -> DataFrame:
    """(scam_id, offline): the first download that lists an entry as offline after one
    that listed it as active."""
    active = F.min(F.when(F.col("status") == "Active", F.col("fetched_at")))
    seen = F.array_sort(F.collect_set(F.when(F.col("status") == "Offline", F.col("fetched_at"))))
    found = entries.groupBy("scam_id").agg(active.alias("active"), seen.alias("seen"))
    after = F.filter("seen", lambda at: at > F.col("active"))
    return found.select("scam_id", F.get(after, F.lit(0)).alias("offline")).where("offline is not null")


def scam_offline_event_study(tx: DataFrame, entries: DataFrame) -> DataFrame:
    """Scam income by week before and after each entry went offline.

    ``entries`` has a row for each registry download and entry.  Week 0 starts when the
    entry went offline.  A payment counts for each entry that ever listed its address;
    ``entries`` in the result counts those whose week lies within the ledger's time.
    """
    offline = offline_times(entries)
    listed = entries.select("scam_id", F.explode("addresses").alias("address")).distinct()
    # Microseconds, as downloads don't start on full seconds.
    week = lambda ts: F.floor((ts * 1_000_000 - F.unix_micros("offline")) / (WEEK * 1_000_000)).cast("int")

    first, last = tx.agg(F.min("block_timestamp"), F.max("block_timestamp")).first()
    ends = [week(F.lit(ts).cast("long")) for ts in (first, last)]
    weeks = offline.select(F.explode(F.sequence(*ends)).alias("week"))
    weeks = weeks.groupBy("week").agg(F.count(F.lit(1)).alias("entries"))

    paid = (
        tx.where((F.col("value") > 0) & F.col("block_timestamp").isNotNull())
        .groupBy(F.col("to_address").alias("address"), "block_timestamp")
        .agg(F.count(F.lit(1)).alias("payments"), exact_sum("value").alias("wei"))
        .join(listed.select("address"), "address", "left_semi")
    )
    income = paid.join(listed, "address").join(offline, "scam_id").groupBy(week(F.col("block_timestamp")).alias("week"))
    income = income.agg(F.sum("payments").alias("payments"), exact_sum("wei").alias("total_wei"))
    ether = F.col("total_wei").cast("double") / float(WEI_PER_ETHER)
    return income.join(weeks, "week").select(
        "week", "entries", "payments", "total_wei", (ether / F.col("entries")).alias("avg_ether")
    )


def scam_victim_losses(tx: DataFrame, registry: DataFrame) -> DataFrame:
    """What each victim paid to reported scams, what came back, and the loss that remains.

    A victim is an address that paid a listed address and isn't listed itself.  Each
    payment counts once, however many entries list its address.
    """
    pairs = registry.select("scam_id", F.explode("addresses").alias("scam")).where("scam != ''").distinct()
    scams = pairs.select("scam").distinct()
    moved = (
        tx.where(F.col("value") > 0)
        .groupBy("from_address", "to_address")
        .agg(F.count(F.lit(1)).alias("payments"), exact_sum("value").alias("wei"))
    )
    paid = moved.join(scams, F.col("to_address") == F.col("scam"), "left_semi").where("from_address != ''")
    paid = paid.join(scams, F.col("from_address") == F.col("scam"), "left_anti")
    entries = paid.join(pairs, F.col("to_address") == F.col("scam")).select("from_address", "scam_id").distinct()
    entries = entries.groupBy("from_address").agg(F.count(F.lit(1)).alias("scams"))
    paid = paid.groupBy("from_address").agg(F.sum("payments").alias("payments"), exact_sum("wei").alias("paid_wei"))
    returned = moved.join(scams, F.col("from_address") == F.col("scam"), "left_semi").groupBy("to_address")
    returned = returned.agg(exact_sum("wei").alias("returned_wei"))
    back = F.coalesce("returned_wei", wide_lit(0))
    return (
        paid.join(entries, "from_address")
        .join(returned, F.col("from_address") == F.col("to_address"), "left")
        .select(
            F.col("from_address").alias("address"),
            "payments",
            "scams",
            "paid_wei",
            back.alias("returned_wei"),
            (F.col("paid_wei") - back).cast(WIDE).alias("loss_wei"),
        )
    )


SCAM_VICTIM_LOSSES_SQL = """
WITH e AS (SELECT DISTINCT scam_id, unnest(addresses) AS scam FROM scam_registry),
s AS (SELECT DISTINCT scam FROM e WHERE scam <> ''),
t AS (SELECT from_address AS a, to_address AS b, CAST(value AS HUGEINT) AS v FROM eth_transactions WHERE value > 0),
p AS (SELECT a, count(*) AS payments, sum(v) AS paid FROM t
      WHERE b IN (FROM s) AND a NOT IN (FROM s) AND a <> '' GROUP BY a),
n AS (SELECT t.a, count(DISTINCT e.scam_id) AS scams FROM t JOIN e ON e.scam = t.b WHERE e.scam <> '' GROUP BY t.a),
r AS (SELECT b, sum(v) AS returned FROM t WHERE a IN (FROM s) GROUP BY b)
SELECT p.a AS address, p.payments, n.scams, p.paid::DECIMAL(38,0) AS paid_wei,
       coalesce(r.returned, 0)::DECIMAL(38,0) AS returned_wei,
       (p.paid - coalesce(r.returned, 0))::DECIMAL(38,0) AS loss_wei
FROM p JOIN n ON n.a = p.a LEFT JOIN r ON r.b = p.a
"""
