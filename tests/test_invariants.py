"""Laws between analyses, and independence from partitioning and time zone."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from chainscope.plans import jobs
from chainscope.sources import tables
from tests.oracle import normalised, spark_rows


def test_fork_days_sum_to_the_month(spark, sf_dir):
    days = jobs.fork_daily_activity(spark, sf_dir).agg(
        F.sum("tx_count").alias("n"), F.sum("total_gas_price").alias("gp")
    ).first()
    tx = tables.transactions(spark, sf_dir).where(
        (F.col("block_timestamp") >= 1506816000)
        & (F.col("block_timestamp") < 1509494400)
        & F.col("gas_price").isNotNull()
    )
    assert days.n == tx.count()
    avg = {r.month: r.avg_gas_price for r in jobs.monthly_avg_gas_price(spark, sf_dir).collect()}
    assert float(days.gp) == pytest.approx(avg["2017-10"] * days.n, rel=1e-9)


def test_days_sum_to_months(spark, sf_dir):
    daily = jobs.daily_tx_count(spark, sf_dir).groupBy(
        F.date_format("day", "yyyy-MM").alias("month")
    ).agg(F.sum("tx_count").alias("tx_count"))
    assert normalised(spark_rows(daily)) == normalised(spark_rows(jobs.monthly_tx_count(spark, sf_dir)))


def test_monthly_counts_sum_to_dated_rows(spark, sf_dir):
    total = jobs.monthly_tx_count(spark, sf_dir).agg(F.sum("tx_count")).first()[0]
    assert total == tables.transactions(spark, sf_dir).where(F.col("block_timestamp").isNotNull()).count()


def test_ether_ranking_is_truncated_wei_ranking(spark, sf_dir):
    from chainscope.operators import rankings

    tx = tables.transactions(spark, sf_dir)
    ranked = rankings.ranked_contracts_ether(tx, tables.contracts(spark, sf_dir)).collect()
    for r in ranked:
        assert r.total_ether == int(Decimal(r.total_wei) // 10**18)
    assert [r.rank for r in ranked] == list(range(1, len(ranked) + 1))


def test_active_address_law(spark, sf_dir):
    for r in jobs.monthly_active_addresses(spark, sf_dir).collect():
        assert max(r.senders, r.recipients) <= r.active <= r.senders + r.recipients


def test_net_flow_law(spark, sf_dir):
    net = jobs.address_net_flow(spark, sf_dir).agg(F.sum("net")).first()[0]
    to_empty = (
        tables.transactions(spark, sf_dir)
        .where((F.col("to_address") == "") & F.col("value").isNotNull())
        .agg(F.sum("value"))
        .first()[0]
        or 0
    )
    assert net == -to_empty


def test_miner_shares_sum_to_one(spark, sf_dir):
    sums = jobs.miner_monthly_share(spark, sf_dir).groupBy("month").agg(F.sum("share").alias("s"))
    assert all(abs(r.s - 1.0) < 1e-9 for r in sums.collect())


def test_audit_failures_match_quarantine(spark, sf_dir):
    audit = jobs.export_line_audit(spark, sf_dir).agg(
        F.sum(F.col("blank_lines") + F.col("wrong_width_lines") + F.col("bad_value_lines"))
    ).first()[0]
    assert audit == jobs.export_line_quarantine(spark, sf_dir).count()


@pytest.mark.parametrize(
    "name", ["monthly_tx_count", "scam_monthly", "fork_daily_activity", "daily_tx_count", "contract_block_load"]
)
def test_independent_of_zone_and_partitioning(spark, sf_dir, name):
    job = getattr(jobs, name)
    base = normalised(spark_rows(job(spark, sf_dir)))
    old_tz = spark.conf.get("spark.sql.session.timeZone")
    old_parts = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        assert normalised(spark_rows(job(spark, sf_dir))) == base
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        assert normalised(spark_rows(job(spark, sf_dir))) == base
    finally:
        spark.conf.set("spark.sql.session.timeZone", old_tz)
        spark.conf.set("spark.sql.shuffle.partitions", old_parts)
