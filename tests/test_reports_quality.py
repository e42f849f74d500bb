"""Report tables and data-quality jobs against DuckDB, plus order checks."""

from __future__ import annotations

import pytest

from chainscope.operators import quality, reports
from chainscope.plans import jobs
from tests.oracle import assert_same

REPORT_CASES = sorted(reports.REPORT_SQL.items()) + [("tx_count_series", reports.TX_COUNT_SERIES_SQL)]

QUALITY_CASES = [
    (jobs.dedupe_transactions, quality.DEDUPE_TRANSACTIONS_SQL),
    (jobs.duplicate_transaction_report, quality.DUPLICATE_TRANSACTION_REPORT_SQL),
    (jobs.contracts_distinct, quality.CONTRACTS_DISTINCT_SQL),
    (jobs.blocks_distinct, quality.BLOCKS_DISTINCT_SQL),
    (jobs.block_tx_count_reconcile, quality.BLOCK_TX_COUNT_RECONCILE_SQL),
    (jobs.orphan_transactions, quality.ORPHAN_TRANSACTIONS_SQL),
    (jobs.contracts_without_block, quality.CONTRACTS_WITHOUT_BLOCK_SQL),
    (jobs.tx_block_time_mismatch, quality.TX_BLOCK_TIME_MISMATCH_SQL),
]


@pytest.mark.parametrize("name,sql", REPORT_CASES, ids=[c[0] for c in REPORT_CASES])
def test_report_matches_duckdb(spark, sf_dir, duck, name, sql):
    assert_same(getattr(jobs, name)(spark, sf_dir), duck, sql)


@pytest.mark.parametrize("job,sql", QUALITY_CASES, ids=[c[0].__name__ for c in QUALITY_CASES])
def test_quality_matches_duckdb(spark, sf_dir, duck, job, sql):
    assert_same(job(spark, sf_dir), duck, sql)


@pytest.mark.parametrize(
    "name,keys",
    [
        ("tx_count_series", ["year", "month_num"]),
        ("avg_value_series", ["year", "month_num"]),
        ("gas_price_series", ["year", "month_num"]),
        ("contract_load_series", ["year", "month_num"]),
        ("fork_daily_avg_price", ["day"]),
        ("scam_category_series", ["category", "month"]),
    ],
)
def test_series_are_in_order(spark, sf_dir, name, keys):
    rows = getattr(jobs, name)(spark, sf_dir).collect()
    seq = [tuple(r[k] for k in keys) for r in rows]
    assert seq == sorted(seq)


def test_rankings_are_in_order(spark, sf_dir):
    wei = jobs.top_contracts_wei(spark, sf_dir).collect()
    assert [(-r.total_wei, r.address) for r in wei] == sorted((-r.total_wei, r.address) for r in wei)
    miners = jobs.top_miners(spark, sf_dir).collect()
    key = [(-r.total_size, r.miner) for r in miners]
    assert key == sorted(key)


def test_dedupe_is_idempotent(spark, sf_dir):
    once = jobs.dedupe_transactions(spark, sf_dir)
    twice = quality.dedupe_transactions(once)
    assert once.count() == twice.count()
    assert once.exceptAll(twice).count() == 0


def test_duplicate_report_law(spark, sf_dir):
    from pyspark.sql import functions as F

    from chainscope.sources import tables

    tx = tables.transactions(spark, sf_dir)
    rep = jobs.duplicate_transaction_report(spark, sf_dir)
    copies = rep.agg(F.sum("copies")).first()[0] or 0
    assert copies - rep.count() == tx.count() - tx.distinct().count()


@pytest.mark.parametrize("job,sql", QUALITY_CASES, ids=[c[0].__name__ for c in QUALITY_CASES])
def test_quality_matches_duckdb_on_odd_rows(spark, odd_dir, odd_duck, job, sql):
    assert_same(job(spark, odd_dir), odd_duck, sql)


@pytest.mark.parametrize("name,sql", REPORT_CASES, ids=[c[0] for c in REPORT_CASES])
def test_report_matches_duckdb_on_odd_rows(spark, odd_dir, odd_duck, name, sql):
    assert_same(getattr(jobs, name)(spark, odd_dir), odd_duck, sql)


def test_orphans_are_found_without_shuffling_transactions(spark, capsys):
    tx = spark.range(50_000).selectExpr(
        "if(id = 7, null, id) block_number", "'a' from_address", "'b' to_address", "cast(1 as decimal(38,0)) value",
        "1L gas", "1L gas_price", "id block_timestamp",
    )
    blocks = spark.range(49_998).toDF("number")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "100k")
    try:
        orphans = quality.orphan_transactions(tx, blocks)
        orphans.explain()
        assert "Exchange hashpartitioning" not in capsys.readouterr().out
        assert sorted(r.block_timestamp for r in orphans.collect()) == [7, 49_998, 49_999]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
