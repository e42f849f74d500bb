"""Streaming jobs on small made-up batches: late rows, restarts, exactly once."""

from __future__ import annotations

from decimal import Decimal

from chainscope import schemas
from chainscope.streaming import jobs as sj

HOUR = 3600
BASE = 1508112000  # 2017-10-16 00:00 UTC


def batch(spark, folder, rows):
    # Made-up transfers: (block_number, from, to, value, gas, gas_price, block_timestamp).
    spark.createDataFrame(rows, schemas.TRANSACTIONS).coalesce(1).write.mode("append").parquet(folder)


def tx(ts, price, to="0xb"):
    return (1, "0xa", to, Decimal(1), 21000, price, ts)


def test_late_rows_count_without_a_limit(spark, tmp_path):
    src, out, ck = str(tmp_path / "src"), str(tmp_path / "out"), str(tmp_path / "ck")
    batch(spark, src, [tx(BASE + 10 * HOUR, 10), tx(BASE + 10 * HOUR + 5, 30)])
    sj.hourly_gas_price_stream(sj.transaction_stream(spark, src, 1), out, ck)
    batch(spark, src, [tx(BASE, 7)])  # arrives late, ten hours behind
    sj.hourly_gas_price_stream(sj.transaction_stream(spark, src, 1), out, ck)
    got = sorted((r.tx_count, r.avg_gas_price) for r in sj.read_hourly(spark, out).collect())
    assert got == [(1, 7.0), (2, 20.0)]


def test_ingest_restart_adds_each_row_once(spark, tmp_path):
    src, out, ck = str(tmp_path / "src"), str(tmp_path / "out"), str(tmp_path / "ck")
    batch(spark, src, [tx(BASE, 1), tx(BASE, 1)])  # a repeated row stays repeated
    sj.ingest_stream(sj.transaction_stream(spark, src, 1), out, ck)
    sj.ingest_stream(sj.transaction_stream(spark, src, 1), out, ck)  # nothing new
    batch(spark, src, [tx(BASE + 1, 2)])
    sj.ingest_stream(sj.transaction_stream(spark, src, 1), out, ck)
    assert sj.read_ingested(spark, out).count() == 3


def test_small_files_share_a_batch(spark, tmp_path):
    src, out, ck = str(tmp_path / "src"), str(tmp_path / "out"), str(tmp_path / "ck")
    for i in range(4):
        batch(spark, src, [tx(BASE + i, 1)])
    sj.ingest_stream(sj.transaction_stream(spark, src, max_bytes_per_trigger=2**30), out, ck)
    assert [f.name for f in (tmp_path / "ck/commits").iterdir() if f.name.isdigit()] == ["0"]
    assert sj.read_ingested(spark, out).count() == 4
