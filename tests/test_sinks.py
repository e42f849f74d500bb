"""Result writers and readers round trip; report lines have their shapes."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from chainscope.plans import analyses, jobs, outputs
from chainscope.sources import results, sinks
from tests.oracle import normalised, spark_rows

LINE_SHAPES = {
    "monthly_tx_count": r'^"\d{4}-\d{2}"\t\d+$',
    "monthly_avg_value": r'^"\d{4}-\d{2}"\t[0-9.E+-]+$',
    "top_contracts_wei": r'^"0x[0-9a-f]{40}"\t\d+$',
    "top_contracts_ether": r"^0x[0-9a-f]{40},\d+$",
    "top_miners": r"^0x[0-9a-f]{40} - \d+$",
    "monthly_avg_gas_price": r'^"\d{4}-\d{2}"\t[0-9.E+-]+$',
    "contract_block_load": r'^"\d{4}-\d{2}"\t\[\d+, \d+\]$',
    "fork_daily_activity": r"^\d{1,2}\t\[\d+, \d+\]$",
    "fork_top_recipients": r'^"(0x[0-9a-f]{40})?"\t\d+$',
}


def test_keyed_round_trip(spark, sf_dir, tmp_path):
    counts = jobs.monthly_tx_count(spark, sf_dir)
    sinks.write_keyed_results(counts, "month", "tx_count", str(tmp_path / "k"))
    back = results.read_keyed_results(spark, str(tmp_path / "k"))
    assert normalised(spark_rows(back)) == normalised(spark_rows(counts))
    generic = results.read_keyed_lines(spark, str(tmp_path / "k")).select(
        F.col("key").alias("month"), F.col("value").cast("bigint").alias("tx_count")
    )
    assert normalised(spark_rows(generic)) == normalised(spark_rows(counts))


def test_keyed_reader_drops_other_shapes(spark, tmp_path):
    # Made-up lines: two valid, the rest malformed.
    (tmp_path / "a.txt").write_text('"2017-10"\t5\r\n"2017-11"   7\n\nno quotes\t3\n"x"\tabc\n')
    got = sorted(tuple(r) for r in results.read_keyed_results(spark, str(tmp_path)).collect())
    assert got == [("2017-10", 5), ("2017-11", 7)]


def test_list_keys_read_back(spark, tmp_path):
    (tmp_path / "b.txt").write_text('["2017-10"]    [3, 11]\n')
    row = results.read_keyed_lines(spark, str(tmp_path)).first()
    assert (row.key, row.value) == ("2017-10", "[3, 11]")


def test_csv_round_trip_of_scam_monthly(spark, sf_dir):
    back = outputs.csv_result_roundtrip(spark, sf_dir)
    want = jobs.scam_monthly(spark, sf_dir)
    assert [(f.name, f.dataType) for f in back.schema] == [(f.name, f.dataType) for f in want.schema]
    assert back.exceptAll(want).count() == 0 and want.exceptAll(back).count() == 0


def test_report_files_have_their_shapes(spark, sf_dir, tmp_path):
    manifest = {r.analysis: r.rows for r in outputs.run_all_analyses(spark, sf_dir, str(tmp_path)).collect()}
    assert set(manifest) == set(analyses.ANALYSES)
    for name, pattern in LINE_SHAPES.items():
        lines = [r.value for r in spark.read.text(str(tmp_path / name)).collect()]
        assert len(lines) == manifest[name]
        bad = [x for x in lines if not re.match(pattern, x)]
        assert not bad, (name, bad[:3])
    for name in analyses.ANALYSES:
        assert manifest[name] == getattr(jobs, name)(spark, sf_dir).count()


def test_ingest_rerun_leaves_the_same_table(spark, sf_dir, tmp_path):
    from chainscope.functions.calendar import utc_month
    from chainscope.sources import tables

    tx = tables.transactions(spark, sf_dir)
    target = str(tmp_path / "by_month")
    first = outputs.ingest_by_month(tx, target)
    want = tx.withColumn("month", utc_month("block_timestamp"))
    assert first.exceptAll(want).count() == 0 and want.exceptAll(first).count() == 0
    second = outputs.ingest_by_month(tx, target)
    assert second.count() == tx.count()
    assert second.exceptAll(want).count() == 0 and want.exceptAll(second).count() == 0
    stored = f"{target}/data/{outputs.ingest_store(spark, target).versions()[-1].folder}"
    months = {r.month for r in spark.read.parquet(stored).select("month").distinct().collect()}
    assert months == {r.month for r in want.select("month").distinct().collect()}


def test_keyed_result_lines_format(spark, sf_dir):
    lines = {r.month: r.line for r in outputs.keyed_result_lines(spark, sf_dir).collect()}
    counts = {r.month: r.tx_count for r in jobs.monthly_tx_count(spark, sf_dir).collect()}
    assert lines == {m: f'"{m}"\t{n}' for m, n in counts.items()}


def test_ranking_lines_follow_the_rankings(spark, sf_dir):
    got = {(r.ranking, r.rank): r.line for r in outputs.ranking_lines(spark, sf_dir).collect()}
    contracts = jobs.top_contracts_ether(spark, sf_dir).collect()
    miners = jobs.top_miners(spark, sf_dir).collect()
    want = {("contracts", i + 1): f"{r.address},{r.total_ether}" for i, r in enumerate(contracts)}
    want.update({("miners", i + 1): f"{r.miner} - {r.total_size}" for i, r in enumerate(miners)})
    assert got == want


def _same_rows(a, b):
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_written_results_equal_their_jobs(spark, sf_dir):
    _same_rows(outputs.dedupe_transactions(spark, sf_dir), jobs.dedupe_transactions(spark, sf_dir))
    _same_rows(outputs.read_mixed_export(spark, sf_dir), jobs.read_mixed_export(spark, sf_dir))
    _same_rows(
        outputs.registry_snapshot_quarantine(spark, sf_dir),
        jobs.registry_snapshot_quarantine(spark, sf_dir),
    )
    _same_rows(outputs.export_line_quarantine(spark, sf_dir), jobs.export_line_quarantine(spark, sf_dir))


def test_quarantine_and_passing_lines_cover_the_export(spark, sf_dir, tmp_path):
    from chainscope.sources import tables

    lines = tables.export_lines(spark, sf_dir)
    quarantine = outputs.split_export_lines(lines, str(tmp_path / "split"))
    _same_rows(quarantine, jobs.export_line_quarantine(spark, sf_dir))
    stored = spark.read.parquet(str(tmp_path / "split"))
    assert stored.count() == lines.count()
    passing = stored.where(F.col("outcome") == "passing").select("file", "line_no", "line")
    assert passing.join(quarantine, ["file", "line_no"]).count() == 0
    _same_rows(passing.unionByName(quarantine.select("file", "line_no", "line")), lines)


@pytest.mark.parametrize("folder_fixture", ["sf_dir", "odd_dir"])
def test_shared_passes_equal_standalone_jobs(spark, request, folder_fixture):
    sf_dir = request.getfixturevalue(folder_fixture)
    results, held = analyses.all_analyses(analyses.stored_ledger(spark, sf_dir))
    try:
        for name, df in results.items():
            want = getattr(jobs, name)(spark, sf_dir)
            assert df.columns == want.columns, name
            assert normalised(spark_rows(df)) == normalised(spark_rows(want)), name
    finally:
        for frame in held:
            frame.unpersist()


def test_stored_addresses_take_little_more_than_their_bits(spark, tmp_path):
    # Made-up addresses of 40 hexadecimal digits, 4 bits each.
    df = spark.range(50_000).coalesce(1).select(F.sha1(F.col("id").cast("string")).alias("address"))
    outputs._write_and_reread(df, str(tmp_path / "stored"))
    assert sum(f.stat().st_size for f in (tmp_path / "stored").iterdir()) < 0.7 * 50_000 * 40
