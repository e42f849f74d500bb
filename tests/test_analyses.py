"""Analyses by name: reports on request, and runs straight from raw export lines."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from chainscope.operators import forks, rankings
from chainscope.plans import analyses, jobs
from chainscope.sources import export_text, results, tables
from tests.oracle import normalised, spark_rows


def test_requested_reports_read_back_as_lines(spark, sf_dir):
    got = {}
    for r in analyses.run_report_requests(spark, sf_dir).orderBy("request", "line_no").collect():
        got.setdefault(r.request, []).append((r.line_no, r.line))
    tx, blocks = tables.transactions(spark, sf_dir), tables.blocks(spark, sf_dir)
    want = {
        1: [f'"{r[0]}"\t{r[1]}' for r in forks.fork_top_recipients(tx, 2016, 7, 10).collect()],
        2: [f"{r[0]}\t[{r[1]}, {r[2]}]" for r in forks.fork_daily_activity(tx, 2016, 7).orderBy("day").collect()],
        3: [f"{r[0]} - {r[1]}" for r in rankings.top_miners(blocks, 25).collect()],
        4: [f"{r[0]},{r[1]}" for r in rankings.top_contracts_ether(tx, tables.contracts(spark, sf_dir), 25).collect()],
    }
    assert got == {request: list(enumerate(lines, 1)) for request, lines in want.items()}


def test_any_analysis_can_be_requested(spark, small_dir, tmp_path):
    ledger = analyses.stored_ledger(spark, small_dir)
    asked = [{"analysis": name} for name in analyses.ANALYSES]
    found = analyses.run_requests(ledger, asked, str(tmp_path))
    counts = {r.request: r["count"] for r in found.groupBy("request").count().collect()}
    for number, name in enumerate(analyses.ANALYSES, 1):
        assert counts.get(number, 0) == getattr(jobs, name)(spark, small_dir).count(), name


@pytest.mark.parametrize(
    "name,parameters", [("unknown", {}), ("monthly_tx_count", {"k": 3}), ("top_miners", {"k": 0}), ("fork_daily_activity", {"month": 13})]
)
def test_wrong_requests_are_refused(spark, small_dir, name, parameters):
    with pytest.raises(ValueError):
        analyses.analyse(name, analyses.stored_ledger(spark, small_dir), **parameters)


def test_lines_keep_their_places_over_many_files(spark, tmp_path):
    path = str(tmp_path / "lines")
    spark.range(2000).orderBy("id").select(F.col("id").cast("string")).repartitionByRange(7, F.col("id").cast("int")).write.text(path)
    lines = results.numbered_lines(spark, path).orderBy("line_no").collect()
    assert [r.line_no for r in lines] == list(range(1, 2001))
    assert sorted(int(r.line) for r in lines) == list(range(2000))


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_raw_lines_give_the_results_of_their_tables(spark, request, folder, tmp_path):
    lines = tables.export_lines(spark, request.getfixturevalue(folder))
    got = analyses.reports_from_lines(lines, str(tmp_path)).collect()
    scams = export_text.read_scams_text(lines).withColumn("addresses", F.array("address"))
    ledger = analyses.Ledger(
        export_text.read_transactions_text(lines),
        export_text.read_blocks_text(lines),
        export_text.read_contracts_text(lines),
        scams,
    )
    want = set()
    for name, (_, _, key) in analyses.ANALYSES.items():
        if name != "scam_addresses":
            for r in analyses.analyse(name, ledger).collect():
                item = "|".join(str(r[c]) for c in key)
                want |= {(name, item, c, float(r[c])) for c in r.asDict() if c not in key}
            assert spark.read.text(f"{tmp_path}/reports/{name}").count() == analyses.analyse(name, ledger).count()
    assert len(got) == len(want)
    assert normalised(map(tuple, got)) == normalised(want)
    quarantine = spark.read.parquet(f"{tmp_path}/quarantine")
    assert normalised(spark_rows(quarantine)) == normalised(spark_rows(export_text.export_line_quarantine(lines)))
