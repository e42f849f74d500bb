"""The command-line entry point lists jobs and writes a job's result."""

from __future__ import annotations

import pytest

from chainscope.__main__ import available, main
from chainscope.operators import forks
from chainscope.sources import tables


def test_lists_every_job(capsys):
    assert main(["--list"]) == 0
    out = capsys.readouterr().out
    for name in ("monthly_tx_count", "top_contracts_ether", "scam_monthly", "address_pagerank"):
        assert name in out
    assert "run_all_analyses" not in available()


def test_runs_a_job_into_a_new_folder(spark, small_dir, tmp_path):
    target = str(tmp_path / "top")
    assert main(["top_miners", small_dir, target]) == 0
    written = spark.read.parquet(target)
    assert written.columns == ["miner", "total_size"]
    assert written.count() <= 10
    assert main(["monthly_tx_count", small_dir, str(tmp_path / "csv"), "--format", "csv"]) == 0
    assert spark.read.text(str(tmp_path / "csv")).count() > 0


def test_reports_take_their_parameters(spark, small_dir, tmp_path):
    target = str(tmp_path / "fork")
    job = ["fork_top_recipients", small_dir, target, "--format", "report"]
    assert main([*job, "--year", "2018", "--month", "1", "--k", "5"]) == 0
    lines = [r.value for r in spark.read.text(target).collect()]
    want = forks.fork_top_recipients(tables.transactions(spark, small_dir), 2018, 1, 5).collect()
    assert lines == [f'"{r.to_address}"\t{r.total_gas_price}' for r in want] and len(lines) == 5
    for wrong in (["address_pagerank", "--k", "5"], ["top_miners", "--year", "2018"]):
        with pytest.raises((SystemExit, ValueError)):
            main([wrong[0], small_dir, str(tmp_path / "none"), *wrong[1:]])
