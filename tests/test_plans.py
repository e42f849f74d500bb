"""Physical plan shape: JVM-only expressions, pushed filters, pruned scans."""

from __future__ import annotations

import pytest

from chainscope.plans import jobs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")

BATCH_JOBS = [
    n
    for n in dir(jobs)
    if not n.startswith("_")
    and callable(getattr(jobs, n))
    and getattr(getattr(jobs, n), "__module__", "") == jobs.__name__
    and n
    not in {
        # These run driver-side convergence loops or fit a model before
        # returning, so building their plan already executes Spark jobs.
        "transfer_graph_components",
        "address_pagerank",
        "scam_taint_hops",
        "scam_funds_traced",
        "scam_operation_groups",
        "scam_address_classifier",
        "heavy_hitter_recipients",
    }
]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_no_python_evaluation(spark, sf_dir, name):
    plan = plan_of(getattr(jobs, name)(spark, sf_dir))
    assert not any(node in plan for node in PYTHON_NODES), plan


@pytest.mark.parametrize(
    "name", ["top_contracts_wei", "top_miners", "top_senders_value", "fork_top_recipients", "scam_top_entries"]
)
def test_top_k_is_take_ordered(spark, sf_dir, name):
    df = getattr(jobs, name)(spark, sf_dir)
    df.collect()
    assert "TakeOrderedAndProject" in plan_of(df)


@pytest.mark.parametrize("name", ["fork_daily_activity", "fork_top_recipients", "fork_before_after"])
def test_fork_window_reaches_the_scan(spark, sf_dir, name):
    plan = plan_of(getattr(jobs, name)(spark, sf_dir))
    assert "GreaterThanOrEqual(block_timestamp," in plan
    assert "LessThan(block_timestamp," in plan


def test_ranking_scan_reads_two_columns(spark, sf_dir):
    plan = plan_of(jobs.top_contracts_ether(spark, sf_dir))
    assert "ReadSchema: struct<to_address:string,value:decimal(38,0)>" in plan


def test_monthly_count_scan_reads_one_column(spark, sf_dir):
    plan = plan_of(jobs.monthly_tx_count(spark, sf_dir))
    assert "ReadSchema: struct<block_timestamp:bigint>" in plan


@pytest.mark.parametrize("name", ["scam_monthly", "top_contracts_ether", "scam_category_totals"])
def test_small_lists_filter_rows_before_the_shuffle(spark, sf_dir, name):
    # The plan prints top-down: a semi join listed after the partial
    # aggregate sits below it, i.e. filters raw rows before the shuffle.
    plan = plan_of(getattr(jobs, name)(spark, sf_dir))
    assert "LeftSemi" in plan
    assert plan.index("LeftSemi") > plan.index("partial_sum")


@pytest.mark.parametrize("name", ["monthly_tx_count", "monthly_avg_value", "scam_monthly"])
def test_monthly_groups_use_an_integer_key(spark, sf_dir, name):
    plan = plan_of(getattr(jobs, name)(spark, sf_dir))
    aggregates = [line for line in plan.splitlines() if "HashAggregate(keys=" in line]
    assert aggregates
    assert not any("date_format" in line for line in aggregates)
