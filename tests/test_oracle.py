"""Each analysis against its DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import pytest

from chainscope.operators import activity, blocks, flows, forks, gas, rankings, scam_cases, scams
from chainscope.plans import jobs
from tests.oracle import assert_same

CASES = [
    (jobs.monthly_tx_count, activity.MONTHLY_TX_COUNT_SQL),
    (jobs.monthly_avg_value, activity.MONTHLY_AVG_VALUE_SQL),
    (jobs.daily_tx_count, activity.DAILY_TX_COUNT_SQL),
    (jobs.monthly_active_addresses, activity.MONTHLY_ACTIVE_ADDRESSES_SQL),
    (jobs.recipient_concentration, activity.RECIPIENT_CONCENTRATION_SQL),
    (jobs.heavy_hitter_recipients, activity.HEAVY_HITTER_RECIPIENTS_SQL),
    (jobs.top_senders_value, activity.TOP_SENDERS_VALUE_SQL),
    (jobs.address_net_flow, activity.ADDRESS_NET_FLOW_SQL),
    (jobs.whale_transfers, activity.WHALE_TRANSFERS_SQL),
    (jobs.monthly_fee_ceiling, activity.MONTHLY_FEE_CEILING_SQL),
    (jobs.top_contracts_wei, rankings.TOP_CONTRACTS_WEI_SQL),
    (jobs.top_contracts_ether, rankings.TOP_CONTRACTS_ETHER_SQL),
    (jobs.top_miners, rankings.TOP_MINERS_SQL),
    (jobs.contract_activity_span, rankings.CONTRACT_ACTIVITY_SPAN_SQL),
    (jobs.erc_token_monthly_activity, rankings.ERC_TOKEN_MONTHLY_ACTIVITY_SQL),
    (jobs.contract_creation_monthly, rankings.CONTRACT_CREATION_MONTHLY_SQL),
    (jobs.miner_monthly_share, rankings.MINER_MONTHLY_SHARE_SQL),
    (jobs.top_contract_gas_correlation, rankings.TOP_CONTRACT_GAS_CORRELATION_SQL),
    (jobs.monthly_avg_gas_price, gas.MONTHLY_AVG_GAS_PRICE_SQL),
    (jobs.contract_block_load, gas.CONTRACT_BLOCK_LOAD_SQL),
    (jobs.block_utilization_monthly, blocks.BLOCK_UTILIZATION_MONTHLY_SQL),
    (jobs.block_interval_monthly, blocks.BLOCK_INTERVAL_MONTHLY_SQL),
    (jobs.monthly_gas_used, blocks.MONTHLY_GAS_USED_SQL),
    (jobs.miner_monthly_size, blocks.MINER_MONTHLY_SIZE_SQL),
    (jobs.fork_daily_activity, forks.FORK_DAILY_ACTIVITY_SQL),
    (jobs.fork_top_recipients, forks.FORK_TOP_RECIPIENTS_SQL),
    (jobs.fork_before_after, forks.FORK_BEFORE_AFTER_SQL),
    (jobs.fork_block_before_after, forks.FORK_BLOCK_BEFORE_AFTER_SQL),
    (jobs.monthly_new_addresses, activity.MONTHLY_NEW_ADDRESSES_SQL),
    (jobs.scam_addresses, scams.SCAM_ADDRESSES_SQL),
    (jobs.scam_monthly, scams.SCAM_MONTHLY_SQL),
    (jobs.scam_monthly_distinct, scams.SCAM_MONTHLY_DISTINCT_SQL),
    (jobs.scam_income_by_status, scams.SCAM_INCOME_BY_STATUS_SQL),
    (jobs.scam_category_totals, scams.SCAM_CATEGORY_TOTALS_SQL),
    (jobs.scam_top_entries, scams.SCAM_TOP_ENTRIES_SQL),
    (jobs.scam_first_last_payment, scams.SCAM_FIRST_LAST_PAYMENT_SQL),
    (jobs.scam_victim_counts, scams.SCAM_VICTIM_COUNTS_SQL),
    (jobs.scam_listing_spelling_report, scams.SCAM_LISTING_SPELLING_REPORT_SQL),
    (jobs.month_end_top_holders, flows.MONTH_END_TOP_HOLDERS_SQL),
    (jobs.scam_victim_losses, scam_cases.SCAM_VICTIM_LOSSES_SQL),
    (jobs.sender_cohort_retention, activity.SENDER_COHORT_RETENTION_SQL),
    (jobs.contract_gas_by_deployment_year, gas.CONTRACT_GAS_BY_DEPLOYMENT_YEAR_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb(spark, sf_dir, duck, job, sql):
    assert_same(job(spark, sf_dir), duck, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb_on_odd_rows(spark, odd_dir, odd_duck, job, sql):
    assert_same(job(spark, odd_dir), odd_duck, sql)
