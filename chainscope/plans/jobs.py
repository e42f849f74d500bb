"""One job per analysis: read the tables it needs from ``folder`` and return
the analysis as a lazy DataFrame.

These are the functions a scheduler (or a notebook) calls; they only wire
sources to operators, so every optimisation stays in the operator plans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainscope.operators import activity, blocks as blk, classifier, flows, forks, gas, graph
from chainscope.operators import quality, rankings, reports, scam_cases, scams
from chainscope.operators import registry as reg
from chainscope.session import stored
from chainscope.sources import export_text
from chainscope.sources import registry as registry_src
from chainscope.sources import tables as t


# --- activity -------------------------------------------------------------

def monthly_tx_count(spark: SparkSession, folder: str) -> DataFrame:
    """Transactions per UTC month (rows with a timestamp; zero-value transfers count)."""
    return activity.monthly_tx_count(t.transactions(spark, folder))


def monthly_avg_value(spark: SparkSession, folder: str) -> DataFrame:
    """Mean transferred value per UTC month in gwei, from exact wei sums."""
    return activity.monthly_avg_value(t.transactions(spark, folder))


def daily_tx_count(spark: SparkSession, folder: str) -> DataFrame:
    """Transaction count and exact wei moved per UTC calendar day."""
    return activity.daily_tx_count(t.transactions(spark, folder))


def monthly_active_addresses(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct senders, recipients and active addresses per UTC month."""
    return activity.monthly_active_addresses(t.transactions(spark, folder))


def approx_monthly_active_addresses(spark: SparkSession, folder: str) -> DataFrame:
    """HyperLogLog estimates of distinct senders and recipients per UTC month."""
    return activity.approx_monthly_active_addresses(t.transactions(spark, folder))


def recipient_concentration(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each month's rows taken by its busiest and ten busiest recipients."""
    return activity.recipient_concentration(t.transactions(spark, folder))


def heavy_hitter_recipients(spark: SparkSession, folder: str) -> DataFrame:
    """Recipients taking at least 1% of all rows, with their share."""
    return activity.heavy_hitter_recipients(t.transactions(spark, folder))


def top_senders_value(spark: SparkSession, folder: str) -> DataFrame:
    """The ten senders that moved the most wei."""
    return activity.top_senders_value(t.transactions(spark, folder))


def address_net_flow(spark: SparkSession, folder: str) -> DataFrame:
    """Wei received, sent and net per address over the whole ledger."""
    return activity.address_net_flow(t.transactions(spark, folder))


def whale_transfers(spark: SparkSession, folder: str) -> DataFrame:
    """Every transfer of at least 1000 ether, with its value in ether."""
    return activity.whale_transfers(t.transactions(spark, folder))


def sample_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """A repeatable 1% Bernoulli sample of transaction rows."""
    return activity.sample_transactions(t.transactions(spark, folder))


def monthly_fee_ceiling(spark: SparkSession, folder: str) -> DataFrame:
    """Upper bound on fees per UTC month: exact sum of gas allowance times gas price."""
    return activity.monthly_fee_ceiling(t.transactions(spark, folder))


# --- rankings -------------------------------------------------------------

def top_contracts_wei(spark: SparkSession, folder: str) -> DataFrame:
    """The ten contracts that received the most wei; idle contracts score zero."""
    return rankings.top_contracts_wei(t.transactions(spark, folder), t.contracts(spark, folder))


def top_contracts_ether(spark: SparkSession, folder: str) -> DataFrame:
    """The ten contracts by non-zero wei received, as truncated whole ether."""
    return rankings.top_contracts_ether(t.transactions(spark, folder), t.contracts(spark, folder))


def top_miners(spark: SparkSession, folder: str) -> DataFrame:
    """The ten miners with the largest summed block size."""
    return rankings.top_miners(t.blocks(spark, folder))


def contract_activity_span(spark: SparkSession, folder: str) -> DataFrame:
    """First and last call, call count and distinct callers per called contract."""
    return rankings.contract_activity_span(
        t.transactions(spark, folder), t.contracts(spark, folder)
    )


def erc_token_monthly_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly transfers into token, collectible and other contracts."""
    return rankings.erc_token_monthly_activity(
        t.transactions(spark, folder), t.contracts(spark, folder)
    )


def contract_creation_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Contracts deployed per UTC month of their block, with token and collectible counts."""
    return rankings.contract_creation_monthly(t.contracts(spark, folder), t.blocks(spark, folder))


def top_contract_gas_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Correlation of monthly traffic to each top-ten contract with the mean gas price."""
    tx = t.transactions(spark, folder)
    return rankings.top_contract_gas_correlation(
        tx, t.contracts(spark, folder), gas.monthly_avg_gas_price(tx)
    )


def miner_monthly_share(spark: SparkSession, folder: str) -> DataFrame:
    """Each miner's block count, share and rank within each UTC month."""
    return rankings.miner_monthly_share(t.blocks(spark, folder))


# --- gas and blocks -------------------------------------------------------

def monthly_avg_gas_price(spark: SparkSession, folder: str) -> DataFrame:
    """Mean gas price per UTC month in wei, every transaction weighing the same."""
    return gas.monthly_avg_gas_price(t.transactions(spark, folder))


def gas_price_quantiles_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile gas price per UTC month."""
    return gas.gas_price_quantiles_monthly(t.transactions(spark, folder))


def contract_block_load(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly scaled difficulty and gas used of blocks that deployed contracts."""
    return gas.contract_block_load(t.blocks(spark, folder), t.contracts(spark, folder))


def gas_price_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """One-step-ahead forecast of the monthly mean gas price, with a backtest per month."""
    monthly = gas.monthly_avg_gas_price(t.transactions(spark, folder))
    return gas.gas_price_forecast(stored(monthly, "gas_price_forecast"))


def block_utilization_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Mean gas used over gas limit and near-full block count per UTC month."""
    return blk.block_utilization_monthly(t.blocks(spark, folder))


def block_interval_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Count, mean and max seconds between consecutive blocks per UTC month."""
    return blk.block_interval_monthly(t.blocks(spark, folder))


# --- forks ----------------------------------------------------------------

def fork_daily_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Count and exact gas-price total per UTC day of the October 2017 fork month."""
    return forks.fork_daily_activity(t.transactions(spark, folder))


def fork_top_recipients(spark: SparkSession, folder: str) -> DataFrame:
    """The three recipients with the largest summed gas price in the fork month."""
    return forks.fork_top_recipients(t.transactions(spark, folder))


def fork_before_after(spark: SparkSession, folder: str) -> DataFrame:
    """Activity, mean gas price and mean value in 14-day windows around the fork instant."""
    return forks.fork_before_after(t.transactions(spark, folder))


# --- scams ----------------------------------------------------------------

def scam_addresses(spark: SparkSession, folder: str) -> DataFrame:
    """The scam registry flattened to one row per entry and listed address."""
    return scams.scam_addresses(t.scam_registry(spark, folder))


def scam_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Ether paid into scam addresses per category and UTC month (each listing counts)."""
    return scams.scam_monthly(t.transactions(spark, folder), t.scam_registry(spark, folder))


def scam_monthly_distinct(spark: SparkSession, folder: str) -> DataFrame:
    """As scam_monthly, counting each listed address once per category."""
    return scams.scam_monthly(
        t.transactions(spark, folder), t.scam_registry(spark, folder), dedupe=True
    )


def scam_income_by_status(spark: SparkSession, folder: str) -> DataFrame:
    """Scam income per category and the entry's reported status."""
    return scams.scam_income_by_status(
        t.transactions(spark, folder), t.scam_registry(spark, folder)
    )


def scam_category_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Total scam income per category over the whole ledger, richest first."""
    return scams.scam_category_totals(
        t.transactions(spark, folder), t.scam_registry(spark, folder)
    )


def scam_top_entries(spark: SparkSession, folder: str) -> DataFrame:
    """The ten registry entries that received the most wei at their addresses."""
    return scams.scam_top_entries(t.transactions(spark, folder), t.scam_registry(spark, folder))


def scam_first_last_payment(spark: SparkSession, folder: str) -> DataFrame:
    """First and last payment, payment count and wei per paid registry entry."""
    return scams.scam_first_last_payment(
        t.transactions(spark, folder), t.scam_registry(spark, folder)
    )


def scam_victim_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct paying senders per scam category and UTC month."""
    return scams.scam_victim_counts(t.transactions(spark, folder), t.scam_registry(spark, folder))


# --- reports over the monthly results -------------------------------------

def tx_count_series(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly counts in calendar order with an MM/yyyy label (count chart)."""
    return reports.tx_count_series(monthly_tx_count(spark, folder))


def avg_value_series(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly mean value in ether in calendar order (value chart)."""
    return reports.avg_value_series(monthly_avg_value(spark, folder))


def scam_category_means(spark: SparkSession, folder: str) -> DataFrame:
    """Unweighted means of the monthly scam measures per category."""
    return reports.scam_category_means(scam_monthly(spark, folder))


def scam_category_series(spark: SparkSession, folder: str) -> DataFrame:
    """Mean scam payment per category and month in calendar order."""
    return reports.scam_category_series(scam_monthly(spark, folder))


def scam_yearly_means(spark: SparkSession, folder: str) -> DataFrame:
    """Unweighted means of the monthly scam measures per year and category."""
    return reports.scam_yearly_means(scam_monthly(spark, folder))


def scam_monthly_means(spark: SparkSession, folder: str) -> DataFrame:
    """The monthly scam measures regrouped by year, month number and category."""
    return reports.scam_monthly_means(scam_monthly(spark, folder))


def gas_price_yearly(spark: SparkSession, folder: str) -> DataFrame:
    """Per year, the sum of the monthly mean gas prices in gwei."""
    return reports.gas_price_yearly(monthly_avg_gas_price(spark, folder))


def gas_price_series(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly mean gas price in gwei in calendar order."""
    return reports.gas_price_series(monthly_avg_gas_price(spark, folder))


def fork_daily_avg_price(spark: SparkSession, folder: str) -> DataFrame:
    """Fork-month daily gas-price totals scaled by 10^5 and their mean per transaction."""
    return reports.fork_daily_avg_price(fork_daily_activity(spark, folder))


def contract_load_series(spark: SparkSession, folder: str) -> DataFrame:
    """Contract-block load per month in calendar order, difficulty rescaled for charts."""
    return reports.contract_load_series(contract_block_load(spark, folder))


def contract_load_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Sum and mean of the contract-block load measures per calendar month."""
    return reports.contract_load_summary(contract_load_series(spark, folder))


# --- data quality ---------------------------------------------------------

def dedupe_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """One row per distinct transaction row (removes exported-twice rows)."""
    return quality.dedupe_transactions(t.transactions(spark, folder))


def duplicate_transaction_report(spark: SparkSession, folder: str) -> DataFrame:
    """Transaction rows exported more than once, with their copy count."""
    return quality.duplicate_transaction_report(t.transactions(spark, folder))


def contracts_distinct(spark: SparkSession, folder: str) -> DataFrame:
    """One contract row per address."""
    return quality.contracts_distinct(t.contracts(spark, folder))


def blocks_distinct(spark: SparkSession, folder: str) -> DataFrame:
    """One block row per block number."""
    return quality.blocks_distinct(t.blocks(spark, folder))


def block_tx_count_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """Blocks whose declared transaction count differs from the exported rows."""
    return quality.block_tx_count_reconcile(t.blocks(spark, folder), t.transactions(spark, folder))


def orphan_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Transaction rows naming a block the block export lacks."""
    return quality.orphan_transactions(t.transactions(spark, folder), t.blocks(spark, folder))


def contracts_without_block(spark: SparkSession, folder: str) -> DataFrame:
    """Contracts whose deployment block is missing or not exported."""
    return quality.contracts_without_block(t.contracts(spark, folder), t.blocks(spark, folder))


def tx_block_time_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Transactions whose time disagrees with their block's time."""
    return quality.tx_block_time_mismatch(t.transactions(spark, folder), t.blocks(spark, folder))


# --- raw exports ----------------------------------------------------------

def read_transactions_text(spark: SparkSession, folder: str) -> DataFrame:
    """Typed transaction rows parsed from raw export lines."""
    return export_text.read_transactions_text(t.export_lines(spark, folder))


def read_blocks_text(spark: SparkSession, folder: str) -> DataFrame:
    """Typed block rows parsed from raw export lines."""
    return export_text.read_blocks_text(t.export_lines(spark, folder))


def read_contracts_text(spark: SparkSession, folder: str) -> DataFrame:
    """Typed contract rows parsed from raw export lines."""
    return export_text.read_contracts_text(t.export_lines(spark, folder))


def read_scams_text(spark: SparkSession, folder: str) -> DataFrame:
    """Scam-list rows parsed from raw, quote-aware CSV lines."""
    return export_text.read_scams_text(t.export_lines(spark, folder))


def read_mixed_export(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw export line routed to a table by its field count."""
    return export_text.read_mixed_export(t.export_lines(spark, folder))


def export_line_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Raw export lines that fail their folder's schema, with the reason."""
    return export_text.export_line_quarantine(t.export_lines(spark, folder))


def export_line_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per export file, counts of header, blank, wrong-width, bad-value and clean lines."""
    return export_text.export_line_audit(t.export_lines(spark, folder))


# --- registry downloads ---------------------------------------------------

def read_registry_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """One row per usable registry download and entry."""
    return registry_src.read_registry_snapshots(t.registry_snapshots(spark, folder))


def registry_snapshot_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Registry downloads whose body cannot be used, with the reason."""
    return registry_src.registry_snapshot_quarantine(t.registry_snapshots(spark, folder))


# --- graphs and models ----------------------------------------------------

def transfer_graph_components(spark: SparkSession, folder: str) -> DataFrame:
    """Connected groups of addresses linked by any transaction."""
    return graph.connected_components(t.transactions(spark, folder))


def address_pagerank(spark: SparkSession, folder: str) -> DataFrame:
    """PageRank of addresses over the graph of who pays whom."""
    return graph.pagerank(t.transactions(spark, folder))


def scam_taint_hops(spark: SparkSession, folder: str) -> DataFrame:
    """Addresses within three payment hops of a reported scam address."""
    seeds = t.scam_registry(spark, folder).select(F.explode("addresses").alias("address"))
    return graph.taint_hops(t.transactions(spark, folder), seeds)


def scam_address_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Scam-likelihood score per address from a model trained on registry membership."""
    return classifier.scam_address_scores(
        t.transactions(spark, folder), t.scam_registry(spark, folder)
    )


# --- further analyses -----------------------------------------------------

def monthly_gas_used(spark: SparkSession, folder: str) -> DataFrame:
    """Blocks, total and mean gas used, and total gas limit per UTC month."""
    return blk.monthly_gas_used(t.blocks(spark, folder))


def miner_monthly_size(spark: SparkSession, folder: str) -> DataFrame:
    """Each miner's block count and summed block size per UTC month."""
    return blk.miner_monthly_size(t.blocks(spark, folder))


def scam_income_by_status_at_payment(spark: SparkSession, folder: str) -> DataFrame:
    """Scam income by the status each entry had in the registry when paid."""
    entries = registry_src.read_registry_snapshots(t.registry_downloads(spark, folder))
    return scams.scam_income_by_status_at_payment(
        t.transactions(spark, folder),
        t.scam_registry(spark, folder),
        reg.registry_status_history(entries),
    )


def monthly_new_addresses(spark: SparkSession, folder: str) -> DataFrame:
    """Addresses seen for the first time per UTC month (sender or recipient)."""
    return activity.monthly_new_addresses(t.transactions(spark, folder))


def fork_block_before_after(spark: SparkSession, folder: str) -> DataFrame:
    """Blocks, mean gas used, utilisation and difficulty in 14-day windows around the fork."""
    return forks.fork_block_before_after(t.blocks(spark, folder))


def scam_listing_spelling_report(spark: SparkSession, folder: str) -> DataFrame:
    """Registry listings spelled unlike the ledger, with the payments exact matching misses."""
    return scams.scam_listing_spelling_report(
        t.transactions(spark, folder), t.scam_registry(spark, folder)
    )


# --- flows of ether and cases of scams --------------------------------------

def month_end_top_holders(spark: SparkSession, folder: str) -> DataFrame:
    """The ten addresses holding the most ether at each month's end, with their share."""
    return flows.month_end_top_holders(t.transactions(spark, folder))


def ether_holding_time(spark: SparkSession, folder: str) -> DataFrame:
    """How long ether had rested at an address when it was sent on, per UTC month."""
    return flows.ether_holding_time(t.transactions(spark, folder))


def scam_funds_traced(spark: SparkSession, folder: str) -> DataFrame:
    """Where the ether paid to reported scams ends up, with amounts."""
    return flows.trace_funds(
        t.transactions(spark, folder), scams.listed_addresses(t.scam_registry(spark, folder))
    )


def scam_offline_event_study(spark: SparkSession, folder: str) -> DataFrame:
    """Scam income by week before and after each entry went offline."""
    entries = registry_src.read_registry_snapshots(t.registry_downloads(spark, folder))
    return scam_cases.scam_offline_event_study(t.transactions(spark, folder), entries)


def scam_operation_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Registry entries joined by shared addresses, with what each operation earned."""
    return scam_cases.scam_operation_groups(
        t.transactions(spark, folder), t.scam_registry(spark, folder)
    )


def scam_victim_losses(spark: SparkSession, folder: str) -> DataFrame:
    """What each victim paid to reported scams, what came back, and the loss."""
    return scam_cases.scam_victim_losses(
        t.transactions(spark, folder), t.scam_registry(spark, folder)
    )


def sender_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """How many of the senders who joined in each UTC month still send later."""
    return activity.sender_cohort_retention(t.transactions(spark, folder))


def contract_gas_by_deployment_year(spark: SparkSession, folder: str) -> DataFrame:
    """Mean gas allowed per contract call, by year of deployment and of call."""
    return gas.contract_gas_by_deployment_year(
        t.transactions(spark, folder), t.contracts(spark, folder), t.blocks(spark, folder)
    )
