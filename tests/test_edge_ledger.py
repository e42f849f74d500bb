"""A small hand-computed ledger, read from raw text files end to end.

The rows are made up for this test: month edges of October 2017 in UTC,
a value beyond 64 bits, an unparsable value, wrong-width lines, repeated
contract listings, a registry entry with an empty address list and a
name holding a comma.
"""

from __future__ import annotations

import json

import pytest

from chainscope.operators import activity, forks, gas, rankings, scams
from chainscope.sources import export_text, registry as reg_src

TRANSACTIONS = """block_number,from_address,to_address,value,gas,gas_price,block_timestamp
1,0xf1,0xc1,1999999999999999999,21000,10,1506815999
2,0xf1,0xc1,20000000000000000000,21000,20,1506816000
2,0xf2,0xc2,0,21000,30,1506816000
3,0xf2,0xe1,1500000000000000000,21000,40,1509494399
3,0xf2,,0,53000,40,1509494399
4,0xf1,0xe1,400000000000000000,21000,60,1509494400
4,0xf1,0xc1,oops,21000,80,1509494400
4,0xf1,0xc1
4,0xf1,0xc1,1,21000,80,1509494400,extra
"""

CONTRACTS = """address,is_erc20,is_erc721,block_number,block_timestamp
0xc1,false,false,2,1506816000
0xc1,false,false,2,1506816000
0xc2,true,false,3,1509494399
0xc3,false,true,99,1509494400
"""

BLOCKS = """number,hash,miner,difficulty,size,gas_limit,gas_used,timestamp,transaction_count
1,0xb1,0xa1,10000000,500,8000000,21000,1506815999,1
2,0xb2,0xa2,19999999,700,8000000,49999,1506816000,2
3,0xb3,0xa1,29999999,200,8000000,79999,1509494399,2
4,0xb4,0xa3,40000000,100,8000000,42000,1509494400,2
"""

REGISTRY = {
    "result": {
        "k1": {"name": "a", "url": "http://a.example", "coin": "ETH", "category": "Scam",
               "addresses": ["0xe1"], "status": "Active"},
        "k2": {"name": "b, inc", "url": "http://b.example", "coin": "ETH", "category": "Scamming",
               "subcategory": "Giveaway", "addresses": ["0xe1", "0xe2"], "status": "Offline"},
        "k3": {"name": "c", "url": "http://c.example", "coin": "ETH", "category": "Phishing",
               "addresses": [], "status": "Offline"},
    }
}


@pytest.fixture(scope="module")
def ledger(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("edge")
    for name, text in (("transactions", TRANSACTIONS), ("contracts", CONTRACTS), ("blocks", BLOCKS)):
        (root / f"{name}.csv").write_text(text)
    (root / "scams.json").write_text(json.dumps(REGISTRY))
    return {
        "tx": export_text.read_transactions(spark, str(root / "transactions.csv")),
        "contracts": export_text.read_contracts(spark, str(root / "contracts.csv")),
        "blocks": export_text.read_blocks(spark, str(root / "blocks.csv")),
        "registry": reg_src.read_registry_document(spark, str(root / "scams.json")),
    }


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_monthly_counts(ledger):
    got = sorted(rows(activity.monthly_tx_count(ledger["tx"])))
    assert got == [("2017-09", 1), ("2017-10", 4), ("2017-11", 2)]


def test_monthly_avg_value(ledger):
    got = dict(rows(activity.monthly_avg_value(ledger["tx"])))
    assert got == pytest.approx({"2017-09": 2e9, "2017-10": 5.375e9, "2017-11": 4e8})


def test_top_contracts_wei_keeps_idle(ledger):
    got = [(a, int(v)) for a, v in rows(rankings.top_contracts_wei(ledger["tx"], ledger["contracts"]))]
    assert got == [("0xc1", 21999999999999999999), ("0xc2", 0), ("0xc3", 0)]


def test_top_contracts_ether_truncates_once(ledger):
    assert rows(rankings.top_contracts_ether(ledger["tx"], ledger["contracts"])) == [("0xc1", 21)]


def test_top_miners_tie_order(ledger):
    assert rows(rankings.top_miners(ledger["blocks"])) == [("0xa1", 700), ("0xa2", 700), ("0xa3", 100)]


def test_monthly_avg_gas_price(ledger):
    got = dict(rows(gas.monthly_avg_gas_price(ledger["tx"])))
    assert got == {"2017-09": 10.0, "2017-10": 32.5, "2017-11": 70.0}


def test_contract_block_load_truncates_per_block(ledger):
    assert rows(gas.contract_block_load(ledger["blocks"], ledger["contracts"])) == [("2017-10", 3, 11)]


def test_scam_monthly_counts_fan_out(ledger):
    got = sorted(rows(scams.scam_monthly(ledger["tx"], ledger["registry"])))
    assert got == [("Scamming", "2017-10", 3.0, 3, 2, 1.5), ("Scamming", "2017-11", 0.8, 0, 2, 0.4)]


def test_fork_daily_activity_is_a_true_sum(ledger):
    got = sorted((d, n, int(t)) for d, n, t in rows(forks.fork_daily_activity(ledger["tx"])))
    assert got == [(1, 2, 50), (31, 2, 80)]


def test_fork_top_recipients(ledger):
    got = [(a, int(v)) for a, v in rows(forks.fork_top_recipients(ledger["tx"]))]
    assert got == [("", 40), ("0xe1", 40), ("0xc2", 30)]


def test_scam_addresses(ledger):
    got = sorted(
        (r.scam_id, r.category, r.subcategory, r.address)
        for r in scams.scam_addresses(ledger["registry"]).collect()
    )
    assert got == [
        ("k1", "Scamming", "", "0xe1"),
        ("k2", "Scamming", "Giveaway", "0xe1"),
        ("k2", "Scamming", "Giveaway", "0xe2"),
    ]


def test_mixed_input_routes_by_width(spark, ledger, tmp_path):
    for name, text in (("transactions", TRANSACTIONS), ("contracts", CONTRACTS), ("blocks", BLOCKS)):
        (tmp_path / f"{name}.csv").write_text(text)
    tables = export_text.read_mixed(spark, str(tmp_path))
    assert tables["transactions"].count() == 7
    assert tables["contracts"].count() == 4
    assert tables["blocks"].count() == 4
    assert tables["scams"].count() == 1  # the 8-field transaction line


def test_csv_round_trip_keeps_commas(spark, ledger, tmp_path):
    from chainscope import schemas
    from chainscope.sources import results, sinks

    flat = scams.scam_addresses(ledger["registry"])
    sinks.write_csv(flat, str(tmp_path / "scams"))
    back = results.read_csv_results(spark, str(tmp_path / "scams"), schemas.SCAMS)
    assert sorted(rows(back)) == sorted(rows(flat))


def test_convert_raw_exports_then_run_jobs(spark, tmp_path):
    from chainscope.plans import jobs
    from chainscope.plans.convert import convert_raw_exports

    raw = tmp_path / "raw"
    raw.mkdir()
    for name, text in (("transactions", TRANSACTIONS), ("contracts", CONTRACTS), ("blocks", BLOCKS)):
        (raw / f"{name}.csv").write_text(text)
    (raw / "scams.json").write_text(json.dumps(REGISTRY))
    out = str(tmp_path / "tables")
    written = convert_raw_exports(
        spark,
        out,
        transactions=str(raw / "transactions.csv"),
        blocks=str(raw / "blocks.csv"),
        contracts=str(raw / "contracts.csv"),
        registry_json=str(raw / "scams.json"),
    )
    assert sorted(written) == ["eth_blocks", "eth_contracts", "eth_transactions", "scam_registry"]
    assert rows(jobs.top_contracts_ether(spark, out)) == [("0xc1", 21)]
    assert rows(jobs.top_miners(spark, out)) == [("0xa1", 700), ("0xa2", 700), ("0xa3", 100)]
    got = sorted(rows(jobs.scam_monthly(spark, out)))
    assert got == [("Scamming", "2017-10", 3.0, 3, 2, 1.5), ("Scamming", "2017-11", 0.8, 0, 2, 0.4)]
