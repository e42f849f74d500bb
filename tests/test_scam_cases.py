"""Linked entries, scams that went offline, and registry downloads with odd entries.

All entries, downloads and payments are made up.
"""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

import pytest

from chainscope.operators import registry as history
from chainscope.operators import scam_cases, scams
from chainscope.plans import jobs, written
from chainscope.sources import registry, tables

TX = "from_address string, to_address string, value decimal(38,0), block_timestamp long"
HOUR, WEEK = 3600, 7 * 86400
START = 1_500_000_000


def ledger(spark, rows):
    return spark.createDataFrame([("v", to, Decimal(v), t) for to, v, t in rows], TX)


def downloads(spark, *bodies):
    rows = [
        (i, dt.datetime.fromtimestamp(at, dt.timezone.utc), body if isinstance(body, str) else json.dumps({"result": body}))
        for i, (at, body) in enumerate(bodies)
    ]
    return registry.read_registry_snapshots(
        spark.createDataFrame(rows, "snapshot_id long, fetched_at timestamp, body string")
    )


def entry(status, *addresses):
    return {"status": status, "addresses": list(addresses)}


def test_an_odd_entry_costs_only_its_own_fields(spark):
    body = {"1": entry("Active", "a"), "2": "text", "3": {"name": "n", "addresses": "none"}, "4": None, "5": [1]}
    rows = {r.scam_id: r for r in downloads(spark, (START, body)).collect()}
    assert set(rows) == {"1", "2", "3", "4", "5"}
    assert (rows["1"].status, rows["1"].addresses) == ("Active", ["a"])
    assert (rows["3"].name, rows["3"].addresses) == ("n", None)
    assert rows["2"].status is rows["4"].status is rows["5"].status is None


@pytest.mark.parametrize("number", ["NaN", "-Infinity"])
def test_json_has_no_such_numbers(spark, number):
    body = '{"result": {"1": {"name": %s}}}' % number
    assert downloads(spark, (START, body)).isEmpty()
    bad = spark.createDataFrame([(body,)], "body string").select(registry.body_problem().alias("why"))
    assert bad.first().why == "invalid_json"


def test_groups_join_entries_over_shared_addresses(spark):
    listed = [
        ("10", ["0xA ", "0xb"]), ("2", [" 0xB"]), ("3", ["0xc", None, " "]), ("4", ["0xC", "0xd"]),
        ("5", []), ("6", [None, ""]), ("7", ["0xe", "0xe"]), ("1", ["0xd", "0xb"]),
    ]
    entries = spark.createDataFrame(listed, "scam_id string, addresses array<string>")
    tx = ledger(spark, [("0xa", 1, 0), ("0xa", 1, 0), ("0xb", 10, 0), ("0xd", 100, 0), ("0xe", 0, 0), ("0xA ", 7, 0), ("", 5, 0)])
    got = scam_cases.scam_operation_groups(tx, entries)
    assert sorted((r.group_id, r.entries, r.addresses, r.payments, int(r.total_wei)) for r in got.collect()) == [
        ("1", 5, 4, 4, 112), ("5", 1, 0, 0, 0), ("6", 1, 0, 0, 0), ("7", 1, 1, 0, 0),
    ]


def test_no_payment_is_in_two_groups(spark, sf_dir):
    groups = jobs.scam_operation_groups(spark, sf_dir).collect()
    entries = tables.scam_registry(spark, sf_dir)
    assert sum(g.entries for g in groups) == entries.count()
    known = {plain(a) for r in entries.collect() for a in r.addresses if a and a.strip()}
    paid = tables.transactions(spark, sf_dir).where("value <> 0").select("to_address").collect()
    assert sum(g.payments for g in groups) == sum(r.to_address in known for r in paid)


def plain(address):
    return address.strip().lower()


def test_weeks_are_counted_from_each_entry_going_offline(spark):
    gone = START + 10 * WEEK
    entries = downloads(
        spark,
        (START, {"1": entry("Active", "a"), "2": entry("Offline", "b"), "3": entry("Active", "c")}),
        (gone, {"1": entry("Offline", "a", "a2"), "2": entry("Active", "b"), "3": entry("Active", "c")}),
        (gone + 2 * WEEK, {"1": entry("Active", "a"), "2": entry("Offline", "b", "a")}),
        (gone + 4 * WEEK, "cut short"),
    )
    ether = 10**18
    tx = ledger(
        spark,
        [
            ("a", 2 * ether, gone - 1),  # week -1 of entry 1, -3 of entry 2, which lists it later
            ("a", ether, gone),
            ("a2", ether, gone + WEEK - 1),
            ("b", 3 * ether, gone + 2 * WEEK),
            ("c", ether, gone),  # never went offline
            ("a", 0, gone),
            ("x", 1, gone - 3 * WEEK + 1),
        ],
    )
    got = {r.week: (r.entries, r.payments, r.avg_ether) for r in scam_cases.scam_offline_event_study(tx, entries).collect()}
    # The ledger spans weeks -3 to 2 of entry 1 and -5 to 0 of entry 2.
    assert got == {-3: (2, 1, 1.0), -2: (2, 1, 0.5), -1: (2, 1, 1.0), 0: (2, 3, 2.5)}


def test_income_by_the_status_when_paid(spark):
    entries = downloads(
        spark,
        (START, {"1": entry("Active", "a")}),
        (START + WEEK, {"1": entry("Offline", "a")}),
        (START + 2 * WEEK, {"1": {"addresses": ["a"]}}),
    )
    listed = [("1", "n", None, None, "Scam", None, ["a"], "Offline")]
    listed = spark.createDataFrame(listed, tables.schemas.SCAM_REGISTRY)
    times = [START - 1, START, START + WEEK - 1, START + WEEK, START + 3 * WEEK]
    tx = ledger(spark, [("a", 10**18, t) for t in times])
    got = scams.scam_income_by_status_at_payment(tx, listed, history.registry_status_history(entries))
    assert {r.status_at_payment: (r.total_ether, r.tx_count) for r in got.collect()} == {
        "unlisted": (1.0, 1), "Active": (2.0, 2), "Offline": (1.0, 1), "unknown": (1.0, 1),
    }


def test_contracts_are_printed_by_their_exact_sums(spark, tmp_path, capsys):
    columns = "block_number long, from_address string, to_address string, value decimal(38,0), gas long, gas_price long, block_timestamp long"
    sums = {"0xa": 11 * 10**17, "0xb": 19 * 10**17}
    rows = [(1, "v", a, Decimal(v), 1, 1, 1) for a, v in sums.items()]
    spark.createDataFrame(rows, columns).write.parquet(str(tmp_path / "eth_transactions.parquet"))
    contracts = spark.createDataFrame([(a,) for a in sums], "address string")
    contracts.write.parquet(str(tmp_path / "eth_contracts.parquet"))
    got = written.top_contracts_ether(spark, str(tmp_path))
    assert capsys.readouterr().out == "0xb,1\n0xa,1\n"
    assert [tuple(r) for r in got.collect()] == [("0xb", 1), ("0xa", 1)]
