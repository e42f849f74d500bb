"""Holdings, holding times and traced funds against a walk through all transfers.

All transfers are made up.
"""

from __future__ import annotations

import random
from collections import defaultdict, deque
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from chainscope.operators import flows
from chainscope.session import shared_dir

TX = "from_address string, to_address string, value decimal(38,0), block_timestamp long"
DAY = 86400


def ledger(spark, rows):
    return spark.createDataFrame([(a, b, None if v is None else Decimal(v), t) for a, b, v, t in rows], TX)


def counted_ledger(spark, rows):
    """The ledger, and a function that tells how many times its rows have been read."""
    read = spark.sparkContext.accumulator(0)

    def seen(row):
        read.add(1)
        return row

    return spark.createDataFrame(ledger(spark, rows).rdd.map(seen), TX), lambda: read.value / len(rows)


def traced(spark, rows, *sources):
    found = flows.trace_funds(ledger(spark, rows), spark.createDataFrame([(s,) for s in sources], "address string"))
    return {r.address: int(r.held_wei) for r in found.collect()}


def test_chain_and_split(spark):
    # s receives 10, sends 7 to a, who had 5 of its own and sends 4 to b and 6 to c.
    rows = [("v", "s", 10, 100), ("w", "a", 5, 100), ("s", "a", 7, 200), ("a", "b", 4, 300), ("a", "c", 6, 300)]
    assert traced(spark, rows, "s") == {"s": 3, "b": 4, "c": 3}


def test_cycle_and_time_order(spark):
    rows = [
        ("a", "early", 9, 50),  # before a held anything traced
        ("v", "s", 10, 100),
        ("s", "a", 10, 200),
        ("a", "b", 8, 200),  # in the second of the receipt
        ("a", "b", 8, 201),
        ("b", "a", 5, 202),
        ("a", "s", 7, 203),  # back at the source, which it had left before
        ("a", "a", 100, 204),
        ("a", "x", None, 205),
    ]
    assert traced(spark, rows, "s") == {"s": 7, "b": 3}
    assert traced(spark, rows, "nobody") == {}


def random_rows(seed, n=400):
    rng = random.Random(seed)
    names = ["", "a", "b", "c", "d", "e", "f", "s1", "s2"]
    rows = [
        (rng.choice(names), rng.choice(names), rng.choice([0, 1, 5, 50, 10**20, None]), rng.choice([None] + [rng.randrange(90 * DAY)] * 20))
        for _ in range(n)
    ]
    return rows + rows[:30] + [(a, b, v, t and t // DAY * DAY) for a, b, v, t in rows[:100]]


def usable(rows):
    return [r for r in rows if r[2] and r[3] is not None and r[0] != r[1]]


@pytest.mark.parametrize("seed", [1, 2])
def test_traced_funds_equal_a_walk(spark, seed):
    rows = random_rows(seed)
    seconds = defaultdict(lambda: defaultdict(int))
    for a, b, v, t in usable(rows):
        seconds[t][a, b] += v
    held, income, again = defaultdict(int), 0, 0
    for t in sorted(seconds):
        arrived = defaultdict(int)
        for (a, b), v in sorted(seconds[t].items()):
            part = min(held[a], v) if a else 0
            held[a] -= part
            arrived[b] += v if b in ("s1", "s2") else part
            if b in ("s1", "s2"):
                income, again = income + v, again + part
        for b, v in arrived.items():
            held[b] += v
    got = traced(spark, rows, "s1", "s2", "", None)
    assert got == {a: v for a, v in held.items() if v}
    assert sum(got.values()) == income - again


@pytest.mark.parametrize("seed", [3, 4])
def test_holding_time_equals_queues(spark, seed):
    rows = random_rows(seed)
    moves = [(t, 0, b, v) for a, b, v, t in usable(rows)] + [(t, 1, a, v) for a, b, v, t in usable(rows)]
    queues, months = defaultdict(deque), defaultdict(lambda: [0, 0, 0])
    for t, sent, address, wei in sorted(moves):
        month = months["1970-%02d" % (1 + (t >= 31 * DAY) + (t >= 59 * DAY) + (t >= 90 * DAY))]
        if not sent:
            queues[address].append([t, wei])
            continue
        while wei and queues[address]:
            first = queues[address][0]
            part = min(wei, first[1])
            month[0] += part
            month[2] += part * (t - first[0])
            first[1] -= part
            wei -= part
            if not first[1]:
                queues[address].popleft()
        month[1] += wei
    got = {r.month: r for r in flows.ether_holding_time(ledger(spark, rows)).collect()}
    assert set(got) == set(months)
    for month, (aged, unaged, seconds) in months.items():
        assert (got[month].aged_wei, got[month].unaged_wei) == (aged, unaged)
        assert got[month].avg_days == pytest.approx(seconds / aged / DAY, rel=1e-9)


def test_holding_time_reads_transfers_three_times(spark):
    # For the addresses, for all moves and for the receipts.
    tx, reads = counted_ledger(spark, random_rows(5))
    assert flows.ether_holding_time(tx).collect()
    assert reads() == 3


def test_holding_time_with_odd_rows(spark):
    rows = [("m", "a", 5, 0), ("a", "b", 3, DAY), ("a", "b", 3, DAY)]
    odd = [(None, "a", 5, 0), ("a", None, 5, 0), ("a", "a", 5, 0), ("m", "a", None, 0), ("m", "a", 0, 0), ("m", "a", 5, None)]
    got = flows.ether_holding_time(ledger(spark, rows + odd)).collect()
    assert [(r.month, int(r.aged_wei), int(r.unaged_wei), r.avg_days) for r in got] == [("1970-01", 5, 6, 1.0)]


def test_holdings_last_over_idle_months(spark):
    month = 31 * DAY
    rows = [("m", "a", 5, 0), ("m", "b", 9, 1), ("b", "a", 8, month + 1), ("m", "", 99, 3 * month)]
    got = flows.month_end_top_holders(ledger(spark, rows), 1).orderBy("month")
    assert [(r.month, r.address, int(r.holding_wei), r.share) for r in got.collect()] == [
        ("1970-01", "b", 9, 9 / 14),
        ("1970-02", "a", 13, 13 / 14),
        ("1970-04", "a", 13, 13 / 14),
    ]


def test_holders_read_transfers_once(spark):
    tx, reads = counted_ledger(spark, random_rows(6))
    assert flows.month_end_top_holders(tx).collect()
    assert reads() == 1


def test_holders_with_odd_rows(spark):
    month = 31 * DAY
    rows = [("", "a", 5, 0), ("", "a", 5, 0), (None, "b", 4, 1), ("a", None, 1, 2), ("a", "a", 7, 3)]
    idle = [("", "", 3, month), (None, None, 3, 2 * month), ("b", "a", 0, 3 * month)]
    uncounted = [("", "c", None, 4 * month), ("", "c", 50, None)]
    got = flows.month_end_top_holders(ledger(spark, rows + idle + uncounted)).orderBy("month", "rank").collect()
    assert [(r.month, r.rank, r.address, int(r.holding_wei), r.share) for r in got] == [
        (m, rank, address, wei, wei / 13)
        for m in ("1970-01", "1970-02", "1970-03", "1970-04")
        for rank, address, wei in ((1, "a", 9), (2, "b", 4))
    ]


def test_no_transfers(spark):
    empty = ledger(spark, [])
    assert flows.month_end_top_holders(empty).isEmpty()
    assert flows.ether_holding_time(empty).isEmpty()
    assert flows.trace_funds(empty, empty.select(F.col("to_address").alias("address"))).isEmpty()


def test_holding_time_stores_each_address_once(spark):
    names = ["".join(random.Random(i).choices("0123456789abcdef", k=2000)) for i in range(400)]
    rows = [(a, b, 5, 1000 * i) for i, (a, b) in enumerate(zip(names, names[1:] + names[:1]))]
    root = Path(shared_dir(spark).removeprefix("file:"))
    size = lambda: sum(f.stat().st_size for f in root.rglob("*") if f.is_file())
    before = size()
    assert [int(r.aged_wei) for r in flows.ether_holding_time(ledger(spark, rows)).collect()] == [399 * 5]
    assert size() - before < 1.5 * 400 * 2000


def test_traced_funds_store_each_address_once(spark):
    names = ["".join(random.Random(i).choices("0123456789abcdef", k=2000)) for i in range(400)]
    rows = [(a, b, 5, 1000 * (400 - i)) for i, (a, b) in enumerate(zip(names, names[1:] + names[:1]))]
    root = Path(shared_dir(spark).removeprefix("file:"))
    size = lambda: sum(f.stat().st_size for f in root.rglob("*") if f.is_file())
    before = size()
    assert traced(spark, rows, names[1]) == {names[1]: 5}
    assert size() - before < 1.5 * 400 * 2000
