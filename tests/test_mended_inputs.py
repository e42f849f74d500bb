"""Inputs that are valid but rare, and invalid ones that look valid; all made up."""

from __future__ import annotations

import datetime
from decimal import Decimal

from pyspark.sql import functions as F

from chainscope import schemas
from chainscope.functions import parsing
from chainscope.operators import activity, graph, rankings
from chainscope.plans import written
from chainscope.sources import registry, sinks, tables
from chainscope.sources.results import read_csv_results


def test_long_quoted_field_is_one_field(spark):
    text = "x," * 500_000
    df = spark.createDataFrame([(f'1,"{text}",2',)], "line string")
    fields = df.select(parsing.split_quoted("line").alias("f")).first().f
    assert fields == ["1", text, "2"]


def test_number_before_a_carriage_return_is_no_number(spark):
    df = spark.createDataFrame([("12\r",), ("12",), (" -3 ",)], "v string")
    assert [r[0] for r in df.select(parsing.parse_number(F.col("v"))).collect()] == [None, 12, -3]


def test_csv_keeps_spaces_quotes_and_newlines(spark, tmp_path):
    rows = [(" a ", 1), ('q"u,o', 2), ("two\nlines", 3), ("", 4), (None, 5)]
    df = spark.createDataFrame(rows, "t string, n int")
    sinks.write_csv(df, str(tmp_path / "c"))
    got = read_csv_results(spark, str(tmp_path / "c"), df.schema).orderBy("n").collect()
    assert [tuple(r) for r in got] == rows


def test_only_one_strict_json_document_is_usable(spark):
    good = '{"success": true, "result": {"1": {"name": "n", "addresses": ["0xa"]}}}'
    cases = {
        good: None,
        good + " more": "invalid_json",
        good + good: "invalid_json",
        good + "]": "invalid_json",
        good + "}": "invalid_json",
        good + "," + good: "invalid_json",
        good.replace('"', "'"): "invalid_json",
        good.replace("n\"", "n\x01\""): "invalid_json",
        '{"result": "{abc"}': "no_result",
        '{"success": true}': "no_result",
        good[:-5]: "invalid_json",
        "": "invalid_json",
    }
    df = spark.createDataFrame([(b,) for b in cases], "body string")
    got = {r[0]: r[1] for r in df.select("body", registry.body_problem()).collect()}
    assert got == cases


def test_constant_series_has_no_correlation(spark):
    times = [int(datetime.datetime(2018, m, 2, tzinfo=datetime.UTC).timestamp()) for m in (1, 2, 3)]
    tx = [(1, "0xs", "0xc", Decimal(5), 1, 7, t) for t in times]
    contracts = spark.createDataFrame([("0xc", True, False, 1, None)], schemas.CONTRACTS)
    gas = spark.createDataFrame([(f"2018-0{m}", 1.0 * m) for m in (1, 2, 3)], "month string, avg_gas_price double")
    got = rankings.top_contract_gas_correlation(
        spark.createDataFrame(tx, schemas.TRANSACTIONS), contracts, gas
    ).collect()
    assert [tuple(r) for r in got] == [("0xc", 3, None)]


def test_sample_does_not_depend_on_file_splits(spark, sf_dir):
    def sample():
        return activity.sample_transactions(tables.transactions(spark, sf_dir)).collect()

    before, size = sample(), spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "200k")
    try:
        assert before and sorted(map(str, sample())) == sorted(map(str, before))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)


def test_hub_edges_are_spread(spark):
    edges = [("hub", f"n{i}") for i in range(300)] + [(f"n{i}", f"m{i}") for i in range(600)]
    parted, hubs = graph.split_hubs(spark.createDataFrame(edges, "src string, dst string"), 50)
    at = parted.where("src = 'hub'").select(F.spark_partition_id()).distinct().count()
    assert at > 1 and [tuple(r) for r in hubs.collect()] == [("hub", 6)]
    state = graph.at_edges(spark.createDataFrame([("hub",), ("n1",)], "src string"), hubs)
    assert parted.join(state, ["src", "part"]).count() == 301


def test_report_holds_the_returned_rows(spark, sf_dir, tmp_path):
    result = spark.createDataFrame([("2018-01", 3)], "month string, tx_count bigint")
    rows = written.written("monthly_tx_count", result, str(tmp_path / "r"))
    assert [tuple(r) for r in rows.collect()] == [("2018-01", 3)]
    assert spark.read.text(str(tmp_path / "r/report")).first()[0] == '"2018-01"\t3'
