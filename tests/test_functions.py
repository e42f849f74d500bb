"""Column functions: UTC calendar, exact units and the text rules."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from chainscope.functions import calendar, parsing, units


def one(spark, col, value, schema):
    return spark.createDataFrame([(value,)], schema).select(col.alias("r")).first()["r"]


@pytest.mark.parametrize(
    "ts,month",
    [
        (1506815999, "2017-09"),
        (1506816000, "2017-10"),
        (1509494399, "2017-10"),
        (1509494400, "2017-11"),
        (0, "1970-01"),
        (-1, "1969-12"),
        (None, None),
    ],
)
def test_utc_month_edges(spark, ts, month):
    assert one(spark, calendar.utc_month("t"), ts, "t bigint") == month
    key = one(spark, calendar.month_key_label(calendar.utc_month_key("t")), ts, "t bigint")
    assert key == month


def test_month_range_is_half_open():
    assert calendar.month_range(2017, 10) == (1506816000, 1509494400)
    assert calendar.month_range(2017, 12)[1] == calendar.month_start_epoch(2018, 1)


def test_labels(spark):
    row = spark.createDataFrame([("2017-03",)], "m string").select(
        calendar.label_year("m").alias("y"),
        calendar.label_month_num("m").alias("n"),
        calendar.slash_label("m").alias("s"),
    ).first()
    assert (row.y, row.n, row.s) == (2017, 3, "03/2017")


@pytest.mark.parametrize(
    "wei,ether",
    [
        (1999999999999999999, 1),
        (21999999999999999999, 21),
        (-1999999999999999999, -1),
        (10**26, 10**8),
        (0, 0),
    ],
)
def test_trunc_div_is_exact(spark, wei, ether):
    got = one(spark, units.trunc_div("v", 10**18), Decimal(wei), "v decimal(38,0)")
    assert got == ether


def test_exact_sum_passes_64_bits(spark):
    df = spark.createDataFrame([(2**62,), (2**62,), (2**62,)], "g bigint")
    assert df.agg(units.exact_sum("g")).first()[0] == 3 * 2**62


@pytest.mark.parametrize(
    "text,value",
    [
        ("12", 12),
        (" 12 ", 12),
        ("+5", 5),
        ("-5", -5),
        ("007", 7),
        ("1.5", None),
        ("1e3", None),
        ("nan", None),
        ("NULL", None),
        ("0x1f", None),
        ("", None),
        ("１２", None),  # full-width digits
        ("\t12", None),
        ("9223372036854775808", None),  # one past the largest bigint
        (None, None),
    ],
)
def test_number_rule(spark, text, value):
    assert one(spark, parsing.parse_number(F.col("s")), text, "s string") == value


def test_wide_numbers_fit_decimal(spark):
    big = "9" * 38
    assert one(spark, parsing.parse_number(F.col("s"), "decimal(38,0)"), big, "s string") == Decimal(big)
    assert one(spark, parsing.parse_number(F.col("s"), "decimal(38,0)"), "1" + big, "s string") is None


@pytest.mark.parametrize(
    "text,value",
    [("true", True), (" FALSE ", False), ("True", True), ("yes", None), ("", None), ("1", None)],
)
def test_bool_rule(spark, text, value):
    assert one(spark, parsing.parse_bool(F.col("s")), text, "s string") == value


@pytest.mark.parametrize(
    "line,fields",
    [
        ("a,b,c", ["a", "b", "c"]),
        ('1,"b, inc",x', ["1", "b, inc", "x"]),
        ('1,"say ""hi""",x', ["1", 'say "hi"', "x"]),
        ("a,,", ["a", "", ""]),
        ("", [""]),
        ('1,"open,x', ["1", '"open', "x"]),
    ],
)
def test_quoted_split(spark, line, fields):
    assert one(spark, parsing.split_quoted("s"), line, "s string") == fields


def test_strip_one_cr(spark):
    assert one(spark, parsing.strip_one_cr("s"), "a\r\r", "s string") == "a\r"
    assert one(spark, parsing.strip_one_cr("s"), "a\r", "s string") == "a"


def test_bind_evaluates_once_per_row(spark):
    df = spark.createDataFrame([("a,b,c",)], "s string")
    got = df.select(parsing.bind(parsing.split_plain("s"), lambda f: F.size(f) + F.length(F.get(f, 0)))).first()[0]
    assert got == 4
