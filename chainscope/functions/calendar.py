"""UTC calendar arithmetic on epoch seconds.

Ledger times are epoch seconds.  Going through ``timestamp_seconds`` and
``month()`` would read the calendar in the *session* time zone, so a block
mined at 2017-10-01 00:00 UTC would land in September in a Los Angeles
session.  These helpers instead count whole days since the epoch and build a
``DateType`` from that count, which has no time zone, so every result is the
UTC calendar whatever the session says.
"""

from __future__ import annotations

import calendar as _cal

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400
SECONDS_PER_HOUR = 3600

# date_from_unix_date takes an int day count; wider counts would overflow.
_MIN_DAY = -(2**31)
_MAX_DAY = 2**31 - 1


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of epoch seconds, null when null or out of range."""
    day = F.floor(_col(ts) / F.lit(SECONDS_PER_DAY))
    return F.when(
        day.between(_MIN_DAY, _MAX_DAY), F.date_from_unix_date(day.cast("int"))
    )


def utc_month(ts: Column | str) -> Column:
    """UTC calendar month of epoch seconds as ``yyyy-MM`` text."""
    return F.date_format(utc_date(ts), "yyyy-MM")


def utc_day_of_month(ts: Column | str) -> Column:
    """UTC day of month (1..31) of epoch seconds."""
    return F.dayofmonth(utc_date(ts))


def utc_timestamp(ts: Column | str) -> Column:
    """Epoch seconds as a TIMESTAMP (an instant; display depends on the session)."""
    return F.timestamp_seconds(_col(ts))


def utc_hour_start(ts: Column | str) -> Column:
    """Start of the UTC hour holding epoch seconds, as a TIMESTAMP."""
    t = _col(ts)
    return F.timestamp_seconds(t - F.pmod(t, F.lit(SECONDS_PER_HOUR)))


def month_start_epoch(year: int, month: int) -> int:
    """Epoch seconds of the first instant of a UTC calendar month."""
    return _cal.timegm((year, month, 1, 0, 0, 0, 0, 0, 0))


def month_range(year: int, month: int) -> tuple[int, int]:
    """Half-open epoch range ``[start, end)`` of a UTC calendar month.

    Filtering on this range (rather than on ``month(ts) = m``) is a plain
    comparison that Spark pushes into the Parquet scan.
    """
    nxt = (year + 1, 1) if month == 12 else (year, month + 1)
    return month_start_epoch(year, month), month_start_epoch(*nxt)


def label_year(month: Column | str) -> Column:
    """Integer year of a ``yyyy-MM`` label."""
    return F.split_part(_col(month), F.lit("-"), F.lit(1)).cast("int")


def label_month_num(month: Column | str) -> Column:
    """Integer month number of a ``yyyy-MM`` label."""
    return F.split_part(_col(month), F.lit("-"), F.lit(2)).cast("int")


def slash_label(month: Column | str) -> Column:
    """``yyyy-MM`` rewritten as ``MM/yyyy`` (the chart label)."""
    m = _col(month)
    return F.concat(
        F.split_part(m, F.lit("-"), F.lit(2)), F.lit("/"), F.split_part(m, F.lit("-"), F.lit(1))
    )


def utc_month_key(ts: Column | str) -> Column:
    """UTC calendar month of epoch seconds as the integer ``yyyy * 100 + MM``.

    Grouping on this integer instead of the text label keeps per-row work
    to integer arithmetic and makes the shuffle key a 4-byte int; the label
    is produced once per group afterwards with :func:`month_key_label`.
    """
    d = utc_date(ts)
    return F.year(d) * 100 + F.month(d)


def month_key_label(key: Column | str) -> Column:
    """``yyyy * 100 + MM`` back to the ``yyyy-MM`` label."""
    k = _col(key)
    return F.when(
        k.isNotNull(), F.format_string("%04d-%02d", (k / 100).cast("int"), (k % 100).cast("int"))
    )


def agg_by_month(df, ts: str, *aggs: Column, keys: tuple = (), name: str = "month"):
    """Aggregate ``df`` by the UTC month of ``ts`` (plus ``keys``).

    Groups on the integer month key and labels the result ``yyyy-MM`` in
    column ``name`` (first), followed by ``keys`` and the aggregates.
    """
    grouped = df.groupBy(utc_month_key(ts).alias("_month_key"), *keys).agg(*aggs)
    rest = [c for c in grouped.columns if c != "_month_key"]
    return grouped.select(month_key_label("_month_key").alias(name), *rest)
