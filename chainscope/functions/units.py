"""Currency units and exact arithmetic.

Amounts are integers in wei (1 ether = 10^9 gwei = 10^18 wei).  Monthly sums
of value pass 10^26 and sums of gas price pass 2^63, so every sum is taken
over ``decimal(38,0)`` and converted to double only once, at the end.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

WIDE = "decimal(38,0)"
GWEI = 10**9
WEI_PER_ETHER = 10**18


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def wide_lit(n: int) -> Column:
    """An integer literal of any size as ``decimal(38,0)``."""
    return F.lit(Decimal(n)).cast(WIDE)


def wide(c: Column | str) -> Column:
    """Widen an integer column to ``decimal(38,0)`` before summing."""
    return _col(c).cast(WIDE)


def exact_sum(c: Column | str) -> Column:
    """Exact integer sum that cannot overflow 64 bits."""
    return F.sum(wide(c)).cast(WIDE)


def exact_mean(c: Column | str) -> Column:
    """Mean as double from an exact sum and a count (null over no rows)."""
    return F.try_divide(F.sum(wide(c)).cast("double"), F.count(_col(c)).cast("double"))


def to_ether(c: Column | str) -> Column:
    """Wei to ether as double, dividing once after the exact sum."""
    return _col(c).cast("double") / F.lit(float(WEI_PER_ETHER))


def trunc_div(c: Column | str, n: int) -> Column:
    """Integer division truncating toward zero, exact for wide integers.

    ``decimal / 10^18`` keeps six places and rounds (1999999999999999999 wei
    would show as 2 ether); subtracting the remainder first divides exactly,
    and the remainder carries the dividend's sign, so this truncates.
    """
    w = wide(c)
    d = wide_lit(n)
    return ((w - w % d) / d).cast("bigint")
