"""Small building blocks shared by the analyses."""

from __future__ import annotations

import itertools
from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainscope.session import shuffles_released, stored


def nonzero_value(df: DataFrame) -> DataFrame:
    """Transfers that moved value: value not null and not 0."""
    return df.where(F.col("value").isNotNull() & (F.col("value") != 0))



def numbered(addresses: DataFrame) -> tuple[DataFrame, Callable[[str], Column]]:
    """``addresses`` (address) with an ``id`` of 64 bits each, and the function that gives
    the id of an address column in any other table.

    Ids are salted hashes, so that long tables need no join to get them.  The salt is the
    first under which no two of the addresses share an id.
    """
    addresses = stored(addresses, "addresses")
    for salt in itertools.count():
        number = partial(F.xxhash64, F.lit(salt))
        ids = addresses.groupBy(number("address").alias("id"))
        shared = ids.agg((F.min("address") != F.max("address")).alias("shared")).where("shared")
        with shuffles_released(addresses.sparkSession):
            if shared.isEmpty():
                return addresses.select("address", number("address").alias("id")), number
