"""Writers for result folders: headerless CSV, keyed lines and ranking lines.

All writers are distributed ``DataFrameWriter`` calls into a folder; none
collects rows to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


# Token for a null field in written CSV, so null and '' stay distinct.
CSV_NULL = "\\N"


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Headerless comma-separated rows; fields holding a comma or quote are quoted.

    An empty string is written as ``""`` and a null as ``\\N``.  Doubles are
    written with Java's shortest round-trip representation, so reading back
    with the same schema returns equal values.  Outer spaces are kept.
    """
    (
        df.write.mode(mode)
        .option("header", False)
        .option("quoteAll", False)
        .option("escape", '"')
        .option("emptyValue", '""')
        .option("nullValue", CSV_NULL)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def write_lines(df: DataFrame, column: str, path: str, mode: str = "errorifexists") -> None:
    """Write one text column as newline-terminated lines."""
    df.select(F.col(column).cast("string")).write.mode(mode).text(path)


def keyed_line(key: str, value: str):
    """``"key"<tab>value`` as text (the keyed result line format)."""
    return F.concat(F.lit('"'), F.col(key), F.lit('"\t'), F.col(value).cast("string"))


def write_keyed_results(df: DataFrame, key: str, value: str, path: str) -> None:
    """Write ``"key"<tab>value`` lines for a keyed result."""
    write_lines(df.select(keyed_line(key, value).alias("line")), "line", path)


def _quoted(c: str):
    return F.concat(F.lit('"'), F.col(c), F.lit('"'))


def _pair(a: str, b: str):
    return F.concat(
        F.lit("["), F.col(a).cast("string"), F.lit(", "), F.col(b).cast("string"), F.lit("]")
    )


# How each ledger analysis prints its result, one text line per row.
# Keyed results: a quoted key, a tab, then a scalar or a two-item list.
REPORT_LINES = {
    "monthly_tx_count": lambda df: F.concat(
        _quoted("month"), F.lit("\t"), F.col("tx_count").cast("string")
    ),
    "monthly_avg_value": lambda df: F.concat(
        _quoted("month"), F.lit("\t"), F.col("avg_value_gwei").cast("string")
    ),
    "top_contracts_wei": lambda df: F.concat(
        _quoted("address"), F.lit("\t"), F.col("total_wei").cast("string")
    ),
    "top_contracts_ether": lambda df: F.concat(
        F.col("address"), F.lit(","), F.col("total_ether").cast("string")
    ),
    "top_miners": lambda df: F.concat(
        F.col("miner"), F.lit(" - "), F.col("total_size").cast("string")
    ),
    "monthly_avg_gas_price": lambda df: F.concat(
        _quoted("month"), F.lit("\t"), F.col("avg_gas_price").cast("string")
    ),
    "contract_block_load": lambda df: F.concat(
        _quoted("month"), F.lit("\t"), _pair("difficulty_scaled", "gas_used_scaled")
    ),
    "fork_daily_activity": lambda df: F.concat(
        F.col("day").cast("string"), F.lit("\t"), _pair("tx_count", "total_gas_price")
    ),
    "fork_top_recipients": lambda df: F.concat(
        _quoted("to_address"), F.lit("\t"), F.col("total_gas_price").cast("string")
    ),
}

# Results written as headerless, quote-aware CSV instead of keyed lines.
CSV_REPORTS = {"scam_monthly", "scam_addresses"}


def write_report(name: str, df: DataFrame, path: str) -> None:
    """Write one analysis result in its report format into a new folder."""
    if name in CSV_REPORTS:
        write_csv(df, path)
    else:
        write_lines(df.select(REPORT_LINES[name](df).alias("line")), "line", path)
