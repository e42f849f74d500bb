"""Parsing of raw export text: trailing CR, field splitting, number rules.

The raw exports are comma-separated and positional.  A number field is valid
only when it is optional ASCII spaces, an optional sign, ASCII digits and
optional spaces, and it fits its type.  ``try_cast`` alone is too lenient
(it accepts ``1.5`` and ``1e3`` for decimals), so the pattern guards it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional spaces, optional sign, ASCII digits, optional spaces.
NUMBER_PATTERN = r"^ *[+-]?[0-9]+ *\z"
# One CSV field: a double-quoted run (doubled quotes inside) or plain text,
# always followed by the comma that ends it.
# Possessive quantifiers keep the match flat, so a field may have any length.
CSV_FIELD_PATTERN = r'("[^"]*+(?:""[^"]*+)*+"|[^,]*+),'
QUOTED_FIELD_PATTERN = r'^"[^"]*+(?:""[^"]*+)*+"\z'


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_one_cr(line: Column | str) -> Column:
    """Remove exactly one trailing carriage return."""
    return F.regexp_replace(_col(line), r"\r\z", "")


def split_plain(line: Column | str) -> Column:
    """Split on every comma, ignoring quotes; keeps trailing empty fields."""
    return F.split(_col(line), ",", -1)


def split_quoted(line: Column | str) -> Column:
    """Split a CSV line honouring double quotes; quotes are removed.

    A field that starts with a quote runs to its closing quote and ``""``
    inside stands for one quote.  Appending a comma lets every field be
    matched as ``field,``, so the matches tile the line.
    """
    raw = F.regexp_extract_all(F.concat(_col(line), F.lit(",")), F.lit(CSV_FIELD_PATTERN), 1)
    return F.transform(
        raw,
        lambda f: F.when(
            f.rlike(QUOTED_FIELD_PATTERN),
            F.replace(f.substr(F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"')),
        ).otherwise(f),
    )


def is_number(field: Column) -> Column:
    """True when the text obeys the number pattern (null input gives false)."""
    return F.coalesce(field.rlike(NUMBER_PATTERN), F.lit(False))


def parse_number(field: Column, spark_type: str = "bigint") -> Column:
    """Text to a number of ``spark_type`` under the number rule, else null."""
    return F.when(is_number(field), F.trim(field).try_cast(spark_type))


def number_ok(field: Column, spark_type: str = "bigint") -> Column:
    """True when the field parses under the number rule and fits its type."""
    return parse_number(field, spark_type).isNotNull()


def parse_bool(field: Column) -> Column:
    """``true``/``false`` ignoring case and surrounding spaces, else null."""
    t = F.lower(F.trim(field))
    return F.when(t == "true", F.lit(True)).when(t == "false", F.lit(False))


def bool_ok(field: Column) -> Column:
    return parse_bool(field).isNotNull()


def bind(value: Column, body) -> Column:
    """Evaluate ``value`` once per row and pass it to ``body``.

    ``body`` maps a Column (a lambda variable holding ``value``) to a
    Column.  Going through ``transform`` over a one-element array binds the
    value to a variable, so an expensive expression such as a line split
    is not copied into every place that reads it.
    """
    return F.transform(F.array(value), body)[0]
