"""Small tables for the corpus operators; every text in them is made up."""

from __future__ import annotations

import hashlib

DOCUMENTS = "doc_id long, text string"
#: Nulls, empty texts, repeated rows, ties, a text of many words and odd blanks.
ODD = [
    (1, None), (2, ""), (3, " \n"), (4, "one"), (4, "one"), (5, "one"), (6, "One\ttwo  three"),
    (7, "one two three"), (8, "word " * 30_000), (None, "one"), (9, "ü ß é 漢字"),
]


def table(spark, rows, schema=DOCUMENTS):
    return spark.createDataFrame(rows, schema)


def clashing(df, *names):
    """``df`` with more columns that have an operator's own names."""
    return df.selectExpr("*", *[f"'x' AS `{n}`" for n in names])


def sha(text):
    return hashlib.sha256(text.encode() if isinstance(text, str) else text).hexdigest()
