"""Convert raw exports into the Parquet table folder the jobs read.

Raw ledger exports are comma-separated text files and the scam registry is
a JSON document.  Parsing them once into typed Parquet tables (column
pruning, filter pushdown, splittable files) is cheaper than re-reading the
text for every analysis.  Each table is written to ``<out>/<table>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from chainscope import schemas
from chainscope.sources import export_text
from chainscope.sources import registry as reg_src


def convert_raw_exports(
    spark: SparkSession,
    out: str,
    transactions=None,
    blocks=None,
    contracts=None,
    registry_json=None,
) -> list[str]:
    """Parse the given raw inputs (paths or lists of paths) and write them as
    the ledger tables under ``out``; returns the tables written.

    Lines are parsed with the positional readers (headers and wrong-width
    lines dropped, unparsable numbers null), so the written tables carry the
    declared schemas.  Existing tables are never overwritten.
    """
    written = []
    readers = {
        "eth_transactions": (transactions, export_text.read_transactions, schemas.TRANSACTIONS),
        "eth_blocks": (blocks, export_text.read_blocks, schemas.BLOCKS),
        "eth_contracts": (contracts, export_text.read_contracts, schemas.CONTRACTS),
    }
    for table, (paths, reader, schema) in readers.items():
        if paths is None:
            continue
        reader(spark, paths).select(*schema.fieldNames()).write.parquet(
            f"{out.rstrip('/')}/{table}.parquet"
        )
        written.append(table)
    if registry_json is not None:
        reg_src.read_registry_document(spark, registry_json).write.parquet(
            f"{out.rstrip('/')}/scam_registry.parquet"
        )
        written.append("scam_registry")
    return written
