"""Declared schemas of the ledger tables, the scam registry and raw exports.

Schemas are always declared, never inferred: the registry's entry keys are
data (one per scam), so inference would create one column per scam.
"""

from __future__ import annotations

from pyspark.sql import types as T

WIDE = T.DecimalType(38, 0)

TRANSACTIONS = T.StructType(
    [
        T.StructField("block_number", T.LongType()),
        T.StructField("from_address", T.StringType()),
        T.StructField("to_address", T.StringType()),
        T.StructField("value", WIDE),
        T.StructField("gas", T.LongType()),
        T.StructField("gas_price", T.LongType()),
        T.StructField("block_timestamp", T.LongType()),
    ]
)

BLOCKS = T.StructType(
    [
        T.StructField("number", T.LongType()),
        T.StructField("hash", T.StringType()),
        T.StructField("miner", T.StringType()),
        T.StructField("difficulty", T.LongType()),
        T.StructField("size", T.LongType()),
        T.StructField("gas_limit", T.LongType()),
        T.StructField("gas_used", T.LongType()),
        T.StructField("timestamp", T.LongType()),
        T.StructField("transaction_count", T.LongType()),
    ]
)

CONTRACTS = T.StructType(
    [
        T.StructField("address", T.StringType()),
        T.StructField("is_erc20", T.BooleanType()),
        T.StructField("is_erc721", T.BooleanType()),
        T.StructField("block_number", T.LongType()),
        T.StructField("block_timestamp", T.StringType()),
    ]
)

SCAM_REGISTRY = T.StructType(
    [
        T.StructField("scam_id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("coin", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("subcategory", T.StringType()),
        T.StructField("addresses", T.ArrayType(T.StringType())),
        T.StructField("status", T.StringType()),
    ]
)

# The flat scam list: one row per entry and listed address, all text.
SCAMS = T.StructType(
    [
        T.StructField(name, T.StringType())
        for name in (
            "scam_id", "name", "url", "coin", "category", "subcategory", "address", "status"
        )
    ]
)

REGISTRY_SNAPSHOTS = T.StructType(
    [
        T.StructField("snapshot_id", T.LongType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)

# One registry entry inside a downloaded JSON body.  Unknown keys are ignored.
REGISTRY_ENTRY = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("coin", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("subcategory", T.StringType()),
        T.StructField("addresses", T.ArrayType(T.StringType())),
        T.StructField("status", T.StringType()),
    ]
)

# A download's entries stay text until each is parsed by itself.
REGISTRY_DOCUMENT = T.StructType(
    [T.StructField("result", T.MapType(T.StringType(), T.StringType()))]
)

EXPORT_LINES = T.StructType(
    [
        T.StructField("file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

# Table name on disk -> declared schema.
TABLES = {
    "eth_transactions": TRANSACTIONS,
    "eth_blocks": BLOCKS,
    "eth_contracts": CONTRACTS,
    "scam_registry": SCAM_REGISTRY,
    "registry_snapshots": REGISTRY_SNAPSHOTS,
    "registry_archive": REGISTRY_SNAPSHOTS,
    "export_lines": EXPORT_LINES,
}
