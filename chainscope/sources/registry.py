"""Registry downloads: raw JSON bodies to one row per snapshot and entry.

The registry's keys are scam ids, i.e. data, so a body is parsed as a map of
entries, not as a column for each scam.  Each entry is then parsed by itself with
the declared entry schema, so an odd one costs only its own fields.  Parsing is a
per-row projection, so snapshots are parsed in parallel.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainscope import schemas

ENTRY_FIELDS = ["name", "url", "coin", "category", "subcategory", "addresses", "status"]


STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowUnquotedControlChars": "false",
    "allowNonNumericNumbers": "false",
}


def body_problem(body: Column | str = "body") -> Column:
    """Why a body is unusable: invalid_json, no_result, or null when usable.

    A body is one JSON document when it is the only element of an array and
    also the only member of an object: text after the document would have to
    close both.  The ``result`` of a usable body is a JSON object.
    """
    b = F.col(body) if isinstance(body, str) else body
    element = F.from_json(F.concat(F.lit("["), b, F.lit("]")), "array<string>", STRICT_JSON)
    member = F.from_json(
        F.concat(F.lit('{"document":'), b, F.lit("}")), "map<string,string>", STRICT_JSON
    )
    result = F.from_json(b, "result map<string,string>", STRICT_JSON)["result"]
    one = (F.size(element) == 1) & (F.size(member) == 1)
    return F.when(~F.coalesce(one, F.lit(False)), F.lit("invalid_json")).when(
        result.isNull(), F.lit("no_result")
    )


def parsed_entry() -> Column:
    """The declared fields of an entry's text; null where it has none of that kind."""
    return F.from_json("entry", schemas.REGISTRY_ENTRY, STRICT_JSON)


def read_registry_snapshots(snapshots: DataFrame) -> DataFrame:
    """One row per (usable snapshot, registry entry), fields as listed.

    An entry that isn't an object has a row without fields.
    """
    usable = snapshots.where(body_problem("body").isNull())
    parsed = usable.select(
        "snapshot_id",
        "fetched_at",
        F.from_json("body", schemas.REGISTRY_DOCUMENT, STRICT_JSON)["result"].alias("result"),
    )
    entries = parsed.select("snapshot_id", "fetched_at", F.explode("result").alias("scam_id", "entry"))
    return entries.withColumn("e", parsed_entry()).select(
        "snapshot_id",
        "fetched_at",
        "scam_id",
        *[F.col("e").getField(f).alias(f) for f in ENTRY_FIELDS],
    )


def registry_snapshot_quarantine(snapshots: DataFrame) -> DataFrame:
    """Snapshots whose body cannot be used, with the reason and body length."""
    return (
        snapshots.select(
            "snapshot_id",
            "fetched_at",
            body_problem("body").alias("reason"),
            F.char_length("body").cast("bigint").alias("body_chars"),
        )
        .where(F.col("reason").isNotNull())
    )


def read_registry_document(spark, paths) -> DataFrame:
    """Read whole-file registry JSON documents into registry rows.

    Each file holds one document ``{"result": {scam_id: entry, ...}}``;
    the result has the columns of the ``scam_registry`` table.
    """
    doc = spark.read.schema(schemas.REGISTRY_DOCUMENT).option("multiLine", True).json(paths)
    entries = doc.select(F.explode("result").alias("scam_id", "entry")).withColumn("e", parsed_entry())
    return entries.select(
        "scam_id", *[F.col("e").getField(f).alias(f) for f in ENTRY_FIELDS]
    ).select(*schemas.SCAM_REGISTRY.fieldNames())
