"""Parsers for raw CSV export lines.

Raw exports arrive as text lines (``file``, ``line_no``, ``line``).  Every
parser here is a projection over the lines, so it runs in parallel on any
number of files with no shuffle, and JVM-side: splitting, pattern checks and
casts are built-in expressions inside whole-stage code generation.

Ledger files are split on every comma (no quoting).  Scam-list files honour
double-quoted fields.  A number field must be optional spaces, an optional
sign, ASCII digits and optional spaces, and fit its type; anything else is
null and the row stays (per-job validity then decides whether it counts).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainscope.functions.parsing import (
    bind,
    bool_ok,
    number_ok,
    parse_bool,
    parse_number,
    split_plain,
    split_quoted,
    strip_one_cr,
)


@dataclass(frozen=True)
class ExportKind:
    """One export folder: its field names, typed fields and splitting rule."""

    name: str
    columns: tuple[str, ...]
    # column -> "bigint" | "decimal(38,0)" | "boolean"; others are text
    checked: dict
    quoted: bool = False

    @property
    def width(self) -> int:
        return len(self.columns)

    @property
    def header(self) -> str:
        return self.columns[0]


TRANSACTIONS = ExportKind(
    "transactions",
    ("block_number", "from_address", "to_address", "value", "gas", "gas_price", "block_timestamp"),
    {
        "block_number": "bigint",
        "value": "decimal(38,0)",
        "gas": "bigint",
        "gas_price": "bigint",
        "block_timestamp": "bigint",
    },
)
BLOCKS = ExportKind(
    "blocks",
    (
        "number",
        "hash",
        "miner",
        "difficulty",
        "size",
        "gas_limit",
        "gas_used",
        "timestamp",
        "transaction_count",
    ),
    {
        c: "bigint"
        for c in (
            "number",
            "difficulty",
            "size",
            "gas_limit",
            "gas_used",
            "timestamp",
            "transaction_count",
        )
    },
)
CONTRACTS = ExportKind(
    "contracts",
    ("address", "is_erc20", "is_erc721", "block_number", "block_timestamp"),
    {"is_erc20": "boolean", "is_erc721": "boolean", "block_number": "bigint"},
)
SCAMS = ExportKind(
    "scams",
    ("scam_id", "name", "url", "coin", "category", "subcategory", "address", "status"),
    {},
    quoted=True,
)
KINDS = {k.name: k for k in (TRANSACTIONS, BLOCKS, CONTRACTS, SCAMS)}


def _fields(kind: ExportKind, text: Column) -> Column:
    return split_quoted(text) if kind.quoted else split_plain(text)


def _typed(kind: ExportKind, fields: Column, i: int, name: str) -> Column:
    raw = F.get(fields, i)
    t = kind.checked.get(name)
    if t == "boolean":
        return parse_bool(raw).alias(name)
    if t is not None:
        return parse_number(raw, t).alias(name)
    if kind is CONTRACTS and name == "block_timestamp":
        return F.nullif(raw, F.lit("")).alias(name)
    return raw.alias(name)


def _row(kind: ExportKind, f: Column) -> Column:
    """The typed fields ``f`` of a line; null for a header or another width."""
    kept = (F.size(f) == kind.width) & (F.get(f, 0) != F.lit(kind.header))
    return F.when(kept, F.struct(*[_typed(kind, f, i, c) for i, c in enumerate(kind.columns)]))


def _field_ok(kind: ExportKind, raw: Column, name: str) -> Column:
    t = kind.checked[name]
    return bool_ok(raw) if t == "boolean" else number_ok(raw, t)


def folder_kind(file: Column | str = "file") -> Column:
    """The export folder after ``landing/`` (transactions, blocks, ...)."""
    f = F.col(file) if isinstance(file, str) else file
    return F.regexp_extract(f, r"^landing/([^/]+)/", 1)


def read_export(lines: DataFrame, kind: ExportKind, by_folder: bool = True) -> DataFrame:
    """Typed rows of one export kind; headers and wrong-width lines drop.

    ``lines`` has a ``line`` column plus position columns (``file`` and,
    for landed exports, ``line_no``), which are carried through.  With
    ``by_folder`` only lines under ``landing/<kind>/`` are read.
    """
    keep = [c for c in ("file", "line_no") if c in lines.columns]
    if by_folder:
        lines = lines.where(F.col("file").startswith(f"landing/{kind.name}/"))

    parsed = bind(_fields(kind, strip_one_cr("line")), lambda f: _row(kind, f))
    rows = lines.select(*keep, parsed.alias("r"))
    return rows.where(F.col("r").isNotNull()).select(*keep, *[f"r.{c}" for c in kind.columns])


def read_text_lines(spark, paths) -> DataFrame:
    """Lines of text files (one row per line) with the file each came from."""
    return spark.read.text(paths).select(
        F.col("_metadata.file_path").alias("file"), F.col("value").alias("line")
    )


def read_export_files(spark, paths, kind: ExportKind) -> DataFrame:
    """Typed rows of raw CSV export files of one kind (no quoting for ledger
    files, quote-aware for scam lists); columns are the table's own."""
    return read_export(read_text_lines(spark, paths), kind, by_folder=False).drop("file")


def read_transactions(spark, paths) -> DataFrame:
    return read_export_files(spark, paths, TRANSACTIONS)


def read_blocks(spark, paths) -> DataFrame:
    return read_export_files(spark, paths, BLOCKS)


def read_contracts(spark, paths) -> DataFrame:
    return read_export_files(spark, paths, CONTRACTS)


def read_scams(spark, paths) -> DataFrame:
    return read_export_files(spark, paths, SCAMS)


def read_mixed(spark, paths) -> dict[str, DataFrame]:
    """Several tables' exports read as one input, each line routed to its
    table by its plain comma field count; one typed DataFrame per table."""
    lines = read_text_lines(spark, paths)
    f = split_plain(strip_one_cr("line"))
    out = {}
    for name, kind in KINDS.items():
        routed = lines.where((F.size(f) == kind.width) & ~F.get(f, 0).isin(*_HEADERS))
        plain = ExportKind(kind.name, kind.columns, kind.checked)
        out[name] = read_export(routed, plain, by_folder=False).drop("file")
    return out


def read_transactions_text(lines: DataFrame) -> DataFrame:
    return read_export(lines, TRANSACTIONS)


def read_blocks_text(lines: DataFrame) -> DataFrame:
    return read_export(lines, BLOCKS)


def read_contracts_text(lines: DataFrame) -> DataFrame:
    return read_export(lines, CONTRACTS)


def read_scams_text(lines: DataFrame) -> DataFrame:
    return read_export(lines, SCAMS)


_WIDTH_TO_KIND = {k.width: k.name for k in KINDS.values()}
_HEADERS = [k.header for k in KINDS.values()]


def read_mixed_export(lines: DataFrame) -> DataFrame:
    """Route every line to a table by its plain comma field count.

    Quotes are ignored here, so a quoted scam line with a comma inside a
    field may be routed to another table; that is the defined behaviour.
    """

    def route(f: Column) -> Column:
        n = F.size(f)
        kind = F.lit(None).cast("string")
        for width, name in _WIDTH_TO_KIND.items():
            kind = F.when(n == width, F.lit(name)).otherwise(kind)
        return F.struct(kind.alias("kind"), F.get(f, 0).alias("first"))

    fields = split_plain(strip_one_cr("line"))
    routed = lines.select("file", "line_no", bind(fields, route).alias("r"))
    return routed.where(
        F.col("r.kind").isNotNull() & ~F.col("r.first").isin(*_HEADERS)
    ).select("file", "line_no", F.col("r.kind").alias("kind"))


def _classify(f: Column, text: Column, kind: Column) -> Column:
    """struct(line_class, column) for one line's split fields ``f``."""
    cls = F.lit(None).cast("string")
    bad_col = F.lit(None).cast("string")
    for name, k in KINDS.items():
        first_bad = F.lit(None).cast("string")
        for i in reversed(range(k.width)):
            c = k.columns[i]
            if c in k.checked:
                first_bad = F.when(~_field_ok(k, F.get(f, i), c), F.lit(c)).otherwise(first_bad)
        this_cls = (
            F.when(F.get(f, 0) == F.lit(k.header), F.lit("header"))
            .when(text == F.lit(""), F.lit("blank"))
            .when(F.size(f) != k.width, F.lit("wrong_width"))
            .when(first_bad.isNotNull(), F.lit("bad_value"))
            .otherwise(F.lit("clean"))
        )
        cls = F.when(kind == name, this_cls).otherwise(cls)
        bad_col = F.when((kind == name) & (this_cls == "bad_value"), first_bad).otherwise(bad_col)
    unknown = F.when(text == F.lit(""), F.lit("blank")).otherwise(F.lit("wrong_width"))
    return F.struct(F.coalesce(cls, unknown).alias("line_class"), bad_col.alias("column"))


def classify_lines(lines: DataFrame) -> DataFrame:
    """Each export line with its folder kind, class and first bad column.

    ``line_class`` is header, blank, wrong_width, bad_value or clean; the
    checks apply in that order, splitting as the folder's reader splits.
    The split array is bound once per line with a higher-order function
    (``transform`` over a one-element array), so the many checks that read
    it do not each split the line again.
    """
    text = strip_one_cr("line")
    kind = folder_kind("file")
    split = F.when(kind == F.lit(SCAMS.name), split_quoted(text)).otherwise(split_plain(text))
    verdict = bind(split, lambda f: _classify(f, text, kind))
    return lines.select(
        "file", "line_no", "line", kind.alias("kind"), verdict.alias("v")
    ).select("file", "line_no", "line", "kind", "v.line_class", "v.column")


FAILURES = ("blank", "wrong_width", "bad_value")


def parse_lines(lines: DataFrame) -> DataFrame:
    """Each export line split and checked once: its kind, the reason and first bad column
    if it fails its schema, the text of failing lines, and a struct of typed fields in the
    column named after its kind if the kind's reader keeps it."""
    text = strip_one_cr("line")
    kind = folder_kind("file")
    split = F.when(kind == F.lit(SCAMS.name), split_quoted(text)).otherwise(split_plain(text))

    def parse(f: Column) -> Column:
        rows = [F.when(kind == name, _row(k, f)).alias(name) for name, k in KINDS.items()]
        return F.struct(_classify(f, text, kind).alias("verdict"), *rows)

    parsed = lines.select("file", "line_no", "line", kind.alias("kind"), bind(split, parse).alias("p"))
    fails = F.col("p.verdict.line_class").isin(*FAILURES)
    return parsed.select(
        "file",
        "line_no",
        F.when(fails, F.col("p.verdict.line_class")).alias("reason"),
        F.col("p.verdict.column").alias("column"),
        F.when(fails, F.col("line")).alias("line"),
        *[f"p.{name}" for name in KINDS],
        "kind",
    )


def export_line_quarantine(lines: DataFrame) -> DataFrame:
    """Lines that fail their folder's schema, with the first failing reason."""
    c = classify_lines(lines)
    return c.where(F.col("line_class").isin(*FAILURES)).select(
        "file",
        "line_no",
        "kind",
        F.col("line_class").alias("reason"),
        "column",
        "line",
    )


def export_line_audit(lines: DataFrame) -> DataFrame:
    """Per export file: line counts by class (header, blank, wrong width, ...)."""
    c = classify_lines(lines)

    def n(cls: str):
        return F.count(F.when(F.col("line_class") == cls, 1))

    agg = c.groupBy("file", "kind").agg(
        F.count(F.lit(1)).alias("total_lines"),
        n("header").alias("header_lines"),
        n("blank").alias("blank_lines"),
        n("wrong_width").alias("wrong_width_lines"),
        n("bad_value").alias("bad_value_lines"),
    )
    return agg.withColumn(
        "clean_lines",
        F.col("total_lines")
        - F.col("header_lines")
        - F.col("blank_lines")
        - F.col("wrong_width_lines")
        - F.col("bad_value_lines"),
    )
