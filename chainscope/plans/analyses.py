"""The eleven ledger analyses by name, with their parameters, over any ledger tables.

One table of names serves the full run, reports on request, the command line, and runs
straight from raw export lines.
"""

from __future__ import annotations

import inspect
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainscope import schemas
from chainscope.operators import activity, forks, gas, rankings, scams
from chainscope.session import new_work_dir
from chainscope.sources import export_text, results, sinks, tables


@dataclass(frozen=True)
class Ledger:
    """The tables that the analyses read."""

    transactions: DataFrame
    blocks: DataFrame
    contracts: DataFrame
    registry: DataFrame


def stored_ledger(spark: SparkSession, folder: str) -> Ledger:
    return Ledger(*(read(spark, folder) for read in (tables.transactions, tables.blocks, tables.contracts, tables.scam_registry)))


#: Each analysis with the tables that it takes and its result's key.  All other columns
#: of a result are measures.
ANALYSES = {
    "monthly_tx_count": (activity.monthly_tx_count, ["transactions"], ["month"]),
    "monthly_avg_value": (activity.monthly_avg_value, ["transactions"], ["month"]),
    "top_contracts_wei": (rankings.top_contracts_wei, ["transactions", "contracts"], ["address"]),
    "top_contracts_ether": (rankings.top_contracts_ether, ["transactions", "contracts"], ["address"]),
    "top_miners": (rankings.top_miners, ["blocks"], ["miner"]),
    "monthly_avg_gas_price": (gas.monthly_avg_gas_price, ["transactions"], ["month"]),
    "contract_block_load": (gas.contract_block_load, ["blocks", "contracts"], ["month"]),
    "scam_monthly": (scams.scam_monthly, ["transactions", "registry"], ["category", "month"]),
    "fork_daily_activity": (forks.fork_daily_activity, ["transactions"], ["day"]),
    "fork_top_recipients": (forks.fork_top_recipients, ["transactions"], ["to_address"]),
    "scam_addresses": (scams.scam_addresses, ["registry"], ["scam_id", "address"]),
}

PARAMETERS = ("year", "month", "k")


def analyse(name: str, ledger: Ledger, **parameters: int | None) -> DataFrame:
    """The analysis ``name`` of ``ledger``.

    ``parameters`` may set the year and month of a fork report and the length ``k`` of a
    ranking; what is missing or None keeps its default.  A ranking comes in its order.
    """
    if name not in ANALYSES:
        raise ValueError(f"there is no analysis {name!r}; there are {', '.join(ANALYSES)}")
    analysis, reads, _ = ANALYSES[name]
    parameters = {p: value for p, value in parameters.items() if value is not None}
    if unknown := set(parameters) - (set(PARAMETERS) & set(inspect.signature(analysis).parameters)):
        raise ValueError(f"{name} takes no {' or '.join(sorted(unknown))}")
    if not 1 <= parameters.get("month", 1) <= 12 or parameters.get("k", 1) < 1:
        raise ValueError("a month is from 1 to 12, and k at least 1")
    return analysis(*(getattr(ledger, table) for table in reads), **parameters)


def all_analyses(ledger: Ledger) -> tuple[dict[str, DataFrame], list[DataFrame]]:
    """All analyses of ``ledger`` by name, sharing passes over the transactions.

    The three monthly analyses come from one monthly aggregate and the two
    contract rankings from one per-recipient aggregate; both aggregates are
    persisted while the results are written.  Also returns the persisted frames, to
    release afterwards.
    """
    measures = activity.monthly_measures(ledger.transactions).persist(StorageLevel.MEMORY_AND_DISK)
    sums = rankings.only_contracts(rankings.recipient_value_sums(ledger.transactions), ledger.contracts)
    sums = sums.persist(StorageLevel.MEMORY_AND_DISK)
    shared = {**activity.monthly_results(measures), **rankings.contract_rankings(sums, ledger.contracts)}
    found = {name: shared[name] if name in shared else analyse(name, ledger) for name in ANALYSES}
    return found, [measures, sums]


# --- reports on request --------------------------------------------------------

def in_report_order(name: str, result: DataFrame) -> DataFrame:
    """``result`` by its key; rankings are in order already."""
    return result if name.startswith(("top_", "fork_top_")) else result.orderBy(*ANALYSES[name][2])


def run_requests(ledger: Ledger, requests: list[dict], out: str) -> DataFrame:
    """Write a text report for each of ``requests`` to ``out``/<number>, from 1, and read
    its lines back: (request, line_no, line).

    A request names an ``analysis`` and may set the parameters of :func:`analyse`.
    """
    spark = ledger.transactions.sparkSession
    reports = []
    for number, request in enumerate(requests, 1):
        name = request["analysis"]
        result = analyse(name, ledger, **{p: v for p, v in request.items() if p != "analysis"})
        path = f"{out.rstrip('/')}/{number}"
        sinks.write_report(name, in_report_order(name, result), path)
        lines = results.numbered_lines(spark, path)
        reports.append(lines.select(F.lit(number).alias("request"), "line_no", "line"))
    found = spark.createDataFrame([], "request int, line_no int, line string")
    for report in reports:
        found = found.union(report)
    return found


#: The month of the fork of July 2016, and rankings longer than the usual ten.
REQUESTS = [
    {"analysis": "fork_top_recipients", "year": 2016, "month": 7, "k": 10},
    {"analysis": "fork_daily_activity", "year": 2016, "month": 7},
    {"analysis": "top_miners", "k": 25},
    {"analysis": "top_contracts_ether", "k": 25},
]


def run_report_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Text reports on the fork of July 2016, and on the 25 largest miners and contracts."""
    return run_requests(stored_ledger(spark, folder), REQUESTS, new_work_dir(spark, "report_requests"))


# --- from raw exports to reports -------------------------------------------------

def ledger_from_lines(lines: DataFrame, out: str) -> Ledger:
    """The ledger tables in raw export ``lines`` (file, line_no, line).

    Each line is split and checked once.  The outcome goes to ``out``/lines, a folder for
    each kind of export, from which the tables are read; failing lines also go to
    ``out``/quarantine, with their reason.  A line with an unreadable number is in both.
    """
    spark, kinds = lines.sparkSession, export_text.KINDS
    parsed = export_text.parse_lines(lines)
    parsed.write.partitionBy("kind").parquet(f"{out}/lines")
    parsed = spark.read.schema(parsed.schema).parquet(f"{out}/lines")
    parsed.where("reason is not null").select(
        "file", "line_no", "kind", "reason", "column", "line"
    ).write.parquet(f"{out}/quarantine")

    def table(kind: str) -> DataFrame:
        rows = parsed.where((F.col("kind") == kind) & F.col(kind).isNotNull())
        return rows.select(f"{kind}.*")

    listed = table("scams").withColumn("addresses", F.array("address"))
    return Ledger(*map(table, list(kinds)[:3]), listed.select(*schemas.SCAM_REGISTRY.fieldNames()))


def reports_from_lines(lines: DataFrame, out: str) -> DataFrame:
    """Run the analyses on raw export ``lines`` and write each one's report to
    ``out``/reports/<analysis>; returns all results as (analysis, item, measure, value).

    item is the key of a result's row, its columns joined by ``|``.  The flat scam list
    isn't repeated as a report, since it is a table of the export already.
    """
    ledger = ledger_from_lines(lines, out)
    found, held = all_analyses(ledger)
    rows = []
    for name, result in found.items():
        if name == "scam_addresses":
            continue
        key = ANALYSES[name][2]
        path = f"{out}/results/{name}"
        in_report_order(name, result).write.parquet(path)
        stored = result.sparkSession.read.schema(result.schema).parquet(path)
        sinks.write_report(name, in_report_order(name, stored), f"{out}/reports/{name}")
        measures = [c for c in result.columns if c not in key]
        values = F.array(*[F.struct(F.lit(c).alias("measure"), F.col(c).cast("double").alias("value")) for c in measures])
        item = F.concat_ws("|", *[F.col(c).cast("string") for c in key]).alias("item")
        rows.append(stored.select(F.lit(name).alias("analysis"), item, F.inline(values)))
    for frame in held:
        frame.unpersist()
    union = rows[0]
    for more in rows[1:]:
        union = union.union(more)
    return union


def reports_from_raw_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Ten analyses straight from the raw export lines, with unusable lines set aside."""
    return reports_from_lines(tables.export_lines(spark, folder), new_work_dir(spark, "raw_reports"))
