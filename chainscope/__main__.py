"""Run one job from the command line and write its result.

    spark-submit --py-files chainscope.zip chainscope/__main__.py \
        JOB FOLDER OUTPUT [--format parquet|csv|report] [--year Y --month M] [--k K]
    python -m chainscope JOB FOLDER OUTPUT

``FOLDER`` holds the ledger tables as ``<table>.parquet``; the result is
written to ``OUTPUT`` (which must not exist yet).  ``--list`` prints the
available jobs.  The ledger analyses also take the month of a fork report and the
length of a ranking.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from chainscope.plans import analyses, jobs, outputs
from chainscope.sources import sinks


def available() -> dict:
    found = {}
    for module in (jobs, outputs, analyses):
        for name in dir(module):
            fn = getattr(module, name)
            if (
                inspect.isfunction(fn)
                and fn.__module__ == module.__name__
                and not name.startswith("_")
                and [*inspect.signature(fn).parameters] == ["spark", "folder"]
                and fn.__annotations__["return"] == "DataFrame"
            ):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="chainscope", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("folder", nargs="?")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--format", choices=["parquet", "csv", "report"], default="parquet")
    for parameter in analyses.PARAMETERS:
        parser.add_argument(f"--{parameter}", type=int)
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    table = available()
    if args.list or not args.job:
        for name in sorted(table):
            doc = (table[name].__doc__ or "").strip().splitlines()
            print(f"{name:36s} {doc[0] if doc else ''}")
        return 0
    if args.job not in table or not args.folder or not args.output:
        parser.error("give a known JOB, a FOLDER of tables and an OUTPUT folder")
    if args.format == "report" and args.job not in {*sinks.REPORT_LINES, *sinks.CSV_REPORTS}:
        parser.error(f"{args.job} has no report format")
    parameters = {p: getattr(args, p) for p in analyses.PARAMETERS if getattr(args, p) is not None}
    if parameters and args.job not in analyses.ANALYSES:
        parser.error(f"{args.job} takes no {' or '.join(parameters)}")
    spark = SparkSession.builder.appName(f"chainscope-{args.job}").getOrCreate()
    if parameters:
        result = analyses.analyse(args.job, analyses.stored_ledger(spark, args.folder), **parameters)
    else:
        result = table[args.job](spark, args.folder)
    if args.format == "report":
        sinks.write_report(args.job, result, args.output)
    elif args.format == "csv":
        sinks.write_csv(result, args.output)
    else:
        result.write.parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
