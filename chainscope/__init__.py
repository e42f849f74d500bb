"""chainscope: Spark-native analytics over public blockchain ledger exports.

The package turns ledger exports (transactions, blocks, deployed contracts)
and a registry of reported scam addresses into monthly activity, value and
gas-price series, rankings, scam-income reports, fork-window comparisons,
data-quality audits, graph analyses and streaming jobs.  Every job is a
lazily composed DataFrame plan, so Catalyst prunes columns, pushes filters
into the Parquet scan and plans partial aggregation before each shuffle.

Layout:
    functions/  column expressions (UTC calendar, units, text parsing)
    sources/    table readers, raw-export parsers, result files and sinks
    operators/  DataFrame -> DataFrame analyses and reports
    plans/      end-to-end jobs that read a folder of tables and run a query
    streaming/  Structured Streaming jobs over the transaction export
"""

__version__ = "0.1.0"
