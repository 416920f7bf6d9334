"""Budget-execution analytics on Spark.

The package turns yearly spending ledgers, project registers and a
watch-list sheet into the published report tables: multi-tier sector
summaries, regional transfer reports, watch-list budget reports and
register extracts, plus the version bookkeeping that keeps them fresh.

Layout:
    functions/  Column expressions (labels, code normalisation, calendar).
    sources/    Readers: table folder, source catalog, conformed ledger scans.
    operators/  DataFrame -> DataFrame building blocks (filters, joins, aggregates).
    plans/      End-to-end report jobs built from the operators.
    sinks/      Writers: CSV reports, year-partitioned tables, checked appends.
    streaming/  Structured Streaming landing of ledger files as they arrive.
"""

__version__ = "0.1.0"
