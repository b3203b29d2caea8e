"""meterflow: usage metering, billing and reporting jobs on Spark.

The package turns landed run logs, usage exports, contract terms and ledger
records into billable minutes, invoices, usage reports, daily dispatch
summaries, a process dimension and monthly change digests. Every job is a
set of DataFrame operations over all tenants at once.

Layout:
    sources    declared schemas and readers for landed tables and files
    functions  column expressions shared by the jobs (scope, minutes, dates, text)
    operators  DataFrame-in, DataFrame-out building blocks
    sinks      idempotent writers (exports, outbox, run log, snapshots)
    streaming  incremental versions of the metering and sync jobs
    plans      end-to-end jobs taking (spark, tables_root)
"""

__version__ = "0.1.0"
