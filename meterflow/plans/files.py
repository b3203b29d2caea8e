"""File-level jobs: the usage export scan, name lookups, dated file names and message templates."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.functions.periods import BillingPeriod
from meterflow.functions.text import stamp_file_name
from meterflow.operators.dispatch import invoice_summary
from meterflow.operators.lookup import unique_name_lookup as lookup
from meterflow.operators.templates import DAILY_SUMMARY_TEMPLATE, render_templates as render
from meterflow.session import work_dir
from meterflow.sources.landed import LandedTables
from meterflow.sources.usage_csv import USAGE_COLUMNS, UsageStore, read_usage_exports
from meterflow.sources.usage_csv import usage_csv_scan as scan_usage

CATALOG_AT = dt.datetime(2025, 2, 3, 6, 0, tzinfo=dt.timezone.utc)
STAMP = dt.datetime(2025, 1, 5, 13, 4, 9)


def usage_csv_scan(spark: SparkSession, root: str, ref_date="2025-01-01") -> DataFrame:
    """The month's usage export rows; fails when the month has no file."""
    return scan_usage(LandedTables(spark, root).usage_exports, BillingPeriod.of(ref_date))


def land_usage_files(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Land every usage export in `folder` in the usage table, setting records with unreadable minutes aside.

    Returns the current records of both tables. Landing a file again replaces its records.
    """
    landed = UsageStore(spark, store or work_dir(spark, "usage"))
    landed.land(read_usage_exports(spark, folder))
    return landed.records().select("source_file", *USAGE_COLUMNS, "reason")


def unique_name_lookup(spark: SparkSession, root: str, snapshot_at=CATALOG_AT) -> DataFrame:
    """Process names seen in runs resolved against each workspace's listed catalog."""
    t = LandedTables(spark, root)
    catalog = t.process_listings.where(F.col("snapshot_at") == F.lit(snapshot_at)).select("workspace_id", "id", "name")
    requests = (t.process_runs.where(F.col("process.name").isNotNull())
                .select("workspace_id", F.col("process.name").alias("name")).distinct())
    return lookup(requests, catalog)


def dated_file_names(spark: SparkSession, root: str, stamp: dt.datetime = STAMP) -> DataFrame:
    """Usage file names (with and without '.csv') stamped with a date and a date-time."""
    files = LandedTables(spark, root).usage_exports.select(F.col("source_file").alias("file_name")).distinct()
    bare = files.select(F.regexp_replace("file_name", r"^(.*)\.csv", "$1").alias("file_name"))
    names = files.unionByName(bare).distinct()
    return names.select("file_name", stamp_file_name(F.col("file_name"), stamp, False).alias("dated"),
                        stamp_file_name(F.col("file_name"), stamp, True).alias("dated_time"))


def render_templates(spark: SparkSession, root: str, template: str = DAILY_SUMMARY_TEMPLATE) -> DataFrame:
    """The daily summary subject line filled from each invoice day's figures."""
    summary = invoice_summary(LandedTables(spark, root).ledger_invoices)
    entries = F.array(
        F.struct(F.lit("date").alias("key"), F.date_format("txn_date", "yyyy-MM-dd").alias("value")),
        F.struct(F.lit("count").alias("key"), F.col("invoice_count").cast("string").alias("value")),
        F.struct(F.lit("total").alias("key"), F.format_number("total_all", 2).alias("value")),
        F.struct(F.lit("sent_total").alias("key"), F.format_number("total_sent", 2).alias("value")))
    rows = summary.select(F.date_format("txn_date", "yyyy-MM-dd").alias("row_key"),
                          F.lit(template).alias("template"), entries.alias("data"))
    return render(rows)
