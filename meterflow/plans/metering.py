"""Metering jobs over the landed tables: run minutes, assistant minutes, usage-file minutes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterflow.functions.periods import BillingPeriod
from meterflow.operators import metering as m
from meterflow.operators.scope import client_scope
from meterflow.sources.landed import LandedTables


def run_step_minutes(spark: SparkSession, root: str) -> DataFrame:
    """Each unattended run metered as the sum of its steps' rounded-up minutes."""
    t = LandedTables(spark, root)
    return m.run_step_minutes(t.process_runs, t.step_runs)


def assistant_minutes(spark: SparkSession, root: str, ref_date="2025-01-01") -> DataFrame:
    """Assistant minutes per workspace for the month before the reference date."""
    t = LandedTables(spark, root)
    return m.assistant_minutes(t.assistant_runs, BillingPeriod.of(ref_date)).select("workspace_id", "runs", "minutes")


def assistant_run_rejects(spark: SparkSession, root: str, ref_date="2025-01-01") -> DataFrame:
    """Assistant runs of the metered month with no duration."""
    t = LandedTables(spark, root)
    return m.assistant_run_rejects(t.assistant_runs, BillingPeriod.of(ref_date))


def runs_in_period(spark: SparkSession, root: str, ref_date="2025-01-01") -> DataFrame:
    """Runs a billing period meters, tagged prior or current."""
    t = LandedTables(spark, root)
    return m.runs_in_period(t.process_runs, t.assistant_runs, BillingPeriod.of(ref_date))


def unattended_minutes(spark: SparkSession, root: str, ref_date="2025-01-01") -> DataFrame:
    """Each in-scope client's minutes from the month's usage export."""
    t = LandedTables(spark, root)
    return m.unattended_minutes(client_scope(t.tenant_registry), t.usage_exports, BillingPeriod.of(ref_date))


def unattended_usage_export(spark: SparkSession, root: str, ref_date="2025-01-01") -> DataFrame:
    """Each in-scope client's usage lines of the month, six exported columns."""
    t = LandedTables(spark, root)
    return m.unattended_usage_export(client_scope(t.tenant_registry), t.usage_exports, BillingPeriod.of(ref_date))


def billable_minutes(spark: SparkSession, root: str, ref_date="2025-01-01",
                     assistant_period: str = "prior") -> DataFrame:
    """CSV minutes of the month plus assistant minutes, per in-scope client."""
    t = LandedTables(spark, root)
    return m.billable_minutes(client_scope(t.tenant_registry), t.usage_exports, t.assistant_runs,
                              BillingPeriod.of(ref_date), assistant_period)


def assistant_run_export(spark: SparkSession, root: str, ref_date="2025-01-01") -> DataFrame:
    """The prior month's assistant runs per in-scope client, flattened for export."""
    t = LandedTables(spark, root)
    return m.assistant_run_export(client_scope(t.tenant_registry), t.workspace_info, t.assistant_runs,
                                  BillingPeriod.of(ref_date))


def csv_usage_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Minutes per organization and usage month over all landed usage files."""
    t = LandedTables(spark, root)
    return m.csv_usage_by_month(t.usage_exports)


def run_log_append(spark: SparkSession, root: str, log_path: str | None = None) -> DataFrame:
    """Append one row per unattended run to the run log (created when absent); return the log."""
    from meterflow.session import work_dir
    from meterflow.sinks.run_log import RUN_LOG_COLUMNS, append_run_log, read_run_log
    t = LandedTables(spark, root)
    rows = m.run_log_rows(t.process_runs, t.step_runs, t.tenant_registry, t.workspace_info)
    path = log_path or work_dir(spark, "run_log")
    append_run_log(rows, path)
    return read_run_log(spark, path, rows.select(*RUN_LOG_COLUMNS).schema)
