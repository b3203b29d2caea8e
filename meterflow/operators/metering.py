"""Metering: minutes of unattended and assistant runs and of the usage export.

Landed fact tables may repeat rows; repeated rows of one id are identical
copies, so every meter first reduces a table to one row per id. That
reduction is an aggregate keyed on the unique id (partial aggregation removes
local copies before the shuffle, so even a heavily copied id stays cheap);
sums per run, workspace or organization then aggregate again with map-side
partial sums, which keeps a hot tenant from landing its rows on one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.functions.columns import minutes_of
from meterflow.functions.periods import BillingPeriod, in_window


def distinct_rows(df: DataFrame, *keys: str) -> DataFrame:
    """One row per key for tables whose repeated keys are identical copies.

    Because copies agree in every column, removing duplicate rows over the
    projected columns (which must include the key) is the same as keeping
    one row per key. It groups on the columns themselves, so it runs as a
    hash aggregate with map-side partial dedup rather than the sort-based
    aggregate that picking a first value per key would need.
    """
    missing = [k for k in keys if k not in df.columns]
    if missing:
        raise ValueError(f"key columns {missing} must be projected before deduplication")
    return df.distinct()


# ---------------------------------------------------------------- unattended

def step_minutes_by_run(step_runs: DataFrame, runs: DataFrame | None = None) -> DataFrame:
    """Per process run id: counted steps and the sum of per-step rounded-up minutes.

    Rounding is per step: steps of 1, 60, 61 and 0 seconds give 4 minutes.
    Steps with a null duration are skipped. When `runs` (a frame with the run
    `id`) is given, steps are first semi-joined to those runs, so only the
    steps of the runs being metered are deduplicated and summed; the planner
    broadcasts the run ids when they are small and filters steps map-side.
    """
    steps = step_runs.select("id", "process_run_id", "duration").where(F.col("duration").isNotNull())
    if runs is not None:
        wanted = runs.select(F.col("id").alias("process_run_id"))
        steps = steps.join(wanted, "process_run_id", "left_semi")
    return (distinct_rows(steps, "id")
            .groupBy("process_run_id")
            .agg(F.count("*").alias("steps"), F.sum(minutes_of("duration")).alias("minutes")))


def run_step_minutes(process_runs: DataFrame, step_runs: DataFrame) -> DataFrame:
    """One row per distinct unattended run with its step count and metered minutes (0 without steps)."""
    runs = distinct_rows(process_runs.select("id", "workspace_id"), "id")
    per_run = step_minutes_by_run(step_runs)
    return (runs.join(per_run, runs["id"] == per_run["process_run_id"], "left")
            .select(F.col("id").alias("run_id"), "workspace_id",
                    F.coalesce("steps", F.lit(0)).cast("bigint").alias("steps"),
                    F.coalesce("minutes", F.lit(0)).cast("bigint").alias("minutes")))


def metered_process_runs(process_runs: DataFrame, step_runs: DataFrame, bounds=None,
                         extra: tuple[str, ...] = ()) -> DataFrame:
    """Distinct unattended runs (optionally started within `bounds`) with their step minutes.

    Columns: run_id, workspace_id, process_id, process_name, started_at, minutes, plus `extra`
    run columns. With `bounds`, only the steps of runs in the window are read into the meter.
    """
    runs = process_runs
    if bounds is not None:
        runs = runs.where(in_window("started_at", bounds))
    runs = distinct_rows(runs.select("id", "workspace_id", F.col("process.id").alias("process_id"),
                                     F.col("process.name").alias("process_name"), "started_at", *extra), "id")
    per_run = step_minutes_by_run(step_runs, runs if bounds is not None else None)
    return (runs.join(per_run, runs["id"] == per_run["process_run_id"], "left")
            .select(F.col("id").alias("run_id"), "workspace_id", "process_id", "process_name", "started_at",
                    *extra, F.coalesce("minutes", F.lit(0)).cast("bigint").alias("minutes")))


# ----------------------------------------------------------------- assistant

ASSISTANT_COLUMNS = ("id", "started_at", "duration", "assistant", "workspace_id", "state")


def assistant_runs_in(assistant_runs: DataFrame, bounds, columns=ASSISTANT_COLUMNS) -> DataFrame:
    """Distinct assistant runs started within `bounds`, with per-run minutes (null duration -> null)."""
    runs = distinct_rows(assistant_runs.where(in_window("started_at", bounds)).select(*columns), "id")
    return runs.withColumn("minutes", minutes_of("duration"))


def assistant_minutes(assistant_runs: DataFrame, period: BillingPeriod, which: str = "prior") -> DataFrame:
    """Per workspace with a run in the window: counted runs and minutes rounded up per run.

    Every state counts; runs with a null duration are skipped here and listed
    by `assistant_run_rejects`.
    """
    runs = assistant_runs_in(assistant_runs, period.window(which), ("id", "workspace_id", "duration"))
    return (runs.groupBy("workspace_id")
            .agg(F.count("minutes").alias("runs"),
                 F.coalesce(F.sum("minutes"), F.lit(0)).cast("bigint").alias("minutes")))


def assistant_run_rejects(assistant_runs: DataFrame, period: BillingPeriod, which: str = "prior") -> DataFrame:
    """Assistant runs of the metered window that cannot be billed because their duration is missing."""
    runs = assistant_runs_in(assistant_runs, period.window(which))
    return runs.where(F.col("duration").isNull()).select(
        F.col("id").alias("run_id"), "workspace_id", F.col("assistant.id").alias("assistant_id"),
        "started_at", F.lit("null_duration").alias("reason"))


# ------------------------------------------------------------------- periods

def runs_in_period(process_runs: DataFrame, assistant_runs: DataFrame, period: BillingPeriod) -> DataFrame:
    """The runs a billing period meters: unattended runs of M-1 and M, assistant runs of M-1, any state."""
    prior = period.window("prior")
    label = lambda ts: F.when(in_window(ts, prior), F.lit("prior")).otherwise(F.lit("current"))
    unattended = distinct_rows(
        process_runs.where(in_window("started_at", period.window("both")))
        .select(F.lit("unattended").alias("kind"), F.col("id").alias("run_id"), "workspace_id", "started_at"),
        "run_id")
    assistant = distinct_rows(
        assistant_runs.where(in_window("started_at", prior))
        .select(F.lit("assistant").alias("kind"), F.col("id").alias("run_id"), "workspace_id", "started_at"),
        "run_id")
    return (unattended.unionByName(assistant)
            .withColumn("period", label("started_at"))
            .withColumn("month", F.date_format("started_at", "yyyy-MM")))


# --------------------------------------------------------------- usage files

def usage_lines(usage_exports: DataFrame, source_file: str | None = None, columns: tuple[str, ...] | None = None) -> DataFrame:
    """Distinct usage lines (source_file, line_no), optionally of one file and with only some other columns."""
    df = usage_exports if columns is None else usage_exports.select("source_file", "line_no", *columns)
    if source_file is not None:
        df = df.where(F.col("source_file") == F.lit(source_file))
    return distinct_rows(df, "source_file", "line_no")


def usage_minutes_by_organization(lines: DataFrame) -> DataFrame:
    """Per organization: summed total minutes (nulls as 0) and line count."""
    return (lines.groupBy("organization_id")
            .agg(F.coalesce(F.sum("total_run_minutes"), F.lit(0)).cast("bigint").alias("minutes"),
                 F.count("*").alias("lines")))


def usage_by_organization(lines: DataFrame) -> DataFrame:
    """Per organization: summed total minutes (nulls as 0) and the name on its lowest line."""
    return (lines.groupBy("organization_id")
            .agg(F.coalesce(F.sum("total_run_minutes"), F.lit(0)).cast("bigint").alias("minutes"),
                 F.min_by("organization_name", F.struct("line_no", "source_file")).alias("organization_name"),
                 F.count("*").alias("lines")))


def unattended_minutes(clients: DataFrame, usage_exports: DataFrame, period: BillingPeriod) -> DataFrame:
    """Each client's unattended minutes from the month's usage export (0 and '' without lines).

    The organization name is the one on the client's lowest line, as given (it may be null).
    """
    needed = ("organization_id", "organization_name", "total_run_minutes")
    per_org = usage_by_organization(usage_lines(usage_exports, period.usage_file, needed))
    return (clients.select("client_number", "organization_id")
            .join(per_org, "organization_id", "left")
            .select("client_number", "organization_id",
                    F.when(F.col("lines").isNull(), F.lit("")).otherwise(F.col("organization_name"))
                    .alias("organization_name"),
                    F.coalesce("minutes", F.lit(0)).cast("bigint").alias("minutes")))


def unattended_usage_export(clients: DataFrame, usage_exports: DataFrame, period: BillingPeriod) -> DataFrame:
    """Each client's distinct usage lines of the month, cut to the six exported columns."""
    lines = usage_lines(usage_exports, period.usage_file)
    return (clients.select("client_number", "organization_id")
            .join(lines, "organization_id", "inner")
            .select("client_number", "line_no", "organization_id", "organization_name", "process_name",
                    "process_id", "total_run_minutes", "on_demand_run_minutes"))


def billable_minutes(clients: DataFrame, usage_exports: DataFrame, assistant_runs: DataFrame,
                     period: BillingPeriod, assistant_period: str = "prior") -> DataFrame:
    """Billable minutes per client: the month's CSV minutes plus assistant minutes.

    By default assistant minutes come from the prior month (M-1) while the CSV
    covers M, which is how invoices have always been computed;
    assistant_period='current' aligns both on M. Step minutes never enter.
    """
    if assistant_period not in ("prior", "current"):
        raise ValueError("assistant_period must be 'prior' or 'current'")
    per_org = usage_minutes_by_organization(usage_lines(usage_exports, period.usage_file, ("organization_id", "total_run_minutes")))
    per_ws = assistant_minutes(assistant_runs, period, assistant_period)
    return (clients.select("client_number", "organization_id", "workspace_id")
            .join(per_org.select("organization_id", F.col("minutes").alias("csv")), "organization_id", "left")
            .join(per_ws.select("workspace_id", F.col("minutes").alias("asst")), "workspace_id", "left")
            .select("client_number",
                    F.coalesce("csv", F.lit(0)).cast("bigint").alias("csv_minutes"),
                    F.coalesce("asst", F.lit(0)).cast("bigint").alias("assistant_minutes"))
            .withColumn("billable_minutes", F.col("csv_minutes") + F.col("assistant_minutes")))


def assistant_run_export(clients: DataFrame, workspaces: DataFrame, assistant_runs: DataFrame,
                         period: BillingPeriod) -> DataFrame:
    """The prior month's assistant runs of each client, flattened for export.

    The workspace id and the organization id travel under their own names;
    started_at is written as the UTC wall time without a zone.
    """
    runs = assistant_runs_in(assistant_runs, period.window("prior"))
    org_names = workspaces.select("workspace_id", F.col("organization.name").alias("organization_name"))
    return (clients.select("client_number", "organization_id", "workspace_id")
            .join(runs, "workspace_id", "inner")
            .join(org_names, "workspace_id", "left")
            .select("client_number", F.col("id").alias("run_id"), "organization_id", "workspace_id",
                    "organization_name", F.col("assistant.id").alias("assistant_id"),
                    F.col("assistant.name").alias("assistant_name"), "state",
                    F.col("started_at").cast("timestamp_ntz").alias("started_at"), "duration", "minutes"))


def csv_usage_by_month(usage_exports: DataFrame) -> DataFrame:
    """Unattended and on-demand minutes per organization and usage month over all landed files."""
    from meterflow.functions.periods import usage_month_of_file
    needed = ("organization_id", "process_id", "total_run_minutes", "on_demand_run_minutes")
    lines = usage_lines(usage_exports, columns=needed).withColumn("usage_month", usage_month_of_file("source_file"))
    return (lines.groupBy("organization_id", "usage_month")
            .agg(F.count("*").alias("lines"),
                 F.count_distinct("process_id").alias("processes"),
                 F.coalesce(F.sum("total_run_minutes"), F.lit(0)).cast("bigint").alias("total_minutes"),
                 F.coalesce(F.sum("on_demand_run_minutes"), F.lit(0)).cast("bigint").alias("on_demand_minutes")))


def run_log_rows(process_runs: DataFrame, step_runs: DataFrame, registry: DataFrame,
                 workspaces: DataFrame) -> DataFrame:
    """One log row per distinct unattended run with a start time: tenant, workspace, process, minutes."""
    runs = metered_process_runs(process_runs, step_runs, extra=("run_number",)).where(F.col("started_at").isNotNull())
    tenants = registry.where(F.col("workspace_id").isNotNull()).select(
        "workspace_id", "client_number", "organization_id")
    ws = workspaces.select("workspace_id", F.col("organization.name").alias("client_name"),
                           F.col("name").alias("workspace_name"))
    return (runs.join(tenants, "workspace_id", "left").join(ws, "workspace_id", "left")
            .select("run_id", F.to_date("started_at").alias("date_created"), "organization_id", "client_number",
                    "client_name", "workspace_id", "workspace_name", "process_id", "process_name", "run_number",
                    "minutes"))
