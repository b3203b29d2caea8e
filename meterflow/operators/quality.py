"""Data-quality checks on landed facts: repeats, invalid runs, unbillable lines, late arrivals."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.functions.columns import in_scope, minutes_of
from meterflow.operators.metering import distinct_rows, step_minutes_by_run

# Identity of each landed fact table.
FACT_KEYS = {
    "process_runs": ["id"],
    "step_runs": ["id"],
    "assistant_runs": ["id"],
    "usage_exports": ["source_file", "line_no"],
    "pr_reviews": ["id"],
}


def duplicate_profile(name: str, df: DataFrame, keys: list[str]) -> DataFrame:
    """Rows, distinct keys, repeated rows and keys whose rows differ, for one table.

    Rows are first grouped by every column (nulls equal), which partial
    aggregation collapses before the shuffle however often a row repeats;
    the second grouping by key counts the variants of each key.
    """
    variants = df.groupBy(*df.columns).agg(F.count("*").alias("n"))
    per_key = variants.groupBy(*keys).agg(F.sum("n").alias("rows"), F.count("*").alias("variants"))
    return per_key.agg(
        F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("rows"),
        F.count("*").cast("bigint").alias("distinct_keys"),
        F.count_if(F.col("variants") > 1).cast("bigint").alias("conflicting_keys"),
    ).select(F.lit(name).alias("table_name"), "rows", "distinct_keys",
             (F.col("rows") - F.col("distinct_keys")).alias("repeated_rows"), "conflicting_keys")


def landing_duplicates(tables: dict[str, DataFrame]) -> DataFrame:
    out = None
    for name, keys in FACT_KEYS.items():
        part = duplicate_profile(name, tables[name], keys)
        out = part if out is None else out.unionByName(part)
    return out


def run_landing_validation(process_runs: DataFrame, assistant_runs: DataFrame, registry: DataFrame) -> DataFrame:
    """Each distinct run with the first reason it cannot be used, or none."""
    known = registry.where(F.col("workspace_id").isNotNull()).select("workspace_id").distinct() \
        .withColumn("known", F.lit(True))
    unattended = distinct_rows(process_runs.select(
        F.lit("unattended").alias("kind"), F.col("id").alias("run_id"), "workspace_id",
        F.col("started_at").isNull().alias("null_start"), F.lit(False).alias("null_duration"),
        F.col("process.id").isNull().alias("no_process")), "run_id")
    assistant = distinct_rows(assistant_runs.select(
        F.lit("assistant").alias("kind"), F.col("id").alias("run_id"), "workspace_id",
        F.col("started_at").isNull().alias("null_start"), F.col("duration").isNull().alias("null_duration"),
        (F.col("assistant").isNull() | F.col("assistant.id").isNull()).alias("no_process")), "run_id")
    runs = unattended.unionByName(assistant).join(known, "workspace_id", "left")
    reason = (F.when(F.col("null_start"), F.lit("null_start"))
              .when(F.col("null_duration"), F.lit("null_duration"))
              .when(F.col("no_process"), F.lit("no_process"))
              .when(F.col("known").isNull(), F.lit("unknown_workspace")))
    return runs.select("kind", "run_id", "workspace_id", reason.isNotNull().alias("quarantined"),
                       reason.alias("reason"))


def unmatched_usage_lines(usage_exports: DataFrame, registry: DataFrame) -> DataFrame:
    """Usage lines no registered, in-scope tenant can be billed for, with the first failing reason."""
    orgs = (registry.where(F.col("organization_id").isNotNull())
            .groupBy("organization_id").agg(F.max(in_scope("client_number")).alias("any_in_scope")))
    lines = distinct_rows(usage_exports.select("source_file", "line_no", "organization_id", "total_run_minutes"),
                          "source_file", "line_no").join(orgs, "organization_id", "left")
    reason = (F.when(F.col("any_in_scope").isNull(), F.lit("unknown_organization"))
              .when(~F.col("any_in_scope"), F.lit("out_of_scope"))
              .when(F.col("total_run_minutes").isNull(), F.lit("null_minutes")))
    return (lines.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select("source_file", "line_no", "organization_id", "reason"))


def late_run_audit(process_runs: DataFrame, step_runs: DataFrame, assistant_runs: DataFrame,
                   grace_days: int = 2) -> DataFrame:
    """Runs that first landed after their month closed (month end plus grace), with their minutes."""
    def first_landing(df: DataFrame, extra: list[str]) -> DataFrame:
        # Copies of a run agree in every column, so grouping on the run's own
        # columns keeps one row per id and a hash aggregate can take the earliest landing.
        return (df.where(F.col("started_at").isNotNull())
                .groupBy("id", "workspace_id", "started_at", *extra)
                .agg(F.min("landed_at").alias("landed_at")))

    def late(df: DataFrame) -> DataFrame:
        month_start = F.trunc(F.to_date("started_at"), "month")
        closes = F.to_timestamp(F.date_add(F.add_months(month_start, 1), grace_days))
        return (df.where(F.col("landed_at") > closes)
                .withColumn("month", F.date_format("started_at", "yyyy-MM")))

    unattended = late(first_landing(process_runs, []))
    per_run = step_minutes_by_run(step_runs, unattended)
    unattended = (unattended.join(per_run, unattended["id"] == per_run["process_run_id"], "left")
                  .select("workspace_id", F.lit("unattended").alias("kind"), "month",
                          F.coalesce("minutes", F.lit(0)).alias("m")))
    assistant = late(first_landing(assistant_runs, ["duration"])).select(
        "workspace_id", F.lit("assistant").alias("kind"), "month",
        F.coalesce(minutes_of("duration"), F.lit(0)).alias("m"))
    return (unattended.unionByName(assistant)
            .groupBy("workspace_id", "kind", "month")
            .agg(F.count("*").alias("late_runs"), F.sum("m").cast("bigint").alias("late_minutes")))
