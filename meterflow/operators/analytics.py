"""Usage analytics across all tenants: trends, top processes, distinct counts and quantiles.

Sketch aggregates (HyperLogLog for distinct counts, Greenwald-Khanna for
quantiles) merge map-side, so a hot workspace or process never needs its raw
rows in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterflow.functions.columns import minutes_of
from meterflow.functions.periods import BillingPeriod, add_months, usage_month_of_file, utc_midnight
from meterflow.operators.metering import distinct_rows, metered_process_runs, usage_lines

# HyperLogLog register count 2^14: about 0.8% relative standard error, and
# exact counts while a group holds only a handful of distinct values.
HLL_LG_K = 14
# Greenwald-Khanna accuracy: rank error at most 1/10000 of the runs.
QUANTILE_ACCURACY = 10000


def approx_active_processes(process_runs: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Estimated distinct processes and exact distinct runs per workspace and month."""
    runs = distinct_rows(process_runs.where(F.col("started_at").isNotNull())
                         .select("id", "workspace_id", "started_at", F.col("process.id").alias("process_id")), "id")
    return (runs.groupBy("workspace_id", F.date_format("started_at", "yyyy-MM").alias("month"))
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("process_id", lg_k)).cast("double").alias("active_processes"),
                 F.count("*").alias("runs")))


def run_duration_quantiles(process_runs: DataFrame, step_runs: DataFrame,
                           accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median and 95th percentile of metered run minutes per process."""
    runs = metered_process_runs(process_runs, step_runs).where(F.col("process_id").isNotNull())
    q = F.percentile_approx(F.col("minutes").cast("double"), [0.5, 0.95], accuracy)
    return (runs.groupBy("process_id")
            .agg(F.count("*").alias("runs"), q.alias("q"))
            .select("process_id", "runs", F.col("q")[0].alias("p50_minutes"), F.col("q")[1].alias("p95_minutes")))


def top_processes_by_minutes(process_runs: DataFrame, step_runs: DataFrame, month: dt.date, k: int = 5) -> DataFrame:
    """Each workspace's k processes with the most metered minutes in the month (ties by process id)."""
    start = month.replace(day=1)
    bounds = (utc_midnight(start), utc_midnight(add_months(start, 1)))
    runs = metered_process_runs(process_runs, step_runs, bounds).where(F.col("process_id").isNotNull())
    per_process = (runs.groupBy("workspace_id", "process_id")
                   .agg(F.sum("minutes").cast("bigint").alias("minutes"), F.count("*").alias("runs")))
    w = Window.partitionBy("workspace_id").orderBy(F.col("minutes").desc(), F.col("process_id").asc())
    return (per_process.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= k)
            .select("workspace_id", F.col("rank").cast("int").alias("rank"), "process_id", "runs", "minutes"))


def monthly_usage_trend(process_runs: DataFrame, step_runs: DataFrame, assistant_runs: DataFrame) -> DataFrame:
    """Metered minutes per workspace and month over the whole history, both run kinds side by side."""
    unattended = (metered_process_runs(process_runs, step_runs).where(F.col("started_at").isNotNull())
                  .groupBy("workspace_id", F.date_format("started_at", "yyyy-MM").alias("month"))
                  .agg(F.sum("minutes").cast("bigint").alias("unattended_minutes")))
    assistant = (distinct_rows(assistant_runs.where(F.col("started_at").isNotNull())
                               .select("id", "workspace_id", "started_at", "duration"), "id")
                 .groupBy("workspace_id", F.date_format("started_at", "yyyy-MM").alias("month"))
                 .agg(F.coalesce(F.sum(minutes_of("duration")), F.lit(0)).cast("bigint").alias("assistant_minutes")))
    both = unattended.join(assistant, ["workspace_id", "month"], "full_outer")
    return both.select(
        "workspace_id", "month",
        F.coalesce("unattended_minutes", F.lit(0)).cast("bigint").alias("unattended_minutes"),
        F.coalesce("assistant_minutes", F.lit(0)).cast("bigint").alias("assistant_minutes"),
    ).withColumn("total_minutes", F.col("unattended_minutes") + F.col("assistant_minutes"))


def unattended_source_reconciliation(clients: DataFrame, usage_exports: DataFrame, process_runs: DataFrame,
                                     step_runs: DataFrame, months: list[dt.date]) -> DataFrame:
    """Usage-file minutes against step-metered minutes per client and month."""
    labels = [f"{m.year:04d}-{m.month:02d}" for m in months]
    files = [BillingPeriod(m.replace(day=1)).usage_file for m in months]
    csv = (usage_lines(usage_exports.where(F.col("source_file").isin(files)), columns=("organization_id", "total_run_minutes"))
           .groupBy("organization_id", usage_month_of_file("source_file").alias("month"))
           .agg(F.coalesce(F.sum("total_run_minutes"), F.lit(0)).cast("bigint").alias("csv_minutes")))
    lo = utc_midnight(min(months).replace(day=1))
    hi = utc_midnight(add_months(max(months).replace(day=1), 1))
    steps = (metered_process_runs(process_runs, step_runs, (lo, hi))
             .groupBy("workspace_id", F.date_format("started_at", "yyyy-MM").alias("month"))
             .agg(F.sum("minutes").cast("bigint").alias("step_minutes")))
    grid = clients.select("client_number", "organization_id", "workspace_id",
                          F.explode(F.array(*[F.lit(x) for x in labels])).alias("month"))
    return (grid.join(csv, ["organization_id", "month"], "left")
            .join(steps, ["workspace_id", "month"], "left")
            .select("client_number", "month",
                    F.coalesce("csv_minutes", F.lit(0)).cast("bigint").alias("csv_minutes"),
                    F.coalesce("step_minutes", F.lit(0)).cast("bigint").alias("step_minutes"))
            .withColumn("difference", F.col("csv_minutes") - F.col("step_minutes")))


def workspace_daily_activity(process_runs: DataFrame, step_runs: DataFrame, assistant_runs: DataFrame) -> DataFrame:
    """Runs, failed runs and metered minutes per workspace and UTC day, both run kinds together."""
    unattended = (metered_process_runs(process_runs, step_runs, extra=("state",))
                  .where(F.col("started_at").isNotNull())
                  .select("workspace_id", F.to_date("started_at").alias("day"), F.lit(1).alias("u"),
                          F.lit(0).alias("a"), "state", "minutes"))
    assistant = (distinct_rows(assistant_runs.where(F.col("started_at").isNotNull())
                               .select("id", "workspace_id", "started_at", "state", "duration"), "id")
                 .select("workspace_id", F.to_date("started_at").alias("day"), F.lit(0).alias("u"),
                         F.lit(1).alias("a"), "state", F.coalesce(minutes_of("duration"), F.lit(0)).alias("minutes")))
    runs = unattended.unionByName(assistant)
    return (runs.groupBy("workspace_id", "day")
            .agg(F.sum("u").cast("bigint").alias("unattended_runs"), F.sum("a").cast("bigint").alias("assistant_runs"),
                 F.count_if(F.lower("state") == "failed").cast("bigint").alias("failed_runs"),
                 F.sum("minutes").cast("bigint").alias("minutes")))


def pr_review_latency(prs: DataFrame, reviews: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per repository and merge month: merged PRs, reviewed PRs and hours from first review to merge.

    The first review is the earliest review by someone other than the author,
    submitted no later than the merge.
    """
    authored = prs.select("repo", "number", "merged_at", F.col("user.login").alias("author"))
    first = (reviews.where(F.col("submitted_at").isNotNull() & F.col("user.login").isNotNull())
             .join(authored, ["repo", "number"])
             .where((F.col("user.login") != F.col("author")) & (F.col("submitted_at") <= F.col("merged_at")))
             .groupBy("repo", "number").agg(F.min("submitted_at").alias("first_review")))
    hours = (F.unix_micros("merged_at") - F.unix_micros("first_review")) / F.lit(3600.0 * 1e6)
    timed = authored.join(first, ["repo", "number"], "left").select(
        "repo", F.date_format("merged_at", "yyyy-MM").alias("month"), hours.alias("hours"))
    q = F.percentile_approx("hours", [0.5, 0.95], accuracy)
    return (timed.groupBy("repo", "month")
            .agg(F.count("*").alias("merged_prs"), F.count("hours").alias("reviewed_prs"), q.alias("q"))
            .select("repo", "month", "merged_prs", "reviewed_prs", F.col("q")[0].alias("p50_hours"),
                    F.col("q")[1].alias("p95_hours")))


def process_reliability(process_runs: DataFrame, step_runs: DataFrame) -> DataFrame:
    """How often each unattended process fails per month, at which step, and the minutes its failed runs took.

    Steps are summed per run and step name before they meet the runs, so a
    process with most of the runs is still summed in parts.
    """
    failed = lambda state: F.lower(state) == "failed"
    runs = distinct_rows(process_runs.where(F.col("started_at").isNotNull()).select(
        F.col("id").alias("run_id"), F.col("process.id").alias("process_id"), F.col("process.name").alias("process_name"),
        F.date_format("started_at", "yyyy-MM").alias("month"), "started_at", failed(F.col("state")).alias("failed")), "run_id")
    steps = (distinct_rows(step_runs.select("id", "process_run_id", "step_name", "state", "duration"), "id")
             .groupBy("process_run_id", "step_name")
             .agg(F.sum(minutes_of("duration")).alias("minutes"), F.count_if(failed(F.col("state"))).alias("failures")))
    key = ["process_id", "month"]
    zero = F.lit(0).cast("bigint")
    by_step = (runs.select("run_id", *key, "failed").join(steps, F.col("run_id") == F.col("process_run_id"))
               .groupBy(*key, "step_name")
               .agg(F.sum("minutes").alias("minutes"), F.sum(F.when(F.col("failed"), F.col("minutes"))).alias("failed_minutes"),
                    F.sum(F.when(F.col("failed"), F.col("failures"))).alias("failures")))
    by_process = runs.groupBy(*key).agg(
        F.count("*").alias("runs"), F.count_if("failed").alias("failed_runs"),
        F.max_by(F.struct("process_name"), F.struct("started_at", "run_id")).alias("latest"))
    # A union keeps the rows of processes without an id together, which a join on the id would lose.
    every = by_process.unionByName(by_step, allowMissingColumns=True)
    worst = F.min_by(F.struct("step_name", "failures"), F.when(F.col("failures") > 0, F.struct(-F.col("failures"), F.col("step_name"))))
    return (every.groupBy(*key)
            .agg(F.first("latest", ignorenulls=True).alias("latest"), F.sum("runs").alias("runs"), F.sum("failed_runs").alias("failed_runs"),
                 F.coalesce(F.sum("minutes"), zero).alias("minutes"), F.coalesce(F.sum("failed_minutes"), zero).alias("failed_minutes"),
                 worst.alias("worst"))
            .select(*key, "latest.process_name", "runs", "failed_runs", "minutes", "failed_minutes",
                    F.col("worst.step_name").alias("failing_step"), F.coalesce("worst.failures", zero).alias("failing_step_count")))
