"""Usage analytics jobs over the whole history."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from meterflow.functions.periods import as_date
from meterflow.operators import analytics as a
from meterflow.operators.scope import client_scope
from meterflow.sources.landed import LandedTables

RECONCILED_MONTHS = ("2024-11-01", "2024-12-01", "2025-01-01", "2025-02-01")


def approx_active_processes(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct processes that ran per workspace and month."""
    return a.approx_active_processes(LandedTables(spark, root).process_runs)


def run_duration_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 95th-percentile run minutes per process."""
    t = LandedTables(spark, root)
    return a.run_duration_quantiles(t.process_runs, t.step_runs)


def top_processes_by_minutes(spark: SparkSession, root: str, month="2024-12-01", k: int = 5) -> DataFrame:
    """Each workspace's top processes by metered minutes in a month."""
    t = LandedTables(spark, root)
    return a.top_processes_by_minutes(t.process_runs, t.step_runs, as_date(month), k)


def monthly_usage_trend(spark: SparkSession, root: str) -> DataFrame:
    """Minutes per workspace and month, unattended and assistant."""
    t = LandedTables(spark, root)
    return a.monthly_usage_trend(t.process_runs, t.step_runs, t.assistant_runs)


def unattended_source_reconciliation(spark: SparkSession, root: str, months=RECONCILED_MONTHS) -> DataFrame:
    """Usage-file minutes against step-metered minutes per in-scope client and month."""
    t = LandedTables(spark, root)
    return a.unattended_source_reconciliation(client_scope(t.tenant_registry), t.usage_exports, t.process_runs,
                                              t.step_runs, [as_date(m) for m in months])


def workspace_daily_activity(spark: SparkSession, root: str) -> DataFrame:
    """Runs, failed runs and minutes per workspace and day over the whole history."""
    t = LandedTables(spark, root)
    return a.workspace_daily_activity(t.process_runs, t.step_runs, t.assistant_runs)


def pr_review_latency(spark: SparkSession, root: str, branch: str = "main") -> DataFrame:
    """Hours from first review to merge per repository and merge month."""
    from meterflow.operators.digest import merged_prs
    t = LandedTables(spark, root)
    return a.pr_review_latency(merged_prs(t.pull_requests, branch), t.pr_reviews)


def process_reliability(spark: SparkSession, root: str) -> DataFrame:
    """How often each unattended process fails per month, at which step, and how many metered minutes its failed runs took."""
    t = LandedTables(spark, root)
    return a.process_reliability(t.process_runs, t.step_runs)
