"""Data-quality jobs over the landed facts. Each writes its findings before returning them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterflow.operators import quality as q
from meterflow.session import join_path, work_dir
from meterflow.sinks.tables import append_run, new_run_id, write_table
from meterflow.sources.landed import LandedTables


def landing_duplicates(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Repeated and conflicting rows per landed fact table, appended to a per-run quality table."""
    t = LandedTables(spark, root)
    counts = q.landing_duplicates({name: t.read(name) for name in q.FACT_KEYS})
    out = out_dir or work_dir(spark, "quality")
    return append_run(counts, join_path(out, "landing_duplicates"), new_run_id())


def run_landing_validation(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Every distinct landed run, clean or quarantined with a reason; each call writes both sets to a folder of its own."""
    t = LandedTables(spark, root)
    checked = q.run_landing_validation(t.process_runs, t.assistant_runs, t.tenant_registry)
    out = out_dir or work_dir(spark, "validation")
    return write_table(checked, join_path(out, "runs", new_run_id()), ["quarantined", "kind"])


def unmatched_usage_lines(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Usage lines no tenant can be billed for, written to their own quarantine table."""
    t = LandedTables(spark, root)
    bad = q.unmatched_usage_lines(t.usage_exports, t.tenant_registry)
    out = out_dir or work_dir(spark, "quarantine")
    return append_run(bad, join_path(out, "usage_lines"), new_run_id())


def late_run_audit(spark: SparkSession, root: str, grace_days: int = 2) -> DataFrame:
    """Runs that landed after their billing month closed, with the minutes a closed bill missed."""
    t = LandedTables(spark, root)
    return q.late_run_audit(t.process_runs, t.step_runs, t.assistant_runs, grace_days)
