"""Process dimension jobs: workspace slugs, one sync's rows, the full sync and the upsert."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.functions.periods import UTC
from meterflow.operators import dimensions as d
from meterflow.session import join_path, work_dir
from meterflow.sinks.snapshots import SnapshotTable
from meterflow.sinks.tables import run_concurrently
from meterflow.sources.landed import LandedTables

SYNC_AT = dt.datetime(2025, 1, 27, 6, 0, tzinfo=UTC)


def _ts(value) -> dt.datetime:
    if isinstance(value, dt.datetime):
        return value if value.tzinfo else value.replace(tzinfo=UTC)
    return dt.datetime.fromisoformat(str(value)).replace(tzinfo=UTC)


def workspace_slugs(spark: SparkSession, root: str) -> DataFrame:
    """Each workspace's text id, the first path segment of its URL."""
    return d.workspace_slugs(LandedTables(spark, root).workspace_info)


def process_union(spark: SparkSession, root: str, snapshot_at=SYNC_AT) -> DataFrame:
    """One sync's processes then assistants, in the order the upsert applies them."""
    t = LandedTables(spark, root)
    return d.process_union(t.process_listings, t.tenant_registry, _ts(snapshot_at))


def process_dimension(spark: SparkSession, root: str, snapshot_at=SYNC_AT) -> DataFrame:
    """One sync's listing rows enriched with workspace and client attributes."""
    t = LandedTables(spark, root)
    return d.process_dimension(t.process_listings, t.tenant_registry, t.workspace_info, _ts(snapshot_at))


def sync_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Synced, skipped and failed tenants of a sync."""
    t = LandedTables(spark, root)
    return d.sync_outcomes(t.tenant_registry, t.workspace_info)


def process_sync(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Rebuild the process dimension from all listings and publish it as a new snapshot.

    The outcome counts of the sync are published next to it. Re-running over
    the same listings publishes an identical snapshot.
    """
    t = LandedTables(spark, root)
    base = store or work_dir(spark, "process_dimension")
    dim = d.process_sync(t.process_listings, t.tenant_registry, t.workspace_info)
    outcomes = d.sync_outcomes(t.tenant_registry, t.workspace_info)
    published, _ = run_concurrently(
        lambda: SnapshotTable(spark, join_path(base, "dimension")).publish(dim),
        lambda: SnapshotTable(spark, join_path(base, "sync_outcomes")).publish(outcomes))
    return published


def process_history(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Publish every version of each process's name, kind and workspace, so that past runs can be reported as they were then."""
    t = LandedTables(spark, root)
    history = SnapshotTable(spark, join_path(store or work_dir(spark, "process_history"), "history"))
    return history.publish(d.process_history(t.process_listings, t.tenant_registry))


def process_dim_upsert(spark: SparkSession, root: str, snapshot_at=SYNC_AT, store: str | None = None) -> DataFrame:
    """Apply one sync's rows to the dimension built from the earlier syncs; publish the result.

    The dimension before the sync is published first, then the upserted one
    is written as a new snapshot; the input snapshot is never overwritten.
    """
    t = LandedTables(spark, root)
    cut = _ts(snapshot_at)
    table = SnapshotTable(spark, join_path(store or work_dir(spark, "process_dimension"), "dimension"))
    if table.latest() is None:
        before = t.process_listings.where(F.col("snapshot_at") < F.lit(cut))
        table.publish(d.process_sync(before, t.tenant_registry, t.workspace_info))
    target = table.read()
    source = d.enrich(d.listings_at(t.process_listings, cut), t.tenant_registry, t.workspace_info)
    return table.publish(d.upsert(target, source, cut))
