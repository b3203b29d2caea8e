"""Streaming process sync: apply landed listings to the process dimension as they arrive.

Every micro-batch enriches its listing rows and merges them into the current
dimension, keeping per id the row with the latest (snapshot_at, seq), then
publishes a complete new snapshot. The merge is a maximum, so applying a
batch twice, or out of order, gives the same dimension.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from meterflow.operators.dimensions import DIMENSION_COLUMNS, enrich
from meterflow.session import join_path
from meterflow.sinks.snapshots import SnapshotTable
from meterflow.sources.schemas import PROCESS_LISTINGS

STATE_COLUMNS = ["process_id", "process_name", "workspace_id", "workspace_text_id", "workspace_name",
                 "client_number", "client_name", "snapshot_at", "seq"]


def merge_latest(current: DataFrame | None, rows: DataFrame) -> DataFrame:
    both = rows.select(*STATE_COLUMNS) if current is None else current.select(*STATE_COLUMNS).unionByName(
        rows.select(*STATE_COLUMNS))
    cols = [c for c in STATE_COLUMNS if c != "process_id"]
    return (both.groupBy("process_id").agg(F.max_by(F.struct(*cols), F.struct("snapshot_at", "seq")).alias("w"))
            .select("process_id", "w.*"))


def start_process_sync(spark: SparkSession, source: str, store: str, checkpoint: str, registry: DataFrame,
                       workspaces: DataFrame, files_per_batch: int = 1000, available_now: bool = True) -> StreamingQuery:
    listings = spark.readStream.schema(PROCESS_LISTINGS).option("maxFilesPerTrigger", files_per_batch).parquet(source)
    table = SnapshotTable(spark, join_path(store, "dimension"))

    def apply(batch: DataFrame, batch_id: int) -> None:
        rows = enrich(batch, registry, workspaces)
        current = table.read()
        table.publish(merge_latest(current, rows))

    writer = listings.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def process_sync_view(spark: SparkSession, store: str) -> DataFrame | None:
    current = SnapshotTable(spark, join_path(store, "dimension")).read()
    if current is None:
        return None
    return current.withColumnRenamed("snapshot_at", "last_synced_at").select(*DIMENSION_COLUMNS)
