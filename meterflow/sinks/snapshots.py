"""Versioned table snapshots with an append-only publish log.

Parquet has no row-level MERGE, so a dimension is maintained by writing each
new state to a fresh folder and then appending one row to the table's publish
log. Readers take the newest logged version. The folder being read is never
overwritten, and a half-written snapshot is invisible until it is logged.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from meterflow.session import join_path

LOG_SCHEMA = StructType([
    StructField("version", LongType(), False),
    StructField("path", StringType(), False),
    StructField("published_at", TimestampType(), False),
])


class SnapshotTable:
    """A table published as immutable snapshots under `base`."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base.rstrip("/")
        self.log_path = join_path(self.base, "_publish_log")

    def _log(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(LOG_SCHEMA).parquet(self.log_path)
        except Exception as exc:
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return None
            raise

    def latest(self) -> tuple[int, str] | None:
        log = self._log()
        if log is None:
            return None
        row = log.orderBy(F.col("version").desc()).select("version", "path").first()
        return (row["version"], row["path"]) if row else None

    def read(self, schema=None) -> DataFrame | None:
        """The current snapshot, or None before the first publish."""
        head = self.latest()
        if head is None:
            return None
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(head[1])

    def publish(self, df: DataFrame, version: int | None = None) -> DataFrame:
        """Write `df` as the next snapshot, or as that of a higher `version`, log it, and return the published rows."""
        if version is None:
            head = self.latest()
            version = 1 if head is None else head[0] + 1
        path = join_path(self.base, f"v{version:06d}-{uuid.uuid4().hex[:8]}")
        df.write.mode("errorifexists").parquet(path)
        entry = self.spark.createDataFrame(
            [(version, path, dt.datetime.now(dt.timezone.utc))], LOG_SCHEMA)
        entry.coalesce(1).write.mode("append").parquet(self.log_path)
        return self.spark.read.schema(df.schema).parquet(path)
