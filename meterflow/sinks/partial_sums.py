"""Running sums that a stream adds to batch by batch.

Each micro-batch writes its own sums to a folder named by its batch id, so a
batch that is run again overwrites itself. Every so many batches all sums so
far are merged into one table, logged under the last batch it holds; later
batches start a new generation of folders. Readers take the latest merged table
and the batches after it, so what they list and read doesn't grow with the age
of the stream. A merge that breaks off is never logged and is done again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from meterflow.session import join_path
from meterflow.sinks.snapshots import SnapshotTable


class PartialSums:
    """Sums of `values` per `keys` (texts), kept under `base`."""

    def __init__(self, spark: SparkSession, base: str, keys: list[str], values: list[str], merge_every: int = 50):
        self.spark, self.base, self.keys, self.values, self.merge_every = spark, base, keys, values, merge_every
        self.schema = StructType([StructField(k, StringType()) for k in keys] + [StructField(v, LongType()) for v in values])
        self.merged = SnapshotTable(spark, join_path(base, "merged"))

    def _generation(self, after: int) -> str:
        return join_path(self.base, "partials", f"after={after}")

    def _summed(self, rows: DataFrame) -> DataFrame:
        return rows.groupBy(*self.keys).agg(*[F.sum(v).cast("bigint").alias(v) for v in self.values])

    def add(self, sums: DataFrame, batch_id: int) -> None:
        """Adds a batch's sums once, however often the batch is run."""
        head = self.merged.latest()
        after = -1 if head is None else head[0]
        if batch_id <= after:
            return
        sums.select(*self.schema.names).write.mode("overwrite").parquet(join_path(self._generation(after), f"batch_id={batch_id}"))
        if batch_id - after >= self.merge_every:
            self.merged.publish(self.read(), version=batch_id)

    def read(self) -> DataFrame:
        """The sums over all batches."""
        head = self.merged.latest()
        after = -1 if head is None else head[0]
        rows = self.spark.createDataFrame([], self.schema) if head is None else self.spark.read.schema(self.schema).parquet(head[1])
        try:
            rows = rows.unionByName(self.spark.read.schema(self.schema).parquet(self._generation(after)).select(*self.schema.names))
        except Exception as exc:
            if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
                raise
        return self._summed(rows)
