"""Streaming meters: assistant minutes as runs land, unattended minutes as steps land.

A run or step id counts once however often it lands. Ids are deduplicated in
the stream's state store with no watermark, so a copy that arrives out of
landing order is still recognised and no first arrival is ever dropped as
late. That state grows with the ids, so it is kept in RocksDB on the
executors' disks. Each micro-batch adds its sums to a table of partial sums,
which merges them now and then.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from meterflow.functions.columns import minutes_of
from meterflow.session import join_path
from meterflow.sinks.partial_sums import PartialSums
from meterflow.sources.schemas import ASSISTANT_RUNS, STEP_RUNS

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
_PROVIDER = "spark.sql.streaming.stateStore.providerClass"


@contextmanager
def _state_store(spark: SparkSession, rocksdb: bool) -> Iterator[None]:
    """Starts queries with their state in RocksDB; the session's own setting comes back afterwards.

    The provider is fixed when a query first starts from its checkpoint.
    """
    before = spark.conf.get(_PROVIDER, None)
    if rocksdb:
        spark.conf.set(_PROVIDER, ROCKSDB_PROVIDER)
    try:
        yield
    finally:
        if rocksdb:
            spark.conf.unset(_PROVIDER) if before is None else spark.conf.set(_PROVIDER, before)


def _start(spark: SparkSession, source: str, schema: StructType, columns: list[str], sums_of, table: PartialSums,
           checkpoint: str, files_per_batch: int, available_now: bool, rocksdb: bool) -> StreamingQuery:
    """Adds `sums_of` the distinct new rows of every micro-batch to a table."""
    rows = (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(source)
            .select(*columns).dropDuplicates(["id"]))
    writer = (rows.writeStream.foreachBatch(lambda batch, batch_id: table.add(sums_of(batch), batch_id))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    with _state_store(spark, rocksdb):
        return writer.start()


def _assistant_sums(spark: SparkSession, state: str, merge_every: int = 50) -> PartialSums:
    return PartialSums(spark, join_path(state, "sums"), ["workspace_id", "month"], ["runs", "minutes"], merge_every)


def _step_sums(spark: SparkSession, state: str, merge_every: int = 50) -> PartialSums:
    return PartialSums(spark, join_path(state, "sums"), ["process_run_id"], ["steps", "minutes"], merge_every)


def start_assistant_meter(spark: SparkSession, source: str, state: str, checkpoint: str,
                          files_per_batch: int = 1000, available_now: bool = True,
                          rocksdb: bool = True, merge_every: int = 50) -> StreamingQuery:
    """Meter assistant runs landing under `source` (Parquet files)."""
    def sums(batch: DataFrame) -> DataFrame:
        counted = batch.where(F.col("duration").isNotNull() & F.col("started_at").isNotNull())
        return (counted.groupBy("workspace_id", F.date_format("started_at", "yyyy-MM").alias("month"))
                .agg(F.count("*").alias("runs"), F.sum(minutes_of("duration")).cast("bigint").alias("minutes")))

    return _start(spark, source, ASSISTANT_RUNS, ["id", "workspace_id", "started_at", "duration"], sums,
                  _assistant_sums(spark, state, merge_every), checkpoint, files_per_batch, available_now, rocksdb)


def assistant_meter_view(spark: SparkSession, state: str) -> DataFrame:
    """Current assistant runs and minutes per workspace and month."""
    return _assistant_sums(spark, state).read()


def start_step_meter(spark: SparkSession, source: str, state: str, checkpoint: str, files_per_batch: int = 1000,
                     available_now: bool = True, rocksdb: bool = True, merge_every: int = 50) -> StreamingQuery:
    """Meter unattended runs from step rows landing under `source`; each step id counts once."""
    def sums(batch: DataFrame) -> DataFrame:
        return (batch.where(F.col("duration").isNotNull()).groupBy("process_run_id")
                .agg(F.count("*").alias("steps"), F.sum(minutes_of("duration")).cast("bigint").alias("minutes")))

    return _start(spark, source, STEP_RUNS, ["id", "process_run_id", "duration"], sums,
                  _step_sums(spark, state, merge_every), checkpoint, files_per_batch, available_now, rocksdb)


def step_meter_view(spark: SparkSession, state: str, process_runs: DataFrame) -> DataFrame:
    """Current unattended runs and minutes per workspace and month of the run's start.

    Runs are looked up at read time, so steps that land before their run are
    counted as soon as the run is known.
    """
    per_run = _step_sums(spark, state).read()
    runs = (process_runs.where(F.col("started_at").isNotNull())
            .select("id", "workspace_id", "started_at").dropDuplicates(["id"]))
    joined = per_run.join(runs, per_run["process_run_id"] == runs["id"], "inner")
    return (joined.groupBy("workspace_id", F.date_format("started_at", "yyyy-MM").alias("month"))
            .agg(F.count("*").alias("runs"), F.sum("minutes").cast("bigint").alias("minutes")))
