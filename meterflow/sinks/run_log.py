"""The run log: one row per unattended run, partitioned by the run's date.

The log is created on first append. Appends skip runs already logged; the
anti-join is keyed on (date_created, run_id), so only the log partitions of
the dates being appended are read (dynamic partition pruning).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RUN_LOG_COLUMNS = ["run_id", "date_created", "organization_id", "client_number", "client_name", "workspace_id",
                   "workspace_name", "process_id", "process_name", "run_number", "minutes"]


def read_run_log(spark: SparkSession, path: str, schema) -> DataFrame | None:
    try:
        return spark.read.schema(schema).parquet(path).select(*RUN_LOG_COLUMNS)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return None
        raise


def append_run_log(rows: DataFrame, path: str) -> None:
    """Append rows in the fixed column order, skipping runs already in the log."""
    rows = rows.select(*RUN_LOG_COLUMNS)
    existing = read_run_log(rows.sparkSession, path, rows.schema)
    if existing is not None:
        rows = rows.join(existing.select("date_created", "run_id"), ["date_created", "run_id"], "left_anti") \
            .select(*RUN_LOG_COLUMNS)
    rows.hint("rebalance", "date_created").write.mode("append").partitionBy("date_created").parquet(path)
