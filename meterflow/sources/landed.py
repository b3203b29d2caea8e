"""Access to the landed tables under one root folder (`<root>/<name>.parquet`)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterflow.session import join_path, pin_utc
from meterflow.sources.schemas import LANDED


class LandedTables:
    """Typed readers for the landed tables of one data set.

    Each read binds the declared schema, so column pruning and filters reach
    the Parquet scan and an empty table keeps its columns.
    """

    def __init__(self, spark: SparkSession, root: str):
        pin_utc(spark)
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return join_path(self.root, f"{name}.parquet")

    def read(self, name: str) -> DataFrame:
        return self.spark.read.schema(LANDED[name]).parquet(self.path(name))

    def __getattr__(self, name: str) -> DataFrame:
        if name in LANDED:
            return self.read(name)
        raise AttributeError(name)
