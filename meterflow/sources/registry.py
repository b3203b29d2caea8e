"""Tenant registry reads: the declared schema and lookups by client number."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.operators.scope import REGISTRY_COLUMNS


def client_registry_scan(registry: DataFrame, client_numbers: Iterable[str] | None = None) -> DataFrame:
    """Registry rows, optionally only those whose client number is in the list (exact text).

    The key filter is a plain IN predicate, so it is pushed into the Parquet scan.
    """
    df = registry.select(*REGISTRY_COLUMNS)
    if client_numbers is not None:
        df = df.where(F.col("client_number").isin(list(client_numbers)))
    return df
