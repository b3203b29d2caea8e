"""Which tenants a run covers, and which of them can be metered."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.functions.columns import HOUSE_ACCOUNT, SCOPE_LOWER, SCOPE_UPPER, in_scope

REGISTRY_COLUMNS = ["client_number", "organization_id", "workspace_id", "has_api_key"]


def client_scope(registry: DataFrame, lower: int = SCOPE_LOWER, upper: int = SCOPE_UPPER,
                 house: str = HOUSE_ACCOUNT) -> DataFrame:
    """Registry rows whose trimmed client number n is an integer, lower <= n < upper, not the house account."""
    return registry.where(in_scope("client_number", lower, upper, house)).select(*REGISTRY_COLUMNS)


def credentialed_clients(registry: DataFrame, **scope) -> DataFrame:
    """In-scope tenants flagged by whether an API key exists; the rest carry reason 'no_api_key'.

    Scope is applied first, so a tenant outside the run never blocks it.
    """
    clients = client_scope(registry, **scope)
    ok = F.coalesce(F.col("has_api_key"), F.lit(False))
    return clients.select(
        "client_number",
        ok.alias("credentialed"),
        F.when(~ok, F.lit("no_api_key")).alias("reason"),
    )
