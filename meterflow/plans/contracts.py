"""Client scope, registry lookups, contract terms and customer matching."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.functions.periods import billing_periods as period_table
from meterflow.operators import contracts as c
from meterflow.operators.customers import customer_prefix_join as prefix_join
from meterflow.operators.scope import client_scope as scope
from meterflow.operators.scope import credentialed_clients as credentialed
from meterflow.sources.landed import LandedTables
from meterflow.sources.registry import client_registry_scan as registry_scan


def client_scope(spark: SparkSession, root: str, lower: int = 10000, upper: int = 20030,
                 house: str = "10000") -> DataFrame:
    """Tenants a billing run covers."""
    return scope(LandedTables(spark, root).tenant_registry, lower, upper, house)


def credentialed_clients(spark: SparkSession, root: str) -> DataFrame:
    """In-scope tenants split by whether they have an API key."""
    return credentialed(LandedTables(spark, root).tenant_registry)


def client_registry_scan(spark: SparkSession, root: str, client_numbers=None) -> DataFrame:
    """Registry rows, optionally looked up by client number."""
    return registry_scan(LandedTables(spark, root).tenant_registry, client_numbers)


def contract_terms(spark: SparkSession, root: str) -> DataFrame:
    """Typed contract terms per CRM account number."""
    return c.contract_terms(LandedTables(spark, root).crm_tasks)


def contract_changes(spark: SparkSession, root: str) -> DataFrame:
    """Every change of an account's billing terms from one CRM snapshot to the next, to explain why its invoices changed."""
    return c.contract_changes(LandedTables(spark, root).crm_task_snapshots)


def dropdown_decode(spark: SparkSession, root: str) -> DataFrame:
    """Service type and client type per CRM account number."""
    return c.dropdown_decode(LandedTables(spark, root).crm_tasks)


def field_option_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Options of every dropdown and label custom field."""
    return c.field_option_catalog(LandedTables(spark, root).crm_tasks)


def client_contract_join(spark: SparkSession, root: str) -> DataFrame:
    """Each in-scope client's contract terms, defaults and a flag when unmatched."""
    t = LandedTables(spark, root)
    return c.client_contract_join(scope(t.tenant_registry), t.crm_tasks).select(
        "client_number", "matched", "task_id", "monthly_rate", "included_minutes", "consumption_rate", "bill_day")


def crm_account_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Duplicate CRM account numbers and in-scope clients without a CRM task."""
    t = LandedTables(spark, root)
    return c.crm_account_conflicts(t.crm_tasks, scope(t.tenant_registry))


def customer_prefix_join(spark: SparkSession, root: str) -> DataFrame:
    """Each in-scope client's ledger customer, matched by client-number prefix."""
    t = LandedTables(spark, root)
    return prefix_join(scope(t.tenant_registry), t.ledger_customers)


def billing_periods(spark: SparkSession, root: str) -> DataFrame:
    """Period bounds and file labels for every month in which assistant runs started."""
    runs = LandedTables(spark, root).assistant_runs
    months = (runs.where(F.col("started_at").isNotNull())
              .select(F.trunc(F.to_date("started_at"), "month").alias("ref_date")).distinct())
    return period_table(months)
