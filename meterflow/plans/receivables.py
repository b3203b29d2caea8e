"""Receivables jobs: ageing of open invoices and the audit of a month's bills against the ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterflow.functions.periods import BillingPeriod, as_date
from meterflow.operators import receivables as r
from meterflow.operators.invoicing import billing_outcomes
from meterflow.operators.scope import client_scope
from meterflow.sources.landed import LandedTables


def invoice_aging(spark: SparkSession, root: str, as_of="2025-02-15") -> DataFrame:
    """Each customer's open invoice amounts by days past due, so that the bookkeeper knows whom to chase."""
    t = LandedTables(spark, root)
    return r.invoice_aging(t.ledger_invoices, t.ledger_payments, t.ledger_customers, as_date(as_of))


def ledger_billing_audit(spark: SparkSession, root: str, ref_date="2025-01-01") -> DataFrame:
    """A month's computed bills against the ledger: missing, doubled, unexpected or wrong in amount after a failed or repeated run."""
    t = LandedTables(spark, root)
    period = BillingPeriod.of(ref_date)
    outcomes = billing_outcomes(client_scope(t.tenant_registry), t.usage_exports, t.assistant_runs, t.crm_tasks,
                                t.ledger_customers, [period.ref_date])
    return r.ledger_billing_audit(outcomes, t.ledger_invoices, period.run_month)
