"""What customers owe, and whether the ledger holds the invoices a billing run computed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.functions.periods import add_months
from meterflow.operators.dispatch import SENT, TOTAL, amount, status

INVOICE = "Invoice"
#: Columns of open amounts by days past due: name, first and last day.
AGES = (("not_due", None, 0), ("days_1_30", 1, 30), ("days_31_60", 31, 60), ("days_61_90", 61, 90), ("days_over_90", 91, None))

#: What an audit finds about a customer, first that applies.
FINDINGS = ("missing", "unexpected", "duplicate", "incomplete", "wrong_amount", "ok")


def paid_by_invoice(payments: DataFrame) -> DataFrame:
    """(invoice_id, paid) over all payment lines that are linked to an invoice."""
    lines = payments.select(F.explode("Line").alias("l")).where(F.col("l.LinkedTxn.TxnType") == INVOICE)
    return lines.groupBy(F.col("l.LinkedTxn.TxnId").alias("invoice_id")).agg(F.sum("l.Amount").cast(TOTAL).alias("paid"))


def open_invoices(invoices: DataFrame, payments: DataFrame, as_of: dt.date) -> DataFrame:
    """Invoices with an unpaid rest on a date; an overpaid one offsets nothing."""
    known = lambda rows: rows.where(F.col("TxnDate") <= F.lit(as_of))
    paid = paid_by_invoice(known(payments))
    rest = (amount() - F.coalesce("paid", F.lit(0))).cast(TOTAL)
    return (known(invoices).join(paid, F.col("Id") == F.col("invoice_id"), "left")
            .select(F.col("Id").alias("invoice_id"), F.col("CustomerRef.value").alias("customer_id"), rest.alias("open"),
                    F.date_diff(F.lit(as_of), F.coalesce("DueDate", "TxnDate")).alias("days"), status(()).alias("status"))
            .where(F.col("open") > 0))


def invoice_aging(invoices: DataFrame, payments: DataFrame, customers: DataFrame, as_of: dt.date) -> DataFrame:
    """Each customer's open amounts by days past due, and the part on invoices that were never sent."""
    def between(first, last) -> Column:
        late = F.lit(True) if first is None else F.col("days") >= first
        return late if last is None else late & (F.col("days") <= last)

    total = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("open"))), F.lit(0)).cast(TOTAL)
    aged = open_invoices(invoices, payments, as_of).groupBy("customer_id").agg(
        F.count("*").alias("open_invoices"), *[total(between(first, last)).alias(name) for name, first, last in AGES],
        F.sum("open").cast(TOTAL).alias("total_open"), total(F.col("status") != SENT).alias("unsent_open"))
    names = customers.select(F.col("Id").alias("of"), F.col("FullyQualifiedName").alias("customer_name"))
    return aged.join(names, F.col("customer_id") == F.col("of"), "left").select(
        "customer_id", "customer_name", "open_invoices", *[name for name, _, _ in AGES], "total_open", "unsent_open")


def ledger_billing_audit(outcomes: DataFrame, invoices: DataFrame, run_month: dt.date) -> DataFrame:
    """Computed bills against the ledger's invoices of the run month, per ledger customer.

    Both sides are summed per customer before they meet, so that customers
    without an id stay together and several clients can share a customer.
    """
    none = lambda: (F.lit(0).cast("bigint"), F.lit(0).cast(TOTAL))
    side = ("bills", "billed_total", "invoices", "ledger_total")
    billed = outcomes.where(F.col("status") == "billed").select(
        "customer_id", *[c.alias(n) for n, c in zip(side, (F.lit(1).cast("bigint"), F.coalesce("invoice_total", F.lit(0)).cast(TOTAL), *none()))])
    dated = (F.col("TxnDate") >= F.lit(run_month)) & (F.col("TxnDate") < F.lit(add_months(run_month, 1)))
    ledger = invoices.where(dated).select(
        F.col("CustomerRef.value").alias("customer_id"), *[c.alias(n) for n, c in zip(side, (*none(), F.lit(1).cast("bigint"), amount().cast(TOTAL)))])
    sums = billed.unionByName(ledger).groupBy("customer_id").agg(
        F.sum("bills").alias("bills"), F.sum("invoices").alias("invoices"),
        F.sum("billed_total").cast(TOTAL).alias("billed_total"), F.sum("ledger_total").cast(TOTAL).alias("ledger_total"))
    holds = (F.col("invoices") == 0, F.col("bills") == 0, F.col("invoices") > F.col("bills"), F.col("invoices") < F.col("bills"),
             F.col("billed_total") != F.col("ledger_total"), F.lit(True))
    finding = F.coalesce(*[F.when(condition, F.lit(name)) for name, condition in zip(FINDINGS, holds)])
    return sums.withColumn("finding", finding)
