"""Daily invoice dispatch jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.functions.periods import as_date
from meterflow.operators import dispatch as dp
from meterflow.session import join_path, work_dir
from meterflow.sinks.outbox import Outbox
from meterflow.sinks.tables import run_concurrently
from meterflow.sources.landed import LandedTables

AS_OF = "2025-01-15"


def daily_invoice_register(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """The day's invoices in the register's seven columns."""
    return dp.daily_invoice_register(LandedTables(spark, root).ledger_invoices, as_date(as_of))


def invoice_disposition(spark: SparkSession, root: str, as_of=AS_OF, excluded=()) -> DataFrame:
    """Each of the day's invoices with its dispatch status."""
    return dp.invoice_disposition(LandedTables(spark, root).ledger_invoices, as_date(as_of), excluded)


def invoice_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per invoice day, the count and total of all invoices and of those sent."""
    return dp.invoice_summary(LandedTables(spark, root).ledger_invoices)


def summary_messages(spark: SparkSession, root: str) -> DataFrame:
    """The bookkeeper's summary message per invoice day."""
    return dp.summary_messages(LandedTables(spark, root).ledger_invoices)


def daily_dispatch(spark: SparkSession, root: str, as_of=AS_OF, excluded=(), out_dir: str | None = None,
                   recipients=()) -> DataFrame:
    """Register the day's invoices, queue the sendable ones once, record the day summary and message.

    A rerun replaces the day's summary, and queues a new mail if its count or total changed.

    The summary mail goes to `recipients` (entries trimmed, empty ones dropped).

    Returns the day's register with each invoice's status.
    """
    day = as_date(as_of)
    invoices = LandedTables(spark, root).ledger_invoices
    register = dp.dispatch_register(invoices, day, excluded)
    out = out_dir or work_dir(spark, "dispatch")
    sends = register.where(F.col("status") == dp.SENT).select(
        F.lit("send_invoice").alias("action"), F.col("id").alias("invoice_id"),
        F.col("invoice_date").alias("as_of"), "bill_email", "amount")
    totals = register.groupBy(F.col("invoice_date").alias("as_of")).agg(
        F.count("*").alias("invoice_count"), F.sum("amount").cast(dp.TOTAL).alias("total_all"),
        F.coalesce(F.sum(F.when(F.col("status") == dp.SENT, F.col("amount"))), F.lit(0)).cast(dp.TOTAL)
        .alias("total_sent"))
    to = ", ".join(r.strip() for r in recipients if r.strip())
    message = dp.summary_messages(invoices.where(F.col("TxnDate") == F.lit(day)), excluded).select(
        F.lit("mail_summary").alias("action"), F.col("txn_date").alias("as_of"), F.lit(to).alias("recipients"),
        "invoice_count", "total_text", "html")
    run_concurrently(
        lambda: Outbox(spark, join_path(out, "send_queue"), ["action", "invoice_id"], ["as_of"]).append(sends),
        lambda: totals.write.mode("overwrite").parquet(join_path(out, "day_summary", f"day={day}")),
        lambda: Outbox(spark, join_path(out, "mail"), ["action", "as_of", "invoice_count", "total_text"]).append(message))
    return register.select("id", "invoice_num", "name", "invoice_date", "invoice_due", "amount", "status")


def dispatch_history(spark: SparkSession, root: str, excluded=()) -> DataFrame:
    """Per customer and month, invoices by dispatch status with their amounts, over every invoice day."""
    return dp.dispatch_history(LandedTables(spark, root).ledger_invoices, excluded)
