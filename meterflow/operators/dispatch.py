"""The daily invoice dispatch: register, status, send queue and the bookkeeper's summary.

Status precedence, first match wins: a zero amount is never sent; a customer
on the exclusion list is held back; an invoice without a usable bill e-mail
fails; the rest are sent.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.functions.text import html_escape

MONEY = "decimal(18,2)"
TOTAL = "decimal(28,2)"
ZERO = "Zero Amount"
EXCLUDED = "Excluded - Do Not Send"
MISSING_EMAIL = "Error: missing bill email"
SENT = "Sent"
NOT_SENT = "Not Sent"

REGISTER_HEADERS = ["Id", "Invoice Num", "Name", "Invoice Date", "Invoice Due", "Amount", "Status"]


def invoices_on(invoices: DataFrame, as_of: dt.date) -> DataFrame:
    return invoices.where(F.col("TxnDate") == F.lit(as_of))


def amount() -> Column:
    return F.coalesce(F.col("TotalAmt"), F.lit(0).cast(MONEY)).cast(MONEY)


def daily_invoice_register(invoices: DataFrame, as_of: dt.date) -> DataFrame:
    """The day's invoices flattened into the register's seven columns, all 'Not Sent'."""
    day = invoices_on(invoices, as_of)
    text_date = lambda c: F.coalesce(F.date_format(c, "yyyy-MM-dd"), F.lit(""))
    return day.select(
        F.col("Id").alias("id"),
        F.coalesce("DocNumber", F.lit("N/A")).alias("invoice_num"),
        F.coalesce("CustomerRef.name", F.lit("Unknown")).alias("name"),
        text_date("TxnDate").alias("invoice_date"),
        text_date("DueDate").alias("invoice_due"),
        amount().alias("amount"),
        F.lit(NOT_SENT).alias("status"))


def status(excluded: Sequence[str], trim_email: bool = True) -> Column:
    """Dispatch status of an invoice row, first match wins."""
    address = F.col("BillEmail.Address")
    if trim_email:
        address = F.trim(address)
    no_email = F.col("BillEmail").isNull() | address.isNull() | (address == F.lit(""))
    names = [e.strip() for e in excluded]
    on_list = F.col("CustomerRef.name").isin(names) if names else F.lit(False)
    return (F.when(amount() == 0, F.lit(ZERO))
            .when(F.coalesce(on_list, F.lit(False)), F.lit(EXCLUDED))
            .when(no_email, F.lit(MISSING_EMAIL))
            .otherwise(F.lit(SENT)))


def invoice_disposition(invoices: DataFrame, as_of: dt.date, excluded: Sequence[str] = (),
                        trim_email: bool = False) -> DataFrame:
    return invoices_on(invoices, as_of).select(
        F.col("Id").alias("id"), amount().alias("amount"), status(excluded, trim_email).alias("status"))


def dispatch_register(invoices: DataFrame, as_of: dt.date, excluded: Sequence[str] = ()) -> DataFrame:
    """The day's register with typed dates and the decided status (plus seq and e-mail for the sinks)."""
    day = invoices_on(invoices, as_of)
    return day.select(
        F.col("Id").alias("id"),
        F.coalesce("DocNumber", F.lit("N/A")).alias("invoice_num"),
        F.coalesce("CustomerRef.name", F.lit("Unknown")).alias("name"),
        F.col("TxnDate").alias("invoice_date"), F.col("DueDate").alias("invoice_due"),
        amount().alias("amount"), status(excluded, True).alias("status"),
        "seq", F.col("BillEmail.Address").alias("bill_email"))


def invoice_summary(invoices: DataFrame) -> DataFrame:
    """Per invoice day: count and total of all invoices, and count and total of those that would be sent."""
    address = F.col("BillEmail.Address")
    sendable = (amount() != 0) & address.isNotNull() & (address != F.lit(""))
    return (invoices.groupBy(F.col("TxnDate").alias("txn_date"))
            .agg(F.count("*").alias("invoice_count"),
                 F.sum(amount()).cast(TOTAL).alias("total_all"),
                 F.count_if(sendable).alias("sent_count"),
                 F.coalesce(F.sum(F.when(sendable, amount())), F.lit(0)).cast(TOTAL).alias("total_sent")))


def _cell(c: Column) -> Column:
    return F.concat(F.lit("<td>"), html_escape(F.coalesce(c, F.lit(""))), F.lit("</td>"))


def summary_messages(invoices: DataFrame, excluded: Sequence[str] = ()) -> DataFrame:
    """One message per invoice day: an escaped HTML table of its invoices, the formatted total and the count."""
    rows = invoices.select(
        F.col("TxnDate").alias("txn_date"), "seq", amount().alias("amount"),
        F.concat(F.lit("<tr>"),
                 _cell(F.col("Id")), _cell(F.coalesce("DocNumber", F.lit("N/A"))),
                 _cell(F.coalesce("CustomerRef.name", F.lit("Unknown"))),
                 _cell(F.coalesce(F.date_format("TxnDate", "yyyy-MM-dd"), F.lit(""))),
                 _cell(F.coalesce(F.date_format("DueDate", "yyyy-MM-dd"), F.lit(""))),
                 _cell(F.format_number(amount(), 2)), _cell(status(excluded, True)),
                 F.lit("</tr>")).alias("tr"))
    header = "<tr>" + "".join(f"<th>{h}</th>" for h in REGISTER_HEADERS) + "</tr>"
    return (rows.groupBy("txn_date")
            .agg(F.count("*").alias("invoice_count"),
                 F.sum("amount").cast(TOTAL).alias("total"),
                 F.expr("listagg(tr, '') WITHIN GROUP (ORDER BY seq)").alias("body"))
            .select("txn_date", "invoice_count",
                    F.format_number("total", 2).alias("total_text"),
                    F.concat(F.lit(f"<table>{header}"), F.col("body"), F.lit("</table>")).alias("html")))


def dispatch_history(invoices: DataFrame, excluded: Sequence[str] = ()) -> DataFrame:
    """Per customer and invoice month: how many invoices each dispatch status took, and their amounts."""
    s = status(excluded, True)
    count = lambda label: F.count_if(s == F.lit(label)).cast("bigint")
    return (invoices.groupBy(F.col("CustomerRef.value").alias("customer_ref"),
                             F.date_format("TxnDate", "yyyy-MM").alias("month"))
            .agg(F.count("*").alias("invoices"), count(SENT).alias("sent"), count(EXCLUDED).alias("excluded"),
                 count(MISSING_EMAIL).alias("failed"), count(ZERO).alias("zero_amount"),
                 F.sum(amount()).cast(TOTAL).alias("total_amount"),
                 F.coalesce(F.sum(F.when(s == F.lit(SENT), amount())), F.lit(0)).cast(TOTAL).alias("sent_amount")))
