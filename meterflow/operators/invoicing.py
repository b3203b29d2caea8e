"""Billing outcomes: minutes, overage, invoice dates, lines, documents and rejects.

The core works at the grain (client, reference date), so one run can bill a
single month or re-bill several past months at once. Facts are keyed by the
period they bill before they meet the clients: a usage line bills the month
its file names, an assistant run bills the month after it started (or its
own month when assistant_period='current'). Each fact table is aggregated to
(organization or workspace, period) with partial sums before any join, and
the client side is the small tenant registry, so no join sees raw facts of
a hot tenant on one task.

Reject reasons, first failing wins: no_api_key, no_contract, bad_dropdown,
bad_bill_day, no_customer, bad_amount (an amount too large for an invoice). A
rejected client does not stop the others.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.functions.columns import minutes_of
from meterflow.functions.periods import BillingPeriod, add_months, usage_month_of_file, utc_midnight
from meterflow.operators.contracts import RATE_TYPE, client_contract_join
from meterflow.operators.customers import customer_prefix_join
from meterflow.operators.metering import distinct_rows, usage_lines

MONEY = "decimal(18,2)"

# Invoice wording and ledger settings.
BASE_ITEM_NAME = "Managed Automation Services"
OVERAGE_ITEM_NAME = "Runtime Overage Minutes"
SERVICES_TEXT = "Managed Automation Services for the period from {start} to {end}."
MAINTENANCE_TEXT = "Managed Automation Maintenance for the period from {start} to {end}."
OVERAGE_TEXT = "Runtime Overage for {month}"
MANAGED_SERVICE = "Managed Service"
CLIENT = "Client"
CLIENT_MAINTENANCE = "Client (Maintenance)"
SALES_TERM = "1"
LONG_DATE = "MMMM dd, yyyy"

REJECT_ORDER = ("no_api_key", "no_contract", "bad_dropdown", "bad_bill_day", "no_customer", "bad_amount")


def _dates(ref_dates: Iterable) -> list[dt.date]:
    out = sorted({BillingPeriod.of(r).ref_date for r in ref_dates})
    for d in out:
        if d.day != 1:
            raise ValueError("multi-period billing needs first-of-month reference dates")
    return out


def with_periods(clients: DataFrame, ref_dates: Sequence[dt.date]) -> DataFrame:
    """Every client once per reference date (a bounded, per-row generator: no join)."""
    return clients.withColumn("ref_date", F.explode(F.array(*[F.lit(d) for d in ref_dates])))


def csv_minutes_by_period(usage_exports: DataFrame, ref_dates: Sequence[dt.date]) -> DataFrame:
    """(organization_id, ref_date, csv_minutes) from the usage file of each period's month."""
    files = [BillingPeriod(d).usage_file for d in ref_dates]
    lines = usage_lines(usage_exports.where(F.col("source_file").isin(files)), columns=("organization_id", "total_run_minutes"))
    keyed = lines.withColumn("ref_date", F.to_date(F.concat(usage_month_of_file("source_file"), F.lit("-01"))))
    return (keyed.groupBy("organization_id", "ref_date")
            .agg(F.coalesce(F.sum("total_run_minutes"), F.lit(0)).cast("bigint").alias("csv_minutes")))


def assistant_minutes_by_period(assistant_runs: DataFrame, ref_dates: Sequence[dt.date],
                                assistant_period: str = "prior", landed_by: dt.datetime | None = None,
                                split_at: dt.datetime | None = None) -> DataFrame:
    """(workspace_id, ref_date, assistant_minutes) for the assistant window of each period.

    With `landed_by`, only runs that had landed by then count (the bill as it
    stood at that moment). With `split_at`, the same single aggregation also
    returns `assistant_minutes_at`, the minutes of runs landed by that time.
    """
    shift = {"prior": 1, "current": 0}[assistant_period]
    starts = [add_months(d, -shift) for d in ref_dates]
    lo, hi = utc_midnight(min(starts)), utc_midnight(add_months(max(starts), 1))
    runs = assistant_runs.where((F.col("started_at") >= F.lit(lo)) & (F.col("started_at") < F.lit(hi)))
    if landed_by is not None:
        runs = runs.where(F.col("landed_at") <= F.lit(landed_by))
    cols = ["id", "workspace_id", "started_at", "duration"] + (["landed_at"] if split_at is not None else [])
    runs = distinct_rows(runs.select(*cols), "id")
    keyed = (runs.withColumn("ref_date", F.add_months(F.trunc(F.to_date("started_at"), "month"), shift))
             .where(F.col("ref_date").isin(list(ref_dates))))
    sums = [F.coalesce(F.sum(minutes_of("duration")), F.lit(0)).cast("bigint").alias("assistant_minutes")]
    if split_at is not None:
        early = F.when(F.col("landed_at") <= F.lit(split_at), minutes_of("duration"))
        sums.append(F.coalesce(F.sum(early), F.lit(0)).cast("bigint").alias("assistant_minutes_at"))
    return keyed.groupBy("workspace_id", "ref_date").agg(*sums)


def billable_by_period(clients: DataFrame, usage_exports: DataFrame, assistant_runs: DataFrame,
                       ref_dates: Sequence[dt.date], assistant_period: str = "prior",
                       landed_by: dt.datetime | None = None, split_at: dt.datetime | None = None) -> DataFrame:
    """Per (client, ref_date): csv_minutes, assistant_minutes and billable_minutes (0 when no data).

    With `split_at`, also assistant_minutes_at: minutes of runs landed by then.
    """
    csv = csv_minutes_by_period(usage_exports, ref_dates)
    asst = assistant_minutes_by_period(assistant_runs, ref_dates, assistant_period, landed_by, split_at)
    cp = with_periods(clients.select("client_number", "organization_id", "workspace_id"), ref_dates)
    extra = [F.coalesce("assistant_minutes_at", F.lit(0)).cast("bigint").alias("assistant_minutes_at")] \
        if split_at is not None else []
    out = (cp.join(csv, ["organization_id", "ref_date"], "left")
           .join(asst, ["workspace_id", "ref_date"], "left")
           .select("client_number", "ref_date",
                   F.coalesce("csv_minutes", F.lit(0)).cast("bigint").alias("csv_minutes"),
                   F.coalesce("assistant_minutes", F.lit(0)).cast("bigint").alias("assistant_minutes"), *extra))
    return out.withColumn("billable_minutes", F.col("csv_minutes") + F.col("assistant_minutes"))


def invoice_day(run_month: Column, bill_day: Column) -> Column:
    """The bill day inside the run month, or null when that day does not exist."""
    last = F.dayofmonth(F.last_day(run_month))
    ok = bill_day.isNotNull() & (bill_day >= 1) & (bill_day <= last)
    return F.when(ok, F.date_add(run_month, (bill_day - 1).cast("int")))


def due_day(txn_date: Column, client_number: Column, net30: Sequence[str]) -> Column:
    """Due on the invoice day, or one calendar month later (clamped) for net-30 clients."""
    if not net30:
        return txn_date
    return F.when(client_number.isin(list(net30)), F.add_months(txn_date, 1)).otherwise(txn_date)


def service_end(txn_date: Column) -> Column:
    return F.date_sub(F.add_months(txn_date, 1), 1)


def base_description(service_type: Column, client_type: Column, start: Column, end: Column) -> Column:
    s, e = F.date_format(start, LONG_DATE), F.date_format(end, LONG_DATE)
    services = F.format_string(SERVICES_TEXT.format(start="%s", end="%s"), s, e)
    maintenance = F.format_string(MAINTENANCE_TEXT.format(start="%s", end="%s"), s, e)
    managed = service_type == F.lit(MANAGED_SERVICE)
    return (F.when(managed & (client_type == F.lit(CLIENT)), services)
            .when(managed & (client_type == F.lit(CLIENT_MAINTENANCE)), maintenance)
            .otherwise(F.lit("")))


def billing_outcomes(clients: DataFrame, usage_exports: DataFrame, assistant_runs: DataFrame,
                     crm_tasks: DataFrame, ledger_customers: DataFrame, ref_dates: Iterable,
                     net30: Sequence[str] = (), assistant_period: str = "prior",
                     base_item: str = "base", overage_item: str = "overage",
                     with_minutes: bool = True, landed_by: dt.datetime | None = None,
                     minutes: DataFrame | None = None) -> DataFrame:
    """One wide row per (in-scope client, reference date) with everything a billing run produces.

    `clients` must already be the in-scope registry rows. With
    with_minutes=False the usage tables are not read (for reject checks);
    `minutes` supplies per (client, ref_date) minutes computed elsewhere. Columns include the
    minutes, terms, customer match, reject reason, amounts, dates and the
    invoice `lines` array (1 or 2 structs) of billed clients.
    """
    dates = _dates(ref_dates)
    if minutes is not None:
        minutes = minutes.select("client_number", "ref_date", "csv_minutes", "assistant_minutes", "billable_minutes")
    elif with_minutes:
        minutes = billable_by_period(clients, usage_exports, assistant_runs, dates, assistant_period, landed_by)
    else:
        zero = F.lit(0).cast("bigint")
        minutes = with_periods(clients.select("client_number"), dates).select(
            "client_number", "ref_date", zero.alias("csv_minutes"), zero.alias("assistant_minutes"),
            zero.alias("billable_minutes"))
    terms = client_contract_join(clients, crm_tasks)
    customers = customer_prefix_join(clients, ledger_customers).select(
        "client_number", "match_count", "customer_id", "customer_name", "email",
        F.col("reason").alias("customer_reason"))
    keys = clients.select("client_number", "has_api_key")
    wide = (minutes.join(keys, "client_number").join(terms, "client_number").join(customers, "client_number"))

    run_month = F.add_months(F.col("ref_date"), 1)
    txn = invoice_day(run_month, F.col("bill_day_value"))
    reason = (F.when(~F.coalesce(F.col("has_api_key"), F.lit(False)), F.lit("no_api_key"))
              .when(~F.col("matched"), F.lit("no_contract"))
              .when(~F.col("decode_ok"), F.lit("bad_dropdown"))
              .when(txn.isNull(), F.lit("bad_bill_day"))
              .when(F.col("customer_reason").isNotNull(), F.lit("no_customer"))
              .when(F.col("total_all").isNull(), F.lit("bad_amount")))
    wide = (wide.withColumn("overage_all", F.greatest(F.col("billable_minutes") - F.col("included_minutes"), F.lit(0)))
            .withColumn("overage_amount_all",
                        (F.col("overage_all").cast("decimal(20,0)") * F.col("consumption_rate")).try_cast(MONEY))
            .withColumn("base_amount_all", F.col("monthly_rate").try_cast(MONEY))
            .withColumn("total_all", (F.col("base_amount_all") + F.col("overage_amount_all")).try_cast(MONEY))
            .withColumn("reject_reason", reason)
            .withColumn("status", F.when(F.col("reject_reason").isNull(), F.lit("billed")).otherwise(F.lit("rejected")))
            .withColumn("period", F.date_format("ref_date", "yyyy-MM"))
            .withColumn("txn_date_all", txn)
            .withColumn("due_date_all", due_day(txn, F.col("client_number"), net30))
            .withColumn("service_end_all", service_end(txn)))

    billed = F.col("status") == F.lit("billed")
    keep = lambda c: F.when(billed, F.col(c))
    line1 = F.struct(
        F.lit(1).alias("line_no"), F.lit(base_item).alias("item_id"), F.lit(BASE_ITEM_NAME).alias("item_name"),
        base_description(F.col("service_type"), F.col("client_type"), F.col("txn_date_all"),
                         F.col("service_end_all")).alias("description"),
        F.lit(None).cast("bigint").alias("qty"), F.lit(None).cast(RATE_TYPE).alias("unit_price"),
        F.col("base_amount_all").alias("amount"))
    line2 = F.struct(
        F.lit(2).alias("line_no"), F.lit(overage_item).alias("item_id"), F.lit(OVERAGE_ITEM_NAME).alias("item_name"),
        F.format_string(OVERAGE_TEXT.format(month="%s"), F.date_format(F.col("ref_date"), "MMMM yyyy"))
        .alias("description"),
        F.col("overage_all").cast("bigint").alias("qty"), F.col("consumption_rate").cast(RATE_TYPE).alias("unit_price"),
        F.col("overage_amount_all").alias("amount"))
    lines = F.when(billed, F.array_compact(F.array(line1, F.when(F.col("overage_all") > 0, line2))))

    return wide.select(
        "client_number", "ref_date", "period", "status", "reject_reason",
        "csv_minutes", "assistant_minutes", "billable_minutes",
        keep("included_minutes").alias("included_minutes"),
        keep("overage_all").cast("bigint").alias("overage_minutes"),
        keep("base_amount_all").alias("base_amount"),
        keep("overage_amount_all").alias("overage_amount"),
        keep("total_all").alias("invoice_total"),
        keep("txn_date_all").alias("txn_date"),
        keep("due_date_all").alias("due_date"),
        keep("service_end_all").alias("service_end"),
        F.col("included_minutes").alias("contract_included_minutes"),
        "matched", "task_id", "monthly_rate", "consumption_rate", "bill_day", "lifetime_minutes",
        "prior_field_id", "lifetime_field_id", "billing_cc", "service_type", "client_type",
        "customer_id", "customer_name", "email", "match_count",
        lines.alias("lines"),
    )


MONTHLY_BILLING_COLUMNS = ["client_number", "status", "reject_reason", "billable_minutes", "included_minutes",
                           "overage_minutes", "base_amount", "overage_amount", "invoice_total", "txn_date",
                           "due_date"]


def invoice_lines(outcomes: DataFrame) -> DataFrame:
    """Invoice lines of billed clients, one row per line."""
    return (outcomes.where(F.col("status") == "billed")
            .select("client_number", F.inline("lines"))
            .select("client_number", F.col("line_no").cast("int").alias("line_no"), "item_id", "item_name",
                    "description", "qty", "unit_price", "amount"))


def invoice_documents(outcomes: DataFrame) -> DataFrame:
    """One nested invoice document per billed client, also rendered as JSON (null fields omitted)."""
    billed = outcomes.where(F.col("status") == "billed")
    cc = F.when(F.col("billing_cc") != F.lit(""), F.col("billing_cc"))
    detail = lambda l: F.struct(
        F.struct(l["item_id"].alias("value"), l["item_name"].alias("name")).alias("ItemRef"),
        l["unit_price"].alias("UnitPrice"), l["qty"].alias("Qty"))
    doc_lines = F.transform("lines", lambda l: F.struct(
        F.lit("SalesItemLineDetail").alias("DetailType"), l["amount"].alias("Amount"),
        l["description"].alias("Description"), detail(l).alias("SalesItemLineDetail")))
    document = F.struct(
        F.date_format("txn_date", "yyyy-MM-dd").alias("TxnDate"),
        F.date_format("due_date", "yyyy-MM-dd").alias("DueDate"),
        F.struct(F.col("customer_id").alias("value")).alias("CustomerRef"),
        F.struct(F.col("email").alias("Address")).alias("BillEmail"),
        F.when(cc.isNotNull(), F.struct(cc.alias("Address"))).alias("BillEmailCc"),
        F.struct(F.lit(SALES_TERM).alias("value")).alias("SalesTermRef"),
        F.lit(True).alias("AllowIPNPayment"), F.lit(False).alias("AllowOnlineCreditCardPayment"),
        F.lit(True).alias("AllowOnlineACHPayment"),
        F.col("invoice_total").alias("TotalAmt"),
        doc_lines.alias("Line"))
    return billed.select(
        "client_number", "txn_date", "due_date", F.col("customer_id").alias("customer_ref"),
        F.col("email").alias("bill_email"), cc.alias("bill_email_cc"),
        F.lit(True).alias("allow_ipn"), F.lit(False).alias("allow_card"), F.lit(True).alias("allow_ach"),
        F.lit(SALES_TERM).alias("sales_term"), F.size("lines").cast("int").alias("line_count"),
        F.col("invoice_total").alias("total"), F.to_json(document).alias("document"))


ITEM_LINES = "Line array<struct<Amount: decimal(18,2), SalesItemLineDetail: struct<ItemRef: struct<value: string>>>>"


def written_lines(documents: DataFrame) -> DataFrame:
    """The lines of queued invoice documents as the ledger will read them, with the run that wrote each."""
    lines = F.from_json("document", ITEM_LINES)["Line"]
    return documents.select("client_number", "run", F.posexplode(lines).alias("at", "l")).select(
        "client_number", (F.col("at") + 1).alias("line_no"), "run", F.col("l.SalesItemLineDetail.ItemRef.value").alias("item_id"),
        F.col("l.Amount").alias("amount"))


def overage_charges(outcomes: DataFrame) -> DataFrame:
    """Overage minutes and cost of every client matched to a CRM task, billed or not."""
    matched = outcomes.where(F.col("matched"))
    overage = F.greatest(F.col("billable_minutes") - F.col("contract_included_minutes"), F.lit(0))
    return matched.select(
        "client_number", F.col("billable_minutes").alias("total_minutes"),
        F.col("contract_included_minutes").alias("included_minutes"), overage.cast("bigint").alias("overage_minutes"),
        "consumption_rate",
        (overage.cast("decimal(20,0)") * F.col("consumption_rate")).try_cast(MONEY).alias("overage_cost"))


def billing_rejects(outcomes: DataFrame) -> DataFrame:
    return outcomes.where(F.col("status") == "rejected").select("client_number", F.col("reject_reason").alias("reason"))


def crm_usage_writeback(outcomes: DataFrame) -> DataFrame:
    """CRM counter updates for every client matched to a task, rejected or not."""
    matched = outcomes.where(F.col("matched"))
    return matched.select(
        "client_number", "task_id", "prior_field_id",
        F.col("billable_minutes").cast("string").alias("prior_value"),
        "lifetime_field_id",
        (F.coalesce("lifetime_minutes", F.lit(0)) + F.col("billable_minutes")).cast("string").alias("lifetime_value"))


def invoice_dates(terms: DataFrame, run_month: dt.date, net30: Sequence[str] = ()) -> DataFrame:
    """Invoice date, due date and service end of every client matched to a CRM task."""
    matched = terms.where(F.col("matched"))
    txn = invoice_day(F.lit(run_month), F.col("bill_day_value"))
    return matched.select(
        "client_number", F.col("bill_day").cast("int").alias("bill_day"),
        txn.alias("txn_date"), due_day(txn, F.col("client_number"), net30).alias("due_date"),
        service_end(txn).alias("service_end"),
        F.when(txn.isNull(), F.lit("bad_bill_day")).alias("reason"))


def billing_actions(outcomes: DataFrame) -> DataFrame:
    """Outbound actions of a billing run: invoice creation and the two CRM counter updates.

    Rejected clients with a CRM task still get their counters updated.
    """
    action = lambda name, value: F.struct(F.lit(name).alias("action"), value.cast("string").alias("value"))
    minutes = F.col("billable_minutes")
    actions = F.array_compact(F.array(
        F.when(F.col("status") == "billed", action("create_invoice", F.col("invoice_total"))),
        F.when(F.col("matched"), action("set_prior_month", minutes)),
        F.when(F.col("matched"), action("set_lifetime", F.coalesce("lifetime_minutes", F.lit(0)) + minutes))))
    return outcomes.select("client_number", "period", F.inline(actions)).select("action", "client_number", "period", "value")


def period_minutes(outcomes: DataFrame) -> DataFrame:
    """(client_number, period, period_minutes, opening) of clients with a CRM task."""
    return outcomes.where(F.col("matched")).select(
        "client_number", "period", F.col("billable_minutes").alias("period_minutes"),
        F.coalesce("lifetime_minutes", F.lit(0)).cast("bigint").alias("opening"))


def lifetime_usage(counters: DataFrame) -> DataFrame:
    """Running lifetime minutes per client: the counter before its first period plus every period up to this one."""
    from pyspark.sql import Window
    w = (Window.partitionBy("client_number").orderBy("period")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return counters.select(
        "client_number", "period", "period_minutes", F.first("opening").over(w).alias("opening"),
        (F.first("opening").over(w) + F.sum("period_minutes").over(w)).cast("bigint").alias("lifetime"),
        F.col("period_minutes").alias("prior_month"))


def late_billing_adjustments(at_close: DataFrame, now: DataFrame) -> DataFrame:
    """Billed clients whose invoice changes once runs that landed after the close are counted."""
    before = at_close.select("client_number", F.col("billable_minutes").alias("minutes_at_close"),
                             F.col("invoice_total").alias("total_at_close"))
    after = now.where(F.col("status") == "billed").select(
        "client_number", F.col("billable_minutes").alias("minutes_now"), F.col("invoice_total").alias("total_now"))
    return (after.join(before, "client_number").where(F.col("minutes_now") != F.col("minutes_at_close"))
            .select("client_number", "minutes_at_close", "minutes_now",
                    (F.col("minutes_now") - F.col("minutes_at_close")).alias("late_minutes"),
                    "total_at_close", "total_now",
                    (F.col("total_now") - F.coalesce("total_at_close", F.lit(0))).cast(MONEY).alias("adjustment")))


def usage_forecast(minutes: DataFrame, terms: DataFrame, ref_dates: Sequence[dt.date]) -> DataFrame:
    """Next month's billable minutes per client from a least-squares line over the given months.

    `minutes` holds (client_number, ref_date, billable_minutes) for every
    client and month (0 when idle). The month index 0..n-1 is the x axis; the
    forecast is the line's value at n, never below 0, rounded half-up. The
    expected overage uses the client's contract terms.
    """
    index = F.create_map(*[x for i, d in enumerate(sorted(ref_dates)) for x in (F.lit(d), F.lit(float(i)))])
    n = float(len(ref_dates))
    points = minutes.select("client_number", index[F.col("ref_date")].alias("x"),
                            F.col("billable_minutes").cast("double").alias("y"))
    fit = points.groupBy("client_number").agg(
        F.regr_slope("y", "x").alias("slope"), F.regr_intercept("y", "x").alias("intercept"),
        F.avg("y").alias("mean"))
    line = F.coalesce(F.col("intercept") + F.col("slope") * F.lit(n), F.col("mean"))
    forecast = F.round(F.greatest(line, F.lit(0.0)), 0).cast("bigint")
    t = terms.select("client_number", "included_minutes", "consumption_rate")
    overage = F.greatest(F.col("forecast_minutes") - F.col("included_minutes"), F.lit(0))
    return (fit.select("client_number", F.round("slope", 4).alias("trend_per_month"), forecast.alias("forecast_minutes"))
            .join(t, "client_number")
            .select("client_number", "trend_per_month", "forecast_minutes", "included_minutes",
                    overage.cast("bigint").alias("expected_overage_minutes"),
                    (overage.cast("decimal(20,0)") * F.col("consumption_rate")).cast(MONEY).alias("expected_overage_cost")))
