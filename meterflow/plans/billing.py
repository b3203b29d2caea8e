"""The monthly billing run and the jobs that expose its parts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.functions.columns import SCOPE_LOWER, SCOPE_UPPER
from meterflow.functions.periods import BillingPeriod, add_months, as_date, in_window
from meterflow.operators import invoicing as inv
from meterflow.operators.contracts import client_contract_join
from meterflow.operators.metering import assistant_run_export, unattended_usage_export
from meterflow.operators import reports as rep
from meterflow.operators.report_files import report_name
from meterflow.operators.reports import run_detail
from meterflow.operators.scope import client_scope
from meterflow.plans.reports import write_report_files
from meterflow.session import join_path, work_dir
from meterflow.sinks.exports import export_file_name, write_client_export
from meterflow.sinks.outbox import Outbox
from meterflow.sinks.snapshots import SnapshotTable
from meterflow.sinks.tables import run_concurrently, write_period_table
from meterflow.sources.landed import LandedTables
from meterflow.sources.usage_csv import usage_csv_scan as scan_usage

BACKFILL_DATES = ("2024-12-01", "2025-01-01", "2025-02-01")


def _outcomes(spark: SparkSession, root: str, ref_dates, net30=(), assistant_period="prior",
             with_minutes=True, landed_by=None, **items) -> DataFrame:
    t = LandedTables(spark, root)
    clients = client_scope(t.tenant_registry)
    return inv.billing_outcomes(clients, t.usage_exports, t.assistant_runs, t.crm_tasks, t.ledger_customers,
                                ref_dates, net30=net30, assistant_period=assistant_period,
                                with_minutes=with_minutes, landed_by=landed_by, **items)


def _ref_of_run_month(run_month) -> dt.date:
    return add_months(as_date(run_month).replace(day=1), -1)


def billing_run(spark: SparkSession, root: str, ref_date="2025-01-01", net30=(), out_dir: str | None = None,
                lower: int = SCOPE_LOWER, upper: int = SCOPE_UPPER, base_item: str = "base", overage_item: str = "overage",
                create_invoices: bool = False, update_crm: bool = False, write_files: bool = False, run: int = 1) -> DataFrame:
    """Bill a month for the clients from `lower` up to `upper`, writing only what is switched on.

    Without a switch this is a dry run: it returns the outcomes and writes
    nothing. `base_item` and `overage_item` are the ledger's ids of the two
    invoice items. Invoices and CRM counter updates are recorded once per
    client and month, whatever runs came before; `run` is kept with each
    invoice. A run for some clients leaves the others' files and tables alone.
    """
    period = BillingPeriod.of(ref_date)
    label = period.minutes_label
    t = LandedTables(spark, root)
    scan_usage(t.usage_exports, period)
    clients = client_scope(t.tenant_registry, lower, upper)
    wide = inv.billing_outcomes(clients, t.usage_exports, t.assistant_runs, t.crm_tasks, t.ledger_customers,
                                [period.ref_date], net30=net30, base_item=base_item, overage_item=overage_item)
    if not (create_invoices or update_crm or write_files):
        return wide.select(*inv.MONTHLY_BILLING_COLUMNS)

    out = out_dir or work_dir(spark, "billing_run")
    everyone = (lower, upper) == (SCOPE_LOWER, SCOPE_UPPER)
    tables = out if everyone else join_path(out, f"clients-{lower}-{upper}")
    # The outcomes and the report detail are independent: write both at once, then
    # build every other effect on the written rows, again as concurrent Spark jobs.
    first = [lambda: write_period_table(wide, join_path(tables, "outcomes"), label)]
    if write_files:
        detail_rows = run_detail(clients, t.process_runs, t.step_runs, t.assistant_runs, period)
        first.append(lambda: write_period_table(detail_rows, join_path(tables, "reports", "run_detail"), label))
    outcomes, *details = run_concurrently(*first)
    rejects = outcomes.where(F.col("status") == "rejected").select("client_number", "reject_reason")
    steps = [lambda: write_period_table(rejects, join_path(tables, "rejects"), label)]
    if create_invoices:
        documents = inv.invoice_documents(outcomes).withColumns({"period": F.lit(label), "run": F.lit(run)})
        steps.append(lambda: _invoices(spark, out).append(documents))
    wanted = ["create_invoice"] * create_invoices + ["set_prior_month", "set_lifetime"] * update_crm
    if wanted:
        steps.append(lambda: _record_actions(spark, outcomes, wanted, out))
    if write_files:
        detail = details[0]
        terms = client_contract_join(clients, t.crm_tasks)
        sheets = {"usage_pivot": rep.usage_pivot(detail, period), "daily_compare": rep.daily_compare(detail, period),
                  "overage_statement": rep.overage_statement(rep.latest_month_total(detail), terms)}
        steps += [(lambda n=name, df=sheet: write_period_table(df, join_path(tables, "reports", n), label)) for name, sheet in sheets.items()]
        steps.append(lambda: write_report_files(detail, terms, period, join_path(out, "reports"), join_path(tables, "reports"), everyone))
        steps += [(lambda k=kind: _write_exports(spark, t, clients, out, period, k, everyone)) for kind in ("assistant_processes", "unattended_processes")]
        if create_invoices:
            steps.append(lambda: _attach_reports(spark, outcomes, detail, period, out))
    run_concurrently(*steps)
    return outcomes.select(*inv.MONTHLY_BILLING_COLUMNS)


def monthly_billing(spark: SparkSession, root: str, ref_date="2025-01-01", net30=(),
                    out_dir: str | None = None) -> DataFrame:
    """The monthly billing run: one outcome per in-scope client, with every effect recorded once.

    Reads the month's usage export (by its zero-based file name; a missing
    file stops the run), bills all clients at once and writes, under
    `out_dir`: the outcomes and the rejects with their reasons, the invoice
    documents and the CRM counter updates to the outbox (once per client and
    month), report files and their attachments, the four report tables and the per-client
    exports. Rejected clients never stop the others, and a rerun of the same
    month adds nothing new. Returns the outcomes as written.
    """
    return billing_run(spark, root, ref_date, net30, out_dir, create_invoices=True, update_crm=True, write_files=True)


def staged_billing_run(spark: SparkSession, root: str, ref_date="2025-01-01", pilot: int = 10042, base_item: str = "501",
                       overage_item: str = "502", out_dir: str | None = None) -> DataFrame:
    """Bill a month in stages: a dry run, one pilot client with all effects, then everyone's invoices.

    Returns the lines of every invoice written, with the number of the run that
    wrote it. The pilot's invoice isn't written again by the last run.
    """
    out = out_dir or work_dir(spark, "staged_billing")
    items = {"base_item": base_item, "overage_item": overage_item, "out_dir": out}
    billing_run(spark, root, ref_date, run=1, **items).write.format("noop").mode("overwrite").save()
    billing_run(spark, root, ref_date, lower=pilot, upper=pilot + 1, create_invoices=True, update_crm=True, write_files=True, run=2, **items)
    billing_run(spark, root, ref_date, create_invoices=True, run=3, **items)
    written = _invoices(spark, out).read("client_number string, run int, document string, period string").where(F.col("period") == BillingPeriod.of(ref_date).minutes_label)
    return inv.written_lines(written)


def billing_backfill(spark: SparkSession, root: str, ref_dates=BACKFILL_DATES) -> DataFrame:
    """The monthly billing outcome of several past months computed in one job."""
    return _outcomes(spark, root, ref_dates).select(
        "client_number", "period", "status", "reject_reason", "billable_minutes", "overage_minutes",
        "invoice_total")


def billing_rejects(spark: SparkSession, root: str, run_month="2025-02-01", out_dir: str | None = None) -> DataFrame:
    """In-scope clients the run cannot invoice, with the first failing reason, written to their own table."""
    ref = _ref_of_run_month(run_month)
    rejects = inv.billing_rejects(_outcomes(spark, root, [ref], with_minutes=False))
    out = out_dir or work_dir(spark, "billing_rejects")
    label = BillingPeriod(ref).minutes_label
    return write_period_table(rejects, join_path(out, "rejects"), label).select("client_number", "reason")


def invoice_dates(spark: SparkSession, root: str, run_month="2025-02-01", net30=("10042",)) -> DataFrame:
    """Invoice date, due date and service end per contracted client."""
    t = LandedTables(spark, root)
    terms = client_contract_join(client_scope(t.tenant_registry), t.crm_tasks)
    return inv.invoice_dates(terms, as_date(run_month).replace(day=1), net30)


def invoice_lines(spark: SparkSession, root: str, ref_date="2025-01-01", base_item="base",
                  overage_item="overage") -> DataFrame:
    """Invoice lines of every billed client."""
    return inv.invoice_lines(_outcomes(spark, root, [ref_date], base_item=base_item, overage_item=overage_item))


def invoice_documents(spark: SparkSession, root: str, ref_date="2025-01-01") -> DataFrame:
    """One nested invoice document per billed client."""
    return inv.invoice_documents(_outcomes(spark, root, [ref_date]))


def overage_charges(spark: SparkSession, root: str, ref_date="2025-01-01") -> DataFrame:
    """Overage minutes and cost per contracted client."""
    return inv.overage_charges(_outcomes(spark, root, [ref_date]))


def crm_usage_writeback(spark: SparkSession, root: str, ref_date="2025-01-01", out_dir: str | None = None) -> DataFrame:
    """CRM prior-month and lifetime counter updates per contracted client, recorded once per client and period.

    Updates are appended to a table keyed by (client, period); a rerun of the
    period finds its keys already there and adds nothing, so lifetime
    minutes are never counted twice.
    """
    period = BillingPeriod.of(ref_date)
    updates = inv.crm_usage_writeback(_outcomes(spark, root, [period.ref_date])).withColumn(
        "period", F.lit(period.minutes_label))
    box = Outbox(spark, join_path(out_dir or work_dir(spark, "crm_updates"), "updates"),
                 ["client_number", "period"], ["period"])
    box.append(updates)
    written = box.read(box.keyed(updates).schema)
    return (written.where(F.col("period") == period.minutes_label)
            .select("client_number", "task_id", "prior_field_id", "prior_value", "lifetime_field_id", "lifetime_value"))


def lifetime_usage(spark: SparkSession, root: str, ref_dates=BACKFILL_DATES, store: str | None = None) -> DataFrame:
    """Running lifetime usage per contracted client, one row per billed period.

    Period minutes are kept in a counter table keyed by (client, period):
    a period that is already there stays as it is, so neither a rerun nor a
    CRM counter that has taken up the month adds it twice. Lifetime is the CRM
    counter before the client's first period plus the running sum.
    """
    table = SnapshotTable(spark, join_path(store or work_dir(spark, "counters"), "period_minutes"))
    fresh = inv.period_minutes(_outcomes(spark, root, ref_dates))
    current = table.read(fresh.schema)
    if current is not None:
        fresh = current.unionByName(fresh.join(current, ["client_number", "period"], "left_anti"))
    return inv.lifetime_usage(table.publish(fresh))


def _invoices(spark: SparkSession, out: str) -> Outbox:
    return Outbox(spark, join_path(out, "invoices"), ["client_number", "period"], ["period"])


def _record_actions(spark: SparkSession, outcome: DataFrame, wanted: list[str], out: str) -> Outbox:
    """Append the period's invoice and CRM actions of the wanted kinds."""
    box = Outbox(spark, join_path(out, "actions"), ["action", "client_number", "period"], ["period"])
    box.append(inv.billing_actions(outcome).where(F.col("action").isin(wanted)))
    return box


def _attach_reports(spark: SparkSession, outcome: DataFrame, detail: DataFrame, period: BillingPeriod, out: str) -> None:
    """Append a report attachment for every invoiced client that has a report."""
    attach = (outcome.where(F.col("status") == "billed").join(detail.select("client_number").distinct(), "client_number", "left_semi")
              .select(F.lit("attach_report").alias("action"), "client_number", "period",
                      report_name(F.col("client_number"), period).alias("value")))
    Outbox(spark, join_path(out, "attachments"), ["action", "client_number", "period"], ["period"]).append(attach)


def outbox_sink(spark: SparkSession, root: str, ref_date="2025-01-01", out_dir: str | None = None) -> DataFrame:
    """Record the period's invoice and CRM actions once per (action, client, period); return the period's outbox.

    Report attachments are queued separately, and only for clients that get
    an invoice and have report rows. The bill is worked out and written once.
    """
    period = BillingPeriod.of(ref_date)
    out = out_dir or work_dir(spark, "billing_outbox")
    t = LandedTables(spark, root)
    outcome = write_period_table(_outcomes(spark, root, [period.ref_date]), join_path(out, "outcomes"), period.minutes_label)
    started = lambda runs, which: runs.where(in_window("started_at", period.window(which)))
    # A client has a report if any of its runs is on it; the minutes don't matter here.
    reported = started(t.process_runs, "both").select("workspace_id").unionByName(
        started(t.assistant_runs, "prior").where(F.col("duration").isNotNull()).select("workspace_id"))
    detail = client_scope(t.tenant_registry).join(reported, "workspace_id", "left_semi")
    box, _ = run_concurrently(
        lambda: _record_actions(spark, outcome, ["create_invoice", "set_prior_month", "set_lifetime"], out),
        lambda: _attach_reports(spark, outcome, detail, period, out))
    written = box.read(box.keyed(inv.billing_actions(outcome)).schema)
    return (written.where(F.col("period") == period.minutes_label)
            .select("action", "client_number", "period", "value", "idempotency_key"))


def _write_exports(spark: SparkSession, t: LandedTables, clients: DataFrame, out: str,
                   period: BillingPeriod, kind: str | None = None, everyone: bool = True) -> DataFrame:
    """Write the export kinds (or just `kind`) per client for the month; return the manifest of what was written."""
    month = period.minutes_label
    kinds = {
        "assistant_processes": lambda: assistant_run_export(clients, t.workspace_info, t.assistant_runs, period),
        "unattended_processes": lambda: unattended_usage_export(clients, t.usage_exports, period),
    }
    kinds = {k: build() for k, build in kinds.items() if kind in (None, k)}
    manifests = []
    for kind, rows in kinds.items():
        path = write_client_export(rows, join_path(out, "exports"), kind, month, whole_month=everyone)
        schema = rows.withColumn("month", F.lit(month)).schema
        written = (spark.read.schema(schema).parquet(path).where(F.col("month") == month)
                   .groupBy("client_number").agg(F.count("*").alias("n")))
        manifests.append(clients.select("client_number").join(written, "client_number", "left").select(
            "client_number", F.lit(kind).alias("kind"),
            export_file_name(F.col("client_number"), kind, month).alias("file_name"),
            F.coalesce("n", F.lit(0)).cast("bigint").alias("rows")))
    manifest = manifests[0]
    for more in manifests[1:]:
        manifest = manifest.unionByName(more)
    return manifest


def client_export_sink(spark: SparkSession, root: str, ref_date="2025-01-01", out_dir: str | None = None) -> DataFrame:
    """Write each in-scope client's assistant-run and usage-line exports for the month; return the manifest."""
    t = LandedTables(spark, root)
    out = out_dir or work_dir(spark, "client_exports")
    return _write_exports(spark, t, client_scope(t.tenant_registry), out, BillingPeriod.of(ref_date))


def late_billing_adjustments(spark: SparkSession, root: str, ref_date="2025-01-01", grace_days: int = 2) -> DataFrame:
    """Invoice changes from assistant runs that landed after the metered month closed (month end + grace).

    The bill at close counts only runs landed by the close; the current bill
    counts every run. One row per billed client whose minutes differ.
    """
    period = BillingPeriod.of(ref_date)
    close = dt.datetime.combine(period.prior_end, dt.time(), dt.timezone.utc) + dt.timedelta(days=grace_days)
    t = LandedTables(spark, root)
    clients = client_scope(t.tenant_registry)
    # One pass over the runs gives both the current minutes and those landed by the close.
    both = inv.billable_by_period(clients, t.usage_exports, t.assistant_runs, [period.ref_date], split_at=close)
    at_close_minutes = both.select(
        "client_number", "ref_date", "csv_minutes", F.col("assistant_minutes_at").alias("assistant_minutes"),
        (F.col("csv_minutes") + F.col("assistant_minutes_at")).alias("billable_minutes"))
    bill = lambda minutes: inv.billing_outcomes(clients, t.usage_exports, t.assistant_runs, t.crm_tasks,
                                                t.ledger_customers, [period.ref_date], minutes=minutes)
    return inv.late_billing_adjustments(bill(at_close_minutes), bill(both))


def usage_forecast(spark: SparkSession, root: str, ref_dates=BACKFILL_DATES) -> DataFrame:
    """Next month's billable minutes and expected overage per in-scope client, from the given months' trend."""
    t = LandedTables(spark, root)
    clients = client_scope(t.tenant_registry)
    dates = [BillingPeriod.of(d).ref_date for d in ref_dates]
    minutes = inv.billable_by_period(clients, t.usage_exports, t.assistant_runs, dates)
    return inv.usage_forecast(minutes, client_contract_join(clients, t.crm_tasks), dates)
