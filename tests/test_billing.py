import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from meterflow.functions.periods import BillingPeriod, add_months
from meterflow.operators import invoicing as inv
from meterflow.operators.contracts import client_contract_join, contract_terms
from meterflow.operators.scope import client_scope
from tests.frames import (assistant_runs, contract_fields, crm_tasks, customers, field, registry, ts, usage)


def test_period_labels():
    p = BillingPeriod.of("2025-01-01")
    assert (p.prior_start, p.current_end) == (dt.date(2024, 12, 1), dt.date(2025, 2, 1))
    assert (p.file_label, p.report_label, p.minutes_label) == ("2025-0", "2025-1", "2025-01")
    assert BillingPeriod.of("2024-12-01").usage_file == "unattended_usage_2024-11.csv"
    assert add_months(dt.date(2024, 1, 31), 1) == dt.date(2024, 2, 29)


def test_consumption_rate_absent_differs_from_present_without_value(spark):
    tasks = crm_tasks(spark, [("t1", 1, contract_fields("10001", crate=None)),
                              ("t2", 2, contract_fields("10002", crate="0.50")[:-1] + [field("Consumption Rate", None)]),
                              ("t3", 3, contract_fields("10003", included="120.5"))])
    got = {r["account_number"]: (r["consumption_rate"], r["included_minutes"]) for r in contract_terms(tasks).collect()}
    assert got == {"10001": (Decimal("0.5000"), 100), "10002": (Decimal("0.0000"), 100),
                   "10003": (Decimal("0.5000"), 0)}


def _outcomes(spark, tasks_rows, reg_rows, csv_minutes, ref="2025-01-01", net30=()):
    reg = registry(spark, reg_rows)
    lines = usage(spark, [(BillingPeriod.of(ref).usage_file, i, "org" + c, mins)
                          for i, (c, mins) in enumerate(csv_minutes.items())])
    cust = customers(spark, [(str(i), f"{c} - Name", "x@x.example", i) for i, (c, *_r) in enumerate(reg_rows)])
    return inv.billing_outcomes(client_scope(reg), lines, assistant_runs(spark, []), crm_tasks(spark, tasks_rows),
                                cust, [ref], net30=net30)


def test_overage_lines_and_totals(spark):
    reg = [("10001", "org10001", "w1", True), ("10002", "org10002", "w2", True)]
    tasks = [("t1", 1, contract_fields("10001")), ("t2", 2, contract_fields("10002"))]
    out = _outcomes(spark, tasks, reg, {"10001": 100, "10002": 131})
    rows = {r["client_number"]: r for r in out.collect()}
    assert rows["10001"]["invoice_total"] == Decimal("1000.00") and rows["10001"]["overage_minutes"] == 0
    assert rows["10002"]["invoice_total"] == Decimal("1015.50") and rows["10002"]["overage_minutes"] == 31
    lines = inv.invoice_lines(out).collect()
    per_client = {}
    for l in lines:
        per_client.setdefault(l["client_number"], []).append(l)
    assert len(per_client["10001"]) == 1 and len(per_client["10002"]) == 2
    assert sum(l["amount"] for l in per_client["10002"]) == rows["10002"]["invoice_total"]
    overage = [l for l in per_client["10002"] if l["line_no"] == 2][0]
    assert overage["description"] == "Runtime Overage for January 2025" and overage["qty"] == 31
    base = [l for l in per_client["10002"] if l["line_no"] == 1][0]
    assert base["description"] == ("Managed Automation Services for the period from "
                                   "February 05, 2025 to March 04, 2025.")


def test_rejects_do_not_stop_other_clients(spark):
    reg = [("10001", "org10001", "w1", True), ("10002", "org10002", "w2", True), ("10003", "org10003", "w3", True),
           ("10004", "org10004", "w4", False), ("10005", "org10005", "w5", True)]
    tasks = [("t1", 1, contract_fields("10001", day="30")), ("t3", 3, contract_fields("10003")),
             ("t4", 4, contract_fields("10004")), ("t5", 5, contract_fields("10005", service="7"))]
    out = {r["client_number"]: (r["status"], r["reject_reason"]) for r in _outcomes(spark, tasks, reg, {}).collect()}
    assert out == {"10001": ("rejected", "bad_bill_day"), "10002": ("rejected", "no_contract"),
                   "10003": ("billed", None), "10004": ("rejected", "no_api_key"),
                   "10005": ("rejected", "bad_dropdown")}


def test_net30_due_date_and_service_end_clamp_at_month_end(spark):
    reg = registry(spark, [("10001", "o", "w", True)])
    terms = client_contract_join(client_scope(reg), crm_tasks(spark, [("t1", 1, contract_fields("10001", day="31"))]))
    row = inv.invoice_dates(terms, dt.date(2024, 1, 1), ["10001"]).collect()[0]
    assert (row["txn_date"], row["due_date"], row["service_end"]) == (
        dt.date(2024, 1, 31), dt.date(2024, 2, 29), dt.date(2024, 2, 28))


def test_invoice_document_omits_missing_cc(spark):
    reg = [("10001", "org10001", "w1", True)]
    out = _outcomes(spark, [("t1", 1, contract_fields("10001"))], reg, {"10001": 150})
    doc = inv.invoice_documents(out).collect()[0]
    assert doc["line_count"] == 2 and "BillEmailCc" not in doc["document"] and '"AllowIPNPayment":true' in doc["document"]
    import json
    parsed = json.loads(doc["document"])
    assert Decimal(str(parsed["TotalAmt"])) == doc["total"] == sum(Decimal(str(l["Amount"])) for l in parsed["Line"])
    assert parsed["CustomerRef"]["value"] == doc["customer_ref"] and len(parsed["Line"]) == doc["line_count"]


def test_plans_run_no_python(spark):
    reg = [("10001", "org10001", "w1", True)]
    out = _outcomes(spark, [("t1", 1, contract_fields("10001"))], reg, {"10001": 150})
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_late_landed_runs_change_the_invoice(spark):
    from meterflow.sources import schemas as S
    from tests.frames import frame
    reg = registry(spark, [("10001", "org1", "w1", True)])
    lines = usage(spark, [("unattended_usage_2025-0.csv", 1, "org1", 100)])
    # One December run landed on time, one landed a week after the month closed.
    runs = frame(spark, S.ASSISTANT_RUNS, [
        ("a", ts("2024-12-10T00:00:00"), 600.0, ("x", "Helper"), "w1", "completed", ts("2024-12-10T00:05:00")),
        ("b", ts("2024-12-30T00:00:00"), 1860.0, ("x", "Helper"), "w1", "completed", ts("2025-01-08T00:00:00"))])
    tasks = crm_tasks(spark, [("t1", 1, contract_fields("10001"))])
    cust = customers(spark, [("1", "10001 - A", "a@x.example", 1)])
    args = (client_scope(reg), lines, runs, tasks, cust, ["2025-01-01"])
    close = dt.datetime(2025, 1, 3, tzinfo=dt.timezone.utc)
    row = inv.late_billing_adjustments(inv.billing_outcomes(*args, landed_by=close),
                                       inv.billing_outcomes(*args)).collect()[0]
    assert (row["minutes_at_close"], row["minutes_now"], row["late_minutes"]) == (110, 141, 31)
    assert (row["total_at_close"], row["total_now"], row["adjustment"]) == (
        Decimal("1005.00"), Decimal("1020.50"), Decimal("15.50"))


def test_usage_forecast_extends_the_trend_and_never_goes_negative(spark):
    dates = [dt.date(2024, 12, 1), dt.date(2025, 1, 1), dt.date(2025, 2, 1)]
    series = {"up": [10, 20, 30], "flat": [5, 5, 5], "down": [30, 10, 0]}
    minutes = spark.createDataFrame([(c, d, m) for c, ys in series.items() for d, m in zip(dates, ys)],
                                    "client_number string, ref_date date, billable_minutes bigint")
    terms = spark.createDataFrame([(c, 12, Decimal("0.5000")) for c in series],
                                  "client_number string, included_minutes bigint, consumption_rate decimal(18,4)")
    got = {r["client_number"]: (r["forecast_minutes"], r["expected_overage_minutes"], r["expected_overage_cost"])
           for r in inv.usage_forecast(minutes, terms, dates).collect()}
    assert got == {"up": (40, 28, Decimal("14.00")), "flat": (5, 0, Decimal("0.00")), "down": (0, 0, Decimal("0.00"))}
