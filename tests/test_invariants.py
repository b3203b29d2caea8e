"""Cross-checks between jobs over the sample tables: the report sheets and invoices agree."""

from collections import defaultdict

from pyspark.sql import functions as F

from meterflow.plans import billing


def test_invoice_lines_sum_to_the_invoice_total(spark, sf001):
    totals = {r["client_number"]: r["invoice_total"]
              for r in billing.monthly_billing(spark, sf001).where(F.col("status") == "billed").collect()}
    lines = defaultdict(int)
    for r in billing.invoice_lines(spark, sf001).collect():
        lines[r["client_number"]] += r["amount"]
    docs = {r["client_number"]: (r["total"], r["line_count"]) for r in billing.invoice_documents(spark, sf001).collect()}
    assert len(totals) > 0 and dict(lines) == totals
    assert {c: t for c, (t, _) in docs.items()} == totals


def test_backfill_period_equals_single_month_run(spark, sf001):
    single = {r["client_number"]: (r["status"], r["billable_minutes"], r["invoice_total"])
              for r in billing.monthly_billing(spark, sf001).collect()}
    multi = {r["client_number"]: (r["status"], r["billable_minutes"], r["invoice_total"])
             for r in billing.billing_backfill(spark, sf001).where(F.col("period") == "2025-01").collect()}
    assert single == multi


def test_billing_run_records_each_effect_once(spark, sf001, scratch):
    import os
    out = os.path.join(scratch, "run")
    first = sorted(billing.monthly_billing(spark, sf001, out_dir=out).collect())
    counts = {sub: spark.read.parquet(os.path.join(out, sub)).count()
              for sub in ("invoices", "actions", "attachments", "outcomes", "rejects", "reports/usage_pivot")}
    again = sorted(billing.monthly_billing(spark, sf001, out_dir=out).collect())
    assert first == again
    assert counts == {sub: spark.read.parquet(os.path.join(out, sub)).count() for sub in counts}
    billed = sum(1 for r in first if r["status"] == "billed")
    rejected = sum(1 for r in first if r["status"] == "rejected")
    assert counts["invoices"] == billed and counts["rejects"] == rejected and counts["outcomes"] == len(first)
