"""Billing in stages, merged stream sums and the changelog month by month."""

import os
from decimal import Decimal

from meterflow.operators import invoicing as inv
from meterflow.operators.scope import client_scope
from meterflow.plans import billing, digest
from meterflow.sinks.partial_sums import PartialSums
from meterflow.sinks.snapshots import SnapshotTable
from tests.frames import assistant_runs, contract_fields, crm_tasks, customers, registry, usage


def test_stages_write_only_what_is_switched_on(spark, sf001, scratch):
    out = os.path.join(scratch, "dry")
    dry = billing.billing_run(spark, sf001, out_dir=out)
    assert dry.count() > 1 and not os.path.exists(out)

    out = os.path.join(scratch, "staged")
    lines = billing.staged_billing_run(spark, sf001, out_dir=out).collect()
    assert {r.run for r in lines if r.client_number == "10042"} == {2} and {r.run for r in lines if r.client_number != "10042"} == {3}
    assert {(r.line_no, r.item_id) for r in lines} == {(1, "501"), (2, "502")}
    actions = spark.read.parquet(os.path.join(out, "actions")).collect()
    assert {r.client_number for r in actions if r.action != "create_invoice"} == {"10042"}
    assert sorted(r.client_number for r in actions if r.action == "create_invoice") == sorted({r.client_number for r in lines})
    assert os.listdir(os.path.join(out, "reports", "files", "month=2025-01")) != []
    for folder in (os.path.join(out, "reports", "files"), os.path.join(out, "exports", "unattended_processes")):
        clients = {name.partition("=")[2][:5] for name in os.listdir(os.path.join(folder, "month=2025-01")) if "=" in name}
        assert clients == {"10042"}


def test_a_run_for_one_client_keeps_the_others_files(spark, sf001, scratch):
    files = os.path.join(scratch, "reports", "files", "month=2025-01")
    billing.billing_run(spark, sf001, out_dir=scratch, write_files=True)
    before = set(os.listdir(files))
    billing.billing_run(spark, sf001, out_dir=scratch, lower=10042, upper=10043, write_files=True)
    reports = lambda names: {n for n in names if n.startswith("report_name=")}
    assert reports(os.listdir(files)) == reports(before) and len(reports(before)) > 1


def test_an_amount_too_large_for_an_invoice_is_rejected(spark):
    clients = client_scope(registry(spark, [("10001", "o1", "w1", True), ("10002", "o2", "w2", True)]))
    tasks = crm_tasks(spark, [("t1", 1, contract_fields("10001", rate="99999999999999999")), ("t2", 2, contract_fields("10002"))])
    outcomes = inv.billing_outcomes(clients, usage(spark, [("unattended_usage_2025-0.csv", 1, "o2", 5)]), assistant_runs(spark, []), tasks,
                                    customers(spark, [("1", "10001 - A", "a@x", 1), ("2", "10002 - B", "b@x", 2)]), ["2025-01-01"])
    assert {r.client_number: (r.status, r.reject_reason, r.invoice_total) for r in outcomes.collect()} == {
        "10001": ("rejected", "bad_amount", None), "10002": ("billed", None, Decimal("1000.00"))}
    assert [r.client_number for r in inv.billing_actions(outcomes).where("action = 'create_invoice'").collect()] == ["10002"]


def test_sums_survive_repeated_batches_and_a_merge_that_breaks_off(spark, scratch, monkeypatch):
    table = lambda: PartialSums(spark, scratch, ["k"], ["n"], merge_every=2)
    batch = lambda n: spark.createDataFrame([("a", n), (None, 1)], "k string, n long")
    read = lambda: {r.k: r.n for r in table().read().collect()}
    assert read() == {}
    table().add(batch(1), 0)
    publish = SnapshotTable.publish

    def stops(self, df, version=None):
        df.write.parquet(os.path.join(self.base, "unfinished"))
        raise RuntimeError("stopped")

    monkeypatch.setattr(SnapshotTable, "publish", stops)
    try:
        table().add(batch(10), 1)
    except RuntimeError:
        pass
    assert read() == {"a": 11, None: 2}
    monkeypatch.setattr(SnapshotTable, "publish", publish)
    for batch_id, n in ((1, 10), (1, 10), (2, 100), (3, 1000), (3, 1000), (4, 10000), (4, 10000)):
        table().add(batch(n), batch_id)
    assert read() == {"a": 11111, None: 5}
    assert table().merged.latest()[0] == 3
    assert os.listdir(os.path.join(scratch, "partials", "after=3")) == ["batch_id=4"]


def test_one_month_is_added_to_the_changelog(spark, sf001, scratch):
    whole = {r.repo: r.page for r in digest.digest_changelog(spark, sf001, store=os.path.join(scratch, "whole")).collect()}
    store = os.path.join(scratch, "monthly")
    for run_date in ("2024-10-03", "2025-01-10", "2024-12-01", "2025-01-10", "2024-11-30", "2025-02-01", "2025-03-02", "2025-04-01"):
        pages = digest.digest_changelog(spark, sf001, run_date, store=store)
    assert {r.repo: r.page for r in pages.collect()} == whole
