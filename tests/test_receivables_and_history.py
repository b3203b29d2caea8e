"""Receivables, process versions, contract changes and reliability on rows worked out by hand; all are made up for the tests."""

import datetime as dt
import os
from decimal import Decimal
from meterflow.operators.analytics import process_reliability
from meterflow.operators.contracts import contract_changes
from meterflow.operators.dimensions import as_listed_then, process_history
from meterflow.operators.receivables import invoice_aging, ledger_billing_audit
from meterflow.sources import schemas as S
from tests.frames import customers, field, frame, registry, ts

DAY = dt.date.fromisoformat


def invoices(spark, rows):
    """rows: (Id, customer, TxnDate, DueDate, amount, address)."""
    return frame(spark, S.LEDGER_INVOICES, [(i, i, (c, c), DAY(t), due and DAY(due), None if a is None else Decimal(a), (mail,), n)
                                            for n, (i, c, t, due, a, mail) in enumerate(rows)])


def payments(spark, rows):
    """rows: (TxnDate, [(amount, invoice or None, type)])."""
    line = lambda a, to, kind: (None if a is None else Decimal(a), None if to is None and kind is None else (to, kind))
    return frame(spark, S.LEDGER_PAYMENTS, [(str(n), ("c", "c"), DAY(t), Decimal(0), lines and [line(*x) for x in lines], n)
                                            for n, (t, lines) in enumerate(rows)])


def test_open_amounts_by_age(spark):
    owed = invoices(spark, [
        ("part", "c1", "2025-01-01", "2025-02-15", "100", "a@x"),     # due today: not late
        ("twice", "c1", "2024-12-01", "2025-02-14", "50", ""),        # a day late, never sent
        ("over", "c1", "2024-12-01", "2024-12-15", "10", "a@x"),      # paid too much
        ("old", None, "2024-11-16", None, "7.50", "a@x"),             # 91 days since its own date
        ("late", "c2", "2024-12-01", "2024-12-17", "5", "a@x"),       # 60 days late
        ("none", "c2", "2025-01-01", "2025-01-02", None, "a@x"), ("future", "c2", "2025-02-16", None, "9", "a@x")])
    paid = payments(spark, [
        ("2025-01-20", [("30", "part", "Invoice"), ("30", "part", "Invoice"), (None, "part", "Invoice")]),
        ("2025-01-21", [("25", "over", "Invoice"), ("5", "late", "JournalEntry"), ("5", None, None)]),
        ("2025-02-16", [("50", "twice", "Invoice")]), ("2025-01-01", None), ("2025-01-01", [])])
    got = {r.customer_id: tuple(r)[1:] for r in invoice_aging(owed, paid, customers(spark, [("c1", "First", None, 1)]), DAY("2025-02-15")).collect()}
    assert got == {"c1": ("First", 2, 40, 50, 0, 0, 0, 90, 50), None: (None, 1, 0, 0, 0, 0, Decimal("7.50"), Decimal("7.50"), 0),
                   "c2": (None, 1, 0, 0, 5, 0, 0, 5, 0)}


def test_every_audit_finding(spark):
    bills = [("missing", "10"), ("duplicate", "10"), ("shared", "10"), ("shared", "10"), ("wrong", "10"), ("ok", "10"), ("ok", "5"), (None, "3")]
    outcomes = spark.createDataFrame([("billed", c, Decimal(a)) for c, a in bills] + [("rejected", "ok", None)],
                                     "status string, customer_id string, invoice_total decimal(18,2)")
    ledger = [("unexpected", "1"), ("duplicate", "10"), ("duplicate", "10"), ("shared", "20"), ("wrong", None), ("ok", "7"), ("ok", "8"), (None, "3")]
    rows = [(str(i), c, "2025-02-28", None, a, "") for i, (c, a) in enumerate(ledger)] + [("m", "missing", "2025-03-01", None, "10", ""), ("e", "ok", "2025-01-31", None, "1", "")]
    got = {r.customer_id: r for r in ledger_billing_audit(outcomes, invoices(spark, rows), DAY("2025-02-01")).collect()}
    assert {c: r.finding for c, r in got.items()} == {
        "missing": "missing", "unexpected": "unexpected", "duplicate": "duplicate", "shared": "incomplete", "wrong": "wrong_amount", "ok": "ok", None: "ok"}
    assert sum(r.bills for r in got.values()) == len(bills) and sum(r.invoices for r in got.values()) == len(ledger)


def test_versions_of_a_process(spark):
    at = [ts(f"2025-01-0{d}T00:00:00") for d in range(1, 7)]
    names = ["A", "A", "B", "A", None, None]
    rows = [(at[i], "process", "p", n, "w", 10 * i + 1) for i, n in enumerate(names)]
    rows += [(at[1], "process", "p", "lost", "w", 5), (at[0], "process", "q", "Q", "other", 3), (at[0], "process", "r", "R", "w", 4), (at[5], "process", "r", "R", "w", 99)]
    history = process_history(frame(spark, S.PROCESS_LISTINGS, rows), registry(spark, [("10001", "o", "w", True), ("10002", "o", "other", False)]))
    got = sorted(((r.process_id, r.version, r.process_name, r.valid_from.day, r.valid_to and r.valid_to.day) for r in history.collect()), key=str)
    assert got == [("p", 1, "A", 1, 3), ("p", 2, "B", 3, 4), ("p", 3, "A", 4, 5), ("p", 4, None, 5, None), ("r", 1, "R", 1, None)]
    runs = spark.createDataFrame([("p", ts("2024-12-01T00:00:00")), ("p", at[2]), ("p", at[5]), ("new", at[2])], "process_id string, started_at timestamp")
    then = as_listed_then(runs, history).collect()
    assert sorted((r.process_id, r.started_at.day, r.listed_name, r.listed_workspace_id) for r in then) == [
        ("new", 3, None, None), ("p", 1, "A", "w"), ("p", 3, "B", "w"), ("p", 6, None, "w")]


def test_changes_of_contract_terms(spark):
    at = [ts(f"2025-0{m}-01T00:00:00") for m in range(1, 5)]
    task = lambda i, seq, account, rate, consumption: (at[i], "t", "t", [field("Account #", account), field("Rate", rate), field("Consumption Rate", consumption)], seq)
    rows = [task(0, 1, "gone", "5", "0.5"), task(2, 3, "gone", "5", "0.50"), task(0, 4, "kept", "5", "0.5"), task(1, 5, "kept", "5", "0.50"),
            task(2, 6, "kept", "7", "0.50"), task(2, 7, "kept", "9", "9"), task(3, 8, "kept", "7", "0.50")]
    got = [tuple(r) for r in contract_changes(frame(spark, S.CRM_TASK_SNAPSHOTS, rows)).collect()]
    assert [g for g in got if g[0] == "kept"] == [("kept", at[2].replace(tzinfo=None), "monthly_rate", at[1].replace(tzinfo=None), 5, 7)]
    gone = sorted((g[1].month, g[2], g[4], g[5]) for g in got if g[0] == "gone" and g[2] in ("monthly_rate", "bill_day"))
    assert gone == [(2, "bill_day", 0, None), (2, "monthly_rate", 5, None), (3, "bill_day", None, 0), (3, "monthly_rate", None, 5),
                    (4, "bill_day", 0, None), (4, "monthly_rate", 5, None)]
    assert len(got) == 1 + 3 * 4


def test_the_step_that_fails_most_with_a_tie(spark):
    start = ts("2025-01-05T00:00:00")
    run = lambda i, state, name, p="p": (i, start, (p, name), "w", state, 1, start)
    runs = frame(spark, S.PROCESS_RUNS, [run("r1", "FAILED", "Old"), run("r2", "failed", "New"), run("r2", "failed", "New"), run("r3", "completed", None, None)])
    step = lambda i, r, name, state, seconds=61.0: (i, r, "w", name, state, seconds)
    steps = frame(spark, S.STEP_RUNS, [step("1", "r1", "b", "Failed"), step("2", "r1", "é", "failed"), step("3", "r2", "b", "failed", None), step("4", "r2", "Z", "failed"),
                                       step("5", "r2", "Z", "failed"), step("5", "r2", "Z", "failed"), step("6", "r3", "b", "failed")])
    assert sorted((tuple(r) for r in process_reliability(runs, steps).collect()), key=str) == [
        ("p", "2025-01", "New", 2, 2, 8, 8, "Z", 2), (None, "2025-01", None, 1, 0, 2, 0, None, 0)]
