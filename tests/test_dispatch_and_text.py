import datetime as dt
from decimal import Decimal

from meterflow.functions.columns import url_slug
from meterflow.operators import dispatch as dp
from meterflow.operators.templates import render_templates
from meterflow.sources import schemas as S
from tests.frames import frame


def invoices(spark, rows):
    """rows: (Id, name, amount, address, seq); all dated 2025-01-15."""
    day = dt.date(2025, 1, 15)
    return frame(spark, S.LEDGER_INVOICES, [
        (i, f"D{i}", ("c" + i, n), day, day, None if a is None else Decimal(a), None if e is None else (e,), s)
        for i, n, a, e, s in rows])


def test_status_precedence_and_day_totals(spark):
    # Made-up customers and addresses for the test.
    inv = invoices(spark, [("1", "Hold Co", "0", "a@x.example", 1), ("2", "Hold Co", "50", "a@x.example", 2),
                           ("3", "Pay Co", "100", "p@x.example", 3), ("4", "Lost Co", "25", None, 4),
                           ("5", "Hold Co ", "10", "  ", 5)])
    got = {r["id"]: r["status"] for r in dp.invoice_disposition(inv, dt.date(2025, 1, 15), [" Hold Co"]).collect()}
    assert got == {"1": "Zero Amount", "2": "Excluded - Do Not Send", "3": "Sent",
                   "4": "Error: missing bill email", "5": "Sent"}
    summary = dp.invoice_summary(inv).collect()[0]
    assert (summary["invoice_count"], summary["total_all"]) == (5, Decimal("185.00"))
    assert (summary["sent_count"], summary["total_sent"]) == (3, Decimal("160.00"))


def test_register_defaults_and_escaped_summary(spark):
    day = dt.date(2025, 1, 15)
    rows = [("1", None, (None, None), day, None, None, None, 1),
            ("2", "D2", ("v", "<b>Tom & Jerry</b>"), day, day, Decimal("12345.6"), ("t@x.example",), 2)]
    inv = frame(spark, S.LEDGER_INVOICES, rows)
    reg = {r["id"]: r for r in dp.daily_invoice_register(inv, day).collect()}
    assert (reg["1"]["invoice_num"], reg["1"]["name"], reg["1"]["invoice_due"], reg["1"]["amount"]) == (
        "N/A", "Unknown", "", Decimal("0.00"))
    msg = dp.summary_messages(inv).collect()[0]
    assert msg["total_text"] == "12,345.60" and msg["invoice_count"] == 2
    assert "<b>Tom" not in msg["html"] and "&lt;b&gt;Tom &amp; Jerry&lt;/b&gt;" in msg["html"]


def test_empty_day_has_no_summary(spark):
    inv = invoices(spark, [])
    assert dp.invoice_summary(inv).count() == 0 and dp.summary_messages(inv).count() == 0


def test_workspace_slug(spark):
    urls = ["https://host.example/acme/prod", "", None, "https://host.example", "https://host.example/",
            "HTTPS://Host.Example/Acme Prod/x?tab=runs", "host.example/acme", "https://host.example//a//b/"]
    df = spark.createDataFrame([(u,) for u in urls], "url string")
    got = [r[0] for r in df.select(url_slug("url")).collect()]
    assert got == ["acme", "", "", "", "", "Acme Prod", "", "a"]


def test_templates_fill_in_order_and_report_gaps(spark):
    rows = spark.createDataFrame(
        [("r1", "[[a]] [[b]]", [("a", "x"), ("c", "y")]),
         ("r2", "[[a]]!", [("a", "[[b]]"), ("b", "chained")])],
        "row_key string, template string, data array<struct<key:string,value:string>>")
    got = {r["row_key"]: (r["rendered"], r["unfilled_tokens"], r["unused_keys"]) for r in render_templates(rows).collect()}
    assert got["r1"] == ("x [[b]]", ["b"], ["c"])
    assert got["r2"] == ("chained!", [], ["b"])
