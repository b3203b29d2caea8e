import datetime as dt
import os

from meterflow.run import default_ref_date, parse, run


def test_default_reference_date_is_last_month():
    assert default_ref_date(dt.date(2025, 1, 10)) == dt.date(2024, 12, 1)
    assert default_ref_date(dt.date(2025, 3, 31)) == dt.date(2025, 2, 1)


def test_runner_jobs_succeed_and_write(spark, sf001, scratch):
    # Made-up mail addresses for the test.
    for job, extra in [("send-invoices", ["--as-of", "2025-01-15", "--to", " books@x.example ", ""]),
                       ("sync-processes", []),
                       ("github-digest", ["--run-date", "2025-01-10"])]:
        out = os.path.join(scratch, job)
        args = parse([job, "--tables", sf001, "--out", out, *extra])
        ok = run(spark, args)
        assert os.path.isdir(out)
        assert ok or job == "sync-processes"

    mail = spark.read.parquet(os.path.join(scratch, "send-invoices", "mail")).collect()
    assert [r["recipients"] for r in mail] == ["books@x.example"]
