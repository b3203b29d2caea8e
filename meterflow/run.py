"""Command-line runner for the four scheduled jobs, for `spark-submit` or `python -m meterflow.run`.

    python -m meterflow.run create-invoices --tables /data/landed --out /data/billing --ref-date 2025-01-01 \
        --base-item 501 --overage-item 502 --create-invoices --update-crm --write-files
    python -m meterflow.run send-invoices   --tables /data/landed --out /data/dispatch --as-of 2025-01-15
    python -m meterflow.run sync-processes  --tables /data/landed --out /data/processes
    python -m meterflow.run github-digest   --tables /data/landed --out /data/digest --run-date 2025-01-10

Without its three switches, create-invoices is a dry run that shows the outcomes and writes nothing;
--lower and --upper bill only some clients. Each other job writes its results under --out (outcomes, outbox, snapshots, reports) and the runner
exits 0 when the job succeeded, 1 otherwise (a sync with failed tenants counts as a failure).
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from meterflow.functions.columns import SCOPE_LOWER, SCOPE_UPPER
from meterflow.functions.periods import add_months
from meterflow.plans import billing, digest, dimensions, dispatch
from meterflow.session import DEFAULT_CONF, join_path
from meterflow.sinks.snapshots import SnapshotTable


def default_ref_date(today: dt.date) -> dt.date:
    """First day of the previous month: the month a run on `today` bills."""
    return add_months(today.replace(day=1), -1)


def parse(argv):
    p = argparse.ArgumentParser(prog="meterflow.run", description=__doc__.split("\n")[0])
    p.add_argument("job", choices=["create-invoices", "send-invoices", "sync-processes", "github-digest"])
    p.add_argument("--tables", required=True, help="folder holding the landed <table>.parquet files")
    p.add_argument("--out", required=True, help="folder the job writes its results to")
    p.add_argument("--ref-date", help="billing reference date (default: first day of last month, UTC)")
    p.add_argument("--as-of", help="invoice day to dispatch (default: today, UTC)")
    p.add_argument("--run-date", help="digest run date (default: today, UTC)")
    p.add_argument("--net30", nargs="*", default=[], help="client numbers invoiced on net-30 terms")
    p.add_argument("--lower", type=int, default=SCOPE_LOWER, help="lowest client number to bill")
    p.add_argument("--upper", type=int, default=SCOPE_UPPER, help="first client number not to bill")
    p.add_argument("--base-item", default="base", help="the ledger's id of the monthly service item")
    p.add_argument("--overage-item", default="overage", help="the ledger's id of the overage item")
    p.add_argument("--create-invoices", action="store_true", help="queue invoices")
    p.add_argument("--update-crm", action="store_true", help="queue CRM counter updates")
    p.add_argument("--write-files", action="store_true", help="write exports and report files")
    p.add_argument("--exclude", nargs="*", default=[], help="customer names never sent invoices")
    p.add_argument("--to", nargs="*", default=[], help="recipients of the summary or digest mail")
    return p.parse_args(argv)


def run(spark: SparkSession, args) -> bool:
    today = dt.datetime.now(dt.timezone.utc).date()
    if args.job == "create-invoices":
        ref = args.ref_date or default_ref_date(today)
        outcomes = billing.billing_run(
            spark, args.tables, ref, tuple(args.net30), args.out, args.lower, args.upper, args.base_item, args.overage_item,
            args.create_invoices, args.update_crm, args.write_files)
        outcomes.groupBy("status", "reject_reason").agg(F.count("*").alias("clients"), F.sum("invoice_total").alias("total")).show(truncate=False)
        return True
    if args.job == "send-invoices":
        register = dispatch.daily_dispatch(spark, args.tables, args.as_of or today, tuple(args.exclude),
                                           out_dir=args.out, recipients=tuple(args.to))
        return register.count() >= 0
    if args.job == "sync-processes":
        dimensions.process_sync(spark, args.tables, store=args.out)
        outcome = SnapshotTable(spark, join_path(args.out, "sync_outcomes")).read()
        return bool(outcome.select(F.col("success")).first()[0])
    digest.monthly_digest(spark, args.tables, args.run_date or today, out_dir=args.out,
                          recipients=tuple(args.to)).count()
    return True


def main(argv=None) -> int:
    args = parse(sys.argv[1:] if argv is None else argv)
    builder = SparkSession.builder.appName(f"meterflow-{args.job}")
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    try:
        return 0 if run(spark, args) else 1
    except Exception as exc:
        print(f"{args.job} failed: {exc}", file=sys.stderr)
        return 1


if __name__ == "__main__":
    sys.exit(main())
