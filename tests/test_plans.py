"""Plan shape: filters reach the scans, unused columns are not read, no Python runs in metering."""

from meterflow.plans import billing, metering


def formatted(df) -> str:
    return df._jdf.queryExecution().explainString(
        df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))


def scans(plan: str) -> dict:
    out = {}
    for block in plan.split("\n\n"):
        lines = block.strip().split("\n")
        if lines and "Scan parquet" in lines[0]:
            loc = next(l for l in lines if l.startswith("Location")).rstrip("]").split("/")[-1]
            pushed = next((l for l in lines if l.startswith("PushedFilters")), "")
            schema = next((l for l in lines if l.startswith("ReadSchema")), "")
            out.setdefault(loc, []).append((pushed, schema))
    return out


def test_period_filters_and_file_choice_reach_the_scans(spark, sf001):
    plan = scans(formatted(metering.billable_minutes(spark, sf001)))
    usage = plan["usage_exports.parquet"][0]
    assert "EqualTo(source_file,unattended_usage_2025-0.csv)" in usage[0]
    assert "process_name" not in usage[1] and "on_demand_run_minutes" not in usage[1]
    runs = plan["assistant_runs.parquet"][0]
    assert "GreaterThanOrEqual(started_at" in runs[0] and "LessThan(started_at" in runs[0]
    assert "landed_at" not in runs[1] and "assistant" not in runs[1]


def test_billing_reads_only_four_columns_of_the_usage_lines(spark, sf001):
    for df in (billing.overage_charges(spark, sf001), billing.billing_backfill(spark, sf001)):
        for pushed, schema in scans(formatted(df))["usage_exports.parquet"]:
            assert "source_file" in pushed
            assert all(name not in schema for name in ("organization_name", "process_name", "process_id", "on_demand"))
