"""Declared schemas of the landed tables.

Every reader binds one of these, so an empty input stays typed and a source
that drifts fails at read time instead of deep inside a job.
"""

from pyspark.sql.types import (ArrayType, BooleanType, DateType, DecimalType, DoubleType,
                               LongType, StringType, StructField, StructType, TimestampType)


def _s(*fields):
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


PERSON = _s(("login", StringType()), ("name", StringType()))
OPTION = _s(("id", StringType()), ("name", StringType()), ("label", StringType()))
CUSTOM_FIELD = _s(("id", StringType()), ("name", StringType()), ("value", StringType()),
                  ("type_config", _s(("options", ArrayType(OPTION)))))

TENANT_REGISTRY = _s(("client_number", StringType()), ("organization_id", StringType()),
                     ("workspace_id", StringType()), ("has_api_key", BooleanType()),
                     ("registered_at", TimestampType()))

WORKSPACE_INFO = _s(("workspace_id", StringType()), ("name", StringType()), ("url", StringType()),
                    ("organization", _s(("name", StringType()))))

CRM_TASKS = _s(("id", StringType()), ("name", StringType()),
               ("custom_fields", ArrayType(CUSTOM_FIELD)), ("seq", LongType()))

CRM_TASK_SNAPSHOTS = _s(("snapshot_at", TimestampType()), *[(f.name, f.dataType) for f in CRM_TASKS])

LEDGER_CUSTOMERS = _s(("Id", StringType()), ("FullyQualifiedName", StringType()),
                      ("PrimaryEmailAddr", _s(("Address", StringType()))), ("seq", LongType()))

USAGE_EXPORTS = _s(("source_file", StringType()), ("line_no", LongType()),
                   ("organization_id", StringType()), ("organization_name", StringType()),
                   ("process_name", StringType()), ("process_id", StringType()),
                   ("total_run_minutes", LongType()), ("on_demand_run_minutes", LongType()))

PROCESS_RUNS = _s(("id", StringType()), ("started_at", TimestampType()),
                  ("process", _s(("id", StringType()), ("name", StringType()))),
                  ("workspace_id", StringType()), ("state", StringType()),
                  ("run_number", LongType()), ("landed_at", TimestampType()))

STEP_RUNS = _s(("id", StringType()), ("process_run_id", StringType()), ("workspace_id", StringType()),
               ("step_name", StringType()), ("state", StringType()), ("duration", DoubleType()))

ASSISTANT_RUNS = _s(("id", StringType()), ("started_at", TimestampType()), ("duration", DoubleType()),
                    ("assistant", _s(("id", StringType()), ("name", StringType()))),
                    ("workspace_id", StringType()), ("state", StringType()),
                    ("landed_at", TimestampType()))

PROCESS_LISTINGS = _s(("snapshot_at", TimestampType()), ("kind", StringType()), ("id", StringType()),
                      ("name", StringType()), ("workspace_id", StringType()), ("seq", LongType()))

LEDGER_INVOICES = _s(("Id", StringType()), ("DocNumber", StringType()),
                     ("CustomerRef", _s(("value", StringType()), ("name", StringType()))),
                     ("TxnDate", DateType()), ("DueDate", DateType()),
                     ("TotalAmt", DecimalType(18, 2)),
                     ("BillEmail", _s(("Address", StringType()))), ("seq", LongType()))

LEDGER_PAYMENTS = _s(("Id", StringType()), ("CustomerRef", _s(("value", StringType()), ("name", StringType()))),
                     ("TxnDate", DateType()), ("TotalAmt", DecimalType(18, 2)),
                     ("Line", ArrayType(_s(("Amount", DecimalType(18, 2)),
                                           ("LinkedTxn", _s(("TxnId", StringType()), ("TxnType", StringType())))))),
                     ("seq", LongType()))

PULL_REQUESTS = _s(("id", LongType()), ("repo", StringType()), ("number", LongType()),
                   ("title", StringType()), ("body", StringType()), ("state", StringType()),
                   ("base", StringType()), ("merged_at", TimestampType()), ("user", PERSON),
                   ("changed_files", ArrayType(StringType())), ("seq", LongType()))

PR_REVIEWS = _s(("id", LongType()), ("repo", StringType()), ("number", LongType()),
                ("state", StringType()), ("user", PERSON), ("submitted_at", TimestampType()))

LANDED = {
    "tenant_registry": TENANT_REGISTRY,
    "workspace_info": WORKSPACE_INFO,
    "crm_tasks": CRM_TASKS,
    "crm_task_snapshots": CRM_TASK_SNAPSHOTS,
    "ledger_customers": LEDGER_CUSTOMERS,
    "usage_exports": USAGE_EXPORTS,
    "process_runs": PROCESS_RUNS,
    "step_runs": STEP_RUNS,
    "assistant_runs": ASSISTANT_RUNS,
    "process_listings": PROCESS_LISTINGS,
    "ledger_invoices": LEDGER_INVOICES,
    "ledger_payments": LEDGER_PAYMENTS,
    "pull_requests": PULL_REQUESTS,
    "pr_reviews": PR_REVIEWS,
}
