"""Small typed frames built by the tests, using the landed schemas."""

import datetime as dt

from meterflow.sources import schemas as S

UTC = dt.timezone.utc


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text).replace(tzinfo=UTC)


def frame(spark, schema, rows):
    return spark.createDataFrame(rows, schema)


def registry(spark, rows):
    """rows: (client_number, organization_id, workspace_id, has_api_key)."""
    return frame(spark, S.TENANT_REGISTRY, [(*r, ts("2024-01-01T00:00:00")) for r in rows])


def process_runs(spark, rows):
    """rows: (id, started_at, process_id, process_name, workspace_id)."""
    return frame(spark, S.PROCESS_RUNS, [(i, s, (pid, pn), w, "completed", 1, s or ts("2025-01-01T00:00:00"))
                                         for i, s, pid, pn, w in rows])


def step_runs(spark, rows):
    """rows: (id, process_run_id, duration)."""
    return frame(spark, S.STEP_RUNS, [(i, r, "w", "step", "completed", d) for i, r, d in rows])


def assistant_runs(spark, rows):
    """rows: (id, started_at, duration, workspace_id, state)."""
    return frame(spark, S.ASSISTANT_RUNS, [(i, s, d, ("a1", "Helper"), w, st, s) for i, s, d, w, st in rows])


def usage(spark, rows):
    """rows: (source_file, line_no, organization_id, total_run_minutes)."""
    return frame(spark, S.USAGE_EXPORTS, [(f, n, o, "Org", "Proc", "p1", m, 0) for f, n, o, m in rows])


def field(name, value, fid=None, options=None):
    return (fid or f"f-{name}", name, value, None if options is None else (options,))


def crm_tasks(spark, rows):
    """rows: (id, seq, [fields])."""
    return frame(spark, S.CRM_TASKS, [(i, f"task {i}", fields, seq) for i, seq, fields in rows])


def customers(spark, rows):
    """rows: (Id, FullyQualifiedName, address or None, seq)."""
    return frame(spark, S.LEDGER_CUSTOMERS, [(i, n, None if a is None else (a,), s) for i, n, a, s in rows])


SERVICE_OPTIONS = [("o1", "Managed Service", None), ("o2", "Project", None)]
TYPE_OPTIONS = [("t1", "Client", None), ("t2", "Client (Maintenance)", None)]


def contract_fields(account, rate="1000", included="100", crate="0.50", day="5", service="0", ctype="0"):
    fields = [field("Account #", account), field("Rate", rate), field("Included Consumption", included),
              field("Day to Bill", day), field("Service Type", service, options=SERVICE_OPTIONS),
              field("Type", ctype, options=TYPE_OPTIONS), field("Robocorp Lifetime", "500"),
              field("Robocorp Prior Month", "0")]
    if crate is not None:
        fields.append(field("Consumption Rate", crate))
    return fields
