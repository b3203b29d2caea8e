import datetime as dt

from meterflow.functions.periods import BillingPeriod
from meterflow.operators import metering as m
from meterflow.operators.scope import client_scope, credentialed_clients
from tests.frames import assistant_runs, process_runs, registry, step_runs, ts, usage


def test_steps_round_up_per_step_and_runs_without_steps_get_zero(spark):
    runs = process_runs(spark, [("r1", ts("2025-01-05T10:00:00"), "p", "P", "w1"),
                                ("r2", ts("2025-01-05T11:00:00"), "p", "P", "w1"),
                                ("r1", ts("2025-01-05T10:00:00"), "p", "P", "w1")])
    steps = step_runs(spark, [("s1", "r1", 1.0), ("s2", "r1", 60.0), ("s3", "r1", 61.0), ("s4", "r1", 0.0),
                              ("s5", "r1", None), ("s3", "r1", 61.0)])
    got = {r["run_id"]: (r["steps"], r["minutes"]) for r in m.run_step_minutes(runs, steps).collect()}
    assert got == {"r1": (4, 4), "r2": (0, 0)}


def test_assistant_minutes_round_per_run_and_reject_null_durations(spark):
    period = BillingPeriod.of("2025-01-01")
    runs = assistant_runs(spark, [("a", ts("2024-12-03T00:00:00"), 30.0, "w1", "completed"),
                                  ("b", ts("2024-12-04T00:00:00"), 30.0, "w1", "failed"),
                                  ("c", ts("2024-12-05T00:00:00"), None, "w1", "completed"),
                                  ("d", ts("2025-01-01T00:00:00"), 600.0, "w1", "completed")])
    row = m.assistant_minutes(runs, period).collect()
    assert [(r["workspace_id"], r["runs"], r["minutes"]) for r in row] == [("w1", 2, 2)]
    rejects = m.assistant_run_rejects(runs, period).collect()
    assert [(r["run_id"], r["reason"]) for r in rejects] == [("c", "null_duration")]


def test_period_bounds_are_half_open_and_keep_the_last_half_second(spark):
    period = BillingPeriod.of("2025-01-01")
    runs = process_runs(spark, [("late", dt.datetime(2024, 12, 31, 23, 59, 59, 500000, tzinfo=dt.timezone.utc),
                                 "p", "P", "w"),
                                ("next", ts("2025-02-01T00:00:00"), "p", "P", "w"),
                                ("nostart", None, "p", "P", "w")])
    none = assistant_runs(spark, [])
    got = {(r["run_id"], r["period"], r["month"]) for r in m.runs_in_period(runs, none, period).collect()}
    assert got == {("late", "prior", "2024-12")}


def test_client_scope_and_credentials(spark):
    reg = registry(spark, [("9999", "o", "w", True), ("10000", "o", "w", True), ("10001", "o", "w", None),
                           ("20029", "o", "w", True), ("20030", "o", "w", False), (" 10002 ", "o", "w", True),
                           ("TEST-01", "o", "w", True), ("9000", "o", "w", None)])
    assert sorted(r[0] for r in client_scope(reg).collect()) == [" 10002 ", "10001", "20029"]
    creds = {r["client_number"]: (r["credentialed"], r["reason"]) for r in credentialed_clients(reg).collect()}
    assert creds == {"10001": (False, "no_api_key"), "20029": (True, None), " 10002 ": (True, None)}


def test_billable_minutes_mix_current_csv_with_prior_assistant_by_default(spark):
    period = BillingPeriod.of("2025-01-01")
    reg = registry(spark, [("10001", "org1", "w1", True), ("10002", "org2", "w2", True)])
    lines = usage(spark, [("unattended_usage_2025-0.csv", 1, "org1", 60), ("unattended_usage_2025-0.csv", 2, "org1", 40),
                          ("unattended_usage_2025-0.csv", 2, "org1", 40), ("unattended_usage_2024-11.csv", 1, "org1", 999),
                          ("unattended_usage_2025-0.csv", 3, "org1", None)])
    runs = assistant_runs(spark, [("d", ts("2024-12-10T00:00:00"), 7 * 60.0, "w1", "completed"),
                                  ("j", ts("2025-01-10T00:00:00"), 9 * 60.0, "w1", "completed")])
    prior = {r["client_number"]: r["billable_minutes"] for r in
             m.billable_minutes(client_scope(reg), lines, runs, period).collect()}
    aligned = {r["client_number"]: r["billable_minutes"] for r in
               m.billable_minutes(client_scope(reg), lines, runs, period, "current").collect()}
    assert prior == {"10001": 107, "10002": 0}
    assert aligned == {"10001": 109, "10002": 0}


def test_repartitioned_input_gives_the_same_meter(spark):
    runs = process_runs(spark, [(f"r{i}", ts("2025-01-05T10:00:00"), "p", "P", f"w{i % 3}") for i in range(40)])
    steps = step_runs(spark, [(f"s{i}", f"r{i % 40}", float(i * 7)) for i in range(200)])
    a = sorted(m.run_step_minutes(runs, steps).collect())
    b = sorted(m.run_step_minutes(runs.repartition(7), steps.repartition(5, "duration")).collect())
    assert a == b
