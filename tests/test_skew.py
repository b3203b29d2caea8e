"""One workspace holding a third of the runs and steps: results must equal a brute-force computation."""

import datetime as dt
import math
import random

import pandas as pd

from meterflow.operators.analytics import monthly_usage_trend, top_processes_by_minutes
from meterflow.operators.metering import run_step_minutes
from tests.frames import assistant_runs, process_runs, step_runs

UTC = dt.timezone.utc


def _data(spark):
    rng = random.Random(7)
    runs, steps, asst = [], [], []
    for i in range(1500):
        ws = "hot" if i % 3 == 0 else f"w{i % 40}"
        started = dt.datetime(2024, 11, 1, tzinfo=UTC) + dt.timedelta(minutes=97 * i)
        runs.append((f"r{i}", started, f"p{i % 13}", "P", ws))
        for j in range(rng.randint(0, 6)):
            d = rng.choice([None, 0.0, 1.0, 60.0, 61.0, rng.uniform(0, 9000)])
            steps.append((f"s{i}-{j}", f"r{i}", d))
        asst.append((f"a{i}", started, rng.choice([None, 30.0, 3600.5]), ws, "completed"))
    runs += runs[:50]
    steps += steps[:200]
    return runs, steps, asst


def _ceil_min(d):
    return math.ceil(d / 60)


def test_hot_workspace_metering_matches_brute_force(spark):
    runs, steps, asst = _data(spark)
    pr, sr, ar = process_runs(spark, runs), step_runs(spark, steps), assistant_runs(spark, asst)

    uniq_steps = {s[0]: s for s in steps}
    per_run = {}
    for _, run, d in uniq_steps.values():
        if d is not None:
            per_run[run] = per_run.get(run, 0) + _ceil_min(d)
    got = {r["run_id"]: r["minutes"] for r in run_step_minutes(pr, sr).collect()}
    assert got == {r[0]: per_run.get(r[0], 0) for r in runs}

    want = {}
    for rid, started, _, _, ws in {r[0]: r for r in runs}.values():
        key = (ws, started.strftime("%Y-%m"))
        u, a = want.get(key, (0, 0))
        want[key] = (u + per_run.get(rid, 0), a)
    for aid, started, d, ws, _ in {a[0]: a for a in asst}.values():
        key = (ws, started.strftime("%Y-%m"))
        u, a = want.get(key, (0, 0))
        want[key] = (u, a + (_ceil_min(d) if d is not None else 0))
    trend = {(r["workspace_id"], r["month"]): (r["unattended_minutes"], r["assistant_minutes"])
             for r in monthly_usage_trend(pr, sr, ar).collect()}
    assert trend == want


def test_top_processes_in_hot_workspace(spark):
    runs, steps, _ = _data(spark)
    pr, sr = process_runs(spark, runs), step_runs(spark, steps)
    got = [(r["rank"], r["process_id"]) for r in
           top_processes_by_minutes(pr, sr, dt.date(2024, 12, 1)).where("workspace_id = 'hot'").orderBy("rank").collect()]
    df = pd.DataFrame([{"run": s[1], "m": _ceil_min(s[2])} for s in {s[0]: s for s in steps}.values()
                       if s[2] is not None])
    per_run = df.groupby("run")["m"].sum().to_dict() if len(df) else {}
    rows = [(r[2], per_run.get(r[0], 0)) for r in {r[0]: r for r in runs}.values()
            if r[4] == "hot" and r[1].year == 2024 and r[1].month == 12]
    totals = pd.DataFrame(rows, columns=["p", "m"]).groupby("p")["m"].sum().reset_index()
    ranked = totals.sort_values(["m", "p"], ascending=[False, True]).head(5)["p"].tolist()
    assert got == list(enumerate(ranked, start=1))
