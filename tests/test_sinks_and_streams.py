import datetime as dt
import os

from pyspark.sql import functions as F
from meterflow.sinks.run_log import RUN_LOG_COLUMNS, append_run_log, read_run_log
from meterflow.sinks.snapshots import SnapshotTable
from meterflow.operators.metering import assistant_minutes, step_minutes_by_run
from meterflow.functions.periods import BillingPeriod
from meterflow.streaming.meters import (assistant_meter_view, start_assistant_meter, start_step_meter,
                                        step_meter_view)
from tests.frames import assistant_runs, process_runs, step_runs, ts


def test_run_log_reappend_adds_no_rows(spark, scratch):
    import datetime as dt
    row = ("r1", dt.date(2025, 1, 2), "o", "10001", "Org", "w", "Work", "p", "Proc", 7, 3)
    df = spark.createDataFrame([row], "run_id string, date_created date, organization_id string, "
                               "client_number string, client_name string, workspace_id string, "
                               "workspace_name string, process_id string, process_name string, run_number bigint, "
                               "minutes bigint")
    path = os.path.join(scratch, "log")
    append_run_log(df, path)
    append_run_log(df, path)
    log = read_run_log(spark, path, df.schema)
    assert log.count() == 1 and log.columns == RUN_LOG_COLUMNS


def test_snapshots_never_overwrite_the_input(spark, scratch):
    table = SnapshotTable(spark, os.path.join(scratch, "dim"))
    assert table.read() is None
    first = table.publish(spark.createDataFrame([(1,)], "k int"))
    v1 = table.latest()
    table.publish(table.read().union(spark.createDataFrame([(2,)], "k int")))
    assert table.latest()[0] == v1[0] + 1 and sorted(r[0] for r in table.read().collect()) == [1, 2]
    assert sorted(r[0] for r in spark.read.parquet(v1[1]).collect()) == [1]


def _land(df, folder):
    df.coalesce(1).write.parquet(folder)


def test_assistant_stream_equals_batch_with_copies_and_restart(spark, scratch):
    rows = [("a", ts("2024-12-01T10:00:00"), 30.0, "w1", "completed"),
            ("b", ts("2024-12-02T10:00:00"), 61.0, "w1", "failed"),
            ("c", ts("2024-12-03T10:00:00"), None, "w1", "completed"),
            ("d", ts("2024-11-30T23:59:59"), 120.0, "w2", "completed")]
    batch1 = assistant_runs(spark, rows[:2] + rows[:1])
    batch2 = assistant_runs(spark, rows[2:] + rows[1:2])
    src, state, ckpt = (os.path.join(scratch, n) for n in ("src", "state", "ckpt"))
    _land(batch1, os.path.join(src, "b1"))
    start_assistant_meter(spark, os.path.join(src, "*", "*.parquet"), state, ckpt).awaitTermination()
    _land(batch2, os.path.join(src, "b2"))
    start_assistant_meter(spark, os.path.join(src, "*", "*.parquet"), state, ckpt).awaitTermination()
    got = sorted(tuple(r) for r in assistant_meter_view(spark, state).collect())
    assert got == [("w1", "2024-12", 2, 3), ("w2", "2024-11", 1, 2)]


def test_step_stream_counts_each_step_once_across_batches(spark, scratch):
    runs = process_runs(spark, [("r1", ts("2025-01-05T10:00:00"), "p", "P", "w1"),
                                ("r2", ts("2025-02-05T10:00:00"), "p", "P", "w1")])
    b1 = step_runs(spark, [("s1", "r1", 61.0), ("s2", "r1", 1.0)])
    b2 = step_runs(spark, [("s1", "r1", 61.0), ("s3", "r2", None), ("s4", "r2", 60.0)])
    src, state, ckpt = (os.path.join(scratch, n) for n in ("src", "state", "ckpt"))
    _land(b1, os.path.join(src, "b1"))
    _land(b2, os.path.join(src, "b2"))
    start_step_meter(spark, os.path.join(src, "*", "*.parquet"), state, ckpt, rocksdb=True).awaitTermination()
    got = sorted(tuple(r) for r in step_meter_view(spark, state, runs).collect())
    assert got == [("w1", "2025-01", 1, 3), ("w1", "2025-02", 1, 1)]


def test_streamed_process_sync_equals_the_batch_sync(spark, sf001, scratch):
    from meterflow.operators.dimensions import process_sync
    from meterflow.sources.landed import LandedTables
    from meterflow.streaming.process_sync import process_sync_view, start_process_sync
    t = LandedTables(spark, sf001)
    listings = t.process_listings
    # Land each sync snapshot as its own file, in time order, and stream them with one restart.
    snaps = [r[0] for r in listings.select("snapshot_at").distinct().orderBy("snapshot_at").collect()]
    src, store, ckpt = (os.path.join(scratch, n) for n in ("src", "store", "ckpt"))
    glob = os.path.join(src, "*", "*.parquet")
    for i, snap in enumerate(snaps):
        _land(listings.where(F.col("snapshot_at") == F.lit(snap)), os.path.join(src, f"s{i}"))
        if i in (1, len(snaps) - 1):
            start_process_sync(spark, glob, store, ckpt, t.tenant_registry, t.workspace_info).awaitTermination()
    streamed = sorted(tuple(r) for r in process_sync_view(spark, store).collect())
    batch = sorted(tuple(r) for r in process_sync(listings, t.tenant_registry, t.workspace_info).collect())
    assert streamed == batch and len(batch) > 0


def test_streamed_assistant_meter_equals_a_plain_count(spark, sf001, scratch):
    import math
    from meterflow.sources.landed import LandedTables
    runs = LandedTables(spark, sf001).assistant_runs
    months = [r[0] for r in runs.select(F.date_format("landed_at", "yyyy-MM")).distinct().orderBy(1).collect()]
    src, state, ckpt = (os.path.join(scratch, n) for n in ("src", "state", "ckpt"))
    glob = os.path.join(src, "*", "*.parquet")
    for i, month in enumerate(months):
        _land(runs.where(F.date_format("landed_at", "yyyy-MM") == month), os.path.join(src, f"m{i}"))
        if i in (0, len(months) - 1):
            start_assistant_meter(spark, glob, state, ckpt).awaitTermination()
    streamed = {(r[0], r[1]): (r[2], r[3]) for r in assistant_meter_view(spark, state).collect()}
    want = {}
    for r in {r["id"]: r for r in runs.collect()}.values():
        if r["duration"] is None or r["started_at"] is None:
            continue
        key = (r["workspace_id"], r["started_at"].astimezone(dt.timezone.utc).strftime("%Y-%m"))
        n, m = want.get(key, (0, 0))
        want[key] = (n + 1, m + math.ceil(r["duration"] / 60))
    assert streamed == want and len(want) > 0
