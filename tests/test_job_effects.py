"""Jobs that write: what they write, and that repeating them changes nothing."""

import os

import pytest

from meterflow.plans import dimensions, quality


def test_upsert_applied_twice_gives_the_same_dimension(spark, sf001, scratch):
    store = os.path.join(scratch, "dim")
    once = sorted(dimensions.process_dim_upsert(spark, sf001, store=store).collect())
    twice = sorted(dimensions.process_dim_upsert(spark, sf001, store=store).collect())
    assert once == twice and len(once) > 0


def test_sync_rerun_publishes_an_identical_snapshot(spark, sf001, scratch):
    store = os.path.join(scratch, "sync")
    first = sorted(dimensions.process_sync(spark, sf001, store=store).collect())
    second = sorted(dimensions.process_sync(spark, sf001, store=store).collect())
    assert first == second
    versions = spark.read.parquet(os.path.join(store, "dimension", "_publish_log")).count()
    assert versions == 2


def test_validation_splits_every_run_into_exactly_one_table(spark, sf001, scratch):
    out = os.path.join(scratch, "validation")
    rows = quality.run_landing_validation(spark, sf001, out_dir=out).collect()
    written = spark.read.parquet(os.path.join(out, "runs", "*"))
    quarantined, validated = written.where("quarantined = 'true'").count(), written.where("quarantined = 'false'").count()
    assert quarantined + validated == len(rows) == len({(r["kind"], r["run_id"]) for r in rows})
    assert quarantined == sum(1 for r in rows if r["quarantined"])


def test_quality_counts_are_kept_per_run(spark, sf001, scratch):
    out = os.path.join(scratch, "dq")
    a = sorted(quality.landing_duplicates(spark, sf001, out_dir=out).collect())
    b = sorted(quality.landing_duplicates(spark, sf001, out_dir=out).collect())
    assert a == b
    assert spark.read.parquet(os.path.join(out, "landing_duplicates")).select("run_id").distinct().count() == 2
