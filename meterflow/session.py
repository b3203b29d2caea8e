"""Session helpers: a tuned local/cluster session and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on. Adaptive execution re-plans joins and
# coalesces shuffle partitions at run time; skew-join splitting handles the
# hot tenant; the broadcast threshold lets the planner broadcast the small
# tenant dimensions (a few thousand rows) only when their measured size is
# below it, and fall back to a sort-merge join otherwise.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.autoBroadcastJoinThreshold": str(32 * 1024 * 1024),
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "meterflow", conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.master(master).appName(app_name)
    settings = dict(DEFAULT_CONF)
    settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def pin_utc(spark: SparkSession) -> None:
    """All periods, months and dates are UTC; make the session agree."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in spark.checkpoint.dir.

    When the setting is absent and Spark runs in one process (a laptop or a
    test), a private folder is created and registered. On a cluster that folder
    would differ from machine to machine, so the setting is required there.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    sc = spark.sparkContext
    configured = configured or sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    local = tempfile.mkdtemp(prefix="meterflow-work-")
    sc.setCheckpointDir(local)
    return local


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A fresh, unique folder under the shared checkpoint root for one run."""
    return "/".join([checkpoint_root(spark), "meterflow", *parts, uuid.uuid4().hex])


def join_path(base: str, *parts: str) -> str:
    return os.path.join(base, *parts) if "://" not in base else "/".join([base.rstrip("/"), *parts])
