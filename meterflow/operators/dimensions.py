"""The process dimension: every process and assistant listed for a credentialed tenant.

Listings arrive as snapshots of each workspace's process and assistant lists.
The dimension keeps one row per listed id with the attributes of its latest
listing (latest snapshot, then highest arrival order), enriched with the
workspace's name and slug and the tenant's client number and organization.
Ids never disappear once listed. Workspace and tenant tables are small
dimensions; the planner broadcasts them when their measured size allows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterflow.functions.columns import url_slug

DIMENSION_COLUMNS = ["process_id", "process_name", "workspace_id", "workspace_text_id", "workspace_name",
                     "client_number", "client_name", "last_synced_at"]
SOURCE_RANK = {"process": 1, "assistant": 2}


def workspace_slugs(workspaces: DataFrame) -> DataFrame:
    return workspaces.select("workspace_id", "url", url_slug("url").alias("workspace_text_id"))


def credentialed_workspaces(registry: DataFrame) -> DataFrame:
    """(workspace_id, client_number) of registry rows that have an API key."""
    return (registry.where(F.coalesce(F.col("has_api_key"), F.lit(False)) & F.col("workspace_id").isNotNull())
            .groupBy("workspace_id").agg(F.min("client_number").alias("client_number")))


def workspace_attributes(workspaces: DataFrame) -> DataFrame:
    return workspaces.select(
        "workspace_id",
        F.coalesce("name", F.lit("")).alias("workspace_name"),
        F.coalesce("organization.name", F.lit("")).alias("client_name"),
        url_slug("url").alias("workspace_text_id"))


def enrich(listings: DataFrame, registry: DataFrame, workspaces: DataFrame) -> DataFrame:
    """Listing rows of credentialed workspaces with client and workspace attributes ('' when missing)."""
    creds = credentialed_workspaces(registry)
    attrs = workspace_attributes(workspaces)
    return (listings.join(creds, "workspace_id", "inner")
            .join(attrs, "workspace_id", "left")
            .select("seq", "snapshot_at", "kind", F.col("id").alias("process_id"),
                    F.col("name").alias("process_name"), "workspace_id",
                    F.coalesce("workspace_text_id", F.lit("")).alias("workspace_text_id"),
                    F.coalesce("workspace_name", F.lit("")).alias("workspace_name"),
                    "client_number",
                    F.coalesce("client_name", F.lit("")).alias("client_name")))


def listings_at(listings: DataFrame, snapshot_at: dt.datetime) -> DataFrame:
    return listings.where(F.col("snapshot_at") == F.lit(snapshot_at))


def positions(df: DataFrame, group: str, order: list) -> DataFrame:
    """1-based position over the whole frame ordered by `group` then `order`, without a global sort.

    Rows are numbered within their group, and each group is offset by the
    row counts of the groups before it; only the per-group count table (one
    row per group) is ordered as a whole.
    """
    in_group = F.row_number().over(Window.partitionBy(group).orderBy(*order))
    counts = df.groupBy(group).agg(F.count("*").alias("_n"))
    offsets = counts.select(
        group, (F.sum("_n").over(Window.orderBy(group).rowsBetween(Window.unboundedPreceding, -1))).alias("_off"))
    return (df.withColumn("_pos", in_group).join(offsets, group)
            .withColumn("ord", (F.coalesce("_off", F.lit(0)) + F.col("_pos")).cast("bigint"))
            .drop("_pos", "_off"))


def process_union(listings: DataFrame, registry: DataFrame, snapshot_at: dt.datetime) -> DataFrame:
    """One sync's process list then assistant list per workspace, with the order the upsert applies them."""
    creds = credentialed_workspaces(registry).select("workspace_id")
    rows = listings_at(listings, snapshot_at).join(creds, "workspace_id", "left_semi")
    rank = F.when(F.col("kind") == "process", F.lit(1)).when(F.col("kind") == "assistant", F.lit(2))
    ranked = rows.select("seq", F.col("id").alias("process_id"), F.col("name").alias("process_name"),
                         "workspace_id", rank.cast("int").alias("source_rank"))
    return positions(ranked, "workspace_id", [F.col("source_rank"), F.col("seq")]).select(
        "seq", "process_id", "process_name", "workspace_id", "source_rank", "ord")


def process_dimension(listings: DataFrame, registry: DataFrame, workspaces: DataFrame,
                      snapshot_at: dt.datetime) -> DataFrame:
    """Enriched listing rows of one sync."""
    return enrich(listings_at(listings, snapshot_at), registry, workspaces).select(
        "seq", "process_id", "process_name", "workspace_id", "workspace_text_id", "workspace_name",
        "client_number", "client_name")


def latest_per_id(enriched: DataFrame) -> DataFrame:
    """One row per id: the latest listing (snapshot time, then arrival order) wins."""
    cols = [c for c in enriched.columns if c != "process_id"]
    return (enriched.groupBy("process_id")
            .agg(F.max_by(F.struct(*cols), F.struct("snapshot_at", "seq")).alias("w"))
            .select("process_id", "w.*")
            .withColumnRenamed("snapshot_at", "last_synced_at"))


def process_sync(listings: DataFrame, registry: DataFrame, workspaces: DataFrame) -> DataFrame:
    """The full process dimension built from every listing of credentialed tenants."""
    return latest_per_id(enrich(listings, registry, workspaces)).select(*DIMENSION_COLUMNS)


def process_history(listings: DataFrame, registry: DataFrame) -> DataFrame:
    """Every version of each listed process or assistant, with its period of validity.

    A version begins when the name, kind or workspace of an id differs from its
    previous listing; a value that comes back later is a new version. A sync
    that lacks the id changes nothing. An id listed twice in one sync counts
    as its highest-seq row says.
    """
    creds = credentialed_workspaces(registry).select("workspace_id")
    counted = (listings.join(creds, "workspace_id", "left_semi").groupBy("id", "snapshot_at")
               .agg(F.max_by(F.struct("name", "kind", "workspace_id"), F.col("seq")).alias("now")))
    in_time = Window.partitionBy("id").orderBy("snapshot_at")
    starts = (counted.withColumn("before", F.lag("now").over(in_time))
              .where(F.col("before").isNull() | ~F.col("now").eqNullSafe(F.col("before"))))
    return starts.select(
        F.col("id").alias("process_id"), F.row_number().over(in_time).alias("version"), F.col("now.name").alias("process_name"),
        "now.kind", "now.workspace_id", F.col("snapshot_at").alias("valid_from"), F.lead("snapshot_at").over(in_time).alias("valid_to"))


def as_listed_then(runs: DataFrame, history: DataFrame) -> DataFrame:
    """Adds to runs the name and workspace that their process had when they started.

    Takes (process_id, started_at, ...). A run before the first listing gets the first version.
    """
    known = history.select(
        F.col("process_id").alias("_id"), F.col("process_name").alias("listed_name"), F.col("workspace_id").alias("listed_workspace_id"),
        F.when(F.col("version") > 1, F.col("valid_from")).alias("_from"), F.col("valid_to").alias("_to"))
    then = ((F.col("process_id") == F.col("_id")) & (F.col("_from").isNull() | (F.col("started_at") >= F.col("_from")))
            & (F.col("_to").isNull() | (F.col("started_at") < F.col("_to"))))
    return runs.join(known, then, "left").drop("_id", "_from", "_to")


def upsert(target: DataFrame, source: DataFrame, synced_at: dt.datetime) -> DataFrame:
    """Type-1 upsert on process_id: source rows replace matches and add new ids; nothing is deleted.

    Within the source a repeated id keeps its highest-seq row.
    """
    cols = [c for c in source.columns if c != "process_id"]
    latest = (source.groupBy("process_id").agg(F.max_by(F.struct(*cols), F.col("seq")).alias("w"))
              .select("process_id", "w.*")
              .withColumn("last_synced_at", F.lit(synced_at).cast("timestamp"))
              .select(*DIMENSION_COLUMNS))
    kept = target.join(latest.select("process_id"), "process_id", "left_anti").select(*DIMENSION_COLUMNS)
    return kept.unionByName(latest)


def sync_outcomes(registry: DataFrame, workspaces: DataFrame) -> DataFrame:
    """Synced, skipped (no key) and failed (no usable workspace) tenants, and whether the sync succeeded."""
    known = workspaces.select("workspace_id").distinct().withColumn("_known", F.lit(True))
    keyed = F.coalesce(F.col("has_api_key"), F.lit(False))
    rows = registry.join(known, "workspace_id", "left")
    failed = keyed & (F.col("workspace_id").isNull() | F.col("_known").isNull())
    return rows.agg(
        F.count_if(keyed & ~failed).cast("bigint").alias("synced"),
        F.count_if(~keyed).cast("bigint").alias("skipped"),
        F.count_if(failed).cast("bigint").alias("failed"),
    ).withColumn("success", F.col("failed") == 0)
