"""Resolving names against a catalog by exact name or literal prefix.

Requests and catalog names are sorted together per parent. All names that
begin with a request stand in one stretch right after it, so the difference of
a running count over that stretch is their number. An item with several names
there must count once: between two neighbouring names of an item, their common
beginning is sorted in with a count of -1, which falls into the stretch exactly
if both names do.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

EXACT = "exact"
PREFIX = "prefix"

_BEYOND = "\U0010ffff"  # sorts after every other character
_STARTS, _NAMED, _ENDS = 0, 1, 2


def _common_beginning(a: str, b: str) -> Column:
    same = F.filter(F.sequence(F.lit(0), F.least(F.length(a), F.length(b))), lambda n: F.substring(a, 1, n) == F.substring(b, 1, n))
    return F.substring(a, F.lit(1), F.array_max(same))


def _by_prefix(asked: DataFrame, names: DataFrame) -> DataFrame:
    """Per (parent, name) asked for: how many items have a name that begins with it, and one of them."""
    of_item = Window.partitionBy("parent", "item").orderBy("name")
    twice = names.withColumn("before", F.lag("name").over(of_item)).where(F.col("before").isNotNull())
    place = lambda rows, key, kind, count, item=F.lit(None): rows.select(
        "parent", key.alias("key"), F.lit(kind).alias("kind"), F.lit(count).alias("count"), item.cast("string").alias("item"), "name")
    rows = (place(names, F.col("name"), _NAMED, 1, F.col("item"))
            .unionByName(place(twice, _common_beginning("name", "before"), _NAMED, -1))
            .unionByName(place(asked, F.col("name"), _STARTS, 0))
            .unionByName(place(asked, F.concat("name", F.lit(_BEYOND)), _ENDS, 0)))
    so_far = Window.partitionBy("parent").orderBy("key", "kind").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counted = rows.select("parent", "name", "kind", F.sum("count").over(so_far).alias("n"), F.last("item", ignorenulls=True).over(so_far).alias("item"))
    at = lambda kind, column: F.max(F.when(F.col("kind") == kind, F.col(column)))
    # The last item before the end of a stretch that isn't empty lies inside it.
    return counted.where(F.col("kind") != _NAMED).groupBy("parent", "name").agg(
        (at(_ENDS, "n") - at(_STARTS, "n")).alias("candidates"), at(_ENDS, "item").alias("only"))


def unique_name_lookup(requests: DataFrame, catalog: DataFrame, parent: str = "workspace_id",
                       name: str = "name", item: str = "id") -> DataFrame:
    """Per distinct request and mode ('exact', 'prefix'): found with the one match, missing, or ambiguous.

    Case and spaces count; prefix text is literal (no pattern characters).
    """
    names = catalog.where(F.col(name).isNotNull()).select(F.col(parent).alias("parent"), F.col(name).alias("name"), F.col(item).alias("item")).distinct()
    asked = requests.select(F.col(parent).alias("parent"), F.col(name).alias("name")).distinct()
    exact = asked.withColumn("asked", F.lit(True)).unionByName(names, allowMissingColumns=True).groupBy("parent", "name").agg(
        F.max("asked").alias("asked"), F.count("item").alias("candidates"), F.min("item").alias("only")).where("asked").drop("asked")
    found = exact.withColumn("mode", F.lit(EXACT)).unionByName(_by_prefix(asked, names).withColumn("mode", F.lit(PREFIX)))
    n = F.col("candidates")
    status = F.when(n == 1, F.lit("found")).when(n == 0, F.lit("missing")).otherwise(F.lit("ambiguous"))
    return found.select(F.col("parent").alias(parent), "name", "mode", status.alias("status"), n.cast("bigint").alias("candidates"),
                        F.when(n == 1, F.col("only")).alias("matched_id"))
