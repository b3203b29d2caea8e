"""URL filters: listed host and path rules, and rules mined from labelled URLs by frequent token sets."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def host_and_path(url: str) -> tuple[Column, Column]:
    """Host (ASCII letters in lower case) and path; both empty for a null URL or one without `://`."""
    rest = F.when(F.instr(url, "://") > 0, F.expr(f"substring(`{url}`, instr(`{url}`, '://') + 3)")).otherwise("")
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1), F.lit(""))


def _tokens() -> Column:
    """The parts of host and path, with numbers left out: they name single pages."""
    hosts = F.transform(F.split("host", r"\."), lambda x: F.concat(F.lit("h:"), x))
    paths = F.transform(F.split("path", r"[^\p{L}\p{N}]+"), lambda x: F.concat(F.lit("p:"), x))
    return F.array_distinct(F.filter(F.concat(hosts, paths), lambda x: (F.length(x) > 2) & ~x.rlike(r"^p:\d+$")))


def mine(labelled: DataFrame, url: str = "url", bad: str = "bad", min_support: float = 0.002, min_confidence: float = 0.6) -> DataFrame:
    """Token sets (tokens, confidence) of labelled URLs that are bad with at least min_confidence; min_support is the share of rows with set and label.

    Rows with a null label are left out. A set goes if a smaller one in it is as sure.
    """
    host, path = host_and_path(url)
    rows = labelled.where(F.col(bad).isNotNull()).select(host.alias("host"), path.alias("path"), F.col(bad).cast("boolean").alias("bad"))
    items = rows.select(F.when(F.col("bad"), F.array_append(_tokens(), F.lit("bad"))).otherwise(_tokens()).alias("items"))
    found = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(items).associationRules
    rules = found.where(F.array_contains("consequent", "bad")).select(F.array_sort("antecedent").alias("tokens"), "confidence")
    part = rules.select(F.col("tokens").alias("less"), F.col("confidence").alias("sure"), F.col("tokens")[0].alias("token"))
    wider = rules.select("tokens", "confidence", F.explode("tokens").alias("token")).join(part, "token").where(
        (F.size("less") < F.size("tokens")) & (F.size(F.array_except("less", "tokens")) == 0) & (F.col("sure") >= F.col("confidence")))
    return rules.join(wider.select("tokens").distinct(), "tokens", "left_anti")


def judge(pages: DataFrame, listed: list[tuple[str, str, str]], mined: DataFrame, page: str = "page_id", url: str = "url") -> DataFrame:
    """Per page: host, path, the longest listed rule (verdict, host, path) that fits, and the verdict, allow or block.

    Where no listed rule fits, a page is blocked if its URL has all tokens of a
    mined rule. Those are found through an index by each rule's first token.
    `listed` is a parameter list; it is compared with every URL.
    """
    host, path = host_and_path(url)
    rows = pages.select(F.col(page), host.alias("host"), path.alias("path"))
    fits = [F.when(((F.col("host") == h) | F.col("host").endswith("." + h)) & F.col("path").startswith(p), F.struct(
        F.lit(len(h + p)).alias("n"), F.lit(h + p).alias("rule"), F.lit(v).alias("verdict"))) for v, h, p in listed]
    none = F.lit(None).cast("struct<n:int,rule:string,verdict:string>")
    rows = rows.withColumn("_rule", F.array_max(F.array(none, *fits)))
    index = mined.select("tokens", F.col("tokens")[0].alias("token"))
    places = rows.where("_rule IS NULL").select("host", "path", _tokens().alias("own")).distinct()
    hits = (places.select("host", "path", "own", F.explode("own").alias("token")).join(index, "token")
            .where(F.size(F.array_except("tokens", "own")) == 0).select("host", "path", F.lit("block").alias("_mined")).distinct())
    return rows.join(hits, ["host", "path"], "left").select(
        page, "host", "path", F.col("_rule.rule").alias("rule"), F.coalesce("_rule.verdict", "_mined", F.lit("allow")).alias("verdict"))
