"""Boilerplate lines: a line that too many pages of one site carry is dropped from them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_BLANKS = " \t\r\f\v\u00a0\u3000"


def _has_text(line: Column) -> Column:
    return F.trim(line, F.lit(_BLANKS)) != ""


def drop_boilerplate_lines(df: DataFrame, site: str, page: str, text: str = "text", max_ratio: float = 0.0005,
                           min_pages: int = 3) -> DataFrame:
    """Takes out of `text` the lines that more than max_ratio of the site's pages hold, and adds `lines_dropped`.

    The page of a site with the lowest id keeps its copy, so that no passage is
    lost with its last copy, however many pages repeat it. Blank lines stay. A
    line counts once per page, and needs min_pages pages, which alone decides on
    small sites; the ratio keeps chance repeats of a very large site. Pages
    without a site form one site. A null text stays null. Other columns may have
    any name; an older `lines_dropped` is replaced.

    Lines travel as 64-bit hashes and are counted before the shuffle. Each page
    then gets the hashes that it has to drop, so a site's size burdens no task.
    """
    name = F.coalesce(F.col(site).cast("string"), F.lit(""))
    held = df.select(name.alias("site"), F.col(page).alias("page"), F.explode(
        F.array_distinct(F.transform(F.filter(F.split(text, "\n"), _has_text), lambda line: F.xxhash64(line)))).alias("line"))
    totals = df.groupBy(name.alias("site")).agg(F.count("*").alias("total"))
    repeated = (held.groupBy("site", "line").agg(F.count("*").alias("pages"), F.min("page").alias("first"))
                .where(F.col("pages") >= min_pages).join(totals, "site").where(F.col("pages") > max_ratio * F.col("total")))
    dropped = (held.join(repeated.select("site", "line", "first"), ["site", "line"]).where(~F.col("page").eqNullSafe(F.col("first")))
               .groupBy(F.col("site").alias("on_site"), F.col("page").alias("on_page")).agg(F.collect_set("line").alias("gone")))
    rows = df.select(F.struct("*").alias("row"), name.alias("site"), F.col(page).alias("page"))
    joined = rows.join(dropped, (F.col("site") == F.col("on_site")) & F.col("page").eqNullSafe(F.col("on_page")), "left")
    lines = F.split(F.col("row")[text], "\n")  # only after the join, or every text would travel twice
    kept = F.filter(lines, lambda line: ~(_has_text(line) & F.array_contains("gone", F.xxhash64(line))))
    out = joined.select("row", "gone", F.size(lines).alias("before"), F.when(F.col("gone").isNotNull(), kept).alias("kept"))
    cleaned = F.when(F.col("kept").isNull(), F.col("row")[text]).otherwise(F.array_join("kept", "\n"))
    return out.select(*[cleaned.alias(c) if c == text else F.col("row")[c].alias(c) for c in df.columns if c != "lines_dropped"],
                      F.when(F.col("kept").isNull(), 0).otherwise(F.col("before") - F.size("kept")).alias("lines_dropped"))
