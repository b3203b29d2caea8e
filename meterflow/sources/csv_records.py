"""CSV files as records with their position, read in splits of any size.

A quoted value may hold line breaks, so a line of a file isn't always a
record, and Spark's own reader gives such a file to one task. Here files are
read as lines, split as usual. A line begins a record if an even number of
quotes stands before it in its file. Quotes and record starts are counted per
split first; only those small counts are summed in file order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

CSV_OPTIONS = {"quote": '"', "escape": '"', "multiLine": "true"}


def csv_records(spark: SparkSession, pattern: str) -> DataFrame:
    """(path, record, text) of every record; record 1 is the file's header.

    Values are quoted with `"`, doubled inside a value. Lines end with a line
    feed, with or without a carriage return before it. Blank lines between
    records are no records.
    """
    lines = (spark.read.option("lineSep", "\n").text(pattern)
             .select(F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("split"),
                     F.monotonically_increasing_id().alias("line"), "value"))
    quotes = F.length(F.regexp_replace("value", '[^"]', ""))
    so_far = Window.partitionBy("path", "split").orderBy("line")
    earlier = so_far.rowsBetween(Window.unboundedPreceding, -1)
    # Whether quotes are open where a split begins isn't known yet, so record starts are counted for both cases.
    counted = lines.withColumn("open", F.coalesce(F.sum(quotes).over(earlier), F.lit(0)) % 2)
    shown = ~F.col("value").isin("", "\r")
    starts = lambda parity: F.coalesce(F.sum(F.when(shown & (F.col("open") == parity), 1)).over(so_far), F.lit(0))
    counted = counted.withColumns({"even": starts(0), "odd": starts(1), "quotes": quotes})

    splits = counted.groupBy("path", "split").agg(
        F.sum("quotes").alias("quotes"), F.max("even").alias("even"), F.max("odd").alias("odd"))
    before = Window.partitionBy("path").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("begins_open", F.coalesce(F.sum("quotes").over(before), F.lit(0)) % 2)
    own = F.when(F.col("begins_open") == 0, F.col("even")).otherwise(F.col("odd"))
    splits = splits.select("path", "split", "begins_open", F.coalesce(F.sum(own).over(before), F.lit(0)).alias("records_before"))

    placed = counted.join(splits, ["path", "split"])
    record = F.col("records_before") + F.when(F.col("begins_open") == 0, F.col("even")).otherwise(F.col("odd"))
    inside = F.col("open") != F.col("begins_open")
    text = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("split", "line", "value"))), lambda x: x["value"]), "\n")
    return (placed.where(shown | inside).groupBy("path", record.alias("record"))
            .agg(F.regexp_replace(text, "\r$", "").alias("text")))


def csv_values(records: DataFrame, columns: list[str]) -> DataFrame:
    """Each record's values of the named columns, found by its own file's header; an empty value is null.

    Returns (path, record, values), where `values` has one text per name, in
    the order given. A file whose header lacks a name stops the job.
    """
    headers = records.where("record = 1")
    width = headers.agg(F.max(F.length(F.regexp_replace("text", "[^,]", "")))).first()[0] or 0
    schema = ", ".join(f"c{i} string" for i in range(width + 1))
    cells = lambda text: F.array(*[F.from_csv(text, schema, CSV_OPTIONS)[f"c{i}"] for i in range(width + 1)])
    names = F.transform(cells(F.regexp_replace("text", "^\ufeff", "")), lambda c: F.trim(c))
    place = lambda name: F.when(F.array_contains("names", name), F.array_position("names", F.lit(name)).cast("int")).otherwise(
        F.raise_error(F.concat(F.lit(f"no column '{name}' in "), F.col("path"))).cast("int"))
    places = headers.select("path", names.alias("names")).select("path", F.array(*[place(c) for c in columns]).alias("places"))
    rows = records.where("record > 1").select("path", "record", cells(F.col("text")).alias("cells"))
    return rows.join(places, "path").select("path", "record", F.transform("places", lambda p: F.get("cells", p - 1)).alias("values"))
