"""Message templates with [[key]] tokens filled from ordered key-value lists.

Keys are applied one after another in list order, so a value may introduce a
token that a later key fills. A rendered message reports the tokens still
unfilled and the keys the original template never mentions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.functions.text import fill_tokens, tokens_in

# Subject of the bookkeeper's daily mail; [[recipient]] is filled at send time.
DAILY_SUMMARY_TEMPLATE = "[[recipient]]: [[count]] invoices dated [[date]], [[total]] in total"


def render_templates(rows: DataFrame, key: str = "row_key") -> DataFrame:
    """`rows` has (row_key, template, data array<struct<key, value>>); returns the filled text and checks."""
    rendered = fill_tokens(F.col("template"), F.col("data"))
    keys = F.transform("data", lambda e: e["key"])
    return rows.select(
        key, "template", rendered.alias("rendered"),
        tokens_in(rendered).alias("unfilled_tokens"),
        F.array_except(keys, tokens_in(F.col("template"))).alias("unused_keys"))
