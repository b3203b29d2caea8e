"""Landed API response pages flattened into records with their arrival order.

Paged APIs wrap their records in different envelopes. Pages are landed as
(page, body) rows of raw JSON; a scan parses each body with the declared
record schema and explodes the record array, keeping (page, pos) so "first"
and "last" keep meaning the API's order. A page without the array yields no
records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, StringType, StructField, StructType

# Envelope shapes: the field holding the record array and the paging fields beside it.
DATA = "data"                    # {"data": [...], "has_more": bool, "next": str}
TASKS = "tasks"                  # {"tasks": [...], "last_page": bool}
VALUE = "value"                  # {"value": [...], "@odata.nextLink": str}
QUERY_RESPONSE = "query_response"  # {"QueryResponse": {"<Entity>": [...]}}
BARE = "array"                   # [...]


def envelope_schema(envelope: str, record: StructType, entity: str | None = None):
    records = ArrayType(record)
    if envelope == DATA:
        return StructType([StructField("data", records), StructField("has_more", BooleanType()),
                           StructField("next", StringType())])
    if envelope == TASKS:
        return StructType([StructField("tasks", records), StructField("last_page", BooleanType())])
    if envelope == VALUE:
        return StructType([StructField("value", records), StructField("@odata.nextLink", StringType())])
    if envelope == QUERY_RESPONSE:
        if not entity:
            raise ValueError("a QueryResponse envelope needs the entity name")
        return StructType([StructField("QueryResponse", StructType([StructField(entity, records)]))])
    if envelope == BARE:
        return records
    raise ValueError(f"unknown envelope {envelope!r}")


def records_of(parsed, envelope: str, entity: str | None = None):
    if envelope == DATA:
        return parsed["data"]
    if envelope == TASKS:
        return parsed["tasks"]
    if envelope == VALUE:
        return parsed["value"]
    if envelope == QUERY_RESPONSE:
        return parsed["QueryResponse"][entity]
    return parsed


def paged_json_scan(pages: DataFrame, envelope: str, record: StructType, entity: str | None = None,
                    page_col: str = "page", body_col: str = "body") -> DataFrame:
    """Flatten (page, body) rows into (page, pos, <record fields>) rows."""
    parsed = F.from_json(F.col(body_col), envelope_schema(envelope, record, entity))
    return (pages.select(F.col(page_col).alias("page"), records_of(parsed, envelope, entity).alias("_r"))
            .select("page", F.posexplode("_r").alias("pos", "_rec"))
            .select("page", "pos", "_rec.*"))
