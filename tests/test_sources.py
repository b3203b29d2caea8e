import os

import pytest
from pyspark.sql.types import LongType, StringType, StructField, StructType
from meterflow.sources.pages import BARE, DATA, QUERY_RESPONSE, TASKS, VALUE, paged_json_scan
from meterflow.sources.registry import client_registry_scan
from tests.frames import registry

RECORD = StructType([StructField("id", StringType()), StructField("seq", LongType())])


@pytest.mark.parametrize("envelope,body", [
    (DATA, '{"data": [{"id": "a", "seq": 1}, {"id": "b", "seq": 2}], "has_more": false}'),
    (TASKS, '{"tasks": [{"id": "a", "seq": 1}, {"id": "b", "seq": 2}], "last_page": true}'),
    (VALUE, '{"value": [{"id": "a", "seq": 1}, {"id": "b", "seq": 2}], "@odata.nextLink": "x"}'),
    (QUERY_RESPONSE, '{"QueryResponse": {"Invoice": [{"id": "a", "seq": 1}, {"id": "b", "seq": 2}]}}'),
    (BARE, '[{"id": "a", "seq": 1}, {"id": "b", "seq": 2}]'),
])
def test_page_envelopes_keep_arrival_order(spark, envelope, body):
    pages = spark.createDataFrame([(1, body), (2, "{}" if envelope != BARE else "[]")], "page long, body string")
    got = [(r["page"], r["pos"], r["id"]) for r in
           paged_json_scan(pages, envelope, RECORD, "Invoice").orderBy("page", "pos").collect()]
    assert got == [(1, 0, "a"), (1, 1, "b")]


def test_registry_lookup_and_empty_registry_stays_typed(spark):
    reg = registry(spark, [("10001", "", None, None), ("10002", "o", "w", True)])
    got = client_registry_scan(reg, ["10001"]).collect()
    assert [(r["client_number"], r["organization_id"], r["workspace_id"], r["has_api_key"]) for r in got] == [
        ("10001", "", None, None)]
    empty = client_registry_scan(registry(spark, []))
    assert empty.count() == 0 and empty.columns == ["client_number", "organization_id", "workspace_id", "has_api_key"]
