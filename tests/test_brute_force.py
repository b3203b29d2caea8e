"""Randomised rows checked against plain-Python versions of the same rules."""

import datetime as dt
import random
import re
from meterflow.operators.lookup import unique_name_lookup
from meterflow.operators.scope import client_scope
from meterflow.operators.templates import render_templates


def test_name_lookup_matches_brute_force(spark):
    rng = random.Random(5)
    alphabet = ["a", "b", ".", "*", "(", " ", "A"]
    word = lambda n: "".join(rng.choice(alphabet) for _ in range(rng.randint(1, n)))
    catalog = [(rng.choice(["w1", "w2"]), f"id{i}", word(4)) for i in range(120)]
    requests = sorted({(rng.choice(["w1", "w2"]), word(3)) for _ in range(80)})
    cat_df = spark.createDataFrame(catalog, "workspace_id string, id string, name string")
    req_df = spark.createDataFrame(requests, "workspace_id string, name string")
    got = {(r["workspace_id"], r["name"], r["mode"]): (r["status"], r["candidates"], r["matched_id"])
           for r in unique_name_lookup(req_df, cat_df).collect()}
    want = {}
    for ws, name in requests:
        for mode in ("exact", "prefix"):
            ids = {i for w, i, n in catalog if w == ws and (n == name if mode == "exact" else n.startswith(name))}
            status = "found" if len(ids) == 1 else ("missing" if not ids else "ambiguous")
            want[(ws, name, mode)] = (status, len(ids), next(iter(ids)) if len(ids) == 1 else None)
    assert got == want
