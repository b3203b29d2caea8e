import datetime as dt

from meterflow.operators import digest as dg
from meterflow.operators import dimensions as d
from meterflow.operators.lookup import unique_name_lookup
from meterflow.sources import schemas as S
from tests.frames import frame, registry, ts


def listings(spark, rows):
    """rows: (snapshot_at, kind, id, name, workspace_id, seq)."""
    return frame(spark, S.PROCESS_LISTINGS, rows)


def workspaces(spark):
    return frame(spark, S.WORKSPACE_INFO, [("w1", "Prod", "https://h.example/acme/prod", ("Acme",)),
                                           ("w2", None, None, None)])


def test_upsert_assistant_listed_after_process_wins_and_target_rows_stay(spark):
    t1, t2 = ts("2025-01-20T06:00:00"), ts("2025-01-27T06:00:00")
    reg = registry(spark, [("10001", "o1", "w1", True), ("10002", "o2", "w2", None)])
    lst = listings(spark, [(t1, "process", "keep", "Old", "w1", 1), (t1, "process", "p1", "Old p1", "w1", 2),
                           (t2, "process", "p1", "New p1", "w1", 3), (t2, "assistant", "p1", "Asst p1", "w1", 4),
                           (t2, "process", "x", "Not synced", "w2", 5)])
    target = d.process_sync(lst.where(lst.snapshot_at < t2), reg, workspaces(spark))
    source = d.enrich(d.listings_at(lst, t2), reg, workspaces(spark))
    once = d.upsert(target, source, t2)
    twice = d.upsert(once, source, t2)
    got = {r["process_id"]: (r["process_name"], r["workspace_text_id"], r["client_name"], r["last_synced_at"])
           for r in once.collect()}
    assert got == {"keep": ("Old", "acme", "Acme", t1.replace(tzinfo=None)),
                   "p1": ("Asst p1", "acme", "Acme", t2.replace(tzinfo=None))}
    assert sorted(once.collect()) == sorted(twice.collect())


def test_sync_outcomes(spark):
    reg = registry(spark, [("1", "o", "w1", True), ("2", "o", None, True), ("3", "o", "w9", True),
                           ("4", "o", "w1", None)])
    row = d.sync_outcomes(reg, workspaces(spark)).collect()[0]
    assert (row["synced"], row["skipped"], row["failed"], row["success"]) == (1, 1, 2, False)


def test_positions_are_global_and_ordered(spark):
    t = ts("2025-01-27T06:00:00")
    reg = registry(spark, [("1", "o", "w1", True), ("2", "o", "w2", True)])
    lst = listings(spark, [(t, "assistant", "a", "A", "w1", 1), (t, "process", "b", "B", "w1", 9),
                           (t, "process", "c", "C", "w2", 2), (t, "process", "b", "B", "w1", 3)])
    got = [(r["ord"], r["seq"]) for r in d.process_union(lst, reg, t).orderBy("ord").collect()]
    assert got == [(1, 3), (2, 9), (3, 1), (4, 2)]


def prs(spark, rows):
    """rows: (repo, number, author, merged_at, base, seq, files)."""
    return frame(spark, S.PULL_REQUESTS, [
        (seq, repo, n, f"Title {n}", " body \n", "closed", base, merged, (author, None), files, seq)
        for repo, n, author, merged, base, seq, files in rows])


def reviews(spark, rows):
    """rows: (repo, number, login, state)."""
    return frame(spark, S.PR_REVIEWS, [(i, r, n, st, (l, l.upper()), None) for i, (r, n, l, st) in enumerate(rows)])


def test_previous_month_window_ignores_merge_order(spark):
    p = prs(spark, [("r", 1, "a", ts("2024-10-01T00:00:00"), "main", 1, []),
                    ("r", 2, "a", ts("2024-12-31T23:59:59"), "main", 2, []),
                    ("r", 3, "a", ts("2025-01-01T00:00:00"), "main", 3, []),
                    ("r", 4, "a", ts("2024-12-15T00:00:00"), "main ", 4, [])])
    got = [r["number"] for r in dg.merged_prs_in_month(p, dt.date(2025, 1, 10)).collect()]
    assert got == [2]


def test_approvers_exclude_author_and_repeat_approvals(spark):
    p = prs(spark, [("r", 1, "ann", ts("2024-12-10T00:00:00"), "main", 1, ["src/billing/x.py", "docs/a.md"])])
    rv = reviews(spark, [("r", 1, "ann", "APPROVED"), ("r", 1, "zed", "APPROVED"), ("r", 1, "zed", "APPROVED"),
                         ("r", 1, "amy", "APPROVED"), ("r", 1, "bob", "COMMENTED"), ("r", 1, "cat", "approved")])
    names = dg.display_names(p, rv)
    row = dg.pr_approvers(p, rv, names).collect()[0]
    assert row["approver_logins"] == ["amy", "zed"] and row["approver_names"] == ["AMY", "ZED"]
    roles = {r["login"]: r["role"] for r in dg.contributor_roles(p, rv, names).collect()}
    assert roles == {"ann": "(A)", "amy": "(R)", "zed": "(R)"}
    comps = [(r["component"], r["number"]) for r in dg.component_digest(p).collect()]
    assert comps == [("billing", 1)]


def test_unique_name_lookup_prefix_is_literal(spark):
    catalog = spark.createDataFrame([("w", "1", "Minutes"), ("w", "2", "Old Minutes"), ("w", "3", "a.c"),
                                     ("w", "4", "abc")], "workspace_id string, id string, name string")
    requests = spark.createDataFrame([("w", "Min"), ("w", "a."), ("w", "Zed"), ("w", "")],
                                     "workspace_id string, name string")
    got = {(r["name"], r["mode"]): (r["status"], r["candidates"], r["matched_id"])
           for r in unique_name_lookup(requests, catalog).collect()}
    assert got[("Min", "prefix")] == ("found", 1, "1")
    assert got[("Min", "exact")] == ("missing", 0, None)
    assert got[("a.", "prefix")] == ("found", 1, "3")
    assert got[("Zed", "prefix")] == ("missing", 0, None)
    assert got[("", "prefix")] == ("ambiguous", 4, None)
