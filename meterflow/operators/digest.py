"""The monthly change digest: last month's merged pull requests per repository.

People are shown by display name; approvers are the distinct reviewers with an
APPROVED review other than the author, sorted by login. Pull requests are
grouped by the code components their changed files touch. Every aggregate is
per pull request or per (repository, month), so the work spreads across
repositories and months.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.functions.periods import add_months, utc_midnight
from meterflow.functions.text import html_escape, strip_whitespace

APPROVED = "APPROVED"
# Paths that describe no code component: documentation, tests and configuration.
IGNORED_PREFIXES = ("docs/", "tests/", "config/")
IGNORED_SUFFIXES = (".md", ".yaml", ".yml")
# Leading folders that are not components themselves.
COMPONENT_ROOTS = r"^(src/|vendor/[^/]+/)"


def previous_month(run_date: dt.date) -> tuple[dt.datetime, dt.datetime]:
    """[first day of the previous UTC month, first day of the run month)."""
    first = run_date.replace(day=1)
    return utc_midnight(add_months(first, -1)), utc_midnight(first)


def merged_prs(pull_requests: DataFrame, branch: str = "main", window=None) -> DataFrame:
    """Closed pull requests merged into `branch` (exact name), optionally within [start, end)."""
    prs = pull_requests.where((F.col("state") == "closed") & (F.col("base") == F.lit(branch))
                              & F.col("merged_at").isNotNull())
    if window is not None:
        prs = prs.where((F.col("merged_at") >= F.lit(window[0])) & (F.col("merged_at") < F.lit(window[1])))
    return prs


def merged_prs_in_month(pull_requests: DataFrame, run_date: dt.date, branch: str = "main") -> DataFrame:
    return merged_prs(pull_requests, branch, previous_month(run_date)).select(
        "repo", "number", "title", F.col("user.login").alias("author_login"), "merged_at", "seq")


def display_names(pull_requests: DataFrame, reviews: DataFrame) -> DataFrame:
    """Login -> display name: the smallest non-empty name seen for the login, else the login."""
    people = (pull_requests.select(F.col("user.login").alias("login"), F.col("user.name").alias("name"))
              .unionByName(reviews.select(F.col("user.login").alias("login"), F.col("user.name").alias("name")))
              .where(F.col("login").isNotNull()))
    usable = F.when(F.col("name") != F.lit(""), F.col("name"))
    return (people.groupBy("login").agg(F.min(usable).alias("name"))
            .select("login", F.coalesce("name", "login").alias("display_name")))


def approvals(prs: DataFrame, reviews: DataFrame) -> DataFrame:
    """(repo, number, login) of distinct approvers of each pull request other than its author."""
    authors = prs.select("repo", "number", F.col("user.login").alias("author"))
    approved = reviews.where((F.col("state") == APPROVED) & F.col("user.login").isNotNull()).select(
        "repo", "number", F.col("user.login").alias("login"))
    return (approved.join(authors, ["repo", "number"], "inner")
            .where(F.col("login") != F.col("author"))
            .select("repo", "number", "login").distinct())


def pr_approvers(prs: DataFrame, reviews: DataFrame, names: DataFrame) -> DataFrame:
    """Per pull request: approver logins sorted by code point, and their display names in that order."""
    named = approvals(prs, reviews).join(names, "login", "left")
    per_pr = (named.groupBy("repo", "number")
              .agg(F.array_sort(F.collect_list(F.struct("login", F.coalesce("display_name", "login").alias("n"))))
                   .alias("a")))
    return (prs.select("repo", "number").join(per_pr, ["repo", "number"], "left")
            .select("repo", "number",
                    F.coalesce(F.transform("a", lambda x: x["login"]), F.array().cast("array<string>"))
                    .alias("approver_logins"),
                    F.coalesce(F.transform("a", lambda x: x["n"]), F.array().cast("array<string>"))
                    .alias("approver_names")))


def pr_lines(prs: DataFrame, reviews: DataFrame, names: DataFrame) -> DataFrame:
    """One digest line per pull request (with seq, month and author login kept for ordering)."""
    approvers = pr_approvers(prs, reviews, names)
    author = names.select(F.col("login").alias("author_login"), F.col("display_name").alias("author_name"))
    base = (prs.select("repo", "number", "title", "body", "seq", "merged_at", F.col("user.login").alias("author_login"))
            .join(approvers, ["repo", "number"], "left")
            .join(author, "author_login", "left"))
    line = F.concat(
        F.lit("PR #"), F.col("number").cast("string"), F.lit(": "), F.col("title"),
        F.lit(" | Author: "), F.coalesce("author_name", "author_login"),
        F.lit(" | Reviewers: "), F.array_join(F.coalesce("approver_names", F.array().cast("array<string>")), ", "),
        F.lit(" | Description: "), strip_whitespace(F.coalesce("body", F.lit(""))))
    return base.select("repo", "number", "title", "seq", "author_login", "approver_logins",
                       F.date_format("merged_at", "yyyy-MM").alias("month"), line.alias("line"))


def ordered_join(col: str, order: str, sep: str) -> Column:
    return F.expr(f"listagg({col}, '{sep}') WITHIN GROUP (ORDER BY {order})")


def pr_digest_text(lines: DataFrame, by=("repo",)) -> DataFrame:
    """Per repository (and month when asked): the digest lines joined in merge-list order."""
    return (lines.groupBy(*by)
            .agg(F.count("*").alias("pr_count"), ordered_join("line", "seq", "\\n").alias("digest_text")))


def component_of(path: Column) -> Column:
    """Component a changed file belongs to, or null for documentation, tests and configuration."""
    ignored = F.lit(False)
    for p in IGNORED_PREFIXES:
        ignored = ignored | path.startswith(p)
    for s in IGNORED_SUFFIXES:
        ignored = ignored | path.endswith(s)
    rest = F.regexp_replace(path, COMPONENT_ROOTS, "")
    return F.when(~ignored, F.split_part(rest, F.lit("/"), F.lit(1)))


def component_digest(prs: DataFrame) -> DataFrame:
    files = prs.select("repo", "number", "title", "seq", F.col("merged_at"),
                       F.explode("changed_files").alias("path"))
    return (files.select("repo", component_of(F.col("path")).alias("component"), "number", "title", "seq",
                         F.date_format("merged_at", "yyyy-MM").alias("month"))
            .where(F.col("component").isNotNull())
            .dropDuplicates(["repo", "component", "number"]))


def contributor_roles(prs: DataFrame, reviews: DataFrame, names: DataFrame) -> DataFrame:
    """Each person in a repository's digest tagged (A) author, (R) reviewer or (A/R) both."""
    authors = prs.select("repo", F.col("user.login").alias("login"), F.lit(True).alias("a"), F.lit(False).alias("r"))
    reviewers = approvals(prs, reviews).select("repo", "login", F.lit(False).alias("a"), F.lit(True).alias("r"))
    people = (authors.unionByName(reviewers).groupBy("repo", "login")
              .agg(F.bool_or("a").alias("a"), F.bool_or("r").alias("r")))
    role = F.when(F.col("a") & F.col("r"), F.lit("(A/R)")).when(F.col("a"), F.lit("(A)")).otherwise(F.lit("(R)"))
    return (people.join(names, "login", "left")
            .select("repo", "login", F.coalesce("display_name", "login").alias("display_name"), role.alias("role")))


def markdown_sections(prs: DataFrame, reviews: DataFrame, names: DataFrame) -> DataFrame:
    """Per (repository, month): a '## <Month Year>' section listing pull requests by component."""
    comp = component_digest(prs)
    items = comp.select("repo", "month", "component", "seq",
                        F.format_string("- %s (#%s)", F.col("title"), F.col("number").cast("string")).alias("item"))
    blocks = (items.groupBy("repo", "month", "component")
              .agg(ordered_join("item", "seq", "\\n").alias("items"))
              .select("repo", "month", "component",
                      F.concat(F.lit("### "), F.col("component"), F.lit("\n"), F.col("items")).alias("block")))
    body = blocks.groupBy("repo", "month").agg(ordered_join("block", "component", "\\n\\n").alias("body"))
    monthly = prs.withColumn("month", F.date_format("merged_at", "yyyy-MM"))
    roles = _monthly_roles(monthly, reviews, names)
    heading = F.concat(F.lit("## "), F.date_format(F.to_date(F.concat(F.col("month"), F.lit("-01"))), "MMMM yyyy"))
    counts = monthly.groupBy("repo", "month").agg(F.count("*").alias("pr_count"))
    return (counts.join(body, ["repo", "month"], "left").join(roles, ["repo", "month"], "left")
            .select("repo", "month", "pr_count",
                    F.concat_ws("\n\n", heading, F.col("body"),
                                F.concat(F.lit("Contributors: "), F.col("people"))).alias("section")))


def _monthly_roles(monthly: DataFrame, reviews: DataFrame, names: DataFrame) -> DataFrame:
    authors = monthly.select("repo", "month", F.col("user.login").alias("login"), F.lit(True).alias("a"),
                             F.lit(False).alias("r"))
    months = monthly.select("repo", "number", "month")
    reviewers = (approvals(monthly, reviews).join(months, ["repo", "number"])
                 .select("repo", "month", "login", F.lit(False).alias("a"), F.lit(True).alias("r")))
    people = (authors.unionByName(reviewers).groupBy("repo", "month", "login")
              .agg(F.bool_or("a").alias("a"), F.bool_or("r").alias("r"))
              .join(names, "login", "left"))
    role = F.when(F.col("a") & F.col("r"), F.lit("(A/R)")).when(F.col("a"), F.lit("(A)")).otherwise(F.lit("(R)"))
    tagged = people.select("repo", "month", "login",
                           F.concat_ws(" ", F.coalesce("display_name", "login"), role).alias("tag"))
    return tagged.groupBy("repo", "month").agg(ordered_join("tag", "login", ", ").alias("people"))


def changelog_pages(sections: DataFrame) -> DataFrame:
    """Per repository: every month's section, newest month first."""
    return (sections.groupBy("repo")
            .agg(F.count("*").alias("months"), F.max("month").alias("latest_month"),
                 ordered_join("section", "month DESC", "\\n\\n").alias("page")))


def html_digest(lines: DataFrame) -> DataFrame:
    """Per (repository, month): an HTML list of the digest lines for the mail body."""
    items = lines.select("repo", "month", "seq",
                         F.concat(F.lit("<li>"), html_escape(F.col("line")), F.lit("</li>")).alias("li"))
    return (items.groupBy("repo", "month")
            .agg(F.concat(F.lit("<ul>"), ordered_join("li", "seq", ""), F.lit("</ul>")).alias("html")))
