"""Monthly change digest jobs over pull requests and reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.functions.periods import as_date
from meterflow.operators import digest as dg
from meterflow.operators.summaries import batch_summarize as summarize_batches
from meterflow.session import join_path, work_dir
from meterflow.sinks.outbox import Outbox
from meterflow.sinks.snapshots import SnapshotTable
from meterflow.sinks.tables import run_concurrently
from meterflow.sources.landed import LandedTables

RUN_DATE = "2025-01-10"


def _month_prs(t: LandedTables, run_date, branch: str) -> DataFrame:
    return dg.merged_prs(t.pull_requests, branch, dg.previous_month(as_date(run_date)))


def merged_prs_in_month(spark: SparkSession, root: str, run_date=RUN_DATE, branch: str = "main") -> DataFrame:
    """Pull requests merged into the branch during the month before the run date."""
    return dg.merged_prs_in_month(LandedTables(spark, root).pull_requests, as_date(run_date), branch)


def display_names(spark: SparkSession, root: str) -> DataFrame:
    """Display name of every author and reviewer login."""
    t = LandedTables(spark, root)
    return dg.display_names(t.pull_requests, t.pr_reviews)


def pr_approvers(spark: SparkSession, root: str, run_date=RUN_DATE, branch: str = "main") -> DataFrame:
    """Distinct approvers of each pull request merged last month, by login."""
    t = LandedTables(spark, root)
    return dg.pr_approvers(_month_prs(t, run_date, branch), t.pr_reviews, dg.display_names(t.pull_requests, t.pr_reviews))


def pr_digest_text(spark: SparkSession, root: str, run_date=RUN_DATE, branch: str = "main") -> DataFrame:
    """The structured text of last month's merged pull requests, per repository."""
    t = LandedTables(spark, root)
    names = dg.display_names(t.pull_requests, t.pr_reviews)
    return dg.pr_digest_text(dg.pr_lines(_month_prs(t, run_date, branch), t.pr_reviews, names))


def component_digest(spark: SparkSession, root: str, run_date=RUN_DATE, branch: str = "main") -> DataFrame:
    """Last month's merged pull requests grouped by the components they touch."""
    t = LandedTables(spark, root)
    return dg.component_digest(_month_prs(t, run_date, branch)).select("repo", "component", "number", "title")


def contributor_roles(spark: SparkSession, root: str, run_date=RUN_DATE, branch: str = "main") -> DataFrame:
    """Authors and reviewers of each repository's monthly digest."""
    t = LandedTables(spark, root)
    return dg.contributor_roles(_month_prs(t, run_date, branch), t.pr_reviews,
                                dg.display_names(t.pull_requests, t.pr_reviews))


def digest_changelog(spark: SparkSession, root: str, run_date=None, branch: str = "main", store: str | None = None) -> DataFrame:
    """Each repository's changelog page: one '## <Month Year>' section per month with merges, newest first.

    Sections are kept per month. With a `run_date`, only the month before it is
    read and its sections are replaced, all others stay as they are; without
    one, the page is built anew from the whole history.
    """
    t = LandedTables(spark, root)
    sections = join_path(store or work_dir(spark, "changelog"), "sections")
    if run_date is None:
        rows = _sections(t, dg.merged_prs(t.pull_requests, branch))
        rows.hint("rebalance", "month").write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("month").parquet(sections)
    else:
        month = dg.previous_month(as_date(run_date))
        rows = _sections(t, dg.merged_prs(t.pull_requests, branch, month))
        rows.drop("month").write.mode("overwrite").parquet(join_path(sections, f"month={month[0]:%Y-%m}"))
    return dg.changelog_pages(spark.read.schema(rows.schema).parquet(sections))


def _sections(t: LandedTables, prs: DataFrame) -> DataFrame:
    return dg.markdown_sections(prs, t.pr_reviews, dg.display_names(t.pull_requests, t.pr_reviews))


def batch_summarize(spark: SparkSession, root: str, branch: str = "main", summarize=None) -> DataFrame:
    """Model-written HTML and Markdown summaries per repository and month of merges."""
    t = LandedTables(spark, root)
    names = dg.display_names(t.pull_requests, t.pr_reviews)
    lines = dg.pr_lines(dg.merged_prs(t.pull_requests, branch), t.pr_reviews, names)
    return summarize_batches(dg.pr_digest_text(lines, ("repo", "month")), summarize)


def monthly_digest(spark: SparkSession, root: str, run_date=RUN_DATE, branch: str = "main",
                   out_dir: str | None = None, recipients=()) -> DataFrame:
    """Publish last month's digest per repository: mail it once and prepend it to the changelog.

    Returns one row per repository with merges: the month, the digest text,
    the HTML mail body and the Markdown changelog section. Nothing is produced
    for a month without merges.
    """
    t = LandedTables(spark, root)
    names = dg.display_names(t.pull_requests, t.pr_reviews)
    prs = _month_prs(t, run_date, branch)
    lines = dg.pr_lines(prs, t.pr_reviews, names)
    text = dg.pr_digest_text(lines, ("repo", "month"))
    sections = dg.markdown_sections(prs, t.pr_reviews, names).drop("pr_count")
    digest = (text.join(dg.html_digest(lines), ["repo", "month"]).join(sections, ["repo", "month"])
              .select("repo", "month", "pr_count", "digest_text", "html", F.col("section").alias("markdown")))
    out = out_dir or work_dir(spark, "digest")
    published = SnapshotTable(spark, join_path(out, "digests")).publish(digest)
    to = ", ".join(r.strip() for r in recipients if r.strip())
    mail = published.select(F.lit("mail_digest").alias("action"), "repo", "month", F.lit(to).alias("recipients"),
                            "html")
    changelog = SnapshotTable(spark, join_path(out, "changelog"))

    def prepend_sections():
        existing = changelog.read()
        new = published.select("repo", "month", "pr_count", F.col("markdown").alias("section"))
        if existing is not None:
            new = existing.join(new.select("repo", "month"), ["repo", "month"], "left_anti").unionByName(new)
        changelog.publish(new)

    run_concurrently(lambda: Outbox(spark, join_path(out, "mail"), ["action", "repo", "month"]).append(mail),
                     prepend_sections)
    return published
