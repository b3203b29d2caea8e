import os

import pandas as pd

from meterflow.operators.summaries import batch_summarize
from meterflow.plans import digest as digest_jobs


def test_model_replies_lose_their_code_fences(spark):
    digests = spark.createDataFrame([("r", "2024-12", "PR #1: A | Author: x | Reviewers:  | Description: ")],
                                    "repo string, month string, digest_text string")

    def fake_model(prompts: pd.Series, style: str) -> pd.Series:
        # Stand-in replies shaped like a model's, fenced as models often answer.
        return prompts.map(lambda p: f"```{style}\n<p>{style} summary</p>\n```" if "PR #1" in p else "")

    row = batch_summarize(digests, fake_model).collect()[0]
    assert row["html_summary"] == "<p>html summary</p>" and row["markdown_summary"] == "<p>markdown summary</p>"


def test_changelog_rerun_keeps_one_section_per_month(spark, sf001, scratch):
    store = os.path.join(scratch, "changelog")
    first = {r["repo"]: r for r in digest_jobs.digest_changelog(spark, sf001, store=store).collect()}
    again = {r["repo"]: r for r in digest_jobs.digest_changelog(spark, sf001, store=store).collect()}
    assert first.keys() == again.keys()
    for repo, row in again.items():
        assert row["page"] == first[repo]["page"]
        headings = [l for l in row["page"].split("\n") if l.startswith("## ")]
        assert len(headings) == row["months"] == len(set(headings))
        months = [l for l in headings]
        assert months == sorted(months, key=lambda h: pd.Timestamp(h[3:]), reverse=True)


def test_monthly_digest_mails_once(spark, sf001, scratch):
    out = os.path.join(scratch, "digest")
    digest_jobs.monthly_digest(spark, sf001, out_dir=out)
    rows = digest_jobs.monthly_digest(spark, sf001, out_dir=out).collect()
    mail = spark.read.parquet(os.path.join(out, "mail")).collect()
    assert len(mail) == len(rows) > 0
    assert all(r["markdown"].startswith("## December 2024") for r in rows)
