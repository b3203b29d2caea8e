"""Digest summaries written by a language model, called per (repository, month) in batches.

The model client is a caller-supplied function `summarize(prompts, style)`
taking a pandas Series of prompts and returning a Series of replies; it runs
inside `mapInPandas`, so calls are spread over executors in Arrow batches and
a slow model never blocks the driver. Replies often arrive wrapped in
Markdown code fences, which are stripped.
"""

from __future__ import annotations

import html
import re
from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.functions.text import strip_code_fences

Summarizer = Callable[[pd.Series, str], pd.Series]

HTML_INSTRUCTIONS = (
    "Summarise these merged pull requests for a monthly engineering update. Group them by the part of "
    "the system they change, keep every title as written, and mark each person as (A) author, (R) "
    "reviewer or (A/R) both. Answer with an HTML fragment only.")
MARKDOWN_INSTRUCTIONS = (
    "Summarise these merged pull requests as a changelog entry. Group them by the part of the system "
    "they change, keep every title as written, and answer in Markdown only.")


def prompts(digests: DataFrame) -> DataFrame:
    """One HTML and one Markdown prompt per (repo, month) from the digest text."""
    body = F.concat(F.lit("\n\nRepository: "), F.col("repo"), F.lit("\nMonth: "), F.col("month"),
                    F.lit("\n\n"), F.col("digest_text"))
    return digests.select("repo", "month",
                          F.concat(F.lit(HTML_INSTRUCTIONS), body).alias("html_prompt"),
                          F.concat(F.lit(MARKDOWN_INSTRUCTIONS), body).alias("markdown_prompt"))


def offline_summarizer(prompts: pd.Series, style: str) -> pd.Series:
    """A deterministic stand-in for a hosted model: lists the digest lines of each prompt.

    Used when no model client is configured; it keeps the job runnable
    without network access.
    """
    def one(prompt: str) -> str:
        lines = [" ".join(("PR #" + chunk).split()) for chunk in re.split(r"(?m)^PR #", prompt)[1:]]
        if style == "html":
            return "```html\n<ul>" + "".join(f"<li>{html.escape(l)}</li>" for l in lines) + "</ul>\n```"
        return "```markdown\n" + "\n".join(f"- {l}" for l in lines) + "\n```"
    return prompts.map(one)


def batch_summarize(digests: DataFrame, summarize: Summarizer | None = None) -> DataFrame:
    """Ask the model for an HTML and a Markdown summary per (repo, month); code fences are stripped."""
    fn = summarize or offline_summarizer

    def call(batches):
        for pdf in batches:
            yield pd.DataFrame({
                "repo": pdf["repo"], "month": pdf["month"],
                "html_reply": fn(pdf["html_prompt"], "html").astype(str),
                "markdown_reply": fn(pdf["markdown_prompt"], "markdown").astype(str),
            })

    replies = prompts(digests).mapInPandas(
        call, "repo string, month string, html_reply string, markdown_reply string")
    return replies.select("repo", "month", strip_code_fences("html_reply").alias("html_summary"),
                          strip_code_fences("markdown_reply").alias("markdown_summary"))
