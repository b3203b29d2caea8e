"""From raw documents to training sequences, stage by stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterflow import session
from meterflow.llm import jobs

STAGES = [
    ("toxicity", jobs.keep_civil),
    ("quality rules", jobs.keep_good),
    ("line dedup", jobs.drop_site_lines),
    ("near duplicates", jobs.keep_one_of_each),
    ("packing", jobs.pack_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies the stages to the documents table; each stage's result is written to the shared work folder and read again."""
    folder = session.work_dir(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
