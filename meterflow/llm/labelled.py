"""Labelled documents for training, found without moving the other documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sample(docs: DataFrame, labels: DataFrame, label: str, max_rows: int, id: str = "doc_id") -> DataFrame:
    """The documents of about max_rows labelled ids of each class (0 and 1), or of all if there are fewer, with their label.

    The ids are chosen by their hash from the labels alone. They are so few that
    they are sent to where the documents lie, and no text is shuffled. Null ids
    and labels are left out; an id labelled both ways comes with both labels.
    """
    known = labels.where(F.col(id).isNotNull() & F.col(label).isin(0, 1)).select(id, label).distinct()
    share = F.lit(0.0)
    for row in known.groupBy(label).count().collect():
        share = F.when(F.col(label) == row[label], min(1.0, max_rows / row["count"])).otherwise(share)
    chosen = known.where(F.pmod(F.xxhash64(id), F.lit(1000003)) < share * 1000003)
    return docs.join(F.broadcast(chosen), id)
