"""Labelled documents for fitting classifiers: the held-out split and bounded samples."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: F.Column) -> F.Column:
    """Whether a document is kept for measuring: a fifth of all, by the CRC-32 of its id as text."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, max_rows: int) -> DataFrame:
    """``doc_id, text, label`` of at most ``max_rows`` labelled documents that are not held out.

    The sample is the same in every run.  Labels other than 0 and 1, and labels
    of unknown documents, are left out; repeated labels count once.
    """
    known = labels.filter(F.col(label).isin(0, 1) & ~held_out(F.col("doc_id")))
    one_each = known.groupBy("doc_id").agg(F.max(label).cast("double").alias("label"))
    chosen = one_each.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    # Two numbers for each of at most max_rows rows.
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")


def logistic(total: F.Column) -> F.Column:
    return 1 / (1 + F.exp(-total))
