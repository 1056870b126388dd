"""Exact deduplication of texts that no group of copies can overload.

Copies are combined in three stages.  Each input partition first merges its own
copies; what is left is merged per digest and salt, so that a text that makes up
much of the corpus is spread over ``salts`` groups; the winners of the salts are
then combined per digest.  Every stage groups by the whole text as well as by
its digest.  The decisions go back to the rows by digest, and by text too where
different texts share a digest.

Texts are equal when they are identical after lower-casing A to Z only.  Null
counts as empty, so null and empty texts are copies of each other.  The row with
the largest id stays; rows that repeat an id all carry the same decision.  Only
the id and the text are read, so other columns may have any name.
"""

from __future__ import annotations

import string

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tesserae.session import materialize
from tesserae.sources.tables import read_table

# One row per document: every row is in exactly one group.
EXACT_COPIES_SQL = """
WITH texts AS (
  SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS body
  FROM documents
)
SELECT doc_id,
       max(doc_id) OVER (PARTITION BY body) AS keep_id,
       count(*) OVER (PARTITION BY body) AS group_size,
       doc_id = max(doc_id) OVER (PARTITION BY body) AS kept,
       sha256(body) AS text_sha256
FROM texts
"""


def lower_ascii(text: F.Column) -> F.Column:
    """Lower-case A to Z and leave every other character; null gives the empty string."""
    filled = F.coalesce(text, F.lit(""))
    only_ascii = F.octet_length(filled) == F.char_length(filled)
    return F.when(only_ascii, F.lower(filled)).otherwise(
        F.translate(filled, string.ascii_uppercase, string.ascii_lowercase)
    )


def digest(body: F.Column) -> F.Column:
    return F.sha2(body, 256)


def merge_locally(texts: DataFrame, salts: int) -> DataFrame:
    """Copies within each input partition in one row; a text has at most ``salts`` rows in the result.

    Within a partition all copies have one salt, so they merge before they are shuffled.
    """
    return texts.groupBy("digest", F.spark_partition_id() % salts, "body").agg(
        F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")
    )


def copy_groups(docs: DataFrame, salts: int = 32) -> DataFrame:
    """One row per document: ``doc_id, keep_id, group_size, kept, text_sha256``."""
    body = lower_ascii(F.col("text"))
    texts = docs.select("doc_id", body.alias("body")).withColumn("digest", digest(F.col("body")))
    # One digest's texts meet in one task: at most ``salts`` rows for each.
    winners = (
        merge_locally(texts, salts)
        .repartition("digest")
        .groupBy("digest", "body")
        .agg(F.max("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"))
    )
    shared = F.count("*").over(Window.partitionBy("digest")) > 1
    decisions = materialize(
        winners.select(
            F.col("digest").alias("text_sha256"), "keep_id", "group_size", F.when(shared, F.col("body")).alias("only_for")
        )
    )
    # Different texts with one SHA-256 are not known to exist, so this side is as good as empty.
    clashes = decisions.filter("only_for IS NOT NULL").select(F.col("text_sha256").alias("clash")).distinct()
    rows = texts.join(F.broadcast(clashes), F.col("digest") == F.col("clash"), "left").select(
        "doc_id", "digest", F.when(F.col("clash").isNotNull(), F.col("body")).alias("body")
    )
    decided = rows.join(
        decisions, (F.col("digest") == F.col("text_sha256")) & F.col("body").eqNullSafe(F.col("only_for"))
    )
    kept = F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept")
    return decided.select("doc_id", "keep_id", "group_size", kept, "text_sha256")


def once_per_id(docs: DataFrame, kept: DataFrame, content: F.Column) -> DataFrame:
    """``kept`` rows of ``docs``, but of those that share an id and the same ``content`` only one."""
    repeated = docs.groupBy("doc_id").agg(F.count("*").alias("rows")).filter("rows > 1")
    repeated = materialize(repeated.select(F.col("doc_id").alias("repeated")))
    if repeated.isEmpty():
        return kept
    same_id = kept["doc_id"].eqNullSafe(repeated["repeated"])
    shared = next(name for name in map("content_{}".format, range(len(kept.columns) + 1)) if name not in kept.columns)
    once = kept.join(repeated, same_id, "left_semi").withColumn(shared, content).dropDuplicates(["doc_id", shared])
    return kept.join(repeated, same_id, "left_anti").union(once.drop(shared))


def without_copies(docs: DataFrame) -> DataFrame:
    """One document of each text, with all its columns.

    Of rows that repeat both the id and the text one stays, whichever comes first.
    """
    kept = copy_groups(docs).filter("kept").select(F.col("doc_id").alias("keep_id"))
    stays = docs.join(kept, docs["doc_id"].eqNullSafe(kept["keep_id"]), "left_semi")
    return once_per_id(docs, stays, digest(lower_ascii(F.col("text"))))


def copy_groups_job(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, the copy of its text that stays and how many copies there are."""
    return copy_groups(read_table(spark, folder, "documents"))
