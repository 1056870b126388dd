"""Token totals of a corpus under every context limit, from an exact length histogram.

Documents are counted by encoded length.  Suffix sums over the lengths, longest
first, then answer for each length taken as a limit: how many documents reach
it, how many tokens remain if longer documents are truncated there, and which
quantile it is.  The histogram has one row per distinct length, so it stays
small however many documents there are.

Null text counts as empty, with length 0; repeated rows count as often as they
occur; an empty table gives an empty histogram.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tesserae.llm.byte_bpe import default_ranks_path
from tesserae.llm.vocabulary import token_ids
from tesserae.sources.tables import read_table


def token_count(text: F.Column, ranks_path: str | None = None) -> F.Column:
    """Number of tokens of a text column."""
    path = ranks_path or default_ranks_path()

    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        return pa.array([len(token_ids(text.as_py(), path)) for text in texts], pa.int64())

    return count(text)


def length_histogram(docs: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """One row per encoded length, with the totals that hold if it is the context limit.

    ``n_tokens`` the length; ``documents`` of that length; ``documents_longer``;
    ``tokens_kept`` when every longer document is truncated to it;
    ``tokens_cut`` by that; ``share_within`` the share of documents it holds whole.
    """
    counts = docs.select(token_count(F.col("text"), ranks_path).alias("n_tokens")).groupBy("n_tokens")
    lengths = counts.agg(F.count("*").alias("documents"))
    # Over distinct lengths, not documents: at most as many rows as the longest document has tokens.
    longer = Window.orderBy(F.desc("n_tokens")).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    tokens = F.col("n_tokens") * F.col("documents")
    return (
        lengths.withColumn("documents_longer", F.coalesce(F.sum("documents").over(longer), F.lit(0)))
        .withColumn("_longer_tokens", F.coalesce(F.sum(tokens).over(longer), F.lit(0)))
        .withColumn("tokens_cut", F.col("_longer_tokens") - F.col("documents_longer") * F.col("n_tokens"))
        .withColumn("tokens_kept", F.sum(tokens).over(everything) - F.col("tokens_cut"))
        .withColumn("share_within", 1 - F.col("documents_longer") / F.sum("documents").over(everything))
        .select("n_tokens", "documents", "documents_longer", "tokens_kept", "tokens_cut", "share_within")
    )


def at_limits(histogram: DataFrame, limits: list[int]) -> DataFrame:
    """Totals for chosen context limits, whether or not a document has that length."""
    spark = histogram.sparkSession
    wanted = spark.createDataFrame([(limit,) for limit in limits], "context_limit bigint")
    kept = F.least("n_tokens", "context_limit") * F.col("documents")
    return (
        histogram.join(F.broadcast(wanted))
        .groupBy("context_limit")
        .agg(
            F.sum(kept).alias("tokens_kept"),
            F.sum(F.col("n_tokens") * F.col("documents") - kept).alias("tokens_cut"),
            F.sum(F.when(F.col("n_tokens") > F.col("context_limit"), F.col("documents")).otherwise(0)).alias(
                "documents_longer"
            ),
        )
    )


def token_histogram_job(spark: SparkSession, folder: str) -> DataFrame:
    """Length histogram of all documents, with truncated totals for every limit."""
    return length_histogram(read_table(spark, folder, "documents"))
