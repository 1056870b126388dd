"""Prepare a corpus for training: filter, deduplicate and pack its documents.

Each stage takes the documents that its predecessor kept and returns those that
stay, with all columns; the last one returns the packed pieces.  Stages are
written to the shared checkpoint folder in between, so a lost executor costs one
stage's work at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tesserae.llm.exact_dedup import without_copies
from tesserae.llm.packing import pack_documents
from tesserae.llm.quality import quality_model, with_quality
from tesserae.llm.simhash_dedup import without_near_duplicates
from tesserae.llm.toxicity import toxicity_model, with_toxicity
from tesserae.session import fresh_folder
from tesserae.sources.tables import read_table


def free_name(docs: DataFrame) -> str:
    """A name that no column of the documents has."""
    return max(["score", *docs.columns], key=len) + "_"


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str, threshold: float = 0.3) -> DataFrame:
    """Documents that the quality classifier accepts; null text counts as empty, repeated rows fare alike."""
    score = free_name(docs)
    model = quality_model(docs, read_table(spark, sf_dir, "labels"))
    return with_quality(docs, model, score).filter(F.col(score) >= threshold).drop(score)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str, threshold: float = 0.5) -> DataFrame:
    """Documents that the toxicity lexicon accepts; null text counts as empty, repeated rows fare alike."""
    score = free_name(docs)
    lexicon = toxicity_model(docs, read_table(spark, sf_dir, "labels"))
    return with_toxicity(docs, lexicon, score).filter(F.col(score) < threshold).drop(score)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each text, that with the largest id; null text equals empty text."""
    return without_copies(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group with like fingerprints, that with the smallest id; texts without words are alike."""
    return without_near_duplicates(docs, shingle=3, max_distance=2)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of documents in training sequences of 2,048 tokens; empty and null texts give their end token alone."""
    return pack_documents(docs)


STAGES = [
    ("quality", keep_good),
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_duplicates),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        saved = fresh_folder(spark, f"corpus-{name}")
        stage(spark, docs, sf_dir).write.parquet(saved)
        docs = spark.read.parquet(saved)
    return docs
