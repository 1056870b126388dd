from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_keep_columns_and_pack_what_is_left(spark, sf_medium):
    docs = spark.read.parquet(f"{sf_medium}/documents.parquet")
    before = docs.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf_medium)
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    kept = {row.doc_id for row in docs.select("doc_id").collect()}
    assert before / 2 < len(kept) < before
    packed = corpus_pipeline.run(spark, sf_medium)
    assert {row.doc_id for row in packed.select("doc_id").distinct().collect()} == kept


def test_odd_rows_keep_their_columns(spark, sf_small, odd_docs):
    docs = odd_docs.withColumn("_stage_score", F.lit(1))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, sf_small)
        assert kept.columns == docs.columns
        if name == "exact_dedup":
            assert kept.filter("doc_id = 10").count() == 1


def test_empty_corpus(spark, sf_small, no_docs):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, no_docs, sf_small).collect() == []
