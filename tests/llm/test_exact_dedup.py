from pyspark.sql import functions as F

from tesserae.llm import exact_dedup
from tests.oracle import assert_same


def test_groups_equal_the_sql(spark, sf_medium, odd_dir):
    for folder in (sf_medium, odd_dir):
        assert_same(exact_dedup.copy_groups_job(spark, folder), folder, exact_dedup.EXACT_COPIES_SQL)


def test_odd_rows(odd_docs, no_docs):
    found = {row.doc_id: (row.keep_id, row.group_size) for row in exact_dedup.copy_groups(odd_docs).collect()}
    assert found[0] == found[1] == (1, 2)
    assert found[2] == found[3] == (3, 2)
    assert found[5] == found[6] == (6, 2)
    assert found[7] == (7, 1)
    assert found[9] == found[10] == (10, 3)
    assert found[None] == (None, 1)
    stays = exact_dedup.without_copies(odd_docs)
    assert sorted(row.doc_id for row in stays.filter("doc_id IS NOT NULL").collect()) == [1, 3, 4, 6, 7, 8, 10]
    assert stays.columns == odd_docs.columns
    twice = odd_docs.union(odd_docs).filter("doc_id >= 6").repartition(5)
    other = odd_docs.filter("doc_id = 10").withColumn("text", F.lit("another text"))
    kept = sorted(tuple(row) for row in exact_dedup.without_copies(twice.union(other)).select("doc_id", "text").collect())
    assert [row[0] for row in kept] == [6, 7, 8, 10, 10] and kept[-2:] == [(10, "another text"), (10, "x")]
    assert exact_dedup.copy_groups(no_docs).collect() == []


def test_copies_merge_before_they_are_shuffled(spark):
    docs = spark.range(0, 4000, numPartitions=4).select(F.col("id").alias("doc_id"), F.lit("the same").alias("text"))
    texts = docs.select("doc_id", F.col("text").alias("body"), F.lit("digest").alias("digest"))
    assert exact_dedup.merge_locally(texts, salts=32).count() == 4
    assert exact_dedup.copy_groups(docs).select("keep_id", "group_size").distinct().collect() == [(3999, 4000)]


def test_texts_are_compared_where_digests_clash(odd_docs, monkeypatch):
    want = {(r.doc_id, r.keep_id, r.group_size) for r in exact_dedup.copy_groups(odd_docs).collect()}
    monkeypatch.setattr(exact_dedup, "digest", lambda body: F.substring(F.sha2(body, 256), 1, 1).substr(2, 1))
    assert {(r.doc_id, r.keep_id, r.group_size) for r in exact_dedup.copy_groups(odd_docs).collect()} == want


def test_no_python_in_the_plan(odd_docs):
    plan = exact_dedup.copy_groups(odd_docs)._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan
