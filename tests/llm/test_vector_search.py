import numpy as np

from tesserae.llm import vector_search as search

SCHEMA = "vec_id bigint, embedding array<float>, score double"


def brute_force(rows, asked, count):
    found = {}
    for query in asked:
        vector = dict(rows)[query]
        scored = [(-search.cosine(vector, v), i) for i, v in rows if i != query and len(v) == len(vector)]
        found[query] = [(i, -negative) for negative, i in sorted(scored)[:count]]
    return found


def test_search_is_exact_and_ties_go_to_smaller_ids(spark):
    random = np.random.default_rng(4)
    vectors = random.normal(size=(700, 8)).astype("f4")
    vectors[100:300] = vectors[100]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, [1.0, 2.0]), (950, [2.0, 4.5])]
    odd = [(1001, None), (1002, [0.0] * 8), (1003, [None] + [1.0] * 7), (1004, [float("nan")] * 8), (1005, [float("inf")] * 8)]
    table = spark.createDataFrame([(*row, 0.0) for row in rows + odd], SCHEMA)
    for shard_rows in (100, 5000):
        queries = table.filter("vec_id % 50 = 0 OR vec_id = 1002")
        found = {}
        for row in search.nearest(table, queries, 5, shard_rows=shard_rows, block_rows=7).orderBy("rank").collect():
            found.setdefault(row.query_id, []).append((row.vec_id, row.score))
        assert found == brute_force(rows, [i for i, _ in rows if i % 50 == 0], 5)


def test_relaxed_search_skips_but_finds_most():
    random = np.random.default_rng(1)
    centres = random.normal(size=(40, 16))
    vectors = np.repeat(centres, 100, axis=0) + random.normal(scale=0.2, size=(4000, 16))
    tree = search.VantageTree(np.arange(4000), vectors, spare=6)
    queries, own, within = search.unit(vectors[::40]), np.full(100, -1), np.full(100, np.inf)
    exact = set(zip(*map(np.ndarray.tolist, tree.search(queries, own, within, 5, relax=1.0))))
    relaxed = set(zip(*map(np.ndarray.tolist, tree.search(queries, own, within, 5, relax=1.5))))
    assert len(exact) == 500 and len(exact & relaxed) >= 0.9 * len(exact)


def test_parallel_vectors_tie(spark):
    random = np.random.default_rng(2)
    direction = random.normal(size=8).astype("f4").astype("f8")
    rows = [(i, (direction * (i + 1)).tolist(), 0.0) for i in range(41)] + [(i, random.normal(size=8).tolist(), 0.0) for i in range(50, 300)]
    table = spark.createDataFrame([*rows, (None, direction.tolist(), 0.0), rows[3], rows[3]], SCHEMA.replace("float", "double"))
    for shard_rows in (60, 5000):
        found = search.nearest(table, table.filter("vec_id IN (0, 40) OR vec_id IS NULL"), 5, shard_rows=shard_rows)
        ids = {}
        for row in found.orderBy("rank").collect():
            ids.setdefault(row.query_id, []).append(row.vec_id)
        assert ids == {0: [1, 2, 3, 3, 3], 40: [0, 1, 2, 3, 3]}


def test_no_vectors(spark):
    table = spark.createDataFrame([], SCHEMA)
    assert search.nearest(table, table).collect() == []
