import numpy as np
import pytest

from tesserae.llm.hard_negatives import hard_negatives

SCHEMA = "vec_id bigint, embedding array<double>, label int, score double, query int"


def brute_force(rows, anchors):
    """Every pair of anchor and row, scored and sorted."""
    found = set()
    for anchor in anchors:
        label, vector = next((label, vector) for i, vector, label in rows if i == anchor)
        scored = sorted((-int(np.dot(vector, v)), i, other) for i, v, other in rows if i != anchor)
        positives = [(-score, i) for score, i, other in scored if other == label][:5]
        for high, positive in positives:
            fits = [(-s, i) for s, i, other in scored if other != label and 80 * high <= -100 * s <= 100 * high]
            found |= {(anchor, positive, n, i, high, score) for n, (score, i) in enumerate(fits[:5], 1)}
    return found


@pytest.mark.parametrize("shard_rows, block_rows", [(150, 20), (20_000, 5_000)])
def test_mining_is_exact(spark, shard_rows, block_rows):
    random = np.random.default_rng(3)
    centres = random.integers(-40, 40, size=(12, 6))
    vectors = centres[random.integers(0, 12, 1500)] + random.integers(-9, 9, size=(1500, 6))
    vectors[200:700] = vectors[200]  # ties, a third of all rows
    vectors[900:905] = 0
    rows = [(i, v.tolist(), int(random.integers(0, 4))) for i, v in enumerate(vectors)]
    odd = [(None, [1.0] * 6, 1), (2000, None, 1), (2020, [1.0] * 6, None), (2040, [None] * 6, 1), (2060, [float("nan")] * 6, 2)]
    floats = [(i, [float(x) for x in v], label) for i, v, label in rows]
    table = spark.createDataFrame([(*row, 0.0, 0) for row in floats + odd], SCHEMA)
    anchors = table.filter("vec_id % 20 = 0")
    found = hard_negatives(table, anchors, shard_rows=shard_rows, block_rows=block_rows).collect()
    assert len(found) == len(set(found))
    assert {tuple(row) for row in found} == brute_force(rows, range(0, 1500, 20))


def test_odd_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert hard_negatives(empty, empty).collect() == []
    # Shorter vectors count as filled up with zeros, repeated rows are candidates of their own.
    rows = [(1, [2.0], 1), (2, [2.0, 5.0], 1), (3, [2.0], 2), (3, [2.0], 2), (4, [], 3)]
    table = spark.createDataFrame([(*row, 0.0, 0) for row in rows], SCHEMA)
    found = [tuple(row) for row in hard_negatives(table, table.filter("vec_id = 1")).orderBy("rank").collect()]
    assert found == [(1, 2, 1, 3, 4.0, 4.0), (1, 2, 2, 3, 4.0, 4.0)]
