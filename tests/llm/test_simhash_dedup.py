import random

import numpy as np
import xxhash

from tesserae.llm import simhash_dedup as simhash
from tesserae.llm.components import connected_components


def by_definition(text, shingle=3):
    words = (text or "").encode().lower().split()
    runs = [words[i : i + shingle] for i in range(max(1, len(words) - shingle + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(b" ".join(run), 42) for run in runs]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_fingerprints_equal_the_definition():
    for text in (None, "", "one", "One two", "a b c", "a b c d", "É x\x0by\xa0z " * 40, "same " * 50):
        assert simhash.fingerprint(text, 3) % 2**64 == by_definition(text)


def random_values(count, seed):
    """Clusters of values that differ in few bits."""
    random.seed(seed)
    centres = [random.getrandbits(64) for _ in range(count // 8)]
    flips = lambda: sum(1 << bit for bit in random.sample(range(64), random.randrange(4)))
    return sorted({random.choice(centres) ^ flips() for _ in range(count)})


def test_close_fingerprints_share_a_key():
    random.seed(5)
    values = [random.getrandbits(64) for _ in range(300)]
    for differing in (1, 2):
        others = [v ^ sum(1 << b for b in random.sample(range(64), differing)) for v in values]
        left = simhash.golay_keys(np.array(values, np.uint64))[:, :, 0]
        right = simhash.golay_keys(np.array(others, np.uint64))
        assert all(set(a.tolist()) & set(b.ravel().tolist()) for a, b in zip(left, right))


def brute_components(values, distance):
    array = np.array(values, np.uint64)
    close = np.bitwise_count(array[:, None] ^ array[None, :]) <= distance
    found = np.arange(len(array))
    while True:
        smaller = np.array([found[row].min() for row in close])
        if (smaller == found).all():
            return dict(enumerate(found.tolist()))
        found = smaller


def test_links_give_the_same_groups_as_all_pairs(spark):
    values = random_values(400, 11)
    signed = [(i, v - 2**64 if v >= 2**63 else v) for i, v in enumerate(values)]
    nodes = spark.createDataFrame(signed, "node bigint, value bigint")
    for distance in (0, 1, 2):
        want = brute_components(values, distance)
        for crowd in (1000, 1):
            links = simhash.fingerprint_links(nodes, distance, crowd)
            found = {row.node: row.component for row in connected_components(links).collect()}
            assert {i: found.get(i, i) for i in want} == want


def test_long_chain_settles(spark):
    order = random.Random(3).sample(range(200), 200)
    links = spark.createDataFrame([*zip(order, order[1:]), (500, 501), (None, 3)], "a bigint, b bigint")
    found = {row.node: row.component for row in connected_components(links).collect()}
    assert found == {**dict.fromkeys(range(200), 0), 500: 500, 501: 500}


def test_odd_rows(odd_docs, no_docs):
    found = {row.doc_id: row for row in simhash.near_duplicate_groups(odd_docs).collect()}
    assert found[2].component_id == found[3].component_id == found[4].component_id == 2
    assert found[2].fingerprint == "0" * 16
    assert found[1].component_id == 0 and found[10].component_id == 9
    assert simhash.near_duplicate_groups(no_docs).collect() == []
    assert simhash.without_near_duplicates(odd_docs).columns == odd_docs.columns
