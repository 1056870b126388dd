import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tesserae.llm import packing, vocabulary
from tesserae.llm.byte_bpe import default_ranks_path


def least_cost(places, costs, window):
    best = [0] + [float("inf")] * (len(places) - 1)
    for j in range(1, len(places)):
        for i in range(j):
            if places[j] - places[i] <= window:
                best[j] = min(best[j], best[i] + window - (places[j] - places[i]) + costs[j])
    return best[-1]


@settings(max_examples=150, deadline=None)
@given(st.lists(st.tuples(st.integers(1, 9), st.integers(0, 6)), min_size=1, max_size=25))
def test_plan_is_the_cheapest(steps):
    places = np.cumsum([0, *(step for step, _ in steps)])
    costs = np.array([0, *(cost for _, cost in steps)])
    cuts = packing.plan_cuts(places, costs, 10, whole=True)
    edges, cost_at = [0, *cuts], dict(zip(places.tolist(), costs.tolist()))
    assert cuts[-1] == places[-1] and all(b - a <= 10 for a, b in zip(edges, edges[1:]))
    assert sum(10 - (b - a) + cost_at[b] for a, b in zip(edges, edges[1:])) == least_cost(places, costs, 10)


def rebuilt(pieces):
    """Documents and sequences put together again from their pieces."""
    docs, sequences = {}, {}
    for row in sorted(pieces, key=lambda row: (row.doc_id is not None, row.doc_id, row.start)):
        assert len(row.tokens) == 4 * row.length
        docs.setdefault(row.doc_id, []).append(row)
        sequences.setdefault(row.sequence_id, []).append(row)
    for rows in sequences.values():
        end = 0
        for row in sorted(rows, key=lambda row: row.offset):
            assert row.offset == end
            end += row.length
    return docs, sequences


def test_every_token_lies_in_one_piece(odd_docs, no_docs):
    texts = {row.doc_id: row.text for row in odd_docs.collect()}
    for window, block in ((64, 500), (2048, 1 << 19)):
        docs, sequences = rebuilt(packing.pack_documents(odd_docs, window, block=block).collect())
        assert max(sum(row.length for row in rows) for rows in sequences.values()) <= window
        for doc_id, text in texts.items():
            copies = 2 if doc_id == 9 else 1
            ids = vocabulary.token_ids(text, default_ranks_path()).astype("<u4").tobytes() + b"\1\0\0\0"
            joined = b"".join(row.tokens for row in docs[doc_id])
            assert len(joined) == copies * len(ids) and joined.startswith(ids[:4])
            if copies == 1:
                assert joined == ids and docs[doc_id][0].doc_tokens == len(ids) // 4
    assert packing.pack_documents(no_docs).collect() == []


def test_little_padding(spark, sf_medium):
    pieces = packing.packed_pieces_job(spark, sf_medium)
    tokens, sequences = pieces.selectExpr("sum(length)", "count(DISTINCT sequence_id)").first()
    assert tokens / (2048 * sequences) > 0.98
