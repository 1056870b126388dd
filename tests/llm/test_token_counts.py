from tesserae.llm import token_counts, vocabulary
from tesserae.llm.byte_bpe import default_ranks_path


def test_totals_for_every_limit(odd_docs, no_docs):
    lengths = [len(vocabulary.token_ids(row.text, default_ranks_path())) for row in odd_docs.collect()]
    histogram = token_counts.length_histogram(odd_docs)
    rows = histogram.collect()
    assert sorted(row.n_tokens for row in rows) == sorted(set(lengths))
    for row in rows:
        kept = sum(min(n, row.n_tokens) for n in lengths)
        assert (row.tokens_kept, row.tokens_cut) == (kept, sum(lengths) - kept)
        assert row.documents == lengths.count(row.n_tokens)
        assert row.documents_longer == sum(n > row.n_tokens for n in lengths)
        assert abs(row.share_within - sum(n <= row.n_tokens for n in lengths) / len(lengths)) < 1e-12
    for row in token_counts.at_limits(histogram, [2, 10**9]).collect():
        assert row.tokens_kept == sum(min(n, row.context_limit) for n in lengths)
    assert token_counts.length_histogram(no_docs).collect() == []
