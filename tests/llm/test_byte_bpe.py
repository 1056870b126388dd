import hashlib
import os

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tesserae.llm import byte_bpe, vocabulary

RANKS = byte_bpe.default_ranks_path()
TEXTS = ["", " ", "it's  two\n\nlines ", "日本語 Ⅷ ½", "a" * 3000, " " * 300 + "x", "<|endoftext|>", "\x1c \x85\xa0 e\u0301"]


@pytest.fixture(scope="module")
def library():
    return tiktoken.Encoding(
        "own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=byte_bpe.read_ranks(RANKS), special_tokens={}
    )


@settings(max_examples=400, deadline=None)
@given(text=st.text(st.sampled_from(" \n\t'abdehlnorstuAT1é日😀.,!"), max_size=60) | st.text(max_size=40))
def test_encoding_equals_the_library_and_decodes(library, text):
    ids = np.frombuffer(byte_bpe.encoder(RANKS).encode(text), byte_bpe.ID_TYPE)
    assert ids.tolist() == library.encode_ordinary(text)
    assert byte_bpe.encoder(RANKS).decode(ids, chunk=1) == text


def test_both_encoders_equal_the_json_vocabulary():
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    for text in TEXTS:
        want = tokenizer.encode(text, add_special_tokens=False).ids
        assert vocabulary.token_ids(text, RANKS).tolist() == want
        assert np.frombuffer(byte_bpe.encoder(RANKS).encode(text), "<i4").tolist() == want


def test_small_tables_start_anew(library):
    small = byte_bpe.Encoder(byte_bpe.read_ranks(RANKS), recent=3)
    small.transducer.max_states = 20
    text = "several different words that overflow the small tables again and again"
    assert np.frombuffer(small.encode(text), "<i4").tolist() == library.encode_ordinary(text)


def test_broken_bytes_and_unknown_ids_become_replacement_characters():
    encoder = byte_bpe.encoder(RANKS)
    half = np.frombuffer(encoder.encode("é"), "<i4")
    lead_byte = encoder.transducer.ranks[b"\xc3"]
    assert encoder.decode(half) == "é"
    assert encoder.decode(np.array([lead_byte])) == "\ufffd"
    assert encoder.decode(np.array([10**6])) == "\ufffd"


def test_columns_round_trip(odd_docs, no_docs):
    rows = byte_bpe.round_trip(odd_docs).join(odd_docs.select("doc_id", F.coalesce("text", F.lit("")).alias("t")), "doc_id")
    assert rows.filter("doc_id <> 9 AND decoded <> t").count() == 0
    assert rows.filter("doc_id = 2").select(F.size("ids")).first()[0] == 0
    assert byte_bpe.round_trip(no_docs).collect() == []


def test_digests_equal_the_library(spark, odd_docs, library, tmp_path):
    texts = [(20 + i, text) for i, text in enumerate(TEXTS)]
    docs = odd_docs.select("doc_id", "text").filter("doc_id < 9").union(spark.createDataFrame(texts, "doc_id bigint, text string"))
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    found = {row.doc_id: tuple(row)[1:4] for row in byte_bpe.encoding_digests_job(spark, str(tmp_path)).collect()}
    want = {}
    for doc_id, text in map(tuple, docs.collect()):
        ids = library.encode_ordinary(text or "")
        shown = " ".join(map(str, ids)), text or ""
        want[doc_id] = (len(ids), *(hashlib.sha256(part.encode()).hexdigest() for part in shown))
    assert found == want


def test_neighbours_agree_exactly_when_merging_leaves_them():
    machine = byte_bpe.encoder(RANKS).transducer
    short = [rank for rank, token in machine.tokens.items() if len(token) <= 3][::7]
    pairs = [(left, right) for left in short[:150] for right in short[-150:] + short[:50]]
    expected = [machine.merge(machine.tokens[a] + machine.tokens[b]) == [a, b] for a, b in pairs]
    assert [machine.agree(a, b) for a, b in pairs] == expected and 0 < sum(expected) < len(pairs)


def test_ranks_out_of_merge_order_still_give_the_library_ids():
    # A made-up vocabulary: "abc" has a lower rank than the pair it can grow from.
    ranks = {bytes([i]): i for i in range(256)} | {b"abc": 256, b"ab": 257, b"ca": 258, b"cab": 259}
    own = byte_bpe.Transducer(ranks)
    library = tiktoken.Encoding("small", pat_str=r"\w+", mergeable_ranks=ranks, special_tokens={})
    for text in ("abc", "abcab", "cabcab", "aabbcc", "cabc"):
        assert own.encode(text.encode()) == library.encode_ordinary(text)
