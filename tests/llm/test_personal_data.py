import math
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tesserae.llm import personal_data as personal

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}


@settings(max_examples=500, deadline=None)
@given(st.text(alphabet="a1.@+ -()é09", max_size=40))
def test_strict_spans_are_those_of_the_patterns(text):
    found = [match[:3] for match in personal.strict_matches(text)]
    assert found == [(kind, *m.span()) for kind, p in PATTERNS.items() for m in re.finditer(p, text)]


def test_digits_must_make_sense():
    # Made-up data; the card number is a well-known one for tests.
    text = "4012-8888 8888 1881, 4012888888881882, 10.0.0.256, 010.00.0.255, +49 (30) 1234-567, +1 23"
    right = [(kind, text[a:b]) for kind, a, b, right in personal.strict_matches(text) if right]
    assert right == [("ip", "010.00.0.255"), ("card", "4012-8888 8888 1881"), ("phone", "+49 (30) 1234-567")]


@pytest.fixture(scope="module")
def corpus(spark):
    """Made-up documents with addresses and numbers, some of them with wrong check digits."""

    def document(i: int) -> str:
        card = f"4{i * 7919:014d}"
        check = next(d for d in "0123456789" if personal.passes_luhn(card + d))
        wrong = str((int(check) + 1 + i % 8) % 10)
        data = [f"name{i}@host{i % 7}.example.com", f"{i % 200}.{i % 90}.7.1", card + check, f"+1 ({i % 900 + 100}) 555-{i:04d}"]
        return f"Some words {data[i % 4]} and more words. Item {card + wrong} of {i * 37} in {i % 12}-{i % 28}."

    rows = [(i, document(i), None, None) for i in range(1200)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, found string, label double").repartition(4)


def test_looser_forms_are_found(spark, corpus):
    model = personal.personal_data_model(corpus)
    assert max(model.thresholds) < math.inf
    found = missed = wrong = 0
    for text in ("Some words {} and more words.", "See {}, please."):
        for i in range(2000, 2060):
            plain = text.format((f"who{i}@mail.example.org", f"10.{i % 90}.7.9", "4012888888881881", f"+1 (212) 555-{i}")[i % 4])
            changed, truth = personal.loosened(plain)
            spans = {span[:3] for span in personal.find_spans(changed, model)}
            found, missed, wrong = found + len(spans & truth), missed + len(truth - spans), wrong + len(spans - truth)
    assert found >= 9 * missed and wrong <= 0.02 * found
    assert personal.redact("4012888888881882 is no card.", personal.find_spans("4012888888881882 is no card.", model)).startswith("4012")
    added = corpus.select(F.explode(personal.spans_column(F.col("text"), model)).alias("span")).filter("NOT span.strict")
    assert added.count() <= 12


def test_learns_from_every_document(spark):
    # Made-up documents, each with one address.
    docs = spark.range(0, 30_000, 1, 4).selectExpr("id AS doc_id", "concat('Write to name', id, '@host.example.com now.') AS text")
    rows = personal.training_rows(docs).filter("label = 1").agg(F.sum("weight")).head()[0]
    assert rows == 30_000


def test_odd_documents(spark, odd_docs, no_docs):
    model = personal.personal_data_model(odd_docs)
    assert model == personal.SpanModel() == personal.personal_data_model(no_docs)
    mail = "a" * 300_000 + "@b.c " + "1" * 300_000 + " 1.2.3.4"
    docs = odd_docs.select("doc_id", "text").union(spark.createDataFrame([(50, mail)], "doc_id bigint, text string"))
    found = docs.select("doc_id", personal.redacted_column(F.col("text"), model).alias("text")).collect()
    assert len(found) == 14
    assert dict(map(tuple, found))[50] == "[email] " + "1" * 300_000 + " [ip]"
    assert dict(map(tuple, found))[2] == ""
