import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tesserae.llm import quality, toxicity
from tesserae.llm.labelled import held_out


@pytest.mark.parametrize(
    "job, label, least_found, least_clean",
    [(quality.quality_scores_job, "quality", 0.95, 0.98), (toxicity.toxicity_scores_job, "toxic", 0.85, 0.98)],
)
def test_held_out_accuracy(spark, sf_medium, job, label, least_found, least_clean):
    folder = sf_medium.replace("sf0.01", "sf0.1")
    scores = job(spark, folder)
    labels = spark.read.parquet(f"{folder}/labels.parquet").filter(held_out(F.col("doc_id")))
    found = scores.join(labels, "doc_id").groupBy(label).agg(F.avg((F.col("predicted") == F.col(label)).cast("int"))).collect()
    right = dict(map(tuple, found))
    marked = 0 if label == "quality" else 1  # the class that a filter removes
    assert right[marked] >= least_found and right[1 - marked] >= least_clean


def test_compiled_rules_equal_the_statistics(spark):
    rule = (("words", False, 2.0), ("upper_share", True, 0.5))
    model = quality.RuleEnsemble(-1.0, ((rule, 3.0),))
    docs = spark.createDataFrame([(1, "a b c"), (2, "A B C D"), (3, None)], "doc_id bigint, text string")
    scores = {row.doc_id: round(row.score, 6) for row in quality.with_quality(docs, model, "score").collect()}
    assert scores == {1: 0.880797, 2: 0.268941, 3: 0.268941}


def test_folding_and_exceptions():
    weights = ((" nastiw", 2.0), (" nastiword ", -2.0))
    for text in ("a nastiw", "NASTIWs!", "n4st1w", "nа\u200bstiw"):  # one with a Cyrillic letter and an invisible sign
        assert toxicity.strength(text, weights) > 0
    for text in ("dynastiw", "nastiword", "", None):
        assert toxicity.strength(text, weights) == 0


def test_exception_phrases_are_learned(spark):
    # Made-up documents: "grobnik" insults, except in the name of a beach.
    def document(i: int) -> tuple[str, float]:
        filler = " ".join(f"word{i * 7 % 97 + n * 13 % 89}x{i}" for n in range(12))
        return (f"{filler} you grobnik {filler}", 1.0) if i % 4 == 0 else (f"{filler} grobnik beach" if i % 40 == 1 else filler, 0.0)

    labelled = spark.createDataFrame([document(i) for i in range(800)], "text string, label double")
    lexicon = toxicity.learn_lexicon(labelled)
    assert toxicity.strength("What a grobnik he is", lexicon.weights) > 0
    assert toxicity.strength("We met at Grobnik Beach today", lexicon.weights) == 0


def test_matches_equal_a_plain_search():
    random = np.random.default_rng(5)
    words = ["".join(random.choice(list("abo"), size)) for size in random.integers(1, 7, 400)]
    weights = tuple({f" {word}{' ' * (i % 2)}": float(i % 9 - 3) for i, word in enumerate(words[:60])}.items())
    for begin in range(0, 400, 20):
        text = " ".join(words[begin : begin + 20])
        folded = toxicity.fold(text)
        plain = sum(weight for term, weight in weights for i in range(len(folded)) if folded.startswith(term, i))
        assert toxicity.strength(text, weights) == pytest.approx(max(0.0, plain) / math.log(len(text) + 16))


def test_odd_rows_and_missing_labels(spark, odd_docs, no_docs):
    none = spark.createDataFrame([], "doc_id bigint, quality int, toxic int")
    one_class = spark.createDataFrame([(i, 1, 0) for i in range(9)] + [(77, 1, None), (None, None, 1)], none.schema)
    for labels, good in ((none, 0.5), (one_class, 1.0)):
        scored = quality.with_quality(odd_docs, quality.quality_model(odd_docs, labels), "score")
        assert {round(row.score, 6) for row in scored.collect()} == {good}
        assert set(scored.columns) == set(odd_docs.columns)
        lexicon = toxicity.toxicity_model(odd_docs, labels)
        assert {round(row.score, 6) for row in toxicity.with_toxicity(odd_docs, lexicon, "score").collect()} == {0.0}
        assert toxicity.with_toxicity(no_docs, lexicon, "score").collect() == []
