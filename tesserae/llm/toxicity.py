"""Toxicity scores from a weighted lexicon.

Texts are folded first: lower case, letters of other scripts and digits that
pass for Latin letters replaced, punctuation turned into spaces.  The lexicon
holds beginnings of words that labelled toxic documents use far more often than
others, weighted by their log-odds.  An Aho-Corasick automaton finds all of them
in one pass over a text.  Exception phrases take a term's weight back: harmless
words that begin like it, and pairs of words that only clean documents use.  The sum is normalised by the text's length and
turned into a probability.

Null text counts as empty and scores lowest; without labels of both classes
nothing is found and every score is 0.  Documents may have other columns of any
name; they are never inputs of a score.
"""

from __future__ import annotations

import functools
import math
import string
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tesserae.llm.labelled import held_out, labelled_sample, logistic
from tesserae.session import materialize
from tesserae.sources.tables import read_tables

# Signs read as the letter they look like.  The letter l joins i, as 1 stands for both.
LOOKALIKES = {
    "i": "l1іιӏ", "o": "0оο", "e": "3еε", "a": "4@аα", "s": "5$ѕ", "t": "7тτ", "b": "8вβ", "g": "9",
    "c": "сϲ", "p": "рρ", "y": "уγ", "x": "хχ", "k": "кκ", "m": "м", "h": "һн", "n": "ո", "u": "υս", "v": "ν",
    "j": "ј", "d": "ԁ", "w": "ԝω",
}
FOLDED = {ord(sign): letter for letter, signs in LOOKALIKES.items() for sign in signs}
FOLDED |= {0xFF41 + i: "i" if c == "l" else c for i, c in enumerate(string.ascii_lowercase)}  # full-width letters
FOLDED |= {ord(c): " " for c in string.punctuation + string.whitespace + "“”„‘’«»–—…¡¿" if ord(c) not in FOLDED}
FOLDED |= {0x200B: "", 0x200C: "", 0x200D: "", 0xAD: ""}  # invisible signs inside words
SHORTEST, LONGEST = 4, 8


def fold(text: str | None) -> str:
    """Folded words between single signs of white space, with a space at both ends."""
    return f" {(text or '').lower().translate(FOLDED)} "


def _terms(words: set[str]) -> set[str]:
    """Beginnings of words after a space, and whole words between two."""
    return {f" {word[:n]}" for word in words for n in range(SHORTEST, min(len(word), LONGEST) + 1)} | {
        f" {word} " for word in words if len(word) <= 24
    }


def _marks(text: F.Column) -> F.Column:
    """Smallest and largest hash of three words in a row: near copies share one of them almost always."""

    @F.arrow_udf("struct<low: long, high: long>")
    def marks(texts: pa.Array) -> pa.Array:
        ends = []
        for text in texts:
            words = (text.as_py() or "").encode().split()
            runs = zip(words, words[1:], words[2:]) if len(words) > 2 else [words]
            hashes = [zlib.crc32(b" ".join(run)) for run in runs]
            ends.append((min(hashes), max(hashes)))
        columns = list(zip(*ends)) or [(), ()]
        return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["low", "high"])

    return marks(text)


def _pairs(words: list[str], terms: frozenset[str]) -> set[str]:
    """Words that a term matches, each with the word after it."""

    def matched(word: str) -> bool:
        return f" {word} " in terms or any(f" {word[:n]}" in terms for n in range(SHORTEST, LONGEST + 1))

    return {f" {word} {after} " for word, after in zip(words, words[1:]) if matched(word)}


def term_counts(labelled: DataFrame, terms: frozenset[str] | None = None) -> DataFrame:
    """Documents with each term: ``term, toxic, clean``; with ``terms``, with each pair of words after one of them."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = (Counter(), Counter())
        for batch in batches:
            for text, label in zip(batch.column(0), batch.column(1).to_pylist()):
                words = fold(text.as_py()).split()
                found[int(label)].update(_terms(set(words)) if terms is None else _pairs(words, terms))
        for label, counts in enumerate(found):
            names, numbers = list(counts), list(counts.values())
            for i in range(0, len(names), 50_000):
                yield pa.RecordBatch.from_pydict(
                    {"term": names[i : i + 50_000], "label": [label] * len(names[i : i + 50_000]), "n": numbers[i : i + 50_000]}
                )

    counted = labelled.select("text", "label").mapInArrow(count, "term string, label bigint, n bigint")
    return counted.groupBy("term").agg(
        F.sum(F.when(F.col("label") == 1, F.col("n")).otherwise(0)).alias("toxic"),
        F.sum(F.when(F.col("label") == 0, F.col("n")).otherwise(0)).alias("clean"),
    )


@dataclass(frozen=True)
class Lexicon:
    """Weights by term, exceptions' weights being negative, and the scale of the score."""

    weights: tuple[tuple[str, float], ...]
    slope: float = 1.0
    intercept: float = -3.0


@functools.lru_cache(maxsize=4)
def _automaton(weights: tuple[tuple[str, float], ...]) -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for term, weight in weights:
        automaton.add_word(term, weight)
    automaton.make_automaton()
    return automaton


def strength(text: str | None, weights: tuple[tuple[str, float], ...]) -> float:
    """Weight of all terms in a text by the logarithm of its length in characters."""
    if not weights or not text:
        return 0.0
    found = sum(weight for _, weight in _automaton(weights).iter(fold(text)))
    return max(0.0, found) / math.log(len(text) + 16)


def strength_column(text: F.Column, weights: tuple[tuple[str, float], ...]) -> F.Column:
    @F.arrow_udf("double")
    def strengths(texts: pa.Array) -> pa.Array:
        return pa.array([strength(text.as_py(), weights) for text in texts], pa.float64())

    return strengths(text)


def learn_lexicon(labelled: DataFrame, least_evidence: float = 20.0, least_weight: float = 2.5, size: int = 5000) -> Lexicon:
    """Lexicon of at most ``size`` terms and as many exceptions of one and of two words, from rows ``text, label``.

    A term needs ``least_evidence``, twice the log-likelihood ratio against an
    even spread over both classes, and ``least_weight``, its log-odds.  Near
    copies count once, so that a text that was copied often doesn't lend its
    ordinary words any evidence.
    """
    marked = labelled.select("text", "label", _marks(F.col("text")).alias("marks")).select("text", "label", "marks.*")
    single = marked.dropDuplicates(["low", "label"]).dropDuplicates(["high", "label"])
    single = materialize(single.select("text", "label"))
    sizes = {row["label"]: row["n"] for row in single.groupBy("label").agg(F.count("*").alias("n")).collect()}
    if len(sizes) < 2:
        return Lexicon((), 0.0, -30.0)
    toxic_docs, clean_docs = sizes[1.0], sizes[0.0]
    share = toxic_docs / (toxic_docs + clean_docs)
    counts = materialize(term_counts(single).filter("toxic + clean > 1"))
    n = F.col("toxic") + F.col("clean")

    def part(count: str, expected: float) -> F.Column:
        return F.when(F.col(count) > 0, F.col(count) * F.log(F.col(count) / (n * expected))).otherwise(0.0)

    weight = F.log((F.col("toxic") + 0.5) / (toxic_docs + 1)) - F.log((F.col("clean") + 0.5) / (clean_docs + 1))
    candidates = (
        counts.withColumns({"weight": weight, "evidence": 2 * (part("toxic", share) + part("clean", 1 - share))})
        .filter((F.col("weight") >= least_weight) & (F.col("evidence") >= least_evidence))
        .orderBy(F.desc("evidence"), "term")
        .limit(size)
        .collect()
    )
    terms: dict[str, float] = {}
    for row in sorted(candidates, key=lambda row: len(row["term"])):
        if not any(row["term"][:end] in terms for end in range(SHORTEST + 1, len(row["term"]))):
            terms[row["term"]] = row["weight"]
    begins = F.array(*(F.lit(term) for term in terms)) if terms else F.array().cast("array<string>")
    beginnings = F.transform(F.sequence(F.lit(SHORTEST + 1), F.lit(LONGEST + 1)), lambda end: F.substring("term", 1, end))
    harmless = (
        counts.filter("toxic = 0 AND clean > 1 AND term LIKE '% '")
        .withColumn("begins", F.array_intersect(beginnings, begins))
        .filter(F.size("begins") > 0)
        .orderBy(F.desc("clean"), "term")
        .limit(size)
        .select("term", F.col("begins")[0].alias("begin"))
        .collect()
    )
    exceptions = {row["term"]: -terms[row["begin"]] for row in harmless}
    pairs = term_counts(single, frozenset(terms)).filter("toxic = 0 AND clean > 1").orderBy(F.desc("clean"), "term")
    for row in pairs.limit(size).collect():
        word = row["term"][: row["term"].index(" ", 1) + 1]
        if word not in exceptions:  # that would take the weight back twice
            matches = sum(weight for term, weight in terms.items() if word.startswith(term))
            exceptions[row["term"]] = -matches
    weights = tuple((terms | exceptions).items())
    measured = single.select("label", strength_column(F.col("text"), weights).alias("strength"))
    inputs = VectorAssembler(inputCols=["strength"], outputCol="features")
    model = LogisticRegression(regParam=1e-6, maxIter=100).fit(materialize(inputs.transform(measured)))
    return Lexicon(weights, float(model.coefficients[0]), float(model.intercept))


def toxicity_model(docs: DataFrame, labels: DataFrame, max_labelled: int = 20_000) -> Lexicon:
    """Lexicon learned from at most ``max_labelled`` documents that are not held out."""
    return learn_lexicon(labelled_sample(docs, labels, "toxic", max_labelled))


def with_toxicity(docs: DataFrame, lexicon: Lexicon, into: str) -> DataFrame:
    """The documents with their score in a new column ``into``; a column of that name is replaced."""
    found = strength_column(F.col("text"), lexicon.weights)
    return docs.withColumn(into, logistic(found * lexicon.slope + lexicon.intercept))


def toxicity_scores_job(spark: SparkSession, folder: str, threshold: float = 0.5) -> DataFrame:
    """Score every document: ``doc_id, held_out, score, predicted``."""
    docs, labels = read_tables(spark, folder, "documents", "labels")
    scored = with_toxicity(docs.select("doc_id", "text"), toxicity_model(docs, labels), "score")
    return scored.select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"),
    )
