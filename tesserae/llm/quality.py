"""Quality classifier: a sparse ensemble of rules over text statistics.

A small forest is fitted to labelled documents.  Every path from a root towards
a leaf becomes a rule, a conjunction of bounds on statistics, and a logistic
regression with a lasso penalty gives most rules weight zero.  What remains is
compiled to one Spark column expression, so scoring needs only the statistics
of each whole text, taken in one pass.

Statistics come from the text alone.  Null text counts as empty and is scored
like any other; without labels of both classes every document gets the share
of good labels, or 0.5 without labels.  Documents may have other columns of any
name; they are never inputs of a score.
"""

from __future__ import annotations

import operator
import string
from dataclasses import dataclass
from functools import reduce

import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tesserae.llm.labelled import held_out, labelled_sample, logistic
from tesserae.session import materialize
from tesserae.sources.tables import read_tables

UPPER, DIGITS = string.ascii_uppercase.encode(), string.digits.encode()
COMMON_SIGNS = b".,;:'\"?-()"
OTHER_SIGNS = bytes(set(string.punctuation.encode()) - set(COMMON_SIGNS))

STATISTICS = (
    "words",  # number of words
    "word_bytes",  # mean length of a word
    "upper_share",  # of all bytes: A to Z
    "digit_share",  # digits
    "common_sign_share",  # everyday punctuation
    "other_sign_share",  # other ASCII signs
    "distinct_share",  # distinct words by words
    "repeat_share",  # words equal to the one before
    "line_words",  # words by lines
    "distinct_line_share",  # distinct lines by lines
)
STATISTICS_TYPE = "struct<" + ", ".join(f"{name}: double" for name in STATISTICS) + ">"


def text_statistics(text: str | None) -> tuple[float, ...]:
    """:data:`STATISTICS` of one text."""
    data = (text or "").encode()
    words, lines, size = data.split(), data.split(b"\n"), max(1, len(data))

    def share(signs: bytes) -> float:
        return (len(data) - len(data.translate(None, signs))) / size

    count = max(1, len(words))
    return (
        float(len(words)),
        sum(map(len, words)) / count,
        share(UPPER),
        share(DIGITS),
        share(COMMON_SIGNS),
        share(OTHER_SIGNS),
        len(set(words)) / count,
        sum(map(operator.eq, words, words[1:])) / count,
        len(words) / len(lines),
        len(set(lines)) / len(lines),
    )


def statistics_column(text: F.Column) -> F.Column:
    @F.arrow_udf(STATISTICS_TYPE)
    def statistics(texts: pa.Array) -> pa.Array:
        columns = list(zip(*(text_statistics(text.as_py()) for text in texts))) or [()] * len(STATISTICS)
        return pa.StructArray.from_arrays([pa.array(c, pa.float64()) for c in columns], names=list(STATISTICS))

    return statistics(text)


# Statistic, whether the value lies at or below the bound, bound.
Condition = tuple[str, bool, float]
Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class RuleEnsemble:
    intercept: float
    weights: tuple[tuple[Rule, float], ...]

    def score(self, statistics: str) -> F.Column:
        """Probability of good quality, from a column of statistics."""
        terms = [F.when(holds(rule, statistics), weight).otherwise(0.0) for rule, weight in self.weights]
        return logistic(reduce(operator.add, terms, F.lit(self.intercept)))


def holds(rule: Rule, statistics: str) -> F.Column:
    bounds = [
        F.col(f"{statistics}.{name}") <= bound if below else F.col(f"{statistics}.{name}") > bound
        for name, below, bound in rule
    ]
    return reduce(operator.and_, bounds)


def _tree_rules(node, path: Rule = ()) -> set[Rule]:
    """All paths below a node of a fitted tree that hold a condition."""
    rules = {path} if path else set()
    if node.getClass().getSimpleName() == "InternalNode":
        name, bound = STATISTICS[node.split().featureIndex()], node.split().threshold()
        rules |= _tree_rules(node.leftChild(), path + ((name, True, bound),))
        rules |= _tree_rules(node.rightChild(), path + ((name, False, bound),))
    return rules


def fit_rules(
    labelled: DataFrame, trees: int = 20, depth: int = 3, penalty: float = 0.001, seed: int = 7
) -> RuleEnsemble:
    """Fit the ensemble to rows ``text, label`` that fit on one machine's disk many times over."""
    rows = materialize(labelled.select("label", statistics_column(F.col("text")).alias("statistics")))
    classes = {row["label"]: row["n"] for row in rows.groupBy("label").agg(F.count("*").alias("n")).collect()}
    if len(classes) < 2:
        return RuleEnsemble({0.0: -30.0, 1.0: 30.0}.get(next(iter(classes), None), 0.0), ())
    inputs = VectorAssembler(inputCols=list(STATISTICS), outputCol="features")
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=seed, featureSubsetStrategy="onethird")
    fitted = forest.fit(inputs.transform(rows.select("label", "statistics.*")))
    rules = sorted(set().union(*(_tree_rules(tree._call_java("rootNode")) for tree in fitted.trees)))
    names = [f"rule_{i}" for i in range(len(rules))]
    flags = rows.select("label", *(holds(r, "statistics").cast("double").alias(n) for r, n in zip(rules, names)))
    inputs = VectorAssembler(inputCols=names, outputCol="features")
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=penalty, maxIter=60)
    model = lasso.fit(materialize(inputs.transform(flags).select("label", "features")))
    weighted = [(rule, float(w)) for rule, w in zip(rules, model.coefficients.toArray()) if w]
    return RuleEnsemble(float(model.intercept), tuple(weighted))


def quality_model(docs: DataFrame, labels: DataFrame, max_labelled: int = 20_000) -> RuleEnsemble:
    """Ensemble fitted to at most ``max_labelled`` documents that are not held out."""
    return fit_rules(labelled_sample(docs, labels, "quality", max_labelled))


def with_quality(docs: DataFrame, model: RuleEnsemble, into: str) -> DataFrame:
    """The documents with their score in a new column ``into``; a column of that name is replaced."""
    held = f"{into}_statistics"
    return docs.withColumn(held, statistics_column(F.col("text"))).withColumn(into, model.score(held)).drop(held)


def quality_scores_job(spark: SparkSession, folder: str, threshold: float = 0.3) -> DataFrame:
    """Score every document: ``doc_id, held_out, score, predicted``."""
    docs, labels = read_tables(spark, folder, "documents", "labels")
    scored = with_quality(docs.select("doc_id", "text"), quality_model(docs, labels), "score")
    return scored.select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"),
    )
