"""Personal data in texts: e-mail addresses, IP addresses, card and phone numbers.

Strict patterns find data in its usual form; those spans always count.  Beyond
them, generators propose every span that might be such data in a looser form,
``jane (at) example (dot) org`` for instance, many of them overlapping.  Boosted
trees score a proposal by its format and its surroundings, and a threshold for
each kind, calibrated on documents kept apart, selects the ones to add.

The trees learn from the corpus itself.  In every document the strict matches
are rewritten in looser forms.  Proposals that cover a rewritten
address or number are right; all others, such as numbers with wrong check
digits, are wrong.  Without such matches nothing is added to the strict ones.

Null text counts as empty.  Places are counted in code points, the end being
exclusive.  Repeated rows get the same result, and other columns aren't read.
"""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tesserae.session import materialize
from tesserae.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")
SPANS = "array<struct<kind: string, start: int, end: int, strict: boolean>>"
Span = tuple[str, int, int]

LOCAL_SIGNS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
HOST = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# Both start where a run of digits starts: a match from within one would be no longer.
IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

DOT = r"(?:\.| ?[\[({] ?(?:dot|\.) ?[\])}] ?| dot )"
LOOSE_HOST = re.compile(rf"(?: ?[\[({{] ?(?:at|@) ?[\])}}] ?| ?@ ?| at )([A-Za-z0-9-]+(?:{DOT}[A-Za-z0-9-]+)+)")
DIGITS = re.compile(r"[0-9]+")
BETWEEN = re.compile(r"[ ().\-_/\[\]]{1,3}")
MOST_GROUPS = 6

# Other ways to write what the strict patterns find.
AT_AND_DOT = ((" (at) ", " (dot) "), (" [at] ", "."), (" at ", " dot "), (" @ ", "."))
IP_DOTS = ("[.]", " . ", "(.)")
CARD_GAPS = (".", "/", "_", "  ")
PHONE_STARTS = ("", "00")


def digits_of(text: str) -> str:
    return "".join(DIGITS.findall(text))


def passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _small(part: str) -> bool:
    return len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255


def strict_matches(text: str) -> list[tuple[str, int, int, bool]]:
    """Matches of the strict patterns and whether their digits make sense: ``kind, start, end, right``."""
    found, done = [], 0
    at = text.find("@")
    while at >= 0:
        before = text[done:at]
        start = done + len(before.rstrip(LOCAL_SIGNS))
        host = HOST.match(text, at + 1)
        if host and start < at:
            found.append(("email", start, host.end(), True))
        done = host.end() if host and start < at else at + 1
        at = text.find("@", done)
    for match in IP.finditer(text):
        found.append(("ip", *match.span(), all(map(_small, match[0].split(".")))))
    for match in CARD.finditer(text):
        digits = digits_of(match[0])
        found.append(("card", *match.span(), 16 <= len(digits) <= 19 and passes_luhn(digits)))
    for match in PHONE.finditer(text):
        found.append(("phone", *match.span(), 8 <= len(digits_of(match[0])) <= 15))
    return found


def proposals(text: str) -> Iterator[tuple[str, int, int, list[float]]]:
    """Every span that may be personal data in some form, with its :func:`features`."""
    done = 0
    for match in LOOSE_HOST.finditer(text):
        before = text[done : match.start()]
        start = done + len(before.rstrip(LOCAL_SIGNS))
        if start < match.start():
            labels = re.split(DOT, match[1])
            sizes = [match.start() - start, *map(len, labels)]
            yield "email", start, match.end(), features(text, start, match.end(), "email", sizes, labels[-1].isalpha())
        done = match.end()
    groups: list[re.Match] = []  # the latest groups of digits, with little between them
    matches = [*DIGITS.finditer(text)]
    linked = [bool(BETWEEN.fullmatch(text, a.end(), b.start())) for a, b in zip(matches, matches[1:])] + [False]
    for i, last in enumerate(matches):
        groups = [*groups, last][-MOST_GROUPS:] if i and linked[i - 1] else [last]
        for begin in range(len(groups)):
            sizes = [len(group[0]) for group in groups[begin:]]
            if not 4 <= sum(sizes) <= 19:
                continue
            start = groups[begin].start()
            signs = text[max(0, start - 2) : start]
            start -= len(signs) - len(signs.rstrip("+("))
            first = i - len(sizes) + 1
            apart = not linked[i] and not (first and linked[first - 1])
            digits = "".join(group[0] for group in groups[begin:])
            if len(sizes) == 4 and max(sizes) <= 3:
                right = all(int(group[0]) <= 255 for group in groups[begin:])
                yield "ip", start, last.end(), features(text, start, last.end(), "ip", sizes, right, apart)
            if len(digits) >= 13:
                yield "card", start, last.end(), features(text, start, last.end(), "card", sizes, passes_luhn(digits), apart)
            if 7 <= len(digits) <= 15:
                yield "phone", start, last.end(), features(text, start, last.end(), "phone", sizes, text[start] in "+(0", apart)


def features(text: str, start: int, end: int, kind: str, sizes: list[int], right: bool, apart: bool = True) -> list[float]:
    """Format and surroundings of a proposal as numbers."""
    inside, before, after = text[start:end], text[max(0, start - 24) : start], text[end : end + 24]
    near = before + after
    return [
        float(KINDS.index(kind)),
        float(right),  # check digits, value range or ending
        float(apart),  # no further digits next to it
        float(sum(sizes)),
        float(len(sizes)),
        float(max(sizes)),
        float(min(sizes)),
        float(len(inside) - sum(sizes)),
        float(before[-1:].isalnum()),
        float(after[:1].isalnum()),
        float(before.rstrip()[-1:] in ("=", ":", '"', "'")),
        sum(sign.isdigit() for sign in near) / max(1, len(near)),
    ]


def loosened(text: str) -> tuple[str, set[Span]]:
    """The text with its strict matches in looser forms, and where the right ones are now."""
    parts, truth, done, size = [], set(), 0, 0
    ordered = sorted(strict_matches(text), key=lambda match: (not match[3], match[1]))
    taken: list[tuple[str, int, int, bool]] = []
    for match in ordered:
        if match[2] - match[1] >= 7 and all(match[2] <= other[1] or match[1] >= other[2] for other in taken):
            taken.append(match)
    for kind, start, end, right in sorted(taken, key=lambda match: match[1]):
        found = text[start:end]
        choice = zlib.crc32(found.encode("utf-8", "replace"))
        if kind == "email":
            at, dot = AT_AND_DOT[choice % len(AT_AND_DOT)]
            local, host = found.split("@")
            found = local + at + host.replace(".", dot)
        elif kind == "ip":
            found = found.replace(".", IP_DOTS[choice % len(IP_DOTS)])
        elif kind == "card":
            digits = digits_of(found)
            found = CARD_GAPS[choice % len(CARD_GAPS)].join(digits[i : i + 4] for i in range(0, len(digits), 4))
        else:
            found = PHONE_STARTS[choice % len(PHONE_STARTS)] + found[1:]
        parts += [text[done:start], found]
        size += start - done
        if right:
            truth.add((kind, size, size + len(found)))
        size, done = size + len(found), end
    return "".join(parts) + text[done:], truth


def training_rows(docs: DataFrame) -> DataFrame:
    """Different proposals ``held, label, features`` of all documents, and as ``weight`` how many are alike."""

    def propose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = Counter()
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                changed, truth = loosened(text.as_py() or "")
                held = zlib.crc32(str(doc_id).encode()) % 3 == 0
                rows.update((held, (kind, start, end) in truth, tuple(found)) for kind, start, end, found in proposals(changed))
            if rows:
                held, labels, found = zip(*rows)
                columns = {"held": held, "label": map(float, labels), "features": found, "weight": map(float, rows.values())}
                yield pa.RecordBatch.from_pydict({name: list(values) for name, values in columns.items()})

    found = docs.select("doc_id", "text").mapInArrow(propose, "held boolean, label double, features array<double>, weight double")
    return found.groupBy("held", "label", "features").agg(F.sum("weight").alias("weight"))


@dataclass(frozen=True)
class SpanModel:
    """Boosted trees with their weights, and the least score that selects a proposal of each kind.

    A tree is a leaf's value or a feature, a bound and the trees at or below and above it.
    """

    trees: tuple[tuple[float, tuple | float], ...] = ()
    thresholds: tuple[float, ...] = (math.inf,) * len(KINDS)

    def score(self, found: list[float]) -> float:
        total = 0.0
        for weight, tree in self.trees:
            while isinstance(tree, tuple):
                feature, bound, below, above = tree
                tree = below if found[feature] <= bound else above
            total += weight * tree
        return 1 / (1 + math.exp(-2 * total))


def _compiled(node) -> tuple | float:
    if node.getClass().getSimpleName() != "InternalNode":
        return float(node.prediction())
    split = node.split()
    return split.featureIndex(), split.threshold(), _compiled(node.leftChild()), _compiled(node.rightChild())


def calibrated(scored: DataFrame, precision: float, least: int) -> tuple[float, ...]:
    """For each kind, the lowest score from which on ``precision`` of the proposals are right.

    ``scored`` has ``kind`` as a number, ``label``, ``score`` and ``weight``.  A kind with
    fewer than ``least`` right proposals selects none.
    """
    steps = scored.groupBy("kind", F.floor(F.col("score") * 200).alias("step")).agg(
        F.sum(F.col("label") * F.col("weight")).alias("right"), F.sum("weight").alias("all")
    )
    thresholds = [math.inf] * len(KINDS)
    right, total = [0.0] * len(KINDS), [0.0] * len(KINDS)
    for row in steps.orderBy(F.desc("step")).collect():  # at most 201 for each kind
        kind = int(row["kind"])
        right[kind] += row["right"]
        total[kind] += row["all"]
        if right[kind] >= max(least, precision * total[kind]):
            thresholds[kind] = row["step"] / 200
    return tuple(thresholds)


def personal_data_model(docs: DataFrame, precision: float = 0.99, least: int = 5, rounds: int = 12, depth: int = 4) -> SpanModel:
    """Trees and thresholds learned from all documents; see the module's description."""
    rows = materialize(training_rows(docs).withColumn("vector", array_to_vector("features")))
    learned = rows.filter("NOT held")
    sizes = [row["count"] for row in learned.groupBy("label").count().collect()]
    if len(sizes) < 2:
        return SpanModel()
    boosting = GBTClassifier(featuresCol="vector", weightCol="weight", maxIter=rounds, maxDepth=depth, stepSize=0.3, seed=7)
    model = boosting.fit(learned.coalesce(4 + sum(sizes) // 100_000))
    kept = model.transform(rows.filter("held"))
    scored = kept.select(F.col("features")[0].alias("kind"), "label", "weight", vector_to_array("probability")[1].alias("score"))
    trees = tuple(
        (float(weight), _compiled(tree._call_java("rootNode"))) for weight, tree in zip(model.treeWeights, model.trees)
    )
    return SpanModel(trees, calibrated(scored, precision, least))


def find_spans(text: str, model: SpanModel) -> list[tuple[str, int, int, bool]]:
    """Personal data of a text, ``kind, start, end, strict``, by kind and place."""
    spans = [(kind, start, end, True) for kind, start, end, right in strict_matches(text) if right]
    if min(model.thresholds) < math.inf:
        scored = [(model.score(found), kind, start, end) for kind, start, end, found in proposals(text)]
        chosen = sorted((-score, *span) for score, *span in scored if score >= model.thresholds[KINDS.index(span[0])])
        covered = bytearray(len(text) if chosen else 0)
        for start, end in [span[1:3] for span in spans] if chosen else []:
            covered[start:end] = b"\1" * (end - start)
        for _, kind, start, end in chosen:
            if not any(covered[start:end]):
                covered[start:end] = b"\1" * (end - start)
                spans.append((kind, start, end, False))
    return sorted(spans, key=lambda span: (KINDS.index(span[0]), span[1]))


def redact(text: str, spans: list[tuple[str, int, int, bool]]) -> str:
    """The text with the kind in brackets in place of its personal data; of overlapping spans the first counts."""
    parts, done = [], 0
    for kind, start, end, _ in sorted(spans, key=lambda span: (span[1], -span[2])):
        if start >= done:
            parts += [text[done:start], f"[{kind}]"]
        done = max(done, end)
    return "".join(parts) + text[done:]


def spans_column(text: F.Column, model: SpanModel) -> F.Column:
    """:data:`SPANS` of a text column."""
    schema = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("strict", pa.bool_())])

    @F.arrow_udf(SPANS)
    def spans(texts: pa.Array) -> pa.Array:
        names = schema.names
        found = [[dict(zip(names, span)) for span in find_spans(text.as_py() or "", model)] for text in texts]
        return pa.array(found, pa.list_(schema))

    return spans(text)


def redacted_column(text: F.Column, model: SpanModel) -> F.Column:
    """A text column without its personal data; see :func:`redact`."""

    @F.arrow_udf("string")
    def redacted(texts: pa.Array) -> pa.Array:
        plain = (text.as_py() or "" for text in texts)
        return pa.array([redact(text, find_spans(text, model)) for text in plain], pa.string())

    return redacted(text)


def _listed(spans: F.Column) -> F.Column:
    return F.array_join(F.transform(spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])), ",")


def personal_data_job(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of every document.

    Returns ``doc_id``, the number of strict spans of each kind, a digest of
    them as ``kind:start:end``, and all ``spans`` in that form.
    """
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = docs.select("doc_id", spans_column(F.col("text"), personal_data_model(docs)).alias("found"))
    strict = F.filter("found", lambda span: span["strict"])
    kinds = F.transform(strict, lambda span: span["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(_listed(strict), 256).alias("base_sha256"), _listed(F.col("found")).alias("spans"))
