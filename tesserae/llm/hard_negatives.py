"""Hard negatives: rows of another label that score nearly as high as a positive.

Vectors are kept in a tree of many-way splits, like Brin's GNAT.  A node has up
to ``WAYS`` split points, each vector belongs to the nearest of them, and every
split point stores the range of its distances to each sibling's vectors.  A query
looks for scores in a window, which is a ring around it; a sibling is left out if
its range from any split point misses the distances that the ring allows.  Leaves
are compared exactly, so the search is exact.

The score is the inner product.  Vectors get one more component that makes them
all equally long, and queries a zero there; the distance then falls as the score
rises.  Scores of whole-numbered vectors are exact, so ties are real and go to
the smaller id.

The first split spans all vectors: its points come from a bounded sample, and
Spark measures their ranges.  Each part is dealt to shards of bounded size that
hold trees of their own.  Queries travel in blocks, only to parts within their
reach, and every pair of shard and block is a task's work of its own.

Rows with a null label, a null vector or null or non-finite components take no
part; shorter vectors are filled up with zeros.  Repeated ids are separate
candidates, but never their own positives or negatives; as anchors they count
once.  Other columns aren't read.
"""

from __future__ import annotations

import pickle
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tesserae.llm.shards import search_shards
from tesserae.session import materialize

WAYS, LEAF = 16, 1024
FOUND = "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score double, negative_score double"


@dataclass
class Split:
    """Split points and, from point ``i`` to part ``j``, the least and greatest distance."""

    points: np.ndarray
    nearest: np.ndarray
    furthest: np.ndarray
    parts: list[Split | np.ndarray] = field(default_factory=list)

    def reached(self, part: int, away: np.ndarray, inner: np.ndarray, outer: np.ndarray) -> np.ndarray:
        """Which queries' rings may hold vectors of a part, by the queries' distances from the points."""
        slack = 1e-6 * np.sqrt((self.points**2).sum(axis=1).max())  # above the rounding error of distances
        least = np.maximum(away - outer[:, None], inner[:, None] - away) - slack
        most = away + outer[:, None] + slack
        return ((self.nearest[:, part] <= most) & (self.furthest[:, part] >= least)).all(axis=1)


def distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    squares = (left**2).sum(axis=1)[:, None] + (right**2).sum(axis=1) - 2 * left @ right.T
    return np.sqrt(np.maximum(0.0, squares))


def levelled(vectors: np.ndarray, longest: float) -> np.ndarray:
    """Vectors with a component more, which gives all of them the squared length ``longest``."""
    missing = longest - (vectors**2).sum(axis=1, keepdims=True)
    return np.hstack([vectors, np.sqrt(np.maximum(0.0, missing))])


def spread_points(vectors: np.ndarray, count: int) -> np.ndarray:
    """Up to ``count`` different vectors, each the furthest from those before."""
    chosen, away = [0], distances(vectors, vectors[:1])[:, 0]
    while len(chosen) < count and away.max() > 0:
        chosen.append(int(away.argmax()))
        away = np.minimum(away, distances(vectors, vectors[chosen[-1:]])[:, 0])
        away[chosen] = 0
    return vectors[chosen]


def ring(queries: np.ndarray, low: np.ndarray, high: np.ndarray, longest: float) -> tuple[np.ndarray, np.ndarray]:
    """Distances between which the scores from ``low`` to ``high`` lie."""
    total = (queries**2).sum(axis=1) + longest
    return np.sqrt(np.maximum(0.0, total - 2 * high)), np.sqrt(np.maximum(0.0, total - 2 * low))


def first_hits(query: np.ndarray, score: np.ndarray, vec_id: np.ndarray, count: int) -> tuple[np.ndarray, ...]:
    """The first ``count`` hits of each query: highest score, then smallest id."""
    order = np.lexsort((vec_id, -score, query))
    query, score, vec_id = query[order], score[order], vec_id[order]
    starts = np.flatnonzero(np.diff(query, prepend=-1))
    place = np.arange(len(query)) - np.repeat(starts, np.diff(starts, append=len(query)))
    return query[place < count], score[place < count], vec_id[place < count]


class SplitTree:
    """One shard's vectors; ``longest`` is the greatest squared length of all shards' vectors."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, longest: float):
        self.ids, self.labels, self.vectors, self.longest = ids, labels, vectors, longest
        self.root = self._build(np.arange(len(ids)), levelled(vectors, longest), np.random.default_rng(0))

    def _build(self, rows: np.ndarray, level: np.ndarray, random: np.random.Generator) -> Split | np.ndarray:
        if len(rows) <= LEAF:
            return rows
        points = spread_points(level[random.choice(rows, min(len(rows), 4 * WAYS), replace=False)], WAYS)
        away = distances(level[rows], points)
        part = away.argmin(axis=1)
        found = np.unique(part)
        if len(found) < 2:
            return rows
        groups, away = [part == i for i in found], away[:, found]
        return Split(
            points[found],
            np.stack([away[group].min(axis=0) for group in groups], axis=1),
            np.stack([away[group].max(axis=0) for group in groups], axis=1),
            [self._build(rows[group], level, random) for group in groups],
        )

    def search(
        self, vectors: np.ndarray, ids: np.ndarray, labels: np.ndarray, low: np.ndarray, high: np.ndarray, count: int, same: bool
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Query's place, score and id of the first ``count`` hits, among rows of the same label or of others."""
        queries = np.hstack([vectors, np.zeros((len(vectors), 1))])
        best = np.full((len(queries), count), -np.inf)
        hits = [(np.empty(0, int), np.empty(0), np.empty(0, np.int64))]

        def least(rows: np.ndarray) -> np.ndarray:
            return np.maximum(low[rows], best[rows].min(axis=1))

        def compare(leaf: np.ndarray, rows: np.ndarray) -> None:
            score = vectors[rows] @ self.vectors[leaf].T
            which, what = np.nonzero((score >= least(rows)[:, None]) & (score <= high[rows, None]))
            fits = (self.labels[leaf[what]] == labels[rows[which]]) == same
            fits &= self.ids[leaf[what]] != ids[rows[which]]
            which, what = which[fits], what[fits]
            hits.append((rows[which], score[which, what], self.ids[leaf[what]]))
            if sum(len(some[0]) for some in hits) > 1_000_000:
                hits[:] = [first_hits(*map(np.concatenate, zip(*hits)), count)]
            better, place = np.unique(which, return_inverse=True)
            found = np.full((len(better), len(leaf) + count), -np.inf)
            found[:, len(leaf) :] = best[rows[better]]
            found[place, what] = score[which, what]
            best[rows[better]] = np.partition(found, -count, axis=1)[:, -count:]

        def visit(node: Split | np.ndarray, rows: np.ndarray) -> None:
            if isinstance(node, np.ndarray):
                for begin in range(0, len(node), LEAF):  # equal vectors may fill a large leaf
                    compare(node[begin : begin + LEAF], rows)
                return
            away = distances(queries[rows], node.points)
            home = away.argmin(axis=1)
            for later in (False, True):
                for i, part in enumerate(node.parts):
                    some = np.flatnonzero((home == i) != later)
                    limits = ring(queries[rows[some]], least(rows[some]), high[rows[some]], self.longest)
                    some = some[node.reached(i, away[some], *limits)]
                    if len(some):
                        visit(part, rows[some])

        if len(self.ids) and len(queries):
            visit(self.root, np.arange(len(queries)))
        return first_hits(*map(np.concatenate, zip(*hits)), count)


def usable_rows(table: DataFrame) -> DataFrame:
    """``vec_id, label, vector`` of the rows that take part, in double precision."""
    vector = F.col("embedding").cast("array<double>")
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = table.select("vec_id", F.col("label").cast("long").alias("label"), vector.alias("vector"))
    return rows.filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull() & finite)


def _matrix(lists: pa.Array, width: int) -> np.ndarray:
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


class SplitIndex:
    """All rows of a table, ready to be searched; see the module's description."""

    def __init__(self, table: DataFrame, shard_rows: int = 20_000, block_rows: int = 5_000):
        self.block_rows = block_rows
        self.rows = usable_rows(table)
        square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
        size, self.width, self.longest = self.rows.agg(F.count("*"), F.max(F.size("vector")), F.max(square)).first()
        self.width = self.width or 0
        self.rows = self.rows.withColumn("vector", self.filled(F.col("vector")))
        # At most 4 * WAYS vectors come to the driver.
        some = self.rows.orderBy(F.xxhash64("vec_id", "vector")).limit(4 * WAYS).select("vector").collect()
        self.root = None
        if some and self.width:
            sample = levelled(np.array([row.vector for row in some]), self.longest)
            self.root = Split(spread_points(sample, min(WAYS, size // shard_rows + 1)), None, None)
        self.shards = materialize(self._build(shard_rows)) if self.root else None
        if self.root:
            self._measure_root()

    def filled(self, vector: F.Column) -> F.Column:
        """A vector with zeros up to the index's width; further components would meet zeros, so they go."""
        return F.slice(F.concat(vector, F.array_repeat(F.lit(0.0), self.width)), 1, self.width)

    def _build(self, shard_rows: int) -> DataFrame:
        root, longest, width = self.root, self.longest, self.width

        @F.arrow_udf("int")
        def nearest_part(vectors: pa.Array) -> pa.Array:
            away = distances(levelled(_matrix(vectors, width), longest), root.points)
            return pa.array(away.argmin(axis=1), pa.int32())

        def build(key: tuple, rows: pa.Table) -> pa.Table:
            vectors = _matrix(rows["vector"].combine_chunks(), width)
            away = distances(levelled(vectors, longest), root.points)
            tree = SplitTree(rows["vec_id"].to_numpy(), rows["label"].to_numpy(), vectors, longest)
            ends = {"nearest": [away.min(axis=0)], "furthest": [away.max(axis=0)]}
            part, shard = (value.as_py() for value in key)
            return pa.table({"part": pa.array([part], pa.int32()), "shard": [shard], "tree": [pickle.dumps(tree)], **ends})

        dealt = self.rows.withColumn("part", nearest_part("vector"))
        shards = F.create_map(
            *(F.lit(x) for row in dealt.groupBy("part").count().collect() for x in (row["part"], row["count"] // shard_rows + 1))
        )
        shard = F.pmod(F.xxhash64("vec_id", "vector"), shards[F.col("part")]).alias("shard")
        return dealt.groupBy("part", shard).applyInArrow(
            build, "part int, shard bigint, tree binary, nearest array<double>, furthest array<double>"
        )

    def _measure_root(self) -> None:
        """Ranges of the first split, one row for each of its parts."""
        ways = range(len(self.root.points))
        ends = self.shards.groupBy("part").agg(
            F.array(*(F.min(F.col("nearest")[i]) for i in ways)).alias("nearest"),
            F.array(*(F.max(F.col("furthest")[i]) for i in ways)).alias("furthest"),
        )
        found = ends.orderBy("part").collect()
        self.root.parts = [row.part for row in found]
        self.root.nearest = np.array([row.nearest for row in found]).T
        self.root.furthest = np.array([row.furthest for row in found]).T

    def search(self, asked: DataFrame, count: int, same: bool, only_home: bool = False) -> DataFrame:
        """The first ``count`` hits of each query: ``query, rank, found_id, score``.

        ``asked`` has ``query``, a key of its own, the row's ``vec_id, label,
        vector``, and the window from ``low`` to ``high`` of its scores.  Hits have
        the same label or, if ``same`` is false, another.  ``only_home`` searches
        just the part nearest to each query.
        """
        root, longest, width = self.root, self.longest, self.width

        @F.arrow_udf("array<int>")
        def parts(vectors: pa.Array, low: pa.Array, high: pa.Array) -> pa.Array:
            queries = _matrix(vectors, width)
            away = distances(np.hstack([queries, np.zeros((len(queries), 1))]), root.points)
            if only_home:
                reached = away[:, root.parts].argmin(axis=1)[:, None] == np.arange(len(root.parts))
            else:
                limits = ring(queries, low.to_numpy(), high.to_numpy(), longest)
                reached = np.stack([root.reached(i, away, *limits) for i in range(len(root.parts))], axis=1)
            return pa.array([np.array(root.parts)[row].tolist() for row in reached], pa.list_(pa.int32()))

        def find(tree: SplitTree, block: pa.StructArray) -> pa.RecordBatch:
            names, ids, labels, vectors, low, high = block.flatten()
            plain = (column.to_numpy() for column in (ids, labels, low, high))
            which, score, found_id = tree.search(_matrix(vectors, width), *plain, count, same)
            return pa.RecordBatch.from_arrays(
                [names.take(pa.array(which)), pa.array(found_id), pa.array(score)], names=["query", "found_id", "score"]
            )

        query = F.struct("query", "vec_id", "label", "vector", "low", "high").alias("asked")
        sent = asked.select("query", query, parts("vector", "low", "high").alias("parts"))
        kind = asked.schema["query"].dataType.simpleString()
        hits = search_shards(self.shards, sent, self.block_rows, find, f"query {kind}, found_id bigint, score double")
        # At most ``count`` rows of each shard for a query.
        order = Window.partitionBy("query").orderBy(F.desc("score"), "found_id")
        ranked = hits.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= count)
        return ranked.select("query", "rank", "found_id", "score")


def hard_negatives(
    table: DataFrame,
    anchors: DataFrame,
    positives: int = 5,
    negatives: int = 5,
    least_share: int = 80,
    shard_rows: int = 20_000,
    block_rows: int = 5_000,
) -> DataFrame:
    """Hard negatives of each anchor for each of its positives.

    ``table`` and ``anchors`` have ``vec_id``, ``embedding`` and a whole-numbered
    ``label``.  An anchor's positives are the best rows of its label.  Its
    negatives for one of them have other labels and scores of at least
    ``least_share`` percent of the positive's, but not above it.  Returns
    ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.
    """
    index = SplitIndex(table, shard_rows, block_rows)
    if not index.root:
        return table.sparkSession.createDataFrame([], FOUND)
    one_each = usable_rows(anchors).groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row"))
    asked = materialize(one_each.select("vec_id", "row.label", index.filled(F.col("row.vector")).alias("vector")))
    anything = asked.select(
        F.col("vec_id").alias("query"), "*", F.lit(float("-inf")).alias("low"), F.lit(float("inf")).alias("high")
    )
    # The last positive found near home is a lower bound for those of all parts.
    near = index.search(anything, positives, same=True, only_home=True)
    bounds = near.filter(F.col("rank") == positives).select("query", F.col("score").alias("bound"))
    bounded = anything.join(bounds, "query", "left").withColumn("low", F.coalesce("bound", "low"))
    best = index.search(materialize(bounded), positives, same=True)
    pair = F.struct(
        F.col("vec_id").alias("anchor_id"), F.col("rank").alias("place"), F.col("found_id").alias("positive_id"), "score"
    )
    windows = best.withColumnRenamed("query", "vec_id").join(asked, "vec_id").select(
        pair.alias("query"),
        "vec_id",
        "label",
        "vector",
        (F.col("score") * least_share / 100).alias("low"),
        F.col("score").alias("high"),
    )
    found = index.search(materialize(windows.filter("low <= high")), negatives, same=False)
    return found.select(
        "query.anchor_id",
        "query.positive_id",
        "rank",
        F.col("found_id").alias("negative_id"),
        F.col("query.score").alias("positive_score"),
        F.col("score").alias("negative_score"),
    )
