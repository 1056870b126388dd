"""Nearest neighbours by cosine, from vantage-point trees over shards of the vectors.

Vectors are dealt to the nearest of a few vantage points from a bounded sample,
and those of one point to shards of bounded size.  In each shard the vectors,
scaled to length one, form a vantage-point tree: a node splits its vectors by
their distance from one of them.  A query skips a shard or subtree when the
triangle inequality puts all of it beyond the nearest vectors found so far.
``relax`` multiplies that bound: at 1 the search is exact, above 1 it skips more
and may miss neighbours.

Queries travel in blocks, first to the shards of their nearest vantage point and
then to all within the reach found there.

Vectors that are null, zero or hold null or non-finite components take no part,
nor do rows without an id; vectors are only compared with others of the same
length.  Repeated ids are separate candidates, but ask once, with the smallest of
their vectors; a query never finds its own id.  Columns other than the id and the vector aren't read.
"""

from __future__ import annotations

import math
import pickle
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tesserae.llm.shards import search_shards
from tesserae.session import materialize
from tesserae.sources.tables import read_table

LEAF = 64
MOST_POINTS = 64
SLACK = 1e-7  # above the rounding error of distances between unit vectors


@dataclass
class Node:
    """Vectors ``begin`` to ``end`` of the tree's order; inner ones come first."""

    begin: int
    end: int
    vantage: int = -1
    inner: Node | None = None
    outer: Node | None = None
    inner_reach: float = 0.0  # largest distance of an inner vector from the vantage point
    outer_reach: float = 0.0  # smallest distance of an outer one


def unit(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Euclidean distances between all unit vectors of both sides."""
    return np.sqrt(np.maximum(0.0, 2.0 - 2.0 * left @ right.T))


class VantageTree:
    """One shard's index.  Of equal vectors only the ``spare`` smallest ids can be found, each as often at most."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, spare: int):
        order = np.lexsort((ids, *vectors.T))
        ids, vectors = ids[order], vectors[order]
        place = np.arange(len(ids))
        new_vector = np.append(True, (vectors[1:] != vectors[:-1]).any(axis=1))
        new_id = new_vector | np.append(True, ids[1:] != ids[:-1])
        first_vector, first_id = (np.maximum.accumulate(np.where(new, place, 0)) for new in (new_vector, new_id))
        ids_so_far = np.cumsum(new_id)
        kept = (ids_so_far - ids_so_far[first_vector] < spare) & (place - first_id < spare)
        self.ids, self.vectors = ids[kept], vectors[kept]
        self.units = unit(self.vectors)
        self.order = np.arange(len(self.ids))
        self.root = self._build(0, len(self.ids), np.random.default_rng(0))

    def _build(self, begin: int, end: int, random: np.random.Generator) -> Node:
        node = Node(begin, end)
        if end - begin > LEAF:
            some = self.order[begin:end]
            node.vantage = int(random.choice(some))
            far = distances(self.units[some], self.units[node.vantage][None])[:, 0]
            middle = len(some) // 2
            ranks = np.argpartition(far, middle)
            self.order[begin:end] = some[ranks]
            node.inner_reach, node.outer_reach = far[ranks[:middle]].max(), far[ranks[middle:]].min()
            node.inner = self._build(begin, begin + middle, random)
            node.outer = self._build(begin + middle, end, random)
        return node

    def search(
        self, queries: np.ndarray, own: np.ndarray, within: np.ndarray, count: int, relax: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of unit query and vector: the ``count`` nearest of each query and all that may tie with them.

        ``own`` are ids that the queries don't find, ``within`` distances beyond which they needn't look.
        """
        near = np.repeat(within[:, None], count, axis=1)
        hits = [(np.empty(0, int), np.empty(0, int), np.empty(0))]

        def visit(node: Node, rows: np.ndarray, bounds: np.ndarray | None = None) -> None:
            if bounds is not None:
                rows = rows[bounds * relax <= near[rows].max(axis=1) + SLACK]
            if not len(rows):
                return
            if node.inner is None:
                leaf = self.order[node.begin : node.end]
                far = distances(queries[rows], self.units[leaf])
                far[self.ids[leaf] == own[rows, None]] = np.inf
                which, what = np.nonzero(far <= near[rows].max(axis=1)[:, None] + SLACK)
                hits.append((rows[which], leaf[what], far[which, what]))
                near[rows] = np.partition(np.hstack([near[rows], far]), count - 1, axis=1)[:, :count]
                return
            away = distances(queries[rows], self.units[node.vantage][None])[:, 0]
            close = away <= (node.inner_reach + node.outer_reach) / 2
            to_inner, to_outer = away - node.inner_reach, node.outer_reach - away
            visit(node.inner, rows[close], to_inner[close])
            visit(node.outer, rows, to_outer)
            visit(node.inner, rows[~close], to_inner[~close])

        visit(self.root, np.arange(len(queries)))
        which, what, far = map(np.concatenate, zip(*hits))
        kept = np.isfinite(far) & (far <= near[which].max(axis=1) + SLACK)
        return which[kept], what[kept]


def whole(vector: list[float]) -> list[int]:
    """A vector of whole numbers with exactly the same direction."""
    parts = [x.as_integer_ratio() for x in vector]
    scale = max(below for _, below in parts)
    return [above * (scale // below) for above, below in parts]


def whole_cosine(left: list[int], right: list[int]) -> float:
    """Cosine in double precision, from its exactly rounded square; so parallel vectors tie."""
    product = math.sumprod(left, right)
    square = product * abs(product) / (math.sumprod(left, left) * math.sumprod(right, right))
    return math.copysign(math.sqrt(abs(square)), square)


def cosine(left: list[float], right: list[float]) -> float:
    return whole_cosine(whole(left), whole(right))


def usable_vectors(table: DataFrame) -> DataFrame:
    """``vec_id, vector, size`` of the vectors that take part, in double precision."""
    vector = F.col("embedding").cast("array<double>")
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (
        table.select("vec_id", vector.alias("vector"))
        .filter(F.col("vec_id").isNotNull() & F.col("vector").isNotNull() & finite & F.exists("vector", lambda x: x != 0))
        .withColumn("size", F.size("vector"))
    )


def _by_size(vectors: pa.Array) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Rows and matrix of the vectors of each length."""
    sizes = vectors.value_lengths().to_numpy()
    return {
        int(size): (rows, vectors.take(pa.array(rows)).flatten().to_numpy().reshape(-1, size))
        for size in np.unique(sizes)
        for rows in [np.flatnonzero(sizes == size)]
    }


@dataclass
class VantagePoints:
    """Unit vectors by length, each with the number of its part; other lengths form parts of their own."""

    points: dict[int, tuple[np.ndarray, np.ndarray]]

    def nearest(self, vectors: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Part of each vector and its distance from that part's point."""
        parts, far = np.empty(len(vectors), np.int32), np.zeros(len(vectors))
        for size, (rows, matrix) in _by_size(vectors).items():
            if size in self.points:
                numbers, points = self.points[size]
                away = distances(unit(matrix), points)
                parts[rows], far[rows] = numbers[away.argmin(axis=1)], away.min(axis=1)
            else:
                parts[rows] = -size
        return parts, far

    def reached(self, vectors: pa.Array, within: np.ndarray, reach: dict[int, float], relax: float) -> list[list[int]]:
        """Parts that may hold vectors within each query's distance."""
        found: list[list[int]] = [[]] * len(vectors)
        for size, (rows, matrix) in _by_size(vectors).items():
            if size in self.points:
                numbers, points = self.points[size]
                outer = np.array([reach.get(number, -np.inf) for number in numbers.tolist()])
                near = (distances(unit(matrix), points) - outer) * relax <= within[rows, None] + SLACK
                for row, open_parts in zip(rows, near):
                    found[row] = numbers[open_parts].tolist()
            else:
                for row in rows:
                    found[row] = [-size]
        return found


def vantage_points(vectors: DataFrame, count: int) -> VantagePoints:
    """At most :data:`MOST_POINTS` vectors, the same in every run."""
    chosen = vectors.orderBy(F.xxhash64("vec_id", "vector")).limit(min(count, MOST_POINTS)).select("vector").collect()
    sample = pa.array([row.vector for row in chosen], pa.list_(pa.float64()))
    return VantagePoints({size: (rows.astype(np.int32), unit(matrix)) for size, (rows, matrix) in _by_size(sample).items()})


def build_trees(vectors: DataFrame, points: VantagePoints, shard_rows: int, spare: int) -> DataFrame:
    """One pickled tree for each shard: ``part, shard, tree`` and ``reach``, the largest distance from the part's point."""

    @F.arrow_udf("int")
    def nearest_part(column: pa.Array) -> pa.Array:
        return pa.array(points.nearest(column)[0], pa.int32())

    def build(key: tuple, rows: pa.Table) -> pa.Table:
        part, shard = (value.as_py() for value in key)
        column = rows["vector"].combine_chunks()
        ((_, matrix),) = _by_size(column).values()
        tree = VantageTree(rows["vec_id"].to_numpy(), matrix, spare)
        reach = float(points.nearest(column)[1].max())
        return pa.table({"part": pa.array([part], pa.int32()), "shard": [shard], "tree": [pickle.dumps(tree)], "reach": [reach]})

    dealt = vectors.select("vec_id", "vector", nearest_part("vector").alias("part"))
    sizes = dealt.groupBy("part").agg((F.count("*") / shard_rows + 1).cast("long").alias("shards"))
    shard = F.pmod(F.xxhash64("vec_id", "vector"), F.col("shards")).alias("shard")
    return (
        dealt.join(sizes, "part")
        .groupBy("part", shard)
        .applyInArrow(build, "part int, shard bigint, tree binary, reach double")
    )


def nearest(
    table: DataFrame, queries: DataFrame, count: int = 5, relax: float = 1.0, shard_rows: int = 20_000, block_rows: int = 5_000
) -> DataFrame:
    """The ``count`` nearest vectors of each query: ``query_id, rank, vec_id, score``.

    ``table`` and ``queries`` have ``vec_id`` and ``embedding``.  ``score`` is the
    cosine, largest first; ties go to the smaller id.
    """
    vectors = usable_vectors(table)
    asked = usable_vectors(queries).groupBy("vec_id").agg(F.min("vector").alias("vector"))
    points = vantage_points(vectors, vectors.count() // shard_rows + 1)
    shards = materialize(build_trees(vectors, points, shard_rows, count + 1))
    # Parts with a vantage point, so at most MOST_POINTS rows.
    reach = dict(map(tuple, shards.filter("part >= 0").groupBy("part").agg(F.max("reach")).collect()))

    def search(tree: VantageTree, block: pa.StructArray) -> pa.RecordBatch:
        ids, column, within = block.flatten()
        ((_, originals),) = _by_size(column).values()
        which, what = tree.search(unit(originals), ids.to_numpy(), within.to_numpy(), count, relax)
        asked_for, known = [whole(vector) for vector in originals.tolist()], {}
        for row in np.unique(what).tolist():
            known[row] = whole(tree.vectors[row].tolist())
        scores = [whole_cosine(asked_for[i], known[row]) for i, row in zip(which.tolist(), what.tolist())]
        scores, found = np.array(scores, float), tree.ids[what]
        order = np.lexsort((found, -scores, which))
        which, found, scores = which[order], found[order], scores[order]
        best = np.arange(len(which)) - np.searchsorted(which, which) < count
        columns = [ids.take(pa.array(which[best])), pa.array(found[best]), pa.array(scores[best])]
        return pa.RecordBatch.from_arrays(columns, names=["query_id", "vec_id", "score"])

    def ranked(asked: DataFrame, parts: F.Column) -> DataFrame:
        sent = asked.select(F.col("vec_id").alias("query"), F.struct("vec_id", "vector", "within").alias("asked"), parts.alias("parts"))
        hits = search_shards(shards, sent, block_rows, search, "query_id bigint, vec_id bigint, score double")
        # At most ``count`` rows of each shard for a query.
        order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        return hits.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= count)

    @F.arrow_udf("array<int>")
    def home(column: pa.Array) -> pa.Array:
        return pa.array([[part] for part in points.nearest(column)[0].tolist()], pa.list_(pa.int32()))

    @F.arrow_udf("array<int>")
    def reached(column: pa.Array, within: pa.Array) -> pa.Array:
        return pa.array(points.reached(column, within.to_numpy(), reach, relax), pa.list_(pa.int32()))

    unbounded = asked.withColumn("within", F.lit(float("inf")))
    if len(reach) > 1:
        # The last neighbour near home is no nearer than that among all vectors.
        last = ranked(unbounded, home("vector")).filter(F.col("rank") == count)
        far = F.sqrt(F.greatest(F.lit(0.0), 2 - 2 * F.col("score"))).alias("far")
        found = asked.join(last.select(F.col("query_id").alias("vec_id"), far), "vec_id", "left")
        unbounded = materialize(found.withColumn("within", F.coalesce("far", F.lit(float("inf")))))
    return ranked(unbounded, reached("vector", "within")).select("query_id", "rank", "vec_id", "score")


def nearest_vectors_job(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 nearest vectors of every fiftieth vector, by exact search."""
    table = read_table(spark, folder, "embeddings")
    return nearest(table, table.filter("vec_id % 50 = 0"))
