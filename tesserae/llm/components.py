"""Connected components of a link table, for grouping near-duplicates."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tesserae.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest node reachable from each linked node: ``node, component``.

    ``links`` holds pairs ``a, b`` of node ids in either order; pairs with a
    null are ignored.  In every round each node, and the node it points to,
    takes the smallest pointer seen across its links, and pointers are followed
    one step further.  That settles long chains in few rounds; the loop ends
    when a round changes nothing.
    """
    pairs = links.filter("a IS NOT NULL AND b IS NOT NULL AND a <> b")
    edges = materialize(pairs.union(pairs.select("b", "a")).distinct())
    found = materialize(
        edges.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("component"))
    )
    while True:
        onward = found.select(F.col("node").alias("component"), F.col("component").alias("next"))
        pointed = materialize(found.join(onward, "component").select("node", "component", "next"))
        seen = edges.join(pointed.select(F.col("node").alias("b"), F.col("next").alias("seen")), "b").join(
            pointed.select(F.col("node").alias("a"), "component"), "a"
        )
        offers = [
            pointed.select("node", "next"),
            seen.select("a", "seen"),
            seen.select("component", "seen"),
        ]
        best = reduce(DataFrame.union, offers).groupBy("node").agg(F.min("next").alias("best"))
        moved = materialize(pointed.join(best, "node").select("node", "component", "best"))
        found = moved.select("node", F.col("best").alias("component"))
        if moved.filter("best <> component").isEmpty():
            return found
