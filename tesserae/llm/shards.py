"""Searching an index whose parts lie in shards, with queries in blocks."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def search_shards(
    shards: DataFrame, asked: DataFrame, block_rows: int, search: Callable[[Any, pa.StructArray], pa.RecordBatch], hits: str
) -> DataFrame:
    """Hits of all queries in all shards of the parts that they are sent to.

    ``shards`` has ``part, shard, tree``, the last being a pickled index.
    ``asked`` has a struct ``asked`` for each query, its key ``query`` and the
    array ``parts``.  ``search`` takes an index and a block of about
    ``block_rows`` queries.  Every pair of shard and block is placed by itself,
    so neither a hot part nor many queries overload a task.
    """
    blocks = asked.count() // block_rows + 1
    block = F.pmod(F.xxhash64("query"), F.lit(blocks)).alias("block")
    sent = (
        asked.select("asked", block, F.explode("parts").alias("part"))
        .join(shards.select("part", "shard"), "part")
        .groupBy("part", "shard", "block")
        .agg(F.collect_list("asked").alias("asked"))
    )
    every_block = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))).alias("block")
    work = shards.select("part", "shard", "tree", every_block).join(sent, ["part", "shard", "block"])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for packed, block in zip(batch["tree"], batch["asked"]):
                yield search(pickle.loads(packed.as_py()), block.values)

    return work.select("tree", "asked").mapInArrow(find, hits)
