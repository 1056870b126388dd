"""Latest-row lookups and joins with small results."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tesserae.session import materialize


def latest_per_key(history: DataFrame, key: str, order_cols: list[str], value: str,
                   alias: str | None = None) -> DataFrame:
    """For each ``key``, the ``value`` of the row that is greatest by ``order_cols``
    and then by ``value`` itself.

    Written as ``max(struct(...))``, a plain aggregate: Spark combines it on
    the map side, so even a key holding a third of all rows is reduced in
    every task before the shuffle.  NULL values sort lowest, so a non-NULL
    value wins a tie with NULL.
    """
    latest = F.max(F.struct(*[F.col(c) for c in order_cols], F.col(value).alias("_v")))
    return history.groupBy(key).agg(latest.getField("_v").alias(alias or value))


def join_small(df: DataFrame, side: DataFrame, on, how: str = "left", most_rows: int = 100_000) -> DataFrame:
    """Join ``df`` with a narrow aggregate that is expected to be small.

    ``side`` is saved and counted first.  Up to ``most_rows`` rows it is sent to
    every task, so the rows of ``df`` stay where they are; beyond that both
    sides are shuffled like in any other join.
    """
    side = materialize(side)
    return df.join(F.broadcast(side) if side.count() <= most_rows else side, on, how)
