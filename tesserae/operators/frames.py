"""Small frame operations with SQL's NULL rules made explicit."""

from __future__ import annotations

from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def spread(df: DataFrame, *keys: str, rows: int = 500_000) -> DataFrame:
    """``df`` with rows of equal ``keys`` together, about ``rows`` rows in each partition.

    A larger table gets more partitions, not larger ones, so that what follows
    by these keys holds no more in memory at a time.  ``df`` is counted first,
    which costs little for a stored table.
    """
    fewest = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(max(fewest, df.count() // rows + 1), *keys)


def delete_where(df: DataFrame, cond: Column) -> DataFrame:
    """Remove the rows where ``cond`` holds; rows where it is unknown (NULL) stay."""
    return df.where(~F.coalesce(cond, F.lit(False)))


def union_sources(frames: list[DataFrame], source_col: str = "source") -> DataFrame:
    """Stack frames by column name, keeping duplicates, NULL-filling absent columns,
    and recording each row's source ordinal so source order can be restored."""
    tagged = [df.withColumn(source_col, F.lit(i)) for i, df in enumerate(frames)]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tagged)


def replace_values(df: DataFrame, column: str, old: list, new: list) -> DataFrame:
    """Replace paired values of one column simultaneously; other values pass through."""
    if len(old) != len(new):
        raise ValueError("old and new must pair up")
    c = F.col(column)
    expr = reduce(lambda acc, pair: acc.when(c == F.lit(pair[0]), F.lit(pair[1])),
                  list(zip(old, new))[1:], F.when(c == F.lit(old[0]), F.lit(new[0]))) if old else None
    return df if expr is None else df.withColumn(column, expr.otherwise(c))


def apply_function(df: DataFrame, fn, columns: list[str], return_type: str, name: str) -> DataFrame:
    """Apply a user's Python function to the values of ``columns``, Arrow-batched.

    ``fn`` receives one value per column and returns one value.  This is the
    slow path for logic Spark's functions cannot express; the function runs
    in Python workers on batches of rows, never on the driver.
    """
    def batch(*series: pd.Series) -> pd.Series:
        return pd.Series([fn(*values) for values in zip(*series)])

    udf = F.pandas_udf(batch, return_type)
    return df.withColumn(name, udf(*[F.col(c) for c in columns]))
