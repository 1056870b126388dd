"""Loading the raw Parquet tables a job works on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<folder>/<name>.parquet``.

    Nothing is selected here: Catalyst prunes columns and pushes filters
    into the Parquet scan from whatever the job does next.
    """
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    """Read several tables of one folder, in the order given."""
    return [read_table(spark, folder, n) for n in names]


def read_named_table(spark: SparkSession, name: str, database: str | None = None) -> DataFrame:
    """Read a table registered in the catalog, from ``database`` or the current one."""
    return spark.table(f"{database}.{name}" if database else name)
