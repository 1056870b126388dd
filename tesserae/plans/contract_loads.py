"""Contract employees loaded from arriving batches, each batch once.

Inserted rows carry the id of their attempt, and a second table lists the loads
that were finished and by which attempt.  The view ``contract_employee`` shows
only rows of finished attempts.  So a load that broke off leaves nothing visible
and can be repeated, and a load that arrives again inserts nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tesserae.functions.text import equals_folded
from tesserae.operators.ordering import row_index
from tesserae.session import materialize
from tesserae.sources.catalog import insert_select

CONTRACT_COLUMNS = ["contract_id", "employee_id", "load_id"]


def create_contract_tables(spark: SparkSession, database: str, location: str) -> None:
    """Create the tables and the view in ``database`` unless they exist."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{location}'")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {database}.contract_insert "
              "(contract_id BIGINT, employee_id BIGINT, load_id STRING, attempt STRING) USING parquet")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {database}.finished_load (load_id STRING, attempt STRING) USING parquet")
    spark.sql(f"CREATE VIEW IF NOT EXISTS {database}.contract_employee AS SELECT {', '.join(CONTRACT_COLUMNS)} "
              f"FROM {database}.contract_insert LEFT SEMI JOIN {database}.finished_load USING (load_id, attempt)")


def load_contract_employees(spark: SparkSession, database: str, arrived: DataFrame) -> None:
    """Insert the contract employees of all loads in ``arrived`` that were not loaded before.

    ``arrived`` has ``load_id, employee_id, employment_type`` and may hold
    several loads; rows without a load id are left out.  New ids continue from
    the largest one, in order of load and employee.
    """
    finished = spark.table(f"{database}.finished_load")
    pending = materialize(
        arrived.where(F.col("load_id").isNotNull()).join(finished, "load_id", "left_anti")
        .select("load_id", "employee_id", equals_folded("employment_type", "contract").alias("_contract")))
    attempt = uuid.uuid4().hex
    loads = pending.select("load_id").distinct().withColumn("attempt", F.lit(attempt))
    if loads.isEmpty():
        return
    last = spark.table(f"{database}.contract_employee").agg(F.coalesce(F.max("contract_id"), F.lit(0))).first()[0]
    rows = row_index(pending.where("_contract"), ["load_id", "employee_id"], name="contract_id", start=last + 1)
    columns = [*CONTRACT_COLUMNS, "attempt"]
    insert_select(rows.withColumn("attempt", F.lit(attempt)).select(*columns), f"{database}.contract_insert", columns)
    # From here on the rows count.
    insert_select(loads.coalesce(1), f"{database}.finished_load", ["load_id", "attempt"])
