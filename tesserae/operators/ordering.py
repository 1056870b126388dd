"""Order-dependent operators: gapless numbering, first row per key, top rows
per group.

Spark frames have no row order, so each operator takes the columns that
define it.  None of them sorts the whole table in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tesserae.operators.joins import join_small
from tesserae.session import materialize

_POSITION_BITS = 33  # monotonically_increasing_id keeps the row position in its low 33 bits


def row_index(df: DataFrame, order_cols: list, name: str = "row_no", start: int = 0,
              partitions: int | None = None) -> DataFrame:
    """Number the rows ``start, start+1, ...`` without gaps, in ``order_cols`` order.

    The rows are range-partitioned on the order columns and sorted inside each
    partition; each row's position in its partition is read from
    ``monotonically_increasing_id``.  That layout is checkpointed so a retry
    or a second read sees exactly the same partitions, then each partition's
    row count is turned into a starting offset.  Only one row per partition
    is combined centrally, so the cost grows with the partition count, not
    with the data.  ``order_cols`` should identify rows uniquely, or tied
    rows are numbered in an arbitrary order.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    laid_out = (
        df.repartitionByRange(n, *order_cols)
        .sortWithinPartitions(*order_cols)
        .withColumn("_ri_part", F.spark_partition_id())
        .withColumn("_ri_pos", F.monotonically_increasing_id()
                    - F.shiftleft(F.spark_partition_id().cast("long"), _POSITION_BITS))
    )
    frozen = materialize(laid_out)
    sizes = frozen.groupBy("_ri_part").agg(F.count(F.lit(1)).alias("_ri_rows"))
    # One row per partition: a single-task running sum over n rows.
    offsets = sizes.select(
        "_ri_part",
        (F.sum("_ri_rows").over(Window.orderBy("_ri_part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_ri_offset"),
    ).fillna(0, ["_ri_offset"])
    numbered = frozen.join(F.broadcast(offsets), "_ri_part")
    return numbered.withColumn(name, F.col("_ri_offset") + F.col("_ri_pos") + F.lit(start)).drop(
        "_ri_part", "_ri_pos", "_ri_offset"
    )


def assign_keys(new: DataFrame, existing: DataFrame | None, key: str, order_cols: list) -> DataFrame:
    """Give ``new`` rows increasing ids in ``key``, continuing after the largest existing id.

    Ids are consecutive from max(existing key) + 1, or from 1 when there is no
    existing table or it is empty, in ``order_cols`` order.
    """
    start = 1
    if existing is not None:
        top = existing.agg(F.max(key)).first()[0]
        start = (top or 0) + 1
    return row_index(new, order_cols, name=key, start=start)


def rows_at(df: DataFrame, positions: DataFrame, number: str, name: str = "position", by: str | None = None,
            blocks: int = 10_000) -> DataFrame:
    """The rows at 0-based positions in order of the whole ``number``, without sorting the table.

    ``positions`` has the column ``name`` and, to count within each group, ``by``;
    NULL is a group of its own.  Rows are counted in up to ``blocks`` ranges of
    numbers per group.  The running totals tell which ranges hold the wanted
    positions, and only the rows of those are put in order.  Numbers should be
    unique and spread about evenly.
    """
    group = F.lit("") if by is None else F.coalesce(F.concat(F.lit("="), F.col(by).cast("string")), F.lit(""))
    low, high = df.agg(F.min(number), F.max(number)).first()
    if low is None:
        return df.withColumn(name, F.lit(None).cast("long")).limit(0)
    width = (high - low) // blocks + 1
    placed = df.withColumns({"_group": group, "_block": F.floor((F.col(number) - low) / width)})
    counts = materialize(placed.groupBy("_group", "_block").agg(F.count(F.lit(1)).alias("_rows")))
    before = Window.partitionBy("_group").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    spans = counts.withColumn("_first", F.coalesce(F.sum("_rows").over(before), F.lit(0)))
    # Positions meet ranges by equal steps of about one range, not by comparing all with all.
    step = counts.agg(F.ceil(F.avg("_rows"))).first()[0]
    steps = F.sequence(F.floor(F.col("_first") / step), F.floor((F.col("_first") + F.col("_rows") - 1) / step))
    wanted = positions.select(group.alias("_group"), F.col(name).cast("long").alias(name)).distinct()
    found = materialize(
        wanted.withColumn("_step", F.floor(F.col(name) / step))
        .join(spans.withColumn("_step", F.explode(steps)), ["_group", "_step"])
        .where((F.col(name) >= F.col("_first")) & (F.col(name) < F.col("_first") + F.col("_rows")))
        .select("_group", "_block", "_first", name))
    near = join_small(placed, found.select("_group", "_block", "_first").distinct(), ["_group", "_block"], "inner")
    place = F.row_number().over(Window.partitionBy("_group", "_block").orderBy(number))
    ranked = near.withColumn(name, F.col("_first") + place - 1)
    return ranked.join(found.select("_group", name), ["_group", name], "left_semi").select(*df.columns, name)


def first_per_key(df: DataFrame, keys: list[str], order_cols: list[str]) -> DataFrame:
    """Keep one row per ``keys`` value: the first by ``order_cols`` (NULL keys equal).

    Expressed as ``min(struct(order..., rest...))`` per key, an aggregate that
    Spark pre-combines in every map task, so a key holding a large share of
    the rows never reaches a single task whole.  Ties in ``order_cols`` go to
    the row smallest in the remaining columns.
    """
    rest = [c for c in df.columns if c not in keys and c not in order_cols]
    packed = F.min(F.struct(*[F.col(c) for c in order_cols + rest])).alias("_first")
    firsts = df.groupBy(*keys).agg(packed)
    return firsts.select(*keys, *[F.col("_first").getField(c).alias(c) for c in order_cols + rest]).select(
        *df.columns
    )


def first_rows_per_group(df: DataFrame, group: str, number: str, n: int, width: int = 1000) -> DataFrame:
    """The ``n`` rows of each group with the smallest whole ``number``.

    Rows are counted by group and block of ``width`` numbers.  The running total
    of those counts tells the block in which a group reaches ``n`` rows, so only
    rows up to there are ranked: ``n`` and one block for each group, however
    large it is.  Rows without a group or number are left out; of rows that
    share the last number an arbitrary one may be left out.
    """
    rows = df.where(F.col(group).isNotNull() & F.col(number).isNotNull())
    block = F.floor(F.col(number) / width)
    counts = rows.groupBy(group, block.alias("_block")).agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.partitionBy(group).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    needed = counts.withColumn("_before", F.sum("_rows").over(before)).where(F.coalesce("_before", F.lit(0)) < n)
    last = needed.groupBy(F.col(group).alias("_group")).agg(F.max("_block").alias("_last"))
    near = join_small(rows, last, (F.col(group) == F.col("_group")) & (block <= F.col("_last")), "left_semi")
    ranked = near.withColumn("_rn", F.row_number().over(Window.partitionBy(group).orderBy(number)))
    return ranked.where(F.col("_rn") <= n).drop("_rn")


def running_sum(df: DataFrame, key: str, order_cols: list[str], value: str, name: str,
                partitions: int | None = None, distinct_rows: bool = False) -> DataFrame:
    """Cumulative sum of ``value`` per ``key`` in ``order_cols`` order, split across tasks.

    See :func:`running_aggregate`.
    """
    return running_aggregate(df, key, order_cols, value, name, "sum", True, partitions, distinct_rows)


def running_aggregate(df: DataFrame, key: str, order_cols: list[str], value: str, name: str,
                      how: str = "sum", include_current: bool = True,
                      partitions: int | None = None, distinct_rows: bool = False) -> DataFrame:
    """Running ``sum`` or ``max`` of ``value`` per ``key`` in ``order_cols`` order, split across tasks.

    A per-key window would put every row of a key in one task, so a key
    holding a large share of the rows would serialise the job.  Instead the
    rows are range-partitioned on (key, order): a hot key spans many
    partitions.  Each (key, partition) slice is aggregated locally; a key
    spread over several partitions then needs the aggregate of its earlier
    slices as an offset.  Range partitioning cuts at most one key per
    partition boundary, so that offset table has at most about twice as many
    rows as there are partitions, which bounds what is broadcast.  With
    ``include_current=False`` each row gets the aggregate of the rows before
    it only (NULL for a key's first row).  ``order_cols`` should identify
    rows within a key.  ``distinct_rows=True`` first drops exact duplicate
    rows; the range layout already places them together, so this costs no
    shuffle of its own.
    """
    combine = {"sum": F.sum, "max": F.max}[how]
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, key, *order_cols)
    if distinct_rows:
        ranged = ranged.dropDuplicates()
    laid_out = materialize(ranged.withColumn("_part", F.spark_partition_id()))
    upto = Window.currentRow if include_current else -1
    local_w = Window.partitionBy(key, "_part").orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, upto)
    local = laid_out.withColumn("_local", combine(value).over(local_w))
    slices = laid_out.groupBy(key, "_part").agg(combine(value).alias("_slice"))
    spanning = slices.groupBy(key).agg(F.count(F.lit(1)).alias("_parts")).where(F.col("_parts") > 1)
    earlier = Window.partitionBy(key).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        slices.join(spanning.select(key), key, "left_semi")
        .select(key, "_part", combine("_slice").over(earlier).alias("_offset"))
    )
    joined = local.join(F.broadcast(offsets), [key, "_part"], "left")
    if how == "sum":
        zero = F.lit(0).cast(joined.schema["_local"].dataType)
        if include_current:
            total = F.coalesce(F.col("_offset"), zero) + F.col("_local")
        else:
            total = F.when(F.col("_offset").isNull() & F.col("_local").isNull(), F.lit(None)).otherwise(
                F.coalesce(F.col("_offset"), zero) + F.coalesce(F.col("_local"), zero))
    else:
        total = F.greatest(F.col("_offset"), F.col("_local"))
    return joined.withColumn(name, total).drop("_part", "_local", "_offset")
