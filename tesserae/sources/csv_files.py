"""CSV sources and sinks.

Reading keeps quoted multi-line fields whole and decodes bytes with a chosen
charset; writing keeps edge spaces, quotes fields that need it by doubling
quotes, and writes NULL as an empty field.  A multi-line CSV file cannot be
split, so a read is parallel across files, one task per file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Token the parser substitutes for an unquoted empty field, which then reads as
# NULL; a quoted empty field ("") stays an empty string.
_NULL_TOKEN = "\u0000null\u0000"


def read_csv(spark: SparkSession, paths, schema: StructType | str, encoding: str = "UTF-8",
             with_position: bool = False, series: Column | None = None) -> DataFrame:
    """Read headed CSV files with a declared schema (no type inference).

    An unquoted empty field is NULL; a quoted empty field is an empty string.

    With ``with_position`` two columns are added: ``source_file`` and
    ``file_position``, the data row's position in its file from 0.  A file is
    read whole by a single task, so its rows arrive in file order with
    consecutive ids; the position is the id minus the smallest id of the
    file, found with a per-file aggregate that has one row per file.  Files
    with the same ``series``, an expression over ``source_file``, are counted
    as one, in file-name order; its value, found once for each file, is added
    as ``file_series``.
    """
    reader = (
        spark.read.schema(schema)
        .option("header", True)
        .option("multiLine", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("encoding", encoding)
        .option("nullValue", _NULL_TOKEN)
        .option("mode", "FAILFAST")
    )
    df = reader.csv(paths if isinstance(paths, str) else list(paths))
    if not with_position:
        return df
    tagged = df.withColumn("source_file", F.input_file_name()).withColumn("_id", F.monotonically_increasing_id())
    files = tagged.groupBy("source_file").agg(F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_rows"))
    files = files.withColumn("file_series", F.col("source_file") if series is None else series)
    before = Window.partitionBy("file_series").orderBy("source_file").rowsBetween(Window.unboundedPreceding, -1)
    first = F.col("_first") - F.coalesce(F.sum("_rows").over(before), F.lit(0))
    starts = files.select("source_file", first.alias("_first"), *([] if series is None else ["file_series"]))
    # One row per input file: the list of files is already held by the driver.
    positioned = tagged.join(F.broadcast(starts), "source_file")
    return positioned.withColumn("file_position", F.col("_id") - F.col("_first")).drop("_id", "_first")


def write_csv(df: DataFrame, path: str, headers: list[str] | None = None, index_col: str | None = None,
              partition_by: list[str] | None = None, empty_value: str | None = None) -> None:
    """Write ``df`` as headed CSV.

    ``headers`` renames the columns for the header row (for example to
    human-readable headings); ``index_col`` is moved to the front with an
    empty heading, as a leading row-label column.  Fields are quoted when
    they contain a comma, quote or line break; spaces are kept.  By default an
    empty string is written as ``""`` so it reads back distinct from NULL;
    ``empty_value=""`` writes it (and the empty heading) as a bare empty field.
    """
    if index_col is not None:
        df = df.select(index_col, *[c for c in df.columns if c != index_col])
    if headers is not None:
        names = ([""] if index_col is not None else []) + list(headers)
        df = df.toDF(*names)
    writer = (
        df.write.mode("errorifexists")
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("nullValue", "")
        .option("dateFormat", "yyyy-MM-dd")
        .option("encoding", "UTF-8")
    )
    if empty_value is not None:
        writer = writer.option("emptyValue", empty_value)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)
