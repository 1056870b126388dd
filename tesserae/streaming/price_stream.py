"""Keeping the price history current as page snapshots arrive.

Snapshots land as Parquet files of ``(page_id, url, fetched_at, html)``.  A
Structured Streaming query reads them as they arrive, takes each page's newest
quote and passes on those whose (url, date) it has not seen before.  Spark's
state store remembers the keys, so a batch costs as much as its own pages,
however long the history is, and a replayed file or a late snapshot adds
nothing.  The file sink records which files each batch wrote; with the
checkpoint a stopped query resumes where it left off and a repeated batch counts
once.  The keys stay for good: a late snapshot may be of any age, and there is
one key for each address and date.

A stream keeps a history of its own in a folder that only it writes to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tesserae.plans.prices import HISTORY_COLUMNS, HISTORY_SCHEMA, latest_quote
from tesserae.session import fresh_folder, is_folder, path_exists


def new_quotes(pages: DataFrame) -> DataFrame:
    """The newest quote of each arriving page, once for each (url, date)."""
    return latest_quote(pages).select(*HISTORY_COLUMNS, "page_id").dropDuplicates(["url", "date"])


def start_price_stream(spark: SparkSession, source_dir: str, history_path: str, checkpoint_path: str,
                       file_glob: str | None = None, files_per_batch: int | None = None,
                       available_now: bool = True, files_written: int = 4):
    """Start the streaming query; returns the ``StreamingQuery``.

    Each batch adds at most ``files_written`` files to the history.
    """
    sample = spark.read.parquet(source_dir if file_glob is None else f"{source_dir.rstrip('/')}/{file_glob}")
    reader = spark.readStream.schema(sample.schema)
    if file_glob is not None:
        reader = reader.option("pathGlobFilter", file_glob)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    quotes = new_quotes(reader.parquet(source_dir)).repartition(files_written, "url")
    writer = quotes.writeStream.format("parquet").option("path", history_path).option("checkpointLocation", checkpoint_path)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def run_price_stream(spark: SparkSession, source_dir: str, history_path: str, checkpoint_path: str,
                     file_glob: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Consume every snapshot available now, then return the history."""
    query = start_price_stream(spark, source_dir, history_path, checkpoint_path, file_glob, files_per_batch)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    if not path_exists(spark, history_path):
        # No snapshot has arrived yet, so nothing was ever written.
        return spark.createDataFrame([], HISTORY_SCHEMA).select(*HISTORY_COLUMNS)
    return spark.read.schema(HISTORY_SCHEMA).parquet(history_path).select(*HISTORY_COLUMNS)


def price_history_stream_job(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the stored snapshot table, a single file or a folder of part files, into a new history."""
    name = "price_pages.parquet"
    table = f"{folder.rstrip('/')}/{name}"
    source, file_glob = (table, None) if is_folder(spark, table) else (folder, name)
    return run_price_stream(spark, source, fresh_folder(spark, "price_history"),
                            fresh_folder(spark, "price_stream_checkpoint"), file_glob=file_glob)
