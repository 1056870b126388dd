"""Daily price history collected from scraped rate pages.

A page holds a price table whose first row names the columns (Date, Rate A,
Rate B), whose second row is a note, and whose data rows follow, newest
first.  The jobs take each page's newest quote, backfill whole tables,
append new dates to a stored history idempotently, and fill gaps.  The
history is keyed by (url, date); appends go through an anti join against
the stored keys, so running a job again, replaying a page or receiving a
late snapshot never adds a duplicate.

The history is stored in folders by bucket of addresses.  An append reads only
the buckets of its own addresses and adds one file to each; ``merged_history``
copies a history that has gathered many small files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tesserae.functions.text import WHITESPACE_CLASS, strip_text
from tesserae.operators.ordering import first_per_key
from tesserae.session import fresh_folder, materialize, path_exists
from tesserae.sources.html_tables import PRICE_TABLE_CLASS, html_table_rows
from tesserae.sources.tables import read_table

HISTORY_COLUMNS = ["url", "date", "rate_a", "rate_b"]
HISTORY_SCHEMA = "url string, date string, rate_a string, rate_b string, page_id bigint"
# Folders of a stored history.  Changing the number needs a merged copy of every history.
HISTORY_BUCKETS = 64


def quote_rows(pages: DataFrame, css_class: str = PRICE_TABLE_CLASS) -> DataFrame:
    """All data rows of every page as (page_id, url, fetched_at, row_no, date, rate_a, rate_b).

    date is the first cell stripped of Unicode white space (no-break space
    included); the rates are the second and third cells, NULL when missing.
    """
    rows = html_table_rows(pages, css_class, keep=("url", "fetched_at"))
    return rows.select(
        "page_id", "url", "fetched_at", "row_no",
        strip_text(F.try_element_at("cells", F.lit(1))).alias("date"),
        F.try_element_at("cells", F.lit(2)).alias("rate_a"),
        F.try_element_at("cells", F.lit(3)).alias("rate_b"),
    )


def newest_quotes(quotes: DataFrame) -> DataFrame:
    """From parsed quote rows, each page's newest quote: its first data row."""
    return quotes.where(F.col("row_no") == 0).select("page_id", "url", "fetched_at", "date", "rate_a", "rate_b")


def latest_quote(pages: DataFrame, css_class: str = PRICE_TABLE_CLASS) -> DataFrame:
    """Each page's newest quote: its first data row."""
    return newest_quotes(quote_rows(pages, css_class))


def latest_row_per_date(quotes: DataFrame) -> DataFrame:
    """One row per (url, date): the quote from the latest fetched page, then the largest page_id."""
    ranked = quotes.select(*HISTORY_COLUMNS, "fetched_at", "page_id")
    keyed = ranked.withColumn("_order", F.struct(F.col("fetched_at"), F.col("page_id")))
    latest = keyed.groupBy("url", "date").agg(F.max(F.struct("_order", "rate_a", "rate_b")).alias("_w"))
    return latest.select("url", "date", F.col("_w.rate_a").alias("rate_a"), F.col("_w.rate_b").alias("rate_b"))


def price_backfill(pages: DataFrame, css_class: str = PRICE_TABLE_CLASS) -> DataFrame:
    """Every dated row of every page, one per (url, date), the latest page winning."""
    return latest_row_per_date(quote_rows(pages, css_class))


def first_quote_per_date(quotes: DataFrame) -> DataFrame:
    """One row per (url, date): the first page in (fetched_at, page_id) order."""
    return first_per_key(quotes.select(*HISTORY_COLUMNS, "fetched_at", "page_id"), ["url", "date"],
                         ["fetched_at", "page_id"]).select(*HISTORY_COLUMNS, "page_id")


def history_bucket() -> F.Column:
    return F.pmod(F.xxhash64("url"), F.lit(HISTORY_BUCKETS)).cast("int")


def read_history(spark: SparkSession, path: str, addresses: DataFrame | None = None) -> DataFrame | None:
    """The stored history, or None before its first append.

    With ``addresses``, rows with a ``url``, only their buckets are read.
    """
    if not path_exists(spark, path):
        return None
    stored = spark.read.schema(f"{HISTORY_SCHEMA}, bucket int").parquet(path)
    if addresses is not None:
        # At most HISTORY_BUCKETS numbers.
        found = [row[0] for row in addresses.select(history_bucket()).distinct().collect()]
        stored = stored.where(F.col("bucket").isin(found))
    return stored.drop("bucket")


def write_history(rows: DataFrame, path: str, mode: str = "append") -> None:
    """Add rows to a stored history, one file for each of their buckets."""
    placed = rows.withColumn("bucket", history_bucket()).repartition("bucket")
    placed.write.mode(mode).partitionBy("bucket").parquet(path)


def merged_history(spark: SparkSession, path: str, into: str) -> DataFrame:
    """Copy a stored history to the new folder ``into`` with one file for each bucket; return the copy."""
    stored = read_history(spark, path)
    write_history(stored if stored is not None else spark.createDataFrame([], HISTORY_SCHEMA), into, "errorifexists")
    return read_history(spark, into)


def absent_dates(quotes: DataFrame, stored: DataFrame | None) -> DataFrame:
    """Quotes whose (url, date) is not stored yet; a missing date counts as a date of its own."""
    if stored is None:
        return quotes
    keys = stored.select(F.col("url").alias("_url"), F.col("date").alias("_date"))
    return quotes.join(keys, F.col("url").eqNullSafe(F.col("_url")) & F.col("date").eqNullSafe(F.col("_date")), "left_anti")


def append_if_new(spark: SparkSession, history_path: str, incoming: DataFrame) -> DataFrame:
    """Append rows whose (url, date) the stored history lacks; return the rows appended.

    ``incoming`` must already hold one row per (url, date).  A rerun with the
    same input finds every key stored and appends nothing.
    """
    incoming = materialize(incoming.select(*HISTORY_COLUMNS, "page_id"))
    # Frozen first: once appended, the anti join would find nothing new.
    new = materialize(absent_dates(incoming, read_history(spark, history_path, incoming)))
    write_history(new, history_path)
    return new


def price_history_append(spark: SparkSession, pages: DataFrame, history_path: str) -> DataFrame:
    """Append each page's newest quote when its date is new for its url; return the history."""
    append_if_new(spark, history_path, first_quote_per_date(latest_quote(pages)))
    return read_history(spark, history_path)


def price_history_gap_fill(spark: SparkSession, pages: DataFrame | None, history_path: str,
                           quotes: DataFrame | None = None) -> DataFrame:
    """Add the dates the stored history lacks from all rows of all pages; return the added rows.

    ``quotes`` may pass rows already parsed by :func:`quote_rows`, so the
    pages are not parsed again.
    """
    parsed = quotes if quotes is not None else quote_rows(pages)
    candidates = latest_row_per_date(parsed).withColumn("page_id", F.lit(None).cast("long"))
    return append_if_new(spark, history_path, candidates).select(*HISTORY_COLUMNS)


# --------------------------------------------------------------------------
# Jobs over a folder of tables
# --------------------------------------------------------------------------

def _pages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "price_pages")


def html_table_header_job(spark: SparkSession, folder: str) -> DataFrame:
    from tesserae.sources.html_tables import html_table_header

    return html_table_header(_pages(spark, folder))


def html_table_rows_job(spark: SparkSession, folder: str) -> DataFrame:
    return html_table_rows(_pages(spark, folder))


def latest_quote_job(spark: SparkSession, folder: str) -> DataFrame:
    return latest_quote(_pages(spark, folder))


def price_backfill_job(spark: SparkSession, folder: str) -> DataFrame:
    path = fresh_folder(spark, "price_backfill")
    price_backfill(_pages(spark, folder)).write.parquet(path)
    return spark.read.parquet(path)


def price_history_append_job(spark: SparkSession, folder: str) -> DataFrame:
    return price_history_append(spark, _pages(spark, folder), fresh_folder(spark, "price_history"))


def price_history_gap_fill_job(spark: SparkSession, folder: str) -> DataFrame:
    # Pages are parsed once; the newest-quote history and the fill both read the parsed rows.
    quotes = materialize(quote_rows(_pages(spark, folder)))
    path = fresh_folder(spark, "price_history")
    append_if_new(spark, path, first_quote_per_date(newest_quotes(quotes)))
    return price_history_gap_fill(spark, None, path, quotes)


def rate_value(text) -> F.Column:
    """A rate written like '5,214.37' (edge spaces allowed) as a decimal; NULL if unreadable."""
    c = F.col(text) if isinstance(text, str) else text
    return F.regexp_replace(strip_text(c), ",", "").try_cast("decimal(12,2)")


def price_daily_change(history: DataFrame) -> DataFrame:
    """Each dated rate beside the previous stored date's rate of the same address and the change.

    A window per address orders that address's dates; an address holds one
    row per calendar date, so no window partition grows beyond the calendar.
    """
    from pyspark.sql import Window

    typed = history.select("url", "date", rate_value("rate_a").alias("rate_a"), rate_value("rate_b").alias("rate_b"))
    w = Window.partitionBy("url").orderBy("date")
    prev_a, prev_b = F.lag("rate_a").over(w), F.lag("rate_b").over(w)
    return typed.select(
        "url", "date", "rate_a", "rate_b", F.lag("date").over(w).alias("previous_date"),
        (F.col("rate_a") - prev_a).alias("change_a"), (F.col("rate_b") - prev_b).alias("change_b"),
    )


def price_daily_change_job(spark: SparkSession, folder: str) -> DataFrame:
    return price_daily_change(price_backfill(_pages(spark, folder)))


def price_monthly_average(history: DataFrame) -> DataFrame:
    """Monthly average of each rate per page address, with the number of dated rows.

    Dates are ISO text; rows whose date or rate cannot be read are left out
    of the respective average.  One grouped aggregate, combined on the map side.
    """
    dated = history.select("url", F.try_to_date("date", "yyyy-MM-dd").alias("_d"),
                           rate_value("rate_a").alias("_a"), rate_value("rate_b").alias("_b"))
    monthly = dated.where(F.col("_d").isNotNull()).groupBy("url", F.trunc("_d", "month").alias("month"))
    return monthly.agg(F.count(F.lit(1)).alias("days"), F.avg("_a").cast("decimal(16,6)").alias("avg_rate_a"),
                       F.avg("_b").cast("decimal(16,6)").alias("avg_rate_b"))


def price_monthly_average_job(spark: SparkSession, folder: str) -> DataFrame:
    return price_monthly_average(price_backfill(_pages(spark, folder)))


MONTHLY_SPEND = 1000


def gold_purchase_plan(history: DataFrame, spend: float = MONTHLY_SPEND) -> DataFrame:
    """What buying for the same sum every month would have returned, per address and rate.

    The sum is spent at the rate of each month's first quoted date; months
    without a quote are skipped.  Unreadable dates and rates are ignored.
    """
    iso = F.when(F.col("date").rlike(r"^\d{4}-\d\d-\d\d\z"), F.try_to_date("date", "yyyy-MM-dd"))
    rates = F.array(*(F.struct(F.lit(c).alias("rate_name"), F.col(c).alias("text")) for c in ("rate_a", "rate_b")))
    quotes = history.select("url", iso.alias("day"), F.explode(rates).alias("_quote")).select("url", "day", "_quote.*")
    digits = F.regexp_replace("text", f"{WHITESPACE_CLASS}|,", "")
    rated = quotes.select("url", "rate_name", "day", F.when(
        digits.rlike(r"^(\d+(\.\d*)?|\.\d+)\z"), digits.try_cast("double")).alias("rate"))
    monthly = rated.where("day IS NOT NULL AND rate > 0").groupBy("url", "rate_name", F.trunc("day", "month")).agg(
        F.min_by("rate", "day").alias("_first"), F.max(F.struct("day", "rate")).alias("_last"))
    plans = monthly.groupBy("url", "rate_name").agg(
        F.count(F.lit(1)).alias("months"), F.sum(spend / F.col("_first")).alias("units"), F.max("_last").alias("_last"))
    spent = spend * F.col("months")
    value = F.col("units") * F.col("_last.rate")
    return plans.select(
        "url", "rate_name", "months", "units", (spent / F.col("units")).alias("average_cost"),
        F.col("_last.day").alias("last_date"), F.col("_last.rate").alias("last_rate"), value.alias("value"),
        (100 * (value - spent) / spent).alias("gain_pct"))


def gold_purchase_plan_job(spark: SparkSession, folder: str) -> DataFrame:
    return gold_purchase_plan(price_backfill(_pages(spark, folder)))
