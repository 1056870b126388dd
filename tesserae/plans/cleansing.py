"""Cleansing of daily trending-video exports from several countries.

The raw table stacks every country's export; ``country`` names the source
and ``file_row`` is a row's position in its export.  The jobs enrich rows
with runtime and playback estimates (stage one), consolidate and type them
(stage two), clean titles and drop junk (stage three), and profile the raw
table.  Everything is a narrow projection or a pre-aggregated group-by; the
only per-country figures (audience totals) are one row per country and are
joined back through a size-checked broadcast, so no country, however large,
is gathered into a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tesserae.functions.dates import parse_yy_dd_mm, written_date
from tesserae.functions.lookup import CATEGORY_RUNTIME_MINUTES, map_lookup
from tesserae.functions.text import JUNK_RULES, clean_title, is_kept_title, junk_rule
from tesserae.operators.frames import delete_where
from tesserae.operators.joins import join_small
from tesserae.operators.ordering import first_per_key, first_rows_per_group, row_index
from tesserae.session import fresh_folder, materialize
from tesserae.sources.csv_files import read_csv, write_csv
from tesserae.sources.tables import read_table

# Views above this use the high-view playback factors.
HIGH_VIEWS = 10_000_000
# Viewing minutes of one account in four weeks at four hours a day: 24 x 4 x 7 x 60 x 4.
ACCOUNT_MINUTES = 24 * 4 * 7 * 60 * 4
# Rows kept from the start of each country's export.
SOURCE_HEAD_ROWS = 5001
# Country order of the consolidated table; other countries follow alphabetically.
SOURCE_ORDER = ("US", "RU", "MX", "JP", "IN", "GB", "DE", "CA")
# The raw export's columns, in file order.
RAW_COLUMNS = (
    "video_id string, trending_date string, title string, channel_title string, category_id bigint, "
    "publish_time string, tags string, views bigint, likes bigint, dislikes bigint, comment_count bigint, "
    "thumbnail_link string, comments_disabled boolean, ratings_disabled boolean, "
    "video_error_or_removed boolean, description string"
)
# Headings of the final table, in column order.
FINAL_HEADERS = (
    "Total Active Accounts / Country", "Territory", "Trending Date (yyyy-mm-dd)", "Active Title Name",
    "AVG Runtime Per ctgry / min", "Playback Time / min", "Category", "Views", "Likes", "Dislikes", "Comments",
)
FINAL_COLUMNS = (
    "total_active_accounts_country", "territory", "trending_date_yyyy_mm_dd", "active_title_name",
    "avg_runtime_per_ctgry_min", "playback_time_min", "category", "views", "likes", "dislikes", "comments",
)


# --------------------------------------------------------------------------
# Estimates
# --------------------------------------------------------------------------

def runtime_minutes(category) -> Column:
    """Average runtime of the category, NULL for categories without one."""
    return map_lookup(category, CATEGORY_RUNTIME_MINUTES)


def playback_minutes(views, runtime) -> Column:
    """Estimated minutes watched: a partly-watched and a fully-watched share of the views.

    Evaluated in double precision in the written order, so truncating the
    result later gives the same integer everywhere.
    """
    v = F.col(views) if isinstance(views, str) else views
    r = F.col(runtime) if isinstance(runtime, str) else runtime
    high = (F.lit(0.35) * v) * (F.lit(0.7) * r) + (F.lit(0.65) * v) * r
    low = (F.lit(0.45) * v) * (F.lit(0.55) * r) + (F.lit(0.55) * v) * r
    return F.when(v > HIGH_VIEWS, high).otherwise(low)


def accounts_for(total_playback, hours_per_day: float = 4) -> Column:
    """Viewer accounts implied by total playback at ``hours_per_day`` of viewing, rounded half up.

    One account watches 24 x 4 x 7 x 60 x hours minutes in the period.
    """
    t = F.col(total_playback) if isinstance(total_playback, str) else total_playback
    minutes = float(ACCOUNT_MINUTES) if hours_per_day == 4 else 24 * 4 * 7 * 60 * float(hours_per_day)
    return F.round(t / F.lit(minutes), 0).cast("long")


def with_playback(videos: DataFrame) -> DataFrame:
    return videos.withColumn("_runtime", runtime_minutes("category_id")).withColumn(
        "_playback", playback_minutes("views", "_runtime"))


def playback_time(videos: DataFrame) -> DataFrame:
    """Per raw row: its runtime and untruncated playback estimate."""
    return with_playback(videos).select(
        "video_id", "country", "file_row", "views", "category_id",
        F.col("_runtime").alias("runtime"), F.col("_playback").alias("playback_minutes"),
    )


def audience_totals(videos: DataFrame, hours_per_day: float = 4, by: str = "country") -> DataFrame:
    """Per group (country by default): total playback and the accounts it implies."""
    total = with_playback(videos).where(F.col(by).isNotNull()).groupBy(by).agg(
        F.coalesce(F.sum("_playback"), F.lit(0.0)).alias("total_playback"))
    return total.withColumn("accounts", accounts_for("total_playback", hours_per_day))


def audience_estimate(videos: DataFrame, hours_per_day: float = 4) -> DataFrame:
    """Per country: total playback, accounts, and weekly minutes per account."""
    return audience_totals(videos, hours_per_day).select(
        "country", "total_playback", "accounts",
        F.when(F.col("accounts") != 0,
               F.col("total_playback") / F.col("accounts") / F.lit(24.0) / F.lit(4.0)).alias("weekly_minutes"),
    )


# --------------------------------------------------------------------------
# Stages
# --------------------------------------------------------------------------

def clean_video_source(videos: DataFrame, head_rows: int | None = None) -> DataFrame:
    """Stage one: every row of a known country with runtime, playback and account estimates.

    Playback is truncated toward zero, descriptions default to
    'not available', and columns take the snake-cased headings; ``file_row``
    is kept so later stages can restore file order.  With ``head_rows`` each
    country's export is first cut to its first rows in file order, and the
    account estimates are taken over what is kept.
    """
    if head_rows is not None:
        videos = first_rows_per_group(videos, "country", "file_row", head_rows)
    rows = with_playback(videos.where(F.col("country").isNotNull()))
    totals = audience_totals(videos).select("country", F.col("accounts").alias("account_no"))
    enriched = join_small(rows, totals, "country")
    return enriched.select(
        "country", "account_no", "video_id", "trending_date", "title",
        F.col("_runtime").alias("avg_runtime"),
        F.col("_playback").cast("long").alias("playback_time"),
        F.col("channel_title").alias("channel_name"), F.col("category_id").alias("category"),
        "publish_time", "tags", "views", "likes", "dislikes",
        F.col("comment_count").alias("comment_counts"), F.col("thumbnail_link").alias("thumbnail"),
        "comments_disabled", "ratings_disabled", "video_error_or_removed",
        F.coalesce("description", F.lit("not available")).alias("description"),
        "file_row",
    )


def consolidate_videos(stage_one: DataFrame) -> DataFrame:
    """Stage two: drop removed videos, type the dates, prune and rename (``file_row`` kept)."""
    kept = delete_where(stage_one, F.col("video_error_or_removed"))
    return kept.select(
        F.col("account_no").alias("total_accounts_country"),
        F.col("country").alias("territory"),
        parse_yy_dd_mm("trending_date").alias("trending_date_yyyy_mm_dd"),
        F.col("title").alias("active_title_name"),
        F.col("avg_runtime").alias("avg_runtime_per_ctgry_min"),
        F.col("playback_time").alias("playback_time_min"),
        "category",
        written_date("publish_time").alias("title_publish_date_yyyy_mm_dd"),
        "views", "likes", "dislikes",
        F.col("comment_counts").alias("comments"),
        "file_row",
    )


def title_cleaning(videos: DataFrame) -> DataFrame:
    """Per distinct title: the cleaned text and the first junk rule it matches."""
    titles = videos.select("title").distinct()
    return titles.select("title", clean_title("title").alias("clean_title")).withColumn(
        "drop_rule", junk_rule("clean_title"))


def source_rank(country) -> Column:
    """Position of a country in the fixed source order; others rank after them."""
    c = F.col(country) if isinstance(country, str) else country
    rank = F.lit(len(SOURCE_ORDER))
    for i, code in reversed(list(enumerate(SOURCE_ORDER))):
        rank = F.when(c == code, F.lit(i)).otherwise(rank)
    return rank


def cleansed_titles(consolidated: DataFrame) -> DataFrame:
    """Clean titles, drop junk, and keep the first row per (territory, date, title, category)."""
    cleaned = consolidated.withColumn("active_title_name", clean_title("active_title_name"))
    kept = cleaned.where(is_kept_title("active_title_name")).drop("title_publish_date_yyyy_mm_dd")
    renamed = kept.withColumnRenamed("total_accounts_country", "total_active_accounts_country")
    return first_per_key(
        renamed, ["territory", "trending_date_yyyy_mm_dd", "active_title_name", "category"], ["file_row"])


def trending_video_cleansing(consolidated: DataFrame) -> DataFrame:
    """Stage three: the cleansed titles, numbered in source order."""
    ordered = cleansed_titles(consolidated).withColumn("_rank", source_rank("territory"))
    numbered = row_index(ordered, ["_rank", "territory", "file_row"], name="row_no", start=0)
    return numbered.select("row_no", *FINAL_COLUMNS)


def junk_title_counts(consolidated: DataFrame) -> DataFrame:
    """Rows each junk rule drops (first matching rule only); always one row per rule."""
    # Classified in a projection of its own, so the cleaning runs once per row.
    rules = consolidated.select(clean_title("active_title_name").alias("_clean")).select(
        junk_rule("_clean").alias("_rule"))
    counts = rules.agg(*[F.count_if(F.col("_rule") == F.lit(r)).alias(r) for r in JUNK_RULES])
    pairs = ", ".join(f"'{r}', `{r}`" for r in JUNK_RULES)
    return counts.selectExpr(f"stack({len(JUNK_RULES)}, {pairs}) AS (rule, rows_dropped)")


def video_source_head(videos: DataFrame, n: int = SOURCE_HEAD_ROWS) -> DataFrame:
    """The first ``n`` rows of each country's export, by file order."""
    return first_rows_per_group(videos.select("country", "file_row", "video_id"), "country", "file_row", n)


def category_first_seen(videos: DataFrame) -> DataFrame:
    """Each country's categories in order of first appearance in its export."""
    firsts = videos.groupBy("country", "category_id").agg(F.min("file_row").alias("first_file_row"))
    # One row per (country, category): the window sorts categories, not videos.
    w = Window.partitionBy("country").orderBy(F.col("first_file_row"), F.col("category_id").asc_nulls_last())
    return firsts.withColumn("seen_rank", F.row_number().over(w).cast("int"))


# --------------------------------------------------------------------------
# Profiles of the raw table (one scan each)
# --------------------------------------------------------------------------

def column_profile(df: DataFrame) -> DataFrame:
    """Row count, and each column's position, type and non-NULL count."""
    counts = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count(F.col(c)).alias(f"_nn{i}")
                                                         for i, c in enumerate(df.columns)])
    entries = [
        F.struct(F.lit(i + 1).alias("position"), F.lit(name).alias("column_name"),
                 F.lit(dtype).alias("data_type"), F.col(f"_nn{i}").alias("non_null"))
        for i, (name, dtype) in enumerate(df.dtypes)
    ]
    return counts.select(F.inline(F.array(*entries)), F.col("_rows").alias("rows"))


def null_profile(df: DataFrame) -> DataFrame:
    """NULL count per column and whether it has any."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(df.columns)])
    entries = [F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("null_count"))
               for i, c in enumerate(df.columns)]
    return counts.select(F.inline(F.array(*entries))).withColumn("has_nulls", F.col("null_count") > 0)


def value_kind(c) -> Column:
    """What a text cell holds: null, integer, decimal, boolean or text (as stored, untrimmed)."""
    c = F.col(c) if isinstance(c, str) else c
    return (
        F.when(c.isNull(), F.lit("null"))
        .when(c.rlike(r"^[+-]?[0-9]+\z"), F.lit("integer"))
        .when(c.rlike(r"^[+-]?([0-9]+\.[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z")
              | c.rlike(r"^[+-]?[0-9]+[eE][+-]?[0-9]+\z"), F.lit("decimal"))
        .when(F.lower(c).isin("true", "false"), F.lit("boolean"))
        .otherwise(F.lit("text"))
    )


def type_profile(df: DataFrame) -> DataFrame:
    """Cells per (text column, kind of value), to expose mixed data."""
    text_cols = [name for name, dtype in df.dtypes if dtype == "string"]
    cells = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), value_kind(c).alias("kind")) for c in text_cols
    ])).alias("_cell"))
    return cells.groupBy(F.col("_cell.column_name").alias("column_name"), F.col("_cell.kind").alias("kind")).agg(
        F.count(F.lit(1)).alias("rows"))


def flag_counts(df: DataFrame, flags=("comments_disabled", "ratings_disabled", "video_error_or_removed")) -> DataFrame:
    """Rows per non-NULL value of each boolean flag."""
    cells = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in flags
    ])).alias("_cell")).where(F.col("_cell.value").isNotNull())
    return cells.groupBy(F.col("_cell.column_name").alias("column_name"), F.col("_cell.value").alias("value")).agg(
        F.count(F.lit(1)).alias("rows"))


# --------------------------------------------------------------------------
# CSV exchange
# --------------------------------------------------------------------------

def read_video_exports(spark: SparkSession, paths, encoding: str = "ISO-8859-1") -> DataFrame:
    """Read per-country exports with the declared raw schema.

    A country's export is ``<country>videos.csv``, or several files whose
    names start with ``<country>videos`` (or a folder of that name), taken
    in file-name order; quoted multi-line fields cannot be split inside a
    file, so many files are what lets one country be read by many tasks.
    ``country`` comes from the name and ``file_position`` is the data row's
    position in the country's export, counted from 0 across its files.
    """
    country = F.regexp_extract("source_file", r"([^/]+?)videos[^/]*\.csv", 1)
    df = read_csv(spark, paths, RAW_COLUMNS, encoding=encoding, with_position=True, series=country)
    return df.withColumn("country", F.col("file_series")).drop("source_file", "file_series")


def export_final_table(final: DataFrame, path: str) -> DataFrame:
    """Write the final table as headed CSV with a leading row-number column; read it back.

    The row-number column's heading is a bare empty field.  Cleaned titles
    are never empty, so empty fields only ever stand for NULL here.
    """
    write_csv(final.select("row_no", *FINAL_COLUMNS), path, headers=list(FINAL_HEADERS), index_col="row_no",
              empty_value="")
    schema = "row_no bigint, " + ", ".join(
        f"{c} {t}" for c, t in zip(FINAL_COLUMNS, ("bigint", "string", "date", "string", "double", "bigint",
                                                   "bigint", "bigint", "bigint", "bigint", "bigint")))
    return read_csv(final.sparkSession, path, schema, encoding="UTF-8")


# --------------------------------------------------------------------------
# Jobs over a folder of tables
# --------------------------------------------------------------------------

def _videos(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "trending_videos")


def _consolidated(spark: SparkSession, folder: str) -> DataFrame:
    return consolidate_videos(clean_video_source(_videos(spark, folder)))


def playback_time_job(spark: SparkSession, folder: str) -> DataFrame:
    return playback_time(_videos(spark, folder))


def audience_estimate_job(spark: SparkSession, folder: str) -> DataFrame:
    return audience_estimate(_videos(spark, folder))


def clean_video_source_job(spark: SparkSession, folder: str) -> DataFrame:
    # Checkpointed once, then both saved per country and returned.
    stage = materialize(clean_video_source(_videos(spark, folder)).drop("file_row"))
    out = fresh_folder(spark, "video_sources")
    write_csv(stage.withColumn("source", F.col("country")), out, partition_by=["source"])
    return stage


def consolidate_videos_job(spark: SparkSession, folder: str) -> DataFrame:
    return _consolidated(spark, folder).drop("file_row")


def clean_video_titles_job(spark: SparkSession, folder: str) -> DataFrame:
    return title_cleaning(_videos(spark, folder))


def trending_video_cleansing_job(spark: SparkSession, folder: str) -> DataFrame:
    final = materialize(trending_video_cleansing(_consolidated(spark, folder)))
    write_csv(final, fresh_folder(spark, "trending_videos_clean"), headers=list(FINAL_HEADERS), index_col="row_no",
              empty_value="")
    return final


def video_csv_export_job(spark: SparkSession, folder: str) -> DataFrame:
    final = trending_video_cleansing(_consolidated(spark, folder))
    return export_final_table(final, fresh_folder(spark, "trending_videos_csv"))


def junk_title_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    # Consolidation keeps these rows; the estimates it adds are not needed here.
    kept = delete_where(_videos(spark, folder).where(F.col("country").isNotNull()), F.col("video_error_or_removed"))
    return junk_title_counts(kept.select(F.col("title").alias("active_title_name")))


def video_source_head_job(spark: SparkSession, folder: str) -> DataFrame:
    return video_source_head(_videos(spark, folder))


def video_column_profile_job(spark: SparkSession, folder: str) -> DataFrame:
    return column_profile(_videos(spark, folder))


def video_null_profile_job(spark: SparkSession, folder: str) -> DataFrame:
    return null_profile(_videos(spark, folder))


def video_type_profile_job(spark: SparkSession, folder: str) -> DataFrame:
    return type_profile(_videos(spark, folder))


def video_flag_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    return flag_counts(_videos(spark, folder))


def category_first_seen_job(spark: SparkSession, folder: str) -> DataFrame:
    return category_first_seen(_videos(spark, folder))


# --------------------------------------------------------------------------
# Cross-check SQL (DuckDB dialect).  Factors are cast to DOUBLE so the playback
# arithmetic follows the same double-precision steps as the Spark plan.
# --------------------------------------------------------------------------

_RUNTIME_VALUES_SQL = ", ".join(f"({k}, CAST({v} AS DOUBLE))" for k, v in CATEGORY_RUNTIME_MINUTES.items())


def _double(x) -> str:
    return f"CAST({x} AS DOUBLE)"


def _playback_sql(v: str, r: str) -> str:
    d = _double
    return (f"(CASE WHEN {v} > {HIGH_VIEWS} THEN ({d(0.35)} * {v}) * ({d(0.7)} * {r}) + ({d(0.65)} * {v}) * {r} "
            f"ELSE ({d(0.45)} * {v}) * ({d(0.55)} * {r}) + ({d(0.55)} * {v}) * {r} END)")


_WS_SQL = (r"[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
           r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]")
_PUNCT_SQL = r"""!"#$%&()*+,\-./:;<=>?@\[\]^_`{|}~"""


def _clean_title_sql(t: str) -> str:
    stripped = f"regexp_replace({t}, '^{_WS_SQL}+|{_WS_SQL}+$', '', 'g')"
    capital = f"(upper(substr({stripped}, 1, 1)) || lower(substr({stripped}, 2)))"
    return f"regexp_replace({capital}, '[^\\x{{00}}-\\x{{7F}}]+', '', 'g')"


def _junk_rule_sql(c: str) -> str:
    punct = _PUNCT_SQL.replace("'", "''")
    return (f"(CASE WHEN regexp_full_match({c}, '[\\t\\n\\x{{0B}}\\f\\r\\x{{1C}}-\\x{{1F}} ]*') THEN 'blank' "
            f"WHEN regexp_full_match({c}, '[{punct}]+') THEN 'punct_only' "
            f"WHEN regexp_full_match({c}, '[0-9{punct}]*') THEN 'punct_digit_only' "
            f"WHEN NOT regexp_matches({c}, '[A-Za-z]') THEN 'no_letter' END)")


_PLAYBACK_ROWS_SQL = f"""
SELECT v.*, rt.runtime AS _runtime, {_playback_sql('v.views', 'rt.runtime')} AS _playback
FROM trending_videos v LEFT JOIN (VALUES {_RUNTIME_VALUES_SQL}) rt(cat, runtime) ON rt.cat = v.category_id
"""

_TOTALS_SQL = f"""
SELECT country, coalesce(sum(_playback), 0.0) AS total_playback,
       CAST(round(coalesce(sum(_playback), 0.0) / {float(ACCOUNT_MINUTES)}) AS BIGINT) AS accounts
FROM ({_PLAYBACK_ROWS_SQL}) p WHERE country IS NOT NULL GROUP BY country
"""

PLAYBACK_TIME_SQL = f"""
SELECT video_id, country, file_row, views, category_id, _runtime AS runtime, _playback AS playback_minutes
FROM ({_PLAYBACK_ROWS_SQL}) p
"""

AUDIENCE_ESTIMATE_SQL = f"""
SELECT country, total_playback, accounts,
       CASE WHEN accounts <> 0 THEN total_playback / accounts / 24.0 / 4.0 END AS weekly_minutes
FROM ({_TOTALS_SQL}) t
"""

_STAGE_ONE_SQL = f"""
SELECT p.country, t.accounts AS account_no, video_id, trending_date, title, _runtime AS avg_runtime,
       CAST(trunc(_playback) AS BIGINT) AS playback_time, channel_title AS channel_name, category_id AS category,
       publish_time, tags, views, likes, dislikes, comment_count AS comment_counts, thumbnail_link AS thumbnail,
       comments_disabled, ratings_disabled, video_error_or_removed,
       coalesce(description, 'not available') AS description, file_row
FROM ({_PLAYBACK_ROWS_SQL}) p JOIN ({_TOTALS_SQL}) t ON t.country = p.country
"""

CLEAN_VIDEO_SOURCE_SQL = f"SELECT * EXCLUDE (file_row) FROM ({_STAGE_ONE_SQL}) s"

_TRENDING_DATE_SQL = (
    "try_strptime(printf('%04d-%02d-%02d', "
    "CASE WHEN TRY_CAST(string_split(trending_date, '.')[1] AS INT) < 69 "
    "THEN TRY_CAST(string_split(trending_date, '.')[1] AS INT) + 2000 "
    "ELSE TRY_CAST(string_split(trending_date, '.')[1] AS INT) + 1900 END, "
    "TRY_CAST(string_split(trending_date, '.')[3] AS INT), TRY_CAST(string_split(trending_date, '.')[2] AS INT)), "
    "'%Y-%m-%d')::DATE"
)

_CONSOLIDATED_SQL = f"""
SELECT account_no AS total_accounts_country, country AS territory, {_TRENDING_DATE_SQL} AS trending_date_yyyy_mm_dd,
       title AS active_title_name, avg_runtime AS avg_runtime_per_ctgry_min, playback_time AS playback_time_min,
       category, try_strptime(substr(publish_time, 1, 10), '%Y-%m-%d')::DATE AS title_publish_date_yyyy_mm_dd,
       views, likes, dislikes, comment_counts AS comments, file_row
FROM ({_STAGE_ONE_SQL}) s WHERE NOT coalesce(video_error_or_removed, false)
"""

CONSOLIDATE_VIDEOS_SQL = f"SELECT * EXCLUDE (file_row) FROM ({_CONSOLIDATED_SQL}) c"

CLEAN_VIDEO_TITLES_SQL = f"""
SELECT title, ct AS clean_title, {_junk_rule_sql('ct')} AS drop_rule
FROM (SELECT title, {_clean_title_sql('title')} AS ct FROM (SELECT DISTINCT title FROM trending_videos))
"""

_SOURCE_RANK_SQL = "CASE territory " + " ".join(
    f"WHEN '{c}' THEN {i}" for i, c in enumerate(SOURCE_ORDER)) + f" ELSE {len(SOURCE_ORDER)} END"

TRENDING_VIDEO_CLEANSING_SQL = f"""
WITH c AS (SELECT * REPLACE ({_clean_title_sql('active_title_name')} AS active_title_name) FROM ({_CONSOLIDATED_SQL})),
     k AS (SELECT * FROM c WHERE {_junk_rule_sql('active_title_name')} IS NULL),
     f AS (SELECT *, row_number() OVER (PARTITION BY territory, trending_date_yyyy_mm_dd, active_title_name, category
                                        ORDER BY file_row) AS rn FROM k)
SELECT CAST(row_number() OVER (ORDER BY {_SOURCE_RANK_SQL}, territory, file_row) - 1 AS BIGINT) AS row_no,
       total_accounts_country AS total_active_accounts_country, territory, trending_date_yyyy_mm_dd,
       active_title_name, avg_runtime_per_ctgry_min, playback_time_min, category, views, likes, dislikes, comments
FROM f WHERE rn = 1
"""

VIDEO_CSV_EXPORT_SQL = TRENDING_VIDEO_CLEANSING_SQL

JUNK_TITLE_COUNTS_SQL = f"""
WITH r AS (SELECT {_junk_rule_sql(_clean_title_sql('active_title_name'))} AS rule FROM ({_CONSOLIDATED_SQL}))
SELECT rules.rule, CAST(count(r.rule) AS BIGINT) AS rows_dropped
FROM (VALUES {", ".join(f"('{x}')" for x in JUNK_RULES)}) rules(rule) LEFT JOIN r ON r.rule = rules.rule
GROUP BY rules.rule
"""

VIDEO_SOURCE_HEAD_SQL = f"""
SELECT country, file_row, video_id FROM (
  SELECT country, file_row, video_id, row_number() OVER (PARTITION BY country ORDER BY file_row) AS rn
  FROM trending_videos WHERE country IS NOT NULL) WHERE rn <= {SOURCE_HEAD_ROWS}
"""

CATEGORY_FIRST_SEEN_SQL = """
SELECT country, category_id, first_file_row,
       CAST(row_number() OVER (PARTITION BY country ORDER BY first_file_row, category_id NULLS LAST) AS INTEGER) AS seen_rank
FROM (SELECT country, category_id, min(file_row) AS first_file_row FROM trending_videos GROUP BY country, category_id)
"""

VIDEO_FLAG_COUNTS_SQL = """
SELECT column_name, value, count(*) AS rows FROM (
  SELECT 'comments_disabled' AS column_name, comments_disabled AS value FROM trending_videos
  UNION ALL SELECT 'ratings_disabled', ratings_disabled FROM trending_videos
  UNION ALL SELECT 'video_error_or_removed', video_error_or_removed FROM trending_videos)
WHERE value IS NOT NULL GROUP BY column_name, value
"""

# The raw table's columns with their Spark SQL type names, in table order.
_RAW_TABLE_COLUMNS = [
    ("video_id", "string"), ("trending_date", "string"), ("title", "string"), ("channel_title", "string"),
    ("category_id", "bigint"), ("publish_time", "string"), ("tags", "string"), ("views", "bigint"),
    ("likes", "bigint"), ("dislikes", "bigint"), ("comment_count", "bigint"), ("thumbnail_link", "string"),
    ("comments_disabled", "boolean"), ("ratings_disabled", "boolean"), ("video_error_or_removed", "boolean"),
    ("description", "string"), ("country", "string"), ("file_row", "bigint"),
]

VIDEO_COLUMN_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT {i + 1} AS position, '{c}' AS column_name, '{t}' AS data_type, count({c}) AS non_null, "
    f"count(*) AS rows FROM trending_videos"
    for i, (c, t) in enumerate(_RAW_TABLE_COLUMNS)
)

VIDEO_NULL_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) - count({c}) AS null_count, count(*) > count({c}) AS has_nulls "
    f"FROM trending_videos"
    for c, _ in _RAW_TABLE_COLUMNS
)


def _kind_sql(c: str) -> str:
    return (f"CASE WHEN {c} IS NULL THEN 'null' WHEN regexp_full_match({c}, '[+-]?[0-9]+') THEN 'integer' "
            f"WHEN regexp_full_match({c}, '[+-]?([0-9]+\\.[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
            f"OR regexp_full_match({c}, '[+-]?[0-9]+[eE][+-]?[0-9]+') THEN 'decimal' "
            f"WHEN lower({c}) IN ('true', 'false') THEN 'boolean' ELSE 'text' END")


VIDEO_TYPE_PROFILE_SQL = "SELECT column_name, kind, count(*) AS rows FROM (" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, {_kind_sql(c)} AS kind FROM trending_videos"
    for c, t in _RAW_TABLE_COLUMNS if t == "string"
) + ") GROUP BY column_name, kind"
