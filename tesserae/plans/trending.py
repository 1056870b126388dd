"""Reports on what trends: watched categories and videos' runs on the lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tesserae.functions.dates import parse_yy_dd_mm
from tesserae.plans.cleansing import TRENDING_VIDEO_CLEANSING_SQL, clean_video_source, cleansed_titles, consolidate_videos
from tesserae.sources.tables import read_table


def category_watch_share(titles: DataFrame) -> DataFrame:
    """How much of a territory's watching each category takes, with its most watched title.

    ``titles`` are cleansed trending rows.  They are summed per title first,
    so the windows see one row per territory and category only.
    """
    per_title = titles.groupBy("territory", "category", "active_title_name").agg(
        F.coalesce(F.sum("playback_time_min"), F.lit(0)).alias("_played"),
        F.max("total_active_accounts_country").alias("_accounts"))
    watched = per_title.groupBy("territory", "category").agg(
        F.count("active_title_name").alias("titles"), F.sum("_played").cast("long").alias("playback_min"),
        F.max("_accounts").alias("_accounts"),
        F.min(F.struct(-F.col("_played"), F.col("active_title_name").alias("title")))["title"].alias("top_title"))
    territory = Window.partitionBy("territory")
    total = F.sum("playback_min").over(territory)
    return watched.select(
        "territory", "category", "titles", "playback_min",
        F.when(total != 0, F.col("playback_min") / total).alias("share"),
        F.rank().over(territory.orderBy(F.desc("playback_min"))).alias("share_rank"),
        F.when(F.col("_accounts") != 0, F.col("playback_min") / F.col("_accounts")).alias("min_per_account"),
        "top_title")


def category_watch_share_job(spark: SparkSession, folder: str) -> DataFrame:
    videos = read_table(spark, folder, "trending_videos")
    return category_watch_share(cleansed_titles(consolidate_videos(clean_video_source(videos))))


CATEGORY_WATCH_SHARE_SQL = f"""
WITH v AS ({TRENDING_VIDEO_CLEANSING_SQL}),
     t AS (SELECT territory, category, active_title_name AS title, sum(coalesce(playback_time_min, 0)) AS played
           FROM v GROUP BY ALL),
     c AS (SELECT territory, category, count(DISTINCT active_title_name) AS titles,
                  coalesce(sum(playback_time_min), 0) AS playback_min, max(total_active_accounts_country) AS accounts
           FROM v GROUP BY ALL)
SELECT territory, category, titles, playback_min,
       playback_min / nullif(sum(playback_min) OVER (PARTITION BY territory), 0) AS share,
       rank() OVER (PARTITION BY territory ORDER BY playback_min DESC) AS share_rank,
       playback_min / nullif(accounts, 0) AS min_per_account,
       (SELECT t.title FROM t WHERE t.territory IS NOT DISTINCT FROM c.territory AND t.category IS NOT DISTINCT FROM c.category
        ORDER BY played DESC, title LIMIT 1) AS top_title
FROM c
"""


def trending_video_runs(videos: DataFrame) -> DataFrame:
    """Each video's unbroken runs of days on a country's trending list.

    Rows are reduced to one per video, country and day before the windows, so
    none of these grows beyond the calendar.  Rows without a country or a
    readable date are left out.
    """
    video = ["country", "video_id"]
    listed = F.when(F.col("trending_date").rlike(r"^\d\d\.\d\d\.\d\d\z"), parse_yy_dd_mm("trending_date"))
    days = videos.select(*video, listed.alias("day"), "views", "file_row").where("country IS NOT NULL AND day IS NOT NULL")
    daily = days.groupBy(*video, "day").agg(
        F.min(F.struct("file_row", (-F.col("views")).alias("lost")))["lost"].alias("_lost"))
    by_day = Window.partitionBy(*video).orderBy("day")
    # Days of one run lie as far from the epoch as their position, plus a constant.
    runs = daily.withColumn("_run", F.unix_date("day") - F.row_number().over(by_day)).groupBy(*video, "_run").agg(
        F.min("day").alias("first_day"), F.max("day").alias("last_day"), F.count(F.lit(1)).cast("int").alias("days"),
        (F.min_by("_lost", "day") - F.max_by("_lost", "day")).alias("views_gained"))
    before = F.lag("last_day").over(Window.partitionBy(*video).orderBy("first_day"))
    return runs.select(*video, "first_day", "last_day", "days", "views_gained",
                       (F.datediff("first_day", before) - 1).alias("gap_days"))


def trending_video_runs_job(spark: SparkSession, folder: str) -> DataFrame:
    return trending_video_runs(read_table(spark, folder, "trending_videos"))


TRENDING_VIDEO_RUNS_SQL = r"""
WITH p AS (SELECT country, video_id, views, file_row,
                  try_strptime(CASE WHEN substr(trending_date, 1, 2) < '69' THEN '20' ELSE '19' END || trending_date,
                               '%Y.%d.%m')::DATE AS day
           FROM trending_videos
           WHERE country IS NOT NULL AND regexp_full_match(trending_date, '\d\d\.\d\d\.\d\d')),
     d AS (SELECT DISTINCT ON (country, video_id, day) country, video_id, day, views FROM p
           WHERE day IS NOT NULL ORDER BY country, video_id, day, file_row, views DESC),
     s AS (SELECT *, day - lag(day) OVER (PARTITION BY country, video_id ORDER BY day) AS step FROM d),
     r AS (SELECT *, count(*) FILTER (WHERE step IS NULL OR step > 1) OVER (
                         PARTITION BY country, video_id ORDER BY day) AS run FROM s)
SELECT country, video_id, min(day) AS first_day, max(day) AS last_day, count(*) AS days,
       arg_max(views, day) - arg_min(views, day) AS views_gained, max(CASE WHEN step > 1 THEN step - 1 END) AS gap_days
FROM r GROUP BY country, video_id, run
"""
