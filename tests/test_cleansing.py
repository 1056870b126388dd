import pytest
from pyspark.sql import functions as F

from tesserae.functions.text import clean_title, junk_rule
from tesserae.plans import cleansing as cl
from tests.oracle import assert_same

CASES = [
    (cl.playback_time_job, cl.PLAYBACK_TIME_SQL),
    (cl.audience_estimate_job, cl.AUDIENCE_ESTIMATE_SQL),
    (cl.clean_video_source_job, cl.CLEAN_VIDEO_SOURCE_SQL),
    (cl.consolidate_videos_job, cl.CONSOLIDATE_VIDEOS_SQL),
    (cl.clean_video_titles_job, cl.CLEAN_VIDEO_TITLES_SQL),
    (cl.trending_video_cleansing_job, cl.TRENDING_VIDEO_CLEANSING_SQL),
    (cl.video_csv_export_job, cl.VIDEO_CSV_EXPORT_SQL),
    (cl.junk_title_counts_job, cl.JUNK_TITLE_COUNTS_SQL),
    (cl.video_source_head_job, cl.VIDEO_SOURCE_HEAD_SQL),
    (cl.category_first_seen_job, cl.CATEGORY_FIRST_SEEN_SQL),
    (cl.video_flag_counts_job, cl.VIDEO_FLAG_COUNTS_SQL),
    (cl.video_column_profile_job, cl.VIDEO_COLUMN_PROFILE_SQL),
    (cl.video_null_profile_job, cl.VIDEO_NULL_PROFILE_SQL),
    (cl.video_type_profile_job, cl.VIDEO_TYPE_PROFILE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_cross_check_sql(spark, sf_medium, odd_dir, job, sql):
    for folder in (sf_medium, odd_dir):
        assert_same(job(spark, folder), folder, sql)


def test_title_cleaning_examples(spark):
    # Titles made up for the test, including junk and non-ASCII text.
    titles = ["  hELLO World ", "é Live", "ñ é", "?!-", "#2018", "1 2", "'", "\\", "\x1c ok　", ""]
    df = spark.createDataFrame([(t,) for t in titles], "t string")
    got = {r.t: (r.c, r.rule) for r in df.select("t", clean_title("t").alias("c"))
           .withColumn("rule", junk_rule("c")).collect()}
    assert got["  hELLO World "] == ("Hello world", None)
    assert got["é Live"] == (" live", None)
    assert got["ñ é"][1] == "blank"
    assert got["?!-"][1] == "punct_only"
    assert got["#2018"][1] == "punct_digit_only"
    assert got["1 2"][1] == got["'"][1] == got["\\"][1] == "no_letter"
    assert got["\x1c ok　"] == ("Ok", None)
    assert got[""][1] == "blank"


def test_playback_thresholds_and_golden_accounts(spark):
    df = spark.createDataFrame([(10_000_000, 4.4), (10_000_001, 4.4), (None, 4.4)], "views long, runtime double")
    got = [r.p for r in df.select(cl.playback_minutes("views", "runtime").alias("p")).collect()]
    assert got[0] == (0.45 * 10_000_000) * (0.55 * 4.4) + (0.55 * 10_000_000) * 4.4
    assert got[1] == (0.35 * 10_000_001) * (0.7 * 4.4) + (0.65 * 10_000_001) * 4.4
    assert got[2] is None
    total = spark.createDataFrame([(76553964117.95522,)], "t double")
    assert total.select(cl.accounts_for("t").alias("a")).first().a == 474665


def test_export_round_trip_keeps_edge_spaces(spark, tmp_path):
    # Rows made up for the test, with commas, quotes, line breaks and edge spaces.
    rows = [(0, 5, "US", None, "  padded title ", 4.4, 3, 1, 2, 3, 4, 5),
            (1, None, "GB", None, 'say "hi", then\nleave', None, None, None, None, None, None, None)]
    schema = ("row_no long, total_active_accounts_country long, territory string, trending_date_yyyy_mm_dd date, "
              "active_title_name string, avg_runtime_per_ctgry_min double, playback_time_min long, category long, "
              "views long, likes long, dislikes long, comments long")
    df = spark.createDataFrame(rows, schema).withColumn("trending_date_yyyy_mm_dd", F.lit("2018-01-02").cast("date"))
    back = cl.export_final_table(df, str(tmp_path / "out"))
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, df.collect()))
    header = open(next((tmp_path / "out").glob("part-*.csv")), encoding="utf-8").readline().rstrip("\n")
    assert header == "," + ",".join(cl.FINAL_HEADERS)


def test_junk_rules_anchor_at_the_very_end(spark):
    # A made-up title whose cleaned text ends in a line break after punctuation.
    df = spark.createDataFrame([("?!\né",), ("abc\né",)], "t string")
    got = [r.rule for r in df.select(junk_rule(clean_title("t")).alias("rule")).collect()]
    assert got == ["no_letter", None]


def test_export_split_over_files_keeps_positions(spark, tmp_path):
    # Two made-up files of one country's export, with a quoted line break.
    header = ",".join(c.split()[0] for c in cl.RAW_COLUMNS.split(", "))
    row = 'v{0},18.01.02,"title {0}",ch,1,2018-01-01T00:00:00.000Z,[none],{0},1,1,1,t,False,False,False,"a\nb"'
    (tmp_path / "GBvideos_1.csv").write_text(header + "\n" + "\n".join(row.format(i) for i in range(3)) + "\n")
    (tmp_path / "GBvideos_2.csv").write_text(header + "\n" + "\n".join(row.format(i) for i in range(3, 5)) + "\n")
    (tmp_path / "USvideos.csv").write_text(header + "\n" + row.format(9) + "\n")
    got = sorted((r.country, r.file_position, r.video_id, r.description)
                 for r in cl.read_video_exports(spark, str(tmp_path)).collect())
    assert got == [("GB", i, f"v{i}", "a\nb") for i in range(5)] + [("US", 0, "v9", "a\nb")]


def test_country_is_taken_from_each_file_once_not_from_each_row(spark, tmp_path):
    # Made-up files: one without rows, and two whose names hold no country.
    header = ",".join(c.split()[0] for c in cl.RAW_COLUMNS.split(", ")) + "\n"
    (tmp_path / "GBvideos.csv").write_text(header)
    for name, video in (("USvideos.csv", "v1"), ("a.csv", "v2"), ("b.csv", "v3")):
        (tmp_path / name).write_text(header + video + "," * 15 + "\n")
    rows = cl.read_video_exports(spark, str(tmp_path))
    assert rows.columns[-2:] == ["file_position", "country"]
    assert sorted((r.country, r.file_position, r.video_id, r.title) for r in rows.collect()) == [
        ("", 0, "v2", None), ("", 1, "v3", None), ("US", 0, "v1", None)]
    of_rows = rows._jdf.queryExecution().executedPlan().toString().split("BroadcastExchange")[0]
    assert "regexp_extract" not in of_rows


def test_stage_one_with_a_head_cut(spark, sf_small):
    videos = spark.read.parquet(f"{sf_small}/trending_videos.parquet")
    cut = cl.clean_video_source(videos, head_rows=3)
    per_country = {r.country: r.n for r in cut.groupBy("country").agg(F.count("*").alias("n")).collect()}
    assert per_country and all(n <= 3 for n in per_country.values())
    assert cut.count() == cl.video_source_head(videos, 3).count()
