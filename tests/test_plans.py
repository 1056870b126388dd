"""Physical-plan checks: Python runs only where markup is parsed, scans read
only the columns a job uses, and filters reach the scans."""

import pytest

from tesserae.plans import banking, cleansing, integrity, prices, stats, workforce

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas")

JVM_ONLY = [
    workforce.latest_salary_title_job, workforce.department_report_job, workforce.department_functions_job,
    integrity.rule_violations_job, integrity.integrity_summary_job, banking.account_balance_job,
    banking.loan_next_due_job, cleansing.consolidate_videos_job, cleansing.clean_video_titles_job,
    cleansing.video_type_profile_job, cleansing.junk_title_counts_job, stats.z_test_job, stats.density_job,
    stats.correlations_job, stats.conditional_probability_job,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JVM_ONLY, ids=[j.__name__ for j in JVM_ONLY])
def test_no_python_in_plan(spark, sf_small, job):
    plan = _plan(job(spark, sf_small))
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_html_parsing_is_the_only_python_step(spark, sf_small):
    plan = _plan(prices.latest_quote_job(spark, sf_small))
    assert "MapInPandas" in plan
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_scans_are_pruned_and_filtered(spark, sf_small):
    plan = _plan(integrity.amount_violations_job(spark, sf_small))
    assert "ReadSchema: struct<transaction_id:bigint,transaction_amount:decimal(12,2)>" in plan
    lookup = _plan(workforce.department_report_lookup_job(spark, sf_small))
    assert "EqualTo(emp_no,10040)" in lookup
    flags = _plan(cleansing.video_flag_counts_job(spark, sf_small))
    assert "description" not in flags.split("ReadSchema:")[1].split("\n")[0]


def test_rows_are_not_sorted_to_find_orphans(spark, sf_small):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(integrity.orphan_rows_job(spark, sf_small))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert plan.count("BroadcastHashJoin") >= 4 and "SortMergeJoin" not in plan and "hashpartitioning" not in plan


def test_video_rows_are_not_shuffled_for_country_totals(spark, sf_small):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(cleansing.clean_video_source(spark.read.parquet(f"{sf_small}/trending_videos.parquet")))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan and "SortMergeJoin" not in plan
