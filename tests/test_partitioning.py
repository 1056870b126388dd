"""Order-dependent jobs give the same rows whatever the shuffle partitioning."""

import pytest

from tesserae.plans import banking, cleansing, stats

JOBS = [banking.account_statement_job, banking.late_transactions_job, cleansing.trending_video_cleansing_job,
        stats.bootstrap_means_job, banking.contract_employees_job, cleansing.video_source_head_job]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_same_rows_under_any_partitioning(spark, sf_small, job):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for parts in ("3", "17"):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            results.append(sorted(repr(tuple(r)) for r in job(spark, sf_small).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]
