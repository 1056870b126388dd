"""Every job runs on tables that have their schemas but no rows."""

import glob
import os

import pytest

from tesserae.plans import bank_load, banking, cleansing, integrity, prices, stats, workforce
from tesserae.sources import catalog
from tesserae.streaming import price_stream

JOBS = [
    getattr(module, name)
    for module in (workforce, integrity, banking, cleansing, stats, prices, bank_load)
    for name in sorted(dir(module)) if name.endswith("_job")
] + [catalog.bank_table_setup_job, price_stream.price_history_stream_job]


@pytest.fixture(scope="module")
def empty_folder(spark, sf_small, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("empty"))
    for path in glob.glob(os.path.join(sf_small, "*.parquet")):
        name = os.path.basename(path)
        spark.read.parquet(path).limit(0).coalesce(1).write.parquet(os.path.join(folder, name))
    return folder


@pytest.mark.parametrize("job", JOBS, ids=[f"{j.__module__.rsplit('.', 1)[-1]}.{j.__name__}" for j in JOBS])
def test_job_runs_on_empty_tables(spark, empty_folder, job):
    rows = job(spark, empty_folder).collect()
    if job is cleansing.junk_title_counts_job:
        assert sorted((r.rule, r.rows_dropped) for r in rows) == [
            ("blank", 0), ("no_letter", 0), ("punct_digit_only", 0), ("punct_only", 0)]
    elif job in (stats.confidence_interval_job, stats.conditional_probability_job, stats.correlations_job,
                 stats.bootstrap_z_test_job,
                 cleansing.video_column_profile_job, cleansing.video_null_profile_job, catalog.bank_table_setup_job):
        assert rows  # one summary row per statistic, column or table
    else:
        assert rows == []
