import math

import pytest
from pyspark.sql import functions as F

from tesserae.functions.numeric import two_sided_p
from tesserae.plans import stats as st
from tests.oracle import assert_same

CASES = [
    (st.sigma_bands_job, st.SIGMA_BANDS_SQL),
    (st.confidence_interval_job, st.CONFIDENCE_INTERVAL_SQL),
    (st.observation_intervals_job, st.OBSERVATION_INTERVALS_SQL),
    (st.operator_observation_intervals_job, st.OPERATOR_OBSERVATION_INTERVALS_SQL),
    (st.z_test_job, st.Z_TEST_SQL),
    (st.density_job, st.DENSITY_SQL),
    (st.conditional_probability_job, st.CONDITIONAL_PROBABILITY_SQL),
    (st.contingency_job, st.CONTINGENCY_SQL),
    (st.correlations_job, st.CORRELATIONS_SQL),
    (st.bootstrap_means_job, st.BOOTSTRAP_MEANS_SQL),
    (st.bootstrap_z_test_job, st.BOOTSTRAP_Z_TEST_SQL),
]

PARTS = "row_id long, length double, width double, height double, operator string"


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_cross_check_sql(spark, sf_medium, odd_dir, job, sql):
    for folder in (sf_medium, odd_dir):
        assert_same(job(spark, folder), folder, sql)


def test_p_value_matches_erfc(spark):
    zs = [0.0, 0.016, 0.5, 1.0, 1.959963984540054, 2.5, 3.0, 4.2, 4.3, 6.0, 9.0, -1.3, -7.5]
    df = spark.createDataFrame([(z,) for z in zs] + [(None,)], "z double")
    got = [r.p for r in df.select(two_sided_p("z").alias("p")).collect()]
    for z, p in zip(zs, got):
        assert abs(p - math.erfc(abs(z) / math.sqrt(2))) < 1e-12, (z, p)
    assert got[-1] is None
    assert round(got[1], 4) == 0.9872


def _golden_parts(spark):
    # 25 values each side of 100.1284 at distance 1.6748, all by one operator.
    rows = [(i, 100.1284 + (1.6748 if i % 2 else -1.6748), 50.0, 20.0, "Op-1") for i in range(50)]
    return spark.createDataFrame(rows, PARTS)


def test_golden_sigma_bands_and_interval(spark):
    df = _golden_parts(spark)
    band = st.sigma_bands(df).first()
    assert (round(band.mean, 3), round(band.lower_3, 3), round(band.upper_3, 3)) == (100.128, 95.104, 105.153)
    ci = st.confidence_interval(df).first()
    assert round(ci.margin, 4) == 0.4642 and ci.covers


def test_golden_conditional_probability(spark):
    cells = [(0, 0)] * 35 + [(0, 1)] * 5 + [(1, 0)] * 6 + [(1, 1)] * 4
    rows = [(i, 101.0 if a else 99.0, 51.0 if b else 49.0, 20.0, "Op-1") for i, (a, b) in enumerate(cells)]
    df = spark.createDataFrame(rows, PARTS)
    p = st.conditional_probability(df).first()
    assert (p.p_a, p.p_b, p.p_ab, p.p_a_given_b) == (0.2, 0.18, 0.08, 0.4444)
    table = {r.a: (r.b_0, r.b_1) for r in st.contingency(df).collect()}
    assert table == {0: (35, 5), 1: (6, 4)}


def test_nan_is_missing_and_empty_cells_are_null(spark):
    rows = [(0, float("nan"), float("nan"), 1.0, "Op-1"), (1, 120.0, 10.0, 1.0, "Op-1"), (2, None, 60.0, 1.0, "x")]
    df = spark.createDataFrame(rows, PARTS)
    table = {r.a: (r.b_0, r.b_1) for r in st.contingency(df).collect()}
    assert table == {0: (2, None), 1: (1, None)}
    corr = {(r.col_x, r.col_y): (r.n, r.corr) for r in st.correlations(df).collect()}
    assert corr[("length", "length")] == (1, None)
    assert corr[("height", "height")] == (3, None)  # constant column


def test_bootstrap_laws(spark, sf_medium):
    df = spark.read.parquet(f"{sf_medium}/part_measurements.parquet")
    means = [r.mean for r in st.bootstrap_means(df).collect()]
    pop = [r.length for r in st.measurements(df).where(F.col("length").isNotNull()).collect()]
    mu = sum(pop) / len(pop)
    sigma = math.sqrt(sum((x - mu) ** 2 for x in pop) / len(pop))
    assert len(means) == 500 and all(min(pop) <= m <= max(pop) for m in means)
    avg = sum(means) / 500
    assert abs(avg - mu) <= 4 * sigma / math.sqrt(50000)
    sd = math.sqrt(sum((m - avg) ** 2 for m in means) / 499)
    assert abs(sd - sigma / 10) <= 0.2 * sigma / 10
    again = sorted((r.rep, r.mean) for r in st.bootstrap_means(df).collect())
    assert again == sorted((r.rep, r.mean) for r in st.bootstrap_means(df).collect())
    zt = st.bootstrap_z_test(df).first()
    assert zt.n == 500 and abs(zt.z) <= 5 and zt.crit_high == 1.959963984540054
    assert abs(zt.p_value - math.erfc(abs(zt.z) / math.sqrt(2))) < 1e-7


def test_density_integrates_to_one(spark, sf_medium):
    df = spark.read.parquet(f"{sf_medium}/part_measurements.parquet")
    rows = st.density(df).collect()
    by_op = {}
    for r in rows:
        by_op.setdefault(r.operator, []).append((r.point, r.x, r.density))
    for op, pts in by_op.items():
        pts.sort()
        assert len(pts) == 200
        step = pts[1][1] - pts[0][1]
        assert abs(sum(p[2] for p in pts) * step - 1) < 0.02


def test_parameters(spark):
    df = _golden_parts(spark)
    wide = st.confidence_interval(df, alpha=0.01).first()
    assert wide.margin > st.confidence_interval(df).first().margin
    assert abs(st.critical_value(0.01) - 2.5758293035489) < 1e-12
    fixed = st.z_test(df, value=100.0, alpha=0.1).first()
    assert fixed.value == 100.0 and abs(fixed.crit_high - 1.6448536269514722) < 1e-12
    bands = st.sigma_bands(df, ks=(2,)).first()
    assert round(bands.upper_2 - bands.mean, 4) == round(2 * bands.std_pop, 4)
    by_op = st.conditional_probability(df, a=F.col("length") > 100, b=F.col("width") > 0, by=["operator"]).first()
    assert by_op.operator == "Op-1" and by_op.p_a == 0.5 and by_op.p_a_given_b == 0.5
