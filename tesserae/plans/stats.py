"""Inferential statistics over part measurements, per group or overall.

NaN measurements count as missing, like NULL.  Each statistic is one
aggregate pass (Spark combines partial sums in every task); figures needed
by another query, such as an overall mean, enter as scalar subqueries rather
than through joins.  The bootstrap draws positions with a seeded hash and
joins them to a gapless numbering of the population, so every resample is
reproducible and no data is collected to the driver.
"""

from __future__ import annotations

import math
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tesserae.functions.numeric import Z_975, nan_to_null, two_sided_p, two_sided_p_sql
from tesserae.operators.joins import join_small
from tesserae.operators.ordering import rows_at
from tesserae.session import materialize
from tesserae.sources.tables import read_table

MEASURES = ("length", "width", "height")
SAMPLE_SIZE = 50
BOOTSTRAP_REPS = 500
BOOTSTRAP_DRAWS = 100
BOOTSTRAP_SEED = 42
DENSITY_POINTS = 200
SIGNIFICANCE = 0.05
# Differences below this come from rounding.
ROUNDING = 1e-9
# Long and wide parts of operator Op-1: length >= 100, width >= 50.
LONG_LENGTH = 100
WIDE_WIDTH = 50
FOCUS_OPERATOR = "Op-1"


def measurements(df: DataFrame) -> DataFrame:
    """The measurement columns with NaN turned into NULL."""
    return df.select("row_id", "operator", *[nan_to_null(c).alias(c) for c in MEASURES])


def critical_value(alpha: float) -> float:
    """Two-sided critical value of the standard normal distribution at level ``alpha``."""
    return Z_975 if alpha == SIGNIFICANCE else NormalDist().inv_cdf(1 - alpha / 2)


def sigma_bands(df: DataFrame, col: str = "length", by: str = "operator", ks=(1, 3)) -> DataFrame:
    """Mean with k-sigma limits (population deviation) per group, for each k in ``ks``."""
    stats = measurements(df).groupBy(by).agg(
        F.count(col).alias("n"), F.avg(col).alias("mean"), F.stddev_pop(col).alias("std_pop"))
    m, sd = F.col("mean"), F.col("std_pop")
    bands = []
    for k in ks:
        bands += [(m - k * sd).alias(f"lower_{k}"), (m + k * sd).alias(f"upper_{k}")]
    return stats.select(by, "n", "mean", "std_pop", *bands)


def _sample_cutoff(values: DataFrame, col: str, size: int) -> Column:
    """Largest row_id among the ``size`` first rows with a value (a top-k subquery)."""
    first = values.where(F.col(col).isNotNull()).orderBy("row_id").limit(size)
    return first.agg(F.max("row_id")).scalar()


def confidence_interval(df: DataFrame, col: str = "length", size: int = SAMPLE_SIZE,
                        alpha: float = SIGNIFICANCE) -> DataFrame:
    """(1 - alpha) interval for the mean from the first ``size`` values, with the population's sigma.

    One pass computes the population and the sample statistics together; the
    sample is the rows up to a row_id cutoff found by a top-k subquery.
    """
    values = measurements(df)
    in_sample = F.col("row_id") <= _sample_cutoff(values, col, size)
    x = F.col(col)
    stats = values.where(x.isNotNull()).agg(
        F.count_if(in_sample).alias("sample_n"), F.avg(F.when(in_sample, x)).alias("sample_mean"),
        F.count(x).alias("population_n"), F.avg(x).alias("population_mean"),
        F.stddev_pop(x).alias("population_std"),
    )
    margin = F.lit(critical_value(alpha)) * F.col("population_std") / F.sqrt(F.col("sample_n"))
    with_margin = stats.withColumn("margin", margin)
    lower = F.col("sample_mean") - F.col("margin")
    upper = F.col("sample_mean") + F.col("margin")
    return with_margin.select(
        "sample_n", "sample_mean", "population_n", "population_mean", "population_std", "margin",
        lower.alias("lower"), upper.alias("upper"),
        ((lower <= F.col("population_mean")) & (F.col("population_mean") <= upper)).alias("covers"),
    )


def observation_intervals(df: DataFrame, col: str = "length", size: int = SAMPLE_SIZE,
                          alpha: float = SIGNIFICANCE) -> DataFrame:
    """Each of the first ``size`` values with the interval margin around it."""
    values = measurements(df)
    interval = confidence_interval(df, col, size, alpha)
    margin = interval.select("margin").scalar()
    mean = interval.select("population_mean").scalar()
    sample = values.where(F.col(col).isNotNull()).orderBy("row_id").limit(size)
    lower, upper = F.col(col) - margin, F.col(col) + margin
    return sample.select("row_id", F.col(col).alias(col), lower.alias("lower"), upper.alias("upper"),
                         ((lower <= mean) & (mean <= upper)).alias("covers_mean"))


def bootstrap_means(df: DataFrame, col: str = "length", reps: int = BOOTSTRAP_REPS,
                    draws: int = BOOTSTRAP_DRAWS, seed: int = BOOTSTRAP_SEED,
                    order_by: str = "row_id") -> DataFrame:
    """Means of ``reps`` resamples of ``draws`` values drawn uniformly with replacement.

    Population rows get gapless positions 0..N-1 in ``order_by`` order; draw d
    picks position h mod N, h being the first 15 hex digits of
    md5('<seed>:<d>') read as an integer (a 60-bit uniform value that any SQL
    engine with md5 can reproduce).  Only ranges of rows that hold a drawn
    position are put in order.  The same seed and input give the same means, bit
    for bit.
    """
    spark = df.sparkSession
    population = df.select(order_by, nan_to_null(col).alias(col)).where(F.col(col).isNotNull())
    size = population.count()
    draw_ids = spark.range(reps * draws)
    digest = F.md5(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")))
    uniform = F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")
    picks = draw_ids.select(
        (F.col("id") / draws).cast("int").alias("rep"),
        F.pmod(uniform, F.lit(size or None).cast("long")).alias("_pos"),
    )
    drawn = rows_at(population, picks.where("_pos IS NOT NULL"), order_by, name="_pos").join(picks, "_pos")
    # Summed as decimals, so the result does not depend on the order of addition.
    exact = F.avg(F.col(col).cast("decimal(30,15)")).cast("double")
    return drawn.groupBy("rep").agg(exact.alias("mean"))


def grouped_bootstrap(df: DataFrame, col: str = "length", by: str = "operator", reps: int = BOOTSTRAP_REPS,
                      draws: int = BOOTSTRAP_DRAWS, seed: int = BOOTSTRAP_SEED) -> DataFrame:
    """Mean and deviation of the means of ``reps`` resamples from each group: ``by, boot_mean, boot_std``.

    Seeded hashes pick positions among a group's rows in row_id order, so the
    draws depend on the group's own rows only.  No group meets in one task.
    """
    values = measurements(df).where(F.col(col).isNotNull()).select(by, "row_id", F.col(col).alias("_v"))
    sizes = values.groupBy(by).agg(F.count(F.lit(1)).alias("_n"))
    draw = F.explode(F.sequence(F.lit(0), F.lit(reps * draws - 1)))
    picks = materialize(sizes.select("*", draw.alias("_draw")).select(
        F.col(by).alias("_by"), (F.col("_draw") / draws).cast("int").alias("_rep"),
        F.pmod(F.xxhash64(F.lit(seed), by, "_draw"), "_n").alias("_pos")))
    drawn = rows_at(values, picks.select(F.col("_by").alias(by), "_pos"), "row_id", name="_pos", by=by)
    # Summed as decimals, so the result does not depend on the order of addition.
    exact = F.avg(F.col("_v").cast("decimal(30,15)"))
    same = F.col(by).eqNullSafe(F.col("_by")) & (drawn["_pos"] == picks["_pos"])
    means = drawn.join(picks, same).groupBy(by, "_rep").agg(exact.cast("double").alias("_mean"))
    sorted_means = means.groupBy(by).agg(F.array_sort(F.collect_list("_mean")).alias("_means"))

    def total(of) -> Column:
        return F.aggregate("_means", F.lit(0.0), lambda so_far, mean: so_far + of(mean))

    centred = sorted_means.withColumn("boot_mean", total(lambda mean: mean) / reps)
    spread = total(lambda mean: F.pow(mean - F.col("boot_mean"), F.lit(2)))
    return centred.select(by, "boot_mean", F.sqrt(spread / (reps - 1)).alias("boot_std"))


def group_margins(values: DataFrame, col: str, by: str, alpha: float) -> DataFrame:
    """Per group (missing ones form one of their own) its mean, deviation and the margin of its interval."""
    margin = F.lit(critical_value(alpha)) * F.col("std_pop") / F.sqrt("n")
    return values.groupBy(F.col(by).alias("_group")).agg(
        F.count(col).alias("n"), F.avg(col).alias("mean"), F.stddev_pop(col).alias("std_pop"),
    ).withColumn("margin", F.when(F.col("n") > 0, margin))


def group_observation_intervals(df: DataFrame, col: str = "length", by: str = "operator",
                                alpha: float = SIGNIFICANCE) -> DataFrame:
    """Each value with its group's margin around it, and whether that covers the mean of all values.

    A miss by less than :data:`ROUNDING` counts as covered.
    """
    values = measurements(df)
    overall = values.agg(F.avg(col)).first()[0]
    margins = group_margins(values, col, by, alpha).select("_group", "margin")
    placed = join_small(values.where(F.col(col).isNotNull()), margins, F.col(by).eqNullSafe(F.col("_group")), "inner")
    near = F.abs(F.col(col) - F.lit(overall).cast("double")) <= F.col("margin") + ROUNDING
    return placed.select("row_id", by, col, (F.col(col) - F.col("margin")).alias("lower"),
                         (F.col(col) + F.col("margin")).alias("upper"), near.alias("covers_mean"))


def operator_interval_report(df: DataFrame, col: str = "length", by: str = "operator",
                             alpha: float = SIGNIFICANCE) -> DataFrame:
    """Per group the interval of its mean, whether and how often it covers the overall mean, and a bootstrap.

    ``covering`` counts the single values whose interval of the same margin
    holds the overall mean.  Missing groups form one of their own; a group
    without values has no statistics.
    """
    values = measurements(df)
    overall = values.agg(F.avg(col)).scalar()
    groups = group_margins(values, col, by, alpha)
    near = group_observation_intervals(df, col, by, alpha).where("covers_mean").groupBy(by).agg(
        F.count(F.lit(1)).alias("covering"))
    lower, upper = F.col("mean") - F.col("margin"), F.col("mean") + F.col("margin")
    report = groups.withColumn("population_mean", F.when(F.col("n") > 0, overall)).alias("g")
    for part in (near, grouped_bootstrap(df, col, by)):
        report = report.join(part, F.col("_group").eqNullSafe(part[by]), "left").drop(part[by])
    return report.select(
        F.col("_group").alias(by), "n", "mean", "std_pop", "margin", lower.alias("lower"), upper.alias("upper"),
        "population_mean", F.col("population_mean").between(lower, upper).alias("covers"),
        F.coalesce("covering", F.lit(0)).alias("covering"), "boot_mean", "boot_std")


def operator_observation_intervals_job(spark: SparkSession, folder: str) -> DataFrame:
    return group_observation_intervals(read_table(spark, folder, "part_measurements"))


def operator_interval_report_job(spark: SparkSession, folder: str) -> DataFrame:
    return operator_interval_report(read_table(spark, folder, "part_measurements"))


def _z_columns(n: Column, mean: Column, sd: Column, value: Column) -> list[Column]:
    valid = (n >= 2) & (sd > 0)
    z = F.when(valid, (mean - value) / (sd / F.sqrt(n)))
    return [z.alias("z")]


def _finish_z(df: DataFrame, alpha: float = SIGNIFICANCE) -> DataFrame:
    crit = critical_value(alpha)
    return df.withColumn("p_value", two_sided_p("z")).withColumn("crit_low", F.lit(-crit)).withColumn(
        "crit_high", F.lit(crit)).withColumn("reject", F.col("p_value") < alpha)


def z_test(df: DataFrame, col: str = "length", by: str = "operator", value: float | None = None,
           alpha: float = SIGNIFICANCE) -> DataFrame:
    """One-sample z-test of each group's mean against ``value``, two-sided at level ``alpha``.

    Without ``value`` the groups are tested against the mean of the whole table.
    """
    values = measurements(df)
    overall = values.agg(F.avg(col)).scalar() if value is None else F.lit(float(value))
    stats = values.groupBy(by).agg(F.count(col).alias("n"), F.avg(col).alias("mean"),
                                   F.stddev_samp(col).alias("sd")).withColumn("value", overall)
    tested = stats.select(by, "n", "mean", "sd", "value",
                          *_z_columns(F.col("n"), F.col("mean"), F.col("sd"), F.col("value")))
    return _finish_z(tested, alpha)


def bootstrap_z_test(df: DataFrame, col: str = "length") -> DataFrame:
    """z-test of the bootstrap means against the population mean."""
    mu = measurements(df).agg(F.avg(col)).scalar()
    means = bootstrap_means(df, col)
    stats = means.agg(F.count("mean").alias("n"), F.avg("mean").alias("mean_of_means"),
                      F.stddev_samp("mean").alias("sd")).withColumn("mu", mu)
    tested = stats.select("n", "mean_of_means", "sd", "mu",
                          *_z_columns(F.col("n"), F.col("mean_of_means"), F.col("sd"), F.col("mu")))
    return _finish_z(tested)


def density(df: DataFrame, col: str = "length", by: str = "operator", points: int = DENSITY_POINTS) -> DataFrame:
    """Gaussian kernel density on a ``points``-point grid per group (bandwidth s n^-1/5).

    Values are first counted per (group, value), so repeated measurements
    cost one kernel evaluation; each distinct value then adds its weighted
    kernel at every grid point, and Spark sums those per (group, point) in
    each task before the shuffle, so the shuffle carries groups x points rows
    per task whatever the data size.  A group holding most values is split by
    adaptive execution when the one-row-per-group statistics are joined to it.
    """
    values = measurements(df).where(F.col(col).isNotNull()).select(by, F.col(col).alias("_v"))
    stats = values.groupBy(by).agg(
        F.count("_v").alias("_n"), F.stddev_samp("_v").alias("_s"), F.min("_v").alias("_min"),
        F.max("_v").alias("_max"),
    ).where((F.col("_n") >= 2) & (F.col("_s") > 0))
    h = F.col("_s") * F.pow(F.col("_n"), F.lit(-0.2))
    grid = stats.select(F.col(by).alias("_group"), "_n", h.alias("_h"), (F.col("_min") - 3 * h).alias("_lo"),
                        (F.col("_max") + 3 * h).alias("_hi"))
    weighted = values.groupBy(by, "_v").agg(F.count(F.lit(1)).alias("_w"))
    # NULL is a group of its own, so the groups are matched null-safely.
    joined = weighted.join(grid, F.col(by).eqNullSafe(F.col("_group")))
    step = (F.col("_hi") - F.col("_lo")) / F.lit(points - 1)
    at_points = joined.select(by, "_v", "_w", "_n", "_h", "_lo", step.alias("_step"),
                              F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point"))
    x = F.col("_lo") + F.col("point") * F.col("_step")
    kernel = F.col("_w") * F.exp(-F.pow(x - F.col("_v"), 2) / (2 * F.col("_h") * F.col("_h")))
    sums = at_points.groupBy(by, "point").agg(
        F.sum(kernel).alias("_sum"), F.first("_n").alias("_n"), F.first("_h").alias("_h"),
        F.first("_lo").alias("_lo"), F.first("_step").alias("_step"))
    norm = F.col("_n") * F.col("_h") * F.lit(math.sqrt(2 * math.pi))
    return sums.select(by, F.col("point").cast("int").alias("point"),
                       (F.col("_lo") + F.col("point") * F.col("_step")).alias("x"),
                       (F.col("_sum") / norm).alias("density"))


def _indicators(a: Column | None = None, b: Column | None = None) -> tuple[Column, Column]:
    """Events A and B as never-NULL booleans; by default Op-1's long and wide parts."""
    focus = F.col("operator") == F.lit(FOCUS_OPERATOR)
    if a is None:
        a = (nan_to_null("length") >= LONG_LENGTH) & focus
    if b is None:
        b = (nan_to_null("width") >= WIDE_WIDTH) & focus
    return F.coalesce(a, F.lit(False)), F.coalesce(b, F.lit(False))


def conditional_probability(df: DataFrame, a: Column | None = None, b: Column | None = None,
                            by: list[str] | None = None) -> DataFrame:
    """P(A), P(B), P(A and B) over all rows (of each group), and P(A | B) to four places (half even)."""
    a, b = _indicators(a, b)
    grouped = df.groupBy(*by) if by else df.groupBy()
    counts = grouped.agg(F.count(F.lit(1)).alias("n"), F.count_if(a).alias("_a"), F.count_if(b).alias("_b"),
                         F.count_if(a & b).alias("_ab"))
    n = F.col("n")

    def p(c: str) -> Column:
        return F.when(n > 0, F.col(c) / n)

    return counts.select(*(by or []), "n", p("_a").alias("p_a"), p("_b").alias("p_b"),
                         p("_ab").alias("p_ab")).withColumn(
        "p_a_given_b", F.when(F.col("p_b") != 0, F.bround(F.col("p_ab") / F.col("p_b"), 4)))


def contingency(df: DataFrame, a: Column | None = None, b: Column | None = None) -> DataFrame:
    """Two-by-two counts of indicators A and B (by default long and wide); empty cells stay NULL."""
    a, b = _indicators(a, b)
    flags = df.select(a.cast("int").alias("a"), b.cast("int").alias("b"))
    return flags.groupBy("a").pivot("b", [0, 1]).count().select(
        "a", F.col("0").alias("b_0"), F.col("1").alias("b_1"))


def correlations(df: DataFrame, cols=MEASURES) -> DataFrame:
    """Pearson correlation of every ordered pair, over rows where both are present.

    One aggregate computes the co-moment sums of every unordered pair, so
    the matrix is symmetric by construction; a constant column gives NULL.
    """
    values = measurements(df)
    aggs = []
    for i, x in enumerate(cols):
        for y in cols[i:]:
            aggs += [F.regr_count(y, x).alias(f"n_{x}_{y}"), F.regr_sxy(y, x).alias(f"sxy_{x}_{y}"),
                     F.regr_sxx(y, x).alias(f"sxx_{x}_{y}"), F.regr_syy(y, x).alias(f"syy_{x}_{y}")]
    sums = values.agg(*aggs)
    entries = []
    for x in cols:
        for y in cols:
            u, v = (x, y) if cols.index(x) <= cols.index(y) else (y, x)
            sxx, syy, sxy = F.col(f"sxx_{u}_{v}"), F.col(f"syy_{u}_{v}"), F.col(f"sxy_{u}_{v}")
            r = F.when((sxx > 0) & (syy > 0), F.lit(1.0) if x == y else sxy / F.sqrt(sxx * syy))
            entries.append(F.struct(F.lit(x).alias("col_x"), F.lit(y).alias("col_y"),
                                    F.col(f"n_{u}_{v}").cast("long").alias("n"), r.alias("corr")))
    return sums.select(F.inline(F.array(*entries)))


# --------------------------------------------------------------------------
# Jobs over a folder of tables
# --------------------------------------------------------------------------

def _parts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "part_measurements")


def sigma_bands_job(spark: SparkSession, folder: str) -> DataFrame:
    return sigma_bands(_parts(spark, folder))


def confidence_interval_job(spark: SparkSession, folder: str) -> DataFrame:
    return confidence_interval(_parts(spark, folder))


def observation_intervals_job(spark: SparkSession, folder: str) -> DataFrame:
    return observation_intervals(_parts(spark, folder))


def bootstrap_means_job(spark: SparkSession, folder: str) -> DataFrame:
    return bootstrap_means(_parts(spark, folder))


def z_test_job(spark: SparkSession, folder: str) -> DataFrame:
    return z_test(_parts(spark, folder))


def density_job(spark: SparkSession, folder: str) -> DataFrame:
    return density(_parts(spark, folder))


def conditional_probability_job(spark: SparkSession, folder: str) -> DataFrame:
    return conditional_probability(_parts(spark, folder))


def contingency_job(spark: SparkSession, folder: str) -> DataFrame:
    return contingency(_parts(spark, folder))


def correlations_job(spark: SparkSession, folder: str) -> DataFrame:
    return correlations(_parts(spark, folder))


def bootstrap_z_test_job(spark: SparkSession, folder: str) -> DataFrame:
    return bootstrap_z_test(_parts(spark, folder))


# --------------------------------------------------------------------------
# Cross-check SQL (DuckDB dialect)
# --------------------------------------------------------------------------

_VALUES_SQL = ("SELECT row_id, operator, CASE WHEN isnan(length) THEN NULL ELSE length END AS length, "
               "CASE WHEN isnan(width) THEN NULL ELSE width END AS width, "
               "CASE WHEN isnan(height) THEN NULL ELSE height END AS height FROM part_measurements")

SIGMA_BANDS_SQL = f"""
SELECT operator, n, mean, std_pop, mean - std_pop AS lower_1, mean + std_pop AS upper_1,
       mean - 3 * std_pop AS lower_3, mean + 3 * std_pop AS upper_3
FROM (SELECT operator, count(length) AS n, avg(length) AS mean, stddev_pop(length) AS std_pop
      FROM ({_VALUES_SQL}) GROUP BY operator)
"""

_CI_BODY_SQL = f"""
WITH v AS (SELECT * FROM ({_VALUES_SQL}) WHERE length IS NOT NULL),
     s AS (SELECT * FROM v ORDER BY row_id LIMIT {SAMPLE_SIZE}),
     t AS (SELECT (SELECT count(*) FROM s) AS sample_n, (SELECT avg(length) FROM s) AS sample_mean,
                  count(length) AS population_n, avg(length) AS population_mean,
                  stddev_pop(length) AS population_std FROM v),
     m AS (SELECT *, {Z_975!r} * population_std / sqrt(sample_n) AS margin FROM t)
"""

CONFIDENCE_INTERVAL_SQL = _CI_BODY_SQL + """
SELECT sample_n, sample_mean, population_n, population_mean, population_std, margin,
       sample_mean - margin AS lower, sample_mean + margin AS upper,
       sample_mean - margin <= population_mean AND population_mean <= sample_mean + margin AS covers
FROM m
"""

OBSERVATION_INTERVALS_SQL = _CI_BODY_SQL + """
SELECT s.row_id, s.length, s.length - m.margin AS lower, s.length + m.margin AS upper,
       s.length - m.margin <= m.population_mean AND m.population_mean <= s.length + m.margin AS covers_mean
FROM s, m
"""

Z_TEST_SQL = f"""
WITH v AS ({_VALUES_SQL}),
     g AS (SELECT operator, count(length) AS n, avg(length) AS mean, stddev_samp(length) AS sd,
                  (SELECT avg(length) FROM v) AS value FROM v GROUP BY operator),
     z AS (SELECT *, CASE WHEN n >= 2 AND sd > 0 THEN (mean - value) / (sd / sqrt(n)) END AS z FROM g),
     p AS (SELECT *, {two_sided_p_sql('z')} AS p_value FROM z)
SELECT operator, n, mean, sd, value, z, p_value, CAST({-Z_975!r} AS DOUBLE) AS crit_low,
       CAST({Z_975!r} AS DOUBLE) AS crit_high,
       p_value < {SIGNIFICANCE} AS reject FROM p
"""

DENSITY_SQL = f"""
WITH v AS (SELECT operator, length FROM ({_VALUES_SQL}) WHERE length IS NOT NULL),
     s AS (SELECT operator, count(*) AS n, stddev_samp(length) * pow(count(*), -0.2) AS h,
                  min(length) AS mn, max(length) AS mx FROM v GROUP BY operator
           HAVING count(*) >= 2 AND stddev_samp(length) > 0),
     g AS (SELECT operator, n, h, i AS point, (mn - 3 * h) + i * (((mx + 3 * h) - (mn - 3 * h)) / {DENSITY_POINTS - 1}) AS x
           FROM s, range(0, {DENSITY_POINTS}) r(i))
SELECT g.operator, CAST(g.point AS INTEGER) AS point, g.x,
       sum(exp(-pow(g.x - v.length, 2) / (2 * g.h * g.h))) / (g.n * g.h * {math.sqrt(2 * math.pi)!r}) AS density
FROM g JOIN v ON g.operator IS NOT DISTINCT FROM v.operator
GROUP BY g.operator, g.point, g.x, g.n, g.h
"""

_FLAGS_SQL = (f"SELECT coalesce(operator = '{FOCUS_OPERATOR}' AND length >= {LONG_LENGTH}, false) AS a, "
              f"coalesce(operator = '{FOCUS_OPERATOR}' AND width >= {WIDE_WIDTH}, false) AS b FROM ({_VALUES_SQL})")

CONDITIONAL_PROBABILITY_SQL = f"""
WITH c AS (SELECT count(*) AS n, count(*) FILTER (WHERE a) AS ca, count(*) FILTER (WHERE b) AS cb,
                  count(*) FILTER (WHERE a AND b) AS cab FROM ({_FLAGS_SQL})),
     p AS (SELECT n, CASE WHEN n > 0 THEN ca / n END AS p_a, CASE WHEN n > 0 THEN cb / n END AS p_b,
                  CASE WHEN n > 0 THEN cab / n END AS p_ab FROM c)
SELECT n, p_a, p_b, p_ab, CASE WHEN p_b <> 0 THEN round_even(p_ab / p_b, 4) END AS p_a_given_b FROM p
"""

CONTINGENCY_SQL = f"""
SELECT CAST(a AS INTEGER) AS a,
       CAST(nullif(count(*) FILTER (WHERE NOT b), 0) AS BIGINT) AS b_0,
       CAST(nullif(count(*) FILTER (WHERE b), 0) AS BIGINT) AS b_1
FROM ({_FLAGS_SQL}) GROUP BY a
"""

CORRELATIONS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{x}' AS col_x, '{y}' AS col_y, CAST(regr_count({y}, {x}) AS BIGINT) AS n, "
    f"CASE WHEN regr_sxx({y}, {x}) > 0 AND regr_syy({y}, {x}) > 0 THEN "
    + ("1.0" if x == y else f"regr_sxy({y}, {x}) / sqrt(regr_sxx({y}, {x}) * regr_syy({y}, {x}))")
    + f" END AS corr FROM ({_VALUES_SQL})"
    for x in MEASURES for y in MEASURES
)


_BOOTSTRAP_SQL = f"""
WITH v AS (SELECT row_number() OVER (ORDER BY row_id) - 1 AS pos, length
           FROM ({_VALUES_SQL}) WHERE length IS NOT NULL),
     n AS (SELECT count(*) AS size FROM v),
     d AS (SELECT i, CAST(i // {BOOTSTRAP_DRAWS} AS INTEGER) AS rep,
                  CAST(('0x' || substr(md5('{BOOTSTRAP_SEED}:' || CAST(i AS VARCHAR)), 1, 15)) AS BIGINT) AS h
           FROM range(0, {BOOTSTRAP_REPS * BOOTSTRAP_DRAWS}) r(i)),
     p AS (SELECT d.rep, d.h % n.size AS pos FROM d, n WHERE n.size > 0)
SELECT p.rep, avg(v.length) AS mean FROM p JOIN v ON v.pos = p.pos GROUP BY p.rep
"""

BOOTSTRAP_MEANS_SQL = _BOOTSTRAP_SQL

BOOTSTRAP_Z_TEST_SQL = f"""
WITH m AS ({_BOOTSTRAP_SQL}),
     s AS (SELECT count(mean) AS n, avg(mean) AS mean_of_means, stddev_samp(mean) AS sd,
                  (SELECT avg(length) FROM ({_VALUES_SQL})) AS mu FROM m),
     z AS (SELECT *, CASE WHEN n >= 2 AND sd > 0 THEN (mean_of_means - mu) / (sd / sqrt(n)) END AS z FROM s),
     p AS (SELECT *, {two_sided_p_sql('z')} AS p_value FROM z)
SELECT n, mean_of_means, sd, mu, z, p_value, CAST({-Z_975!r} AS DOUBLE) AS crit_low,
       CAST({Z_975!r} AS DOUBLE) AS crit_high, p_value < {SIGNIFICANCE} AS reject FROM p
"""

OPERATOR_INTERVALS_SQL = f"""
WITH m AS (SELECT operator, CASE WHEN isnan(length) THEN NULL ELSE length END AS x FROM part_measurements),
     g AS (SELECT operator, count(x) AS n, avg(x) AS mean, stddev_pop(x) AS std_pop,
                  {Z_975!r} * stddev_pop(x) / sqrt(nullif(count(x), 0)) AS margin FROM m GROUP BY operator),
     o AS (SELECT avg(x) AS mu FROM m)
SELECT operator, n, mean, std_pop, margin, mean - margin AS lower, mean + margin AS upper,
       CASE WHEN n > 0 THEN mu END AS population_mean, mu BETWEEN mean - margin AND mean + margin AS covers,
       (SELECT count(*) FROM m WHERE m.operator IS NOT DISTINCT FROM g.operator AND abs(x - mu) <= margin) AS covering
FROM g, o
"""

OPERATOR_OBSERVATION_INTERVALS_SQL = f"""
WITH v AS ({_VALUES_SQL}),
m AS (SELECT *, {Z_975!r} * stddev_pop(length) OVER (PARTITION BY operator) / sqrt(count(length) OVER (PARTITION BY operator)) AS margin
      FROM v WHERE length IS NOT NULL)
SELECT row_id, operator, length, length - margin AS lower, length + margin AS upper,
       abs(length - (SELECT avg(length) FROM v)) <= margin + {ROUNDING} AS covers_mean
FROM m
"""
