"""Employee-history reports: latest pay and title, departments, tenure.

Inputs are the effective-dated histories ``employees``, ``salaries``,
``titles`` and ``dept_emp``.  Every report is written for all employees at
once as grouped aggregates, so it is one shuffle per input keyed by
``emp_no``; asking for one employee is a filter that Catalyst pushes into
the scans.  A to_date in year 9999 means "still current" and is measured to
an explicit ``as_of`` date, never to the clock.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tesserae.functions.dates import close_open_end, whole_months
from tesserae.functions.numeric import half_up_quotient, half_up_quotient_sql
from tesserae.operators.joins import latest_per_key
from tesserae.sources.tables import read_table

# Date at which open department stints are measured in the shipped reports.
REPORT_AS_OF = dt.date(2003, 7, 1)
# Employee the single-employee lookup is called with.
LOOKUP_EMP_NO = 10040


# --------------------------------------------------------------------------
# Building blocks
# --------------------------------------------------------------------------

def salary_means(salaries: DataFrame) -> DataFrame:
    """Career mean salary per employee, every row counting, rounded half up to cents."""
    totals = salaries.groupBy("emp_no").agg(
        F.sum("salary").alias("_total"), F.count("salary").alias("_n")
    )
    return totals.select("emp_no", half_up_quotient("_total", "_n", 2, 10).alias("avg_salary"))


def department_months(dept_emp: DataFrame, as_of) -> DataFrame:
    """Whole months per (emp_no, dept_no), summed over stints; open stints end at ``as_of``."""
    stints = dept_emp.where(F.col("dept_no").isNotNull()).select(
        "emp_no", "dept_no",
        whole_months("from_date", close_open_end("to_date", as_of)).alias("_m"),
    )
    return stints.groupBy("emp_no", "dept_no").agg(F.sum("_m").cast("long").alias("months"))


def years_of(months_col: str) -> F.Column:
    """Months divided by twelve, rounded half up to two places."""
    return half_up_quotient(months_col, F.lit(12), 2, 5)


# --------------------------------------------------------------------------
# Reports
# --------------------------------------------------------------------------

def latest_salary_title(employees: DataFrame, salaries: DataFrame, titles: DataFrame) -> DataFrame:
    """Each employee's names, latest salary and latest title, by ascending emp_no.

    Latest means the row with the greatest from_date; among rows starting on
    that date the largest salary, and the largest non-NULL title, win.
    Employees lacking either history are left out.
    """
    salary = latest_per_key(salaries, "emp_no", ["from_date"], "salary")
    title = latest_per_key(titles, "emp_no", ["from_date"], "title")
    return (
        employees.select("emp_no", "first_name", "last_name")
        .join(salary, "emp_no")
        .join(title, "emp_no")
        .select("emp_no", "first_name", "last_name", "salary", "title")
        .orderBy("emp_no")
    )


def department_counts(dept_emp: DataFrame) -> DataFrame:
    """Distinct departments per employee (repeated stints count once)."""
    return dept_emp.groupBy("emp_no").agg(F.count_distinct("dept_no").alias("dept_count"))


def most_departments(dept_emp: DataFrame) -> DataFrame:
    """The one employee with the most distinct departments; ties to the smallest emp_no."""
    return department_counts(dept_emp).orderBy(F.desc("dept_count"), F.asc("emp_no")).limit(1)


def department_extremes(dept_emp: DataFrame) -> DataFrame:
    """"First" and "second" department: the highest and the lowest code."""
    return dept_emp.groupBy("emp_no").agg(
        F.max("dept_no").alias("dept1"), F.min("dept_no").alias("dept2")
    )


def department_avg_salary(dept_emp: DataFrame, salaries: DataFrame) -> DataFrame:
    """Both departments beside the career mean salary, which salaries matched on
    employee alone give for each of them."""
    means = salary_means(salaries)
    return department_extremes(dept_emp).join(means, "emp_no").select(
        "emp_no", "dept1", F.col("avg_salary").alias("avg_dept1_salary"),
        "dept2", F.col("avg_salary").alias("avg_dept2_salary"),
    )


def department_avg_salary_overlap(dept_emp: DataFrame, salaries: DataFrame) -> DataFrame:
    """Mean salary per (employee, department) over salary periods overlapping a stint there.

    Periods are half-open [from_date, to_date).  A salary row counts once per
    department however many of its stints it overlaps; exact repeated rows
    each count.  Departments with no overlapping salary get 0 rows and a
    NULL mean.
    """
    pairs = dept_emp.where(F.col("dept_no").isNotNull()).select("emp_no", "dept_no").distinct()
    stints = dept_emp.where(F.col("dept_no").isNotNull()).select(
        "emp_no", "dept_no", F.col("from_date").alias("s_from"), F.col("to_date").alias("s_to")
    )
    rows = salaries.select(
        "emp_no", "salary", "from_date", "to_date", F.monotonically_increasing_id().alias("_row")
    )
    overlapping = rows.join(stints, "emp_no").where(
        (F.col("from_date") < F.col("s_to")) & (F.col("to_date") > F.col("s_from"))
    )
    counted = overlapping.select("emp_no", "dept_no", "_row", "salary").dropDuplicates(
        ["emp_no", "dept_no", "_row"]
    )
    per_dept = counted.groupBy("emp_no", "dept_no").agg(
        F.sum("salary").alias("_total"), F.count("salary").alias("salary_rows")
    )
    return pairs.join(per_dept, ["emp_no", "dept_no"], "left").select(
        "emp_no", "dept_no",
        half_up_quotient("_total", "salary_rows", 2, 10).alias("avg_salary"),
        F.coalesce("salary_rows", F.lit(0)).cast("long").alias("salary_rows"),
    )


def department_tenure(dept_emp: DataFrame, as_of=REPORT_AS_OF) -> DataFrame:
    """Months and years per (employee, department), open stints measured to ``as_of``."""
    months = department_months(dept_emp, as_of)
    return months.select("emp_no", "dept_no", "months", years_of("months").alias("years"))


def department_report(dept_emp: DataFrame, salaries: DataFrame, as_of=REPORT_AS_OF,
                      emp_no: int | None = None) -> DataFrame:
    """Per employee: both departments, the career mean salary and the years in each.

    With a single department the second is reported as '0' with 0.00 figures.
    Employees without salary rows are left out.  With ``emp_no`` only that
    employee is reported, and the filter reaches both scans.
    """
    if emp_no is not None:
        dept_emp = dept_emp.where(F.col("emp_no") == F.lit(emp_no))
        salaries = salaries.where(F.col("emp_no") == F.lit(emp_no))
    months = department_months(dept_emp, as_of)
    per_emp = months.groupBy("emp_no").agg(
        F.max("dept_no").alias("dept1"), F.max_by("months", "dept_no").alias("_m1"),
        F.min("dept_no").alias("_d2"), F.min_by("months", "dept_no").alias("_m2"),
    )
    joined = per_emp.join(salary_means(salaries), "emp_no")
    single = F.col("dept1") == F.col("_d2")
    zero = F.lit(0).cast("decimal(10,2)")
    return joined.select(
        "emp_no",
        "dept1",
        F.col("avg_salary").alias("avg_dept1_salary"),
        years_of("_m1").alias("exp_dept1_yrs"),
        F.when(single, F.lit("0")).otherwise(F.col("_d2")).alias("dept2"),
        F.when(single, zero).otherwise(F.col("avg_salary")).alias("avg_dept2_salary"),
        F.when(single, F.lit(0).cast("decimal(5,2)")).otherwise(years_of("_m2")).alias("exp_dept2_yrs"),
    )


# --------------------------------------------------------------------------
# SQL-callable functions
# --------------------------------------------------------------------------

def _sql_half_up(num: str, den: str, scale: int, precision: int) -> str:
    # Same integer formula as half_up_quotient, as Spark SQL text.
    return (
        f"CASE WHEN ({den}) <> 0 THEN CAST("
        f"(CASE WHEN sign({num}) * sign({den}) < 0 THEN -1 ELSE 1 END) * "
        f"floor(CAST(abs({num}) * {2 * 10**scale} + abs({den}) AS DECIMAL(26,0)) / "
        f"CAST(2 * abs({den}) AS DECIMAL(12,0))) / {10**scale} AS DECIMAL({precision},{scale})) END"
    )


def register_department_functions(spark: SparkSession, dept_emp: DataFrame, salaries: DataFrame,
                                  as_of=REPORT_AS_OF) -> list[str]:
    """Register the per-employee department functions for use in SQL.

    The histories are exposed as the temporary views ``dept_history`` and
    ``salary_history``.  The functions read them through correlated scalar
    subqueries, which Spark rewrites into aggregates and joins, so a call over
    every employee is one set-based plan, not one lookup per row:

    ``emp_dept1(e)``, ``emp_dept2(e)``: highest and lowest department code;
    ``avg_salary_dept1(e)``, ``avg_salary_dept2(e)``: career mean salary;
    ``exp_dept1(e)``, ``exp_dept2(e)``: years in that department, through
    ``dept_years(e, d)``.
    A table function ``department_report_of(e)`` returns the report row.
    """
    as_of = as_of if isinstance(as_of, dt.date) else dt.date.fromisoformat(str(as_of))
    dept_emp.createOrReplaceTempView("dept_history")
    salaries.createOrReplaceTempView("salary_history")
    def forward(a: str, b: str) -> str:
        return f"(12 * (year({b}) - year({a})) + month({b}) - month({a}) - IF(day({b}) < day({a}), 1, 0))"

    end = f"IF(year(to_date) = 9999, DATE'{as_of}', to_date)"
    months = f"IF({end} >= from_date, {forward('from_date', end)}, -{forward(end, 'from_date')})"
    avg = _sql_half_up("sum(salary)", "count(salary)", 2, 10)
    years = _sql_half_up(f"sum({months})", "12", 2, 5)
    statements = [
        "CREATE OR REPLACE TEMPORARY FUNCTION emp_dept1(e BIGINT) RETURNS STRING "
        "RETURN (SELECT max(dept_no) FROM dept_history WHERE emp_no = e)",
        "CREATE OR REPLACE TEMPORARY FUNCTION emp_dept2(e BIGINT) RETURNS STRING "
        "RETURN (SELECT min(dept_no) FROM dept_history WHERE emp_no = e)",
        "CREATE OR REPLACE TEMPORARY FUNCTION avg_salary_dept1(e BIGINT) RETURNS DECIMAL(10,2) "
        f"RETURN (SELECT {avg} FROM salary_history WHERE emp_no = e)",
        "CREATE OR REPLACE TEMPORARY FUNCTION avg_salary_dept2(e BIGINT) RETURNS DECIMAL(10,2) "
        f"RETURN (SELECT {avg} FROM salary_history WHERE emp_no = e)",
        "CREATE OR REPLACE TEMPORARY FUNCTION dept_years(e BIGINT, d STRING) RETURNS DECIMAL(5,2) "
        f"RETURN (SELECT {years} FROM dept_history WHERE emp_no = e AND dept_no = d)",
        "CREATE OR REPLACE TEMPORARY FUNCTION exp_dept1(e BIGINT) RETURNS DECIMAL(5,2) "
        "RETURN dept_years(e, emp_dept1(e))",
        "CREATE OR REPLACE TEMPORARY FUNCTION exp_dept2(e BIGINT) RETURNS DECIMAL(5,2) "
        "RETURN dept_years(e, emp_dept2(e))",
    ]
    for statement in statements:
        spark.sql(statement)
    department_report(dept_emp, salaries, as_of).createOrReplaceTempView("department_report_rows")
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION department_report_of(e BIGINT) RETURNS TABLE ("
        "emp_no BIGINT, dept1 STRING, avg_dept1_salary DECIMAL(10,2), exp_dept1_yrs DECIMAL(5,2), "
        "dept2 STRING, avg_dept2_salary DECIMAL(10,2), exp_dept2_yrs DECIMAL(5,2)) "
        "RETURN SELECT * FROM department_report_rows WHERE emp_no = e"
    )
    return ["emp_dept1", "emp_dept2", "avg_salary_dept1", "avg_salary_dept2", "exp_dept1", "exp_dept2"]


def department_functions_for_all(spark: SparkSession, dept_emp: DataFrame, salaries: DataFrame,
                                 as_of=REPORT_AS_OF) -> DataFrame:
    """Evaluate the six SQL department functions for every employee in ``dept_emp``."""
    register_department_functions(spark, dept_emp, salaries, as_of)
    return spark.sql(
        "SELECT emp_no, emp_dept1(emp_no) AS emp_dept1, emp_dept2(emp_no) AS emp_dept2, "
        "avg_salary_dept1(emp_no) AS avg_salary_dept1, avg_salary_dept2(emp_no) AS avg_salary_dept2, "
        "exp_dept1(emp_no) AS exp_dept1, exp_dept2(emp_no) AS exp_dept2 "
        "FROM (SELECT DISTINCT emp_no FROM dept_history)"
    )


def department_report_lookup(spark: SparkSession, dept_emp: DataFrame, salaries: DataFrame,
                             emp_no: int, as_of=REPORT_AS_OF, csv_folder: str | None = None) -> DataFrame:
    """The report row of one employee, through the SQL table function.

    The employee filter reaches the scans of both histories, so one call
    reads only that employee's rows where the storage allows it.  When
    ``csv_folder`` is given the row is also saved there as CSV with a header.
    """
    register_department_functions(spark, dept_emp, salaries, as_of)
    row = spark.sql(f"SELECT * FROM department_report_of(CAST({int(emp_no)} AS BIGINT))")
    if csv_folder:
        row.write.mode("errorifexists").option("header", True).csv(csv_folder)
    return row


# --------------------------------------------------------------------------
# Jobs over a folder of tables
# --------------------------------------------------------------------------

def latest_salary_title_job(spark: SparkSession, folder: str) -> DataFrame:
    return latest_salary_title(
        read_table(spark, folder, "employees"), read_table(spark, folder, "salaries"),
        read_table(spark, folder, "titles"),
    )


def most_departments_job(spark: SparkSession, folder: str) -> DataFrame:
    return most_departments(read_table(spark, folder, "dept_emp"))


def department_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    return department_counts(read_table(spark, folder, "dept_emp"))


def department_extremes_job(spark: SparkSession, folder: str) -> DataFrame:
    return department_extremes(read_table(spark, folder, "dept_emp"))


def department_avg_salary_job(spark: SparkSession, folder: str) -> DataFrame:
    return department_avg_salary(read_table(spark, folder, "dept_emp"), read_table(spark, folder, "salaries"))


def department_avg_salary_overlap_job(spark: SparkSession, folder: str) -> DataFrame:
    return department_avg_salary_overlap(
        read_table(spark, folder, "dept_emp"), read_table(spark, folder, "salaries")
    )


def department_tenure_job(spark: SparkSession, folder: str) -> DataFrame:
    return department_tenure(read_table(spark, folder, "dept_emp"), REPORT_AS_OF)


def department_report_job(spark: SparkSession, folder: str) -> DataFrame:
    return department_report(read_table(spark, folder, "dept_emp"), read_table(spark, folder, "salaries"),
                             REPORT_AS_OF)


def department_report_lookup_job(spark: SparkSession, folder: str) -> DataFrame:
    from tesserae.session import fresh_folder

    return department_report_lookup(
        spark, read_table(spark, folder, "dept_emp"), read_table(spark, folder, "salaries"),
        LOOKUP_EMP_NO, REPORT_AS_OF, csv_folder=fresh_folder(spark, "department_report_row"),
    )


def department_functions_job(spark: SparkSession, folder: str) -> DataFrame:
    return department_functions_for_all(
        spark, read_table(spark, folder, "dept_emp"), read_table(spark, folder, "salaries"), REPORT_AS_OF
    )


# --------------------------------------------------------------------------
# Cross-check SQL (DuckDB dialect) stating what each report returns, used by the
# tests to cross-check the Spark plans on the same tables.
# --------------------------------------------------------------------------

def _months_sql(start: str, end: str) -> str:
    def forward(a: str, b: str) -> str:
        return f"(12 * (year({b}) - year({a})) + month({b}) - month({a}) - CASE WHEN day({b}) < day({a}) THEN 1 ELSE 0 END)"

    return f"(CASE WHEN {end} >= {start} THEN {forward(start, end)} ELSE -{forward(end, start)} END)"


_OPEN_END_SQL = f"(CASE WHEN year(to_date) = 9999 THEN DATE '{REPORT_AS_OF}' ELSE to_date END)"
_STINT_MONTHS_SQL = _months_sql("from_date", _OPEN_END_SQL)
_AVG_SQL = half_up_quotient_sql("sum(salary)", "count(salary)", 2, 10)

LATEST_SALARY_TITLE_SQL = """
WITH sd AS (SELECT emp_no, max(from_date) AS d FROM salaries GROUP BY emp_no),
     s AS (SELECT x.emp_no, max(x.salary) AS salary FROM salaries x
           JOIN sd ON x.emp_no = sd.emp_no AND x.from_date = sd.d GROUP BY x.emp_no),
     td AS (SELECT emp_no, max(from_date) AS d FROM titles GROUP BY emp_no),
     t AS (SELECT x.emp_no, max(x.title) AS title FROM titles x
           JOIN td ON x.emp_no = td.emp_no AND x.from_date = td.d GROUP BY x.emp_no)
SELECT e.emp_no, e.first_name, e.last_name, s.salary, t.title
FROM employees e JOIN s ON e.emp_no = s.emp_no JOIN t ON e.emp_no = t.emp_no
ORDER BY e.emp_no
"""

DEPARTMENT_COUNTS_SQL = """
SELECT emp_no, count(DISTINCT dept_no) AS dept_count FROM dept_emp GROUP BY emp_no
"""

MOST_DEPARTMENTS_SQL = """
SELECT emp_no, count(DISTINCT dept_no) AS dept_count FROM dept_emp GROUP BY emp_no
ORDER BY dept_count DESC, emp_no LIMIT 1
"""

DEPARTMENT_EXTREMES_SQL = """
SELECT emp_no, max(dept_no) AS dept1, min(dept_no) AS dept2 FROM dept_emp GROUP BY emp_no
"""

DEPARTMENT_AVG_SALARY_SQL = f"""
WITH d AS (SELECT emp_no, max(dept_no) AS dept1, min(dept_no) AS dept2 FROM dept_emp GROUP BY emp_no),
     s AS (SELECT emp_no, {_AVG_SQL} AS a FROM salaries GROUP BY emp_no)
SELECT d.emp_no, dept1, a AS avg_dept1_salary, dept2, a AS avg_dept2_salary
FROM d JOIN s ON d.emp_no = s.emp_no
"""

DEPARTMENT_AVG_SALARY_OVERLAP_SQL = f"""
WITH pairs AS (SELECT DISTINCT emp_no, dept_no FROM dept_emp WHERE dept_no IS NOT NULL),
     sal AS (SELECT row_number() OVER () AS rid, * FROM salaries),
     hit AS (SELECT DISTINCT p.emp_no, p.dept_no, s.rid, s.salary FROM pairs p
             JOIN sal s ON s.emp_no = p.emp_no
             WHERE EXISTS (SELECT 1 FROM dept_emp d WHERE d.emp_no = p.emp_no AND d.dept_no = p.dept_no
                           AND s.from_date < d.to_date AND s.to_date > d.from_date)),
     agg AS (SELECT emp_no, dept_no, sum(salary) AS tot, count(*) AS n FROM hit GROUP BY emp_no, dept_no)
SELECT p.emp_no, p.dept_no, {half_up_quotient_sql("agg.tot", "agg.n", 2, 10)} AS avg_salary,
       CAST(coalesce(agg.n, 0) AS BIGINT) AS salary_rows
FROM pairs p LEFT JOIN agg ON p.emp_no = agg.emp_no AND p.dept_no = agg.dept_no
"""

DEPARTMENT_TENURE_SQL = f"""
WITH m AS (SELECT emp_no, dept_no, sum({_STINT_MONTHS_SQL}) AS months FROM dept_emp
           WHERE dept_no IS NOT NULL GROUP BY emp_no, dept_no)
SELECT emp_no, dept_no, CAST(months AS BIGINT) AS months, {half_up_quotient_sql("months", "12", 2, 5)} AS years FROM m
"""

_REPORT_BODY_SQL = f"""
WITH m AS (SELECT emp_no, dept_no, sum({_STINT_MONTHS_SQL}) AS months FROM dept_emp
           WHERE dept_no IS NOT NULL GROUP BY emp_no, dept_no),
     e AS (SELECT emp_no, max(dept_no) AS d1, arg_max(months, dept_no) AS m1,
                  min(dept_no) AS d2, arg_min(months, dept_no) AS m2 FROM m GROUP BY emp_no),
     s AS (SELECT emp_no, {_AVG_SQL} AS a FROM salaries GROUP BY emp_no)
SELECT e.emp_no, d1 AS dept1, a AS avg_dept1_salary, {half_up_quotient_sql("m1", "12", 2, 5)} AS exp_dept1_yrs,
       CASE WHEN d1 = d2 THEN '0' ELSE d2 END AS dept2,
       CAST(CASE WHEN d1 = d2 THEN 0 ELSE a END AS DECIMAL(10,2)) AS avg_dept2_salary,
       CAST(CASE WHEN d1 = d2 THEN 0 ELSE {half_up_quotient_sql("m2", "12", 2, 5)} END AS DECIMAL(5,2)) AS exp_dept2_yrs
FROM e JOIN s ON e.emp_no = s.emp_no
"""

DEPARTMENT_REPORT_SQL = _REPORT_BODY_SQL

DEPARTMENT_REPORT_LOOKUP_SQL = f"SELECT * FROM ({_REPORT_BODY_SQL}) r WHERE emp_no = {LOOKUP_EMP_NO}"

DEPARTMENT_FUNCTIONS_SQL = f"""
WITH m AS (SELECT emp_no, dept_no, sum({_STINT_MONTHS_SQL}) AS months FROM dept_emp
           WHERE dept_no IS NOT NULL GROUP BY emp_no, dept_no),
     e AS (SELECT emp_no, max(dept_no) AS d1, min(dept_no) AS d2 FROM dept_emp GROUP BY emp_no),
     s AS (SELECT emp_no, {_AVG_SQL} AS a FROM salaries GROUP BY emp_no)
SELECT e.emp_no, d1 AS emp_dept1, d2 AS emp_dept2, s.a AS avg_salary_dept1, s.a AS avg_salary_dept2,
       {half_up_quotient_sql("m1.months", "12", 2, 5)} AS exp_dept1,
       {half_up_quotient_sql("m2.months", "12", 2, 5)} AS exp_dept2
FROM e LEFT JOIN s ON e.emp_no = s.emp_no
LEFT JOIN m m1 ON m1.emp_no = e.emp_no AND m1.dept_no = e.d1
LEFT JOIN m m2 ON m2.emp_no = e.emp_no AND m2.dept_no = e.d2
"""


def department_headcount(dept_emp: DataFrame, as_of=REPORT_AS_OF) -> DataFrame:
    """Employees in each department on 31 December of every year its stints cover.

    A stint counts on a date when from_date <= date < end, open stints ending
    at ``as_of``.  Each stint is expanded into the year ends it covers (a
    number bounded by the calendar, not the data), then distinct employees
    are counted per (department, year) with map-side pre-aggregation.
    """
    end = close_open_end("to_date", as_of)
    stints = dept_emp.where(F.col("dept_no").isNotNull()).select("emp_no", "dept_no", "from_date", end.alias("_end"))
    years = stints.where(F.col("_end") > F.col("from_date")).select(
        "emp_no", "dept_no", "from_date", "_end",
        F.explode(F.sequence(F.year("from_date"), F.year(F.date_sub("_end", 1)))).alias("year"))
    year_end = F.make_date(F.col("year"), F.lit(12), F.lit(31))
    active = years.where((F.col("from_date") <= year_end) & (year_end < F.col("_end")))
    return active.groupBy("dept_no", "year").agg(F.count_distinct("emp_no").alias("employees"))


def department_headcount_job(spark: SparkSession, folder: str) -> DataFrame:
    return department_headcount(read_table(spark, folder, "dept_emp"), REPORT_AS_OF)


DEPARTMENT_HEADCOUNT_SQL = f"""
WITH s AS (SELECT emp_no, dept_no, from_date, {_OPEN_END_SQL} AS e FROM dept_emp WHERE dept_no IS NOT NULL),
     y AS (SELECT emp_no, dept_no, from_date, e, unnest(range(year(from_date), year(e - INTERVAL 1 DAY) + 1)) AS year
           FROM s WHERE e > from_date)
SELECT dept_no, CAST(year AS INTEGER) AS year, count(DISTINCT emp_no) AS employees FROM y
WHERE from_date <= make_date(CAST(year AS BIGINT), 12, 31) AND make_date(CAST(year AS BIGINT), 12, 31) < e
GROUP BY dept_no, year
"""


def salary_growth(salaries: DataFrame) -> DataFrame:
    """Each employee's first and latest salary and the growth between them.

    First is the row with the earliest from_date, latest the one with the
    greatest; on either date the largest salary wins a tie, as in
    :func:`latest_salary_title`.  growth_pct is 100 x growth / first salary,
    rounded half up to two places (NULL when the first salary is 0).  One
    grouped aggregate, combined on the map side.
    """
    firsts = F.min(F.struct(F.col("from_date"), (-F.col("salary")).alias("_neg")))
    latest = F.max(F.struct(F.col("from_date"), F.col("salary")))
    per_emp = salaries.groupBy("emp_no").agg(firsts.alias("_f"), latest.alias("_l"))
    first_salary, latest_salary = -F.col("_f._neg"), F.col("_l.salary")
    growth = latest_salary - first_salary
    return per_emp.select(
        "emp_no", F.col("_f.from_date").alias("first_from_date"), first_salary.alias("first_salary"),
        F.col("_l.from_date").alias("latest_from_date"), latest_salary.alias("latest_salary"),
        growth.alias("growth"), half_up_quotient(growth * 100, first_salary, 2, 12).alias("growth_pct"),
    )


def salary_growth_job(spark: SparkSession, folder: str) -> DataFrame:
    return salary_growth(read_table(spark, folder, "salaries"))


SALARY_GROWTH_SQL = f"""
WITH d AS (SELECT emp_no, min(from_date) AS fd, max(from_date) AS ld FROM salaries GROUP BY emp_no),
     f AS (SELECT s.emp_no, max(s.salary) AS fs FROM salaries s JOIN d ON s.emp_no = d.emp_no AND s.from_date = d.fd
           GROUP BY s.emp_no),
     l AS (SELECT s.emp_no, max(s.salary) AS ls FROM salaries s JOIN d ON s.emp_no = d.emp_no AND s.from_date = d.ld
           GROUP BY s.emp_no)
SELECT d.emp_no, d.fd AS first_from_date, f.fs AS first_salary, d.ld AS latest_from_date, l.ls AS latest_salary,
       l.ls - f.fs AS growth, {half_up_quotient_sql("(l.ls - f.fs) * 100", "f.fs", 2, 12)} AS growth_pct
FROM d JOIN f ON f.emp_no = d.emp_no JOIN l ON l.emp_no = d.emp_no
"""
