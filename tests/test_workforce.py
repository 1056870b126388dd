import datetime as dt
from decimal import Decimal

import pytest

from tesserae.plans import workforce as wf
from tests.oracle import assert_same

D = dt.date


def test_golden_report_row(spark):
    # Stints and salaries constructed to reproduce the recorded report row.
    dept = spark.createDataFrame(
        [(10040, "d005", D(1993, 2, 1), D(2002, 1, 15)), (10040, "d008", D(2002, 1, 15), D(9999, 1, 1))],
        "emp_no long, dept_no string, from_date date, to_date date",
    )
    sal = spark.createDataFrame(
        [(10040, 62000, D(1990 + i, 1, 1), D(1991 + i, 1, 1)) for i in range(9)]
        + [(10040, 62921, D(1999, 1, 1), D(9999, 1, 1))],
        "emp_no long, salary long, from_date date, to_date date",
    )
    row = wf.department_report(dept, sal, D(2023, 3, 1)).collect()[0]
    assert tuple(row) == (10040, "d008", Decimal("62092.10"), Decimal("21.08"), "d005",
                          Decimal("62092.10"), Decimal("8.92"))


def test_single_department_and_month_edges(spark):
    dept = spark.createDataFrame(
        [(1, "d001", D(2020, 1, 31), D(2020, 2, 28)), (1, "d001", D(2020, 3, 1), D(2020, 4, 1)),
         (2, "d002", D(2020, 5, 10), D(2020, 3, 1))],
        "emp_no long, dept_no string, from_date date, to_date date",
    )
    sal = spark.createDataFrame([(1, 100, D(2020, 1, 1), D(2021, 1, 1)), (2, 1, D(2020, 1, 1), D(2021, 1, 1)),
                                 (2, 2, D(2020, 1, 1), D(2021, 1, 1))],
                                "emp_no long, salary long, from_date date, to_date date")
    tenure = {(r.emp_no, r.dept_no): (r.months, r.years) for r in wf.department_tenure(dept, D(2023, 1, 1)).collect()}
    assert tenure[(1, "d001")] == (1, Decimal("0.08"))  # 0 months + 1 month
    assert tenure[(2, "d002")] == (-2, Decimal("-0.17"))  # end before start counts negative
    rep = {r.emp_no: r for r in wf.department_report(dept, sal, D(2023, 1, 1)).collect()}
    assert rep[1].dept2 == "0" and rep[1].avg_dept2_salary == Decimal("0.00")
    assert rep[2].avg_dept1_salary == Decimal("1.50")  # half up


def test_latest_title_prefers_non_null_and_largest(spark):
    emp = spark.createDataFrame([(1, "A", None), (2, "B", "C"), (3, "D", "E")], "emp_no long, first_name string, last_name string")
    sal = spark.createDataFrame([(1, 10, D(2000, 1, 1)), (1, 30, D(2001, 1, 1)), (1, 20, D(2001, 1, 1)),
                                 (2, 5, D(2000, 1, 1))], "emp_no long, salary long, from_date date")
    tit = spark.createDataFrame([(1, None, D(2001, 1, 1)), (1, "Staff", D(2001, 1, 1)), (1, "Zed", D(2000, 1, 1)),
                                 (2, None, D(2000, 1, 1)), (3, "X", D(2000, 1, 1))],
                                "emp_no long, title string, from_date date")
    rows = [tuple(r) for r in wf.latest_salary_title(emp, sal, tit).collect()]
    assert rows == [(1, "A", None, 30, "Staff"), (2, "B", "C", 5, None)]


CASES = [
    (wf.latest_salary_title_job, wf.LATEST_SALARY_TITLE_SQL),
    (wf.most_departments_job, wf.MOST_DEPARTMENTS_SQL),
    (wf.department_counts_job, wf.DEPARTMENT_COUNTS_SQL),
    (wf.department_extremes_job, wf.DEPARTMENT_EXTREMES_SQL),
    (wf.department_avg_salary_job, wf.DEPARTMENT_AVG_SALARY_SQL),
    (wf.department_avg_salary_overlap_job, wf.DEPARTMENT_AVG_SALARY_OVERLAP_SQL),
    (wf.department_tenure_job, wf.DEPARTMENT_TENURE_SQL),
    (wf.department_report_job, wf.DEPARTMENT_REPORT_SQL),
    (wf.department_report_lookup_job, wf.DEPARTMENT_REPORT_LOOKUP_SQL),
    (wf.department_functions_job, wf.DEPARTMENT_FUNCTIONS_SQL),
    (wf.department_headcount_job, wf.DEPARTMENT_HEADCOUNT_SQL),
    (wf.salary_growth_job, wf.SALARY_GROWTH_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_cross_check_sql(spark, sf_medium, odd_dir, job, sql):
    for folder in (sf_medium, odd_dir):
        assert_same(job(spark, folder), folder, sql)
