import datetime as dt
from decimal import Decimal

import pytest

from tesserae.plans import customers, prices, stats, timeline, trending
from tests.oracle import assert_same

D = dt.date

CASES = [
    (customers.customer_position_job, customers.CUSTOMER_POSITION_SQL),
    (timeline.employee_timeline_job, timeline.EMPLOYEE_TIMELINE_SQL),
    (trending.category_watch_share_job, trending.CATEGORY_WATCH_SHARE_SQL),
    (trending.trending_video_runs_job, trending.TRENDING_VIDEO_RUNS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_cross_check_sql(spark, sf_medium, odd_dir, job, sql):
    for folder in (sf_medium, odd_dir):
        assert_same(job(spark, folder), folder, sql)


def test_operator_intervals_match_sql_and_bootstrap_stays_in_its_bounds(spark, sf_medium, odd_dir):
    for folder in (sf_medium, odd_dir):
        report = stats.operator_interval_report_job(spark, folder).cache()
        assert_same(report.drop("boot_mean", "boot_std"), folder, stats.OPERATOR_INTERVALS_SQL)
        for row in report.where("n > 50").collect():
            assert abs(row.boot_mean - row.mean) <= 4 * row.std_pop / 50_000**0.5
            assert abs(row.boot_std - row.std_pop / 10) <= 0.2 * row.std_pop / 10


def test_bootstrap_of_a_group_ignores_the_others(spark):
    rows = [(i, float(i % 13), 1.0, 1.0, "ab"[i % 2]) for i in range(200)] + [(500, None, 1.0, 1.0, None)]
    df = spark.createDataFrame(rows, "row_id long, length double, width double, height double, operator string")
    both = {r.operator: r for r in stats.grouped_bootstrap(df).collect()}
    assert stats.grouped_bootstrap(df.where("operator = 'b'")).collect() == [both["b"]] and set(both) == {"a", "b"}


def test_timeline_splits_when_a_value_changes(spark):
    salary = spark.createDataFrame([(1, 50, D(2000, 1, 1), D(2001, 1, 1)), (1, 60, D(2001, 1, 1), D(9999, 1, 1))],
                                   "emp_no long, salary long, from_date date, to_date date")
    title = spark.createDataFrame([], "emp_no long, title string, from_date date, to_date date")
    dept = spark.createDataFrame([(1, "d001", D(2000, 1, 1), D(9999, 1, 1))] * 2,
                                 "emp_no long, dept_no string, from_date date, to_date date")
    got = sorted(timeline.employee_timeline(salary, title, dept).collect())
    assert [tuple(r) for r in got] == [(1, D(2000, 1, 1), D(2001, 1, 1), "d001", None, 50),
                                       (1, D(2001, 1, 1), D(9999, 1, 1), "d001", None, 60)]


def test_purchase_plan_example(spark):
    # Quotes made up for the test.
    quotes = [("u", "2023-01-05", "5,000.00", "n/a"), ("u", "2023-01-09", " 4,000.00", "-1"),
              ("u", "2023-02-01", "4,000.00", None), ("u", "2023-02-30", "1", "1"), ("u", None, "1", "1")]
    row, = prices.gold_purchase_plan(spark.createDataFrame(quotes, "url string, date string, rate_a string, rate_b string")).collect()
    assert (row.rate_name, row.months, row.last_date, row.last_rate) == ("rate_a", 2, D(2023, 2, 1), 4000)
    assert (row.units, row.value, row.gain_pct) == pytest.approx((0.45, 1800, -10))


def test_migration_keeps_loans_and_customers(spark, tmp_path):
    # Customers made up for the test.
    person = "first_name string, last_name string, date_of_birth date, designation string, salary decimal(15,2), company_name string, " \
             "customer_mail_id string, phone_number string, customer_address string, city string, state string, zip_code string, latest_update date"
    people = spark.createDataFrame([(1, 7, *[None] * 13), (2, 8, "A", "B", None, "Clerk", *[None] * 9)], "customer_id long, branch_id long, " + person)
    accounts = spark.createDataFrame([(12, 1), (11, 1), (20, 2)], "account_number long, customer_id long").selectExpr(
        "*", "'savings' account_type", "'active' account_status", "date'2020-01-01' account_start_date",
        "CAST(NULL AS date) account_end_date", "1.00 balance")
    loans = spark.createDataFrame([(1, 1), (2, 2), (3, None)], "loan_id long, customer_id long").selectExpr(
        "*", "'personal_loan' loan_type", "9.00 loan_amount", "date'2020-01-01' loan_issue_date", "1.00 interest_rate",
        "date'2021-01-01' due_date")
    moved = customers.migrate_bank_model(people, accounts, loans, str(tmp_path / "bank"))
    assert {r.loan_id: r.account_number for r in moved.collect()} == {1: 11, 2: 20, 3: None}
    placed = customers.migrated_table(spark, str(tmp_path / "bank"), "account_detail").collect()
    assert {r.account_number: r.branch_id for r in placed} == {11: 7, 12: 7, 20: 8}
    detail = customers.migrated_table(spark, str(tmp_path / "bank"), "bank_customer_detail")
    assert detail.where("designation_id = 1").first().customer_id == 2


def test_position_of_a_customer_without_known_balance(spark):
    accounts = spark.createDataFrame([(1, 5, None)], "account_number long, customer_id long, account_balance decimal(12,2)")
    txns = spark.createDataFrame([], "transaction_id long, account_number long, transaction_type string, transaction_amount decimal(12,2)")
    loans = spark.createDataFrame([(3, 1, Decimal("9.00"))], "loan_id long, account_number long, loan_amount decimal(17,2)")
    paid = spark.createDataFrame([], "loan_id long, loan_paid_amount decimal(12,2)")
    row = customers.customer_position(accounts, txns, loans, paid).first()
    assert (row.balance, row.loans, row.debt, row.net_position) == (None, 1, Decimal("9.00"), None)
