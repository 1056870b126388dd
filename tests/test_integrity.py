import datetime as dt
from decimal import Decimal

import pytest

from tesserae.plans import integrity as ig
from tests.oracle import assert_same

CASES = [
    (ig.not_null_violations_job, ig.NOT_NULL_VIOLATIONS_SQL),
    (ig.primary_key_violations_job, ig.PRIMARY_KEY_VIOLATIONS_SQL),
    (ig.mail_duplicates_job, ig.MAIL_DUPLICATES_SQL),
    (ig.orphan_rows_job, ig.ORPHAN_ROWS_SQL),
    (ig.blocked_parent_changes_job, ig.BLOCKED_PARENT_CHANGES_SQL),
    (ig.enum_violations_job, ig.ENUM_VIOLATIONS_SQL),
    (ig.type_violations_job, ig.TYPE_VIOLATIONS_SQL),
    (ig.amount_violations_job, ig.AMOUNT_VIOLATIONS_SQL),
    (ig.status_date_violations_job, ig.STATUS_DATE_VIOLATIONS_SQL),
    (ig.rule_violations_job, ig.RULE_VIOLATIONS_SQL),
    (ig.integrity_summary_job, ig.INTEGRITY_SUMMARY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_cross_check_sql(spark, sf_medium, odd_dir, job, sql):
    for folder in (sf_medium, odd_dir):
        assert_same(job(spark, folder), folder, sql)


def test_mail_groups_ignore_case_and_accents_not_spaces(spark):
    # Mail ids made up for the test.
    emp = spark.createDataFrame(
        [(1, "Jose@x.test"), (2, "josé@x.test"), (3, "a@x.test"), (4, "a@x.test "), (5, None), (6, None)],
        "employee_id long, mail_id string",
    )
    got = sorted(r.row_key for r in ig.mail_duplicates(emp).collect())
    assert got == ["1", "2"]


def test_every_row_of_a_shared_key_is_reported_without_a_join(spark):
    ids = [1] * 1000 + [2] * 1001 + [3] * 2500 + [4, 4, 5, None, None]
    loans = spark.createDataFrame([(i,) for i in ids], "loan_id long")
    found = ig.shared_key_violations(loans, "loan_info")
    assert {r.row_key: r["count"] for r in found.groupBy("row_key").count().collect()} == {
        "1": 1000, "2": 1001, "3": 2500, "4": 2}
    assert "Join" not in found._jdf.queryExecution().executedPlan().toString()


def test_amount_bounds_and_status_rules(spark):
    txn = spark.createDataFrame(
        [(1, Decimal("99.99")), (2, Decimal("100.00")), (3, Decimal("50000.00")), (4, Decimal("50000.01")), (5, None)],
        "transaction_id long, transaction_amount decimal(12,2)",
    )
    rules = ig.row_rules("account_transaction", txn.columns, ("range",))
    bad = sorted(r.transaction_id for r in txn.where(rules[0][1]).collect())
    assert bad == [1, 4]
    acc = spark.createDataFrame(
        [(1, "active", None), (2, "active", dt.date(2020, 1, 1)), (3, "Inactive", dt.date(2020, 1, 1)),
         (4, "inactive", None), (5, None, None), (6, "frozen", None)],
        "account_number long, account_status string, account_end_date date",
    )
    rules = ig.row_rules("account_detail", acc.columns, ("status_date",))
    bad = sorted(r.account_number for r in acc.where(rules[0][1]).collect())
    assert bad == [2, 4, 6]
