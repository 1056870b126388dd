import datetime as dt
from decimal import Decimal

import pytest

from tesserae.operators.ordering import running_sum
from tesserae.plans import banking as bk
from tests.oracle import assert_same

D = dt.date

CASES = [
    (bk.account_balance_job, bk.ACCOUNT_BALANCE_SQL),
    (bk.account_statement_job, bk.ACCOUNT_STATEMENT_SQL),
    (bk.loan_balance_job, bk.LOAN_BALANCE_SQL),
    (bk.loan_next_due_job, bk.LOAN_NEXT_DUE_SQL),
    (bk.loan_next_due_per_loan_job, bk.LOAN_NEXT_DUE_PER_LOAN_SQL),
    (bk.contract_employees_job, bk.CONTRACT_EMPLOYEES_SQL),
    (bk.normalize_employees_job, bk.NORMALIZE_EMPLOYEES_SQL),
    (bk.supervisor_hierarchy_job, bk.SUPERVISOR_HIERARCHY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_cross_check_sql(spark, sf_medium, odd_dir, job, sql):
    for folder in (sf_medium, odd_dir):
        assert_same(job(spark, folder), folder, sql)


def _ledger(spark):
    # Accounts and transactions made up for the test.
    acc = spark.createDataFrame([(1, Decimal("1000.00")), (2, None)], "account_number long, account_balance decimal(12,2)")
    txn = spark.createDataFrame(
        [(10, 1, dt.datetime(2023, 1, 1), "deposit", Decimal("500.00")),
         (11, 1, dt.datetime(2023, 1, 2), "withdraw", Decimal("200.00")),
         (11, 1, dt.datetime(2023, 1, 2), "withdraw", Decimal("200.00")),  # replayed copy
         (12, 1, dt.datetime(2022, 12, 31), "credit", Decimal("7.00")),  # late, not a credit type
         (13, 2, dt.datetime(2023, 1, 1), "Deposit", Decimal("1.00")),
         (14, 9, dt.datetime(2023, 1, 1), "deposit", Decimal("1.00"))],  # unknown account
        "transaction_id long, account_number long, transaction_date timestamp_ntz, transaction_type string, "
        "transaction_amount decimal(12,2)",
    )
    return acc, txn


def test_balance_and_statement_example(spark):
    acc, txn = _ledger(spark)
    bal = {r.account_number: r for r in bk.account_balance(acc, txn).collect()}
    assert bal[1].balance == Decimal("1300.00") and bal[1].deposits == Decimal("500.00")
    assert bal[2].balance is None and set(bal) == {1, 2}
    stmt = sorted((r.transaction_id, r.running_balance) for r in bk.account_statement(acc, txn).collect())
    assert stmt == [(10, Decimal("1500.00")), (11, Decimal("1300.00")), (12, Decimal("1000.00")), (13, None)]


def test_statement_rows_stay_where_their_one_shuffle_put_them(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if no table were small
    try:
        plan = bk.account_statement(*_ledger(spark))._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    join, window = plan.index("SortMergeJoin"), plan.index("Window [sum(_signed")
    assert join < window and "Exchange" not in plan[join:window]


@pytest.mark.parametrize("busy_rows", [0, 3, 10_000])
def test_statement_of_odd_rows_whatever_counts_as_busy(spark, monkeypatch, busy_rows):
    monkeypatch.setattr(bk, "BUSY_ACCOUNT_ROWS", busy_rows)
    # Accounts and transactions made up for the test.
    acc = spark.createDataFrame([(1, Decimal("10.00")), (2, Decimal("0.00")), (2, Decimal("5.00")), (None, Decimal("1.00"))],
                                "account_number long, account_balance decimal(12,2)")
    day, hour = dt.datetime(2023, 1, 2), dt.timedelta(hours=1)
    txn = spark.createDataFrame(
        [(1, 1, day, "deposit", Decimal("1.00")), (2, 1, day + hour, "deposit", None),
         (3, 1, None, "deposit", Decimal("2.00")),  # without a date: first
         (4, 1, day - 24 * hour, "withdraw", Decimal("4.00")), (4, 1, day - 24 * hour, "withdraw", Decimal("4.00")),
         (5, 1, day, None, Decimal("9.00")), (None, 1, day, "deposit", Decimal("0.50")),
         (6, 1, day + hour, "deposit", Decimal("1.00")), (6, 1, day + 2 * hour, "deposit", Decimal("1.00")),
         (7, None, day, "deposit", Decimal("1.00")), (8, 2, day, "deposit", Decimal("1.00"))],
        "transaction_id long, account_number long, transaction_date timestamp, transaction_type string, "
        "transaction_amount decimal(12,2)")
    got = [(r.transaction_id, str(r.running_balance)) for r in bk.account_statement(acc, txn).collect()]
    want = [(3, "12.00"), (4, "8.00"), (None, "8.50"), (1, "9.50"), (5, "9.50"), (2, "9.50"), (6, "10.50"), (6, "11.50"),
            (8, "1.00"), (8, "6.00")]
    assert sorted(map(repr, got)) == sorted(map(repr, want))
    assert bk.account_statement(acc, txn.limit(0)).count() == 0


def test_running_sum_splits_a_hot_key_and_matches_a_window(spark):
    from pyspark.sql import Window, functions as F
    rows = [(0 if i % 3 else i % 7, i, float(i % 5)) for i in range(3000)]
    df = spark.createDataFrame(rows, "k long, o long, v double")
    got = {(r.k, r.o): r.run for r in running_sum(df, "k", ["o"], "v", "run", partitions=16).collect()}
    w = Window.partitionBy("k").orderBy("o").rowsBetween(Window.unboundedPreceding, 0)
    want = {(r.k, r.o): r.run for r in df.withColumn("run", F.sum("v").over(w)).collect()}
    assert got == want


def test_running_max_before_each_row_with_a_hot_key(spark):
    from pyspark.sql import Window, functions as F
    from tesserae.operators.ordering import running_aggregate
    rows = [(0 if i % 3 else i % 7, i, float((i * 37) % 101)) for i in range(3000)]
    df = spark.createDataFrame(rows, "k long, o long, v double")
    got = {(r.k, r.o): r.m for r in running_aggregate(df, "k", ["o"], "v", "m", how="max",
                                                        include_current=False, partitions=16).collect()}
    w = Window.partitionBy("k").orderBy("o").rowsBetween(Window.unboundedPreceding, -1)
    want = {(r.k, r.o): r.m for r in df.withColumn("m", F.max("v").over(w)).collect()}
    assert got == want


def test_late_transactions_are_found_across_slices_of_an_account(spark):
    rows = [(0 if i % 3 else i % 5, i, D(2024, 1, 1 + (i * 37) % 28)) for i in range(200)]
    txns = spark.createDataFrame(rows + rows[:50] + [(None, 7, D(2024, 1, 1))],
                                 "account_number long, transaction_id long, transaction_date date")
    latest, want = {}, set()
    for account, number, day in rows:
        before = latest.get(account, day)
        if day < before:
            want.add((account, number, day, before, (before - day).days))
        latest[account] = max(before, day)
    for slice_ids in (7, 1000):
        found = [tuple(r) for r in bk.late_transactions(txns, slice_ids).collect()]
        assert len(found) == len(want) and set(found) == want


def test_loan_examples(spark):
    loans = spark.createDataFrame([(1, Decimal("12000.00"), D(2023, 1, 10), Decimal("10.00"))],
                                  "loan_id long, loan_amount decimal(17,2), loan_issue_date date, interest_rate decimal(5,2)")
    pay = spark.createDataFrame(
        [(1, D(2023, 3, 10), Decimal("1000.00"), D(2023, 4, 9)), (1, D(2023, 4, 10), Decimal("1000.00"), D(2023, 5, 10))],
        "loan_id long, loan_due_paid_date date, loan_paid_amount decimal(12,2), next_due_date date",
    )
    assert bk.loan_balance(loans, pay).first().loan_balance_amount == Decimal("10000.00")
    row = bk.loan_next_due(loans, pay).first()
    assert (row.first_paid_date, row.next_due_date, row.next_due_amount) == (D(2023, 3, 10), D(2023, 4, 9), Decimal("500"))


def test_hierarchy_statuses(spark):
    emp = spark.createDataFrame([(1, None), (2, 1), (3, 2), (4, 99), (5, 6), (6, 5), (7, 5), (8, 8)],
                                "employee_id long, supervisor_id long")
    got = {r.employee_id: (r.top_id, r.depth, r.status) for r in bk.supervisor_hierarchy(emp).collect()}
    assert got == {1: (1, 0, "ok"), 2: (1, 1, "ok"), 3: (1, 2, "ok"), 4: (None, None, "orphan"),
                   5: (None, None, "cycle"), 6: (None, None, "cycle"), 7: (None, None, "cycle"),
                   8: (None, None, "cycle")}


def test_contract_ids_continue_existing_table(spark, tmp_path):
    emp = spark.createDataFrame([(5, "Contract"), (3, "contract"), (4, "contract "), (6, None), (3, "contract")],
                                "employee_id long, employment_type string")
    path = str(tmp_path / "contract_employee")
    first = sorted(tuple(r) for r in bk.append_contract_employees(spark, emp, path).collect())
    assert [(r[0], r[3]) for r in first] == [(1, 3), (2, 3), (3, 5)]
    second = sorted((r.contract_id, r.employee_id) for r in bk.append_contract_employees(spark, emp, path).collect())
    assert second == [(4, 3), (5, 3), (6, 5)]
    assert spark.read.parquet(path).count() == 6


EXTRA = [
    (bk.loan_payments_before_issue_job, bk.LOAN_PAYMENTS_BEFORE_ISSUE_SQL),
    (bk.monthly_account_flows_job, bk.MONTHLY_ACCOUNT_FLOWS_SQL),
    (bk.late_transactions_job, bk.LATE_TRANSACTIONS_SQL),
    (bk.dormant_accounts_job, bk.DORMANT_ACCOUNTS_SQL),
    (bk.branch_summary_job, bk.BRANCH_SUMMARY_SQL),
    (bk.transaction_mode_mix_job, bk.TRANSACTION_MODE_MIX_SQL),
    (bk.loan_repayment_schedule_job, bk.LOAN_REPAYMENT_SCHEDULE_SQL),
    (bk.loan_arrears_job, bk.LOAN_ARREARS_SQL),
]


@pytest.mark.parametrize("job,sql", EXTRA, ids=[c[0].__name__ for c in EXTRA])
def test_ledger_reports_match_cross_check_sql(spark, sf_medium, odd_dir, job, sql):
    for folder in (sf_medium, odd_dir):
        assert_same(job(spark, folder), folder, sql)


def test_repayment_schedule_by_hand(spark):
    loans = spark.sql("SELECT 1L loan_id, 12000.00 loan_amount, DATE '2023-01-10' loan_issue_date")
    paid = spark.sql("SELECT 1L loan_id, 1000.00 loan_paid_amount, explode(array("
                     "DATE '2023-02-09', DATE '2023-03-10', DATE '2023-03-10')) loan_due_paid_date")
    rows = bk.loan_repayment_schedule(loans, paid).orderBy("payment_date").collect()
    assert [(r.months_since_issue, int(r.remaining_principal)) for r in rows] == [(0, 11000), (2, 9000)]


def test_arrears_by_hand(spark):
    loans = spark.sql("SELECT explode(array(1L, 2L)) loan_id, 9000.00 loan_amount")
    paid = spark.sql("SELECT 1L loan_id, 10.00 loan_paid_amount, * FROM VALUES "
                     "(DATE '2024-01-10', DATE '2024-02-09'), (DATE '2024-02-14', DATE '2024-03-15')"
                     " AS t(loan_due_paid_date, next_due_date)")
    first, second = bk.loan_arrears(loans, paid).orderBy("loan_id").collect()
    assert first[1:4] == (2, 1, 5) and str(first.last_due_date) == "2024-03-15" and first.overdue_days == 291
    assert second[1:] == (0, 0, 0, None, None)


def test_mode_mix_folds_spellings(spark):
    accounts = spark.sql("SELECT * FROM VALUES (1L, 'Savings'), (2L, 'savings') AS t(account_number, account_type)")
    txns = spark.sql("SELECT *, TIMESTAMP_NTZ '2024-05-06 00:00:00' transaction_date FROM VALUES (1L, 1L, 'UPI'),"
                     " (2L, 2L, 'upi'), (2L, 3L, 'Chèque') AS t(account_number, transaction_id, transaction_mode)")
    rows = sorted((r.account_type, r.transaction_mode, r.transactions) for r in bk.transaction_mode_mix(accounts, txns).collect())
    assert rows == [("savings", "cheque", 1), ("savings", "upi", 2)]
