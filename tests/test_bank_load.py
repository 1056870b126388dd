import datetime as dt

from pyspark.sql import functions as F

from tesserae.plans import bank_load as bl
from tesserae.plans import integrity as ig


def test_load_laws_on_odd_tables(spark, odd_dir, tmp_path):
    tables = ig.BankTables.read(spark, odd_dir)
    folder = str(tmp_path / "load")
    quarantine = bl.write_validated_load(tables, folder)
    rejected = {r.table_name: r.n for r in quarantine.groupBy("table_name").agg(F.count("*").alias("n")).collect()}
    admitted = {n: spark.read.parquet(f"{folder}/admitted/{n}") for n in ig.BANK_TABLES}
    for name in ig.BANK_TABLES:
        assert admitted[name].count() + rejected.get(name, 0) == tables.table(name).count()
    # Admitted rows break no rule of the model, judged among themselves.
    again = ig.rule_violations(ig.BankTables(*(admitted[n] for n in ig.BANK_TABLES)))
    assert again.count() == 0
    # Reasons are sorted and distinct.
    for r in quarantine.collect():
        assert r.reasons == sorted(set(r.reasons)) and r.reasons


def test_supervisor_rejection_cascades_and_copies(spark):
    d = dt.date(2020, 1, 1)
    cols = ("employee_id long, first_name string, last_name string, date_of_birth date, supervisor_id long, "
            "designation string, employment_type string, branch_id long, employee_hire date, employee_left date, "
            "phone_number string, mail_id string, latest_update date")

    def emp(i, sup, mail, etype="permanent"):
        return (i, "A", "B", d, sup, "Clerk", etype, 1, d, None, "1", mail, d)

    # Mail ids made up for the test.
    rows = [emp(1, None, "a@x.test"), emp(2, 1, "b@x.test", "temporary"), emp(3, 2, "c@x.test"),
            emp(4, 3, "d@x.test"), emp(5, 1, "B@X.test"), emp(6, 1, "f@x.test"), emp(6, 1, "f@x.test"),
            emp(7, 1, "g@x.test"), emp(7, 1, "h@x.test")]
    employees = spark.createDataFrame(rows, cols)

    def empty(schema):
        return spark.createDataFrame([], schema)

    acc = empty("account_number long, account_status string, account_end_date date")
    txn = empty("transaction_id long, account_number long, transaction_amount decimal(12,2)")
    loans = empty("loan_id long, account_number long")
    pays = empty("loan_id long, loan_due_paid_date date")
    judged = bl.validated_load(ig.BankTables(acc, txn, loans, pays, employees))["bank_employee"]
    got = sorted((r.employee_id, tuple(r._reasons)) for r in judged.collect())
    assert got == [
        (1, ()),
        (2, ("enum:employment_type",)),
        (3, ("foreign_key:supervisor_id",)),
        (4, ("foreign_key:supervisor_id",)),
        (5, ("unique:mail_id",)),
        (6, ()),
        (6, ("primary_key",)),
        (7, ("primary_key",)),
        (7, ("primary_key",)),
    ]


def test_quarantine_matches_cross_check_sql(spark, sf_medium, odd_dir):
    from tests.oracle import assert_same
    for folder in (sf_medium, odd_dir):
        assert_same(bl.validated_load_job(spark, folder), folder, bl.VALIDATED_LOAD_SQL)


def test_settlement_on_long_chains_and_loops(spark):
    # Employees made up for the test: a 40-link chain under a rejected head,
    # a clean 3-loop with a tail, and a chain ending at a missing supervisor.
    rows = [(1, None, 1)] + [(i, i - 1, 0) for i in range(2, 42)]
    rows += [(100, 101, 0), (101, 102, 0), (102, 100, 0), (103, 100, 0)]
    rows += [(200, 999, 0), (201, 200, 0)]
    df = spark.createDataFrame(rows, "employee_id long, supervisor_id long, bad int").withColumn(
        "_reasons", F.when(F.col("bad") == 1, F.array(F.lit("enum:employment_type")))
        .otherwise(F.array().cast("array<string>"))).drop("bad")
    got = {r.employee_id: tuple(r._reasons) for r in bl.settle_supervisors(df).collect()}
    assert got[1] == ("enum:employment_type",)
    assert all(got[i] == ("foreign_key:supervisor_id",) for i in range(2, 42))
    assert all(got[i] == () for i in (100, 101, 102, 103))
    assert got[200] == ("foreign_key:supervisor_id",) and got[201] == ("foreign_key:supervisor_id",)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_rows_are_read_once_unless_keys_are_shared(spark, tmp_path):
    schema = "loan_id long, account_number long"
    spark.createDataFrame([(1, 7), (2, None), (3, 8), (None, 7)], schema).write.parquet(str(tmp_path / "unique"))
    spark.createDataFrame([(1, 7), (1, 7), (2, 7), (2, 8)], schema).write.parquet(str(tmp_path / "shared"))
    parents = spark.createDataFrame([(7,)], "account_number long")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if no table were small
    try:
        keyed = bl.judge_keys("loan_info", spark.read.parquet(str(tmp_path / "unique")))
        assert _plan(keyed).count("FileScan") == 1 and "Exchange" not in _plan(keyed)
        assert _plan(bl.judge_reference(keyed, "account_number", parents)).count("FileScan") == 1
        # Rows of shared keys are looked at once more, but the table isn't shuffled to mark them.
        keyed = bl.judge_keys("loan_info", spark.read.parquet(str(tmp_path / "shared")))
        assert _plan(keyed).count("FileScan") == 2 and "SortMergeJoin" not in _plan(keyed)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_null_and_repeated_keys_and_references(spark, monkeypatch):
    # Loans made up for the test.
    rows = [(1, 7), (1, 7), (2, 7), (2, None), (3, None), (4, 9), (None, 7), (None, 7), (5, 8), (5, 8), (5, 8)]
    loans = spark.createDataFrame(rows, "loan_id long, account_number long").coalesce(1)
    parents = {"account_detail": spark.createDataFrame([(7,), (8,)], "account_number long")}
    no_account, no_key = "not_null:account_number", "not_null:loan_id"
    want = [
        (1, 7, []), (1, 7, ["primary_key"]), (2, 7, ["primary_key"]), (2, None, [no_account, "primary_key"]),
        (3, None, [no_account]), (4, 9, ["foreign_key:account_number"]), (None, 7, [no_key, "primary_key"]),
        (None, 7, [no_key, "primary_key"]), (5, 8, []), (5, 8, ["primary_key"]), (5, 8, ["primary_key"]),
    ]
    for sent in (1_000_000, 0):  # few shared keys, and more than are sent to every task
        monkeypatch.setattr(bl, "MOST_SENT_KEYS", sent)
        got = [(r.loan_id, r.account_number, r._reasons) for r in bl.judge("loan_info", loans, parents).collect()]
        assert sorted(map(repr, got)) == sorted(map(repr, want))
    none = bl.judge("loan_info", loans.limit(0), parents)
    assert none.count() == 0
