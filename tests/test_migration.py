import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tesserae.plans.customers import migrate_bank_model, migrated_table


@pytest.fixture
def flat(spark):
    """Made-up customers, accounts and loans in the flat model."""
    person = ("first_name", "last_name", "company_name", "customer_mail_id", "phone_number", "customer_address", "city", "state", "zip_code")
    customers = spark.createDataFrame([(1, 10, "Clerk"), (2, 20, "Cook"), (3, 20, None)], "customer_id long, branch_id long, designation string")
    customers = customers.withColumns({name: F.lit("x") for name in person}).withColumns(
        {"date_of_birth": F.current_date(), "latest_update": F.current_date(), "salary": F.lit(1)})
    accounts = spark.createDataFrame([(5, 1), (6, 1), (7, 2), (8, 9)], "account_number long, customer_id long").withColumns(
        {name: F.lit("x") for name in ("account_type", "account_status", "account_start_date", "account_end_date", "balance")})
    loans = spark.createDataFrame([(50, 1), (51, 3), (52, None)], "loan_id long, customer_id long").withColumns(
        {name: F.lit("x") for name in ("loan_type", "loan_amount", "loan_issue_date", "interest_rate", "due_date")})
    return customers, accounts, loans


def test_migration_can_be_repeated_and_may_break_off(spark, flat, tmp_path):
    folder, names = str(tmp_path / "model"), ("bank_customer", "customer_designation", "bank_customer_detail", "account_detail", "loan_info")

    def tables():
        return {name: sorted(map(repr, migrated_table(spark, folder, name).collect())) for name in names}

    loans = migrate_bank_model(*flat, folder)
    assert sorted((row.loan_id, row.account_number) for row in loans.collect()) == [(50, 5), (51, None), (52, None)]
    before = tables()
    assert [len(before[name]) for name in names] == [3, 2, 3, 4, 3]
    migrate_bank_model(*flat, folder)
    assert tables() == before
    broken = flat[2].withColumn("loan_type", F.raise_error(F.lit("lost")).cast("string"))
    with pytest.raises(PySparkException):
        migrate_bank_model(flat[0].limit(1), flat[1], broken, folder)
    assert tables() == before
