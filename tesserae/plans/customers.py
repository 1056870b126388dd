"""Bank customers: their whole position, and the move from the flat to the normalized model."""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tesserae.operators.frames import spread
from tesserae.operators.ordering import row_index
from tesserae.plans.banking import MONEY, signed_amount
from tesserae.sources.tables import read_table


def customer_position(accounts: DataFrame, txns: DataFrame, loans: DataFrame, payments: DataFrame) -> DataFrame:
    """Accounts, current balance, loans and outstanding debt of each customer.

    Transactions and payments are summed per account and per loan before they
    meet the accounts, so a busy account never travels whole.  Accounts with an
    unknown opening amount and loans with an unknown principal are left out of
    the sums; a customer without any known balance has none.
    """
    moved = (
        spread(txns, "account_number", "transaction_id").groupBy("account_number", "transaction_id").agg(F.first(signed_amount()).alias("_amount"))
        .groupBy("account_number").agg(F.sum("_amount").alias("_moved"))
    )
    paid = payments.groupBy("loan_id").agg(F.sum("loan_paid_amount").alias("_paid"))
    owed = F.col("loan_amount") - F.coalesce("_paid", F.lit(0))
    debts = loans.join(paid, "loan_id", "left").groupBy("account_number").agg(
        F.count(F.lit(1)).alias("_loans"), F.sum(owed).alias("_debt"))
    per_account = accounts.join(moved, "account_number", "left").join(debts, "account_number", "left")
    balance = F.col("account_balance") + F.coalesce("_moved", F.lit(0))
    return per_account.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("accounts"), F.sum(balance).cast(MONEY).alias("balance"),
        F.coalesce(F.sum("_loans"), F.lit(0)).alias("loans"),
        F.coalesce(F.sum("_debt"), F.lit(0)).cast(MONEY).alias("debt"),
    ).withColumn("net_position", (F.col("balance") - F.col("debt")).cast(MONEY))


def customer_position_job(spark: SparkSession, folder: str) -> DataFrame:
    tables = ("account_detail", "account_transaction", "loan_info", "loan_transaction")
    return customer_position(*(read_table(spark, folder, name) for name in tables))


CUSTOMER_POSITION_SQL = """
WITH t AS (SELECT DISTINCT ON (transaction_id) account_number, transaction_amount,
                  lower(strip_accents(transaction_type)) AS kind FROM account_transaction),
     a AS (SELECT customer_id, account_number, account_balance + coalesce((
                      SELECT sum(CASE kind WHEN 'deposit' THEN transaction_amount WHEN 'withdraw' THEN -transaction_amount END)
                      FROM t WHERE t.account_number = d.account_number), 0) AS balance
           FROM account_detail d),
     l AS (SELECT a.customer_id, loan_amount - coalesce((
                      SELECT sum(loan_paid_amount) FROM loan_transaction p WHERE p.loan_id = i.loan_id), 0) AS debt
           FROM loan_info i JOIN account_detail a ON a.account_number = i.account_number),
     b AS (SELECT customer_id, count(*) AS accounts, sum(balance) AS balance FROM a GROUP BY customer_id),
     o AS (SELECT customer_id, count(*) AS loans, sum(debt) AS debt FROM l GROUP BY customer_id)
SELECT b.customer_id, accounts, balance, coalesce(loans, 0) AS loans, coalesce(debt, 0) AS debt,
       balance - coalesce(debt, 0) AS net_position
FROM b LEFT JOIN o ON o.customer_id IS NOT DISTINCT FROM b.customer_id
"""


def normalize_customers(customers: DataFrame, accounts: DataFrame, loans: DataFrame) -> dict[str, DataFrame]:
    """Split flat customers, accounts and loans into the normalized model's tables.

    In the flat model branches and loans belong to customers.  In the
    normalized one each account carries its customer's branch, and each loan
    belongs to its customer's account with the smallest number.  Rows without a
    match stay, with NULL in its place; nothing is dropped or repaired.
    """
    names = customers.select(F.col("designation").alias("designation_name")).dropna().distinct()
    designation = row_index(names, ["designation_name"], name="designation_id", start=1).select(
        F.col("designation_id").cast("long"), "designation_name")
    detail = customers.join(designation, F.col("designation") == F.col("designation_name"), "left").select(
        "customer_id", "designation_id", "salary", "company_name", "customer_mail_id", "phone_number",
        "customer_address", "city", "state", "zip_code", "latest_update")
    placed = accounts.join(customers.select("customer_id", "branch_id"), "customer_id", "left").select(
        "account_number", "branch_id", "customer_id", "account_type", "account_status",
        F.lit(None).cast("decimal(12,2)").alias("account_balance"), "account_start_date", "account_end_date", "balance")
    main_account = accounts.groupBy("customer_id").agg(F.min("account_number").alias("account_number"))
    moved = loans.join(main_account, "customer_id", "left").select(
        "loan_id", "account_number", "loan_type", "loan_amount", "loan_issue_date", "interest_rate",
        F.col("due_date").alias("loan_closure_date"))
    return {
        "bank_customer": customers.select("customer_id", "first_name", "last_name", "date_of_birth"),
        "customer_designation": designation, "bank_customer_detail": detail,
        "account_detail": placed, "loan_info": moved,
    }


def migrate_bank_model(customers: DataFrame, accounts: DataFrame, loans: DataFrame, folder: str) -> DataFrame:
    """Write a new version of the normalized tables below ``folder`` and return its loans.

    The version counts once it is listed, which happens last.  So all tables
    change at once, a migration that broke off changes none, and one that runs
    again leaves the same tables.  Older versions stay in place.
    """
    spark = loans.sparkSession
    tables = normalize_customers(customers, accounts, loans)
    version = uuid.uuid4().hex

    def write(name: str) -> None:
        tables[name].write.mode("errorifexists").parquet(f"{folder}/{version}/{name}")

    with ThreadPoolExecutor(max_workers=len(tables)) as pool:
        list(pool.map(write, tables))
    finished = spark.range(1, numPartitions=1).select(F.lit(version).alias("version"), F.current_timestamp().alias("finished"))
    finished.write.mode("append").parquet(f"{folder}/versions")
    return migrated_table(spark, folder, "loan_info")


def migrated_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A normalized table in the newest version that :func:`migrate_bank_model` finished."""
    newest = spark.read.parquet(f"{folder}/versions").orderBy(F.desc("finished"), "version").first()
    return spark.read.parquet(f"{folder}/{newest['version']}/{name}")
