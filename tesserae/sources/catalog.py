"""Catalog setup for the normalized bank model: typed, commented tables.

Spark's Parquet tables keep the declared types and comments but do not
enforce keys or CHECK rules; those are verified by the jobs in
:mod:`tesserae.plans.integrity` and enforced by :mod:`tesserae.plans.bank_load`.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tesserae.plans.integrity import NULLABLE_COLUMNS, BankTables
from tesserae.session import fresh_folder

# The normalized bank model under its final table names: (name, comment, columns).
BANK_MODEL = (
    ("bank_customer", "Customer identity",
     "customer_id BIGINT NOT NULL, first_name VARCHAR(50) NOT NULL, last_name VARCHAR(50) NOT NULL, "
     "date_of_birth DATE NOT NULL"),
    ("bank_branch", "Bank branches",
     "branch_id BIGINT NOT NULL, branch_name VARCHAR(50) NOT NULL, branch_address VARCHAR(255) NOT NULL, "
     "city VARCHAR(50) NOT NULL, state VARCHAR(50) NOT NULL, zip_code VARCHAR(10) NOT NULL"),
    ("account_detail", "Accounts; status active or inactive, end date only when inactive",
     "account_number BIGINT NOT NULL, branch_id BIGINT NOT NULL, customer_id BIGINT NOT NULL, "
     "account_type VARCHAR(10) NOT NULL COMMENT 'savings or salary', "
     "account_status VARCHAR(10) NOT NULL COMMENT 'active or inactive', account_balance DECIMAL(10,2), "
     "account_start_date DATE NOT NULL, account_end_date DATE, balance DECIMAL(10,2) NOT NULL"),
    ("loan_info", "Loans issued against an account",
     "loan_id BIGINT NOT NULL, account_number BIGINT NOT NULL, "
     "loan_type VARCHAR(15) NOT NULL COMMENT 'personal_loan or business_loan', loan_amount DECIMAL(15,2), "
     "loan_issue_date DATE NOT NULL, interest_rate DECIMAL(5,2) NOT NULL, loan_closure_date DATE NOT NULL"),
    ("account_transaction", "Account transactions; amount from 100 to 50000",
     "transaction_id BIGINT NOT NULL, account_number BIGINT NOT NULL, "
     "transaction_mode VARCHAR(15) NOT NULL COMMENT 'net_banking, cheque or upi', "
     "transaction_date TIMESTAMP_NTZ NOT NULL, transaction_type VARCHAR(10) NOT NULL COMMENT 'debit or withdraw', "
     "transaction_amount DECIMAL(10,2) NOT NULL"),
    ("bank_employee", "Employee identity and supervisor",
     "employee_id BIGINT NOT NULL, first_name VARCHAR(45) NOT NULL, last_name VARCHAR(45) NOT NULL, "
     "date_of_birth DATE NOT NULL, supervisor_id BIGINT"),
    ("employee_designation", "Employee designations",
     "designation_id BIGINT NOT NULL, designation_name VARCHAR(30) NOT NULL"),
    ("bank_employee_detail", "Employment details; mail id unique",
     "employee_id BIGINT NOT NULL, designation_id BIGINT NOT NULL, branch_id BIGINT NOT NULL, "
     "employee_hire DATE NOT NULL, employment_type VARCHAR(10) NOT NULL COMMENT 'permanent or contract', "
     "employee_left DATE, phone_number VARCHAR(15) NOT NULL, employee_address VARCHAR(255) NOT NULL, "
     "city VARCHAR(50) NOT NULL, state VARCHAR(50) NOT NULL, zip_code VARCHAR(10) NOT NULL, "
     "mail_id VARCHAR(25) NOT NULL, latest_update DATE NOT NULL"),
    ("customer_designation", "Customer designations",
     "designation_id BIGINT NOT NULL, designation_name VARCHAR(50) NOT NULL"),
    ("bank_customer_detail", "Customer details",
     "customer_id BIGINT NOT NULL, designation_id BIGINT NOT NULL, salary DECIMAL(15,2) NOT NULL, "
     "company_name VARCHAR(50) NOT NULL, customer_mail_id VARCHAR(100) NOT NULL, "
     "phone_number VARCHAR(15) NOT NULL, customer_address VARCHAR(255) NOT NULL, city VARCHAR(50) NOT NULL, "
     "state VARCHAR(50) NOT NULL, zip_code VARCHAR(10) NOT NULL, latest_update DATE NOT NULL"),
    ("loan_transaction", "Loan payments; no key",
     "loan_id BIGINT NOT NULL, loan_due_paid_date DATE NOT NULL, loan_paid_amount DECIMAL(10,2), "
     "next_due_date DATE NOT NULL, next_due_amount DECIMAL(15,2) NOT NULL, loan_balance DECIMAL(15,2)"),
    ("deposit", "Deposits held on an account",
     "deposit_id BIGINT NOT NULL, account_number BIGINT NOT NULL, "
     "deposit_type VARCHAR(10) NOT NULL COMMENT 'fixed or recurring', deposit_period INT NOT NULL"),
    ("deposit_history", "Deposit amounts and status; closed date only when closed",
     "deposit_id BIGINT NOT NULL, deposit_amount DECIMAL(15,2) NOT NULL, deposit_date DATE NOT NULL, "
     "deposit_status VARCHAR(10) NOT NULL COMMENT 'active or closed', deposit_closed_date DATE"),
    ("contract_employee", "Contract employees",
     "contract_id BIGINT NOT NULL, contract_start DATE, contract_end DATE, employee_id BIGINT NOT NULL"),
)

# Property of the tables created here.
OWN_TABLE = "tesserae.bank_model"

# Given tables loaded into the model, with the rows that fit the declared types.
LOADABLE = ("account_detail", "loan_info", "account_transaction", "loan_transaction", "bank_employee")


def create_bank_tables(spark: SparkSession, database: str, location: str) -> list[str]:
    """Create the database if it is missing and every model table anew, empty.

    New tables get new folders below ``location`` and carry the property
    :data:`OWN_TABLE`.  An older table that has it is dropped from the catalog,
    which leaves its files in place; any other table of a model table's name is
    kept under a new name.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} COMMENT 'Normalized bank model' LOCATION '{location}'")
    run = uuid.uuid4().hex[:8]
    for name, comment, columns in BANK_MODEL:
        table = f"{database}.{name}"
        if spark.catalog.tableExists(table):
            properties = {row["key"] for row in spark.sql(f"SHOW TBLPROPERTIES {table}").collect()}
            if OWN_TABLE in properties and spark.catalog.getTable(table).tableType == "EXTERNAL":
                spark.sql(f"DROP TABLE {table}")
            else:
                rename_table(spark, database, name, f"{name}_before_{run}")
        spark.sql(f"CREATE TABLE {table} ({columns}) USING parquet COMMENT '{comment}'"
                  f" TBLPROPERTIES ('{OWN_TABLE}' = 'true')"
                  f" LOCATION '{location.rstrip('/')}/{name}-{run}'")
    return [name for name, _, _ in BANK_MODEL]


def insert_select(df: DataFrame, table: str, columns: list[str]) -> None:
    """Append ``df``'s rows to the named ``columns`` of ``table``; other columns get NULL."""
    spark = df.sparkSession
    view = f"_insert_{abs(hash((table, tuple(columns)))):x}"
    df.createOrReplaceTempView(view)
    try:
        spark.sql(f"INSERT INTO {table} ({', '.join(columns)}) SELECT * FROM {view}")
    finally:
        spark.catalog.dropTempView(view)


def rename_table(spark: SparkSession, database: str, old: str, new: str) -> None:
    """Rename a table of ``database``, keeping its rows."""
    spark.sql(f"ALTER TABLE {database}.{old} RENAME TO {database}.{new}")


def load_fitting_rows(spark: SparkSession, database: str, tables: BankTables) -> None:
    """Insert the given rows whose values fit the declared types and required columns.

    Values that would need truncation or that are NULL in a required column
    are left out here; :mod:`tesserae.plans.bank_load` reports why.
    """
    def load(name: str) -> None:
        target = spark.table(f"{database}.{name}")
        source = tables.table(name)
        fits = []
        for field in target.schema.fields:
            c = F.col(field.name)
            if field.name not in NULLABLE_COLUMNS:
                fits.append(c.isNotNull())
            type_name = field.dataType.simpleString()
            if type_name.startswith("decimal"):
                fits.append(c.isNull() | c.try_cast(type_name).isNotNull())
            elif type_name.startswith(("varchar", "char")):
                width = int(type_name[type_name.index("(") + 1:-1])
                fits.append(c.isNull() | (F.length(c) <= width))
        rows = source.where(reduce(lambda a, b: a & b, fits)).select(*[f.name for f in target.schema.fields])
        rows.write.insertInto(f"{database}.{name}")

    # Each table is an independent insert job; submitted together they can run side by side.
    with ThreadPoolExecutor(max_workers=len(LOADABLE)) as pool:
        list(pool.map(load, LOADABLE))


def bank_table_setup(spark: SparkSession, tables: BankTables, database: str, location: str) -> DataFrame:
    """Create the model's tables anew, load the fitting rows, and list each table.

    ``rows`` were loaded and ``left_out`` given rows did not fit the declared
    types or lack a required value; together they are all given rows.
    """
    names = create_bank_tables(spark, database, location)
    load_fitting_rows(spark, database, tables)
    n = F.count(F.lit(1))
    loaded = [spark.table(f"{database}.{name}").agg(n.alias("rows")).withColumn("table_name", F.lit(name)) for name in names]
    given = [tables.table(name).agg(n.alias("_given")).withColumn("table_name", F.lit(name)) for name in LOADABLE]
    counts = reduce(DataFrame.unionByName, loaded).join(reduce(DataFrame.unionByName, given), "table_name", "left")
    return counts.select("table_name", "rows", F.coalesce(F.col("_given") - F.col("rows"), F.lit(0)).alias("left_out"))


def bank_table_setup_job(spark: SparkSession, folder: str) -> DataFrame:
    location = fresh_folder(spark, "bank_db")
    database = "bank_" + location.rsplit("-", 1)[-1][:12]
    return bank_table_setup(spark, BankTables.read(spark, folder), database, location)
