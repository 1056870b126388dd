"""Integrity rules of the normalized bank model, checked over whole tables.

A transactional database enforces these rules row by row on insert; here
each rule is a set-based Spark job over the stored tables that returns its
violations as ``(table_name, rule, row_key)`` rows.  Row-local rules
(required columns, allowed values, widths and precision, the amount range,
status against end date) are evaluated together in one projection per table,
so each table is scanned once for all of them and nothing is shuffled.  Key
rules (primary key, unique mail id, foreign keys) first reduce the table to
its distinct keys, which is a small shuffle, and only then go back to the
rows, normally through a broadcast, since few keys are involved.

Text comparisons use a case- and accent-insensitive collation in which
spaces still count.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tesserae.functions.text import equals_folded, fold_case_accents, in_folded
from tesserae.operators.joins import join_small
from tesserae.sources.tables import read_table

BANK_TABLES = ("account_detail", "account_transaction", "loan_info", "loan_transaction", "bank_employee")

# Primary key of each table; loan_transaction has none.
PRIMARY_KEYS = {
    "account_detail": "account_number",
    "account_transaction": "transaction_id",
    "loan_info": "loan_id",
    "bank_employee": "employee_id",
}

# Columns the model allows to be NULL; every other column is required.
NULLABLE_COLUMNS = {
    "account_balance", "account_end_date", "loan_amount", "loan_paid_amount", "loan_balance",
    "supervisor_id", "employee_left",
}

# Allowed values of the coded text columns, as declared by the model.
ENUMS = {
    "account_detail": {"account_type": ("savings", "salary"), "account_status": ("active", "inactive")},
    "loan_info": {"loan_type": ("personal_loan", "business_loan")},
    "account_transaction": {
        "transaction_mode": ("net_banking", "cheque", "upi"),
        "transaction_type": ("debit", "withdraw"),
    },
    "bank_employee": {"employment_type": ("permanent", "contract")},
}

# Declared text widths in characters.
TEXT_WIDTHS = {
    "bank_employee": {"first_name": 45, "last_name": 45, "phone_number": 15, "mail_id": 25, "designation": 30},
}

# Declared decimal precision, as the smallest absolute value that no longer fits:
# DECIMAL(10,2) -> 1e8, DECIMAL(15,2) -> 1e13, DECIMAL(5,2) -> 1e3.
DECIMAL_LIMITS = {
    "account_detail": {"account_balance": 10**8, "balance": 10**8},
    "account_transaction": {"transaction_amount": 10**8},
    "loan_transaction": {"loan_paid_amount": 10**8, "next_due_amount": 10**13, "loan_balance": 10**13},
    "loan_info": {"loan_amount": 10**13, "interest_rate": 10**3},
}

# Allowed transaction amount, bounds included.
AMOUNT_RANGE = (100, 50000)

# Foreign keys: (child table, column, parent table, parent key).
FOREIGN_KEYS = (
    ("account_transaction", "account_number", "account_detail", "account_number"),
    ("loan_info", "account_number", "account_detail", "account_number"),
    ("loan_transaction", "loan_id", "loan_info", "loan_id"),
    ("bank_employee", "supervisor_id", "bank_employee", "employee_id"),
)

VIOLATION_COLUMNS = ["table_name", "rule", "row_key"]

# Up to this many keys without a parent, one number each, are sent to every task.
MOST_SENT_KEYS = 1_000_000

ROW_RULE_KINDS = ("not_null", "enum", "type", "range", "status_date", "null_key")


@dataclass(frozen=True)
class BankTables:
    """The five stored bank tables."""

    account_detail: DataFrame
    account_transaction: DataFrame
    loan_info: DataFrame
    loan_transaction: DataFrame
    bank_employee: DataFrame

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> "BankTables":
        return cls(*(read_table(spark, folder, n) for n in BANK_TABLES))


def row_key(table: str) -> Column:
    """The row's key as text; ``loan_id|loan_due_paid_date`` for loan payments."""
    if table == "loan_transaction":
        return F.concat(F.col("loan_id").cast("string"), F.lit("|"),
                        F.date_format("loan_due_paid_date", "yyyy-MM-dd"))
    return F.col(PRIMARY_KEYS[table]).cast("string")


# --------------------------------------------------------------------------
# Row-local rules
# --------------------------------------------------------------------------

def row_rules(table: str, columns: list[str], kinds=ROW_RULE_KINDS) -> list[tuple[str, Column]]:
    """(rule name, violated?) pairs of one table's row-local rules of the given kinds."""
    rules: list[tuple[str, Column]] = []
    if "not_null" in kinds:
        rules += [(f"not_null:{c}", F.col(c).isNull()) for c in columns if c not in NULLABLE_COLUMNS]
    if "null_key" in kinds and table in PRIMARY_KEYS:
        rules.append(("primary_key", F.col(PRIMARY_KEYS[table]).isNull()))
    if "enum" in kinds:
        rules += [
            (f"enum:{c}", F.col(c).isNotNull() & ~in_folded(c, allowed))
            for c, allowed in ENUMS.get(table, {}).items() if c in columns
        ]
    if "type" in kinds:
        rules += [(f"type:{c}", F.length(c) > w) for c, w in TEXT_WIDTHS.get(table, {}).items() if c in columns]
        rules += [(f"type:{c}", F.abs(F.col(c)) >= F.lit(limit))
                  for c, limit in DECIMAL_LIMITS.get(table, {}).items() if c in columns]
    if "range" in kinds and table == "account_transaction" and "transaction_amount" in columns:
        lo, hi = AMOUNT_RANGE
        amount = F.col("transaction_amount")
        rules.append(("range:transaction_amount", (amount < lo) | (amount > hi)))
    if "status_date" in kinds and table == "account_detail" and "account_status" in columns:
        status, end = F.col("account_status"), F.col("account_end_date")
        agrees = (equals_folded(status, "inactive") & end.isNotNull()) | (
            equals_folded(status, "active") & end.isNull()
        )
        rules.append(("status_date", status.isNotNull() & ~agrees))
    return rules


def broken_rules(rules: list[tuple[str, Column]]) -> Column:
    """Array of the names of the rules a row breaks (unknown results pass)."""
    if not rules:
        return F.array().cast("array<string>")
    return F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in rules]))


def row_rule_violations(tables: BankTables, kinds, names=BANK_TABLES) -> DataFrame:
    """Violations of the row-local rules of the given kinds, one scan per table."""
    parts = []
    for name in names:
        df = tables.table(name)
        rules = row_rules(name, df.columns, kinds)
        if not rules:
            continue
        parts.append(
            df.select(F.lit(name).alias("table_name"), F.explode(broken_rules(rules)).alias("rule"),
                      row_key(name).alias("row_key"))
        )
    return _union(parts)


# --------------------------------------------------------------------------
# Key rules
# --------------------------------------------------------------------------

def duplicate_keys(df: DataFrame, key: Column, name: str = "_k") -> DataFrame:
    """Distinct non-NULL key values held by more than one row."""
    counts = df.where(key.isNotNull()).groupBy(key.alias(name)).agg(F.count(F.lit(1)).alias("_n"))
    return counts.where(F.col("_n") > 1).select(name)


def shared_key_violations(df: DataFrame, name: str) -> DataFrame:
    """A violation for every row of table ``name`` whose non-NULL primary key another row has too.

    The key is all that is reported of a row, so it is repeated as often as it
    was counted, in blocks, and the rows themselves aren't needed again.
    """
    key, block = F.col(PRIMARY_KEYS[name]), 1000
    counts = df.where(key.isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
    left = counts.select(key, F.explode(F.sequence("_n", F.lit(1), F.lit(-block))).alias("_left"))
    rows = left.select(key, F.explode(F.array_repeat(F.lit(0), F.least("_left", F.lit(block)).cast("int"))))
    return rows.select(F.lit(name).alias("table_name"), F.lit("primary_key").alias("rule"), row_key(name).alias("row_key"))


def primary_key_violations(tables: BankTables, null_keys: bool = True) -> DataFrame:
    """Every row whose key is NULL or shared with another row, each copy reported.

    ``null_keys=False`` leaves the NULL-key rows to a row-rule pass that
    already scans the tables.
    """
    parts = [shared_key_violations(tables.table(name), name) for name in PRIMARY_KEYS]
    if null_keys:
        parts.append(row_rule_violations(tables, ("null_key",), tuple(PRIMARY_KEYS)))
    return _union(parts)


def mail_duplicates(bank_employee: DataFrame) -> DataFrame:
    """Employees whose mail id equals another row's, ignoring case and accents."""
    folded = bank_employee.withColumn("_mail", fold_case_accents("mail_id"))
    dups = duplicate_keys(folded, F.col("_mail"), "_mail")
    shared = folded.join(dups, "_mail", "left_semi")
    return shared.select(F.lit("bank_employee").alias("table_name"), F.lit("unique:mail_id").alias("rule"),
                         row_key("bank_employee").alias("row_key"))


def missing_parent_keys(child: DataFrame, column: str, parent_keys: DataFrame) -> DataFrame:
    """Distinct non-NULL values of ``child.column`` that are not in ``parent_keys``.

    Both sides' keys go through one aggregate, which reduces them in every map
    task, so a key held by a large share of the rows costs one row per task.
    An anti-join would be moved below the reduction and sort every row.
    """
    refs = child.select(F.col(column).alias("_ref"), F.lit(False).alias("_known"))
    parents = parent_keys.select(F.col(parent_keys.columns[0]).alias("_ref"), F.lit(True).alias("_known"))
    keys = refs.union(parents).where(F.col("_ref").isNotNull()).groupBy("_ref").agg(F.bool_or("_known").alias("_known"))
    return keys.where(~F.col("_known")).select("_ref")


def orphan_rows(tables: BankTables) -> DataFrame:
    """Rows referring to a parent key that does not exist, self-references included."""
    parts = []
    for child, column, parent, parent_key in FOREIGN_KEYS:
        child_df = tables.table(child)
        missing = missing_parent_keys(child_df, column, tables.table(parent).select(parent_key))
        rows = join_small(child_df, missing, F.col(column) == F.col("_ref"), "left_semi", MOST_SENT_KEYS)
        parts.append(rows.select(F.lit(child).alias("table_name"), F.lit(f"foreign_key:{column}").alias("rule"),
                                 row_key(child).alias("row_key")))
    return _union(parts)


def blocked_parent_changes(account_detail: DataFrame, account_transaction: DataFrame,
                           loan_info: DataFrame) -> DataFrame:
    """Child rows that stop deleting the inactive accounts.

    Referenced keys may be neither deleted nor changed, so every transaction
    or loan pointing at an account about to be deleted blocks the change.
    """
    deleted = account_detail.where(equals_folded("account_status", "inactive")).select(
        F.col("account_number").alias("parent_key")
    ).distinct()
    txns = account_transaction.join(deleted, F.col("account_number") == F.col("parent_key"), "inner").select(
        F.lit("account_transaction").alias("child_table"), F.col("transaction_id").alias("child_key"), "parent_key"
    )
    loans = loan_info.join(deleted, F.col("account_number") == F.col("parent_key"), "inner").select(
        F.lit("loan_info").alias("child_table"), F.col("loan_id").alias("child_key"), "parent_key"
    )
    return txns.unionByName(loans)


# --------------------------------------------------------------------------
# The whole model
# --------------------------------------------------------------------------

def table_violations(tables: BankTables, name: str) -> DataFrame:
    """Every rule violation of one table's rows.

    Shared primary keys are reported from their counts.  Mail ids held twice
    and references without a parent are first reduced to small key sets; each
    set is attached to the rows by a left join that sends it to every task if
    it is small, so the rows are not shuffled.  Then the row-local rules and
    the attached flags are exploded together.
    """
    df = tables.table(name)
    rules = row_rules(name, df.columns, ("not_null", "null_key", "enum", "type", "range", "status_date"))
    rows = df
    if name == "bank_employee":
        rows = rows.withColumn("_mail", fold_case_accents("mail_id"))
        shared_mail = duplicate_keys(rows, F.col("_mail"), "_mail").withColumn("_mail_dup", F.lit(True))
        rows = rows.join(shared_mail, "_mail", "left")
        rules.append(("unique:mail_id", F.col("_mail_dup").isNotNull()))
    for i, (child, column, parent, parent_key) in enumerate(FOREIGN_KEYS):
        if child != name:
            continue
        missing = missing_parent_keys(df, column, tables.table(parent).select(parent_key))
        rows = join_small(rows, missing.select(F.col("_ref").alias(f"_ref{i}")), F.col(column) == F.col(f"_ref{i}"),
                          "left", MOST_SENT_KEYS)
        rules.append((f"foreign_key:{column}", F.col(f"_ref{i}").isNotNull()))
    found = rows.select(F.lit(name).alias("table_name"), F.explode(broken_rules(rules)).alias("rule"),
                        row_key(name).alias("row_key"))
    return found.unionByName(shared_key_violations(df, name)) if name in PRIMARY_KEYS else found


def rule_violations(tables: BankTables) -> DataFrame:
    """Every violation of every rule of the model, duplicates kept."""
    return _union([table_violations(tables, name) for name in BANK_TABLES])


def integrity_summary(violations: DataFrame) -> DataFrame:
    """Violations and distinct offending keys per (table, rule).

    Two plain aggregations: first per (table, rule, key), which collapses
    repeated keys in every task, then per (table, rule).
    """
    per_key = violations.groupBy("table_name", "rule", "row_key").agg(F.count(F.lit(1)).alias("_n"))
    return per_key.groupBy("table_name", "rule").agg(
        F.sum("_n").cast("long").alias("violations"), F.count("row_key").alias("distinct_keys")
    )


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), parts)


# --------------------------------------------------------------------------
# Jobs over a folder of tables
# --------------------------------------------------------------------------

def not_null_violations_job(spark: SparkSession, folder: str) -> DataFrame:
    return row_rule_violations(BankTables.read(spark, folder), ("not_null",))


def primary_key_violations_job(spark: SparkSession, folder: str) -> DataFrame:
    return primary_key_violations(BankTables.read(spark, folder))


def mail_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    return mail_duplicates(read_table(spark, folder, "bank_employee"))


def orphan_rows_job(spark: SparkSession, folder: str) -> DataFrame:
    return orphan_rows(BankTables.read(spark, folder))


def blocked_parent_changes_job(spark: SparkSession, folder: str) -> DataFrame:
    return blocked_parent_changes(read_table(spark, folder, "account_detail"),
                                  read_table(spark, folder, "account_transaction"),
                                  read_table(spark, folder, "loan_info"))


def enum_violations_job(spark: SparkSession, folder: str) -> DataFrame:
    return row_rule_violations(BankTables.read(spark, folder), ("enum",))


def type_violations_job(spark: SparkSession, folder: str) -> DataFrame:
    return row_rule_violations(BankTables.read(spark, folder), ("type",))


def amount_violations_job(spark: SparkSession, folder: str) -> DataFrame:
    return row_rule_violations(BankTables.read(spark, folder), ("range",), ("account_transaction",))


def status_date_violations_job(spark: SparkSession, folder: str) -> DataFrame:
    return row_rule_violations(BankTables.read(spark, folder), ("status_date",), ("account_detail",))


def rule_violations_job(spark: SparkSession, folder: str) -> DataFrame:
    return rule_violations(BankTables.read(spark, folder))


def integrity_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    return integrity_summary(rule_violations(BankTables.read(spark, folder)))


# --------------------------------------------------------------------------
# Cross-check SQL (DuckDB dialect).  Case- and accent-insensitive comparison is
# written lower(strip_accents(x)).
# --------------------------------------------------------------------------

def _fold_sql(x: str) -> str:
    return f"lower(strip_accents({x}))"


_KEY_SQL = {
    "account_detail": "CAST(account_number AS VARCHAR)",
    "account_transaction": "CAST(transaction_id AS VARCHAR)",
    "loan_info": "CAST(loan_id AS VARCHAR)",
    "loan_transaction": "CAST(loan_id AS VARCHAR) || '|' || strftime(loan_due_paid_date, '%Y-%m-%d')",
    "bank_employee": "CAST(employee_id AS VARCHAR)",
}

_REQUIRED_SQL_COLUMNS = {
    "account_detail": ["account_number", "branch_id", "customer_id", "account_type", "account_status",
                       "account_start_date", "balance"],
    "account_transaction": ["transaction_id", "account_number", "transaction_mode", "transaction_date",
                            "transaction_type", "transaction_amount"],
    "loan_info": ["loan_id", "account_number", "loan_type", "loan_issue_date", "interest_rate",
                  "loan_closure_date"],
    "loan_transaction": ["loan_id", "loan_due_paid_date", "next_due_date", "next_due_amount"],
    "bank_employee": ["employee_id", "first_name", "last_name", "date_of_birth", "designation",
                      "employment_type", "branch_id", "employee_hire", "phone_number", "mail_id",
                      "latest_update"],
}


def _select_sql(table: str, rule: str, where: str) -> str:
    return f"SELECT '{table}' AS table_name, '{rule}' AS rule, {_KEY_SQL[table]} AS row_key FROM {table} WHERE {where}"


NOT_NULL_VIOLATIONS_SQL = "\nUNION ALL\n".join(
    _select_sql(t, f"not_null:{c}", f"{c} IS NULL") for t, cols in _REQUIRED_SQL_COLUMNS.items() for c in cols
)

PRIMARY_KEY_VIOLATIONS_SQL = "\nUNION ALL\n".join(
    _select_sql(t, "primary_key", f"{k} IS NULL OR {k} IN (SELECT {k} FROM {t} GROUP BY {k} HAVING count(*) > 1)")
    for t, k in [("account_detail", "account_number"), ("account_transaction", "transaction_id"),
                 ("loan_info", "loan_id"), ("bank_employee", "employee_id")]
)

MAIL_DUPLICATES_SQL = _select_sql(
    "bank_employee", "unique:mail_id",
    f"mail_id IS NOT NULL AND {_fold_sql('mail_id')} IN (SELECT {_fold_sql('mail_id')} FROM bank_employee "
    f"WHERE mail_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)",
)

ORPHAN_ROWS_SQL = "\nUNION ALL\n".join(
    _select_sql(c, f"foreign_key:{col}",
                f"{col} IS NOT NULL AND {col} NOT IN (SELECT {pk} FROM {p} WHERE {pk} IS NOT NULL)")
    for c, col, p, pk in [("account_transaction", "account_number", "account_detail", "account_number"),
                          ("loan_info", "account_number", "account_detail", "account_number"),
                          ("loan_transaction", "loan_id", "loan_info", "loan_id"),
                          ("bank_employee", "supervisor_id", "bank_employee", "employee_id")]
)

BLOCKED_PARENT_CHANGES_SQL = f"""
WITH deleted AS (SELECT DISTINCT account_number FROM account_detail WHERE {_fold_sql('account_status')} = 'inactive')
SELECT 'account_transaction' AS child_table, t.transaction_id AS child_key, t.account_number AS parent_key
FROM account_transaction t JOIN deleted d ON t.account_number = d.account_number
UNION ALL
SELECT 'loan_info', l.loan_id, l.account_number FROM loan_info l JOIN deleted d ON l.account_number = d.account_number
"""

ENUM_VIOLATIONS_SQL = "\nUNION ALL\n".join(
    _select_sql(t, f"enum:{c}", f"{c} IS NOT NULL AND {_fold_sql(c)} NOT IN ({allowed})")
    for t, c, allowed in [
        ("account_detail", "account_type", "'savings', 'salary'"),
        ("account_detail", "account_status", "'active', 'inactive'"),
        ("loan_info", "loan_type", "'personal_loan', 'business_loan'"),
        ("account_transaction", "transaction_mode", "'net_banking', 'cheque', 'upi'"),
        ("account_transaction", "transaction_type", "'debit', 'withdraw'"),
        ("bank_employee", "employment_type", "'permanent', 'contract'"),
    ]
)

TYPE_VIOLATIONS_SQL = "\nUNION ALL\n".join(
    [_select_sql("bank_employee", f"type:{c}", f"length({c}) > {w}")
     for c, w in [("first_name", 45), ("last_name", 45), ("phone_number", 15), ("mail_id", 25), ("designation", 30)]]
    + [_select_sql(t, f"type:{c}", f"abs({c}) >= {lim}")
       for t, c, lim in [("account_detail", "account_balance", "100000000"), ("account_detail", "balance", "100000000"),
                         ("account_transaction", "transaction_amount", "100000000"),
                         ("loan_transaction", "loan_paid_amount", "100000000"),
                         ("loan_transaction", "next_due_amount", "10000000000000"),
                         ("loan_transaction", "loan_balance", "10000000000000"),
                         ("loan_info", "loan_amount", "10000000000000"), ("loan_info", "interest_rate", "1000")]]
)

AMOUNT_VIOLATIONS_SQL = _select_sql(
    "account_transaction", "range:transaction_amount", "transaction_amount < 100 OR transaction_amount > 50000"
)

STATUS_DATE_VIOLATIONS_SQL = _select_sql(
    "account_detail", "status_date",
    f"account_status IS NOT NULL AND NOT (({_fold_sql('account_status')} = 'inactive' AND account_end_date IS NOT NULL)"
    f" OR ({_fold_sql('account_status')} = 'active' AND account_end_date IS NULL))",
)

RULE_VIOLATIONS_SQL = "\nUNION ALL\n".join([
    NOT_NULL_VIOLATIONS_SQL, PRIMARY_KEY_VIOLATIONS_SQL, MAIL_DUPLICATES_SQL, ORPHAN_ROWS_SQL,
    ENUM_VIOLATIONS_SQL, TYPE_VIOLATIONS_SQL, AMOUNT_VIOLATIONS_SQL, STATUS_DATE_VIOLATIONS_SQL,
])

INTEGRITY_SUMMARY_SQL = f"""
SELECT table_name, rule, count(*) AS violations, count(DISTINCT row_key) AS distinct_keys
FROM ({RULE_VIOLATIONS_SQL}) v GROUP BY table_name, rule
"""
