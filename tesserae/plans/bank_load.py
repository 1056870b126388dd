"""Validated load of the bank tables: admit rows that satisfy the whole model,
quarantine the rest with their reasons.

The rules are those of :mod:`tesserae.plans.integrity`, adjusted for loading:

* rows sharing a key are rejected as ``primary_key``, except that when all
  copies are identical one copy is judged like any other row;
* among employees with equal mail ids (ignoring case and accents) the one
  with the smallest employee_id is judged normally, the others are rejected
  as ``unique:mail_id``;
* a foreign key must name an *admitted* parent, so parents are decided
  before children, and rejecting a supervisor rejects those reporting to
  them, repeated until nothing changes.

No table is saved whole on the way: children read the admitted keys of their
parents from the written output.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tesserae.functions.text import fold_case_accents
from tesserae.operators.joins import join_small
from tesserae.plans.integrity import (
    BANK_TABLES, MOST_SENT_KEYS, PRIMARY_KEYS, BankTables, broken_rules, duplicate_keys, row_key, row_rules,
)
from tesserae.session import fresh_folder, materialize

_ROW_KINDS = ("not_null", "enum", "type", "range", "status_date", "null_key")


def _with_row_reasons(name: str, df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    rules = row_rules(name, columns or df.columns, _ROW_KINDS)
    return df.withColumn("_reasons", broken_rules(rules))


def _add_reason(df: DataFrame, flag, rule: str) -> DataFrame:
    extra = F.when(flag, F.array(F.lit(rule))).otherwise(F.array().cast("array<string>"))
    return df.withColumn("_reasons", F.concat("_reasons", extra))


def judge_keys(name: str, df: DataFrame) -> DataFrame:
    """Rows with their row-rule reasons and the primary-key decision.

    Keys held by several rows are found first, from the key column alone.
    Normally there are none, and then the rows need no second look.  Else a
    second aggregate describes just the rows of those keys (whether all copies
    are identical, and the scan-time id of the first copy), and that table is
    tagged onto the rows in one pass.  Up to ``MOST_SENT_KEYS`` such keys are
    sent to every task, so the rows aren't shuffled.  Every copy stays in
    the task that read it: of identical copies the first is judged like any
    row and the others are rejected, and copies that differ are all rejected.
    """
    columns = df.columns
    if name not in PRIMARY_KEYS:
        return _with_row_reasons(name, df)
    key = PRIMARY_KEYS[name]
    dups = materialize(duplicate_keys(df, F.col(key), key))
    shared = dups.count()
    if not shared:
        return _with_row_reasons(name, df)
    sent = F.broadcast if shared <= MOST_SENT_KEYS else lambda side: side
    # Ids are assigned at the scan, so a recomputed task assigns the same ones.
    rows = df.withColumn("_rid", F.monotonically_increasing_id())
    packed = F.struct(*[F.col(c) for c in columns])
    stats = (
        rows.join(sent(dups), key, "left_semi").groupBy(key).agg(
            F.min(packed).alias("_lo"), F.max(packed).alias("_hi"), F.min("_rid").alias("_first"))
        .select(key, F.col("_lo").eqNullSafe(F.col("_hi")).alias("_same"), "_first")
    )
    tagged = rows.join(sent(stats), key, "left")
    rejected = F.col("_same").isNotNull() & ~(F.col("_same") & (F.col("_rid") == F.col("_first")))
    judged = _add_reason(_with_row_reasons(name, tagged, columns), rejected, "primary_key")
    return judged.drop("_rid", "_same", "_first")


def judge_mail(df: DataFrame) -> DataFrame:
    """Reject all but the smallest employee_id of each group of equal mail ids."""
    folded = df.withColumn("_mail", fold_case_accents("mail_id"))
    groups = (
        folded.where(F.col("mail_id").isNotNull()).groupBy("_mail")
        .agg(F.count(F.lit(1)).alias("_n"), F.min("employee_id").alias("_first"))
        .where(F.col("_n") > 1).select("_mail", "_first")
    )
    flagged = join_small(folded, groups, "_mail", "left")
    loser = F.col("_first").isNotNull() & ~F.col("employee_id").eqNullSafe(F.col("_first"))
    return _add_reason(flagged, loser, "unique:mail_id").drop("_mail", "_first")


def judge_reference(df: DataFrame, column: str, admitted_parents: DataFrame) -> DataFrame:
    """Reject rows whose non-NULL ``column`` names no admitted parent key.

    The admitted keys, each held once by ``admitted_parents``, are joined to the
    rows themselves, so the references need no pass of their own.
    """
    parents = admitted_parents.select(F.col(admitted_parents.columns[0]).alias("_ref"))
    flagged = df.join(parents, F.col(column) == F.col("_ref"), "left")
    return _add_reason(flagged, F.col(column).isNotNull() & F.col("_ref").isNull(), f"foreign_key:{column}").drop("_ref")


def admitted_keys(judged: DataFrame, key: str) -> DataFrame:
    return judged.where(F.size("_reasons") == 0).select(key).distinct()


def settle_supervisors(judged: DataFrame) -> DataFrame:
    """Reject employees whose supervisor is not admitted, repeated until nothing changes.

    An employee without other reasons is admitted when its chain of
    supervisors, followed upward, reaches the top (a NULL supervisor) or
    closes a loop without meeting an employee that is missing or rejected.
    The chains are resolved by pointer jumping: every unresolved employee
    keeps a pointer up its chain; each round it takes over its target's
    verdict, or jumps to its target's pointer, so a chain of length d is
    settled in about log2(d) rounds.  Rounds stop when one resolves nothing;
    what is still open then lies on or below a loop of clean employees and
    is admitted.  The ids to settle and each round's ids are checkpointed, so
    the employees aren't judged again for them.
    """
    clean = materialize(judged.where(F.size("_reasons") == 0).select("employee_id", "supervisor_id").distinct())
    ids = clean.select(F.col("employee_id").alias("_t"))
    sup = F.col("supervisor_id")
    state = materialize(clean.join(ids, sup == F.col("_t"), "left").select(
        "employee_id",
        F.when(sup.isNull(), F.lit("good")).when(F.col("_t").isNull(), F.lit("bad")).alias("status"),
        F.when(sup.isNotNull() & F.col("_t").isNotNull(), sup).alias("ptr"),
    ))
    still_open = state.where(F.col("status").isNull()).count()
    while still_open:
        target = state.select(F.col("employee_id").alias("_t"), F.col("status").alias("_ts"),
                              F.col("ptr").alias("_tp"))
        stepped = state.where(F.col("status").isNull()).join(target, F.col("ptr") == F.col("_t"), "left").select(
            "employee_id", F.col("_ts").alias("status"), F.when(F.col("_ts").isNull(), F.col("_tp")).alias("ptr"))
        state = materialize(state.where(F.col("status").isNotNull()).unionByName(stepped))
        now_open = state.where(F.col("status").isNull()).count()
        if now_open == still_open:
            break
        still_open = now_open
    admitted = state.where(F.coalesce(F.col("status"), F.lit("good")) == "good").select("employee_id")
    return judge_reference(judged, "supervisor_id", admitted)


# Column that names a row of another table, whose key it is.
REFERENCES = {
    "loan_info": ("account_number", "account_detail"),
    "account_transaction": ("account_number", "account_detail"),
    "loan_transaction": ("loan_id", "loan_info"),
}


def judge(name: str, table: DataFrame, parents: dict[str, DataFrame]) -> DataFrame:
    """A table's rows with the sorted distinct rules they break; ``parents`` holds admitted keys by table."""
    judged = judge_keys(name, table)
    if name == "bank_employee":
        judged = settle_supervisors(judge_mail(judged))
    if name in REFERENCES:
        column, parent = REFERENCES[name]
        judged = judge_reference(judged, column, parents[parent])
    return judged.withColumn("_reasons", F.array_sort(F.array_distinct("_reasons")))


def validated_load(tables: BankTables) -> dict[str, DataFrame]:
    """Every input row with the sorted distinct rules it breaks under the load rules."""
    judged, parents = {}, {}
    for name in ("account_detail", "loan_info", "account_transaction", "loan_transaction", "bank_employee"):
        judged[name] = judge(name, tables.table(name), parents)
        if name in ("account_detail", "loan_info"):
            parents[name] = materialize(admitted_keys(judged[name], PRIMARY_KEYS[name]))
    return judged


def write_validated_load(tables: BankTables, folder: str) -> DataFrame:
    """Write admitted rows per table and the quarantine below ``folder``; return the quarantine.

    ``<folder>/admitted/<table>`` holds each table's admitted rows with their
    original columns; ``<folder>/quarantine/<table>`` holds
    ``(table_name, row_key, reasons)`` for every rejected row.  Parents are
    written before their children, which read the admitted keys from there.
    """
    spark = tables.account_detail.sparkSession

    def write_table(name: str) -> None:
        parents = {}
        if name in REFERENCES:
            parent = REFERENCES[name][1]
            parents[parent] = spark.read.parquet(f"{folder}/admitted/{parent}").select(PRIMARY_KEYS[parent])
        # Held while both outputs are written, so the table is judged once.
        df = judge(name, tables.table(name), parents).persist(StorageLevel.MEMORY_AND_DISK)
        df.where(F.size("_reasons") == 0).select(*tables.table(name).columns).write.mode("errorifexists").parquet(
            f"{folder}/admitted/{name}")
        df.where(F.size("_reasons") > 0).select(
            F.lit(name).alias("table_name"), row_key(name).alias("row_key"), F.col("_reasons").alias("reasons")
        ).write.mode("errorifexists").parquet(f"{folder}/quarantine/{name}")
        df.unpersist()

    # Tables that don't wait for each other are independent Spark jobs, which
    # the scheduler can run side by side when they are submitted together.
    with ThreadPoolExecutor(max_workers=3) as pool:
        employees = pool.submit(write_table, "bank_employee")
        write_table("account_detail")
        transactions = pool.submit(write_table, "account_transaction")
        write_table("loan_info")
        write_table("loan_transaction")
        employees.result()
        transactions.result()
    return reduce(DataFrame.unionByName, [spark.read.parquet(f"{folder}/quarantine/{name}") for name in BANK_TABLES])


def validated_load_job(spark: SparkSession, folder: str) -> DataFrame:
    return write_validated_load(BankTables.read(spark, folder), fresh_folder(spark, "bank_load"))


# --------------------------------------------------------------------------
# Cross-check SQL (DuckDB dialect): the quarantine, stated row by row.
# --------------------------------------------------------------------------

def _fold(x: str) -> str:
    return f"lower(strip_accents({x}))"


_ROW_RULES_SQL = {
    "account_detail": [
        *(f"CASE WHEN {c} IS NULL THEN 'not_null:{c}' END" for c in
          ["account_number", "branch_id", "customer_id", "account_type", "account_status", "account_start_date",
           "balance"]),
        "CASE WHEN account_number IS NULL THEN 'primary_key' END",
        f"CASE WHEN account_type IS NOT NULL AND {_fold('account_type')} NOT IN ('savings', 'salary') THEN 'enum:account_type' END",
        f"CASE WHEN account_status IS NOT NULL AND {_fold('account_status')} NOT IN ('active', 'inactive') THEN 'enum:account_status' END",
        "CASE WHEN abs(account_balance) >= 100000000 THEN 'type:account_balance' END",
        "CASE WHEN abs(balance) >= 100000000 THEN 'type:balance' END",
        f"CASE WHEN account_status IS NOT NULL AND NOT (({_fold('account_status')} = 'inactive' AND account_end_date IS NOT NULL)"
        f" OR ({_fold('account_status')} = 'active' AND account_end_date IS NULL)) THEN 'status_date' END",
    ],
    "account_transaction": [
        *(f"CASE WHEN {c} IS NULL THEN 'not_null:{c}' END" for c in
          ["transaction_id", "account_number", "transaction_mode", "transaction_date", "transaction_type",
           "transaction_amount"]),
        "CASE WHEN transaction_id IS NULL THEN 'primary_key' END",
        f"CASE WHEN transaction_mode IS NOT NULL AND {_fold('transaction_mode')} NOT IN ('net_banking', 'cheque', 'upi') THEN 'enum:transaction_mode' END",
        f"CASE WHEN transaction_type IS NOT NULL AND {_fold('transaction_type')} NOT IN ('debit', 'withdraw') THEN 'enum:transaction_type' END",
        "CASE WHEN abs(transaction_amount) >= 100000000 THEN 'type:transaction_amount' END",
        "CASE WHEN transaction_amount < 100 OR transaction_amount > 50000 THEN 'range:transaction_amount' END",
    ],
    "loan_info": [
        *(f"CASE WHEN {c} IS NULL THEN 'not_null:{c}' END" for c in
          ["loan_id", "account_number", "loan_type", "loan_issue_date", "interest_rate", "loan_closure_date"]),
        "CASE WHEN loan_id IS NULL THEN 'primary_key' END",
        f"CASE WHEN loan_type IS NOT NULL AND {_fold('loan_type')} NOT IN ('personal_loan', 'business_loan') THEN 'enum:loan_type' END",
        "CASE WHEN abs(loan_amount) >= 10000000000000 THEN 'type:loan_amount' END",
        "CASE WHEN abs(interest_rate) >= 1000 THEN 'type:interest_rate' END",
    ],
    "loan_transaction": [
        *(f"CASE WHEN {c} IS NULL THEN 'not_null:{c}' END" for c in
          ["loan_id", "loan_due_paid_date", "next_due_date", "next_due_amount"]),
        "CASE WHEN abs(loan_paid_amount) >= 100000000 THEN 'type:loan_paid_amount' END",
        "CASE WHEN abs(next_due_amount) >= 10000000000000 THEN 'type:next_due_amount' END",
        "CASE WHEN abs(loan_balance) >= 10000000000000 THEN 'type:loan_balance' END",
    ],
    "bank_employee": [
        *(f"CASE WHEN {c} IS NULL THEN 'not_null:{c}' END" for c in
          ["employee_id", "first_name", "last_name", "date_of_birth", "designation", "employment_type", "branch_id",
           "employee_hire", "phone_number", "mail_id", "latest_update"]),
        "CASE WHEN employee_id IS NULL THEN 'primary_key' END",
        f"CASE WHEN employment_type IS NOT NULL AND {_fold('employment_type')} NOT IN ('permanent', 'contract') THEN 'enum:employment_type' END",
        *(f"CASE WHEN length({c}) > {w} THEN 'type:{c}' END" for c, w in
          [("first_name", 45), ("last_name", 45), ("phone_number", 15), ("mail_id", 25), ("designation", 30)]),
    ],
}

_KEYS_SQL = {"account_detail": "account_number", "account_transaction": "transaction_id", "loan_info": "loan_id",
             "bank_employee": "employee_id"}


def _judged_sql(table: str) -> str:
    reasons = "list_filter([" + ", ".join(_ROW_RULES_SQL[table]) + "], lambda x: x IS NOT NULL)"
    if table not in _KEYS_SQL:
        return f"SELECT *, {reasons} AS _r FROM {table}"
    key = _KEYS_SQL[table]
    return f"""
SELECT t.* EXCLUDE (_rn, _n, _d), CASE WHEN t._n > 1 AND (t._d > 1 OR t._rn > 1)
       THEN list_append(t._r0, 'primary_key') ELSE t._r0 END AS _r
FROM (SELECT x.*, {reasons} AS _r0,
             row_number() OVER (PARTITION BY x.{key}) AS _rn, g._n, g._d
      FROM {table} x LEFT JOIN (SELECT {key} AS _k, count(*) AS _n, count(DISTINCT y) AS _d
                                FROM {table} y WHERE {key} IS NOT NULL GROUP BY {key}) g ON g._k = x.{key}) t
"""


def _key_sql(table: str) -> str:
    if table == "loan_transaction":
        return "CAST(loan_id AS VARCHAR) || '|' || strftime(loan_due_paid_date, '%Y-%m-%d')"
    return f"CAST({_KEYS_SQL[table]} AS VARCHAR)"


VALIDATED_LOAD_SQL = f"""
WITH RECURSIVE
ad AS ({_judged_sql('account_detail')}),
ad_ok AS (SELECT DISTINCT account_number FROM ad WHERE len(_r) = 0),
li0 AS ({_judged_sql('loan_info')}),
li AS (SELECT * REPLACE (CASE WHEN account_number IS NOT NULL AND account_number NOT IN (SELECT account_number FROM ad_ok)
                         THEN list_append(_r, 'foreign_key:account_number') ELSE _r END AS _r) FROM li0),
li_ok AS (SELECT DISTINCT loan_id FROM li WHERE len(_r) = 0),
tx0 AS ({_judged_sql('account_transaction')}),
tx AS (SELECT * REPLACE (CASE WHEN account_number IS NOT NULL AND account_number NOT IN (SELECT account_number FROM ad_ok)
                         THEN list_append(_r, 'foreign_key:account_number') ELSE _r END AS _r) FROM tx0),
lt0 AS ({_judged_sql('loan_transaction')}),
lt AS (SELECT * REPLACE (CASE WHEN loan_id IS NOT NULL AND loan_id NOT IN (SELECT loan_id FROM li_ok)
                         THEN list_append(_r, 'foreign_key:loan_id') ELSE _r END AS _r) FROM lt0),
be0 AS ({_judged_sql('bank_employee')}),
be1 AS (SELECT * REPLACE (CASE WHEN mail_id IS NOT NULL
                                AND count(*) OVER (PARTITION BY {_fold('mail_id')}) > 1
                                AND employee_id IS DISTINCT FROM min(employee_id) OVER (PARTITION BY {_fold('mail_id')})
                           THEN list_append(_r, 'unique:mail_id') ELSE _r END AS _r) FROM be0),
clean AS (SELECT DISTINCT employee_id, supervisor_id FROM be1 WHERE len(_r) = 0),
tainted(employee_id) AS (
    SELECT c.employee_id FROM clean c
    WHERE c.supervisor_id IS NOT NULL AND c.supervisor_id NOT IN (SELECT employee_id FROM clean)
    UNION
    SELECT c.employee_id FROM clean c JOIN tainted t ON c.supervisor_id = t.employee_id
),
be_ok AS (SELECT employee_id FROM clean WHERE employee_id NOT IN (SELECT employee_id FROM tainted)),
be AS (SELECT * REPLACE (CASE WHEN supervisor_id IS NOT NULL AND supervisor_id NOT IN (SELECT employee_id FROM be_ok)
                         THEN list_append(_r, 'foreign_key:supervisor_id') ELSE _r END AS _r) FROM be1)
SELECT 'account_detail' AS table_name, {_key_sql('account_detail')} AS row_key, list_sort(list_distinct(_r)) AS reasons FROM ad WHERE len(_r) > 0
UNION ALL SELECT 'account_transaction', {_key_sql('account_transaction')}, list_sort(list_distinct(_r)) FROM tx WHERE len(_r) > 0
UNION ALL SELECT 'loan_info', {_key_sql('loan_info')}, list_sort(list_distinct(_r)) FROM li WHERE len(_r) > 0
UNION ALL SELECT 'loan_transaction', {_key_sql('loan_transaction')}, list_sort(list_distinct(_r)) FROM lt WHERE len(_r) > 0
UNION ALL SELECT 'bank_employee', {_key_sql('bank_employee')}, list_sort(list_distinct(_r)) FROM be WHERE len(_r) > 0
"""
