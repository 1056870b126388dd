"""Bank ledger and loan reports, employee loads and the supervisor hierarchy.

Transaction types are matched ignoring case and accents (spaces count).  A
transaction id identifies a transaction: replayed copies are identical and
are counted once.  Loan payments have no key, so every payment row counts.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tesserae.functions.dates import whole_months
from tesserae.functions.numeric import half_up_quotient, half_up_quotient_sql
from tesserae.functions.text import equals_folded, in_folded
from tesserae.operators.frames import spread
from tesserae.operators.ordering import assign_keys, row_index
from tesserae.session import fresh_folder, materialize, path_exists
from tesserae.sources.tables import read_table

# Transaction types that add to a balance and that subtract from it.
CREDIT_TYPES = ("deposit",)
DEBIT_TYPES = ("withdraw",)
# A payment is on schedule when its next due date is this many days later.
ON_SCHEDULE_DAYS = 30

# A statement cuts accounts with more transactions than this into days.
BUSY_ACCOUNT_ROWS = 10_000
# Day number of transactions without a date, which come first.
BEFORE_ALL_DAYS = -2**31

MONEY = "decimal(20,2)"


def signed_amount(credit_types=CREDIT_TYPES, debit_types=DEBIT_TYPES) -> Column:
    """+amount for credits, -amount for debits, 0 for other types and NULL amounts."""
    amount = F.coalesce(F.col("transaction_amount"), F.lit(0)).cast(MONEY)
    return (
        F.when(in_folded("transaction_type", credit_types), amount)
        .when(in_folded("transaction_type", debit_types), -amount)
        .otherwise(F.lit(0).cast(MONEY))
    )


def account_balance(accounts: DataFrame, txns: DataFrame, credit_types=CREDIT_TYPES,
                    debit_types=DEBIT_TYPES) -> DataFrame:
    """Opening amount plus deposits minus withdrawals, for accounts with transactions.

    Replays are removed by grouping on (account, transaction id), which
    spreads even the busiest account over many tasks; the per-account sums
    are then pre-aggregated in every task before the second shuffle.
    """
    amount = F.coalesce(F.col("transaction_amount"), F.lit(0)).cast(MONEY)
    per_txn = spread(txns, "account_number", "transaction_id").groupBy("account_number", "transaction_id").agg(
        F.first(F.when(in_folded("transaction_type", credit_types), amount).otherwise(0)).alias("_in"),
        F.first(F.when(in_folded("transaction_type", debit_types), amount).otherwise(0)).alias("_out"),
    )
    per_account = per_txn.groupBy("account_number").agg(
        F.sum("_in").cast(MONEY).alias("deposits"), F.sum("_out").cast(MONEY).alias("withdrawals")
    )
    return per_account.join(accounts.select("account_number", "account_balance"), "account_number").select(
        "account_number", "deposits", "withdrawals",
        (F.col("account_balance") + F.col("deposits") - F.col("withdrawals")).cast(MONEY).alias("balance"),
    )


def account_statement(accounts: DataFrame, txns: DataFrame, credit_types=CREDIT_TYPES,
                      debit_types=DEBIT_TYPES) -> DataFrame:
    """Every distinct transaction of a known account beside the running balance after it.

    Order within an account is transaction_date, then transaction_id, so late
    rows take their place by date.  A busy account is cut into days, which
    spreads it over many tasks; others stay whole.  One shuffle by account and
    slice serves the removal of replayed copies, the sums within each slice and
    the slices' totals, and the rows stay there for the last join.  Only the
    totals are carried forward over an account's whole history.
    """
    counts = txns.groupBy("account_number").agg(F.count(F.lit(1)).alias("_rows"))
    # At most one account for every BUSY_ACCOUNT_ROWS transactions.
    busy = F.broadcast(counts.where(F.col("_rows") > BUSY_ACCOUNT_ROWS))
    day = F.when(F.col("_rows").isNotNull(), F.unix_date(F.to_date("transaction_date")))
    slices = ["account_number", "_slice"]
    dated = txns.join(busy, "account_number", "left").withColumn("_slice", F.coalesce(day, F.lit(BEFORE_ALL_DAYS)))
    rows = dated.drop("_rows").repartition(*slices).distinct().withColumn(
        "_signed", signed_amount(credit_types, debit_types))
    earlier = Window.partitionBy("account_number").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    totals = rows.groupBy(*slices).agg(F.sum("_signed").alias("_total"))
    carried = totals.select(*slices, F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_carried"))
    openings = carried.join(accounts.select("account_number", "account_balance"), "account_number").select(
        *slices, (F.col("account_balance") + F.col("_carried")).alias("_opening"))
    within = Window.partitionBy(*slices).orderBy("transaction_date", "transaction_id").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return rows.withColumn("_run", F.sum("_signed").over(within)).join(openings, slices).select(
        "account_number", "transaction_id", "transaction_date", "transaction_type", "transaction_amount",
        (F.col("_opening") + F.col("_run")).cast(MONEY).alias("running_balance"),
    )


def loan_balance(loans: DataFrame, payments: DataFrame) -> DataFrame:
    """Principal minus everything paid, for loans with payment rows."""
    paid = payments.groupBy("loan_id").agg(F.sum("loan_paid_amount").alias("_paid"))
    return paid.join(loans.select("loan_id", "loan_amount"), "loan_id").select(
        "loan_id", (F.col("loan_amount") - F.col("_paid")).cast(MONEY).alias("loan_balance_amount")
    )


def loan_next_due_per_loan(loans: DataFrame, payments: DataFrame) -> DataFrame:
    """Next due date and formula amount of every loan with on-schedule payments.

    amount = (principal - paid on schedule) / (months from issue to the first
    on-schedule payment x rate), rounded half up to six places.
    """
    on_schedule = payments.where(
        F.col("next_due_date") == F.date_add("loan_due_paid_date", ON_SCHEDULE_DAYS)
    )
    per_loan = on_schedule.groupBy("loan_id").agg(
        F.sum("loan_paid_amount").alias("_paid"), F.min("loan_due_paid_date").alias("first_paid_date")
    )
    joined = per_loan.join(loans.select("loan_id", "loan_amount", "loan_issue_date", "interest_rate"), "loan_id")
    months = whole_months("loan_issue_date", "first_paid_date")
    numerator = ((F.col("loan_amount") - F.col("_paid")) * 100).cast("decimal(26,0)")
    denominator = (months * F.col("interest_rate") * 100).cast("decimal(26,0)")
    return joined.select(
        "loan_id", "first_paid_date",
        F.date_add("first_paid_date", ON_SCHEDULE_DAYS).alias("next_due_date"),
        half_up_quotient(numerator, denominator, 6, 24).alias("next_due_amount"),
    )


def loan_next_due(loans: DataFrame, payments: DataFrame) -> DataFrame:
    """The loan whose first on-schedule payment comes first (ties: smallest loan_id)."""
    return loan_next_due_per_loan(loans, payments).orderBy("first_paid_date", "loan_id").limit(1)


# --------------------------------------------------------------------------
# Employee loads
# --------------------------------------------------------------------------

CONTRACT_COLUMNS = "contract_id bigint, contract_start date, contract_end date, employee_id bigint"


def new_contract_rows(employees: DataFrame, existing: DataFrame | None) -> DataFrame:
    """One contract row per contract-type employee, ids continuing the existing table.

    Ids are consecutive from the largest existing contract_id + 1 (1 for an
    empty table) in ascending employee_id order; nothing is deduplicated and
    the source has no contract dates.
    """
    contract = employees.where(equals_folded("employment_type", "contract")).select("employee_id")
    numbered = assign_keys(contract, existing, "contract_id", ["employee_id"])
    return numbered.select(
        F.col("contract_id").cast("long"), F.lit(None).cast("date").alias("contract_start"),
        F.lit(None).cast("date").alias("contract_end"), F.col("employee_id").cast("long"),
    )


def append_contract_employees(spark: SparkSession, employees: DataFrame, table_path: str) -> DataFrame:
    """Append the new contract rows to the Parquet table at ``table_path`` and return them."""
    existing = spark.read.schema(CONTRACT_COLUMNS).parquet(table_path) if path_exists(spark, table_path) else None
    rows = materialize(new_contract_rows(employees, existing))
    rows.write.mode("append").parquet(table_path)
    return rows


def normalize_employees(employees: DataFrame) -> dict[str, DataFrame]:
    """Split the flat employee table into designation, identity and detail tables.

    Designations get ids 1, 2, ... in binary order of the name.  The
    designation table is joined back by name.  Nothing is dropped or repaired.
    """
    names = employees.where(F.col("designation").isNotNull()).select(
        F.col("designation").alias("designation_name")).distinct()
    designation = row_index(names, ["designation_name"], name="designation_id", start=1).select(
        F.col("designation_id").cast("long"), "designation_name")
    identity = employees.select("employee_id", "first_name", "last_name", "date_of_birth", "supervisor_id")
    detail = employees.join(
        designation.withColumnRenamed("designation_name", "designation"), "designation", "left"
    ).select(
        "employee_id", "designation_id", "branch_id", "employee_hire", "employment_type", "employee_left",
        "phone_number", F.lit(None).cast("string").alias("employee_address"),
        F.lit(None).cast("string").alias("city"), F.lit(None).cast("string").alias("state"),
        F.lit(None).cast("string").alias("zip_code"), "mail_id", "latest_update",
    )
    return {"employee_designation": designation, "bank_employee": identity, "bank_employee_detail": detail}


def write_normalized_employees(employees: DataFrame, folder: str) -> DataFrame:
    """Write the three normalized employee tables below ``folder``; return the detail table."""
    tables = normalize_employees(employees)

    def write(name: str) -> None:
        tables[name].write.mode("errorifexists").parquet(f"{folder}/{name}")

    # Independent writes, submitted together so their jobs can run side by side.
    with ThreadPoolExecutor(max_workers=len(tables)) as pool:
        list(pool.map(write, tables))
    return employees.sparkSession.read.parquet(f"{folder}/bank_employee_detail")


# --------------------------------------------------------------------------
# Supervisor hierarchy
# --------------------------------------------------------------------------

def supervisor_hierarchy(employees: DataFrame) -> DataFrame:
    """Top supervisor and depth of every employee, or why the chain breaks.

    Pointer jumping: each unresolved employee keeps a pointer some links up
    its chain and the number of links it spans.  Every round joins the
    pointers to the current state: a pointer reaching a resolved employee
    resolves the row; otherwise the pointer jumps to its target's pointer,
    doubling the span.  A chain of length d is resolved in about log2(d)
    rounds.  Rows still unresolved when a round resolves nothing lie on or
    lead into a loop.  Each round's state is checkpointed, so the lineage
    stays short and a lost executor recomputes one round only.
    """
    people = employees.select("employee_id", "supervisor_id").where(F.col("employee_id").isNotNull())
    ids = people.select(F.col("employee_id").alias("_id")).distinct()
    known = people.join(ids, F.col("supervisor_id") == F.col("_id"), "left").select(
        "employee_id", "supervisor_id", F.col("_id").isNotNull().alias("_sup_known"))
    state = known.select(
        "employee_id",
        F.when(F.col("supervisor_id").isNull(), F.lit("ok"))
        .when(~F.col("_sup_known"), F.lit("orphan")).alias("status"),
        F.when(F.col("supervisor_id").isNull(), F.col("employee_id")).alias("top_id"),
        F.when(F.col("supervisor_id").isNull(), F.lit(0)).alias("depth"),
        F.when(F.col("supervisor_id").isNotNull() & F.col("_sup_known"), F.col("supervisor_id")).alias("ptr"),
        F.lit(1).alias("span"),
    )
    state = materialize(state)
    open_rows = state.where(F.col("status").isNull()).count()
    while open_rows:
        target = state.select(
            F.col("employee_id").alias("_t"), F.col("status").alias("_t_status"), F.col("top_id").alias("_t_top"),
            F.col("depth").alias("_t_depth"), F.col("ptr").alias("_t_ptr"), F.col("span").alias("_t_span"),
        )
        pending = state.where(F.col("status").isNull())
        done = state.where(F.col("status").isNotNull())
        stepped = pending.join(target, F.col("ptr") == F.col("_t"), "left").select(
            "employee_id",
            F.col("_t_status").alias("status"),
            F.when(F.col("_t_status") == "ok", F.col("_t_top")).alias("top_id"),
            F.when(F.col("_t_status") == "ok", F.col("span") + F.col("_t_depth")).alias("depth"),
            F.when(F.col("_t_status").isNull(), F.col("_t_ptr")).alias("ptr"),
            F.when(F.col("_t_status").isNull(), F.col("span") + F.col("_t_span")).otherwise(F.col("span"))
            .alias("span"),
        )
        state = materialize(done.unionByName(stepped))
        still_open = state.where(F.col("status").isNull()).count()
        if still_open == open_rows:
            break
        open_rows = still_open
    return state.select(
        "employee_id", "top_id", F.col("depth").cast("int").alias("depth"),
        F.coalesce("status", F.lit("cycle")).alias("status"),
    )


# --------------------------------------------------------------------------
# Jobs over a folder of tables
# --------------------------------------------------------------------------

def account_balance_job(spark: SparkSession, folder: str) -> DataFrame:
    return account_balance(read_table(spark, folder, "account_detail"), read_table(spark, folder, "account_transaction"))


def account_statement_job(spark: SparkSession, folder: str) -> DataFrame:
    return account_statement(read_table(spark, folder, "account_detail"),
                             read_table(spark, folder, "account_transaction"))


def loan_balance_job(spark: SparkSession, folder: str) -> DataFrame:
    return loan_balance(read_table(spark, folder, "loan_info"), read_table(spark, folder, "loan_transaction"))


def loan_next_due_job(spark: SparkSession, folder: str) -> DataFrame:
    return loan_next_due(read_table(spark, folder, "loan_info"), read_table(spark, folder, "loan_transaction"))


def loan_next_due_per_loan_job(spark: SparkSession, folder: str) -> DataFrame:
    return loan_next_due_per_loan(read_table(spark, folder, "loan_info"),
                                  read_table(spark, folder, "loan_transaction"))


def contract_employees_job(spark: SparkSession, folder: str) -> DataFrame:
    table = fresh_folder(spark, "contract_employee")
    return append_contract_employees(spark, read_table(spark, folder, "bank_employee"), table)


def normalize_employees_job(spark: SparkSession, folder: str) -> DataFrame:
    return write_normalized_employees(read_table(spark, folder, "bank_employee"),
                                      fresh_folder(spark, "normalized_employees"))


def supervisor_hierarchy_job(spark: SparkSession, folder: str) -> DataFrame:
    return supervisor_hierarchy(read_table(spark, folder, "bank_employee"))


# --------------------------------------------------------------------------
# Cross-check SQL (DuckDB dialect)
# --------------------------------------------------------------------------

def _fold_sql(x: str) -> str:
    return f"lower(strip_accents({x}))"


_AMOUNT_SQL = "coalesce(transaction_amount, 0)"

ACCOUNT_BALANCE_SQL = f"""
WITH t AS (SELECT DISTINCT ON (transaction_id) * FROM account_transaction),
     s AS (SELECT account_number,
                  sum(CASE WHEN {_fold_sql('transaction_type')} = 'deposit' THEN {_AMOUNT_SQL} ELSE 0 END) AS dep,
                  sum(CASE WHEN {_fold_sql('transaction_type')} = 'withdraw' THEN {_AMOUNT_SQL} ELSE 0 END) AS wd
           FROM t GROUP BY account_number)
SELECT a.account_number, CAST(dep AS DECIMAL(20,2)) AS deposits, CAST(wd AS DECIMAL(20,2)) AS withdrawals,
       CAST(a.account_balance + dep - wd AS DECIMAL(20,2)) AS balance
FROM s JOIN account_detail a ON a.account_number = s.account_number
"""

ACCOUNT_STATEMENT_SQL = f"""
WITH t AS (SELECT DISTINCT ON (transaction_id) * FROM account_transaction)
SELECT t.account_number, t.transaction_id, t.transaction_date, t.transaction_type, t.transaction_amount,
       CAST(a.account_balance + sum(CASE WHEN {_fold_sql('t.transaction_type')} = 'deposit' THEN coalesce(t.transaction_amount, 0)
                                         WHEN {_fold_sql('t.transaction_type')} = 'withdraw' THEN -coalesce(t.transaction_amount, 0)
                                         ELSE 0 END)
            OVER (PARTITION BY t.account_number ORDER BY t.transaction_date, t.transaction_id
                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(20,2)) AS running_balance
FROM t JOIN account_detail a ON a.account_number = t.account_number
"""

LOAN_BALANCE_SQL = """
SELECT l.loan_id, CAST(l.loan_amount - p.paid AS DECIMAL(20,2)) AS loan_balance_amount
FROM (SELECT loan_id, sum(loan_paid_amount) AS paid FROM loan_transaction GROUP BY loan_id) p
JOIN loan_info l ON l.loan_id = p.loan_id
"""


def _months_sql(a: str, b: str) -> str:
    def forward(x: str, y: str) -> str:
        return f"(12 * (year({y}) - year({x})) + month({y}) - month({x}) - CASE WHEN day({y}) < day({x}) THEN 1 ELSE 0 END)"

    return f"(CASE WHEN {b} >= {a} THEN {forward(a, b)} ELSE -{forward(b, a)} END)"


LOAN_NEXT_DUE_PER_LOAN_SQL = f"""
WITH q AS (SELECT loan_id, sum(loan_paid_amount) AS paid, min(loan_due_paid_date) AS first_paid_date
           FROM loan_transaction WHERE next_due_date = loan_due_paid_date + INTERVAL 30 DAY GROUP BY loan_id),
     j AS (SELECT q.*, l.loan_amount, l.interest_rate,
                  {_months_sql('l.loan_issue_date', 'q.first_paid_date')} AS months
           FROM q JOIN loan_info l ON l.loan_id = q.loan_id)
SELECT loan_id, first_paid_date, CAST(first_paid_date + INTERVAL 30 DAY AS DATE) AS next_due_date,
       {half_up_quotient_sql("(loan_amount - paid) * 100", "months * interest_rate * 100", 6, 24)} AS next_due_amount
FROM j
"""

LOAN_NEXT_DUE_SQL = f"SELECT * FROM ({LOAN_NEXT_DUE_PER_LOAN_SQL}) r ORDER BY first_paid_date, loan_id LIMIT 1"

CONTRACT_EMPLOYEES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY employee_id) AS BIGINT) AS contract_id, CAST(NULL AS DATE) AS contract_start,
       CAST(NULL AS DATE) AS contract_end, employee_id
FROM bank_employee WHERE {_fold_sql('employment_type')} = 'contract'
"""

NORMALIZE_EMPLOYEES_SQL = """
WITH d AS (SELECT designation, row_number() OVER (ORDER BY designation) AS designation_id
           FROM (SELECT DISTINCT designation FROM bank_employee WHERE designation IS NOT NULL))
SELECT e.employee_id, CAST(d.designation_id AS BIGINT) AS designation_id, e.branch_id, e.employee_hire,
       e.employment_type, e.employee_left, e.phone_number, CAST(NULL AS VARCHAR) AS employee_address,
       CAST(NULL AS VARCHAR) AS city, CAST(NULL AS VARCHAR) AS state, CAST(NULL AS VARCHAR) AS zip_code,
       e.mail_id, e.latest_update
FROM bank_employee e LEFT JOIN d ON d.designation = e.designation
"""

SUPERVISOR_HIERARCHY_SQL = """
WITH RECURSIVE walk(start_id, cur, depth, path, status) AS (
    SELECT employee_id, employee_id, 0, [employee_id], NULL::VARCHAR FROM bank_employee WHERE employee_id IS NOT NULL
    UNION ALL
    SELECT w.start_id, e.supervisor_id, w.depth + 1, list_append(w.path, e.supervisor_id),
           CASE WHEN list_contains(w.path, e.supervisor_id) THEN 'cycle'
                WHEN e.supervisor_id NOT IN (SELECT employee_id FROM bank_employee WHERE employee_id IS NOT NULL) THEN 'orphan'
           END
    FROM walk w JOIN bank_employee e ON e.employee_id = w.cur
    WHERE w.status IS NULL AND e.supervisor_id IS NOT NULL
),
ends AS (
    SELECT w.start_id, w.cur, w.depth, w.status FROM walk w
    LEFT JOIN bank_employee e ON e.employee_id = w.cur
    WHERE w.status IS NOT NULL OR e.supervisor_id IS NULL
)
SELECT start_id AS employee_id,
       CASE WHEN status IS NULL THEN cur END AS top_id,
       CAST(CASE WHEN status IS NULL THEN depth END AS INTEGER) AS depth,
       coalesce(status, 'ok') AS status
FROM ends
"""


# --------------------------------------------------------------------------
# Further ledger reports
# --------------------------------------------------------------------------

def loan_payments_before_issue(loans: DataFrame, payments: DataFrame) -> DataFrame:
    """Payment rows dated before their loan was issued, with how many days early."""
    joined = payments.join(loans.select("loan_id", "loan_issue_date"), "loan_id")
    early = joined.where(F.col("loan_due_paid_date") < F.col("loan_issue_date"))
    return early.select("loan_id", "loan_issue_date", "loan_due_paid_date", "loan_paid_amount",
                        F.datediff("loan_issue_date", "loan_due_paid_date").alias("days_early"))


def monthly_account_flows(txns: DataFrame, credit_types=CREDIT_TYPES, debit_types=DEBIT_TYPES) -> DataFrame:
    """Deposits, withdrawals and net flow per account and calendar month.

    Replayed copies count once: transactions are first reduced per
    (account, transaction id), which spreads a busy account over many tasks,
    then summed per month with map-side combining.
    """
    amount = F.coalesce(F.col("transaction_amount"), F.lit(0)).cast(MONEY)
    per_txn = spread(txns, "account_number", "transaction_id").groupBy("account_number", "transaction_id").agg(
        F.first(F.trunc(F.to_date("transaction_date"), "month")).alias("month"),
        F.first(F.when(in_folded("transaction_type", credit_types), amount).otherwise(0)).alias("_in"),
        F.first(F.when(in_folded("transaction_type", debit_types), amount).otherwise(0)).alias("_out"),
    )
    monthly = per_txn.groupBy("account_number", "month").agg(
        F.count(F.lit(1)).alias("transactions"), F.sum("_in").cast(MONEY).alias("deposits"),
        F.sum("_out").cast(MONEY).alias("withdrawals"))
    return monthly.withColumn("net_flow", (F.col("deposits") - F.col("withdrawals")).cast(MONEY))


def loan_payments_before_issue_job(spark: SparkSession, folder: str) -> DataFrame:
    return loan_payments_before_issue(read_table(spark, folder, "loan_info"),
                                      read_table(spark, folder, "loan_transaction"))


def monthly_account_flows_job(spark: SparkSession, folder: str) -> DataFrame:
    return monthly_account_flows(read_table(spark, folder, "account_transaction"))


LOAN_PAYMENTS_BEFORE_ISSUE_SQL = """
SELECT p.loan_id, l.loan_issue_date, p.loan_due_paid_date, p.loan_paid_amount,
       CAST(date_diff('day', p.loan_due_paid_date, l.loan_issue_date) AS INTEGER) AS days_early
FROM loan_transaction p JOIN loan_info l ON l.loan_id = p.loan_id
WHERE p.loan_due_paid_date < l.loan_issue_date
"""

MONTHLY_ACCOUNT_FLOWS_SQL = f"""
WITH t AS (SELECT DISTINCT ON (account_number, transaction_id) * FROM account_transaction)
SELECT account_number, CAST(date_trunc('month', transaction_date) AS DATE) AS month, count(*) AS transactions,
       CAST(sum(CASE WHEN {_fold_sql('transaction_type')} = 'deposit' THEN {_AMOUNT_SQL} ELSE 0 END) AS DECIMAL(20,2)) AS deposits,
       CAST(sum(CASE WHEN {_fold_sql('transaction_type')} = 'withdraw' THEN {_AMOUNT_SQL} ELSE 0 END) AS DECIMAL(20,2)) AS withdrawals,
       CAST(sum(CASE WHEN {_fold_sql('transaction_type')} = 'deposit' THEN {_AMOUNT_SQL}
                     WHEN {_fold_sql('transaction_type')} = 'withdraw' THEN -{_AMOUNT_SQL} ELSE 0 END) AS DECIMAL(20,2)) AS net_flow
FROM t GROUP BY account_number, month
"""


def late_transactions(txns: DataFrame, slice_ids: int = 1_000_000) -> DataFrame:
    """Transactions dated before a transaction of the same account that arrived earlier.

    Arrival order is transaction_id.  Each distinct transaction is compared
    with the latest date among the account's earlier transaction ids; days_late
    is how far its date lies before that.  Each account is cut into slices of
    ``slice_ids`` ids, so a busy one spreads over many tasks, and only the
    slices' latest dates are carried forward over its whole history.
    """
    slices = ["account_number", "_slice"]
    known = txns.select("account_number", "transaction_id", "transaction_date").where(
        F.col("account_number").isNotNull())
    rows = known.withColumn("_slice", F.floor(F.col("transaction_id") / slice_ids)).repartition(*slices).distinct()
    earlier = Window.partitionBy("account_number").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = rows.groupBy(*slices).agg(F.max("transaction_date").alias("_latest")).select(
        F.col("account_number").alias("_account"), F.col("_slice").alias("_ids"),
        F.max("_latest").over(earlier).alias("_carried"))
    within = Window.partitionBy(*slices).orderBy("transaction_id").rowsBetween(Window.unboundedPreceding, -1)
    same_slice = (F.col("account_number") == F.col("_account")) & F.col("_slice").eqNullSafe(F.col("_ids"))
    running = rows.withColumn("_run", F.max("transaction_date").over(within)).join(carried, same_slice).withColumn(
        "latest_before", F.greatest("_carried", "_run"))
    late = running.where(F.col("transaction_date") < F.col("latest_before"))
    return late.select(
        "account_number", "transaction_id", "transaction_date", "latest_before",
        F.datediff(F.to_date("latest_before"), F.to_date("transaction_date")).alias("days_late"),
    )


def late_transactions_job(spark: SparkSession, folder: str) -> DataFrame:
    return late_transactions(read_table(spark, folder, "account_transaction"))


LATE_TRANSACTIONS_SQL = """
WITH t AS (SELECT DISTINCT ON (transaction_id) account_number, transaction_id, transaction_date
           FROM account_transaction WHERE account_number IS NOT NULL),
     r AS (SELECT *, max(transaction_date) OVER (PARTITION BY account_number ORDER BY transaction_id
                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest_before FROM t)
SELECT account_number, transaction_id, transaction_date, latest_before,
       CAST(date_diff('day', CAST(transaction_date AS DATE), CAST(latest_before AS DATE)) AS INTEGER) AS days_late
FROM r WHERE transaction_date < latest_before
"""


# An account is dormant when its last transaction is older than this many days at the report date.
DORMANT_DAYS = 365
DORMANCY_AS_OF = "2025-01-01"


def dormant_accounts(accounts: DataFrame, txns: DataFrame, as_of=DORMANCY_AS_OF,
                     days: int = DORMANT_DAYS) -> DataFrame:
    """Accounts whose last transaction is more than ``days`` days before ``as_of``, or that have none.

    The last date per account is a map-side combined maximum, so a busy
    account costs one value per task before the join to the account table.
    """
    last = txns.groupBy("account_number").agg(F.max("transaction_date").alias("last_transaction"))
    cutoff = F.date_sub(F.lit(as_of).cast("date"), days)
    joined = accounts.select("account_number", "account_status").join(last, "account_number", "left")
    dormant = joined.where(F.col("last_transaction").isNull() | (F.to_date("last_transaction") < cutoff))
    return dormant.select("account_number", "account_status", "last_transaction",
                          F.datediff(F.lit(as_of).cast("date"), F.to_date("last_transaction")).alias("days_idle"))


def dormant_accounts_job(spark: SparkSession, folder: str) -> DataFrame:
    return dormant_accounts(read_table(spark, folder, "account_detail"),
                            read_table(spark, folder, "account_transaction"))


DORMANT_ACCOUNTS_SQL = f"""
WITH l AS (SELECT account_number, max(transaction_date) AS last_transaction FROM account_transaction GROUP BY account_number)
SELECT a.account_number, a.account_status, l.last_transaction,
       CAST(date_diff('day', CAST(l.last_transaction AS DATE), DATE '{DORMANCY_AS_OF}') AS INTEGER) AS days_idle
FROM account_detail a LEFT JOIN l ON l.account_number = a.account_number
WHERE l.last_transaction IS NULL OR CAST(l.last_transaction AS DATE) < DATE '{DORMANCY_AS_OF}' - INTERVAL {DORMANT_DAYS} DAY
"""


def branch_summary(accounts: DataFrame, employees: DataFrame) -> DataFrame:
    """Per branch: accounts, active accounts, their total balance, and employees.

    Each table is reduced to one row per branch first (map-side combined),
    so the full outer join that lines the two up only sees branch counts.
    """
    acc = accounts.where(F.col("branch_id").isNotNull()).groupBy("branch_id").agg(
        F.count(F.lit(1)).alias("accounts"),
        F.count_if(equals_folded("account_status", "active")).alias("active_accounts"),
        F.sum("balance").cast(MONEY).alias("total_balance"))
    emp = employees.where(F.col("branch_id").isNotNull()).groupBy("branch_id").agg(
        F.count_distinct("employee_id").alias("employees"))
    joined = acc.join(emp, "branch_id", "full")
    return joined.select(
        "branch_id", F.coalesce("accounts", F.lit(0)).alias("accounts"),
        F.coalesce("active_accounts", F.lit(0)).alias("active_accounts"),
        F.coalesce("total_balance", F.lit(0).cast(MONEY)).alias("total_balance"),
        F.coalesce("employees", F.lit(0)).alias("employees"))


def branch_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    return branch_summary(read_table(spark, folder, "account_detail"), read_table(spark, folder, "bank_employee"))


BRANCH_SUMMARY_SQL = f"""
WITH a AS (SELECT branch_id, count(*) AS accounts,
                  count(*) FILTER (WHERE {_fold_sql('account_status')} = 'active') AS active_accounts,
                  CAST(sum(balance) AS DECIMAL(20,2)) AS total_balance
           FROM account_detail WHERE branch_id IS NOT NULL GROUP BY branch_id),
     e AS (SELECT branch_id, count(DISTINCT employee_id) AS employees FROM bank_employee
           WHERE branch_id IS NOT NULL GROUP BY branch_id)
SELECT coalesce(a.branch_id, e.branch_id) AS branch_id, coalesce(a.accounts, 0) AS accounts,
       coalesce(a.active_accounts, 0) AS active_accounts,
       coalesce(a.total_balance, CAST(0 AS DECIMAL(20,2))) AS total_balance, coalesce(e.employees, 0) AS employees
FROM a FULL OUTER JOIN e ON a.branch_id = e.branch_id
"""


ACCOUNT_TYPES = ("savings", "salary")
TRANSACTION_MODES = ("net_banking", "cheque", "upi")


def declared_spelling(column: str, values: tuple[str, ...]) -> Column:
    """The declared value that a text equals but for case and accents; other texts stay."""
    return F.coalesce(*(F.when(equals_folded(column, v), F.lit(v)) for v in values), F.col(column)).alias(column)


def _declared_sql(column: str, values: tuple[str, ...]) -> str:
    return f"CASE WHEN {_fold_sql(column)} IN {values} THEN {_fold_sql(column)} ELSE {column} END"


def transaction_mode_mix(accounts: DataFrame, txns: DataFrame) -> DataFrame:
    """Share of each transaction mode per account type and calendar month.

    Types and modes written with other case or accents count as the declared
    value.

    Transactions are reduced to one row per (account, transaction id), so
    replays count once, and to one row per (account, month, mode) before the
    join to the account table.  Spellings are matched once they are counted,
    so for a few rows only; shares are then taken within each (type, month)
    over a table of one row per mode.
    """
    per_txn = spread(txns, "account_number", "transaction_id").groupBy("account_number", "transaction_id").agg(
        F.first(F.trunc(F.to_date("transaction_date"), "month")).alias("month"),
        F.first("transaction_mode").alias("transaction_mode")
    )
    per_account = per_txn.groupBy("account_number", "month", "transaction_mode").agg(
        F.count(F.lit(1)).alias("_n"))
    mix = per_account.join(accounts.select("account_number", "account_type"), "account_number").groupBy(
        "account_type", "month", "transaction_mode").agg(F.sum("_n").alias("_n"))
    mix = mix.select(
        declared_spelling("account_type", ACCOUNT_TYPES), "month", declared_spelling("transaction_mode", TRANSACTION_MODES), "_n"
    ).groupBy("account_type", "month", "transaction_mode").agg(F.sum("_n").cast("long").alias("transactions"))
    total = F.sum("transactions").over(Window.partitionBy("account_type", "month"))
    return mix.withColumn("share", F.col("transactions") / total)


def transaction_mode_mix_job(spark: SparkSession, folder: str) -> DataFrame:
    return transaction_mode_mix(read_table(spark, folder, "account_detail"),
                                read_table(spark, folder, "account_transaction"))


TRANSACTION_MODE_MIX_SQL = f"""
WITH t AS (SELECT DISTINCT ON (account_number, transaction_id) account_number, transaction_id,
                  CAST(date_trunc('month', transaction_date) AS DATE) AS month,
                  {_declared_sql('transaction_mode', TRANSACTION_MODES)} AS transaction_mode
           FROM account_transaction),
     d AS (SELECT account_number, {_declared_sql('account_type', ACCOUNT_TYPES)} AS account_type FROM account_detail),
     m AS (SELECT a.account_type, t.month, t.transaction_mode, count(*) AS transactions
           FROM t JOIN d a ON a.account_number = t.account_number
           GROUP BY a.account_type, t.month, t.transaction_mode)
SELECT account_type, month, transaction_mode, transactions,
       transactions / sum(transactions) OVER (PARTITION BY account_type, month) AS share
FROM m
"""


def loan_repayment_schedule(loans: DataFrame, payments: DataFrame) -> DataFrame:
    """Months since issue, amount paid so far and remaining principal after each payment date.

    Payments are summed per loan and date first, so a loan's running sum goes
    over its dates only.  Every payment row counts; a date before the issue has
    a negative number of months.
    """
    daily = payments.groupBy("loan_id", F.col("loan_due_paid_date").alias("payment_date")).agg(
        F.sum("loan_paid_amount").alias("_paid"))
    so_far = Window.partitionBy("loan_id").orderBy("payment_date").rowsBetween(Window.unboundedPreceding, 0)
    paid = daily.withColumn("paid_so_far", F.sum("_paid").over(so_far).cast(MONEY))
    return paid.join(loans.select("loan_id", "loan_amount", "loan_issue_date"), "loan_id").select(
        "loan_id", "payment_date",
        whole_months("loan_issue_date", "payment_date").cast("long").alias("months_since_issue"),
        "paid_so_far", (F.col("loan_amount") - F.col("paid_so_far")).cast(MONEY).alias("remaining_principal"))


def loan_repayment_schedule_job(spark: SparkSession, folder: str) -> DataFrame:
    return loan_repayment_schedule(read_table(spark, folder, "loan_info"), read_table(spark, folder, "loan_transaction"))


def _months_sql(a: str, b: str) -> str:
    return (f"(12 * (year({b}) - year({a})) + month({b}) - month({a})"
            f" - CASE WHEN day({b}) < day({a}) THEN 1 ELSE 0 END)")


LOAN_REPAYMENT_SCHEDULE_SQL = f"""
WITH d AS (SELECT DISTINCT loan_id, loan_due_paid_date AS payment_date FROM loan_transaction),
     p AS (SELECT d.loan_id, d.payment_date, sum(t.loan_paid_amount) AS paid
           FROM d JOIN loan_transaction t ON t.loan_id = d.loan_id AND t.loan_due_paid_date <= d.payment_date
           GROUP BY d.loan_id, d.payment_date)
SELECT p.loan_id, p.payment_date,
       CASE WHEN p.payment_date >= l.loan_issue_date THEN {_months_sql('l.loan_issue_date', 'p.payment_date')}
            ELSE -{_months_sql('p.payment_date', 'l.loan_issue_date')} END AS months_since_issue,
       p.paid AS paid_so_far, l.loan_amount - p.paid AS remaining_principal
FROM p JOIN loan_info l ON l.loan_id = p.loan_id
"""

ARREARS_AS_OF = "2024-12-31"


def loan_arrears(loans: DataFrame, payments: DataFrame, as_of: str = ARREARS_AS_OF) -> DataFrame:
    """How punctually each loan is repaid, and the days it is overdue on ``as_of``.

    A payment is late when it comes after the due date that the loan's previous
    payment date set.  A loan is overdue from its last due date on, unless it is
    repaid.  Loans without payments have no due date.
    """
    day = F.lit(as_of).cast("date")
    dates = payments.where(F.col("loan_due_paid_date") <= day).groupBy("loan_id", "loan_due_paid_date").agg(
        F.max("next_due_date").alias("due"), F.sum("loan_paid_amount").alias("_paid"))
    previous = F.lag("due").over(Window.partitionBy("loan_id").orderBy("loan_due_paid_date"))
    days = dates.withColumn("_late", F.greatest(F.datediff("loan_due_paid_date", previous), F.lit(0)))
    history = days.groupBy("loan_id").agg(
        F.count(F.lit(1)).alias("payment_dates"), F.count_if(F.col("_late") > 0).alias("late_payments"),
        F.max("_late").alias("max_days_late"), F.max_by("due", "loan_due_paid_date").alias("last_due_date"),
        F.sum("_paid").alias("_paid"))
    repaid = F.coalesce(F.col("_paid") >= F.col("loan_amount"), F.lit(False))
    overdue = F.when(repaid | (F.col("last_due_date") >= day), 0).otherwise(F.datediff(day, "last_due_date"))
    return loans.select("loan_id", "loan_amount").join(history, "loan_id", "left").select(
        "loan_id", *(F.coalesce(c, F.lit(0)).alias(c) for c in ("payment_dates", "late_payments", "max_days_late")),
        "last_due_date", F.when(F.col("last_due_date").isNotNull(), overdue).alias("overdue_days"))


def loan_arrears_job(spark: SparkSession, folder: str) -> DataFrame:
    return loan_arrears(read_table(spark, folder, "loan_info"), read_table(spark, folder, "loan_transaction"))


LOAN_ARREARS_SQL = f"""
WITH t AS (SELECT * FROM loan_transaction WHERE loan_due_paid_date <= DATE '{ARREARS_AS_OF}'),
     d AS (SELECT loan_id, loan_due_paid_date AS paid_on, max(next_due_date) AS due FROM t GROUP BY ALL),
     l AS (SELECT *, greatest(coalesce(paid_on - lag(due) OVER (PARTITION BY loan_id ORDER BY paid_on), 0), 0) AS late FROM d),
     h AS (SELECT loan_id, count(*) AS payment_dates, count(*) FILTER (WHERE late > 0) AS late_payments,
                  max(late) AS max_days_late, arg_max(due, paid_on) AS last_due_date FROM l GROUP BY loan_id),
     s AS (SELECT loan_id, sum(loan_paid_amount) AS paid FROM t GROUP BY loan_id)
SELECT i.loan_id, coalesce(payment_dates, 0) AS payment_dates, coalesce(late_payments, 0) AS late_payments,
       coalesce(max_days_late, 0) AS max_days_late, last_due_date,
       CASE WHEN last_due_date IS NULL THEN NULL
            WHEN last_due_date >= DATE '{ARREARS_AS_OF}' OR coalesce(paid >= loan_amount, false) THEN 0
            ELSE DATE '{ARREARS_AS_OF}' - last_due_date END AS overdue_days
FROM loan_info i LEFT JOIN h ON h.loan_id = i.loan_id LEFT JOIN s ON s.loan_id = i.loan_id
"""
