"""One timeline per employee, merged from the salary, title and department histories."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tesserae.functions.dates import close_open_end
from tesserae.sources.tables import read_table

OPEN_END = "9999-01-01"
VALUES = {"dept_no": "string", "title": "string", "salary": "bigint"}


def employee_timeline(salaries: DataFrame, titles: DataFrame, dept_emp: DataFrame) -> DataFrame:
    """The longest periods in which an employee's department, title and salary stay the same.

    A history row is in force from its first day up to the day before its end.
    Of several rows in force the one that began last counts, then the greatest
    value.  Every day on which some row begins or ends cuts the timeline; each
    piece takes its values from the rows in force, and equal neighbours are
    joined again.  Work per employee grows with the overlap of the rows.
    """
    def spans(history: DataFrame, value: str) -> DataFrame:
        values = [(F.col(c) if c == value else F.lit(None)).cast(kind).alias(c) for c, kind in VALUES.items()]
        return history.select("emp_no", F.col("from_date").alias("_from"), close_open_end("to_date", OPEN_END).alias("_to"),
                              F.lit(value).alias("_kind"), *values)

    histories = {"salary": salaries, "title": titles, "dept_no": dept_emp}
    rows = reduce(DataFrame.unionByName, [spans(df, value) for value, df in histories.items()]).where("_from < _to").distinct()

    cuts = rows.select("emp_no", F.explode(F.array("_from", "_to")).alias("from_date")).distinct()
    by_date = Window.partitionBy("emp_no").orderBy("from_date")
    pieces = cuts.withColumn("to_date", F.lead("from_date").over(by_date)).where("to_date IS NOT NULL")

    def in_force(value: str):
        latest = F.max(F.when(F.col("_kind") == value, F.struct("_from", value)))
        return latest[value].alias(value)

    valued = pieces.join(rows, "emp_no").where("_from <= from_date AND from_date < _to").groupBy(
        "emp_no", "from_date", "to_date").agg(*(in_force(value) for value in VALUES))

    same = F.lag("to_date").over(by_date) == F.col("from_date")
    for value in VALUES:
        same &= F.lag(value).over(by_date).eqNullSafe(F.col(value))
    starts = valued.withColumn("_starts", F.when(same, 0).otherwise(1))
    periods = starts.withColumn("_period", F.sum("_starts").over(by_date))
    return periods.groupBy("emp_no", "_period").agg(
        F.min("from_date").alias("from_date"), F.max("to_date").alias("to_date"),
        *(F.max(value).alias(value) for value in VALUES)).drop("_period")


def employee_timeline_job(spark: SparkSession, folder: str) -> DataFrame:
    return employee_timeline(*(read_table(spark, folder, name) for name in ("salaries", "titles", "dept_emp")))


def _in_force_sql(table: str, value: str) -> str:
    return (f"(SELECT max(struct_pack(f := from_date, known := {value} IS NOT NULL, v := {value})).v FROM {table} h"
            f" WHERE h.emp_no = p.emp_no AND h.from_date <= p.day AND p.day < {_END_SQL})")


_END_SQL = f"(CASE WHEN year(to_date) = 9999 THEN DATE '{OPEN_END}' ELSE to_date END)"
_SPANS_SQL = " UNION ALL ".join(
    f"SELECT emp_no, from_date AS f, {_END_SQL} AS t FROM {table}" for table in ("salaries", "titles", "dept_emp"))

EMPLOYEE_TIMELINE_SQL = f"""
WITH r AS (SELECT * FROM ({_SPANS_SQL}) WHERE f < t),
     c AS (SELECT emp_no, f AS day FROM r UNION SELECT emp_no, t FROM r),
     p AS (SELECT *, lead(day) OVER (PARTITION BY emp_no ORDER BY day) AS stop FROM c),
     v AS (SELECT *, {_in_force_sql('dept_emp', 'dept_no')} AS dept_no, {_in_force_sql('titles', 'title')} AS title,
                  {_in_force_sql('salaries', 'salary')} AS salary
           FROM p WHERE EXISTS (SELECT 1 FROM r WHERE r.emp_no = p.emp_no AND r.f <= p.day AND p.day < r.t)),
     s AS (SELECT *, lag(stop) OVER w IS NOT DISTINCT FROM day AND lag(dept_no) OVER w IS NOT DISTINCT FROM dept_no
                     AND lag(title) OVER w IS NOT DISTINCT FROM title AND lag(salary) OVER w IS NOT DISTINCT FROM salary AS same
           FROM v WINDOW w AS (PARTITION BY emp_no ORDER BY day)),
     n AS (SELECT *, count(*) FILTER (WHERE NOT same) OVER (PARTITION BY emp_no ORDER BY day) AS period FROM s)
SELECT emp_no, min(day) AS from_date, max(stop) AS to_date, any_value(dept_no) AS dept_no, any_value(title) AS title,
       any_value(salary) AS salary
FROM n GROUP BY emp_no, period
"""
