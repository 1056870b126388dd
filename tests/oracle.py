"""Cross-checking a Spark result against SQL run by DuckDB over the same tables."""

import datetime as dt
import glob
import math
import os
from decimal import Decimal

import duckdb


def duckdb_rows(folder: str, sql: str):
    con = duckdb.connect()
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return ("0null",)
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("num", float(f"{v:.9g}"))
    if isinstance(v, Decimal):
        return ("num", float(v))
    if isinstance(v, bool):
        return ("bool", v)
    if isinstance(v, int):
        return ("num", float(v))
    if isinstance(v, dt.datetime):
        return ("ts", v.replace(tzinfo=None).isoformat())
    if isinstance(v, dt.date):
        return ("date", v.isoformat())
    if isinstance(v, (list, tuple)):
        return ("list", tuple(_norm(x) for x in v))
    return ("str", str(v))


def normalized(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


def assert_same(spark_df, folder: str, sql: str, ordered: bool = False):
    got = [tuple(r) for r in spark_df.collect()]
    cols, want = duckdb_rows(folder, sql)
    assert [c.lower() for c in spark_df.columns] == [c.lower() for c in cols], (spark_df.columns, cols)
    if ordered:
        assert [tuple(_norm(v) for v in r) for r in got] == [tuple(_norm(v) for v in r) for r in want]
    g, w = normalized(got), normalized(want)
    assert len(g) == len(w), (len(g), len(w))
    for a, b in zip(g, w):
        assert a == b, (a, b)
