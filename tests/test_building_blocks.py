import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tesserae.functions.dates import parse_yy_dd_mm, whole_months
from tesserae.functions.numeric import half_up_quotient
from tesserae.functions.text import strip_text
from tesserae.operators import frames
from tesserae.operators.ordering import first_per_key, row_index


def _months(a: dt.date, b: dt.date) -> int:
    def forward(x, y):
        return 12 * (y.year - x.year) + y.month - x.month - (1 if y.day < x.day else 0)
    return forward(a, b) if b >= a else -forward(b, a)


def test_larger_tables_are_spread_over_more_partitions(spark):
    fewest = spark.sparkContext.defaultParallelism
    spread = frames.spread(spark.range(50 * fewest).selectExpr("id % 40 AS k", "id"), "k", rows=10)
    assert spread.rdd.getNumPartitions() == 5 * fewest + 1
    places = spread.select("k", F.spark_partition_id().alias("p")).distinct()
    assert places.count() == 40 and spread.count() == 50 * fewest


@settings(max_examples=20, deadline=None)
@given(st.lists(st.tuples(st.dates(dt.date(1950, 1, 1), dt.date(2100, 1, 1)),
                          st.dates(dt.date(1950, 1, 1), dt.date(2100, 1, 1))), min_size=1, max_size=30))
def test_whole_months_property(spark, pairs):
    df = spark.createDataFrame(pairs, "a date, b date")
    got = [r.m for r in df.select(whole_months("a", "b").alias("m")).collect()]
    assert got == [_months(a, b) for a, b in pairs]


@settings(max_examples=20, deadline=None)
@given(st.lists(st.tuples(st.integers(-10**12, 10**12), st.integers(-10**6, 10**6)), min_size=1, max_size=30))
def test_half_up_quotient_property(spark, pairs):
    from decimal import ROUND_HALF_UP, Decimal
    df = spark.createDataFrame(pairs, "n long, d long")
    got = [r.q for r in df.select(half_up_quotient("n", "d", 2).alias("q")).collect()]
    want = [None if d == 0 else (Decimal(n) / Decimal(d)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
            for n, d in pairs]
    assert got == want


@settings(max_examples=20, deadline=None)
@given(st.lists(st.text(alphabet=" \t\n\xa0 \x1cab é", max_size=8), min_size=1, max_size=20))
def test_strip_matches_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r.s for r in df.select(strip_text("t").alias("s")).collect()] == [t.strip() for t in texts]


def test_two_digit_years(spark):
    df = spark.createDataFrame([("18.31.05",), ("68.01.02",), ("69.01.02",), ("17.32.01",), ("x",)], "t string")
    got = [r.d for r in df.select(parse_yy_dd_mm("t").alias("d")).collect()]
    assert got == [dt.date(2018, 5, 31), dt.date(2068, 2, 1), dt.date(1969, 2, 1), None, None]


def test_row_index_is_gapless_under_any_partitioning(spark):
    df = spark.range(0, 1000).select((F.col("id") * 7 % 1000).alias("k")).repartition(13)
    for parts in (1, 5, 32):
        got = sorted((r.k, r.n) for r in row_index(df, ["k"], name="n", start=3, partitions=parts).collect())
        assert got == [(k, k + 3) for k in range(1000)]


def test_first_per_key_treats_null_keys_alike(spark):
    df = spark.createDataFrame([(None, 2, "b"), (None, 1, "a"), ("x", 5, "c"), ("x", 4, "d")], "k string, o long, v string")
    got = sorted((r.k or "", r.o, r.v) for r in first_per_key(df, ["k"], ["o"]).collect())
    assert got == [("", 1, "a"), ("x", 4, "d")]


def test_frame_helpers(spark):
    df = spark.createDataFrame([(1, "a"), (2, None), (3, "c")], "id long, v string")
    assert [r.id for r in frames.delete_where(df, F.col("v") == "a").orderBy("id").collect()] == [2, 3]
    swapped = frames.replace_values(df, "v", ["a", "c"], ["c", "a"]).orderBy("id").collect()
    assert [r.v for r in swapped] == ["c", None, "a"]
    stacked = frames.union_sources([df, df.select("id")])
    assert stacked.count() == 6 and stacked.where("source = 1 AND v IS NULL").count() == 3
    applied = frames.apply_function(df, lambda i, v: f"{i}:{v}", ["id", "v"], "string", "label")
    assert sorted(r.label for r in applied.collect()) == ["1:a", "2:None", "3:c"]


def test_first_rows_per_group_with_a_hot_group(spark):
    from tesserae.operators.ordering import first_rows_per_group
    rows = [("hot" if i % 4 else f"g{i % 3}", i // 2, i) for i in range(4000)]
    df = spark.createDataFrame(rows, "g string, o long, v long")
    got = first_rows_per_group(df, "g", "o", 50, width=7).collect()
    by_group = {}
    for r in got:
        by_group.setdefault(r.g, []).append(r.o)
    for g, orders in by_group.items():
        want = sorted(o for (gg, o, _) in rows if gg == g)[:50]
        assert sorted(orders) == want


def test_assign_keys_rows_at_and_nullable_ints(spark):
    from tesserae.functions.numeric import to_nullable_int
    from tesserae.operators.ordering import assign_keys, rows_at
    new = spark.createDataFrame([(30,), (10,), (20,)], "e long")
    existing = spark.createDataFrame([(7,), (3,)], "k long")
    assert sorted(tuple(r) for r in assign_keys(new, existing, "k", ["e"]).collect()) == [(10, 8), (20, 9), (30, 10)]
    empty = spark.createDataFrame([], "k long")
    assert sorted(r.k for r in assign_keys(new, empty, "k", ["e"]).collect()) == [1, 2, 3]
    picked = rows_at(new, spark.createDataFrame([(0,), (2,), (9,)], "position long"), "e")
    assert sorted(r.e for r in picked.collect()) == [10, 30]
    positions = spark.createDataFrame([(1,), (1,)], "p long")
    assert [tuple(r) for r in rows_at(new, positions, "e", name="p").collect()] == [(20, 1)]
    assert rows_at(new.limit(0), positions, "e", name="p").collect() == []
    many = spark.range(0, 9000, 3).select((F.col("id") * F.col("id") % 20011).alias("n")).distinct().withColumn(
        "g", F.when(F.col("n") % 5 > 0, F.when(F.col("n") % 5 == 1, "a").otherwise("")))
    wanted = spark.range(0, 700, 7).select(F.col("id").alias("at"), F.explode(F.array(F.lit("a"), F.lit(""), F.lit(None))).alias("g"))
    groups = {}
    for row in many.orderBy("n").collect():
        groups.setdefault(row.g, []).append(row.n)
    expected = {(g, i, numbers[i]) for g, numbers in groups.items() for i in range(0, min(700, len(numbers)), 7)}
    for blocks in (3, 500):
        found = rows_at(many, wanted, "n", name="at", by="g", blocks=blocks).collect()
        assert len(found) == len(expected) and {(r.g, r["at"], r.n) for r in found} == expected
    vals = spark.createDataFrame([("3.0",), ("2.5",), (None,), ("x",), ("7",)], "v string")
    assert [r.i for r in vals.select(to_nullable_int("v").alias("i")).collect()] == [3, None, None, None, 7]
