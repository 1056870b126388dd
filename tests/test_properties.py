"""Property tests against plain-Python statements of the same rules."""

import math
import re

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tesserae.functions.text import clean_title, junk_rule
from tesserae.plans import stats as stx

PUNCT = set('!"#$%&()*+,-./:;<=>?@[]^_`{|}~')


def py_clean(t: str) -> str:
    s = t.strip()
    s = s[:1].upper() + s[1:].lower()
    return "".join(ch for ch in s if ord(ch) <= 0x7F)


def py_rule(c: str):
    if c.strip() == "":
        return "blank"
    if all(ch in PUNCT for ch in c):
        return "punct_only"
    if all(ch in PUNCT or ch in "0123456789" for ch in c):
        return "punct_digit_only"
    if not re.search("[A-Za-z]", c):
        return "no_letter"
    return None


TITLE_CHARS = st.sampled_from(list("aZ9 !?#'\\\t\n\x1c\xa0éñЖ日-._") + ["  "])


@settings(max_examples=25, deadline=None)
@given(st.lists(st.lists(TITLE_CHARS, max_size=10).map("".join), min_size=1, max_size=25))
def test_title_rules_match_python(spark, titles):
    df = spark.createDataFrame([(t,) for t in titles], "t string")
    got = [(r.c, r.r) for r in df.select(clean_title("t").alias("c")).withColumn("r", junk_rule("c")).collect()]
    want = [(py_clean(t), py_rule(py_clean(t))) for t in titles]
    assert got == want


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["Op-1", "Op-2", None]),
                          st.one_of(st.none(), st.just(float("nan")), st.floats(90, 110))),
                min_size=1, max_size=40))
def test_group_statistics_match_numpy(spark, rows):
    df = spark.createDataFrame([(i, v, 50.0, 20.0, op) for i, (op, v) in enumerate(rows)],
                               "row_id long, length double, width double, height double, operator string")
    bands = {r.operator: r for r in stx.sigma_bands(df).collect()}
    tests = {r.operator: r for r in stx.z_test(df).collect()}
    values = [v for _, v in rows if v is not None and not math.isnan(v)]
    overall = float(np.mean(values)) if values else None
    for op in {op for op, _ in rows}:
        xs = np.array([v for o, v in rows if o == op and v is not None and not math.isnan(v)])
        b, z = bands[op], tests[op]
        assert b.n == len(xs) == z.n
        if len(xs) == 0:
            assert b.mean is None and b.std_pop is None
            continue
        assert math.isclose(b.mean, xs.mean(), rel_tol=1e-9)
        assert math.isclose(b.std_pop, xs.std(), rel_tol=1e-7, abs_tol=1e-9)
        sd = xs.std(ddof=1) if len(xs) > 1 else None
        if sd is None or sd == 0:
            assert z.z is None and z.p_value is None
        elif sd > 1e-6:
            want = (xs.mean() - overall) / (sd / math.sqrt(len(xs)))
            assert math.isclose(z.z, want, rel_tol=1e-6, abs_tol=1e-9)
            assert abs(z.p_value - math.erfc(abs(want) / math.sqrt(2))) < 1e-7


@settings(max_examples=25, deadline=None)
@given(st.lists(st.lists(TITLE_CHARS, max_size=10).map("".join), min_size=1, max_size=25))
def test_kept_titles_are_those_without_a_rule(spark, titles):
    from tesserae.functions.text import is_kept_title
    df = spark.createDataFrame([(t,) for t in titles], "t string").select(clean_title("t").alias("c"))
    got = [(r.kept, r.rule is None) for r in df.select(is_kept_title("c").alias("kept"),
                                                        junk_rule("c").alias("rule")).collect()]
    assert all(kept == no_rule for kept, no_rule in got)
