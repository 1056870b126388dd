"""Numeric expressions: exact half-up decimal quotients, NaN handling, the
normal distribution's two-sided tail.

The normal tail is written as plain SQL arithmetic text, so the same
expression runs inside Spark (via ``F.expr``) and in any SQL engine used to
cross-check results.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Two-sided 5% critical value of the standard normal distribution.
Z_975 = 1.959963984540054


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c) -> Column:
    """NaN becomes NULL, so that aggregates skip it as missing."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def to_nullable_int(c) -> Column:
    """Whole-valued numbers or numeric text to a 64-bit integer; other values give NULL.

    Values outside the 64-bit range give NULL as well, instead of failing the job.
    """
    d = _col(c).try_cast("double")
    return F.when(~F.isnan(d) & (d == F.floor(d)), d.try_cast("long"))


def half_up_quotient(num, den, scale: int, precision: int = 38) -> Column:
    """``num / den`` rounded half away from zero to ``scale`` places, exactly.

    Both inputs must be whole numbers (integers, or decimals of scale 0).
    The quotient is formed with integer arithmetic:
    floor((2 |num| 10^scale + |den|) / (2 |den|)), signed, so no intermediate
    rounding can push a value across a half.  NULL when ``den`` is 0 or
    either input is NULL.
    """
    n = _col(num).cast("decimal(26,0)")
    d = _col(den).cast("decimal(12,0)")
    numer = (F.abs(n) * F.lit(2 * 10**scale) + F.abs(d)).cast("decimal(26,0)")
    denom = (F.abs(d) * F.lit(2)).cast("decimal(12,0)")
    q = F.floor(numer / denom).cast("decimal(38,0)")
    signed = F.when(F.signum(n) * F.signum(d) < 0, -q).otherwise(q)
    value = signed / F.lit(10**scale)
    return F.when(d != 0, value.cast(f"decimal({precision},{scale})"))


def half_up_quotient_sql(num: str, den: str, scale: int, precision: int = 38) -> str:
    """The SQL text of :func:`half_up_quotient` for an engine with 128-bit integers."""
    n = f"CAST(({num}) AS HUGEINT)"
    d = f"CAST(({den}) AS HUGEINT)"
    q = f"((abs({n}) * {2 * 10**scale} + abs({d})) // (2 * abs({d})))"
    return (
        f"CASE WHEN ({den}) <> 0 THEN CAST(CAST(sign({n}) * sign({d}) * {q} AS DECIMAL(38,0))"
        f" / {10**scale} AS DECIMAL({precision},{scale})) END"
    )


def _fmt(v: float) -> str:
    return f"{v:.17e}"


# Terms of the Maclaurin series of erf and of the continued fraction of erfc.
_ERF_TERMS = 32
_ERFC_FRACTION_DEPTH = 40
_ERF_SWITCH = 2.0


def erfc_sql(x: str) -> str:
    """SQL text for erfc(x), x >= 0, accurate to about 1e-15 absolute.

    Below 2 it uses 1 - erf(x) with erf's Maclaurin series in Horner form;
    from 2 on, the Laplace continued fraction of erfc.
    """
    coeffs = [(-1) ** n / (math.factorial(n) * (2 * n + 1)) for n in range(_ERF_TERMS)]
    y = f"(({x}) * ({x}))"
    horner = _fmt(coeffs[-1])
    for c in reversed(coeffs[:-1]):
        horner = f"({horner} * {y} + {_fmt(c)})"
    series = f"(1.0e0 - {_fmt(2 / math.sqrt(math.pi))} * ({x}) * {horner})"
    frac = f"({x})"
    for k in range(_ERFC_FRACTION_DEPTH, 0, -1):
        frac = f"(({x}) + {_fmt(k / 2)} / {frac})"
    tail = f"(exp(-{y}) / ({_fmt(math.sqrt(math.pi))} * {frac}))"
    return f"(CASE WHEN ({x}) < {_fmt(_ERF_SWITCH)} THEN {series} ELSE {tail} END)"


def two_sided_p_sql(z: str) -> str:
    """SQL text for 2 (1 - Phi(|z|)) = erfc(|z| / sqrt 2)."""
    return erfc_sql(f"(abs({z}) / {_fmt(math.sqrt(2.0))})")


def two_sided_p(z: str) -> Column:
    """Two-sided p-value of the standard normal statistic in column ``z``."""
    return F.expr(two_sided_p_sql(f"`{z}`"))
