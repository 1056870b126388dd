"""Date expressions: whole months, open-ended periods, two-digit years."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# An end date in this year means "still current".
OPEN_END_YEAR = 9999


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _date(value) -> Column:
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value)


def close_open_end(end, as_of) -> Column:
    """The end date, or ``as_of`` when the end lies in year 9999."""
    end = _col(end)
    return F.when(F.year(end) == OPEN_END_YEAR, _date(as_of)).otherwise(end)


def _forward_months(a: Column, b: Column) -> Column:
    return (
        (F.year(b) - F.year(a)) * 12
        + (F.month(b) - F.month(a))
        - F.when(F.dayofmonth(b) < F.dayofmonth(a), 1).otherwise(0)
    )


def whole_months(start, end) -> Column:
    """Completed months from ``start`` to ``end``, truncated toward zero.

    12 x year difference + month difference, less one when the end's day of
    month is below the start's (31 January to 28 February is 0).  When the
    end precedes the start the result is minus the months from end to start.
    """
    a, b = _col(start), _col(end)
    return F.when(b >= a, _forward_months(a, b)).otherwise(-_forward_months(b, a))


def parse_yy_dd_mm(c) -> Column:
    """Read ``yy.dd.MM`` text as a date; years 00-68 are 20yy, 69-99 are 19yy.

    Text that is not a valid date gives NULL instead of failing the job.
    """
    parts = F.split(_col(c), r"\.")
    yy = parts.getItem(0).try_cast("int")
    dd = parts.getItem(1).try_cast("int")
    mm = parts.getItem(2).try_cast("int")
    year = F.when(yy < 69, yy + 2000).otherwise(yy + 1900)
    text = F.format_string("%04d-%02d-%02d", year, mm, dd)
    valid = F.size(parts) == 3
    return F.when(valid, F.try_to_date(text, "yyyy-MM-dd"))


def written_date(c) -> Column:
    """The calendar date written at the start of ISO 8601 text, no zone shift."""
    return F.try_to_date(F.substring(_col(c), 1, 10), "yyyy-MM-dd")
