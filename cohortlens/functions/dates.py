"""Calendar helpers: years, day differences, YYYYMM months and completed ages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def idiv(x: str | Column, n: int) -> Column:
    """Floor division of an integer column by a positive constant, exact for 64-bit values."""
    col = _c(x).cast("long")
    return ((col - F.pmod(col, F.lit(n))) / F.lit(n)).cast("long")


def year(d: str | Column) -> Column:
    """Calendar year of a date, as an integer."""
    return F.year(_c(d))


def month_index(yrmon: str | Column) -> Column:
    """``year * 12 + month`` of a ``YYYYMM`` integer; consecutive months differ by 1."""
    m = _c(yrmon).cast("long")
    return idiv(m, 100) * 12 + F.pmod(m, F.lit(100))


def month_start(yrmon: str | Column) -> Column:
    """First day of a ``YYYYMM`` month.  A month outside 1-12 raises."""
    m = _c(yrmon).cast("long")
    return F.make_date(idiv(m, 100).cast("int"), F.pmod(m, F.lit(100)).cast("int"), F.lit(1))


def index_start(idx: str | Column) -> Column:
    """First day of the month with index ``year * 12 + month``."""
    i = _c(idx).cast("long") - 1
    return F.make_date(idiv(i, 12).cast("int"), (F.pmod(i, F.lit(12)) + 1).cast("int"), F.lit(1))


def month_end(d: str | Column) -> Column:
    """Last day of the month of a date."""
    return F.last_day(_c(d))


def age_years(on: str | Column, dob: str | Column) -> Column:
    """Completed years from ``dob`` to ``on``, truncated towards zero; NULL if either is NULL.

    Someone born on 29 February is 12 on 28 February of a non-leap year
    twelve years on only if that day has passed the birthday: 2008-02-29 gives
    11 on 2020-02-28 and 12 on 2020-02-29 and 2021-02-28.
    """
    return F.timestamp_diff("YEAR", _c(dob), _c(on)).cast("int")
