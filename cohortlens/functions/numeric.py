"""Ratios, percentages, bins and bands."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(x: str | Column) -> Column:
    return F.col(x) if isinstance(x, str) else x


def ratio(a: str | Column, b: str | Column) -> Column:
    """``a / b`` as a double; NULL when ``b`` is 0 or NULL."""
    return F.try_divide(_c(a).cast("double"), F.nullif(_c(b).cast("double"), F.lit(0.0)))


def percent(a: str | Column, b: str | Column, digits: int = 1) -> Column:
    """``100 * a / b`` rounded half-up to ``digits`` decimals; NULL on a zero denominator."""
    exact = F.try_divide(_c(a).cast("decimal(38,10)") * 100, F.nullif(_c(b).cast("decimal(38,10)"), F.lit(0)))
    return F.round(exact, digits).cast("double")


def floor_to(x: str | Column, width: int) -> Column:
    """Start of the ``width``-wide bin holding ``x`` (floor division, so negatives go down)."""
    return (F.floor(_c(x) / F.lit(width)) * width).cast("int")


def top_code(x: str | Column, cap: int) -> Column:
    """``least(x, cap)``; a NULL ``x`` gives ``cap`` because least skips NULLs."""
    return F.least(_c(x), F.lit(cap))


def n_dobs(arr: str | Column) -> Column:
    """Number of birth dates on file; a NULL or empty list counts as 1."""
    return F.greatest(F.coalesce(F.size(_c(arr)), F.lit(1)), F.lit(1))


def band(x: str | Column, edges: Sequence[int], labels: Sequence[str]) -> Column:
    """Label half-open ranges: ``labels[i]`` for ``x < edges[i]``, the last label beyond."""
    if len(labels) != len(edges) + 1:
        raise ValueError("band needs one more label than edges")
    col = _c(x)
    out = None
    for edge, lab in zip(edges, labels):
        out = F.when(col < edge, lab) if out is None else out.when(col < edge, lab)
    return out.otherwise(labels[-1]) if out is not None else F.lit(labels[-1])


def band_rank(x: str | Column, edges: Sequence[int]) -> Column:
    """1-based index of the half-open band holding ``x``."""
    col = _c(x)
    out = None
    for i, edge in enumerate(edges, start=1):
        out = F.when(col < edge, i) if out is None else out.when(col < edge, i)
    return out.otherwise(len(edges) + 1)


def flag(cond: Column) -> Column:
    """A non-NULL 0/1 integer: 1 when ``cond`` is true, 0 when false or unknown."""
    return F.when(cond, 1).otherwise(0)
