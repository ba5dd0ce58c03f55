"""Joins: code matching, range and nearest-interval pairing, grids."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

def match_codes(facts: DataFrame, column: str | Column, codes: DataFrame, trim: bool = True,
                code_col: str = "code") -> DataFrame:
    """Fact rows whose code (space-trimmed if ``trim``) equals a listed code, exactly and case-sensitively.

    Each match carries the list row's columns; a code listed twice matches
    twice.  The optimizer broadcasts a list below its size threshold, so the
    fact table is not shuffled for the match, whatever its skew.
    """
    key = F.col(column) if isinstance(column, str) else column
    if trim:
        key = F.trim(key)
    return facts.join(codes, key == codes[code_col], "inner")


def semi_join(df: DataFrame, keys_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``df`` with a match in ``keys_df``; never multiplies rows."""
    return df.join(keys_df.select(*keys), list(keys), "left_semi")


def events_in_window(spine: DataFrame, events: DataFrame, key: str | Sequence[str], anchor: str, event_date: str,
                     lo: int, hi: int, offset_col: str = "days") -> DataFrame:
    """Events of each spine member dated from ``anchor + lo`` to ``anchor + hi`` days, inclusive.

    An equi-join on ``key`` followed by a day-offset filter; the offset
    (event date minus anchor) is returned as ``offset_col``.
    """
    joined = events.join(spine, [key] if isinstance(key, str) else list(key), "inner")
    days = F.datediff(F.col(event_date), F.col(anchor))
    return joined.withColumn(offset_col, days).filter(F.col(offset_col).between(lo, hi))


def interval_distance(point: str | Column, start: str | Column, end: str | Column) -> Column:
    """0 when the point lies in the closed interval, else days to the nearer end."""
    p = F.col(point) if isinstance(point, str) else point
    s = F.col(start) if isinstance(start, str) else start
    e = F.col(end) if isinstance(end, str) else end
    return F.greatest(F.lit(0), F.datediff(s, p), F.datediff(p, e))


def cross_grid(df: DataFrame, grid: DataFrame, predicate: Column | None = None) -> DataFrame:
    """Pair every row with every row of a small grid, optionally under a predicate."""
    out = df.crossJoin(grid)
    return out.filter(predicate) if predicate is not None else out
