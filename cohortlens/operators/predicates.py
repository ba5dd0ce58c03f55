"""Predicates and row-level derivations: lossless casts, code sets, window flags, group filters, censoring."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


# Plain decimal notation; type suffixes such as ``2d`` are text.
NUMBER = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"


class LossyCast(ValueError):
    """Casting text to integer turned a non-NULL value into NULL."""


def strict_int(df: DataFrame, column: str) -> DataFrame:
    """Cast a text column to integer through a number, truncating towards zero ('2.7' gives 2).

    Fails if any non-NULL text is not a number.  The check is one count over
    the column; the result is the lazily cast frame.
    """
    raw = F.col(column)
    as_num = F.when(F.trim(raw).rlike(NUMBER), F.expr(f"try_cast(`{column}` AS DOUBLE)"))
    bad = df.select(F.count_if(raw.isNotNull() & as_num.isNull()).alias("bad")).first()["bad"]
    if bad:
        raise LossyCast(f"{column}: {bad} non-NULL values are not numbers")
    return df.withColumn(column, as_num.cast("int"))


def code_set(codes: DataFrame, tab: str, code_types: Sequence[str], keep: Sequence[str] = ("baby_count",)) -> DataFrame:
    """One list and code system(s) from the cleaned code list; repeats are kept."""
    return (codes.filter((F.col("tab") == tab) & F.col("code_type").isin(*code_types))
                 .select("code", "code_type", *keep))


def window_flags(df: DataFrame, days: str, prefix: str, windows: Sequence[int], suffix: str = "d") -> DataFrame:
    """One 0/1 column per window: ``days <= w``; NULL days give 0."""
    return df.withColumns({f"{prefix}{w}{suffix}": F.when(F.col(days) <= w, 1).otherwise(0) for w in windows})


def passing_groups(df: DataFrame, key: Sequence[str], passes: Column, unknown: Column | None = None) -> DataFrame:
    """Keys of the groups in which any row passes or is ``unknown``."""
    keep = F.coalesce(passes, F.lit(False))
    if unknown is not None:
        keep = keep | F.coalesce(unknown, F.lit(False))
    return df.groupBy(*key).agg(F.max(keep.cast("int")).alias("_keep")).filter(F.col("_keep") == 1).select(*key)


def qualify_groups(df: DataFrame, key: Sequence[str], passes: Column, unknown: Column | None = None) -> DataFrame:
    """Keep all rows of a group if any row passes, or (with ``unknown``) the group has nothing to test.

    Implemented as a grouped flag joined back, so the decision per group is a
    map-side-combinable aggregate rather than a window over a group's rows.
    """
    key = list(key)
    return df.join(passing_groups(df, key, passes, unknown), key, "left_semi")


def censor(df: DataFrame, origin: str, days: str, cutoff, cap: int,
           followup: str = "followup_days", event: str = "event", time: str = "time") -> DataFrame:
    """Censor a time to event at ``least(cap, cutoff - origin)``.

    ``event`` is 1 if ``days`` is known and at most the follow-up; ``time`` is
    ``days`` for an event, else the follow-up (negative for origins after the cut-off).
    """
    cut = cutoff if isinstance(cutoff, Column) else F.lit(cutoff).cast("date")
    fu = F.least(F.lit(cap), F.datediff(cut, F.col(origin)))
    ev = F.when(F.col(days).isNotNull() & (F.col(days) <= F.col(followup)), 1).otherwise(0)
    return (df.withColumn(followup, fu.cast("int"))
              .withColumn(event, ev)
              .withColumn(time, F.when(F.col(event) == 1, F.col(days)).otherwise(F.col(followup)).cast("int")))
