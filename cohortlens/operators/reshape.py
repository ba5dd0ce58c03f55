"""Unions, stacking, long/wide reshaping and ordering helpers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def union_all(*dfs: DataFrame) -> DataFrame:
    """Bag union by column name; columns missing from a frame become typed NULLs."""
    out = dfs[0]
    for df in dfs[1:]:
        out = out.unionByName(df, allowMissingColumns=True)
    return out


def stack(frames: dict[str, DataFrame], label_column: str) -> DataFrame:
    """Union frames by name with a label column holding each frame's key."""
    labelled = [df.select(F.lit(label).alias(label_column), *df.columns) for label, df in frames.items()]
    return union_all(*labelled)


def to_long(df: DataFrame, ids: Sequence[str], columns: Sequence[str], name: str = "name", value: str = "value") -> DataFrame:
    """Wide to long, keeping NULL values."""
    return df.unpivot(list(ids), list(columns), name, value)


def to_wide(df: DataFrame, ids: Sequence[str], column: str, values: Sequence, value: str,
            fill: int | None = None, name: str = "{}") -> DataFrame:
    """Long to wide over the declared ``values`` of ``column``, optionally zero-filled and renamed."""
    wide = df.groupBy(*ids).pivot(column, list(values)).agg(F.sum(value).cast("long"))
    for v in values:
        col = str(v)
        target = name.format(v)
        if fill is not None:
            wide = wide.withColumn(col, F.coalesce(F.col(col), F.lit(fill).cast("long")))
        if target != col:
            wide = wide.withColumnRenamed(col, target)
    return wide


def sort_by_levels(df: DataFrame, column: str, levels: Sequence[str], *then: str | Column) -> DataFrame:
    """Order by the declared position of ``column`` in ``levels`` (unknown values last), then ``then``."""
    pos = F.array_position(F.array(*[F.lit(x) for x in levels]), F.col(column))
    return df.orderBy(F.when(pos == 0, F.lit(len(levels) + 1)).otherwise(pos), *then)


def top_k(df: DataFrame, order: Sequence[str | Column], k: int) -> DataFrame:
    """First ``k`` rows of an ordering (a display cut; reports return all rows)."""
    return df.orderBy(*order).limit(k)
