"""Gaps and islands: collapse consecutive integer steps into runs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def label_runs(df: DataFrame, keys: Sequence[str], index: str, run_col: str = "run_id") -> DataFrame:
    """Number runs of consecutive ``index`` values per ``keys``; ``index`` must be distinct per key.

    A run starts where ``index`` is not one more than the value before it; runs
    are numbered 1, 2, ... in index order.  Both steps read the rows in the same
    order, so they are sorted once.
    """
    w = Window.partitionBy(*keys).orderBy(index)
    starts = F.coalesce(F.col(index) - F.lag(index).over(w) > 1, F.lit(True))
    return df.withColumn("_starts", starts.cast("long")).withColumn(run_col, F.sum("_starts").over(w)).drop("_starts")


def consecutive_runs(df: DataFrame, keys: Sequence[str], index: str, run_col: str = "run_id") -> DataFrame:
    """Label every row with the run of consecutive ``index`` values it belongs to.

    A run starts at the first row or where ``index`` exceeds the previous
    distinct index by more than 1; repeated indexes stay in their run.  The
    window runs over distinct indexes, so a key with many repeated rows does
    not make a large window partition.  NULL indexes get no run.
    """
    keys = list(keys)
    distinct = df.select(*keys, index).filter(F.col(index).isNotNull()).distinct()
    return df.join(label_runs(distinct, keys, index, run_col), [*keys, index], "left")
