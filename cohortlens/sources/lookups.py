"""Small typed tables: literal lookup rows and parameter grids."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


class KeyViolation(ValueError):
    """A key column holds a NULL or a repeated value."""


def check_key(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Fail unless ``key`` is non-NULL and unique in ``df``; return ``df`` unchanged.

    The check is one aggregation job over the key columns only.
    """
    key = list(key)
    nulls = F.count_if(reduce(lambda a, b: a | b, [F.col(k).isNull() for k in key]))
    stats = (df.groupBy(*key).agg(F.count(F.lit(1)).alias("_n"))
               .agg(nulls.alias("null_keys"), F.count_if(F.col("_n") > 1).alias("repeated_keys"))
               .first())
    if stats["null_keys"] or stats["repeated_keys"]:
        raise KeyViolation(f"key {key}: {stats['null_keys']} NULL, {stats['repeated_keys']} repeated")
    return df


def lookup_table(spark: SparkSession, rows: Iterable[Sequence], schema: T.StructType, key: Sequence[str]) -> DataFrame:
    """A typed literal table whose ``key`` is checked non-NULL and unique."""
    return check_key(spark.createDataFrame(list(rows), schema), key)


def parameter_grid(spark: SparkSession, **axes: Sequence[int]) -> DataFrame:
    """Every combination of the given integer axes, one column per axis."""
    cols: list[Column] = []
    for name, values in axes.items():
        cols.append(F.explode(F.array(*[F.lit(int(v)) for v in values])).alias(name))
    df = spark.range(1).select()
    for col in cols:
        df = df.select("*", col)
    return df
