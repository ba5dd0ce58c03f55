"""Code-list spreadsheets exported as one table per tab (CSV or Parquet), stacked into one table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.operators.reshape import union_all


def stack_sheets(sheets: dict[str, DataFrame], label: str = "source_sheet") -> DataFrame:
    """Stack all-text sheets with different columns, tagging each row with its sheet name.

    Every column is read as text; a column missing from a sheet is NULL there.
    """
    frames = [df.select(*[F.col(c).cast("string").alias(c) for c in df.columns], F.lit(name).alias(label))
              for name, df in sheets.items()]
    return union_all(*frames)


def read_sheets(spark: SparkSession, paths: dict[str, str], fmt: str = "csv") -> DataFrame:
    """Read one exported file per sheet as text (no type inference) and stack them."""
    frames = {}
    for name, path in paths.items():
        reader = spark.read.option("header", "true").option("inferSchema", "false") if fmt == "csv" else spark.read
        frames[name] = reader.format(fmt).load(path)
    return stack_sheets(frames)
