"""Reading the text tables and writing intermediate tables to the shared work folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortlens.session import new_work_dir
from cohortlens.sources.tables import table_path


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` under ``folder``, with all its columns."""
    return spark.read.parquet(table_path(folder, name))


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once to a fresh folder of the shared work area and read back.

    Later steps start from files that every executor can read, so a lost
    executor costs a re-read and not a recomputation.
    """
    path = new_work_dir(df.sparkSession, label)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def unused(df: DataFrame, *names: str) -> list[str]:
    """Working names for new columns: each name, with underscores added until ``df`` has no such column."""
    taken, out = {c.lower() for c in df.columns}, []
    for name in names:
        while name.lower() in taken:
            name += "_"
        taken.add(name.lower())
        out.append(name)
    return out
