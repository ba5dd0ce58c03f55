"""Scans of the input tables, checked against their declared schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from cohortlens.schemas import INPUTS, conform


def table_path(location: str, name: str) -> str:
    """Where table ``name`` lives under ``location``: ``<location>/<name>.parquet``."""
    return f"{location.rstrip('/')}/{name}.parquet"


def stream_path(location: str, name: str) -> str:
    """A path the file stream source accepts for table ``name``.

    A table stored as one Parquet file is addressed through a one-character
    glob, because the stream source lists a folder or a pattern, not a file.
    """
    path = table_path(location, name)
    if "://" not in path and os.path.isfile(path):
        return f"{path[:-1]}[{path[-1]}]"
    return path


def read_table(spark: SparkSession, location: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Scan table ``name`` and conform it to its declared schema.

    Only declared columns are kept, so Parquet reads just those columns; later
    filters on them are pushed into the scan by the optimizer.
    """
    schema = schema or INPUTS[name]
    return conform(spark.read.parquet(table_path(location, name)), schema, name)
