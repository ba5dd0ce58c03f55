"""Writers: replace a table in place, and publish a named set of result tables."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def replace_table(df: DataFrame, path: str, distribute_by: list[str] | None = None,
                  partition_by: list[str] | None = None) -> DataFrame:
    """Overwrite the Parquet table at ``path`` with ``df`` and return it read back.

    A rerun rebuilds the table instead of appending to it, and the read-back
    cuts the lineage so later stages plan against a small scan.  With
    ``distribute_by`` the rows are hash-partitioned on those keys first, so a
    table keyed by person is written in person-clustered files.
    """
    spark = df.sparkSession
    out = df.repartition(*distribute_by) if distribute_by else df
    # Static: partitions that the new table lacks go too, whatever the session's setting.
    writer = out.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return spark.read.parquet(path)


MANIFEST_SCHEMA = T.StructType([
    T.StructField("position", T.IntegerType(), False),
    T.StructField("name", T.StringType(), False),
    T.StructField("path", T.StringType(), False),
    T.StructField("columns", T.StringType(), False),
    T.StructField("notes", T.StringType()),
    T.StructField("written_at", T.StringType(), False),
])


def publish(tables: dict[str, DataFrame], location: str, notes: dict | None = None,
            fmt: str = "parquet") -> DataFrame:
    """Write an ordered, named set of result tables plus a manifest table.

    Each table goes to ``<location>/<name>`` in ``fmt`` (``parquet`` or ``csv``
    with a header).  The manifest at ``<location>/_manifest`` lists the tables in
    order with their columns and a JSON record of the run's parameters.
    """
    location = location.rstrip("/")
    spark: SparkSession | None = None
    rows = []
    stamp = dt.datetime.now(dt.timezone.utc).isoformat(timespec="seconds")
    for position, (name, df) in enumerate(tables.items(), start=1):
        spark = df.sparkSession
        path = f"{location}/{name}"
        writer = df.write.mode("overwrite")
        if fmt == "csv":
            writer.option("header", "true").csv(path)
        else:
            writer.parquet(path)
        rows.append((position, name, path, ",".join(df.columns), json.dumps(notes or {}, default=str), stamp))
    if spark is None:
        raise ValueError("publish needs at least one table")
    manifest = spark.createDataFrame(rows, MANIFEST_SCHEMA)
    manifest.coalesce(1).write.mode("overwrite").parquet(f"{location}/_manifest")
    return spark.read.parquet(f"{location}/_manifest")
