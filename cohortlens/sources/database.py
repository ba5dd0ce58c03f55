"""Parallel reads of claim tables held in a relational database, over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from cohortlens.schemas import MEDICAL_ADJ, conform


def read_database(spark: SparkSession, url: str, table: str, user: str, password: str,
                  schema: T.StructType = MEDICAL_ADJ, partition_column: str | None = "pers_id",
                  lower_bound: int | None = None, upper_bound: int | None = None, num_partitions: int = 64,
                  driver: str | None = None, fetch_size: int = 10_000) -> DataFrame:
    """Read ``table`` (or a parenthesised query) in parallel and conform it to ``schema``.

    Credentials come from the caller.  With a numeric ``partition_column`` and
    its bounds the read is split into ``num_partitions`` range queries; values
    outside the bounds land in the first or last range and NULLs in the first,
    so no row is lost and the rows do not depend on the partition count.
    Without bounds the table is read by one query.
    """
    reader = (spark.read.format("jdbc").option("url", url).option("dbtable", table)
              .option("user", user).option("password", password).option("fetchsize", fetch_size))
    if driver:
        reader = reader.option("driver", driver)
    if partition_column and lower_bound is not None and upper_bound is not None:
        reader = (reader.option("partitionColumn", partition_column).option("lowerBound", lower_bound)
                  .option("upperBound", upper_bound).option("numPartitions", num_partitions))
    return conform(reader.load(), schema, table)
