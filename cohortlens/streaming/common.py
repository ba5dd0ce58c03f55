"""Shared pieces of the incremental builds: stream sources, and result tables that change by person."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_stream(spark: SparkSession, path: str, schema: T.StructType, max_files: int | None = None) -> DataFrame:
    """A Parquet file stream with a declared schema (new files are picked up as they land)."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


def run_available(query_builder) -> None:
    """Start a query that processes everything available, then stops, and wait for it."""
    q = query_builder.trigger(availableNow=True).start()
    q.awaitTermination()
    exc = q.exception()
    if exc is not None:
        raise RuntimeError(str(exc))


def keep_current(results: DataFrame, target: str, checkpoint: str) -> DataFrame:
    """Process all available input of the stream ``results`` and return the newest rows of every person.

    Each batch of ``results`` holds all rows of the persons (``pers_id``) that it
    touched.  It goes to a folder of its own, which a replay overwrites; of each
    person, the newest batch counts.
    """
    spark = results.sparkSession

    def write(batch: DataFrame, epoch: int) -> None:
        batch.write.mode("overwrite").parquet(f"{target}/batch={epoch}")

    run_available(results.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", checkpoint))
    schema = T.StructType([*results.schema.fields, T.StructField("batch", T.LongType())])
    try:
        every = spark.read.schema(schema).parquet(target)
    except AnalysisException as err:  # nothing has arrived yet
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], results.schema)
    newest = every.groupBy("pers_id").agg(F.max("batch").alias("batch"))
    return every.join(newest, ["pers_id", "batch"], "left_semi").select(*results.columns)
