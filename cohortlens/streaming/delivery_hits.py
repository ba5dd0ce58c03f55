"""Delivery code hits as claims and diagnoses stream in (append-only, exactly once)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.operators.joins import match_codes
from cohortlens.operators.predicates import code_set
from cohortlens.plans.deliveries import HIT_COLUMNS
from cohortlens.schemas import MED_DX, MEDICAL_ADJ
from cohortlens.streaming.common import read_stream, run_available


def delivery_hit_stream(dx: DataFrame, lines: DataFrame, codes: DataFrame) -> DataFrame:
    """Streaming delivery hits: diagnosis hits distinct over the whole stream, procedure hits with repeats.

    The distinct is a stateful de-duplication without a watermark, because a
    late diagnosis must still be recognised as a repeat; its state is one key
    per distinct diagnosis hit.
    """
    dx_codes = code_set(codes, "delivery", ["ICD-10-CM"], keep=["baby_count"]).select("code", "baby_count")
    cpt_codes = code_set(codes, "delivery", ["CPT"], keep=[]).select("code")
    dx_hits = (match_codes(dx.select("pers_id", "clm_id", "dx"), "dx", dx_codes)
               .select("pers_id", "clm_id", "code", F.col("baby_count").cast("int"))
               .dropDuplicates(["pers_id", "clm_id", "code", "baby_count"])
               .select("pers_id", "clm_id", "code", F.lit("ICD-10-CM").alias("code_type"), "baby_count",
                       F.lit(None).cast("date").alias("line_dos_from"), F.lit(None).cast("date").alias("line_dos_thru")))
    cpt_hits = (match_codes(lines.select("pers_id", "clm_id", "proc_cd", "dos_from", "dos_thru"), "proc_cd", cpt_codes)
                .select("pers_id", "clm_id", "code", F.lit("CPT").alias("code_type"), F.lit(None).cast("int").alias("baby_count"),
                        F.col("dos_from").alias("line_dos_from"), F.col("dos_thru").alias("line_dos_thru")))
    return dx_hits.unionByName(cpt_hits).select(*HIT_COLUMNS)


def run_delivery_hits(spark: SparkSession, dx_source: str, lines_source: str, codes: DataFrame, sink: str,
                      checkpoint: str, max_files: int | None = None) -> DataFrame:
    """Process all available feed files into the Parquet sink and return the sink's rows.

    The file sink and the checkpoint together make the append exactly once:
    a restart resumes from the last committed batch.
    """
    dx = read_stream(spark, dx_source, MED_DX, max_files)
    lines = read_stream(spark, lines_source, MEDICAL_ADJ, max_files)
    hits = delivery_hit_stream(dx, lines, codes)
    run_available(hits.writeStream.format("parquet").option("path", sink).option("checkpointLocation", checkpoint)
                  .outputMode("append"))
    return spark.read.parquet(sink)
