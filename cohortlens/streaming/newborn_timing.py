"""Per-infant newborn-claim timing kept current as diagnosis and claim-line feeds arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.operators.joins import match_codes
from cohortlens.operators.predicates import code_set
from cohortlens.schemas import MED_DX, MEDICAL_ADJ
from cohortlens.streaming.common import keep_current, read_stream


def newborn_hit_stream(dx: DataFrame, lines: DataFrame, codes: DataFrame, spine: DataFrame) -> DataFrame:
    """Streaming newborn hits of cohort infants, with birth date and signed day offset (not yet distinct)."""
    dx_codes = code_set(codes, "newborn", ["ICD-10-CM"], keep=[]).select("code")
    cpt_codes = code_set(codes, "newborn", ["CPT"], keep=[]).select("code")
    members = spine.select("pers_id", "dob")
    dx_hits = (match_codes(dx.select("pers_id", "clm_id", "dos", "dx"), "dx", dx_codes)
               .join(members, "pers_id", "inner")
               .select("pers_id", "dob", "clm_id", "dos", "code", F.lit("ICD-10-CM").alias("code_type")))
    cpt_hits = (match_codes(lines.select("pers_id", "clm_id", "dos_from", "proc_cd"), "proc_cd", cpt_codes)
                .join(members, "pers_id", "inner")
                .select("pers_id", "dob", "clm_id", F.col("dos_from").alias("dos"), "code", F.lit("CPT").alias("code_type")))
    return dx_hits.unionByName(cpt_hits).withColumn("days_from_dob", F.datediff("dos", "dob"))


def run_newborn_timing(spark: SparkSession, dx_source: str, lines_source: str, codes: DataFrame, spine: DataFrame,
                       target: str, checkpoint: str, max_files: int | None = None) -> DataFrame:
    """Process all available feed files and return the per-infant timing table.

    The state of an infant is its first dates and the set of its newborn claims,
    which repeated and late rows leave right.
    """
    hits = newborn_hit_stream(read_stream(spark, dx_source, MED_DX, max_files), read_stream(spark, lines_source, MEDICAL_ADJ, max_files), codes, spine)
    days = lambda code_type: F.min(F.when(F.col("code_type") == code_type, F.col("days_from_dob")))
    timing = hits.where(F.col("days_from_dob") >= 0).groupBy("pers_id").agg(
        F.min("dos").alias("first_nb_claim_dt"), F.min("days_from_dob").alias("days_to_first_nb_claim"), days("CPT").alias("days_to_first_nb_cpt"),
        days("ICD-10-CM").alias("days_to_first_nb_dx"), F.size(F.collect_set("clm_id")).cast("long").alias("n_nb_claims"))
    return keep_current(timing, target, checkpoint)
