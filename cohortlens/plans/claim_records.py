"""One record per claim, of whatever kind, from all its lines and diagnoses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def claim_records(lines: DataFrame, med_dx: DataFrame) -> DataFrame:
    """Dates, type, lines and codes of every claim with a line or a diagnosis.

    All rows of a person without a claim id form one claim.  Lines and diagnoses
    go through one grouping together, which combines them before the shuffle; a
    claim's codes are kept as sets, so repeated rows change only ``n_lines``.
    """
    none = lambda kind: F.lit(None).cast(kind)
    of_lines = lines.select("pers_id", "clm_id", "dos_from", "dos_thru", "admit_dt", "discharge_dt", F.trim("claim_type").alias("claim_type"),
                            F.lit(1).alias("line"), F.trim("proc_cd").alias("proc_cd"), none("date").alias("dos"), none("string").alias("dx"))
    of_dx = med_dx.select("pers_id", "clm_id", *(none("date").alias(c) for c in ("dos_from", "dos_thru", "admit_dt", "discharge_dt")),
                          none("string").alias("claim_type"), F.lit(0).alias("line"), none("string").alias("proc_cd"), "dos", F.trim("dx").alias("dx"))
    return of_lines.union(of_dx).groupBy("pers_id", "clm_id").agg(
        F.min("dos_from").alias("dos_from"), F.max("dos_thru").alias("dos_thru"), F.min("admit_dt").alias("admit_dt"),
        F.max("discharge_dt").alias("discharge_dt"), F.max("claim_type").alias("claim_type"), F.sum("line").alias("n_lines"),
        F.sort_array(F.collect_set("proc_cd")).alias("proc_codes"), F.min("dos").alias("first_dx_dos"),
        F.sort_array(F.collect_set("dx")).alias("dx_codes"))


def clustered_by_person(claims: DataFrame) -> DataFrame:
    """``claims`` in ranges of person and claim, so that a person's claims lie together.

    Readers of some persons skip the other files by their statistics.  A person
    with very many claims takes up several ranges.
    """
    return claims.repartitionByRange("pers_id", "clm_id").sortWithinPartitions("pers_id", "clm_id")
