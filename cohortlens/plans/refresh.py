"""The infant table brought up to date with a new load of claims."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.config import StudyConfig
from cohortlens.plans import infants as I


def records_from(lines: DataFrame, med_dx: DataFrame, codes: DataFrame, spine: DataFrame, pick: DataFrame, cfg: StudyConfig) -> DataFrame:
    """Infant records of the persons in ``spine`` from the given claims."""
    timing = I.newborn_timing(I.newborn_hits(med_dx, lines, codes, spine))
    return I.infant_records(spine, pick, timing, I.any_claim_timing(lines, spine, cfg), cfg)


def infants_touched(new_lines: DataFrame, new_dx: DataFrame, codes: DataFrame, spine: DataFrame, cfg: StudyConfig) -> DataFrame:
    """Infants for whom a new load has a claim that their record counts."""
    newborn = I.newborn_hits(new_dx, new_lines, codes, spine).where(F.col("days_from_dob") >= 0)
    return newborn.select("pers_id").union(I.any_claim_timing(new_lines, spine, cfg).select("pers_id")).distinct()


def refreshed_records(records: DataFrame, touched: DataFrame, lines: DataFrame, med_dx: DataFrame, codes: DataFrame,
                      spine: DataFrame, pick: DataFrame, cfg: StudyConfig) -> DataFrame:
    """``records`` with those of the infants ``touched`` made anew from all their claims; the others stay as they are.

    A claim with lines in both loads counts once, and a load applied twice
    changes nothing, because old and new claims of an infant are read together.
    """
    anew = records_from(lines, med_dx, codes, spine.join(touched, "pers_id", "left_semi"), pick, cfg)
    return records.join(touched, "pers_id", "left_anti").unionByName(anew)


def changed_records(old: DataFrame, new: DataFrame) -> DataFrame:
    """Infants whose record differs in any column, with old and new claim days and counts."""
    both = old.alias("old").join(new.alias("new"), "pers_id")
    differs = reduce(or_, (~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")) for c in old.columns if c != "pers_id"))
    shown = ["days_to_first_nb_claim", "n_nb_claims", "days_to_first_any_claim", "n_any_claims_400d"]
    return both.where(differs).select("pers_id", "new.birth_year", "new.ins", *(F.col(f"{side}.{c}").alias(f"{side}_{c}") for c in shown for side in ("old", "new")))
