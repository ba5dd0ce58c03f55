"""Person-year builds: untrimmed code hits per person and source year, with birth-date flags.

These builds match codes exactly as stored (no trimming), take the year from
the source ``yr`` column, and aggregate in two passes (claim, then
person-year), which defines how hits and claims are counted.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.config import StudyConfig
from cohortlens.functions.dates import age_years
from cohortlens.functions.numeric import n_dobs
from cohortlens.functions.payer import payer_bucket, submitter_bucket
from cohortlens.operators.aggregates import waterfall
from cohortlens.operators.joins import match_codes
from cohortlens.operators.predicates import code_set


def dob_flags(dob: DataFrame) -> DataFrame:
    """Per person over all birth rows: earliest date, multiple-date flag (NULL as 0), stored date count."""
    return dob.groupBy("pers_id").agg(
        F.min("dob_derv").alias("dob_derv"),
        F.max(F.coalesce(F.col("mult_dob"), F.lit(0))).alias("mult_dob"),
        F.max(n_dobs("dobs")).alias("n_dobs"))


def _in_list(facts: DataFrame, column: str, codes: DataFrame) -> DataFrame:
    """Rows whose untrimmed code is in the list (a semi join, so a code listed twice matches once)."""
    return facts.join(codes.select(F.col("code").alias("_code")).distinct(),
                      F.col(column) == F.col("_code"), "left_semi")


def newborn_code_hits(med_dx: DataFrame, lines: DataFrame, codes: DataFrame) -> DataFrame:
    """Untrimmed newborn hits of anyone: (person, source year, date, claim, code, type, payer code)."""
    dx = _in_list(med_dx, "dx", code_set(codes, "newborn", ["ICD-10-CM"], keep=[])).select(
        "pers_id", F.col("yr").alias("year"), "dos", "clm_id", F.col("dx").alias("code"),
        F.lit("ICD-10-CM").alias("code_type"), "payor_code")
    cpt = _in_list(lines, "proc_cd", code_set(codes, "newborn", ["CPT"], keep=[])).select(
        "pers_id", F.col("yr").alias("year"), F.col("dos_from").alias("dos"), "clm_id", F.col("proc_cd").alias("code"),
        F.lit("CPT").alias("code_type"), "payor_code")
    return dx.unionByName(cpt)


def delivery_code_hits_untrimmed(med_dx: DataFrame, lines: DataFrame, codes: DataFrame) -> DataFrame:
    """Untrimmed delivery hits: diagnoses joined to the list (with baby count), procedures by list membership."""
    dx_codes = code_set(codes, "delivery", ["ICD-10-CM"], keep=["baby_count"]).select("code", "baby_count")
    dx = match_codes(med_dx, "dx", dx_codes, trim=False).select(
        "pers_id", F.col("yr").alias("year"), "dos", "clm_id", F.col("dx").alias("code"),
        F.lit("ICD-10-CM").alias("code_type"), F.col("baby_count").cast("int"), "payor_code")
    proc = _in_list(lines, "proc_cd", code_set(codes, "delivery", ["CPT", "ICD-10-PCS"], keep=[])).select(
        "pers_id", F.col("yr").alias("year"), F.col("dos_from").alias("dos"), "clm_id", F.col("proc_cd").alias("code"),
        F.lit("CPT/ICD-10-PCS").alias("code_type"), F.lit(None).cast("int").alias("baby_count"), "payor_code")
    return dx.unionByName(proc)


def _with_dob(hits: DataFrame, births: DataFrame) -> DataFrame:
    j = hits.join(births, "pers_id", "left")
    return (j.withColumn("has_dob", F.col("dob_derv").isNotNull())
             .withColumn("has_mult_dob", F.coalesce(F.col("mult_dob") == 1, F.lit(False))))


def flag_newborn_claims(hits: DataFrame, births: DataFrame, cfg: StudyConfig) -> DataFrame:
    """Newborn hits with birth-date flags (``births`` from :func:`dob_flags`), signed days from birth and the birth-window flag."""
    j = _with_dob(hits, births).withColumn("days_from_dob", F.datediff("dos", "dob_derv"))
    return j.withColumn("in_dob_window", F.col("has_dob") & F.coalesce(
        F.abs(F.col("days_from_dob")) <= cfg.newborn_dob_window_days, F.lit(False)))


def flag_delivery_claims(hits: DataFrame, births: DataFrame, cfg: StudyConfig) -> DataFrame:
    """Delivery hits with birth-date flags (``births`` from :func:`dob_flags`), age at the hit and the maternal-age flag."""
    j = _with_dob(hits, births).withColumn("age_at_dos", age_years("dos", "dob_derv"))
    ok = F.col("has_dob") & F.coalesce(F.col("age_at_dos").between(cfg.min_maternal_age, cfg.max_maternal_age), F.lit(False))
    return j.withColumn("age_ok", ok)


def newborn_person_years(flagged: DataFrame) -> DataFrame:
    """Claim level (any hit in window, least offset), then person-year counts and their in-window forms."""
    clm = flagged.groupBy("year", "pers_id", "clm_id").agg(
        F.min("dos").alias("dos"), F.max("dob_derv").alias("dob_derv"),
        F.bool_or("has_dob").alias("has_dob"), F.bool_or("has_mult_dob").alias("has_mult_dob"),
        F.bool_or("in_dob_window").alias("in_dob_window"), F.min("days_from_dob").alias("days_from_dob"),
        F.count(F.lit(1)).alias("n_code_hits"))
    w = F.col("in_dob_window")
    return clm.groupBy("year", "pers_id").agg(
        F.max("dob_derv").alias("dob_derv"), F.bool_or("has_dob").alias("has_dob"),
        F.bool_or("has_mult_dob").alias("has_mult_dob"), F.bool_or("in_dob_window").alias("any_claim_in_window"),
        F.min("days_from_dob").cast("int").alias("min_days_from_dob"),
        F.max("days_from_dob").cast("int").alias("max_days_from_dob"),
        F.count(F.lit(1)).cast("long").alias("n_claims"),
        F.count_if(w).cast("long").alias("n_claims_in_window"),
        F.sum("n_code_hits").cast("long").alias("n_code_hits"),
        F.coalesce(F.sum(F.when(w, F.col("n_code_hits"))), F.lit(0)).cast("long").alias("n_code_hits_in_window"),
        F.min("dos").alias("first_dos"), F.max("dos").alias("last_dos"))


def delivery_person_years(flagged: DataFrame) -> DataFrame:
    """Claim level (any age-eligible hit, oldest age, largest baby count), then person-year counts."""
    clm = flagged.groupBy("year", "pers_id", "clm_id").agg(
        F.min("dos").alias("dos"), F.max("dob_derv").alias("dob_derv"),
        F.bool_or("has_dob").alias("has_dob"), F.bool_or("has_mult_dob").alias("has_mult_dob"),
        F.bool_or("age_ok").alias("age_ok"), F.max("age_at_dos").alias("age_at_dos"),
        F.max(F.coalesce(F.col("baby_count"), F.lit(1))).alias("baby_count"),
        F.count(F.lit(1)).alias("n_code_hits"))
    ok = F.col("age_ok")
    return clm.groupBy("year", "pers_id").agg(
        F.max("baby_count").cast("int").alias("baby_count"),
        F.max(F.when(ok, F.col("baby_count"))).cast("int").alias("baby_count_age_ok"),
        F.max("dob_derv").alias("dob_derv"), F.bool_or("has_dob").alias("has_dob"),
        F.bool_or("has_mult_dob").alias("has_mult_dob"), F.bool_or("age_ok").alias("any_claim_age_ok"),
        F.min("age_at_dos").cast("int").alias("min_age_at_dos"), F.max("age_at_dos").cast("int").alias("max_age_at_dos"),
        F.count(F.lit(1)).cast("long").alias("n_claims"),
        F.count_if(ok).cast("long").alias("n_claims_age_ok"),
        F.sum("n_code_hits").cast("long").alias("n_code_hits"),
        F.coalesce(F.sum(F.when(ok, F.col("n_code_hits"))), F.lit(0)).cast("long").alias("n_code_hits_age_ok"),
        F.min("dos").alias("first_dos"), F.max("dos").alias("last_dos"))


def person_year_payer(records: DataFrame, yearly: DataFrame, cfg: StudyConfig) -> DataFrame:
    """Keep the person-year years and attach that year's plan(s) and payer bucket (no age filter)."""
    r = records.filter(F.col("year").between(cfg.person_year_first, cfg.person_year_last))
    plans = yearly.select("pers_id", F.col("yr").alias("year"), "prim_med_plan")
    return r.join(plans, ["pers_id", "year"], "left").withColumn("ins", payer_bucket("prim_med_plan"))


NEWBORN_STAGE_LABELS = ["0. All matched claims", "1. + DOB present", "2. + claim within 7 days of DOB", "3. + single DOB only"]
DELIVERY_STAGE_LABELS = ["0. All matched claims", "1. + DOB present", "2. + claim with age 12-50 at DOS", "3. + single DOB only"]


def _stage_predicates(labels: list[str], qualifying: Column) -> list[tuple[int, str, Column]]:
    return [(0, labels[0], F.lit(True)), (1, labels[1], F.col("has_dob")),
            (2, labels[2], qualifying), (3, labels[3], ~F.col("has_mult_dob"))]


def passes_newborn_stages(through: int) -> Column:
    """Whether a newborn person-year passes all stages up to number ``through``."""
    stages = _stage_predicates(NEWBORN_STAGE_LABELS, F.col("n_claims_in_window") > 0)
    return reduce(and_, (passes for number, _, passes in stages if number <= through))


def newborn_stages(records: DataFrame) -> DataFrame:
    """Newborns, claims and hits surviving each cumulative stage, by year and payer bucket."""
    ppl = records.select("year", "pers_id", "ins", "has_dob", "has_mult_dob", "n_claims", "n_claims_in_window",
                         "n_code_hits", "n_code_hits_in_window").distinct()
    stages = _stage_predicates(NEWBORN_STAGE_LABELS, F.col("n_claims_in_window") > 0)
    measures = {
        "n_newborns": F.count_distinct("pers_id").cast("long"),
        "n_claims": [F.sum("n_claims").cast("long")] * 2 + [F.sum("n_claims_in_window").cast("long")] * 2,
        "n_code_hits": [F.sum("n_code_hits").cast("long")] * 2 + [F.sum("n_code_hits_in_window").cast("long")] * 2,
    }
    out = waterfall(ppl, stages, ["year", "ins"], measures)
    return out.select(F.col("stage_num").cast("int"), "stage", F.col("year").cast("int"), "ins",
                      "n_newborns", "n_claims", "n_code_hits")


def delivery_stages(records: DataFrame) -> DataFrame:
    """Mothers, babies, claims and hits surviving each cumulative stage, by year and payer bucket."""
    ppl = records.select("year", "pers_id", "ins", "has_dob", "has_mult_dob", "baby_count", "baby_count_age_ok",
                         "n_claims", "n_claims_age_ok", "n_code_hits", "n_code_hits_age_ok").distinct()
    stages = _stage_predicates(DELIVERY_STAGE_LABELS, F.col("n_claims_age_ok") > 0)
    babies_ok = F.sum(F.coalesce(F.col("baby_count_age_ok"), F.lit(0))).cast("long")
    measures = {
        "n_mothers": F.count_distinct("pers_id").cast("long"),
        "n_babies": [F.sum("baby_count").cast("long")] * 2 + [babies_ok] * 2,
        "n_babies_asis": F.sum("baby_count").cast("long"),
        "n_claims": [F.sum("n_claims").cast("long")] * 2 + [F.sum("n_claims_age_ok").cast("long")] * 2,
        "n_code_hits": [F.sum("n_code_hits").cast("long")] * 2 + [F.sum("n_code_hits_age_ok").cast("long")] * 2,
    }
    out = waterfall(ppl, stages, ["year", "ins"], measures)
    return out.select(F.col("stage_num").cast("int"), "stage", F.col("year").cast("int"), "ins",
                      "n_mothers", "n_babies", "n_babies_asis", "n_claims", "n_code_hits")


def _dob_status() -> Column:
    return (F.when(~F.col("has_dob"), "No DOB").when(F.col("has_mult_dob"), "Multiple DOB").otherwise("Single DOB"))


def newborn_dob_status(records: DataFrame) -> DataFrame:
    """Non-cumulative split of newborn person-years by birth-date status."""
    ppl = records.select("year", "pers_id", "ins", "has_dob", "has_mult_dob", "n_claims", "n_claims_in_window").distinct()
    return ppl.groupBy("year", "ins", _dob_status().alias("dob_status")).agg(
        F.count_distinct("pers_id").cast("long").alias("n_newborns"),
        F.count_if(F.col("n_claims_in_window") > 0).cast("long").alias("n_newborns_in_window"),
        F.sum("n_claims").cast("long").alias("n_claims"),
        F.sum("n_claims_in_window").cast("long").alias("n_claims_in_window"))


def delivery_dob_status(records: DataFrame) -> DataFrame:
    """Non-cumulative split of delivery person-years by birth-date status."""
    ppl = records.select("year", "pers_id", "ins", "has_dob", "has_mult_dob", "baby_count", "n_claims",
                         "n_claims_age_ok").distinct()
    return ppl.groupBy("year", "ins", _dob_status().alias("dob_status")).agg(
        F.count_distinct("pers_id").cast("long").alias("n_mothers"),
        F.count_if(F.col("n_claims_age_ok") > 0).cast("long").alias("n_mothers_age_ok"),
        F.sum("baby_count").cast("long").alias("n_babies"),
        F.sum("n_claims").cast("long").alias("n_claims"),
        F.sum("n_claims_age_ok").cast("long").alias("n_claims_age_ok"))


def newborn_person_year_counts(records: DataFrame) -> DataFrame:
    """Distinct newborns per year and payer bucket, before any birth-date filter."""
    return records.groupBy("year", "ins").agg(F.count_distinct("pers_id").cast("long").alias("n_newborns"))


def delivery_person_year_counts(records: DataFrame) -> DataFrame:
    """Distinct delivering persons and their babies per year and payer bucket."""
    return records.groupBy("year", "ins").agg(F.count_distinct("pers_id").cast("long").alias("n_deliveries"),
                                              F.sum("baby_count").cast("long").alias("n_babies"))


def _enrolled_at_age(yearly: DataFrame, cond: Column) -> DataFrame:
    return yearly.filter(cond).select("pers_id", F.col("yr").alias("year"), "prim_med_plan")


def newborns_by_enrollment_age(hits: DataFrame, yearly: DataFrame, cfg: StudyConfig) -> DataFrame:
    """Newborn-coded persons per year whose yearly enrollment shows age under 1."""
    py = hits.filter(F.col("year").between(cfg.person_year_first, cfg.person_year_last)).select("year", "pers_id").distinct()
    j = py.join(_enrolled_at_age(yearly, F.col("age") < 1), ["pers_id", "year"], "inner")
    return j.groupBy("year", payer_bucket("prim_med_plan").alias("ins")).agg(
        F.count_distinct("pers_id").cast("long").alias("n_newborns"))


def deliveries_by_enrollment_age(hits: DataFrame, yearly: DataFrame, cfg: StudyConfig) -> DataFrame:
    """Delivery-coded persons per year whose yearly enrollment shows age over 12, with babies."""
    py = (hits.filter(F.col("year").between(cfg.person_year_first, cfg.person_year_last))
              .groupBy("year", "pers_id").agg(F.max(F.coalesce(F.col("baby_count"), F.lit(1))).alias("baby_count")))
    j = py.join(_enrolled_at_age(yearly, F.col("age") > cfg.min_maternal_age), ["pers_id", "year"], "inner")
    return j.groupBy("year", payer_bucket("prim_med_plan").alias("ins")).agg(
        F.count_distinct("pers_id").cast("long").alias("n_deliveries"),
        F.sum("baby_count").cast("long").alias("n_babies"))


def newborns_by_submitter(hits: DataFrame, submitters: DataFrame, yearly: DataFrame, cfg: StudyConfig) -> DataFrame:
    """Newborn-coded infants per year by the payer implied by the claim's submitter, enrollment age under 1."""
    py = (hits.filter(F.col("year").between(cfg.person_year_first, cfg.person_year_last))
              .select("year", "pers_id", "payor_code").distinct())
    subs = submitters.select(F.col("payor_code").alias("_code"), "medicaid_plan", "commercial_plan")
    j = py.join(subs, F.col("payor_code").cast("string") == F.col("_code"), "inner")
    j = j.join(_enrolled_at_age(yearly, F.col("age") < 1).select("pers_id", "year"), ["pers_id", "year"], "inner")
    return j.groupBy("year", submitter_bucket("medicaid_plan", "commercial_plan").alias("ins")).agg(
        F.count_distinct("pers_id").cast("long").alias("n_newborns"))
