"""Infant build: cohort, coverage segments, nearest segment, newborn and any-claim timing, records.

Every step is keyed by person.  Claim tables are only scanned for the columns
used, matched against a broadcast code list, and reduced to cohort members
before any distinct or grouping.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.config import StudyConfig
from cohortlens.functions.dates import index_start, month_end, month_index
from cohortlens.functions.numeric import flag
from cohortlens.functions.payer import NOT_ENROLLED, payer_bucket
from cohortlens.operators.intervals import pick_best
from cohortlens.operators.joins import events_in_window, interval_distance, match_codes
from cohortlens.operators.predicates import censor, code_set, window_flags
from cohortlens.operators.runs import label_runs


def collapse_dob(dob: DataFrame) -> DataFrame:
    """Per person over rows with a birth date: earliest date and the multiple-date flag (NULL as 0)."""
    return (dob.filter(F.col("dob_derv").isNotNull())
               .groupBy("pers_id")
               .agg(F.min("dob_derv").alias("dob"), F.max(F.coalesce(F.col("mult_dob"), F.lit(0))).alias("mult_dob")))


def infant_spine(dob: DataFrame, cfg: StudyConfig) -> DataFrame:
    """Persons with one birth date on or after the earliest cohort date (the cut-off follows the minimum)."""
    c = collapse_dob(dob)
    return (c.filter((F.col("mult_dob") == 0) & (F.col("dob") >= F.lit(cfg.earliest_dob)))
             .select("pers_id", "dob", F.year("dob").alias("birth_year")))


def enrollment_segments(months: DataFrame, members: DataFrame | None = None, earliest_month: int | None = None) -> DataFrame:
    """Collapse person-month-plan rows into continuous coverage segments per person and plan.

    Rows are first reduced to one per person, plan and month (row count and
    youngest age), so repeated rows and hot members are absorbed by map-side
    aggregation; the run window then sees distinct months only.
    """
    m = months.filter(F.col("prim_med_plan").isNotNull())
    if earliest_month is not None:
        m = m.filter(F.col("yrmon") >= earliest_month)
    if members is not None:
        m = m.join(members.select("pers_id"), "pers_id", "left_semi")
    per_month = (m.groupBy("pers_id", F.col("prim_med_plan").alias("plan"), month_index("yrmon").alias("midx"))
                  .agg(F.count(F.lit(1)).alias("_rows"), F.min("age").alias("_min_age")))
    runs = label_runs(per_month, ["pers_id", "plan"], "midx", "seg_id")
    seg = runs.groupBy("pers_id", "plan", "seg_id").agg(
        F.min("midx").alias("_first"), F.max("midx").alias("_last"),
        F.sum("_rows").cast("long").alias("n_months"), F.min("_min_age").alias("min_age_in_seg"))
    return seg.select("pers_id", "plan", "seg_id",
                      index_start("_first").alias("seg_start"),
                      month_end(index_start("_last")).alias("seg_end"),
                      "n_months", F.col("min_age_in_seg").cast("int").alias("min_age_in_seg"))


def segment_distances(spine: DataFrame, segments: DataFrame) -> DataFrame:
    """Pair each infant with each of its segments: distance to birth, start-before-birth flag, payer bucket."""
    j = spine.join(segments, "pers_id", "inner")
    return (j.withColumn("days_to_enroll", interval_distance("dob", "seg_start", "seg_end").cast("int"))
             .withColumn("starts_before_dob", flag(F.col("seg_start") < F.col("dob")))
             .withColumn("ins", payer_bucket("plan", null_label=None)))


def pick_segment(distances: DataFrame) -> DataFrame:
    """Nearest segment per infant: smallest distance, Commercial first, earlier start, longer, plan order."""
    order = [F.col("days_to_enroll").asc(), F.when(F.col("ins") == "Commercial", 0).otherwise(1).asc(),
             F.col("seg_start").asc(), F.col("n_months").desc(), F.col("plan").asc()]
    best = pick_best(distances, ["pers_id"], order, "days_to_enroll", n_col="n_segments")
    return best.select("pers_id", "dob", "birth_year", "plan", "ins", "seg_start", "seg_end", "n_months",
                       "min_age_in_seg", "days_to_enroll", "starts_before_dob",
                       F.col("n_segments").cast("long"), F.col("n_tied_at_min").cast("long"))


def newborn_hits(med_dx: DataFrame, lines: DataFrame, codes: DataFrame, spine: DataFrame, also: Sequence[str] = ()) -> DataFrame:
    """Newborn-list matches of cohort members, each with its date and signed days from birth.

    Diagnosis hits are distinct (person, claim, date, code); procedure hits
    keep every matching line (and every matching list row).  ``also`` names
    further columns to keep, which both claim tables have.
    """
    dx_codes = code_set(codes, "newborn", ["ICD-10-CM"], keep=[]).select("code")
    cpt_codes = code_set(codes, "newborn", ["CPT"], keep=[]).select("code")
    members = spine.select("pers_id", "dob")
    dx = (match_codes(med_dx.select("pers_id", "clm_id", "dos", "dx", *also), "dx", dx_codes)
          .join(members, "pers_id", "inner")
          .select("pers_id", "dob", "clm_id", "dos", "code", F.lit("ICD-10-CM").alias("code_type"), *also)
          .distinct())
    cpt = (match_codes(lines.select("pers_id", "clm_id", "dos_from", "proc_cd", *also), "proc_cd", cpt_codes)
           .join(members, "pers_id", "inner")
           .select("pers_id", "dob", "clm_id", F.col("dos_from").alias("dos"), "code", F.lit("CPT").alias("code_type"), *also))
    return dx.unionByName(cpt).withColumn("days_from_dob", F.datediff("dos", "dob"))


def newborn_timing(hits: DataFrame) -> DataFrame:
    """First newborn-coded claim on or after birth, per infant, overall and by code kind."""
    h = hits.filter(F.col("days_from_dob") >= 0)
    return h.groupBy("pers_id").agg(
        F.min("dos").alias("first_nb_claim_dt"),
        F.min("days_from_dob").cast("int").alias("days_to_first_nb_claim"),
        F.min(F.when(F.col("code_type") == "CPT", F.col("days_from_dob"))).cast("int").alias("days_to_first_nb_cpt"),
        F.min(F.when(F.col("code_type") == "ICD-10-CM", F.col("days_from_dob"))).cast("int").alias("days_to_first_nb_dx"),
        F.count_distinct("clm_id").cast("long").alias("n_nb_claims"))


def any_claim_timing(lines: DataFrame, spine: DataFrame, cfg: StudyConfig, also: Sequence[str] = ()) -> DataFrame:
    """First claim of any kind within the horizon after birth, and claim counts per window.

    Lines outside days 0..horizon are dropped first; each claim (NULL claim
    ids of a person form one claim) is then dated by its earliest kept line.
    Lines before the earliest cohort birth date cannot qualify, so that bound
    is pushed into the scan.  ``also`` names further columns to join on, by
    which the lines are stored.
    """
    horizon = cfg.any_claim_horizon_days
    candidates = lines.select("pers_id", "clm_id", "dos_from", *also).filter(F.col("dos_from") >= F.lit(cfg.earliest_dob))
    l = events_in_window(spine.select("pers_id", "dob", *also), candidates, ["pers_id", *also], "dob", "dos_from", 0, horizon, "d")
    claims = l.groupBy("pers_id", "clm_id", *also).agg(F.min("dos_from").alias("claim_dt"), F.min("d").alias("d"))
    windows = [w for w in cfg.claim_windows if w != 7]
    return claims.groupBy("pers_id").agg(
        F.min("claim_dt").alias("first_any_claim_dt"),
        F.min("d").cast("int").alias("days_to_first_any_claim"),
        F.count(F.lit(1)).cast("long").alias(f"n_any_claims_{horizon}d"),
        *[F.count_if(F.col("d") <= w).cast("long").alias(f"n_any_claims_{w}d") for w in windows])


def infant_enrollment(spine: DataFrame, pick: DataFrame) -> DataFrame:
    """Cohort infants with the payer of, and the days to, the coverage nearest their birth."""
    return spine.join(pick.select("pers_id", "ins", "days_to_enroll"), "pers_id", "left") \
        .withColumn("ins", F.coalesce(F.col("ins"), F.lit(NOT_ENROLLED)))


def infant_records(spine: DataFrame, pick: DataFrame, nb: DataFrame, anyc: DataFrame, cfg: StudyConfig) -> DataFrame:
    """One record per infant: nearest coverage and payer, claim timing, window flags, censored time to first claim."""
    horizon = cfg.any_claim_horizon_days
    rec = (spine
           .join(pick.select("pers_id", "plan", "ins", "seg_start", "seg_end", "days_to_enroll", "n_segments", "n_tied_at_min"),
                 "pers_id", "left")
           .join(nb.select("pers_id", "first_nb_claim_dt", "days_to_first_nb_claim", "days_to_first_nb_cpt", "n_nb_claims"),
                 "pers_id", "left")
           .join(anyc.select("pers_id", "first_any_claim_dt", "days_to_first_any_claim", f"n_any_claims_{horizon}d"),
                 "pers_id", "left")
           .withColumn("ins", F.coalesce(F.col("ins"), F.lit(NOT_ENROLLED))))
    rec = window_flags(rec, "days_to_first_nb_claim", "nb_claim_", cfg.claim_windows)
    rec = window_flags(rec, "days_to_first_any_claim", "any_claim_", cfg.claim_windows)
    rec = rec.withColumn("claims_thru", F.lit(cfg.claims_thru).cast("date"))
    rec = censor(rec, "dob", "days_to_first_any_claim", F.col("claims_thru"), cfg.followup_cap_days,
                 followup="followup_days", event="any_claim_event", time="any_claim_time")
    nb_flags = [f"nb_claim_{w}d" for w in cfg.claim_windows]
    any_flags = [f"any_claim_{w}d" for w in cfg.claim_windows]
    return rec.select("pers_id", "dob", "birth_year", "plan", "ins", "seg_start", "seg_end", "days_to_enroll",
                      "n_segments", "n_tied_at_min", "first_nb_claim_dt", "days_to_first_nb_claim",
                      "days_to_first_nb_cpt", "n_nb_claims", *nb_flags, "first_any_claim_dt",
                      "days_to_first_any_claim", f"n_any_claims_{horizon}d", *any_flags, "claims_thru",
                      "followup_days", "any_claim_event", "any_claim_time")
