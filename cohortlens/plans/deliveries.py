"""Delivery build: code hits, claim spans, maternal age, episodes, payer and counts.

Claims are keyed by (person, claim), so the placeholder member that pools a
large share of claims spreads over many claim keys.  Episode merging runs as a
two-level scan (see ``merge_intervals``) so no task holds all of one
person's claims.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.config import StudyConfig
from cohortlens.functions.dates import age_years
from cohortlens.functions.payer import payer_bucket
from cohortlens.operators.intervals import merge_intervals
from cohortlens.operators.joins import match_codes
from cohortlens.operators.predicates import code_set, passing_groups

HIT_COLUMNS = ["pers_id", "clm_id", "code", "code_type", "baby_count", "line_dos_from", "line_dos_thru"]

EPISODE_ORDER = ["clm_id", "code", "code_type", "line_dos_from", "line_dos_thru", "baby_count"]


def delivery_hits(med_dx: DataFrame, lines: DataFrame, codes: DataFrame) -> DataFrame:
    """Delivery-list matches on trimmed codes.

    Diagnosis hits are distinct (person, claim, code, baby count) and carry the
    list's baby count; procedure hits keep every line and every matching list
    row and carry the line's dates.  Procedure codes other than CPT play no part.
    """
    dx_codes = code_set(codes, "delivery", ["ICD-10-CM"], keep=["baby_count"]).select("code", "baby_count")
    cpt_codes = code_set(codes, "delivery", ["CPT"], keep=[]).select("code")
    dx = (match_codes(med_dx.select("pers_id", "clm_id", "dx"), "dx", dx_codes)
          .select("pers_id", "clm_id", "code", "baby_count").distinct()
          .select("pers_id", "clm_id", "code", F.lit("ICD-10-CM").alias("code_type"), F.col("baby_count").cast("int"),
                  F.lit(None).cast("date").alias("line_dos_from"), F.lit(None).cast("date").alias("line_dos_thru")))
    cpt = (match_codes(lines.select("pers_id", "clm_id", "proc_cd", "dos_from", "dos_thru"), "proc_cd", cpt_codes)
           .select("pers_id", "clm_id", "code", F.lit("CPT").alias("code_type"), F.lit(None).cast("int").alias("baby_count"),
                   F.col("dos_from").alias("line_dos_from"), F.col("dos_thru").alias("line_dos_thru")))
    return dx.unionByName(cpt)


def span_lines(lines: DataFrame, also: Sequence[str] = ()) -> DataFrame:
    """Dates, type and number of lines of every claim.

    ``also`` names columns that follow from person and claim and by which the
    lines are stored; grouping by them too spares a shuffle.
    """
    return lines.groupBy("pers_id", "clm_id", *also).agg(
        F.min("dos_from").alias("dos_from"), F.max("dos_thru").alias("dos_thru"),
        F.min("admit_dt").alias("admit_dt"), F.max("discharge_dt").alias("discharge_dt"),
        F.max(F.trim("claim_type")).alias("claim_type"), F.count(F.lit(1)).cast("long").alias("n_lines")).drop(*also)


def claim_spans(lines: DataFrame, hits: DataFrame, stored_by: Sequence[str] = ()) -> DataFrame:
    """Span each delivery-coded claim over all of its lines, coded or not; a NULL claim id matches nothing.

    Lines are reduced to the coded claims before the aggregation.  Lines stored
    by person (see ``span_lines``) are spanned where they lie, and only the
    claims are matched.
    """
    keys = hits.select("pers_id", "clm_id").filter(F.col("clm_id").isNotNull()).distinct()
    if stored_by:
        return span_lines(lines, stored_by).join(keys, ["pers_id", "clm_id"], "left_semi")
    return span_lines(lines.select("pers_id", "clm_id", "dos_from", "dos_thru", "admit_dt", "discharge_dt", "claim_type")
                      .join(keys, ["pers_id", "clm_id"], "left_semi"))


def stage_claims(hits: DataFrame, spans: DataFrame, births: DataFrame) -> DataFrame:
    """Attach claim spans (hits of claims without lines drop out), birth date and age at the claim's start."""
    j = hits.join(spans.drop("n_lines"), ["pers_id", "clm_id"], "inner").join(births, "pers_id", "left")
    return j.withColumn("age_at_dos", age_years("dos_from", "dob")).select(
        "pers_id", "clm_id", "dos_from", "dos_thru", "line_dos_from", "line_dos_thru", "admit_dt", "discharge_dt",
        "claim_type", "code", "code_type", "baby_count", "dob", "mult_dob", "age_at_dos")


def mothers(staged: DataFrame, cfg: StudyConfig) -> DataFrame:
    """Persons with a claim at maternal age, or with no birth date."""
    in_range = F.col("age_at_dos").between(cfg.min_maternal_age, cfg.max_maternal_age)
    return passing_groups(staged, ["pers_id"], in_range, F.col("dob").isNull())


def qualify_mothers(staged: DataFrame, qualified: DataFrame) -> DataFrame:
    """Keep every row of the persons in ``qualified``; those with no birth date are 'unknown'."""
    kept = staged.join(qualified, "pers_id", "left_semi")
    return kept.withColumn("age_status", F.when(F.col("dob").isNull(), "unknown").otherwise("in range"))


def assign_episodes(qualified: DataFrame, cfg: StudyConfig) -> DataFrame:
    """Label rows with per-person episodes, merging claim spans within the gap tolerance."""
    return merge_intervals(qualified, "pers_id", "dos_from", "dos_thru", EPISODE_ORDER, gap=cfg.episode_gap_days)


def summarise_episodes(rows: DataFrame) -> DataFrame:
    """One row per person and episode: dates, delivery date and its source, baby count, counts, age."""
    is_cpt = F.col("code_type") == "CPT"
    is_dx = F.col("code_type") == "ICD-10-CM"
    cpt_min = F.min(F.when(is_cpt, F.col("line_dos_from")))
    ep = rows.groupBy("pers_id", "episode_id").agg(
        F.min("dos_from").alias("episode_start"), F.max("dos_thru").alias("episode_end"),
        F.min("admit_dt").alias("admit_dt"), F.max("discharge_dt").alias("discharge_dt"),
        cpt_min.alias("cpt_dos_min"), F.max(F.when(is_cpt, F.col("line_dos_thru"))).alias("cpt_dos_max"),
        F.min(F.when(is_dx, F.col("dos_from"))).alias("dx_dos_min"),
        F.max(F.coalesce(F.col("baby_count"), F.lit(1))).cast("int").alias("baby_count"),
        F.max("baby_count").cast("int").alias("baby_count_coded"),
        F.count(F.lit(1)).cast("long").alias("n_code_rows"),
        F.count_distinct("clm_id").cast("long").alias("n_claims"),
        F.count_if(is_cpt).cast("long").alias("n_cpt_rows"),
        F.count_if(is_dx).cast("long").alias("n_dx_rows"),
        F.max("dob").alias("dob"), F.max("mult_dob").cast("int").alias("mult_dob"),
        F.max("age_status").alias("age_status"), F.min("age_at_dos").cast("int").alias("age_at_delivery"))
    return (ep.withColumn("episode_len_days", F.datediff("episode_end", "episode_start"))
              .withColumn("delivery_dt", F.coalesce("cpt_dos_min", "episode_start"))
              .withColumn("delivery_dt_src", F.when(F.col("cpt_dos_min").isNotNull(), "cpt").otherwise("diagnosis"))
              .withColumn("delivery_year", F.year("delivery_dt")))


def episode_payer(episodes: DataFrame, yearly: DataFrame, cfg: StudyConfig) -> DataFrame:
    """Keep deliveries dated in the report years and attach that year's plan(s) and payer bucket."""
    ep = episodes.filter(F.col("delivery_year").between(cfg.first_report_year, cfg.last_report_year))
    plans = yearly.select("pers_id", F.col("yr").alias("delivery_year"), "prim_med_plan")
    j = ep.join(plans, ["pers_id", "delivery_year"], "left").withColumn("ins", payer_bucket("prim_med_plan"))
    return j.select("pers_id", "episode_id", "episode_start", "episode_end", "episode_len_days", "admit_dt",
                    "discharge_dt", "cpt_dos_min", "cpt_dos_max", "dx_dos_min", "delivery_dt", "delivery_dt_src",
                    "baby_count", "baby_count_coded", "n_code_rows", "n_claims", "n_cpt_rows", "n_dx_rows", "dob",
                    "mult_dob", "age_status", "age_at_delivery", "delivery_year", "prim_med_plan", "ins")


def delivery_counts(episodes: DataFrame) -> DataFrame:
    """Mothers, babies and episodes by delivery year and payer, after collapsing to person-years."""
    py = episodes.groupBy("pers_id", "delivery_year").agg(
        F.max("ins").alias("ins"), F.max("baby_count").alias("baby_count"), F.count(F.lit(1)).alias("n_episodes"))
    return py.groupBy(F.col("delivery_year").alias("year"), "ins").agg(
        F.count(F.lit(1)).cast("long").alias("n_mothers"),
        F.sum("baby_count").cast("long").alias("n_babies"),
        F.sum("n_episodes").cast("long").alias("n_episodes"))
