"""Runnable jobs: each takes a Spark session and the folder holding the input tables.

Every job opens a :class:`~cohortlens.plans.study.Study` over that folder,
writes the build stages it needs to a fresh folder under
``spark.checkpoint.dir`` and returns its result as a DataFrame (lazy; nothing
is collected to the driver).
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.plans import assumptions
from cohortlens.plans import benchmark_reports as B
from cohortlens.plans import claim_checks as K
from cohortlens.plans import codes as C
from cohortlens.plans import cross_checks as X
from cohortlens.plans import delivery_reports as DR
from cohortlens.plans import episode_checks as EC
from cohortlens.plans import followup as FU
from cohortlens.plans import infant_reports as IR
from cohortlens.plans import infants as I
from cohortlens.plans import person_years as Y
from cohortlens.plans import postpartum as P
from cohortlens.plans import quality as Q
from cohortlens.plans import refresh, transitions
from cohortlens.plans.build import build_study
from cohortlens.plans.study import HUB_STAGES, Study
from cohortlens.session import new_work_dir
from cohortlens.sources.sinks import replace_table


log = logging.getLogger(__name__)


def _build(spark: SparkSession, path: str) -> Study:
    """A study that writes every build stage, as the build jobs promise."""
    return Study.open(spark, path)


def _study(spark: SparkSession, path: str) -> Study:
    """A study that writes only the stages reports share, or reads them from a finished build.

    The session setting ``spark.cohortlens.build`` names the folder of the build.
    """
    build = spark.conf.get("spark.cohortlens.build", None)
    if build:
        return Study.reopen(spark, path, build)
    return Study.open(spark, path, written=HUB_STAGES)


def study_build(spark: SparkSession, path: str) -> DataFrame:
    """Build and write all study tables and record the build as finished; one row of counts per table."""
    return build_study(spark, path, new_work_dir(spark, "build"))


# code lists and benchmark ------------------------------------------------------
def code_list_build(spark: SparkSession, path: str) -> DataFrame:
    """The cleaned, typed code list, written as a table and read back; its rows per list and baby count go to the log."""
    codes = _build(spark, path).code_list
    for row in C.code_list_profile(codes).collect():
        log.info("code list %s, baby count %s: %d rows", row["tab"], row["baby_count"], row["n_rows"])
    return codes


def benchmark_load(spark: SparkSession, path: str) -> DataFrame:
    """Official births by payer and year, schema- and key-checked, written and read back."""
    return _build(spark, path).benchmark


def benchmark_long(spark: SparkSession, path: str) -> DataFrame:
    """Official births from the first report year in long form, in the study's payer buckets."""
    return _study(spark, path).benchmark_long


def code_list_profile(spark: SparkSession, path: str) -> DataFrame:
    """Rows of the cleaned code list per list and baby count, to check a load."""
    return C.code_list_profile(_study(spark, path).code_list)


# infant build ------------------------------------------------------------------
def infant_spine(spark: SparkSession, path: str) -> DataFrame:
    """The infant cohort: one row per person with a single birth date on or after the cohort start."""
    return _build(spark, path).infant_spine


def infant_enrollment_segments(spark: SparkSession, path: str) -> DataFrame:
    """Cohort infants' monthly enrollment collapsed into continuous coverage segments per plan."""
    return _build(spark, path).infant_segments


def infant_enrollment_pick(spark: SparkSession, path: str) -> DataFrame:
    """Each infant's coverage segment nearest the birth date, with payer bucket, candidate count and ties."""
    return _build(spark, path).infant_pick


def newborn_claim_timing(spark: SparkSession, path: str) -> DataFrame:
    """Each infant's first newborn-coded claim on or after birth, overall and by diagnosis or procedure."""
    return _build(spark, path).newborn_timing


def infant_any_claim_timing(spark: SparkSession, path: str) -> DataFrame:
    """Each infant's first claim of any kind within 400 days of birth, and claim counts within 30/60/90/400 days."""
    return _build(spark, path).any_claim_timing


def infant_records(spark: SparkSession, path: str) -> DataFrame:
    """One record per infant: nearest coverage, payer, claim timing, window flags and censored time to first claim."""
    return _build(spark, path).infant_records


def enrollment_segments_all(spark: SparkSession, path: str) -> DataFrame:
    """Coverage segments of every member and month (no cohort or month filter)."""
    from cohortlens.plans.infants import enrollment_segments

    st = _build(spark, path)
    return st._stage("enrollment_segments_all", lambda: enrollment_segments(st.table("agg_yrmon_plan")))


# delivery build -----------------------------------------------------------------
def delivery_code_hits(spark: SparkSession, path: str) -> DataFrame:
    """Delivery diagnosis hits (with baby count) and procedure-line hits (with line dates) on trimmed codes."""
    return _build(spark, path).delivery_hits


def delivery_claim_dates(spark: SparkSession, path: str) -> DataFrame:
    """Each delivery-coded claim spanned over all its lines: dates, admission, discharge, claim type, lines."""
    return _build(spark, path).claim_spans


def delivery_claims_qualified(spark: SparkSession, path: str) -> DataFrame:
    """Delivery hits with claim spans and maternal age, for persons with a claim at ages 12-50 or no birth date."""
    return _build(spark, path).delivery_qualified


def delivery_claim_episodes(spark: SparkSession, path: str) -> DataFrame:
    """Qualified delivery rows labelled with per-person episodes (spans merged with a one-day gap)."""
    return _build(spark, path).delivery_claim_episodes


def delivery_episodes(spark: SparkSession, path: str) -> DataFrame:
    """Delivery episodes dated in the report years, with date source, baby count, counts, age and that year's payer."""
    return _build(spark, path).delivery_episodes


def delivery_counts(spark: SparkSession, path: str) -> DataFrame:
    """Delivering mothers, babies and episodes by delivery year and payer, after collapsing to person-years."""
    return _study(spark, path).delivery_counts


# person-year builds ----------------------------------------------------------------
NEWBORN_PY_COLUMNS = ["year", "pers_id", "dob_derv", "has_dob", "has_mult_dob", "any_claim_in_window",
                      "min_days_from_dob", "max_days_from_dob", "n_claims", "n_claims_in_window", "n_code_hits",
                      "n_code_hits_in_window", "first_dos", "last_dos", "prim_med_plan", "ins"]
DELIVERY_PY_COLUMNS = ["year", "pers_id", "baby_count", "baby_count_age_ok", "dob_derv", "has_dob", "has_mult_dob",
                       "any_claim_age_ok", "min_age_at_dos", "max_age_at_dos", "n_claims", "n_claims_age_ok",
                       "n_code_hits", "n_code_hits_age_ok", "first_dos", "last_dos", "prim_med_plan", "ins"]


def newborn_person_years(spark: SparkSession, path: str) -> DataFrame:
    """Newborn person-years from untrimmed code hits, with birth-date flags, the birth window and that year's payer."""
    return _build(spark, path).newborn_person_years.select(*NEWBORN_PY_COLUMNS)


def delivery_person_years(spark: SparkSession, path: str) -> DataFrame:
    """Delivery person-years from untrimmed code hits, with birth-date flags, maternal-age test, babies and payer."""
    return _build(spark, path).delivery_person_years.select(*DELIVERY_PY_COLUMNS)


def newborn_stages(spark: SparkSession, path: str) -> DataFrame:
    """Newborns, claims and hits surviving each cumulative filter stage, by year and payer."""
    return _study(spark, path).newborn_stages


def delivery_stages(spark: SparkSession, path: str) -> DataFrame:
    """Mothers, babies, claims and hits surviving each cumulative filter stage, by year and payer."""
    return _study(spark, path).delivery_stages


def newborn_dob_status(spark: SparkSession, path: str) -> DataFrame:
    """Newborn person-years split by birth-date status, overall and within the birth window."""
    return Y.newborn_dob_status(_study(spark, path).newborn_person_years)


def delivery_dob_status(spark: SparkSession, path: str) -> DataFrame:
    """Delivery person-years split by birth-date status, overall and at eligible maternal age."""
    return Y.delivery_dob_status(_study(spark, path).delivery_person_years)


def newborn_person_year_counts(spark: SparkSession, path: str) -> DataFrame:
    """Distinct newborn-coded persons by year and payer, before any birth-date filter."""
    return Y.newborn_person_year_counts(_study(spark, path).newborn_person_years)


def delivery_person_year_counts(spark: SparkSession, path: str) -> DataFrame:
    """Distinct delivering persons and their babies by year and payer, before any filter."""
    return Y.delivery_person_year_counts(_study(spark, path).delivery_person_years)


def newborns_by_enrollment_age(spark: SparkSession, path: str) -> DataFrame:
    """Newborn-coded persons per year whose yearly enrollment shows age under 1, by payer."""
    st = _study(spark, path)
    return Y.newborns_by_enrollment_age(st.newborn_hits_untrimmed, st.table("agg_yr_plan"), st.cfg)


def deliveries_by_enrollment_age(spark: SparkSession, path: str) -> DataFrame:
    """Delivery-coded persons and babies per year whose yearly enrollment shows age over 12, by payer."""
    st = _study(spark, path)
    return Y.deliveries_by_enrollment_age(st.delivery_hits_untrimmed, st.table("agg_yr_plan"), st.cfg)


def newborns_by_submitter(spark: SparkSession, path: str) -> DataFrame:
    """Newborn-coded infants per year by the payer implied by the claim submitter, enrollment age under 1."""
    st = _study(spark, path)
    return Y.newborns_by_submitter(st.newborn_hits_untrimmed, st.table("submitters"), st.table("agg_yr_plan"), st.cfg)


def _delivery_stage_table(st: Study, check: bool = True) -> DataFrame:
    return B.stage_table(st.delivery_stages, ["n_mothers", "n_babies", "n_babies_asis", "n_claims", "n_code_hits"],
                         st.cfg, check=check)


def _newborn_stage_table(st: Study) -> DataFrame:
    return B.stage_table(st.newborn_stages, ["n_newborns", "n_claims", "n_code_hits"], st.cfg)


def delivery_stage_table(spark: SparkSession, path: str) -> DataFrame:
    """Delivery stage counts with Not Enrolled folded into Other and a Total per stage and year."""
    return _delivery_stage_table(_study(spark, path))


def newborn_stage_table(spark: SparkSession, path: str) -> DataFrame:
    """Newborn stage counts with Not Enrolled folded into Other and a Total per stage and year."""
    return _newborn_stage_table(_study(spark, path))


def _delivery_effect(st: Study) -> DataFrame:
    return B.stage_effect(_delivery_stage_table(st), ["n_mothers", "n_babies", "n_claims"],
                          ["n_mothers", "n_babies", "n_babies_asis", "n_claims", "n_code_hits"])


def _newborn_effect(st: Study) -> DataFrame:
    return B.stage_effect(_newborn_stage_table(st), ["n_newborns", "n_claims"], ["n_newborns", "n_claims", "n_code_hits"])


def delivery_stage_effect(spark: SparkSession, path: str) -> DataFrame:
    """What each delivery filter stage removes, and the share of the first stage that remains."""
    return _delivery_effect(_study(spark, path))


def newborn_stage_effect(spark: SparkSession, path: str) -> DataFrame:
    """What each newborn filter stage removes, and the share of the first stage that remains."""
    return _newborn_effect(_study(spark, path))


def claim_counts(spark: SparkSession, path: str) -> DataFrame:
    """Claims, hits and persons per stage and year for both person-year builds, with claims per person."""
    st = _study(spark, path).prepare_person_years()
    return B.claim_counts(_delivery_effect(st), _newborn_effect(st))


def enrollment_qc(spark: SparkSession, path: str) -> DataFrame:
    """Persons and claims without a yearly plan per build, stage and year, with the unenrolled share."""
    st = _study(spark, path).prepare_person_years()
    return B.enrollment_qc(st.delivery_stages, st.newborn_stages)


def _dob_qc(st: Study) -> DataFrame:
    return B.dob_qc(Y.delivery_dob_status(st.delivery_person_years), Y.newborn_dob_status(st.newborn_person_years))


def dob_qc(spark: SparkSession, path: str) -> DataFrame:
    """Birth-date status of both person-year builds by year and payer, with shares of the year."""
    return _dob_qc(_study(spark, path).prepare_person_years())


def dob_qc_overall(spark: SparkSession, path: str) -> DataFrame:
    """Birth-date status of both person-year builds by year across payers, with shares of the year."""
    return B.dob_qc_overall(_dob_qc(_study(spark, path).prepare_person_years()))


def delivery_headline_comparison(spark: SparkSession, path: str) -> DataFrame:
    """Mothers and babies at the headline stage against official births."""
    st = _study(spark, path)
    return B.delivery_headline_comparison(_delivery_stage_table(st), st.benchmark_long, st.cfg)


def newborn_headline_comparison(spark: SparkSession, path: str) -> DataFrame:
    """Newborns at the headline stage against official births."""
    st = _study(spark, path)
    return B.newborn_headline_comparison(_newborn_stage_table(st), st.benchmark_long, st.cfg)


def overall_comparison(spark: SparkSession, path: str) -> DataFrame:
    """Total rows of the delivery and newborn headline comparisons side by side per year."""
    st = _study(spark, path)
    d = B.delivery_headline_comparison(_delivery_stage_table(st), st.benchmark_long, st.cfg)
    n = B.newborn_headline_comparison(_newborn_stage_table(st), st.benchmark_long, st.cfg)
    return B.overall_comparison(d, n)


def stages_vs_benchmark(spark: SparkSession, path: str) -> DataFrame:
    """Babies and newborns at every stage against official births."""
    st = _study(spark, path).prepare_person_years()
    return B.stages_vs_benchmark(_delivery_stage_table(st), _newborn_stage_table(st), st.benchmark_long)


def enrollment_age_comparison(spark: SparkSession, path: str) -> DataFrame:
    """Persons counted through enrollment age (mothers over 12, newborns under 1) against official births."""
    st = _study(spark, path)
    d = Y.deliveries_by_enrollment_age(st.delivery_hits_untrimmed, st.table("agg_yr_plan"), st.cfg)
    n = Y.newborns_by_enrollment_age(st.newborn_hits_untrimmed, st.table("agg_yr_plan"), st.cfg)
    return B.enrollment_age_comparison(d, n, st.benchmark_long)


# infant reports -------------------------------------------------------------------
def cohort_summary(spark: SparkSession, path: str) -> DataFrame:
    """Per birth year plus pooled complete years: cohort size and share enrolled within 12 months."""
    st = _study(spark, path)
    return IR.cohort_summary(st.infant_enrollment, st.cfg)


def claim_summary(spark: SparkSession, path: str) -> DataFrame:
    """Per birth year plus pooled row: enrolled infants with a 30-day newborn claim and any 30-day claim."""
    st = _study(spark, path)
    return IR.claim_summary(st.infant_records, st.cfg)


def infant_counts(spark: SparkSession, path: str) -> DataFrame:
    """Enrolled infants and those with a 30-day newborn claim by year and payer, with Total."""
    st = _study(spark, path)
    return IR.infant_counts(st.infant_records, st.cfg)


def infant_windows(spark: SparkSession, path: str) -> DataFrame:
    """Enrolled infants with any claim within 30, 60 and 90 days by year and payer, with Total."""
    st = _study(spark, path)
    return IR.infant_windows(st.infant_records, st.cfg)


def any_claim_curve(spark: SparkSession, path: str) -> DataFrame:
    """Pooled complete years: share of enrolled infants with any claim by 30, 60, 90 days per payer."""
    st = _study(spark, path)
    return IR.any_claim_curve(IR.infant_windows(st.infant_records, st.cfg), st.cfg)


def time_to_first_claim(spark: SparkSession, path: str) -> DataFrame:
    """Kaplan-Meier curve of days to first claim per payer and pooled Total."""
    st = _study(spark, path)
    return IR.time_to_first_claim(st.infant_records, st.cfg)


def survival_series(spark: SparkSession, path: str) -> DataFrame:
    """Plot-ready time-to-first-claim curve: origin added, Other hidden, cut at day 365."""
    st = _study(spark, path)
    return IR.survival_series(IR.time_to_first_claim(st.infant_records, st.cfg), st.cfg)


def infant_waterfall(spark: SparkSession, path: str) -> DataFrame:
    """Per birth year: cohort, ever enrolled, enrolled in 12 months, enrolled with a newborn claim."""
    st = _study(spark, path)
    return IR.infant_waterfall(st.infant_records, st.cfg)


def enrollment_sweep(spark: SparkSession, path: str) -> DataFrame:
    """Enrolled infants at each 1-12 month window by year and payer, with Total and shares."""
    st = _study(spark, path)
    return IR.enrollment_sweep(st.infant_enrollment, st.cfg)


def enrollment_sweep_wide(spark: SparkSession, path: str) -> DataFrame:
    """Enrolled infants at 1, 3, 6 and 12 months as columns, plus pooled complete years."""
    st = _study(spark, path)
    return IR.enrollment_sweep_wide(IR.enrollment_sweep(st.infant_enrollment, st.cfg), st.infant_enrollment, st.cfg)


def enrollment_sensitivity(spark: SparkSession, path: str) -> DataFrame:
    """Per months 1-12 and birth year: enrolled share as a one-decimal percentage."""
    st = _study(spark, path)
    return IR.enrollment_sensitivity(st.infant_enrollment, st.cfg)


def enrollment_delay(spark: SparkSession, path: str) -> DataFrame:
    """Complete years: days from birth to nearest coverage in 30-day bins by payer."""
    st = _study(spark, path)
    return IR.enrollment_delay(st.infant_enrollment, st.cfg)


def claim_sweep(spark: SparkSession, path: str) -> DataFrame:
    """Every mix of 1-12 enrollment months and 7/30/60/90-day windows: enrolled infants with a newborn claim."""
    st = _study(spark, path)
    return IR.claim_sweep(st.infant_records, st.cfg)


def claim_cdf(spark: SparkSession, path: str) -> DataFrame:
    """Complete years: running share of enrolled infants with a newborn claim by day, up to day 120."""
    st = _study(spark, path)
    return IR.claim_cdf(st.infant_records, st.cfg)


def newborn_window_counts(spark: SparkSession, path: str) -> DataFrame:
    """Infants enrolled within 365 days and their newborn claims within each window, by year and payer."""
    st = _study(spark, path)
    return IR.newborn_window_counts(st.infant_records, st.cfg)


def benchmark_comparison(spark: SparkSession, path: str) -> DataFrame:
    """Babies from deliveries and newborn-coded infants against official births per year and payer."""
    st = _study(spark, path).prepare(["code_list"], ["infant_records"], ["delivery_episodes"])
    return B.benchmark_comparison(DR.delivery_report(st.delivery_counts), IR.infant_counts(st.infant_records, st.cfg),
                                  st.benchmark_long)


# delivery reports ---------------------------------------------------------------------
def delivery_attrition(spark: SparkSession, path: str) -> DataFrame:
    """Distinct persons surviving each delivery build step, the drop per step and the share kept."""
    st = _build(spark, path)
    return DR.delivery_attrition([st.delivery_hits, st.delivery_staged, st.delivery_qualified,
                                  st.episodes_all_years, st.delivery_episodes])


def date_source_mix(spark: SparkSession, path: str) -> DataFrame:
    """Per delivery year: episodes dated by a procedure line versus by diagnosis only."""
    return DR.date_source_mix(_study(spark, path).delivery_episodes)


def delivery_report(spark: SparkSession, path: str) -> DataFrame:
    """Delivery counts with Not Enrolled folded into Other and a Total per year."""
    return DR.delivery_report(_study(spark, path).delivery_counts)


def episode_counts(spark: SparkSession, path: str) -> DataFrame:
    """Episodes and babies per year and payer without collapsing to person-years, with Total."""
    st = _study(spark, path)
    return DR.episode_counts(st.delivery_episodes, st.cfg)


def duration_histogram(spark: SparkSession, path: str) -> DataFrame:
    """Length of stay, procedure span and episode length, capped at 21 days, with shares."""
    st = _study(spark, path)
    return DR.duration_histogram(st.delivery_episodes, st.cfg)


def duration_summary(spark: SparkSession, path: str) -> DataFrame:
    """Per duration measure: episodes with a value and shares at 0, up to 3, and 7+ days."""
    st = _study(spark, path)
    return DR.duration_summary(DR.duration_histogram(st.delivery_episodes, st.cfg))


def cpt_position(spark: SparkSession, path: str) -> DataFrame:
    """Where the first procedure date falls relative to the inpatient stay, with shares."""
    return DR.cpt_position(_study(spark, path).delivery_episodes)


def episodes_per_person(spark: SparkSession, path: str) -> DataFrame:
    """Persons by number of delivery episodes, exact and top-coded at six, with shares."""
    return DR.episodes_per_person(_study(spark, path).delivery_episodes)


def episodes_per_person_year(spark: SparkSession, path: str) -> DataFrame:
    """Person-years by number of delivery episodes, with shares."""
    return DR.episodes_per_person_year(_study(spark, path).delivery_episodes)


def delivery_gaps(spark: SparkSession, path: str) -> DataFrame:
    """Histogram of days between a person's consecutive delivery dates, capped at 1,825."""
    st = _study(spark, path)
    return DR.delivery_gaps(st.delivery_episodes, st.cfg)


def delivery_gaps_cpt(spark: SparkSession, path: str) -> DataFrame:
    """Histogram of days between consecutive procedure-dated deliveries, capped at 1,825."""
    st = _study(spark, path)
    return DR.delivery_gaps(st.delivery_episodes, st.cfg, cpt_only=True)


def gap_bands(spark: SparkSession, path: str) -> DataFrame:
    """Gaps between deliveries in five bands ending at the shortest plausible gap, with shares."""
    st = _study(spark, path)
    return DR.gap_bands(DR.delivery_gaps(st.delivery_episodes, st.cfg), st.cfg)


def gap_comparison(spark: SparkSession, path: str) -> DataFrame:
    """Gap distributions of all and procedure-dated episodes, as shares per 7-day bin up to 365 days."""
    st = _study(spark, path)
    return DR.gap_comparison(DR.delivery_gaps(st.delivery_episodes, st.cfg),
                             DR.delivery_gaps(st.delivery_episodes, st.cfg, cpt_only=True), st.cfg)


# quality profiles ---------------------------------------------------------------------
def dob_profile(spark: SparkSession, path: str) -> DataFrame:
    """Raw birth rows dated from the cohort start and how many carry the multiple-date flag."""
    st = _study(spark, path)
    return Q.dob_profile(st.table("dob"), st.cfg)


def spine_profile(spark: SparkSession, path: str) -> DataFrame:
    """Cohort size by birth year."""
    return Q.spine_profile(_study(spark, path).infant_spine)


def segment_age_profile(spark: SparkSession, path: str) -> DataFrame:
    """Cohort infants' coverage segments by the youngest age recorded in each."""
    return Q.segment_age_profile(_study(spark, path).infant_segments)


def pick_profile(spark: SparkSession, path: str) -> DataFrame:
    """Segment picks by number of segments tied at the smallest distance and by payer."""
    return Q.pick_profile(_study(spark, path).infant_pick)


def hit_profile(spark: SparkSession, path: str) -> DataFrame:
    """Cohort infants' newborn hits per code type: rows, persons and rows before birth."""
    return Q.hit_profile(_study(spark, path).newborn_hits)


def hit_code_frequency(spark: SparkSession, path: str) -> DataFrame:
    """Newborn codes ranked by how often they hit cohort infants' claims."""
    return Q.hit_code_frequency(_study(spark, path).newborn_hits)


def dob_consistency(spark: SparkSession, path: str) -> DataFrame:
    """Multiple-birth-date flag against the number of stored birth dates, per raw row."""
    return Q.dob_consistency(_study(spark, path).table("dob"))


def newborn_flag_crosstab(spark: SparkSession, path: str) -> DataFrame:
    """Newborn hits and persons per combination of birth-date flags and the birth-window flag."""
    st = _study(spark, path)
    return Q.flag_crosstab(st.newborn_flagged.withColumnRenamed("in_dob_window", "in_window"),
                           ["has_dob", "has_mult_dob", "in_window"])


def delivery_flag_crosstab(spark: SparkSession, path: str) -> DataFrame:
    """Delivery hits and persons per combination of birth-date flags and the age flag."""
    return Q.flag_crosstab(_study(spark, path).delivery_flagged, ["has_dob", "has_mult_dob", "age_ok"])


def hit_offset_profile(spark: SparkSession, path: str) -> DataFrame:
    """Newborn hits by days from birth, from 30 before to 60 after."""
    st = _study(spark, path)
    lo, hi = st.cfg.hit_offset_range
    return Q.value_profile(st.newborn_flagged, "days_from_dob", lo=lo, hi=hi).select(
        F.col("days_from_dob").cast("int"), "n_rows")


def delivery_age_profile(spark: SparkSession, path: str) -> DataFrame:
    """Delivery hits by maternal age in completed years."""
    return Q.value_profile(_study(spark, path).delivery_flagged, "age_at_dos").select(F.col("age_at_dos").cast("int"), "n_rows")


def baby_count_profile(spark: SparkSession, path: str) -> DataFrame:
    """Delivery hits by the baby count they carry."""
    return Q.value_profile(_study(spark, path).delivery_flagged, "baby_count").select(F.col("baby_count").cast("int"), "n_rows")


def distinct_claimants_approx(spark: SparkSession, path: str) -> DataFrame:
    """Approximate distinct persons per claim year with lines, delivery and newborn diagnoses."""
    st = _study(spark, path)
    return Q.distinct_claimants_approx(st.table("medical_adj"), st.table("med_dx"), st.code_list)


# checks and follow-up ---------------------------------------------------------------
def postpartum_records(spark: SparkSession, path: str) -> DataFrame:
    """One record per delivery: payer, months of coverage kept afterwards, and censored time to the next claim."""
    return _study(spark, path).postpartum_records


def postpartum_coverage(spark: SparkSession, path: str) -> DataFrame:
    """Mothers still covered without a break in each month up to a year after delivery, by year and payer."""
    st = _study(spark, path)
    return P.postpartum_coverage(st.postpartum_records, st.cfg)


def infant_payer_transitions(spark: SparkSession, path: str) -> DataFrame:
    """Infants moving between payers, and into and out of coverage, from month to month of the first year."""
    st = _study(spark, path)
    return transitions.payer_transitions(st.infant_spine, st.table("agg_yrmon_plan"), st.cfg)


def episode_tolerance_sweep(spark: SparkSession, path: str) -> DataFrame:
    """Delivery episodes and implausibly short intervals between them under wider gap tolerances."""
    st = _study(spark, path)
    return EC.tolerance_sweep(st.delivery_claim_episodes, st.cfg)


def delivery_exclusions(spark: SparkSession, path: str) -> DataFrame:
    """Delivery episodes on the multiples and fetal-loss lists and on neither, by year and payer."""
    st = _study(spark, path)
    return EC.delivery_exclusions(st.delivery_episodes, st.delivery_claim_episodes, st.table("med_dx"), st.code_list)


def claims_without_coverage(spark: SparkSession, path: str) -> DataFrame:
    """Claim lines in months without enrollment, set aside as a table and counted by claim year and submitter."""
    st = _study(spark, path)
    return K.coverage_report(st.table("medical_adj"), st.uncovered_lines)


def claims_completeness(spark: SparkSession, path: str) -> DataFrame:
    """Each month's claims per enrolled person against the year before."""
    st = _study(spark, path)
    return K.claims_completeness(st.table("medical_adj"), st.table("agg_yrmon_plan"), st.cfg)


def claimant_spans_approx(spark: SparkSession, path: str) -> DataFrame:
    """Approximate distinct persons with delivery diagnoses, newborn diagnoses and both, for every span of years."""
    return K.claimant_spans(_study(spark, path).claimant_sketches)


# incremental builds ---------------------------------------------------------------------
def _stream_dirs(spark: SparkSession, label: str) -> tuple[str, str]:
    from cohortlens.session import new_work_dir

    root = new_work_dir(spark, label)
    return f"{root}/result", f"{root}/checkpoint"


def delivery_hits_stream(spark: SparkSession, path: str) -> DataFrame:
    """Delivery hits appended as the diagnosis and claim-line feeds are read as streams."""
    from cohortlens.sources.tables import stream_path
    from cohortlens.streaming.delivery_hits import run_delivery_hits

    st = _study(spark, path)
    sink, ckpt = _stream_dirs(spark, "delivery-hits-stream")
    return run_delivery_hits(spark, stream_path(path, "med_dx"), stream_path(path, "medical_adj"), st.code_list, sink, ckpt)


def newborn_timing_stream(spark: SparkSession, path: str) -> DataFrame:
    """Per-infant newborn-claim timing maintained from streamed diagnosis and claim-line feeds."""
    from cohortlens.sources.tables import stream_path
    from cohortlens.streaming.newborn_timing import run_newborn_timing

    st = _study(spark, path)
    target, ckpt = _stream_dirs(spark, "newborn-timing-stream")
    return run_newborn_timing(spark, stream_path(path, "med_dx"), stream_path(path, "medical_adj"), st.code_list,
                              st.infant_spine, target, ckpt)


def coverage_segments_stream(spark: SparkSession, path: str) -> DataFrame:
    """Every member's coverage segments maintained from a streamed monthly enrollment feed."""
    from cohortlens.sources.tables import stream_path
    from cohortlens.streaming.coverage import run_coverage_segments

    target, ckpt = _stream_dirs(spark, "coverage-segments-stream")
    return run_coverage_segments(spark, stream_path(path, "agg_yrmon_plan"), target, ckpt)


# further stages and exports ---------------------------------------------------------------
def infant_enrollment_candidates(spark: SparkSession, path: str) -> DataFrame:
    """Every (infant, coverage segment) pair the nearest-segment pick chooses from, with its distance."""
    from cohortlens.plans.infants import segment_distances

    st = _build(spark, path)
    return segment_distances(st.infant_spine, st.infant_segments).select(
        "pers_id", "dob", "birth_year", "plan", "ins", "seg_id", "seg_start", "seg_end", "n_months", "min_age_in_seg",
        "days_to_enroll", "starts_before_dob")


def newborn_code_hits(spark: SparkSession, path: str) -> DataFrame:
    """Cohort infants' newborn code hits with date, code, kind and signed days from birth."""
    return _build(spark, path).newborn_hits.select("pers_id", "dob", "clm_id", "dos", "code", "code_type", "days_from_dob")


def delivery_claims_staged(spark: SparkSession, path: str) -> DataFrame:
    """Delivery hits with their claim spans, birth date and age at service, before the maternal-age test."""
    return _build(spark, path).delivery_staged


def delivery_episode_summary(spark: SparkSession, path: str) -> DataFrame:
    """Delivery episodes of every year, before the report-year filter and the payer join."""
    st = _build(spark, path)
    return st.episodes_all_years.select(
        "pers_id", "episode_id", "episode_start", "episode_end", "episode_len_days", "admit_dt", "discharge_dt",
        "cpt_dos_min", "cpt_dos_max", "dx_dos_min", "delivery_dt", "delivery_dt_src", "baby_count", "baby_count_coded",
        "n_code_rows", "n_claims", "n_cpt_rows", "n_dx_rows", "dob", "mult_dob", "age_status", "age_at_delivery",
        "delivery_year")


def measure_series(spark: SparkSession, path: str) -> DataFrame:
    """The benchmark comparison as a long series with readable measure names."""
    return B.measure_series(benchmark_comparison(spark, path))


def report_bundle(spark: SparkSession, path: str) -> DataFrame:
    """Publish the main report tables of one run (Parquet) and return the manifest of what was written."""
    from cohortlens.session import new_work_dir
    from cohortlens.sources.sinks import publish

    st = _study(spark, path).prepare(["code_list"], ["infant_records"], ["delivery_episodes"])
    rec, eps = st.infant_records, st.delivery_episodes
    tables = {
        "cohort_summary": IR.cohort_summary(rec, st.cfg),
        "claim_summary": IR.claim_summary(rec, st.cfg),
        "infant_counts": IR.infant_counts(rec, st.cfg),
        "infant_windows": IR.infant_windows(rec, st.cfg),
        "time_to_first_claim": IR.time_to_first_claim(rec, st.cfg),
        "delivery_report": DR.delivery_report(st.delivery_counts),
        "episode_counts": DR.episode_counts(eps, st.cfg),
        "benchmark_comparison": B.benchmark_comparison(DR.delivery_report(st.delivery_counts),
                                                       IR.infant_counts(rec, st.cfg), st.benchmark_long),
    }
    notes = {k: str(v) for k, v in vars(st.cfg).items()}
    return publish(tables, new_work_dir(spark, "reports"), notes=notes)


def enrollment_sweep_pooled(spark: SparkSession, path: str) -> DataFrame:
    """Share of the cohort enrolled within 1 to 12 months of birth by payer, over all complete birth years."""
    st = _study(spark, path)
    return IR.enrollment_sweep_pooled(st.infant_enrollment, st.cfg)


def claim_sweep_pooled(spark: SparkSession, path: str) -> DataFrame:
    """The claim sweep over all complete birth years; its headline slice is written beside the build's tables."""
    st = _study(spark, path)
    sweep = IR.claim_sweep(st.infant_records, st.cfg)
    replace_table(IR.claim_headline(sweep, st.infant_records, st.cfg), f"{st.work_dir}/claim_headline")
    return IR.claim_sweep_pooled(sweep, st.cfg)


def stage_retention_series(spark: SparkSession, path: str) -> DataFrame:
    """Share of persons and claims left after each filter stage, for both person-year builds."""
    st = _study(spark, path)
    return B.stage_retention_series(_delivery_effect(st), _newborn_effect(st))


def mothers_vs_babies(spark: SparkSession, path: str) -> DataFrame:
    """Mothers and babies per year and payer at the headline stage against official births."""
    st = _study(spark, path)
    return B.mothers_vs_babies(_delivery_stage_table(st), st.benchmark_long, st.cfg)


# claims of any kind, follow-up after the birth stay, and checks of the study against itself ------
def claim_records(spark: SparkSession, path: str) -> DataFrame:
    """One record per claim from all its lines and diagnoses, stored by person."""
    return _study(spark, path).claim_records


def infant_followup_records(spark: SparkSession, path: str) -> DataFrame:
    """Each infant's first claim after going home from the birth stay, and the days it was watched while covered."""
    return _study(spark, path).followup_records


def infant_followup_curve(spark: SparkSession, path: str) -> DataFrame:
    """How soon after going home infants have their next claim, by payer, for coverage that starts late or ends early."""
    return FU.followup_curve(_study(spark, path).followup_records)


def source_assumptions(spark: SparkSession, path: str) -> DataFrame:
    """Rows of the input tables that break what the study takes for granted; they are written beside the build's tables."""
    st = _study(spark, path)
    return assumptions.check_assumptions(st.table, f"{st.work_dir}/violations")


def payer_source_agreement(spark: SparkSession, path: str) -> DataFrame:
    """Infants by the payers that nearest coverage, yearly plan and claim submitter give them."""
    st = _study(spark, path)
    hits = I.newborn_hits(st.table("med_dx"), st.table("medical_adj"), st.code_list, st.infant_spine, also=["payor_code"])
    return X.payer_source_agreement(st.infant_enrollment, st.table("agg_yr_plan"), hits, st.table("submitters"))


def newborn_codes_on_mothers(spark: SparkSession, path: str) -> DataFrame:
    """Deliveries whose newborn claims are billed under the mother, by delivery year and payer."""
    st = _study(spark, path)
    return X.newborn_codes_on_mothers(st.delivery_episodes, X.newborn_only_claims(st.table("med_dx"), st.table("medical_adj"), st.code_list))


def missed_code_spellings(spark: SparkSession, path: str) -> DataFrame:
    """Listed codes that claims spell differently, and the persons whom the exact match loses by that."""
    st = _study(spark, path)
    return X.missed_code_spellings(st.table("med_dx"), st.table("medical_adj"), st.code_list)


def newborn_count_reconciliation(spark: SparkSession, path: str) -> DataFrame:
    """Why the person-year build and the infant table count different newborns in the same year."""
    st = _study(spark, path)
    return X.newborn_count_reconciliation(st.newborn_person_years, st.infant_records, st.cfg)


def infant_records_refresh(spark: SparkSession, path: str) -> DataFrame:
    """Infants whose record changes when the claims after the last complete year are loaded.

    The records of the finished load stay as written.  The refreshed table is
    made from them and replaced as a whole, so a run after one that stopped
    part-way puts it right.
    """
    st = _study(spark, path)
    lines, dx, spine, codes, cfg = st.table("medical_adj"), st.table("med_dx"), st.infant_spine, st.code_list, st.cfg
    pick = replace_table(st.infant_pick, f"{st.work_dir}/pick")
    finished, new = F.col("yr") <= cfg.last_complete_year, F.col("yr") > cfg.last_complete_year
    old = replace_table(refresh.records_from(lines.where(finished), dx.where(finished), codes, spine, pick, cfg), f"{st.work_dir}/records_finished")
    touched = replace_table(refresh.infants_touched(lines.where(new), dx.where(new), codes, spine, cfg), f"{st.work_dir}/infants_touched")
    current = replace_table(refresh.refreshed_records(old, touched, lines, dx, codes, spine, pick, cfg), f"{st.work_dir}/records_refreshed")
    return refresh.changed_records(old, current)
