"""Cohort and episode analytics on health-insurance claims, as Spark DataFrame jobs.

The package turns claim lines, diagnoses, monthly and yearly enrollment and
birth records into an infant cohort, delivery episodes, person-year counts and
report tables that are compared with official birth statistics.

Layout:
    functions/  column expressions (dates, text cleaning, payer buckets, ratios)
    operators/  reusable DataFrame -> DataFrame operators (runs, interval merging,
                nearest interval, waterfalls, sweeps, Kaplan-Meier, reshaping)
    sources/    table readers with declared schemas, sheet stacking, JDBC, sinks
    plans/      the study itself: code lists, infant and delivery builds,
                person-year builds, reports and quality profiles
    streaming/  incremental versions of three builds on Structured Streaming
"""

from cohortlens.config import StudyConfig

__all__ = ["StudyConfig"]
