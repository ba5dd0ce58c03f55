"""Checks of the claim tables: lines without coverage, completeness by month, and claimants of any span of years."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.config import StudyConfig
from cohortlens.functions.numeric import ratio
from cohortlens.operators.joins import match_codes


def yrmon(date: str) -> Column:
    """The month of a date as ``YYYYMM``."""
    return (F.year(date) * 100 + F.month(date)).cast("long")


def enrolled_months(months: DataFrame) -> DataFrame:
    """Distinct person-months with a plan."""
    return months.where(F.col("prim_med_plan").isNotNull()).select("pers_id", "yrmon").distinct()


def uncovered_lines(lines: DataFrame, months: DataFrame) -> DataFrame:
    """Dated claim lines in whose month the person has no plan, all columns unchanged.

    The join is on person and month, so a person with very many lines spreads
    over as many keys as they have months.
    """
    dated = lines.where(F.col("dos_from").isNotNull()).withColumn("yrmon", yrmon("dos_from"))
    return dated.join(enrolled_months(months), ["pers_id", "yrmon"], "left_anti").select(*lines.columns)


def coverage_report(lines: DataFrame, uncovered: DataFrame) -> DataFrame:
    """Lines, undated and uncovered ones, per claim year and submitter; a NULL submitter is a group of its own.

    ``uncovered`` are the lines set aside, so that report and table agree.
    """
    by, none = ["yr", "payor_code"], F.lit(0).cast("long")
    every = lines.groupBy(*by).agg(F.count(F.lit(1)).alias("n_lines"), F.count_if(F.col("dos_from").isNull()).alias("n_undated"),
                                   none.alias("n_uncovered"), none.alias("n_persons_uncovered"))
    aside = uncovered.groupBy(*by).agg(none.alias("n_lines"), none.alias("n_undated"), F.count(F.lit(1)).alias("n_uncovered"),
                                       F.count_distinct("pers_id").alias("n_persons_uncovered"))
    counts = every.union(aside).groupBy(*by).agg(*(F.sum(c).alias(c) for c in every.columns[2:]))
    return counts.withColumn("pct_uncovered", ratio("n_uncovered", F.col("n_lines") - F.col("n_undated")))


def claims_completeness(lines: DataFrame, months: DataFrame, cfg: StudyConfig) -> DataFrame:
    """Claims per 1,000 enrolled persons in each month, and over those of the same month a year before.

    A claim counts in the month of its earliest line, if the person is enrolled
    then.  The year before is looked up by month, so a missing month gives NULL.
    """
    enrolled = enrolled_months(months)
    claims = lines.groupBy("pers_id", "clm_id").agg(F.min("dos_from").alias("_from")).where(F.col("_from").isNotNull()) \
        .groupBy("pers_id", yrmon("_from").alias("yrmon")).agg(F.count(F.lit(1)).alias("_claims"))
    rates = enrolled.join(claims, ["pers_id", "yrmon"], "left").groupBy("yrmon").agg(
        F.count(F.lit(1)).alias("n_enrolled"), F.coalesce(F.sum("_claims"), F.lit(0)).alias("n_claims")) \
        .withColumn("claims_per_1000", ratio(1000 * F.col("n_claims"), "n_enrolled"))
    prior = rates.select((F.col("yrmon") + 100).alias("yrmon"), F.col("claims_per_1000").alias("_prior"))
    cutoff = cfg.claims_thru.year * 100 + cfg.claims_thru.month
    return rates.join(prior, "yrmon", "left").select(
        "yrmon", "n_enrolled", "n_claims", "claims_per_1000", ratio("claims_per_1000", "_prior").alias("ratio_to_prior_year"),
        (F.col("yrmon") <= cutoff).alias("taken_as_complete"))


def claimant_sketches(med_dx: DataFrame, codes: DataFrame, size: int = 17) -> DataFrame:
    """One theta sketch of the persons with a diagnosis per claim year and list (``delivery`` or ``newborn``).

    A sketch keeps up to 2^size hashed persons, about 1 MB; below that number
    its counts are exact.  Years without such a diagnosis have rows with NULL.
    """
    lists = ("delivery", "newborn")
    listed = codes.where(F.col("tab").isin(*lists) & (F.col("code_type") == "ICD-10-CM")).select("code", "tab").distinct()
    found = match_codes(med_dx.select("yr", "pers_id", "dx"), "dx", listed)
    sketches = found.groupBy("yr").agg(*(F.theta_sketch_agg(F.when(F.col("tab") == name, F.col("pers_id")), size).alias(name) for name in lists))
    return med_dx.select("yr").distinct().join(sketches, "yr", "left")


def claimant_spans(sketches: DataFrame, size: int = 17) -> DataFrame:
    """Distinct persons with delivery diagnoses, with newborn diagnoses and with both, for every span of years.

    Only the yearly sketches are read.
    """
    years = sketches.select(F.col("yr").alias("from_yr")).join(sketches.select(F.col("yr").alias("to_yr")), F.col("from_yr") <= F.col("to_yr"))
    spans = years.join(sketches, F.col("yr").between(F.col("from_yr"), F.col("to_yr"))).groupBy("from_yr", "to_yr").agg(
        F.theta_union_agg("delivery", size).alias("delivery"), F.theta_union_agg("newborn", size).alias("newborn"))
    count = lambda sketch: F.coalesce(F.theta_sketch_estimate(sketch), F.lit(0)).cast("double")
    return spans.select("from_yr", "to_yr", count(F.col("delivery")).alias("n_delivery_persons"), count(F.col("newborn")).alias("n_newborn_persons"),
                        count(F.theta_intersection("delivery", "newborn")).alias("n_both"))
