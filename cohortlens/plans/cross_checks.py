"""Checks of the study against itself: payers by source, newborn counts by build, codes that went astray."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.config import StudyConfig
from cohortlens.functions.numeric import ratio
from cohortlens.functions.payer import NOT_ENROLLED, payer_bucket, submitter_bucket
from cohortlens.operators.aggregates import add_total, fold_category
from cohortlens.operators.windows import share
from cohortlens.plans.person_years import passes_newborn_stages
from cohortlens.plans.postpartum import one_per_episode


def one_payer(payers: DataFrame, out: str) -> DataFrame:
    """The payer ``ins`` of each person as ``out``, or 'Several' if they differ."""
    same = F.min("ins") == F.max("ins")
    return payers.groupBy("pers_id").agg(F.when(same, F.min("ins")).otherwise("Several").alias(out))


def payer_source_agreement(infants: DataFrame, yearly: DataFrame, hits: DataFrame, submitters: DataFrame) -> DataFrame:
    """Infants of each birth year by the payers that coverage, yearly plan and claim submitters give them.

    ``infants`` have the payer of the nearest coverage in ``ins``; ``hits`` are
    their newborn code hits with ``payor_code``, of which those since birth count.
    """
    plans = yearly.where(F.col("prim_med_plan").isNotNull()).select("pers_id", F.col("yr").alias("birth_year"), payer_bucket("prim_med_plan").alias("ins"))
    by_plan = one_payer(plans.join(infants.select("pers_id", "birth_year"), ["pers_id", "birth_year"], "left_semi"), "ins_yearly")
    listed = submitters.select(F.col("payor_code").alias("_code"), submitter_bucket("medicaid_plan", "commercial_plan").alias("ins"))
    senders = hits.where(F.col("days_from_dob") >= 0).select("pers_id", F.col("payor_code").cast("string").alias("_code")).distinct()
    by_submitter = one_payer(senders.join(listed, "_code"), "ins_submitter")
    each = infants.withColumnRenamed("ins", "ins_nearest").join(by_plan, "pers_id", "left").join(by_submitter, "pers_id", "left") \
        .fillna({"ins_yearly": NOT_ENROLLED, "ins_submitter": "Unknown"})
    counts = each.groupBy("birth_year", "ins_nearest", "ins_yearly", "ins_submitter").agg(F.count(F.lit(1)).alias("n_infants"))
    return share(counts, "n_infants", ["birth_year"], out="pct_of_year")


def newborn_count_reconciliation(person_years: DataFrame, infants: DataFrame, cfg: StudyConfig) -> DataFrame:
    """Newborns that the person-year build, the infant table or both count in a year, and why one of them doesn't."""
    built = person_years.groupBy("year", "pers_id").agg(F.bool_or(passes_newborn_stages(cfg.headline_stage)).alias("_passes"))
    records = infants.select("pers_id", "birth_year", "days_to_enroll", F.col(f"nb_claim_{cfg.headline_claim_window}d").alias("_claim"))
    enrolled = F.coalesce(F.col("days_to_enroll") <= cfg.enroll_window_days, F.lit(False))
    why_not_infant = F.when(F.col("birth_year").isNull(), "not in cohort").when(F.col("birth_year") != F.col("year"), "other birth year") \
        .when(~enrolled, "not enrolled in time").when(F.col("_claim") == 0, "no claim in time").otherwise("both")
    passing = built.where("_passes").join(records, "pers_id", "left").select("year", why_not_infant.alias("status"))
    counted = records.where(enrolled & (F.col("_claim") == 1) & F.col("birth_year").between(cfg.person_year_first, cfg.person_year_last)) \
        .select("pers_id", F.col("birth_year").alias("year"))
    why_not_built = F.when(F.col("_passes").isNull(), "no code that year").otherwise("fails a stage")
    failing = counted.join(built, ["year", "pers_id"], "left").where(~F.coalesce("_passes", F.lit(False))).select("year", why_not_built.alias("status"))
    return passing.union(failing).groupBy("year", "status").agg(F.count(F.lit(1)).alias("n_newborns"))


def newborn_only_claims(med_dx: DataFrame, lines: DataFrame, codes: DataFrame) -> DataFrame:
    """Person, claim and date of rows with a code of the newborn list that the delivery list lacks."""
    listed = lambda tab: codes.where(F.col("tab") == tab).select("code_type", "code")
    only = listed("newborn").distinct().join(listed("delivery"), ["code_type", "code"], "left_anti")
    rows = lambda df, date, code, kind: df.where(F.col("clm_id").isNotNull()).withColumn("code", F.trim(code)) \
        .join(only.where(F.col("code_type") == kind), "code", "left_semi").select("pers_id", "clm_id", F.col(date).alias("dos"))
    return rows(med_dx, "dos", "dx", "ICD-10-CM").union(rows(lines, "dos_from", "proc_cd", "CPT"))


def newborn_codes_on_mothers(episodes: DataFrame, claims: DataFrame, within: int = 30) -> DataFrame:
    """Deliveries with newborn claims under the mother's own id up to ``within`` days later, by year and payer, with Total.

    Time is cut into stretches as long as that span, which touches two of them
    at most.  Joining on person and stretch keeps a person with very many claims
    and deliveries from pairing them all.
    """
    stretch = lambda day: F.floor(F.datediff(day, F.lit("1970-01-01").cast("date")) / (within + 1))
    end = F.date_add("delivery_dt", within)
    deliveries = one_per_episode(episodes)
    spans = deliveries.select("pers_id", "episode_id", "delivery_dt", F.explode(F.array_distinct(F.array(stretch("delivery_dt"), stretch(end)))).alias("_stretch"))
    found = claims.withColumn("_stretch", stretch("dos")).join(spans, ["pers_id", "_stretch"]).where(F.col("dos").between(F.col("delivery_dt"), end))
    each = found.select("pers_id", "episode_id", "clm_id").distinct().groupBy("pers_id", "episode_id").agg(F.count(F.lit(1)).alias("n_newborn_claims"))
    rows = deliveries.join(each, ["pers_id", "episode_id"], "left").withColumns(
        {"n_deliveries": F.lit(1), "n_with_newborn_claim": F.col("n_newborn_claims").isNotNull().cast("int")}).fillna(0, ["n_newborn_claims"])
    values = ["n_deliveries", "n_with_newborn_claim", "n_newborn_claims"]
    total = add_total(fold_category(rows, ["delivery_year"], values), ["delivery_year"], values)
    return total.withColumn("pct_with_newborn_claim", ratio("n_with_newborn_claim", "n_deliveries"))


def loose_code(code: str, code_type: str) -> Column:
    """A code without its case and, for diagnoses, dots and spaces, or, for procedures, what follows a space or hyphen."""
    bare = F.when(F.col(code_type) == "CPT", F.substring_index(F.translate(code, "-", " "), " ", 1)).otherwise(F.translate(code, ". ", ""))
    return F.upper(bare)


def missed_code_spellings(med_dx: DataFrame, lines: DataFrame, codes: DataFrame) -> DataFrame:
    """For each delivery and newborn code, the rows it matches, those it misses by spelling, and the persons lost by that.

    The list is grouped by loose spelling, so one join finds for each row the
    codes that it could mean and whether it is written as one of them.  A
    person's rows are counted per code before they are looked at together.
    """
    listed = codes.where(F.col("tab").isin("delivery", "newborn") & F.col("code_type").isin("ICD-10-CM", "CPT")).select("tab", "code_type", "code").distinct()
    meant = listed.groupBy("tab", "code_type", loose_code("code", "code_type").alias("_loose")).agg(F.collect_set("code").alias("_codes"))
    written = lambda df, code, kind: df.select("pers_id", F.lit(kind).alias("code_type"), F.trim(code).alias("_written"))
    rows = written(med_dx, "dx", "ICD-10-CM").union(written(lines, "proc_cd", "CPT")).withColumn("_loose", loose_code("_written", "code_type"))
    found = rows.join(meant, ["code_type", "_loose"]).withColumn("_exact", F.array_contains("_codes", F.col("_written")))
    target = F.explode(F.when(F.col("_exact"), F.array("_written")).otherwise(F.col("_codes")))
    persons = found.select("tab", "code_type", target.alias("code"), "pers_id", "_exact").groupBy("tab", "code_type", "code", "pers_id") \
        .agg(F.count_if("_exact").alias("n_matched"), F.count_if(~F.col("_exact")).alias("n_missed"))
    matched = F.max("n_matched").over(Window.partitionBy("tab", "pers_id"))
    counts = persons.withColumn("_lost", (matched == 0).cast("int")).groupBy("tab", "code_type", "code").agg(
        F.sum("n_matched").alias("n_matched"), F.sum("n_missed").alias("n_missed"), F.sum("_lost").alias("n_persons_lost"))
    return listed.join(counts, ["tab", "code_type", "code"], "left").fillna(0)
