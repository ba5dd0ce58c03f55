"""What follows a delivery: coverage kept without a break and the next claim of any kind."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.config import StudyConfig
from cohortlens.functions.dates import month_index
from cohortlens.functions.numeric import ratio
from cohortlens.operators.aggregates import add_total, fold_category
from cohortlens.operators.predicates import censor
from cohortlens.operators.runs import label_runs
from cohortlens.operators.windows import next_event


def one_per_episode(episodes: DataFrame) -> DataFrame:
    """Delivery episodes with one row each; of several payers, the last in binary order."""
    same = ["delivery_dt", "delivery_year", "baby_count", "episode_end"]
    return episodes.groupBy("pers_id", "episode_id").agg(*(F.max(c).alias(c) for c in same), F.max("ins").alias("ins"))


def covered_months(months: DataFrame, persons: DataFrame) -> DataFrame:
    """The distinct months (``_month``) in which ``persons`` had any plan.

    A task that reads the compact enrollment table gets millions of months.  It
    holds them as one number for each person and twelve months, with a bit per
    month, until the persons are picked.  Their months are then dealt anew: a
    repartition would be dropped, as the join has dealt its rows by person too,
    and tasks that go on with the months would also hold the sorts of the join.
    """
    at = F.pmod(month_index("yrmon"), F.lit(12))
    years = months.where(F.col("prim_med_plan").isNotNull()) \
        .select("pers_id", (month_index("yrmon") - at).alias("_from"), at.cast("int").alias("_at")) \
        .groupBy("pers_id", "_from").agg(F.bit_or(F.expr("shiftleft(1, _at)")).alias("_bits"))
    theirs = years.join(persons, "pers_id", "left_semi")
    return theirs.withColumn("_at", F.explode(F.sequence(F.lit(0), F.lit(11)))).where(F.expr("getbit(_bits, _at) = 1")) \
        .select("pers_id", (F.col("_from") + F.col("_at")).alias("_month")).hint("rebalance", F.col("pers_id"))


def months_covered(deliveries: DataFrame, months: DataFrame) -> DataFrame:
    """Add ``months_covered``: consecutive months with any plan, from the month of ``delivery_dt`` on.

    The runs of a person's distinct months are few, so each delivery is matched
    with the one run that holds its month.
    """
    runs = label_runs(covered_months(months, deliveries), ["pers_id"], "_month", "_run").groupBy("pers_id", "_run") \
        .agg(F.min("_month").alias("_first"), F.max("_month").alias("_last")).withColumnRenamed("pers_id", "_person")
    month = F.year("delivery_dt") * 12 + F.month("delivery_dt")
    found = deliveries.join(runs, (F.col("pers_id") == F.col("_person")) & month.between(F.col("_first"), F.col("_last")), "left")
    return found.withColumn("months_covered", F.coalesce(F.col("_last") - month + 1, F.lit(0)).cast("int")).drop("_person", "_run", "_first", "_last")


def postpartum_records(episodes: DataFrame, lines: DataFrame, months: DataFrame, cfg: StudyConfig) -> DataFrame:
    """One record per delivery: payer, months of coverage kept, and the time to the next claim.

    The next claim is the earliest line dated after the end of the delivery (the
    later of delivery date and episode end), within the follow-up cap.  Times
    are censored at the cap and at the date through which claims are complete.
    """
    deliveries = one_per_episode(episodes).withColumn("end_dt", F.greatest("delivery_dt", "episode_end")).drop("episode_end")
    theirs = lines.select("pers_id", "dos_from").join(deliveries, "pers_id", "left_semi")
    rec = next_event(months_covered(deliveries, months), theirs, "pers_id", "end_dt", "dos_from", cfg.followup_cap_days, out="next_claim_dt")
    rec = rec.withColumn("days_to_next_claim", F.datediff("next_claim_dt", "end_dt"))
    rec = censor(rec, "end_dt", "days_to_next_claim", cfg.claims_thru, cfg.followup_cap_days, event="claim_event", time="claim_time")
    return rec.select("pers_id", "episode_id", "delivery_dt", "delivery_year", "baby_count", "ins", "end_dt", "months_covered", "next_claim_dt",
                      "days_to_next_claim", "followup_days", "claim_event", "claim_time")


def postpartum_coverage(records: DataFrame, cfg: StudyConfig, months: int = 12) -> DataFrame:
    """Deliveries still covered without a break in each month after delivery, by delivery year and payer, with Total.

    Only deliveries of complete years that were covered in the delivery month count.
    """
    kept = records.where(F.col("delivery_year").between(cfg.first_report_year, cfg.last_complete_year) & (F.col("months_covered") >= 1))
    grouped = kept.groupBy("delivery_year", "ins", F.least("months_covered", F.lit(months + 1)).alias("_kept")).agg(F.count(F.lit(1)).alias("n_deliveries"))
    each = grouped.withColumn("month", F.explode(F.sequence(F.lit(0), F.lit(months)))) \
        .withColumn("n_covered", F.when(F.col("_kept") > F.col("month"), F.col("n_deliveries")).otherwise(0))
    values = ["n_deliveries", "n_covered"]
    total = add_total(fold_category(each, ["delivery_year", "month"], values), ["delivery_year", "month"], values)
    return total.select("delivery_year", "ins", "month", *values, ratio("n_covered", "n_deliveries").alias("pct_covered"))
