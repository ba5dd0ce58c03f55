"""Infants after the birth stay: the first claim once home, watched only while covered."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.config import StudyConfig
from cohortlens.functions.payer import NOT_ENROLLED
from cohortlens.operators.aggregates import add_total


def home_and_next_claim(lines: DataFrame, spine: DataFrame, cfg: StudyConfig) -> DataFrame:
    """Add ``home_dt``, the end of the birth stay, and ``next_claim_dt``, the first claim date after it.

    The birth stay is any stay that begins within a week of birth; without one
    the infant is home from birth.  One grouping finds both dates: it keeps the
    distinct claim days of the follow-up time, which the calendar bounds, and
    the next claim is chosen among them once the end of the stay is known.
    """
    around, cap = cfg.newborn_dob_window_days, cfg.followup_cap_days
    dated = lines.select("pers_id", "dos_from", "admit_dt", "discharge_dt").join(spine.select("pers_id", "dob"), "pers_id")
    at_birth = F.abs(F.datediff("admit_dt", "dob")) <= around
    followed = F.datediff("dos_from", "dob").between(1, cap)
    found = dated.where(at_birth | followed).groupBy("pers_id").agg(
        F.max(F.when(at_birth, F.col("discharge_dt"))).alias("_left"), F.collect_set(F.when(followed, F.col("dos_from"))).alias("_days"))
    home = F.when(F.col("_left") >= F.col("dob"), F.col("_left")).otherwise(F.col("dob"))
    return spine.join(found, "pers_id", "left").withColumn("home_dt", home) \
        .withColumn("next_claim_dt", F.array_min(F.filter("_days", lambda day: day > F.col("home_dt")))).drop("_left", "_days")


def followup_records(spine: DataFrame, pick: DataFrame, lines: DataFrame, cfg: StudyConfig) -> DataFrame:
    """One record per infant: when it went home, its next claim, and the days between which it was watched.

    The watch lasts while the coverage nearest the birth does, and starts the
    day after going home at the earliest.  Infants who were never watched, or
    had their next claim before the watch began, have NULL days and event.
    """
    rec = home_and_next_claim(lines, spine, cfg).join(pick.select("pers_id", "ins", "seg_start", "seg_end"), "pers_id", "left")
    rec = rec.withColumn("_start", F.greatest(F.date_add("home_dt", 1), "seg_start")) \
        .withColumn("_end", F.least("seg_end", F.date_add("dob", cfg.followup_cap_days), F.lit(cfg.claims_thru)))
    late = F.coalesce(F.col("next_claim_dt") < F.col("_start"), F.lit(False))
    watched = F.col("seg_start").isNotNull() & (F.col("_end") >= F.col("_start")) & ~late
    event = F.coalesce(F.col("next_claim_dt") <= F.col("_end"), F.lit(False))
    last = F.when(event, F.col("next_claim_dt")).otherwise(F.col("_end"))
    return rec.select(
        "pers_id", "dob", "birth_year", F.coalesce("ins", F.lit(NOT_ENROLLED)).alias("ins"), "home_dt", "next_claim_dt",
        F.when(watched, F.datediff("_start", "home_dt")).alias("entry_day"), F.when(watched, F.datediff(last, "home_dt")).alias("last_day"),
        F.when(watched, event.cast("int")).alias("claim_event"))


def followup_curve(records: DataFrame) -> DataFrame:
    """Kaplan-Meier curve of the days from going home to the next claim, per payer and pooled as Total.

    Infants are at risk from the day they enter the watch to the day they leave
    it, both included.  The windows run over distinct days of a payer.
    """
    event, no = F.col("claim_event"), F.lit(0)
    moves = F.array(F.struct(F.col("entry_day").alias("t"), F.lit(1).alias("n_in"), no.alias("n_event"), no.alias("n_censor")),
                    F.struct(F.col("last_day").alias("t"), no.alias("n_in"), event.alias("n_event"), (1 - event).alias("n_censor")))
    days = add_total(records.where(F.col("entry_day").isNotNull()).select("ins", F.inline(moves)), ["t"], ["n_in", "n_event", "n_censor"])
    so_far = Window.partitionBy("ins").orderBy("t").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    left = F.col("n_event") + F.col("n_censor")
    at_risk = days.withColumn("n_at_risk", F.sum("n_in").over(so_far) - F.sum(left).over(so_far) + left).where(left > 0)
    surv = F.product(1 - F.col("n_event") / F.col("n_at_risk")).over(so_far)
    return at_risk.withColumn("surv", surv).select("ins", "t", "n_event", "n_censor", "n_at_risk", "surv", (1 - F.col("surv")).alias("cuminc"))
