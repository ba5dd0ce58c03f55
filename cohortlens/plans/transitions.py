"""Infants' payers month by month through the first year of life."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.config import StudyConfig
from cohortlens.functions.dates import month_index
from cohortlens.functions.payer import NOT_ENROLLED, payer_bucket
from cohortlens.operators.windows import share


def monthly_payers(spine: DataFrame, months: DataFrame, last: int) -> DataFrame:
    """``spine`` with a map from age in calendar months (0 is the birth month) to that month's payer.

    Of several plans in a month, a commercial one counts, else the first in
    binary order.  Months without a plan are not in the map, which is NULL for
    infants without any.
    """
    plans = months.where(F.col("prim_med_plan").isNotNull()).join(spine, "pers_id") \
        .withColumn("age_month", month_index("yrmon") - (F.year("dob") * 12 + F.month("dob"))).where(F.col("age_month").between(0, last))
    payer = F.when(F.max((payer_bucket("prim_med_plan") == "Commercial").cast("int")) == 1, "Commercial").otherwise(payer_bucket(F.min("prim_med_plan")))
    each = plans.groupBy("pers_id", F.col("age_month").cast("int").alias("age_month")).agg(payer.alias("ins"))
    maps = each.groupBy("pers_id").agg(F.map_from_entries(F.collect_list(F.struct("age_month", "ins"))).alias("payers"))
    return spine.join(maps, "pers_id", "left")


def payer_transitions(spine: DataFrame, months: DataFrame, cfg: StudyConfig, n_months: int = 12) -> DataFrame:
    """Infants per birth year, age in months, payer of the month and payer of the next month.

    ``pct_of_from`` is the share among infants of the same year, age and payer.
    Staying with a payer is a row like any move.
    """
    infants = spine.where(F.col("birth_year").between(cfg.first_report_year, cfg.last_complete_year))
    known = monthly_payers(infants, months, n_months)
    payer = lambda age: F.coalesce(F.try_element_at("payers", age), F.lit(NOT_ENROLLED))
    moves = known.withColumn("age_month", F.explode(F.sequence(F.lit(0), F.lit(n_months - 1)))) \
        .select("birth_year", "age_month", payer(F.col("age_month")).alias("from_ins"), payer(F.col("age_month") + 1).alias("to_ins"))
    counts = moves.groupBy("birth_year", "age_month", "from_ins", "to_ins").agg(F.count(F.lit(1)).alias("n_infants"))
    return share(counts, "n_infants", ["birth_year", "age_month", "from_ins"], out="pct_of_from")
