"""Comparisons of claim-based counts with official births, and the person-year stage reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.config import StudyConfig
from cohortlens.functions.numeric import ratio
from cohortlens.operators.aggregates import add_total, fold_category, reconcile
from cohortlens.operators.windows import share, step_change


class HeadlineStageError(ValueError):
    """The headline stage does not carry exactly one label."""


def benchmark_comparison(delivery_report: DataFrame, infant_counts: DataFrame, bench_long: DataFrame) -> DataFrame:
    """Babies from deliveries and newborn-coded infants against official births per year and payer."""
    stacked = (delivery_report.select(F.lit("Deliveries (babies)").alias("pipeline"), "year", "ins", F.col("n_babies").alias("n"))
               .unionByName(infant_counts.select(F.lit("Infants (30-day claim)").alias("pipeline"), "year", "ins",
                                                 F.col("n_nb_claim").alias("n"))))
    out = reconcile(stacked, bench_long, ["year", "ins"], "n")
    return out.select("pipeline", F.col("year").cast("int"), "ins", F.col("n").cast("long"), "vital_n", "diff", "pct_diff")


def check_headline(stage_table: DataFrame, headline: int) -> DataFrame:
    """Fail unless the headline stage has exactly one label; returns the table unchanged."""
    labels = stage_table.filter(F.col("stage_num") == headline).agg(F.count_distinct("stage").alias("n")).first()["n"]
    if labels != 1:
        raise HeadlineStageError(f"stage {headline} has {labels} labels")
    return stage_table


def stage_table(stages: DataFrame, measures: list[str], cfg: StudyConfig, check: bool = False) -> DataFrame:
    """Stage counts with Not Enrolled folded into Other and a Total row per stage and year."""
    keys = ["stage_num", "stage", "year"]
    out = add_total(fold_category(stages, keys, measures), keys, measures)
    out = out.select(F.col("stage_num").cast("int"), "stage", F.col("year").cast("int"), "ins", *measures)
    return check_headline(out, cfg.headline_stage) if check else out


def delivery_headline_comparison(table: DataFrame, bench_long: DataFrame, cfg: StudyConfig) -> DataFrame:
    """Mothers and babies at the headline stage against official births."""
    h = table.filter(F.col("stage_num") == cfg.headline_stage).select("year", "ins", "n_mothers", "n_babies")
    out = reconcile(h, bench_long, ["year", "ins"], "n_mothers", diff_col="diff_mothers", pct_col="pct_diff_mothers")
    out = out.withColumn("diff_babies", (F.col("n_babies") - F.col("vital_n")).cast("long")) \
             .withColumn("pct_diff_babies", ratio("diff_babies", "vital_n"))
    return out.select("year", "ins", "n_mothers", "n_babies", "vital_n", "diff_mothers", "pct_diff_mothers",
                      "diff_babies", "pct_diff_babies")


def newborn_headline_comparison(table: DataFrame, bench_long: DataFrame, cfg: StudyConfig) -> DataFrame:
    """Newborns at the headline stage against official births."""
    h = table.filter(F.col("stage_num") == cfg.headline_stage).select("year", "ins", "n_newborns")
    out = reconcile(h, bench_long, ["year", "ins"], "n_newborns", diff_col="diff_newborns", pct_col="pct_diff_newborns")
    return out.select("year", "ins", "n_newborns", "vital_n", "diff_newborns", "pct_diff_newborns")


def overall_comparison(deliveries: DataFrame, newborns: DataFrame) -> DataFrame:
    """Total rows of the delivery and newborn headline comparisons side by side; delivery years drive the join."""
    d = deliveries.filter(F.col("ins") == "Total").select(
        "year", "vital_n", "n_mothers", "diff_mothers", "pct_diff_mothers", "n_babies", "diff_babies", "pct_diff_babies")
    n = newborns.filter(F.col("ins") == "Total").select("year", "n_newborns", "diff_newborns", "pct_diff_newborns")
    return d.join(n, "year", "left")


def stage_effect(table: DataFrame, measures: list[str], keep: list[str]) -> DataFrame:
    """Per year and payer in stage order: change from the previous stage and share of the first stage."""
    out = step_change(table, ["year", "ins"], "stage_num", measures)
    derived = [c for m in measures for c in (f"{m}_drop", f"{m}_pct_of_base")]
    return out.select("stage_num", "stage", "year", "ins", *keep, *derived)


def claim_counts(delivery_effect: DataFrame, newborn_effect: DataFrame) -> DataFrame:
    """Total rows of both person-year builds stacked, with claims per person."""
    cols = ["year", "stage_num", "stage", "n_claims", "n_claims_drop", "n_claims_pct_of_base", "n_code_hits"]
    d = delivery_effect.filter(F.col("ins") == "Total").select(F.lit("Deliveries").alias("pipeline"), *cols,
                                                               F.col("n_mothers").alias("n_persons"))
    n = newborn_effect.filter(F.col("ins") == "Total").select(F.lit("Newborns").alias("pipeline"), *cols,
                                                              F.col("n_newborns").alias("n_persons"))
    both = d.unionByName(n)
    return both.withColumn("claims_per_person", ratio("n_claims", "n_persons"))


def enrollment_qc(delivery_stages: DataFrame, newborn_stages: DataFrame) -> DataFrame:
    """Per build, stage and year before folding: persons and claims without a yearly plan, and their share."""
    both = (delivery_stages.select(F.lit("Deliveries").alias("pipeline"), "stage_num", "stage", "year", "ins",
                                   F.col("n_mothers").alias("persons"), "n_claims")
            .unionByName(newborn_stages.select(F.lit("Newborns").alias("pipeline"), "stage_num", "stage", "year", "ins",
                                               F.col("n_newborns").alias("persons"), "n_claims")))
    ne = F.col("ins") == "Not Enrolled"
    out = both.groupBy("pipeline", "stage_num", "stage", "year").agg(
        F.coalesce(F.sum(F.when(ne, F.col("persons"))), F.lit(0)).cast("long").alias("n_not_enrolled"),
        F.coalesce(F.sum(F.when(ne, F.col("n_claims"))), F.lit(0)).cast("long").alias("n_claims_not_enrolled"),
        F.sum("persons").cast("long").alias("n_persons"), F.sum("n_claims").cast("long").alias("n_claims"))
    return out.withColumn("pct_not_enrolled", ratio("n_not_enrolled", "n_persons"))


def dob_qc(delivery_status: DataFrame, newborn_status: DataFrame) -> DataFrame:
    """Birth-date status of both builds by year and payer, folded, with each status's share of the year."""
    cols = ["year", "ins", "dob_status"]
    both = (delivery_status.select(F.lit("Deliveries").alias("pipeline"), *cols, F.col("n_mothers").alias("n_persons"),
                                   F.col("n_mothers_age_ok").alias("n_persons_ok"), "n_claims",
                                   F.col("n_claims_age_ok").alias("n_claims_ok"))
            .unionByName(newborn_status.select(F.lit("Newborns").alias("pipeline"), *cols,
                                               F.col("n_newborns").alias("n_persons"),
                                               F.col("n_newborns_in_window").alias("n_persons_ok"), "n_claims",
                                               F.col("n_claims_in_window").alias("n_claims_ok"))))
    values = ["n_persons", "n_persons_ok", "n_claims", "n_claims_ok"]
    folded = fold_category(both, ["pipeline", "year", "dob_status"], values)
    out = share(folded, "n_persons", ["pipeline", "year"], out="pct_of_year")
    return out.select("pipeline", "year", "ins", "dob_status", *values, "pct_of_year")


def dob_qc_overall(qc: DataFrame) -> DataFrame:
    """Birth-date status of both builds by year across payers, with shares of the year."""
    values = ["n_persons", "n_persons_ok", "n_claims", "n_claims_ok"]
    summed = qc.groupBy("pipeline", "year", "dob_status").agg(*[F.sum(v).cast("long").alias(v) for v in values])
    return share(summed, "n_persons", ["pipeline", "year"], out="pct_of_year")


def stages_vs_benchmark(delivery_table: DataFrame, newborn_table: DataFrame, bench_long: DataFrame) -> DataFrame:
    """Babies and newborns at every stage against official births, stacked."""
    cols = ["stage_num", "stage", "year", "ins"]
    both = (delivery_table.select(F.lit("babies").alias("measure"), *cols, F.col("n_babies").alias("n"))
            .unionByName(newborn_table.select(F.lit("newborns").alias("measure"), *cols, F.col("n_newborns").alias("n"))))
    out = reconcile(both, bench_long, ["year", "ins"], "n")
    return out.select("measure", *cols, "n", "vital_n", "diff", "pct_diff")


def enrollment_age_comparison(deliveries: DataFrame, newborns: DataFrame, bench_long: DataFrame) -> DataFrame:
    """Persons counted through enrollment age against official births, folded, with Total."""
    d = deliveries.select(F.lit("Deliveries").alias("pipeline"), "year", "ins",
                          F.col("n_deliveries").alias("n_persons"), "n_babies")
    n = newborns.select(F.lit("Newborns").alias("pipeline"), "year", "ins",
                        F.col("n_newborns").alias("n_persons"), F.lit(None).cast("long").alias("n_babies"))
    values = ["n_persons", "n_babies"]
    folded = add_total(fold_category(d.unionByName(n), ["pipeline", "year"], values), ["pipeline", "year"], values)
    out = reconcile(folded, bench_long, ["year", "ins"], "n_persons", diff_col="diff_persons", pct_col="pct_diff_persons")
    out = out.withColumn("diff_babies", (F.col("n_babies") - F.col("vital_n")).cast("long")) \
             .withColumn("pct_diff_babies", ratio("diff_babies", "vital_n"))
    return out.select("pipeline", F.col("year").cast("int"), "ins", "n_persons", "n_babies", "vital_n",
                      "diff_persons", "pct_diff_persons", "diff_babies", "pct_diff_babies")


MEASURE_NAMES = {"n": "Claims-based count", "vital_n": "Official births", "diff": "Difference",
                 "pct_diff": "Relative difference"}


def measure_series(comparison: DataFrame) -> DataFrame:
    """Long series of a benchmark comparison with readable measure names, NULL values kept."""
    cols = [F.col(c).cast("double").alias(MEASURE_NAMES[c]) for c in MEASURE_NAMES]
    wide = comparison.select("pipeline", "year", "ins", *cols)
    return wide.unpivot(["pipeline", "year", "ins"], list(MEASURE_NAMES.values()), "measure", "value")


def stage_retention_series(delivery_effect: DataFrame, newborn_effect: DataFrame) -> DataFrame:
    """Share of persons and claims that each filter stage keeps, as one long series for both builds."""

    def series(effect: DataFrame, pipeline: str, persons: str, label: str) -> DataFrame:
        wide = effect.select(F.lit(pipeline).alias("pipeline"), "year", "ins", "stage_num", "stage",
                             F.col(f"{persons}_pct_of_base").alias(label), F.col("n_claims_pct_of_base").alias("Claims"))
        return wide.unpivot(["pipeline", "year", "ins", "stage_num", "stage"], [label, "Claims"], "measure", "pct_of_base")

    return series(delivery_effect, "Deliveries", "n_mothers", "Mothers") \
        .unionByName(series(newborn_effect, "Newborns", "n_newborns", "Newborns"))


def mothers_vs_babies(delivery_table: DataFrame, bench_long: DataFrame, cfg: StudyConfig) -> DataFrame:
    """Mothers and babies at the headline stage, each against official births: how multiple births enter the counts."""
    head = delivery_table.filter(F.col("stage_num") == cfg.headline_stage).select(
        "year", "ins", "n_mothers", F.col("n_mothers").alias("Mothers"), F.col("n_babies").alias("Babies"))
    both = head.unpivot(["year", "ins", "n_mothers"], ["Mothers", "Babies"], "measure", "n")
    out = reconcile(both.withColumn("n_per_mother", ratio("n", "n_mothers")), bench_long, ["year", "ins"], "n")
    return out.select("year", "ins", "measure", "n", "n_per_mother", "vital_n", "diff", "pct_diff")
