"""Reports on small hand-made tables, with the expected rows worked out by hand."""

from __future__ import annotations

import datetime as dt
import logging

import pytest
from pyspark.sql import functions as F

from cohortlens import jobs
from cohortlens.config import StudyConfig
from cohortlens.functions.text import clean_names, clean_text
from cohortlens.operators.predicates import LossyCast, strict_int
from cohortlens.plans import benchmark_reports as B
from cohortlens.plans import codes as C
from cohortlens.plans import deliveries as Dl
from cohortlens.plans import infant_reports as IR
from cohortlens.plans import infants as I
from cohortlens.plans import person_years as Y
from cohortlens.plans.study import Study
from cohortlens.sources.sinks import replace_table

CFG = StudyConfig()


def rows(df, *cols):
    return sorted((tuple(r) for r in (df.select(*cols) if cols else df).collect()), key=repr)


@pytest.fixture(scope="module")
def enrollment(spark):
    """Made-up infants: three of 2019, two of 2020, one of the incomplete year 2025."""
    return spark.createDataFrame(
        [(1, 2019, "Medicaid", 0), (2, 2019, "Medicaid", 45), (3, 2019, "Not Enrolled", None),
         (4, 2020, "Commercial", 10), (5, 2020, "Medicaid", 400), (6, 2025, "Medicaid", 0)],
        "pers_id long, birth_year int, ins string, days_to_enroll int")


def test_cohort_summary(enrollment):
    got = {r[0]: tuple(r)[1:] for r in IR.cohort_summary(enrollment, CFG).collect()}
    assert got["2019"] == (3, 2, 2 / 3)
    assert got["2020"] == (2, 1, 0.5)
    assert got["2019-2024"] == (5, 3, 0.6)


def test_enrollment_sweep_and_its_pooled_forms(enrollment):
    sweep = IR.enrollment_sweep(enrollment, CFG)
    got = {(r.months, r.birth_year, r.ins): (r.n_enrolled, r.n_spine) for r in sweep.collect()}
    assert got[1, 2019, "Medicaid"] == (1, 3)
    assert got[2, 2019, "Total"] == (2, 3)
    wide = {(r.birth_year, r.ins): tuple(r)[2:] for r in IR.enrollment_sweep_wide(sweep, enrollment, CFG).collect()}
    assert wide["2019-2024", "Commercial"] == (5, 1, 1, 1, 1)  # all five infants, though only 2020 has the payer
    assert wide["2019", "Medicaid"] == (3, 1, 2, 2, 2)
    pooled = {(r.months, r.ins): tuple(r)[2:] for r in IR.enrollment_sweep_pooled(enrollment, CFG).collect()}
    assert pooled[1, "Medicaid"] == (1, 5, 0.2, 0.5)
    assert pooled[12, "Total"] == (3, 5, 0.6, 1.0)


def test_enrollment_sensitivity_and_delay(enrollment):
    got = {(r.months, r.birth_year): (r.n_enrolled, r.pct_enrolled) for r in IR.enrollment_sensitivity(enrollment, CFG).collect()}
    assert got[1, 2019] == (1, 33.3)
    assert got[12, 2020] == (1, 50.0)
    assert rows(IR.enrollment_delay(enrollment, CFG)) == [("Commercial", 0, 1), ("Medicaid", 0, 1), ("Medicaid", 30, 1)]


def test_claim_sweep_pooled_and_headline(enrollment):
    rec = enrollment.withColumn("days_to_first_nb_claim", F.when(F.col("pers_id").isin(1, 4), 5))
    sweep = IR.claim_sweep(rec, CFG)
    got = {(r.months, r.claim_window, r.ins): tuple(r)[3:] for r in IR.claim_sweep_pooled(sweep, CFG).collect()}
    assert got[1, 7, "Total"] == (2, 2, 1.0)
    assert got[12, 90, "Medicaid"] == (2, 1, 0.5)
    head = {(r.birth_year, r.ins): tuple(r)[2:] for r in IR.claim_headline(sweep, rec, CFG).collect()}
    assert head[2019, "Other"] == (0, 0, None)
    assert head[2019, "Medicaid"] == (2, 1, 0.5)


def test_benchmark_long_keeps_the_report_years(spark):
    vital = spark.createDataFrame([(2018, 1, 1, 1, 1, 1, 5), (2019, 4, 3, 1, None, 1, 9), (2026, 1, 1, 1, 1, 1, 5)],
                                  "year int, medicaid int, private_insurance int, self_pay int, other int, unknown_or_not_stated int, total int")
    assert rows(C.benchmark_long(vital)) == [(2019, "Commercial", 3), (2019, "Medicaid", 4), (2019, "Other", None), (2019, "Total", 9)]


def test_mothers_vs_babies(spark):
    table = spark.createDataFrame([(3, 2020, "Medicaid", 10, 12), (2, 2020, "Medicaid", 99, 99), (3, 2021, "Other", 1, 1)],
                                  "stage_num int, year int, ins string, n_mothers long, n_babies long")
    births = spark.createDataFrame([(2020, "Medicaid", 16)], "year int, ins string, vital_n long")
    assert rows(B.mothers_vs_babies(table, births, CFG)) == [
        (2020, "Medicaid", "Babies", 12, 1.2, 16, -4, -0.25), (2020, "Medicaid", "Mothers", 10, 1.0, 16, -6, -0.375),
        (2021, "Other", "Babies", 1, 1.0, None, None, None), (2021, "Other", "Mothers", 1, 1.0, None, None, None)]


def test_stage_retention_series(spark):
    schema = "year int, ins string, stage_num int, stage string, {}_pct_of_base double, n_claims_pct_of_base double"
    d = spark.createDataFrame([(2020, "Total", 1, "s", 0.5, 0.4)], schema.format("n_mothers"))
    n = spark.createDataFrame([(2020, "Total", 1, "s", 0.9, 0.8)], schema.format("n_newborns"))
    assert rows(B.stage_retention_series(d, n), "pipeline", "measure", "pct_of_base") == [
        ("Deliveries", "Claims", 0.4), ("Deliveries", "Mothers", 0.5), ("Newborns", "Claims", 0.8), ("Newborns", "Newborns", 0.9)]


def test_text_is_folded_once_and_for_all(spark):
    texts = ["ạế Ǽ", "ệ", "café  “x”", "ẞ", "Ж"]
    df = spark.createDataFrame([(t,) for t in texts], "t string").select(clean_text("t").alias("t"))
    once = [r.t for r in df.collect()]
    assert once == ["ae AE", "e", 'cafe "x"', "SS", "Ж"]
    assert [r.t for r in df.select(clean_text("t").alias("t")).collect()] == once


def test_numbers_and_names(spark):
    with pytest.raises(LossyCast):
        strict_int(spark.createDataFrame([("2d",)], "x string"), "x")
    assert rows(strict_int(spark.createDataFrame([("2.7",), ("-1",), (None,)], "x string"), "x")) == [(-1,), (2,), (None,)]
    assert clean_names(spark.createDataFrame([(1, 2, 3)], ["A", "A 2", "a"])).columns == ["a", "a_2", "a_3"]


def test_replacing_a_partitioned_table_drops_old_partitions(spark, tmp_path):
    path = str(tmp_path / "t")
    replace_table(spark.createDataFrame([(1, "x"), (2, "y")], "a int, p string"), path, partition_by=["p"])
    assert rows(replace_table(spark.createDataFrame([(3, "x")], "a int, p string"), path, partition_by=["p"]), "a") == [(3,)]


def test_enrollment_reports_read_no_claims(spark, data_root):
    folder = f"{data_root}/sf0.001"
    for job in (jobs.cohort_summary, jobs.enrollment_sweep, jobs.enrollment_sweep_wide, jobs.enrollment_sensitivity, jobs.enrollment_delay):
        files = " ".join(job(spark, folder).inputFiles())
        assert "agg_yrmon_plan" in files and "medical_adj" not in files and "med_dx" not in files
        assert "infant_records" not in files


def test_code_list_build_reports_its_rows(spark, data_root, caplog):
    with caplog.at_level(logging.INFO, "cohortlens.jobs"):
        n = jobs.code_list_build(spark, f"{data_root}/sf0.001").count()
    assert sum(r.args[2] for r in caplog.records if "baby count" in r.msg) == n


BUILDS = {
    "any claim timing": lambda claims, persons: I.any_claim_timing(claims, persons, CFG),
    "qualified mothers": lambda claims, persons: Dl.qualify_mothers(claims, persons.select("pers_id")),
    "newborn person-years": lambda claims, persons: Y.newborn_person_years(Y.flag_newborn_claims(claims, persons, CFG)),
    "delivery person-years": lambda claims, persons: Y.delivery_person_years(Y.flag_delivery_claims(claims, persons, CFG)),
}


@pytest.fixture(scope="module")
def one_busy_person(spark, tmp_path_factory):
    """Made-up claims, nine in ten of one person, and a written table of persons."""
    root = str(tmp_path_factory.mktemp("busy"))
    day = F.lit(dt.date(2020, 1, 5))
    spark.range(60_000).select(
        F.when(F.col("id") % 10 > 0, 1).otherwise(F.col("id")).alias("pers_id"), F.col("id").alias("clm_id"), day.alias("dos_from"), day.alias("dos"),
        F.lit(2020).alias("year"), F.lit(1).alias("baby_count")).withColumn("dob", F.lit(None).cast("date")).repartition(12).write.parquet(f"{root}/claims")
    born = F.lit(dt.date(2020, 1, 1))
    spark.range(60_000).select(F.col("id").alias("pers_id"), born.alias("dob"), born.alias("dob_derv"), F.lit(0).alias("mult_dob")).write.parquet(f"{root}/persons")
    return spark.read.parquet(f"{root}/claims"), spark.read.parquet(f"{root}/persons")


@pytest.mark.parametrize("build", BUILDS)
def test_a_person_with_very_many_claims_is_split(spark, one_busy_person, build):
    """The join of claims to the written person table must divide the claims of one person over tasks."""
    small = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
             "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5"}
    before = {k: spark.conf.get(k, None) for k in small}
    try:
        for k, v in small.items():
            spark.conf.set(k, v)
        claims, persons = one_busy_person
        df = BUILDS[build](claims.drop("dob") if build == "any claim timing" else claims,
                           persons.select("pers_id", "dob") if build == "any claim timing" else persons.drop("dob"))
        df.collect()
        assert "skew=true" in df._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v) if v is not None else spark.conf.unset(k)
