"""Physical plans: no Python in the hot path, no cartesian product over facts, filters reach the scan."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from cohortlens.config import StudyConfig
from cohortlens.plans.episode_checks import tolerance_sweep
from cohortlens.plans.study import Study


@pytest.fixture(scope="module")
def study(spark, data_root):
    return Study.open(spark, os.path.join(data_root, "sf0.001"), persist=False)


def _plan(df, capsys):
    df.explain(mode="formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize("stage", ["infant_records", "delivery_episodes", "newborn_person_years", "delivery_person_years"])
def test_build_plans_stay_in_the_jvm(study, capsys, stage):
    plan = _plan(getattr(study, stage), capsys)
    for forbidden in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "FlatMapGroupsInPandas"):
        assert forbidden not in plan
    assert "BroadcastNestedLoopJoin" not in plan


def test_code_match_is_a_broadcast_hash_join(study, capsys):
    plan = _plan(study.delivery_hits, capsys)
    assert "BroadcastHashJoin" in plan


def test_any_claim_lower_bound_reaches_scan(study, capsys):
    plan = _plan(study.any_claim_timing, capsys)
    assert "GreaterThanOrEqual(dos_from,2019-01-01)" in plan


def test_tasks_stay_small_as_shuffles_grow(spark, tmp_path):
    Study.open(spark, str(tmp_path), persist=False)  # applies the settings
    counted = spark.range(6_000_000).select(F.xxhash64("id").alias("pers_id")).groupBy("pers_id").count()
    rows = counted.groupBy(F.spark_partition_id()).agg(F.count(F.lit(1)).alias("n")).collect()
    assert sum(r.n for r in rows) == 6_000_000 and max(r.n for r in rows) < 2_000_000


def test_one_persons_claims_are_joined_by_several_tasks(spark, tmp_path):
    Study.open(spark, str(tmp_path), persist=False)  # applies the settings
    claims = spark.range(2_500_000).select(F.lit(7).cast("long").alias("pers_id"), F.xxhash64("id").alias("clm_id"))
    persons = spark.range(1000).select(F.col("id").alias("pers_id"), F.lit(1).alias("known"))
    rows = claims.join(persons.hint("merge"), "pers_id", "left").groupBy(F.spark_partition_id()).agg(F.count("known").alias("n")).collect()
    assert sum(r.n for r in rows) == 2_500_000 and max(r.n for r in rows) < 2_000_000


def test_scan_tasks_stay_small_as_tables_grow(spark, tmp_path):
    table = str(tmp_path / "claims")
    spark.range(0, 4_000_000, 1, 1).select(F.xxhash64("id").alias("clm_id")).write.option("parquet.block.size", 2 << 20).parquet(table)
    Study.open(spark, str(tmp_path), persist=False)  # applies the settings
    spark.conf.set("spark.sql.files.minPartitionNum", 1)  # as on a table with far more data than cores
    try:
        rows = spark.read.parquet(table).groupBy(F.spark_partition_id()).agg(F.count("clm_id").alias("n")).collect()
    finally:
        spark.conf.unset("spark.sql.files.minPartitionNum")
    assert sum(r.n for r in rows) == 4_000_000 and max(r.n for r in rows) < 2_500_000


def test_tolerances_share_one_scan(spark):
    # made-up delivery rows: a split delivery and a later one
    rows = [(1, 1, 10, "2020-01-01", "2020-01-03"), (1, 2, 11, "2020-01-20", "2020-01-21"), (1, 3, 12, "2022-05-01", "2022-05-02")]
    made = spark.createDataFrame(rows, "pers_id long, episode_id long, clm_id long, a string, b string").selectExpr(
        "pers_id", "episode_id", "clm_id", "date(a) AS dos_from", "date(b) AS dos_thru", "'ICD-10-CM' AS code_type", "1 AS baby_count",
        *(f"date(NULL) AS {c}" for c in ("line_dos_from", "line_dos_thru", "admit_dt", "discharge_dt", "dob")),
        "0 AS mult_dob", "'unknown' AS age_status", "NULL AS age_at_dos")
    swept = tolerance_sweep(made, StudyConfig())
    assert {r.gap_days: (r.n_episodes, r.n_short) for r in swept.collect()} == {1: (3, 1), 7: (3, 1), **dict.fromkeys((30, 90, 180, 270), (2, 0))}
    after = swept._jdf.queryExecution().sparkPlan().toString().split("Generate explode")[0]
    assert after.count("Window [") == 1  # only the intervals are found per tolerance
