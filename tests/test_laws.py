"""Laws the results must satisfy: monotone stages and windows, totals, approximate counts within tolerance."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from cohortlens import jobs


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.01")


def test_approximate_claimants_within_five_percent(spark, folder):
    from cohortlens.plans.study import Study

    st = Study.open(spark, folder, persist=False)
    approx = {r["yr"]: r for r in jobs.distinct_claimants_approx(spark, folder).collect()}
    exact = {r["yr"]: r["n"] for r in st.table("medical_adj").groupBy("yr").agg(F.count_distinct("pers_id").alias("n")).collect()}
    assert set(approx) == set(exact)
    for yr, n in exact.items():
        assert abs(approx[yr]["n_claimants"] - n) <= 0.05 * n
    codes = st.code_list.filter(F.col("code_type") == "ICD-10-CM")
    dx = st.table("med_dx").withColumn("c", F.trim("dx"))
    for tab, col in (("delivery", "n_delivery_persons"), ("newborn", "n_newborn_persons")):
        listed = codes.filter(F.col("tab") == tab).select(F.col("code").alias("c")).distinct()
        ex = {r["yr"]: r["n"] for r in dx.join(listed, "c", "left_semi").groupBy("yr")
              .agg(F.count_distinct("pers_id").alias("n")).collect()}
        for yr in exact:
            n = ex.get(yr, 0)
            assert abs(approx[yr][col] - n) <= 0.05 * n


def test_stage_counts_never_rise_and_stage_zero_equals_person_year_counts(spark, folder):
    stages = jobs.newborn_stages(spark, folder).collect()
    counts = {(r["year"], r["ins"]): r["n_newborns"] for r in jobs.newborn_person_year_counts(spark, folder).collect()}
    by_group = {}
    for r in stages:
        by_group.setdefault((r["year"], r["ins"]), []).append((r["stage_num"], r["n_newborns"], r["n_claims"]))
    for key, rows in by_group.items():
        rows.sort()
        assert [n for _, n, _ in rows] == sorted((n for _, n, _ in rows), reverse=True)
        if rows[0][0] == 0:
            assert rows[0][1] == counts[key]


def test_total_rows_sum_their_buckets(spark, folder):
    rep = jobs.delivery_report(spark, folder).collect()
    for year in {r["year"] for r in rep}:
        rows = [r for r in rep if r["year"] == year]
        total = next(r for r in rows if r["ins"] == "Total")
        assert total["n_babies"] == sum(r["n_babies"] for r in rows if r["ins"] != "Total")


def test_sweeps_are_monotone(spark, folder):
    sweep = jobs.claim_sweep(spark, folder).collect()
    cells = {(r["months"], r["claim_window"], r["birth_year"], r["ins"]): r for r in sweep}
    for (m, w, y, ins), r in cells.items():
        assert r["n_with_claim"] <= r["n_enrolled"]
        if m > 1:
            assert cells[(m - 1, w, y, ins)]["n_enrolled"] <= r["n_enrolled"]
    surv = jobs.time_to_first_claim(spark, folder).collect()
    for ins in {r["ins"] for r in surv}:
        s = [r["surv"] for r in sorted((r for r in surv if r["ins"] == ins), key=lambda r: r["t"])]
        assert all(b <= a + 1e-12 for a, b in zip(s, s[1:]))


def test_episode_segments_never_touch(spark, folder):
    segs = jobs.enrollment_segments_all(spark, folder)
    nxt = segs.alias("a").join(segs.alias("b"), (F.col("a.pers_id") == F.col("b.pers_id")) & (F.col("a.plan") == F.col("b.plan"))
                               & (F.col("b.seg_id") == F.col("a.seg_id") + 1))
    assert nxt.filter(F.datediff("b.seg_start", "a.seg_end") <= 1).count() == 0
