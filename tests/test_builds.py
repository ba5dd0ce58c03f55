"""Infant, delivery and person-year builds on small hand-made tables with known answers."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cohortlens.config import DEFAULT as CFG
from cohortlens.plans import deliveries as Dl
from cohortlens.plans import delivery_reports as DR
from cohortlens.plans import infant_reports as IR
from cohortlens.plans import infants as I
from cohortlens.plans import person_years as Y
from cohortlens.plans.codes import build_code_list
from helpers import D, table

# made-up code sheets: two lists plus an exclusion list that must not matter
SHEETS = [
    ("Newborn", "newborn", "ICD-10-CM", "NB1 ", "well baby", None),
    ("Newborn", "newborn", "CPT", "99460", "newborn care", None),
    ("Delivery", "delivery ", "ICD-10-CM", "DX1", "single", " 1 "),
    ("Delivery", "delivery", "ICD-10-CM", "DX2", "twins", "2.0"),
    ("Delivery", "delivery", "CPT", "59400", "vaginal", None),
    ("Delivery", "delivery", "ICD–10‐PCS", "10E0XZZ", "procedure", None),
    ("Fetal Loss Excl", "fetal_loss_excl", "ICD-10-CM", "DX1", "excluded", None),
]


@pytest.fixture(scope="module")
def codes(spark):
    return build_code_list(table(spark, "code_sheets", SHEETS))


def test_code_list_cleans_and_types(codes):
    got = sorted((r["tab"], r["code_type"], r["code"], r["baby_count"]) for r in codes.collect())
    assert ("delivery", "ICD-10-CM", "DX2", 2) in got
    assert ("delivery", "ICD-10-PCS", "10E0XZZ", None) in got
    assert ("newborn", "ICD-10-CM", "NB1", None) in got
    assert ("delivery", "ICD-10-CM", "DX1", 1) in got


def test_spine_cut_after_minimum(spark):
    dob = table(spark, "dob", [(1, D("2018-12-31"), None, None), (2, D("2019-01-01"), None, None),
                               (3, D("2018-12-31"), None, None), (3, D("2019-01-01"), None, None),
                               (4, D("2020-05-05"), 1, None), (5, None, None, None), (2, D("2019-01-01"), None, [])])
    assert sorted(r["pers_id"] for r in I.infant_spine(dob, CFG).collect()) == [2]


def _spine(spark, rows):
    return spark.createDataFrame(rows, "pers_id long, dob date").withColumn("birth_year", F.year("dob"))


def test_segments_and_nearest_pick(spark):
    months = table(spark, "agg_yrmon_plan", [(1, m, "Medicaid", 0) for m in (201911, 201912, 202001, 202002, 202004)]
                   + [(1, 202001, "Medicaid", 0)])
    spine = _spine(spark, [(1, D("2020-03-10"))])
    segs = I.enrollment_segments(months, spine, CFG.earliest_month)
    got = sorted((r["seg_id"], r["seg_start"], r["seg_end"], r["n_months"]) for r in segs.collect())
    assert got == [(1, D("2019-11-01"), D("2020-02-29"), 5), (2, D("2020-04-01"), D("2020-04-30"), 1)]
    pick = I.pick_segment(I.segment_distances(spine, segs)).first()
    assert (pick["seg_start"], pick["days_to_enroll"], pick["n_segments"], pick["n_tied_at_min"]) == \
        (D("2019-11-01"), 10, 2, 1)


def test_pick_prefers_commercial_on_tie(spark):
    months = table(spark, "agg_yrmon_plan", [(1, 202003, "Medicaid", 0), (1, 202003, "Com-Ers", 0)])
    spine = _spine(spark, [(1, D("2020-03-10"))])
    pick = I.pick_segment(I.segment_distances(spine, I.enrollment_segments(months, spine))).first()
    assert (pick["plan"], pick["ins"], pick["n_tied_at_min"]) == ("Com-Ers", "Commercial", 2)


def test_newborn_and_any_claim_timing(spark, codes):
    spine = _spine(spark, [(1, D("2020-01-10")), (2, D("2025-06-20")), (3, D("2024-01-01"))])
    dx = table(spark, "med_dx", [(1, 10, 2020, D("2020-01-08"), "NB1", 1), (1, 11, 2020, D("2020-01-18"), " NB1", 1),
                                 (1, 11, 2020, D("2020-01-18"), "NB1", 1), (1, 12, 2020, D("2020-01-18"), "nb1", 1)])
    lines = table(spark, "medical_adj", [
        (1, 20, 2020, D("2020-01-09"), None, None, None, "P", "99999", 1),
        (1, 20, 2020, D("2020-02-10"), None, None, None, "P", "99999", 1),
        (1, 21, 2021, D("2021-02-13"), None, None, None, "P", "99999", 1),
        (1, 22, 2021, D("2021-02-14"), None, None, None, "P", "99999", 1),
        (1, None, 2020, D("2020-01-12"), None, None, None, "P", "99460", 1),
        (1, None, 2020, D("2020-01-13"), None, None, None, "P", "99999", 1),
        (2, 30, 2025, D("2025-07-05"), None, None, None, "P", "99999", 1),
    ])
    nb = I.newborn_timing(I.newborn_hits(dx, lines, codes, spine)).collect()
    assert len(nb) == 1
    r = nb[0]
    assert (r["days_to_first_nb_claim"], r["days_to_first_nb_dx"], r["days_to_first_nb_cpt"], r["n_nb_claims"]) == (2, 8, 2, 1)
    anyc = {r["pers_id"]: r for r in I.any_claim_timing(lines, spine, CFG).collect()}
    assert anyc[1]["days_to_first_any_claim"] == 2 and anyc[1]["n_any_claims_400d"] == 3
    assert anyc[1]["n_any_claims_30d"] == 1 and anyc[1]["first_any_claim_dt"] == D("2020-01-12")
    pick = spark.createDataFrame([], "pers_id long, plan string, ins string, seg_start date, seg_end date, "
                                     "days_to_enroll int, n_segments long, n_tied_at_min long")
    recs = {r["pers_id"]: r for r in I.infant_records(
        spine, pick, I.newborn_timing(I.newborn_hits(dx, lines, codes, spine)),
        I.any_claim_timing(lines, spine, CFG), CFG).collect()}
    two = recs[2]
    assert (two["followup_days"], two["any_claim_event"], two["any_claim_time"], two["any_claim_30d"]) == (10, 0, 10, 1)
    three = recs[3]
    assert (three["ins"], three["nb_claim_7d"], three["any_claim_90d"], three["n_nb_claims"], three["any_claim_time"]) == \
        ("Not Enrolled", 0, 0, None, 400)


def test_any_claim_lines_before_birth_ignored(spark):
    spine = _spine(spark, [(1, D("2020-01-01"))])
    lines = table(spark, "medical_adj", [
        (1, 5, 2020, D("2019-12-31"), None, None, None, "P", "X", 1),
        (1, 5, 2020, D("2020-02-01"), None, None, None, "P", "X", 1),
        (1, 6, 2021, D("2021-02-04"), None, None, None, "P", "X", 1),
        (1, 7, 2021, D("2021-02-05"), None, None, None, "P", "X", 1)])
    r = I.any_claim_timing(lines, spine, CFG).first()
    assert (r["days_to_first_any_claim"], r["n_any_claims_400d"]) == (31, 2)


def _delivery_inputs(spark):
    dob = table(spark, "dob", [(1, D("2008-02-29"), None, None), (2, D("2009-01-01"), None, None),
                               (3, D("1990-01-01"), None, None), (3, D("1990-01-01"), 1, None)])
    dx = table(spark, "med_dx", [(1, 100, 2020, D("2020-02-28"), "DX1", 1), (1, 101, 2021, D("2021-02-28"), "DX2 ", 1),
                                 (2, 200, 2020, D("2020-01-01"), "DX1", 1), (4, 400, 2019, D("2019-12-30"), "DX1", 1),
                                 (5, 500, 2020, D("2020-01-01"), "DX1", 1)])
    lines = table(spark, "medical_adj", [
        (1, 100, 2020, D("2020-02-28"), D("2020-03-01"), D("2020-02-28"), D("2020-03-01"), "I ", "X", 1),
        (1, 101, 2021, D("2021-02-28"), D("2021-02-28"), None, None, "P", "X", 1),
        (2, 200, 2020, D("2020-01-01"), D("2020-01-01"), None, None, "P", "X", 1),
        (4, 400, 2019, D("2019-12-30"), D("2020-01-02"), None, None, "I", "X", 1),
        (4, 400, 2020, D("2020-01-01"), D("2020-01-01"), None, None, "P", "59400", 1),
    ])
    yearly = table(spark, "agg_yr_plan", [(4, 2020, "Medicaid", 30), (4, 2019, "Commercial", 29)])
    return dob, dx, lines, yearly


def test_delivery_build_ages_qualification_and_dating(spark, codes):
    dob, dx, lines, yearly = _delivery_inputs(spark)
    hits = Dl.delivery_hits(dx, lines, codes)
    assert 5 in {r["pers_id"] for r in hits.collect()}
    staged = Dl.stage_claims(hits, Dl.claim_spans(lines, hits), I.collapse_dob(dob))
    assert 5 not in {r["pers_id"] for r in staged.collect()}
    ages = {r["clm_id"]: r["age_at_dos"] for r in staged.collect()}
    assert ages[100] == 11 and ages[101] == 12
    qual = Dl.qualify_mothers(staged, Dl.mothers(staged, CFG))
    kept = {r["pers_id"]: r["age_status"] for r in qual.collect()}
    assert kept == {1: "in range", 4: "unknown"}
    eps = Dl.episode_payer(Dl.summarise_episodes(Dl.assign_episodes(qual, CFG)), yearly, CFG)
    four = [r for r in eps.collect() if r["pers_id"] == 4]
    assert len(four) == 1
    assert (four[0]["delivery_dt"], four[0]["delivery_dt_src"], four[0]["delivery_year"], four[0]["ins"]) == \
        (D("2020-01-01"), "cpt", 2020, "Medicaid")
    assert four[0]["episode_len_days"] == 3 and four[0]["n_cpt_rows"] == 1 and four[0]["n_dx_rows"] == 1


def test_delivery_counts_collapse_person_years(spark):
    eps = spark.createDataFrame([(1, 1, 2020, "Medicaid", 1), (1, 2, 2020, "Medicaid", 2)],
                                "pers_id long, episode_id long, delivery_year int, ins string, baby_count int")
    r = Dl.delivery_counts(eps).first()
    assert (r["n_mothers"], r["n_babies"], r["n_episodes"]) == (1, 2, 2)
    eps2 = eps.withColumn("delivery_dt_src", F.lit("cpt"))
    ec = DR.episode_counts(eps2, CFG)
    assert {(r["ins"], r["n_babies_ep"]) for r in ec.collect()} == {("Medicaid", 3), ("Total", 3)}


def test_birth_window_flags(spark, codes):
    dob = table(spark, "dob", [(1, D("2020-01-10"), None, None)])
    dx = table(spark, "med_dx", [(1, i, 2020, D("2020-01-10") + dt.timedelta(days=o), "NB1", 1)
                                 for i, o in enumerate([-8, -7, 7, 8])])
    lines = table(spark, "medical_adj", [])
    flagged = Y.flag_newborn_claims(Y.newborn_code_hits(dx, lines, codes), Y.dob_flags(dob), CFG)
    got = sorted((r["days_from_dob"], r["in_dob_window"]) for r in flagged.collect())
    assert got == [(-8, False), (-7, True), (7, True), (8, False)]


def test_untrimmed_person_year_hits_differ_from_trimmed(spark, codes):
    dob, dx, lines, yearly = _delivery_inputs(spark)
    hits = Y.delivery_code_hits_untrimmed(dx, lines, codes)
    assert 101 not in {r["clm_id"] for r in hits.collect()}


def test_enrollment_window_threshold_reports(spark):
    rec = spark.createDataFrame([(1, 2020, "Medicaid", 362, 1), (2, 2020, "Medicaid", 10, 0)],
                                "pers_id long, birth_year int, ins string, days_to_enroll int, nb_claim_7d int") \
        .withColumn("nb_claim_30d", F.col("nb_claim_7d")).withColumn("nb_claim_60d", F.col("nb_claim_7d")) \
        .withColumn("nb_claim_90d", F.col("nb_claim_7d"))
    cs = {r["birth_year"]: r for r in IR.cohort_summary(rec, CFG).collect()}
    assert cs["2020"]["n_enrolled_in_window"] == 1 and cs["2020"]["pct_enrolled"] == 0.5
    wc = IR.newborn_window_counts(rec, CFG).first()
    assert wc["n_infants"] == 2 and wc["n_nb_7d"] == 1


def test_duration_histogram_shares_before_dropping_negatives(spark):
    eps = spark.createDataFrame(
        [(D("2020-01-02"), D("2020-01-01")), (D("2020-01-01"), D("2020-01-01")), (D("2020-01-05"), D("2020-01-05")),
         (D("2020-01-01"), D("2020-01-31"))], "admit_dt date, discharge_dt date") \
        .withColumn("cpt_dos_min", F.lit(None).cast("date")).withColumn("cpt_dos_max", F.lit(None).cast("date")) \
        .withColumn("episode_len_days", F.lit(0))
    h = DR.duration_histogram(eps, CFG)
    los = {r["days"]: r["pct"] for r in h.collect() if r["measure"].startswith("LOS")}
    assert los == {0: 0.5, 21: 0.25}
    s = {r["measure"]: r for r in DR.duration_summary(h).collect()}
    assert s["LOS (discharge - admit)"]["pct_0_days"] == pytest.approx(2 / 3)
