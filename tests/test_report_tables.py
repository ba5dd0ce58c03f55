"""Person-year builds, comparisons and profiles on made-up rows, with the expected rows worked out by hand."""

from __future__ import annotations

import pytest

from cohortlens.config import DEFAULT as CFG
from cohortlens.plans import benchmark_reports as B
from cohortlens.plans import delivery_reports as DR
from cohortlens.plans import infant_reports as IR
from cohortlens.plans import person_years as Y
from helpers import D, rows_of, table

BENCH = "year int, ins string, vital_n long"


@pytest.fixture(scope="module")
def births(spark):
    """Person 1 has one birth date, 2 has none, 3 has several."""
    return Y.dob_flags(table(spark, "dob", [(1, D("2020-01-10"), None, None), (3, D("2020-02-01"), 1, None), (9, D("1990-01-01"), None, None)]))


@pytest.fixture(scope="module")
def yearly(spark):
    return table(spark, "agg_yr_plan", [(1, 2020, "Medicaid", 0), (2, 2020, "Com-Ers", 0), (9, 2020, "Medicaid", 30)])


@pytest.fixture(scope="module")
def newborn_hits(spark):
    return spark.createDataFrame(
        [(1, 2020, D("2020-01-10"), 10, "A", 1), (1, 2020, D("2020-01-10"), 10, "B", 1), (1, 2020, D("2020-03-10"), 11, "A", 1),
         (2, 2020, D("2020-05-01"), 20, "A", 2), (3, 2020, D("2020-02-03"), 30, "A", 3)],
        "pers_id long, year int, dos date, clm_id long, code string, payor_code long")


@pytest.fixture(scope="module")
def newborns(newborn_hits, births, yearly):
    return Y.person_year_payer(Y.newborn_person_years(Y.flag_newborn_claims(newborn_hits, births, CFG)), yearly, CFG).cache()


@pytest.fixture(scope="module")
def delivery_hits(spark):
    """Person 9 is a mother of 30 with twins, 2 has no birth date, 3 is a child with several birth dates."""
    return spark.createDataFrame(
        [(9, 2020, D("2020-05-01"), 10, 2), (9, 2020, D("2020-05-01"), 10, None), (9, 2020, D("2020-06-01"), 11, None),
         (2, 2020, D("2020-05-01"), 20, 1), (3, 2020, D("2020-05-01"), 30, 3)],
        "pers_id long, year int, dos date, clm_id long, baby_count int")


@pytest.fixture(scope="module")
def deliveries(delivery_hits, births, yearly):
    return Y.person_year_payer(Y.delivery_person_years(Y.flag_delivery_claims(delivery_hits, births, CFG)), yearly, CFG).cache()


def test_newborn_person_years(newborns):
    got = rows_of(newborns, "pers_id", "ins", "n_claims", "n_claims_in_window", "n_code_hits", "n_code_hits_in_window",
                  "min_days_from_dob", "max_days_from_dob")
    assert got == [(1, "Medicaid", 2, 1, 3, 2, 0, 60), (2, "Commercial", 1, 0, 1, 0, None, None), (3, "Not Enrolled", 1, 1, 1, 1, 2, 2)]


def test_delivery_person_years(deliveries):
    got = rows_of(deliveries, "pers_id", "ins", "baby_count", "baby_count_age_ok", "n_claims", "n_claims_age_ok", "n_code_hits_age_ok", "max_age_at_dos")
    assert got == [(2, "Commercial", 1, None, 1, 0, 0, None), (3, "Not Enrolled", 3, None, 1, 0, 0, 0), (9, "Medicaid", 2, 2, 2, 2, 3, 30)]


def test_newborn_stages_and_their_reports(newborns, spark):
    stages = Y.newborn_stages(newborns)
    got = {(r.stage_num, r.ins): (r.n_newborns, r.n_claims, r.n_code_hits) for r in stages.collect() if r.n_newborns}
    assert got == {(0, "Medicaid"): (1, 2, 3), (0, "Commercial"): (1, 1, 1), (0, "Not Enrolled"): (1, 1, 1),
                   (1, "Medicaid"): (1, 2, 3), (1, "Not Enrolled"): (1, 1, 1),
                   (2, "Medicaid"): (1, 1, 2), (2, "Not Enrolled"): (1, 1, 1), (3, "Medicaid"): (1, 1, 2)}
    folded = B.stage_table(stages, ["n_newborns", "n_claims", "n_code_hits"], CFG, check=True)
    totals = {r.stage_num: (r.n_newborns, r.n_claims) for r in folded.where("ins = 'Total'").collect()}
    assert totals == {0: (3, 4), 1: (2, 3), 2: (2, 2), 3: (1, 1)}
    effect = B.stage_effect(folded, ["n_newborns", "n_claims"], ["n_newborns", "n_claims", "n_code_hits"])
    assert rows_of(effect.where("ins = 'Total' AND stage_num < 2"), "stage_num", "n_newborns_drop", "n_newborns_pct_of_base", "n_claims_drop") == [
        (0, None, 1.0, None), (1, -1, 2 / 3, -1)]
    with pytest.raises(B.HeadlineStageError):
        B.check_headline(folded.where("stage_num < 3"), 3)
    bench = spark.createDataFrame([(2020, "Total", 4)], BENCH)
    assert rows_of(B.newborn_headline_comparison(folded, bench, CFG).where("ins = 'Total'")) == [(2020, "Total", 1, 4, -3, -0.75)]


def test_delivery_stages(deliveries):
    got = {(r.stage_num, r.ins): (r.n_mothers, r.n_babies, r.n_babies_asis, r.n_claims, r.n_code_hits)
           for r in Y.delivery_stages(deliveries).collect() if r.n_mothers}
    assert got == {(0, "Medicaid"): (1, 2, 2, 2, 3), (0, "Commercial"): (1, 1, 1, 1, 1), (0, "Not Enrolled"): (1, 3, 3, 1, 1),
                   (1, "Medicaid"): (1, 2, 2, 2, 3), (1, "Not Enrolled"): (1, 3, 3, 1, 1),
                   (2, "Medicaid"): (1, 2, 2, 2, 3), (3, "Medicaid"): (1, 2, 2, 2, 3)}


def test_birth_date_status_and_its_shares(newborns, deliveries):
    n, d = Y.newborn_dob_status(newborns), Y.delivery_dob_status(deliveries)
    assert rows_of(n) == [(2020, "Commercial", "No DOB", 1, 0, 1, 0), (2020, "Medicaid", "Single DOB", 1, 1, 2, 1),
                          (2020, "Not Enrolled", "Multiple DOB", 1, 1, 1, 1)]
    assert rows_of(d) == [(2020, "Commercial", "No DOB", 1, 0, 1, 1, 0), (2020, "Medicaid", "Single DOB", 1, 1, 2, 2, 2),
                          (2020, "Not Enrolled", "Multiple DOB", 1, 0, 3, 1, 0)]
    qc = B.dob_qc(d, n)
    assert ("Newborns", 2020, "Other", "Multiple DOB", 1, 1, 1, 1, 1 / 3) in rows_of(qc)
    assert ("Deliveries", 2020, "No DOB", 1, 0, 1, 0, 1 / 3) in rows_of(B.dob_qc_overall(qc))


def test_counts_by_enrollment_age_and_submitter(spark, newborn_hits, delivery_hits, yearly, newborns, deliveries):
    n, d = Y.newborns_by_enrollment_age(newborn_hits, yearly, CFG), Y.deliveries_by_enrollment_age(delivery_hits, yearly, CFG)
    assert rows_of(n) == [(2020, "Commercial", 1), (2020, "Medicaid", 1)]
    assert rows_of(d) == [(2020, "Medicaid", 1, 2)]
    submitters = table(spark, "submitters", [("1", None, "C"), ("2", "MD", "C"), ("3", "MD", None)])
    assert rows_of(Y.newborns_by_submitter(newborn_hits, submitters, yearly, CFG)) == [(2020, "Commercial", 1), (2020, "Medicaid", 1)]
    assert (2020, "Not Enrolled", 1) in rows_of(Y.newborn_person_year_counts(newborns))
    assert (2020, "Not Enrolled", 1, 3) in rows_of(Y.delivery_person_year_counts(deliveries))
    both = B.enrollment_age_comparison(d, n, spark.createDataFrame([(2020, "Total", 4)], BENCH))
    assert rows_of(both.where("ins = 'Total'")) == [("Deliveries", 2020, "Total", 1, 2, 4, -3, -0.75, -2, -0.5),
                                                   ("Newborns", 2020, "Total", 2, None, 4, -2, -0.5, None, None)]


def test_persons_without_a_plan(newborns, deliveries):
    got = {(r.pipeline, r.stage_num): tuple(r)[4:] for r in B.enrollment_qc(Y.delivery_stages(deliveries), Y.newborn_stages(newborns)).collect()}
    assert got["Deliveries", 0] == (1, 1, 3, 4, 1 / 3)
    assert got["Newborns", 2] == (1, 1, 2, 2, 0.5)
    assert got["Newborns", 3] == (0, 0, 1, 1, 0.0)


def test_headline_and_overall_comparison(spark):
    stages = spark.createDataFrame([(3, 2020, "Total", 10, 12), (2, 2020, "Total", 99, 99)], "stage_num int, year int, ins string, n_mothers long, n_babies long")
    d = B.delivery_headline_comparison(stages, spark.createDataFrame([(2020, "Total", 16)], BENCH), CFG)
    assert rows_of(d) == [(2020, "Total", 10, 12, 16, -6, -0.375, -4, -0.25)]
    n = spark.createDataFrame([(2020, "Total", 20, 4, 0.25), (2021, "Total", 1, 1, 1.0)],
                              "year int, ins string, n_newborns long, diff_newborns long, pct_diff_newborns double")
    assert rows_of(B.overall_comparison(d, n)) == [(2020, 16, 10, -6, -0.375, 12, -4, -0.25, 20, 4, 0.25)]


def test_comparisons_with_official_births(spark):
    bench = spark.createDataFrame([(2020, "Medicaid", 8)], BENCH)
    babies = spark.createDataFrame([(2020, "Medicaid", 10)], "year int, ins string, n_babies long")
    infants = spark.createDataFrame([(2020, "Medicaid", 6), (2020, "Other", 1)], "year int, ins string, n_nb_claim long")
    both = B.benchmark_comparison(babies, infants, bench)
    assert rows_of(both) == [("Deliveries (babies)", 2020, "Medicaid", 10, 8, 2, 0.25), ("Infants (30-day claim)", 2020, "Medicaid", 6, 8, -2, -0.25),
                             ("Infants (30-day claim)", 2020, "Other", 1, None, None, None)]
    series = {(r.pipeline, r.ins, r.measure): r.value for r in B.measure_series(both).collect()}
    assert len(series) == 12 and series["Infants (30-day claim)", "Medicaid", "Difference"] == -2.0
    assert series["Infants (30-day claim)", "Other", "Official births"] is None


def test_claims_per_person_and_every_stage(spark):
    common = "year int, ins string, stage_num int, stage string, n_claims long, n_claims_drop long, n_claims_pct_of_base double, n_code_hits long"
    row = (2020, "Total", 1, "s", 6, -2, 0.75, 9)
    d = spark.createDataFrame([(*row, 3, 4)], common + ", n_mothers long, n_babies long")
    n = spark.createDataFrame([(*row, 0)], common + ", n_newborns long")
    assert rows_of(B.claim_counts(d, n), "pipeline", "n_persons", "claims_per_person") == [("Deliveries", 3, 2.0), ("Newborns", 0, None)]
    assert rows_of(B.stages_vs_benchmark(d, n, spark.createDataFrame([(2020, "Total", 8)], BENCH)), "measure", "n", "vital_n", "diff", "pct_diff") == [
        ("babies", 4, 8, -4, -0.5), ("newborns", 0, 8, -8, -1.0)]


def test_attrition_and_date_sources(spark):
    steps = [spark.range(n).withColumnRenamed("id", "pers_id") for n in (4, 3, 3, 2, 1)]
    assert rows_of(DR.delivery_attrition(steps), "step_num", "n_persons", "dropped", "pct_kept") == [
        (1, 4, None, 1.0), (2, 3, 1, 0.75), (3, 3, 0, 0.75), (4, 2, 1, 0.5), (5, 1, 1, 0.25)]
    dated = spark.createDataFrame([(2020, "cpt"), (2020, "diagnosis"), (2020, "cpt"), (2020, "cpt"), (2021, "diagnosis")], "delivery_year int, delivery_dt_src string")
    assert rows_of(DR.date_source_mix(dated)) == [(2020, 3, 1, 0.75), (2021, 0, 1, 0.0)]


def test_procedure_position(spark):
    stay = (D("2020-01-05"), D("2020-01-08"))
    eps = spark.createDataFrame([(*stay, D(f"2020-01-0{d}")) for d in (4, 5, 8, 9)] + [(None, stay[1], stay[0])],
                                "admit_dt date, discharge_dt date, cpt_dos_min date")
    assert rows_of(DR.cpt_position(eps)) == [("CPT after discharge", 1, 0.25), ("CPT before admission", 1, 0.25), ("CPT within the stay", 2, 0.5)]


def test_episodes_per_person(spark):
    eps = spark.createDataFrame([(1, 2019 + i // 4) for i in range(7)] + [(2, 2020)], "pers_id long, delivery_year int")
    assert rows_of(DR.episodes_per_person(eps)) == [("banded", "1", 1, 0.5), ("banded", "6+", 1, 0.5), ("exact", "1", 1, 0.5), ("exact", "7", 1, 0.5)]
    assert rows_of(DR.episodes_per_person_year(eps)) == [(1, 1, 1 / 3), (3, 1, 1 / 3), (4, 1, 1 / 3)]


def test_gap_bands_and_comparison(spark):
    gaps = spark.createDataFrame([(10, 1), (29, 1), (30, 2), (269, 1), (270, 3), (1825, 2)], "gap_days int, n long")
    assert rows_of(DR.gap_bands(gaps, CFG)) == [(1, "Under 30 days", 2, 0.2), (2, "30-89 days", 2, 0.2), (4, "180-269 days", 1, 0.1), (5, "270+ days", 5, 0.5)]
    got = {(r.series, r.bin): round(r.pct, 9) for r in DR.gap_comparison(gaps, spark.createDataFrame([(10, 1), (400, 1)], gaps.schema), CFG).collect()}
    assert got == {("All episodes", 7): 0.1, ("All episodes", 28): 0.3, ("All episodes", 266): 0.4, ("CPT-dated only", 7): 0.5}


@pytest.fixture(scope="module")
def infants(spark):
    """Four infants enrolled within twelve months (one of the incomplete year 2025), one enrolled late, one never."""
    rows = [(1, 2019, "Medicaid", 0, 5, 1, 1), (2, 2019, "Commercial", 360, 45, 0, 1), (3, 2020, "Medicaid", 30, None, 0, 0),
            (4, 2025, "Medicaid", 0, 1, 1, 1), (5, 2019, "Medicaid", 361, 1, 1, 1), (6, 2019, "Not Enrolled", None, 2, 1, 1)]
    return spark.createDataFrame([(*r, r[-1], r[-1]) for r in rows],
                                 "pers_id long, birth_year int, ins string, days_to_enroll int, days_to_first_nb_claim int, "
                                 "nb_claim_30d int, any_claim_30d int, any_claim_60d int, any_claim_90d int")


def test_claim_summary_and_counts(infants):
    assert rows_of(IR.claim_summary(infants, CFG)) == [
        ("2019", 2, 1, 0.5, 2, 1.0), ("2019-2024", 3, 1, 1 / 3, 2, 2 / 3), ("2020", 1, 0, 0.0, 0, 0.0), ("2025", 1, 1, 1.0, 1, 1.0)]
    counts = rows_of(IR.infant_counts(infants, CFG))
    assert (2019, "Total", 2, 1, 0.5) in counts and (2019, "Commercial", 1, 0, 0.0) in counts
    windows = IR.infant_windows(infants, CFG)
    assert (2019, "Total", 2, 2, 2, 2, 1.0, 1.0, 1.0, 1) in rows_of(windows)
    assert ("Medicaid", 60, 1, 2, 0.5) in rows_of(IR.any_claim_curve(windows, CFG))


def test_waterfall_and_running_share(infants):
    assert rows_of(IR.infant_waterfall(infants, CFG).where("birth_year = 2019")) == [(2019, 4, 3, 2, 1, 0.5, 0.5)]
    assert rows_of(IR.claim_cdf(infants, CFG)) == [("Commercial", 45, 1, 1.0), ("Medicaid", 5, 1, 0.5), ("Total", 45, 1, 2 / 3), ("Total", 5, 1, 1 / 3)]


def test_survival_series(spark):
    curve = spark.createDataFrame([("Medicaid", 3, 0.8, 0.2), ("Medicaid", 366, 0.5, 0.5), ("Other", 3, 0.9, 0.1)], "ins string, t int, surv double, cuminc double")
    assert rows_of(IR.survival_series(curve, CFG)) == [("Medicaid", -1, 1.0, 0.0, 0.0), ("Medicaid", 3, 0.8, 0.2, 0.2)]
