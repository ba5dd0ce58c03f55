"""Postpartum records, payer transitions, episode checks and claim checks: hand-made rows, plain loops and laws."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from cohortlens import jobs
from cohortlens.config import StudyConfig
from cohortlens.operators.windows import next_event
from cohortlens.plans import claim_checks as K
from cohortlens.plans import deliveries as Dl
from cohortlens.plans import episode_checks as EC
from cohortlens.plans import postpartum as P
from cohortlens.plans import transitions
from helpers import D, rows_of, table

CFG = StudyConfig()
EPISODE = "pers_id long, episode_id long, delivery_dt date, delivery_year int, baby_count int, episode_end date, ins string"


def months(spark, *rows):
    """Enrollment rows (person, month, plan), each twice."""
    return table(spark, "agg_yrmon_plan", [(p, m, plan, 30) for p, m, plan in rows] * 2)


def line(spark, *rows):
    """Claim lines (person, claim, year, date, submitter)."""
    df = spark.createDataFrame([(p, c, y, D(d) if d else None, s) for p, c, y, d, s in rows], "pers_id long, clm_id long, yr int, dos_from date, payor_code int")
    return table(spark, "medical_adj", []).unionByName(df, allowMissingColumns=True)


def test_postpartum_records(spark):
    episodes = spark.createDataFrame([
        (1, 1, D("2020-03-10"), 2020, 1, D("2020-03-12"), "Commercial"), (1, 1, D("2020-03-10"), 2020, 1, D("2020-03-12"), "Medicaid"),
        (1, 2, D("2021-12-30"), 2021, 2, D("2021-12-29"), "Other"), (2, 1, D("2025-07-05"), 2025, 1, None, "Not Enrolled")], EPISODE)
    cover = months(spark, (1, 202003, "Medicaid"), (1, 202004, "Other"), (1, 202006, "Medicaid"), (1, 202112, "Medicaid"), (1, 202201, "Medicaid"),
                   (1, 202202, None), (2, 202508, "Medicaid"))
    claims = line(spark, (1, 5, 2020, "2020-03-12", 1), (1, 6, 2020, "2020-04-01", 1), (1, 6, 2020, "2020-04-01", 1), (1, 7, 2023, "2023-02-04", 1),
                  (2, 8, 2025, "2025-07-06", 1), (3, 9, 2020, "2020-03-13", 1), (1, 10, 2020, None, 1))
    assert rows_of(P.postpartum_records(episodes, claims, cover, CFG)) == [
        (1, 1, D("2020-03-10"), 2020, 1, "Medicaid", D("2020-03-12"), 2, D("2020-04-01"), 20, 400, 1, 20),
        (1, 2, D("2021-12-30"), 2021, 2, "Other", D("2021-12-30"), 2, None, None, 400, 0, 400),
        (2, 1, D("2025-07-05"), 2025, 1, "Not Enrolled", D("2025-07-05"), 0, D("2025-07-06"), 1, -5, 0, -5)]


def test_next_event_looks_ahead_within_its_limit(spark):
    df = spark.createDataFrame([(1, D("2020-01-01")), (1, D("2020-01-05")), (2, None), (3, D("2020-01-01"))], "k long, d date")
    events = spark.createDataFrame([(1, D("2020-01-01")), (1, D("2020-01-05")), (1, D("2020-01-16")), (3, D("2020-01-12")), (2, D("2020-01-01"))], "k long, e date")
    assert rows_of(next_event(df, events, "k", "d", "e", 10)) == [
        (1, D("2020-01-01"), D("2020-01-05")), (1, D("2020-01-05"), None), (2, None, None), (3, D("2020-01-01"), None)]


def test_next_event_does_not_repeat_joins_that_only_add_columns(spark):
    df = spark.createDataFrame([(1, D("2020-01-01")), (1, D("2020-01-01"))], "k long, d date")
    more = df.join(spark.range(4321).select(F.col("id").alias("k"), (F.col("id") * 2).alias("more")), "k", "left")
    got = next_event(more, spark.createDataFrame([(1, D("2020-01-03"))], "k long, e date"), "k", "d", "e", 10)
    assert rows_of(got) == [(1, D("2020-01-01"), 2, D("2020-01-03"))] * 2
    assert got._jdf.queryExecution().optimizedPlan().toString().count("Range (0, 4321") == 1


def test_months_of_coverage_are_matched_once_and_apart_from_picking_them(spark):
    episodes = spark.createDataFrame([(1, 1, D("2020-11-10"), 2020, 1, D("2020-11-12"), "Medicaid")], EPISODE)
    cover = months(spark, *[(1, m, "Medicaid") for m in (202001, 202010, 202011, 202012, 202101, 202102, 202104)], (2, 202011, "Medicaid"))
    got = P.postpartum_records(episodes, line(spark, (1, 5, 2020, "2020-11-12", 1)), cover, CFG)
    assert [r.months_covered for r in got.collect()] == [4]
    assert got._jdf.queryExecution().optimizedPlan().toString().count("RebalancePartitions") == 1


def test_postpartum_coverage_never_rises(spark, data_root):
    got = {(r.delivery_year, r.ins, r.month): r for r in jobs.postpartum_coverage(spark, f"{data_root}/sf0.001").collect()}
    assert got and all(got[y, i, 0].pct_covered == 1 for y, i, _ in got)
    for (year, ins, month), r in got.items():
        assert month == 0 or r.n_covered <= got[year, ins, month - 1].n_covered
        parts = [x.n_covered for (y, i, m), x in got.items() if (y, m) == (year, month) and i != "Total"]
        assert ins != "Total" or r.n_covered == sum(parts)


def test_payer_transitions_keep_every_infant(spark):
    spine = spark.createDataFrame([(1, D("2019-12-31"), 2019), (2, D("2019-12-01"), 2019), (3, D("2025-01-01"), 2025)], "pers_id long, dob date, birth_year int")
    cover = months(spark, (1, 201912, "Medicaid"), (1, 202001, "Medicaid"), (1, 202001, "Com-Ers"), (1, 202002, "Medicare FFS"), (1, 202002, "Medicaid"),
                   (1, 202012, "Other plan"), (1, 202101, "Medicaid"), (2, 201911, "Medicaid"), (2, 202003, None))
    got = transitions.payer_transitions(spine, cover, CFG).collect()
    moves = defaultdict(int, {(r.age_month, r.from_ins, r.to_ins): r.n_infants for r in got})
    assert moves[0, "Medicaid", "Commercial"] == moves[1, "Commercial", "Medicaid"] == moves[2, "Medicaid", "Not Enrolled"] == 1
    assert moves[11, "Not Enrolled", "Other"] == 1 and moves[3, "Not Enrolled", "Not Enrolled"] == 2
    ends, starts, every = defaultdict(int), defaultdict(int), defaultdict(int)
    for (age, a, b), n in moves.items():
        ends[age + 1, b] += n
        starts[age, a] += n
        every[age] += n
    assert every == {age: 2 for age in range(12)}
    assert all(starts[age, ins] == n for (age, ins), n in ends.items() if age < 12)


def plain_episodes(rows, gap):
    """Delivery dates and babies per person, one row after another."""
    out = []
    for person in {r[0] for r in rows}:
        latest, found = None, []
        for _, start, end, line_date, babies in sorted((r for r in rows if r[0] == person), key=lambda r: (r[1], r[2])):
            if latest is None or start > latest + dt.timedelta(days=gap):
                found.append(([], [], []))
            latest = max(filter(None, (latest, end)))
            for held, x in zip(found[-1], (start, line_date, babies), strict=True):
                held.append(x)
        out += [(person, min(filter(None, lines), default=None) or min(starts), max(b or 1 for b in babies)) for starts, lines, babies in found]
    return out


def test_tolerance_sweep_equals_a_loop_per_tolerance(spark):
    rng, rows = random.Random(4), []
    for person in range(40):
        for _ in range(rng.randrange(1, 12)):
            start = D("2019-03-01") + dt.timedelta(days=rng.randrange(1500))
            cpt = start + dt.timedelta(days=1) if rng.random() < 0.5 else None
            rows.append((person, start, start + dt.timedelta(days=rng.choice([0, 2, 90])), cpt, None if cpt else rng.randrange(1, 4)))
    typed = [(p, i, s, e, c, None, None, None, "I", "x", "CPT" if c else "ICD-10-CM", b, None, 0, None, "unknown") for i, (p, s, e, c, b) in enumerate(rows)]
    df = spark.createDataFrame(typed, "pers_id long, clm_id long, dos_from date, dos_thru date, line_dos_from date, line_dos_thru date, admit_dt date, "
                               "discharge_dt date, claim_type string, code string, code_type string, baby_count int, dob date, mult_dob int, age_at_dos int, age_status string")
    want = []
    for gap in CFG.episode_tolerances:
        found = sorted(plain_episodes(rows, gap))
        apart = [(b[1] - a[1]).days for a, b in zip(found, found[1:], strict=False) if a[0] == b[0]]
        short = sum(x < 270 for x in apart)
        want.append((gap, len({p for p, *_ in found}), len(found), sum(b for *_, b in found), len(apart), short, short / len(apart) if apart else None))
    assert rows_of(EC.tolerance_sweep(Dl.assign_episodes(df, CFG), CFG)) == sorted(want, key=repr)


def test_exclusions_count_each_episode_once_per_list(spark):
    episodes = spark.createDataFrame([(1, 1, D("2020-01-01"), 2020, 1, None, "Medicaid"), (1, 2, D("2020-12-01"), 2020, 1, None, "Not Enrolled"),
                                      (2, 1, D("2020-05-01"), 2020, 1, None, "Other"), (2, 1, D("2020-05-01"), 2020, 1, None, "Medicaid")], EPISODE)
    claims = spark.createDataFrame([(1, 1, 10), (1, 1, 10), (1, 1, 11), (1, 2, 12), (2, 1, None), (2, 1, 20)], "pers_id long, episode_id long, clm_id long")
    codes = spark.createDataFrame([("delivery_multiples_excl", "ICD-10-CM", "O30"), ("delivery_multiples_excl", "ICD-10-CM", "O30"),
                                   ("fetal_loss_excl", "ICD-10-CM", "O30"), ("fetal_loss_excl", "ICD-10-CM", "Z37"), ("delivery", "ICD-10-CM", "O80")],
                                  "tab string, code_type string, code string")
    dx = table(spark, "med_dx", [(1, 10, 2020, None, " O30 ", 1), (1, 11, 2020, None, "O30", 1), (1, 12, 2020, None, "o30", 1), (2, None, 2020, None, "O30", 1),
                                 (2, 20, 2020, None, "Z37", 1), (2, 20, 2020, None, "Z37", 1), (1, 20, 2020, None, "Z37", 1)])
    assert rows_of(EC.delivery_exclusions(episodes, claims, dx, codes)) == [
        (2020, "Medicaid", 1, 1, 1, 0), (2020, "Other", 2, 0, 1, 1), (2020, "Total", 3, 1, 2, 1)]


def test_uncovered_lines_are_set_aside_and_counted(spark):
    lines = line(spark, (1, 1, 2020, "2020-01-31", 5), (1, 1, 2020, "2020-02-01", 5), (1, 1, 2020, "2020-02-01", 5), (2, 1, 2020, None, None), (2, 2, 2020, "2020-01-01", None))
    cover = months(spark, (1, 202001, "Medicaid"), (1, 202001, "Other"), (1, 202002, None))
    aside = K.uncovered_lines(lines, cover)
    assert aside.columns == lines.columns and aside.count() == 3
    assert rows_of(K.coverage_report(lines, aside)) == [(2020, 5, 3, 0, 2, 1, 2 / 3), (2020, None, 2, 1, 1, 1, 1.0)]


def test_completeness_compares_with_the_same_month(spark):
    lines = line(spark, (1, 1, 2020, "2020-01-31", 5), (1, 1, 2020, "2020-02-01", 5), (1, None, 2020, "2020-01-03", 5), (1, None, 2020, "2020-01-09", 5),
                 (2, 3, 2021, "2021-01-05", 5), (9, 4, 2021, "2021-01-05", 5), (2, 5, 2021, None, 5))
    cover = months(spark, (1, 202001, "Medicaid"), (2, 202001, "Medicaid"), (2, 202101, "Medicaid"), (2, 202102, "Other"), (2, 202507, "Other"))
    assert rows_of(K.claims_completeness(lines, cover, CFG)) == [
        (202001, 2, 2, 1000.0, None, True), (202101, 1, 1, 1000.0, 1.0, True), (202102, 1, 0, 0.0, None, True), (202507, 1, 0, 0.0, None, False)]


def test_spans_of_years_are_near_the_exact_counts(spark):
    codes = spark.createDataFrame([("delivery", "ICD-10-CM", "D"), ("newborn", "ICD-10-CM", "N"), ("newborn", "ICD-10-CM", "B"), ("delivery", "ICD-10-CM", "B")],
                                  "tab string, code_type string, code string")
    people = spark.range(300_000).selectExpr("id AS pers_id", "CAST(2018 + id % 3 AS INT) AS yr", "CASE WHEN id % 10 = 0 THEN 'B' WHEN id % 2 = 0 THEN 'D' ELSE 'N' END AS dx")
    dx = people.union(people.where("pers_id < 1000").selectExpr("pers_id", "2020", "'N'")).union(spark.sql("SELECT 1L, 2030, 'x'"))
    got = {(r.from_yr, r.to_yr): (r.n_delivery_persons, r.n_newborn_persons, r.n_both) for r in K.claimant_spans(K.claimant_sketches(dx, codes)).collect()}
    held = dx.where("dx != 'x'").collect()
    assert len(got) == 10 and got[2030, 2030] == (0, 0, 0)
    for (first, last), counts in got.items():
        by = [{r.pers_id for r in held if first <= r.yr <= last and r.dx in kinds} for kinds in ("DB", "NB")]
        assert counts == pytest.approx((len(by[0]), len(by[1]), len(by[0] & by[1])), rel=0.05)
