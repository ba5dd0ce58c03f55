"""Claim records, follow-up after the birth stay and checks of the study against itself: plain loops over whole tables."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import pytest

from cohortlens import jobs
from cohortlens.config import StudyConfig
from cohortlens.plans import cross_checks as X
from cohortlens.plans import followup as FU
from cohortlens.plans.study import Study
from helpers import D, rows_of, table

CFG = StudyConfig()
day = dt.timedelta(days=1)


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def study(spark, folder):
    return Study.open(spark, folder)


@pytest.fixture(scope="module")
def lines(study):
    return study.table("medical_adj").collect()


@pytest.fixture(scope="module")
def diagnoses(study):
    return study.table("med_dx").collect()


def least(values):
    return min((v for v in values if v is not None), default=None)


def greatest(values):
    return max((v for v in values if v is not None), default=None)


def trimmed(values):
    return sorted({v.strip(" ") for v in values if v is not None}, key=str.encode)


def payer(plan):
    return "Medicaid" if plan == "Medicaid" else "Commercial" if plan in ("Commercial", "Com-Ers", "Com-ErsTrs", "Com-Trs") else "Other"


def test_claim_records(spark, folder, study, lines, diagnoses):
    got = jobs.claim_records(spark, folder).collect()
    ours, theirs = defaultdict(list), defaultdict(list)
    for r in lines:
        ours[r.pers_id, r.clm_id].append(r)
    for r in diagnoses:
        theirs[r.pers_id, r.clm_id].append(r)
    want = {}
    for key in {*ours, *theirs}:
        rows, dx = ours[key], theirs[key]
        want[key] = (least(r.dos_from for r in rows), greatest(r.dos_thru for r in rows), least(r.admit_dt for r in rows),
                     greatest(r.discharge_dt for r in rows), (trimmed(r.claim_type for r in rows) or [None])[-1], len(rows),
                     trimmed(r.proc_cd for r in rows), least(r.dos for r in dx), trimmed(r.dx for r in dx))
    assert len(got) == len(want) and {(r.pers_id, r.clm_id): tuple(r)[2:] for r in got} == want


def test_followup_records(spark, folder, study, lines):
    got = {r.pers_id: tuple(r)[1:] for r in jobs.infant_followup_records(spark, folder).collect()}
    claims, picks, want = defaultdict(list), {r.pers_id: r for r in study.infant_pick.collect()}, {}
    for r in lines:
        claims[r.pers_id].append(r)
    for baby in study.infant_spine.collect():
        own, pick, last_day = claims[baby.pers_id], picks.get(baby.pers_id), baby.dob + 400 * day
        left = greatest(r.discharge_dt for r in own if r.admit_dt and abs((r.admit_dt - baby.dob).days) <= 7)
        home = left if left and left >= baby.dob else baby.dob
        after = least(r.dos_from for r in own if r.dos_from and home < r.dos_from <= last_day)
        watch = (None, None, None)
        if pick:
            start, end = max(home + day, pick.seg_start), min(pick.seg_end, last_day, D("2025-06-30"))
            if end >= start and not (after and after < start):
                event = after is not None and after <= end
                watch = ((start - home).days, ((after if event else end) - home).days, int(event))
        want[baby.pers_id] = (baby.dob, baby.birth_year, pick.ins if pick else "Not Enrolled", home, after, *watch)
    assert got == want and any(w[-1] == 1 for w in want.values())


def test_followup_curve_counts_infants_from_the_day_they_enter(spark):
    rows = [("Other", 1, 3, 1), ("Other", 1, 5, 0), ("Other", 4, 6, 1), ("Medicaid", 2, 3, 0), ("Medicaid", None, None, None)]
    got = rows_of(FU.followup_curve(spark.createDataFrame(rows, "ins string, entry_day int, last_day int, claim_event int")))
    assert [r for r in got if r[0] != "Total"] == [
        ("Medicaid", 3, 0, 1, 1, 1.0, 0.0), ("Other", 3, 1, 0, 2, 0.5, 0.5), ("Other", 5, 0, 1, 2, 0.5, 0.5), ("Other", 6, 1, 0, 1, 0.0, 1.0)]
    assert [r[1:5] for r in got if r[0] == "Total"] == [(3, 1, 1, 3), (5, 0, 1, 2), (6, 1, 0, 1)]


def test_followup_curve_counts_every_watched_infant(spark, folder):
    watched = [r for r in jobs.infant_followup_records(spark, folder).collect() if r.entry_day is not None]
    for r in jobs.infant_followup_curve(spark, folder).collect():
        group = [w for w in watched if r.ins in (w.ins, "Total")]
        assert r.n_at_risk == sum(w.entry_day <= r.t <= w.last_day for w in group)
        assert r.n_event == sum(w.last_day == r.t and w.claim_event == 1 for w in group)
        assert r.n_event + r.n_censor == sum(w.last_day == r.t for w in group)


def test_source_assumptions(spark, folder, study, lines, diagnoses):
    births, yearly, months = (study.table(t).collect() for t in ("dob", "agg_yr_plan", "agg_yrmon_plan"))
    per_person, per_year = Counter(r.pers_id for r in births), Counter((r.pers_id, r.yr) for r in yearly)
    claims = {(r.pers_id, r.clm_id) for r in lines if r.clm_id is not None}
    broken = {
        "one_birth_row": (births, [r for r in births if per_person[r.pers_id] > 1]),
        "birth_flag": (births, [r for r in births if (r.mult_dob == 1) != (len(r.dobs or []) > 1)]),
        "one_yearly_plan": (yearly, [r for r in yearly if per_year[r.pers_id, r.yr] > 1]),
        "valid_month": (months, [r for r in months if not 1 <= r.yrmon % 100 <= 12]),
        "dates_in_order": (lines, [r for r in lines if r.dos_thru and r.dos_from and r.dos_thru < r.dos_from]),
        "diagnosis_has_line": (diagnoses, [r for r in diagnoses if (r.pers_id, r.clm_id) not in claims]),
    }
    assert rows_of(jobs.source_assumptions(spark, folder)) == sorted(
        ((name, len(every), len(bad), len({r.pers_id for r in bad})) for name, (every, bad) in broken.items()), key=repr)


def test_rows_that_break_an_assumption_are_set_aside_unchanged(spark, tmp_path):
    from cohortlens.plans.assumptions import check_assumptions
    from cohortlens.schemas import INPUTS
    births = [(1, D("2020-01-01"), 0, [D("2020-01-01"), D("2020-01-02")]), (2, None, None, None), (3, None, 1, [])]
    held = {name: table(spark, name, births if name == "dob" else []) for name in INPUTS}
    got = {r.check_name: tuple(r)[1:] for r in check_assumptions(held.__getitem__, str(tmp_path)).collect()}
    assert len(got) == 6 and got["birth_flag"] == (3, 2, 2) and got["valid_month"] == (0, 0, 0)
    assert rows_of(spark.read.parquet(f"{tmp_path}/birth_flag")) == [(*births[0], "birth_flag"), (*births[2], "birth_flag")]


def test_payer_source_agreement(spark, folder, study, lines, diagnoses):
    codes = {(r.code_type, r.code) for r in study.code_list.collect() if r.tab == "newborn"}
    senders = defaultdict(set)
    for r in study.table("submitters").collect():
        senders[r.payor_code].add("Medicaid" if r.medicaid_plan == "MD" else "Commercial" if r.commercial_plan == "C" else "Other")
    plans, sent = defaultdict(set), defaultdict(set)
    for r in study.table("agg_yr_plan").collect():
        if r.prim_med_plan is not None:
            plans[r.pers_id, r.yr].add(payer(r.prim_med_plan))
    hits = [(r.pers_id, r.dos, r.payor_code) for r in diagnoses if ("ICD-10-CM", r.dx.strip(" ")) in codes]
    hits += [(r.pers_id, r.dos_from, r.payor_code) for r in lines if r.proc_cd and ("CPT", r.proc_cd.strip(" ")) in codes]
    births = {r.pers_id: r for r in study.infant_spine.collect()}
    for person, date, sender in hits:
        if person in births and date and date >= births[person].dob:
            sent[person] |= senders.get(str(sender), set())
    one = lambda found, none: none if not found else "Several" if len(found) > 1 else next(iter(found))
    want = Counter((r.birth_year, r.ins, one(plans[r.pers_id, r.birth_year], "Not Enrolled"), one(sent[r.pers_id], "Unknown")) for r in study.infant_records.collect())
    years = Counter(r.birth_year for r in births.values())
    got = jobs.payer_source_agreement(spark, folder).collect()
    assert {tuple(r)[:4]: r.n_infants for r in got} == want and len(got) == len(want)
    assert all(r.pct_of_year == pytest.approx(r.n_infants / years[r.birth_year]) for r in got)


def test_newborn_codes_on_mothers(spark, folder, study, lines, diagnoses):
    tabs = defaultdict(set)
    for r in study.code_list.collect():
        tabs[r.tab].add((r.code_type, r.code))
    only = tabs["newborn"] - tabs["delivery"]
    claims = defaultdict(set)
    for r in diagnoses:
        if r.clm_id is not None and r.dos and ("ICD-10-CM", r.dx.strip(" ")) in only:
            claims[r.pers_id].add((r.clm_id, r.dos))
    for r in lines:
        if r.clm_id is not None and r.dos_from and r.proc_cd and ("CPT", r.proc_cd.strip(" ")) in only:
            claims[r.pers_id].add((r.clm_id, r.dos_from))
    deliveries = {}
    for r in study.delivery_episodes.collect():
        key = r.pers_id, r.episode_id
        deliveries[key] = (r.delivery_year, r.delivery_dt, max(r.ins, deliveries.get(key, ("", "", ""))[2]))
    want = defaultdict(lambda: [0, 0, 0])
    for (person, _), (year, date, ins) in deliveries.items():
        n = len({claim for claim, dos in claims[person] if date <= dos <= date + 30 * day})
        for group in ("Total", "Other" if ins == "Not Enrolled" else ins):
            want[year, group] = [a + b for a, b in zip(want[year, group], (1, int(n > 0), n), strict=True)]
    got = jobs.newborn_codes_on_mothers(spark, folder).collect()
    assert {(r.delivery_year, r.ins): [r.n_deliveries, r.n_with_newborn_claim, r.n_newborn_claims] for r in got} == want
    assert all(r.pct_with_newborn_claim == pytest.approx(r.n_with_newborn_claim / r.n_deliveries) for r in got)


def test_newborn_claims_up_to_thirty_days_after_a_delivery_count_once(spark):
    episodes = spark.createDataFrame([(1, 1, D("2020-01-31"), 2020, 1, None, "Other"), (1, 2, D("2020-02-20"), 2020, 1, None, "Not Enrolled"),
                                      (2, 1, D("2020-01-31"), 2020, 1, None, "Medicaid")],
                                     "pers_id long, episode_id long, delivery_dt date, delivery_year int, baby_count int, episode_end date, ins string")
    claims = spark.createDataFrame([(1, 5, D("2020-03-01")), (1, 5, D("2020-02-29")), (1, 6, D("2020-03-02")), (2, 7, D("2020-01-30")), (3, 8, D("2020-02-01"))],
                                   "pers_id long, clm_id long, dos date")
    assert rows_of(X.newborn_codes_on_mothers(episodes, claims)) == [
        (2020, "Medicaid", 1, 0, 0, 0.0), (2020, "Other", 2, 2, 3, 1.0), (2020, "Total", 3, 2, 3, pytest.approx(2 / 3))]


def plain_spellings(codes, diagnoses, lines):
    """Matched rows, missed rows and lost persons of each listed code, one code after another."""
    def loose(code, kind):
        if kind == "CPT":
            return code.replace("-", " ").split(" ")[0].upper()
        return code.replace(".", "").replace(" ", "").upper()

    rows = Counter((r.pers_id, "ICD-10-CM", r.dx.strip(" ")) for r in diagnoses)
    rows += Counter((r.pers_id, "CPT", r.proc_cd.strip(" ")) for r in lines if r.proc_cd is not None)
    listed = {(r.tab, r.code_type, r.code) for r in codes if r.tab in ("delivery", "newborn") and r.code_type in ("CPT", "ICD-10-CM")}
    fine = {(tab, person) for person, kind, code in rows for tab in ("delivery", "newborn") if (tab, kind, code) in listed}
    out = {}
    for tab, kind, code in listed:
        missed = {r: n for r, n in rows.items() if r[1] == kind and (tab, *r[1:]) not in listed and loose(r[2], kind) == loose(code, kind)}
        matched = sum(n for r, n in rows.items() if r[1:] == (kind, code))
        out[tab, kind, code] = (matched, sum(missed.values()), len({r[0] for r in missed if (tab, r[0]) not in fine}))
    return out


def test_missed_code_spellings(spark, folder, study, lines, diagnoses):
    got = jobs.missed_code_spellings(spark, folder).collect()
    want = plain_spellings(study.code_list.collect(), diagnoses, lines)
    assert len(got) == len(want) and {tuple(r)[:3]: tuple(r)[3:] for r in got} == want


def test_spellings_made_up_for_the_test(spark):
    codes = spark.createDataFrame([("delivery", "ICD-10-CM", "O80.1"), ("delivery", "ICD-10-CM", "O801"), ("delivery", "CPT", "59400"), ("newborn", "CPT", "59400"),
                                   ("newborn", "CPT", "99460"), ("other", "CPT", "1")], "tab string, code_type string, code string")
    dx = table(spark, "med_dx", [(1, 1, 2020, None, "o80.1", 1), (2, 1, 2020, None, " O801 ", 1), (2, 1, 2020, None, "O8 01", 1), (3, 1, 2020, None, "59400", 1)])
    empty = (None,) * 4
    claims = table(spark, "medical_adj", [(p, 1, 2020, None, *empty, code, 1) for p, code in
                                          ((1, "59400-25"), (3, "99460 TC"), (3, "99460 TC"), (4, "59400"), (4, "99460-1"), (5, None))])
    got = {tuple(r)[:3]: tuple(r)[3:] for r in X.missed_code_spellings(dx, claims, codes).collect()}
    assert got == plain_spellings(codes.collect(), dx.collect(), claims.collect())
    assert got["delivery", "ICD-10-CM", "O80.1"] == (0, 2, 1) and got["newborn", "CPT", "99460"] == (0, 3, 1)


def test_newborn_count_reconciliation(spark, folder, study):
    built = defaultdict(bool)
    for r in study.newborn_person_years.collect():
        built[r.year, r.pers_id] |= r.has_dob and r.n_claims_in_window > 0 and not r.has_mult_dob
    infants = {r.pers_id: r for r in study.infant_records.collect()}
    timely = lambda r: r.days_to_enroll is not None and r.days_to_enroll <= 360
    counted = {(r.birth_year, p) for p, r in infants.items() if timely(r) and r.nb_claim_30d == 1 and 2019 <= r.birth_year <= 2024}
    want = Counter()
    for year, person in {k for k, passes in built.items() if passes} | counted:
        r = infants.get(person)
        if not built.get((year, person)):
            status = "fails a stage" if (year, person) in built else "no code that year"
        elif (year, person) in counted:
            status = "both"
        else:
            status = "not in cohort" if r is None else "other birth year" if r.birth_year != year else "no claim in time" if timely(r) else "not enrolled in time"
        want[year, status] += 1
    got = jobs.newborn_count_reconciliation(spark, folder).collect()
    assert len(got) == len(want) and {(r.year, r.status): r.n_newborns for r in got} == want


def test_refreshed_infants_equal_a_new_build(spark, folder, study):
    from cohortlens.plans import refresh
    old_lines, old_dx = (study.table(t).where("yr <= 2024") for t in ("medical_adj", "med_dx"))
    build = lambda lines, dx: refresh.records_from(lines, dx, study.code_list, study.infant_spine, study.infant_pick, CFG)
    touched = refresh.infants_touched(study.table("medical_adj").where("yr > 2024"), study.table("med_dx").where("yr > 2024"), study.code_list, study.infant_spine, CFG)
    again = lambda records: refresh.refreshed_records(records, touched, study.table("medical_adj"), study.table("med_dx"), study.code_list, study.infant_spine, study.infant_pick, CFG)
    before, whole = build(old_lines, old_dx), rows_of(study.infant_records)
    once = again(before)
    assert rows_of(once) == whole == rows_of(again(once))
    old, new = ({r.pers_id: r for r in t.collect()} for t in (before, study.infant_records))
    shown = ["days_to_first_nb_claim", "n_nb_claims", "days_to_first_any_claim", "n_any_claims_400d"]
    want = [(p, new[p].birth_year, new[p].ins, *(r[c] for c in shown for r in (old[p], new[p]))) for p in new if old[p] != new[p]]
    assert rows_of(jobs.infant_records_refresh(spark, folder)) == sorted(want, key=repr) and want
