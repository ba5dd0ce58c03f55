"""Reusable operators against hand-computed cases and plain-Python versions."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cohortlens.operators.aggregates import add_pooled, add_total, count_of_counts, fold_category, threshold_sweep, waterfall
from cohortlens.operators.intervals import merge_intervals, pick_best
from cohortlens.operators.predicates import censor, qualify_groups, window_flags
from cohortlens.operators.runs import consecutive_runs
from cohortlens.operators.windows import event_gaps, kaplan_meier, share, step_change
from helpers import D

SPAN_SCHEMA = "pers_id long, s date, e date, k long"


def python_episodes(rows, gap=1):
    """Episode ids by a plain loop: sort with NULLs last, track the largest earlier end."""
    out = {}
    by_person = {}
    for r in rows:
        by_person.setdefault(r[0], []).append(r)
    big = dt.date.max
    for pid, rs in by_person.items():
        rs.sort(key=lambda r: (r[1] is None, r[1] or big, r[2] is None, r[2] or big, r[3]))
        seen, ep = None, 0
        for r in rs:
            if seen is None or (r[1] is not None and r[1] > seen + dt.timedelta(days=gap)):
                ep += 1
            out[(pid, r[3])] = ep
            if r[2] is not None:
                seen = r[2] if seen is None else max(seen, r[2])
    return out


def episodes_of(spark, rows, gap=1):
    df = spark.createDataFrame(rows, SPAN_SCHEMA)
    got = merge_intervals(df, "pers_id", "s", "e", ["k"], gap=gap)
    return {(r["pers_id"], r["k"]): r["episode_id"] for r in got.collect()}


def test_merge_intervals_examples(spark):
    def jan(d):
        return D(f"2020-01-{d:02d}")

    rows = [(1, jan(1), jan(10), 1), (1, jan(2), jan(3), 2), (1, jan(11), jan(11), 3), (1, jan(13), jan(13), 4)]
    assert episodes_of(spark, rows) == {(1, 1): 1, (1, 2): 1, (1, 3): 1, (1, 4): 2}
    rows = [(2, jan(1), None, 1), (2, jan(2), jan(2), 2), (2, None, None, 3)]
    assert episodes_of(spark, rows) == {(2, 1): 1, (2, 2): 2, (2, 3): 2}


dates = st.one_of(st.none(), st.integers(0, 40).map(lambda d: D("2020-01-01") + dt.timedelta(days=d)))


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.integers(1, 3), dates, dates), min_size=1, max_size=30))
def test_merge_intervals_matches_loop(spark, spans):
    rows = [(p, s, e, i) for i, (p, s, e) in enumerate(spans)]
    assert episodes_of(spark, rows) == python_episodes(rows)


def test_merge_intervals_independent_of_partitioning(spark):
    rnd = random.Random(7)
    base = D("2020-01-01")
    rows = []
    for i in range(400):
        s = base + dt.timedelta(days=rnd.randint(0, 300))
        e = s + dt.timedelta(days=rnd.randint(-3, 5)) if rnd.random() > 0.1 else None
        rows.append((rnd.choice([1, 1, 1, 2, 3]), s if rnd.random() > 0.05 else None, e, i))
    df = spark.createDataFrame(rows, SPAN_SCHEMA)
    one = {(r[0], r[1]): r[2] for r in merge_intervals(df.repartition(1), "pers_id", "s", "e", ["k"])
           .select("pers_id", "k", "episode_id").collect()}
    many = {(r[0], r[1]): r[2] for r in merge_intervals(df.repartition(13), "pers_id", "s", "e", ["k"])
            .select("pers_id", "k", "episode_id").collect()}
    assert one == many == python_episodes(rows)


def test_consecutive_runs_keeps_repeats_in_run(spark):
    df = spark.createDataFrame([(1, 5), (1, 6), (1, 6), (1, 8), (1, 9), (2, 1)], "k int, i int")
    got = sorted((r["k"], r["i"], r["run_id"]) for r in consecutive_runs(df, ["k"], "i").collect())
    assert got == [(1, 5, 1), (1, 6, 1), (1, 6, 1), (1, 8, 2), (1, 9, 2), (2, 1, 1)]


def test_pick_best_counts_candidates_and_ties(spark):
    df = spark.createDataFrame([(1, 0, "b"), (1, 0, "a"), (1, 3, "c"), (2, 7, "z")], "k int, score int, name string")
    got = pick_best(df, ["k"], [F.col("score"), F.col("name")], "score", n_col="n")
    assert sorted((r["k"], r["name"], r["n"], r["n_tied_at_min"]) for r in got.collect()) == [(1, "a", 3, 2), (2, "z", 1, 1)]


def test_kaplan_meier_hand_case(spark):
    df = spark.createDataFrame([(0, 1), (0, 1), (5, 1), (9, 1), (5, 0)], "t int, ev int")
    got = {r["t"]: r for r in kaplan_meier(df, "t", "ev").collect()}
    assert [got[t]["n_at_risk"] for t in (0, 5, 9)] == [5, 3, 1]
    assert [round(got[t]["surv"], 9) for t in (0, 5, 9)] == [0.6, 0.4, 0.0]
    assert got[5]["n_censor"] == 1 and got[5]["n_left"] == 2
    assert got[9]["cuminc"] == pytest.approx(1.0)


def test_fold_total_and_pooled(spark):
    df = spark.createDataFrame([(2020, "Medicaid", 3), (2020, "Not Enrolled", 1), (2020, "Other", 2), (2025, "Medicaid", 4)],
                               "year int, ins string, n long")
    folded = fold_category(df, ["year"], ["n"])
    total = add_total(folded, ["year"], ["n"])
    got = sorted((r["year"], r["ins"], r["n"]) for r in total.collect())
    assert got == [(2020, "Medicaid", 3), (2020, "Other", 3), (2020, "Total", 6), (2025, "Medicaid", 4), (2025, "Total", 4)]
    pooled = add_pooled(df.groupBy("year").agg(F.sum("n").alias("n")), "year", 2024, 2019, ["n"])
    assert sorted((r["year"], r["n"]) for r in pooled.collect()) == [("2019-2024", 6), ("2020", 6), ("2025", 4)]


def test_waterfall_stages_and_switching_measure(spark):
    df = spark.createDataFrame([(1, True, 2, 1), (2, False, 5, 0), (3, True, 1, 0)], "p int, ok boolean, a long, b long")
    stages = [(0, "all", F.lit(True)), (1, "ok", F.col("ok")), (2, "b", F.col("b") > 0), (3, "none", F.lit(False))]
    out = waterfall(df, stages, [], {"n": F.count(F.lit(1)), "m": [F.sum("a"), F.sum("a"), F.sum("b"), F.sum("b")]})
    got = sorted((r["stage_num"], r["n"], r["m"]) for r in out.collect())
    assert got == [(0, 3, 8), (1, 2, 3), (2, 1, 1)]


def test_threshold_sweep_keeps_zero_cells(spark):
    df = spark.createDataFrame([("a", 2), ("a", 5), ("b", None)], "g string, need int")
    out = threshold_sweep(df, {"m": ("need", [1, 2, 5])}, ["g"], count_col="n")
    got = sorted((r["g"], r["m"], r["n"]) for r in out.collect())
    assert got == [("a", 1, 0), ("a", 2, 1), ("a", 5, 2), ("b", 1, 0), ("b", 2, 0), ("b", 5, 0)]


def test_event_gaps_match_sorted_differences(spark):
    rnd = random.Random(3)
    base = D("2021-01-01")
    rows = [(rnd.randint(1, 4), base + dt.timedelta(days=rnd.randint(0, 60))) for _ in range(200)]
    df = spark.createDataFrame(rows, "p int, d date")
    got = {}
    for r in event_gaps(df, "p", "d").collect():
        got[r["gap"]] = got.get(r["gap"], 0) + r["n"]
    want = {}
    for p in {r[0] for r in rows}:
        ds = sorted(d for q, d in rows if q == p)
        for a, b in zip(ds, ds[1:]):
            want[(b - a).days] = want.get((b - a).days, 0) + 1
    assert got == want


def test_qualify_groups_keeps_whole_groups(spark):
    df = spark.createDataFrame([(1, 50, True), (1, 51, True), (2, 11, True), (3, None, False)], "p int, age int, has boolean")
    kept = qualify_groups(df, ["p"], F.col("age").between(12, 50), ~F.col("has"))
    assert sorted((r["p"], r["age"]) for r in kept.collect()) == [(1, 50), (1, 51), (3, None)]


def test_censor_and_window_flags(spark):
    df = spark.createDataFrame([(D("2025-06-20"), 15), (D("2024-01-01"), None)], "dob date, days int")
    out = window_flags(censor(df, "dob", "days", D("2025-06-30"), 400), "days", "w", [7, 30]).collect()
    assert (out[0]["followup_days"], out[0]["event"], out[0]["time"], out[0]["w7d"], out[0]["w30d"]) == (10, 0, 10, 0, 1)
    assert (out[1]["followup_days"], out[1]["event"], out[1]["time"], out[1]["w30d"]) == (400, 0, 400, 0)


def test_step_change_share_and_count_of_counts(spark):
    df = spark.createDataFrame([("x", 0, 10), ("x", 1, 8), ("x", 3, 8)], "g string, s int, v long")
    got = sorted((r["s"], r["v_drop"], r["v_pct_of_base"]) for r in step_change(df, ["g"], "s", ["v"]).collect())
    assert got == [(0, None, 1.0), (1, -2, 0.8), (3, 0, 0.8)]
    sh = sorted(r["pct"] for r in share(df, "v", ["g"]).collect())
    assert sh == pytest.approx([8 / 26, 8 / 26, 10 / 26])
    cc = count_of_counts(spark.createDataFrame([(1,), (1,), (2,)], "p int"), ["p"])
    assert sorted((r["n"], r["n_groups"]) for r in cc.collect()) == [(1, 1), (2, 1)]


def test_reshape_and_ordering(spark):
    from cohortlens.operators.reshape import sort_by_levels, stack, to_long, to_wide, top_k, union_all

    wide = spark.createDataFrame([(2020, 5, None)], "year int, cpt long, diagnosis long")
    long = to_long(wide, ["year"], ["cpt", "diagnosis"], "src", "n")
    assert sorted((r["src"], r["n"]) for r in long.collect()) == [("cpt", 5), ("diagnosis", None)]
    back = to_wide(long.filter(F.col("n").isNotNull()), ["year"], "src", ["cpt", "diagnosis"], "n", fill=0, name="n_{}")
    assert back.first().asDict() == {"year": 2020, "n_cpt": 5, "n_diagnosis": 0}
    a = spark.createDataFrame([(1, "x")], "k int, v string")
    b = spark.createDataFrame([(2,)], "k int")
    assert sorted((r["k"], r["v"]) for r in union_all(a, b).collect()) == [(1, "x"), (2, None)]
    st = stack({"first": a, "second": a}, "part")
    assert sorted(r["part"] for r in st.collect()) == ["first", "second"]
    ins = spark.createDataFrame([("Total",), ("Other",), ("Medicaid",), ("Commercial",), ("Unknown",)], "ins string")
    ordered = [r["ins"] for r in sort_by_levels(ins, "ins", ["Medicaid", "Commercial", "Other", "Total"]).collect()]
    assert ordered == ["Medicaid", "Commercial", "Other", "Total", "Unknown"]
    assert [r["ins"] for r in top_k(ins, [F.col("ins")], 2).collect()] == ["Commercial", "Medicaid"]


def test_grid_and_semi_joins(spark):
    from cohortlens.operators.joins import cross_grid, events_in_window, semi_join

    df = spark.createDataFrame([(1, 3), (2, 10)], "p int, need int")
    grid = spark.createDataFrame([(m,) for m in (1, 5)], "m int")
    got = sorted((r["p"], r["m"]) for r in cross_grid(df, grid, F.col("need") <= F.col("m") * 3).collect())
    assert got == [(1, 1), (1, 5), (2, 5)]
    keys = spark.createDataFrame([(1,), (1,)], "p int")
    assert semi_join(df, keys, ["p"]).count() == 1
    spine = spark.createDataFrame([(1, D("2020-01-10"))], "p int, dob date")
    ev = spark.createDataFrame([(1, D("2020-01-09")), (1, D("2020-01-10")), (1, D("2020-02-14"))], "p int, d date")
    win = events_in_window(spine, ev, "p", "dob", "d", 0, 30, "off")
    assert sorted(r["off"] for r in win.collect()) == [0]
