"""Column functions: dates, ages, months, text cleaning, payer buckets, ratios."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cohortlens.functions.dates import age_years, index_start, month_index, month_start
from cohortlens.functions.numeric import band, floor_to, n_dobs, percent, ratio, top_code
from cohortlens.functions.payer import payer_bucket, submitter_bucket
from cohortlens.functions.text import clean_names, clean_text, first_int, format_count, format_percent, trim_code
from cohortlens.operators.predicates import LossyCast, strict_int
from helpers import D


def test_age_in_completed_years_handles_leap_day(spark):
    df = spark.createDataFrame([(D("2008-02-29"), D("2020-02-28")), (D("2008-02-29"), D("2020-02-29")),
                                (D("2008-02-29"), D("2021-02-28")), (None, D("2021-02-28"))], "dob date, on date")
    got = [r[0] for r in df.select(age_years("on", "dob")).collect()]
    assert got == [11, 12, 12, None]


def test_month_index_and_bounds(spark):
    df = spark.createDataFrame([(201911,), (201912,), (202001,), (202002,)], "yrmon long")
    out = df.select(month_index("yrmon").alias("i"), month_start("yrmon").alias("s")).collect()
    idx = [r["i"] for r in out]
    assert [b - a for a, b in zip(idx, idx[1:])] == [1, 1, 1]
    assert [r["s"] for r in out] == [D("2019-11-01"), D("2019-12-01"), D("2020-01-01"), D("2020-02-01")]
    back = df.select(F.last_day(index_start(month_index("yrmon"))).alias("e")).collect()
    assert back[-1]["e"] == D("2020-02-29")


def test_clean_text_folds_and_is_idempotent(spark):
    # made-up cell values with the kinds of noise found in exported sheets
    raw = ["  Césarean délivery – “planned”\t\tcare ", "ICD‐10‑CM", "O08Q0 ",
           "naïve x y", "Ж stays", None]
    df = spark.createDataFrame([(r,) for r in raw], "s string")
    once = df.select(clean_text("s").alias("s"))
    twice = once.select(clean_text("s").alias("s"))
    got = [r["s"] for r in once.collect()]
    assert got[0] == 'Cesarean delivery - "planned" care'
    assert got[1] == "ICD-10-CM"
    assert got[2] == "O08Q0"
    assert got[3] == "naive x y"
    assert got[4] == "Ж stays"
    assert got[5] is None
    assert [r["s"] for r in twice.collect()] == got


def test_trim_code_strips_spaces_only(spark):
    df = spark.createDataFrame([("  A1 ",), ("\tA1",)], "s string")
    assert [r[0] for r in df.select(trim_code("s")).collect()] == ["A1", "\tA1"]


def test_clean_names_snake_case_unique(spark):
    df = spark.createDataFrame([(1, 2, 3)], "`Baby Count` int, `Code Type` int, `baby count` int")
    assert clean_names(df).columns == ["baby_count", "code_type", "baby_count_2"]


def test_strict_int_truncates_and_fails_on_text(spark):
    ok = spark.createDataFrame([("2",), ("2.7",), (None,), ("2.0",)], "b string")
    assert [r["b"] for r in strict_int(ok, "b").collect()] == [2, 2, None, 2]
    bad = spark.createDataFrame([("2",), ("two",)], "b string")
    with pytest.raises(LossyCast):
        strict_int(bad, "b")


def test_payer_buckets(spark):
    plans = ["Medicaid", "Commercial", "Com-Ers", "Com-ErsTrs", "Com-Trs", "Medicare FFS", "Federal", None]
    df = spark.createDataFrame([(p,) for p in plans], "p string")
    got = [r[0] for r in df.select(payer_bucket("p")).collect()]
    assert got == ["Medicaid"] + ["Commercial"] * 4 + ["Other", "Other", "Not Enrolled"]
    subs = spark.createDataFrame([("MD", "C"), ("NA", "C"), (None, None), ("NA", None)], "m string, c string")
    assert [r[0] for r in subs.select(submitter_bucket("m", "c")).collect()] == ["Medicaid", "Commercial", "Other", "Other"]


def test_ratio_percent_and_bins(spark):
    df = spark.createDataFrame([(1, 3), (1, 0), (1, 8), (5, 200)], "a long, b long")
    out = df.select(ratio("a", "b").alias("r"), percent("a", "b").alias("p")).collect()
    assert out[0]["r"] == pytest.approx(1 / 3) and out[1]["r"] is None
    assert [r["p"] for r in out] == [33.3, None, 12.5, 2.5]
    vals = spark.createDataFrame([(-1,), (0,), (29,), (30,), (None,)], "x int")
    got = vals.select(floor_to("x", 30).alias("f"), top_code("x", 21).alias("t"),
                      band("x", [30], ["low", "high"]).alias("b")).collect()
    assert [r["f"] for r in got] == [-30, 0, 0, 30, None]
    assert [r["t"] for r in got] == [-1, 0, 21, 21, 21]
    assert [r["b"] for r in got][:4] == ["low", "low", "low", "high"]


def test_n_dobs_counts_null_and_empty_as_one(spark):
    df = spark.createDataFrame([(None,), ([],), ([D("2020-01-01")],), ([D("2020-01-01"), D("2020-01-02")],)],
                               "d array<date>")
    assert [r[0] for r in df.select(n_dobs("d")).collect()] == [1, 1, 1, 2]


def test_labels_and_formats(spark):
    df = spark.createDataFrame([("within 30 days", 12345, 0.1234)], "s string, n long, f double")
    r = df.select(first_int("s").alias("i"), format_count("n").alias("c"), format_percent("f").alias("p")).first()
    assert (r["i"], r["c"], r["p"]) == (30, "12,345", "12.3%")


def test_every_dash_and_barred_letter_is_folded(spark):
    text = "a⸺b⸻c〜d︱e־f−g Ħħ ıŦŧ Ŀŀ"
    assert spark.createDataFrame([(text,)], "t string").select(clean_text("t")).first()[0] == "a-b-c-d-e-f-g Hh iTt Ll"
