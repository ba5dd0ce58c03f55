"""Builds that reports share, and claim lines stored by person."""

from __future__ import annotations

import pytest

from cohortlens import jobs
from cohortlens.config import StudyConfig
from cohortlens.plans import deliveries as Dl
from cohortlens.plans import infants as I
from cohortlens.plans.build import build_study
from cohortlens.plans.study import Study
from cohortlens.sources.by_person import store_by_person
from helpers import table

CFG = StudyConfig()


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_reports_share_a_finished_build(spark, data_root, tmp_path):
    folder, work = f"{data_root}/sf0.001", str(tmp_path / "build")
    with pytest.raises(FileNotFoundError):
        Study.reopen(spark, folder, work)
    first = rows(build_study(spark, folder, work))
    by = {name: (n, persons) for name, n, persons in first}
    assert len(by) == 17 and by["infant_records"] == by["infant_spine"] and by["benchmark_load"] == (7, None)
    assert rows(build_study(spark, folder, work)) == first  # a rerun takes the place of the first build
    reports = (jobs.cohort_summary, jobs.delivery_report, jobs.claim_summary, jobs.newborn_stage_table)
    raw = [rows(job(spark, folder)) for job in reports]
    spark.conf.set("spark.cohortlens.build", work)
    try:
        opened = [job(spark, folder) for job in reports]
        assert [rows(df) for df in opened] == raw
        assert not any("medical_adj" in f or "study-" in f for df in opened for f in df.inputFiles())
        with pytest.raises(ValueError):
            jobs.cohort_summary(spark, f"{data_root}/sf0.01")
    finally:
        spark.conf.unset("spark.cohortlens.build")


def test_a_build_that_stops_is_not_opened(spark, data_root, tmp_path, monkeypatch):
    folder, work = f"{data_root}/sf0.001", str(tmp_path / "build")

    def stop(*_):
        raise RuntimeError("stopped")

    monkeypatch.setattr("cohortlens.plans.build.count_table", stop)  # all tables are written, the record is not
    with pytest.raises(RuntimeError):
        build_study(spark, folder, work)
    with pytest.raises(FileNotFoundError):
        Study.reopen(spark, folder, work)


def above_scan(df, capsys, table):
    """Operators between the scan of ``table`` and the next join or the result."""
    df.explain()
    lines = capsys.readouterr().out.split("\n")
    at = next(i for i, line in enumerate(lines) if table in line and "FileScan" in line)
    depth, found = len(lines[at]) - len(lines[at].lstrip(" :+-")), []
    for line in reversed(lines[:at]):
        own = len(line) - len(line.lstrip(" :+-"))
        if own < depth:
            depth = own
            found.append(line)
            if "Join" in line:
                break
    return "\n".join(found)


def test_lines_stored_by_person_are_not_shuffled(spark, capsys, tmp_path):
    # made up: member 7 has 600 of 700 lines
    lines = spark.range(700).selectExpr("IF(id < 600, 7, id) AS pers_id", "id DIV 3 AS clm_id", "DATE'2020-01-01' + CAST(id % 300 AS INT) AS dos_from")
    lines = table(spark, "medical_adj", []).unionByName(lines, allowMissingColumns=True)
    store = store_by_person(lines, str(tmp_path / "lines"), buckets=8)
    assert [r.pers_id for r in store.busy.collect()] == [7] and store.lines.where("pers_id = 7").select("slot").distinct().count() > 4
    spine = spark.range(1000).selectExpr("id AS pers_id", "DATE'2019-12-20' AS dob")
    hits = spark.range(0, 200, 2).selectExpr("7L AS pers_id", "id AS clm_id")
    spans, timing = Dl.claim_spans(store.lines, hits, ["slot"]), I.any_claim_timing(store.lines, store.per_slot(spine), CFG, ["slot"])
    assert rows(spans) == rows(Dl.claim_spans(lines, hits)) and rows(timing) == rows(I.any_claim_timing(lines, spine, CFG))
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        grouped = Dl.span_lines(store.lines, ["slot"])
        timing = I.any_claim_timing(store.lines, store.per_slot(spine), CFG, ["slot"])
        assert "Exchange" not in above_scan(grouped, capsys, "claim_lines") and "Exchange" not in above_scan(timing, capsys, "claim_lines")
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
