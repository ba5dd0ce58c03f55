"""Readers and writers: schema checks, key checks, sheet stacking, table replacement, publishing."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from cohortlens.plans.codes import build_code_list, load_benchmark
from cohortlens.schemas import SchemaMismatch, conform, MED_DX
from cohortlens.sources.lookups import KeyViolation, check_key, parameter_grid, lookup_table
from cohortlens.sources.sheets import stack_sheets
from cohortlens.sources.sinks import publish, replace_table
from cohortlens.sources.tables import read_table, stream_path


def test_read_table_prunes_to_declared_columns(spark, data_root, capsys):
    df = read_table(spark, os.path.join(data_root, "sf0.001"), "med_dx")
    assert [f.name for f in df.schema] == [f.name for f in MED_DX]
    df.select("pers_id").filter(F.col("yr") == 2020).explain(mode="formatted")
    plan = capsys.readouterr().out
    assert "PushedFilters: [IsNotNull(yr), EqualTo(yr,2020)]" in plan
    assert "ReadSchema: struct<pers_id:bigint,yr:int>" in plan


def test_conform_rejects_missing_and_mistyped(spark):
    with pytest.raises(SchemaMismatch):
        conform(spark.createDataFrame([(1,)], "pers_id long"), MED_DX)
    bad = spark.createDataFrame([(1, 2, "x", None, "A", 1)], "pers_id long, clm_id long, yr string, dos date, dx string, payor_code int")
    with pytest.raises(SchemaMismatch):
        conform(bad, MED_DX)
    widened = spark.createDataFrame([(1, 2, 2020, None, "A", 1)], "pers_id int, clm_id long, yr int, dos date, dx string, payor_code int")
    assert conform(widened, MED_DX).schema["pers_id"].dataType.simpleString() == "bigint"


def test_benchmark_key_checks(spark):
    rows = [(2019, 1, 1, 1, 1, 1, 5), (2019, 2, 2, 2, 2, 2, 10)]
    df = spark.createDataFrame(rows, "year int, medicaid int, private_insurance int, self_pay int, other int, "
                                     "unknown_or_not_stated int, total int")
    with pytest.raises(KeyViolation):
        load_benchmark(df)
    assert load_benchmark(df.limit(1)).count() == 1
    with pytest.raises(KeyViolation):
        check_key(spark.createDataFrame([(None,)], "k int"), ["k"])
    assert lookup_table(spark, [(1, "a")], "k int, v string", ["k"]).count() == 1


def test_stack_sheets_pads_missing_columns(spark):
    delivery = spark.createDataFrame([("delivery", "ICD-10-CM", "DX1", "x", "1")],
                                     "Tab string, `Code Type` string, Code string, Description string, `Baby Count` string")
    newborn = spark.createDataFrame([("newborn", "CPT", "99460", "y")], "Tab string, `Code Type` string, Code string, Description string")
    stacked = stack_sheets({"Delivery": delivery, "Newborn": newborn})
    codes = build_code_list({"Delivery": delivery, "Newborn": newborn})
    assert stacked.count() == 2
    got = sorted((r["tab"], r["code"], r["baby_count"], r["source_sheet"]) for r in codes.collect())
    assert got == [("delivery", "DX1", 1, "Delivery"), ("newborn", "99460", None, "Newborn")]


def test_replace_table_rebuilds_instead_of_appending(spark, tmp_path):
    path = str(tmp_path / "t")
    df = spark.range(5)
    replace_table(df, path)
    again = replace_table(df, path, distribute_by=["id"])
    assert again.count() == 5


def test_publish_writes_tables_and_manifest(spark, tmp_path):
    manifest = publish({"a": spark.range(3), "b": spark.range(2)}, str(tmp_path / "out"), notes={"cut": "2025-06-30"})
    got = sorted((r["position"], r["name"]) for r in manifest.collect())
    assert got == [(1, "a"), (2, "b")]
    assert spark.read.parquet(str(tmp_path / "out" / "b")).count() == 2
    csv = publish({"c": spark.range(2)}, str(tmp_path / "csv"), fmt="csv")
    assert csv.count() == 1


def test_parameter_grid_and_stream_path(spark, tmp_path):
    grid = parameter_grid(spark, months=[1, 2, 3], window=[7, 30])
    assert grid.count() == 6 and grid.columns == ["months", "window"]
    f = tmp_path / "x.parquet"
    spark.range(1).coalesce(1).write.parquet(str(tmp_path / "d"))
    os.link(next(p for p in (tmp_path / "d").iterdir() if p.name.endswith(".parquet")), f)
    assert stream_path(str(tmp_path), "x").endswith("x.parque[t]")
