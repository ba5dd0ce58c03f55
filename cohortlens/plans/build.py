"""Builds of all study tables that later reports open instead of computing them again.

A build writes its tables to a folder of its own.  Its record, which says where
they are, is appended last, in one file.  A build that stops part-way has no
record and is never opened, a reader of the build before it is not disturbed,
and a rerun takes the place of the earlier build.
"""

from __future__ import annotations

import datetime as dt
import uuid
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.config import DEFAULT, StudyConfig

# Published name of each table and the study stage that it holds.
TABLES = {
    "code_list_build": "code_list", "benchmark_load": "benchmark", "infant_spine": "infant_spine",
    "infant_enrollment_segments": "infant_segments", "infant_enrollment_pick": "infant_pick", "newborn_claim_timing": "newborn_timing",
    "infant_any_claim_timing": "any_claim_timing", "infant_records": "infant_records", "delivery_code_hits": "delivery_hits",
    "delivery_claim_dates": "claim_spans", "delivery_claims_qualified": "delivery_qualified", "delivery_claim_episodes": "delivery_claim_episodes",
    "delivery_episodes": "delivery_episodes", "newborn_person_years": "newborn_person_years", "delivery_person_years": "delivery_person_years",
    "newborn_stages": "newborn_stages", "delivery_stages": "delivery_stages",
}


def count_table(name: str, path: str, spark: SparkSession) -> DataFrame:
    """Rows and distinct persons of a table as written; no persons are counted where it has no such column."""
    df = spark.read.parquet(path)
    persons = F.count_distinct("pers_id") if "pers_id" in df.columns else F.lit(None).cast("long")
    return df.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("n_rows"), persons.alias("n_persons"), F.lit(path).alias("path"))


def build_study(spark: SparkSession, location: str, build_dir: str, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Build and write every table in ``TABLES`` from the input tables and record the build as finished.

    Returns one row per table: ``table_name``, ``n_rows`` and ``n_persons``.
    The claim lines are stored by person first, so that they are shuffled once
    for the whole build.
    """
    from cohortlens.plans.study import Study

    build_dir = build_dir.rstrip("/")
    run = f"{build_dir}/{uuid.uuid4().hex[:12]}"
    study = Study.open(spark, location, cfg, work_dir=run, by_person=True)
    study.prepare(["code_list", "benchmark", "claim_store", "delivery_hits"], ["infant_records"], ["delivery_episodes"], ["newborn_stages"], ["delivery_stages"])
    for stage in TABLES.values():
        getattr(study, stage)
    counts = reduce(DataFrame.union, [count_table(name, f"{run}/{stage}", spark) for name, stage in TABLES.items()])
    stamp = dt.datetime.now(dt.timezone.utc).isoformat(timespec="microseconds")
    record = counts.withColumns({"run": F.lit(run), "finished_at": F.lit(stamp), "location": F.lit(location), "parameters": F.lit(repr(cfg))})
    record.coalesce(1).write.mode("append").parquet(f"{build_dir}/finished")
    return spark.read.parquet(f"{build_dir}/finished").where(F.col("run") == run).select("table_name", "n_rows", "n_persons")


def finished_tables(spark: SparkSession, location: str, build_dir: str, cfg: StudyConfig = DEFAULT) -> dict[str, str]:
    """The path of every stage in the newest finished build; fails if there is none, or if it is of other inputs or parameters."""
    try:
        records = spark.read.parquet(f"{build_dir.rstrip('/')}/finished")
    except AnalysisException as e:
        raise FileNotFoundError(f"no finished build in {build_dir}") from e
    newest = records.agg(F.max_by("run", "finished_at")).first()[0]
    rows = records.where(F.col("run") == newest).collect()
    if {(r.location, r.parameters) for r in rows} != {(location, repr(cfg))}:
        raise ValueError(f"the build in {build_dir} is of other inputs or parameters")
    return {TABLES[r.table_name]: r.path for r in rows}
