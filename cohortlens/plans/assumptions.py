"""What the study takes for granted about its input tables, checked row by row."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.sources.sinks import replace_table


def repeated(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Rows whose key has several rows."""
    return df.join(df.groupBy(*key).count().where("count > 1"), list(key), "left_semi")


def violations(table: Callable[[str], DataFrame]) -> dict[str, tuple[str, DataFrame]]:
    """For each check the name of its table and the rows that break it; ``table`` gives an input by name."""
    yes = lambda condition: F.coalesce(condition, F.lit(False))
    dob, claims = table("dob"), table("medical_adj").select("pers_id", "clm_id").distinct()
    return {
        "one_birth_row": ("dob", repeated(dob, ["pers_id"])),
        "birth_flag": ("dob", dob.where(yes(F.col("mult_dob") == 1) != yes(F.size("dobs") > 1))),
        "one_yearly_plan": ("agg_yr_plan", repeated(table("agg_yr_plan"), ["pers_id", "yr"])),
        "valid_month": ("agg_yrmon_plan", table("agg_yrmon_plan").where(~F.pmod("yrmon", F.lit(100)).between(1, 12))),
        "dates_in_order": ("medical_adj", table("medical_adj").where(F.col("dos_thru") < F.col("dos_from"))),
        "diagnosis_has_line": ("med_dx", table("med_dx").join(claims, ["pers_id", "clm_id"], "left_anti").select(*table("med_dx").columns)),
    }


def check_assumptions(table: Callable[[str], DataFrame], folder: str) -> DataFrame:
    """Rows, rows at fault and their persons for each check.

    The rows at fault are written to ``folder``, one table per check, with the
    check's name in ``check_name``; the counts are taken from these tables.
    """
    report = []
    for check, (name, rows) in violations(table).items():
        aside = replace_table(rows.select(*table(name).columns).withColumn("check_name", F.lit(check)), f"{folder}/{check}")
        counts = aside.agg(F.count(F.lit(1)).alias("n_violations"), F.count_distinct("pers_id").alias("n_persons"))
        report.append(table(name).agg(F.count(F.lit(1)).alias("n_rows")).join(counts).select(F.lit(check).alias("check_name"), "n_rows", "n_violations", "n_persons"))
    return reduce(DataFrame.union, report)
