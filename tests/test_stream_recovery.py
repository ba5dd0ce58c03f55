"""The newborn-timing stream survives batches without usable claims, and restarts after them."""

from __future__ import annotations

from helpers import D, rows_of, table

from cohortlens.plans.codes import CODE_LIST_COLUMNS
from cohortlens.streaming.newborn_timing import run_newborn_timing


def test_batches_without_newborn_claims(spark, tmp_path):
    # made-up codes, infants and claims
    codes = spark.createDataFrame([("newborn", "ICD-10-CM", "NB1", "well baby", None, "s")], ", ".join(
        f"{c} {'int' if c == 'baby_count' else 'string'}" for c in CODE_LIST_COLUMNS))
    spine = spark.createDataFrame([(1, D("2020-01-10"))], "pers_id long, dob date")
    dx_feed, line_feed, target, checkpoint = (str(tmp_path / n) for n in ("dx", "lines", "out", "checkpoint"))
    table(spark, "medical_adj", []).coalesce(1).write.parquet(line_feed)

    def arrives(*claims):
        table(spark, "med_dx", list(claims)).coalesce(1).write.mode("append").parquet(dx_feed)
        return rows_of(run_newborn_timing(spark, dx_feed, line_feed, codes, spine, target, checkpoint))

    assert arrives((1, 5, 2020, D("2020-01-12"), "OTHER", 1)) == []
    assert arrives((1, 6, 2020, D("2020-01-01"), "NB1", 1)) == []  # before birth
    late = arrives((1, 7, 2020, D("2020-01-15"), "NB1", 1))
    assert late == [(1, D("2020-01-15"), 5, None, 5, 1)]
    assert arrives((9, 8, 2020, D("2020-01-15"), "NB1", 1)) == late
