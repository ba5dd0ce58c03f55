"""The published report bundle reads back exactly as the reports it was built from."""

from __future__ import annotations

import os

from cohortlens import jobs


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_report_bundle_round_trip(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    manifest = jobs.report_bundle(spark, folder).collect()
    assert [r["position"] for r in sorted(manifest, key=lambda r: r["position"])] == list(range(1, 9))
    for entry in manifest:
        published = spark.read.parquet(entry["path"])
        direct = getattr(jobs, entry["name"])(spark, folder)
        assert published.columns == direct.columns == entry["columns"].split(",")
        assert _rows(published) == _rows(direct)
        assert "claims_thru" in entry["notes"]
