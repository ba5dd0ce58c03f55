"""Coverage segments kept current as monthly enrollment rows arrive, late months included."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from cohortlens.functions.dates import index_start, month_end, month_index
from cohortlens.schemas import AGG_YRMON_PLAN
from cohortlens.streaming.common import keep_current, read_stream

# Persons share this many groups, so that a large load pays for the call of a
# function per group and not per person.  A checkpoint holds for one number.
GROUPS = 1 << 12
# What is known of the persons of a group: their segments, in columns.
STATE = "persons array<bigint>, plans array<string>, firsts array<int>, lasts array<int>, n_rows array<bigint>, ages array<double>"
SEGMENT = ["pers_id", "plan", "first", "last", "n_months", "min_age_in_seg"]
RUNS = "pers_id bigint, plan string, seg_id bigint, first int, last int, n_months bigint, min_age_in_seg int"


def combine(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row per person, plan and month of a piece of the feed, so that a person with very many rows sends few."""
    for batch in batches:
        grouped = batch.groupby(["pers_id", "plan", "month"], as_index=False)
        yield grouped.agg(n_rows=("n_rows", "sum"), age=("age", "min"))


def join_segments(pieces: pd.DataFrame) -> pd.DataFrame:
    """Segments and single months as the fewest segments per person and plan; those that overlap or touch become one."""
    pieces = pieces.sort_values(["pers_id", "plan", "first"], ignore_index=True)
    reach = pieces.groupby(["pers_id", "plan"])["last"].cummax()
    same = (pieces["pers_id"] == pieces["pers_id"].shift()) & (pieces["plan"] == pieces["plan"].shift())
    begins = ~same | (pieces["first"] > reach.shift() + 1)
    joined = pieces.groupby(begins.cumsum())
    return pieces[begins].reset_index(drop=True).assign(
        last=joined["last"].max().to_numpy(), n_months=joined["n_months"].sum().to_numpy(), min_age_in_seg=joined["min_age_in_seg"].min().to_numpy())


def update_group(key: tuple, parts: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Add new months to the segments of a group and return all segments of the persons that they concern."""
    new = pd.concat(list(parts), ignore_index=True)
    pieces = pd.DataFrame({"pers_id": new["pers_id"], "plan": new["plan"], "first": new["month"], "last": new["month"],
                           "n_months": new["n_rows"], "min_age_in_seg": new["age"].astype(float)})
    if state.exists:
        pieces = pd.concat([pd.DataFrame(dict(zip(SEGMENT, state.get, strict=True))), pieces], ignore_index=True)
    segments = join_segments(pieces)
    state.update(tuple(segments[c].tolist() for c in SEGMENT))
    told = segments[segments["pers_id"].isin(new["pers_id"])]
    yield told.assign(seg_id=told.groupby(["pers_id", "plan"]).cumcount() + 1)[["pers_id", "plan", "seg_id", *SEGMENT[2:]]]


def run_coverage_segments(spark: SparkSession, months_source: str, target: str, checkpoint: str, max_files: int | None = None) -> DataFrame:
    """Process all available enrollment files and return every member's coverage segments.

    Spark keeps the segments of each group of persons as state, so a batch costs
    by its own rows and groups.  A late month that fills a gap merges two
    segments and renumbers them.
    """
    months = read_stream(spark, months_source, AGG_YRMON_PLAN, max_files).where("prim_med_plan IS NOT NULL").select(
        "pers_id", F.col("prim_med_plan").alias("plan"), month_index("yrmon").cast("int").alias("month"), F.lit(1).cast("long").alias("n_rows"), "age")
    combined = months.mapInPandas(combine, "pers_id bigint, plan string, month int, n_rows bigint, age int")
    runs = combined.withColumn("shared", F.pmod(F.xxhash64("pers_id"), F.lit(GROUPS))).groupBy("shared") \
        .applyInPandasWithState(update_group, RUNS, STATE, "update", GroupStateTimeout.NoTimeout)
    return keep_current(runs, target, checkpoint).select(
        "pers_id", "plan", "seg_id", index_start("first").alias("seg_start"), month_end(index_start("last")).alias("seg_end"), "n_months", "min_age_in_seg")
