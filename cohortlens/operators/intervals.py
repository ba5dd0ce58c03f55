"""Interval operators: nearest pick per key and episode merging of date spans."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _asc(c: str | Column) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return col.asc_nulls_last()


def pick_best(df: DataFrame, key: Sequence[str], order: Sequence[Column], score: str,
              n_col: str = "n_candidates", tied_col: str = "n_tied_at_min") -> DataFrame:
    """Keep the first row per ``key`` under ``order``, with the candidate count and ties at the best score.

    ``score`` is the column whose smallest value defines a tie.  Candidates per
    key must be bounded (for example by the calendar); the window holds one
    key's candidates at a time.
    """
    key = list(key)
    whole = Window.partitionBy(*key)
    ranked = (df
              .withColumn(n_col, F.count(F.lit(1)).over(whole))
              .withColumn("_best", F.min(score).over(whole))
              .withColumn(tied_col, F.count_if(F.col(score) == F.col("_best")).over(whole))
              .withColumn("_rn", F.row_number().over(Window.partitionBy(*key).orderBy(*order))))
    return ranked.filter(F.col("_rn") == 1).drop("_rn", "_best")


def merge_intervals(df: DataFrame, key: str, start: str, end: str, tie_breaks: Sequence[str],
                    gap: int = 1, out: str = "episode_id") -> DataFrame:
    """Label each row with an episode id, merging spans that overlap or lie within ``gap`` days.

    Rows of a key are ordered by ``start``, ``end`` and ``tie_breaks``, all
    ascending with NULLs last.  With E the greatest ``end`` over all earlier
    rows, a row starts a new episode if E is NULL or ``start > E + gap``;
    otherwise (a NULL ``start`` included) it joins the current one.  Episode
    ids count from 1 per key.  Nested spans never split an episode.

    The running maximum and running count are computed as a two-level scan so
    no task holds all rows of a key: rows are grouped in blocks of equal
    ``start`` (one block per key and start day), a small window over each
    key's block summaries carries the maximum and the episode count into the
    block, and a window inside each block finishes the scan.  A key with a huge
    number of rows is thereby split across its days.
    """
    s, e = F.col(start), F.col(end)
    blk_order = F.col(start).asc_nulls_last()
    by_key = Window.partitionBy(key).orderBy(blk_order)
    before = by_key.rowsBetween(Window.unboundedPreceding, -1)

    blocks = (df.groupBy(key, start).agg(F.max(end).alias("_bmax"))
                .withColumn("_carry_max", F.max("_bmax").over(before))
                .drop("_bmax"))
    with_carry = df.join(blocks, [df[key] == blocks[key], df[start].eqNullSafe(blocks[start])], "inner") \
                   .drop(blocks[key]).drop(blocks[start])

    in_block = Window.partitionBy(key, start).orderBy(_asc(end), *[_asc(c) for c in tie_breaks])
    prior_in_block = in_block.rowsBetween(Window.unboundedPreceding, -1)
    upto_in_block = in_block.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    seen = F.greatest(F.col("_carry_max"), F.max(e).over(prior_in_block))
    starts = with_carry.withColumn("_seen", seen).withColumn(
        "_start", F.when(F.col("_seen").isNull() | (s.isNotNull() & (s > F.date_add(F.col("_seen"), gap))), 1).otherwise(0))
    starts = starts.withColumn("_local", F.sum("_start").over(upto_in_block))

    counts = (starts.groupBy(key, start).agg(F.sum("_start").alias("_bstarts"))
                    .withColumn("_carry_n", F.coalesce(F.sum("_bstarts").over(before), F.lit(0)))
                    .drop("_bstarts"))
    labelled = starts.join(counts, [starts[key] == counts[key], starts[start].eqNullSafe(counts[start])], "inner") \
                     .drop(counts[key]).drop(counts[start])
    labelled = labelled.withColumn(out, (F.col("_carry_n") + F.col("_local")).cast("long"))
    return labelled.select(*df.columns, out)
