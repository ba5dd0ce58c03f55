"""Aggregation operators: folding, totals, pooled rows, histograms, waterfalls, sweeps, benchmarks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.numeric import ratio


def count_of_counts(df: DataFrame, keys: Sequence[str], size_col: str = "n", count_col: str = "n_groups") -> DataFrame:
    """How many ``keys`` groups have each size: two grouped counts."""
    sizes = df.groupBy(*keys).agg(F.count(F.lit(1)).alias(size_col))
    return sizes.groupBy(size_col).agg(F.count(F.lit(1)).alias(count_col))


def fold_category(df: DataFrame, keys: Sequence[str], values: Sequence[str], column: str = "ins",
                  source: str = "Not Enrolled", target: str = "Other") -> DataFrame:
    """Relabel ``source`` as ``target`` in ``column`` and sum ``values`` again per ``keys`` + column."""
    relabelled = df.withColumn(column, F.when(F.col(column) == source, F.lit(target)).otherwise(F.col(column)))
    return relabelled.groupBy(*keys, column).agg(*[F.sum(v).cast("long").alias(v) for v in values])


def add_total(df: DataFrame, keys: Sequence[str], values: Sequence[str], column: str = "ins",
              total: str = "Total") -> DataFrame:
    """Append one ``total`` row per ``keys`` group summing ``values`` over ``column``.

    Both levels come out of one aggregation over grouping sets, so the input is
    scanned once.
    """
    keys = list(keys)
    sets = [[*keys, column], keys] if keys else [[column], []]
    grouped = df.groupingSets([[F.col(c) for c in s] for s in sets], *[F.col(c) for c in keys], F.col(column))
    out = grouped.agg(*[F.sum(v).cast("long").alias(v) for v in values], F.grouping(column).alias("_g"))
    return (out.withColumn(column, F.when(F.col("_g") == 1, F.lit(total)).otherwise(F.col(column)))
               .drop("_g").select(*keys, column, *values))


def add_pooled(df: DataFrame, period: str, through: int, first: int | None, values: Sequence[str],
               keys: Sequence[str] = (), label: str | None = None) -> DataFrame:
    """Turn ``period`` into text and append rows summing the periods ``first``..``through`` per ``keys``."""
    lo = first if first is not None else None
    label = label or f"{lo}-{through}"
    cond = F.col(period) <= through
    if lo is not None:
        cond = cond & (F.col(period) >= lo)
    pooled = (df.filter(cond).groupBy(*keys)
                .agg(*[F.sum(v).cast("long").alias(v) for v in values])
                .withColumn(period, F.lit(label)))
    base = df.withColumn(period, F.col(period).cast("string"))
    cols = [period, *keys, *values]
    return base.select(*cols).unionByName(pooled.select(*cols))


def histogram(df: DataFrame, value: str | Column, by: Sequence[str] = (), cap: int | None = None,
              width: int | None = None, out: str = "bin", count_col: str = "n") -> DataFrame:
    """Counts per top-coded value (``least(value, cap)``) or per fixed-width bin start."""
    v = F.col(value) if isinstance(value, str) else value
    if cap is not None:
        v = F.least(v, F.lit(cap))
    if width is not None:
        v = F.floor(v / F.lit(width)) * width
    return df.groupBy(*by, v.cast("int").alias(out)).agg(F.count(F.lit(1)).alias(count_col))


def waterfall(df: DataFrame, stages: Sequence[tuple[int, str, Column]], keys: Sequence[str],
              measures: dict[str, Column | Sequence[Column]]) -> DataFrame:
    """Survivors of each cumulative filter stage, counted in one aggregation.

    ``stages`` are (number, label, predicate) in order; a row reaches a stage
    if it passes that stage's predicate and all earlier ones.  Each row is
    exploded into the stages it reaches and grouped once by stage and
    ``keys``.  A measure is one aggregate column, or a list of one aggregate
    column per stage when the measured column changes with the stage.  A stage
    that keeps no row yields no row.
    """
    reached = []
    cond = F.lit(True)
    for num, lab, pred in stages:
        cond = cond & F.coalesce(pred, F.lit(False))
        reached.append(F.when(cond, F.struct(F.lit(num).alias("stage_num"), F.lit(lab).alias("stage"))))
    exploded = (df.withColumn("_st", F.explode(F.filter(F.array(*reached), lambda x: x.isNotNull())))
                  .withColumn("stage_num", F.col("_st.stage_num")).withColumn("stage", F.col("_st.stage"))
                  .drop("_st"))
    aggs = []
    for name, spec in measures.items():
        if isinstance(spec, Column):
            aggs.append(spec.alias(name))
        else:
            branches = None
            for (num, _, _), col in zip(stages, spec):
                branches = F.when(F.col("stage_num") == num, col) if branches is None else branches.when(F.col("stage_num") == num, col)
            aggs.append(branches.alias(name))
    return exploded.groupBy("stage_num", "stage", *keys).agg(*aggs)


def threshold_sweep(df: DataFrame, axes: dict[str, tuple[str, Sequence[int]]], keys: Sequence[str],
                    count_col: str = "n") -> DataFrame:
    """Cumulative counts at every combination of thresholds, zero cells kept.

    ``axes`` maps an output column to (measured column, thresholds); a row
    counts at a cell when each measured value is at most that axis'
    threshold.  Rows are first grouped by the measured values, so the grid
    multiplies the distinct value combinations, not the rows.
    """
    measured = [col for col, _ in axes.values()]
    pre = df.groupBy(*keys, *measured).agg(F.count(F.lit(1)).alias("_n"))
    spark = df.sparkSession
    grid = spark.range(1).select()
    for name, (_, values) in axes.items():
        grid = grid.select("*", F.explode(F.array(*[F.lit(int(v)) for v in values])).alias(name))
    crossed = pre.crossJoin(F.broadcast(grid))
    hit = F.lit(True)
    for name, (col, _) in axes.items():
        hit = hit & F.coalesce(F.col(col) <= F.col(name), F.lit(False))
    return crossed.groupBy(*keys, *axes.keys()).agg(F.sum(F.when(hit, F.col("_n")).otherwise(0)).cast("long").alias(count_col))


def reconcile(counts: DataFrame, benchmark: DataFrame, keys: Sequence[str], measure: str,
              bench_col: str = "vital_n", diff_col: str = "diff", pct_col: str = "pct_diff") -> DataFrame:
    """Left-join a benchmark: ``diff = n - benchmark``, ``pct_diff = diff / benchmark`` as a fraction."""
    joined = counts.join(benchmark.select(*keys, bench_col), list(keys), "left")
    return (joined.withColumn(diff_col, (F.col(measure) - F.col(bench_col)).cast("long"))
                  .withColumn(pct_col, ratio(diff_col, bench_col)))
