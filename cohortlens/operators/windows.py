"""Window operators: gaps between events, stage changes, shares, running shares, Kaplan-Meier."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions.numeric import ratio


def event_gaps(df: DataFrame, key: str, date: str, out: str = "gap") -> DataFrame:
    """Days between consecutive events of each key, one row per gap; first events give none.

    Equal dates give gaps of 0.  The multiset of gaps depends only on each
    key's dates with their multiplicities, so rows are first counted per key
    and date: repeats of a date yield ``count - 1`` zero gaps, and the window
    runs over distinct dates only (bounded by the calendar, whatever the key's
    row count).  Returns (key, out, n) with n the number of such gaps.
    """
    per_day = df.filter(F.col(date).isNotNull()).groupBy(key, date).agg(F.count(F.lit(1)).alias("_m"))
    w = Window.partitionBy(key).orderBy(date)
    steps = (per_day.withColumn(out, F.datediff(F.col(date), F.lag(date).over(w)))
                    .filter(F.col(out).isNotNull())
                    .select(key, out, F.lit(1).cast("long").alias("n")))
    repeats = (per_day.filter(F.col("_m") > 1)
                      .select(key, F.lit(0).alias(out), (F.col("_m") - 1).cast("long").alias("n")))
    return steps.unionByName(repeats)


def step_change(df: DataFrame, by: Sequence[str], order: str, values: Sequence[str],
                drop_suffix: str = "_drop", base_suffix: str = "_pct_of_base") -> DataFrame:
    """Per group in ``order``: change from the previous row (NULL at the first) and ratio to the first row."""
    w = Window.partitionBy(*by).orderBy(order)
    first = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    out = df
    for v in values:
        out = (out.withColumn(f"{v}{drop_suffix}", (F.col(v) - F.lag(v).over(w)).cast("long"))
                  .withColumn(f"{v}{base_suffix}", ratio(F.col(v), F.first(v).over(first))))
    return out


def share(df: DataFrame, value: str, by: Sequence[str] = (), of: Column | None = None, out: str = "pct") -> DataFrame:
    """``value`` over its group's sum, or over the value of the group's row where ``of`` holds.

    The groups are report rows (already aggregated), so a window per group is small.
    """
    w = Window.partitionBy(*by)
    denom = F.sum(value).over(w) if of is None else F.max(F.when(of, F.col(value))).over(w)
    return df.withColumn(out, ratio(F.col(value), denom))


def cumulative_share(df: DataFrame, by: Sequence[str], order: str, n: str, denominator: str | Column,
                     out: str = "cum_pct") -> DataFrame:
    """Running sum of ``n`` in ``order`` within ``by``, over an external denominator."""
    w = Window.partitionBy(*by).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return df.withColumn(out, ratio(F.sum(n).over(w), denominator))


def kaplan_meier(df: DataFrame, time: str, event: str, by: Sequence[str] = ()) -> DataFrame:
    """Kaplan-Meier estimate per group and distinct time.

    Per time: ``n_event``, ``n_censor``, ``n_left`` (their sum), ``n_at_risk``
    (group total minus exits at earlier times, so those censored at t are at
    risk at t), ``surv`` = running product of 1 - n_event / max(n_at_risk, 1)
    and ``cuminc`` = 1 - surv.  Subjects are aggregated to one row per group
    and time first; the windows run over distinct times only.
    """
    per_time = (df.groupBy(*by, F.col(time).alias("t"))
                  .agg(F.count_if(F.col(event) == 1).cast("long").alias("n_event"),
                       F.count_if(F.coalesce(F.col(event) != 1, F.lit(True))).cast("long").alias("n_censor")))
    return survival_from_counts(per_time, by)


def survival_from_counts(per_time: DataFrame, by: Sequence[str] = (), t: str = "t") -> DataFrame:
    """Kaplan-Meier columns from per-time counts (``n_event``, ``n_censor``) per group.

    Lets callers pool groups (for example a Total over payer buckets) by
    summing the per-time counts before the curve is computed.
    """
    by = list(by)
    rev = Window.partitionBy(*by).orderBy(F.col(t).desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    fwd = Window.partitionBy(*by).orderBy(t).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    factor = 1.0 - F.col("n_event").cast("double") / F.greatest(F.col("n_at_risk"), F.lit(1)).cast("double")
    return (per_time.withColumn("n_left", (F.col("n_event") + F.col("n_censor")).cast("long"))
                    .withColumn("n_at_risk", F.sum("n_left").over(rev).cast("long"))
                    .withColumn("surv", F.product(factor).over(fwd))
                    .withColumn("cuminc", 1.0 - F.col("surv")))


def next_event(df: DataFrame, events: DataFrame, key: str, after: str, date: str, within: int, out: str = "next_dt") -> DataFrame:
    """Add the date of the key's first event from 1 to ``within`` days after the date ``after``, or NULL.

    Events and dates are reduced to distinct days first, so that one key's
    window is bounded by the calendar, however many events it has.  The dates
    are so on their own, which spares joins that only added columns to ``df``.
    """
    day = lambda c: F.datediff(F.col(c), F.lit("1970-01-01").cast("date"))
    marks = df.where(F.col(after).isNotNull()).select(F.col(key).alias("_key"), day(after).alias("_day")).distinct() \
        .withColumn("_event", F.lit(None).cast("date"))
    days = events.where(F.col(date).isNotNull()).select(F.col(key).alias("_key"), day(date).alias("_day"), F.col(date).alias("_event"))
    ahead = Window.partitionBy("_key").orderBy("_day").rangeBetween(1, within)
    found = days.union(marks).distinct().withColumn(out, F.min("_event").over(ahead)).where(F.col("_event").isNull())
    return df.join(found.select("_key", "_day", out), (F.col(key) == F.col("_key")) & (day(after) == F.col("_day")), "left").drop("_key", "_day")
