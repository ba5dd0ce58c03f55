"""Report tables over the infant records: enrollment shares, claim windows, sweeps, survival.

All reports aggregate the per-infant table; sweeps first group infants by
their day counts and only then cross the small threshold grid, so the fan-out
multiplies distinct day values, not infants.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.config import StudyConfig
from cohortlens.functions.numeric import percent, ratio
from cohortlens.functions.payer import NOT_ENROLLED
from cohortlens.operators.aggregates import add_pooled, add_total, fold_category, histogram, threshold_sweep
from cohortlens.operators.windows import survival_from_counts
from cohortlens.sources.lookups import parameter_grid


def _report_years(rec: DataFrame, cfg: StudyConfig, last: int | None = None) -> DataFrame:
    return rec.filter(F.col("birth_year").between(cfg.first_report_year, last or cfg.last_report_year))


def _enrolled(cfg: StudyConfig, days: int | None = None) -> Column:
    return F.coalesce(F.col("days_to_enroll") <= (days if days is not None else cfg.enroll_window_days), F.lit(False))


def cohort_summary(rec: DataFrame, cfg: StudyConfig) -> DataFrame:
    """Per birth year plus a pooled complete-years row: cohort size and share enrolled within 12 months."""
    by_year = _report_years(rec, cfg).groupBy("birth_year").agg(
        F.count(F.lit(1)).cast("long").alias("n_spine"),
        F.count_if(_enrolled(cfg)).cast("long").alias("n_enrolled_in_window"))
    out = add_pooled(by_year, "birth_year", cfg.last_complete_year, cfg.first_report_year,
                     ["n_spine", "n_enrolled_in_window"])
    return out.withColumn("pct_enrolled", ratio("n_enrolled_in_window", "n_spine"))


def claim_summary(rec: DataFrame, cfg: StudyConfig) -> DataFrame:
    """Per birth year plus pooled row: enrolled infants with a newborn-code claim and any claim within 30 days."""
    w = cfg.headline_claim_window
    e = _report_years(rec, cfg).filter(_enrolled(cfg))
    by_year = e.groupBy("birth_year").agg(
        F.count(F.lit(1)).cast("long").alias("n_enrolled_in_window"),
        F.count_if(F.col(f"nb_claim_{w}d") == 1).cast("long").alias("n_nb_claim"),
        F.count_if(F.col(f"any_claim_{w}d") == 1).cast("long").alias("n_any_claim"))
    out = add_pooled(by_year, "birth_year", cfg.last_complete_year, cfg.first_report_year,
                     ["n_enrolled_in_window", "n_nb_claim", "n_any_claim"])
    return out.select("birth_year", "n_enrolled_in_window", "n_nb_claim",
                      ratio("n_nb_claim", "n_enrolled_in_window").alias("pct_nb_claim"), "n_any_claim",
                      ratio("n_any_claim", "n_enrolled_in_window").alias("pct_any_claim"))


def _enrolled_groups(rec: DataFrame, cfg: StudyConfig, measures: dict[str, Column]) -> DataFrame:
    """Enrolled infants of the report years by year and payer, Not Enrolled folded into Other, with Total."""
    e = _report_years(rec, cfg).filter(_enrolled(cfg))
    grouped = e.groupBy(F.col("birth_year").alias("year"), "ins").agg(
        F.count(F.lit(1)).cast("long").alias("n_enrolled_in_window"),
        *[m.cast("long").alias(n) for n, m in measures.items()])
    values = ["n_enrolled_in_window", *measures]
    folded = fold_category(grouped, ["year"], values)
    return add_total(folded, ["year"], values)


def infant_counts(rec: DataFrame, cfg: StudyConfig) -> DataFrame:
    """Enrolled infants and those with a 30-day newborn-code claim, by year and payer with Total."""
    w = cfg.headline_claim_window
    out = _enrolled_groups(rec, cfg, {"n_nb_claim": F.count_if(F.col(f"nb_claim_{w}d") == 1)})
    return out.select("year", "ins", "n_enrolled_in_window", "n_nb_claim",
                      ratio("n_nb_claim", "n_enrolled_in_window").alias("pct_nb_claim"))


def infant_windows(rec: DataFrame, cfg: StudyConfig) -> DataFrame:
    """Enrolled infants with any claim within 30, 60 and 90 days, by year and payer with Total."""
    wins = [w for w in cfg.claim_windows if w != 7]
    measures = {f"n_any_{w}d": F.count_if(F.col(f"any_claim_{w}d") == 1) for w in wins}
    measures["n_nb_claim"] = F.count_if(F.col(f"nb_claim_{cfg.headline_claim_window}d") == 1)
    out = _enrolled_groups(rec, cfg, measures)
    return out.select("year", "ins", "n_enrolled_in_window", *[f"n_any_{w}d" for w in wins],
                      *[ratio(f"n_any_{w}d", "n_enrolled_in_window").alias(f"pct_any_{w}d") for w in wins],
                      "n_nb_claim")


def any_claim_curve(windows: DataFrame, cfg: StudyConfig) -> DataFrame:
    """Complete years pooled, long by window: share of enrolled infants with any claim, for Medicaid, Commercial, Total."""
    wins = [w for w in cfg.claim_windows if w != 7]
    pooled = (windows.filter((F.col("year") <= cfg.last_complete_year) & F.col("ins").isin("Medicaid", "Commercial", "Total"))
                     .groupBy("ins").agg(F.sum("n_enrolled_in_window").cast("long").alias("n_enrolled_in_window"),
                                         *[F.sum(f"n_any_{w}d").cast("long").alias(f"n_any_{w}d") for w in wins]))
    long = pooled.select("ins", "n_enrolled_in_window", F.inline(F.array(*[
        F.struct(F.lit(w).alias("window"), F.col(f"n_any_{w}d").alias("n")) for w in wins])))
    return long.select("ins", "window", "n", "n_enrolled_in_window", ratio("n", "n_enrolled_in_window").alias("pct"))


def time_to_first_claim(rec: DataFrame, cfg: StudyConfig) -> DataFrame:
    """Kaplan-Meier curve of days to first claim per payer and pooled Total, enrolled with follow-up >= 0."""
    e = _report_years(rec, cfg).filter(_enrolled(cfg) & (F.col("followup_days") >= 0))
    per_time = e.groupBy("ins", F.col("any_claim_time").alias("t")).agg(
        F.count_if(F.col("any_claim_event") == 1).cast("long").alias("n_event"),
        F.count_if(F.col("any_claim_event") != 1).cast("long").alias("n_censor"))
    with_total = add_total(per_time, ["t"], ["n_event", "n_censor"])
    curve = survival_from_counts(with_total, ["ins"])
    return curve.select("ins", F.col("t").cast("int"), "n_event", "n_censor", "n_left", "n_at_risk", "surv", "cuminc")


def survival_series(curve: DataFrame, cfg: StudyConfig) -> DataFrame:
    """Plot-ready curve: an origin point per payer, Other hidden, cut at day 365, y = cumulative incidence."""
    shown = curve.filter(F.col("ins").isin("Medicaid", "Commercial", "Total"))
    origin = shown.select("ins").distinct().select("ins", F.lit(-1).alias("t"), F.lit(1.0).alias("surv"), F.lit(0.0).alias("cuminc"))
    pts = shown.select("ins", "t", "surv", "cuminc").unionByName(origin).filter(F.col("t") <= cfg.survival_max_day)
    return pts.withColumn("y", F.col("cuminc"))


def infant_waterfall(rec: DataFrame, cfg: StudyConfig) -> DataFrame:
    """Per birth year: cohort, ever enrolled, enrolled in 12 months, enrolled with a 30-day newborn claim."""
    w = cfg.headline_claim_window
    out = _report_years(rec, cfg).groupBy("birth_year").agg(
        F.count(F.lit(1)).cast("long").alias("n_spine"),
        F.count_if(F.col("days_to_enroll").isNotNull()).cast("long").alias("n_ever_enrolled"),
        F.count_if(_enrolled(cfg)).cast("long").alias("n_enrolled_in_window"),
        F.count_if(_enrolled(cfg) & F.coalesce(F.col("days_to_first_nb_claim") <= w, F.lit(False))).cast("long").alias("n_with_nb_claim"))
    return out.withColumn("pct_enrolled", ratio("n_enrolled_in_window", "n_spine")) \
              .withColumn("pct_claim", ratio("n_with_nb_claim", "n_enrolled_in_window"))


def _months_needed(cfg: StudyConfig) -> Column:
    """Smallest whole number of 30-day months covering ``days_to_enroll`` (NULL stays NULL)."""
    return F.ceil(F.col("days_to_enroll") / F.lit(cfg.month_days)).cast("int")


def enrollment_sweep(rec: DataFrame, cfg: StudyConfig) -> DataFrame:
    """Enrolled infants at each 1-12 month window by year and payer (Total added), with shares."""
    r = _report_years(rec, cfg)
    spine = r.groupBy(F.col("birth_year")).agg(F.count(F.lit(1)).cast("long").alias("n_spine"))
    grouped = r.filter(F.col("ins") != NOT_ENROLLED).withColumn("_need", _months_needed(cfg))
    months = list(range(1, cfg.enroll_months + 1))
    sweep = threshold_sweep(grouped, {"months": ("_need", months)}, ["birth_year", "ins"], count_col="n_enrolled")
    sizes = grouped.groupBy("birth_year", "ins").agg(F.count(F.lit(1)).cast("long").alias("n_in_group"))
    cells = sweep.join(sizes, ["birth_year", "ins"], "inner")
    cells = add_total(cells, ["months", "birth_year"], ["n_in_group", "n_enrolled"])
    final = cells.filter(F.col("months") == cfg.enroll_months).select("birth_year", "ins", F.col("n_enrolled").alias("_final"))
    out = cells.join(spine, "birth_year", "inner").join(final, ["birth_year", "ins"], "left")
    return out.select(F.col("months").cast("int"), F.col("birth_year").cast("int"), "ins", "n_in_group", "n_enrolled",
                      "n_spine", ratio("n_enrolled", "n_spine").alias("pct_of_spine"),
                      ratio("n_enrolled", "_final").alias("pct_of_group_final"))


def enrollment_sweep_wide(sweep: DataFrame, rec: DataFrame, cfg: StudyConfig) -> DataFrame:
    """Enrolled counts at 1, 3, 6, 12 months as columns per year and payer, plus pooled complete years.

    ``n_spine`` of a pooled row counts all infants of those years, whether or
    not the payer occurs in each.
    """
    cols = {m: f"{m}mo" for m in cfg.wide_months}
    wide = (sweep.filter(F.col("months").isin(*cfg.wide_months))
                 .groupBy("birth_year", "ins")
                 .agg(F.max("n_spine").alias("n_spine"),
                      *[F.sum(F.when(F.col("months") == m, F.col("n_enrolled"))).cast("long").alias(c) for m, c in cols.items()]))
    values = ["n_spine", *cols.values()]
    out = add_pooled(wide, "birth_year", cfg.last_complete_year, cfg.first_report_year, values, keys=["ins"])
    total = _report_years(rec, cfg, cfg.last_complete_year).agg(F.count(F.lit(1)).alias("_all"))
    pooled = F.col("birth_year") == cfg.pooled_label
    return out.crossJoin(total).withColumn("n_spine", F.when(pooled, F.col("_all")).otherwise(F.col("n_spine"))) \
              .select("birth_year", "ins", *values)


def enrollment_sweep_pooled(rec: DataFrame, cfg: StudyConfig) -> DataFrame:
    """The enrollment sweep over all complete birth years together, as ratios of sums."""
    r = _report_years(rec, cfg, cfg.last_complete_year)
    grouped = r.filter(F.col("ins") != NOT_ENROLLED).withColumn("_need", _months_needed(cfg))
    sweep = threshold_sweep(grouped, {"months": ("_need", range(1, cfg.enroll_months + 1))}, ["ins"], count_col="n_enrolled")
    cells = add_total(sweep, ["months"], ["n_enrolled"])
    final = cells.filter(F.col("months") == cfg.enroll_months).select("ins", F.col("n_enrolled").alias("_final"))
    out = cells.join(final, "ins").crossJoin(r.agg(F.count(F.lit(1)).alias("n_spine")))
    return out.select(F.col("months").cast("int"), "ins", "n_enrolled", "n_spine", ratio("n_enrolled", "n_spine").alias("pct_of_spine"),
                      ratio("n_enrolled", "_final").alias("pct_of_group_final"))


def enrollment_sensitivity(rec: DataFrame, cfg: StudyConfig) -> DataFrame:
    """Per months 1-12 and birth year (all years, all payers): enrolled share as a one-decimal percentage."""
    r = rec.withColumn("_need", _months_needed(cfg))
    months = list(range(1, cfg.enroll_months + 1))
    sweep = threshold_sweep(r, {"months": ("_need", months)}, ["birth_year"], count_col="n_enrolled")
    spine = rec.groupBy("birth_year").agg(F.count(F.lit(1)).cast("long").alias("n_spine"))
    out = sweep.join(spine, "birth_year", "inner")
    return out.select(F.col("months").cast("int"), F.col("birth_year").cast("int"), "n_enrolled", "n_spine",
                      percent("n_enrolled", "n_spine").alias("pct_enrolled"))


def enrollment_delay(rec: DataFrame, cfg: StudyConfig) -> DataFrame:
    """Complete birth years: days to nearest coverage, capped, in 30-day bins up to 360, by payer."""
    r = (_report_years(rec, cfg, cfg.last_complete_year).filter(F.col("days_to_enroll").isNotNull())
         .withColumn("_d", F.least(F.col("days_to_enroll"), F.lit(cfg.delay_cap_days)))
         .filter(F.col("_d") <= cfg.enroll_window_days))
    out = histogram(r, "_d", by=["ins"], width=cfg.delay_bin_days, out="bin")
    return out.select("ins", "bin", F.col("n").cast("long"))


def claim_sweep(rec: DataFrame, cfg: StudyConfig) -> DataFrame:
    """Every mix of 1-12 enrollment months and claim windows: enrolled infants and those with a newborn claim."""
    r = (_report_years(rec, cfg).filter(F.col("ins") != NOT_ENROLLED)
         .withColumn("_need", _months_needed(cfg)))
    pre = r.groupBy("birth_year", "ins", "_need", "days_to_first_nb_claim").agg(F.count(F.lit(1)).alias("_n"))
    grid = parameter_grid(rec.sparkSession, months=range(1, cfg.enroll_months + 1), claim_window=cfg.claim_windows)
    crossed = pre.crossJoin(F.broadcast(grid))
    enrolled = F.coalesce(F.col("_need") <= F.col("months"), F.lit(False))
    claimed = enrolled & F.coalesce(F.col("days_to_first_nb_claim") <= F.col("claim_window"), F.lit(False))
    cells = crossed.groupBy("months", "claim_window", "birth_year", "ins").agg(
        F.sum(F.when(enrolled, F.col("_n")).otherwise(0)).cast("long").alias("n_enrolled"),
        F.sum(F.when(claimed, F.col("_n")).otherwise(0)).cast("long").alias("n_with_claim"))
    out = add_total(cells, ["months", "claim_window", "birth_year"], ["n_enrolled", "n_with_claim"])
    return out.select(F.col("months").cast("int"), F.col("claim_window").cast("int"), F.col("birth_year").cast("int"),
                      "ins", "n_enrolled", "n_with_claim", ratio("n_with_claim", "n_enrolled").alias("pct_with_claim"))


def claim_sweep_pooled(sweep: DataFrame, cfg: StudyConfig) -> DataFrame:
    """The claim sweep summed over the complete birth years."""
    out = sweep.filter(F.col("birth_year") <= cfg.last_complete_year).groupBy("months", "claim_window", "ins").agg(
        F.sum("n_enrolled").alias("n_enrolled"), F.sum("n_with_claim").alias("n_with_claim"))
    return out.withColumn("pct_with_claim", ratio("n_with_claim", "n_enrolled"))


def claim_headline(sweep: DataFrame, rec: DataFrame, cfg: StudyConfig) -> DataFrame:
    """The claim sweep at twelve months and the headline window; infants without coverage count under 'Other'."""
    cell = sweep.filter((F.col("months") == cfg.enroll_months) & (F.col("claim_window") == cfg.headline_claim_window)) \
        .select("birth_year", "ins", "n_enrolled", "n_with_claim")
    bare = _report_years(rec, cfg).filter(F.col("ins") == NOT_ENROLLED) \
        .select("birth_year", F.lit("Other").alias("ins"), F.lit(0).alias("n_enrolled"), F.lit(0).alias("n_with_claim")).distinct()
    out = cell.unionByName(bare).groupBy("birth_year", "ins").agg(
        F.sum("n_enrolled").alias("n_enrolled"), F.sum("n_with_claim").alias("n_with_claim"))
    return out.withColumn("pct_with_claim", ratio("n_with_claim", "n_enrolled"))


def claim_cdf(rec: DataFrame, cfg: StudyConfig) -> DataFrame:
    """Complete years: running share of enrolled infants with a newborn claim by each day up to 120."""
    from cohortlens.operators.windows import cumulative_share

    e = _report_years(rec, cfg, cfg.last_complete_year).filter(_enrolled(cfg))
    denom = add_total(e.groupBy("ins").agg(F.count(F.lit(1)).cast("long").alias("_denom")), [], ["_denom"])
    days = F.least(F.col("days_to_first_nb_claim"), F.lit(cfg.delay_cap_days)).cast("int")
    counts = (e.filter(F.col("days_to_first_nb_claim").isNotNull())
               .groupBy("ins", days.alias("days")).agg(F.count(F.lit(1)).cast("long").alias("n")))
    counts = add_total(counts, ["days"], ["n"])
    out = cumulative_share(counts.join(denom, "ins", "inner"), ["ins"], "days", "n", "_denom")
    return out.filter(F.col("days") <= cfg.cdf_max_day).select("ins", "days", "n", "cum_pct")


def newborn_window_counts(rec: DataFrame, cfg: StudyConfig) -> DataFrame:
    """All birth years, enrolled within 365 days: infants and newborn-code claims within each window."""
    e = rec.filter(_enrolled(cfg, cfg.legacy_enroll_window_days))
    return e.groupBy("birth_year", "ins").agg(
        F.count(F.lit(1)).cast("long").alias("n_infants"),
        *[F.sum(f"nb_claim_{w}d").cast("long").alias(f"n_nb_{w}d") for w in cfg.claim_windows])
