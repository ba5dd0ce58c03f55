"""Report tables over delivery episodes: attrition, date sources, counts, durations, gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.config import StudyConfig
from cohortlens.functions.numeric import band, band_rank, ratio
from cohortlens.operators.aggregates import add_total, count_of_counts, fold_category
from cohortlens.operators.windows import event_gaps, share

ATTRITION_STEPS = [
    "1. Delivery code hits (any age, incl. infant claims)",
    "2. Joined to claim dates in medical_adj",
    "3. Age 12-50 at service, or no DOB on file",
    "4. Collapsed into an episode",
    "5. Episode dated within the analysis years",
]

DURATION_MEASURES = ["LOS (discharge - admit)", "CPT span (max - min)", "Episode length"]

CPT_POSITIONS = ["CPT before admission", "CPT after discharge", "CPT within the stay"]

GAP_BAND_LABELS = ["Under 30 days", "30-89 days", "90-179 days", "180-269 days", "270+ days"]


def delivery_attrition(stages: list[DataFrame]) -> DataFrame:
    """Distinct persons at each build step, the drop from the previous step and the share of step 1 kept."""
    counts = None
    for num, (label, df) in enumerate(zip(ATTRITION_STEPS, stages), start=1):
        one = df.agg(F.count_distinct("pers_id").cast("long").alias("n_persons")).select(
            F.lit(num).alias("step_num"), F.lit(label).alias("step"), "n_persons")
        counts = one if counts is None else counts.unionByName(one)
    w = Window.orderBy("step_num")
    first = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return counts.select(F.col("step_num").cast("int"), "step", "n_persons",
                         (F.lag("n_persons").over(w) - F.col("n_persons")).cast("long").alias("dropped"),
                         ratio(F.col("n_persons"), F.first("n_persons").over(first)).alias("pct_kept"))


def date_source_mix(episodes: DataFrame) -> DataFrame:
    """Per delivery year: episodes dated by a procedure line and by diagnosis only, with the procedure share."""
    out = episodes.groupBy(F.col("delivery_year").alias("year")).agg(
        F.count_if(F.col("delivery_dt_src") == "cpt").cast("long").alias("cpt"),
        F.count_if(F.col("delivery_dt_src") == "diagnosis").cast("long").alias("diagnosis"))
    return out.withColumn("pct_cpt", ratio(F.col("cpt"), F.col("cpt") + F.col("diagnosis")))


def delivery_report(counts: DataFrame) -> DataFrame:
    """Delivery counts with Not Enrolled folded into Other and a Total row per year."""
    values = ["n_mothers", "n_babies", "n_episodes"]
    return add_total(fold_category(counts, ["year"], values), ["year"], values)


def episode_counts(episodes: DataFrame, cfg: StudyConfig) -> DataFrame:
    """Episodes and babies per year and payer without collapsing to person-years, folded, with Total."""
    e = episodes.filter(F.col("delivery_year").between(cfg.first_report_year, cfg.last_report_year))
    grouped = e.groupBy(F.col("delivery_year").alias("year"), "ins").agg(
        F.count(F.lit(1)).cast("long").alias("n_episodes_ep"), F.sum("baby_count").cast("long").alias("n_babies_ep"))
    values = ["n_episodes_ep", "n_babies_ep"]
    return add_total(fold_category(grouped, ["year"], values), ["year"], values)


def duration_histogram(episodes: DataFrame, cfg: StudyConfig) -> DataFrame:
    """Length of stay, procedure span and episode length, capped at 21 days; shares before hiding negatives."""
    los = F.when(F.col("admit_dt").isNotNull() & F.col("discharge_dt").isNotNull(), F.datediff("discharge_dt", "admit_dt"))
    span = F.when(F.col("cpt_dos_min").isNotNull() & F.col("cpt_dos_max").isNotNull(), F.datediff("cpt_dos_max", "cpt_dos_min"))
    measures = F.array(
        F.struct(F.lit(DURATION_MEASURES[0]).alias("measure"), los.alias("v"), F.lit(True).alias("keep")),
        F.struct(F.lit(DURATION_MEASURES[1]).alias("measure"), span.alias("v"), F.lit(True).alias("keep")),
        F.struct(F.lit(DURATION_MEASURES[2]).alias("measure"), F.col("episode_len_days").alias("v"), F.lit(False).alias("keep")),
    )
    long = episodes.select(F.inline(measures)).filter(F.col("v").isNotNull() | ~F.col("keep"))
    cap = cfg.duration_cap_days
    counts = long.groupBy("measure", F.least(F.col("v"), F.lit(cap)).cast("int").alias("days")).agg(
        F.count(F.lit(1)).cast("long").alias("n"))
    return share(counts, "n", ["measure"]).filter(F.col("days") >= 0)


def duration_summary(histogram: DataFrame) -> DataFrame:
    """Per measure after dropping negative values: episodes and shares at 0, up to 3, and 7+ days."""
    h = histogram.filter(F.col("days") >= 0)
    out = h.groupBy("measure").agg(
        F.sum("n").cast("long").alias("n_episodes"),
        F.sum(F.when(F.col("days") == 0, F.col("n")).otherwise(0)).alias("_z"),
        F.sum(F.when(F.col("days") <= 3, F.col("n")).otherwise(0)).alias("_le3"),
        F.sum(F.when(F.col("days") >= 7, F.col("n")).otherwise(0)).alias("_ge7"))
    return out.select("measure", "n_episodes", ratio("_z", "n_episodes").alias("pct_0_days"),
                      ratio("_le3", "n_episodes").alias("pct_le_3"), ratio("_ge7", "n_episodes").alias("pct_ge_7"))


def cpt_position(episodes: DataFrame) -> DataFrame:
    """Where the first procedure date falls relative to the stay (bounds inclusive), with shares."""
    e = episodes.filter(F.col("admit_dt").isNotNull() & F.col("discharge_dt").isNotNull() & F.col("cpt_dos_min").isNotNull())
    pos = (F.when(F.col("cpt_dos_min") < F.col("admit_dt"), CPT_POSITIONS[0])
            .when(F.col("cpt_dos_min") > F.col("discharge_dt"), CPT_POSITIONS[1]).otherwise(CPT_POSITIONS[2]))
    counts = e.groupBy(pos.alias("position")).agg(F.count(F.lit(1)).cast("long").alias("n_episodes"))
    return share(counts, "n_episodes")


def episodes_per_person(episodes: DataFrame) -> DataFrame:
    """Persons by number of episode rows, exact and with six or more top-coded, with shares."""
    per = episodes.groupBy("pers_id").agg(F.count(F.lit(1)).alias("n_ep"))
    exact = per.groupBy(F.col("n_ep").cast("string").alias("n_ep_label")).agg(F.count(F.lit(1)).cast("long").alias("n_persons"))
    banded = per.groupBy(F.when(F.col("n_ep") >= 6, "6+").otherwise(F.col("n_ep").cast("string")).alias("n_ep_label")) \
                .agg(F.count(F.lit(1)).cast("long").alias("n_persons"))
    both = exact.withColumn("form", F.lit("exact")).unionByName(banded.withColumn("form", F.lit("banded")))
    return share(both, "n_persons", ["form"]).select("form", "n_ep_label", "n_persons", "pct")


def episodes_per_person_year(episodes: DataFrame) -> DataFrame:
    """Person-years by number of episode rows, with shares."""
    counts = count_of_counts(episodes, ["pers_id", "delivery_year"], size_col="n_ep", count_col="n_person_years")
    return share(counts.select(F.col("n_ep").cast("long"), F.col("n_person_years").cast("long")), "n_person_years")


def delivery_gaps(episodes: DataFrame, cfg: StudyConfig, cpt_only: bool = False) -> DataFrame:
    """Histogram of days between a person's consecutive delivery dates, capped.

    With ``cpt_only`` the diagnosis-dated episodes are removed before gaps are
    taken, so they neither break nor create a gap.
    """
    e = episodes.filter(F.col("delivery_dt_src") == "cpt") if cpt_only else episodes
    gaps = event_gaps(e.select("pers_id", "delivery_dt"), "pers_id", "delivery_dt", out="gap")
    return gaps.groupBy(F.least(F.col("gap"), F.lit(cfg.gap_cap_days)).cast("int").alias("gap_days")) \
               .agg(F.sum("n").cast("long").alias("n"))


def gap_bands(gaps: DataFrame, cfg: StudyConfig) -> DataFrame:
    """Gaps in five bands ending at the shortest plausible gap between deliveries, with shares."""
    edges = [30, 90, 180, cfg.min_delivery_gap_days]
    labels = GAP_BAND_LABELS[:-1] + [f"{cfg.min_delivery_gap_days}+ days"]
    counts = gaps.groupBy(band_rank("gap_days", edges).cast("int").alias("band_rank"),
                          band("gap_days", edges, labels).alias("band")).agg(F.sum("n").cast("long").alias("n_intervals"))
    return share(counts, "n_intervals").select("band_rank", "band", "n_intervals", "pct")


def gap_comparison(all_gaps: DataFrame, cpt_gaps: DataFrame, cfg: StudyConfig) -> DataFrame:
    """Shares of each gap within its series, cut at 365 days and summed in 7-day bins."""
    both = (all_gaps.withColumn("series", F.lit("All episodes"))
            .unionByName(cpt_gaps.withColumn("series", F.lit("CPT-dated only"))))
    shared = share(both, "n", ["series"], out="_share").filter(F.col("gap_days") <= cfg.gap_compare_max_days)
    bin_ = (F.floor(F.col("gap_days") / cfg.gap_bin_days) * cfg.gap_bin_days).cast("int")
    return shared.groupBy("series", bin_.alias("bin")).agg(F.sum("_share").alias("pct"))
