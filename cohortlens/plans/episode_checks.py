"""Checks of delivery episodes: wider gap tolerances and exclusion lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.config import StudyConfig
from cohortlens.functions.numeric import ratio
from cohortlens.operators.aggregates import add_total, fold_category
from cohortlens.operators.joins import match_codes
from cohortlens.plans.deliveries import summarise_episodes
from cohortlens.plans.postpartum import one_per_episode

# The exclusion lists, each with its bit.
EXCLUSIONS = {"delivery_multiples_excl": 1, "fetal_loss_excl": 2}


def tolerance_sweep(rows: DataFrame, cfg: StudyConfig) -> DataFrame:
    """Episodes, persons and implausibly short intervals under each gap tolerance of the study.

    ``rows`` are labelled with the episodes of the narrowest tolerance.  Wider
    ones only join neighbouring episodes: one scan finds how far each lies from
    all that went before, and an episode begins wherever that exceeds the
    tolerance.  A person's episodes are bounded by the calendar.
    """
    by_person = Window.partitionBy("pers_id").orderBy("episode_id")
    before = F.max("episode_end").over(by_person.rowsBetween(Window.unboundedPreceding, -1))
    fine = summarise_episodes(rows).withColumn("_apart", F.datediff("episode_start", before))
    # All tolerances are numbered in one scan, before the rows are repeated for each.
    so_far = by_person.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    number = lambda gap: F.sum(F.coalesce(F.col("_apart") > gap, F.lit(True)).cast("int")).over(so_far)
    numbered = fine.select("pers_id", "episode_start", "cpt_dos_min", "baby_count", F.array(*map(number, cfg.episode_tolerances)).alias("_numbers"))
    tolerances = F.array(*map(F.lit, cfg.episode_tolerances))
    each = numbered.select("pers_id", "episode_start", "cpt_dos_min", "baby_count", F.explode(F.arrays_zip(tolerances.alias("gap_days"), F.col("_numbers").alias("_wide"))).alias("_each"))
    wide = each.select("*", "_each.*").groupBy("gap_days", "pers_id", "_wide").agg(F.coalesce(F.min("cpt_dos_min"), F.min("episode_start")).alias("delivery_dt"),
                                                     F.max("baby_count").alias("baby_count")) \
        .where(F.year("delivery_dt").between(cfg.first_report_year, cfg.last_report_year))
    apart = F.datediff("delivery_dt", F.lag("delivery_dt").over(Window.partitionBy("gap_days", "pers_id").orderBy("delivery_dt")))
    persons = wide.withColumn("_interval", apart).groupBy("gap_days", "pers_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("baby_count").alias("babies"), F.count("_interval").alias("intervals"),
        F.count_if(F.col("_interval") < cfg.min_delivery_gap_days).alias("short"))
    sums = persons.groupBy("gap_days").agg(
        F.count(F.lit(1)).alias("n_persons"), F.sum("n").alias("n_episodes"), F.sum("babies").alias("n_babies"),
        F.sum("intervals").alias("n_intervals"), F.sum("short").alias("n_short"))
    return sums.withColumn("pct_short", ratio("n_short", "n_intervals"))


def excluded_claims(med_dx: DataFrame, codes: DataFrame) -> DataFrame:
    """Claims with a diagnosis on an exclusion list: ``lists`` has the bit of each such list."""
    bit = F.create_map(*(F.lit(x) for pair in EXCLUSIONS.items() for x in pair))
    listed = codes.where(F.col("tab").isin(*EXCLUSIONS) & (F.col("code_type") == "ICD-10-CM")).groupBy("code").agg(F.bit_or(bit[F.col("tab")]).alias("lists"))
    found = match_codes(med_dx.select("pers_id", "clm_id", "dx").where("clm_id IS NOT NULL"), "dx", listed)
    return found.groupBy("pers_id", "clm_id").agg(F.bit_or("lists").alias("lists"))


def delivery_exclusions(episodes: DataFrame, claim_rows: DataFrame, med_dx: DataFrame, codes: DataFrame) -> DataFrame:
    """Episodes on each exclusion list and on neither, by delivery year and payer with Total.

    An episode is on a list if any of its claims has a diagnosis of that list.
    """
    claims = claim_rows.select("pers_id", "episode_id", "clm_id").distinct()
    lists = claims.join(excluded_claims(med_dx, codes), ["pers_id", "clm_id"]).groupBy("pers_id", "episode_id").agg(F.bit_or("lists").alias("lists"))
    marked = one_per_episode(episodes).join(lists, ["pers_id", "episode_id"], "left").withColumn("lists", F.coalesce("lists", F.lit(0)))
    on = lambda name: F.count_if(F.col("lists").bitwiseAND(EXCLUSIONS[name]) > 0)
    counts = marked.groupBy("delivery_year", "ins").agg(
        F.count(F.lit(1)).alias("n_episodes"), on("delivery_multiples_excl").alias("n_multiples"), on("fetal_loss_excl").alias("n_fetal_loss"),
        F.count_if(F.col("lists") == 0).alias("n_kept"))
    values = ["n_episodes", "n_multiples", "n_fetal_loss", "n_kept"]
    return add_total(fold_category(counts, ["delivery_year"], values), ["delivery_year"], values)
