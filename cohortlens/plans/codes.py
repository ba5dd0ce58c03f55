"""Code lists and the official birth benchmark: loading, cleaning, typing and checking."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.text import clean_names, clean_text_columns
from cohortlens.operators.predicates import strict_int
from cohortlens.schemas import VITAL_STATS, conform
from cohortlens.sources.lookups import check_key
from cohortlens.sources.sheets import stack_sheets

CODE_LIST_COLUMNS = ["tab", "code_type", "code", "description", "baby_count", "source_sheet"]


def build_code_list(sheets: DataFrame | dict[str, DataFrame]) -> DataFrame:
    """Clean raw code sheets into the typed code list.

    ``sheets`` is either one frame per tab, or an already stacked frame with a
    ``sheet`` column naming the tab.  Column names become snake_case, every
    text column is cleaned (ASCII folding, space normalisation, trim) and
    ``baby_count`` is read as a number truncated to an integer; the call fails
    if a non-NULL baby count is not a number.
    """
    if isinstance(sheets, dict):
        stacked = stack_sheets(sheets)
    else:
        stacked = clean_names(sheets)
        if "source_sheet" not in stacked.columns:
            stacked = stacked.withColumnRenamed("sheet", "source_sheet")
    stacked = clean_names(stacked)
    for col in CODE_LIST_COLUMNS:
        if col not in stacked.columns:
            stacked = stacked.withColumn(col, F.lit(None).cast("string"))
    cleaned = clean_text_columns(stacked.select(*CODE_LIST_COLUMNS))
    return strict_int(cleaned, "baby_count").select(*CODE_LIST_COLUMNS)


def load_benchmark(vital: DataFrame) -> DataFrame:
    """The official births table with its declared integer schema; year must be a non-NULL unique key."""
    typed = conform(vital, VITAL_STATS, "vital_stats")
    return check_key(typed, ["year"])


def benchmark_long(vital: DataFrame, first_year: int = 2019, last_year: int = 2025) -> DataFrame:
    """Births by year in the study's payer buckets: Medicaid, Commercial (private), Other, Total.

    Other is self-pay plus other plus unknown; Total is the stored total.
    """
    v = vital.filter(F.col("year").between(first_year, last_year))
    other = F.col("self_pay").cast("long") + F.col("other").cast("long") + F.col("unknown_or_not_stated").cast("long")
    buckets = F.array(
        F.struct(F.lit("Medicaid").alias("ins"), F.col("medicaid").cast("long").alias("vital_n")),
        F.struct(F.lit("Commercial").alias("ins"), F.col("private_insurance").cast("long").alias("vital_n")),
        F.struct(F.lit("Other").alias("ins"), other.alias("vital_n")),
        F.struct(F.lit("Total").alias("ins"), F.col("total").cast("long").alias("vital_n")),
    )
    return v.select(F.col("year").cast("int").alias("year"), F.inline(buckets))


def code_list_profile(codes: DataFrame) -> DataFrame:
    """Rows per list and baby count (NULL a group of its own), to check a load."""
    return codes.groupBy("tab", "baby_count").agg(F.count(F.lit(1)).alias("n_rows"))
