"""From raw documents to packed training sequences, one stored stage after another."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm import near_duplicates, packing, quality_rules, queries, repeated_passages, toxicity
from cohortlens.llm.tables import read, stored, unused


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return quality_rules.judge(docs).where("kept").select(docs.columns)


def keep_civil(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents; the model learns from the folder's labels."""
    return toxicity.severity(docs, queries.toxicity_model(spark, sf_dir)).where("NOT toxic").select(docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id of each near-duplicate class.

    Rows are compared by number, so that rows without an id, or with the same
    one, are judged by their own texts.  A stored table gives its rows the same
    numbers each time it is read.
    """
    [row] = unused(docs, "row")
    numbered = docs.withColumn(row, F.monotonically_increasing_id())
    classes = near_duplicates.near_duplicates(numbered, key=row).where("n_links > 0").select(row, "class_id")
    linked = stored(classes.join(numbered.select(row, "doc_id"), row), "linked")
    firsts = linked.groupBy("class_id").agg(F.min(F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", row)).alias("first"))
    others = stored(linked.join(firsts.select(F.col(f"first.{row}").alias(row)), row, "left_anti").select(row), "others")
    return numbered.join(others, row, "left_anti").select(docs.columns)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages that an earlier document has; texts left without words go."""
    cut = repeated_passages.remove_repeated(docs).where("n_words > n_removed")
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and place them in sequences of 4096 ids."""
    return packing.pack(packing.token_pieces(docs, queries.tokenizer_file("word_bpe_49k.json"), end_id=1))


STAGES = [
    ("quality rules", keep_good),
    ("toxicity", keep_civil),
    ("near duplicates", keep_one_of_each),
    ("repeated passages", cut_repeats),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each stage's result is stored and read by the next."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
