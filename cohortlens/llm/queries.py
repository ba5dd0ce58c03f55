"""The corpus operators applied to the tables of a folder, one function per result."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm import byte_passages, language_mixture, lexical_ranking, metric_tree, near_duplicates, packing, quality_rules, repeated_passages, token_counts, toxicity, word_table
from cohortlens.llm.tables import read, stored


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def words_digest(text: str) -> Column:
    """SHA-256 of the words of a text joined by single spaces."""
    return F.sha2(F.btrim(F.regexp_replace(F.coalesce(text, F.lit("")), quality_rules.BREAK, " "), F.lit(" ")), 256)


def cut_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words per document, words removed as repeats of earlier documents, and a digest of the rest."""
    cut = repeated_passages.remove_repeated(read(spark, folder, "documents").select("doc_id", "text"))
    return cut.select("doc_id", "n_words", "n_removed", words_digest("text").alias("kept_sha256"), "removed")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every piece of every tokenised document with its place in a training sequence of 4096 ids."""
    pieces = packing.token_pieces(read(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"), end_id=1)
    return packing.pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of every document and whether the quality rules keep it."""
    judged = quality_rules.judge(read(spark, folder, "documents").select("doc_id", "lang", "source", "text"), keep_text=False)
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Length and digests of every document's byte-level token ids and of the text decoded from them."""
    coded = word_table.encode(read(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"))
    return coded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five embeddings with the greatest integer inner product for every fiftieth one."""
    rows = read(spark, folder, "embeddings")
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    vectors = stored(rows.where(sound).select(
        F.col("vec_id").alias("id"), F.transform("embedding", lambda x: F.floor(256 * x.cast("double"))).alias("vector")), "whole-vectors")
    found = metric_tree.top_k(vectors, vectors.where(F.col("id") % 50 == 0))
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def token_length_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Documents per exact token length, with the sums that price every context limit."""
    lengths = token_counts.token_lengths(read(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"))
    return token_counts.length_histogram(lengths)


def toxicity_model(spark: SparkSession, folder: str, max_labels: int = 20_000) -> toxicity.Model:
    """The severity model learned from labelled documents of a folder.

    ``max_labels`` bounds the labels used (by hash of the document id), so that
    they can be broadcast and no text is shuffled.
    """
    labels = read(spark, folder, "labels").where("doc_id IS NOT NULL AND toxic IS NOT NULL")
    share = 0.95 * max_labels / max(labels.count(), 1)
    if share < 0.95:
        labels = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int(share * (1 << 30)))
    some = labels.select("doc_id", (F.col("toxic") == 1).alias("toxic")).limit(max_labels)
    return toxicity.fit(stored(read(spark, folder, "documents").select("doc_id", "text").join(F.broadcast(some), "doc_id"), "labelled"))


def toxicity_grades(spark: SparkSession, folder: str) -> DataFrame:
    """Expected severity of every document and whether it counts as toxic."""
    return toxicity.severity(read(spark, folder, "documents").select("doc_id", "text"), toxicity_model(spark, folder), keep_text=False)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's main language, learned from two thirds of the documents."""
    held_out = F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(3)) == 1, F.lit(False))
    docs = read(spark, folder, "documents")
    model = language_mixture.learn(docs.where(~held_out))
    named = language_mixture.identify(docs.select("doc_id", "text"), model, keep_text=False)
    return named.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "languages")


def duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate class and number of links of every document."""
    return near_duplicates.near_duplicates(read(spark, folder, "documents"))


def documents_for_items(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that share most with each benchmark item."""
    found = lexical_ranking.rank_documents(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
    return found.select(F.col("item").alias("item_id"), "rank", F.col("doc").alias("doc_id"), "score")


def cut_repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes per document, bytes and stretches removed as repeats of earlier documents, and a digest of the rest."""
    cut = byte_passages.remove_repeated_bytes(read(spark, folder, "documents").select("doc_id", "text"))
    return cut.select("doc_id", "n_bytes", "n_removed", F.size("removed").cast("long").alias("n_spans"),
                      F.sha2(F.coalesce("text", F.lit(b"")), 256).alias("kept_sha256"))
