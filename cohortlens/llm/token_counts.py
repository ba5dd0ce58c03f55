"""Exact length histogram of a tokenised corpus and what it says about every context limit."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.llm.tables import stored
from cohortlens.llm.word_table import cut_words, worker_tokenizer
from cohortlens.llm.words import slices


def token_lengths(docs: DataFrame, tokenizer: str, text: str = "text") -> DataFrame:
    """One row per document with ``n_tokens``, by the byte-level vocabulary in the tokenizers file.

    Each distinct word of a slice of the table is encoded once.  Special tokens
    written in a text count as such.  A null text has no tokens.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        library = worker_tokenizer(tokenizer)
        for part in slices(batches, text, 16 << 20):
            words, sizes = cut_words(part.column(text)), []
            for at in range(0, len(words.distinct), 5_000):
                sizes += [len(found.ids) for found in library.encode_batch_fast(words.distinct.slice(at, 5_000).to_pylist(), add_special_tokens=False)]
            ends = np.concatenate([[0], np.cumsum(np.array(sizes, np.int64)[words.codes])])[words.bounds]
            yield pa.RecordBatch.from_arrays([pa.array(np.diff(ends))], ["n_tokens"])

    return docs.select(text).mapInArrow(count, "n_tokens long")


def length_histogram(lengths: DataFrame, step: int = 128) -> DataFrame:
    """Documents per exact length, with sums that answer questions on any context limit.

    For each ``n_tokens`` L that occurs: ``n_docs`` of that length,
    ``docs_from`` and ``tokens_from`` (documents of at least L tokens and their
    tokens), ``share_below`` (share of documents shorter than L, which gives
    quantiles) and ``truncated_total`` (tokens left if every document is cut to
    L).  For a limit between two lengths, take the next greater length M:
    ``truncated_total(M) - (M - limit) * docs_from(M)``.

    Suffix sums run within ranges of ``step`` lengths and over the totals of the
    ranges, so no task sorts the whole histogram.
    """
    exact = stored(lengths.groupBy("n_tokens").agg(F.count("*").alias("n_docs")), "lengths") \
        .withColumn("_range", F.floor(F.col("n_tokens") / step))
    ranges = exact.groupBy("_range").agg(F.sum("n_docs").alias("_docs"), F.sum(F.col("n_docs") * F.col("n_tokens")).alias("_tokens"))
    after = Window.orderBy(F.desc("_range")).rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.select(
        F.col("_range").alias("_of"), F.coalesce(F.sum("_docs").over(after), F.lit(0)).alias("_docs_after"),
        F.coalesce(F.sum("_tokens").over(after), F.lit(0)).alias("_tokens_after"),
        F.sum("_docs").over(Window.orderBy(F.desc("_range")).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("_all"),
        F.sum("_tokens").over(Window.orderBy(F.desc("_range")).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("_all_tokens"))
    inside = Window.partitionBy("_range").orderBy(F.desc("n_tokens")).rowsBetween(Window.unboundedPreceding, 0)
    summed = exact.withColumn("_d", F.sum("n_docs").over(inside)) \
        .withColumn("_t", F.sum(F.col("n_docs") * F.col("n_tokens")).over(inside)) \
        .join(ranges, F.col("_range") == F.col("_of"))
    docs_from, tokens_from = F.col("_d") + F.col("_docs_after"), F.col("_t") + F.col("_tokens_after")
    return summed.select(
        "n_tokens", "n_docs", docs_from.alias("docs_from"), tokens_from.alias("tokens_from"),
        (1 - docs_from / F.col("_all")).alias("share_below"),
        (F.col("_all_tokens") - tokens_from + F.col("n_tokens") * docs_from).alias("truncated_total"))
