"""Toxicity as an expected severity grade, by cumulative-link ordinal regression on words.

The model is P(grade > k) = sigmoid(w . x - t_k) with one weight per word and
one threshold per step between grades.  x says which of the telling words a
document holds, wherever they stand in it.  In a text longer than usual, a word
that other documents hold too counts in full only if it comes up once per usual
length, as any long text holds some of these words by chance.  Word statistics cover every
labelled document given; the weights are fitted on a bounded sample of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlens.llm.words import Words, slices, split_words

# Lengths of word beginnings that serve as features, so that inflected and compound forms count too.
BEGINNINGS = (4, 5, 7)
# Words in a text of usual length.
USUAL = 250
EDGES = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~¡¿«»“”‘’…–—"


@dataclass(frozen=True)
class Model:
    """Telling words, which of them documents that are not toxic hold too, their weights and the ascending thresholds between grades."""

    words: list[str]
    shared: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def above(self, rows: np.ndarray, features: np.ndarray, strengths: np.ndarray, parts: np.ndarray) -> np.ndarray:
        """P(grade > k) for each row, from the features that the rows hold.

        A row that is one of several ``parts`` of a text has that part of the odds to begin with.
        """
        score = np.bincount(rows, self.weights[features] * strengths, len(parts)) - np.log(parts)
        return 1 / (1 + np.exp(self.thresholds - score[:, None]))


def plain_words(texts: pa.Array) -> Words:
    """Words in lower case without the signs around them."""
    words = split_words(texts)
    coded = pc.utf8_trim(pc.utf8_lower(words.distinct), characters=EDGES).dictionary_encode()
    return Words(coded.indices.to_numpy()[words.codes] if len(words.codes) else words.codes, words.bounds, coded.dictionary)


def readings(distinct: pa.Array) -> Iterator[pa.Array]:
    """What a word can be recognised by: itself and the beginnings of longer words, marked with ``*``."""
    yield distinct
    sizes = pc.utf8_length(distinct)
    for size in BEGINNINGS:
        starts = pc.binary_join_element_wise(pc.utf8_slice_codeunits(distinct, 0, size), "*", "")
        yield pc.if_else(pc.greater(sizes, size), starts, pa.scalar(None, pa.string()))


def in_stretches(words: Words) -> Iterator[tuple[np.ndarray, Words]]:
    """Texts cut into stretches of usual length, and once more half a stretch later; with the row of each stretch."""
    sizes = np.diff(words.bounds)
    parts = np.maximum(sizes // USUAL, 1)
    for late in (0, 1):  # the later cuts halve the first and the last stretch
        n = parts + late * (parts > 1)
        row = np.repeat(np.arange(len(sizes)), n)
        place = np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)
        place = np.where((n > parts)[row], np.maximum(place - 0.5, 0), place)
        starts = words.bounds[row] + (place * sizes[row] / parts[row]).astype(np.int64)
        yield row, Words(words.codes, np.append(starts, words.bounds[-1]), words.distinct)


def present(words: Words, features: pa.Array, shared: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Row, feature and strength (up to 1) of each feature that a row holds; different words with features per row."""
    width = max(len(features), 1)
    pairs, marked = [np.zeros(0, np.int64)], np.zeros(len(words.distinct), bool)
    for kind in readings(words.distinct):
        found = pc.fill_null(pc.index_in(kind, value_set=features, skip_nulls=True), -1).to_numpy(zero_copy_only=False)
        marked |= found >= 0
        at = np.flatnonzero((found >= 0)[words.codes])
        pairs.append(words.rows()[at].astype(np.int64) * width + found[words.codes[at]])
    pairs, often = np.unique(np.concatenate(pairs), return_counts=True)
    strength = np.where(shared[pairs % width], np.minimum(1, often / np.maximum(1, np.diff(words.bounds) / USUAL)[pairs // width]), 1)
    at = np.flatnonzero(marked[words.codes])
    different = np.unique(words.rows()[at].astype(np.int64) * max(len(marked), 1) + words.codes[at]) // max(len(marked), 1)
    return pairs // width, pairs % width, strength, np.bincount(different, minlength=len(words.bounds) - 1)


def telling_words(labelled: DataFrame, toxic: str, text: str = "text", least: int = 5, n_words: int = 500) -> list[tuple[str, bool]]:
    """The words and beginnings whose presence speaks most for a toxic document, by likelihood ratio.

    Each comes with whether documents that are not toxic hold it too.  All of ``labelled`` counts; callers may pass a sample.  A feature must occur in ``least`` toxic
    documents and be at least three times as common in toxic ones as in others.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, text, 16 << 20):
            words = plain_words(part.column(text))
            bad = part.column(toxic).to_numpy(zero_copy_only=False).astype(bool)
            for kind in readings(words.distinct):
                coded = kind.dictionary_encode()
                n = len(coded.dictionary)
                if not n:
                    continue
                codes = pc.fill_null(coded.indices, -1).to_numpy(zero_copy_only=False)[words.codes]
                at = np.flatnonzero(codes >= 0)
                row, code = np.divmod(np.unique(words.rows()[at].astype(np.int64) * n + codes[at]), n)
                inside, outside = (np.bincount(code[m], minlength=n) for m in (bad[row], ~bad[row]))
                yield pa.RecordBatch.from_arrays([coded.dictionary, pa.array(inside), pa.array(outside)], ["word", "inside", "outside"])

    totals = labelled.agg(F.count_if(F.col(toxic)), F.count_if(~F.col(toxic))).first()
    bad, good = max(totals[0], 1), max(totals[1], 1)
    rows = labelled.select(text, toxic).mapInArrow(count, "word string, inside long, outside long") \
        .groupBy("word").agg(F.sum("inside").alias("a"), F.sum("outside").alias("b")) \
        .where((F.length("word") > 1) & (F.col("a") >= least) & (F.col("a") * good >= 3 * F.col("b") * bad))
    rate = (F.col("a") + F.col("b")) / (bad + good)
    gain = F.col("a") * F.log(F.col("a") / bad / rate) + F.when(F.col("b") > 0, F.col("b") * F.log(F.col("b") / good / rate)).otherwise(0)
    return [(r.word, r.b > 0) for r in rows.orderBy(gain.desc(), "word").select("word", "b").limit(n_words).collect()]


def fit(labelled: DataFrame, toxic: str = "toxic", text: str = "text", n_grades: int = 4, max_sample: int = 20_000,
        l2: float = 0.3, steps: int = 400) -> Model:
    """Fit the model on documents with a boolean label.

    Labels only say whether a document is toxic.  Its grade is 0 if not, else
    the number of different words in it that speak for toxicity, from 1 to
    ``n_grades - 1``.
    ``max_sample`` bounds the documents that the weights are fitted on (by hash
    of the text); with fewer labels all are used.  Without toxic or without
    other labels, the model calls nothing toxic.
    """
    labelled = labelled.where(F.col(text).isNotNull() & F.col(toxic).isNotNull()).select(text, toxic)
    telling = telling_words(labelled, toxic, text)
    words, shared = [w for w, _ in telling], np.array([b for _, b in telling], bool)
    known = pa.array(words, pa.string())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, text, 16 << 20):
            row, feature, strength, marked = present(plain_words(part.column(text)), known, shared)
            ends = pa.array(np.concatenate([[0], np.cumsum(np.bincount(row, minlength=part.num_rows))]), pa.int32())
            lists = (pa.ListArray.from_arrays(ends, x) for x in (pa.array(feature, pa.int32()), pa.array(strength)))
            yield pa.RecordBatch.from_arrays([part.column(toxic), *lists, pa.array(marked)], ["toxic", "features", "strengths", "marked"])

    n = labelled.count()
    some = labelled if n <= max_sample else labelled.where(F.pmod(F.xxhash64(text), F.lit(1 << 20)) < int((1 << 20) * 0.95 * max_sample / n))
    sample = some.mapInArrow(encode, "toxic boolean, features array<int>, strengths array<double>, marked long").limit(max_sample).collect()
    held = [np.array(r.features, np.int64) for r in sample]
    grade = np.array([r.toxic * min(max(r.marked, 1), n_grades - 1) for r in sample], np.int64)
    if not grade.any() or grade.all() or not words:
        return Model([], np.zeros(0, bool), np.zeros(0), np.full(n_grades - 1, 9.0))
    rows = np.repeat(np.arange(len(held)), [len(f) for f in held])
    strengths = np.concatenate([np.array(r.strengths, float) for r in sample])
    return descend(words, shared, rows, np.concatenate(held), strengths, grade, n_grades, l2, steps)


def descend(words: list[str], shared: np.ndarray, rows: np.ndarray, features: np.ndarray, strengths: np.ndarray, grade: np.ndarray,
            n_grades: int, l2: float, steps: int) -> Model:
    """Maximise the likelihood with adaptive gradient steps; threshold gaps stay positive as exponentials."""
    n, at = len(grade), np.arange(len(grade))
    x = np.concatenate([np.zeros(len(words)), [2.0], np.zeros(n_grades - 2)])
    mean, square = np.zeros_like(x), np.zeros_like(x)
    for step in range(1, steps + 1):
        w, gaps = x[:len(words)], np.exp(x[len(words) + 1:])
        t = x[len(words)] + np.concatenate([[0], np.cumsum(gaps)])
        score = np.bincount(rows, w[features] * strengths, n)
        above = 1 / (1 + np.exp(np.clip(t - score[:, None], -40, 40)))
        edge = np.concatenate([np.ones((n, 1)), above, np.zeros((n, 1))], axis=1)
        slope = edge * (1 - edge)
        p = np.maximum(edge[at, grade] - edge[at, grade + 1], 1e-12)
        by_score = (slope[at, grade] - slope[at, grade + 1]) / p
        by_t = np.zeros((n, n_grades + 1))
        by_t[at, grade] -= slope[at, grade] / p
        by_t[at, grade + 1] += slope[at, grade + 1] / p
        dt = by_t[:, 1:-1].sum(0)
        g = np.concatenate([np.bincount(features, by_score[rows] * strengths, len(words)) - l2 * w, [dt.sum()], np.cumsum(dt[::-1])[::-1][1:] * gaps]) / n
        mean, square = 0.9 * mean + 0.1 * g, 0.99 * square + 0.01 * g * g
        x += 0.1 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-9)
    return Model(words, shared, x[:len(words)], x[len(words)] + np.concatenate([[0], np.cumsum(np.exp(x[len(words) + 1:]))]))


def severity(docs: DataFrame, model: Model, text: str = "text", cutoff: float = 0.5, keep_text: bool = True) -> DataFrame:
    """Add ``severity`` (expected grade), ``p_toxic`` and ``toxic`` (``p_toxic`` of at least ``cutoff``) to every row.

    Whole texts are read, a stretch of usual length at a time; the worst one
    counts, so that a long text neither hides a toxic passage nor adds up to
    one.  Null and empty texts hold no telling word and get
    the base rate.  Columns with the names of added ones are replaced.
    """
    docs = docs.drop("severity", "p_toxic", "toxic")
    known = pa.array(model.words, pa.string())
    fields = [f for f in docs.schema.fields if keep_text or f.name != text]

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, text, 16 << 20):
            above = np.zeros((part.num_rows, len(model.thresholds)))
            for of, stretches in in_stretches(plain_words(part.column(text))):
                row, feature, strength, _ = present(stretches, known, model.shared)
                np.maximum.at(above, of, model.above(row, feature, strength, np.bincount(of)[of]))
            yield pa.RecordBatch.from_arrays(
                [*(part.column(f.name) for f in fields), pa.array(above.sum(1)), pa.array(above[:, 0]), pa.array(above[:, 0] >= cutoff)],
                [*(f.name for f in fields), "severity", "p_toxic", "toxic"])

    added = T._parse_datatype_string("severity double, p_toxic double, toxic boolean").fields
    return docs.mapInArrow(rate, T.StructType([*fields, *added]))
