"""Language identification by mixture inference over character n-grams.

A document is seen as words drawn from several languages.  Expectation
maximisation estimates each language's share from how likely the n-grams of
every word are in it; a penalised likelihood decides how many languages the
document needs.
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

from cohortlens.llm.toxicity import plain_words
from cohortlens.llm.words import mix, slices, spread

UNKNOWN = "und"
SIZES = (1, 2, 3, 4)
BUCKETS = 1 << 16


@dataclass(frozen=True)
class Languages:
    """Language names and the log probability of each n-gram bucket in each."""

    names: list[str]
    logs: np.ndarray


def grams(distinct: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Word and bucket of every n-gram (1 to 4 bytes, word edges included) of the words."""
    marked = pc.binary_join_element_wise("^", distinct, "$", "").cast(pa.large_binary()) if len(distinct) else pa.array([], pa.large_binary())
    offsets = np.frombuffer(marked.buffers()[1], np.int64)[marked.offset:marked.offset + len(marked) + 1] if len(marked) else np.zeros(1, np.int64)
    data = np.frombuffer(marked.buffers()[2], np.uint8)[offsets[0]:offsets[-1]].astype(np.uint64) if len(marked) else np.zeros(0, np.uint64)
    lengths = np.diff(offsets)
    word, ends = np.repeat(np.arange(len(lengths)), lengths), np.repeat(offsets[1:] - offsets[0], lengths)
    rows, buckets = [], []
    for size in SIZES:
        value = np.full(max(len(data) - size + 1, 0), size, np.uint64)
        for i in range(size):
            value = value * np.uint64(257) + data[i:len(value) + i]
        inside = np.flatnonzero(np.arange(len(value)) + size <= ends[:len(value)])
        rows.append(word[inside])
        buckets.append((mix(value[inside]) % np.uint64(BUCKETS)).astype(np.int64))
    return np.concatenate(rows), np.concatenate(buckets)


def learn(docs: DataFrame, text: str = "text", lang: str = "lang") -> Languages:
    """N-gram statistics of every language over all rows with a text and a language.

    The model has ``BUCKETS`` numbers per language; only these reach the driver.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, text, 16 << 20):
            words = plain_words(part.column(text))
            coded = part.column(lang).dictionary_encode()
            tongue = coded.indices.to_numpy()[words.rows()]
            word, bucket = grams(words.distinct)
            for i, name in enumerate(coded.dictionary.to_pylist()):
                often = np.bincount(words.codes[tongue == i], minlength=len(words.distinct))
                total = np.bincount(bucket, often[word], BUCKETS).astype(np.int64)
                some = np.flatnonzero(total)
                yield pa.RecordBatch.from_arrays([pa.array([name] * len(some), pa.string()), pa.array(some), pa.array(total[some])],
                                                 ["lang", "bucket", "n"])

    known = docs.where(F.col(text).isNotNull() & F.col(lang).isNotNull()).select(text, F.col(lang).alias(lang))
    rows = known.mapInArrow(count, "lang string, bucket long, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow()
    names = sorted(rows.column("lang").unique().to_pylist())
    counts = np.zeros((len(names), BUCKETS))
    if names:
        place = pc.index_in(rows.column("lang").combine_chunks(), value_set=pa.array(names, pa.string())).to_numpy(zero_copy_only=False)
        counts[place, rows.column("bucket").to_numpy()] = rows.column("n").to_numpy()
    return Languages(names, np.log((counts + 0.5) / (counts.sum(1, keepdims=True) + 0.5 * BUCKETS)).T.astype(np.float32))


def shares(likely: np.ndarray, bounds: np.ndarray, start: np.ndarray, rounds: int) -> tuple[np.ndarray, np.ndarray]:
    """Expectation maximisation from the shares in ``start``; the final shares and log likelihood of each document.

    ``likely`` holds log likelihoods per word and language; every document has a word.
    """
    top = likely.max(1, keepdims=True)
    p, lengths, pi = np.exp(likely - top), np.diff(bounds), start
    for _ in range(rounds):
        joint = p * np.repeat(pi, lengths, 0)
        pi = np.add.reduceat(joint / np.maximum(joint.sum(1, keepdims=True), 1e-30), bounds[:-1], 0) / lengths[:, None]
    fit = np.log(np.maximum((p * np.repeat(pi, lengths, 0)).sum(1), 1e-30)) + top[:, 0]
    return pi, np.add.reduceat(fit, bounds[:-1])


def mixture(likely: np.ndarray, bounds: np.ndarray, penalty: float, rounds: int) -> np.ndarray:
    """Language shares of each document for the number of languages with the best penalised likelihood."""
    n, k = len(bounds) - 1, likely.shape[1]
    full, _ = shares(likely, bounds, np.full((n, k), 1 / k, np.float32), rounds)
    rank = np.argsort(np.argsort(-full, 1, kind="stable"), 1, kind="stable")
    lengths = np.diff(bounds)
    best = (rank == 0).astype(np.float32)
    score = np.add.reduceat((likely * np.repeat(best, lengths, 0)).sum(1), bounds[:-1])
    for size in range(2, k + 1):
        open_ = np.flatnonzero((full * (rank == size - 1)).sum(1) > 0.005)
        if not len(open_):
            break
        some = np.where(rank[open_] < size, full[open_], 0)
        inner = np.concatenate([[0], np.cumsum(lengths[open_])])
        pi, fit = shares(likely[spread(bounds[open_], lengths[open_])], inner, some / some.sum(1, keepdims=True), rounds)
        fit -= penalty * (size - 1) * np.log(lengths[open_] + 1)
        better = fit > score[open_]
        best[open_[better]], score[open_[better]] = pi[better], fit[better]
    return best


def identify(docs: DataFrame, model: Languages, text: str = "text", penalty: float = 3.0, rounds: int = 8,
             keep_text: bool = True) -> DataFrame:
    """Add ``lang_pred``, its share ``score`` and ``languages`` (all languages with their shares) to every row.

    Whole texts are read.  A null text, one without a letter, and any text
    under a model without languages are ``und`` with score 0.  Columns with the
    names of added ones are replaced.
    """
    docs = docs.drop("lang_pred", "score", "languages")
    fields = [f for f in docs.schema.fields if keep_text or f.name != text]
    k = len(model.names)

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, text, max(1 << 16, (32 << 20) // max(k, 4))):
            words = plain_words(part.column(text))
            pi = np.zeros((part.num_rows, k), np.float32)
            lettered = pc.fill_null(pc.match_substring_regex(part.column(text), r"\p{L}"), False).to_numpy(zero_copy_only=False)
            rows = np.flatnonzero(lettered & (np.diff(words.bounds) > 0))
            if len(rows) and k:
                word, bucket = grams(words.distinct)
                by_word = np.stack([np.bincount(word, model.logs[bucket, i], len(words.distinct)) for i in range(k)], 1).astype(np.float32)
                lengths = np.diff(words.bounds)[rows]
                likely = by_word[words.codes[spread(words.bounds[rows], lengths)]]
                pi[rows] = mixture(likely, np.concatenate([[0], np.cumsum(lengths)]), penalty, rounds)
            sure = pi.max(1, initial=0)
            names = pa.array([*model.names, UNKNOWN]).take(pa.array(np.where(sure > 0, pi.argmax(1) if k else 0, k)))
            row, tongue = np.nonzero(pi)
            all_ = pa.MapArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(np.bincount(row, minlength=len(pi)))]), pa.int32()),
                                           pa.array([*model.names, UNKNOWN]).take(pa.array(tongue)), pa.array(pi[row, tongue].astype(np.float64)))
            yield pa.RecordBatch.from_arrays([*(part.column(f.name) for f in fields), names, pa.array(np.minimum(sure, 1).astype(np.float64)), all_],
                                             [*(f.name for f in fields), "lang_pred", "score", "languages"])

    added = T._parse_datatype_string("lang_pred string, score double, languages map<string,double>").fields
    return docs.mapInArrow(label, T.StructType([*fields, *added]))
