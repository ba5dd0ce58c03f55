"""The best documents for each item of a query set, by the rare terms they share with it.

Scores are dense matrix products: a tile of documents, with the impact of each
term in each document, times a tile of items, with the weight of each of their
terms.  Only the vocabulary of the tile's items has columns.  All values are
integers, and a product covers so few terms that no partial sum reaches 2^53,
so double precision gives them exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlens.llm.tables import stored
from cohortlens.llm.words import Words, one_array, slices, split_words

# Each byte of a text as it stands in terms: ASCII letters in lower case, digits and all bytes beyond ASCII stay, others part terms.
BYTES = np.frombuffer(bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256)), np.uint8)
TOP_IMPACT = 1_000_000


class Found(NamedTuple):
    """Row, term and frequency of every item term in some documents, and the terms of each document."""

    row: np.ndarray
    term: np.ndarray
    often: np.ndarray
    n_terms: np.ndarray


def terms_of(texts: pa.Array | pa.ChunkedArray) -> Words:
    """The terms of every text, with repeats; a null text has none."""
    texts = pc.fill_null(one_array(texts), "").cast(pa.large_string())
    if not len(texts) or texts.buffers()[2] is None:
        return split_words(texts)
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = BYTES[np.frombuffer(texts.buffers()[2], np.uint8)[ends[0]:ends[-1]]]
    return split_words(pa.Array.from_buffers(pa.large_string(), len(texts), [None, pa.py_buffer(ends - ends[0]), pa.py_buffer(data)]))


def find_terms(texts: pa.Array, vocabulary: pa.Array) -> Found:
    """Where the terms of ``vocabulary`` occur in the texts."""
    words, width = terms_of(texts), max(len(vocabulary), 1)
    place = pc.fill_null(pc.index_in(words.distinct, value_set=vocabulary), -1).to_numpy(zero_copy_only=False)
    term = place[words.codes] if len(words.codes) else words.codes
    at = np.flatnonzero(term >= 0)
    pairs, often = np.unique(words.rows()[at].astype(np.int64) * width + term[at], return_counts=True)
    return Found(pairs // width, pairs % width, often, np.diff(words.bounds))


def corpus_counts(docs: DataFrame, vocabulary: pa.Array, text: str) -> tuple[int, int, np.ndarray]:
    """Documents with terms, their terms with repeats, and the documents that hold each term of ``vocabulary``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(len(vocabulary) + 2, np.int64)
        for part in slices(batches, text):
            found = find_terms(part.column(text), vocabulary)
            totals[:-2] += np.bincount(found.term, minlength=len(vocabulary))
            totals[-2:] += np.count_nonzero(found.n_terms), found.n_terms.sum()
        at = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(totals[at])], ["place", "n"])

    totals = np.zeros(len(vocabulary) + 2, np.int64)
    for row in docs.select(text).mapInArrow(count, "place long, n long").groupBy("place").agg(F.sum("n").alias("n")).collect():
        totals[row.place] = row.n
    return int(totals[-2]), int(totals[-1]), totals[:-2]


class Best:
    """The ``k`` best documents of each item so far: higher scores first, then smaller ids."""

    def __init__(self, n_items: int, k: int):
        self.k, self.rows = k, np.zeros((3, 0), np.int64)  # item, document, score
        self.low, self.last = np.zeros(n_items, np.int64), np.full(n_items, np.iinfo(np.int64).min)

    def add(self, first_item: int, docs: np.ndarray, scores: np.ndarray) -> None:
        """Take in a tile of scores (documents by items); only documents that beat an item's last one are looked at."""
        items = slice(first_item, first_item + scores.shape[1])
        row, column = np.nonzero((scores > self.low[items]) | ((scores == self.low[items]) & (docs[:, None] < self.last[items])))
        if not len(row):
            return
        rows = np.concatenate([self.rows, [column + first_item, docs[row], scores[row, column]]], axis=1)
        rows = rows[:, np.lexsort((rows[1], -rows[2], rows[0]))]
        heads = np.flatnonzero(np.diff(rows[0], prepend=-1))
        place = np.arange(rows.shape[1]) - np.repeat(heads, np.diff([*heads, rows.shape[1]]))
        self.rows = rows[:, place < self.k]
        item, doc, score = rows[:, place == self.k - 1]
        self.last[item], self.low[item] = doc, score


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 10, key: str = "doc_id", text: str = "text", item_key: str = "item_id",
                   item_text: str = "text", item_bytes: int = 8 << 20, tile_docs: int = 512, tile_items: int = 256) -> DataFrame:
    """The ``k`` highest-scoring documents of every item: ``item``, ``rank`` from 1, ``doc`` and ``score``.

    A document scores, for each different term of the item that it holds, the
    term's weight times its impact.  The weight is 1000 ln((2N + 2) / (2d + 1))
    rounded down, where d of the N documents with terms hold the term.  The
    impact is 10^9 f / (1000 f + 8 m) rounded down for a term that occurs f
    times; m is 10 plus 90 times the document's length over the mean length.
    Only scores above 0 count, and equal scores go by ascending ``key``, an
    integer.

    The items are held in memory about ``item_bytes`` of their text at a time;
    each such part takes two passes over the documents.  Rows of items that
    share an id form one item.  Null texts have no terms.  Documents with a null
    key count in N and d but are not ranked.  Empty tables give no rows.
    """
    parts = -(-(items.agg(F.sum(F.octet_length(item_text))).first()[0] or 1) // item_bytes)
    kind = items.schema[item_key].dataType
    ranked = []
    for part in range(parts):
        some = items.where(F.pmod(F.xxhash64(item_key), F.lit(parts)) == part).select(F.col(item_key).alias("id"), F.col(item_text).alias("text"))
        found = rank_part(docs, some.toArrow(), kind, k, key, text, tile_docs, tile_items)
        ranked.append(found if parts == 1 else stored(found, "ranked"))
    return reduce(DataFrame.union, ranked)


def rank_part(docs: DataFrame, items: pa.Table, kind: T.DataType, k: int, key: str, text: str, tile_docs: int, tile_items: int) -> DataFrame:
    """``rank_documents`` for items that fit in memory."""
    coded = one_array(items.column("id")).dictionary_encode(null_encoding="encode")
    words, ids = terms_of(items.column("text")), coded.dictionary
    vocabulary, width = words.distinct, max(len(words.distinct), 1)
    pairs = np.unique(coded.indices.to_numpy()[words.rows()].astype(np.int64) * width + words.codes)
    item, term = pairs // width, pairs % width
    n_docs, n_terms, holders = corpus_counts(docs, vocabulary, text)
    weight = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * d + 1))) for d in holders.tolist()], np.int64)
    columns = min(4096, (1 << 53) // (TOP_IMPACT * max(int(weight.max(initial=0)), 1)))

    def tiles() -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """First item, terms and weights (terms by items) of every tile."""
        for first in range(0, len(ids), tile_items):
            own = (item >= first) & (item < first + tile_items)
            used = np.unique(term[own])
            matrix = np.zeros((len(used), min(tile_items, len(ids) - first)))
            matrix[np.searchsorted(used, term[own]), item[own] - first] = weight[term[own]]
            yield first, used, matrix

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best, dealt = Best(len(ids), k), list(tiles())
        for part in slices(batches, text):
            part = part.filter(part.column(key).is_valid())
            docs, found = part.column(key).cast(pa.int64()).to_numpy(), find_terms(part.column(text), vocabulary)
            length = 10 + 90 * found.n_terms * n_docs // max(n_terms, 1)
            impact = 1000 * TOP_IMPACT * found.often // (1000 * found.often + 8 * length[found.row])
            for at in range(0, len(docs), tile_docs):
                i, j = np.searchsorted(found.row, (at, at + tile_docs))
                for first, used, matrix in dealt:
                    place = np.minimum(np.searchsorted(used, found.term[i:j]), len(used) - 1)
                    here = np.flatnonzero(used[place] == found.term[i:j]) if len(used) else np.zeros(0, np.int64)
                    tile = np.zeros((min(tile_docs, len(docs) - at), len(used)))
                    tile[found.row[i:j][here] - at, place[here]] = impact[i:j][here]
                    scores = np.zeros((len(tile), matrix.shape[1]), np.int64)
                    for c in range(0, len(used), columns):
                        scores += (tile[:, c:c + columns] @ matrix[c:c + columns]).astype(np.int64)
                    best.add(first, docs[at:at + tile_docs], scores)
        of, doc, points = best.rows
        yield pa.RecordBatch.from_arrays([ids.take(pa.array(of)), pa.array(doc), pa.array(points)], ["item", "doc", "score"])

    schema = T.StructType([T.StructField("item", kind), T.StructField("doc", T.LongType()), T.StructField("score", T.LongType())])
    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc")
    return docs.select(key, text).mapInArrow(score, schema).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k) \
        .select("item", "rank", "doc", "score")
