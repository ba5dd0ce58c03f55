"""Removal of word passages that an earlier document already has.

Every window of consecutive words gets a Rabin-Karp hash.  Spark gathers, per
range of hashes, the first document that starts each window; a word is removed
when a window that covers it also starts in a document with a smaller id.
Windows that overlap or touch merge into maximal removal intervals.

A block of documents reports each hash once, with its first document, so a
passage that a third of all documents share costs one entry per block.
Hashes have 64 bits: among n different windows about n^2 / 2^65 pairs collide.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from cohortlens.llm.blocks import count_blocks, in_blocks
from cohortlens.llm.tables import unused
from cohortlens.llm.words import one_array, split_words, spread, windows

SPANS = T.ArrayType(T.StructType([T.StructField("first_word", T.IntegerType()), T.StructField("words", T.IntegerType())]))
SIGHTINGS = "bucket int, origin int, hashes binary, docs binary"
NO_ID = np.iinfo(np.int64).max


def pack(values: np.ndarray) -> bytes:
    """64-bit values as eight planes of bytes; planes of sorted or small values compress well."""
    return np.ascontiguousarray(values.view(np.uint8).reshape(-1, 8).T).tobytes()


def unpack(data: bytes, kind: type) -> np.ndarray:
    """The inverse of ``pack``."""
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view(kind).ravel()


def gathered(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    """All packed values of a column."""
    return np.concatenate([np.zeros(0, kind), *(unpack(x, kind) for x in column.to_pylist())])


def ids_of(table: pa.Table, key: str) -> np.ndarray:
    """Document ids; a missing id counts as the largest."""
    return one_array(table.column(key)).cast(pa.int64()).fill_null(NO_ID).to_numpy()


def without_id(table: pa.Table, key: str) -> np.ndarray:
    """Which rows have no id; the largest possible number is an id like any other."""
    return one_array(table.column(key)).is_null().to_numpy(zero_copy_only=False)


def first_seen(table: pa.Table, key: str, text: str, width: int) -> tuple:
    """Words, window starts, window hashes, document per window; distinct hashes and their first documents."""
    words = split_words(table.column(text))
    starts, hashes = windows(words, width)
    rows = words.rows()[starts]
    named = ~without_id(table, key)[rows]
    starts, hashes, docs = (x[named] for x in (starts, hashes, ids_of(table, key)[rows]))
    distinct, inverse = np.unique(hashes, return_inverse=True)
    first = np.full(len(distinct), NO_ID)
    np.minimum.at(first, inverse, docs)
    return words, starts, docs, inverse, distinct, first


def remove_repeated(docs: DataFrame, width: int = 13, key: str = "doc_id", text: str = "text",
                    block_bytes: int = 8 << 20) -> DataFrame:
    """Cut passages of ``width`` or more words that a document with a smaller id already has.

    Returns every row of ``docs`` with all its columns.  A document that loses
    words has the others, joined by single spaces, as its ``text``; any other
    text stays as it is.  Added (or replaced) columns: ``n_words``,
    ``n_removed`` and ``removed``, the maximal removal intervals as first word
    and number of words.

    Windows are judged on the input, so a passage stays in its first document
    only.  A null text has no words and stays null.  A row with a null id is
    never cut and never causes a cut; rows that share an id do not cut one
    another.  An empty table gives an empty result.
    """
    docs = docs.drop("n_words", "n_removed", "removed")
    [block] = unused(docs, "block")
    n = count_blocks(docs, text, block_bytes)
    edges = np.array([(i << 64) // n for i in range(1, n)], np.uint64)
    dealt = in_blocks(docs, n, key, block)

    def sightings(table: pa.Table) -> pa.Table:
        *_, distinct, first = first_seen(table, key, text, width)
        cuts = [0, *np.searchsorted(distinct, edges).tolist(), len(distinct)]
        rows = [(b, pack(distinct[i:j]), pack(first[i:j])) for b, (i, j) in enumerate(zip(cuts, cuts[1:], strict=False)) if j > i]
        origin = table.column(block)[0].as_py()
        return pa.table({"bucket": pa.array([r[0] for r in rows], pa.int32()), "origin": pa.array([origin] * len(rows), pa.int32()),
                         "hashes": pa.array([r[1] for r in rows], pa.binary()), "docs": pa.array([r[2] for r in rows], pa.binary())})

    def earlier(table: pa.Table) -> pa.Table:
        hashes, first = gathered(table.column("hashes"), np.uint64), gathered(table.column("docs"), np.int64)
        origin = np.repeat(table.column("origin").to_numpy(), [len(x) // 8 for x in table.column("hashes").to_pylist()])
        order = np.argsort(hashes, kind="stable")
        hashes, first, origin = hashes[order], first[order], origin[order]
        heads = np.flatnonzero(np.concatenate([[True], hashes[1:] != hashes[:-1]]))
        lowest = np.repeat(np.minimum.reduceat(first, heads), np.diff([*heads, len(hashes)]))
        told = np.flatnonzero(lowest < first)
        told = told[np.argsort(origin[told], kind="stable")]
        found, at = np.unique(origin[told], return_index=True)
        parts = np.split(told, at[1:]) if len(found) else []
        return pa.table({"block": pa.array(found, pa.int32()), "hashes": pa.array([pack(hashes[p]) for p in parts], pa.binary()),
                         "docs": pa.array([pack(lowest[p]) for p in parts], pa.binary())})

    fields = [f for f in docs.schema.fields]
    schema = T.StructType([*fields, T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType()),
                           T.StructField("removed", SPANS)])

    def cut(table: pa.Table, known: pa.Table) -> pa.Table:
        words, starts, own, inverse, distinct, first = first_seen(table, key, text, width)
        hashes, lowest = gathered(known.column("hashes"), np.uint64), gathered(known.column("docs"), np.int64)
        first[np.searchsorted(distinct, hashes)] = lowest
        repeated = starts[first[inverse] < own]
        steps = np.zeros(len(words.codes) + 1, np.int64)
        np.add.at(steps, repeated, 1)
        np.add.at(steps, repeated + width, -1)
        gone = np.cumsum(steps[:-1]) > 0
        lost = np.concatenate([[0], np.cumsum(gone)])[words.bounds]
        n_removed = np.diff(lost)
        return with_cuts(table.drop_columns([block]), text, words, gone, n_removed)

    # Both uses take all columns, so that Spark shuffles the texts once.
    flags = dealt.groupBy(block).applyInArrow(sightings, SIGHTINGS) \
        .groupBy("bucket").applyInArrow(earlier, "block int, hashes binary, docs binary")
    return dealt.groupBy(block).cogroup(flags.groupBy("block")).applyInArrow(cut, schema)


def with_cuts(table: pa.Table, text: str, words, gone: np.ndarray, n_removed: np.ndarray) -> pa.Table:
    """``table`` with shortened texts, word counts and removal intervals."""
    changed = np.flatnonzero(n_removed)
    kept = ~gone
    left = np.concatenate([[0], np.cumsum(kept)])[words.bounds]
    pick = spread(words.bounds[changed], np.diff(words.bounds)[changed])
    pick = pick[kept[pick]]
    lists = pa.ListArray.from_arrays(
        pa.array(np.concatenate([[0], np.cumsum(np.diff(left)[changed])]), pa.int32()),
        words.distinct.take(pa.array(words.codes[pick])))
    texts = one_array(table.column(text))
    if len(changed):
        mask = pa.array(n_removed > 0)
        texts = pa.compute.replace_with_mask(texts, mask, pa.compute.binary_join(lists, " ").cast(texts.type))
    row = words.rows()
    before = np.concatenate([[False], gone[:-1]]) if len(gone) else gone
    new_row = np.concatenate([[True], row[1:] != row[:-1]]) if len(row) else np.zeros(0, bool)
    heads = np.flatnonzero(gone & (~before | new_row))
    after = np.concatenate([gone[1:], [False]]) if len(gone) else gone
    tails = np.flatnonzero(gone & (~after | np.concatenate([new_row[1:], [True]]))) if len(gone) else heads
    per_row = np.bincount(row[heads], minlength=table.num_rows) if len(heads) else np.zeros(table.num_rows, int)
    spans = pa.ListArray.from_arrays(
        pa.array(np.concatenate([[0], np.cumsum(per_row)]), pa.int32()),
        pa.StructArray.from_arrays([pa.array(heads - words.bounds[row[heads]], pa.int32()),
                                    pa.array(tails - heads + 1, pa.int32())], ["first_word", "words"]))
    table = table.set_column(table.schema.get_field_index(text), text, texts)
    return table.append_column("n_words", pa.array(np.diff(words.bounds), pa.int64())) \
        .append_column("n_removed", pa.array(n_removed, pa.int64())).append_column("removed", spans)
