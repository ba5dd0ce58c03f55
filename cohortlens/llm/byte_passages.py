"""Removal of passages, byte by byte, that an earlier document already has, with suffix arrays.

A match of ``width`` bytes can start anywhere, so both copies must agree on
where to look.  In every window of that length the seed (a short string) with
the smallest hash is its anchor; equal windows have equal anchors.  Neighbouring
windows with one anchor form a snippet, and snippets, not single windows, are
sent to the bucket of their anchor.

In a bucket each block of documents is a new batch.  It gets an array of the
suffixes that start at its anchors, in byte order, and is scanned against a
family of sorted arrays of earlier batches; arrays of about equal size are
merged, so that sizes grow geometrically and their number with the logarithm
of the input.  Only snippets whose suffixes begin like another one's are then
compared window by window.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from cohortlens.llm.blocks import count_blocks, in_blocks
from cohortlens.llm.repeated_passages import NO_ID, ids_of, pack, unpack, without_id
from cohortlens.llm.tables import unused
from cohortlens.llm.words import BASE, INVERSE, mix, one_array, spread, window_hashes

SEED = 16
SPANS = T.ArrayType(T.StructType([T.StructField("first_byte", T.LongType()), T.StructField("bytes", T.LongType())]))
AT_ONCE = 1 << 18


class Snippets(NamedTuple):
    """Runs of windows that share an anchor, and the different ones among them.

    ``start`` and ``windows`` say where each run begins and how many windows it
    has, ``which`` is its number among the different ones.  Those are ordered by
    ``bucket``, smallest document id (``first``) and content; ``sample`` is a run
    that shows each.
    """

    start: np.ndarray
    windows: np.ndarray
    which: np.ndarray
    bucket: np.ndarray
    first: np.ndarray
    sample: np.ndarray


def squeezed(data: np.ndarray) -> bytes:
    """Bytes with zstd, after their number."""
    return len(data).to_bytes(8, "little") + pa.Codec("zstd", compression_level=2).compress(data.tobytes(), asbytes=True)


def restored(data: bytes) -> np.ndarray:
    """The inverse of ``squeezed``."""
    n = int.from_bytes(data[:8], "little")
    return np.frombuffer(pa.decompress(data[8:], n, codec="zstd") if n else b"", np.uint8)


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` consecutive values."""
    reach = 1
    while 2 * reach <= width:
        values, reach = np.minimum(values[:-reach], values[reach:]), 2 * reach
    return np.minimum(values[:len(values) - (width - reach)], values[width - reach:])


def seed_hashes(data: np.ndarray) -> np.ndarray:
    """A 64-bit hash of every ``SEED`` consecutive bytes, from the two numbers that their 8-byte halves spell."""
    n = len(data) - SEED + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    eights = np.ndarray(len(data) - 7, np.uint64, np.ascontiguousarray(data), strides=(1,))  # one at every byte
    hashes = eights[:n] * np.uint64(BASE)
    hashes += eights[SEED - 8:] * np.uint64(INVERSE)
    hashes ^= hashes >> np.uint64(32)
    hashes *= np.uint64(BASE)
    return hashes


def text_bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text column and where each row starts and ends; a null text is empty."""
    texts = pc.fill_null(one_array(texts).cast(pa.large_binary()), b"")
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    held = texts.buffers()[2]
    return np.frombuffer(held, np.uint8)[ends[0]:ends[-1]] if held else np.zeros(0, np.uint8), ends - ends[0]


def stretches(values: np.ndarray) -> list[tuple[int, int]]:
    """Begin and end of every stretch of equal values."""
    cuts = np.flatnonzero(np.append(True, values[1:] != values[:-1])[:len(values)]).tolist()
    return list(zip(cuts, [*cuts[1:], len(values)], strict=False))


def find_snippets(data: np.ndarray, bounds: np.ndarray, ids: np.ndarray, missing: np.ndarray, width: int, buckets: int) -> Snippets:
    """The snippets of all windows that lie within one row with an id.

    The different ones and their order follow from the rows alone and not from
    how these are sorted, which may change whenever Spark reads a block again.
    """
    edge = np.zeros(len(data) + 1, np.int8)
    late = np.where(missing, bounds[:-1], np.maximum(bounds[:-1], bounds[1:] - width + 1))
    np.add.at(edge, late, 1)
    np.add.at(edge, bounds[1:], -1)
    whole = np.cumsum(edge[:-1], dtype=np.int8) == 0
    parts = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.uint64))]
    begin, n = 0, len(data) - width + 1
    while begin < n:
        piece = data[begin:begin + AT_ONCE + width - 1]
        anchors = sliding_minimum(seed_hashes(piece), width - SEED + 1)
        hashes, at = window_hashes(piece.astype(np.uint64), width), np.flatnonzero(whole[begin:begin + len(anchors)])
        anchor = anchors[at]
        heads = np.flatnonzero((np.diff(at, prepend=-2) != 1) | np.append(True, anchor[1:] != anchor[:-1])[:len(at)])
        windows = np.diff(np.append(heads, len(at)))
        # At most ``width`` windows each, so that the first and the last one hold every byte.
        cut = -(-windows // width)
        inner = spread(np.zeros(len(cut), np.int64), cut) * width
        heads, windows = np.repeat(heads, cut) + inner, np.minimum(np.repeat(windows, cut) - inner, width)
        start = at[heads]
        end = len(anchors)
        if begin + end < n and len(at) and at[-1] == end - 1 and windows[-1] < width:
            # The last snippet may go on in the next piece, which starts with it.
            end, start, windows, heads = start[-1], start[:-1], windows[:-1], heads[:-1]
        content = mix(mix(hashes[start]) + hashes[start + windows - 1]) + windows.astype(np.uint64)
        parts.append((start + begin, windows, anchor[heads], content))
        begin += int(end)
    start, windows, anchor, content = (np.concatenate(x) for x in zip(*parts, strict=True))
    content, sample, which = np.unique(content, return_index=True, return_inverse=True)
    first = np.full(len(content), NO_ID)
    np.minimum.at(first, which, ids[np.searchsorted(bounds, start, "right") - 1])
    bucket = (anchor[sample] % np.uint64(buckets)).astype(np.int64)
    order = np.lexsort((content, first, bucket))
    place = np.empty_like(order)
    place[order] = np.arange(len(order))
    return Snippets(start, windows, place[which], bucket[order], first[order], sample[order])


def merge_scan(batches: list[np.ndarray]) -> np.ndarray:
    """Suffixes that occur more than once, in one batch or in several; each batch is sorted.

    Arrays of about equal size are merged, and what two of them share shows in
    the merge.  In the end all are merged, so every two batches have met.
    """
    family, common = [], []

    def merged(suffixes: np.ndarray) -> np.ndarray:
        suffixes = np.sort(suffixes, kind="stable")  # linear on arrays that consist of sorted parts
        again = suffixes[1:] == suffixes[:-1]
        common.append(suffixes[1:][again])
        return suffixes[np.append(True, ~again)[:len(suffixes)]]

    for level in [merged(x) for x in batches]:
        while family and len(family[-1]) <= 2 * len(level):
            level = merged(np.concatenate([family.pop(), level]))
        family.append(level)
    while len(family) > 1:
        family.append(merged(np.concatenate([family.pop(), family.pop()])))
    return np.unique(np.concatenate(common))


def anchored_suffixes(data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The beginning of the suffix at the anchor of each snippet; the anchor has the smallest hash."""
    out = np.zeros(len(ends) - 1, f"S{SEED}")
    cuts = [0, *(np.flatnonzero(np.diff(ends[1:] // AT_ONCE)) + 1).tolist(), len(out)]
    for i, j in zip(cuts, cuts[1:], strict=False):
        if j == i:
            continue
        piece, heads = data[ends[i]:ends[j]], ends[i:j] - ends[i]
        sizes = np.diff(ends[i:j + 1])
        hashes = np.append(seed_hashes(piece), np.full(SEED - 1, np.iinfo(np.uint64).max))
        tails = (heads + sizes)[:, None] - np.arange(1, SEED)
        hashes[tails.ravel()] = np.iinfo(np.uint64).max  # these reach into the next snippet
        least = np.minimum.reduceat(hashes, heads)
        at = np.flatnonzero(hashes == np.repeat(least, sizes))
        at = at[np.searchsorted(at, heads)]
        out[i:j] = np.ascontiguousarray(piece[at[:, None] + np.arange(SEED)]).view(f"S{SEED}").ravel()
    return out


def lowest_ids(data: np.ndarray, windows: np.ndarray, ids: np.ndarray, width: int) -> np.ndarray:
    """For every window of the snippets in ``data``, the smallest id of a snippet that has it."""
    sizes = windows + width - 1
    at = spread(np.cumsum(sizes) - sizes, windows)
    hashes, own = window_hashes(data.astype(np.uint64), width)[at], np.repeat(ids, windows)
    order = np.argsort(hashes)
    hashes = hashes[order]
    heads = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1]))
    low = np.empty_like(own)
    low[order] = np.repeat(np.minimum.reduceat(own[order], heads), np.diff(np.append(heads, len(order))))
    return low


def remove_repeated_bytes(docs: DataFrame, width: int = 50, key: str = "doc_id", text: str = "text", block_bytes: int = 6 << 20) -> DataFrame:
    """Cut every byte of a passage of ``width`` or more bytes that a document with a smaller id also has.

    Returns every row with all its columns.  ``text`` becomes binary, as a cut
    may fall inside a character: the bytes that are left, in order.  Added (or
    replaced): ``n_bytes`` of the UTF-8 text, ``n_removed`` and ``removed``, the
    maximal stretches that went, as first byte and number of bytes.

    Passages are judged on the input, so each stays in its first document only,
    and never reach over the end of a document.  A null text has no bytes and
    stays null.  A row with a null id is never cut and never causes a cut; rows
    that share an id do not cut one another.  An empty table gives an empty result.
    Windows are compared by 64-bit hashes.
    """
    docs = docs.drop("n_bytes", "n_removed", "removed")
    [block] = unused(docs, "block")
    n = count_blocks(docs, text, block_bytes)
    dealt = in_blocks(docs, n, key, block)

    def send(table: pa.Table) -> pa.Table:
        data, bounds = text_bytes(table.column(text))
        found = find_snippets(data, bounds, ids_of(table, key), without_id(table, key), width, n)
        parts, rows = stretches(found.bucket), []
        for i, j in parts:
            windows = found.windows[found.sample[i:j]]
            snippets = data[spread(found.start[found.sample[i:j]], windows + width - 1)]
            rows.append((squeezed(snippets), squeezed(windows.astype(np.uint8)), squeezed(np.frombuffer(pack(np.diff(found.first[i:j], prepend=0)), np.uint8))))
        columns = [pa.array([row[k] for row in rows], pa.binary()) for k in range(3)]
        return pa.table([pa.array(found.bucket[[i for i, _ in parts]], pa.int32()), pa.array(np.full(len(parts), table.column(block)[0].as_py()), pa.int32()), *columns],
                        ["bucket", "origin", "snippets", "windows", "ids"])

    def settle(table: pa.Table) -> pa.Table:
        """For the windows of each block's snippets, numbered in order: runs of windows that an earlier document has, with its id."""
        read = lambda name: [restored(x) for x in table.column(name).to_pylist()]
        data, windows, ids = np.concatenate(read("snippets")), read("windows"), [np.cumsum(unpack(x.tobytes(), np.int64)) for x in read("ids")]
        counts = np.array([len(x) for x in windows])
        windows, ids = np.concatenate(windows).astype(np.int64), np.concatenate(ids)
        ends = np.concatenate([[0], np.cumsum(windows + width - 1)])
        suffixes = anchored_suffixes(data, ends)
        common = merge_scan([np.sort(x) for x in np.split(suffixes, np.cumsum(counts)[:-1])])
        shared = np.flatnonzero(common[np.minimum(np.searchsorted(common, suffixes), len(common) - 1)] == suffixes) if len(common) else np.zeros(0, np.int64)
        shared = shared[np.argsort(suffixes[shared], kind="stable")]
        first = np.concatenate([[0], np.cumsum(windows)])
        low = np.repeat(ids, windows)
        own = low.copy()
        # About AT_ONCE windows at a time, all snippets with one suffix together.
        fresh = np.append(True, suffixes[shared][1:] != suffixes[shared][:-1])[:len(shared)]
        part = np.maximum.accumulate(np.where(fresh, np.cumsum(windows[shared]) // AT_ONCE, 0)) if len(shared) else shared
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(shared)]
        for i, j in zip(cuts, cuts[1:], strict=False):
            some = shared[i:j]
            if len(some):
                low[spread(first[some], windows[some])] = lowest_ids(data[spread(ends[some], windows[some] + width - 1)], windows[some], ids[some], width)
        block_ends = first[np.cumsum(counts)]
        earlier = np.flatnonzero(low < own)
        of = np.searchsorted(block_ends, earlier, "right")
        heads = np.flatnonzero((np.diff(earlier, prepend=-2) != 1) | (np.diff(low[earlier], prepend=-1) != 0) | (np.diff(of, prepend=-1) != 0))
        sizes = np.diff(np.append(heads, len(earlier)))
        at, of, ids = earlier[heads] - np.append(0, block_ends)[of[heads]], of[heads], low[earlier[heads]]
        told = stretches(of)
        shrink = lambda x: squeezed(np.frombuffer(pack(x.astype(np.int64)), np.uint8))
        rows = [(shrink(np.diff(at[i:j], prepend=0)), shrink(sizes[i:j]), shrink(ids[i:j])) for i, j in told]
        columns = [pa.array([row[k] for row in rows], pa.binary()) for k in range(3)]
        return pa.table([table.column("origin").take(pa.array(of[[i for i, _ in told]])), pa.array([table.column("bucket")[0].as_py()] * len(rows), pa.int32()), *columns],
                        ["origin", "bucket", "steps", "sizes", "ids"])

    def cut(table: pa.Table, known: pa.Table) -> pa.Table:
        data, bounds = text_bytes(table.column(text))
        ids = ids_of(table, key)
        found = find_snippets(data, bounds, ids, without_id(table, key), width, n)
        windows = found.windows[found.sample]
        first = np.concatenate([[0], np.cumsum(windows)])
        low = np.repeat(found.first, windows)
        grow = lambda x: unpack(restored(x.as_py()).tobytes(), np.int64)
        for bucket, steps, sizes, lower in zip(*(known.column(c) for c in ("bucket", "steps", "sizes", "ids")), strict=True):
            sizes = grow(sizes)
            at = first[np.searchsorted(found.bucket, bucket.as_py())] + np.cumsum(grow(steps))
            low[spread(at, sizes)] = np.repeat(grow(lower), sizes)
        steps = np.zeros(len(data) + 1, np.int32)
        cuts = [0, *(np.flatnonzero(np.diff(np.cumsum(found.windows) // AT_ONCE)) + 1).tolist(), len(found.start)]
        for i, j in zip(cuts, cuts[1:], strict=False):
            own = ids[np.searchsorted(bounds, found.start[i:j], "right") - 1]
            gone = low[spread(first[found.which[i:j]], found.windows[i:j])] < np.repeat(own, found.windows[i:j])
            at = spread(found.start[i:j], found.windows[i:j])[gone]
            steps[at] += 1  # each window starts once
            steps[at + width] -= 1
        return without(table.drop_columns([block]), text, data, bounds, np.cumsum(steps[:-1], dtype=np.int32) > 0)

    fields = [T.StructField(f.name, T.BinaryType()) if f.name == text else f for f in docs.schema.fields]
    schema = T.StructType([*fields, T.StructField("n_bytes", T.LongType()), T.StructField("n_removed", T.LongType()), T.StructField("removed", SPANS)])
    # Both uses take all columns, so that Spark shuffles the texts once.
    told = dealt.groupBy(block).applyInArrow(send, "bucket int, origin int, snippets binary, windows binary, ids binary") \
        .groupBy("bucket").applyInArrow(settle, "origin int, bucket int, steps binary, sizes binary, ids binary")
    return dealt.groupBy(block).cogroup(told.groupBy("origin")).applyInArrow(cut, schema)


def without(table: pa.Table, text: str, data: np.ndarray, bounds: np.ndarray, gone: np.ndarray) -> pa.Table:
    """``table`` with the bytes that are left as its texts, and what went."""
    lost = np.concatenate([[0], np.cumsum(gone)])[bounds]
    nulls = one_array(table.column(text)).is_null()
    left = pa.Array.from_buffers(pa.large_binary(), table.num_rows, [None, pa.py_buffer(bounds - lost), pa.py_buffer(data[~gone])]).cast(pa.binary())
    inner = np.zeros(len(data) + 1, bool)
    inner[1:-1] = gone[1:] & gone[:-1] if len(data) else False
    inner[bounds] = False
    heads = np.flatnonzero(gone & ~inner[:-1])
    tails = np.flatnonzero(gone & ~inner[1:]) + 1
    row = np.searchsorted(bounds, heads, "right") - 1
    ends = np.concatenate([[0], np.cumsum(np.bincount(row, minlength=table.num_rows))])
    spans = pa.StructArray.from_arrays([pa.array(heads - bounds[row]), pa.array(tails - heads)], ["first_byte", "bytes"])
    table = table.set_column(table.schema.get_field_index(text), text, pc.if_else(nulls, pa.scalar(None, pa.binary()), left))
    return table.append_column("n_bytes", pa.array(np.diff(bounds))).append_column("n_removed", pa.array(np.diff(lost))) \
        .append_column("removed", pa.ListArray.from_arrays(pa.array(ends, pa.int32()), spans))
