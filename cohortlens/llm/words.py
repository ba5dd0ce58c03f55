"""Words of Arrow text columns as dictionary codes, and hashes of words and word windows.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return.  Everything works on whole columns with Arrow and
NumPy kernels; no Python code runs per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

# An odd multiplier (5 modulo 8) has a full-length cycle and an inverse modulo 2^64.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)


class Words(NamedTuple):
    """The words of a text column: ``codes[bounds[i]:bounds[i + 1]]`` are those of row i."""

    codes: np.ndarray
    bounds: np.ndarray
    distinct: pa.Array

    def rows(self) -> np.ndarray:
        """The row each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def one_array(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    """A column of a table as one array."""
    if isinstance(column, pa.ChunkedArray):
        return pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], column.type)
    return column


def slices(batches: Iterator[pa.RecordBatch], column: str = "text", limit: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that a slice holds about ``limit`` bytes of text, or one row."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes, dtype=np.int64) // limit
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for a, b in zip(cuts, cuts[1:], strict=False):
            if b > a:
                yield batch.slice(a, b - a)


def split_words(texts: pa.Array | pa.ChunkedArray) -> Words:
    """Split every text into words; a null text has none."""
    lists = pc.ascii_split_whitespace(pc.fill_null(one_array(texts), ""))
    bounds = lists.offsets.to_numpy().astype(np.int64)
    coded = lists.flatten().dictionary_encode()
    codes, bounds = coded.indices.to_numpy(), bounds - bounds[0]
    blank = pc.index(coded.dictionary, "").as_py()
    if blank >= 0:  # what stands before leading and after trailing white space
        keep = codes != blank
        bounds = np.concatenate([[0], np.cumsum(keep)])[bounds]
        codes = codes[keep]
    return Words(codes, bounds, coded.dictionary)


def hash_words(distinct: pa.Array) -> np.ndarray:
    """A 64-bit hash of each string."""
    if not len(distinct):
        return np.zeros(0, np.uint64)
    return pd.util.hash_array(distinct.to_numpy(zero_copy_only=False).astype(object), categorize=False)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a one-to-one map)."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def powers(base: int, n: int) -> np.ndarray:
    """base^0 ... base^(n-1) modulo 2^64."""
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def window_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Rabin-Karp hashes of all windows of ``width`` consecutive values.

    The hash of a window is the polynomial of its values modulo 2^64, taken
    as a difference of prefix sums, so its cost does not depend on the width.
    """
    n = len(values) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values * powers(BASE, len(values)), dtype=np.uint64)])
    return mix((sums[width:] - sums[:n]) * powers(INVERSE, n))


def windows(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Start (index of its first word) and hash of every window that lies within one row."""
    hashes = window_hashes(hash_words(words.distinct)[words.codes], width)
    ends = np.repeat(words.bounds[1:], np.diff(words.bounds))
    starts = np.flatnonzero(np.arange(len(hashes)) + width <= ends[:len(hashes)])
    return starts, hashes[starts]


def spread(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indices start, start + 1, ... for each (start, length), one after the other."""
    lengths = lengths.astype(np.int64)
    before = np.cumsum(lengths) - lengths
    return np.arange(int(lengths.sum())) + np.repeat(starts - before, lengths)
