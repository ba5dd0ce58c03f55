"""Stretches of words that repeat over and over, reduced to one round.

A dictionary of basic factors names every stretch of 1, 2, 4, 8 ... words, so
that equal stretches of a text have equal names; a name is made of the names of
the two halves.  A stretch of length n that comes up again soon, over and over
at the same distance, proposes that distance as a period.  Neighbouring places
with the same distance join into one run, which reaches as far as the period
holds.  Length n answers for the periods above n / 2 and up to n, so every run
is found once and with its smallest period.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from cohortlens.llm.repeated_passages import SPANS, with_cuts
from cohortlens.llm.words import Words, slices, split_words

RUNS = "array<struct<start:bigint,length:bigint,period:bigint>>"


def find_runs(words: Words, rounds: int, least: int) -> np.ndarray:
    """First word (counted over all rows), length and period of every run, in columns, by first word and period."""
    row, n, size = words.rows(), len(words.codes), 1
    at = np.arange(n)
    name = row.astype(np.int64) * max(len(words.distinct), 1) + words.codes
    found = [np.zeros((3, 0), np.int64)]
    while len(at):
        order = np.argsort(name, kind="stable")
        at, name = at[order], name[order]
        again = name[1:] == name[:-1]
        distance = np.diff(at)
        close = np.flatnonzero(again & (2 * distance > size) & (distance <= size))
        close = close[np.argsort(at[close])]
        start, period = at[close], distance[close]
        heads = np.flatnonzero((np.diff(start, prepend=-2) != 1) | (np.diff(period, prepend=0) != 0))
        tails = np.append(heads[1:], len(start)) - 1 if len(heads) else heads
        runs = np.array([start[heads], start[tails] - start[heads] + period[heads] + size, period[heads]])
        found.append(runs[:, runs[1] >= np.maximum(least, rounds * runs[2])])
        # Only stretches that come up again can be halves of longer ones that do.
        number = np.full(n + size, -1)
        repeated = np.append(again, False) | np.append(False, again)
        number[at[repeated]] = np.cumsum(np.append(True, ~again))[repeated]
        at = at[repeated]
        at = at[number[at + size] >= 0]
        at = np.sort(at[row[at] == row[at + size]])
        name = number[at] * (n + 1) + number[at + size]
        size *= 2
    runs = np.concatenate(found, axis=1)
    return runs[:, np.lexsort((runs[2], runs[0]))]


def collapse_runs(docs: DataFrame, text: str = "text", rounds: int = 4, least: int = 6) -> DataFrame:
    """Find runs of words and keep only the first round of each.

    A run is a stretch of at least ``least`` words whose smallest period, the
    distance at which its words are the same, fits into it ``rounds`` times or
    more; it reaches as far as the period holds.  A word goes if any run holds
    it after its first round.

    Returns every row with all its columns.  A document that loses words has the
    others, joined by single spaces, as its ``text``; any other text stays as it
    is.  Added (or replaced): ``n_words``, ``n_removed``, ``removed`` (the
    stretches that went, as first word and number of words) and ``runs`` (first
    word from 0, length and period, in this order).  Null and empty texts have
    no words and stay as they are; so do repeated rows and rows with null keys.
    """
    docs = docs.drop("n_words", "n_removed", "removed", "runs")
    added = [T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType()), T.StructField("removed", SPANS),
             T.StructField("runs", T._parse_datatype_string(RUNS))]

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, text):
            words = split_words(part.column(text))
            start, length, period = find_runs(words, rounds, least)
            gone = np.zeros(len(words.codes) + 1, np.int64)
            np.add.at(gone, start + period, 1)
            np.add.at(gone, start + length, -1)
            gone = np.cumsum(gone[:-1]) > 0
            lost = np.diff(np.concatenate([[0], np.cumsum(gone)])[words.bounds])
            of = words.rows()[start]
            ends = np.concatenate([[0], np.cumsum(np.bincount(of, minlength=part.num_rows))])
            columns = [pa.array(x, pa.int64()) for x in (start - words.bounds[of], length, period)]
            runs = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(columns, ["start", "length", "period"]))
            yield from with_cuts(pa.Table.from_batches([part]), text, words, gone, lost).append_column("runs", runs).to_batches()

    return docs.mapInArrow(collapse, T.StructType([*docs.schema.fields, *added]))
