"""Similarity join of documents on word n-grams, with Bayesian pruning of candidates.

1. Documents with the same set of n-grams form a class; the smallest id stands for it.
2. Representatives that agree on a band of MinHash values are candidates.
3. Within a candidate bucket, MinHash values are compared a few at a time; a
   pair is dropped as soon as the posterior probability that its Jaccard
   similarity reaches the threshold falls below a tolerance.
4. The pairs left are verified on the n-gram sets themselves.

Pairs never leave the task that compares them: it returns each document's
number of links and a spanning forest of them.  Large buckets are split into
parts, and every two parts meet in a cell of their own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlens.llm.components import components
from cohortlens.llm.tables import stored
from cohortlens.llm.words import hash_words, mix, slices, split_words, window_hashes


@dataclass(frozen=True)
class Settings:
    """Parameters of the join.

    With 20 bands of 4 values, a pair at similarity 0.8 shares no band with
    probability (1 - 0.8^4)^20, about 3 in 100,000.
    """

    size: int = 5
    threshold: float = 0.8
    bands: int = 20
    band_rows: int = 4
    step: int = 16
    tolerance: float = 1e-6
    part: int = 512

    def needed(self) -> list[tuple[int, int]]:
        """After so many compared values, the least number of equal ones that keeps a pair.

        With a uniform prior and m of n values equal, the probability of a
        similarity of at least t is that of at most m successes in n + 1
        trials of probability t.
        """
        t, out = self.threshold, []
        for n in range(self.step, self.bands * self.band_rows + 1, self.step):
            tail = np.cumsum([comb(n + 1, m) * t ** m * (1 - t) ** (n + 1 - m) for m in range(n + 2)])
            out.append((n, int(np.searchsorted(tail, self.tolerance))))
        return out


def gram_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct n-gram hashes of every text, one text after the other, and their bounds.

    A text of fewer than ``size`` words has its whole word sequence as its only n-gram.
    """
    words = split_words(texts)
    values, lengths = hash_words(words.distinct)[words.codes], np.diff(words.bounds)
    hashes = window_hashes(values, size)
    ends = np.repeat(words.bounds[1:], lengths)[:len(hashes)]
    inside = np.flatnonzero(np.arange(len(hashes)) + size <= ends)
    rows, grams = words.rows()[inside], hashes[inside]
    for n in range(1, size):
        short = np.flatnonzero(lengths == n)
        if len(short):
            rows = np.concatenate([rows, short])
            grams = np.concatenate([grams, window_hashes(values, n)[words.bounds[short]]])
    order = np.lexsort((grams, rows))
    rows, grams = rows[order], grams[order]
    new = np.concatenate([[True], (rows[1:] != rows[:-1]) | (grams[1:] != grams[:-1])]) if len(rows) else np.zeros(0, bool)
    return grams[new], np.concatenate([[0], np.cumsum(np.bincount(rows[new], minlength=len(lengths)))])


def signatures(grams: np.ndarray, bounds: np.ndarray, n: int) -> np.ndarray:
    """``n`` MinHash values of each set; all sets must have members."""
    out = np.zeros((len(bounds) - 1, n), np.uint32)
    for i in range(n):
        factor, shift = mix(np.array([2 * i + 1, 2 * i + 2], np.uint64))
        out[:, i] = np.minimum.reduceat(((grams ^ shift) * (factor | np.uint64(1))) >> np.uint64(32), bounds[:-1])
    return out


def fingerprint(grams: np.ndarray, bounds: np.ndarray, seed: int) -> np.ndarray:
    """A 64-bit hash of each set, as a signed integer; 0 for an empty one."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(grams + np.uint64(seed)), dtype=np.uint64)])
    return (sums[bounds[1:]] - sums[bounds[:-1]]).view(np.int64)


def band_keys(values: np.ndarray, s: Settings) -> np.ndarray:
    """One 64-bit key per set and band."""
    keys = np.zeros((len(values), s.bands), np.uint64)
    for i in range(s.band_rows):
        keys = mix(keys + values[:, i::s.band_rows][:, :s.bands] + np.uint64(i + 1))
    return keys


def profiles(docs: DataFrame, s: Settings, key: str, text: str) -> DataFrame:
    """Per row: the key, a 128-bit fingerprint of its n-gram set (null without words), its band keys and the size of the set."""

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, text):
            grams, bounds = gram_sets(part.column(text), s.size)
            some = np.flatnonzero(np.diff(bounds))
            place = np.full(part.num_rows, -1)
            place[some] = np.arange(len(some))
            place = pa.array(place, mask=place < 0)
            keys = np.zeros((0, s.bands), np.uint64)
            if len(some):
                keys = band_keys(signatures(grams, np.append(bounds[:-1][some], bounds[-1]), s.bands * s.band_rows), s)
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(some) + 1) * s.bands, pa.int32()), pa.array(keys.ravel().view(np.int64)))
            yield pa.RecordBatch.from_arrays(
                [part.column(key), *(pa.array(fingerprint(grams, bounds, i)[some]).take(place) for i in (1, 2)), lists.take(place), pa.array(np.diff(bounds))],
                [key, "f1", "f2", "bands", "n_grams"])

    fields = T._parse_datatype_string("f1 long, f2 long, bands array<long>, n_grams long").fields
    return docs.select(key, text).mapInArrow(profile, T.StructType([docs.schema[key], *fields]))


def candidate_cells(classes: DataFrame, s: Settings) -> DataFrame:
    """Rows (``rep``, ``cell``, ``half``): the cells in which a representative meets others.

    Buckets with the same members under several bands are compared once.
    """
    members = classes.select("rep", F.posexplode("bands").alias("band", "value"))
    buckets = members.groupBy("band", "value").agg(F.count("*").alias("n"), F.min("rep").alias("low"), F.max("rep").alias("high"),
                                                   F.sum(F.xxhash64("rep").cast("decimal(38,0)")).alias("all")).where("n > 1")
    buckets = stored(buckets.groupBy("n", "low", "high", "all").agg(F.min_by(F.struct("band", "value"), "band").alias("b"))
                     .select("b.band", "b.value", "n"), "buckets")
    parts = F.ceil(F.col("n") / s.part).cast("int")
    own = F.pmod(F.xxhash64("rep"), parts).cast("int")
    meets = members.join(buckets, ["band", "value"]).withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), parts - 1)))
    return meets.select("rep", "band", F.xxhash64("band", "value", F.least("own", "other"), F.greatest("own", "other")).alias("cell"),
                        (F.when(F.col("own") < F.col("other"), 0).when(F.col("own") > F.col("other"), 1).otherwise(2)).alias("half"))


def compare(values: np.ndarray, grams: list[np.ndarray], half: np.ndarray, band: int, s: Settings) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all linked pairs of one cell whose first common band is ``band``."""
    left, right = np.flatnonzero(half != 1), np.flatnonzero(half != 0)
    a, b = np.divmod(np.arange(len(left) * len(right)), max(len(right), 1))
    a, b = left[a], right[b]
    keep = (a < b) | (half[a] != 2)
    a, b = a[keep], b[keep]
    equal, done = np.zeros(len(a), np.int64), 0
    for n, least in s.needed():
        equal += (values[a, done:n] == values[b, done:n]).sum(1)
        keep, done = equal >= least, n
        a, b, equal = a[keep], b[keep], equal[keep]
    for i in range(band):
        cut = slice(i * s.band_rows, (i + 1) * s.band_rows)
        keep = (values[a, cut] != values[b, cut]).any(1)
        a, b = a[keep], b[keep]
    if not len(a):
        return a, b
    sizes = np.array([len(g) for g in grams])
    together, codes = np.unique(np.concatenate(grams), return_inverse=True)
    codes = np.split(codes, np.cumsum(sizes)[:-1])
    linked, mark = np.zeros(len(a), bool), np.zeros(len(together), bool)
    order = np.argsort(a, kind="stable")
    for block in np.split(order, np.flatnonzero(np.diff(a[order])) + 1):
        mine = codes[a[block[0]]]
        mark[mine] = True
        for i in block.tolist():
            common = np.count_nonzero(mark[codes[b[i]]])
            linked[i] = common >= s.threshold * (len(mine) + sizes[b[i]] - common) - 1e-9
        mark[mine] = False
    return a[linked], b[linked]


def forest(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """The smallest linked position of each of ``n`` positions."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, root[a], low)
        np.minimum.at(new, root[b], low)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def task_groups(visits: DataFrame, limit: int = 16 << 20) -> int:
    """Into how many groups to deal the cells, so that the n-gram sets sent to one take about ``limit`` bytes.

    A representative in large buckets visits many cells and takes its set to each.
    """
    sent = visits.agg(F.sum(F.size("cells") * (8 * F.col("n_grams") + 64))).first()[0] or 0
    return max(64, -(-sent // limit))


def find_links(docs: DataFrame, classes: DataFrame, s: Settings, key: str, text: str) -> DataFrame:
    """Rows (``rep``, ``root``, ``texts``, ``docs``): spanning links and numbers of linked classes and documents."""
    cells = candidate_cells(classes, s)
    visits = stored(cells.groupBy("rep").agg(F.collect_list(F.struct("cell", "band", "half")).alias("cells"))
                    .join(classes.select("rep", "copies", "f1", "n_grams"), "rep"), "visits")
    # The candidates grow with the corpus, so they are never broadcast.
    reps = visits.hint("merge").join(docs.select(F.col(key).alias("rep"), F.col(text).alias("text")).where(F.col("rep").isNotNull()), "rep") \
        .select("rep", "copies", "f1", "cells", "text")

    def unfold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            grams, bounds = gram_sets(part.column("text"), s.size)
            meant = fingerprint(grams, bounds, 1) == part.column("f1").to_numpy()  # of rows that share a key, one counts
            sets = pa.array([grams[i:j].tobytes() for i, j in zip(bounds, bounds[1:], strict=False)], pa.binary())
            lists = part.column("cells")
            row = np.repeat(np.arange(part.num_rows), pa.compute.list_value_length(lists).to_numpy())
            places = lists.flatten().filter(pa.array(meant[row]))
            row = pa.array(row[meant[row]])
            for at in range(0, len(row), 256):
                some = row.slice(at, 256)
                yield pa.RecordBatch.from_arrays(
                    [part.column("rep").take(some), part.column("copies").take(some), *(x.slice(at, 256) for x in places.flatten()), sets.take(some)],
                    ["rep", "copies", "cell", "band", "half", "grams"])

    def meet(table: pa.Table) -> pa.Table:
        table = table.sort_by([("cell", "ascending"), ("rep", "ascending")])
        at, of = table.column("cell").to_numpy(), table.column("rep").to_numpy()
        table = table.filter(pa.array(np.concatenate([[True], (at[1:] != at[:-1]) | (of[1:] != of[:-1])])))
        rep, cell, copies, band, half = (table.column(c).to_numpy() for c in ("rep", "cell", "copies", "band", "half"))
        grams = [np.frombuffer(x.as_buffer(), np.uint64) for x in table.column("grams")]
        bounds = np.concatenate([[0], np.cumsum([len(g) for g in grams])])
        values = signatures(np.concatenate(grams), bounds, s.bands * s.band_rows)
        root, texts, linked = np.arange(len(rep)), np.zeros(len(rep), np.int64), np.zeros(len(rep), np.int64)
        cuts = np.flatnonzero(np.diff(cell)) + 1
        for i, j in zip([0, *cuts.tolist()], [*cuts.tolist(), len(cell)], strict=True):
            a, b = compare(values[i:j], grams[i:j], half[i:j], int(band[i]), s)
            if len(a):
                root[i:j] = i + forest(a, b, j - i)
                texts[i:j] = np.bincount(a, minlength=j - i) + np.bincount(b, minlength=j - i)
                linked[i:j] = np.bincount(a, copies[i:j][b], j - i) + np.bincount(b, copies[i:j][a], j - i)
        keep = texts > 0
        return pa.table({"rep": rep[keep], "root": rep[root[keep]], "texts": texts[keep], "docs": linked[keep]})

    groups = task_groups(visits)
    return reps.mapInArrow(unfold, "rep long, copies long, cell long, band int, half int, grams binary") \
        .withColumn("_group", F.pmod(F.xxhash64("cell"), F.lit(groups))).groupBy("_group") \
        .applyInArrow(lambda t: meet(t.drop_columns(["_group"])), "rep long, root long, texts long, docs long")


def near_duplicates(docs: DataFrame, s: Settings = Settings(), key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its duplicate class and how many links it has.

    Two documents are linked if the Jaccard similarity of their sets of
    ``size``-word n-grams is at least ``threshold``.  Columns: the key (an
    integer), ``class_id`` (smallest key that links lead to), ``n_links``
    (other documents linked to it, copies included) and ``n_linked_texts``
    (different texts among them).

    Words are taken as they stand.  Documents without words (null, empty or
    blank texts) are linked to nothing and form classes of their own.  Rows
    with a null key get a null class and no links and link to nothing; of rows that share a
    key, the one with the smallest fingerprint stands for all.
    """
    found = profiles(docs, s, key, text).groupBy(key).agg(F.min(F.struct("f1", "f2", "bands", "n_grams")).alias("p"))
    found = stored(found.select(F.col(key).cast("long").alias("id"), "p.*"), "profiles")
    usable = found.where("id IS NOT NULL AND f1 IS NOT NULL")
    classes = stored(usable.groupBy("f1", "f2").agg(F.min("id").alias("rep"), F.count("*").alias("copies"), F.first("bands").alias("bands"),
                                                       F.first("n_grams").alias("n_grams")), "classes")
    links = stored(find_links(docs, classes, s, key, text), "pairs")
    roots = components(links.select(F.col("rep").alias("a"), F.col("root").alias("b")))
    counts = links.groupBy("rep").agg(F.sum("texts").alias("texts"), F.sum("docs").alias("linked"))
    known = stored(classes.drop("bands", "n_grams").join(counts, "rep", "left").join(roots.withColumnRenamed("node", "rep"), "rep", "left"), "known")
    return found.select("id", "f1", "f2").join(known, ["f1", "f2"], "left").select(
        F.col("id").alias(key), F.coalesce("root", "rep", "id").alias("class_id"),
        (F.coalesce("copies", F.lit(1)) - 1 + F.coalesce("linked", F.lit(0))).alias("n_links"),
        F.coalesce("texts", F.lit(0)).alias("n_linked_texts"))
