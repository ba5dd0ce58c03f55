"""Packing of tokenised documents into fixed-length training sequences by best-fit decreasing.

Documents are cut into pieces only where they exceed a sequence.  Pieces are
dealt at random into groups of a fixed mean size, so that no task holds the corpus;
within a group the longest piece comes first and goes to the open sequence that
it fills most tightly.  A segment tree over the remaining capacities finds that
sequence in logarithmic time.  The emptiest sequence of every group is undone and
its pieces are packed once more, together with those of the other groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlens.llm.bpe import word_encoder
from cohortlens.llm.tables import stored, unused
from cohortlens.llm.words import one_array, slices, split_words, spread

PIECES = "piece int, start long, length long, ids binary"


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int, capacity: int = 4096, key: str = "doc_id",
                 text: str = "text") -> DataFrame:
    """Tokenise every text, append ``end_id`` and cut it into pieces of at most ``capacity`` ids.

    Returns per piece: the key, ``piece`` from 0, ``start`` (ids before it),
    ``length`` and ``ids`` (little-endian unsigned 32-bit).  ``tokenizer`` is
    the path of a tokenizers file with word ends.  A null text is empty and
    gives one piece with the end id alone.  Repeated rows give repeated pieces.
    """
    kind = docs.schema[key].dataType

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer)
        for part in slices(batches, text, 16 << 20):
            words = split_words(part.column(text))
            ids, counts = encoder.encode(words.distinct)
            first, sizes = (np.cumsum(counts) - counts)[words.codes], counts[words.codes]
            lengths = np.diff(np.concatenate([[0], np.cumsum(sizes)])[words.bounds])
            stops = np.cumsum(lengths + 1)
            stream = np.full(int(stops[-1]), end_id, "<u4")
            place = np.ones(len(stream), bool)
            place[stops - 1] = False
            stream[place] = ids[spread(first, sizes)]
            pieces = -(-(lengths + 1) // capacity)
            row = np.repeat(np.arange(part.num_rows), pieces)
            number = spread(np.zeros(len(pieces), np.int64), pieces)
            start = number * capacity
            length = np.minimum(capacity, lengths[row] + 1 - start)
            ends = 4 * np.concatenate([[0], np.cumsum(length)])
            blobs = pa.Array.from_buffers(pa.binary(), len(row), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(stream)])
            yield pa.RecordBatch.from_arrays(
                [part.column(key).take(pa.array(row)), pa.array(number, pa.int32()), pa.array(start), pa.array(length), blobs],
                [key, "piece", "start", "length", "ids"])

    schema = T.StructType([T.StructField(key, kind), *T._parse_datatype_string(PIECES).fields])
    return docs.select(key, text).mapInArrow(cut, schema)


class TightestFit:
    """Open sequences by remaining capacity, in a segment tree that counts them."""

    def __init__(self, capacity: int):
        self.size = 1 << capacity.bit_length()
        self.open = [0] * (2 * self.size)
        self.bins: list[list[int]] = [[] for _ in range(self.size)]

    def add(self, room: int, number: int) -> None:
        """Open sequence ``number`` with ``room`` left."""
        self.bins[room].append(number)
        self._count(room, 1)

    def _count(self, room: int, by: int) -> None:
        node = room + self.size
        while node:
            self.open[node] += by
            node >>= 1

    def take(self, length: int) -> tuple[int, int] | None:
        """Remove and return the sequence with the least room of at least ``length``, as (room, number)."""
        node = length + self.size
        while not self.open[node]:
            while node & 1:  # a right child: everything to its right hangs higher up
                node >>= 1
            if not node:
                return None
            node += 1
            if node & (node - 1) == 0:  # past the last leaf of this level
                return None
        while node < self.size:
            node *= 2
            if not self.open[node]:
                node += 1
        room = node - self.size
        self._count(room, -1)
        return room, self.bins[room].pop()


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The sequence and the offset of each piece; ties go in input order."""
    tree, used = TightestFit(capacity), 0
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    sizes = lengths.tolist()
    for i in np.argsort(-lengths, kind="stable").tolist():
        found = tree.take(sizes[i])
        if found is None:
            found, used = (capacity, used), used + 1
        room, number = found
        sequence[i], offset[i] = number, capacity - room
        if room > sizes[i]:
            tree.add(room - sizes[i], number)
    return sequence, offset


def group_of(row: str, groups: int):
    """A group number for a row, at random but always the same."""
    return F.pmod(F.xxhash64(row), F.lit(groups))


def pack(pieces: DataFrame, capacity: int = 4096, group_size: int = 8192) -> DataFrame:
    """Place pieces (a ``length`` from 1 to ``capacity``) into sequences of ``capacity`` ids.

    Keeps all rows and columns and adds ``sequence_id`` and ``offset``; the
    pieces of a sequence follow one another without gaps from offset 0.
    Columns with these names are replaced.  An empty table stays empty.
    """
    pieces = stored(pieces.drop("sequence_id", "offset"), "pieces")
    n = pieces.count()
    groups = -(-n // group_size) or 1
    group, row = unused(pieces, "group", "row")
    # A stored table gives its rows the same numbers in both reads.
    dealt = pieces.withColumn(row, F.monotonically_increasing_id()).withColumn(group, group_of(row, groups))

    def placed(table: pa.Table) -> tuple[pa.Table, np.ndarray, np.ndarray]:
        table = table.sort_by(row)
        return table, *best_fit(one_array(table.column("length")).to_numpy(), capacity)

    def emptiest(table: pa.Table) -> pa.Table:
        table, sequence, _ = placed(table)
        used = np.bincount(sequence, one_array(table.column("length")).to_numpy())
        return table.filter(pa.array(sequence == used.argmin()))

    def again(table: pa.Table) -> pa.Table:
        number = table.column("again")[0].as_py()
        table, sequence, offset = placed(table)
        return pa.table([table.column(group), table.column(row), pa.array(-1 - sequence - (number << 32)), pa.array(offset)], ["home", "row", "sequence", "offset"])

    def place(table: pa.Table, moved: pa.Table) -> pa.Table:
        number = table.column(group)[0].as_py()
        table, sequence, offset = placed(table)
        sequence += number << 32
        at = np.searchsorted(table.column(row).to_numpy(), moved.column("row").to_numpy())
        sequence[at], offset[at] = moved.column("sequence").to_numpy(), moved.column("offset").to_numpy()
        return table.drop_columns([group, row]).append_column("sequence_id", pa.array(sequence)).append_column("offset", pa.array(offset))

    light = dealt.select(group, row, F.col("length").cast("long").alias("length"))
    left = stored(light.groupBy(group).applyInArrow(emptiest, light.schema), "left-over")
    moved = left.withColumn("again", group_of(row, -(-left.count() // group_size) or 1)).groupBy("again") \
        .applyInArrow(again, "home long, row long, sequence long, offset long")
    schema = T.StructType([*pieces.schema.fields, T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])
    return dealt.groupBy(group).cogroup(moved.groupBy("home")).applyInArrow(place, schema)
