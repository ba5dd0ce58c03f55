"""Exact top-k search by inner product with M-trees.

Vectors go to the cell of the nearest of some chosen vectors, and the cells are
cut into blocks; every block gets an M-tree, stored as a table of pages.  A page has a routing vector, a covering radius and its distance to the
parent page's routing vector; leaves also keep each member's distance to theirs.
For a query q and a vector x within distance r of a routing vector p,
q . x <= q . p + |q| r, so the best-first search skips pages and members that
the stored distances rule out, without computing their products.

A query first searches one block of the cell that suits it best.  Its k-th score
there rules out whole cells by the same bound; only the blocks of the others are
searched in a second round.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.llm.tables import stored

PAGES = "block int, page int, parent int, radius double, to_parent double, routing binary, ids binary, vectors binary, apart binary"
SLACK = 1e-3  # scores are whole numbers; this covers the rounding of distances
SENT_ROWS = 1 << 14  # queries sent to blocks in one piece


def build(ids: np.ndarray, vectors: np.ndarray, leaf: int = 1024, fanout: int = 8) -> list[tuple]:
    """Pages of an M-tree: (page, parent, radius, distance to parent, routing vector, members or None, distances).

    A page of up to ``leaf`` vectors is searched with one matrix product;
    visiting smaller pages costs more than their tighter radii save.
    """
    pages: list[tuple] = []
    todo = [(np.arange(len(ids)), -1, vectors[0])]
    while todo:
        rows, parent, above = todo.pop()
        mean = vectors[rows].mean(0)
        routing = vectors[rows[np.argmin(((vectors[rows] - mean) ** 2).sum(1))]]
        apart = np.sqrt(((vectors[rows] - routing) ** 2).sum(1))
        small = len(rows) <= leaf
        pages.append((len(pages), parent, apart.max(), float(np.sqrt(((routing - above) ** 2).sum())), routing, rows if small else None, apart))
        if small:
            continue
        seeds = vectors[rows[np.linspace(0, len(rows) - 1, fanout).astype(int)]]
        near = np.argmin((seeds ** 2).sum(1) - 2 * vectors[rows] @ seeds.T, 1)
        parts = [rows[near == i] for i in range(fanout)]
        if max(map(len, parts)) == len(rows):  # equal vectors
            parts = np.array_split(rows, fanout)
        todo += [(p, len(pages) - 1, routing) for p in parts if len(p)]
    return pages


@dataclass
class Tree:
    """Pages as arrays, for searching."""

    routing: np.ndarray
    radius: np.ndarray
    to_parent: np.ndarray
    children: list[np.ndarray]
    ids: list[np.ndarray]
    vectors: list[np.ndarray]
    apart: list[np.ndarray]

    def search(self, own: int, q: np.ndarray, k: int, floor: float = -np.inf) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` best vectors other than ``own`` that score ``floor`` or more; ties go to the smaller id."""
        norm = float(np.sqrt(q @ q))
        size = norm * (float(np.sqrt(self.routing[0] @ self.routing[0])) + self.radius[0])  # no product is greater
        large, slack = size >= 1 << 53, SLACK + 1e-12 * size
        ids, scores, least = np.zeros(0, np.int64), np.zeros(0, np.int64), floor
        product = float(self.routing[0] @ q)
        queue = [(-(product + norm * self.radius[0]), 0, product)]
        while queue:
            bound, page, product = heapq.heappop(queue)
            if -bound + slack < least:
                break
            below = self.children[page]
            if len(below):
                below = below[product + norm * (self.to_parent[below] + self.radius[below]) + slack >= least]
                products = self.routing[below] @ q
                for b, c, p in zip((-(products + norm * self.radius[below])).tolist(), below.tolist(), products.tolist(), strict=True):
                    heapq.heappush(queue, (b, c, p))
                continue
            some = product + norm * self.apart[page] + slack >= least
            held = self.vectors[page][some]
            found = held.astype(np.int64) @ q.astype(np.int64) if large else (held @ q).astype(np.int64)
            who = self.ids[page][some]
            good = (found >= least) & (who != own)
            if good.any():
                ids, scores = np.concatenate([ids, who[good]]), np.concatenate([scores, found[good]])
                order = np.lexsort((ids, -scores))[:k]
                ids, scores = ids[order], scores[order]
                least = scores[-1] if len(scores) == k else floor
        return ids, scores


def load(table: pa.Table) -> Tree:
    """The tree in a table of pages."""
    table = table.sort_by("page")
    read = lambda name, kind=np.float64: [np.frombuffer(x.as_buffer(), kind) for x in table.column(name)]
    routing = np.stack(read("routing"))
    parent = table.column("parent").to_numpy()
    return Tree(routing, table.column("radius").to_numpy(), table.column("to_parent").to_numpy(),
                [np.flatnonzero(parent == i) for i in range(len(parent))], read("ids", np.int64),
                [v.reshape(-1, routing.shape[1]) for v in read("vectors")], read("apart"))


def by_length(rows: pa.RecordBatch) -> Iterator[tuple[int, pa.RecordBatch, np.ndarray]]:
    """The rows with vectors of each length, and these vectors as a matrix."""
    lengths = pc.list_value_length(rows.column("vector"))
    for n in pc.unique(lengths).to_pylist():
        same = rows.filter(pc.equal(lengths, n))
        yield n, same, same.column("vector").flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, n)


@dataclass
class Cells:
    """The cells of vectors of one length: chosen vectors, and what lies around them."""

    chosen: np.ndarray
    radius: np.ndarray | None = None
    first: np.ndarray | None = None  # number of the first block
    blocks: np.ndarray | None = None

    def nearest(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The cell of each vector and its distance to the chosen one."""
        cell = np.argmin((self.chosen ** 2).sum(1) - 2 * x @ self.chosen.T, 1)
        return cell, np.sqrt(((x - self.chosen[cell]) ** 2).sum(1))

    def home(self, q: np.ndarray) -> np.ndarray:
        """For each query the first block of the cell with the greatest product, empty cells aside."""
        return self.first[np.where(self.blocks > 0, q @ self.chosen.T, -np.inf).argmax(1)]

    def reach(self, q: np.ndarray, floor: np.ndarray) -> np.ndarray:
        """For each query and cell, whether the cell may hold a vector that scores ``floor`` or more."""
        norms = np.sqrt((q ** 2).sum(1))[:, None]
        size = norms * (np.sqrt((self.chosen ** 2).sum(1)) + self.radius)
        return (q @ self.chosen.T + norms * self.radius + SLACK + 1e-12 * size >= floor[:, None]) & (self.blocks > 0)


def choose(vectors: DataFrame, n_cells: int) -> dict[int, Cells]:
    """Up to ``n_cells`` vectors of each length, spread over the ids."""
    slot = F.pmod(F.xxhash64("id"), F.lit(n_cells))
    rows = vectors.groupBy(F.size("vector").alias("n"), slot.alias("slot")).agg(F.min(F.struct("id", "vector")).alias("one")).orderBy("n", "slot").collect()
    return {n: Cells(np.array([r.one.vector for r in rows if r.n == n], np.float64)) for n in sorted({r.n for r in rows})}


def measure(dealt: DataFrame, cells: dict[int, Cells], block_rows: int) -> None:
    """Fill in radii and blocks of the cells from the vectors ``dealt`` to them."""
    found = {(r.n, r.cell): r for r in dealt.groupBy(F.size("vector").alias("n"), "cell").agg(F.count(F.lit(1)).alias("rows"), F.max("apart").alias("apart")).collect()}
    total = 0
    for n, c in cells.items():
        held = [found.get((n, i)) for i in range(len(c.chosen))]
        c.radius = np.array([r.apart if r else 0.0 for r in held])
        c.blocks = np.array([-(-r.rows // block_rows) if r else 0 for r in held])
        c.first = total + np.cumsum(c.blocks) - c.blocks
        total += int(c.blocks.sum())


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 5, block_rows: int = 4096, query_rows: int = 16_384,
          page_rows: int = 1024, max_cells: int = 1024) -> DataFrame:
    """The ``k`` vectors with the greatest inner product for each query, exactly.

    Both tables have ``id`` (long) and ``vector`` (an array of whole numbers
    below 2^53 whose inner products stay below 2^63).  Columns of the result: ``query_id``,
    ``rank`` from 1, ``id``, ``score``.  A vector with the query's own id is no
    result; ties go to the smaller id; fewer than ``k`` candidates give fewer
    rows.  Only vectors of the query's length are compared.  Null ids or
    vectors and empty vectors take no part; of rows that share an id, the one
    with the smallest vector counts.

    Blocks hold about ``block_rows`` vectors, and ``page_rows`` bounds those of a
    leaf page.  There are up to ``max_cells`` cells for each length of vectors, a
    few megabytes that go to every task; larger cells have more blocks.
    """
    one = lambda df: df.where("id IS NOT NULL AND size(vector) > 0").groupBy("id").agg(F.min("vector").alias("vector"))
    queries = stored(one(queries), "queries")
    vectors = one(vectors)
    n_groups = -(-queries.count() // query_rows) or 1
    cells = choose(vectors, min(max_cells, max(32, -(-vectors.count() // block_rows))))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for n, rows, x in by_length(batch):
                cell, apart = cells[n].nearest(x)
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(cell, pa.int32()), pa.array(apart)], ["id", "vector", "cell", "apart"])

    dealt = stored(vectors.mapInArrow(deal, "id long, vector array<long>, cell int, apart double"), "vectors")
    measure(dealt, cells, block_rows)

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for n, rows, _ in by_length(batch):
                cell, spread = rows.column("cell").to_numpy(), rows.column("spread").to_numpy()
                block = cells[n].first[cell] + spread % cells[n].blocks[cell]
                yield pa.RecordBatch.from_arrays([rows.column("id"), rows.column("vector"), pa.array(block, pa.int32())], ["id", "vector", "block"])

    def grow(table: pa.Table) -> pa.Table:
        ids = table.column("id").to_numpy()
        data = np.stack([np.asarray(v.values, np.float64) for v in table.column("vector")])
        rows = []
        for page, parent, radius, to_parent, routing, members, apart in build(ids, data, page_rows):
            held = members if members is not None else np.zeros(0, np.int64)
            rows.append((table.column("block")[0].as_py(), page, parent, radius, to_parent, routing.tobytes(), ids[held].tobytes(),
                         data[held].tobytes(), apart[:len(held)].tobytes()))
        names = [f.split()[0] for f in PAGES.split(", ")]
        kinds = [pa.int32(), pa.int32(), pa.int32(), pa.float64(), pa.float64(), *[pa.binary()] * 4]
        return pa.table([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), kinds, strict=True)], names)

    blocks = dealt.withColumn("spread", F.pmod(F.xxhash64("id"), F.lit(1 << 31))).mapInArrow(number, "id long, vector array<long>, block int")
    trees = stored(blocks.groupBy("block").applyInArrow(grow, PAGES), "pages")

    def start(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for n, rows, q in by_length(batch):
                if n in cells:
                    yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(cells[n].home(q), pa.int32())], ["id", "vector", "home"])

    def go_on(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for n, rows, q in by_length(batch):
                c, home = cells[n], rows.column("home").to_numpy()
                floor = rows.column("floor").cast(pa.float64(), safe=False).fill_null(-np.inf).to_numpy()
                step = max(1, SENT_ROWS // int(c.blocks.sum()))
                for at in range(0, len(q), step):
                    asked, cell = np.nonzero(c.reach(q[at:at + step], floor[at:at + step]))
                    many = c.blocks[cell]
                    asked, first = np.repeat(asked + at, many), np.repeat(c.first[cell], many)
                    block = first + np.arange(len(first)) - np.repeat(np.cumsum(many) - many, many)
                    other = block != home[asked]
                    sent = rows.select(["id", "vector", "floor"]).take(pa.array(asked[other]))
                    yield pa.RecordBatch.from_arrays([*sent.columns, pa.array(block[other], pa.int32())], ["id", "vector", "floor", "block"])

    def look(pages: pa.Table, asked: pa.Table) -> pa.Table:
        out: list[tuple] = []
        if pages.num_rows and asked.num_rows:
            tree = load(pages)
            for own, q, floor in zip(asked.column("id").to_pylist(), asked.column("vector"), asked.column("floor").to_pylist(), strict=True):
                ids, scores = tree.search(own, np.asarray(q.values, np.float64), k, -np.inf if floor is None else floor)
                out += zip([own] * len(ids), ids.tolist(), scores.tolist(), strict=True)
        columns = list(zip(*out, strict=True)) or [(), (), ()]
        return pa.table([pa.array(c, pa.int64()) for c in columns], ["query_id", "id", "score"])

    def search(asked: DataFrame) -> DataFrame:
        parts = asked.withColumn("part", F.pmod(F.xxhash64("id"), F.lit(n_groups)).cast("int"))
        spread = trees.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(n_groups - 1))))
        return spread.groupBy("block", "part").cogroup(parts.groupBy("block", "part")).applyInArrow(look, "query_id long, id long, score long")

    asked = stored(queries.mapInArrow(start, "id long, vector array<long>, home int"), "asked")
    near = stored(search(asked.select("id", "vector", F.lit(None).cast("long").alias("floor"), F.col("home").alias("block"))), "near")
    floors = near.groupBy(F.col("query_id").alias("id")).agg(F.when(F.count("id") == k, F.min("score")).alias("floor"))
    rest = asked.join(floors, "id", "left").select("id", "vector", "home", "floor").mapInArrow(go_on, "id long, vector array<long>, floor long, block int")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return near.union(search(rest)).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")
