"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.tables import stored


def components(links: DataFrame, max_rounds: int = 50) -> DataFrame:
    """The smallest node of each node's component, as rows (``node``, ``root``).

    ``links`` has the columns ``a`` and ``b`` (long).  Each round joins every
    node's larger neighbours, then its smaller ones, to its smallest neighbour,
    until only stars are left; long chains shrink by a constant factor a round.
    Nodes without a link to another node are not returned.
    """

    def nearest(edges: DataFrame) -> DataFrame:
        """Edges (u, v) with the smallest v of each u."""
        low = stored(edges.groupBy("u").agg(F.min("v").alias("m")), "nearest")
        return edges.join(low, "u")

    edges = stored(links.where("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "links")
    state = None
    for _ in range(max_rounds):
        both = edges.select("u", "v").union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = nearest(both).where("v > u").select(F.col("v").alias("u"), F.least("u", "m").alias("v")) \
            .union(nearest(both).where("v < u AND m = v").select("u", "v")).distinct()
        small = nearest(stored(large, "links"))
        edges = stored(small.select("u", F.col("m").alias("v"))
                       .union(small.where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))).distinct(), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
        state = now
    raise RuntimeError(f"components did not settle within {max_rounds} rounds")
