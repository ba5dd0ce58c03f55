"""Documents dealt into blocks of bounded size that a task can hold as a whole.

A step that needs facts about the whole corpus for each document sends them to
the document's block (one entry per block instead of one per document), which
keeps a fact shared by very many documents small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

def count_blocks(docs: DataFrame, text: str = "text", block_bytes: int = 8 << 20, at_least: int = 64) -> int:
    """How many blocks keep about ``block_bytes`` of text each."""
    total = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    return max(at_least, -(-total // block_bytes))


def in_blocks(docs: DataFrame, n_blocks: int, key: str, block: str) -> DataFrame:
    """Add the block number as column ``block``, a hash of ``key``, and bring each block together."""
    return docs.withColumn(block, F.pmod(F.xxhash64(F.col(key)), F.lit(n_blocks)).cast("int")).repartition(n_blocks, block)
