"""Claim lines stored by person, so that joins and groupings by person need no shuffle of the lines.

The table is bucketed on the person and a slot.  Most persons have slot 0 only.
A person with more lines than a bucket should hold, such as a placeholder
member that pools a large share of all claims, has several slots, and each of
their claims lies in one of them.  Person tables that are joined to the lines
get one row per slot.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SLOT = "slot"


@dataclass(frozen=True)
class LinesByPerson:
    """Stored claim lines with their slot, and the persons that have several."""

    lines: DataFrame
    busy: DataFrame

    def per_slot(self, persons: DataFrame) -> DataFrame:
        """``persons`` with one row per slot of each person, to join on person and slot."""
        slots = F.sequence(F.lit(0), F.coalesce(F.col("_slots"), F.lit(1)) - 1)
        return persons.join(F.broadcast(self.busy), "pers_id", "left").withColumn(SLOT, F.explode(slots)).drop("_slots")


def add_slots(claims: DataFrame, busy: DataFrame) -> DataFrame:
    """Add the slot that follows from person and claim; ``busy`` has fewer rows than the table has buckets."""
    slot = F.pmod(F.xxhash64("clm_id"), F.coalesce(F.col("_slots"), F.lit(1))).cast("int")
    return claims.join(F.broadcast(busy), "pers_id", "left").withColumn(SLOT, slot).drop("_slots")


def store_by_person(lines: DataFrame, path: str, buckets: int | None = None) -> LinesByPerson:
    """Write ``lines`` (with ``pers_id`` and ``clm_id``) to ``path`` in ``buckets`` buckets and return them read back.

    The table is registered in the session's catalog under a name of its own,
    as only tables of a catalog keep their buckets.  ``buckets`` defaults to
    the session's number of shuffle partitions.
    """
    spark = lines.sparkSession
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    counts = lines.groupBy("pers_id").count()
    share = max((lines.count()) / buckets, 1)
    busy = counts.where(F.col("count") > share).select("pers_id", F.ceil(F.col("count") / share).cast("int").alias("_slots"))
    busy.write.parquet(f"{path}-busy")
    busy = spark.read.parquet(f"{path}-busy")
    name = f"claim_lines_{uuid.uuid4().hex[:12]}"
    add_slots(lines, busy).repartition(buckets, "pers_id", SLOT) \
        .write.bucketBy(buckets, "pers_id", SLOT).sortBy("pers_id").option("path", path).saveAsTable(name)
    return LinesByPerson(spark.table(name), busy)
