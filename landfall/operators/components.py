"""Connected components of links between ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.sources.tables import stored


def components(links: DataFrame) -> DataFrame:
    """``id`` and ``label``, the smallest id reachable, of every linked id.

    ``links`` has the columns ``a`` and ``b``, numbers or texts. Each round turns the links into
    stars: first every id links its larger neighbours to its smallest one, then
    its smaller neighbours and itself. Both keep components as they are and
    never add links. A chain of 10,000 ids in random order takes about a dozen
    rounds, one ten times as long about two more. When a round changes nothing,
    every id is linked to the smallest of its component. Links stay distributed;
    a checksum of them reaches the driver.
    """
    now = stored(_ordered(links.where("a <> b"), "a", "b"))
    seen = None
    while True:
        state = now.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.xxhash64("b").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
        both = now.union(now.select("b", "a"))
        now = _ordered(_with_smallest(both).where("b > a").select("b", "smallest"), "b", "smallest")
        lower = _with_smallest(now)
        now = lower.select(F.when(F.col("b") == F.col("smallest"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("smallest").alias("b"))
        now = stored(now.distinct())
    labels = now.select(F.col("a").alias("id"), F.col("b").alias("label"))
    return labels.union(now.select("b", "b").distinct())


def _ordered(links: DataFrame, x: str, y: str) -> DataFrame:
    """Distinct links with the larger id as ``a``."""
    return links.select(F.greatest(x, y).alias("a"), F.least(x, y).alias("b")).where("a <> b").distinct()


def _with_smallest(links: DataFrame) -> DataFrame:
    """Links with the ``smallest`` among ``a`` and everything it is linked to."""
    smallest = links.groupBy("a").agg(F.min("b").alias("_b"))
    return links.join(smallest, "a").withColumn("smallest", F.least("a", "_b")).drop("_b")
