"""Cutting lineage and summing in order, for the operators of this package."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from landfall.sources.tables import work_root


def settled(df: DataFrame) -> DataFrame:
    """Compute ``df`` once, into the session's shared checkpoint folder.

    Later uses read the stored rows, also after executors are lost, and Spark
    removes them when ``spark.cleaner.referenceTracking.cleanCheckpoints`` is on.
    """
    work_root(df.sparkSession)
    return df.checkpoint()


def running_total(df: DataFrame, order: list, value: str, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over all rows before this one in ``order``.

    Rows are range-sorted over the partitions, each partition sums its own
    rows, and the partitions' totals give each its offset. Only that small
    table, one row a partition, is summed in one place. ``order`` should tell
    all rows apart, or equal rows may come in any order.
    """
    ranged = settled(df.repartitionByRange(*order).withColumn("_part", F.spark_partition_id()))
    totals = ranged.groupBy("_part").agg(F.sum(value).alias("_total"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_part", F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_offset"))
    within = Window.partitionBy("_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (
        ranged.withColumn(name, F.coalesce(F.sum(value).over(within), F.lit(0)))
        .join(F.broadcast(offsets), "_part")
        .withColumn(name, F.col(name) + F.col("_offset"))
        .drop("_part", "_offset")
    )
