"""Dense row numbering without a single-partition window.

``row_number().over(Window.orderBy(...))`` moves every row to one task. Here
rows are grouped into ordered buckets instead: a small table of bucket sizes
gives each bucket its starting offset, and rows are numbered inside their own
bucket in parallel. The result equals a global ``row_number`` in the same
order, so it is deterministic and independent of partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def hex_prefix_bucket(col: str, length: int = 3) -> Column:
    """Bucket on the first ``length`` characters of a hex key (at most
    ``16 ** length`` buckets, evenly filled for hash keys)."""
    return F.substring(F.col(col), 1, length)


def _rows_before(sizes: DataFrame, per: Sequence[str], bcols: Sequence[str]) -> DataFrame:
    """``_offset``: the rows of all lower buckets. With several bucket columns,
    sizes are summed for each value of the first one, then within each, so
    one task never holds all buckets."""
    first, *rest = bcols
    if not rest:
        before = Window.partitionBy(*per).orderBy(first).rowsBetween(Window.unboundedPreceding, -1)
        return sizes.select(*per, first, F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    totals = _rows_before(sizes.groupBy(*per, first).agg(F.sum("_size").alias("_size")), per, [first])
    inner = _rows_before(sizes, [*per, first], rest).withColumnRenamed("_offset", "_inner")
    return inner.join(totals, [*per, first]).withColumn("_offset", F.col("_offset") + F.col("_inner")).drop("_inner")


def number_rows(
    df: DataFrame,
    order: Sequence[Column | str],
    bucket: Sequence[Column],
    start: int | Column = 1,
    name: str = "seq",
    per: Sequence[str] = (),
    where: Column | None = None,
) -> DataFrame:
    """Add ``name`` = start, start + 1, ... in ``order``.

    ``bucket`` must be a prefix-compatible coarsening of ``order``: every row
    of a lower bucket sorts before every row of a higher one. ``order`` must
    be a total order (end it with a unique key) for the numbers to be
    deterministic. The bucket-size table has one row per bucket, so keep the
    bucket count bounded (a hash prefix, a day, a file sequence number).
    With ``per`` columns, numbering restarts at ``start`` for each of their
    values (for example line numbers per file, bucketed by file split).
    With ``where``, only rows meeting it are numbered (and counted); the
    others pass through with a NULL number, so a caller need not split and
    re-union its frame.
    """
    bcols = [f"_bucket{i}" for i in range(len(bucket))]
    keep = F.lit(True) if where is None else F.coalesce(where, F.lit(False))
    tagged = df.select("*", *[b.alias(n) for b, n in zip(bucket, bcols)], keep.alias("_numbered"))
    within = Window.partitionBy(*per, *bcols).orderBy(F.col("_numbered").desc(), *order)
    ranked = tagged.withColumn("_rank", F.row_number().over(within))
    # Sizes come from the ranked rows themselves, so the input is shuffled
    # once; both uses read the same exchange.
    sizes = ranked.groupBy(*per, *bcols).agg(F.count_if("_numbered").alias("_size"))
    offsets = _rows_before(sizes, per, bcols)
    start_col = start if isinstance(start, Column) else F.lit(start)
    number = F.when(F.col("_numbered"), start_col + F.col("_offset") + F.col("_rank") - 1)
    return (
        ranked.join(offsets, [*per, *bcols])
        .withColumn(name, number)
        .drop(*bcols, "_offset", "_rank", "_numbered")
    )
