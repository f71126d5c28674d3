"""File arrivals as a stream, and the stream runners.

:func:`listing_table_stream` reads a ``landed_files`` listing table as a
stream, for landing areas whose files are catalogued by another system. Real
folders have a source of their own in :mod:`landfall.sources.landing_folder`.

:func:`run_stream` and :func:`run_until_idle` drive a ``foreachBatch`` handler
until everything that has arrived is processed, keeping source progress in a
checkpoint folder.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LISTING_SCHEMA = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("folder", T.StringType()),
        T.StructField("landed_at", T.TimestampNTZType()),
        T.StructField("size_bytes", T.LongType()),
        T.StructField("header", T.StringType()),
    ]
)


# Spark's file streams leave out files this much older than the newest one.
ANY_AGE = "36500d"

def listing_table_stream(spark: SparkSession, folder: str, name: str = "landed_files") -> DataFrame:
    """The ``<folder>/<name>.parquet`` listing read as a stream. As a folder
    of Parquet files it may grow: rows of files added later follow on the next
    read, however old the files are."""
    # As a pattern, the path may name a single file as well as a folder.
    path = f"{folder.rstrip('/')}/[{name[0]}]{name[1:]}.parquet"
    return spark.readStream.schema(LISTING_SCHEMA).option("maxFileAge", ANY_AGE).parquet(path)


def run_stream(
    stream: DataFrame,
    handler: Callable[[DataFrame, int], None],
    checkpoint: str,
    name: str | None = None,
) -> None:
    """Process everything available now with ``handler`` and stop. Source
    progress is saved in ``checkpoint``, so a later run resumes after the
    last committed micro-batch."""
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def run_until_idle(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Like :func:`run_stream`, for sources that hand out their rows over
    several micro-batches: goes on until one finds nothing new."""
    query = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint).start()
    try:
        query.processAllAvailable()
    finally:
        query.stop()


def checkpoint_folder(root: str, name: str) -> str:
    return os.path.join(root, "_checkpoints", name)
