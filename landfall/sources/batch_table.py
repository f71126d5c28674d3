"""Parquet tables kept as a base plus numbered change batches.

Parquet has no ``MERGE`` or ``DELETE``, so a table that changes is stored as
batches. Batch N holds what step N wrote: new rows, new copies of changed
rows, and tombstones (``_deleted``) for removed rows. Readers resolve the table
by taking, for each key, the row of the latest batch and dropping tombstones.
The optional base table counts as batch 0 and is never copied.

One load may write thousands of batches. They lie together in one folder,
``<path>/load=N/``, named after the first of them, so the number of stored files
follows the amount of data and not the number of batches. A load that begins at
batch N replaces whatever was written from N on: a retry overwrites its own
folder, and batches of an earlier, longer load count only up to N. So writes are
idempotent, and load N reads only batches below N.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

_LOAD = T.StructField("load", T.IntegerType())


def write_batches(rows: DataFrame, path: str, first: int) -> None:
    """Write one load: ``rows`` with their ``batch_id``, which is ``first`` or higher."""
    rows.write.mode("overwrite").parquet(f"{path}/load={first}")


def read_batches(spark: SparkSession, path: str, schema: T.StructType, before: int | None = None) -> DataFrame:
    """The rows of all loads (of batches below ``before``), each batch from the
    last load that could write it. ``schema`` includes ``batch_id``."""
    written = spark.read.schema(T.StructType([*schema.fields, _LOAD])).parquet(path)
    starts = sorted({int(file.split("/")[-2].removeprefix("load=")) for file in written.inputFiles()})
    if before is not None:
        # The folder that is about to be rewritten must not be read either.
        written = written.filter((F.col("load") < before) & (F.col("batch_id") < before))
    if len(starts) > 1:
        ends = spark.createDataFrame(list(zip(starts, starts[1:])), "load int, _end int")
        written = written.join(F.broadcast(ends), "load", "left").filter(
            F.col("_end").isNull() | (F.col("batch_id") < F.col("_end"))
        )
    return written.select(*schema.names)


def create_batches(spark: SparkSession, path: str, schema: T.StructType) -> None:
    """Make the folder with an empty append (existing loads stay as they are), so
    that reading before the first load finds no rows rather than a missing path."""
    spark.createDataFrame([], T.StructType([*schema.fields, _LOAD])).write.mode("append").partitionBy("load").parquet(path)


class BatchTable:
    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        schema: T.StructType,
        base: DataFrame | None = None,
    ):
        self.spark = spark
        self.path = path
        self.key = list(key)
        self.schema = schema
        self.base = base
        self.columns = [f.name for f in schema.fields]
        self._full_schema = T.StructType(
            [*schema.fields, T.StructField("_deleted", T.BooleanType()), T.StructField("batch_id", T.IntegerType())]
        )
        self._ready = False

    def write(self, rows: DataFrame, first: int, deleted: bool = False) -> None:
        """Write ``rows`` as batch ``first``, or, where they have a ``batch_id`` of
        their own, as the batches of one load that begins at ``first``."""
        out = rows.select(
            *self.columns,
            F.lit(deleted).alias("_deleted") if "_deleted" not in rows.columns else "_deleted",
            (F.col("batch_id") if "batch_id" in rows.columns else F.lit(first)).cast("int").alias("batch_id"),
        )
        write_batches(out, self.path, first)
        self._ready = True

    def batches(self, before: int | None = None) -> DataFrame:
        """All written batch rows, of batches below ``before`` if given (none before the first write)."""
        if not self._ready:
            create_batches(self.spark, self.path, self._full_schema)
            self._ready = True
        return read_batches(self.spark, self.path, self._full_schema, before)

    def resolved(self, before: int | None = None) -> DataFrame:
        """The table as of all batches below ``before`` (all when None).

        Only keys that some batch touched are sorted (latest batch wins,
        tombstones drop out); base rows no batch touched pass through a
        left-anti join against those keys, so the base is not shuffled when
        the batches are small.
        """
        if before is not None and before <= 1:
            # Batches are numbered from 1, so nothing precedes batch 1.
            if self.base is not None:
                return self.base.select(*self.columns)
            return self.spark.createDataFrame([], self.schema)
        written = self.batches(before)
        later = F.lead("batch_id").over(Window.partitionBy(*self.key).orderBy("batch_id"))
        latest = written.withColumn("_later", later).filter(F.col("_later").isNull())
        live = latest.filter(~F.col("_deleted")).select(*self.columns)
        if self.base is None:
            return live
        untouched = self.base.select(*self.columns).join(written.select(*self.key), self.key, "left_anti")
        return untouched.unionByName(live)

    def last_batch(self) -> int:
        """Highest written batch id, 0 before the first write."""
        top = self.batches().agg(F.max("batch_id")).first()[0]
        return int(top or 0)
