"""Count the tokens of each document in flat token files.

Such a file holds the ids of many documents one after another, each closed by
an end id, without an index. Files are cut into blocks, each block is searched
for the end id as one array, and a prefix scan over the blocks' last ends
joins the documents that run across blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BLOCK_TOKENS = 1 << 19


def document_tokens(spark: SparkSession, path: str, end_id: int, id_bytes: int = 2) -> DataFrame:
    """``file``, ``doc_no``, ``start`` and ``n_tokens`` of each document, without its end id.

    Ids are little-endian numbers of ``id_bytes`` bytes. Two ends in a row
    hold an empty document. Tokens after the last end are one more document,
    with ``complete`` false; bytes that fill no whole id are ignored. Spark
    reads a file as one value, so one file may hold up to 2 GB; larger sets
    come in many files.
    """
    size = BLOCK_TOKENS * id_bytes
    files = spark.read.format("binaryFile").load(path).where(F.col("length") >= id_bytes)
    cut = F.expr(f"transform(sequence(0, cast((length - 1) div {size} as int)), i -> substring(content, i * {size} + 1, {size}))")
    blocks = files.select(F.col("path").alias("file"), F.posexplode(cut).alias("block", "ids"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                block = batch.column("block")[i].as_py()
                raw = batch.column("ids")[i].as_buffer()
                ids = np.frombuffer(raw, f"<u{id_bytes}", len(raw) // id_bytes)
                ends = np.flatnonzero(ids == end_id) + block * BLOCK_TOKENS
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("file").slice(i, 1), pa.array([block], pa.int32()),
                        pa.array([ends], pa.list_(pa.int64())), pa.array([block * BLOCK_TOKENS + len(ids)]),
                    ],
                    names=["file", "block", "ends", "stop"],
                )

    found = blocks.mapInArrow(search, "file string, block int, ends array<long>, stop long")
    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    following = Window.partitionBy("file").orderBy("block").rowsBetween(1, 1)
    joined = found.select(
        "file", "ends", "stop",
        F.coalesce(F.max(F.array_max("ends")).over(before), F.lit(-1)).alias("last"),
        F.coalesce(F.sum(F.size("ends")).over(before), F.lit(0)).alias("docs"),
        F.count("block").over(following).alias("more"),
    )
    open_end = F.coalesce(F.array_max("ends"), "last") + 1 < F.col("stop")
    ends = F.when((F.col("more") == 0) & open_end, F.array_append("ends", F.col("stop"))).otherwise(F.col("ends"))
    each = joined.select("file", "last", "docs", "stop", ends.alias("ends")).select(
        "file", "last", "docs", "stop", "ends", F.posexplode("ends").alias("i", "end")
    )
    start = F.when(F.col("i") == 0, F.col("last")).otherwise(F.expr("get(ends, i - 1)")) + 1
    return each.select(
        "file",
        (F.col("docs") + F.col("i")).alias("doc_no"),
        start.alias("start"),
        (F.col("end") - start).alias("n_tokens"),
        (F.col("end") < F.col("stop")).alias("complete"),
    )
