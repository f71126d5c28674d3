"""Near duplicates by MinHash signatures and a multi-index Hamming join.

A document's set of 5-word shingles is sketched as a signature of about 128
MinHash values, cut to 8 bits each. The signature is split into chunks. If
two signatures differ in fewer than twice as many values as there are
chunks, then by the pigeonhole principle some chunk differs in one value at
most. So each chunk is indexed once for every value left out, and every pair
under that distance meets under some key. Chunks are so many that the distance
lies at least 3.5 standard deviations above the one that a pair at the asked
similarity has on average. Pairs that meet are confirmed on their full shingle sets.
Before that, a bitmap holds for each of ``PARITY_BITS`` bins whether the set
has an odd number of shingles there. Two bitmaps never differ in more bits
than the sets differ in shingles, which rules out most pairs that are too
different and no other.

Large groups don't produce all their pairs. Documents with equal sets are one
document here. Those that meet under a key are first compared with one of
them, the key's hub. Only documents that are in different components after
that are compared with each other, which loses no link between components.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landfall.llm.tables import settled
from landfall.llm.text_arrays import (
    LOWER_ASCII, documents, joined, mixed, per_row, span_hashes, text_blocks, window_hashes, window_rows, words,
)
from landfall.operators.components import components
from landfall.sources.tables import read_table, stored

SHINGLE_WORDS = 5
VALUES = 128
PARITY_BITS = 1024
MOST_CHUNK_VALUES = 7
_FACTORS = mixed(np.arange(1, VALUES + 1, dtype=np.uint64)) | np.uint64(1)


def chunk_values(percent: int) -> tuple[int, int]:
    """How many values a chunk may hold, and the distance up to which every pair is found."""
    differ = (1 - percent / 100) * 255 / 256
    for size in range(MOST_CHUNK_VALUES, 0, -1):
        chunks = VALUES // size
        n = chunks * size
        if 2 * chunks - 1 >= n * differ + 3.5 * math.sqrt(n * differ * (1 - differ)) or size == 1:
            return size, 2 * chunks - 1


def shingles(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each row, as fingerprints, and their rows in order."""
    data = LOWER_ASCII[data]
    starts, ends, by_row = words(data, offsets)
    hashes = span_hashes(data, starts, ends)
    first, rows = window_rows(by_row, SHINGLE_WORDS)
    found = window_hashes(hashes, SHINGLE_WORDS)[first] if len(first) else hashes[:0]
    counts = np.diff(by_row)
    short = np.flatnonzero((counts > 0) & (counts < SHINGLE_WORDS))
    whole = np.zeros(len(short), np.uint64)
    for i in range(SHINGLE_WORDS - 1):
        more = counts[short] > i
        whole[more] = joined(whole[more], hashes[by_row[short[more]] + i])
    found, rows = np.concatenate([found, whole]), np.concatenate([rows, short])
    _, one = np.unique(per_row(found, rows), return_index=True)
    one = one[np.argsort(rows[one], kind="stable")]
    return found[one], rows[one]


def parities(found: np.ndarray, rows: np.ndarray, n_rows: int) -> np.ndarray:
    """For each row and bin, one bit: whether the row has an odd number of shingles there."""
    counts = np.zeros(n_rows * PARITY_BITS, np.uint8)
    np.add.at(counts, rows * PARITY_BITS + (mixed(found + np.uint64(13)) % np.uint64(PARITY_BITS)).astype(np.int64), 1)
    return np.packbits(counts & 1).view(np.int64)


def sketches(docs: DataFrame, size: int) -> DataFrame:
    """Each document's shingle count, a fingerprint of its set, its signature by chunks, and its parities."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in text_blocks(batches):
            found, rows = shingles(data, offsets)
            n = np.bincount(rows, minlength=batch.num_rows)
            filled = np.flatnonzero(n)
            values = np.zeros((batch.num_rows, VALUES // size * size), np.uint64)
            sets = np.zeros((2, batch.num_rows), np.uint64)
            if len(filled):
                heads = np.cumsum(n[filled]) - n[filled]
                for i in range(values.shape[1]):
                    values[filled, i] = mixed(np.minimum.reduceat(found * _FACTORS[i], heads)) & np.uint64(255)
                sets[0, filled] = np.add.reduceat(mixed(found), heads)
                sets[1, filled] = np.add.reduceat(mixed(found + np.uint64(7)), heads)
            places = np.uint64(256) ** np.arange(size, dtype=np.uint64)
            lists = lambda flat: pa.ListArray.from_arrays(
                np.arange(len(n) + 1, dtype=np.int32) * (len(flat) // len(n)), pa.array(flat)
            )
            chunks = (values.reshape(batch.num_rows, -1, size) * places).sum(axis=2, dtype=np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"), pa.array(n.astype(np.int64)), *map(pa.array, sets.view(np.int64)),
                    lists(chunks.ravel()), lists(parities(found, rows, batch.num_rows)),
                ],
                names=["doc_id", "n_shingles", "set_a", "set_b", "signature", "parity"],
            )

    return documents(docs).mapInArrow(
        sketch, "doc_id long, n_shingles long, set_a long, set_b long, signature array<long>, parity array<long>"
    )


def shingle_sets(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``shingles``, the full set."""

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in text_blocks(batches):
            found, rows = shingles(data, offsets)
            ends = np.searchsorted(rows, np.arange(batch.num_rows + 1)).astype(np.int32)
            lists = pa.ListArray.from_arrays(ends, pa.array(found.view(np.int64)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), lists], names=["doc_id", "shingles"])

    return docs.mapInArrow(collect, "doc_id long, shingles array<long>")


def chunk_distance(a: str, b: str) -> str:
    """SQL for the number of values in which two chunks differ."""
    low, high = "35887507618889599", "36170086419038336"  # 0x7f and 0x80 in each of seven bytes
    differ = f"({a} ^ {b})"
    return f"bit_count(((({differ} & {low}) + {low}) | {differ}) & {high})"


def candidates(apart: DataFrame, percent: int) -> DataFrame:
    """Pairs ``a``, ``b`` of documents with different labels that share a key and
    may be similar enough. Each pair counts once: under its first chunk with one
    difference at most, and the first slot there."""
    # Array functions keep the condition short. Written out for every chunk, it makes a
    # Java method too long for the JVM to compile, so it would be interpreted for each pair.
    distances = f"zip_with(x.signature, y.signature, (p, q) -> {chunk_distance('p', 'q')})"
    here = chunk_distance("x.signature[x.place div 8]", "y.signature[x.place div 8]")
    # Sets of together s shingles that differ in d are similar enough if (100 + percent) * d <= (100 - percent) * s.
    differ = " + ".join(f"bit_count(x.parity[{i}] ^ y.parity[{i}])" for i in range(PARITY_BITS // 64))
    return apart.alias("x").join(
        apart.alias("y"),
        F.expr(
            f"x.key = y.key and x.place = y.place and x.label < y.label and (x.place % 8 = 0 or {here} = 1)"
            f" and {100 + percent} * ({differ}) <= {100 - percent} * (x.n_shingles + y.n_shingles)"
            f" and aggregate({distances}, 0, (sum, d) -> sum + d) <= {chunk_values(percent)[1]}"
            f" and forall(slice({distances}, 1, int(x.place div 8)), d -> d > 1)"
        ),
    ).selectExpr("x.one as a", "y.one as b")


def confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` whose full sets are similar enough."""
    left = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("of_a"))
    right = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("of_b"))
    common = F.size(F.array_intersect("of_a", "of_b"))
    either: Column = F.size("of_a") + F.size("of_b") - common
    return pairs.join(left, "a").join(right, "b").where(100 * common >= percent * either).select("a", "b")


def near_groups(docs: DataFrame, percent: int = 85) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every document.

    Documents are linked when the intersection of their shingle sets is at
    least ``percent`` of the union; A to Z count as a to z. A component is
    named by its smallest ``doc_id``. Fewer than five words are one shingle.
    Documents without words are linked with nothing.
    """
    size, _ = chunk_values(percent)
    sketched = stored(sketches(docs, size))
    classes = sketched.where("n_shingles > 0").groupBy("set_a", "set_b", "n_shingles").agg(
        F.min("doc_id").alias("one"), F.count("*").alias("copies"),
        F.first("signature").alias("signature"), F.first("parity").alias("parity"),
    )
    classes = stored(classes)

    slots = ", ".join(f"{~(255 << 8 * i)}" for i in range(size))
    keyed = (
        classes.select("one", "copies", F.posexplode("signature").alias("chunk", "part"))
        .select("one", "copies", "chunk", "part", F.posexplode(F.expr(f"array({slots})")).alias("slot", "mask"))
        .selectExpr("one", "copies", "chunk * 8 + slot as place", "xxhash64(chunk * 8 + slot, part & cast(mask as long)) as key")
    )
    # Most keys have one document and need no hub. A window tells that from a single shuffle.
    same_key = Window.partitionBy("key")
    hub = F.min(F.struct(-F.col("copies"), "one")).over(same_key)["one"].alias("hub")
    shared = keyed.withColumn("n", F.count("*").over(same_key)).where("n > 1")
    met = stored(shared.select("key", "place", "one", hub, "n"))
    sets = stored(
        shingle_sets(documents(docs).join(met.select(F.col("one").alias("doc_id")).distinct(), "doc_id", "left_semi"))
    )
    links = settled(confirmed(met.where("one <> hub").select(F.col("one").alias("a"), F.col("hub").alias("b")).distinct(), sets, percent))

    # Documents that met under a key but are not yet in one component.
    labels = components(links).withColumnRenamed("id", "one")
    apart = met.where("n > 2").join(labels, "one", "left").withColumn("label", F.coalesce("label", "one"))
    split = apart.groupBy("key").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low < high")
    apart = apart.where("one <> hub").join(split.select("key"), "key", "left_semi")
    sketch = ["signature", "parity", "n_shingles"]
    apart = stored(apart.join(classes.select("one", *sketch), "one").select("key", "place", "one", "label", *sketch))
    more = confirmed(candidates(apart, percent), sets, percent)
    labels = components(links.union(more)).withColumnRenamed("id", "one")
    named = classes.join(labels, "one", "left").select("set_a", "set_b", "n_shingles", F.coalesce("label", "one").alias("component_id"))
    return sketched.join(named, ["set_a", "set_b", "n_shingles"], "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def drop_near_copies(docs: DataFrame, percent: int = 80) -> DataFrame:
    """One document of each group, that with the smallest id, with all columns."""
    dropped = near_groups(docs, percent).where("doc_id <> component_id").select(F.col("doc_id").alias("_dropped"))
    return docs.where("doc_id is not null").join(dropped, F.col("doc_id") == F.col("_dropped"), "left_anti")


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every row of ``documents``."""
    return near_groups(read_table(spark, folder, "documents")).withColumn("kept", F.expr("doc_id = component_id"))
