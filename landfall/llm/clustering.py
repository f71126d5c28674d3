"""Cluster vectors around centroids, which Orchard's search finds.

Each centroid keeps the other centroids sorted by their distance to it. A
vector starts at some centroid and walks that centroid's list. Whenever it
meets a closer one, it jumps there and walks that list instead, past those it
has already met. Once the next centroid on the list is more than twice as far
from the current one as the vector is, no later one can be closer, and the
search ends. So most distances are never computed, and the result is exact.

Vectors are whole numbers, so sums and distances are exact and do not depend on
how rows are spread. Tasks search in batches and return sums for each centroid;
only these, a few numbers for each centroid, meet in one place.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.llm.tables import settled
from landfall.sources.tables import read_table, stored

#: Components beyond this would overflow a squared distance of 64 bits.
LARGEST = 1 << 26
ROWS_AT_ONCE = 8192


def whole_vectors(vectors: DataFrame, size: int, scale: int) -> DataFrame:
    """``vec_id`` and ``parts``: ``floor(scale * x)`` of each component of the usable vectors.

    Left out are rows without a ``vec_id`` and vectors that are null, of
    another size, or have a null, infinite or undefined component.
    """
    x = F.col("embedding")
    usable = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    part = lambda v: F.floor(F.lit(float(scale)) * v.cast("double"))
    fits = F.forall("parts", lambda v: F.abs(v) <= LARGEST)
    return (
        vectors.where(F.col("vec_id").isNotNull() & (F.size(x) == size) & usable)
        .select(F.col("vec_id").cast("long").alias("vec_id"), F.transform(x, part).alias("parts"))
        .withColumn("parts", F.when(fits, F.col("parts")).otherwise(F.raise_error(F.lit(f"a component exceeds {LARGEST}"))))
    )


def first_centroids(vectors: DataFrame, count: int, seed: int) -> np.ndarray:
    """The vectors whose id, after the seed, has the smallest SHA-256, in that order."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    chosen = vectors.select(digest.alias("digest"), "parts").orderBy("digest", "parts").limit(count).collect()
    return np.array([row["parts"] for row in chosen], np.int64)


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The closest centroid of each vector and the squared distance; of equally close ones the first."""
    gaps = ((centroids[:, None, :] - centroids[None, :, :]) ** 2).sum(axis=2)
    lists = np.argsort(gaps, axis=1, kind="stable")
    rows = np.arange(len(vectors))
    now = np.zeros(len(vectors), np.int64)
    far = ((vectors - centroids[0]) ** 2).sum(axis=1)
    at = np.zeros(len(vectors), np.int64)
    met = np.zeros((len(vectors), len(centroids)), bool)
    met[:, 0] = True
    while len(rows):
        other = lists[now[rows], at[rows]]
        # Distances are squared, so twice as far is four times as much.
        going = gaps[now[rows], other] <= 4 * far[rows]
        rows, other = rows[going], other[going]
        at[rows] += 1
        new = ~met[rows, other]
        who, other = rows[new], other[new]
        met[who, other] = True
        distance = ((vectors[who] - centroids[other]) ** 2).sum(axis=1)
        closer = (distance < far[who]) | ((distance == far[who]) & (other < now[who]))
        who = who[closer]
        now[who], far[who], at[who] = other[closer], distance[closer], 0
        rows = rows[at[rows] < len(centroids)]
    return now, far


def _batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS_AT_ONCE):
            part = batch.slice(start, ROWS_AT_ONCE)
            yield part, part.column("parts").flatten().to_numpy(zero_copy_only=False).reshape(part.num_rows, -1)


def moved(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid at the mean of its vectors, rounded down; those without any stay."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(centroids), centroids.shape[1] + 1), np.int64)
        for _, values in _batches(batches):
            np.add.at(sums, nearest(values, centroids)[0], np.pad(values, ((0, 0), (0, 1)), constant_values=1))
        cluster, place = np.nonzero(sums)
        yield pa.RecordBatch.from_arrays(
            [pa.array(cluster), pa.array(place), pa.array(sums[cluster, place])], names=["cluster", "place", "total"]
        )

    totals = vectors.mapInArrow(add_up, "cluster long, place long, total long").groupBy("cluster", "place")
    sums = {(c, p): int(total) for c, p, total in totals.agg(F.sum(F.col("total").cast("decimal(38,0)"))).collect()}
    size = centroids.shape[1]
    mean = lambda c: [sums.get((c, p), 0) // sums[c, size] for p in range(size)]
    return np.array([mean(c) if (c, size) in sums else centroids[c] for c in range(len(centroids))], np.int64)


def cluster(vectors: DataFrame, count: int = 8, rounds: int = 10, size: int = 64, scale: int = 1024, seed: int = 3) -> DataFrame:
    """The cluster of each usable vector (see :func:`whole_vectors`) after ``rounds`` moves of the centroids.

    Returns ``vec_id``, ``cluster``, ``distance`` (squared), ``cluster_inertia``
    and ``inertia`` (distances summed over the cluster, and over all), and
    ``centroid_sha256``, of the centroid's components joined by commas. With
    fewer vectors than ``count`` there are as many clusters as vectors. Rows that
    repeat a ``vec_id`` each count. An empty table gives an empty result.
    """
    kept = stored(whole_vectors(vectors, size, scale))
    centroids = first_centroids(kept, count, seed)
    schema = "vec_id long, cluster int, distance long"
    if not len(centroids):
        return kept.selectExpr(
            "vec_id", "0 as cluster", "0L as distance", "0L as cluster_inertia", "0L as inertia", "'' as centroid_sha256"
        )
    for _ in range(rounds):
        centroids = moved(kept, centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, values in _batches(batches):
            found, distance = nearest(values, centroids)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), pa.array(found.astype(np.int32)), pa.array(distance)],
                names=["vec_id", "cluster", "distance"],
            )

    assigned = settled(kept.mapInArrow(assign, schema))
    inertia = {c: total for c, total in assigned.groupBy("cluster").agg(F.sum("distance")).collect()}
    digest = lambda c: hashlib.sha256(",".join(map(str, centroids[c].tolist())).encode()).hexdigest()
    facts = [(c, total, sum(inertia.values()), digest(c)) for c, total in inertia.items()]
    named = vectors.sparkSession.createDataFrame(
        facts, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string"
    )
    return assigned.join(F.broadcast(named), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """The cluster of every usable vector of ``embeddings``."""
    return cluster(read_table(spark, folder, "embeddings"))
