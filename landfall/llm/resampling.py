"""Draw the documents that look most like a target distribution.

A document's words and pairs of neighbouring words fall into ``BUCKETS``
buckets. Counted over the whole corpus and over the target texts, each bucket
gets a gain: how much likelier the target is to use it. A document's weight is
the mean gain of its features. Noise of a Gumbel distribution, fixed by the
seed and the ``doc_id``, is added to the weights; taking the highest sums is
then a draw without replacement in proportion to the exponentials of the weights.

The highest sums are found by a radix sort from the lowest digit to the
highest. Each pass counts how often a digit occurs in each block of rows,
turns the counts into offsets over all blocks, and so knows the place of every
row after the pass. Rows of one digit keep their order. No task ever holds more
than a block of rows or one row per block, whatever values are frequent.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landfall.llm.tables import settled
from landfall.llm.text_arrays import LOWER_ASCII, documents, text_blocks, words
from landfall.sources.tables import read_table

BUCKETS = 10_000
DIGIT_BITS = 11
BLOCK_ROWS = 1 << 20
#: Spans longer than this are hashed one by one instead of all at once.
LONG_SPAN = 64

#: ASCII bytes other than 0-9 and a-z stand between words; other scripts' bytes belong to words.
_BETWEEN = np.zeros(256, bool)
_BETWEEN[:128] = True
_BETWEEN[48:58] = _BETWEEN[97:123] = False


def _crc_table() -> np.ndarray:
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, (table >> np.uint32(1)) ^ np.uint32(0xEDB88320), table >> np.uint32(1))
    return table


_CRC = _crc_table()


def crc32_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, before: np.ndarray | None = None) -> np.ndarray:
    """CRC-32 of the bytes of each span, continued from the checksums ``before`` if given."""
    sizes = ends - starts
    order = np.argsort(-sizes, kind="stable")
    out = np.zeros(len(sizes), np.uint32) if before is None else before.copy()
    n_long = int((sizes > LONG_SPAN).sum())
    for i in order[:n_long]:
        out[i] = zlib.crc32(data[starts[i] : ends[i]], int(out[i]))
    order = order[n_long:]
    if not len(order):
        return out
    state, first = ~out[order], starts[order]
    longer = np.searchsorted(-sizes[order], -np.arange(sizes[order[0]]), side="left")
    for at, n in enumerate(longer):
        state[:n] = _CRC[(state[:n] ^ data[first[:n] + at]) & np.uint32(255)] ^ (state[:n] >> np.uint32(8))
    out[order] = ~state
    return out


def feature_buckets(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of every word and word pair of each row, and the row of each."""
    data = LOWER_ASCII[data]
    starts, ends, by_row = words(data, offsets, _BETWEEN)
    rows = np.repeat(np.arange(len(offsets) - 1), np.diff(by_row))
    one = crc32_spans(data, starts, ends)
    paired = np.flatnonzero(rows[1:] == rows[:-1])
    spaced = _CRC[(~one[paired] ^ np.uint32(32)) & np.uint32(255)] ^ (~one[paired] >> np.uint32(8))
    two = crc32_spans(data, starts[paired + 1], ends[paired + 1], ~spaced)
    found = np.concatenate([one, two]) % np.uint32(BUCKETS)
    return found.astype(np.int64), np.concatenate([rows, rows[paired]])


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """How many features of all texts fall into each bucket; one array of ``BUCKETS`` numbers."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for _, data, offsets in text_blocks(batches):
            total += np.bincount(feature_buckets(data, offsets)[0], minlength=BUCKETS)
        filled = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(filled), pa.array(total[filled])], names=["bucket", "n"])

    counts = np.zeros(BUCKETS, np.int64)
    for bucket, n in texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        counts[bucket] = n
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of a bucket's smoothed shares of target and corpus, rounded down."""
    n_corpus, n_target = float(corpus.sum() + BUCKETS), float(target.sum() + BUCKETS)
    ratios = ((target + 1.0) * n_corpus) / ((corpus + 1.0) * n_target)
    return np.array([math.floor(1000 * math.log(r)) for r in ratios.tolist()], np.int64)


def weights(docs: DataFrame, gains: np.ndarray) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features`` and ``weight``, the mean gain rounded down."""

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in text_blocks(batches):
            found, rows = feature_buckets(data, offsets)
            n = np.bincount(rows, minlength=batch.num_rows)
            order = np.argsort(rows, kind="stable")
            sums = np.concatenate([[0], np.cumsum(gains[found[order]])])
            ends = np.cumsum(n)
            mean = (sums[ends] - sums[ends - n]) // np.maximum(n, 1)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array((n + 1) // 2), pa.array(n), pa.array(mean)],
                names=["doc_id", "n_words", "n_features", "weight"],
            )

    return documents(docs).mapInArrow(weigh, "doc_id long, n_words long, n_features long, weight long")


def with_noise(weighted: DataFrame, seed: int) -> DataFrame:
    """Add ``score``: the weight and a Gumbel number that follows from seed and ``doc_id``."""
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256), 1, 8)
    uniform = (F.conv(digits, 16, 10).cast("double") + F.lit(0.5)) / F.lit(4294967296.0)
    return weighted.withColumn("score", F.col("weight") + F.floor(F.lit(-1000.0) * F.log(-F.log(uniform))).cast("long"))


def radix_ranks(rows: DataFrame, keys: list[tuple[Column, bool]], name: str) -> DataFrame:
    """Add ``name``: 1, 2, ... in the order of whole-number ``keys``, each with whether it descends.

    The first key counts most. Rows with equal keys get ranks in any order.
    """
    columns = [f"_key{i}" for i in range(len(keys))]
    keyed = rows.select("*", *[key.cast("long").alias(c) for (key, _), c in zip(keys, columns)])
    now = settled(keyed.withColumn("_place", F.monotonically_increasing_id()))
    spans = now.agg(*[f(c) for c in columns for f in (F.min, F.max)]).first()
    if spans[0] is None:
        return rows.withColumn(name, F.lit(None).cast("long"))
    for i in reversed(range(len(keys))):
        low, high = spans[2 * i], spans[2 * i + 1]
        distance = F.lit(high) - F.col(columns[i]) if keys[i][1] else F.col(columns[i]) - F.lit(low)
        for shift in range(0, max((high - low).bit_length(), 1), DIGIT_BITS):
            now = settled(_counting_pass(now, F.shiftrightunsigned(distance, shift).bitwiseAND((1 << DIGIT_BITS) - 1)))
    return now.withColumn(name, F.col("_place") + 1).drop("_place", *columns)


def _counting_pass(rows: DataFrame, digit: Column) -> DataFrame:
    """Rows with their ``_place`` after a stable counting sort by ``digit``."""
    group = ["_digit", "_block"]
    tagged = rows.withColumns({"_digit": digit, "_block": F.floor(F.col("_place") / BLOCK_ROWS)})
    sizes = tagged.groupBy(*group).agg(F.count("*").alias("_n"))
    earlier = lambda window: F.coalesce(F.sum("_n").over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    digits = sizes.groupBy("_digit").agg(F.sum("_n").alias("_n"))
    digits = digits.select("_digit", earlier(Window.orderBy("_digit")).alias("_digit_start"))
    blocks = sizes.select(*group, earlier(Window.partitionBy("_digit").orderBy("_block")).alias("_block_start"))
    within = F.row_number().over(Window.partitionBy(*group).orderBy("_place")) - 1
    placed = tagged.withColumn("_within", within).join(blocks, group).join(F.broadcast(digits), "_digit")
    place = F.col("_digit_start") + F.col("_block_start") + F.col("_within")
    return placed.withColumn("_place", place).select(*rows.columns)


def resample(docs: DataFrame, target: DataFrame, percent: int = 25, least_words: int = 20, seed: int = 7) -> DataFrame:
    """``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank`` of every document.

    Of the documents with ``least_words`` words, ``percent`` in a hundred are
    drawn: those with the highest scores, then the smallest ``doc_id``. They are
    ranked from 1; the rest have no rank. ``target`` needs a column ``text``.
    Null texts count as empty, which have no features and weight 0. Rows without
    a ``doc_id`` are left out; rows that share one are documents of their own.
    """
    gains = bucket_gains(bucket_counts(documents(docs)), bucket_counts(target))
    scored = settled(with_noise(weights(docs, gains), seed))
    enough = F.col("n_words") >= least_words
    ranked = radix_ranks(scored.where(enough), [(F.col("score"), True), (F.col("doc_id"), False)], "rank")
    drawn = scored.where(enough).count() * percent // 100
    rank = F.when(F.col("rank") <= drawn, F.col("rank")).cast("long")
    rest = scored.where(~enough).withColumn("rank", F.lit(None).cast("long"))
    return ranked.withColumn("rank", rank).unionByName(rest).select("doc_id", "n_features", "weight", "score", "rank")


def benchmark_like(spark: SparkSession, folder: str) -> DataFrame:
    """Every row of ``documents``, and which quarter is drawn towards the texts of ``benchmark``."""
    return resample(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
