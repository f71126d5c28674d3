"""Vectorised views of text columns: words, lines and window fingerprints.

Arrow batches hold all texts of a batch in one byte buffer. The functions
here find words and fingerprints over that buffer with whole-array steps, so
tasks spend no Python time per word. Work goes in blocks of about a megabyte
of text, which bounds a task's memory by its longest document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_BYTES = 1 << 20

_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER_ASCII = np.arange(256, dtype=np.uint8)
LOWER_ASCII[65:91] += 32
_BYTE_CODES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_powers = np.ones(1, np.uint64)


def documents(docs: DataFrame) -> DataFrame:
    """The columns every operator reads: ``doc_id`` and ``text``, null texts as empty."""
    return docs.where(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text")
    )


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column in one array, and each row's offsets."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def text_blocks(
    batches: Iterator[pa.RecordBatch], column: str = "text"
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Rows in slices of about ``BLOCK_BYTES`` of text: the slice, its bytes, its offsets."""
    for batch in batches:
        data, offsets = text_bytes(batch.column(column))
        row = 0
        while row < batch.num_rows:
            end = int(np.searchsorted(offsets, offsets[row] + BLOCK_BYTES, side="right")) - 1
            end = min(max(end, row + 1), batch.num_rows)
            yield batch.slice(row, end - row), data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
            row = end


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values; a bijection."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def words(
    data: np.ndarray, offsets: np.ndarray, between: np.ndarray = _IS_SPACE
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of bytes that aren't ``between`` words, by default ``[\\x20\\x09-\\x0D]``:
    start and end bytes, and each row's offsets into them."""
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    inside = ~between[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    cuts = offsets[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    first[cuts] = inside[cuts]
    last[cuts - 1] = inside[cuts - 1]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, offsets)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit fingerprint of the bytes of each non-empty span."""
    global _powers
    if not len(starts):
        return np.zeros(0, np.uint64)
    sizes = ends - starts
    if (longest := int(sizes.max())) > len(_powers):
        factors = np.full(2 * longest, _BASE, np.uint64)
        factors[0] = 1
        _powers = np.multiply.accumulate(factors)
    first = np.cumsum(sizes) - sizes
    within = np.arange(int(sizes.sum())) - np.repeat(first, sizes)
    values = _BYTE_CODES[data[within + np.repeat(starts, sizes)]] * _powers[within]
    return mixed(np.add.reduceat(values, first) + sizes.astype(np.uint64))


def joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Fingerprints of sequences from those of their two parts."""
    return mixed(left * np.uint64(_BASE) + right)


def window_hashes(units: np.ndarray, length: int) -> np.ndarray:
    """Fingerprints of every run of ``length`` consecutive units, by doubling."""
    n = len(units) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    power, size, done, covered = units, 1, None, 0
    while True:
        if length & size:
            part = power[covered : covered + n]
            done, covered = (part.copy() if done is None else joined(done[:n], part)), covered + size
        if 2 * size > length:
            return done
        power = joined(power[:-size], power[size:])
        size *= 2


def window_rows(word_offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """First units of the windows that lie within one row, and the row of each."""
    counts = np.maximum(np.diff(word_offsets) - length + 1, 0)
    rows = np.repeat(np.arange(len(counts)), counts)
    first = np.cumsum(counts) - counts
    return np.arange(len(rows)) - first[rows] + word_offsets[:-1][rows], rows


def covered(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Which of ``size`` positions lie in any of the ranges."""
    change = np.zeros(size + 1, np.int32)
    np.add.at(change, starts, 1)
    np.subtract.at(change, ends, 1)
    return np.cumsum(change[:-1]) > 0


def repeated(keys: np.ndarray) -> np.ndarray:
    """Which keys occur more than once."""
    order = np.sort(keys)
    twice = np.unique(order[1:][order[1:] == order[:-1]])
    if not len(twice):
        return np.zeros(len(keys), bool)
    at = np.searchsorted(twice, keys)
    at[at == len(twice)] = 0
    return twice[at] == keys


def per_row(row_hash: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Keys that are equal only for equal fingerprints within the same row."""
    return row_hash ^ mixed(rows.astype(np.uint64) + np.uint64(1))
