"""Remove byte strings that stand anywhere else in the corpus.

Every 200-byte string that starts at two places is found, and each byte that
such a string covers is removed. Positions are grouped by the string that
starts at the smallest position of the window around them, ranked by a
scrambled order of strings, so equal strings fall into equal groups over the
whole corpus; :mod:`landfall.llm.repeats` then compares within the groups.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.llm.repeats import removed_units, repeated_windows, with_ranges
from landfall.llm.text_arrays import documents, mixed, text_blocks
from landfall.sources.tables import read_table

WINDOW_BYTES = 200
ANCHOR_BYTES = 32
CUT_BYTES = 16

_BASE = 0xD6E8FEB86659FD93
_CODES = mixed(np.arange(1, 257, dtype=np.uint64))
_powers = _inverses = np.ones(1, np.uint64)


def prefix_sums(data: np.ndarray) -> Callable[[np.ndarray | slice, int], np.ndarray]:
    """A function that gives fingerprints of the strings of some length at some positions."""
    global _powers, _inverses
    if len(_powers) <= len(data):
        factors = np.full(len(data) + (1 << 20), _BASE, np.uint64)
        factors[0] = 1
        _powers = np.multiply.accumulate(factors)
        factors[1:] = pow(_BASE, -1, 1 << 64)
        _inverses = np.multiply.accumulate(factors)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_CODES[data] * _powers[: len(data)], out=sums[1:])

    def fingerprints(at: np.ndarray | slice, length: int) -> np.ndarray:
        if isinstance(at, slice):
            return mixed((sums[length:] - sums[:-length]) * _inverses[: len(sums) - length])
        return mixed((sums[at + length] - sums[at]) * _inverses[at])

    return fingerprints


def byte_anchors(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, Callable]:
    if len(data) < WINDOW_BYTES:
        none = np.zeros(0, np.uint64)
        return offsets, none, none, lambda at, length: none
    fingerprints = prefix_sums(data)
    names = fingerprints(slice(None), ANCHOR_BYTES)
    return offsets, names, names, fingerprints


def repeated_strings(docs: DataFrame) -> DataFrame:
    """Ranges of 200-byte windows, by ``doc_id``, that also start elsewhere."""
    reach = WINDOW_BYTES - ANCHOR_BYTES + 1
    return repeated_windows(documents(docs), byte_anchors, WINDOW_BYTES, reach, CUT_BYTES, keep_first=False)


def drop_strings(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and ``left``, the bytes that stay.

    A null or empty text has no bytes. Spans are maximal removed runs. A cut
    may split a character, so ``left`` is binary.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_blocks(batches):
            gone = removed_units(rows.column("ranges"), offsets, WINDOW_BYTES)
            heads = gone & ~np.concatenate([[False], gone[:-1]])[: len(gone)]
            inner = offsets[:-1][np.diff(offsets) > 0]
            heads[inner] = gone[inner]
            sums = lambda flags: np.diff(np.concatenate([[0], np.cumsum(flags)])[offsets])
            removed = sums(gone)
            left = [data[a:b][~gone[a:b]].tobytes() for a, b in zip(offsets[:-1], offsets[1:])]
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), pa.array(np.diff(offsets)), pa.array(removed), pa.array(sums(heads)), pa.array(left, pa.binary())],
                names=["doc_id", "n_bytes", "n_removed", "n_spans", "left"],
            )

    return with_ranges(documents(docs), repeated_strings(docs)).mapInArrow(
        cut, "doc_id long, n_bytes long, n_removed long, n_spans long, left binary"
    )


def string_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Every row of ``documents`` without its repeated strings, as counts and a digest."""
    kept = drop_strings(read_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("left", 256).alias("kept_sha256"))
