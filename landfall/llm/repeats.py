"""Windows of units (words or bytes) that occur more than once in a corpus.

Every window picks an anchor inside itself by its content alone, so equal
windows pick equal anchors at equal places. Neighbouring windows mostly share
their anchor; such a run of windows is one *span*. That leaves few rows to
shuffle:

1. Spans whose anchor's name occurs once in the corpus hold no repeat.
2. Spans that are equal as a whole repeat in all their windows.
3. Only where different spans share a name, at the edges of repeated
   passages, one of each span is cut into shorter spans, named by what their
   windows have in common, and steps 1 and 2 run again; at last with single
   windows.

Windows are judged on the input and never cross documents. Every step groups
by fingerprint with counts combined before the shuffle, or joins such counts
back, so a passage that a third of all documents hold is no special case.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.llm.text_arrays import covered, joined, text_blocks, window_rows
from landfall.sources.tables import stored

#: Bits of an anchor's rank that hold its position; bounds a document to so many units.
PLACE_BITS = 28

#: From a block's bytes and row offsets: the units' offsets by row, the rank
#: and name of the anchor that starts at each unit, and a function that gives
#: the fingerprints of so many units from some positions on.
Anchors = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray, Callable]]


def lowest(values: np.ndarray, reach: int) -> np.ndarray:
    """The minimum of each ``reach`` consecutive values."""
    size = 1
    while 2 * size <= reach:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    return np.minimum(values[: len(values) - (reach - size)], values[reach - size :]) if reach > size else values


SPANS = "doc_id long, first int, n short, place short, name long, span long"


def span_rows(
    ids: pa.Array, by_row: np.ndarray, row: np.ndarray, first: np.ndarray, n: np.ndarray, anchor: np.ndarray,
    names: np.ndarray, fingerprints: Callable, length: int,
) -> pa.RecordBatch:
    """Spans of ``n`` windows from ``first`` on; ``place`` is the anchor's distance from there."""
    ends = joined(fingerprints(first, length), fingerprints(first + n - 1, length))
    return pa.RecordBatch.from_arrays(
        [
            ids.take(pa.array(row)),
            pa.array((first - by_row[row]).astype(np.int32)),
            pa.array(n.astype(np.int16)),
            pa.array((anchor - first).astype(np.int16)),
            pa.array(names.view(np.int64)),
            pa.array(joined(ends, n.astype(np.uint64)).view(np.int64)),
        ],
        names=["doc_id", "first", "n", "place", "name", "span"],
    )


def find_spans(texts: DataFrame, anchors: Anchors, length: int, reach: int) -> DataFrame:
    """The spans of all documents, named by their anchors."""

    def spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_blocks(batches):
            by_row, ranks, names, fingerprints = anchors(data, offsets)
            starts, row = window_rows(by_row, length)
            if not len(starts):
                continue
            place = np.arange(len(ranks), dtype=np.uint64)
            ranks = (ranks >> np.uint64(PLACE_BITS)) << np.uint64(PLACE_BITS) | place
            anchor = (lowest(ranks, reach)[starts] & np.uint64(2**PLACE_BITS - 1)).astype(np.int64)
            heads = np.flatnonzero((np.diff(anchor, prepend=-1) != 0) | (np.diff(row, prepend=-1) != 0))
            n, anchor = np.diff(np.append(heads, len(starts))), anchor[heads]
            yield span_rows(
                rows.column("doc_id"), by_row, row[heads], starts[heads], n, anchor, names[anchor], fingerprints, length
            )

    return texts.mapInArrow(spans, SPANS)


def cut_spans(texts: DataFrame, spans: DataFrame, anchors: Anchors, length: int, step: int) -> DataFrame:
    """Cut spans every ``step`` windows, counted from the anchor; name them by their common units."""
    wanted = spans.groupBy("doc_id").agg(F.collect_list(F.struct("first", "n", "place")).alias("spans"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_blocks(batches):
            by_row, _, _, fingerprints = anchors(data, offsets)
            lists = rows.column("spans")
            row = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy(zero_copy_only=False))
            first, n, place = (x.to_numpy().astype(np.int64) for x in lists.flatten().flatten())
            first, each = first + by_row[row], np.repeat(np.arange(len(n)), n)
            starts = np.arange(len(each)) - (np.cumsum(n) - n)[each] + first[each]
            anchor = (first + place)[each]
            part = (anchor - starts) // step
            heads = np.flatnonzero((np.diff(part, prepend=-1) != 0) | (np.diff(each, prepend=-1) != 0))
            n = np.diff(np.append(heads, len(starts)))
            each, starts, anchor, part = each[heads], starts[heads], anchor[heads], part[heads]
            names = joined(fingerprints(anchor - part * step, length - step + 1), part.astype(np.uint64))
            yield span_rows(rows.column("doc_id"), by_row, row[each], starts, n, anchor, names, fingerprints, length)

    return texts.join(wanted, "doc_id").mapInArrow(cut, SPANS)


def several(rows: DataFrame) -> DataFrame:
    """The names that more than one row has.

    They are stored, as Spark splits a frequent key over several tasks only
    where both sides of a join come straight from a table.
    """
    return stored(rows.groupBy("name").count().where("count > 1").select("name"))


def repeated_windows(
    texts: DataFrame, anchors: Anchors, length: int, reach: int, step: int, keep_first: bool
) -> DataFrame:
    """Ranges of repeated windows, ``first`` and ``n``, by ``doc_id``.

    With ``keep_first``, the first occurrence by (doc_id, position) is not
    reported. ``texts`` has ``doc_id`` and ``text``, no nulls.
    """
    found, ranges = find_spans(texts, anchors, length, reach), []
    for shorter in (step, 1, None):
        found = stored(found)
        spans = stored(found.join(several(found), "name", "left_semi"))
        one = F.min(F.struct("doc_id", "first", "n", "place")).alias("one")
        groups = stored(spans.groupBy("name", "span").agg(one, F.count("*").alias("copies")))
        copied = spans.join(groups.where("copies > 1"), ["name", "span"])
        if keep_first:
            copied = copied.where("doc_id <> one.doc_id or first <> one.first")
        ranges.append(copied.select("doc_id", "first", "n"))
        if shorter:
            edges = groups.join(several(groups), "name", "left_semi").select("one.*")
            found = cut_spans(texts, edges, anchors, length, shorter)
    return ranges[0].union(ranges[1]).union(ranges[2])


def with_ranges(texts: DataFrame, ranges: DataFrame) -> DataFrame:
    """Each document with the list of its ranges, null where it has none."""
    return texts.join(ranges.groupBy("doc_id").agg(F.collect_list(F.struct("first", "n")).alias("ranges")), "doc_id", "left")


def removed_units(ranges: pa.Array, by_row: np.ndarray, length: int) -> np.ndarray:
    """Which units of a block lie in a window of the rows' ``ranges``."""
    row = np.repeat(np.arange(len(ranges)), ranges.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
    first, n = (x.to_numpy().astype(np.int64) for x in ranges.flatten().flatten())
    start = first + by_row[row]
    return covered(int(by_row[-1]), start, start + n + length - 1)
