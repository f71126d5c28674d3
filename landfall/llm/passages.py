"""Remove passages of words that stand earlier in the corpus, by recompression.

Recompression rewrites a text in rounds. A round names each run of equal
symbols, then splits all symbols at random into left and right ones and names
each pair of a left and a right neighbour. Names are fingerprints of what
they stand for, so they agree over the whole corpus without being exchanged.
As every step looks only at direct neighbours, equal passages have equal
symbols inside, whatever stands around them. Shared high-level symbols
reveal the repeats; the words of whole windows then confirm them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.llm.repeats import removed_units, repeated_windows, with_ranges
from landfall.llm.text_arrays import documents, joined, mixed, span_hashes, text_blocks, window_hashes, words
from landfall.sources.tables import read_table

WINDOW_WORDS = 20
ROUNDS = 2
#: Words that a symbol and the neighbours that shaped it may span.
SYMBOL_WORDS = 8
CUT_WORDS = 4
_FAR = 1 << 40


def recompress(hashes: np.ndarray, by_row: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The rank and name of the highest symbol that is settled from each word on.

    A symbol is settled by the words from ``low`` to ``high``: its own and
    those of the neighbours that decided what it became. A text's edge
    settles nothing, as the passage may go on elsewhere.
    """
    names, low = hashes, np.arange(len(hashes))
    high, row = low + 1, np.repeat(np.arange(len(by_row) - 1), np.diff(by_row))
    rank, name = (mixed(hashes) >> np.uint64(2)) | np.uint64(3 << 62), hashes.copy()
    for level in range(ROUNDS):
        for pairs in (False, True):
            if len(names) < 2:
                return rank, name
            beside = row[1:] == row[:-1]
            before = np.concatenate([[-_FAR], np.where(beside, low[:-1], -_FAR)])
            after = np.concatenate([np.where(beside, high[1:], _FAR), [_FAR]])
            if pairs:
                left = (mixed(names + np.uint64(level + 1)) & np.uint64(1)).astype(bool)
                merged = np.concatenate([[False], beside & left[:-1] & ~left[1:]])
                heads = np.flatnonzero(~merged)
                last = np.append(heads[1:], len(names)) - 1
                new = np.where(last > heads, joined(names[heads], names[last]), names[heads])
                low = np.where(left, low, before)[heads]
                high = np.where(left, after, high)[last]
            else:
                merged = np.concatenate([[False], beside & (names[1:] == names[:-1])])
                heads = np.flatnonzero(~merged)
                size = np.diff(np.append(heads, len(names)))
                new = np.where(size > 1, mixed(names[heads] + size.astype(np.uint64)), names[heads])
                low, high = before[heads], after[heads + size - 1]
            names, row = new, row[heads]
        # Of the symbols settled from the same word on, the last one written is the highest.
        usable = np.flatnonzero((low >= 0) & (high - low <= SYMBOL_WORDS))
        rank[low[usable]] = (mixed(names[usable]) >> np.uint64(2)) | np.uint64((ROUNDS - 1 - level) << 62)
        name[low[usable]] = names[usable]
    return rank, name


def word_anchors(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, Callable]:
    starts, ends, by_row = words(data, offsets)
    hashes = span_hashes(data, starts, ends)
    rank, name = recompress(hashes, by_row)
    # All windows with this symbol hold these words too, which tells chance matches apart.
    near = window_hashes(hashes, SYMBOL_WORDS)
    name[: len(near)] = joined(name[: len(near)], near)
    return by_row, rank, name, lambda at, length: window_hashes(hashes, length)[at]


def repeated_passages(docs: DataFrame) -> DataFrame:
    """Ranges of 20-word windows, by ``doc_id``, that stand earlier in the corpus."""
    reach = WINDOW_WORDS - SYMBOL_WORDS + 1
    return repeated_windows(documents(docs), word_anchors, WINDOW_WORDS, reach, CUT_WORDS, keep_first=True)


def drop_passages(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed`` and ``text``, the words left joined by one space.

    Earlier means in a document with a smaller id, or before in the same one.
    A null or empty text has no words. Rows that repeat a ``doc_id`` whole are
    one document and lose the same words.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_blocks(batches):
            starts, ends, by_row = words(data, offsets)
            gone = removed_units(rows.column("ranges"), by_row, WINDOW_WORDS)
            removed = np.concatenate([[0], np.cumsum(gone)])[by_row]
            texts = []
            for row in range(rows.num_rows):
                mine = slice(by_row[row], by_row[row + 1])
                text = data[offsets[row] : offsets[row + 1]].tobytes()
                kept = np.array(text.split(), object)[~gone[mine]]
                texts.append(b" ".join(kept).decode())
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), pa.array(np.diff(by_row)), pa.array(np.diff(removed)), pa.array(texts, pa.string())],
                names=["doc_id", "n_words", "n_removed", "text"],
            )

    return with_ranges(documents(docs), repeated_passages(docs)).mapInArrow(
        cut, "doc_id long, n_words long, n_removed long, text string"
    )


def passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Every row of ``documents`` without its repeated passages, as counts and a digest."""
    kept = drop_passages(read_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
