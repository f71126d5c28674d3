"""Line-first quality rules: clean lines, then judge what is left.

Every line is judged on its own: by its punctuation, as navigation, as
stutter, or as boilerplate. Lines that fail are removed, and a document that loses too much
of its text that way is rejected. Two whole-document rules come first: a
document needs a least number of words and may not mostly repeat itself.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from landfall.llm.text_arrays import (
    LOWER_ASCII, covered, documents, per_row, repeated, span_hashes, text_blocks, window_hashes, window_rows, words,
)
from landfall.sources.tables import read_table

MIN_WORDS = 20
REPEAT_WORDS = 8
MAX_REPEAT_PERCENT = 30
MAX_LOST_PERCENT = 50
#: A line is boilerplate if such phrases hold at least this share of its words.
BOILERPLATE_PERCENT = 20

#: Phrases of notices that sites put around their texts, in lower case.
BOILERPLATE = (
    b"all rights reserved", b"terms of use", b"terms of service", b"privacy policy", b"cookie policy",
    b"use of cookies", b"accept cookies", b"enable javascript", b"javascript is disabled", b"lorem ipsum",
    b"subscribe to our newsletter", b"click here to", b"powered by wordpress", b"skip to content",
)

SCHEMA = (
    "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, n_lines long, n_failed_lines long, lost_percent double"
)


def _flags(text: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(text)] = True
    return table


_SYMBOL = _flags(b"#*$%&|<>")
_SEPARATOR = _flags(b"|>~")
_MARK = _flags(b"#*$%&<>=_^~\\!{}")
_SENTENCE_END = _flags(b".!?:;\"')]" + bytes(range(0x80, 0xC0)))


def _sums(flags: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0], np.cumsum(flags)])
    return total[ends] - total[starts]


def judge(data: np.ndarray, offsets: np.ndarray) -> tuple[dict[str, np.ndarray], tuple[np.ndarray, np.ndarray]]:
    """Measures and verdicts by row, and the byte ranges of the lines that failed."""
    n = len(offsets) - 1
    starts, ends, by_row = words(data, offsets)
    n_words = np.diff(by_row)
    counted = lambda rows: np.bincount(rows, minlength=n).astype(np.int64)
    out = {"n_words": n_words, "n_symbols": _sums(_SYMBOL[data], offsets[:-1], offsets[1:])}
    chars = _sums((data & 0xC0) != 0x80, starts, ends)
    row_of_word = np.repeat(np.arange(n), n_words)
    out["word_chars"] = np.bincount(row_of_word, chars, n).astype(np.int64)

    first, rows = window_rows(by_row, REPEAT_WORDS)
    hashes = span_hashes(data, starts, ends)
    again = first[repeated(per_row(window_hashes(hashes, REPEAT_WORDS)[first], rows))] if len(first) else first
    out["n_repeat_words"] = counted(row_of_word[covered(len(starts), again, again + REPEAT_WORDS)])

    # Lines that hold a word; a word's line is known by the line breaks before it.
    breaks = np.flatnonzero(data == 10)
    line_of_word = np.searchsorted(breaks, starts) + row_of_word
    heads = np.flatnonzero(np.diff(line_of_word, prepend=-1))
    line_row, k = row_of_word[heads], np.searchsorted(breaks, starts[heads])
    edges = np.concatenate([[-1], breaks, [len(data)]])
    line_start = np.maximum(offsets[:-1][line_row], edges[k] + 1)
    line_end = np.minimum(offsets[1:][line_row], edges[k + 1])
    keys = per_row(span_hashes(data, line_start, line_end), line_row)
    _, one_of_each = np.unique(keys, return_index=True)
    out["n_dup_lines"] = counted(line_row) - counted(line_row[one_of_each])

    line_words = np.diff(np.append(heads, len(starts)))
    last = data[ends[np.append(heads[1:], len(starts)) - 1] - 1] if len(heads) else data[:0]
    # Punctuation: marks that prose hardly uses, as many as half of the words.
    failed = 2 * _sums(_MARK[data], line_start, line_end) >= line_words
    failed &= line_words >= 3
    # Navigation: items between separators, or a few words that end no sentence.
    separators = _SEPARATOR[data]
    separators[1:] |= (data[:-1] == 0xC2) & (data[1:] == 0xB7)  # the middle dot
    failed |= 4 * _sums(separators, line_start, line_end) >= line_words
    failed |= (line_words <= 3) & ~_SENTENCE_END[last]
    # Stutter: half of the words only repeat the word before them.
    again = np.concatenate([[False], hashes[1:] == hashes[:-1]])[: len(starts)]
    again[heads] = False
    failed |= 2 * _sums(again, heads, heads + line_words) >= line_words
    # Boilerplate: phrases of notices make up a large share of the words.
    lower, found = LOWER_ASCII[data].tobytes(), []
    for phrase in BOILERPLATE:
        at = lower.find(phrase)
        while at >= 0:
            found.append((at, at + len(phrase)))
            at = lower.find(phrase, at + len(phrase))
    if found:
        at, to = np.array(found).T
        first, final = np.searchsorted(ends, at, side="right"), np.searchsorted(starts, to) - 1
        within = row_of_word[first] == row_of_word[final]
        notice = covered(len(starts), first[within], final[within] + 1)
        failed |= 100 * _sums(notice, heads, heads + line_words) >= BOILERPLATE_PERCENT * line_words
    sizes = line_end - line_start
    total = np.bincount(line_row, sizes, n)
    lost = 100 * np.bincount(line_row[failed], sizes[failed], n) / np.maximum(total, 1)
    out["base_failed"] = (n_words < MIN_WORDS) | (100 * out["n_repeat_words"] > MAX_REPEAT_PERCENT * n_words)
    out["kept"] = ~out["base_failed"] & (lost <= MAX_LOST_PERCENT)
    out |= {"n_lines": counted(line_row), "n_failed_lines": counted(line_row[failed]), "lost_percent": lost}
    return out, (line_start[failed], line_end[failed])


def quality_report(docs: DataFrame) -> DataFrame:
    """Measures and the verdict of every document, one row each.

    An empty or null text has no words and fails the first rule. Repeated
    rows are judged alike, each on its own.
    """

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_blocks(batches):
            found, _ = judge(data, offsets)
            names = [c.split()[0] for c in SCHEMA.split(", ")]
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), *(pa.array(found[name]) for name in names[1:])], names=names
            )

    return documents(docs).mapInArrow(report, SCHEMA)


def clean_documents(docs: DataFrame) -> DataFrame:
    """The documents that pass, with all their columns, without their failed lines.

    Needs the columns ``doc_id`` and ``text``; a text that loses no line stays
    byte for byte as it is.
    """
    where = docs.columns.index("text")

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_blocks(batches):
            found, (starts, ends) = judge(data, offsets)
            keep = np.flatnonzero(found["kept"])
            texts = rows.column(where).take(pa.array(keep)).to_pylist()
            for i in np.flatnonzero(found["n_failed_lines"][keep]):
                low, high = offsets[keep[i]], offsets[keep[i] + 1]
                cut = slice(*np.searchsorted(starts, [low, high]))
                gone = covered(high - low, starts[cut] - low, np.minimum(ends[cut] + 1, high) - low)
                texts[i] = data[low:high][~gone].tobytes().decode()
            out = rows.take(pa.array(keep))
            yield out.set_column(where, rows.schema.field(where), pa.array(texts, rows.schema.field(where).type))

    return docs.where("doc_id is not null").mapInArrow(clean, docs.schema)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures and verdict of every row of ``documents``."""
    return quality_report(read_table(spark, folder, "documents"))
