"""Toxicity scores that see through disguised words.

Writers hide insults as ``1d1ot``, ``stuuupid`` or ``m o r o n``. Such words
are taken for a noisy copy of plain ones: each written character may stand
for certain letters, repeat the letter before it, or only separate letters.
A Viterbi search picks the likeliest letters under a character model of the
corpus. Restored and plain words are then scored alike, by how surely words
and word beginnings mark toxic documents among labelled ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.llm.pieces import Remembered
from landfall.llm.text_arrays import LOWER_ASCII, documents, mixed, span_hashes, text_blocks, words
from landfall.sources.tables import read_table

#: Most labelled documents the scores are learned from, picked by a hash of their id.
MAX_LABELLED = 50_000
#: Words and word beginnings share this many weights.
WEIGHTS = 1 << 20
BEGINNINGS = (4, 5, 6)
THRESHOLD = 0.7
#: A word marks toxic documents if they are this share of all that hold it.
MARKS = 0.95
#: Standard deviations by which a word's share of toxic documents is set lower.
SURE = 2.5

#: Letters that a written character may stand for.
STANDS_FOR = {
    "0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g", "@": "a", "$": "s", "!": "i",
    "|": "il", "+": "t", "(": "c", "€": "e",
}
#: What it costs to begin a new word where the writing has no letter, besides the model's own price.
NEW_WORD = -1.0
_LETTERS = "abcdefghijklmnopqrstuvwxyz"
_CODES = np.zeros(256, np.int64)  # 0 stands between words, 27 for letters beyond a to z
_CODES[97:123] = np.arange(1, 27)
_CODES[0x80:] = 27
_HIDING = np.zeros(256, bool)
_HIDING[list(b"01345789@$|+")] = True
_WORDLIKE = np.zeros(256, bool)
_WORDLIKE[[*range(97, 123), *range(0x80, 256)]] = True


def character_model(docs: DataFrame) -> np.ndarray:
    """Log probabilities of each letter after the two before it, over all texts.

    There are 28 kinds of characters, so tasks return at most 28**3 counts.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(28**3, np.int64)
        for _, data, _ in text_blocks(batches):
            codes = _CODES[LOWER_ASCII[data]]
            total += np.bincount((codes[:-2] * 28 + codes[1:-1]) * 28 + codes[2:], minlength=28**3)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], names=["letters", "n"])

    counts = np.full(28**3, 0.1)
    for letters, n in documents(docs).mapInArrow(count, "letters long, n long").groupBy("letters").agg(F.sum("n")).collect():
        counts[letters] += n
    counts = counts.reshape(28, 28, 28)
    # Plain words have no letter three times in a row.
    every = np.arange(1, 27)
    counts[every, every, every] = 0.1
    return np.log(counts / counts.sum(axis=2, keepdims=True))


def restore(written: str, model: np.ndarray, split: bool = False) -> str:
    """The likeliest plain word behind a written one, or with ``split`` the likeliest words."""
    # A path's text is its last character and the text before that.
    paths: dict[tuple[int, int], tuple[float, tuple | None]] = {(0, 0): (0.0, None)}
    for c in written:
        onward: dict[tuple[int, int], tuple[float, tuple | None]] = {}

        def offer(state: tuple[int, int], score: float, text: tuple | None) -> None:
            if state not in onward or onward[state][0] < score:
                onward[state] = score, text

        letters = STANDS_FOR.get(c, c if c in _LETTERS or c > "\x7f" else "")
        cost = 0.0 if letters == c else -1.0
        for (a, b), (score, text) in paths.items():
            for letter in letters:
                if text and text[0] == letter:
                    offer((a, b), score - 1.0, text)
                code = _LETTERS.find(letter) + 1 or 27
                offer((b, code), score + cost + model[a, b, code], (letter, text))
            if not letters:
                offer((a, b), score - 0.5, text)
                if split and b:
                    offer((b, 0), score + NEW_WORD + model[a, b, 0], (" ", text))
        paths = onward
    _, text = max(((score + (model[a, b, 0] if b else 0.0), text) for (a, b), (score, text) in paths.items()), key=lambda x: x[0])
    plain = []
    while text:
        letter, text = text
        plain.append(letter)
    return "".join(reversed(plain))


def readings(written: str, model: np.ndarray) -> list[str]:
    """The words that a written one may stand for, read as one word and as several."""
    whole = restore(written, model)
    several = [] if written.isalpha() else restore(written, model, split=True).split()
    return list(dict.fromkeys([whole, *several] if whole else several))


def disguised(lower: np.ndarray, starts: np.ndarray, ends: np.ndarray, row: np.ndarray) -> list[tuple[int, str]]:
    """Row and text of the words that may be disguised.

    Numbers and amounts are not: they hold neither a letter nor an ``@``.
    """
    if not len(starts):
        return []
    sums = lambda flags: np.diff(np.concatenate([[0], np.cumsum(flags)])[np.stack([starts, ends])], axis=0)[0]
    letter, hiding = _WORDLIKE[lower], _HIDING[lower]
    euro = np.flatnonzero((lower[:-2] == 0xE2) & (lower[1:-1] == 0x82) & (lower[2:] == 0xAC))
    letter[euro[:, None] + np.arange(3)] = False
    hiding[euro] = True
    thrice = np.zeros(len(lower), bool)
    thrice[2:] = letter[2:] & (lower[2:] == lower[1:-1]) & (lower[1:-1] == lower[:-2])
    inner = sums(~letter) - ~letter[ends - 1]
    spelt = sums(letter | (lower == ord("@"))) > 0
    single = sums((lower & 0xC0) != 0x80) == 1
    odd = spelt & ~single & ((sums(hiding) > 0) | (sums(thrice) > 0) | (inner > 0))
    text = lambda a, b: lower[a:b].tobytes().decode("utf-8", "replace")
    found = [(int(row[i]), text(starts[i], ends[i]).rstrip(".,;:!?\"')*#%&").lstrip(".,;:?\"'(*#%&")) for i in np.flatnonzero(odd)]
    # Three or more single characters in a row are spaced words.
    at = np.flatnonzero(single)
    heads = np.flatnonzero((np.diff(at, prepend=-2) > 1) | (np.diff(row[at], prepend=-1) > 0))
    for a, b in zip(heads, np.append(heads[1:], len(at))):
        if b - a >= 3 and spelt[at[a:b]].any():
            found.append((int(row[at[a]]), " ".join(text(starts[i], ends[i]) for i in at[a:b])))
    return found


def features(data: np.ndarray, offsets: np.ndarray, plain: Remembered) -> tuple[np.ndarray, np.ndarray]:
    """Weight numbers of words and word beginnings, one line a word, and the words' rows."""
    lower = LOWER_ASCII[data]
    starts, ends, by_row = words(lower, offsets)
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(by_row))
    found = [(r, text) for r, written in disguised(lower, starts, ends, row) for text in plain[written]]
    if found:
        extra = [text.encode() for _, text in found]
        stops = np.cumsum([len(x) for x in extra]) + len(lower)
        starts = np.concatenate([starts, np.concatenate([[len(lower)], stops[:-1]])])
        ends, row = np.concatenate([ends, stops]), np.concatenate([row, [r for r, _ in found]])
        lower = np.concatenate([lower, np.frombuffer(b"".join(extra), np.uint8)])
    # A word goes from its first letter to its last.
    at = np.flatnonzero(_WORDLIKE[lower])
    low, high = np.searchsorted(at, starts), np.searchsorted(at, ends) - 1
    some = high >= low
    starts, ends, row = at[low[some]], at[high[some]] + 1, row[some]
    kinds = [span_hashes(lower, starts, ends)]
    for size in BEGINNINGS:
        kinds.append(mixed(span_hashes(lower, starts, np.minimum(ends, starts + size)) + np.uint64(size)))
    return (np.stack(kinds, axis=1) % np.uint64(WEIGHTS)).astype(np.int64).reshape(-1, len(kinds)), row


def learn(docs: DataFrame, labels: DataFrame, model: np.ndarray) -> np.ndarray:
    """How surely each weight number marks toxic documents: a lower bound of their share.

    ``labels`` has ``doc_id`` and ``toxic``; rows without either are left out.
    """
    known = labels.where("doc_id is not null and toxic is not null").select(F.col("doc_id").cast("long"), "toxic")
    known = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(MAX_LABELLED)

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        plain = Remembered(lambda written: readings(written, model))
        for rows, data, offsets in text_blocks(batches):
            numbers, row = features(data, offsets, plain)
            pairs = np.unique(np.repeat(row, numbers.shape[1]) * WEIGHTS + numbers.ravel())
            toxic = rows.column("toxic").to_numpy(zero_copy_only=False).astype(np.int64)[pairs // WEIGHTS]
            yield pa.RecordBatch.from_arrays([pa.array(pairs % WEIGHTS), pa.array(toxic)], names=["number", "toxic"])

    # Copies of one text are one piece of evidence.
    texts = documents(docs).join(F.broadcast(known), "doc_id")
    texts = texts.withColumn("copy", F.xxhash64("text")).dropDuplicates(["copy"]).select("text", "toxic")
    seen = texts.mapInArrow(collect, "number long, toxic long")
    z = SURE
    share, n = F.col("share"), F.col("n")
    bound = (share + z * z / (2 * n) - z * F.sqrt(share * (1 - share) / n + z * z / (4 * n * n))) / (1 + z * z / n)
    sure = seen.groupBy("number").agg(F.avg("toxic").alias("share"), F.count("*").alias("n"))
    weights = np.zeros(WEIGHTS, np.float32)
    for number, weight in sure.where(share >= MARKS).select("number", bound.alias("weight")).where("weight > 0.35").collect():
        weights[number] = weight
    return weights


def toxicity(docs: DataFrame, weights: np.ndarray, model: np.ndarray) -> DataFrame:
    """``doc_id`` and ``score``, from 0 to 1, of every document.

    A document is as suspect as its words together: each word that marks
    toxic documents leaves less doubt. A text without such words, an empty or
    null one too, scores 0. Repeated rows score alike.
    """
    shared = docs.sparkSession.sparkContext.broadcast((weights, model))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, model = shared.value
        plain = Remembered(lambda written: readings(written, model))
        for rows, data, offsets in text_blocks(batches):
            numbers, row = features(data, offsets, plain)
            doubt = np.log1p(-weights[numbers].max(axis=1, initial=0).astype(np.float64))
            scores = -np.expm1(np.bincount(row, doubt, rows.num_rows))
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(scores)], names=["doc_id", "score"])

    return documents(docs).mapInArrow(score, "doc_id long, score double")


def held_out(doc_id: str = "doc_id") -> Column:
    """The third of all documents that labels are not learned from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every row of ``documents``, learned from two thirds of ``labels``."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    model = character_model(docs)
    scored = toxicity(docs, learn(docs, labels.where(~held_out()), model), model)
    return scored.select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    )
