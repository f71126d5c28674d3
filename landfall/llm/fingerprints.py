"""Fingerprints of documents from their most improbable stretches of text.

Every window of ``WINDOW`` bytes is ranked by its entropy: the fewer equal bytes
it holds, the less likely it is to turn up in another text by chance. The rarest
window of each run of ``REACH`` neighbouring ones becomes a feature. So the choice
depends on nearby bytes only, and survives edits elsewhere. Features go into Bloom
filters of ``FILTER_BITS`` bits; after ``FILTER_FEATURES`` features the next filter
begins. Two fingerprints are compared filter by filter: the bits they share beyond
what chance explains, in proportion to the most they could share.

A task works on about a megabyte of text at a time, or on one longer document.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.llm.text_arrays import BLOCK_BYTES, documents, mixed, per_row, window_hashes, window_rows
from landfall.sources.tables import read_table

WINDOW = 12
REACH = 16
FILTER_BITS = 2048
FILTER_FEATURES = 128
FEATURE_BITS = 5
#: Shared bits count only if they exceed chance by this many standard deviations,
DEVIATIONS = 3
#: or reach this share of the most possible.
NEARLY_ALL = 0.9
#: Filters compared at once, which bounds the memory of a comparison.
FILTERS_AT_ONCE = 1024
#: Stretches of neighbouring documents for each shuffle partition.
STRETCHES = 4


def equal_pairs(data: np.ndarray) -> np.ndarray:
    """For each window, how many pairs of its bytes are equal: none is the highest (collision) entropy."""
    ahead, behind = np.zeros(len(data), np.uint8), np.zeros(len(data), np.uint8)
    for gap in range(1, WINDOW):
        same = data[gap:] == data[:-gap]
        ahead[:-gap] += same
        behind[gap:] += same
    # The next window loses its first byte's pairs and gains those of the byte after it.
    change = behind[WINDOW:].astype(np.int64) - ahead[:-WINDOW]
    return np.cumsum(np.concatenate([[behind[:WINDOW].sum(dtype=np.int64)], change]))


def rarest(rarity: np.ndarray, hashes: np.ndarray, places: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Which windows are the rarest of some run; ``counts`` tells how many each row has."""
    around = np.uint64(2 * REACH)
    # By rarity, then content. The last bits tell which window of a run it was.
    rank = (rarity.astype(np.uint64) << np.uint64(55)) | (hashes >> np.uint64(9))
    rank = (rank & ~(around - np.uint64(1))) | (places.astype(np.uint64) % around)
    least, size = rank, 1
    while size < REACH:
        least, size = np.minimum(least[:-size], least[size:]), 2 * size
    runs, _ = window_rows(np.concatenate([[0], np.cumsum(counts)]), REACH)
    chosen = np.zeros(len(rank), bool)
    chosen[runs + ((least[runs] - places[runs].astype(np.uint64)) % around).astype(np.int64)] = True
    # The windows of a row with fewer than a whole run form one.
    few = np.flatnonzero((counts > 0) & (counts < REACH))
    starts = np.cumsum(counts) - counts
    inside = np.repeat(counts < REACH, counts)
    if len(few):
        small = np.minimum.reduceat(rank[inside], np.cumsum(counts[few]) - counts[few])
        chosen[starts[few] + (small % around).astype(np.int64)] = True
    return np.flatnonzero(chosen)


def features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct features of each row, in the order of the text, and their rows.

    A text of fewer than ``WINDOW`` bytes is one feature as a whole; an empty one has none.
    """
    sizes = np.diff(offsets)
    short = np.flatnonzero((sizes > 0) & (sizes < WINDOW))
    whole = [hashlib.sha256(data[offsets[i] : offsets[i + 1]].tobytes()).digest()[:8] for i in short]
    found, rows = np.frombuffer(b"".join(whole), np.uint64), short
    first, owners = window_rows(offsets, WINDOW)
    if len(first):
        hashes = window_hashes(data.astype(np.uint64) + np.uint64(1), WINDOW)[first]
        counts = np.bincount(owners, minlength=len(sizes))
        at = rarest(equal_pairs(data)[first], hashes, first - offsets[owners], counts)
        found, rows = np.concatenate([found, hashes[at]]), np.concatenate([rows, owners[at]])
    _, one = np.unique(per_row(found, rows), return_index=True)
    one.sort()
    one = one[np.argsort(rows[one], kind="stable")]
    return found[one], rows[one]


def fingerprints(texts: list[str]) -> list[np.ndarray]:
    """The filters of each text, a row of bytes for each filter; none for an empty text."""
    encoded = [text.encode() for text in texts]
    data = np.frombuffer(b"".join(encoded), np.uint8)
    found, rows = features(data, np.cumsum([0, *map(len, encoded)]))
    counts = np.bincount(rows, minlength=len(texts))
    filters = -(-counts // FILTER_FEATURES)
    first = np.cumsum(filters) - filters
    within = np.arange(len(rows)) - np.repeat(np.cumsum(counts) - counts, counts)
    target = first[rows] + within // FILTER_FEATURES
    bits = np.zeros((int(filters.sum()), FILTER_BITS), np.uint8)
    spread = mixed(found)
    for i in range(FEATURE_BITS):
        bits[target, (spread >> np.uint64(11 * i)) % np.uint64(FILTER_BITS)] = 1
    packed = np.packbits(bits, axis=1)
    return [packed[a : a + n] for a, n in zip(first.tolist(), filters.tolist())]


def _contained(a: np.ndarray, b: np.ndarray) -> float:
    """How much of each filter of ``a`` the likest filter of ``b`` holds, weighted by its bits."""
    parts = lambda filters: (
        np.unpackbits(filters[i : i + FILTERS_AT_ONCE], axis=1).astype(np.float32)
        for i in range(0, len(filters), FILTERS_AT_ONCE)
    )
    held = total = 0.0
    for mine in parts(a):
        size, best = mine.sum(axis=1)[:, None], np.zeros(len(mine))
        for other in parts(b):
            most = np.minimum(size, other.sum(axis=1))
            chance = size * other.sum(axis=1) / FILTER_BITS
            least = np.minimum(chance + DEVIATIONS * np.sqrt(chance), NEARLY_ALL * most)
            best = np.maximum(best, ((mine @ other.T - least) / (most - least) * (most / size)).max(axis=1))
        held += float((size[:, 0] * best).sum())
        total += float(size.sum())
    return held / total


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """From 0, nothing in common, to 1, equal fingerprints; the same either way round."""
    if np.array_equal(a, b):
        return 1.0
    return min(1.0, (_contained(a, b) + _contained(b, a)) / 2) if len(a) and len(b) else 0.0


def fingerprint_text(filters: np.ndarray) -> str:
    return base64.b64encode(filters.tobytes()).decode()


def in_stretches(docs: DataFrame) -> DataFrame:
    """Rows dealt into stretches of ``doc_id``, sorted by ``stretch``, ``follows`` and falling ``doc_id``.

    Each stretch ends with a copy, marked by ``follows``, of the row after it:
    the first of the next lower stretch, or of all rows after the last. Only two
    ids for each stretch come to the driver, and the texts are shuffled once.
    """
    rows = documents(docs)
    n = STRETCHES * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shares = F.array(*[F.lit(i / n) for i in range(1, n)])
    limits = sorted(set(rows.agg(F.percentile_approx("doc_id", shares, 100 * n)).first()[0] or []))
    # A binary search for the number of limits below the doc_id.
    steps = [1 << i for i in reversed(range((len(limits) + 1).bit_length()))]
    below = F.aggregate(
        F.lit(steps).cast("array<int>"), F.lit(0),
        lambda at, step: F.when(F.get(F.lit(limits).cast("array<long>"), at + step - 1) < F.col("doc_id"), at + step).otherwise(at),
    )
    dealt = rows.withColumn("stretch", below)
    heads = dealt.groupBy("stretch").agg(F.max("doc_id")).orderBy("stretch").collect()
    above = {heads[i][1]: heads[(i + 1) % len(heads)][0] for i in range(len(heads))}
    entries = F.map_from_arrays(F.lit(list(above)).cast("array<long>"), F.lit(list(above.values())).cast("array<int>"))
    copy = F.try_element_at(entries, F.col("doc_id"))
    place = lambda stretch, follows: F.struct(stretch.alias("stretch"), F.lit(follows).alias("follows"))
    places = F.array_compact(F.array(place(F.col("stretch"), False), F.when(copy.isNotNull(), place(copy, True))))
    return (
        dealt.withColumn("place", F.explode(places)).select("doc_id", "text", "place.*")
        .repartition("stretch")
        .sortWithinPartitions("stretch", "follows", F.desc("doc_id"), "text")
    )


def compare_with_next(docs: DataFrame) -> DataFrame:
    """Fingerprints of each document and of its edited text, and their likeness.

    The edited text is the document with its last ``floor(n_chars / 2)``
    characters replaced by as many from the start of the next document in falling
    order of ``doc_id``; the first one follows the last. ``near_edited`` compares
    a document with its edited text, ``near_next`` with the next document. Null
    texts count as empty; an empty text has an empty fingerprint, which is like
    no other but an empty one. Rows without a ``doc_id`` are left out; rows that
    share one follow each other by text.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, known, size = [], None, 0
        for batch in batches:
            for doc_id, text, follows in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "follows"))):
                if follows and not waiting:
                    continue
                waiting.append((doc_id, text))
                size += len(text)
                if follows or (size > BLOCK_BYTES and len(waiting) > 1):
                    result, known = compared(waiting, known)
                    yield result
                    waiting, known, size = ([], None, 0) if follows else (waiting[-1:], known, 0)

    return in_stretches(docs).mapInArrow(
        compare,
        "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string,"
        " near_edited double, near_next double",
    )


def compared(rows: list[tuple[int, str]], known: np.ndarray | None) -> tuple[pa.RecordBatch, np.ndarray]:
    """Results of all rows but the last, which only follows, and the last one's
    fingerprint. ``known`` is that of the first row, if it has been made."""
    ids, texts = zip(*rows)
    edited = [text[: len(text) - len(text) // 2] + after[: len(text) // 2] for text, after in zip(texts, texts[1:])]
    made = fingerprints([*texts[known is not None :], *edited])
    own = [*([known] if known is not None else []), *made[: len(made) - len(edited)]]
    changed = made[len(made) - len(edited) :]
    columns = {
        "doc_id": ids[:-1],
        "n_chars": [len(text) for text in texts[:-1]],
        "edited_sha256": [hashlib.sha256(text.encode()).hexdigest() for text in edited],
        "fingerprint": [fingerprint_text(f) for f in own[:-1]],
        "edited_fingerprint": [fingerprint_text(f) for f in changed],
        "near_edited": [likeness(a, b) for a, b in zip(own, changed)],
        "near_next": [likeness(a, b) for a, b in zip(own, own[1:])],
    }
    types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]
    arrays = [pa.array(values, kind) for values, kind in zip(columns.values(), types)]
    return pa.RecordBatch.from_arrays(arrays, names=list(columns)), own[-1]


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every row of ``documents``, compared with an edited text and with the next row."""
    return compare_with_next(read_table(spark, folder, "documents"))
