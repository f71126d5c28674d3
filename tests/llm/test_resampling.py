import hashlib
import math
import re
import zlib
from collections import Counter

from made_up import documents, odd_texts
from pyspark.sql import functions as F

from landfall.llm import resampling

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def features(text):
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    found = WORD.findall(lower)
    return found + [f"{a} {b}" for a, b in zip(found, found[1:])]


def buckets(text):
    return [zlib.crc32(f.encode()) % 10000 for f in features(text)]


def expected(texts, target):
    corpus, wanted = Counter(), Counter()
    for _, text in texts:
        corpus.update(buckets(text))
    for text in target:
        wanted.update(buckets(text))
    all_corpus, all_wanted = sum(corpus.values()), sum(wanted.values())
    gain = lambda b: math.floor(
        1000 * math.log((wanted[b] + 1) * (all_corpus + 10000) / ((corpus[b] + 1) * (all_wanted + 10000)))
    )
    rows, enough = {}, []
    for doc_id, text in texts:
        found = buckets(text)
        weight = sum(map(gain, found)) // len(found) if found else 0
        h = int(hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows[doc_id] = [len(found), weight, score, None]
        if len(found) >= 39:
            enough.append((-score, doc_id))
    for rank, (_, doc_id) in enumerate(sorted(enough)[: 25 * len(enough) // 100], start=1):
        rows[doc_id][3] = rank
    return {doc_id: tuple(row) for doc_id, row in rows.items()}


def test_equals_a_plain_version(spark):
    texts = odd_texts() + [(100, "Été 42 Ünï x" * 30), (101, "日本語 " * 50), (102, "a-b_c" + "\x00" + "D" * 200 + " e" * 40)]
    target = ["one two three changed", None, "Ab ab 日本語"]
    docs = documents(spark, texts)
    found = resampling.resample(docs, spark.createDataFrame([(t,) for t in target], "text string"))
    assert found.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    assert {r[0]: tuple(r[1:]) for r in found.collect()} == expected(texts, target)


def test_ranks_of_many_rows_with_ties(spark):
    rows = spark.range(5000).select((F.col("id") * 7919 % 5000 - 2500).alias("id"), (F.col("id") % 7).alias("score"))
    found = resampling.radix_ranks(rows, [(F.col("score"), True), (F.col("id"), False)], "rank").collect()
    assert [r["rank"] for r in sorted(found, key=lambda r: (-r["score"], r["id"]))] == list(range(1, 5001))


def test_empty_tables_and_repeated_rows(spark):
    texts = spark.createDataFrame([], "text string")
    assert resampling.resample(documents(spark, []), texts).count() == 0
    twice = documents(spark, [(1, "a b c " * 9), (1, "a b c " * 9), (None, "x"), (2, "a b c " * 9), (3, "c " * 30)])
    ranks = [r["rank"] for r in resampling.resample(twice, texts).collect()]
    assert len(ranks) == 4 and ranks.count(1) == 1
