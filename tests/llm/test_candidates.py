"""Pairs of near-duplicate candidates, against plain comparison in Python."""

import re
from itertools import combinations

import numpy as np

from landfall.llm.near_dedup import PARITY_BITS, VALUES, candidates, chunk_values

SCHEMA = "key long, place int, one long, label long, signature array<long>, parity array<long>, n_shingles long"


def test_pairs_count_once_and_their_condition_is_compiled(spark):
    size, most = chunk_values(85)
    chunks, random = VALUES // size, np.random.default_rng(5)
    first = random.integers(0, 256, (chunks, size))
    values = []
    for changes in (0, 1, 2, 5, 18, 30, 34, 35, 36, 60, 100):
        values.append(first.copy())
        values[-1].flat[random.permutation(first.size)[:changes]] ^= 1
    # The sixth has parities unlike all others, the last two have one label.
    parity = lambda i: [-1 if i == 5 else 0] * (PARITY_BITS // 64)
    label = [*range(len(values) - 1), len(values) - 2]
    rows = []
    for i, v in enumerate(values):
        signature = [int(sum(int(x) << 8 * k for k, x in enumerate(chunk))) for chunk in v]
        for chunk, slot in np.ndindex(chunks, size):
            key = hash((chunk, slot, *np.delete(v[chunk], slot).tolist()))
            rows.append((key, chunk * 8 + slot, i, label[i], signature, parity(i), 100))
    apart = spark.createDataFrame(rows, SCHEMA)
    expected = []
    for i, j in combinations(range(len(values)), 2):
        differ = (values[i] != values[j]).sum(axis=1)
        if label[i] < label[j] and 5 not in (i, j) and differ.sum() <= most and differ.min() <= 1:
            expected.append((i, j))
    assert len(expected) > 10
    assert sorted(map(tuple, candidates(apart, 85).collect())) == expected

    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = candidates(apart, 85)._jdf.queryExecution().explainString(
            spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("codegen")
        )
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    # The JVM leaves methods of more than 8,000 bytes to its interpreter.
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", plan)]
    assert sizes and max(sizes) < 8000
