import hashlib
import math
import random

import numpy as np

from landfall.llm import clustering

SCHEMA = "vec_id long, embedding array<float>, label int, cluster string, parts string"


def table(spark, vectors):
    return spark.createDataFrame([(i, v, 1, "x", None) for i, v in vectors], SCHEMA)


def expected(vectors, count=8, rounds=10):
    kept = {
        i: [math.floor(1024 * float(np.float32(x))) for x in v]
        for i, v in vectors
        if v and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)
    }
    order = sorted(kept, key=lambda i: hashlib.sha256(f"3:{i}".encode()).hexdigest())
    centroids = [kept[i] for i in order[:count]]
    gap = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    assign = lambda: {i: min((gap(v, c), n) for n, c in enumerate(centroids)) for i, v in kept.items()}
    for _ in range(rounds):
        members = {}
        for i, (_, n) in assign().items():
            members.setdefault(n, []).append(kept[i])
        for n, rows in members.items():
            centroids[n] = [sum(column) // len(rows) for column in zip(*rows)]
    final = assign()
    inertia = {}
    for distance, n in final.values():
        inertia[n] = inertia.get(n, 0) + distance
    digest = lambda n: hashlib.sha256(",".join(map(str, centroids[n])).encode()).hexdigest()
    return {i: (n, d, inertia[n], sum(inertia.values()), digest(n)) for i, (d, n) in final.items()}


def made_up_vectors():
    rng = random.Random(5)
    middles = [[rng.uniform(-0.5, 0.5) for _ in range(64)] for _ in range(5)]
    vectors = [(i, [x + rng.gauss(0, 0.1) for x in middles[i * i % 5]]) for i in range(300)]
    vectors += [(300 + i, list(middles[0])) for i in range(40)]
    odd = [None, [], [0.1] * 63, [0.1] * 63 + [None], [0.1] * 63 + [float("nan")], [0.1] * 63 + [float("inf")], [0.0] * 64]
    return vectors + [(400 + i, v) for i, v in enumerate(odd)]


def test_equals_comparing_with_every_centroid(spark):
    vectors = made_up_vectors()
    found = clustering.cluster(table(spark, vectors)).collect()
    assert {r[0]: tuple(r[1:]) for r in found} == expected(vectors)


def test_search_is_exact_with_many_centroids_and_ties():
    rng = np.random.default_rng(1)
    vectors, centroids = rng.integers(-4, 4, (3000, 3)), rng.integers(-4, 4, (60, 3))
    found, far = clustering.nearest(vectors, centroids)
    every = ((vectors[:, None] - centroids[None]) ** 2).sum(axis=2)
    assert (found == every.argmin(axis=1)).all() and (far == every.min(axis=1)).all()


def test_few_empty_and_repeated_rows(spark):
    assert clustering.cluster(table(spark, [])).collect() == []
    assert clustering.cluster(table(spark, [(1, None), (None, [0.5] * 64)])).collect() == []
    rows = clustering.cluster(table(spark, [(1, [0.5] * 64), (1, [0.5] * 64), (2, [0.1] * 64)])).collect()
    assert sorted((r["vec_id"], r["distance"]) for r in rows) == [(1, 0), (1, 0), (2, 0)]
