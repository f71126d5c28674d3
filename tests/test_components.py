import random

from landfall.operators import components


def reachable(links):
    """The smallest id each one reaches, by following links one at a time."""
    near = {}
    for a, b in links:
        near.setdefault(a, set()).add(b)
        near.setdefault(b, set()).add(a)
    labels = {}
    for start in sorted(near):
        waiting = [start] if start not in labels else []
        while waiting:
            at = waiting.pop()
            if at not in labels:
                labels[at] = start
                waiting += near[at]
    return labels


def test_random_links_stars_and_repeats(spark):
    rng = random.Random(2)
    links = [(rng.randrange(400), rng.randrange(400)) for _ in range(230)]
    links += [(1000, i) for i in range(1001, 1200)] + [(1100, 1100), (1001, 1000)]
    found = components.components(spark.createDataFrame(links, "a long, b long")).collect()
    expected = reachable([(a, b) for a, b in links if a != b])
    assert len(found) == len(expected) and dict(map(tuple, found)) == expected
    assert components.components(spark.createDataFrame([], "a long, b long")).collect() == []


def test_a_long_chain_takes_few_rounds(spark, monkeypatch):
    ids = list(range(10_000))
    random.Random(4).shuffle(ids)
    rounds, kept = [], components.stored

    def counted(rows):
        rounds.append(1)
        return kept(rows)

    monkeypatch.setattr(components, "stored", counted)
    found = components.components(spark.createDataFrame(list(zip(ids, ids[1:])), "a long, b long"))
    assert found.count() == 10_000 and found.where("label <> 0").isEmpty()
    assert len(rounds) <= 20
