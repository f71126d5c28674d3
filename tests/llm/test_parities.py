"""What rules out pairs of shingle sets before they are compared in full."""

import math

import numpy as np
import pytest

from landfall.llm.near_dedup import VALUES, chunk_values, parities


@pytest.mark.parametrize("percent", [80, 85, 90])
def test_signatures_of_similar_sets_are_hardly_ever_too_far_apart(percent):
    size, most = chunk_values(percent)
    n, differ = VALUES // size * size, (1 - percent / 100) * 255 / 256
    assert sum(math.comb(n, k) * differ**k * (1 - differ) ** (n - k) for k in range(most + 1, n + 1)) < 0.0005


def test_bitmaps_differ_in_no_more_bits_than_the_sets():
    random = np.random.default_rng(7)
    for size, other in ((0, 5), (40, 6), (3000, 900)):
        common, a, b = (random.integers(1, 2**63, n, dtype=np.uint64) for n in (size, other, other))
        found = np.concatenate([common, a, common, b])
        rows = np.repeat([0, 1], size + other)
        x, y = parities(found, rows, 2).reshape(2, -1).view(np.uint64)
        assert 0 < int(np.bitwise_count(x ^ y).sum()) <= 2 * other
