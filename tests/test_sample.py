import math
from collections import Counter

from citylink.plans import queries as q


def test_sample_is_repeatable_sub_multiset_within_bounds(spark, data_root):
    folder = f"{data_root}/sf0.01"
    full = Counter(map(tuple, q.screen_trips(spark, folder).collect()))
    first = Counter(map(tuple, q.sample_trips(spark, folder).collect()))
    second = Counter(map(tuple, q.sample_trips(spark, folder).collect()))
    assert first == second
    assert not (first - full)
    n = sum(full.values())
    k = sum(first.values())
    assert abs(k - 0.001 * n) <= 4 * math.sqrt(0.001 * n) + 1
