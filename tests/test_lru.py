"""Cache sizes against a plain replay of a least-recently-used cache."""

import random
from collections import OrderedDict

import numpy as np
import pytest

from incidentlake.operators.lru import capacity_curve, greater_before


def hits_of_replay(keys: list[str], entries: int) -> int:
    cache, hits = OrderedDict(), 0
    for key in keys:
        hits += key in cache
        cache[key] = True
        cache.move_to_end(key)
        if len(cache) > entries:
            cache.popitem(last=False)
    return hits


def test_greater_before_equals_comparing_all():
    draw = np.random.default_rng(1)
    for size in [*range(20), 64, 65, 500]:
        values = draw.integers(0, max(size, 1), size)
        assert greater_before(values).tolist() == [int((values[:k] > values[k]).sum()) for k in range(size)]


@pytest.mark.parametrize("block", [16, 1_000_000])
def test_curve_equals_replays(spark, block):
    # One key has a third of the requests; several share a time, and some arrive late.
    draw = random.Random(7)
    rows = [(k, draw.choice(["hot", f"k{draw.randrange(12)}", f"k{draw.randrange(12)}"]), draw.randrange(60)) for k in range(150)]
    lookups = spark.createDataFrame(rows, "request_id long, key string, ms long").repartition(3)
    keys = [key for _, key, _ in sorted(rows, key=lambda r: (r[2], r[0]))]
    found = sorted(capacity_curve(lookups, block).collect())
    assert [r.entries for r in found] == list(range(1, len(set(keys)) + 1))
    assert [r.hits for r in found] == [hits_of_replay(keys, r.entries) for r in found]
    assert found[-1].hits == len(keys) - len(set(keys))
    assert all(abs(r.hit_rate - r.hits / len(keys) * 100) < 1e-9 for r in found)


def test_no_lookups_give_no_curve(spark):
    assert capacity_curve(spark.createDataFrame([], "request_id long, key string, ms long")).count() == 0
