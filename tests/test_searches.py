"""Hand-worked searches: what queries led to, tasks, reworded queries, pages and topic quality.
All activity is made up."""

import random

import pytest
from searchtrail.operators.ranks import values_at
from searchtrail.plans import searches


def test_values_at_positions_of_a_sorted_list(spark):
    rng = random.Random(3)
    rows = [(key, rng.choice([None, *range(-3, 4), rng.randrange(-10**9, 10**9)])) for key, n in (("a", 1), ("b", 2), ("c", 333)) for _ in range(n)]
    rows += [("hot", 7)] * 500 + [("none", None)]
    got = {r.key: tuple(r)[1:] for r in values_at(spark.createDataFrame(rows, "key string, v long"), ["key"], "v", {"a": 50, "b": 99, "c": 100}).collect()}
    want = {}
    for key in {k for k, _ in rows}:
        values = sorted(v for k, v in rows if k == key and v is not None)
        if values:
            want[key] = tuple(values[-(-p * len(values) // 100) - 1] for p in (50, 99, 100))
    assert got == want
