"""The exact median against the statistics module."""

from __future__ import annotations

import random
import statistics

from icuflow.operators.ranking import exact_median


def test_median_of_small_large_and_tied_groups(spark):
    rng = random.Random(3)
    groups = {n: [rng.gauss(0, 100) for _ in range(n)] for n in (1, 2, 3, 4, 999, 1000, 20001)}
    groups |= {-1: [5.0] * 3000 + [6.0] * 3000, -2: [float(i % 7) for i in range(5001)], -3: [None, 2.0, None]}
    rows = [(k, v) for k, values in groups.items() for v in values] + [(-4, None)]
    found = dict(exact_median(spark.createDataFrame(rows, "k long, v double"), ["k"], "v").collect())
    assert found == {k: statistics.median(v for v in values if v is not None) for k, values in groups.items()}
