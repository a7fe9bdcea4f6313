"""Feature drift against a plain count, and its laws."""

import random

import pytest

from cardlens.operators import drift
from cardlens.plans import jobs

FEATURES = ["a", "b", "gone", "none"]
SCHEMA = "a double, b int, gone double, none double"


def table(spark, seed, count, gone=None):
    rng = random.Random(seed)
    rows = [(rng.choice([None, 0.0, -0.0, rng.gauss(seed, 2)]), rng.randrange(5), gone, None) for _ in range(count)]
    return rows, spark.createDataFrame(rows, SCHEMA)


def share(values, limit):
    return sum(v <= limit for v in values) / len(values)


def test_drift_equals_a_plain_count(spark):
    (one, earlier), (other, later) = table(spark, 1, 300, 1.0), table(spark, 2, 200)
    found = {r.feature: tuple(r)[1:] for r in drift.feature_drift(earlier, later, FEATURES).collect()}
    for n, name in enumerate(FEATURES[:2]):
        x, y = ([row[n] for row in rows if row[n] is not None] for rows in (one, other))
        distance = max(abs(share(x, v) - share(y, v)) for v in x + y)
        assert found[name] == pytest.approx((len(x), len(y), sum(x) / len(x), sum(y) / len(y), distance))
    assert found["gone"] == (300, 0, 1.0, None, None) and found["none"] == (0, 0, None, None, None)
    swapped = {r.feature: r.ks_distance for r in drift.feature_drift(later, earlier, FEATURES).collect()}
    assert swapped == {name: row[-1] for name, row in found.items()}
    assert {r.ks_distance for r in drift.feature_drift(earlier, earlier, FEATURES).collect()} == {0.0, None}


def test_every_feature_is_reported(spark, sf001):
    rows = jobs.feature_drift(spark, sf001).collect()
    assert len({r.feature for r in rows}) == len(rows) == 55
    assert all(0 <= r.ks_distance <= 1 for r in rows if r.ks_distance is not None)
