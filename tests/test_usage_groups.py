"""Groups of similar users: none is empty, vehicles are in the nearest one, and planted kinds are found."""

import random

import numpy as np
import pytest

from sparkwell.plans import usage_groups as U
from sparkwell.plans.trips import TRUE_RATE_NAMES

RATES = "vin string, " + ", ".join(f"{c} double" for c in TRUE_RATE_NAMES)


def spread(rows):
    """Profiles, groups, and the sum of squared distances to the groups' means."""
    rates = np.array([[r[c] for c in TRUE_RATE_NAMES] for r in rows])
    std = rates.std(axis=0)
    profiles = np.divide(rates - rates.mean(axis=0), std, out=np.zeros_like(rates), where=std > 0)
    groups = np.array([r.grp for r in rows])
    means = {g: profiles[groups == g].mean(axis=0) for g in set(groups)}
    return profiles, groups, means, sum(((p - means[g]) ** 2).sum() for p, g in zip(profiles, groups))


@pytest.mark.parametrize("k", [4, 7])
def test_vehicles_are_in_the_nearest_group(spark, sf_dir, k):
    rows = U.trip_usage_groups(spark, sf_dir, k).collect()
    profiles, groups, means, cost = spread(rows)
    assert len(means) == k
    order = list(means)
    distance = np.array([[np.linalg.norm(p - means[g]) for g in order] for p in profiles])
    own = distance[np.arange(len(rows)), [order.index(g) for g in groups]]
    assert (distance.min(axis=1) >= own * 0.99).mean() >= 0.99
    rng, best = np.random.default_rng(1), np.inf
    for _ in range(200):
        centres = profiles[rng.choice(len(profiles), k, replace=False)]
        for _ in range(50):
            nearest = ((profiles[:, None] - centres) ** 2).sum(axis=2).argmin(axis=1)
            centres = np.array([profiles[nearest == g].mean(axis=0) if (nearest == g).any() else centres[g] for g in range(k)])
        best = min(best, ((profiles[:, None] - centres) ** 2).sum(axis=2).min(axis=1).sum())
    assert cost <= 1.25 * best


def test_planted_kinds_and_few_profiles(spark):
    rng = random.Random(1)
    kinds = [[rng.uniform(0, 50) for _ in TRUE_RATE_NAMES] for _ in range(3)]
    rows = [(f"{i % 3}-{i}", *[v + rng.random() for v in kinds[i % 3]]) for i in range(90)]
    found = U.usage_groups(spark.createDataFrame(rows, RATES), 3).collect()
    assert len({(r.vin[0], r.grp) for r in found}) == 3 and len({r.grp for r in found}) == 3
    same = [(str(i), *[float(i % 3)] * 6) for i in range(30)]
    for k, groups in ((5, 3), (3, 3), (2, 2), (1, 1)):
        assert len({r.grp for r in U.usage_groups(spark.createDataFrame(same, RATES), k).collect()}) == groups
    assert U.usage_groups(spark.createDataFrame([], RATES)).collect() == []


def test_few_vehicles_make_few_tasks(spark):
    rows = [(str(i), *[float(i % 7)] * 6) for i in range(60)]
    assert U.usage_groups(spark.createDataFrame(rows, RATES).repartition(20), 3).rdd.getNumPartitions() == 1
