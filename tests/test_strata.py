"""Stratified and pooled association and survival, against plain Python on small made-up
cohorts and against reference SQL on the test tables."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from sparkwell.operators.exact import with_fisher_p_value
from sparkwell.plans import association, survival
from sparkwell.plans.cohort import at_risk_cohort, cohort_contingency
from tests.conftest import assert_same_rows

COHORT = "pt_group_ted string, cancer string, months_followup double, site string, sex string"


def made_up_cohort(spark, seed, patients, months=12):
    rng = random.Random(seed)
    rows = [(rng.choice(["C", "NC"]), rng.choice(["incident", "no cancer", "no cancer"]),
             float(rng.randrange(months)) / 2, rng.choice(["x", "X", "", None]), rng.choice(["F", "M", None]))
            for _ in range(patients)]
    return rows, spark.createDataFrame(rows, COHORT).repartition(3)


def exact_p(a, b, c, d):
    """Two-sided p-value from binomial coefficients, without logarithms."""
    ways = {x: math.comb(a + b, x) * math.comb(c + d, a + c - x)
            for x in range(max(0, a - d), min(a + b, a + c) + 1)}
    return sum(w for w in ways.values() if w <= ways[a] * (1 + 1e-7)) / sum(ways.values())


def counts_of(rows, key):
    found = {}
    for r in rows:
        cell = "ac"[r[0] == "C"] if r[1] == "no cancer" else "bd"[r[0] == "C"]
        found.setdefault(key(r), dict.fromkeys("abcd", 0))[cell] += 1
    return {k: tuple(v.values()) for k, v in found.items()}


def test_exact_test_of_wide_and_one_sided_tables(spark):
    # Supports over several chunks, of one value, and with the observed table at either end.
    tables = [(30000, 29000, 28500, 31000), (0, 25000, 24000, 5), (5, 0, 7, 0), (0, 9, 8, 0), (9, 0, 0, 8), (0, 0, 0, 3)]
    found = {tuple(r)[:4]: r.p_value for r in
             with_fisher_p_value(spark.createDataFrame(tables, "a long, b long, c long, d long")).collect()}
    assert found.keys() == set(tables)
    for t in tables[2:]:
        assert math.isclose(found[t], exact_p(*t), rel_tol=1e-9)
    for a, b, c, d in tables[:2]:
        x = np.arange(max(0, a - d), min(a + b, a + c))
        logs = np.append(0, np.cumsum(np.log((a + b - x) * (a + c - x) / ((x + 1) * (d - a + x + 1)))))
        weights = np.exp(logs - logs.max())
        unlikely = weights[logs <= logs[a - max(0, a - d)] + 1e-7].sum()
        assert math.isclose(found[a, b, c, d], unlikely / weights.sum(), rel_tol=1e-6, abs_tol=1e-300)
    huge = spark.createDataFrame([(700_000_000, 40, 800_000_000, 44)], "a long, b long, c long, d long")
    assert 0.5 < with_fisher_p_value(huge).first().p_value <= 1


def test_survival_with_ties(spark):
    rows, cohort = made_up_cohort(spark, 4, 60)
    expected, times = [], sorted({r[2] for r in rows})
    for grp in ("C", "NC"):
        share = 1.0
        for t in times:
            at = [r for r in rows if r[0] == grp and r[2] >= t]
            leaving = [r for r in at if r[2] == t]
            events = sum(r[1] == "incident" for r in leaving)
            if leaving:
                share *= 1 - events / len(at)
                expected.append((grp, t, len(at), events, len(leaving) - events, share))
    assert_same_rows(survival.life_table(cohort).collect(), expected)

    observed, among_c, variance = [0, 0], 0.0, 0.0
    for t in times:
        at = [r for r in rows if r[2] >= t]
        n, m = len(at), sum(r[0] == "C" for r in at)
        ill = [r[0] for r in at if r[2] == t and r[1] == "incident"]
        observed[0] += ill.count("C")
        observed[1] += ill.count("NC")
        among_c += len(ill) * m / n
        variance += len(ill) * (m / n) * (1 - m / n) * (n - len(ill)) / (n - 1) if n > 1 else 0
    chisq = (observed[0] - among_c) ** 2 / variance
    assert_same_rows(survival.log_rank(cohort).collect(),
                     [(*observed, among_c, sum(observed) - among_c, chisq, math.erfc(math.sqrt(chisq / 2)))])
    assert math.isclose(survival.log_rank(cohort, "NC").first().chisq, chisq)
