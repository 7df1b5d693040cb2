"""Model selection against Newton fits of the same models, and the vehicle-day table."""

import datetime as dt
import itertools
import math
import random

import numpy as np
import pytest

from sparkwell.plans import vehicle_days as V
from sparkwell.plans.cohort import at_risk_cohort
from tests.conftest import assert_same_rows, check_against_sql


def newton_deviance(counts, terms):
    """Least deviance of a Poisson model with indicator columns, fitted by Newton's method."""
    cells = list(itertools.product(*map(range, counts.shape)))
    columns = [np.ones(len(cells))]
    for term in terms:
        for levels in itertools.product(*[range(1, counts.shape[i]) for i in term]):
            columns.append(np.array([all(c[i] == v for i, v in zip(term, levels)) for c in cells], float))
    x, y = np.array(columns).T, np.array([counts[c] for c in cells])
    b = np.zeros(x.shape[1])
    b[0] = math.log(y.mean())
    for _ in range(200):
        mean = np.exp(x @ b)
        b += np.linalg.solve(x.T @ (x * mean[:, None]), x.T @ (y - mean))
    mean = np.exp(x @ b)
    return 2 * (y * np.log(y / mean) - (y - mean)).sum()


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_vehicle_days_match_reference_sql(spark, sf_dir, odd_dir, which):
    d = sf_dir if which == "sf" else odd_dir
    check_against_sql(V.vehicle_day_mart(spark, d), V.VEHICLE_DAY_MART_SQL, d)


def test_a_refresh_replaces_its_days_only(spark, tmp_path):
    root, day = str(tmp_path / "mart"), dt.date(2024, 1, 1)

    def days(*rows):
        return spark.createDataFrame([(v, day + dt.timedelta(days=d), n, 1.0, 0, 0, 0, 0) for v, d, n in rows],
                                     "vin string, dt date, " + ", ".join(f"{m} {t}" for m, t in V.MEASURES.items()))
    V.write_days(days(("A", 0, 1), ("A", 1, 1), ("B", 2, 1)), root)
    V.write_days(days(("C", 1, 5)), root, day + dt.timedelta(days=1), day + dt.timedelta(days=2))
    days(("Z", 0, 9)).write.partitionBy("dt").parquet(f"{root}/days/run=1")  # a refresh that broke off
    assert sorted((r.vin, r.dt.day, r.trips) for r in V.read_days(spark, root).collect()) == [("A", 1, 1), ("C", 2, 5)]


def test_a_refresh_writes_one_file_a_day(spark, tmp_path):
    root = tmp_path / "mart"
    days = spark.range(6000).selectExpr("concat('V', id) AS vin", "date_add(date'2024-01-01', CAST(id % 30 AS int)) AS dt",
                                        *[f"CAST(id AS {t}) AS {m}" for m, t in V.MEASURES.items()])
    V.write_days(days.repartition(8, "vin"), str(root))
    assert len(list(root.glob("days/run=*/dt=*/part-*.parquet"))) == 30  # not one for every task and day
    assert_same_rows(V.read_days(spark, str(root)).collect(), days.collect())
