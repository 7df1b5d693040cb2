import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from sparkwell.operators.interpolation import with_bilinear
from sparkwell.plans import damper as D
from tests.conftest import check_against_sql

JOBS_WITH_SQL = [
    (D.damper_corner_samples, D.DAMPER_CORNER_SAMPLES_SQL),
    (D.damper_grid_validate, D.DAMPER_GRID_VALIDATE_SQL),
    (D.damper_forces, D.DAMPER_FORCES_SQL),
    (D.damper_overlay, D.DAMPER_OVERLAY_SQL),
]


@pytest.mark.parametrize("job,sql", JOBS_WITH_SQL, ids=[j.__name__ for j, _ in JOBS_WITH_SQL])
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_damper_jobs_match_reference_sql(spark, sf_dir, odd_dir, job, sql, which):
    d = sf_dir if which == "sf" else odd_dir
    check_against_sql(job(spark, d), sql, d, rel=1e-9, abs_tol=1e-7)


def test_bilinear_edge_cases(spark):
    grid = spark.createDataFrame([("g", 0.0, 0.0, 0.0), ("g", 1.0, 0.0, 10.0), ("g", 0.0, 1.0, 20.0),
                                  ("g", 1.0, 1.0, 50.0)], "k string, x double, y double, z double")
    df = spark.createDataFrame([(0, "g", 0.5, 0.5), (1, "g", 2.0, 0.5), (2, "g", -1.0, -1.0), (3, "g", None, 0.5),
                                (4, "g", 1.0, 1.0), (5, "other", 0.5, 0.5)], "id int, k string, x double, y double")
    got = [r.f for r in with_bilinear(df, grid, "k", "x", "y", "z", "f").orderBy("id").collect()]
    assert got == [20.0, 30.0, 0.0, None, 50.0, None]


def test_large_grid(spark):
    """A grid of 160,000 unevenly spaced points, whose values follow a plane."""
    x, y = (F.col("id") % 400), F.floor(F.col("id") / 400)
    grid = spark.range(160_000).select(F.lit("g").alias("k"), (x * x / 400.0).alias("x"), (y * 1.0).alias("y"))
    grid = grid.withColumn("z", 2 * F.col("x") + 3 * F.col("y"))
    df = spark.range(2_000).select("id", F.lit("g").alias("k"), (F.col("id") / 5.1).alias("x"),
                                   (F.col("id") * 7 % 399 + 0.25).alias("y"))
    rows = with_bilinear(df, grid, "k", "x", "y", "z", "f").collect()
    assert len(rows) == 2_000
    assert all(math.isclose(r.f, 2 * r.x + 3 * min(r.y, 399.0), rel_tol=1e-9, abs_tol=1e-9) for r in rows)


def test_overlay_of_one_vehicle_and_corner(spark, sf_dir):
    everything = D.damper_overlay(spark, sf_dir)
    row = spark.read.parquet(f"{sf_dir}/damper_samples.parquet").filter("vel_fl + cur_fl is not null").first()
    got = D.damper_overlay(spark, sf_dir, vins=[row.vin], start=row.dt, end=row.dt, corners=["FL"])
    assert got.filter("series <> 'sample'").count() == everything.filter("series <> 'sample' and corner = 'FL'").count()
    samples = [r.sample_id for r in got.filter("series = 'sample'").collect()]
    chosen = (spark.read.parquet(f"{sf_dir}/damper_samples.parquet")
              .filter((F.col("vin") == row.vin) & (F.col("dt") == row.dt)).filter("vel_fl + cur_fl is not null"))
    assert sorted(samples) == sorted(r.sample_id for r in chosen.collect())


def test_incomplete_grid_is_refused(spark, sf_dir):
    grid = spark.read.parquet(f"{sf_dir}/damper_grid.parquet")
    broken = grid.limit(grid.count() - 1)
    with pytest.raises(ValueError):
        D.forces(spark.read.parquet(f"{sf_dir}/damper_samples.parquet"), broken)


def test_exceedance_matches_brute_force(spark, sf_dir):
    forces = D.damper_forces(spark, sf_dir).collect()
    env = spark.read.parquet(f"{sf_dir}/damper_envelopes.parquet").collect()
    sets = {}
    for r in env:
        sets.setdefault(r.curve_set, []).append(r)
    expected = {}
    for name, rows in sets.items():
        rows.sort(key=lambda r: r.x)
        xs = np.array([r.x for r in rows])
        curves = {k: np.array([getattr(r, k) for r in rows]) for k in ("y1", "y2", "y3", "y4")}
        for f in forces:
            if f.vel is None or f.force is None:
                continue
            soft, hard = ("y1", "y2") if f.corner in ("FL", "FR") else ("y3", "y4")
            s, h = np.interp(f.vel, xs, curves[soft]), np.interp(f.vel, xs, curves[hard])
            lo, hi = min(s, h), max(s, h)
            key = (f.corner, name)
            c = expected.setdefault(key, [0, 0, 0, 0])
            c[0] += 1
            c[1 if lo <= f.force <= hi else 2 if f.force < lo else 3] += 1
    got = {(r.corner, r.curve_set): [r.samples, r.inside, r.below, r.above]
           for r in D.damper_envelope_exceedance(spark, sf_dir).collect()}
    assert got == expected


def test_force_quantiles_rank_tolerance(spark, sf_dir):
    forces = [r for r in D.damper_forces(spark, sf_dir).collect() if r.force is not None]
    q = {r.corner: r for r in D.damper_force_quantiles(spark, sf_dir).collect()}
    for corner in ("FL", "FR", "RL", "RR"):
        vals = sorted(r.force for r in forces if r.corner == corner)
        n = len(vals)
        assert q[corner].samples == n
        for p, got in ((0.01, q[corner].p01), (0.5, q[corner].p50), (0.99, q[corner].p99)):
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert ranks and min(abs(r - math.ceil(p * n)) for r in ranks) <= 0.01 * n
