"""Damper analysis: force per sample and corner from the controller's current and the
suspension velocity, interpolated on each axle's calibration grid, and compared with
reference soft and hard force curves.

Front corners (FL, FR) use the 'front' grid and curves y1 (soft) / y2 (hard); rear
corners (RL, RR) the 'rear' grid and curves y3 / y4. A grid must be a complete
rectangle of currents x velocities; the force jobs refuse an incomplete one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkwell.functions import local_to_epoch
from sparkwell.functions.timecols import LOCAL_TZ
from sparkwell.operators.interpolation import with_bilinear, with_curves
from sparkwell.operators.intervals import value_at
from sparkwell.operators.relational import in_date_range
from sparkwell.sources.tables import read_table

# Corners in report order, with their axle and sample column suffix.
CORNERS = [("FL", "front", "fl"), ("FR", "front", "fr"), ("RL", "rear", "rl"), ("RR", "rear", "rr")]
# Reference curve columns per axle: (soft, hard).
CURVE_COLUMNS = {"front": ("y1", "y2"), "rear": ("y3", "y4")}
# The signal that tells which damper mode the driver has asked for.
MODE_SIGNAL = "chassis_ctrl_unit_damper_mode_request_status"


def corner_samples(samples: DataFrame, keep: Sequence[str] = ("sample_id", "vin", "dt")) -> DataFrame:
    """Four rows per sample, one per corner: columns ``keep``, and the corner's axle, velocity and current."""
    rows = F.array(*[F.struct(F.lit(c).alias("corner"), F.lit(a).alias("axle"),
                              F.col(f"vel_{s}").alias("vel"), F.col(f"cur_{s}").alias("cur"))
                     for c, a, s in CORNERS])
    return samples.select(*keep, F.inline(rows))


def validate_grid(grid: DataFrame) -> DataFrame:
    """Per axle: points, distinct currents and velocities, duplicate points, completeness."""
    return (grid.groupBy("axle")
                .agg(F.count(F.lit(1)).alias("points"),
                     F.count_distinct("cur").alias("currents"),
                     F.count_distinct("vel").alias("velocities"),
                     F.count_distinct("cur", "vel").alias("_pairs"))
                .select("axle", "points", "currents", "velocities",
                        (F.col("points") - F.col("_pairs")).alias("duplicate_points"),
                        ((F.col("points") == F.col("_pairs"))
                         & (F.col("points") == F.col("currents") * F.col("velocities"))).alias("complete")))


def _with_force(forces_df: DataFrame) -> DataFrame:
    """Rows that have a force. On a validated grid the force is null exactly when the
    velocity or the current is; testing the inputs keeps the optimizer from pushing a
    test of the interpolated value into the grid lookup, where it would be computed again."""
    return forces_df.filter(F.col("vel").isNotNull() & F.col("cur").isNotNull())


def forces(samples: DataFrame, grid: DataFrame) -> DataFrame:
    """Force per sample and corner, bilinear in (current, velocity) on the axle's grid.

    Raises ``ValueError`` when an axle's grid is not a complete rectangle.
    """
    return (with_bilinear(corner_samples(samples), grid, "axle", "cur", "vel", "force", "force")
            .select("sample_id", "vin", "dt", "corner", "vel", "cur", "force"))


def axle_curves(envelopes: DataFrame) -> DataFrame:
    """Soft and hard reference forces per axle, curve set and velocity."""
    rows = [F.struct(F.lit(axle).alias("axle"), F.col(soft).alias("soft"), F.col(hard).alias("hard"))
            for axle, (soft, hard) in CURVE_COLUMNS.items()]
    return envelopes.select("curve_set", F.col("x").alias("vel"), F.inline(F.array(*rows)))


def with_reference_forces(forces_df: DataFrame, envelopes: DataFrame) -> DataFrame:
    """Samples that have a force, once per curve set, with the set's ``soft`` and ``hard``
    force for the corner's axle at the sample's velocity."""
    axle = F.when(F.col("corner").isin([c for c, a, _ in CORNERS if a == "front"]), "front").otherwise("rear")
    return with_curves(_with_force(forces_df).withColumn("axle", axle), axle_curves(envelopes),
                       "axle", "curve_set", "vel", ["soft", "hard"])


def envelope_exceedance(forces_df: DataFrame, envelopes: DataFrame) -> DataFrame:
    """Per corner and curve set: samples inside, below and above the soft-hard band."""
    lo, hi = F.least("soft", "hard"), F.greatest("soft", "hard")
    return (with_reference_forces(forces_df, envelopes).groupBy("corner", "curve_set")
                .agg(F.count(F.lit(1)).alias("samples"),
                     F.count_if((F.col("force") >= lo) & (F.col("force") <= hi)).alias("inside"),
                     F.count_if(F.col("force") < lo).alias("below"),
                     F.count_if(F.col("force") > hi).alias("above")))


def with_damper_mode(log: DataFrame, signals: DataFrame, tz: str = LOCAL_TZ) -> DataFrame:
    """Add ``mode``: the damper mode that was requested in the vehicle at ``sample_time``.

    Runs begin and end at whole seconds, so the second that holds the sample decides, without
    its fraction. Overlapping runs give the greatest mode; without a run or a time it is null.
    """
    runs = signals.where(F.col("sig_name") == MODE_SIGNAL)
    return value_at(log, ["vin"], local_to_epoch("sample_time", tz), runs, "val_start_time", "val_end_time",
                    "sig_val", "mode")


def mode_forces(log: DataFrame, signals: DataFrame, grid: DataFrame, envelopes: DataFrame) -> DataFrame:
    """Per corner, requested mode and curve set: samples with a force, its mean, and the mean
    distances from the soft and the hard reference curve at the samples' velocities."""
    corners = corner_samples(with_damper_mode(log, signals), keep=["mode"])
    forced = with_bilinear(_with_force(corners), grid, "axle", "cur", "vel", "force", "force")
    return (with_reference_forces(forced, envelopes).groupBy("corner", "mode", "curve_set")
            .agg(F.count(F.lit(1)).alias("samples"), F.avg("force").alias("mean_force"),
                 F.avg(F.abs(F.col("force") - F.col("soft"))).alias("soft_gap"),
                 F.avg(F.abs(F.col("force") - F.col("hard"))).alias("hard_gap")))


def overlay(forces_df: DataFrame, envelopes: DataFrame) -> DataFrame:
    """Long table per corner: sample forces plus the axle's soft and hard curves of
    every curve set (each curve on its own set's x values), for overlay charts."""
    samples = (_with_force(forces_df)
                        .select("corner", F.lit("sample").alias("series"),
                                F.lit(None).cast("string").alias("curve_set"),
                                "sample_id", "vel", "force"))
    parts = []
    for corner, axle, _ in CORNERS:
        soft, hard = CURVE_COLUMNS[axle]
        parts.append(F.struct(F.lit(corner).alias("corner"), F.lit("soft").alias("series"),
                              F.col(soft).alias("force")))
        parts.append(F.struct(F.lit(corner).alias("corner"), F.lit("hard").alias("series"),
                              F.col(hard).alias("force")))
    curve_rows = (envelopes.select("curve_set", F.col("x").alias("vel"), F.inline(F.array(*parts)))
                           .select("corner", "series", "curve_set",
                                   F.lit(None).cast("long").alias("sample_id"), "vel", "force"))
    return samples.unionByName(curve_rows)


def force_quantiles(forces_df: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 1st, 50th and 99th percentile of force per corner (mergeable sketches)."""
    probs = F.array(F.lit(0.01), F.lit(0.5), F.lit(0.99))
    agg = (_with_force(forces_df).groupBy("corner")
                    .agg(F.count(F.lit(1)).alias("samples"),
                         F.percentile_approx("force", probs, accuracy).alias("_q")))
    return agg.select("corner", "samples", F.col("_q")[0].alias("p01"), F.col("_q")[1].alias("p50"),
                      F.col("_q")[2].alias("p99"))


# ---------------------------------------------------------------------------------------
# Jobs over a tables folder
# ---------------------------------------------------------------------------------------

def damper_corner_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Damper samples as one row per sample and corner, with the corner's axle."""
    return corner_samples(read_table(spark, tables_dir, "damper_samples"))


def damper_grid_validate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per axle, whether the calibration grid is a complete rectangle."""
    return validate_grid(read_table(spark, tables_dir, "damper_grid"))


def damper_forces(spark: SparkSession, tables_dir: str, vins=None, start=None, end=None,
                  corners=None) -> DataFrame:
    """Forces of the chosen vehicles, days (inclusive) and corners (default: all)."""
    samples = in_date_range(read_table(spark, tables_dir, "damper_samples"), start, end)
    if vins is not None:
        samples = samples.filter(F.col("vin").isin(list(vins)))
    out = forces(samples, read_table(spark, tables_dir, "damper_grid"))
    if corners is not None:
        out = out.filter(F.col("corner").isin(list(corners)))
    return out


def damper_force_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate 1st, 50th and 99th force percentiles per corner."""
    return force_quantiles(damper_forces(spark, tables_dir))


def damper_overlay(spark: SparkSession, tables_dir: str, vins=None, start=None, end=None,
                   corners=None) -> DataFrame:
    """Forces of the chosen samples with every curve set's soft and hard curves, per chosen corner."""
    out = overlay(damper_forces(spark, tables_dir, vins, start, end),
                  read_table(spark, tables_dir, "damper_envelopes"))
    return out if corners is None else out.filter(F.col("corner").isin(list(corners)))


def damper_envelope_exceedance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per corner and curve set, samples inside, below and above the band."""
    return envelope_exceedance(damper_forces(spark, tables_dir), read_table(spark, tables_dir, "damper_envelopes"))


def damper_mode_forces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Damper forces by the mode requested at the time of the sample, against the reference curves."""
    return mode_forces(*(read_table(spark, tables_dir, t) for t in ("damper_log", "signals", "damper_grid", "damper_envelopes")))


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB) used by the tests.
# ---------------------------------------------------------------------------------------

DAMPER_CORNER_SAMPLES_SQL = " UNION ALL ".join(
    f"SELECT sample_id, vin, dt, '{c}' AS corner, '{a}' AS axle, vel_{s} AS vel, cur_{s} AS cur "
    f"FROM damper_samples" for c, a, s in CORNERS)

DAMPER_GRID_VALIDATE_SQL = """
SELECT axle, count(*) AS points, count(DISTINCT cur) AS currents, count(DISTINCT vel) AS velocities,
       count(*) - count(DISTINCT (cur, vel)) AS duplicate_points,
       count(*) = count(DISTINCT (cur, vel)) AND count(*) = count(DISTINCT cur) * count(DISTINCT vel) AS complete
FROM damper_grid GROUP BY axle
"""

DAMPER_FORCES_SQL = f"""
WITH s AS ({DAMPER_CORNER_SAMPLES_SQL}),
cu AS (SELECT axle, cur AS c0, lead(cur) OVER (PARTITION BY axle ORDER BY cur) AS c1
       FROM (SELECT DISTINCT axle, cur FROM damper_grid)),
ve AS (SELECT axle, vel AS v0, lead(vel) OVER (PARTITION BY axle ORDER BY vel) AS v1
       FROM (SELECT DISTINCT axle, vel FROM damper_grid)),
ax AS (SELECT axle, min(cur) AS cmin, max(cur) AS cmax, min(vel) AS vmin, max(vel) AS vmax
       FROM damper_grid GROUP BY axle),
cl AS (SELECT s.*, least(greatest(s.cur, cmin), cmax) AS c, least(greatest(s.vel, vmin), vmax) AS v, cmax, vmax
       FROM s JOIN ax USING (axle)),
k AS (
  SELECT cl.*, cu.c0, cu.c1, ve.v0, ve.v1 FROM cl
  LEFT JOIN cu ON cu.axle = cl.axle AND cu.c1 IS NOT NULL AND cl.c >= cu.c0 AND (cl.c < cu.c1 OR cu.c1 = cl.cmax)
  LEFT JOIN ve ON ve.axle = cl.axle AND ve.v1 IS NOT NULL AND cl.v >= ve.v0 AND (cl.v < ve.v1 OR ve.v1 = cl.vmax)
)
SELECT k.sample_id, k.vin, k.dt, k.corner, k.vel, k.cur,
  CASE WHEN k.vel IS NULL OR k.cur IS NULL THEN NULL ELSE
    (1 - (c - c0) / (c1 - c0)) * (1 - (v - v0) / (v1 - v0)) * f00.force
    + ((c - c0) / (c1 - c0)) * (1 - (v - v0) / (v1 - v0)) * f10.force
    + (1 - (c - c0) / (c1 - c0)) * ((v - v0) / (v1 - v0)) * f01.force
    + ((c - c0) / (c1 - c0)) * ((v - v0) / (v1 - v0)) * f11.force END AS force
FROM k
LEFT JOIN damper_grid f00 ON f00.axle = k.axle AND f00.cur = k.c0 AND f00.vel = k.v0
LEFT JOIN damper_grid f10 ON f10.axle = k.axle AND f10.cur = k.c1 AND f10.vel = k.v0
LEFT JOIN damper_grid f01 ON f01.axle = k.axle AND f01.cur = k.c0 AND f01.vel = k.v1
LEFT JOIN damper_grid f11 ON f11.axle = k.axle AND f11.cur = k.c1 AND f11.vel = k.v1
"""

DAMPER_OVERLAY_SQL = f"""
SELECT corner, 'sample' AS series, CAST(NULL AS VARCHAR) AS curve_set, sample_id, vel, force
FROM ({DAMPER_FORCES_SQL}) WHERE vel IS NOT NULL AND force IS NOT NULL
UNION ALL
SELECT c.corner, k.series, e.curve_set, CAST(NULL AS BIGINT), e.x,
       CASE WHEN c.axle = 'front' AND k.series = 'soft' THEN e.y1 WHEN c.axle = 'front' THEN e.y2
            WHEN k.series = 'soft' THEN e.y3 ELSE e.y4 END
FROM damper_envelopes e,
     (VALUES ('FL', 'front'), ('FR', 'front'), ('RL', 'rear'), ('RR', 'rear')) c(corner, axle),
     (VALUES ('soft'), ('hard')) k(series)
"""

DAMPER_MODE_FORCES_SQL = f"""
WITH damper_samples AS (SELECT log_id AS sample_id, * EXCLUDE (log_id) FROM damper_log),
m AS (
  SELECT log_id, max(sig_val) AS mode FROM damper_log l LEFT JOIN signals g
    ON g.vin = l.vin AND g.sig_name = '{MODE_SIGNAL}'
    AND epoch(l.sample_time) - 28800 >= g.val_start_time AND epoch(l.sample_time) - 28800 < g.val_end_time
  GROUP BY ALL
), f AS (SELECT * FROM ({DAMPER_FORCES_SQL}) WHERE force IS NOT NULL),
c AS (
  SELECT curve_set, axle, x, lead(x) OVER w AS x1, y, lead(y) OVER w AS y1, h, lead(h) OVER w AS h1,
         min(x) OVER (PARTITION BY curve_set) AS lo, max(x) OVER (PARTITION BY curve_set) AS hi
  FROM (SELECT curve_set, 'front' AS axle, x, y1 AS y, y2 AS h FROM damper_envelopes
        UNION ALL SELECT curve_set, 'rear', x, y3, y4 FROM damper_envelopes)
  WINDOW w AS (PARTITION BY curve_set, axle ORDER BY x)
), r AS (
  SELECT f.corner, m.mode, c.curve_set, f.force, least(greatest(f.vel, lo), hi) AS v, c.*
  FROM f JOIN m ON m.log_id = f.sample_id
  JOIN c ON c.axle = CASE WHEN f.corner IN ('FL', 'FR') THEN 'front' ELSE 'rear' END AND c.x1 IS NOT NULL
    AND least(greatest(f.vel, lo), hi) >= c.x AND (least(greatest(f.vel, lo), hi) < c.x1 OR c.x1 = hi)
)
SELECT corner, mode, curve_set, count(*) AS samples, avg(force) AS mean_force,
       avg(abs(force - (y + (y1 - y) * (v - x) / (x1 - x)))) AS soft_gap,
       avg(abs(force - (h + (h1 - h) * (v - x) / (x1 - x)))) AS hard_gap
FROM r GROUP BY ALL
"""
