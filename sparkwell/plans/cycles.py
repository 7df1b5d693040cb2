"""Running cycles (wake to sleep) and how faults relate to them.

A cycle can be delivered again with a higher ``seq`` (same vehicle, day and wake time,
later end); the latest delivery is the cycle. Cycle windows are epochs widened by a
padding on each side; a fault belongs to a cycle of the same vehicle and filing day
when the padded window, with a small slack, encloses the fault's span.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkwell.functions import local_to_epoch
from sparkwell.functions.timecols import LOCAL_TZ
from sparkwell.operators.intervals import BUCKET_S, bucket_of
from sparkwell.operators.relational import latest_per_key, select_runs
from sparkwell.sources.tables import read_or_empty, read_table

# Seconds added before a cycle's wake time and after its sleep time.
CYCLE_PAD_S = 500
# Extra tolerance when testing that a cycle window encloses a fault.
MATCH_SLACK_S = 3

CYCLE_KEY = ["vin", "dt", "start_time"]


def dedup_cycles(cycles: DataFrame) -> DataFrame:
    """The latest delivery (greatest ``seq``) of each ``(vin, dt, start_time)`` cycle."""
    return latest_per_key(cycles, CYCLE_KEY, "seq").select(*cycles.columns)


def cycle_windows(cycles: DataFrame, start=None, end=None, vins=None, pad_s: int = CYCLE_PAD_S,
                  tz: str = LOCAL_TZ) -> DataFrame:
    """Cycles of the chosen days and vehicles as padded epoch windows.

    ``arouse_time = epoch(start_time) - pad``, ``sleep_time = epoch(end_time) + pad``
    (null for an open cycle). Deliveries are kept as they are.
    """
    return select_runs(cycles, start, end, vins).select("seq", "vin",
                     (local_to_epoch("start_time", tz) - pad_s).alias("arouse_time"),
                     (local_to_epoch("end_time", tz) + pad_s).alias("sleep_time"),
                     "dt")


def overlaps(cycles: DataFrame) -> DataFrame:
    """Deduplicated closed cycles that share time with another cycle of the same vehicle
    and day, flagged by whether the other one starts earlier or later.

    One ordered sweep per vehicle-day: a cycle overlaps an earlier one when it starts
    before the furthest end seen so far, and a later one when the next cycle starts
    before it ends. The window runs over one vehicle-day's cycles, a number bounded by
    how often a vehicle can wake in a day.
    """
    closed = dedup_cycles(cycles).filter(F.col("end_time").isNotNull())
    by_start = Window.partitionBy("vin", "dt").orderBy("start_time")
    before = by_start.rowsBetween(Window.unboundedPreceding, -1)
    flagged = (closed.withColumn("overlaps_earlier",
                                 F.coalesce(F.col("start_time") < F.max("end_time").over(before), F.lit(False)))
                     .withColumn("overlaps_later",
                                 F.coalesce(F.lead("start_time").over(by_start) < F.col("end_time"), F.lit(False))))
    return (flagged.filter(F.col("overlaps_earlier") | F.col("overlaps_later"))
                   .select("seq", "vin", "dt", "start_time", "end_time", "overlaps_earlier", "overlaps_later"))


def awake_time(cycles: DataFrame) -> DataFrame:
    """Per vehicle and day: cycles, open cycles and total awake seconds of closed cycles."""
    closed_s = F.timestamp_diff("SECOND", F.col("start_time"), F.col("end_time"))
    return (dedup_cycles(cycles)
            .groupBy("vin", "dt")
            .agg(F.count(F.lit(1)).alias("cycles"),
                 F.count_if(F.col("end_time").isNull()).alias("open_cycles"),
                 F.coalesce(F.sum(closed_s), F.lit(0)).cast("long").alias("awake_s")))


def faults_with_cycles(faults: DataFrame, cycles: DataFrame, pad_s: int = CYCLE_PAD_S,
                       slack_s: int = MATCH_SLACK_S, tz: str = LOCAL_TZ,
                       bucket_s: int = BUCKET_S) -> DataFrame:
    """Each fault with the padded wake time of the earliest enclosing cycle, or null.

    A range join kept as an equi-join: a cycle that encloses a fault contains the
    fault's start second, so each deduplicated cycle is listed once per time bucket its
    (slack-widened) window touches and each fault probes the bucket of its start. The
    join key ``(vin, dt, bucket)`` spreads a busy vehicle-day over many tasks. When the
    join shuffles, the per-fault minimum reuses its partitioning (the key columns are
    part of the grouping); when the planner broadcasts the small cycle side instead, the
    minimum combines map-side before its one exchange.
    """
    windows = (dedup_cycles(cycles)
               .select("vin", "dt",
                       (local_to_epoch("start_time", tz) - pad_s).alias("arouse"),
                       (local_to_epoch("end_time", tz) + pad_s).alias("sleep"))
               .filter(F.col("sleep").isNotNull())
               .withColumn("_bucket", F.explode(F.sequence(bucket_of(F.col("arouse") - slack_s, bucket_s),
                                                           bucket_of(F.col("sleep") + slack_s, bucket_s)))))
    start_epoch = local_to_epoch("start_time", tz)
    probes = (faults.withColumn("start_epoch", start_epoch)
                    .withColumn("end_epoch", F.col("start_epoch") + F.col("down_t"))
                    .withColumn("_bucket", bucket_of(F.col("start_epoch"), bucket_s)))
    encloses = ((F.col("arouse") - slack_s <= F.col("start_epoch"))
                & (F.col("sleep") + slack_s >= F.col("end_epoch")))
    joined = probes.join(windows, ["vin", "dt", "_bucket"], "left").withColumn(
        "_arouse_ok", F.when(encloses, F.col("arouse")))
    out_cols = ["fault_id", "vin", "dt", "start_time", "down_t", "start_epoch", "end_epoch"]
    return (joined.groupBy("vin", "dt", "_bucket", *[c for c in out_cols if c not in ("vin", "dt")])
                  .agg(F.min("_arouse_ok").alias("cycle_arouse_time"))
                  .select(*out_cols, "cycle_arouse_time"))


def cycle_coverage(matched: DataFrame) -> DataFrame:
    """Per filing day: faults, faults inside a cycle, and that share."""
    return (matched.groupBy("dt")
                   .agg(F.count(F.lit(1)).alias("faults"),
                        F.count("cycle_arouse_time").alias("matched"))
                   .withColumn("share", F.col("matched") / F.col("faults")))


# ---------------------------------------------------------------------------------------
# Jobs over a tables folder
# ---------------------------------------------------------------------------------------

def cycle_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running cycles with re-deliveries resolved: the greatest seq per cycle."""
    return dedup_cycles(read_table(spark, tables_dir, "cycles"))


def cycle_windows_job(spark: SparkSession, tables_dir: str, start=None, end=None,
                      vins=None) -> DataFrame:
    """Padded cycle windows; an absent cycle source gives an empty result, not an error."""
    return cycle_windows(read_or_empty(spark, tables_dir, "cycles"), start, end, vins)


def cycle_overlaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deduplicated closed cycles that overlap another cycle of the same vehicle-day."""
    return overlaps(read_table(spark, tables_dir, "cycles"))


def vehicle_awake_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cycles, open cycles and awake seconds per vehicle and day."""
    return awake_time(read_table(spark, tables_dir, "cycles"))


def fault_cycles(spark: SparkSession, tables_dir: str, start=None, end=None, vins=None) -> DataFrame:
    """Faults of the chosen days and vehicles (default: all) with the padded wake time of the
    earliest enclosing cycle, or null."""
    return faults_with_cycles(select_runs(read_table(spark, tables_dir, "faults"), start, end, vins),
                              select_runs(read_table(spark, tables_dir, "cycles"), start, end, vins))


def fault_cycle_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per filing day, faults, faults inside a cycle, and that share."""
    return cycle_coverage(fault_cycles(spark, tables_dir))


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB) used by the tests. Epochs of local UTC+8 times.
# ---------------------------------------------------------------------------------------

_EPOCH = "CAST(floor(epoch({c})) AS BIGINT) - 28800"

CYCLE_DEDUP_SQL = """
SELECT * FROM cycles QUALIFY row_number() OVER (PARTITION BY vin, dt, start_time ORDER BY seq DESC) = 1
"""

CYCLE_WINDOWS_SQL = f"""
SELECT seq, vin, {_EPOCH.format(c='start_time')} - 500 AS arouse_time,
       {_EPOCH.format(c='end_time')} + 500 AS sleep_time, dt
FROM cycles
"""

VEHICLE_AWAKE_TIME_SQL = f"""
SELECT vin, dt, count(*) AS cycles, count(*) FILTER (WHERE end_time IS NULL) AS open_cycles,
       CAST(coalesce(sum(({_EPOCH.format(c='end_time')}) - ({_EPOCH.format(c='start_time')})), 0) AS BIGINT) AS awake_s
FROM ({CYCLE_DEDUP_SQL}) GROUP BY vin, dt
"""

FAULT_CYCLES_SQL = f"""
WITH c AS (
  SELECT vin, dt, {_EPOCH.format(c='start_time')} - 500 AS arouse,
         {_EPOCH.format(c='end_time')} + 500 AS sleep
  FROM ({CYCLE_DEDUP_SQL})
), f AS (
  SELECT fault_id, vin, dt, start_time, down_t, {_EPOCH.format(c='start_time')} AS start_epoch,
         {_EPOCH.format(c='start_time')} + down_t AS end_epoch
  FROM faults
)
SELECT f.fault_id, f.vin, f.dt, f.start_time, f.down_t, f.start_epoch, f.end_epoch,
       (SELECT min(c.arouse) FROM c WHERE c.vin = f.vin AND c.dt = f.dt
          AND c.arouse - 3 <= f.start_epoch AND c.sleep + 3 >= f.end_epoch) AS cycle_arouse_time
FROM f
"""

FAULT_CYCLE_COVERAGE_SQL = f"""
SELECT dt, count(*) AS faults, count(cycle_arouse_time) AS matched,
       count(cycle_arouse_time) / count(*) AS share
FROM ({FAULT_CYCLES_SQL}) GROUP BY dt
"""

CYCLE_OVERLAPS_SQL = f"""
WITH d AS (SELECT * FROM ({CYCLE_DEDUP_SQL}) WHERE end_time IS NOT NULL),
f AS (
  SELECT d.*,
         EXISTS (SELECT 1 FROM d o WHERE o.vin = d.vin AND o.dt = d.dt AND o.start_time < d.start_time
                 AND o.end_time > d.start_time) AS overlaps_earlier,
         EXISTS (SELECT 1 FROM d o WHERE o.vin = d.vin AND o.dt = d.dt AND o.start_time > d.start_time
                 AND o.start_time < d.end_time) AS overlaps_later
  FROM d
)
SELECT seq, vin, dt, start_time, end_time, overlaps_earlier, overlaps_later FROM f
WHERE overlaps_earlier OR overlaps_later
"""
