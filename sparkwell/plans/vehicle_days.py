"""Use and faults per vehicle and day, from trips, running cycles and faults.

The stored table grows by refreshes, each of which replaces the days it covers and leaves all
others alone. A refresh writes its rows below a folder of its own and then a marker that
names its days. Readers take every day from the latest refresh that covers it, so nothing is
deleted or rewritten, a refresh that broke off changes nothing, and days that lost all their
rows do lose them.
"""

from __future__ import annotations

import functools
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkwell.operators.relational import in_date_range
from sparkwell.plans.cycles import VEHICLE_AWAKE_TIME_SQL, awake_time
from sparkwell.plans.trips import TRIP_INGEST_SQL, clean_trips
from sparkwell.session import new_work_dir
from sparkwell.sources.tables import read_table

MEASURES = {"trips": "bigint", "distance_km": "double", "cycles": "bigint", "awake_s": "bigint",
            "faults": "bigint", "down_s": "bigint"}


def vehicle_days(clean: DataFrame, cycles: DataFrame, faults: DataFrame, start=None, end=None) -> DataFrame:
    """One row per vehicle and day with a trip, cycle or fault; what a source lacks is 0.

    ``clean`` has valid trips, of which copies count once and those without a start time not
    at all. Each source is summed up by itself, so the shuffle that brings the three together
    moves one row per vehicle-day and source, and no join has to keep unmatched days.
    """
    trips = in_date_range(clean.withColumn("dt", F.to_date("datetime")), start, end).where(F.col("dt").isNotNull())
    parts = [
        trips.dropDuplicates(["trip_id"]).groupBy("vin", "dt").agg(
            F.count(F.lit(1)).alias("trips"), F.sum("distance_km").alias("distance_km")),
        awake_time(in_date_range(cycles, start, end)).drop("open_cycles"),
        in_date_range(faults, start, end).groupBy("vin", "dt").agg(F.count(F.lit(1)).alias("faults"), F.sum("down_t").alias("down_s")),
    ]
    together = functools.reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    return together.groupBy("vin", "dt").agg(*[F.coalesce(F.sum(m), F.lit(0)).cast(t).alias(m) for m, t in MEASURES.items()])


def write_days(days: DataFrame, root: str, start=None, end=None) -> None:
    """Store ``days`` in the table at ``root`` in place of all its days from ``start`` to ``end``.

    Rows of a day are brought together first, so that not every task writes a small file for every
    day; adaptive execution still splits a large day over several tasks.
    """
    run = time.time_ns()
    days.hint("rebalance", F.col("dt")).write.partitionBy("dt").parquet(f"{root}/days/run={run}")
    marker = days.sparkSession.range(1).select(F.lit(run).alias("run"), F.lit(start).cast("date").alias("start"),
                                               F.lit(end).cast("date").alias("end"))
    marker.coalesce(1).write.parquet(f"{root}/refreshes/{run}")


def read_days(spark: SparkSession, root: str) -> DataFrame:
    """The current table at ``root``. The choice of refreshes is a test of folder names, so only
    current files are read; the driver holds one small row per refresh."""
    refreshes = spark.read.option("recursiveFileLookup", "true").parquet(f"{root}/refreshes").orderBy("run").collect()
    current = F.lit(None).cast("long")
    for refresh in refreshes:
        covers = F.lit(True)
        if refresh.start is not None:
            covers &= F.col("dt") >= F.lit(refresh.start)
        if refresh.end is not None:
            covers &= F.col("dt") <= F.lit(refresh.end)
        current = F.when(covers, F.lit(refresh.run)).otherwise(current)
    schema = "vin string, " + ", ".join(f"{m} {t}" for m, t in MEASURES.items()) + ", run bigint, dt date"
    return spark.read.schema(schema).parquet(f"{root}/days").where(F.col("run") == current).select("vin", "dt", *MEASURES)


# ---------------------------------------------------------------------------------------
# Jobs over a tables folder
# ---------------------------------------------------------------------------------------

def vehicle_day_mart(spark: SparkSession, tables_dir: str, root: str | None = None, start=None, end=None) -> DataFrame:
    """Refresh the days from ``start`` to ``end`` (default: all) of the vehicle-day table at ``root``
    (default: a new one), and return the table."""
    root = root or new_work_dir(spark, "vehicle-days")
    trips, cycles, faults = (read_table(spark, tables_dir, t) for t in ("trips", "cycles", "faults"))
    write_days(vehicle_days(clean_trips(trips), cycles, faults, start, end), root, start, end)
    return read_days(spark, root)


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB) used by the tests.
# ---------------------------------------------------------------------------------------

VEHICLE_DAY_MART_SQL = f"""
WITH t AS (
  SELECT vin, CAST(datetime AS DATE) AS dt, count(*) AS trips, sum(distance_km) AS distance_km
  FROM (SELECT DISTINCT ON (trip_id) * FROM ({TRIP_INGEST_SQL})) WHERE datetime IS NOT NULL GROUP BY ALL
), f AS (SELECT vin, dt, count(*) AS faults, sum(down_t) AS down_s FROM faults GROUP BY ALL)
SELECT vin, dt, coalesce(trips, 0) AS trips, coalesce(distance_km, 0) AS distance_km, coalesce(cycles, 0) AS cycles,
       coalesce(awake_s, 0) AS awake_s, coalesce(faults, 0) AS faults, CAST(coalesce(down_s, 0) AS BIGINT) AS down_s
FROM t FULL JOIN ({VEHICLE_AWAKE_TIME_SQL}) c USING (vin, dt) FULL JOIN f USING (vin, dt)
"""
