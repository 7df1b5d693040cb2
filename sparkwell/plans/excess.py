"""Vehicles with more faults than their time awake explains.

A busy car has more faults than a parked one. Each vehicle's faults are therefore held against
the number that the fleet's rate gives for its time awake, and the p-values are adjusted for
the many vehicles tested at once, so that workshops aren't sent cars that were only unlucky.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkwell.functions import poisson_upper_tail
from sparkwell.plans.cycles import VEHICLE_AWAKE_TIME_SQL, awake_time
from sparkwell.sources.tables import read_table

#: The share of false alarms accepted among the vehicles that are called in.
FALSE_ALARMS = 0.05
#: P-values below this are set to 0: they all mean the same.
LEAST_P = 1e-9
#: Bands of p-values that are ranked apart from each other.
BANDS = 10_000


def with_q_value(tests: DataFrame, p: str = "p_value", name: str = "q_value") -> DataFrame:
    """Add the Benjamini-Hochberg adjustment of column ``p`` over all rows; a null stays null.

    The adjustment ranks all rows. Equal p-values are counted first, then ranked within bands
    of nearby values; only one row per band, of which there are at most ``BANDS + 1``, meets in one task.
    """
    counts = tests.where(F.col(p).isNotNull()).groupBy(F.col(p).alias("_p")).agg(F.count(F.lit(1)).alias("_n"))
    counts = counts.withColumn("_band", F.floor(F.col("_p") * BANDS))
    in_order = Window.partitionBy("_band").orderBy("_p")
    bands = Window.orderBy("_band")
    before = counts.groupBy("_band").agg(F.sum("_n").alias("_size")).select(
        "_band", (F.sum("_size").over(bands) - F.col("_size")).alias("_before"), F.sum("_size").over(
            bands.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("_all"))
    ranked = counts.join(F.broadcast(before), "_band").withColumn(
        "_q", F.col("_all") * F.col("_p") / (F.col("_before") + F.sum("_n").over(in_order)))
    later = ranked.groupBy("_band").agg(F.min("_q").alias("_least")).select(
        "_band", F.min("_least").over(bands.rowsBetween(1, Window.unboundedFollowing)).alias("_later"))
    onwards = in_order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    adjusted = ranked.join(F.broadcast(later), "_band").select(
        "_p", F.least(F.min("_q").over(onwards), F.col("_later")).alias(name))
    return tests.join(adjusted, F.col(p) == F.col("_p"), "left").drop("_p")


def excess_of(faults: DataFrame, cycles: DataFrame) -> DataFrame:
    """Per vehicle of either table: faults, seconds awake, expected faults, and the test of their excess.

    Vehicles that were never awake are not judged: they have null in every column of the test.
    """
    def long(value: int) -> Column:
        return F.lit(value).cast("long")
    counted = faults.groupBy("vin").agg(F.count(F.lit(1)).alias("faults")).withColumn("awake_s", long(0))
    awake = awake_time(cycles).select("vin", long(0).alias("faults"), "awake_s")
    vehicles = counted.unionByName(awake).groupBy("vin").agg(F.sum("faults").alias("faults"), F.sum("awake_s").alias("awake_s"))
    judged = F.col("awake_s") > 0
    rate = vehicles.where(judged).agg(F.sum("faults") / F.sum("awake_s")).scalar()
    p = poisson_upper_tail("faults", "expected")
    tested = vehicles.withColumn("expected", F.when(judged, F.col("awake_s") * rate)).withColumn(
        "p_value", F.when(p < LEAST_P, 0.0).otherwise(p))
    return with_q_value(tested).withColumn("excess", F.col("q_value") < FALSE_ALARMS)


def fault_excess_vehicles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vehicle's faults against those expected from its time awake."""
    return excess_of(read_table(spark, tables_dir, "faults"), read_table(spark, tables_dir, "cycles"))


# Reference SQL (DuckDB) used by the tests: the tail is summed term by term.
FAULT_EXCESS_VEHICLES_SQL = f"""
WITH v AS (
  SELECT vin, CAST(sum(faults) AS BIGINT) AS faults, CAST(sum(awake_s) AS BIGINT) AS awake_s
  FROM (SELECT vin, 1 AS faults, 0 AS awake_s FROM faults
        UNION ALL SELECT vin, 0, awake_s FROM ({VEHICLE_AWAKE_TIME_SQL})) GROUP BY vin
), e AS (
  SELECT *, awake_s * (sum(faults) OVER () / sum(awake_s) OVER ()) AS expected FROM v WHERE awake_s > 0
), t AS (
  SELECT vin, sum(exp(i * ln(expected) - expected - lgamma(i + 1))) AS tail
  FROM e, range(faults, faults + CAST(expected + 40 * sqrt(expected) + 100 AS BIGINT)) r(i) WHERE faults > 0 GROUP BY vin
), p AS (
  SELECT e.*, CASE WHEN faults = 0 THEN 1 WHEN tail < 1e-9 THEN 0 ELSE tail END AS p_value
  FROM e LEFT JOIN t ON e.vin IS NOT DISTINCT FROM t.vin
), k AS (
  SELECT *, count(*) OVER () * p_value / count(*) OVER (ORDER BY p_value) AS q FROM p
), q AS (
  SELECT *, min(q) OVER (ORDER BY p_value RANGE BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS q_value FROM k
)
SELECT v.vin, v.faults, v.awake_s, expected, p_value, q_value, q_value < 0.05 AS excess
FROM v LEFT JOIN q ON v.vin IS NOT DISTINCT FROM q.vin
"""
