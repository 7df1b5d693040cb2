"""Groups vehicles by how their drivers use the in-car features per 100 km."""

from __future__ import annotations

import functools
import operator

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkwell.plans.trips import COUNTERS, TRUE_RATE_NAMES, clean_trips, vehicle_usage
from sparkwell.sources.tables import read_table


# Vehicles whose rates one task holds while groups are sought.
TASK_VEHICLES = 50_000


def usage_rates(usage: DataFrame) -> DataFrame:
    """Each counter per 100 km of the vehicles that have driven at all."""
    return usage.where("total_km > 0").select(
        "vin", *[(F.col(c) / F.col("total_km") * 100).alias(r) for c, r in zip(COUNTERS, TRUE_RATE_NAMES)])


def standardised(df: DataFrame, columns: list[str]) -> tuple[DataFrame, list[str]]:
    """Add every column minus its mean over its population standard deviation, 0 if that is 0."""
    moments = df.agg(*[f(c).alias(f"{n}_{c}") for c in columns for n, f in (("mean", F.avg), ("std", F.stddev_pop))]).first()
    scaled = {f"_{c}": (F.col(c) - F.lit(moments[f"mean_{c}"])) / F.lit(moments[f"std_{c}"]) if moments[f"std_{c}"] else F.lit(0.0)
              for c in columns}
    return df.withColumns(scaled), list(scaled)


def _squared_distance(columns: list[str], centre: str) -> Column:
    return functools.reduce(operator.add, [F.pow(F.col(c) - F.col(f"{centre}.{c}"), 2) for c in columns])


def usage_groups(rates: DataFrame, k: int = 4, starts: int = 10) -> DataFrame:
    """Put every vehicle into one of ``k`` groups, ``grp``, none of them empty, by its standardised rates.

    With fewer distinct profiles than ``k``, each gets its own group. K-means settles on a
    grouping that depends on where it starts, so the best of several ``starts`` counts. If that
    leaves groups empty, the vehicle furthest from its group's mean begins a new one. Rates are
    kept in memory between the passes, or computed again where an executor is lost.
    """
    profiles, scaled = standardised(rates, TRUE_RATE_NAMES)
    # Every pass sends a result per task to the driver, so tasks are as few as the vehicles allow.
    profiles = (profiles.withColumn("_profile", array_to_vector(F.array(*scaled)))
                        .repartition(-(-rates.count() // TASK_VEHICLES) or 1).persist())
    wanted = min(k, profiles.select(*scaled).distinct().limit(k).count())
    if wanted < 2:
        return profiles.select("vin", F.lit(0).alias("grp"), *TRUE_RATE_NAMES)

    fits = [KMeans(k=wanted, featuresCol="_profile", predictionCol="grp", seed=seed, maxIter=100, tol=1e-6).fit(profiles)
            for seed in range(starts)]
    grouped = min(fits, key=lambda fit: fit.summary.trainingCost).transform(profiles)
    while (found := grouped.select("grp").distinct().count()) < wanted:
        means = grouped.groupBy("grp").agg(F.struct(*[F.avg(c).alias(c) for c in scaled]).alias("_mean"))
        furthest = (grouped.join(means, "grp").orderBy(F.desc(_squared_distance(scaled, "_mean")), *scaled).select(*scaled).first())
        alone = functools.reduce(operator.and_, [F.col(c) == F.lit(furthest[c]) for c in scaled])
        grouped = grouped.withColumn("grp", F.when(alone, F.lit(wanted + found)).otherwise(F.col("grp")))
    return grouped.select("vin", F.col("grp").cast("int"), *TRUE_RATE_NAMES)


# ---------------------------------------------------------------------------------------
# Jobs over a tables folder
# ---------------------------------------------------------------------------------------

def trip_usage_groups(spark: SparkSession, tables_dir: str, k: int = 4) -> DataFrame:
    """Every vehicle's usage per 100 km and its group of similar users."""
    return usage_groups(usage_rates(vehicle_usage(clean_trips(read_table(spark, tables_dir, "trips")))), k)
