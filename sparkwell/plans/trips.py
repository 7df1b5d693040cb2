"""Trip analysis: clean the in-car trip log, then profile when, how fast and how long
people drive and how much they use the in-car features.

Cleaning keeps a trip when its average speed ``distance / (duration / 3600)`` lies in
``(0, 100]`` km/h; the speed is then bucketed to 10 km/h by rounding half to even. Every
profile below reads the cleaned rows, so repeated log rows count each time they appear.

All aggregates here combine partially before their shuffle, so the one vehicle that
owns a large share of the trips never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkwell.functions import calendar_parts, parse_local_timestamp, round_even, speed_kmh
from sparkwell.session import new_work_dir
from sparkwell.sources.tables import read_table

# The six in-car usage counters of a trip, in log order.
COUNTERS = ["num_touchpad", "num_speech", "num_app_navi", "num_app_player",
            "num_app_radio", "num_guiding_start"]

# Names of the per-100-km rate columns of the segment profile, one per counter.
PROFILE_RATE_NAMES = ["touchpad_rate_per_100km", "num_speech_per_100km", "num_app_navi_per_100km",
                      "num_app_player_per_100km", "num_app_radio_per_100km",
                      "num_guiding_start_per_100km"]

# Names of the true per-100-km rate columns, one per counter.
TRUE_RATE_NAMES = ["touchpad_per_100km", "speech_per_100km", "app_navi_per_100km",
                   "app_player_per_100km", "app_radio_per_100km", "guiding_start_per_100km"]

# Segment labels: workday or weekend crossed with morning or afternoon, as first
# published (the misspelt weekend-morning label is kept so existing reports still join).
SEGMENT_LABELS = {"workday_AM": "workday_AM", "workday_PM": "workday_PM",
                  "weekend_AM": "weenend_AM", "weekend_PM": "weekend_PM", "other": "others"}

CLEAN_COLUMNS = ["trip_id", "vin", "datetime", "year", "month", "day", "hour", "weekday",
                 "distance_km", "duration_s", "avg_speed", *COUNTERS]


# ---------------------------------------------------------------------------------------
# Cleaning
# ---------------------------------------------------------------------------------------

def clean_trips(trips: DataFrame, min_speed: float = 0.0, max_speed: float = 100.0) -> DataFrame:
    """Valid trips with parsed local start time, calendar parts and 10 km/h speed buckets.

    A trip is valid when ``min_speed < speed <= max_speed``; a null distance or a null
    or zero duration has no speed and is dropped. Unparseable start text keeps the trip
    with null time parts. ``duration_s`` stays raw.
    """
    speed = speed_kmh("distance_km", "duration_s")
    dt = parse_local_timestamp("start_ts")
    parts = calendar_parts("datetime")
    return (trips
            .withColumn("_speed", speed)
            .filter((F.col("_speed") > min_speed) & (F.col("_speed") <= max_speed))
            .withColumn("datetime", dt)
            .withColumns(parts)
            .withColumn("avg_speed", round_even("_speed", -1))
            .select(*CLEAN_COLUMNS))


def reject_trips(trips: DataFrame, min_speed: float = 0.0, max_speed: float = 100.0) -> DataFrame:
    """The trips :func:`clean_trips` drops, with the reason.

    ``no_speed`` when distance or duration is missing or the duration is zero;
    otherwise ``out_of_range``. Together with the cleaned rows this is the whole log.
    """
    speed = speed_kmh("distance_km", "duration_s")
    no_speed = (F.col("distance_km").isNull() | F.col("duration_s").isNull()
                | (F.col("duration_s") == 0))
    valid = (speed > min_speed) & (speed <= max_speed)
    return (trips
            .filter(~F.coalesce(valid, F.lit(False)))
            .withColumn("reason", F.when(no_speed, F.lit("no_speed")).otherwise(F.lit("out_of_range")))
            .select(*trips.columns, "reason"))


def write_trip_tables(clean: DataFrame, rejects: DataFrame, out_dir: str) -> tuple[str, str]:
    """Write the cleaned table and the quarantine table under ``out_dir``; return their paths."""
    clean_path, reject_path = f"{out_dir}/trips_clean", f"{out_dir}/trips_rejected"
    clean.write.parquet(clean_path)
    rejects.write.parquet(reject_path)
    return clean_path, reject_path


# ---------------------------------------------------------------------------------------
# Distributions
# ---------------------------------------------------------------------------------------

def _share_of_weekday(counts: DataFrame, digits: int) -> DataFrame:
    """Add ``percentage`` = cnt / weekday total, a 0-1 fraction rounded half to even.

    The window runs over already-aggregated rows (at most a few hundred), not over trips.
    """
    total = F.sum("cnt").over(Window.partitionBy("weekday"))
    return counts.withColumn("percentage", round_even(F.col("cnt") / total, digits))


def speed_distribution(clean: DataFrame) -> DataFrame:
    """Per weekday, trips per 10 km/h speed bucket and the bucket's share of the weekday."""
    counts = (clean.filter(F.col("weekday").isNotNull())
                   .groupBy("weekday", "avg_speed").agg(F.count(F.lit(1)).alias("cnt")))
    return _share_of_weekday(counts, 2).select("weekday", "avg_speed", "cnt", "percentage")


def duration_distribution(clean: DataFrame) -> DataFrame:
    """Per weekday, trips per 1,000 s duration bucket (half to even) and the bucket's share."""
    counts = (clean.filter(F.col("weekday").isNotNull())
                   .withColumn("duration_s", round_even("duration_s", -3))
                   .groupBy("weekday", "duration_s").agg(F.count(F.lit(1)).alias("cnt")))
    return _share_of_weekday(counts, 2).select("weekday", "duration_s", "cnt", "percentage")


def day_half(hour) -> "F.Column":
    """'AM' for hours up to 11, else 'PM' (a null hour also gives 'PM')."""
    return F.when(hour <= 11, F.lit("AM")).otherwise(F.lit("PM"))


def day_half_distribution(clean: DataFrame) -> DataFrame:
    """Per weekday, trips starting in the morning and in the afternoon, with shares."""
    counts = (clean.filter(F.col("weekday").isNotNull())
                   .withColumn("am_pm", day_half(F.col("hour")))
                   .groupBy("weekday", "am_pm").agg(F.count(F.lit(1)).alias("cnt")))
    return _share_of_weekday(counts, 3).select("weekday", "am_pm", "cnt", "percentage")


def _counter_sums() -> list:
    """Sum of each usage counter; nulls are skipped and an all-null sum is 0."""
    return [F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in COUNTERS]


def daily_usage(clean: DataFrame) -> DataFrame:
    """Usage counter totals per day of the month (months with the same day number merge)."""
    return (clean.filter(F.col("day").isNotNull())
                 .groupBy("day").agg(*_counter_sums())
                 .select("day", *COUNTERS))


def usage_by_date(clean: DataFrame) -> DataFrame:
    """Trip count and usage counter totals per local calendar date."""
    return (clean.filter(F.col("datetime").isNotNull())
                 .groupBy(F.to_date("datetime").alias("trip_date"))
                 .agg(F.count(F.lit(1)).alias("trips"), *_counter_sums()))


def weekday_hour_counts(clean: DataFrame) -> DataFrame:
    """Trips and mean distance per weekday and local start hour."""
    return (clean.filter(F.col("datetime").isNotNull())
                 .groupBy("weekday", "hour")
                 .agg(F.count(F.lit(1)).alias("trips"), F.avg("distance_km").alias("mean_km")))


def vehicle_usage(clean: DataFrame) -> DataFrame:
    """Per vehicle: trips, kilometres, driving hours and usage counter totals."""
    return (clean.groupBy("vin")
                 .agg(F.count(F.lit(1)).alias("trips"),
                      F.sum("distance_km").alias("total_km"),
                      F.sum(F.col("duration_s") / 3600.0).alias("total_hours"),
                      *_counter_sums()))


def trip_purpose(weekday, hour, speed) -> "F.Column":
    """'commute', 'weekend_trip' or 'others' from weekday, start hour and bucketed speed.

    Commute: a workday with either a morning start (6-9 h) at up to 80 km/h or an
    evening start (17-20 h). Weekend trip: Saturday or Sunday at 30 km/h or more.
    """
    commute = (weekday <= 5) & ((hour.between(6, 9) & (speed <= 80)) | hour.between(17, 20))
    weekend = (weekday >= 6) & (speed >= 30)
    return (F.when(commute, F.lit("commute"))
             .when(weekend, F.lit("weekend_trip"))
             .otherwise(F.lit("others")))


def purpose_distribution(clean: DataFrame) -> DataFrame:
    """Trips and their share of all trips (0-100, unrounded) per trip purpose."""
    counts = (clean.withColumn("purpose", trip_purpose(F.col("weekday"), F.col("hour"),
                                                       F.col("avg_speed")))
                   .groupBy("purpose").agg(F.count(F.lit(1)).alias("trips")))
    return counts.withColumn("percentage", F.col("trips") * 100.0 / F.sum("trips").over(Window.partitionBy()))


def duration_quantiles(clean: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of raw duration and speed per weekday.

    ``percentile_approx`` keeps a mergeable sketch per group (rank error about
    ``1 / accuracy``), so no group is ever sorted whole in one task.
    """
    probs = F.array(F.lit(0.5), F.lit(0.9), F.lit(0.99))
    speed = speed_kmh("distance_km", "duration_s")
    agg = (clean.filter(F.col("weekday").isNotNull())
                .groupBy("weekday")
                .agg(F.count(F.lit(1)).alias("trips"),
                     F.percentile_approx("duration_s", probs, accuracy).alias("_d"),
                     F.percentile_approx(speed, probs, accuracy).alias("_s")))
    return agg.select("weekday", "trips",
                      *[F.col("_d")[i].alias(f"duration_p{p}") for i, p in enumerate(("50", "90", "99"))],
                      *[F.col("_s")[i].alias(f"speed_p{p}") for i, p in enumerate(("50", "90", "99"))])


def duplicate_report(trips: DataFrame) -> DataFrame:
    """Per vehicle: log rows, distinct rows and rows that are exact copies of another row.

    The profiles count repeated log rows each time (as the cleaned table keeps them);
    this report sizes that double counting. Rows are grouped on all their columns first
    (spread by the hash of the whole row, combined map-side), then summed per vehicle.
    """
    copies = trips.groupBy(*trips.columns).agg(F.count(F.lit(1)).alias("_n"))
    return (copies.groupBy("vin")
                  .agg(F.sum("_n").cast("long").alias("rows"),
                       F.count(F.lit(1)).alias("distinct_rows"),
                       F.sum(F.col("_n") - 1).cast("long").alias("duplicate_rows"))
                  .withColumn("duplicate_share", F.col("duplicate_rows") / F.col("rows")))


# ---------------------------------------------------------------------------------------
# Segment profile
# ---------------------------------------------------------------------------------------

def trip_segment(weekday, half, labels: dict[str, str] = SEGMENT_LABELS) -> "F.Column":
    """Workday or weekend crossed with AM/PM; a null weekday gives the 'other' label."""
    return (F.when((weekday <= 5) & (half == "AM"), F.lit(labels["workday_AM"]))
             .when((weekday <= 5) & (half == "PM"), F.lit(labels["workday_PM"]))
             .when((weekday > 5) & (half == "AM"), F.lit(labels["weekend_AM"]))
             .when((weekday > 5) & (half == "PM"), F.lit(labels["weekend_PM"]))
             .otherwise(F.lit(labels["other"])))


def _with_segment(clean: DataFrame) -> DataFrame:
    return clean.withColumn("segment", trip_segment(F.col("weekday"), day_half(F.col("hour"))))


def segment_profile(clean: DataFrame) -> DataFrame:
    """Per segment: trips, share of all trips, counter sums, means and per-100-km rates.

    Reproduces the published profile exactly: the speed and duration means are means of
    the bucketed values, and each "per 100 km" rate divides a counter's *sum* by the
    *mean* distance, so it grows with the trip count (see :func:`segment_true_rates`
    for the per-kilometre version). A zero mean distance gives null rates.
    """
    agg = (_with_segment(clean)
           .groupBy("segment")
           .agg(F.count(F.lit(1)).alias("trips"), *_counter_sums(),
                F.avg("distance_km").alias("distance_km"),
                F.avg("avg_speed").alias("avg_speed"),
                F.avg(round_even("duration_s", -3)).alias("duration_s")))
    rates = [(F.try_divide(F.col(c), F.col("distance_km")) * 100.0).alias(n)
             for c, n in zip(COUNTERS, PROFILE_RATE_NAMES)]
    share = F.col("trips") * 100.0 / F.sum("trips").over(Window.partitionBy())
    return agg.select("segment", "trips", share.alias("percentage"), *COUNTERS,
                      "distance_km", "avg_speed", "duration_s", *rates)


def segment_series(profile: DataFrame) -> DataFrame:
    """The six rate columns of a segment profile as ``(segment, metric, value)`` rows."""
    return profile.unpivot("segment", PROFILE_RATE_NAMES, "metric", "value")


def segment_true_rates(clean: DataFrame) -> DataFrame:
    """Per segment: counters per 100 km of *total* distance, and unbucketed means."""
    agg = (_with_segment(clean)
           .groupBy("segment")
           .agg(F.count(F.lit(1)).alias("trips"), *_counter_sums(),
                F.sum("distance_km").alias("total_km"),
                F.avg(speed_kmh("distance_km", "duration_s")).alias("mean_speed"),
                F.avg("duration_s").alias("mean_duration_s")))
    rates = [(F.try_divide(F.col(c), F.col("total_km")) * 100.0).alias(n)
             for c, n in zip(COUNTERS, TRUE_RATE_NAMES)]
    return agg.select("segment", "trips", "total_km", "mean_speed", "mean_duration_s", *rates)


def segment_by_vehicle(clean: DataFrame) -> DataFrame:
    """Per vehicle and segment: trips, kilometres and counters per 100 km of distance.

    The fleet profile is dominated by the busiest vehicles; per-vehicle rates let
    drivers' feature use be compared directly. One aggregation, combined map-side.
    """
    agg = (_with_segment(clean)
           .groupBy("vin", "segment")
           .agg(F.count(F.lit(1)).alias("trips"), *_counter_sums(),
                F.sum("distance_km").alias("total_km")))
    rates = [(F.try_divide(F.col(c), F.col("total_km")) * 100.0).alias(n)
             for c, n in zip(COUNTERS, TRUE_RATE_NAMES)]
    return agg.select("vin", "segment", "trips", "total_km", *rates)


# ---------------------------------------------------------------------------------------
# Jobs over a tables folder
# ---------------------------------------------------------------------------------------

def _clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean_trips(read_table(spark, tables_dir, "trips"))


def trip_ingest(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean the trip log, write the cleaned and quarantine tables, return the cleaned table."""
    trips = read_table(spark, tables_dir, "trips")
    out_dir = out_dir or new_work_dir(spark, "trip_ingest")
    clean_path, _ = write_trip_tables(clean_trips(trips), reject_trips(trips), out_dir)
    return spark.read.parquet(clean_path)


def trip_rejects(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write and return the quarantine table of trips that cleaning drops."""
    trips = read_table(spark, tables_dir, "trips")
    path = f"{out_dir or new_work_dir(spark, 'trip_rejects')}/trips_rejected"
    reject_trips(trips).write.parquet(path)
    return spark.read.parquet(path)


def trip_segment_by_vehicle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per vehicle and segment, trips, kilometres and counters per 100 km."""
    return segment_by_vehicle(_clean(spark, tables_dir))


def trip_duplicate_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per vehicle, log rows, distinct rows and exact-copy rows."""
    return duplicate_report(read_table(spark, tables_dir, "trips"))


def trip_speed_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per weekday, trips per 10 km/h speed bucket and their share."""
    return speed_distribution(_clean(spark, tables_dir))


def trip_duration_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per weekday, trips per 1,000 s duration bucket and their share."""
    return duration_distribution(_clean(spark, tables_dir))


def trip_day_half_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per weekday, trips starting in the morning and afternoon, with shares."""
    return day_half_distribution(_clean(spark, tables_dir))


def trip_daily_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usage-counter totals per day of the month (months merged)."""
    return daily_usage(_clean(spark, tables_dir))


def trip_usage_by_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips and usage-counter totals per calendar date."""
    return usage_by_date(_clean(spark, tables_dir))


def trip_segment_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The workday/weekend x AM/PM profile as first published."""
    return segment_profile(_clean(spark, tables_dir))


def trip_segment_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The segment profile's six rates as (segment, metric, value) rows."""
    return segment_series(segment_profile(_clean(spark, tables_dir)))


def trip_segment_true_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per segment, counters per 100 km of total distance and unbucketed means."""
    return segment_true_rates(_clean(spark, tables_dir))


def trip_purpose_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips and shares by purpose (commute, weekend trip, others)."""
    return purpose_distribution(_clean(spark, tables_dir))


def trip_weekday_hour_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips and mean distance per weekday and start hour."""
    return weekday_hour_counts(_clean(spark, tables_dir))


def trip_vehicle_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per vehicle, trips, kilometres, driving hours and usage counters."""
    return vehicle_usage(_clean(spark, tables_dir))


def trip_duration_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate duration and speed percentiles per weekday."""
    return duration_quantiles(_clean(spark, tables_dir))


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB, over views named after the tables) used by the tests to check
# the jobs above on the same input.
# ---------------------------------------------------------------------------------------

_CLEAN_TRIPS_CTE = """
WITH parsed AS (
  SELECT *, try_strptime(start_ts, '%Y-%m-%d %H:%M:%S') AS datetime,
         CASE WHEN duration_s <> 0 THEN distance_km / (duration_s / 3600) END AS speed
  FROM trips
), clean AS (
  SELECT trip_id, vin, datetime,
         CAST(year(datetime) AS INTEGER) AS year, CAST(month(datetime) AS INTEGER) AS month,
         CAST(day(datetime) AS INTEGER) AS day, CAST(hour(datetime) AS INTEGER) AS hour,
         CAST(isodow(datetime) AS INTEGER) AS weekday,
         distance_km, duration_s, round_even(speed / 10, 0) * 10 AS avg_speed, speed,
         num_touchpad, num_speech, num_app_navi, num_app_player, num_app_radio, num_guiding_start
  FROM parsed WHERE speed > 0 AND speed <= 100
)
"""

_COUNTER_SUMS_SQL = ", ".join(f"CAST(coalesce(sum({c}), 0) AS BIGINT) AS {c}" for c in COUNTERS)

_SEGMENT_SQL = """CASE WHEN weekday <= 5 AND hour <= 11 THEN 'workday_AM'
              WHEN weekday <= 5 THEN 'workday_PM'
              WHEN weekday > 5 AND hour <= 11 THEN 'weenend_AM'
              WHEN weekday > 5 THEN 'weekend_PM' ELSE 'others' END"""

TRIP_INGEST_SQL = _CLEAN_TRIPS_CTE + """
SELECT trip_id, vin, datetime, year, month, day, hour, weekday, distance_km, duration_s,
       avg_speed, num_touchpad, num_speech, num_app_navi, num_app_player, num_app_radio,
       num_guiding_start
FROM clean
"""

TRIP_REJECTS_SQL = """
SELECT *, CASE WHEN distance_km IS NULL OR duration_s IS NULL OR duration_s = 0 THEN 'no_speed'
               ELSE 'out_of_range' END AS reason
FROM trips
WHERE NOT coalesce(CASE WHEN duration_s <> 0 THEN distance_km / (duration_s / 3600) END > 0
                   AND CASE WHEN duration_s <> 0 THEN distance_km / (duration_s / 3600) END <= 100,
                   false)
"""

TRIP_SPEED_DISTRIBUTION_SQL = _CLEAN_TRIPS_CTE + """
SELECT weekday, avg_speed, cnt,
       round_even(CAST(cnt AS DOUBLE) / sum(cnt) OVER (PARTITION BY weekday) * 100, 0) / 100 AS percentage
FROM (SELECT weekday, avg_speed, count(*) AS cnt FROM clean
      WHERE weekday IS NOT NULL GROUP BY weekday, avg_speed)
"""

TRIP_DURATION_DISTRIBUTION_SQL = _CLEAN_TRIPS_CTE + """
SELECT weekday, duration_s, cnt,
       round_even(CAST(cnt AS DOUBLE) / sum(cnt) OVER (PARTITION BY weekday) * 100, 0) / 100 AS percentage
FROM (SELECT weekday, round_even(duration_s / 1000, 0) * 1000 AS duration_s, count(*) AS cnt
      FROM clean WHERE weekday IS NOT NULL GROUP BY 1, 2)
"""

TRIP_DAY_HALF_DISTRIBUTION_SQL = _CLEAN_TRIPS_CTE + """
SELECT weekday, am_pm, cnt,
       round_even(CAST(cnt AS DOUBLE) / sum(cnt) OVER (PARTITION BY weekday) * 1000, 0) / 1000 AS percentage
FROM (SELECT weekday, CASE WHEN hour <= 11 THEN 'AM' ELSE 'PM' END AS am_pm, count(*) AS cnt
      FROM clean WHERE weekday IS NOT NULL GROUP BY 1, 2)
"""

TRIP_DAILY_USAGE_SQL = _CLEAN_TRIPS_CTE + f"""
SELECT day, {_COUNTER_SUMS_SQL} FROM clean WHERE day IS NOT NULL GROUP BY day
"""

TRIP_USAGE_BY_DATE_SQL = _CLEAN_TRIPS_CTE + f"""
SELECT CAST(datetime AS DATE) AS trip_date, count(*) AS trips, {_COUNTER_SUMS_SQL}
FROM clean WHERE datetime IS NOT NULL GROUP BY 1
"""

TRIP_WEEKDAY_HOUR_COUNTS_SQL = _CLEAN_TRIPS_CTE + """
SELECT weekday, hour, count(*) AS trips, avg(distance_km) AS mean_km
FROM clean WHERE datetime IS NOT NULL GROUP BY 1, 2
"""

TRIP_VEHICLE_USAGE_SQL = _CLEAN_TRIPS_CTE + f"""
SELECT vin, count(*) AS trips, sum(distance_km) AS total_km, sum(duration_s / 3600) AS total_hours,
       {_COUNTER_SUMS_SQL}
FROM clean GROUP BY vin
"""

TRIP_PURPOSE_DISTRIBUTION_SQL = _CLEAN_TRIPS_CTE + """
SELECT purpose, count(*) AS trips, CAST(count(*) AS DOUBLE) * 100 / sum(count(*)) OVER () AS percentage
FROM (SELECT CASE WHEN weekday <= 5 AND ((hour BETWEEN 6 AND 9 AND avg_speed <= 80)
                                         OR hour BETWEEN 17 AND 20) THEN 'commute'
                  WHEN weekday >= 6 AND avg_speed >= 30 THEN 'weekend_trip'
                  ELSE 'others' END AS purpose FROM clean)
GROUP BY purpose
"""

TRIP_SEGMENT_PROFILE_SQL = _CLEAN_TRIPS_CTE + f"""
, agg AS (
  SELECT {_SEGMENT_SQL} AS segment, count(*) AS trips, {_COUNTER_SUMS_SQL},
         avg(distance_km) AS distance_km, avg(avg_speed) AS avg_speed,
         avg(round_even(duration_s / 1000, 0) * 1000) AS duration_s
  FROM clean GROUP BY 1
)
SELECT segment, trips, CAST(trips AS DOUBLE) * 100 / sum(trips) OVER () AS percentage,
       num_touchpad, num_speech, num_app_navi, num_app_player, num_app_radio, num_guiding_start,
       distance_km, avg_speed, duration_s,
       CASE WHEN distance_km <> 0 THEN num_touchpad / distance_km * 100 END AS touchpad_rate_per_100km,
       CASE WHEN distance_km <> 0 THEN num_speech / distance_km * 100 END AS num_speech_per_100km,
       CASE WHEN distance_km <> 0 THEN num_app_navi / distance_km * 100 END AS num_app_navi_per_100km,
       CASE WHEN distance_km <> 0 THEN num_app_player / distance_km * 100 END AS num_app_player_per_100km,
       CASE WHEN distance_km <> 0 THEN num_app_radio / distance_km * 100 END AS num_app_radio_per_100km,
       CASE WHEN distance_km <> 0 THEN num_guiding_start / distance_km * 100 END AS num_guiding_start_per_100km
FROM agg
"""

TRIP_SEGMENT_SERIES_SQL = f"""
SELECT segment, metric, value
FROM ({TRIP_SEGMENT_PROFILE_SQL}) AS profile
UNPIVOT INCLUDE NULLS (value FOR metric IN ({', '.join(PROFILE_RATE_NAMES)}))
"""

TRIP_SEGMENT_TRUE_RATES_SQL = _CLEAN_TRIPS_CTE + f"""
, agg AS (
  SELECT {_SEGMENT_SQL} AS segment, count(*) AS trips, {_COUNTER_SUMS_SQL},
         sum(distance_km) AS total_km, avg(speed) AS mean_speed, avg(duration_s) AS mean_duration_s
  FROM clean GROUP BY 1
)
SELECT segment, trips, total_km, mean_speed, mean_duration_s,
       CASE WHEN total_km <> 0 THEN num_touchpad / total_km * 100 END AS touchpad_per_100km,
       CASE WHEN total_km <> 0 THEN num_speech / total_km * 100 END AS speech_per_100km,
       CASE WHEN total_km <> 0 THEN num_app_navi / total_km * 100 END AS app_navi_per_100km,
       CASE WHEN total_km <> 0 THEN num_app_player / total_km * 100 END AS app_player_per_100km,
       CASE WHEN total_km <> 0 THEN num_app_radio / total_km * 100 END AS app_radio_per_100km,
       CASE WHEN total_km <> 0 THEN num_guiding_start / total_km * 100 END AS guiding_start_per_100km
FROM agg
"""

TRIP_DUPLICATE_REPORT_SQL = """
SELECT vin, CAST(sum(n) AS BIGINT) AS rows, count(*) AS distinct_rows, CAST(sum(n - 1) AS BIGINT) AS duplicate_rows,
       sum(n - 1) / sum(n) AS duplicate_share
FROM (SELECT trip_id, vin, start_ts, distance_km, duration_s, num_touchpad, num_speech, num_app_navi,
             num_app_player, num_app_radio, num_guiding_start, count(*) AS n
      FROM trips GROUP BY ALL)
GROUP BY vin
"""

TRIP_SEGMENT_BY_VEHICLE_SQL = _CLEAN_TRIPS_CTE + f"""
, agg AS (
  SELECT vin, {_SEGMENT_SQL} AS segment, count(*) AS trips, {_COUNTER_SUMS_SQL}, sum(distance_km) AS total_km
  FROM clean GROUP BY 1, 2
)
SELECT vin, segment, trips, total_km,
       CASE WHEN total_km <> 0 THEN num_touchpad / total_km * 100 END AS touchpad_per_100km,
       CASE WHEN total_km <> 0 THEN num_speech / total_km * 100 END AS speech_per_100km,
       CASE WHEN total_km <> 0 THEN num_app_navi / total_km * 100 END AS app_navi_per_100km,
       CASE WHEN total_km <> 0 THEN num_app_player / total_km * 100 END AS app_player_per_100km,
       CASE WHEN total_km <> 0 THEN num_app_radio / total_km * 100 END AS app_radio_per_100km,
       CASE WHEN total_km <> 0 THEN num_guiding_start / total_km * 100 END AS guiding_start_per_100km
FROM agg
"""
