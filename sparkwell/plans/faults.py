"""Fault dashboards: how many vehicles report faults per day, week and month; which
vehicle-days had faults; drill-downs, daily reports with CSV exports, per-vehicle
downtime and the vehicles with most faults.

``dt`` is the day partition a fault was filed under; date ranges are inclusive and a
reversed range is an error. Daily counts are distinct vehicles per filing day, and
weekly and monthly values *sum* the daily counts, so a vehicle counts once per faulty
day (the definition the dashboards have always used).
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkwell.functions import local_to_epoch
from sparkwell.functions.timecols import LOCAL_TZ
from sparkwell.operators.relational import drill_down, in_date_range, page, with_row_index
from sparkwell.session import new_work_dir
from sparkwell.sources.files import export_csv
from sparkwell.sources.tables import read_table

# Default reference date of the dashboards and their look-back windows in days.
DEFAULT_AS_OF = "2024-03-31"
LOOKBACK_DAYS = {"day": 11, "week": 111, "month": 366}
FAULT_COLUMNS = ["fault_id", "vin", "dt", "start_time", "down_t"]


def daily_distinct_vehicles(faults: DataFrame, start=None, end=None) -> DataFrame:
    """``(dt, cnt)``: distinct vehicles with at least one fault per filing day."""
    return (in_date_range(faults, start, end)
            .groupBy("dt").agg(F.count_distinct("vin").alias("cnt")))


def iso_week_id(d) -> "F.Column":
    """ISO week-based year * 100 + ISO week number (2024-01-01 -> 202401)."""
    thursday = F.date_add(d, F.lit(3) - F.weekday(d))
    return (F.year(thursday) * 100 + F.weekofyear(d)).cast("int")


def fault_trend(faults: DataFrame, grain: str = "day", as_of=DEFAULT_AS_OF,
                days: int | None = None) -> DataFrame:
    """Fault trend over the look-back window ending at ``as_of``.

    ``grain='day'`` gives ``(dt, cnt)``; ``'week'`` gives ``(period int, cnt)`` with ISO
    week ids; ``'month'`` gives ``(period 'yyyy-MM', cnt)``. Periods cut by the window
    are partial.
    """
    days = LOOKBACK_DAYS[grain] if days is None else days
    end = _dt.date.fromisoformat(str(as_of))
    start = end - _dt.timedelta(days=days)
    daily = daily_distinct_vehicles(faults, start, end)
    if grain == "day":
        return daily
    period = iso_week_id(F.col("dt")) if grain == "week" else F.date_format("dt", "yyyy-MM")
    return daily.groupBy(period.alias("period")).agg(F.sum("cnt").cast("long").alias("cnt"))


def vehicle_days(faults: DataFrame, start=None, end=None) -> DataFrame:
    """``(vin, dt, times)``: faults per vehicle and filing day within the range."""
    return (in_date_range(faults, start, end)
            .groupBy("vin", "dt").agg(F.count(F.lit(1)).alias("times")))


def vehicle_day_order() -> list:
    """Order of the vehicle-day list: most faults first, then latest day, then vin."""
    return [F.col("times").desc(), F.col("dt").desc(), F.col("vin").asc()]


def vehicle_day_page(faults: DataFrame, number: int = 1, size: int = 20) -> DataFrame:
    """One page of the vehicle-day list (most faults first), with 0-based positions."""
    return page(vehicle_days(faults), vehicle_day_order(), number, size).select(
        "row_index", "vin", "dt", "times")


def details_of(faults: DataFrame, selection: DataFrame) -> DataFrame:
    """Fault rows of the selected ``(vin, dt)`` pairs (a set; repeated pairs count once)."""
    return drill_down(faults, selection.select("vin", "dt"))


def day_totals(faults: DataFrame, day=DEFAULT_AS_OF) -> DataFrame:
    """One row for ``day``: distinct vehicles with faults and the number of faults (0, 0 if none)."""
    return (faults.filter(F.col("dt") == F.lit(day).cast("date"))
                  .agg(F.count_distinct("vin").alias("total_vin"),
                       F.count(F.lit(1)).alias("total_times"))
                  .select(F.lit(day).cast("date").alias("dt"), "total_vin", "total_times"))


def day_vehicle_counts(faults: DataFrame, day=DEFAULT_AS_OF) -> DataFrame:
    """Faults per vehicle on ``day`` with positions in (times desc, vin) order."""
    counts = (faults.filter(F.col("dt") == F.lit(day).cast("date"))
                    .groupBy("vin", "dt").agg(F.count(F.lit(1)).alias("times")))
    return with_row_index(counts, [F.col("times").desc(), F.col("vin").asc()])


def day_fault_rows(faults: DataFrame, day=DEFAULT_AS_OF) -> DataFrame:
    """Every fault of ``day`` with positions in (vin, start_time, fault_id) order."""
    rows = faults.filter(F.col("dt") == F.lit(day).cast("date")).select(*FAULT_COLUMNS)
    return with_row_index(rows, [F.col("vin").asc(), F.col("start_time").asc(),
                                 F.col("fault_id").asc()])


def downtime_by_vehicle(faults: DataFrame) -> DataFrame:
    """Per vehicle: faults, faulty days, total and longest downtime, faults of unknown length."""
    return (faults.groupBy("vin")
                  .agg(F.count(F.lit(1)).alias("faults"),
                       F.count_distinct("dt").alias("fault_days"),
                       F.coalesce(F.sum("down_t"), F.lit(0)).cast("long").alias("total_down_s"),
                       F.max("down_t").alias("max_down_s"),
                       F.count_if(F.col("down_t").isNull()).alias("unknown_down")))


def top_vehicles(faults: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` vehicles with most faults (ties by vin), ranked from 1.

    ``orderBy().limit(k)`` is a distributed top-k; only ``k`` rows per task move.
    """
    counts = faults.groupBy("vin").agg(F.count(F.lit(1)).alias("faults"))
    order = [F.col("faults").desc(), F.col("vin").asc()]
    top = counts.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "vin", "faults")


def daily_distinct_approx(faults: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Faults and an estimate of distinct vehicles per filing day (HyperLogLog++).

    The sketch has a fixed size per day whatever the number of vehicles, and merges
    map-side, so it is the query for dashboards over very large fault tables.
    """
    return (faults.groupBy("dt")
                  .agg(F.count(F.lit(1)).alias("faults"),
                       F.approx_count_distinct("vin", rsd).alias("vehicles")))


# Two faults of one vehicle at most this many seconds apart count as a recurrence.
RECURRENCE_WINDOW_S = 3600


def recurrence(faults: DataFrame, window_s: int = RECURRENCE_WINDOW_S, tz: str = LOCAL_TZ) -> DataFrame:
    """Per vehicle: faults, and faults that start at most ``window_s`` seconds after an
    earlier fault of the same vehicle (equal starts: the higher ``fault_id`` recurs).

    Faults are grouped by vehicle and ``window_s``-long time bucket: an earlier fault
    within the window lies either earlier in the same bucket (a window over the bucket)
    or is the last fault of the previous bucket (an aggregate joined back), so no window
    ever spans a vehicle's whole history, however many faults one vehicle has.
    """
    f = (faults.select("fault_id", "vin", local_to_epoch("start_time", tz).alias("_t"))
               .withColumn("_b", F.floor(F.col("_t") / window_s).cast("long")))
    in_bucket = F.lag("_t").over(Window.partitionBy("vin", "_b").orderBy("_t", "fault_id"))
    last_prev = (f.groupBy("vin", "_b").agg(F.max("_t").alias("_prev_last"))
                  .withColumn("_b", F.col("_b") + 1))
    prev = F.coalesce(F.col("_prev_in"), F.col("_prev_last"))
    flagged = (f.withColumn("_prev_in", in_bucket)
                .join(last_prev, ["vin", "_b"], "left")
                .withColumn("_recurs", F.coalesce(F.col("_t") - prev <= window_s, F.lit(False))))
    return (flagged.groupBy("vin")
                   .agg(F.count(F.lit(1)).alias("faults"),
                        F.count_if("_recurs").alias("recurring_faults"))
                   .withColumn("recurring_share", F.col("recurring_faults") / F.col("faults")))


# ---------------------------------------------------------------------------------------
# Jobs over a tables folder
# ---------------------------------------------------------------------------------------

def _faults(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "faults")


def fault_trend_daily(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Distinct faulty vehicles per filing day over the 11 days up to ``as_of``."""
    return fault_trend(_faults(spark, tables_dir), "day", as_of)


def fault_trend_weekly(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Daily distinct faulty vehicles summed per ISO week over 111 days up to ``as_of``."""
    return fault_trend(_faults(spark, tables_dir), "week", as_of)


def fault_trend_monthly(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Daily distinct faulty vehicles summed per month over 366 days up to ``as_of``."""
    return fault_trend(_faults(spark, tables_dir), "month", as_of)


def fault_vehicle_days(spark: SparkSession, tables_dir: str, start=None, end=None) -> DataFrame:
    """Faults per vehicle and filing day within an inclusive date range."""
    return vehicle_days(_faults(spark, tables_dir), start, end)


def fault_vehicle_day_page(spark: SparkSession, tables_dir: str, number: int = 1,
                           size: int = 20) -> DataFrame:
    """One page of the vehicle-day list, most faults first, with positions."""
    return vehicle_day_page(_faults(spark, tables_dir), number, size)


def fault_details(spark: SparkSession, tables_dir: str, selection: DataFrame | None = None) -> DataFrame:
    """Drill-down for a selection of vehicle-days (any DataFrame with ``vin`` and ``dt``,
    however large). Without one, every row of the vehicle-day list is selected, which
    is the batch form of opening each row of the list."""
    faults = _faults(spark, tables_dir)
    if selection is None:
        selection = vehicle_days(faults)
    return details_of(faults, selection)


def daily_fault_totals(spark: SparkSession, tables_dir: str, day=DEFAULT_AS_OF) -> DataFrame:
    """Vehicles with faults and number of faults on one day (zeros when none)."""
    return day_totals(_faults(spark, tables_dir), day)


def daily_fault_vehicle_export(spark: SparkSession, tables_dir: str, day=DEFAULT_AS_OF,
                               out_dir: str | None = None) -> DataFrame:
    """Per-vehicle fault counts of ``day``, also written as an indexed CSV under ``out_dir``."""
    indexed = day_vehicle_counts(_faults(spark, tables_dir), day).select("row_index", "vin", "dt", "times")
    export_csv(indexed, f"{out_dir or new_work_dir(spark, 'fault_export')}/fault_vehicles_{day}.csv")
    return indexed


def daily_fault_details_export(spark: SparkSession, tables_dir: str, day=DEFAULT_AS_OF,
                               out_dir: str | None = None) -> DataFrame:
    """Every fault of ``day``, also written as an indexed CSV under ``out_dir``."""
    indexed = day_fault_rows(_faults(spark, tables_dir), day)
    export_csv(indexed, f"{out_dir or new_work_dir(spark, 'fault_export')}/fault_details_{day}.csv")
    return indexed


def fault_downtime_by_vehicle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Faults, faulty days and downtime per vehicle."""
    return downtime_by_vehicle(_faults(spark, tables_dir))


def top_fault_vehicles(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` vehicles with most faults, ranked."""
    return top_vehicles(_faults(spark, tables_dir), k)


def fault_recurrence(spark: SparkSession, tables_dir: str, window_s: int = RECURRENCE_WINDOW_S) -> DataFrame:
    """Per vehicle, faults and faults recurring within ``window_s`` of an earlier one."""
    return recurrence(_faults(spark, tables_dir), window_s)


def fault_daily_distinct_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Faults and sketched distinct vehicles per filing day."""
    return daily_distinct_approx(_faults(spark, tables_dir))


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB) used by the tests.
# ---------------------------------------------------------------------------------------

FAULT_TREND_DAILY_SQL = """
SELECT dt, count(DISTINCT vin) AS cnt FROM faults
WHERE dt BETWEEN DATE '2024-03-31' - 11 AND DATE '2024-03-31' GROUP BY dt
"""

FAULT_TREND_WEEKLY_SQL = """
SELECT CAST(isoyear(dt) * 100 + week(dt) AS INTEGER) AS period, CAST(sum(cnt) AS BIGINT) AS cnt
FROM (SELECT dt, count(DISTINCT vin) AS cnt FROM faults
      WHERE dt BETWEEN DATE '2024-03-31' - 111 AND DATE '2024-03-31' GROUP BY dt)
GROUP BY 1
"""

FAULT_TREND_MONTHLY_SQL = """
SELECT strftime(dt, '%Y-%m') AS period, CAST(sum(cnt) AS BIGINT) AS cnt
FROM (SELECT dt, count(DISTINCT vin) AS cnt FROM faults
      WHERE dt BETWEEN DATE '2024-03-31' - 366 AND DATE '2024-03-31' GROUP BY dt)
GROUP BY 1
"""

FAULT_VEHICLE_DAYS_SQL = "SELECT vin, dt, count(*) AS times FROM faults GROUP BY vin, dt"

FAULT_STREAM_DAILY_COUNTS_SQL = """
SELECT dt, count(*) AS faults, count(DISTINCT vin) AS vehicles FROM faults GROUP BY dt
"""

FAULT_VEHICLE_DAY_PAGE_SQL = """
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY times DESC, dt DESC, vin ASC) - 1 AS row_index, vin, dt, times
  FROM (SELECT vin, dt, count(*) AS times FROM faults GROUP BY vin, dt))
WHERE row_index < 20
"""

FAULT_DETAILS_SQL = f"""
SELECT * FROM faults WHERE (vin, dt) IN (SELECT (vin, dt) FROM ({FAULT_VEHICLE_DAYS_SQL}))
"""

DAILY_FAULT_TOTALS_SQL = """
SELECT DATE '2024-03-31' AS dt, count(DISTINCT vin) AS total_vin, count(*) AS total_times
FROM faults WHERE dt = DATE '2024-03-31'
"""

DAILY_FAULT_VEHICLE_EXPORT_SQL = """
SELECT row_number() OVER (ORDER BY times DESC, vin ASC) - 1 AS row_index, vin, dt, times
FROM (SELECT vin, dt, count(*) AS times FROM faults WHERE dt = DATE '2024-03-31' GROUP BY vin, dt)
"""

DAILY_FAULT_DETAILS_EXPORT_SQL = """
SELECT row_number() OVER (ORDER BY vin, start_time, fault_id) - 1 AS row_index, *
FROM faults WHERE dt = DATE '2024-03-31'
"""

FAULT_DOWNTIME_BY_VEHICLE_SQL = """
SELECT vin, count(*) AS faults, count(DISTINCT dt) AS fault_days,
       CAST(coalesce(sum(down_t), 0) AS BIGINT) AS total_down_s, max(down_t) AS max_down_s,
       count(*) FILTER (WHERE down_t IS NULL) AS unknown_down
FROM faults GROUP BY vin
"""

TOP_FAULT_VEHICLES_SQL = """
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY faults DESC, vin) AS INTEGER) AS rank, vin, faults
  FROM (SELECT vin, count(*) AS faults FROM faults GROUP BY vin))
WHERE rank <= 10
"""

FAULT_RECURRENCE_SQL = """
WITH f AS (SELECT fault_id, vin, CAST(floor(epoch(start_time)) AS BIGINT) - 28800 AS t FROM faults)
SELECT vin, count(*) AS faults,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM f g WHERE g.vin = f.vin AND f.t - g.t <= 3600
                                       AND (g.t < f.t OR (g.t = f.t AND g.fault_id < f.fault_id)))) AS recurring_faults,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM f g WHERE g.vin = f.vin AND f.t - g.t <= 3600
                                       AND (g.t < f.t OR (g.t = f.t AND g.fault_id < f.fault_id)))) / count(*) AS recurring_share
FROM f GROUP BY vin
"""
