"""Fleet KPI cards and history.

``kpi_daily`` holds three daily rates (fractions 0-1). A day can be loaded more than
once; the load with the greatest ``load_ts`` is the day's value. Changes are in
fraction points against the previous *loaded* day (gaps are skipped), and are shown as
percent text with a trend arrow (no change counts as up).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkwell.functions import format_percent, trend_label
from sparkwell.operators.merge import read_latest, write_batch
from sparkwell.operators.relational import latest_per_key
from sparkwell.session import new_work_dir
from sparkwell.sources.tables import SCHEMAS, read_table

# The three KPI rate columns, in card order.
METRICS = ["easy_abroad_rate", "load_mode_rate", "lifting_mode_rate"]


def latest_loads(kpi: DataFrame) -> DataFrame:
    """One row per day: the load with the greatest ``load_ts``."""
    return latest_per_key(kpi, ["dt"], "load_ts")


def history(kpi: DataFrame) -> DataFrame:
    """Per day and metric: value, previous loaded day's value, change and trend label.

    The window per metric runs over one row per day (the deduplicated KPI series), not
    over raw facts.
    """
    long = latest_loads(kpi).unpivot("dt", METRICS, "metric", "value")
    prev = F.lag("value").over(Window.partitionBy("metric").orderBy("dt"))
    return (long.withColumn("previous_value", prev)
                .withColumn("change", F.col("value") - F.col("previous_value"))
                .withColumn("trend", trend_label("change"))
                .select("dt", "metric", "value", "previous_value", "change", "trend"))


def cards(kpi: DataFrame) -> DataFrame:
    """Headline cards: per metric, the latest day's value and change, as numbers and text."""
    hist = history(kpi)
    latest = hist.agg(F.max("dt").alias("_last"))
    return (hist.join(latest, F.col("dt") == F.col("_last"))
                .select("metric", "dt", "value", "previous_value", "change",
                        format_percent("value").alias("value_text"),
                        format_percent("change").alias("change_text"),
                        "trend"))


def upsert_loads(spark: SparkSession, table_root: str, loads: DataFrame,
                 batch_id: int | str) -> DataFrame:
    """Merge ``loads`` into the KPI table at ``table_root``; a later load of a day wins.

    Idempotent: writing the same batch id again replaces that batch, and re-applying the
    same rows under a new id cannot change which load of a day is the latest.
    """
    write_batch(loads.select("dt", *METRICS, "load_ts"), table_root, batch_id)
    return read_kpi_table(spark, table_root)


def read_kpi_table(spark: SparkSession, table_root: str) -> DataFrame:
    """The merged KPI table: one row per day."""
    return read_latest(spark, table_root, SCHEMAS["kpi_daily"], ["dt"], "load_ts")


# ---------------------------------------------------------------------------------------
# Jobs over a tables folder
# ---------------------------------------------------------------------------------------

def kpi_cards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headline cards: each KPI's latest value, change and trend text."""
    return cards(read_table(spark, tables_dir, "kpi_daily"))


def kpi_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each KPI's day-by-day change against the previous loaded day."""
    return history(read_table(spark, tables_dir, "kpi_daily"))


def kpi_upsert(spark: SparkSession, tables_dir: str, table_root: str | None = None) -> DataFrame:
    """Merge the KPI loads of ``tables_dir`` into the KPI table at ``table_root``."""
    root = table_root or new_work_dir(spark, "kpi_table")
    return upsert_loads(spark, root, read_table(spark, tables_dir, "kpi_daily"), batch_id=0)


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB) used by the tests.
# ---------------------------------------------------------------------------------------

_LATEST_KPI_CTE = """
WITH latest AS (
  SELECT * FROM kpi_daily QUALIFY row_number() OVER (PARTITION BY dt ORDER BY load_ts DESC) = 1
), long AS (
  SELECT dt, 'easy_abroad_rate' AS metric, easy_abroad_rate AS value FROM latest
  UNION ALL SELECT dt, 'load_mode_rate', load_mode_rate FROM latest
  UNION ALL SELECT dt, 'lifting_mode_rate', lifting_mode_rate FROM latest
), hist AS (
  SELECT dt, metric, value, lag(value) OVER (PARTITION BY metric ORDER BY dt) AS previous_value
  FROM long
)
"""

KPI_HISTORY_SQL = _LATEST_KPI_CTE + """
SELECT dt, metric, value, previous_value, value - previous_value AS change,
       CASE WHEN value - previous_value >= 0 THEN '🔺' || format('{:.2f}', abs(value - previous_value) * 100) || '%'
            WHEN value - previous_value < 0 THEN '🔻' || format('{:.2f}', abs(value - previous_value) * 100) || '%'
       END AS trend
FROM hist
"""

KPI_UPSERT_SQL = """
SELECT * FROM kpi_daily QUALIFY row_number() OVER (PARTITION BY dt ORDER BY load_ts DESC) = 1
"""

KPI_CARDS_SQL = _LATEST_KPI_CTE + """
, last AS (SELECT max(dt) AS dt FROM hist)
SELECT h.metric, h.dt, h.value, h.previous_value, h.value - h.previous_value AS change,
       CASE WHEN h.value IS NOT NULL THEN format('{:.2f}', h.value * 100) || '%' END AS value_text,
       CASE WHEN h.value - h.previous_value IS NOT NULL
            THEN format('{:.2f}', (h.value - h.previous_value) * 100) || '%' END AS change_text,
       CASE WHEN h.value - h.previous_value >= 0 THEN '🔺' || format('{:.2f}', abs(h.value - h.previous_value) * 100) || '%'
            WHEN h.value - h.previous_value < 0 THEN '🔻' || format('{:.2f}', abs(h.value - h.previous_value) * 100) || '%'
       END AS trend
FROM hist h JOIN last USING (dt)
"""
