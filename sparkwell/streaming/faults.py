"""Streaming fault counters.

* Daily counts: a stateful count per (day, vehicle) is kept by the stream; every
  micro-batch writes the pairs it changed and then rewrites the per-day rows of the
  days it touched (faults and distinct vehicles), so the per-day table is current
  after each batch, late rows included.
* Vehicle-day upsert: faults are deduplicated on ``fault_id`` in streaming state (a
  re-delivery never counts twice) and counted per (vin, dt); each batch upserts the
  changed vehicle-days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sparkwell.operators.merge import BATCH_COLUMN, read_batches, read_days_of, write_batch
from sparkwell.operators.relational import latest_per_key
from sparkwell.session import new_work_dir
from sparkwell.streaming.common import run_available, stream_files, table_files

PAIR_SCHEMA = "dt date, vin string, n bigint"
DAILY_SCHEMA = "dt date, faults bigint, vehicles bigint"
VEHICLE_DAY_SCHEMA = "vin string, dt date, times bigint"


def start_daily_counts(spark: SparkSession, landing_dir: str, table_root: str, checkpoint: str,
                       available_now: bool = True, pattern: str | None = None) -> StreamingQuery:
    """Start the per-day counter stream writing ``<table_root>/pairs`` and ``/daily``."""
    pairs = stream_files(spark, landing_dir, "faults", pattern).groupBy("dt", "vin").count()
    pairs_root, daily_root = f"{table_root}/pairs", f"{table_root}/daily"

    def write(batch: DataFrame, batch_id: int) -> None:
        changed = batch.select("dt", "vin", F.col("count").alias("n")).persist()
        # Adaptive execution is off in a stream with state. In ranges, a task writes to few days and a busy day has several tasks.
        write_batch(changed.repartitionByRange("dt", "vin"), pairs_root, batch_id, by=["dt"])
        current = read_days_of(spark, pairs_root, PAIR_SCHEMA, changed).groupBy("dt", "vin").agg(F.max("n").alias("n"))
        daily = current.groupBy("dt").agg(F.sum("n").cast("long").alias("faults"),
                                          F.count(F.lit(1)).alias("vehicles"))
        write_batch(daily, daily_root, batch_id)
        changed.unpersist()

    writer = (pairs.writeStream.outputMode("update").foreachBatch(write)
                   .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_daily(spark: SparkSession, table_root: str) -> DataFrame:
    """The per-day table: the latest written row of each day."""
    rows = read_batches(spark, f"{table_root}/daily", DAILY_SCHEMA + f", {BATCH_COLUMN} bigint")
    return read_latest_rows(rows, ["dt"]).select("dt", "faults", "vehicles")


def read_latest_rows(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Per ``keys``, the row written by the latest batch."""
    return latest_per_key(rows, keys, BATCH_COLUMN)


def start_vehicle_day_upsert(spark: SparkSession, landing_dir: str, table_root: str, checkpoint: str,
                             available_now: bool = True, pattern: str | None = None) -> StreamingQuery:
    """Start the deduplicating vehicle-day counter stream writing ``table_root``."""
    counts = (stream_files(spark, landing_dir, "faults", pattern)
              .dropDuplicates(["fault_id"])
              .groupBy("vin", "dt").agg(F.count(F.lit(1)).alias("times")))

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, table_root, batch_id)

    writer = (counts.writeStream.outputMode("update").foreachBatch(write)
                    .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_vehicle_days(spark: SparkSession, table_root: str) -> DataFrame:
    """The vehicle-day table: per (vin, dt) the count of the latest batch that changed it."""
    rows = read_batches(spark, table_root, VEHICLE_DAY_SCHEMA + f", {BATCH_COLUMN} bigint")
    return read_latest_rows(rows, ["vin", "dt"]).select("vin", "dt", "times")


def fault_stream_daily_counts(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run the fault counter stream until caught up; return the per-day table."""
    work = work_dir or new_work_dir(spark, "fault_daily_stream")
    run_available(start_daily_counts(spark, table_files(tables_dir, "faults"), f"{work}/tables", f"{work}/checkpoint",
                                     pattern="*"))
    return read_daily(spark, f"{work}/tables")


def fault_vehicle_day_upsert(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run the deduplicating vehicle-day stream until caught up; return the table."""
    work = work_dir or new_work_dir(spark, "fault_vehicle_day_stream")
    run_available(start_vehicle_day_upsert(spark, table_files(tables_dir, "faults"), f"{work}/table", f"{work}/checkpoint",
                                           pattern="*"))
    return read_vehicle_days(spark, f"{work}/table")
