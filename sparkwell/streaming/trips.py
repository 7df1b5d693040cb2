"""Streaming trip ingest: clean trip log files as they land, append cleaned trips to the
cleaned table and dropped rows to the quarantine table, exactly once per row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from sparkwell.operators.merge import read_batches, write_batch
from sparkwell.plans.trips import clean_trips, reject_trips
from sparkwell.session import new_work_dir
from sparkwell.sources.tables import SCHEMAS
from sparkwell.streaming.common import run_available, stream_files, table_files

CLEAN_SCHEMA = ("trip_id bigint, vin string, datetime timestamp_ntz, year int, month int, day int, "
                "hour int, weekday int, distance_km double, duration_s double, avg_speed double, "
                "num_touchpad bigint, num_speech bigint, num_app_navi bigint, num_app_player bigint, "
                "num_app_radio bigint, num_guiding_start bigint")
REJECT_SCHEMA = SCHEMAS["trips"] + ", reason string"


def start_trip_ingest(spark: SparkSession, landing_dir: str, table_root: str, checkpoint: str,
                      available_now: bool = True, max_files_per_trigger: int | None = None,
                      pattern: str | None = None) -> StreamingQuery:
    """Start the ingest stream; cleaned rows go to ``<table_root>/clean``, dropped rows to
    ``<table_root>/rejected``, both as one folder per micro-batch."""
    source = stream_files(spark, landing_dir, "trips", pattern, max_files_per_trigger)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        write_batch(clean_trips(batch), f"{table_root}/clean", batch_id)
        write_batch(reject_trips(batch), f"{table_root}/rejected", batch_id)
        batch.unpersist()

    writer = source.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_clean(spark: SparkSession, table_root: str) -> DataFrame:
    return read_batches(spark, f"{table_root}/clean", CLEAN_SCHEMA)


def read_rejected(spark: SparkSession, table_root: str) -> DataFrame:
    return read_batches(spark, f"{table_root}/rejected", REJECT_SCHEMA)


def trip_stream_ingest(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run the ingest stream over the trip files of ``tables_dir`` until caught up and
    return the cleaned table."""
    work = work_dir or new_work_dir(spark, "trip_stream")
    run_available(start_trip_ingest(spark, table_files(tables_dir, "trips"), f"{work}/tables", f"{work}/checkpoint",
                                    pattern="*"))
    return read_clean(spark, f"{work}/tables")
