"""Streaming per-second signal frame: runs land as files in any order, some late, some
twice; each micro-batch flattens its own runs into per-second maxima and writes them as
the batch's folder. Readers take the maximum per (vin, cycle, second) and signal, so a
late run raises a second's value exactly where it is larger, and a repeat changes
nothing. The table has one row per stretch of seconds over which no signal changes, and
readers merge these stretches before they make rows per second, so that seconds are
neither stored nor shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from sparkwell.operators.merge import read_batches, write_batch
from sparkwell.plans.signals import DEFAULT_SIGNALS, merged_seconds, wide_stretches
from sparkwell.session import new_work_dir
from sparkwell.streaming.common import run_available, stream_files, table_files

_WIDE_SCHEMA = ", ".join(["vin string", "arouse_time bigint", "sleep_time bigint", "_lo bigint", "_hi bigint",
                          *[f"{s} double" for s in DEFAULT_SIGNALS]])


def start_signal_flatten(spark: SparkSession, landing_dir: str, table_root: str, checkpoint: str,
                         available_now: bool = True, pattern: str | None = None,
                         max_files_per_trigger: int | None = None) -> StreamingQuery:
    source = stream_files(spark, landing_dir, "signals", pattern, max_files_per_trigger)

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(wide_stretches(batch), table_root, batch_id)

    writer = source.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_wide(spark: SparkSession, table_root: str) -> DataFrame:
    """The per-second wide frame: per key and signal, the maximum over all batches."""
    return merged_seconds(read_batches(spark, table_root, _WIDE_SCHEMA))


def signal_stream_flatten(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run the per-second signal stream until caught up; return the wide frame."""
    work = work_dir or new_work_dir(spark, "signal_stream")
    run_available(start_signal_flatten(spark, table_files(tables_dir, "signals"), f"{work}/table", f"{work}/checkpoint",
                                       pattern="*"))
    return read_wide(spark, f"{work}/table")
