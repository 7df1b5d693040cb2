"""Streaming cycle merge: deliveries of running cycles land as files; the cycle table
keeps, per (vin, dt, start_time), the delivery with the greatest ``seq``.

Each micro-batch keeps its own latest delivery per cycle, drops those the table
already holds with an equal or later ``seq`` (only the days in the batch are read),
and writes the survivors, partitioned by day, as the batch's folder. Readers take the
greatest ``seq`` per cycle, so replays and re-deliveries change nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sparkwell.operators.merge import BATCH_COLUMN, read_batches, read_days_of, write_batch
from sparkwell.plans.cycles import CYCLE_KEY, dedup_cycles
from sparkwell.session import new_work_dir
from sparkwell.sources.tables import SCHEMAS
from sparkwell.streaming.common import run_available, stream_files, table_files


def start_cycle_merge(spark: SparkSession, landing_dir: str, table_root: str, checkpoint: str,
                      available_now: bool = True, pattern: str | None = None) -> StreamingQuery:
    source = stream_files(spark, landing_dir, "cycles", pattern)

    def write(batch: DataFrame, batch_id: int) -> None:
        latest = dedup_cycles(batch).persist()
        held = (read_days_of(spark, table_root, SCHEMAS["cycles"], latest)
                .filter(F.col(BATCH_COLUMN) != batch_id)
                .groupBy(*CYCLE_KEY).agg(F.max("seq").alias("_held")))
        fresh = (latest.join(held, CYCLE_KEY, "left")
                       .filter(F.col("_held").isNull() | (F.col("seq") > F.col("_held")))
                       .select(*latest.columns))
        write_batch(fresh, table_root, batch_id, by=["dt"])
        latest.unpersist()

    writer = source.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_cycles(spark: SparkSession, table_root: str) -> DataFrame:
    """The merged cycle table: one row per cycle, its latest delivery."""
    return dedup_cycles(read_batches(spark, table_root, SCHEMAS["cycles"]))


def cycle_merge(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run the cycle merge stream over the cycle files until caught up; return the table."""
    work = work_dir or new_work_dir(spark, "cycle_merge")
    run_available(start_cycle_merge(spark, table_files(tables_dir, "cycles"), f"{work}/table", f"{work}/checkpoint",
                                    pattern="*"))
    return read_cycles(spark, f"{work}/table")
