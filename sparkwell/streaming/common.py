"""Shared pieces of the streaming jobs: file sources and run-to-completion helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from sparkwell.sources.tables import schema_of


def stream_files(spark: SparkSession, landing_dir: str, table: str, pattern: str | None = None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of ``table`` arriving in ``landing_dir`` with its declared schema.

    ``pattern`` selects the file names (default ``<table>*.parquet``); new files are
    picked up in arrival order, at most ``max_files_per_trigger`` per micro-batch.
    """
    reader = (spark.readStream.schema(schema_of(table))
                   .option("pathGlobFilter", pattern or f"{table}*.parquet"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_dir)


def table_files(tables_dir: str, table: str) -> str:
    """A path for :func:`stream_files` that names the table whether it is one file or a folder of part files.

    A file source takes no plain file path; a pattern that matches only the table's name does for both.
    """
    return f"{tables_dir.rstrip('/')}/{table}.parque[t]"


def run_available(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to finish and surface its failure, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
