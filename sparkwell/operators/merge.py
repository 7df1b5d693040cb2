"""Merge-on-read keyed tables.

A table is a folder of batch folders ``batch_id=<id>``. Writers only ever add a batch
(a replayed batch id overwrites its own folder, so a retried write is exactly-once);
readers resolve the current row per key when they read. This needs no table format
beyond Parquet, never rewrites data that is being read, and keeps every write
restartable, which is what the upsert and streaming jobs rely on.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkwell.operators.relational import latest_per_key

BATCH_COLUMN = "batch_id"


def write_batch(df: DataFrame, root: str, batch_id: int | str, by: Sequence[str] = ()) -> str:
    """Write ``df`` as batch ``batch_id`` of the table at ``root`` (replacing a previous attempt), in a
    folder per value of the ``by`` columns. Adaptive execution, where it is on, brings the rows of a folder
    together first, so that not every task writes a small file into every folder."""
    path = f"{root.rstrip('/')}/{BATCH_COLUMN}={batch_id}"
    if by:
        df = df.hint("rebalance", *[F.col(c) for c in by])
    df.write.mode("overwrite").partitionBy(*by).parquet(path)
    return path


def read_batches(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """All rows of all batches under ``root`` with the columns of ``schema``; empty if none."""
    empty = spark.createDataFrame([], schema).limit(0)  # so that the planner knows: it drops joins with it and runs no Python
    try:
        df = spark.read.parquet(root)
        df.schema
    except AnalysisException as exc:
        text = str(exc)
        if "PATH_NOT_FOUND" in text or "UNABLE_TO_INFER_SCHEMA" in text or "does not exist" in text:
            return empty
        raise
    return df.select(*empty.columns)


def read_days_of(spark: SparkSession, root: str, schema: str, batch: DataFrame) -> DataFrame:
    """The stored rows of the days that ``batch`` has, from a table written by ``dt``.

    The days of a micro-batch are few and known before the table is read, so only their folders are.
    """
    days = [row.dt for row in batch.select("dt").distinct().collect()]
    return read_batches(spark, root, f"{schema}, {BATCH_COLUMN} bigint").where(F.col("dt").isin(days))


def read_latest(spark: SparkSession, root: str, schema: str, keys: Sequence[str],
                order: str) -> DataFrame:
    """The current table: per ``keys``, the row with the greatest ``order`` over all batches."""
    return latest_per_key(read_batches(spark, root, schema), keys, order)


def compact(spark: SparkSession, root: str, schema: str, resolve: Callable[[DataFrame], DataFrame],
            out_root: str) -> str:
    """Write the resolved current table of ``root`` into a new table at ``out_root`` as
    its single batch 0, so that readers of the new table read one resolved copy instead
    of every batch. The old table is left in place; switching readers over (and
    retiring the old folder) is up to the caller."""
    write_batch(resolve(read_batches(spark, root, schema)), out_root, 0)
    return out_root
