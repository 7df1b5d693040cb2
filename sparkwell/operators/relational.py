"""Relational building blocks: latest row per key, row indexes, pages, drill-downs and
inclusive date ranges."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """Keep, per ``keys``, the row with the greatest ``order`` (ties: any one of them).

    One aggregation with ``max_by`` over a struct of the remaining columns: it combines
    partially before the shuffle, so a key with many deliveries costs no more than one
    row per map task, unlike a window, which must sort every row of the key in one task.
    """
    rest = [c for c in df.columns if c not in keys]
    packed = F.struct(*[F.col(c) for c in rest])
    return (df.groupBy(*keys)
              .agg(F.max_by(packed, F.col(order)).alias("_latest"))
              .select(*keys, *[F.col(f"_latest.{c}").alias(c) for c in rest])
              .select(*df.columns))


def with_row_index(df: DataFrame, order: Sequence[Column], name: str = "row_index") -> DataFrame:
    """Add a 0-based position in the total order ``order`` without a single-task window.

    Rows are range-partitioned and sorted, each partition numbers its own rows, and the
    per-partition counts (one small row per partition) give each partition's offset.
    The sorted rows are checkpointed first so that both passes see the same partitions.
    """
    order = list(order)
    ranged = (df.repartitionByRange(*order).sortWithinPartitions(*order)
                .withColumn("_pid", F.spark_partition_id())
                .withColumn("_local", F.monotonically_increasing_id()
                            - F.shiftleft(F.spark_partition_id().cast("long"), 33)))
    ranged = ranged.checkpoint(eager=True)
    counts = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_pid",
        (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"))
    indexed = (ranged.join(F.broadcast(offsets), "_pid")
                     .withColumn(name, F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_local")))
    return indexed.select(name, *df.columns)


def page(df: DataFrame, order: Sequence[Column], number: int = 1, size: int = 20,
         name: str = "row_index", first_rows: int = 10_000) -> DataFrame:
    """Page ``number`` (1-based) of ``size`` rows in the total order ``order``, with positions.

    A page within the ``first_rows`` is a distributed top-k: every partition keeps only its
    first ``number * size`` rows, and these meet in one task. Further on that would be
    ever more rows, so the whole order is numbered by partition instead (see
    :func:`with_row_index`), and only the page's own rows leave the partitions that hold them.
    """
    if number < 1 or size < 1:
        raise ValueError("page number and size must be positive")
    start = (number - 1) * size
    if start + size > first_rows:
        return with_row_index(df, order, name).where(F.col(name).between(start, start + size - 1))
    top = df.orderBy(*order).offset(start).limit(size)
    return top.select(
        (F.lit(start) + F.row_number().over(Window.orderBy(*order)) - 1).cast("long").alias(name),
        *df.columns)


def drill_down(df: DataFrame, selection: DataFrame) -> DataFrame:
    """Rows of ``df`` whose key columns equal a row of ``selection`` (a set: repeats count once).

    A left-semi join: it never multiplies rows, and the planner broadcasts a small
    selection or shuffles a large one.
    """
    keys = selection.columns
    cond = [df[k] == selection[k] for k in keys]
    return df.join(selection, cond, "left_semi")


def check_date_range(start, end) -> None:
    """Raise on a reversed inclusive date range."""
    if start is not None and end is not None and str(start) > str(end):
        raise ValueError(f"start date {start} is after end date {end}")


def in_date_range(df: DataFrame, start=None, end=None, col: str = "dt") -> DataFrame:
    """Rows with ``start <= col <= end`` (either bound optional); a reversed range raises.

    A plain comparison on the partition column, so it prunes partitions and reaches the
    Parquet scan as a pushed filter.
    """
    check_date_range(start, end)
    if start is not None:
        df = df.filter(F.col(col) >= F.lit(start).cast("date"))
    if end is not None:
        df = df.filter(F.col(col) <= F.lit(end).cast("date"))
    return df


def select_runs(df: DataFrame, start=None, end=None, vins=None, sigs=None) -> DataFrame:
    """Rows of the chosen days (inclusive), vehicles and signal names; None means all.

    Plain comparisons on stored columns, which reach the Parquet scan."""
    df = in_date_range(df, start, end)
    if vins is not None:
        df = df.filter(F.col("vin").isin(list(vins)))
    return df if sigs is None else df.filter(F.col("sig_name").isin(list(sigs)))
