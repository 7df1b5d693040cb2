"""Piecewise-linear lookups of many rows in calibration tables, as Spark joins.

The knots of each grid or curve are gathered into one sorted array, which joins to the
samples on the grid's key. A binary search in that array gives the sample's cell, and an
equi-join on the cell number brings the cell's bounds and values. No table is read on the
driver and no join is hinted: the planner broadcasts a calibration table by its size and
shuffles on the cell beyond that.

Cells are half-open ``[x_i, x_{i+1})``; the first cell also takes everything below the
range and the last everything from its lower knot up, and the value is computed at the
input clamped to the range, so outside the table the edge value holds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def knots_of(table: DataFrame, keys: dict[str, str], values: list[str]) -> DataFrame:
    """Per key (renamed as ``keys`` says), each value's range and its ascending knots but the last."""
    found = table.groupBy(*[F.col(k).alias(name) for k, name in keys.items()]).agg(
        *[c for v in values for c in (F.min(v).alias(f"_{v}_min"), F.max(v).alias(f"_{v}_max"),
                                      F.sort_array(F.collect_set(v)).alias(f"_{v}_knots"))])
    return found.withColumns({f"_{v}_knots": F.slice(f"_{v}_knots", F.lit(1), F.size(f"_{v}_knots") - 1)
                              for v in values})


def with_cells(df: DataFrame, values: list[str], knot_count: int) -> DataFrame:
    """Add each value's 0-based cell among its row's knots, ``_<value>_cell``, and the value
    moved into the knots' range, ``_<value>_at``.

    ``df`` has the columns of :func:`knots_of`, and no value has over ``knot_count`` knots.
    Every step of the binary search is a column of its own, which generated code computes once.
    """
    df = df.withColumns({f"_{v}_cell": F.lit(0) for v in values}
                        | {f"_{v}_at": F.least(F.greatest(v, f"_{v}_min"), f"_{v}_max") for v in values})
    step = 1 << max(knot_count - 2, 0).bit_length()
    while step := step >> 1:
        df = df.withColumns({
            f"_{v}_cell": F.col(f"_{v}_cell") + F.when(
                F.get(F.col(f"_{v}_knots"), F.col(f"_{v}_cell") + step) <= F.col(v), step).otherwise(0)
            for v in values})
    return df


def grid_cells(grid: DataFrame, key: str, x: str, y: str, z: str) -> DataFrame:
    """Cells of complete rectangular grids: per key and cell its numbers, lower bounds, widths and corner values."""
    along_x = Window.partitionBy(key, y).orderBy(x)
    along_y = Window.partitionBy(key, x).orderBy(y)
    return (grid.select(F.col(key).alias("_key"), F.col(x).alias("x0"), F.col(y).alias("y0"), F.col(z).alias("z00"),
                        (F.row_number().over(along_x) - 1).alias("_xcell"), F.lead(x).over(along_x).alias("x1"),
                        F.lead(z).over(along_x).alias("z10"),
                        (F.row_number().over(along_y) - 1).alias("_ycell"), F.lead(y).over(along_y).alias("y1"),
                        F.lead(z).over(along_y).alias("z01"))
                .withColumn("z11", F.lead("z10").over(Window.partitionBy("_key", "x0").orderBy("y0")))
                .filter(F.col("x1").isNotNull() & F.col("y1").isNotNull())
                .withColumns({"dx": F.col("x1") - F.col("x0"), "dy": F.col("y1") - F.col("y0")}).drop("x1", "y1"))


def with_bilinear(df: DataFrame, grid: DataFrame, key: str, x: str, y: str, z: str, out: str) -> DataFrame:
    """Add ``out``: ``z`` interpolated at ``(x, y)`` in the grid of the row's ``key``.

    ``grid`` has the same column names. Inputs are clamped to the grid's range; a null input
    or an unknown key gives null. One aggregate over the grid checks it first: a grid with
    missing or repeated points, or fewer than 2 x 2, raises ``ValueError``.
    """
    sides = grid.groupBy(key).agg(F.count(F.lit(1)).alias("points"), F.size(F.collect_set(x)).alias("nx"),
                                  F.size(F.collect_set(y)).alias("ny"), F.size(F.collect_set(F.struct(x, y))).alias("pairs"))
    complete = ((F.col("points") == F.col("pairs")) & (F.col("points") == F.col("nx") * F.col("ny"))
                & (F.least("nx", "ny") >= 2))
    checked = sides.agg(F.bool_and(complete).alias("complete"), F.max(F.greatest("nx", "ny")).alias("knots")).first()
    if checked.complete is False:
        raise ValueError(f"a grid of {z} is not a complete rectangle of at least 2 x 2 points")

    knots = knots_of(grid, {key: "_knots_key"}, [x, y])
    placed = with_cells(df.join(knots, F.col(key) == F.col("_knots_key"), "left"), [x, y], checked.knots or 0)
    joined = placed.join(grid_cells(grid, key, x, y, z), (placed[key] == F.col("_key"))
                         & (F.col(f"_{x}_cell") == F.col("_xcell")) & (F.col(f"_{y}_cell") == F.col("_ycell")), "left")
    shares = joined.select(*[placed[c] for c in df.columns], "z00", "z10", "z01", "z11",
                           F.when(placed[x].isNotNull(), (F.col(f"_{x}_at") - F.col("x0")) / F.col("dx")).alias("_u"),
                           F.when(placed[y].isNotNull(), (F.col(f"_{y}_at") - F.col("y0")) / F.col("dy")).alias("_w"))
    u, w = F.col("_u"), F.col("_w")
    value = ((1 - u) * (1 - w) * F.col("z00") + u * (1 - w) * F.col("z10")
             + (1 - u) * w * F.col("z01") + u * w * F.col("z11"))
    return shares.select(*df.columns, value.alias(out))


def with_curves(df: DataFrame, curves: DataFrame, key: str, name: str, x: str, values: list[str]) -> DataFrame:
    """One row per row of ``df`` and curve ``name`` of its ``key``, with each of ``values``
    interpolated at ``x`` (not null) along that curve.

    ``curves`` has the columns ``key``, ``name``, ``x`` and ``values``, one row per knot. A
    curve of a single knot holds its value everywhere.
    """
    longest = curves.groupBy(key, name).count().agg(F.max("count")).first()[0] or 0
    knots = knots_of(curves, {key: "_key", name: "_name"}, [x])
    placed = with_cells(df.join(knots, F.col(key) == F.col("_key")), [x], longest)
    along = Window.partitionBy(key, name).orderBy(x)

    def slope(v: str) -> Column:
        return F.coalesce((F.lead(v).over(along) - F.col(v)) / (F.lead(x).over(along) - F.col(x)), F.lit(0.0))
    pieces = curves.select(F.col(key).alias("_piece_key"), F.col(name).alias("_piece_name"),
                           (F.row_number().over(along) - 1).alias("_piece"), F.col(x).alias("_x0"),
                           *[F.col(v).alias(f"_{v}") for v in values], *[slope(v).alias(f"_{v}_slope") for v in values])
    joined = placed.join(pieces, (F.col("_key") == F.col("_piece_key")) & (F.col("_name") == F.col("_piece_name"))
                         & (F.col(f"_{x}_cell") == F.col("_piece")))
    run = F.col(f"_{x}_at") - F.col("_x0")
    return joined.select(*[placed[c] for c in df.columns], F.col("_piece_name").alias(name),
                         *[(F.col(f"_{v}") + F.col(f"_{v}_slope") * run).alias(v) for v in values])
