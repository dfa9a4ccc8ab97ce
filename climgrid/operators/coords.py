"""Coordinate operators: longitude conventions, regional cuts, axis ordering, extents.

Per-dataset decisions (``is any longitude above 180?``) are made with a partial
aggregation to one row per dataset, joined back to the cells; they never use a window
over cell rows, because one dataset can hold a large share of all cells.
"""

from __future__ import annotations

from typing import Callable, Optional, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from climgrid.functions.coords import canonical_dims as canonical_dims_expr, wrap_180, wrap_360

Range = Optional[Sequence[float]]


def _same(df: DataFrame) -> DataFrame:
    return df


def canonical_dims(files: DataFrame) -> DataFrame:
    """Canonical dimension names per file and whether ``time``, ``lat`` and ``lon`` exist.

    Strict reading: curvilinear files indexed by ``y``/``x`` are not valid here.
    """
    canon = canonical_dims_expr(F.col("dims"))
    required = F.array(F.lit("time"), F.lit("lat"), F.lit("lon"))
    missing = F.filter(required, lambda r: ~F.array_contains(canon, r))
    return files.select(
        "file_id", canon.alias("canonical"),
        (F.size(missing) == 0).alias("valid"), missing.alias("missing"),
    )


def wrap_lon_180(df: DataFrame, by: Sequence[str] = ("file_id",),
                 small: Callable[[DataFrame], DataFrame] = _same) -> DataFrame:
    """Map longitudes to [-180, 180) for each dataset whose greatest longitude exceeds 180.

    ``by`` names the dataset key; ``small`` may store the one-row-per-dataset table.
    Idempotent: after wrapping no longitude exceeds 180.
    """
    cols = df.columns
    keys = list(by)
    flags = df.groupBy(*keys).agg((F.max("lon") > 180.0).alias("_wrap"))
    out = df.join(small(flags), keys, "left")
    return out.withColumn("lon", F.when(F.col("_wrap"), wrap_180(F.col("lon"))).otherwise(F.col("lon"))).select(*cols)


def wrap_lon_360(df: DataFrame) -> DataFrame:
    """Map every longitude to [0, 360)."""
    return df.withColumn("lon", wrap_360(F.col("lon")))


def _between(c, rng: Range):
    lo, hi = min(rng), max(rng)
    return c.between(F.lit(float(lo)), F.lit(float(hi)))


def cut_region(df: DataFrame, lon_range: Range = None, lat_range: Range = None) -> DataFrame:
    """Keep an inclusive box; a ``None`` range does not restrict.  Bound order is free."""
    if lat_range is not None:
        df = df.filter(_between(F.col("lat"), lat_range))
    if lon_range is not None:
        df = df.filter(_between(F.col("lon"), lon_range))
    return df


def cut_antimeridian(df: DataFrame, lon_range: Range = None, lat_range: Range = None,
                     shortest: bool = True) -> DataFrame:
    """Keep a box the short way round when its longitude span exceeds 180 degrees.

    With ``shortest`` and a span above 180, longitudes strictly below the smaller bound
    or strictly above the larger one are kept; otherwise this is :func:`cut_region`.
    """
    if lon_range is not None and shortest and (max(lon_range) - min(lon_range)) > 180:
        lo, hi = float(min(lon_range)), float(max(lon_range))
        df = df.filter((F.col("lon") < lo) | (F.col("lon") > hi))
        return cut_region(df, None, lat_range)
    return cut_region(df, lon_range, lat_range)


def grid_extent(cells: DataFrame) -> DataFrame:
    """Per file: least and greatest latitude, longitude and time, and the row count."""
    return cells.groupBy("file_id").agg(
        F.min("lat").alias("lat_min"), F.max("lat").alias("lat_max"),
        F.min("lon").alias("lon_min"), F.max("lon").alias("lon_max"),
        F.min("time").alias("time_min"), F.max("time").alias("time_max"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def rectilinear_files(cells: DataFrame) -> DataFrame:
    """Files whose latitude depends on ``y`` alone and longitude on ``x`` alone."""
    lat_axis = cells.select("file_id", "y", "lat").distinct()
    lon_axis = cells.select("file_id", "x", "lon").distinct()
    lat_ok = lat_axis.groupBy("file_id", "y").count().groupBy("file_id").agg(F.max("count").alias("nl"))
    lon_ok = lon_axis.groupBy("file_id", "x").count().groupBy("file_id").agg(F.max("count").alias("nx"))
    return (lat_ok.join(lon_ok, "file_id").filter((F.col("nl") == 1) & (F.col("nx") == 1)).select("file_id"))


def sort_grid(cells: DataFrame) -> DataFrame:
    """Ascending positions of each rectilinear file's latitude and longitude axes.

    One row per file and axis index; ``position`` is the dense rank of the coordinate
    (equal coordinates share a position).  The window runs over axis tables, whose size
    is the axis length, not the number of cells.
    """
    rect = rectilinear_files(cells)
    lat_axis = cells.select("file_id", F.lit("lat").alias("axis"), F.col("y").alias("index"), F.col("lat").alias("coord"))
    lon_axis = cells.select("file_id", F.lit("lon").alias("axis"), F.col("x").alias("index"), F.col("lon").alias("coord"))
    axes = lat_axis.unionByName(lon_axis).distinct().join(rect, "file_id", "left_semi")
    w = Window.partitionBy("file_id", "axis").orderBy("coord")
    return axes.withColumn("position", (F.dense_rank().over(w) - 1).cast("int"))


def roll_longitude(cells: DataFrame, mode: str = "360", origin: float = 60.0) -> DataFrame:
    """Order each file's distinct longitudes to start at a chosen origin.

    ``360`` mode maps longitudes to [0, 360) and starts at the smallest one at or above
    ``origin``, wrapping to the smallest after the largest.  ``180`` mode maps to
    [-180, 180) and sorts ascending.
    """
    mode = str(mode)
    if mode == "360":
        lon = wrap_360(F.col("lon"))
        order = [F.col("lon") < F.lit(float(origin)), F.col("lon")]
    elif mode == "180":
        lon = wrap_180(F.col("lon"))
        order = [F.col("lon")]
    else:
        raise ValueError(f"unknown longitude mode {mode!r}; expected '180' or '360'")
    axis = cells.select("file_id", lon.alias("lon")).distinct()
    w = Window.partitionBy("file_id").orderBy(*order)
    return axis.withColumn("position", (F.row_number().over(w) - 1).cast("int"))
