"""Decoding raw stored cells into the canonical grid table.

``grid_values`` holds the numbers as stored in each file; ``files`` holds what is needed
to read them (dimension names, time units, calendar, packing and fill value).  The file
metadata is parsed once on the small ``files`` side and joined to the cells, so the
per-cell work is a handful of JVM expressions.

Grid table columns produced by :func:`decode_grid`::

    file_id, product, var_name, time, cal_year, cal_month, cal_day, cal_second,
    t_index, level_index, level, y, x, lat, lon, value
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from climgrid.functions import calendars as cal
from climgrid.functions.coords import (
    DECODE_LAT_DIMS, DECODE_LON_DIMS, DECODE_TIME_DIMS, has_any,
)
from climgrid.functions.values import decode_value

GRID_COLUMNS = (
    "file_id", "product", "var_name", "time", "cal_year", "cal_month", "cal_day",
    "cal_second", "t_index", "level_index", "level", "y", "x", "lat", "lon", "value",
)

QUARANTINE_RULES = ("no_file", "bad_lat", "bad_lon", "no_time", "exact_duplicate")


def file_meta(files: DataFrame) -> DataFrame:
    """Per-file decoding metadata: parsed time units, calendar family and axis checks."""
    dims = F.col("dims")
    return files.select(
        "file_id", "path", "product", F.col("var_name").alias("file_var"), "dims", "calendar",
        "time_units", "scale_factor", "add_offset", "fill_value", "zstore", "listed_at",
        has_any(dims, DECODE_TIME_DIMS).alias("has_time"),
        (has_any(dims, DECODE_LAT_DIMS) & has_any(dims, DECODE_LON_DIMS)).alias("has_space"),
        cal.parse_time_units(F.col("time_units"), F.col("calendar")).alias("units"),
    )


def lat_ok(lat):
    return lat.between(-90.0, 90.0)


def lon_ok(lon):
    return (lon >= -180.0) & (lon < 360.0)


def time_axis(grid_values: DataFrame, meta: DataFrame, gated: bool = True) -> DataFrame:
    """Decoded calendar date of every distinct ``(file_id, time_offset)``.

    Dates are decoded once per time step rather than once per cell: the table has the
    size of the files' time axes, not of the grid.  Only files in ``meta`` count.  With ``gated``, files without a time
    axis (time-invariant fields) get NULL dates.
    """
    known = grid_values.join(meta.select("file_id"), "file_id", "left_semi")
    offsets = known.select("file_id", "time_offset").filter(F.col("time_offset").isNotNull()).distinct()
    df = offsets.join(meta.select("file_id", "units", "has_time"), "file_id")
    df = cal.with_decoded_time(df, "time_offset", "units", gate=F.col("has_time") if gated else None)
    return df.select("file_id", "time_offset", "cal_year", "cal_month", "cal_day", "cal_second", "time")


def decoded_cells(grid_values: DataFrame, meta: DataFrame, axis: DataFrame, how: str = "inner") -> DataFrame:
    """Cells with decoded value and calendar date, without any row filtering.

    ``axis`` is :func:`time_axis` (possibly broadcast).  Files without a time axis are
    time-invariant fields: their dates are NULL.
    """
    df = grid_values.join(meta, "file_id", how)
    value = decode_value(F.col("raw"), F.col("scale_factor"), F.col("add_offset"), F.col("fill_value"))
    df = df.select("*", value.alias("value"))
    return df.join(axis, ["file_id", "time_offset"], "left")


def decode_grid(grid_values: DataFrame, meta: DataFrame, axis: DataFrame) -> DataFrame:
    """The canonical decoded grid table.

    Keeps rows of files that name a latitude and a longitude axis (a file without a
    time axis is a time-invariant field and has NULL dates), drops rows with impossible
    coordinates (those go to :func:`impossible`), and keeps repeated rows.
    """
    df = decoded_cells(grid_values, meta.filter(F.col("has_space")), axis)
    df = df.filter(lat_ok(F.col("lat")) & lon_ok(F.col("lon")))
    return df.select(*GRID_COLUMNS)


def decode_values(grid_values: DataFrame, meta: DataFrame) -> DataFrame:
    """Every stored cell with its physical value (fill values masked, packing undone)."""
    df = grid_values.join(meta.select("file_id", "scale_factor", "add_offset", "fill_value"), "file_id", "left")
    value = decode_value(F.col("raw"), F.col("scale_factor"), F.col("add_offset"), F.col("fill_value"))
    return df.select("file_id", "t_index", "level_index", "y", "x", "lat", "lon", value.alias("value"))


def decode_times(grid_values: DataFrame, meta: DataFrame) -> DataFrame:
    """Distinct ``(file_id, time_offset)`` pairs with their calendar date and timestamp.

    Offsets are decoded whether or not the file declares a time axis.
    """
    return time_axis(grid_values, meta, gated=False)


def _checked(grid_values: DataFrame, meta: DataFrame) -> DataFrame:
    """All rows with the first rule that each fails by itself, NULL if none."""
    m = meta.select("file_id", "has_time", F.lit(True).alias("known"))
    return grid_values.join(m, "file_id", "left").withColumn(
        "rule", F.when(F.col("known").isNull(), F.lit("no_file"))
        .when(~lat_ok(F.col("lat")), F.lit("bad_lat"))
        .when(~lon_ok(F.col("lon")), F.lit("bad_lon"))
        .when(F.col("has_time") & F.col("time_offset").isNull(), F.lit("no_time")))


def impossible(grid_values: DataFrame, meta: DataFrame) -> DataFrame:
    """The rows that :func:`decode_grid` leaves out, each with the reason."""
    m = meta.select("file_id", "has_space")
    rule = (F.when(F.col("has_space").isNull(), F.lit("no_file")).when(~F.col("has_space"), F.lit("no_axes"))
            .when(~lat_ok(F.col("lat")), F.lit("bad_lat")).when(~lon_ok(F.col("lon")), F.lit("bad_lon")))
    return grid_values.join(m, "file_id", "left").select(
        "file_id", "t_index", "level_index", "y", "x", rule.alias("rule")).where("rule is not null")


def validate(grid_values: DataFrame, meta: DataFrame, store: Callable[[DataFrame], DataFrame]) -> tuple[DataFrame, DataFrame]:
    """The rows that can be decoded and placed, identical ones once, and the others, each with the first rule it fails.

    Rules, in order: ``no_file`` (unknown file), ``bad_lat``, ``bad_lon``, ``no_time``
    (no time offset although the file has a time axis) and ``exact_duplicate`` (of n
    identical rows of one file, n - 1 are reported).  Missing values are not failures.

    Hashes of rows show which files repeat any; only the rows of those files are shuffled
    whole.  ``store`` keeps tables that are read twice.
    """
    df, place = _checked(grid_values, meta), ["file_id", "t_index", "level_index", "y", "x"]
    passed = df.where("rule is null").select(*grid_values.columns)
    hashes = passed.groupBy("file_id", F.xxhash64(*passed.columns).alias("row")).count()
    repeating = store(hashes.where("count > 1").select("file_id").distinct())
    counted = store(passed.join(repeating, "file_id", "left_semi").groupBy(*passed.columns).agg(F.count(F.lit(1)).alias("_copies")))
    copies = counted.where("_copies > 1").select(*place, F.explode(F.sequence(F.lit(2), F.col("_copies"))).alias("copy"))
    accepted = passed.join(repeating, "file_id", "left_anti").select(*passed.columns).unionByName(counted.drop("_copies"))
    return accepted, df.where("rule is not null").select(*place, "rule").unionByName(
        copies.select(*place, F.lit("exact_duplicate").alias("rule")))
