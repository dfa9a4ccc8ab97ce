"""Coordinate expressions: dimension aliases and longitude conventions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Dimension aliases renamed to canonical names, in the strict (CF-style) reading.
LON_ALIASES = ("longitude", "nav_lon", "xt_ocean", "xu_ocean")
LAT_ALIASES = ("latitude", "nav_lat", "yt_ocean", "yu_ocean")
TIME_ALIASES = ("time_counter",)

# Names accepted as horizontal and time axes when decoding raw cells.  Curvilinear
# files index their mesh with y/x or nlat/nlon and carry 2-D lat/lon coordinates.
DECODE_TIME_DIMS = ("time", "time_counter")
DECODE_LAT_DIMS = ("lat", "latitude", "nav_lat", "yt_ocean", "yu_ocean", "y", "nlat")
DECODE_LON_DIMS = ("lon", "longitude", "nav_lon", "xt_ocean", "xu_ocean", "x", "nlon")


def canonical_dim(name: Column) -> Column:
    """Canonical name of one dimension: lon, lat, time, or the name unchanged."""
    return (
        F.when(name.isin(*LON_ALIASES), F.lit("lon"))
        .when(name.isin(*LAT_ALIASES), F.lit("lat"))
        .when(name.isin(*TIME_ALIASES), F.lit("time"))
        .otherwise(name)
    )


def canonical_dims(dims: Column) -> Column:
    """Rename every alias in an array of dimension names, keeping order."""
    return F.transform(dims, canonical_dim)


def has_any(dims: Column, names) -> Column:
    return F.coalesce(F.arrays_overlap(dims, F.array(*[F.lit(n) for n in names])), F.lit(False))


def wrap_180(lon: Column) -> Column:
    """Longitude in [-180, 180): ``((lon + 180) mod 360) - 180`` with a non-negative modulus."""
    return F.pmod(lon + F.lit(180.0), F.lit(360.0)) - F.lit(180.0)


def wrap_360(lon: Column) -> Column:
    """Longitude in [0, 360) with a non-negative modulus."""
    return F.pmod(lon, F.lit(360.0))
