"""Statistics over datasets: regional series, normalisation and its inverse, tensors."""

from __future__ import annotations

from typing import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from climgrid.operators.coords import Range, cut_antimeridian

NORM_METHODS = ("minmax", "zscore")


def area_series(cells: DataFrame, lon_range: Range = None, lat_range: Range = None,
                shortest: bool = True, by: Sequence[str] = ()) -> DataFrame:
    """Unweighted mean and population standard deviation of a region per time step.

    Cells are cut with :func:`cut_antimeridian`; repeated rows count each time.  Both
    statistics are NULL for a step with no value.
    """
    region = cut_antimeridian(cells, lon_range, lat_range, shortest)
    return region.groupBy(*by, "time").agg(
        F.avg("value").alias("area_mean"), F.stddev_pop("value").alias("area_std"))


def _stats(cells: DataFrame, method: str, by: Sequence[str]) -> DataFrame:
    if method == "minmax":
        aggs = [F.min("value").alias("min"), F.max("value").alias("max")]
    elif method == "zscore":
        aggs = [F.avg("value").alias("mean"), F.stddev_pop("value").alias("std")]
    else:
        raise ValueError(f"unknown normalisation method {method!r}; expected one of {NORM_METHODS}")
    return cells.groupBy(*by).agg(*aggs).select(*by, F.lit(method).alias("norm"), *[a for a in
                                               (["min", "max"] if method == "minmax" else ["mean", "std"])])


def normalize(cells: DataFrame, method: str = "minmax", by: Sequence[str] = ("file_id",),
              small: Callable[[DataFrame], DataFrame] = lambda d: d) -> tuple[DataFrame, DataFrame]:
    """Normalise each dataset over all its non-NULL values together.

    ``minmax`` gives ``(v - min) / (max - min)``; ``zscore`` gives ``(v - mean) / std``
    with the population deviation.  A constant dataset gives NULL.  Returns the
    normalised rows (column ``norm``) and the statistics table (``*by, norm`` method name
    and the two statistics) as ``small`` has kept it, which :func:`unnormalize` inverts.
    """
    stats = small(_stats(cells, method, list(by)))
    joined = cells.join(stats.withColumnRenamed("norm", "_method"), list(by), "left")
    if method == "minmax":
        norm = F.when(F.col("max") != F.col("min"), (F.col("value") - F.col("min")) / (F.col("max") - F.col("min")))
    else:
        norm = F.when(F.col("std") != 0, (F.col("value") - F.col("mean")) / F.col("std"))
    keep = [c for c in cells.columns if c != "value"]
    return joined.select(*keep, norm.alias("norm")), stats


def unnormalize(rows: DataFrame, stats: DataFrame, by: Sequence[str] = ("file_id",),
                small: Callable[[DataFrame], DataFrame] = lambda d: d) -> DataFrame:
    """Recover physical values from normalised rows and their saved statistics.

    ``stats`` has ``*by``, ``norm`` (method name) and either ``min``/``max`` or
    ``mean``/``std``; missing statistic columns are treated as NULL.  An unknown method
    raises an error at run time.
    """
    s = stats
    for c in ("min", "max", "mean", "std"):
        if c not in s.columns:
            s = s.withColumn(c, F.lit(None).cast("double"))
    s = s.select(*by, F.col("norm").alias("method"), "min", "max", "mean", "std")
    joined = rows.join(small(s), list(by))
    m = F.col("method")
    value = (
        F.when(m == "minmax", F.col("norm") * (F.col("max") - F.col("min")) + F.col("min"))
        .when(m == "zscore", F.col("norm") * F.col("std") + F.col("mean"))
        .otherwise(F.raise_error(F.concat(F.lit("unknown normalisation method: "), F.coalesce(m, F.lit("NULL")))))
    )
    keep = [c for c in rows.columns if c != "norm"]
    return joined.select("method", *keep, value.cast("double").alias("value"))


def rotate_tensor(m00: Column, m01: Column, m10: Column, m11: Column, theta: Column) -> Column:
    """``R M R^T`` for ``R = [[cos t, -sin t], [sin t, cos t]]`` as ``struct(m00, m01, m10, m11)``."""
    c, s = F.cos(theta), F.sin(theta)
    # A = R M
    a00 = c * m00 - s * m10
    a01 = c * m01 - s * m11
    a10 = s * m00 + c * m10
    a11 = s * m01 + c * m11
    # A R^T, with R^T = [[c, s], [-s, c]]
    return F.struct(
        (a00 * c - a01 * s).alias("m00"),
        (a00 * s + a01 * c).alias("m01"),
        (a10 * c - a11 * s).alias("m10"),
        (a10 * s + a11 * c).alias("m11"),
    )
