"""Ready-made jobs for regional series, climate indices, normalisation and tensors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from climgrid.jobs.context import Inputs
from climgrid.operators import stats, temporal
from climgrid.session import fresh_output_dir
from climgrid.sinks.tables import write_table
from climgrid.sources import decode
from climgrid.sources.decode_sql import with_grid

# The default region: a Pacific box crossing the antimeridian, taken the short way round.
PACIFIC_LON = (-90.0, 150.0)
PACIFIC_LAT = (-30.0, 30.0)


def _series(inp: Inputs, product: str, var_name: str, lon_range, lat_range) -> DataFrame:
    cells = inp.wrapped(inp.product_grid(product, var_name)).filter(F.col("time").isNotNull())
    return stats.area_series(cells, lon_range, lat_range, shortest=True)


def area_series(spark: SparkSession, root: str, product: str = "hadisst", var_name: str = "sst",
                lon_range=PACIFIC_LON, lat_range=PACIFIC_LAT) -> DataFrame:
    """Unweighted regional mean and population standard deviation per time step."""
    return _series(Inputs(spark, root), product, var_name, lon_range, lat_range)


def regional_index(spark: SparkSession, root: str) -> DataFrame:
    """Three-step running mean and spread of sea-surface temperature in the Pacific box."""
    s = area_series(spark, root)
    out = temporal.rolling_mean(s, 3, ["area_mean", "area_std"], suffix="_3")
    return out


def rolling_mean(spark: SparkSession, root: str, n: int = 4) -> DataFrame:
    """Centred ``n``-step moving average of the regional series, NULL unless all present."""
    return temporal.rolling_mean(area_series(spark, root), n, ["area_mean", "area_std"], suffix="_n")


def normalized_index_series(spark: SparkSession, root: str) -> DataFrame:
    """The regional mean series standardised into a climate index."""
    s = area_series(spark, root)
    st = s.agg(F.avg("area_mean").alias("_m"), F.stddev_pop("area_mean").alias("_s"))
    out = s.crossJoin(F.broadcast(st))
    index = F.when(F.col("_s") != 0, (F.col("area_mean") - F.col("_m")) / F.col("_s"))
    return out.select("time", "area_mean", index.alias("index"))


def _cells(inp: Inputs) -> DataFrame:
    return decode.decode_values(inp.tables.grid_values, inp.meta).select(
        "file_id", "t_index", "level_index", "y", "x", "value")


def _normalize(spark: SparkSession, root: str, method: str, out: str | None) -> DataFrame:
    inp = Inputs(spark, root)
    path = f"{out or fresh_output_dir(spark, 'normalised')}/statistics"

    def keep(statistics: DataFrame) -> DataFrame:
        return spark.read.parquet(write_table(statistics, path))

    return stats.normalize(_cells(inp), method, ("file_id",), keep)[0]


def normalize_minmax(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Every cell scaled to [0, 1] by its file's minimum and maximum.

    The method's name, minimum and maximum of each file are written to the Parquet table
    ``statistics`` below ``out`` (a fresh folder in the shared scratch space by default).
    """
    return _normalize(spark, root, "minmax", out)


def normalize_zscore(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Every cell standardised by its file's mean and population standard deviation.

    Both are written with the method's name as in :func:`normalize_minmax`.
    """
    return _normalize(spark, root, "zscore", out)


def normalization_stats(spark: SparkSession, root: str, method: str = "minmax") -> DataFrame:
    """The saved per-file statistics of a normalisation (method name and two statistics)."""
    inp = Inputs(spark, root)
    _, st = stats.normalize(_cells(inp), method, ("file_id",), inp.small)
    return st


def unnormalize(spark: SparkSession, root: str) -> DataFrame:
    """Physical values recovered from both normalisations and their saved statistics."""
    inp = Inputs(spark, root)
    cells = _cells(inp)
    parts = []
    for method in stats.NORM_METHODS:
        rows, st = stats.normalize(cells, method, ("file_id",), inp.small)
        parts.append(stats.unnormalize(rows, st, ("file_id",)))
    return parts[0].unionByName(parts[1])


def rotate_tensor(spark: SparkSession, root: str, file_id: int = 1) -> DataFrame:
    """``R M R^T`` per row, with ``M = [[value, y], [x, t_index]]`` and the angle ``radians(lon)``."""
    inp = Inputs(spark, root)
    g = inp.only(F.col("file_id") == file_id).grid().filter(F.col("value").isNotNull())
    r = stats.rotate_tensor(F.col("value"), F.col("y").cast("double"), F.col("x").cast("double"),
                            F.col("t_index").cast("double"), F.radians("lon"))
    return g.select("y", "x", "t_index", r.alias("r")).select("y", "x", "t_index", "r.*")


# Test references: the same results written as DuckDB SQL over the input tables.

AREA_CTES = """
, series AS (
  SELECT time, avg(value) AS area_mean, stddev_pop(value) AS area_std FROM wgrid
  WHERE product = 'hadisst' AND var_name = 'sst' AND time IS NOT NULL
    AND lat BETWEEN -30 AND 30 AND (lon < -90 OR lon > 150)
  GROUP BY time)
"""

AREA_SERIES_SQL = with_grid(AREA_CTES + "SELECT * FROM series")

REGIONAL_INDEX_SQL = with_grid(AREA_CTES + """
SELECT time,
       CASE WHEN count(area_mean) OVER w = 3 THEN avg(area_mean) OVER w END AS area_mean_3,
       CASE WHEN count(area_std) OVER w = 3 THEN avg(area_std) OVER w END AS area_std_3
FROM series WINDOW w AS (ORDER BY time ROWS BETWEEN 1 PRECEDING AND 1 FOLLOWING)
""")

ROLLING_MEAN_SQL = with_grid(AREA_CTES + """
SELECT time,
       CASE WHEN count(area_mean) OVER w = 4 THEN avg(area_mean) OVER w END AS area_mean_n,
       CASE WHEN count(area_std) OVER w = 4 THEN avg(area_std) OVER w END AS area_std_n
FROM series WINDOW w AS (ORDER BY time ROWS BETWEEN 2 PRECEDING AND 1 FOLLOWING)
""")

NORMALIZED_INDEX_SERIES_SQL = with_grid(AREA_CTES + """
, st AS (SELECT avg(area_mean) AS m, stddev_pop(area_mean) AS s FROM series)
SELECT time, area_mean, CASE WHEN s <> 0 THEN (area_mean - m) / s END AS index FROM series, st
""")

NORMALIZE_MINMAX_SQL = with_grid("""
, st AS (SELECT file_id, min(value) AS lo, max(value) AS hi FROM decoded_values GROUP BY 1)
SELECT d.file_id, t_index, level_index, y, x, CASE WHEN hi <> lo THEN (value - lo) / (hi - lo) END AS norm
FROM decoded_values d JOIN st USING (file_id)
""")

NORMALIZE_ZSCORE_SQL = with_grid("""
, st AS (SELECT file_id, avg(value) AS m, stddev_pop(value) AS s FROM decoded_values GROUP BY 1)
SELECT d.file_id, t_index, level_index, y, x, CASE WHEN s <> 0 THEN (value - m) / s END AS norm
FROM decoded_values d JOIN st USING (file_id)
""")

UNNORMALIZE_SQL = with_grid("""
, st AS (SELECT file_id, min(value) AS lo, max(value) AS hi, avg(value) AS m, stddev_pop(value) AS s
         FROM decoded_values GROUP BY 1)
SELECT 'minmax' AS method, d.file_id, t_index, level_index, y, x,
       CASE WHEN hi <> lo THEN ((value - lo) / (hi - lo)) * (hi - lo) + lo END AS value
FROM decoded_values d JOIN st USING (file_id)
UNION ALL
SELECT 'zscore', d.file_id, t_index, level_index, y, x, CASE WHEN s <> 0 THEN ((value - m) / s) * s + m END
FROM decoded_values d JOIN st USING (file_id)
""")

ROTATE_TENSOR_SQL = with_grid("""
, t AS (SELECT y, x, t_index, value AS a, CAST(y AS DOUBLE) AS b, CAST(x AS DOUBLE) AS c2,
               CAST(t_index AS DOUBLE) AS d, cos(radians(lon)) AS c, sin(radians(lon)) AS s
        FROM grid WHERE file_id = 1 AND value IS NOT NULL)
SELECT y, x, t_index,
       c * c * a - c * s * (b + c2) + s * s * d AS m00,
       c * s * (a - d) + c * c * b - s * s * c2 AS m01,
       c * s * (a - d) - s * s * b + c * c * c2 AS m10,
       s * s * a + c * s * (b + c2) + c * c * d AS m11
FROM t
""")
