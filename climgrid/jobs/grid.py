"""Ready-made jobs over the decoded grid: decoding, validation, coordinates, selections.

Every job takes ``(spark, root)``, where ``root`` is the folder holding the input tables,
and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from climgrid.jobs.context import Inputs
from climgrid.operators import coords, select, temporal
from climgrid.sinks.tables import write_table
from climgrid.session import fresh_output_dir, stored
from climgrid.sources import decode
from climgrid.sources.decode_sql import with_grid


def decode_grid(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Decode raw cells into the grid table, quarantining impossible rows.

    Writes the decoded table and the quarantine table as Parquet below ``out`` (a fresh
    folder in the shared scratch space by default) and returns the decoded table read back.
    """
    inp = Inputs(spark, root)
    out = out or fresh_output_dir(spark, "decoded")
    grid = inp.grid()
    write_table(decode.impossible(inp.tables.grid_values, inp.meta), f"{out}/quarantine")
    write_table(grid, f"{out}/grid", partition_by=("product",), clustered=False)
    # The schema is given on read, so that an empty table reads back as empty
    return spark.read.schema(grid.schema).parquet(f"{out}/grid").select(*decode.GRID_COLUMNS)


def quarantine_bad_cells(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Rows that fail a validation rule, each with the first rule it fails.

    Writes them to the Parquet table ``quarantine`` below ``out`` (a fresh folder in the
    shared scratch space by default), and all other cells to ``accepted`` for later jobs.
    """
    inp = Inputs(spark, root)
    out = out or fresh_output_dir(spark, "validated")
    accepted, rejected = decode.validate(inp.tables.grid_values, inp.small(inp.meta), lambda d: stored(d, "validation"))
    write_table(accepted, f"{out}/accepted")
    return spark.read.parquet(write_table(rejected, f"{out}/quarantine"))


def decode_time(spark: SparkSession, root: str) -> DataFrame:
    """Calendar date and timestamp of every distinct ``(file_id, time_offset)``."""
    inp = Inputs(spark, root)
    return decode.decode_times(inp.tables.grid_values, inp.meta)


def decode_values(spark: SparkSession, root: str) -> DataFrame:
    """Physical value of every stored cell."""
    inp = Inputs(spark, root)
    return decode.decode_values(inp.tables.grid_values, inp.meta).drop("lat", "lon")


def canonical_dims(spark: SparkSession, root: str) -> DataFrame:
    """Canonical dimension names of each file and whether time, lat and lon exist."""
    return coords.canonical_dims(Inputs(spark, root).tables.files)


def latest_file_copies(spark: SparkSession, root: str) -> DataFrame:
    """The newest delivery of each file path and the superseded copies."""
    files = Inputs(spark, root).tables.files
    newest = F.max_by(F.col("file_id"), F.struct(F.col("listed_at"), F.col("file_id")))
    g = files.groupBy("path").agg(newest.alias("file_id"), F.count(F.lit(1)).alias("copies"),
                                  F.collect_list("file_id").alias("_all"))
    superseded = F.array_sort(F.filter(F.col("_all"), lambda f: f != F.col("file_id")))
    return g.select("path", "file_id", "copies", superseded.alias("superseded"))


def _decoded_all(inp: Inputs) -> DataFrame:
    return decode.decode_values(inp.tables.grid_values, inp.meta)


def wrap_lon_180(spark: SparkSession, root: str) -> DataFrame:
    """Every stored cell with longitudes in [-180, 180) for files reaching beyond 180."""
    inp = Inputs(spark, root)
    df = _decoded_all(inp)
    return inp.wrapped(df).select("file_id", "y", "x", "lat", "lon", "value")


def wrap_lon_360(spark: SparkSession, root: str) -> DataFrame:
    """Every stored cell with longitudes in [0, 360)."""
    inp = Inputs(spark, root)
    return coords.wrap_lon_360(_decoded_all(inp)).select("file_id", "y", "x", "lat", "lon", "value")


def cut_region(spark: SparkSession, root: str, lon_range=(-150.0, 150.0), lat_range=(-60.0, 60.0)) -> DataFrame:
    """Cells of an inclusive box after longitude wrapping."""
    inp = Inputs(spark, root)
    df = coords.cut_region(inp.wrapped(inp.grid()), lon_range, lat_range)
    return df.select("file_id", "time", "level", "lat", "lon", "value")


def cut_antimeridian(spark: SparkSession, root: str, lon_range=(-170.0, 170.0), lat_range=(-30.0, 30.0),
                     shortest: bool = True) -> DataFrame:
    """Cells of a box taken the short way round across the antimeridian."""
    inp = Inputs(spark, root)
    df = coords.cut_antimeridian(inp.wrapped(inp.grid()), lon_range, lat_range, shortest)
    return df.select("file_id", "time", "level", "lat", "lon", "value")


def select_months(spark: SparkSession, root: str, months=(12, 1, 2)) -> DataFrame:
    """Cells in the given calendar months (December to February by default)."""
    inp = Inputs(spark, root)
    df = select.select_months(inp.grid(), months)
    return df.select("file_id", "cal_year", "cal_month", "cal_day", "level", "lat", "lon", "value")


def select_level(spark: SparkSession, root: str, k: int = 0) -> DataFrame:
    """Cells at vertical position ``k`` with the vertical axis dropped."""
    inp = Inputs(spark, root)
    return select.select_level(inp.grid(), k).select("file_id", "var_name", "time", "lat", "lon", "value")


def select_variable(spark: SparkSession, root: str, product: str = "soda", variable: str = "ssh") -> DataFrame:
    """Cells of one requested variable, named as requested."""
    inp = Inputs(spark, root)
    df = select.select_variable(inp.product_grid(product), inp.tables.registry, product, variable)
    return df.select("file_id", "name", "time", "level", "lat", "lon", "value")


def _file_rows(inp: Inputs, file_id: int) -> DataFrame:
    return inp.only(F.col("file_id") == file_id).grid().filter(F.col("time").isNotNull())


def select_periods(spark: SparkSession, root: str, file_id: int = 1) -> DataFrame:
    """Rows of one file inside each listed period, repeated for overlapping periods."""
    inp = Inputs(spark, root)
    df = select.select_periods(_file_rows(inp, file_id), inp.tables.periods)
    return df.select("period_id", "time", "lat", "lon", "value")


def average_periods(spark: SparkSession, root: str, file_id: int = 1) -> DataFrame:
    """Mean of each cell of one file over each listed period, labelled at the midpoint."""
    inp = Inputs(spark, root)
    return temporal.average_periods(_file_rows(inp, file_id), inp.tables.periods)


def time_average(spark: SparkSession, root: str, freq: str = "month") -> DataFrame:
    """Mean of every cell of every file over time bins, empty bins as NULL."""
    inp = Inputs(spark, root)
    return temporal.time_average(inp.grid(), freq, ("file_id",), ("level", "lat", "lon"), inp.small)


def winter_mean_map(spark: SparkSession, root: str, product: str = "hadisst", var_name: str = "sst") -> DataFrame:
    """Mean of each cell over all December to February months (a seasonal climatology)."""
    inp = Inputs(spark, root)
    df = select.select_months(inp.wrapped(inp.product_grid(product, var_name)), (12, 1, 2))
    return df.groupBy("lat", "lon").agg(F.avg("value").alias("value"), F.count("value").alias("n"))


def grid_extent(spark: SparkSession, root: str) -> DataFrame:
    """Coordinate and time bounds and row count of every file."""
    inp = Inputs(spark, root)
    cells = inp.cells("left")
    return coords.grid_extent(cells)


def sort_grid(spark: SparkSession, root: str) -> DataFrame:
    """Ascending positions of the latitude and longitude axes of rectilinear files."""
    return coords.sort_grid(Inputs(spark, root).tables.grid_values)


def sort_time(spark: SparkSession, root: str) -> DataFrame:
    """Ascending position of each file's time steps."""
    return temporal.sort_time(Inputs(spark, root).tables.grid_values)


def detect_unsorted_time(spark: SparkSession, root: str) -> DataFrame:
    """Files whose stored time axis is out of order."""
    return temporal.detect_unsorted_time(Inputs(spark, root).tables.grid_values)


def roll_longitude(spark: SparkSession, root: str, mode: str = "360", origin: float = 60.0) -> DataFrame:
    """Each file's longitude axis rotated to start at ``origin``."""
    return coords.roll_longitude(Inputs(spark, root).tables.grid_values, mode, origin)



# Test references: the same results written as DuckDB SQL over the input tables.

DECODE_GRID_SQL = with_grid("SELECT * FROM grid")

QUARANTINE_BAD_CELLS_SQL = """
WITH j AS (
  SELECT g.*, f.file_id IS NOT NULL AS known,
         coalesce(list_has_any(f.dims, ['time', 'time_counter']), false) AS has_time
  FROM grid_values g LEFT JOIN files f ON g.file_id = f.file_id),
r AS (
  SELECT *, CASE WHEN NOT known THEN 'no_file'
                 WHEN NOT (lat BETWEEN -90 AND 90) THEN 'bad_lat'
                 WHEN NOT (lon >= -180 AND lon < 360) THEN 'bad_lon'
                 WHEN has_time AND time_offset IS NULL THEN 'no_time' END AS rule
  FROM j),
d AS (
  SELECT *, row_number() OVER (PARTITION BY file_id, var_name, t_index, time_offset, level_index, level,
                                            y, x, lat, lon, raw) AS rn
  FROM r WHERE rule IS NULL)
SELECT file_id, t_index, level_index, y, x, rule FROM r WHERE rule IS NOT NULL
UNION ALL
SELECT file_id, t_index, level_index, y, x, 'exact_duplicate' FROM d WHERE rn > 1
"""

DECODE_TIME_SQL = with_grid("""
SELECT DISTINCT file_id, time_offset, d_year AS cal_year, d_month AS cal_month, d_day AS cal_day,
       d_second AS cal_second, d_time AS time
FROM decoded_all WHERE time_offset IS NOT NULL
""")

DECODE_VALUES_SQL = with_grid("SELECT file_id, t_index, level_index, y, x, value FROM decoded_values")

CANONICAL_DIMS_SQL = """
WITH c AS (
  SELECT file_id, list_transform(dims, lambda d: CASE WHEN d IN ('longitude', 'nav_lon', 'xt_ocean', 'xu_ocean') THEN 'lon'
                                                   WHEN d IN ('latitude', 'nav_lat', 'yt_ocean', 'yu_ocean') THEN 'lat'
                                                   WHEN d = 'time_counter' THEN 'time' ELSE d END) AS canonical
  FROM files)
SELECT file_id, canonical, len(list_filter(['time', 'lat', 'lon'], lambda r: NOT list_contains(canonical, r))) = 0 AS valid,
       list_filter(['time', 'lat', 'lon'], lambda r: NOT list_contains(canonical, r)) AS missing
FROM c
"""

LATEST_FILE_COPIES_SQL = """
WITH r AS (SELECT *, row_number() OVER (PARTITION BY path ORDER BY listed_at DESC, file_id DESC) AS rn FROM files)
SELECT path, max(CASE WHEN rn = 1 THEN file_id END) AS file_id, count(*) AS copies,
       coalesce(list_sort(list(file_id) FILTER (WHERE rn > 1)), []) AS superseded
FROM r GROUP BY path
"""

WRAP_LON_180_SQL = with_grid("""
SELECT d.file_id, d.y, d.x, d.lat,
       CASE WHEN w.wrap THEN ((d.lon + 180) % 360 + 360) % 360 - 180 ELSE d.lon END AS lon, d.value
FROM decoded_values d JOIN (SELECT file_id, max(lon) > 180 AS wrap FROM decoded_values GROUP BY 1) w USING (file_id)
""")

WRAP_LON_360_SQL = with_grid("""
SELECT file_id, y, x, lat, (lon % 360 + 360) % 360 AS lon, value FROM decoded_values
""")

CUT_REGION_SQL = with_grid("""
SELECT file_id, time, level, lat, lon, value FROM wgrid
WHERE lat BETWEEN -60 AND 60 AND lon BETWEEN -150 AND 150
""")

CUT_ANTIMERIDIAN_SQL = with_grid("""
SELECT file_id, time, level, lat, lon, value FROM wgrid
WHERE lat BETWEEN -30 AND 30 AND (lon < -170 OR lon > 170)
""")

SELECT_MONTHS_SQL = with_grid("""
SELECT file_id, cal_year, cal_month, cal_day, level, lat, lon, value FROM grid WHERE cal_month IN (12, 1, 2)
""")

SELECT_LEVEL_SQL = with_grid("SELECT file_id, var_name, time, lat, lon, value FROM grid WHERE level_index = 0")

SELECT_VARIABLE_SQL = with_grid("""
SELECT file_id, r.variable AS name, time, level, lat, lon, value
FROM grid g JOIN (SELECT DISTINCT product, variable, file_var FROM registry
                  WHERE product = 'soda' AND variable = 'ssh') r
  ON g.product = r.product AND g.var_name = r.file_var
""")

SELECT_PERIODS_SQL = with_grid("""
SELECT p.period_id, g.time, g.lat, g.lon, g.value
FROM grid g JOIN periods p ON g.time BETWEEN p.t_start AND p.t_end
WHERE g.file_id = 1 AND g.time IS NOT NULL
""")

AVERAGE_PERIODS_SQL = with_grid("""
, src AS (SELECT * FROM grid WHERE file_id = 1 AND time IS NOT NULL),
cells AS (SELECT DISTINCT lat, lon FROM src),
agg AS (SELECT p.period_id, s.lat, s.lon, avg(s.value) AS value
        FROM src s JOIN periods p ON s.time BETWEEN p.t_start AND p.t_end GROUP BY ALL)
SELECT p.period_id,
       p.t_start + to_microseconds((epoch_us(p.t_end) - epoch_us(p.t_start)) // 2) AS time,
       c.lat, c.lon, a.value
FROM cells c CROSS JOIN periods p
LEFT JOIN agg a ON a.period_id = p.period_id AND a.lat = c.lat AND a.lon = c.lon
""")

TIME_AVERAGE_SQL = with_grid("""
, src AS (SELECT *, cal_year * 12 + cal_month - 1 AS m FROM grid WHERE time IS NOT NULL),
mon AS (SELECT file_id, min(m) AS m0, max(m) AS m1 FROM src GROUP BY 1),
cells AS (SELECT DISTINCT file_id, level, lat, lon FROM src),
bins AS (SELECT file_id, unnest(range(m0, m1 + 1)) AS m FROM mon),
agg AS (SELECT file_id, level, lat, lon, m, avg(value) AS value FROM src GROUP BY ALL)
SELECT c.file_id, make_timestamp(CAST(b.m // 12 AS BIGINT), CAST(b.m % 12 + 1 AS BIGINT), 1, 0, 0, 0) AS time,
       c.level, c.lat, c.lon, a.value
FROM cells c JOIN bins b USING (file_id)
LEFT JOIN agg a ON a.file_id = c.file_id AND a.level IS NOT DISTINCT FROM c.level AND a.lat = c.lat
  AND a.lon = c.lon AND a.m = b.m
""")

WINTER_MEAN_MAP_SQL = with_grid("""
SELECT lat, lon, avg(value) AS value, count(value) AS n FROM wgrid
WHERE product = 'hadisst' AND var_name = 'sst' AND cal_month IN (12, 1, 2) GROUP BY lat, lon
""")

GRID_EXTENT_SQL = with_grid("""
SELECT file_id, min(lat) AS lat_min, max(lat) AS lat_max, min(lon) AS lon_min, max(lon) AS lon_max,
       min(time) AS time_min, max(time) AS time_max, count(*) AS n_rows
FROM decoded_all GROUP BY file_id
""")

SORT_GRID_SQL = """
WITH la AS (SELECT file_id, y, count(DISTINCT lat) AS n FROM grid_values GROUP BY ALL),
lo AS (SELECT file_id, x, count(DISTINCT lon) AS n FROM grid_values GROUP BY ALL),
ok AS (SELECT file_id FROM la GROUP BY file_id HAVING max(n) = 1
       INTERSECT SELECT file_id FROM lo GROUP BY file_id HAVING max(n) = 1),
ax AS (SELECT DISTINCT file_id, 'lat' AS axis, y AS index, lat AS coord FROM grid_values
       UNION SELECT DISTINCT file_id, 'lon', x, lon FROM grid_values)
SELECT ax.*, CAST(dense_rank() OVER (PARTITION BY file_id, axis ORDER BY coord) - 1 AS INTEGER) AS position
FROM ax WHERE file_id IN (SELECT file_id FROM ok)
"""

SORT_TIME_SQL = """
WITH s AS (SELECT DISTINCT file_id, t_index, time_offset FROM grid_values WHERE time_offset IS NOT NULL)
SELECT *, CAST(dense_rank() OVER (PARTITION BY file_id ORDER BY time_offset) - 1 AS INTEGER) AS time_position FROM s
"""

DETECT_UNSORTED_TIME_SQL = """
WITH s AS (SELECT DISTINCT file_id, t_index, time_offset FROM grid_values WHERE t_index IS NOT NULL),
l AS (SELECT *, lag(time_offset) OVER (PARTITION BY file_id ORDER BY t_index, time_offset) AS prev FROM s)
SELECT file_id, count(DISTINCT t_index) AS n_steps, coalesce(bool_or(time_offset < prev), false) AS unsorted
FROM l GROUP BY file_id
"""

ROLL_LONGITUDE_SQL = """
WITH a AS (SELECT DISTINCT file_id, (lon % 360 + 360) % 360 AS lon FROM grid_values)
SELECT file_id, lon, CAST(row_number() OVER (PARTITION BY file_id ORDER BY lon < 60, lon) - 1 AS INTEGER) AS position
FROM a
"""
