"""The raw-cell decoding written as plain SQL (DuckDB dialect), used to test the Spark jobs.

``DECODED_GRID_CTES`` defines, over the views ``grid_values`` and ``files``:

* ``meta``        - per-file parsed time units, calendar family and axis checks
* ``decoded_all`` - every cell with its decoded value and calendar date (no row filter)
* ``decoded_values`` - every stored cell with its decoded value (files left-joined)
* ``grid``        - the decoded grid table: rows of files with a latitude and a longitude
  axis and with possible coordinates
* ``wgrid``       - ``grid`` with longitudes wrapped to [-180, 180) for files reaching beyond 180

Prefix a query with ``WITH`` + these CTEs (see :func:`with_grid`).
"""

from __future__ import annotations

DECODED_GRID_CTES = r"""
meta0 AS (
  SELECT file_id, path, product, var_name AS file_var, dims, calendar, time_units,
         scale_factor, add_offset, fill_value, zstore, listed_at,
         CASE WHEN lower(trim(calendar)) IN ('standard', 'gregorian', 'proleptic_gregorian') THEN 'gregorian'
              WHEN lower(trim(calendar)) IN ('noleap', '365_day') THEN '365'
              WHEN lower(trim(calendar)) = '360_day' THEN '360' END AS fam,
         regexp_extract(time_units,
           '^\s*([A-Za-z]+)\s+since\s+(-?\d+)-(\d+)-(\d+)(?:[ T]+(\d+):(\d+)(?::(\d+(?:\.\d*)?))?)?',
           ['u', 'y', 'm', 'd', 'hh', 'mi', 'ss']) AS p,
         coalesce(list_has_any(dims, ['time', 'time_counter']), false) AS has_time,
         coalesce(list_has_any(dims, ['lat', 'latitude', 'nav_lat', 'yt_ocean', 'yu_ocean', 'y', 'nlat']), false)
           AND coalesce(list_has_any(dims, ['lon', 'longitude', 'nav_lon', 'xt_ocean', 'xu_ocean', 'x', 'nlon']), false)
           AS has_space
  FROM files),
meta1 AS (
  SELECT *,
         CASE lower(p.u) WHEN 'seconds' THEN 1 WHEN 'second' THEN 1 WHEN 'secs' THEN 1 WHEN 'sec' THEN 1 WHEN 's' THEN 1
                         WHEN 'minutes' THEN 60 WHEN 'minute' THEN 60 WHEN 'mins' THEN 60 WHEN 'min' THEN 60
                         WHEN 'hours' THEN 3600 WHEN 'hour' THEN 3600 WHEN 'hrs' THEN 3600 WHEN 'hr' THEN 3600 WHEN 'h' THEN 3600
                         WHEN 'days' THEN 86400 WHEN 'day' THEN 86400 WHEN 'd' THEN 86400 END AS unit_s,
         CAST(nullif(p.y, '') AS BIGINT) AS oy, CAST(nullif(p.m, '') AS BIGINT) AS om, CAST(nullif(p.d, '') AS BIGINT) AS od,
         coalesce(CAST(nullif(p.hh, '') AS BIGINT), 0) * 3600000000
           + coalesce(CAST(nullif(p.mi, '') AS BIGINT), 0) * 60000000
           + CAST(round(coalesce(CAST(nullif(p.ss, '') AS DOUBLE), 0) * 1000000) AS BIGINT) AS origin_us
  FROM meta0),
meta AS MATERIALIZED (
  SELECT *,
         CASE fam WHEN 'gregorian' THEN CAST((make_date(oy, om, 1) - DATE '1970-01-01') AS BIGINT) + od - 1
                  WHEN '365' THEN oy * 365 + [0, 31, 59, 90, 120, 151, 181, 212, 243, 273, 304, 334][om] + od - 1
                  WHEN '360' THEN oy * 360 + (om - 1) * 30 + od - 1 END AS origin_day
  FROM meta1),
cells0 AS MATERIALIZED (
  SELECT g.*, m.product, m.fam, m.has_time, m.has_space, m.unit_s, m.origin_day, m.origin_us,
         m.scale_factor, m.add_offset, m.fill_value, m.calendar, m.zstore,
         CASE WHEN g.raw IS NULL OR isnan(g.raw) OR (m.fill_value IS NOT NULL AND g.raw = m.fill_value) THEN NULL
              ELSE g.raw * coalesce(m.scale_factor, 1) + coalesce(m.add_offset, 0) END AS value0,
         floor(g.time_offset / (86400.0 / m.unit_s)) AS wd
  FROM grid_values g JOIN meta m USING (file_id)),
cells1 AS MATERIALIZED (
  SELECT *, CAST(round((time_offset - wd * (86400.0 / unit_s)) * unit_s * 1000000) AS BIGINT) + origin_us AS tot_us
  FROM cells0),
cells2 AS MATERIALIZED (
  SELECT *, CAST(floor(tot_us / 86400000000) AS BIGINT) AS carry FROM cells1),
cells3 AS MATERIALIZED (
  SELECT *, tot_us - carry * 86400000000 AS sod_us, CAST(origin_day + wd + carry AS BIGINT) AS dn FROM cells2),
cells4 AS MATERIALIZED (
  SELECT *,
         CAST(floor((dn + 719468) / 146097) AS BIGINT) AS era,
         CAST(floor(dn / 365) AS BIGINT) AS y365, CAST(floor(dn / 360) AS BIGINT) AS y360
  FROM cells3),
cells4a AS MATERIALIZED (
  SELECT *, dn + 719468 - era * 146097 AS doe FROM cells4),
cells4b AS MATERIALIZED (
  SELECT *, CAST(floor((doe - floor(doe / 1460) + floor(doe / 36524) - floor(doe / 146096)) / 365) AS BIGINT) AS yoe
  FROM cells4a),
cells4c AS MATERIALIZED (
  SELECT *, doe - (365 * yoe + CAST(floor(yoe / 4) AS BIGINT) - CAST(floor(yoe / 100) AS BIGINT)) AS gdoy FROM cells4b),
cells4d AS MATERIALIZED (
  SELECT *, CAST(floor((5 * gdoy + 2) / 153) AS BIGINT) AS mp FROM cells4c),
cells4e AS MATERIALIZED (
  SELECT *, gdoy - CAST(floor((153 * mp + 2) / 5) AS BIGINT) + 1 AS g_d,
         CASE WHEN mp < 10 THEN mp + 3 ELSE mp - 9 END AS g_m FROM cells4d),
cells4f AS MATERIALIZED (
  SELECT *, yoe + era * 400 + CASE WHEN g_m <= 2 THEN 1 ELSE 0 END AS g_y FROM cells4e),
cells5 AS MATERIALIZED (
  SELECT *,
         dn - y365 * 365 AS doy365, dn - y360 * 360 AS doy360
  FROM cells4f),
cells6 AS MATERIALIZED (
  SELECT *,
         CASE fam WHEN 'gregorian' THEN g_y WHEN '365' THEN y365 WHEN '360' THEN y360 END AS yy,
         CASE fam WHEN 'gregorian' THEN g_m
                  WHEN '365' THEN len(list_filter([0, 31, 59, 90, 120, 151, 181, 212, 243, 273, 304, 334], lambda c: c <= doy365))
                  WHEN '360' THEN CAST(floor(doy360 / 30) AS BIGINT) + 1 END AS mm
  FROM cells5),
cells7 AS MATERIALIZED (
  SELECT *,
         CASE fam WHEN 'gregorian' THEN g_d
                  WHEN '365' THEN doy365 - [0, 31, 59, 90, 120, 151, 181, 212, 243, 273, 304, 334][mm] + 1
                  WHEN '360' THEN doy360 % 30 + 1 END AS dd
  FROM cells6),
decoded_all AS MATERIALIZED (
  SELECT file_id, product, var_name, t_index, time_offset, level_index, level, y, x, lat, lon, raw, calendar, zstore,
         has_time, has_space,
         CASE WHEN isnan(value0) THEN NULL ELSE value0 END AS value,
         CASE WHEN time_offset IS NOT NULL AND NOT isnan(time_offset) THEN CAST(yy AS INTEGER) END AS d_year,
         CASE WHEN time_offset IS NOT NULL AND NOT isnan(time_offset) THEN CAST(mm AS INTEGER) END AS d_month,
         CASE WHEN time_offset IS NOT NULL AND NOT isnan(time_offset) THEN CAST(dd AS INTEGER) END AS d_day,
         CASE WHEN time_offset IS NOT NULL AND NOT isnan(time_offset) THEN sod_us / 1000000.0 END AS d_second,
         CASE WHEN time_offset IS NOT NULL AND NOT isnan(time_offset)
                   AND yy BETWEEN 1 AND 9999 AND dd <= day(last_day(make_date(CAST(yy AS BIGINT), CAST(mm AS BIGINT), 1)))
              THEN make_timestamp(CAST(yy AS BIGINT), CAST(mm AS BIGINT), CAST(dd AS BIGINT), 0, 0, 0.0)
                   + to_microseconds(CAST(sod_us AS BIGINT)) END AS d_time,
         CASE WHEN has_time AND time_offset IS NOT NULL AND NOT isnan(time_offset) THEN CAST(yy AS INTEGER) END AS cal_year,
         CASE WHEN has_time AND time_offset IS NOT NULL AND NOT isnan(time_offset) THEN CAST(mm AS INTEGER) END AS cal_month,
         CASE WHEN has_time AND time_offset IS NOT NULL AND NOT isnan(time_offset) THEN CAST(dd AS INTEGER) END AS cal_day,
         CASE WHEN has_time AND time_offset IS NOT NULL AND NOT isnan(time_offset) THEN sod_us / 1000000.0 END AS cal_second,
         CASE WHEN has_time AND time_offset IS NOT NULL AND NOT isnan(time_offset)
                   AND yy BETWEEN 1 AND 9999 AND dd <= day(last_day(make_date(CAST(yy AS BIGINT), CAST(mm AS BIGINT), 1)))
              THEN make_timestamp(CAST(yy AS BIGINT), CAST(mm AS BIGINT), CAST(dd AS BIGINT), 0, 0, 0.0)
                   + to_microseconds(CAST(sod_us AS BIGINT)) END AS time
  FROM cells7),
decoded_values AS (
  SELECT g.file_id, g.t_index, g.level_index, g.y, g.x, g.lat, g.lon,
         CASE WHEN g.raw IS NULL OR isnan(g.raw) OR (f.fill_value IS NOT NULL AND g.raw = f.fill_value) THEN NULL
              WHEN isnan(g.raw * coalesce(f.scale_factor, 1) + coalesce(f.add_offset, 0)) THEN NULL
              ELSE g.raw * coalesce(f.scale_factor, 1) + coalesce(f.add_offset, 0) END AS value
  FROM grid_values g LEFT JOIN files f ON g.file_id = f.file_id),
grid AS MATERIALIZED (
  SELECT file_id, product, var_name, time, cal_year, cal_month, cal_day, cal_second, t_index, level_index, level,
         y, x, lat, lon, value
  FROM decoded_all
  WHERE has_space AND lat BETWEEN -90 AND 90 AND lon >= -180 AND lon < 360),
wgrid AS (
  SELECT g.* REPLACE (CASE WHEN w.wrap THEN ((g.lon + 180) % 360 + 360) % 360 - 180 ELSE g.lon END AS lon)
  FROM grid g JOIN (SELECT file_id, max(lon) > 180 AS wrap FROM grid GROUP BY file_id) w USING (file_id))
"""


def with_grid(query: str) -> str:
    """``WITH`` the decoding CTEs, then ``query`` (which may add CTEs after a leading comma)."""
    q = query.strip()
    if q.startswith(","):
        return "WITH " + DECODED_GRID_CTES.strip() + "\n" + q
    return "WITH " + DECODED_GRID_CTES.strip() + "\n" + q
