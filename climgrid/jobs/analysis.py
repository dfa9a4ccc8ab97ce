"""Ready-made analyses over all downloaded fields: anomalies, event composites, comparisons."""

from __future__ import annotations

from collections.abc import Callable
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from climgrid.jobs import models, series
from climgrid.jobs.context import Inputs
from climgrid.sources.decode import decode_grid, time_axis
from climgrid.sources.decode_sql import with_grid

CELL = ("product", "var_name", "level", "lat", "lon")
SST_PRODUCTS = ("cobe2", "ersstv5", "hadisst", "tropflux")


def downloaded_fields(inp: Inputs, chosen: Column) -> DataFrame:
    """Dated cells of the files that meet ``chosen``, taking only the newest delivery of each path.

    Files are chosen before any cell is decoded, so that superseded copies and other
    products drop out at the first join with the cells.
    """
    newest = inp.tables.files.groupBy("path").agg(
        F.max_by("file_id", F.struct("listed_at", "file_id")).alias("file_id"))
    meta = inp.small(inp.meta.join(newest.select("file_id"), "file_id", "left_semi").where(chosen))
    cells = inp.tables.grid_values
    return decode_grid(cells, meta, inp.small(time_axis(cells, meta))).where("time is not null")


def month_start(time: Column) -> Column:
    """First instant of the month of ``time``."""
    return F.make_timestamp_ntz(F.year(time), F.month(time), F.lit(1), F.lit(0), F.lit(0), F.lit(0))


def monthly_sums(fields: DataFrame, small: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Sums ``total`` of the values of a cell and month and their number ``n``, in one or more rows.

    Only files with several time steps in a month are added up here.  In other files nearly
    every row is a month of its own, so adding them up would hold all cells of a file part in
    memory and shuffle them once more.
    """
    month = month_start(F.col("time")).alias("month")
    steps = fields.select("file_id", "time").distinct()
    finer = small(steps.groupBy("file_id", month).count().where("count > 1").select("file_id").distinct())
    added = fields.join(finer, "file_id", "left_semi").groupBy(*CELL, month).agg(
        F.sum("value").alias("total"), F.count("value").alias("n"))
    # adding 0.0 turns -0.0 into 0.0, as grouping does
    place = [(F.col(c) + 0.0).alias(c) for c in ("level", "lat", "lon")]
    single = fields.join(finer, "file_id", "left_anti").select(
        "product", "var_name", *place, month, F.col("value").alias("total"), F.col("value").isNotNull().cast("long").alias("n"))
    return single.unionByName(added)


def monthly_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Monthly mean of every cell and its departure from the cell's normal for that month of the year.

    The normal is the mean of the cell's monthly values over all years, ``n_years`` their
    number.  A month whose values are all missing has neither value nor anomaly.
    """
    inp = Inputs(spark, root)
    sums = monthly_sums(downloaded_fields(inp, F.col("zstore").isNull()), inp.small).withColumn("season", F.month("month"))
    # sums of a month that come from several files or repeated rows meet in the window that also gives the normals
    season = Window.partitionBy(*CELL, "season")
    months = season.orderBy("month")
    month = months.rangeBetween(Window.currentRow, Window.currentRow)
    monthly = sums.select(
        *CELL, "season", "month", F.try_divide(F.sum("total").over(month), F.sum("n").over(month)).alias("value"),
        F.lag("month").over(months).alias("before")).where("before is distinct from month")
    return monthly.select(
        *CELL, "month", "value", F.avg("value").over(season).alias("normal"),
        F.count("value").over(season).alias("n_years"),
    ).select(*CELL, "month", "value", "normal", (F.col("value") - F.col("normal")).alias("anomaly"), "n_years")


def event_composites(spark: SparkSession, root: str, threshold: float = 1.0) -> DataFrame:
    """Mean of every cell in warm and in cold months of the Pacific index, and their difference.

    A month is warm if its mean index exceeds ``threshold`` and cold if it is below the
    negative threshold.  Cells without a value in any such month are left out.
    """
    inp = Inputs(spark, root)
    index = series.normalized_index_series(spark, root).groupBy(month_start(F.col("time")).alias("month")).agg(
        F.avg("index").alias("index"))
    events = inp.small(index.where(F.abs("index") > threshold).select("month", (F.col("index") > 0).alias("warm")))
    fields = downloaded_fields(inp, F.col("zstore").isNull()).where("value is not null")
    warm, cold = F.when(F.col("warm"), F.col("value")), F.when(~F.col("warm"), F.col("value"))
    means = fields.withColumn("month", month_start(F.col("time"))).join(events, "month").groupBy(*CELL).agg(
        F.avg(warm).alias("warm_mean"), F.avg(cold).alias("cold_mean"),
        F.count(warm).alias("n_warm"), F.count(cold).alias("n_cold"))
    return means.select(*CELL, "warm_mean", "cold_mean", (F.col("warm_mean") - F.col("cold_mean")).alias("difference"),
                        "n_warm", "n_cold")


def compare_sst_products(spark: SparkSession, root: str) -> DataFrame:
    """Bias, root mean square difference and correlation of each pair of sea-surface temperature products.

    Products meet in two-degree boxes, named by their centres, and calendar months; a pair is
    compared over the months in which both have a value.
    """
    chosen = F.col("product").isin(*SST_PRODUCTS)
    fields = downloaded_fields(Inputs(spark, root), chosen).where("var_name = 'sst' and value is not null")
    centre = {c: 2.0 * F.floor((F.col(c) + 1) / 2) for c in ("lat", "lon")}
    # one column per product: all pairs come from one aggregation, without joining products
    boxes = fields.groupBy(centre["lat"].alias("lat"), F.pmod(centre["lon"], F.lit(360.0)).alias("lon"),
                           month_start(F.col("time")).alias("month")).agg(
        *[F.avg(F.when(F.col("product") == p, F.col("value"))).alias(p) for p in SST_PRODUCTS])
    pairs = F.array(*[F.struct(F.lit(a).alias("product_a"), F.lit(b).alias("product_b"),
                               F.col(a).alias("a"), F.col(b).alias("b")) for a, b in combinations(SST_PRODUCTS, 2)])
    met = boxes.select("lat", "lon", F.inline(pairs)).where("a is not null and b is not null")
    gap = F.col("a") - F.col("b")
    sums = met.groupBy("product_a", "product_b", "lat", "lon").agg(
        F.count(F.lit(1)).alias("n_months"), F.avg(gap).alias("bias"), F.sqrt(F.avg(gap * gap)).alias("rmse"),
        F.covar_pop("a", "b").alias("shared"), (F.stddev_pop("a") * F.stddev_pop("b")).alias("spread"),
        (F.min("a") < F.max("a")).alias("a_varies"), (F.min("b") < F.max("b")).alias("b_varies"))
    correlation = F.when(F.col("a_varies") & F.col("b_varies"), F.try_divide("shared", "spread"))
    return sums.select("product_a", "product_b", "lat", "lon", "n_months", "bias", "rmse", correlation.alias("correlation"))


def scenario_change_map(spark: SparkSession, root: str) -> DataFrame:
    """Departure of each model's scenario runs from its own historical runs, by five-degree box and month of the year.

    A member's mean covers all its years; a model's mean weighs its members equally.  Of
    stores that differ only in their version, the newest counts.
    """
    catalog = Inputs(spark, root).tables.catalog
    facets = [c for c in catalog.columns if c not in ("zstore", "version")]
    newest = catalog.withColumn("place", F.rank().over(Window.partitionBy(*facets).orderBy(F.desc("version"))))
    newest = newest.where("place = 1").select("zstore", "activity_id", "variable_id").where(
        "activity_id = 'ScenarioMIP' or experiment_id = 'historical'")
    cells = models.read_model_stores(spark, root).where("value is not null and cal_month is not null")
    edge = {"lat": 5.0 * F.floor(F.col("lat") / 5),
            "lon": F.pmod(5.0 * F.floor(F.pmod("lon", F.lit(360.0)) / 5), F.lit(360.0))}
    series_of = ["variable_id", "table_id", "source_id"]
    place = ["cal_month", "lat", "lon"]
    members = cells.join(newest, "zstore").select(
        *series_of, "experiment_id", "activity_id", "member_id", "cal_month", *[e.alias(c) for c, e in edge.items()], "value",
    ).groupBy(*series_of, "experiment_id", "activity_id", "member_id", *place).agg(F.avg("value").alias("value"))
    runs = members.groupBy(*series_of, "experiment_id", "activity_id", *place).agg(
        F.count(F.lit(1)).alias("members"), F.avg("value").alias("scenario_mean"))
    past = F.max(F.when(F.col("experiment_id") == "historical", F.col("scenario_mean"))).over(
        Window.partitionBy(*series_of, *place))
    return runs.withColumn("historical_mean", past).where("activity_id = 'ScenarioMIP'").select(
        *series_of, "experiment_id", *place, "members", "scenario_mean", "historical_mean",
        (F.col("scenario_mean") - F.col("historical_mean")).alias("change"))


_FIELDS = """, newest AS (
  SELECT arg_max(file_id, (listed_at, file_id)) AS file_id FROM files GROUP BY path),
fields AS (
  SELECT g.*, date_trunc('month', g.time) AS month, f.zstore
  FROM grid g JOIN newest USING (file_id) JOIN files f USING (file_id) WHERE g.time IS NOT NULL)
"""

MONTHLY_ANOMALIES_SQL = with_grid(_FIELDS + """, monthly AS (
  SELECT product, var_name, level, lat, lon, month, avg(value) AS value
  FROM fields WHERE zstore IS NULL GROUP BY ALL),
normals AS (
  SELECT product, var_name, level, lat, lon, month(month) AS m, avg(value) AS normal, count(value) AS n_years
  FROM monthly GROUP BY ALL)
SELECT a.product, a.var_name, a.level, a.lat, a.lon, a.month, a.value, n.normal, a.value - n.normal AS anomaly, n.n_years
FROM monthly a JOIN normals n ON a.product = n.product AND a.var_name = n.var_name
  AND a.level IS NOT DISTINCT FROM n.level AND a.lat = n.lat AND a.lon = n.lon AND month(a.month) = n.m
""")

COMPARE_SST_PRODUCTS_SQL = with_grid(_FIELDS + """, boxes AS (
  SELECT product, 2 * floor((lat + 1) / 2) AS lat, ((2 * floor((lon + 1) / 2)) % 360 + 360) % 360 AS lon, month, avg(value) AS v
  FROM fields WHERE var_name = 'sst' AND value IS NOT NULL AND product IN ('cobe2', 'ersstv5', 'hadisst', 'tropflux')
  GROUP BY ALL)
SELECT a.product AS product_a, b.product AS product_b, a.lat, a.lon, count(*) AS n_months, avg(a.v - b.v) AS bias,
       sqrt(avg((a.v - b.v) ** 2)) AS rmse,
       CASE WHEN min(a.v) < max(a.v) AND min(b.v) < max(b.v) THEN corr(a.v, b.v) END AS correlation
FROM boxes a JOIN boxes b ON a.lat = b.lat AND a.lon = b.lon AND a.month = b.month AND a.product < b.product
GROUP BY ALL
""")

EVENT_COMPOSITES_SQL = with_grid(series.AREA_CTES + _FIELDS + """, st AS (SELECT avg(area_mean) AS m, stddev_pop(area_mean) AS s FROM series),
events AS (
  SELECT date_trunc('month', time) AS month, avg(CASE WHEN s <> 0 THEN (area_mean - m) / s END) AS i
  FROM series, st GROUP BY ALL)
SELECT product, var_name, level, lat, lon,
       avg(value) FILTER (i > 1) AS warm_mean, avg(value) FILTER (i < -1) AS cold_mean,
       avg(value) FILTER (i > 1) - avg(value) FILTER (i < -1) AS difference,
       count(value) FILTER (i > 1) AS n_warm, count(value) FILTER (i < -1) AS n_cold
FROM fields JOIN events USING (month)
WHERE zstore IS NULL AND value IS NOT NULL AND abs(i) > 1 GROUP BY ALL
""")

SCENARIO_CHANGE_MAP_SQL = with_grid(""", stores AS (
  SELECT *, max(version) OVER (PARTITION BY activity_id, institution_id, source_id, experiment_id, member_id,
                               table_id, variable_id, grid_label, dcpp_init_year) AS newest
  FROM catalog),
members AS (
  SELECT activity_id, variable_id, table_id, source_id, experiment_id, member_id, cal_month,
         5 * floor(lat / 5) AS lat, 5 * floor(((lon % 360 + 360) % 360) / 5) AS lon, avg(value) AS v
  FROM decoded_all JOIN stores USING (zstore)
  WHERE version = newest AND value IS NOT NULL AND cal_month IS NOT NULL GROUP BY ALL),
runs AS (
  SELECT activity_id, variable_id, table_id, source_id, experiment_id, cal_month, lat, lon, count(*) AS members, avg(v) AS v
  FROM members GROUP BY ALL)
SELECT s.variable_id, s.table_id, s.source_id, s.experiment_id, s.cal_month, s.lat, s.lon, s.members,
       s.v AS scenario_mean, h.v AS historical_mean, s.v - h.v AS change
FROM runs s LEFT JOIN runs h ON h.experiment_id = 'historical' AND h.variable_id = s.variable_id
  AND h.table_id = s.table_id AND h.source_id = s.source_id AND h.cal_month = s.cal_month AND h.lat = s.lat AND h.lon = s.lon
WHERE s.activity_id = 'ScenarioMIP'
""")
