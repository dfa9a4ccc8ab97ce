"""Download planning: index-page listings, reanalysis requests, attempt logs and outputs.

Everything here works on small manifests (specs, requests, file listings); the only
growing inputs are the request log and the file table, which are aggregated by key.
"""

from __future__ import annotations

from typing import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Reanalysis request vocabularies.
ATMOS_SINGLE_LEVELS = "reanalysis-era5-single-levels"
ATMOS_PRESSURE_LEVELS = "reanalysis-era5-pressure-levels"
MONTHLY_SUFFIX = "-monthly-means"
OCEAN_DATASET = "reanalysis-oras5"
# Ocean variables that are requested on all vertical levels.
OCEAN_ALL_LEVELS = ("zonal_velocity", "meridional_velocity", "potential_temperature", "salinity")
# First year served by the operational (not consolidated) ocean product.
OCEAN_OPERATIONAL_FROM = 2015
# Products whose unknown variables stop a job instead of being skipped.
FATAL_UNKNOWN_PRODUCTS = ("era5", "oras5")

MONTHS = [f"{m:02d}" for m in range(1, 13)]
DAYS = [f"{d:02d}" for d in range(1, 32)]
HOURS = [f"{h:02d}:00" for h in range(24)]


def _strings(values: Iterable[str]) -> Column:
    return F.array(*[F.lit(v) for v in values])


def _java_quote(text: str) -> str:
    return "\\Q" + text.replace("\\E", "\\E\\\\E\\Q") + "\\E"


def yearly_name_pattern(prefix: str) -> str:
    """Regex of ``<prefix><four digits>.nc`` with the prefix taken literally.

    The name must not continue with a letter, digit, dot or underscore, which rules out
    checksum files (``.nc.md5``), temporary files and longer names.
    """
    return _java_quote(prefix) + r"(\d{4})\.nc(?![A-Za-z0-9._])"


def extract_listing(listings: DataFrame, prefix: str = "pottmp.") -> DataFrame:
    """Distinct yearly file names with ``prefix`` found on index pages, with page counts."""
    pat = yearly_name_pattern(prefix)
    names = listings.select("page_url", F.explode(F.regexp_extract_all(F.col("html"), F.lit(pat), 0)).alias("name"))
    return names.groupBy("name").agg(F.count_distinct("page_url").alias("pages")).select(
        "name", F.regexp_extract("name", pat, 1).try_cast("int").alias("year"), "pages")


def expand_atmos_requests(specs: DataFrame) -> DataFrame:
    """One reanalysis request per atmospheric spec, level and year.

    A NULL resolution means hourly and NULL levels mean single-level (``'sp'``).  A spec
    with another resolution yields one row with ``error = 'bad resolution'``.
    """
    s = specs.filter(F.col("product") == "era5").select(
        "spec_id", "variable", "year_start", "year_end",
        F.coalesce(F.col("resolution"), F.lit("hourly")).alias("_res"),
        F.coalesce(F.col("plevels"), F.array(F.lit("sp"))).alias("_levels"))
    valid = F.col("_res").isin("hourly", "monthly")
    good = s.filter(valid).select(
        "spec_id", "variable", "_res", F.explode("_levels").alias("level"), "year_start", "year_end")
    good = good.select("spec_id", "variable", "_res", "level",
                       F.explode(F.sequence(F.col("year_start"), F.col("year_end"))).alias("year"))
    hourly = F.col("_res") == "hourly"
    base = F.when(F.col("level") == "sp", F.lit(ATMOS_SINGLE_LEVELS)).otherwise(F.lit(ATMOS_PRESSURE_LEVELS))
    good = good.select(
        "spec_id", "variable", "level", F.col("year").cast("int").alias("year"),
        F.when(hourly, base).otherwise(F.concat(base, F.lit(MONTHLY_SUFFIX))).alias("dataset"),
        F.when(hourly, F.lit("reanalysis")).otherwise(F.lit("monthly_averaged_reanalysis")).alias("product_type"),
        _strings(MONTHS).alias("months"),
        F.when(hourly, _strings(DAYS)).alias("days"),
        F.when(hourly, _strings(HOURS)).otherwise(_strings(["00:00"])).alias("times"),
        F.lit(None).cast("string").alias("error"))
    bad = s.filter(~valid).select(
        "spec_id", "variable", F.lit(None).cast("string").alias("level"), F.lit(None).cast("int").alias("year"),
        F.lit(None).cast("string").alias("dataset"), F.lit(None).cast("string").alias("product_type"),
        F.lit(None).cast("array<string>").alias("months"), F.lit(None).cast("array<string>").alias("days"),
        F.lit(None).cast("array<string>").alias("times"), F.lit("bad resolution").alias("error"))
    return good.unionByName(bad)


def expand_ocean_requests(specs: DataFrame) -> DataFrame:
    """One ocean reanalysis request per spec and year, with product type and vertical resolution."""
    s = specs.filter(F.col("product") == "oras5")
    s = s.select("spec_id", "variable", F.explode(F.sequence(F.col("year_start"), F.col("year_end"))).alias("year"))
    return s.select(
        "spec_id", "variable", F.col("year").cast("int").alias("year"), F.lit(OCEAN_DATASET).alias("dataset"),
        F.when(F.col("year") < OCEAN_OPERATIONAL_FROM, F.lit("consolidated")).otherwise(F.lit("operational"))
        .alias("product_type"),
        F.when(F.col("variable").isin(*OCEAN_ALL_LEVELS), F.lit("all_levels")).otherwise(F.lit("single_level"))
        .alias("vertical_resolution"),
        _strings(MONTHS).alias("months"))


def latest_attempts(requests: DataFrame) -> DataFrame:
    """Per target: the latest attempt (greatest ``submitted_at``, then ``request_id``) and counts.

    A partial aggregation per target; row arrival order does not matter.
    """
    latest = F.max_by(F.struct("state", "finished_at", "n_bytes", "dataset", "variable", "pressure_level",
                               "year"), F.struct("submitted_at", "request_id"))
    return requests.groupBy("target").agg(
        latest.alias("latest"), F.count(F.lit(1)).alias("attempts"),
        F.count(F.when(F.col("state") == "failed", True)).alias("failures"),
        F.min("submitted_at").alias("first_submitted"))


def request_status(requests: DataFrame) -> DataFrame:
    """Current state of each fetch target from the attempt log."""
    a = latest_attempts(requests)
    return a.select(
        "target", F.coalesce(F.col("latest.state"), F.lit("unknown")).alias("state"), "attempts", "failures",
        F.col("first_submitted").cast("timestamp_ntz").alias("first_submitted"),
        F.col("latest.finished_at").cast("timestamp_ntz").alias("finished_at"),
        F.col("latest.n_bytes").alias("n_bytes"))


def resume_targets(requests: DataFrame, files: DataFrame) -> DataFrame:
    """Targets still to fetch: not an existing file and latest attempt not completed."""
    a = latest_attempts(requests)
    pending = a.filter(F.coalesce(F.col("latest.state"), F.lit("")) != "completed")
    existing = files.select(F.col("path").alias("target")).distinct()
    pending = pending.join(existing, "target", "left_anti")
    return pending.select("target", F.coalesce(F.col("latest.state"), F.lit("unknown")).alias("reason"), "attempts")


def pending_outputs(requests: DataFrame, files: DataFrame, overwrite: bool = False) -> DataFrame:
    """Planned targets to write: all of them when overwriting, else those not yet existing."""
    targets = requests.select("target").distinct()
    if not overwrite:
        targets = targets.join(files.select(F.col("path").alias("target")).distinct(), "target", "left_anti")
    return targets.select("target", F.lit("write").alias("action"))


def beside_path(path: Column) -> Column:
    """``a.nc`` becomes ``a_new.nc``; a name without extension gets ``_new`` appended."""
    has_ext = path.rlike(r"\.[^./]*$")
    return F.when(has_ext, F.regexp_replace(path, r"(\.[^./]*)$", "_new$1")).otherwise(F.concat(path, F.lit("_new")))


WRITE_POLICIES = ("overwrite", "ignore", "keep_both")


def write_with_policy(requests: DataFrame, files: DataFrame, mode: str = "keep_both") -> DataFrame:
    """What to do with each planned output under an overwrite policy, and where to write it."""
    if mode not in WRITE_POLICIES:
        raise ValueError(f"unknown write policy {mode!r}; expected one of {WRITE_POLICIES}")
    targets = requests.select("target").distinct()
    existing = files.select(F.col("path").alias("target"), F.lit(True).alias("_e")).distinct()
    t = targets.join(existing, "target", "left")
    exists = F.coalesce(F.col("_e"), F.lit(False))
    on_existing = {"overwrite": "overwrite", "ignore": "skip", "keep_both": "write"}[mode]
    action = F.when(exists, F.lit(on_existing)).otherwise(F.lit("write"))
    path = F.when(exists & F.lit(mode == "keep_both"), beside_path(F.col("target"))).otherwise(F.col("target"))
    return t.select("target", exists.alias("exists"), action.alias("action"), path.alias("path"))


def resolve_variables(specs: DataFrame, registry: DataFrame) -> DataFrame:
    """Registry lookup of each non-model spec's variable; unknown ones are flagged."""
    reg = registry.dropDuplicates(["product", "variable"]).select(
        "product", "variable", "file_var", "level_index", "file_prefix", F.lit(True).alias("_k"))
    s = specs.filter(F.col("product") != "cmip6").select("spec_id", "product", "variable")
    j = s.join(F.broadcast(reg), ["product", "variable"], "left")
    known = F.coalesce(F.col("_k"), F.lit(False))
    action = (F.when(known, F.lit("use"))
              .when(F.col("product").isin(*FATAL_UNKNOWN_PRODUCTS), F.lit("error")).otherwise(F.lit("skip")))
    return j.select("spec_id", "product", "variable", known.alias("known"), "file_var", "level_index",
                    "file_prefix", action.alias("action"))


def basename(path: Column) -> Column:
    """Last component of a storage path (after the final ``/``)."""
    return F.element_at(F.split(path, "/"), -1)


def yearly_files_present(files: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Count files per ``(product, file_prefix, year)`` named ``<prefix><year>.<anything>``.

    ``prefixes`` is a small ``(product, file_prefix)`` table; each file is matched against
    the prefixes of its product only.
    """
    f = files.select("product", basename(F.col("path")).alias("_base"))
    j = f.join(F.broadcast(prefixes.distinct()), "product")
    j = j.filter(F.col("_base").startswith(F.col("file_prefix")))
    rest = F.expr("substring(_base, length(file_prefix) + 1)")
    j = j.select("product", "file_prefix", F.regexp_extract(rest, r"^(\d{4})\.", 1).alias("_y"))
    return (j.filter(F.col("_y") != "").groupBy("product", "file_prefix", F.col("_y").try_cast("int").alias("year"))
            .agg(F.count(F.lit(1)).alias("n_files")))


def reconcile_years(specs: DataFrame, registry: DataFrame, files: DataFrame) -> DataFrame:
    """Per spec with a yearly file prefix and a year range: whether each year's file exists."""
    reg = registry.filter(F.col("file_prefix").isNotNull()).dropDuplicates(["product", "variable"]).select(
        "product", "variable", "file_prefix")
    s = specs.filter(F.col("year_start").isNotNull() & F.col("year_end").isNotNull()).join(
        F.broadcast(reg), ["product", "variable"])
    years = s.select("spec_id", "product", "file_prefix",
                     F.explode(F.sequence(F.col("year_start"), F.col("year_end"))).alias("year"))
    present = yearly_files_present(files, reg.select("product", "file_prefix"))
    out = years.join(present, ["product", "file_prefix", "year"], "left")
    n = F.coalesce(F.col("n_files"), F.lit(0)).cast("long")
    return out.select("spec_id", F.col("year").cast("int").alias("year"), (n > 0).alias("present"), n.alias("n_files"))


def yearly_download_plan(listings: DataFrame, files: DataFrame, registry: DataFrame, product: str = "godas",
                         variable: str = "sst") -> DataFrame:
    """Years listed on the server for a product variable that are not yet stored."""
    reg = registry.filter((F.col("product") == product) & (F.col("variable") == variable)
                          & F.col("file_prefix").isNotNull()).dropDuplicates(["product", "variable"])
    rows = reg.select("file_prefix", "start_year", "end_year").collect()
    if not rows:
        raise ValueError(f"no yearly file prefix for {product} {variable}")
    prefix, y0, y1 = rows[0]["file_prefix"], rows[0]["start_year"], rows[0]["end_year"]
    listed = extract_listing(listings, prefix).select("year")
    if y0 is not None:
        listed = listed.filter(F.col("year") >= y0)
    if y1 is not None:
        listed = listed.filter(F.col("year") <= y1)
    stored = yearly_files_present(files, reg.select("product", "file_prefix")).select("year")
    todo = listed.distinct().join(stored, "year", "left_anti")
    return todo.select("year", F.concat(F.lit(prefix), F.col("year").cast("string"), F.lit(".nc")).alias("name"))


def atmos_download_plan(specs: DataFrame, requests: DataFrame) -> DataFrame:
    """Planned atmospheric requests that no completed latest attempt already covers."""
    planned = expand_atmos_requests(specs).filter(F.col("error").isNull())
    a = latest_attempts(requests).filter(F.col("latest.state") == "completed")
    done = a.select(F.col("latest.dataset").alias("dataset"), F.col("latest.variable").alias("variable"),
                    F.col("latest.pressure_level").alias("level"), F.col("latest.year").alias("year")).distinct()
    todo = planned.join(done, ["dataset", "variable", "level", "year"], "left_anti")
    return todo.select("spec_id", "variable", "level", "year", "dataset")


def format_number(x: Column) -> Column:
    """Shortest decimal text of a number, without a trailing ``.0`` (1.0 gives 1, 0.5 gives 0.5)."""
    return F.regexp_replace(x.cast("double").cast("string"), r"\.0$", "")


def dataset_name(specs: DataFrame, registry: DataFrame) -> DataFrame:
    """Output dataset name of each non-model spec from product, variable, years and steps."""
    reg = registry.dropDuplicates(["product", "variable"]).select("product", "variable", "start_year", "end_year")
    s = specs.filter(F.col("product") != "cmip6").join(F.broadcast(reg), ["product", "variable"], "left")
    g = format_number(F.col("grid_step"))
    res = F.when(F.col("grid_step").isNotNull(), F.concat(g, F.lit("x"), g)).otherwise(F.lit("native"))
    y0 = F.coalesce(F.col("year_start"), F.col("start_year")).cast("string")
    y1 = F.coalesce(F.col("year_end").cast("string"), F.col("end_year").cast("string"), F.lit("present"))
    base = F.concat_ws("_", F.col("variable"), F.col("product"), res, F.concat(F.coalesce(y0, F.lit("present")),
                                                                              F.lit("-"), y1))
    tmean = F.when(F.col("time_average").isNotNull(), F.concat(F.lit("_tmean_"), F.col("time_average")))
    lon = F.when(F.col("lon_min").isNotNull() & F.col("lon_max").isNotNull(),
                 F.concat(F.lit("_lon_"), format_number(F.col("lon_min")), F.lit("_"), format_number(F.col("lon_max"))))
    lat = F.when(F.col("lat_min").isNotNull() & F.col("lat_max").isNotNull(),
                 F.concat(F.lit("_lat_"), format_number(F.col("lat_min")), F.lit("_"), format_number(F.col("lat_max"))))
    grid = F.when(F.col("grid_step").isNotNull(), F.concat(F.lit("_"), g, F.lit("x"), g))
    name = F.concat(base, F.coalesce(tmean, F.lit("")), F.coalesce(lon, F.lit("")), F.coalesce(lat, F.lit("")),
                    F.coalesce(grid, F.lit("")), F.lit(".nc"))
    return s.select("spec_id", name.alias("name"))
