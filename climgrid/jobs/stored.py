"""Ready-made jobs over self-describing grid files: reading plain, gzip and zip files, and exporting grids."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from climgrid.functions.coords import has_any
from climgrid.jobs.analysis import downloaded_fields
from climgrid.jobs.context import Inputs
from climgrid.session import fresh_output_dir, stored
from climgrid.sinks import netcdf as export
from climgrid.sinks.tables import write_table
from climgrid.sources import netcdf
from climgrid.sources.tables import read_table

CURVILINEAR_DIMS = ("y", "x", "nlat", "nlon")
log = logging.getLogger(__name__)


def _read(spark: SparkSession, root: str, chosen: Column, compressed: bool, out: str | None) -> DataFrame:
    """Decoded cells of the chosen files; the others are listed in the table ``unreadable`` below ``out``."""
    steps = stored(netcdf.read_steps(read_table(spark, root, "stored_files").where(chosen), compressed), "grid-steps")
    out = out or fresh_output_dir(spark, "grid-files")
    broken = write_table(steps.where("error is not null").select("store_id", "path", "member", "error"), f"{out}/unreadable")
    if n := spark.read.parquet(broken).count():
        log.warning("%d files could not be read, see %s", n, broken)
    return netcdf.decoded_steps(steps)


def read_netcdf(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Decoded cells of all plain grid files.

    Files that are missing, cut short or in another format give no cells.  They are listed
    with the reason in the Parquet table ``unreadable`` below ``out`` (by default a fresh
    folder in the shared scratch space, named in the log).
    """
    return _read(spark, root, F.col("path").endswith(".nc"), False, out).drop("member")


def read_compressed_grids(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Decoded cells of all gzip-compressed grid files and of the monthly members of zip archives.

    ``member`` names the archive's member.  Files and members are dealt to all tasks one by one,
    also those of a single archive; unreadable ones are listed as in :func:`read_netcdf`.
    """
    return _read(spark, root, F.col("path").endswith(".gz") | F.col("path").endswith(".zip"), True, out)


def write_netcdf(spark: SparkSession, root: str, out: str | None = None, names: dict[str, str] | None = None) -> DataFrame:
    """Exports all downloaded fields, one NetCDF file per product, variable and year, and lists the files.

    Only the newest delivery of each path counts.  ``names`` renames variables in the files.
    ``out`` must be a folder that all executors can write to (by default a fresh one in the
    shared scratch space).
    """
    inp = Inputs(spark, root)
    curvilinear = inp.small(inp.tables.files.select("file_id", has_any(F.col("dims"), CURVILINEAR_DIMS).alias("curvilinear")))
    fields = downloaded_fields(inp, F.col("zstore").isNull()).join(curvilinear, "file_id")
    return export.write_netcdf(fields, out or fresh_output_dir(spark, "netcdf"), names)
