"""Shared inputs of the ready-made jobs: tables, per-file metadata and the decoded grid."""

from __future__ import annotations

from copy import copy
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from climgrid.operators.coords import wrap_lon_180
from climgrid.session import stored
from climgrid.sources.decode import decode_grid, decoded_cells, file_meta, time_axis
from climgrid.sources.tables import Tables


class Inputs:
    """Inputs of one job run over a folder of tables."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.tables = Tables(spark, root)

    @cached_property
    def meta(self) -> DataFrame:
        """Per-file decoding metadata."""
        return file_meta(self.tables.files)

    def only(self, files: Column | DataFrame) -> Inputs:
        """These inputs cut down to some files, so that time steps and cells of others aren't read.

        ``files`` is a condition on their metadata or a table of ``file_id``.
        """
        part = copy(self)
        part.__dict__.pop("axis", None)
        part.meta = self.small(self.meta.where(files) if isinstance(files, Column) else
                               self.meta.join(files.select("file_id").distinct(), "file_id", "left_semi"))
        return part

    @cached_property
    def axis(self) -> DataFrame:
        """Decoded time steps of the files: one row per step, stored as several branches of a job read them."""
        return stored(time_axis(self.tables.grid_values, self.meta), "time-axis")

    def small(self, df: DataFrame) -> DataFrame:
        """Stores a table with about one row per file.

        Spark then knows its size in bytes when it plans a join with the cells, and need not
        shuffle them unless it is large.
        """
        return stored(df, "per-file")

    def grid(self) -> DataFrame:
        """The decoded grid table (see :func:`climgrid.sources.decode.decode_grid`)."""
        return decode_grid(self.tables.grid_values, self.meta, self.axis)

    def cells(self, how: str = "left") -> DataFrame:
        """Every stored cell with value and date, without validity filters."""
        return decoded_cells(self.tables.grid_values, self.meta, self.axis, how)

    def product_grid(self, product: str, var_name: str | None = None) -> DataFrame:
        """Decoded cells of one product (and file variable); only its files are read for time steps."""
        g = self.only(F.col("product") == product).grid()
        if var_name is not None:
            g = g.filter(F.col("var_name") == var_name)
        return g

    def wrapped(self, df: DataFrame) -> DataFrame:
        """Longitudes mapped to [-180, 180) for files whose greatest longitude exceeds 180."""
        return wrap_lon_180(df, ("file_id",), self.small)

    def spec(self, spec_id: int) -> dict:
        """One row of the small ``job_specs`` configuration table as a dict."""
        rows = self.tables.job_specs.filter(F.col("spec_id") == spec_id).collect()
        if not rows:
            raise ValueError(f"no job spec {spec_id}")
        return rows[0].asDict()

    def registry_entry(self, product: str, variable: str) -> dict | None:
        rows = (self.tables.registry.filter((F.col("product") == product) & (F.col("variable") == variable))
                .dropDuplicates(["product", "variable"]).collect())
        return rows[0].asDict() if rows else None
