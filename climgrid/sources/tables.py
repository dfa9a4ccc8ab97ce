"""Readers for the raw input tables of the workload.

The tables live as Parquet datasets in one folder, ``<root>/<name>.parquet``:

* ``grid_values`` - one row per stored cell value of a downloaded file (the big one)
* ``files``       - one row per downloaded or opened file, with its decoding metadata
* ``catalog``     - one row per model store, with its facets
* ``listings``    - fetched index pages of download servers
* ``requests``    - the log of reanalysis fetch attempts
* ``registry``, ``periods``, ``job_specs`` - small configuration tables
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

GRID_VALUES_COLUMNS = (
    "file_id", "var_name", "t_index", "time_offset", "level_index", "level",
    "y", "x", "lat", "lon", "raw",
)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table of the input folder."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


@dataclass
class Tables:
    """Lazy access to the input tables of one folder."""

    spark: SparkSession
    root: str

    def __call__(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    @property
    def grid_values(self) -> DataFrame:
        return self("grid_values")

    @property
    def files(self) -> DataFrame:
        return self("files")

    @property
    def catalog(self) -> DataFrame:
        return self("catalog")

    @property
    def listings(self) -> DataFrame:
        return self("listings")

    @property
    def requests(self) -> DataFrame:
        return self("requests")

    @property
    def registry(self) -> DataFrame:
        return self("registry")

    @property
    def periods(self) -> DataFrame:
        return self("periods")

    @property
    def job_specs(self) -> DataFrame:
        return self("job_specs")
