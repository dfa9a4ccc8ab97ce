"""Ready-made output jobs: the partitioned grid table and region subsets in one pass."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from climgrid.jobs.context import Inputs
from climgrid.session import fresh_output_dir
from climgrid.sinks.tables import write_table

DATASET_PARTITIONS = ("product", "var_name", "level", "year")


def write_dataset(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write decoded grids laid out by product, variable, level and year; return them read back.

    Readers that filter on the layout columns read only the matching folders.  A rerun
    replaces only the partitions it writes.  2-D fields go to the NULL-level folder.
    """
    inp = Inputs(spark, root)
    rows = inp.grid().filter(F.col("time").isNotNull()).select(
        "product", "var_name", "level", F.year("time").cast("int").alias("year"), "time", "lat", "lon", "value")
    path = out or fresh_output_dir(spark, "grid-table")
    write_table(rows, path, partition_by=DATASET_PARTITIONS)
    # The schema is given on read so the layout columns keep their types (level stays double).
    return spark.read.schema(rows.schema).parquet(path).select(*rows.columns)


def write_subsets(spark: SparkSession, root: str, file_id: int = 1, out: str | None = None) -> DataFrame:
    """Cut every boxed job spec's region from one dataset in a single scan, one folder per spec.

    The specs table is small and of fixed size, so it is broadcast and each cell is tested
    against every box in the same pass; a cell inside several boxes appears once per box.
    """
    inp = Inputs(spark, root)
    cells = inp.wrapped(inp.only(F.col("file_id") == file_id).grid()).select("time", "lat", "lon", "value")
    boxes = inp.tables.job_specs.filter(
        F.col("lon_min").isNotNull() & F.col("lon_max").isNotNull()
        & F.col("lat_min").isNotNull() & F.col("lat_max").isNotNull()
    ).select(
        F.col("spec_id").cast("int").alias("spec_id"),
        F.least("lat_min", "lat_max").alias("_la0"), F.greatest("lat_min", "lat_max").alias("_la1"),
        F.least("lon_min", "lon_max").alias("_lo0"), F.greatest("lon_min", "lon_max").alias("_lo1"),
    )
    inside = (F.col("lat").between(F.col("_la0"), F.col("_la1"))
              & F.col("lon").between(F.col("_lo0"), F.col("_lo1")))
    kept = cells.join(F.broadcast(boxes), inside).select("spec_id", "time", "lat", "lon", "value")
    path = out or fresh_output_dir(spark, "subsets")
    write_table(kept, path, partition_by=("spec_id",))
    return spark.read.schema(kept.schema).parquet(path).select(*kept.columns)
